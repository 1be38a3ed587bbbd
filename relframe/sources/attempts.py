"""Write-once folders for jobs that are run again after a failure.

An attempt writes into a folder of its own, ``<base>/attempt=<id>``, and marks it
committed only when every write of the attempt is done.  Readers use committed
attempts only, so a failed attempt leaves nothing that is read, and no attempt ever
removes or overwrites what another one wrote.  Outputs are deterministic, so two
committed attempts of the same step hold the same rows and either may be read.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARK = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a file that holds ``text``."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def text_of(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    held = bytes(stream.readAllBytes()).decode()
    stream.close()
    return held


def state_of(spark: SparkSession, tables: list[str], **parameters) -> str:
    """A digest of parameters and of the names, sizes and times of all files of ``tables``.

    It changes whenever a job run again with them could give another result.
    """
    digest = hashlib.sha256(repr(sorted(parameters.items())).encode())
    for table in tables:
        fs, p = _fs(spark, table)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join([table, *sorted(found)]).encode())
    return digest.hexdigest()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_attempt_id() -> str:
    """A new id; later ones sort after earlier ones."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def attempt_path(base: str, attempt: str) -> str:
    return f"{base.rstrip('/')}/attempt={attempt}"


def commit(spark: SparkSession, base: str, attempt: str, state: str = "") -> None:
    touch(spark, f"{attempt_path(base, attempt)}/{MARK}", state)


def committed(spark: SparkSession, base: str) -> str | None:
    """The latest committed attempt folder under ``base``, or None."""
    for name in reversed(subfolders(spark, base)):
        if name.startswith("attempt=") and exists(spark, f"{base}/{name}/{MARK}"):
            return f"{base.rstrip('/')}/{name}"
    return None


def once(spark: SparkSession, base: str, write: Callable[[str], None], state: str = "") -> str:
    """The latest finished attempt under ``base``, if it was made from the same ``state`` of
    inputs and parameters (see :func:`state_of`); else ``write`` is given a new folder to fill,
    which counts once it returns."""
    done = committed(spark, base)
    if done is None or text_of(spark, f"{done}/{MARK}") != state:
        attempt = new_attempt_id()
        write(attempt_path(base, attempt))
        commit(spark, base, attempt, state)
        done = attempt_path(base, attempt)
    return done


def committed_batches(spark: SparkSession, base: str, after: int = -1,
                      upto: int | None = None) -> dict[int, str]:
    """For each ``_batch=<n>`` folder under ``base`` with ``after < n <= upto``, the id of its
    committed attempt; the other folders are not opened."""
    numbers = [int(name.split("=", 1)[1]) for name in subfolders(spark, base)
               if name.startswith("_batch=")]
    found = {}
    for n in numbers:
        if n > after and (upto is None or n <= upto):
            done = committed(spark, f"{base}/_batch={n}")
            if done:
                found[n] = done.rsplit("attempt=", 1)[1]
    return found


def read_batches(spark: SparkSession, base: str, kind: str, batches: dict[int, str],
                 schema=None) -> DataFrame | None:
    """Rows of ``kind`` written by the committed attempts of each batch, with ``_batch``."""
    if not batches:
        return None
    root = f"{base.rstrip('/')}/{kind}"
    paths = [f"{root}/_batch={b}/attempt={a}" for b, a in sorted(batches.items())]
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop("attempt")
