"""Shared pieces of the streaming jobs: file stream sources and a replayable sink.

Progress lives in the query's checkpoint folder, so a stopped job restarts where it
left off.  Results are written by ``foreachBatch`` as a log: batch ``n`` writes a
new attempt folder under ``rows/_batch=n`` and marks it committed in
``commits/_batch=n`` when it is done, so a batch run again after a failure adds a
second, identical attempt and readers take exactly one committed attempt per batch.
Counts and sums are logged as each batch's own totals, which readers add up
(:func:`summed`); this needs no state between batches.  For aggregates in update mode
each batch holds the new values of the keys it changed, and the current table is the
latest value per key (:func:`latest_per_key`).

Every ``compact_every`` batches the state so far is written once more as a committed
compaction (``compacted/upto=n``), and readers merge only the latest compaction and
the batches after it, so reading stays proportional to the state, not to the number
of batches run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import attempts
from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` at ``path`` (a folder or a single file).

    Files are taken oldest first.  A single file is streamed from its folder with a
    file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(root, table), table, max_files_per_trigger)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


COMPACT_EVERY = 50


def latest_compaction(spark: SparkSession, target: str, upto: int | None = None):
    """``(n, folder)`` of the latest committed compaction (at most ``upto``), or ``(-1, None)``."""
    base = f"{target}/compacted"
    best = (-1, None)
    for name in attempts.subfolders(spark, base):
        if not name.startswith("upto="):
            continue
        n = int(name.split("=", 1)[1])
        if (upto is None or n <= upto) and n > best[0]:
            done = attempts.committed(spark, f"{base}/{name}")
            if done:
                best = (n, done)
    return best


def read_log(spark: SparkSession, target: str, kind: str = "rows", schema=None,
             upto: int | None = None) -> DataFrame | None:
    """What the log holds as ``kind``: the latest compaction plus the committed batches
    after it (up to batch ``upto``), with their ``_batch`` number."""
    done, folder = latest_compaction(spark, target, upto)
    batches = attempts.committed_batches(spark, f"{target}/commits", done, upto)
    parts = []
    if folder is not None:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        parts.append(reader.parquet(f"{folder}/{kind}"))
    later = attempts.read_batches(spark, target, kind, batches, schema)
    if later is not None:
        parts.append(later.withColumn("_batch", F.col("_batch").cast("int")))
    if not parts:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_compaction(spark: SparkSession, target: str, upto: int,
                     parts: dict[str, DataFrame]) -> None:
    """Write the state up to batch ``upto`` as one committed compaction."""
    base = f"{target}/compacted/upto={upto}"
    attempt = attempts.new_attempt_id()
    for kind, frame in parts.items():
        frame.withColumn("_batch", F.lit(upto).cast("int")).write.parquet(
            f"{attempts.attempt_path(base, attempt)}/{kind}")
    attempts.commit(spark, base, attempt)


def _log_writer(target: str, rows, current, compact_every: int):
    """A ``foreachBatch`` function that logs ``rows(batch)`` under ``target`` and, every
    ``compact_every`` batches, writes ``current(spark, batch_id)`` as a compaction."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = attempts.new_attempt_id()
        rows(batch).write.parquet(attempts.attempt_path(f"{target}/rows/_batch={batch_id}", attempt))
        attempts.commit(spark, f"{target}/commits/_batch={batch_id}", attempt)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_compaction(spark, target, batch_id, {"rows": current(spark, batch_id)})
    return write


def batch_log_writer(target: str, keys: list[str] | None = None, values: list[str] | None = None,
                     compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function logging each batch under ``target``.

    With ``keys`` and ``values`` the log is compacted to the latest value per key
    every ``compact_every`` batches.
    """
    return _log_writer(target, lambda batch: batch,
                       lambda spark, upto: latest_per_key(spark, target, keys, values, upto),
                       compact_every if keys else 0)


def totals_log_writer(target: str, totals, schema: str, keys: list[str],
                      compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function logging each batch's own ``totals(batch)`` by ``keys``."""
    def rows(batch: DataFrame) -> DataFrame:
        # Streams switch adaptive execution off to keep their state's partitions; there is no
        # state here, and joins of a batch need it to split keys that hold many rows.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        return totals(batch)

    return _log_writer(target, rows,
                       lambda spark, upto: summed(spark, target, schema, keys, upto), compact_every)


def run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update",
        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``sink`` (a ``foreachBatch`` function).

    With ``available_now`` the query processes what has arrived and stops; otherwise
    it keeps running on a ``processing_time`` trigger.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def latest_per_key(spark: SparkSession, target: str, keys: list[str], values: list[str],
                   upto: int | None = None, schema: str | None = None) -> DataFrame:
    """The current table of a batch log: per key, the values of its latest batch.

    Before the first batch it is an empty table of ``schema``.
    """
    log = read_log(spark, target, upto=upto)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def summed(spark: SparkSession, target: str, schema: str, keys: list[str],
           upto: int | None = None) -> DataFrame:
    """The current table of a log of totals: per key, the sum over all batches.

    Before the first batch it is an empty table of ``schema``.
    """
    empty = spark.createDataFrame([], schema)
    log = read_log(spark, target, upto=upto)
    if log is None:
        return empty
    return log.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name)
                                    for f in empty.schema if f.name not in keys])
