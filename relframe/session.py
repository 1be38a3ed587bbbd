"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (checkpoints, stream progress, written
tables) put it under the folder the cluster names in ``spark.checkpoint.dir``.  The
library only reads that setting; whoever builds the session decides where it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session for these jobs should carry.  Adaptive execution re-plans joins
# at run time (broadcasting a side only once its measured size is below the
# threshold) and splits skewed join partitions, which the hot items, posts and
# customers of real data need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "relframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, as the session names it."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        try:
            directory = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            directory = None
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Rows of a large table that one task takes in where they are sorted or grouped by key.
ROWS_PER_TASK = 2_000_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal keys together, in enough parts for a table of ``rows`` rows.

    What is joined to or grouped from it by ``keys`` keeps these parts.  Without them, adaptive
    execution merges parts by their compressed size, and a task that sorts millions of short rows
    needs many times that in memory.
    """
    parts = max(shuffle_partitions(df.sparkSession), -(-rows // ROWS_PER_TASK))
    return df.repartition(parts, *keys)
