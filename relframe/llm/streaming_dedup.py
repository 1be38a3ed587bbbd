"""Exact deduplication as a stateful stream.

Each arriving document leaves three things in the stream's state: the digest of its whole
text as the key, its identifier, and the place of its content (file and row).  The state
lives in an embedded disk store, is saved with the stream's progress and never expires, so
a copy is found however long after the first one it arrives, and a stopped stream goes on
where it was.  Where a digest was met before, the full texts behind it are compared, so two
different texts never pass for copies.

Texts are equal when their bytes are.  A null text counts as empty.  Of equal texts the row
with the largest identifier stays; a null identifier comes before all others, and among
rows of one identifier the last in file order stays, so exactly one row of each group does.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import table_path
from ..streaming import common
from .files import place, without

STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A run takes in what has arrived and ends, so stores need not stay open on the executors.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for one piece of work, put back afterwards."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def content(text: str = "text") -> Column:
    """The text to compare: a null one counts as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remember(arrivals: DataFrame) -> DataFrame:
    """Stream state: per digest the place of the row that stays and the rows met so far.

    ``arrivals`` has ``digest`` and ``place``; the state has no time limit.
    """
    return arrivals.groupBy("digest").agg(F.max("place").alias("keep"),
                                          F.count(F.lit(1)).alias("met"))


def run_stream(spark: SparkSession, arrivals: str, out: str) -> DataFrame:
    """Take in what has arrived as Parquet files under ``arrivals`` since the last run with
    the same ``out``; returns the state of every digest so far."""
    source = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
    with settings(spark, STORE):
        common.run(remember(source), common.batch_log_writer(out),
                   f"{out}/progress").awaitTermination()
    return common.latest_per_key(spark, out, ["digest"], ["keep", "met"])


def decide(docs: DataFrame, key: str = "doc_id", text: str = "text",
           digest=sha256, work: str | None = None) -> DataFrame:
    """One row per document: ``place``, ``digest``, ``keep`` (the place of the row that
    stays) and ``group_size``.

    ``docs`` must come straight from files, which locate its rows.  Arrivals, state and
    decisions go to new folders under ``work`` (by default the session's checkpoint folder).
    """
    spark = docs.sparkSession
    work = work or new_work_path(spark, "exact-dedup")
    docs = docs.select(place(key).alias("place"), content(text).alias("text"))
    docs.select(digest(F.col("text")).alias("digest"), "place").write.parquet(f"{work}/arrivals")
    state = run_stream(spark, f"{work}/arrivals", f"{work}/state")
    hits = state.where("met > 1")
    # Texts are moved once; only those with copies are kept for the comparison.
    docs.withColumn("digest", digest(F.col("text"))).join(hits, "digest").write.parquet(f"{work}/texts")
    rows = spark.read.parquet(f"{work}/texts")
    kept = rows.where(F.col("place") == F.col("keep")).select("digest", F.col("text").alias("kept"))
    (rows.join(kept, "digest")
     .select("digest", "place", "keep", "met", (F.col("text") == F.col("kept")).alias("same"),
             F.when(F.col("text") != F.col("kept"), F.col("text")).alias("other"))
     .write.parquet(f"{work}/hits"))
    checked = spark.read.parquet(f"{work}/hits")
    if not checked.where("not same").isEmpty():
        checked = regroup(checked)
    first = spark.read.parquet(f"{work}/arrivals").join(hits.select("digest"), "digest", "left_anti")
    return (first.select("digest", "place", F.col("place").alias("keep"), F.lit(1).cast("long").alias("group_size"))
            .unionByName(checked.select("digest", "place", "keep", F.col("met").alias("group_size"))))


def regroup(checked: DataFrame) -> DataFrame:
    """Part rows that share a digest by their texts (``other``: null for the kept one)."""
    groups = checked.groupBy("digest", "other").agg(F.max("place").alias("keep"),
                                                    F.count(F.lit(1)).alias("met"))
    same = F.col("a.digest").eqNullSafe(F.col("b.digest")) & F.col("a.other").eqNullSafe(F.col("b.other"))
    return (checked.drop("keep", "met").alias("a").join(groups.alias("b"), same)
            .select("a.digest", "a.place", "b.keep", "b.met"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row has that stays."""
    decided = decide(docs, key, text)
    return without(docs, decided.where(F.col("place") != F.col("keep")))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text and the number of equal texts."""
    decided = decide(spark.read.parquet(table_path(root, "documents")))
    return decided.select(F.col("place.id").alias("doc_id"), F.col("keep.id").alias("keep_id"),
                          "group_size", (F.col("place") == F.col("keep")).alias("kept"),
                          F.col("digest").alias("text_sha256"))
