"""Blog jobs that run as streams: comment counts and the live post save feed.

The save feed is applied merge-on-read: each micro-batch appends only what it
accepted (update saves, newly keyed inserts, quarantined saves) to logs under the
job folder, and the current post table is the stored posts with every logged update
applied column by column, plus the inserted posts.  Because a column is decided by
the latest save by (saved_at, save_id), late saves land where they belong whatever
their arrival order, and a save delivered twice assigns the same value twice.
Insert saves are keyed once: a batch skips save ids that earlier batches keyed.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, saves
from ..operators.serial import high_water_mark, number_rows
from ..session import new_work_path
from ..sources import attempts, scan_table
from ..sources.schemas import POST_SAVE_FIELDS
from . import common


def comment_counts_stream(comments: DataFrame) -> DataFrame:
    """Running comment count and latest comment time per post id."""
    return comments.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.max("comment_created").alias("last_comment_created"))


def stream_comment_counts(spark: SparkSession, root: str, out: str | None = None,
                          comments_path: str | None = None,
                          max_files_per_trigger: int | None = None,
                          compact_every: int = common.COMPACT_EVERY) -> DataFrame:
    """Stream the comments and keep per-post comment counts current."""
    target = out.rstrip("/") if out else new_work_path(spark, "stream_comment_counts")
    comments = (common.read_stream(spark, comments_path, "post_comment", max_files_per_trigger)
                if comments_path else common.table_stream(spark, root, "post_comment",
                                                          max_files_per_trigger))
    values = ["comments", "last_comment_created"]
    query = common.run(comment_counts_stream(comments),
                       common.batch_log_writer(f"{target}/log", ["post_id"], values, compact_every),
                       f"{target}/checkpoint")
    query.awaitTermination()
    return read_comment_counts(spark, target)


def read_comment_counts(spark: SparkSession, out: str) -> DataFrame:
    """The comment counts per post that ``stream_comment_counts`` keeps under ``out``."""
    return common.latest_per_key(spark, f"{out.rstrip('/')}/log", ["post_id"],
                                 ["comments", "last_comment_created"],
                                 schema="post_id bigint, comments bigint, last_comment_created int")


def compacted_updates(updates: DataFrame) -> DataFrame:
    """The update saves that still decide something: per post and column, the winner.

    Each winner becomes a save naming only its column; every row of a post carries
    the post's latest ``applied_at``.  Applying these gives the same table as
    applying all the saves they replace.
    """
    order = F.struct("saved_at", "save_id")
    types = {"post_title": "string", "post_content": "string", "category_id": "bigint"}
    parts = []
    for column in POST_SAVE_FIELDS:
        winners = updates.where(F.array_contains("set_fields", column)).groupBy("post_id").agg(
            F.max_by(F.struct(F.col(column).alias("v"), "saved_at", "save_id"), order).alias("w"))
        parts.append(winners.select(
            F.col("w.save_id").alias("save_id"), "post_id",
            *[(F.col("w.v") if f == column else F.lit(None)).cast(types[f]).alias(f)
              for f in POST_SAVE_FIELDS],
            F.array(F.lit(column)).alias("set_fields"), F.col("w.saved_at").alias("saved_at")))
    applied = updates.groupBy("post_id").agg(F.max("applied_at").alias("applied_at"))
    return reduce(DataFrame.unionByName, parts).join(applied, "post_id").select(
        "save_id", "post_id", *POST_SAVE_FIELDS, "set_fields", "saved_at", "applied_at")


def first_quarantined(log: DataFrame) -> DataFrame:
    """One row per quarantined save, however often it was delivered: the earliest."""
    columns = [c for c in log.columns if c != "_batch"]
    return log.groupBy("save_id").agg(F.min_by(F.struct(*columns), "_batch").alias("s")).select("s.*")


def save_batch_writer(post: DataFrame, category: DataFrame, target: str, as_of: int | None = None,
                      compact_every: int = common.COMPACT_EVERY,
                      updates_reach_new_posts: bool = False):
    """The ``foreachBatch`` function that logs one micro-batch of saves.

    It writes the accepted update saves, the newly keyed inserts and the quarantined
    saves of the batch into one attempt, then commits the attempt; every
    ``compact_every`` batches the three logs are compacted.  By default
    only posts stored when the stream started can be updated, as when the whole feed
    is applied at once; with ``updates_reach_new_posts`` a save may also update a post
    that an earlier batch inserted.
    """
    base_mark = high_water_mark(post, "post_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = attempts.new_attempt_id()

        def place(kind: str) -> str:
            return attempts.attempt_path(f"{target}/{kind}/_batch={batch_id}", attempt)

        applied = int(as_of) if as_of is not None else int(time.time())
        keyed_before = common.read_log(spark, target, "inserts", upto=batch_id - 1)
        known = post.select("post_id")
        if updates_reach_new_posts and keyed_before is not None:
            known = known.unionByName(keyed_before.select("post_id"))
        classified = saves.classify(saves.distinct_saves(batch), known, category).withColumn(
            "applied_at", F.lit(applied).cast("int"))
        classified.where(F.col("status") == "update").drop("status").write.parquet(place("updates"))
        inserts = classified.where(F.col("status") == "insert")
        start = base_mark
        if keyed_before is not None:
            inserts = inserts.join(keyed_before.select("save_id"), "save_id", "left_anti")
            start = max(start, high_water_mark(keyed_before, "post_id"))
        keyed = number_rows(saves.masked_values(inserts.drop("post_id", "status")), saves.ORDER,
                            "post_id", start)
        (keyed.select("post_id", *POST_SAVE_FIELDS, "save_id", "saved_at", "applied_at")
         .write.parquet(place("inserts")))
        quarantined = classified.where(F.col("status").isin("rejected", "ignored")).withColumn(
            "reason", F.when(F.col("status") == "rejected", "category_id names no blog_category")
            .otherwise("post_id names no post"))
        quarantined.write.parquet(place("quarantine"))
        attempts.commit(spark, f"{target}/commits/_batch={batch_id}", attempt)
        if compact_every and (batch_id + 1) % compact_every == 0:
            ups = common.read_log(spark, target, "updates", upto=batch_id)
            new = common.read_log(spark, target, "inserts", upto=batch_id)
            parts = {"quarantine": first_quarantined(
                common.read_log(spark, target, "quarantine", upto=batch_id))}
            if ups is not None:
                parts["updates"] = compacted_updates(ups)
            if new is not None:
                parts["inserts"] = new.drop("_batch")
            common.write_compaction(spark, target, batch_id, parts)

    return write


def current_posts(spark: SparkSession, post: DataFrame, target: str) -> DataFrame:
    """The post table as the committed batches of saves leave it."""
    table = post
    new = common.read_log(spark, target, "inserts")
    if new is not None:
        cols = []
        for field in post.schema.fields:
            c = field.name
            if c == "post_created":
                cols.append(F.col("applied_at").cast(field.dataType).alias(c))
            elif c == "post_id" or c in POST_SAVE_FIELDS:
                cols.append(F.col(c).cast(field.dataType).alias(c))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(c))
        table = table.unionByName(new.select(*cols))
    ups = common.read_log(spark, target, "updates")
    if ups is None:
        return table
    batch = changes.column_wise_changes(ups, "post_id", POST_SAVE_FIELDS, saves.ORDER).join(
        ups.groupBy("post_id").agg(F.max("applied_at").alias("_applied")), "post_id")
    joined = table.join(batch, "post_id", "left")
    cols = []
    for c in post.columns:
        if c in POST_SAVE_FIELDS:
            cols.append(F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "post_updated":
            cols.append(F.coalesce(F.col("_applied"), F.col(c)).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def stream_post_saves(spark: SparkSession, root: str, out: str | None = None,
                      saves_path: str | None = None, as_of: int | None = None,
                      max_files_per_trigger: int | None = None,
                      compact_every: int = common.COMPACT_EVERY,
                      updates_reach_new_posts: bool = False) -> DataFrame:
    """Apply the save feed as a stream and return the post table it leaves.

    ``as_of`` fixes the time stamped on applied saves; by default each batch stamps
    the time it ran.
    """
    target = out.rstrip("/") if out else new_work_path(spark, "stream_post_saves")
    post = scan_table(spark, root, "post")
    category = scan_table(spark, root, "blog_category")
    feed = (common.read_stream(spark, saves_path, "post_save", max_files_per_trigger)
            if saves_path else common.table_stream(spark, root, "post_save", max_files_per_trigger))
    query = common.run(feed, save_batch_writer(post, category, f"{target}/log", as_of,
                                               compact_every, updates_reach_new_posts),
                       f"{target}/checkpoint", output_mode="append")
    query.awaitTermination()
    return read_saved_posts(spark, root, target)


def read_saved_posts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The posts under ``root`` with the saves that ``stream_post_saves`` applied in ``out``."""
    return current_posts(spark, scan_table(spark, root, "post"), f"{out.rstrip('/')}/log")


def read_quarantined_saves(spark: SparkSession, out: str) -> DataFrame | None:
    """Saves that ``stream_post_saves`` did not apply, once each with the ``reason``; None
    before its first batch."""
    log = common.read_log(spark, f"{out.rstrip('/')}/log", "quarantine")
    return None if log is None else first_quarantined(log)


STREAM_COMMENT_COUNTS_SQL = """
SELECT post_id, COUNT(*) AS comments, MAX(comment_created) AS last_comment_created
FROM post_comment WHERE post_id IS NOT NULL GROUP BY post_id"""
