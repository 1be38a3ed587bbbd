"""Every version that posts went through, rebuilt from the feed of saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions, work_dir
from ..sources.schemas import POST_SAVE_FIELDS
from . import saves as feed
from .changes import assigned
from .serial import high_water_mark, number_rows

ORDER = ["valid_from", "save_id"]
VERSION_COLUMNS = ["post_id", "version", "save_id", *POST_SAVE_FIELDS, "valid_from", "valid_to"]


def saved_changes(post: DataFrame, saves: DataFrame, category: DataFrame) -> DataFrame:
    """Accepted saves as changes: ``post_id``, ``save_id``, ``valid_from`` and, per column, a
    struct with its new value or NULL if the save leaves it alone.  New posts get their keys."""
    accepted = feed.classify(feed.distinct_saves(saves), post, category).where(
        F.col("status").isin("insert", "update"))
    new = accepted.where(F.col("post_id").isNull())
    keyed = number_rows(new.drop("post_id"), feed.ORDER, "post_id", high_water_mark(post, "post_id"))
    both = accepted.where(F.col("post_id").isNotNull()).unionByName(keyed)
    return both.select("post_id", "save_id", F.col("saved_at").alias("valid_from"), *[
        assigned(c, F.array_contains("set_fields", c)).alias(c) for c in POST_SAVE_FIELDS])


def carried_forward(changes: DataFrame) -> DataFrame:
    """Number the changes of each post by time and fill in what they leave alone from before.

    Changes are cut into ranges of equal size by post and time, wherever that falls, so one post
    with very many saves needs no task of its own.  Each range is worked off by itself; for the
    few posts that reach over several ranges, what the earlier ones ended with is added.
    """
    work_dir(changes.sparkSession)
    parts = shuffle_partitions(changes.sparkSession)
    cut = changes.repartitionByRange(parts, "post_id", *ORDER).withColumn(
        "part", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy("part", "post_id").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    filled = cut.select(
        "part", "post_id", "save_id", "valid_from", F.row_number().over(here).cast("bigint").alias("n"),
        F.lead("valid_from").over(here).alias("valid_to"), *[F.last(c, True).over(here).alias(c) for c in POST_SAVE_FIELDS])
    # One row per range of a post that several ranges hold: at most two per range.
    time = F.struct(*ORDER)
    ranges = cut.groupBy("post_id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), time)).alias(c) for c in POST_SAVE_FIELDS])
    several = ranges.groupBy("post_id").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("post_id")
    by_part = Window.partitionBy("post_id").orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.join(several, "post_id", "left_semi").select(
        "post_id", "part", F.sum("n").over(earlier).alias("n_before"), F.lead("first").over(by_part).alias("next"),
        *[F.last(c, True).over(earlier).alias(f"{c}_before") for c in POST_SAVE_FIELDS])
    return filled.join(before, ["post_id", "part"], "left").select(
        "post_id", (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("version"), "save_id",
        *[F.coalesce(c, f"{c}_before")["v"].alias(c) for c in POST_SAVE_FIELDS], "valid_from",
        F.coalesce("valid_to", "next").alias("valid_to"))


def post_versions(post: DataFrame, saves: DataFrame, category: DataFrame) -> DataFrame:
    """One row per version of every post, numbered from 1, with the time it was valid.

    A stored post's first version is its row; a created post's first version is the save that
    created it.  Posts without saves have one version and are not moved.
    """
    changes = saved_changes(post, saves, category)
    touched = changes.select("post_id").distinct()
    stored = post.select("post_id", F.lit(None).cast("bigint").alias("save_id"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_from"), *POST_SAVE_FIELDS)
    first = stored.join(touched, "post_id", "left_semi").select(
        "post_id", "save_id", "valid_from", *[F.struct(F.col(c).alias("v")).alias(c) for c in POST_SAVE_FIELDS])
    alone = stored.join(touched, "post_id", "left_anti").select(
        "*", F.lit(1).cast("bigint").alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return carried_forward(first.unionByName(changes)).unionByName(alone).select(*VERSION_COLUMNS)
