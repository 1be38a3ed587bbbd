"""Merging rows that mean the same, and pointing their links to the one that stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_name(name: Column) -> Column:
    """A name without white space around it and in lower case; NULL if nothing is left."""
    bare = F.lower(F.btrim(name, F.lit(" \t\r\n")))
    return F.when(bare != "", bare)


def merged_keys(table: DataFrame, key: str, name: str) -> DataFrame:
    """``removed`` and ``kept``: for each row whose name an earlier key has, that lowest key."""
    named = table.select(F.col(key).alias("removed"), same_name(F.col(name)).alias("name")).where("name is not null")
    lowest = named.groupBy("name").agg(F.min("removed").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(lowest, "name").where("removed != kept").select("removed", "kept")


def redirected(links: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """The distinct links after those to a removed row name the one that stays."""
    moved = links.join(merged.withColumnRenamed("removed", key), key, "left")
    return moved.select(*[F.coalesce("kept", key).alias(c) if c == key else F.col(c) for c in links.columns]).distinct()
