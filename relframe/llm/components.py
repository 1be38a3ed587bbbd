"""Connected components of links between many nodes, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .files import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of links ``a``, ``b``.

    In turn, every node hands its larger neighbours, then its smaller ones, to the smallest
    node around it.  Paths shorten by half or so each time, until all links are stars.
    Each round is written to the session's checkpoint folder.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a != b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        large = large.distinct()
        down = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(down, "a").select(F.explode(F.array(
            F.struct("a", F.col("to").alias("b")), F.struct(F.col("b").alias("a"), F.col("to").alias("b")))
        ).alias("l")).select("l.*").where("a != b").distinct()
        after = written(small, "links")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
