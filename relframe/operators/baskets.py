"""Which items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import dealt
from ..sources import Shop

# Items of one order that meet each other in one place.
BLOCK = 256


def ordered_items(shop: Shop) -> DataFrame:
    """``order_id`` and ``item_id`` of the existing items that each order holds, once each."""
    held = shop.lines.select("order_id", "item_id").join(
        shop.item.select("item_id").hint("shuffle_hash"), "item_id", "left_semi")
    return dealt(held, shop.lines.count(), "order_id").distinct().select("item_id", "order_id")


def bought_together(held: DataFrame, block: int = BLOCK, rows: int | None = None) -> DataFrame:
    """For every two items, ``item_a < item_b``, the number of ``orders`` that hold both.

    ``held`` has distinct ``order_id, item_id``.  The items of a large order are dealt into
    parts of about ``block``, and every two parts meet in a group of their own.  So the pairs of
    one order are spread over the cluster, and an item is copied once per part, not per pair.
    ``rows`` is about how many rows ``held`` has, if known.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    parted = held.withColumn("n", size).where("n > 1").withColumn("parts", F.ceil(F.col("n") / block).cast("int")) \
        .withColumn("part", F.pmod(F.xxhash64("item_id"), "parts").cast("int"))
    met = parted.select("order_id", "item_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    met = met.select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "item_id", "part")
    meeting = ["order_id", "low", "high"]
    met = dealt(met, held.count() if rows is None else rows, *meeting)
    first = met.select("order_id", "low", "high", F.col("item_id").alias("item_a"), F.col("part").alias("part_a"))
    second = met.select("order_id", "low", "high", F.col("item_id").alias("item_b"), F.col("part").alias("part_b"))
    # Two items of one part meet where the part meets itself, and nowhere else.
    pairs = first.join(second, meeting).where(
        "item_a < item_b and (part_a != part_b or low = high)")
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
