"""Taking rows of another database in: fresh keys, and relations that follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .serial import high_water_mark, number_rows


def fresh_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``old_key`` and ``new_key`` of each incoming row: the next free keys, in the old order.

    Incoming keys are unique and not NULL.
    """
    return number_rows(incoming.select(F.col(key).alias("old_key")), ["old_key"], "new_key",
                       high_water_mark(stored, key))


def rekeyed(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with new keys in the columns that ``keys`` has a map for.

    A value without a new key becomes NULL, so that it can't name another row by chance.
    """
    moved = rows
    for column, new in keys.items():
        moved = moved.join(new.select(F.col("old_key").alias(column), F.col("new_key").alias("_new")), column, "left")
        moved = moved.withColumn(column, F.col("_new")).drop("_new")
    return moved.select(*rows.columns)


def broken_links(links: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Links with a key that is NULL or has no new one, and the ``reason``."""
    found, reasons = links, []
    for column, new in keys.items():
        known = new.select(F.col("old_key").alias(column), F.lit(True).alias(f"_{column}"))
        found = found.join(known, column, "left")
        reasons.append(_reason(column))
    return found.withColumn("reason", F.coalesce(*reasons)).where("reason is not null").select(*links.columns, "reason")


def _reason(column: str) -> Column:
    return (F.when(F.col(column).isNull(), f"{column} is NULL")
            .when(F.col(f"_{column}").isNull(), f"{column} names no incoming row"))
