"""Loading raw tables: enforce declared keys and foreign keys, keep or quarantine rows.

Each row gets the first rule it breaks (or none).  Repeated keys and dangling
foreign-key values are found from the key columns alone and written; the rows are then
joined to these few values, whose size is known, so whole rows are shuffled only where
the values are too many to broadcast.  The tagged table is
written once, partitioned by ``load_status``: the ``kept`` partition is the clean
table and every other partition holds the quarantined rows of one rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import dealt

KEPT = "kept"


def _key_rules(key: str | None, foreign_keys: list[tuple[str, DataFrame, str]]) -> list[tuple[str, str]]:
    """``(column, rule)`` for the key, if any, and each foreign key."""
    own = [(key, "duplicate_key")] if key is not None else []
    return own + [(fk, f"orphan_{fk}") for fk, _, _ in foreign_keys]


def broken_keys(df: DataFrame, key: str | None,
                foreign_keys: list[tuple[str, DataFrame, str]]) -> DataFrame | None:
    """``rule, value``: repeated keys, and foreign-key values that name no parent row."""
    parts, rows = [], df.count()
    if key is not None:
        parts.append(dealt(df.where(F.col(key).isNotNull()).select(key), rows, key).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                     .where(F.col("_n") > 1)
                     .select(F.lit("duplicate_key").alias("rule"), F.col(key).alias("value")))
    for fk, parent, pk in foreign_keys:
        used = df.where(F.col(fk).isNotNull()).select(fk).distinct()
        parts.append(used.join(dealt(parent.select(F.col(pk).alias(fk)), rows, fk), fk, "left_anti")
                     .select(F.lit(f"orphan_{fk}").alias("rule"), F.col(fk).alias("value")))
    return reduce(DataFrame.unionByName, parts) if parts else None


def tag_rows(df: DataFrame, key: str | None, foreign_keys: list[tuple[str, DataFrame, str]],
             work: str, required: list[str] | None = None) -> DataFrame:
    """Add ``load_status``: ``kept``, or the first rule the row breaks.

    Rules, in order: ``null_<col>`` for each required column that is NULL;
    ``null_key`` and ``duplicate_key`` for the key; ``orphan_<fk>`` for a non-NULL
    foreign key naming no parent row.  The values that break a rule are written to
    the new folder ``work``.
    """
    rules: list[tuple[Column, str]] = [(F.col(c).isNull(), f"null_{c}") for c in required or []]
    if key is not None:
        rules.append((F.col(key).isNull(), "null_key"))
    broken = broken_keys(df, key, foreign_keys)
    if broken is not None:
        broken.write.parquet(work)
        broken = df.sparkSession.read.schema("rule string, value bigint").parquet(work)
    tagged = df
    for i, (column, rule) in enumerate(_key_rules(key, foreign_keys)):
        values = broken.where(F.col("rule") == rule).select(
            F.col("value").alias(column), F.lit(True).alias(f"_broken{i}"))
        tagged = tagged.join(values, column, "left")
        rules.append((F.col(f"_broken{i}").isNotNull(), rule))
    status = F.lit(KEPT)
    for condition, rule in reversed(rules):
        status = F.when(condition, F.lit(rule)).otherwise(status)
    return tagged.select(*df.columns, status.alias("load_status"))


def write_tagged(tagged: DataFrame, target: str) -> None:
    """Write a tagged table once, one partition per ``load_status``."""
    tagged.write.partitionBy("load_status").parquet(target)


def summary(spark, table: str, target: str) -> DataFrame:
    """``table_name, rows_read, rows_kept, rows_quarantined`` of a written tagged table."""
    written = spark.read.parquet(target)
    kept = F.col("load_status") == F.lit(KEPT)
    return written.groupBy().agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(kept, 1)).alias("rows_kept"),
        F.count(F.when(~kept, 1)).alias("rows_quarantined")).select(
        F.lit(table).alias("table_name"), F.col("rows_read").cast("bigint"),
        F.col("rows_kept").cast("bigint"), F.col("rows_quarantined").cast("bigint"))
