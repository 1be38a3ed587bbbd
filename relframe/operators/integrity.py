"""Table shaping and integrity checks.

Parquet enforces neither primary keys nor NOT NULL, so the rules a relational schema
declares are checked here as queries.  Each check returns the offending rows or
keys; an empty result means the rule holds.  Every check aggregates before it joins,
so a hot key becomes one row before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import dealt
from .serial import number_rows

FINDING_COLUMNS = ["table_name", "column_name", "rule", "value", "rows"]


def to_entity_table(raw: DataFrame, table: str, fields: list[tuple[str, str, T.DataType]],
                    order_by: list[str], parents: list[str] | None = None,
                    start: int = 0) -> DataFrame:
    """Shape raw rows into the entity layout of ``table``.

    ``fields`` lists (field name, source column, type).  Columns come out as the key
    ``<table>_id`` numbered ``start + 1 ...`` in ``order_by`` order, then each
    ``<table>_<field>``, then ``<table>_created`` and ``<table>_updated`` (NULL
    timestamps), then one ``<parent>_id`` per declared parent.
    """
    key = f"{table}_id"
    keep = list(dict.fromkeys([src for _, src, _ in fields] + order_by
                              + [f"{p}_id" for p in parents or [] if f"{p}_id" in raw.columns]))
    keyed = number_rows(raw.select(*keep), order_by, key, start)
    cols = [F.col(key)]
    cols += [F.col(src).cast(dtype).alias(f"{table}_{name}") for name, src, dtype in fields]
    cols += [F.lit(None).cast(T.TimestampNTZType()).alias(f"{table}_{s}") for s in ("created", "updated")]
    for parent in parents or []:
        pk = f"{parent}_id"
        cols.append((F.col(pk) if pk in raw.columns else F.lit(None)).cast("bigint").alias(pk))
    return keyed.select(*cols)


def to_link_table(pairs: DataFrame, a: str, b: str, a_column: str | None = None,
                  b_column: str | None = None) -> DataFrame:
    """The many-to-many link table of ``a`` and ``b``: both keys, in table-name order.

    Pairs are kept as a bag: repeats and NULLs stay for the NULL check to find.
    """
    named = {a: a_column or f"{a}_id", b: b_column or f"{b}_id"}
    first, second = sorted([a, b])
    return pairs.select(F.col(named[first]).cast("bigint").alias(f"{first}_id"),
                        F.col(named[second]).cast("bigint").alias(f"{second}_id"))


def link_table_name(a: str, b: str) -> str:
    """Link tables are named from the two table names in sorted order."""
    first, second = sorted([a, b])
    return f"{first}__{second}"


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by several rows, and one row for NULL keys, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.col(key).alias("key_value"), "rows")


def orphans(child: DataFrame, fk: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row."""
    parent_keys = parent.select(F.col(parent_key or fk).alias(fk))
    return child.where(F.col(fk).isNotNull()).join(parent_keys, fk, "left_anti").select(*child.columns)


def blocked_deletes(keys: DataFrame, child: DataFrame, fk: str) -> DataFrame:
    """Distinct requested keys that some child row references, so a delete is refused.

    Both sides are reduced to distinct keys before the join, so a parent with a
    third of all children costs one row per task, not one task.
    """
    wanted = keys.select(F.col(keys.columns[0]).cast("bigint").alias(fk)).where(F.col(fk).isNotNull())
    referenced = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    return wanted.distinct().join(referenced, fk, "left_semi")


def null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in which any of the NOT NULL ``columns`` is NULL, each repeat reported."""
    condition = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(condition).select(*columns)


def too_long(column: str, limit: int) -> Column:
    """Text over ``limit`` characters once trailing spaces are removed; NULL passes."""
    return F.char_length(F.rtrim(F.col(column))) > F.lit(limit)


def length_violations(df: DataFrame, column: str, limit: int, key: str) -> DataFrame:
    """Rows whose ``column`` breaks a ``varchar(limit)``, with the full character count."""
    return df.where(too_long(column, limit)).select(
        key, column, F.char_length(column).cast("int").alias("length"))


# -- reports across tables ---------------------------------------------------------

def _finding(df: DataFrame, table: str, column: str, rule: str, value: Column,
             rows: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(rule).alias("rule"), value.cast("bigint").alias("value"),
                     rows.cast("bigint").alias("rows"))


def key_findings(df: DataFrame, table: str, key: str) -> DataFrame:
    """``null_key`` (once, value NULL) and ``duplicate_key`` findings from one aggregation."""
    counts = dealt(df.select(key), df.count(), key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.where(F.col(key).isNull() | (F.col("n") > 1))
    rule = F.when(F.col(key).isNull(), "null_key").otherwise("duplicate_key")
    return bad.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                      rule.alias("rule"), F.col(key).cast("bigint").alias("value"),
                      F.col("n").cast("bigint").alias("rows"))


def orphan_findings(child: DataFrame, table: str, fk: str, parent: DataFrame,
                    parent_key: str) -> DataFrame:
    """One ``orphan`` finding per distinct dangling value, with the rows holding it."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    known = dealt(parent.select(F.col(parent_key).alias(fk)), child.count(), fk)
    dangling = counts.join(known, fk, "left_anti")
    return _finding(dangling, table, fk, "orphan", F.col(fk), F.col("n"))


def null_link_findings(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One ``null_link`` finding per link column holding NULLs, from a single scan."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, n)")
    return long.where(F.col("n") > 0).select(
        F.lit(table).alias("table_name"), "column_name", F.lit("null_link").alias("rule"),
        F.lit(None).cast("bigint").alias("value"), F.col("n").cast("bigint").alias("rows"))


def too_long_findings(df: DataFrame, table: str, column: str, limit: int, key: str) -> DataFrame:
    """One ``too_long`` finding per row whose text breaks the length limit, value = its key."""
    return _finding(df.where(too_long(column, limit)), table, column, "too_long",
                    F.col(key), F.lit(1))


def integrity_report(tables: dict[str, DataFrame], keys: dict[str, str],
                     foreign_keys: list[tuple[str, str, str, str]],
                     links: dict[str, list[str]] | None = None,
                     lengths: list[tuple[str, str, int, str]] | None = None) -> DataFrame:
    """Every key, foreign-key, NULL-link and length finding across ``tables``."""
    parts = [key_findings(tables[t], t, k) for t, k in keys.items()]
    parts += [orphan_findings(tables[c], c, fk, tables[p], pk) for c, fk, p, pk in foreign_keys]
    for table, columns in (links or {}).items():
        parts.append(null_link_findings(tables[table], table, columns))
    for table, column, limit, key in lengths or []:
        parts.append(too_long_findings(tables[table], table, column, limit, key))
    return reduce(DataFrame.unionByName, parts)
