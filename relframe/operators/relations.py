"""Lookups and relationship traversal between entity tables, a whole key set at a time.

Tables follow one naming rule: the key of table ``t`` is ``t_id``, its attributes
are ``t_<name>``, and a foreign key carries the parent's key name.  So every
traversal is an equi-join on a same-named column.

Key sets may be as large as the tables.  Semi joins are used wherever the keys only
select rows, so repeated keys never repeat rows and no ``distinct`` shuffle is
needed; left joins keep children whose parent is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import epoch_to_ntz


def lookup(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``; NULL and unknown keys give nothing.

    The keys are deduplicated first (map-side, before the shuffle): a semi join can
    split a skewed left side but not a key repeated many times on the right.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(wanted, key, "left_semi").select(*df.columns)


def fields(df: DataFrame, table: str, names: list[str],
           missing_type: T.DataType = T.StringType()) -> DataFrame:
    """The key as ``id`` and each named attribute ``<table>_<name>`` as ``name``.

    Names are matched exactly; an unknown name gives a NULL column of ``missing_type``.
    """
    cols = [F.col(f"{table}_id").alias("id")]
    for name in names:
        source = f"{table}_{name}"
        cols.append(F.col(source).alias(name) if source in df.columns
                    else F.lit(None).cast(missing_type).alias(name))
    return df.select(*cols)


def with_parent(child: DataFrame, parent: DataFrame, key: str,
                parent_columns: list[str] | None = None) -> DataFrame:
    """Every child row with its parent's attributes; NULL when the parent is missing."""
    wanted = parent_columns or [c for c in parent.columns if c != key and c not in child.columns]
    return child.join(parent.select(key, *wanted), key, "left").select(*child.columns, *wanted)


def children(keys: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Child rows whose foreign key ``key`` is among ``keys``; the parent table is not read."""
    return lookup(child, keys, key)


def related(keys: DataFrame, link: DataFrame, other: DataFrame, key: str,
            other_key: str) -> DataFrame:
    """Rows of ``other`` reached through the link table, one per matching link row.

    Output: ``key``, ``other_key``, then the other table's attributes; a link stored
    twice gives two rows, and links to a missing ``other`` row drop out.
    """
    links = lookup(link, keys, key).select(key, other_key)
    rest = [c for c in other.columns if c not in (key, other_key)]
    return links.join(other.select(other_key, *rest), other_key).select(key, other_key, *rest)


def audit_times(df: DataFrame, table: str, unit: str = "ms") -> DataFrame:
    """Key and the ``_created``/``_updated`` columns decoded as epoch ``ms`` or ``s``.

    Integer columns become ``TIMESTAMP_NTZ`` in UTC; timestamp columns pass through.
    """
    out = [F.col(f"{table}_id")]
    for suffix in ("created", "updated"):
        name = f"{table}_{suffix}"
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.col(name))
        else:
            out.append(epoch_to_ntz(F.col(name), unit).alias(name))
    return df.select(*out)
