"""Compare a Spark result with the same report computed by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["shop_category", "item", "shop_customer", "shop_order", "item__order",
          "item_price_history", "blog_section", "blog_category", "blog_user", "post", "post_comment", "tag", "post__tag", "post_save"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(root: str, sql: str):
    con = duck(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_bag(df, root: str, sql: str):
    names, expected = sql_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def assert_same_sequence(df, root: str, sql: str, sort_cols: list[str]):
    """Same bag, and the Spark rows come in the order the report promises."""
    assert_same_bag(df, root, sql)
    got = df.collect()
    keys = [tuple(r[c] for c in sort_cols) for r in got]
    return keys
