"""Overviews, updates and integrity reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from relframe.operators import shop as ops
from relframe.plans import blog, jobs
from relframe.sources import BLOG_SCHEMAS, SHOP_SCHEMAS, Shop, table_path

MONDAY, TUESDAY = dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 5, 9)
LONG_TITLE = "x" * 51


def stored(spark, tables: dict[str, list[tuple]], schemas) -> str:
    """The folder of new tables; rows lack the columns at the end that are NULL."""
    root = tempfile.mkdtemp(prefix="relframe-run-")
    for table, rows in tables.items():
        width = len(schemas[table])
        filled = [row + (None,) * (width - len(row)) for row in rows]
        spark.createDataFrame(filled, schemas[table]).write.parquet(table_path(root, table))
    return root


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def blog_root(spark):
    """Post 2 names no category, comment key 4 is held twice, and some links lead nowhere."""
    return stored(spark, {
        "blog_category": [(1, "News", 1), (2, "Misc", 1)],
        "blog_user": [(1, "Ada"), (2, "Bo"), (3, "Cy")],
        "post": [(1, "One", "a", 1), (2, "Two", "b", 9), (3, LONG_TITLE, "c", 1)],
        "post_comment": [(1, "v", 1, 1, 100), (2, "w", 1, 1, 50), (3, "x", 7, 2, 70), (4, "y", 2, None, 80),
                         (4, "z", None, 9, 60)],
        "tag": [(1, "red"), (2, "blue"), (3, "green")],
        "post__tag": [(1, 1), (1, 1), (2, 1), (7, 1), (1, 2), (1, 8), (None, 2), (2, None)],
        "post_save": [(1, 1, "Newer", None, None, ["post_title"], MONDAY),
                      (2, 1, "unused", None, None, ["post_content"], TUESDAY),
                      (3, 2, None, None, 2, ["category_id"], MONDAY),
                      (4, 2, "Second", None, 1, ["post_title"], TUESDAY),
                      (5, 3, None, None, None, ["category_id"], MONDAY),
                      (6, 99, "unknown", None, 1, ["post_title", "category_id"], MONDAY),
                      (7, None, "new", None, 1, ["post_title", "category_id"], MONDAY)],
    }, BLOG_SCHEMAS)


def test_overviews(spark, blog_root):
    assert rows(blog.post_overview(spark, blog_root)) == {
        (1, "One", "News", 2, 3), (2, "Two", None, 1, 1), (3, LONG_TITLE, "News", 0, 0)}
    assert rows(blog.tag_post_counts(spark, blog_root)) == {
        (1, "red", 3, 2), (2, "blue", 1, 1), (3, "green", 0, 0)}
    assert rows(blog.user_comment_counts(spark, blog_root)) == {
        (1, "Ada", 2, 50, 100), (2, "Bo", 1, 70, 70), (3, "Cy", 0, None, None)}


def test_only_the_latest_save_of_a_post_counts(spark, blog_root):
    columns = ["post_id", "post_title", "post_content", "category_id"]
    assert rows(blog.update_posts(spark, blog_root).select(columns)) == {
        (1, "One", None, 1), (2, "Second", "b", 9), (3, LONG_TITLE, "c", None)}
    # Of the saves that set a category, even if a later one sets something else.
    assert rows(blog.set_post_category(spark, blog_root).select(columns)) == {
        (1, "One", "a", 1), (2, "Two", "b", 2), (3, LONG_TITLE, "c", None)}


def test_every_broken_rule_of_the_blog_is_reported(spark, blog_root):
    assert rows(blog.blog_integrity_report(spark, blog_root)) == {
        ("post", "category_id", "orphan", 9, 1), ("post", "post_title", "too_long", 3, 1),
        ("post_comment", "comment_id", "duplicate_key", 4, 2),
        ("post_comment", "post_id", "orphan", 7, 1), ("post_comment", "user_id", "orphan", 9, 1),
        ("post__tag", "post_id", "orphan", 7, 1), ("post__tag", "tag_id", "orphan", 8, 1),
        ("post__tag", "post_id", "null_link", None, 1), ("post__tag", "tag_id", "null_link", None, 1)}


def test_every_broken_rule_of_the_shop_is_reported(spark):
    root = stored(spark, {
        "shop_category": [(1, "Tools"), (None, "Toys"), (None, "Books")],
        "item": [(1, "Saw", None, 1), (1, "Axe", None, 5), (2, "Nail", None, None)],
        "shop_customer": [(1, "Ada")],
        "shop_order": [(1, 1), (2, 4), (3, 4)],
        "item__order": [(1, 1), (9, 1), (None, 2), (1, None), (1, 8)],
    }, SHOP_SCHEMAS)
    assert rows(jobs.shop_integrity_report(spark, root)) == {
        ("shop_category", "category_id", "null_key", None, 2), ("item", "item_id", "duplicate_key", 1, 2),
        ("item", "category_id", "orphan", 5, 1), ("shop_order", "customer_id", "orphan", 4, 2),
        ("item__order", "item_id", "orphan", 9, 1), ("item__order", "order_id", "orphan", 8, 1),
        ("item__order", "item_id", "null_link", None, 1), ("item__order", "order_id", "null_link", None, 1)}


def test_sales_by_customer_day_and_category(spark):
    """Orders 1 and 2 are of one day, order 3 is exactly at the midnight before; item 3 has no
    price, item 4 no category, and item 9 doesn't exist."""
    root = stored(spark, {
        "shop_category": [(1, "Tools"), (2, "Toys"), (3, "Empty")],
        "item": [(1, "Saw", Decimal("10.00"), 1), (2, "Ball", Decimal("4.25"), 2), (3, "Kite", None, 2),
                 (4, "Gift", Decimal("1.00"), None)],
        "shop_customer": [(1, "Ada"), (2, "Bo"), (3, "Cy")],
        "shop_order": [(1, 1, dt.datetime(2024, 3, 10, 11)), (2, 2, dt.datetime(2024, 3, 10, 8)),
                       (3, 1, dt.datetime(2024, 3, 9)), (4, 2, dt.datetime(2024, 3, 9, 12)), (5, 3, None)],
        "item__order": [(1, 1, 2), (2, 1, 1), (1, 2, 1), (4, 2, 5), (9, 2, 7), (1, 3, 3), (2, 4, 4), (3, 4, 1)],
    }, SHOP_SCHEMAS)
    shop = Shop.load(spark, root)
    assert rows(ops.customer_spend(shop)) == {(1, "Ada", 2, Decimal("54.25")), (2, "Bo", 2, Decimal("32.00"))}
    assert rows(ops.daily_order_totals(shop)) == {
        (dt.date(2024, 3, 10), 2, 4, 9, Decimal("39.25")), (dt.date(2024, 3, 9), 2, 3, 8, Decimal("47.00"))}
    # Per category: lines of the last hour, of today, and since yesterday's midnight.
    assert rows(ops.category_activity_windows(shop, "2024-03-10 12:00:00")) == {
        (1, 1, 2, 2), (2, 1, 1, 3), (3, 0, 0, 0)}
