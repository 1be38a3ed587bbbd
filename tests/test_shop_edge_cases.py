"""Shop reports on a small hand-made shop whose orders sit on the window boundaries.

Orders 1-5 lie exactly on a boundary of some window, order 6 is in the future and
order 7 has no lines; item 4 has no price and no category, item 5 never sold and
category 3 has no items.  Expected results were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from relframe.operators import shop as ops
from relframe.sources import Shop, SHOP_SCHEMAS

AS_OF = "2024-03-10 12:00:00"


def _ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    rows = {
        "shop_category": [(1, "Tools", True), (2, "Toys", False), (3, "Empty", None)],
        "item": [(1, "Red Hammer", Decimal("10.00"), 1, False),
                 (2, "hammer drill", Decimal("25.50"), 1, True),
                 (3, "Мяч", Decimal("4.25"), 2, None),
                 (4, "100%_cotton", None, None, False),
                 (5, "Unsold", Decimal("1.00"), 2, True)],
        "shop_customer": [(1, "Ada"), (2, "Ada"), (3, "O'Neil")],
        "shop_order": [(1, 1, _ts("2024-03-10 11:00:00")), (2, 1, _ts("2024-03-10 11:00:00")),
                       (3, 2, _ts("2024-03-09 00:00:00")), (4, 2, _ts("2024-03-09 12:00:00")),
                       (5, 1, _ts("2024-03-07 00:00:00")), (6, 2, _ts("2024-03-11 08:00:00")),
                       (7, 3, _ts("2024-03-10 09:00:00"))],
        "item__order": [(1, 1, 2), (1, 1, 3), (3, 1, 1), (1, 2, 6), (2, 3, 10), (3, 4, 4),
                        (1, 5, 1), (4, 6, 1)],
    }
    frames = {t: spark.createDataFrame(r, SHOP_SCHEMAS[t]) for t, r in rows.items()}
    return Shop(frames["shop_category"], frames["item"], frames["shop_customer"],
                frames["shop_order"], frames["item__order"])


def ids(df, column="item_id"):
    return sorted(r[column] for r in df.collect())


def pairs(df, key, value):
    return sorted((r[key], r[value]) for r in df.collect())


def test_listings(shop):
    assert sorted(r["item_name"] for r in ops.items_with_category(shop).collect()) == \
        sorted(["Red Hammer", "hammer drill", "Мяч", "Unsold"])
    assert ids(ops.items_in_order(shop, 1)) == [1, 1, 3]
    assert ids(ops.orders_with_item(shop, 1), "order_id") == [1, 1, 2, 5]


def test_windows(shop):
    assert ids(ops.items_last_hour(shop, AS_OF)) == [1, 1, 1, 3, 4]
    assert ids(ops.items_today(shop, AS_OF)) == [1, 1, 1, 3]
    assert ids(ops.items_yesterday(shop, AS_OF)) == [1, 1, 1, 3, 3, 4]
    assert ids(ops.items_yesterday(shop, AS_OF, whole_day=True)) == [2, 3]
    assert ids(ops.category_items_last_hour(shop, 1, AS_OF)) == [1, 1, 1]
    assert ids(ops.category_items_today(shop, 1, AS_OF)) == [1, 1, 1]
    assert ids(ops.category_items_yesterday(shop, 1, AS_OF)) == [1, 1, 1]
    assert ids(ops.category_items_yesterday(shop, 1, AS_OF, whole_day=True)) == [2]


def test_name_search(shop):
    assert ids(ops.items_name_prefix(shop, "hammer")) == [2]
    assert ids(ops.items_name_suffix(shop, "hammer")) == [1, 2]
    assert ids(ops.items_name_suffix(shop, "hammer", anchored=True)) == [1]
    assert ids(ops.items_name_contains(shop, "hammer")) == [1, 2]
    assert ids(ops.items_name_contains(shop, "мяч")) == [3]
    assert ids(ops.items_name_contains(shop, "Hammer")) == []
    assert ids(ops.items_name_contains(shop, "0%_c")) == [4]


def test_counts(shop):
    assert pairs(ops.category_item_counts(shop), "category_id", "item_count") == [(1, 2), (2, 2)]
    assert pairs(ops.category_item_counts(shop, True), "category_id", "item_count") == \
        [(1, 2), (2, 2), (3, 0)]
    assert pairs(ops.order_item_counts(shop), "order_id", "item_count") == \
        [(1, 3), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1)]
    assert pairs(ops.order_item_counts(shop, True), "order_id", "item_count")[-1] == (7, 0)
    assert pairs(ops.item_order_counts(shop), "item_id", "order_count") == \
        [(1, 4), (2, 1), (3, 2), (4, 1)]
    assert pairs(ops.item_order_counts(shop, True), "item_id", "order_count")[-1] == (5, 0)


def test_counts_come_in_order(shop):
    counts = [r["item_count"] for r in ops.order_item_counts(shop, True).collect()]
    assert counts == sorted(counts, reverse=True)
    assert [r["category_id"] for r in ops.category_item_counts(shop, True).collect()] == [1, 2, 3]


def test_values(shop):
    totals = {r["order_id"]: r["total_sum"] for r in ops.order_totals(shop).collect()}
    assert totals == {1: Decimal("54.25"), 2: Decimal("60.00"), 3: Decimal("255.00"),
                      4: Decimal("17.00"), 5: Decimal("10.00"), 6: None}
    created = [r["order_created"] for r in ops.order_totals(shop).collect()]
    assert created == sorted(created, reverse=True)
    lines = sorted((r["item_id"], r["item__order_quantity"], r["total_sum"])
                   for r in ops.order_lines(shop, 1).collect())
    assert lines == [(1, 2, Decimal("20.00")), (1, 3, Decimal("30.00")), (3, 1, Decimal("4.25"))]
    cats = sorted((r["category_id"], r["item_quantity"], r["total_sum"])
                  for r in ops.order_category_totals(shop, 1).collect())
    assert cats == [(1, 5, Decimal("50.00")), (2, 1, Decimal("4.25"))]


def test_order_lines_sum_to_order_totals(shop):
    totals = {r["order_id"]: r["total_sum"] for r in ops.order_totals(shop).collect()}
    for order_id, total in totals.items():
        values = [r["total_sum"] for r in ops.order_lines(shop, order_id).collect()
                  if r["total_sum"] is not None]
        assert (sum(values) if values else None) == total


def test_customers(shop):
    assert ids(ops.category_recent_customers(shop, 1, AS_OF), "customer_id") == [1, 1, 2]
    per = ops.category_recent_customers(shop, 1, AS_OF, per_customer=True).collect()
    assert [(r["customer_id"], r["order_created"]) for r in per] == \
        [(1, _ts("2024-03-10 11:00:00")), (2, _ts("2024-03-09 00:00:00"))]
    names = [r["customer_name"] for r in ops.customers_last_24h(shop, AS_OF).collect()]
    assert names == ["Ada"] * 4
    assert [r["customer_name"] for r in ops.customers_last_24h(shop, AS_OF, True).collect()] == \
        ["Ada", "Ada"]
    assert ids(ops.customers_of_item(shop, 1), "customer_id") == [1, 1, 1, 1]
    assert ids(ops.customers_of_item(shop, 1, per_customer=True), "customer_id") == [1]


def test_derived_tables(shop):
    urls = {r["category_id"]: r["category_download_url"]
            for r in ops.category_image_urls(shop).collect()}
    base = ops.DEFAULT_IMAGE_BASE
    assert urls == {1: base + "1", 2: base + "/2_disabled.jpg", 3: base + "/3_disabled.jpg"}
    full = {r["category_id"]: r["category_download_url"]
            for r in ops.category_image_urls(shop, full_path=True).collect()}
    assert full[1] == base + "/1.jpg"
    flags = pairs(ops.mark_popular_items(shop, 10), "item_id", "item_popular")
    assert [f for _, f in flags] == [True, True, None, False, True]
    reset = pairs(ops.mark_popular_items(shop, 10, reset_others=True), "item_id", "item_popular")
    assert [f for _, f in reset] == [True, False, False, False, False]
    enabled = pairs(ops.enable_categories(shop, [2]), "category_id", "category_enabled")
    assert [f for _, f in enabled] == [False, True, False]
    assert [f for _, f in pairs(ops.enable_categories(shop, []), "category_id",
                                "category_enabled")] == [False] * 3
    with_null = pairs(ops.enable_categories(shop, [2, None]), "category_id", "category_enabled")
    assert [f for _, f in with_null] == [None, True, None]


def test_rewrites_are_idempotent(shop):
    once = ops.mark_popular_items(shop, 10)
    again = ops.mark_popular_items(Shop(shop.category, once, shop.customer, shop.order,
                                        shop.lines), 10)
    assert sorted(once.collect()) == sorted(again.collect())


def test_enable_categories_from_a_table(spark, shop):
    ids = spark.createDataFrame([(2,), (2,), (9,)], "category_id bigint")
    flags = pairs(ops.enable_categories(shop, ids), "category_id", "category_enabled")
    assert [f for _, f in flags] == [False, True, False]
    with_null = ids.unionByName(spark.createDataFrame([(None,)], "category_id bigint"))
    flags = pairs(ops.enable_categories(shop, with_null), "category_id", "category_enabled")
    assert [f for _, f in flags] == [None, True, None]
    flags = pairs(ops.enable_categories(shop, with_null, null_as_false=True), "category_id",
                  "category_enabled")
    assert [f for _, f in flags] == [False, True, False]
