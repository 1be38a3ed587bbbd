"""Sort order of the ordered reports, and sums that must agree across reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from relframe.operators import shop as ops
from relframe.plans import shop as plans
from relframe.sources import Shop


def _non_increasing(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def test_ordered_reports_come_in_order(spark, sf001):
    shop = Shop.load(spark, sf001)
    assert _non_increasing([r["order_count"] for r in ops.item_order_counts(shop, True).collect()])
    assert _non_increasing([r["item_count"] for r in ops.order_item_counts(shop).collect()])
    ids = [r["category_id"] for r in ops.category_item_counts(shop, True).collect()]
    assert ids == sorted(ids)
    created = [r["order_created"] for r in ops.order_totals(shop).collect()]
    nulls = [c is None for c in created]
    assert nulls == sorted(nulls, reverse=True)
    assert _non_increasing([c for c in created if c is not None])
    for per_customer in (False, True):
        rows = ops.category_recent_customers(shop, plans.CATEGORY_ID, plans.AS_OF,
                                             per_customer).collect()
        keys = [r["customer_id"] for r in rows]
        assert keys == sorted(keys) and keys


def test_names_come_in_customer_order(spark, sf001):
    shop = Shop.load(spark, sf001)
    names = [r["customer_name"] for r in ops.customers_last_24h(shop, plans.AS_OF, True).collect()]
    expected = (ops.customers_last_24h(shop, plans.AS_OF, True).count(), names)
    by_id = (shop.order.where(F.col("order_created") >= F.lit("2024-03-30 20:00:00").cast("timestamp_ntz"))
             .join(shop.lines.join(shop.item.select("item_id"), "item_id").select("order_id"),
                   "order_id", "left_semi")
             .join(shop.customer, "customer_id").select("customer_id", "customer_name").distinct()
             .orderBy("customer_id").collect())
    assert expected == (len(by_id), [r["customer_name"] for r in by_id])


def test_category_totals_sum_to_the_order_total(spark, sf001):
    shop = Shop.load(spark, sf001)
    known = shop.item.join(shop.category.select("category_id"), "category_id").select("item_id")
    bad_orders = shop.lines.join(known, "item_id", "left_anti").select("order_id")
    clean = shop.order.join(bad_orders, "order_id", "left_anti")
    order_id = clean.join(shop.lines.select("order_id"), "order_id", "left_semi").orderBy(
        "order_id").first()["order_id"]
    total = ops.order_totals(shop).where(F.col("order_id") == order_id).first()["total_sum"]
    parts = [r["total_sum"] for r in ops.order_category_totals(shop, order_id).collect()
             if r["total_sum"] is not None]
    assert (sum(parts) if parts else None) == total


def test_category_sales_sum_to_the_order_category_totals(spark, sf0001):
    shop = Shop.load(spark, sf0001)
    orders = [r["order_id"] for r in
              shop.lines.select("order_id").distinct().orderBy("order_id").limit(15).collect()]
    lines = shop.lines.where(F.col("order_id").isin(orders))
    some = Shop(shop.category, shop.item, shop.customer, shop.order, lines)
    sales = {r["category_id"]: r["total_sum"] for r in ops.category_sales(some).collect()}
    per_order = {}
    for order_id in orders:
        for r in ops.order_category_totals(shop, order_id).collect():
            if r["total_sum"] is not None:
                per_order[r["category_id"]] = per_order.get(r["category_id"], 0) + r["total_sum"]
    assert {k: v for k, v in sales.items() if v is not None} == per_order
