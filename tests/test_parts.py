"""Tables are dealt out in parts that grow in number, not in size, with their rows."""

from __future__ import annotations

import re

import pytest

from relframe import session
from relframe.operators import baskets, integrity, loading, prices, suggestions
from relframe.operators import shop as ops
from relframe.sources import Shop
from relframe.streaming import shop as streams


@pytest.fixture()
def shop(spark, monkeypatch) -> Shop:
    """100 orders of three lines, in parts of ten lines."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    return Shop(
        item=spark.range(9).selectExpr("id as item_id", "cast(2 as decimal(12,2)) as item_price", "1L as category_id"),
        customer=spark.range(5).selectExpr("id as customer_id", "'c' as customer_name"),
        order=spark.range(100).selectExpr("id as order_id", "id % 5 as customer_id", "timestamp_ntz'2024-01-01' as order_created"),
        lines=spark.range(300).selectExpr("id % 9 as item_id", "id % 100 as order_id", "1 as item__order_quantity"))


def in_parts(df, n: int = 30) -> bool:
    return f", {n}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_streamed_order_totals(shop):
    totals = streams.order_totals(shop.lines, shop.item, shop.order)
    assert in_parts(totals)
    assert {tuple(r) for r in totals.collect()} == {(i, 6) for i in range(100)}


def test_integrity_report(shop):
    keys = integrity.key_findings(shop.order.union(shop.order.limit(1)), "shop_order", "order_id")
    assert in_parts(keys, 11) and [r.rows for r in keys.collect()] == [2]
    orphans = integrity.orphan_findings(shop.lines, "item__order", "order_id", shop.order.where("order_id > 0"), "order_id")
    assert in_parts(orphans) and [(r.value, r.rows) for r in orphans.collect()] == [(0, 3)]


def test_order_totals(shop):
    totals = ops.order_totals(shop)
    assert in_parts(totals)
    assert [(r.order_id, r.total_sum) for r in totals.collect()] == [(i, 6) for i in range(100)]


def test_customer_spend(shop):
    spend = ops.customer_spend(shop)
    assert in_parts(spend)
    assert {(r.customer_id, r.orders, r.total_sum) for r in spend.collect()} == {(i, 20, 120) for i in range(5)}


def test_items_bought_together(shop):
    pairs = baskets.bought_together(baskets.ordered_items(shop), rows=300)
    assert in_parts(pairs)
    # Orders hold items i, i + 1 and i + 2 of the nine, so neighbours meet twice as often.
    counts = {(r.item_a, r.item_b): r.orders for r in pairs.collect()}
    assert sum(counts.values()) == 300 and len(counts) == 18


@pytest.mark.parametrize("orders_per_part", [7, 200_000])
def test_suggested_items(shop, monkeypatch, orders_per_part):
    # Orders and customers that come twice, or have no key, change nothing.
    orders = shop.order.union(shop.order).union(shop.order.selectExpr("order_id", "null", "order_created"))
    customers = shop.customer.union(shop.customer).union(shop.customer.selectExpr("null", "customer_name").limit(1))
    held = baskets.ordered_items(shop).where("order_id < 8")
    monkeypatch.setattr(suggestions, "ORDERS_PER_PART", orders_per_part)
    suggested = suggestions.suggested_items(held, orders, customers, 2, rows=300)
    # Each row looks up two related items, which are added up with all others of the customer.
    plan = suggested._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, part#\d+, 60\)", plan)
    monkeypatch.setattr(suggestions, "ORDERS_PER_PART", 200_000)
    once = suggestions.suggested_items(held, shop.order, shop.customer, 2, rows=300)
    assert suggested.count() > 0 and sorted(suggested.collect()) == sorted(once.collect())


def test_daily_order_totals(shop):
    days = ops.daily_order_totals(shop)
    assert in_parts(days)
    assert [tuple(r)[1:] for r in days.collect()] == [(100, 300, 300, 600)]


def test_updated_totals(shop):
    dearer = shop.item.selectExpr("item_id", "cast(if(item_id = 0, 3, 2) as decimal(12,2)) as item_price")
    totals = prices.update_totals(shop, ops.order_value_by_order(shop), dearer)
    assert in_parts(totals)
    assert sum(r.total_sum for r in totals.collect()) == 600 + 34


def test_recent_customers(shop):
    recent = ops.category_recent_customers(shop, 1, "2024-01-02 00:00:00")
    assert in_parts(recent) and recent.count() == 100


def test_broken_keys(shop):
    broken = loading.broken_keys(shop.lines, None, [("order_id", shop.order.where("order_id > 0"), "order_id")])
    assert in_parts(broken) and [tuple(r) for r in broken.collect()] == [("orphan_order_id", 0)]


def test_category_buyers(shop):
    buyers = ops.approx_category_buyers(shop)
    assert in_parts(buyers) and [tuple(r) for r in buyers.collect()] == [(1, 5.0)]


def test_item_buyers(shop):
    buyers = ops.approx_item_buyers(shop)
    assert in_parts(buyers) and {tuple(r) for r in buyers.collect()} == {(i, 5.0) for i in range(9)}
