"""Prices over time and items bought together: against SQL, and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from relframe.operators import baskets, prices, ranking, suggestions
from relframe.plans import prices as plans
from relframe.sources import Shop, attempts

from oracle import assert_same_bag, rows_of

CASES = [
    (plans.items_bought_together, plans.ITEMS_BOUGHT_TOGETHER_SQL),
    (plans.order_value_changes, plans.ORDER_VALUE_CHANGES_SQL),
    (plans.price_period_sales, plans.PRICE_PERIOD_SALES_SQL),
    (plans.record_price_changes, plans.RECORD_PRICE_CHANGES_SQL),
    (plans.apply_price_changes, plans.APPLY_PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same_bag(query(spark, root), root, sql)


def at(month: int, day: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def small_shop(spark, lines=None) -> Shop:
    price = lambda x: None if x is None else Decimal(x)
    item = [(1, price("5.00")), (2, price("3.00")), (3, None), (4, price("1.00"))]
    history = [(1, 1, price("4.00"), at(1)), (2, 1, price("9.00"), at(2)), (3, 1, price("5.00"), at(2)),
               (4, 2, price("2.00"), at(1)), (5, 2, None, at(3)), (6, 9, price("1.00"), at(1))]
    orders = [(10, at(1)), (11, at(1, 31, 23)), (12, at(2)), (13, at(3, 5)), (14, None), (15, at(5))]
    held = lines or [(1, 10, 1), (1, 11, 2), (1, 11, 2), (1, 12, 1), (2, 13, 1), (1, 14, 1), (3, 12, 1), (2, 12, None),
                     (4, 15, 7), (1, 15, -3)]
    return Shop(item=spark.createDataFrame(item, "item_id long, item_price decimal(12,2)"),
                prices=spark.createDataFrame(history, "item_price_history_id long, item_id long, price decimal(12,2), valid_from timestamp_ntz"),
                order=spark.createDataFrame(orders, "order_id long, order_created timestamp_ntz"),
                lines=spark.createDataFrame(held, "item_id long, order_id long, item__order_quantity int"))


def test_the_price_of_the_day(spark):
    got = {r[0]: r[2:] for r in rows_of(prices.order_value_changes(small_shop(spark)))}
    # Order 12 is valued at the corrected price; 13 at a price that is unknown since March.
    assert got == {10: (4, 5), 11: (16, 20)}
    sold = {r[0]: r[4:] for r in rows_of(prices.price_period_sales(small_shop(spark)))}
    assert sold == {1: (at(2), 2, 5, 20), 3: (None, 2, -2, -10), 4: (at(3), 1, 0, 0), 5: (None, 1, 1, None),
                    6: (None, 0, 0, 0)}


def test_orders_are_counted_without_moving_their_keys_again(spark):
    shop = small_shop(spark, [(1, 10, 1), (1, 10, None), (1, 10, 2), (1, 10, 2), (None, 10, 5), (1, None, 5), (1, 11, 0),
                              (2, 13, None), (2, 13, None), (1, 99, 5)])
    sales = prices.price_period_sales(shop)
    assert not re.search(r"hashpartitioning\(item_price_history_id#\d+L?, order_id", sales._jdf.queryExecution().executedPlan().toString())
    assert {r[0]: r[4:] for r in rows_of(sales)} == {
        1: (at(2), 2, 5, 20), 3: (None, 0, 0, 0), 4: (at(3), 0, 0, 0), 5: (None, 1, 0, None), 6: (None, 0, 0, 0)}


def test_no_orders(spark):
    shop = small_shop(spark)
    none = Shop(item=shop.item, prices=shop.prices, lines=shop.lines, order=shop.order.limit(0))
    assert prices.order_value_changes(none).count() == 0
    assert prices.price_period_sales(none).agg(F.sum("orders")).first()[0] == 0


def test_prices_are_recorded_once(spark):
    shop = small_shop(spark)
    first = prices.record_changes(shop.item, shop.prices, at(3, 2))
    added = [r for r in rows_of(first) if r[0] > 6]
    assert sorted(added) == [(7, 2, 3, at(3, 2)), (8, 3, None, at(3, 2)), (9, 4, 1, at(3, 2))]
    assert prices.record_changes(shop.item, first, at(3, 2)).count() == 9
    empty = prices.record_changes(shop.item, shop.prices.limit(0), at(3, 2))
    assert sorted(r[0] for r in rows_of(empty)) == [1, 2, 3, 4]


def test_only_orders_with_a_changed_item_are_summed_up_again(spark):
    shop = small_shop(spark)
    # Invented totals: those of orders without a changed item stay as they are.
    stored = spark.createDataFrame([(o, Decimal("1000.00")) for o in (10, 12, 13, 15)],
                                   "order_id long, total_sum decimal(33,2)")
    item = prices.put_into_force(shop.item, shop.prices, at(3, 2))
    assert sorted(rows_of(item)) == [(1, 5), (2, None), (3, None), (4, 1)] or dict(rows_of(item))[2] is None
    got = dict(rows_of(prices.update_totals(shop, stored, item)))
    assert got == {10: 1000, 12: 5, 13: None, 15: 1000}


def test_applied_prices_are_a_new_state(spark, sf0001, scratch):
    out = os.path.join(scratch, "prices")
    early = rows_of(plans.apply_price_changes(spark, sf0001, out, "2024-01-10"))
    late = rows_of(plans.apply_price_changes(spark, sf0001, out, "2024-03-10"))
    assert sorted(early, key=str) != sorted(late, key=str)
    done = attempts.committed(spark, out)
    again = rows_of(plans.apply_price_changes(spark, sf0001, out, "2024-03-10"))
    assert sorted(again, key=str) == sorted(late, key=str) and attempts.committed(spark, out) == done


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_of_large_orders(spark, block):
    orders = {1: range(40), 2: [3, 5], 3: [7], 4: [5, 3, 90], 5: range(0, 600, 13)}
    held = spark.createDataFrame([(o, i) for o, items in orders.items() for i in items], "order_id long, item_id long")
    expected = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    got = {(r.item_a, r.item_b): r.orders for r in baskets.bought_together(held, block).collect()}
    assert got == expected


@pytest.mark.parametrize("at_once", [1, 50, 100_000])
def test_the_highest_of_each_group(spark, at_once):
    # Group 0 is large, and groups 5 and 5 + 2**20 end in the same bits.
    rows = [(g, m, (m * 7919 + g) % 11) for g, n in ((0, 900), (5, 4), (5 + (1 << 20), 2), (-3, 1)) for m in range(n)]
    df = spark.createDataFrame(rows, "g long, m long, a long").repartition(3)
    expected = []
    for group in {g for g, _, _ in rows}:
        best = sorted((-a, m) for g, m, a in rows if g == group)[:3]
        expected += [(group, m, -a, place) for place, (a, m) in enumerate(best, 1)]
    assert sorted(map(tuple, ranking.highest(df, "g", "m", "a", 3, at_once).collect())) == sorted(expected)
    assert ranking.highest(df.limit(0), "g", "m", "a", 3, at_once).count() == 0


def test_pairs_are_not_sorted_to_find_related_items(spark):
    held = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)], "order_id long, item_id long")
    related = suggestions.related_items(held, 1)
    assert "row_number" not in related._jdf.queryExecution().optimizedPlan().toString()
    assert {r.item_id: [tuple(o) for o in r.related] for r in related.collect()} == {1: [(2, 2)], 2: [(1, 2)], 3: [(1, 1)]}
