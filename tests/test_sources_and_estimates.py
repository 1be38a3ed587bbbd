"""Write guards, round trips, estimates within their bounds, and plan shape."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from relframe.operators import shop as ops
from relframe.plans import jobs
from relframe.plans import shop as plans
from relframe.sources import Shop, scan_table, write_and_read_back, write_table

from oracle import rows_of, sql_rows


def test_write_refuses_the_location_it_reads(spark, sf0001, scratch):
    target = os.path.join(scratch, "post")
    scan_table(spark, sf0001, "post").write.parquet(target)
    df = spark.read.parquet(target)
    before = df.count()
    with pytest.raises(ValueError):
        write_table(df.where("post_id > 0"), target, mode="overwrite")
    assert spark.read.parquet(target).count() == before


def test_round_trip_keeps_nulls_and_empty_strings(spark, scratch):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "comment_id bigint, comment_text string")
    back = write_and_read_back(spark, df, os.path.join(scratch, "c"))
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.schema == df.schema


def test_comment_table_round_trip(spark, sf0001):
    back = jobs.write_comment_table(spark, sf0001)
    assert sorted(rows_of(back), key=str) == sorted(rows_of(scan_table(spark, sf0001, "post_comment")), key=str)


def test_approx_buyers_within_bounds(spark, sf001):
    shop = Shop.load(spark, sf001)
    _, exact = sql_rows(sf001, """
        SELECT l.item_id, COUNT(DISTINCT o.customer_id) FROM item__order l
        JOIN shop_order o ON l.order_id = o.order_id
        WHERE l.item_id IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY l.item_id""")
    truth = dict(exact)
    estimate = {r["item_id"]: r["buyers"] for r in ops.approx_item_buyers(shop).collect()}
    assert set(estimate) == set(truth)
    errors = [abs(estimate[k] - v) / v for k, v in truth.items()]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    _, exact_cat = sql_rows(sf001, """
        SELECT i.category_id, COUNT(DISTINCT o.customer_id) FROM item__order l
        JOIN item i ON l.item_id = i.item_id JOIN shop_order o ON l.order_id = o.order_id
        WHERE i.category_id IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY i.category_id""")
    est_cat = {r["category_id"]: r["buyers"] for r in ops.approx_category_buyers(shop).collect()}
    assert set(est_cat) == {k for k, _ in exact_cat}
    assert all(abs(est_cat[k] - v) / v <= 0.05 for k, v in exact_cat)


def test_popular_items_cover_the_threshold(spark, sf001):
    t = plans.APPROX_POPULAR_THRESHOLD
    _, exact = sql_rows(sf001, "SELECT item_id, SUM(item__order_quantity) FROM item__order "
                               "WHERE item_id IS NOT NULL GROUP BY item_id")
    units = {k: v for k, v in exact if v is not None}
    got = {r["item_id"]: r["units"] for r in plans.approx_popular_items(spark, sf001).collect()}
    assert {k for k, v in units.items() if v > 1.05 * t} <= set(got)
    assert not any(units[k] <= 0.95 * t for k in got)
    assert all(abs(got[k] - units[k]) <= 0.05 * units[k] for k in got)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("query", [plans.order_totals, plans.items_last_hour, plans.category_sales,
                                   plans.customers_last_24h, plans.daily_order_totals,
                                   plans.mark_popular_items, plans.customer_spend])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, query):
    text = _plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = _plan(plans.items_in_order(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,101)" in text
    window = _plan(plans.items_last_hour(spark, sf001))
    assert "GreaterThanOrEqual(order_created," in window
    assert "ReadSchema: struct<order_id:bigint,order_created:timestamp_ntz>" in window
