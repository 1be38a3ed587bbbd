"""Results do not depend on the session time zone: every timestamp here is zone-less."""

from __future__ import annotations

import pytest

from relframe.plans import blog, jobs, shop
from relframe.streaming import shop as shop_streams

from oracle import assert_same_bag

CASES = [
    (shop.items_today, shop.ITEMS_TODAY_SQL),
    (shop.items_yesterday_whole_day, shop.ITEMS_YESTERDAY_WHOLE_DAY_SQL),
    (shop.daily_order_totals, shop.DAILY_ORDER_TOTALS_SQL),
    (blog.audit_times, blog.AUDIT_TIMES_SQL),
    (jobs.assign_post_keys_incrementally, jobs.ASSIGN_POST_KEYS_INCREMENTALLY_SQL),
    (shop_streams.stream_hourly_item_lines, shop_streams.STREAM_HOURLY_ITEM_LINES_SQL),
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_result_in_another_zone(spark, sf0001, far_zone, query, sql):
    assert_same_bag(query(spark, sf0001), sf0001, sql)


def test_replay_days_in_another_zone(spark, sf0001, far_zone, scratch):
    report = jobs.replay_post_saves_daily(spark, sf0001, f"{scratch}/replay")
    from test_replay import python_replay
    expected, _ = python_replay(sf0001)
    got = {r["day"]: (r["saves"], r["inserted"], r["updated"], r["ignored"], r["rejected"])
           for r in report.collect()}
    assert got == expected
