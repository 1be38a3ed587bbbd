"""Write jobs against the same results in SQL: the tables they write, read back."""

from __future__ import annotations

import pytest

from relframe.plans import jobs

from oracle import assert_same_bag

CASES = [
    (jobs.scan_post_table, jobs.SCAN_TABLE_SQL),
    (jobs.write_comment_table, jobs.WRITE_TABLE_SQL),
    (jobs.refresh_popular_items, jobs.REFRESH_POPULAR_ITEMS_SQL),
    (jobs.set_enabled_categories, jobs.SET_ENABLED_CATEGORIES_SQL),
    (jobs.apply_post_saves, jobs.APPLY_POST_SAVES_SQL),
    (jobs.assign_post_keys_incrementally, jobs.ASSIGN_POST_KEYS_INCREMENTALLY_SQL),
    (jobs.shop_integrity_report, jobs.SHOP_INTEGRITY_REPORT_SQL),
    (jobs.load_shop_tables, jobs.LOAD_SHOP_TABLES_SQL),
    (jobs.load_blog_tables, jobs.LOAD_BLOG_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_same_bag(job(spark, root), root, sql)
