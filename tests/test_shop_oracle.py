"""Each shop report against the same report in SQL, on the usual and the odd tables."""

from __future__ import annotations

import pytest

from relframe.plans import shop as plans

from oracle import assert_same_bag

CASES = [
    (plans.items_with_category, plans.ITEMS_WITH_CATEGORY_SQL),
    (plans.items_in_order, plans.ITEMS_IN_ORDER_SQL),
    (plans.orders_with_item, plans.ORDERS_WITH_ITEM_SQL),
    (plans.items_last_hour, plans.ITEMS_LAST_HOUR_SQL),
    (plans.items_today, plans.ITEMS_TODAY_SQL),
    (plans.items_yesterday, plans.ITEMS_YESTERDAY_SQL),
    (plans.items_yesterday_whole_day, plans.ITEMS_YESTERDAY_WHOLE_DAY_SQL),
    (plans.category_items_last_hour, plans.CATEGORY_ITEMS_LAST_HOUR_SQL),
    (plans.category_items_today, plans.CATEGORY_ITEMS_TODAY_SQL),
    (plans.category_items_yesterday, plans.CATEGORY_ITEMS_YESTERDAY_SQL),
    (plans.category_items_yesterday_whole_day, plans.CATEGORY_ITEMS_YESTERDAY_WHOLE_DAY_SQL),
    (plans.items_name_prefix, plans.ITEMS_NAME_PREFIX_SQL),
    (plans.items_name_suffix, plans.ITEMS_NAME_SUFFIX_SQL),
    (plans.items_name_suffix_anchored, plans.ITEMS_NAME_SUFFIX_ANCHORED_SQL),
    (plans.items_name_contains, plans.ITEMS_NAME_CONTAINS_SQL),
    (plans.category_item_counts, plans.CATEGORY_ITEM_COUNTS_SQL),
    (plans.category_item_counts_include_empty, plans.CATEGORY_ITEM_COUNTS_INCLUDE_EMPTY_SQL),
    (plans.order_item_counts, plans.ORDER_ITEM_COUNTS_SQL),
    (plans.order_item_counts_include_empty, plans.ORDER_ITEM_COUNTS_INCLUDE_EMPTY_SQL),
    (plans.item_order_counts, plans.ITEM_ORDER_COUNTS_SQL),
    (plans.item_order_counts_include_empty, plans.ITEM_ORDER_COUNTS_INCLUDE_EMPTY_SQL),
    (plans.order_totals, plans.ORDER_TOTALS_SQL),
    (plans.order_lines, plans.ORDER_LINES_SQL),
    (plans.order_category_totals, plans.ORDER_CATEGORY_TOTALS_SQL),
    (plans.category_recent_customers, plans.CATEGORY_RECENT_CUSTOMERS_SQL),
    (plans.category_recent_customers_per_customer,
     plans.CATEGORY_RECENT_CUSTOMERS_PER_CUSTOMER_SQL),
    (plans.customers_last_24h, plans.CUSTOMERS_LAST_24H_SQL),
    (plans.customers_last_24h_per_customer, plans.CUSTOMERS_LAST_24H_PER_CUSTOMER_SQL),
    (plans.customers_of_item, plans.CUSTOMERS_OF_ITEM_SQL),
    (plans.customers_of_item_per_customer, plans.CUSTOMERS_OF_ITEM_PER_CUSTOMER_SQL),
    (plans.category_image_urls, plans.CATEGORY_IMAGE_URLS_SQL),
    (plans.category_image_urls_full_path, plans.CATEGORY_IMAGE_URLS_FULL_PATH_SQL),
    (plans.mark_popular_items, plans.MARK_POPULAR_ITEMS_SQL),
    (plans.mark_popular_items_reset_others, plans.MARK_POPULAR_ITEMS_RESET_OTHERS_SQL),
    (plans.enable_categories, plans.ENABLE_CATEGORIES_SQL),
    (plans.customer_spend, plans.CUSTOMER_SPEND_SQL),
    (plans.category_sales, plans.CATEGORY_SALES_SQL),
    (plans.daily_order_totals, plans.DAILY_ORDER_TOTALS_SQL),
    (plans.category_activity_windows, plans.CATEGORY_ACTIVITY_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same_bag(query(spark, root), root, sql)
