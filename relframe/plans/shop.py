"""Ready-to-run shop reports: each reads the shop tables under ``root`` and returns a
DataFrame.

The parameters below are the defaults these jobs run with; every operator in
:mod:`relframe.operators.shop` also takes them as arguments.  Beside each job is the
same report written as plain SQL over views named like the tables, used to check
the Spark plan against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import shop as ops
from ..sources import Shop

# Default parameters: an as-of time near the end of the order history, one
# order, one item (the best seller in the usual data), one category, name patterns,
# a units threshold and a list of categories to enable.
AS_OF = "2024-03-31 20:00:00"
ORDER_ID = 101
ITEM_ID = 22
CATEGORY_ID = 4
PREFIX, SUFFIX, CONTAINS = "fen", "ol", "vel"
POPULAR_THRESHOLD = 10
APPROX_POPULAR_THRESHOLD = 500
ENABLED_IDS = [1, 2, 3]
IMAGE_BASE = ops.DEFAULT_IMAGE_BASE


def _shop(spark: SparkSession, root: str) -> Shop:
    return Shop.load(spark, root)


def items_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Every item's name with its category's title."""
    return ops.items_with_category(_shop(spark, root))


def items_in_order(spark: SparkSession, root: str, order_id: int = ORDER_ID) -> DataFrame:
    """Items on every line of one order."""
    return ops.items_in_order(_shop(spark, root), order_id)


def orders_with_item(spark: SparkSession, root: str, item_id: int = ITEM_ID) -> DataFrame:
    """Orders on every line holding one item."""
    return ops.orders_with_item(_shop(spark, root), item_id)


def items_last_hour(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Items on lines of orders created one hour before ``as_of`` or later (no upper bound)."""
    return ops.items_last_hour(_shop(spark, root), as_of)


def items_today(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Items on lines of orders created on ``as_of``'s calendar date."""
    return ops.items_today(_shop(spark, root), as_of)


def items_yesterday(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Items on lines of orders created strictly after yesterday's midnight, today included."""
    return ops.items_yesterday(_shop(spark, root), as_of)


def items_yesterday_whole_day(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Items on lines of orders created during the whole previous calendar day."""
    return ops.items_yesterday(_shop(spark, root), as_of, whole_day=True)


def category_items_last_hour(spark: SparkSession, root: str, category_id: int = CATEGORY_ID,
                             as_of=AS_OF) -> DataFrame:
    """As ``items_last_hour``, for items of one category."""
    return ops.category_items_last_hour(_shop(spark, root), category_id, as_of)


def category_items_today(spark: SparkSession, root: str, category_id: int = CATEGORY_ID,
                         as_of=AS_OF) -> DataFrame:
    """As ``items_today``, for items of one category."""
    return ops.category_items_today(_shop(spark, root), category_id, as_of)


def category_items_yesterday(spark: SparkSession, root: str, category_id: int = CATEGORY_ID,
                             as_of=AS_OF) -> DataFrame:
    """As ``items_yesterday``, for items of one category."""
    return ops.category_items_yesterday(_shop(spark, root), category_id, as_of)


def category_items_yesterday_whole_day(spark: SparkSession, root: str,
                                       category_id: int = CATEGORY_ID, as_of=AS_OF) -> DataFrame:
    """As ``items_yesterday_whole_day``, for items of one category."""
    return ops.category_items_yesterday(_shop(spark, root), category_id, as_of, whole_day=True)


def items_name_prefix(spark: SparkSession, root: str, text: str = PREFIX) -> DataFrame:
    """Items whose lower-cased name starts with the pattern."""
    return ops.items_name_prefix(_shop(spark, root), text)


def items_name_suffix(spark: SparkSession, root: str, text: str = SUFFIX) -> DataFrame:
    """Suffix search in its classic form: the pattern anywhere in the lower-cased name."""
    return ops.items_name_suffix(_shop(spark, root), text)


def items_name_suffix_anchored(spark: SparkSession, root: str, text: str = SUFFIX) -> DataFrame:
    """Items whose lower-cased name ends with the pattern."""
    return ops.items_name_suffix(_shop(spark, root), text, anchored=True)


def items_name_contains(spark: SparkSession, root: str, text: str = CONTAINS) -> DataFrame:
    """Items whose lower-cased name contains the pattern."""
    return ops.items_name_contains(_shop(spark, root), text)


def category_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items per category, for categories that have items, by category id."""
    return ops.category_item_counts(_shop(spark, root))


def category_item_counts_include_empty(spark: SparkSession, root: str) -> DataFrame:
    """Items per category, every category, 0 for empty ones."""
    return ops.category_item_counts(_shop(spark, root), include_empty=True)


def order_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per order, for orders that have lines, largest first."""
    return ops.order_item_counts(_shop(spark, root))


def order_item_counts_include_empty(spark: SparkSession, root: str) -> DataFrame:
    """Lines per order, every order, 0 for empty ones, largest first."""
    return ops.order_item_counts(_shop(spark, root), include_empty=True)


def item_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order lines per item, for items that sold, largest first."""
    return ops.item_order_counts(_shop(spark, root))


def item_order_counts_include_empty(spark: SparkSession, root: str) -> DataFrame:
    """Order lines per item, every item, 0 for unsold ones, largest first."""
    return ops.item_order_counts(_shop(spark, root), include_empty=True)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total value of each order at current prices, newest first."""
    return ops.order_totals(_shop(spark, root))


def order_lines(spark: SparkSession, root: str, order_id: int = ORDER_ID) -> DataFrame:
    """Each line of one order with its item, price, quantity and exact line value."""
    return ops.order_lines(_shop(spark, root), order_id)


def order_category_totals(spark: SparkSession, root: str, order_id: int = ORDER_ID) -> DataFrame:
    """Units and value of one order per shop category."""
    return ops.order_category_totals(_shop(spark, root), order_id)


def category_recent_customers(spark: SparkSession, root: str, category_id: int = CATEGORY_ID,
                              as_of=AS_OF) -> DataFrame:
    """Customers with an order of the category after midnight three days back, per order."""
    return ops.category_recent_customers(_shop(spark, root), category_id, as_of)


def category_recent_customers_per_customer(spark: SparkSession, root: str,
                                           category_id: int = CATEGORY_ID,
                                           as_of=AS_OF) -> DataFrame:
    """As ``category_recent_customers``, once per customer with the latest order time."""
    return ops.category_recent_customers(_shop(spark, root), category_id, as_of, per_customer=True)


def customers_last_24h(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Names of customers with orders from the last 24 hours on, per order, by customer id."""
    return ops.customers_last_24h(_shop(spark, root), as_of)


def customers_last_24h_per_customer(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """As ``customers_last_24h``, once per customer with the latest order time."""
    return ops.customers_last_24h(_shop(spark, root), as_of, per_customer=True)


def customers_of_item(spark: SparkSession, root: str, item_id: int = ITEM_ID) -> DataFrame:
    """The customer of every line holding one item."""
    return ops.customers_of_item(_shop(spark, root), item_id)


def customers_of_item_per_customer(spark: SparkSession, root: str,
                                   item_id: int = ITEM_ID) -> DataFrame:
    """The distinct customers who ordered one item."""
    return ops.customers_of_item(_shop(spark, root), item_id, per_customer=True)


def category_image_urls(spark: SparkSession, root: str, base: str = IMAGE_BASE) -> DataFrame:
    """Image address per category in its classic form (no slash or suffix when enabled)."""
    return ops.category_image_urls(_shop(spark, root), base)


def category_image_urls_full_path(spark: SparkSession, root: str,
                                  base: str = IMAGE_BASE) -> DataFrame:
    """Image address per category: ``base/<id>.jpg`` or ``base/<id>_disabled.jpg``."""
    return ops.category_image_urls(_shop(spark, root), base, full_path=True)


def mark_popular_items(spark: SparkSession, root: str,
                       threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Items with the flag set TRUE where units sold exceed the threshold, others kept."""
    return ops.mark_popular_items(_shop(spark, root), threshold)


def mark_popular_items_reset_others(spark: SparkSession, root: str,
                                    threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Items flagged TRUE exactly where units sold exceed the threshold."""
    return ops.mark_popular_items(_shop(spark, root), threshold, reset_others=True)


def enable_categories(spark: SparkSession, root: str, ids=tuple(ENABLED_IDS)) -> DataFrame:
    """Categories with the flag set to membership in the id list."""
    return ops.enable_categories(_shop(spark, root), list(ids))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Valued orders and total spend per customer at current prices."""
    return ops.customer_spend(_shop(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and value sold per shop category over all order lines."""
    return ops.category_sales(_shop(spark, root))


def daily_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, units and value per calendar day of order creation."""
    return ops.daily_order_totals(_shop(spark, root))


def category_activity_windows(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per category, its lines in the last hour, today and since yesterday's midnight."""
    return ops.category_activity_windows(_shop(spark, root), as_of)


def approx_item_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per item (counted exactly)."""
    return ops.approx_item_buyers(_shop(spark, root))


def approx_category_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per item category."""
    return ops.approx_category_buyers(_shop(spark, root))


def approx_popular_items(spark: SparkSession, root: str,
                         threshold: int = APPROX_POPULAR_THRESHOLD) -> DataFrame:
    """Items whose units sold exceed the threshold, with their unit totals."""
    return ops.approx_popular_items(_shop(spark, root), threshold)


# -- the same reports in SQL --------------------------------------------------------

_TS = f"TIMESTAMP '{AS_OF}'"
_MIDNIGHT = f"CAST(CAST({_TS} AS DATE) AS TIMESTAMP)"
_MIDNIGHT_BEFORE = f"CAST(CAST({_TS} AS DATE) - 1 AS TIMESTAMP)"
_MIDNIGHT_3_BEFORE = f"CAST(CAST({_TS} AS DATE) - 3 AS TIMESTAMP)"
_LINE_ITEMS = ("FROM item__order l JOIN shop_order o ON l.order_id = o.order_id "
               "JOIN item i ON l.item_id = i.item_id")
_ORDER_VALUE = ("SELECT l.order_id, SUM(l.item__order_quantity * i.item_price) AS total_sum "
                "FROM item__order l JOIN item i ON l.item_id = i.item_id GROUP BY l.order_id")

ITEMS_WITH_CATEGORY_SQL = """
SELECT i.item_name, c.category_title
FROM item i JOIN shop_category c ON i.category_id = c.category_id"""

ITEMS_IN_ORDER_SQL = f"""
SELECT i.* FROM item__order l JOIN item i ON l.item_id = i.item_id
WHERE l.order_id = {ORDER_ID}"""

ORDERS_WITH_ITEM_SQL = f"""
SELECT o.* FROM item__order l JOIN shop_order o ON l.order_id = o.order_id
WHERE l.item_id = {ITEM_ID}"""

ITEMS_LAST_HOUR_SQL = f"SELECT i.* {_LINE_ITEMS} WHERE o.order_created >= {_TS} - INTERVAL 1 HOUR"
ITEMS_TODAY_SQL = f"SELECT i.* {_LINE_ITEMS} WHERE CAST(o.order_created AS DATE) = CAST({_TS} AS DATE)"
ITEMS_YESTERDAY_SQL = f"SELECT i.* {_LINE_ITEMS} WHERE o.order_created > {_MIDNIGHT_BEFORE}"
ITEMS_YESTERDAY_WHOLE_DAY_SQL = (f"SELECT i.* {_LINE_ITEMS} WHERE o.order_created >= "
                                 f"{_MIDNIGHT_BEFORE} AND o.order_created < {_MIDNIGHT}")
_IN_CATEGORY = f" AND i.category_id = {CATEGORY_ID}"
CATEGORY_ITEMS_LAST_HOUR_SQL = ITEMS_LAST_HOUR_SQL + _IN_CATEGORY
CATEGORY_ITEMS_TODAY_SQL = ITEMS_TODAY_SQL + _IN_CATEGORY
CATEGORY_ITEMS_YESTERDAY_SQL = ITEMS_YESTERDAY_SQL + _IN_CATEGORY
CATEGORY_ITEMS_YESTERDAY_WHOLE_DAY_SQL = ITEMS_YESTERDAY_WHOLE_DAY_SQL + _IN_CATEGORY

ITEMS_NAME_PREFIX_SQL = f"SELECT * FROM item WHERE lower(item_name) LIKE '{PREFIX}%'"
ITEMS_NAME_SUFFIX_SQL = f"SELECT * FROM item WHERE lower(item_name) LIKE '%{SUFFIX}%'"
ITEMS_NAME_SUFFIX_ANCHORED_SQL = f"SELECT * FROM item WHERE lower(item_name) LIKE '%{SUFFIX}'"
ITEMS_NAME_CONTAINS_SQL = f"SELECT * FROM item WHERE lower(item_name) LIKE '%{CONTAINS}%'"

CATEGORY_ITEM_COUNTS_SQL = """
SELECT c.*, n.item_count
FROM shop_category c
JOIN (SELECT category_id, COUNT(*) AS item_count FROM item GROUP BY category_id) n
  ON c.category_id = n.category_id
ORDER BY c.category_id"""

CATEGORY_ITEM_COUNTS_INCLUDE_EMPTY_SQL = """
SELECT c.*, CAST(COALESCE(n.item_count, 0) AS BIGINT) AS item_count
FROM shop_category c
LEFT JOIN (SELECT category_id, COUNT(*) AS item_count FROM item GROUP BY category_id) n
  ON c.category_id = n.category_id
ORDER BY c.category_id"""

ORDER_ITEM_COUNTS_SQL = """
SELECT o.*, n.item_count
FROM shop_order o
JOIN (SELECT order_id, COUNT(*) AS item_count FROM item__order GROUP BY order_id) n
  ON o.order_id = n.order_id
ORDER BY n.item_count DESC"""

ORDER_ITEM_COUNTS_INCLUDE_EMPTY_SQL = """
SELECT o.*, CAST(COALESCE(n.item_count, 0) AS BIGINT) AS item_count
FROM shop_order o
LEFT JOIN (SELECT order_id, COUNT(*) AS item_count FROM item__order GROUP BY order_id) n
  ON o.order_id = n.order_id
ORDER BY item_count DESC"""

ITEM_ORDER_COUNTS_SQL = """
SELECT i.*, n.order_count
FROM item i
JOIN (SELECT item_id, COUNT(*) AS order_count FROM item__order GROUP BY item_id) n
  ON i.item_id = n.item_id
ORDER BY n.order_count DESC"""

ITEM_ORDER_COUNTS_INCLUDE_EMPTY_SQL = """
SELECT i.*, CAST(COALESCE(n.order_count, 0) AS BIGINT) AS order_count
FROM item i
LEFT JOIN (SELECT item_id, COUNT(*) AS order_count FROM item__order GROUP BY item_id) n
  ON i.item_id = n.item_id
ORDER BY order_count DESC"""

ORDER_TOTALS_SQL = f"""
SELECT o.*, CAST(t.total_sum AS DECIMAL(33, 2)) AS total_sum
FROM shop_order o JOIN ({_ORDER_VALUE}) t ON o.order_id = t.order_id
ORDER BY o.order_created DESC NULLS FIRST"""

ORDER_LINES_SQL = f"""
SELECT i.item_id, i.item_name, i.item_price, l.item__order_quantity,
       CAST(l.item__order_quantity * i.item_price AS DECIMAL(23, 2)) AS total_sum
FROM item__order l JOIN item i ON l.item_id = i.item_id
WHERE l.order_id = {ORDER_ID}"""

_CATEGORY_TOTALS = """
SELECT c.category_id, c.category_title,
       CAST(SUM(l.item__order_quantity) AS BIGINT) AS item_quantity,
       CAST(SUM(l.item__order_quantity * i.item_price) AS DECIMAL(33, 2)) AS total_sum
FROM item__order l JOIN item i ON l.item_id = i.item_id
JOIN shop_category c ON i.category_id = c.category_id
{where}GROUP BY c.category_id, c.category_title"""
ORDER_CATEGORY_TOTALS_SQL = _CATEGORY_TOTALS.format(where=f"WHERE l.order_id = {ORDER_ID}\n")
CATEGORY_SALES_SQL = _CATEGORY_TOTALS.format(where="")

_RECENT_CATEGORY_ORDERS = f"""
FROM shop_order o JOIN shop_customer cu ON o.customer_id = cu.customer_id
WHERE o.order_created > {_MIDNIGHT_3_BEFORE}
  AND EXISTS (SELECT 1 FROM item__order l JOIN item i ON l.item_id = i.item_id
              WHERE l.order_id = o.order_id AND i.category_id = {CATEGORY_ID})"""

CATEGORY_RECENT_CUSTOMERS_SQL = (f"SELECT cu.*, o.order_created {_RECENT_CATEGORY_ORDERS}\n"
                                 "ORDER BY cu.customer_id")
CATEGORY_RECENT_CUSTOMERS_PER_CUSTOMER_SQL = (
    f"SELECT cu.customer_id, cu.customer_name, MAX(o.order_created) AS order_created "
    f"{_RECENT_CATEGORY_ORDERS}\nGROUP BY cu.customer_id, cu.customer_name ORDER BY cu.customer_id")

_LAST_24H_ORDERS = f"""
FROM shop_order o JOIN shop_customer cu ON o.customer_id = cu.customer_id
WHERE o.order_created >= {_TS} - INTERVAL 24 HOUR
  AND EXISTS (SELECT 1 FROM item__order l JOIN item i ON l.item_id = i.item_id
              WHERE l.order_id = o.order_id)"""

CUSTOMERS_LAST_24H_SQL = (f"SELECT cu.customer_name, o.order_created {_LAST_24H_ORDERS}\n"
                          "ORDER BY cu.customer_id")
CUSTOMERS_LAST_24H_PER_CUSTOMER_SQL = f"""
SELECT customer_name, order_created FROM (
  SELECT cu.customer_id, cu.customer_name, MAX(o.order_created) AS order_created
  {_LAST_24H_ORDERS}
  GROUP BY cu.customer_id, cu.customer_name)
ORDER BY customer_id"""

CUSTOMERS_OF_ITEM_SQL = f"""
SELECT cu.* FROM item__order l JOIN shop_order o ON l.order_id = o.order_id
JOIN shop_customer cu ON o.customer_id = cu.customer_id
WHERE l.item_id = {ITEM_ID}"""

CUSTOMERS_OF_ITEM_PER_CUSTOMER_SQL = f"""
SELECT cu.* FROM shop_customer cu
WHERE cu.customer_id IN (SELECT o.customer_id FROM shop_order o
                         JOIN item__order l ON l.order_id = o.order_id
                         WHERE l.item_id = {ITEM_ID})"""

CATEGORY_IMAGE_URLS_SQL = f"""
SELECT c.*, CASE WHEN c.category_enabled THEN '{IMAGE_BASE}' || CAST(c.category_id AS VARCHAR)
                 ELSE '{IMAGE_BASE}/' || CAST(c.category_id AS VARCHAR) || '_disabled.jpg'
            END AS category_download_url
FROM shop_category c"""

CATEGORY_IMAGE_URLS_FULL_PATH_SQL = f"""
SELECT c.*, '{IMAGE_BASE}/' || CAST(c.category_id AS VARCHAR)
            || CASE WHEN c.category_enabled THEN '.jpg' ELSE '_disabled.jpg' END
            AS category_download_url
FROM shop_category c"""

_UNITS = "SELECT item_id, SUM(item__order_quantity) AS units FROM item__order GROUP BY item_id"
MARK_POPULAR_ITEMS_SQL = f"""
SELECT i.item_id, i.item_name, i.item_price, i.category_id,
       CASE WHEN u.units > {POPULAR_THRESHOLD} THEN TRUE ELSE i.item_popular END AS item_popular,
       i.item_sku
FROM item i LEFT JOIN ({_UNITS}) u ON i.item_id = u.item_id"""

MARK_POPULAR_ITEMS_RESET_OTHERS_SQL = f"""
SELECT i.item_id, i.item_name, i.item_price, i.category_id,
       COALESCE(u.units > {POPULAR_THRESHOLD}, FALSE) AS item_popular, i.item_sku
FROM item i LEFT JOIN ({_UNITS}) u ON i.item_id = u.item_id"""

ENABLE_CATEGORIES_SQL = f"""
SELECT category_id, category_title,
       category_id IN ({', '.join(str(i) for i in ENABLED_IDS)}) AS category_enabled
FROM shop_category"""

CUSTOMER_SPEND_SQL = f"""
SELECT cu.customer_id, cu.customer_name, COUNT(*) AS orders,
       CAST(SUM(t.total_sum) AS DECIMAL(38, 2)) AS total_sum
FROM shop_order o JOIN ({_ORDER_VALUE}) t ON o.order_id = t.order_id
JOIN shop_customer cu ON o.customer_id = cu.customer_id
GROUP BY cu.customer_id, cu.customer_name"""

DAILY_ORDER_TOTALS_SQL = f"""
SELECT CAST(o.order_created AS DATE) AS day, COUNT(DISTINCT o.order_id) AS orders,
       COUNT(*) AS lines, CAST(SUM(l.item__order_quantity) AS BIGINT) AS units,
       CAST(SUM(l.item__order_quantity * i.item_price) AS DECIMAL(33, 2)) AS total_sum
{_LINE_ITEMS}
WHERE o.order_created IS NOT NULL
GROUP BY CAST(o.order_created AS DATE)"""

CATEGORY_ACTIVITY_WINDOWS_SQL = f"""
SELECT c.category_id,
       CAST(COUNT(CASE WHEN x.order_created >= {_TS} - INTERVAL 1 HOUR THEN 1 END) AS BIGINT)
         AS lines_last_hour,
       CAST(COUNT(CASE WHEN CAST(x.order_created AS DATE) = CAST({_TS} AS DATE) THEN 1 END)
         AS BIGINT) AS lines_today,
       CAST(COUNT(CASE WHEN x.order_created > {_MIDNIGHT_BEFORE} THEN 1 END) AS BIGINT)
         AS lines_since_yesterday
FROM shop_category c
LEFT JOIN (SELECT i.category_id, o.order_created {_LINE_ITEMS}) x
  ON x.category_id = c.category_id
GROUP BY c.category_id"""
