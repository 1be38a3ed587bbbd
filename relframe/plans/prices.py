"""Ready-to-run reports and jobs over item prices, and what is ordered together.

Each function reads the shop tables under ``root``.  Jobs write under ``out`` as those in
:mod:`relframe.plans.jobs` do: a finished result is read back as long as the tables and
parameters it was made from stay the same.  The same results in SQL are at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets, prices, suggestions
from ..operators.shop import order_value_by_order
from ..sources import Shop, attempts, write_table
from .jobs import _out, _state
from .shop import AS_OF


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every two items that an order holds together, how many orders hold both."""
    shop = Shop.load(spark, root)
    return baskets.bought_together(baskets.ordered_items(shop), rows=shop.lines.count())


def suggest_items(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten items per customer that others order together with what they have."""
    shop = Shop.load(spark, root)
    return suggestions.suggested_items(baskets.ordered_items(shop), shop.order, shop.customer,
                                       rows=shop.lines.count())


def order_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Orders worth more or less at current prices than at the prices of their day."""
    return prices.order_value_changes(Shop.load(spark, root))


def price_period_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and value that each price brought while it was in force."""
    return prices.price_period_sales(Shop.load(spark, root))


def record_price_changes(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Add current prices that are not on record at ``as_of`` to the price history.

    Writes the new history to a new folder.  Run on its own result with the same ``as_of``, the
    job adds nothing.
    """
    shop, target = Shop.load(spark, root), _out(spark, out, "item_price_history")
    done = attempts.once(
        spark, target, lambda path: write_table(prices.record_changes(shop.item, shop.prices, as_of), path),
        _state(spark, root, ["item", "item_price_history"], as_of=str(as_of)))
    return spark.read.schema(shop.prices.schema).parquet(done)


def apply_price_changes(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF,
                        totals: DataFrame | None = None) -> DataFrame:
    """Put the prices on record at ``as_of`` into force and bring order totals up to date.

    ``totals`` are the stored ``order_id`` and ``total_sum`` at the prices in the item table; if
    none are given, they are summed up first.  Only orders holding an item whose price changes are
    recomputed.  Writes the new ``item`` table and the new ``totals``, which are returned.
    """
    shop, target = Shop.load(spark, root), _out(spark, out, "price_changes")
    stored = totals if totals is not None else order_value_by_order(shop).join(
        shop.order.select("order_id"), "order_id", "left_semi")

    def write(path: str) -> None:
        write_table(prices.put_into_force(shop.item, shop.prices, as_of), f"{path}/item")
        item = spark.read.schema(shop.item.schema).parquet(f"{path}/item")
        write_table(prices.update_totals(shop, stored, item), f"{path}/totals")

    state = _state(spark, root, ["item", "item_price_history", "item__order", "shop_order"], as_of=str(as_of),
                   totals=sorted(totals.inputFiles()) if totals is not None else None)
    return spark.read.parquet(f"{attempts.once(spark, target, write, state)}/totals")


# -- the same results in SQL --------------------------------------------------------

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, item_id FROM item__order
              WHERE item_id IN (SELECT item_id FROM item))
SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS orders
FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id"""

SUGGEST_ITEMS_SQL = f"""
WITH pairs AS ({ITEMS_BOUGHT_TOGETHER_SQL}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY orders DESC, other) AS rank
           FROM (SELECT item_a AS item_id, item_b AS other, orders FROM pairs
                 UNION ALL SELECT item_b, item_a, orders FROM pairs)),
own AS (SELECT DISTINCT o.customer_id, l.item_id FROM shop_order o JOIN item__order l ON o.order_id = l.order_id
        WHERE l.item_id IN (SELECT item_id FROM item) AND o.customer_id IN (SELECT customer_id FROM shop_customer)),
scores AS (SELECT w.customer_id, r.other AS item_id, CAST(SUM(r.orders) AS BIGINT) AS score
           FROM own w JOIN ranked r ON w.item_id = r.item_id AND r.rank <= 10 GROUP BY w.customer_id, r.other)
SELECT customer_id, CAST(position AS INTEGER) AS position, item_id, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, item_id) AS position
  FROM scores s WHERE NOT EXISTS (SELECT 1 FROM own w WHERE w.customer_id = s.customer_id AND w.item_id = s.item_id))
WHERE position <= 10"""

_PERIODS = """periods AS (
  SELECT *, LEAD(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from) AS valid_to
  FROM item_price_history h
  WHERE item_price_history_id = (SELECT MAX(item_price_history_id) FROM item_price_history x
                                 WHERE x.item_id = h.item_id AND x.valid_from = h.valid_from))"""

ORDER_VALUE_CHANGES_SQL = f"""
WITH {_PERIODS}
SELECT o.order_id, o.order_created,
       CAST(SUM(l.item__order_quantity * p.price) AS DECIMAL(33, 2)) AS total_then,
       CAST(SUM(l.item__order_quantity * i.item_price) AS DECIMAL(33, 2)) AS total_now
FROM item__order l JOIN shop_order o ON l.order_id = o.order_id JOIN item i ON l.item_id = i.item_id
JOIN periods p ON p.item_id = l.item_id AND o.order_created >= p.valid_from
              AND (p.valid_to IS NULL OR o.order_created < p.valid_to)
WHERE l.item__order_quantity IS NOT NULL AND i.item_price IS NOT NULL AND p.price IS NOT NULL
GROUP BY o.order_id, o.order_created HAVING total_then <> total_now"""

PRICE_PERIOD_SALES_SQL = f"""
WITH {_PERIODS}
SELECT p.item_price_history_id, p.item_id, p.price, p.valid_from, p.valid_to,
       COUNT(DISTINCT l.order_id) AS orders,
       CAST(COALESCE(SUM(l.item__order_quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.item__order_quantity), 0) * p.price AS DECIMAL(33, 2)) AS total_sum
FROM periods p LEFT JOIN (
  SELECT l.*, o.order_created FROM item__order l JOIN shop_order o ON l.order_id = o.order_id) l
  ON l.item_id = p.item_id AND l.order_created >= p.valid_from
 AND (p.valid_to IS NULL OR l.order_created < p.valid_to)
GROUP BY p.item_price_history_id, p.item_id, p.price, p.valid_from, p.valid_to"""

_ON_RECORD = f"""on_record AS (
  SELECT item_id, price FROM (SELECT *, ROW_NUMBER() OVER (
    PARTITION BY item_id ORDER BY valid_from DESC, item_price_history_id DESC) AS rn
    FROM item_price_history WHERE valid_from <= TIMESTAMP '{AS_OF}') WHERE rn = 1)"""

RECORD_PRICE_CHANGES_SQL = f"""
WITH {_ON_RECORD}
SELECT item_price_history_id, item_id, price, valid_from FROM item_price_history
UNION ALL
SELECT (SELECT COALESCE(MAX(item_price_history_id), 0) FROM item_price_history)
       + ROW_NUMBER() OVER (ORDER BY i.item_id), i.item_id, i.item_price, TIMESTAMP '{AS_OF}'
FROM item i LEFT JOIN on_record r ON i.item_id = r.item_id
WHERE r.item_id IS NULL OR r.price IS DISTINCT FROM i.item_price"""

APPLY_PRICE_CHANGES_SQL = f"""
WITH {_ON_RECORD},
new_item AS (SELECT i.item_id, CASE WHEN r.item_id IS NULL THEN i.item_price ELSE r.price END AS item_price
             FROM item i LEFT JOIN on_record r ON i.item_id = r.item_id)
SELECT l.order_id, CAST(SUM(l.item__order_quantity * i.item_price) AS DECIMAL(33, 2)) AS total_sum
FROM item__order l JOIN new_item i ON l.item_id = i.item_id
WHERE l.order_id IN (SELECT order_id FROM shop_order) GROUP BY l.order_id"""
