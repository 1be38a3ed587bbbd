"""Prices over time: what an item cost when it was ordered, and what price changes did.

The price history holds one row per price and the time from which it was valid.  A later row
with the same item and time corrects the earlier one.  Finding the price of each order line is
an as-of join: the row with the latest ``valid_from`` not after the order.  It is written as an
equality join on item and calendar month, to which prices are spread over the months in which
they were in force.  So a line meets the prices of its own month only, and the lines of a best
seller are spread over months and can be split further by adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ntz, parse_as_of
from ..session import dealt
from ..sources import Shop
from .serial import high_water_mark, number_rows
from .shop import QTY, TOTAL, order_value_by_order

HISTORY_KEY = "item_price_history_id"


def price_periods(history: DataFrame) -> DataFrame:
    """The history without corrected rows, each with ``valid_to``, the start of the item's next
    price (NULL for its last one)."""
    latest = F.max_by(F.struct(HISTORY_KEY, "price"), HISTORY_KEY)
    # An item's prices stay together, from finding corrected rows to finding the next price.
    rows = dealt(history, history.count(), "item_id").groupBy("item_id", "valid_from").agg(latest.alias("r"))
    next_start = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    return rows.select(F.col(f"r.{HISTORY_KEY}").alias(HISTORY_KEY), "item_id", F.col("r.price").alias("price"),
                       "valid_from", next_start.alias("valid_to"))


def with_price_in_force(events: DataFrame, periods: DataFrame, at: str, last: dt.datetime) -> DataFrame:
    """Add the columns of the price period that holds at the time ``at`` to each event with an
    ``item_id``; events before the item's first price drop out.  No event is after ``last``.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    until = F.least(F.coalesce("valid_to", ntz(last)), ntz(last))
    spread = periods.where(F.col("valid_from") <= ntz(last)).withColumn("_until", until).withColumn(
        "_month", F.explode(F.sequence(month("valid_from"), month("_until"), F.expr("interval 1 month"))))
    joined = events.withColumn("_month", month(at)).join(spread.drop("_until"), ["item_id", "_month"])
    return joined.where((F.col(at) >= F.col("valid_from"))
                        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))).drop("_month")


def lines_with_price(shop: Shop, lines: DataFrame, periods: DataFrame, summed: bool = False) -> DataFrame:
    """Order lines with the time of their order and the columns of the price period then in
    force; lines whose order has no time, or came before the first price, drop out.

    With ``summed``, an order's lines of one item are one line with the sum of their quantities.
    """
    orders = shop.order.where(F.col("order_created").isNotNull()).select("order_id", "order_created")
    last = orders.agg(F.max("order_created")).first()[0] or dt.datetime(1970, 1, 1)
    timed = lines.select("item_id", "order_id", QTY)
    if summed:
        timed = dealt(timed, shop.lines.count(), "order_id").join(orders.hint("shuffle_hash"), "order_id").groupBy(
            "order_id", "item_id", "order_created").agg(F.sum(QTY).alias(QTY))
    else:
        timed = timed.join(orders, "order_id")
    return with_price_in_force(timed, periods, "order_created", last)


def order_value_changes(shop: Shop) -> DataFrame:
    """Orders whose total at current prices differs from that at the prices of their day.

    Both totals are over the lines of which quantity and both prices are known.
    """
    priced = price_periods(shop.prices).where(F.col("price").isNotNull()).join(
        shop.item.where(F.col("item_price").isNotNull()).select("item_id", "item_price"), "item_id")
    lines = shop.lines.where(F.col(QTY).isNotNull() & F.col("item_id").isNotNull())
    valued = lines_with_price(shop, lines, priced)
    return valued.groupBy("order_id", "order_created").agg(
        F.sum(F.col(QTY) * F.col("price")).cast(TOTAL).alias("total_then"),
        F.sum(F.col(QTY) * F.col("item_price")).cast(TOTAL).alias("total_now")).where("total_then != total_now")


def price_period_sales(shop: Shop) -> DataFrame:
    """Orders, units and value that each price brought while it was in force, 0 if none.

    Lines are summed up per order and item first, while each order's lines are together.  Every such
    sum belongs to one price, so orders are counted without moving their keys again.
    """
    periods = price_periods(shop.prices)
    held = lines_with_price(shop, shop.lines.where(F.col("item_id").isNotNull()), periods.drop("price"), summed=True)
    sold = held.groupBy(HISTORY_KEY).agg(F.count(F.lit(1)).alias("orders"), F.sum(QTY).alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return periods.join(sold, HISTORY_KEY, "left").select(
        *periods.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), units.alias("units"),
        (units * F.col("price")).cast(TOTAL).alias("total_sum"))


def prices_on_record(history: DataFrame, as_of) -> DataFrame:
    """``item_id`` and, in the struct ``on_record``, the price in force at ``as_of``."""
    until = history.where(F.col("valid_from") <= ntz(parse_as_of(as_of)))
    return until.groupBy("item_id").agg(
        F.max_by(F.struct("price"), F.struct("valid_from", HISTORY_KEY)).alias("on_record"))


def record_changes(item: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """The history with a row from ``as_of`` on for each item whose price is not on record."""
    known = item.select("item_id", "item_price").join(prices_on_record(history, as_of), "item_id", "left")
    changed = known.where(F.col("on_record").isNull() | ~F.col("on_record.price").eqNullSafe(F.col("item_price")))
    rows = changed.select("item_id", F.col("item_price").alias("price"), ntz(parse_as_of(as_of)).alias("valid_from"))
    keyed = number_rows(rows, ["item_id"], HISTORY_KEY, high_water_mark(history, HISTORY_KEY))
    return history.unionByName(keyed, allowMissingColumns=True)


def put_into_force(item: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """The item table with the prices on record at ``as_of``; items without one keep theirs."""
    known = item.join(prices_on_record(history, as_of), "item_id", "left")
    price = F.when(F.col("on_record").isNotNull(), F.col("on_record.price")).otherwise(F.col("item_price"))
    return known.select(*[price.alias(c) if c == "item_price" else F.col(c) for c in item.columns])


def update_totals(shop: Shop, totals: DataFrame, new_item: DataFrame) -> DataFrame:
    """``totals`` (``order_id``, ``total_sum``) brought up to the prices in ``new_item``.

    Only orders with a line of an item whose price differs are summed up again.
    """
    new_price = new_item.select("item_id", F.col("item_price").alias("new_price"))
    changed = shop.item.select("item_id", "item_price").join(new_price, "item_id").where(
        ~F.col("item_price").eqNullSafe(F.col("new_price"))).select("item_id")
    rows = shop.lines.count()
    held = shop.lines.select("item_id", "order_id").join(changed.hint("shuffle_hash"), "item_id", "left_semi")
    stale = dealt(held.select("order_id"), rows, "order_id").distinct()
    again = order_value_by_order(Shop(item=new_item, lines=shop.lines.join(stale, "order_id", "left_semi")), rows)
    kept = totals.join(stale, "order_id", "left_anti")
    return kept.unionByName(again.join(totals.select("order_id"), "order_id", "left_semi"))
