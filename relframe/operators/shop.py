"""Order and catalogue reports over the shop tables.

Every function takes a :class:`relframe.sources.Shop` bundle and returns a lazy
DataFrame.  Joins are inner unless stated and repeated order lines are kept, since
the link table ``item__order`` is a bag.  Where a report groups by a parent key it
aggregates the child table first and joins the parent afterwards, which is valid
because parent keys are unique, and keeps the shuffle at one row per key.

Hot keys (one item can hold a large share of all order lines) are handled by
partial aggregation before every shuffle and by adaptive execution, which splits
skewed join partitions or broadcasts a side once its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clock
from ..functions.patterns import lower_like
from ..session import dealt
from ..sources import Shop

QTY = "item__order_quantity"
TOTAL = T.DecimalType(33, 2)
DEFAULT_IMAGE_BASE = "http://img.domain.com/category"


def _line_value() -> Column:
    """Exact value of one line: quantity times the current price (NULL if either is)."""
    return F.col(QTY) * F.col("item_price")


def _item_rows(shop: Shop, lines: DataFrame) -> DataFrame:
    """The item row of each line whose item exists, one output row per line."""
    return lines.select("item_id").join(shop.item, "item_id").select(*shop.item.columns)


def _lines_in_orders(shop: Shop, order_filter: Column) -> DataFrame:
    """Lines whose order exists and passes ``order_filter`` (on ``order_created``)."""
    orders = shop.order.where(order_filter).select("order_id")
    return shop.lines.join(orders, "order_id")


# -- listings -------------------------------------------------------------------------

def items_with_category(shop: Shop) -> DataFrame:
    """Each item's name with its category's title; items without a known category drop out."""
    return (shop.item.select("item_name", "category_id")
            .join(shop.category.select("category_id", "category_title"), "category_id")
            .select("item_name", "category_title"))


def items_in_order(shop: Shop, order_id: int) -> DataFrame:
    """The item of every line of one order."""
    return _item_rows(shop, shop.lines.where(F.col("order_id") == F.lit(order_id)))


def orders_with_item(shop: Shop, item_id: int) -> DataFrame:
    """The order of every line holding one item."""
    lines = shop.lines.where(F.col("item_id") == F.lit(item_id)).select("order_id")
    return lines.join(shop.order, "order_id").select(*shop.order.columns)


# -- time windows ---------------------------------------------------------------------

def _window_items(shop: Shop, order_filter: Column, category_id: int | None) -> DataFrame:
    item = shop.item
    if category_id is not None:
        item = item.where(F.col("category_id") == F.lit(category_id))
    lines = _lines_in_orders(shop, order_filter).select("item_id")
    return lines.join(item, "item_id").select(*shop.item.columns)


def items_last_hour(shop: Shop, as_of, category_id: int | None = None) -> DataFrame:
    """Items on lines of orders created one hour before ``as_of`` or later."""
    return _window_items(shop, clock.last_hour(F.col("order_created"), as_of), category_id)


def items_today(shop: Shop, as_of, category_id: int | None = None) -> DataFrame:
    """Items on lines of orders created on ``as_of``'s calendar date."""
    return _window_items(shop, clock.same_day(F.col("order_created"), as_of), category_id)


def items_yesterday(shop: Shop, as_of, category_id: int | None = None,
                    whole_day: bool = False) -> DataFrame:
    """Items on lines of orders created after yesterday's midnight.

    By default the window is open-ended and excludes midnight itself; with
    ``whole_day`` it is exactly the previous calendar day.
    """
    ts = F.col("order_created")
    window = clock.previous_day(ts, as_of) if whole_day else clock.after_midnight(ts, as_of, 1)
    return _window_items(shop, window, category_id)


def category_items_last_hour(shop: Shop, category_id: int, as_of) -> DataFrame:
    return items_last_hour(shop, as_of, category_id)


def category_items_today(shop: Shop, category_id: int, as_of) -> DataFrame:
    return items_today(shop, as_of, category_id)


def category_items_yesterday(shop: Shop, category_id: int, as_of,
                             whole_day: bool = False) -> DataFrame:
    return items_yesterday(shop, as_of, category_id, whole_day)


# -- name search ----------------------------------------------------------------------

def items_name_prefix(shop: Shop, text: str) -> DataFrame:
    """Items whose lower-cased name matches ``text%``."""
    return shop.item.where(lower_like(F.col("item_name"), text + "%"))


def items_name_suffix(shop: Shop, text: str, anchored: bool = False) -> DataFrame:
    """Suffix search: ``%text`` when ``anchored``, else the classic form, a substring match."""
    pattern = "%" + text if anchored else "%" + text + "%"
    return shop.item.where(lower_like(F.col("item_name"), pattern))


def items_name_contains(shop: Shop, text: str) -> DataFrame:
    """Items whose lower-cased name matches ``%text%``."""
    return shop.item.where(lower_like(F.col("item_name"), "%" + text + "%"))


# -- counts ---------------------------------------------------------------------------

def _with_count(parent: DataFrame, counts: DataFrame, key: str, name: str,
                include_empty: bool) -> DataFrame:
    if include_empty:
        joined = parent.join(counts, key, "left")
        return joined.select(*parent.columns, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
    return parent.join(counts, key).select(*parent.columns, name)


def category_item_counts(shop: Shop, include_empty: bool = False) -> DataFrame:
    """Items per category, by ``category_id`` ascending."""
    counts = (shop.item.where(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("item_count")))
    out = _with_count(shop.category, counts, "category_id", "item_count", include_empty)
    return out.orderBy(F.col("category_id").asc_nulls_last())


def order_item_counts(shop: Shop, include_empty: bool = False) -> DataFrame:
    """Lines per order (not units), largest first."""
    counts = shop.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    out = _with_count(shop.order, counts, "order_id", "item_count", include_empty)
    return out.orderBy(F.col("item_count").desc(), F.col("order_id").asc_nulls_last())


def item_order_counts(shop: Shop, include_empty: bool = False) -> DataFrame:
    """Lines per item (not distinct orders), largest first."""
    counts = (shop.lines.where(F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("order_count")))
    out = _with_count(shop.item, counts, "item_id", "order_count", include_empty)
    return out.orderBy(F.col("order_count").desc(), F.col("item_id").asc_nulls_last())


# -- values ---------------------------------------------------------------------------

def _priced_lines(shop: Shop, rows: int | None = None) -> DataFrame:
    """``order_id``, quantity and price of lines whose item exists, with each order's together.

    Prices are looked up in a hash table of the items, so the lines of a best seller are not
    sorted.  They are dealt out by order before they are summed up: lines that met by item have
    few orders in common, and partial sums would hold nearly a row for each.  ``rows`` is the
    number of lines, if known.
    """
    prices = shop.item.select("item_id", "item_price").hint("shuffle_hash")
    priced = shop.lines.select("item_id", "order_id", QTY).join(prices, "item_id").drop("item_id")
    return dealt(priced, shop.lines.count() if rows is None else rows, "order_id")


def order_value_by_order(shop: Shop, rows: int | None = None) -> DataFrame:
    """``order_id, total_sum`` over lines whose item exists; orders need not exist."""
    return _priced_lines(shop, rows).groupBy("order_id").agg(F.sum(_line_value()).cast(TOTAL).alias("total_sum"))


def order_totals(shop: Shop, ordered: bool = True) -> DataFrame:
    """Total value of each order at current prices, newest first (NULL times first)."""
    out = shop.order.join(order_value_by_order(shop), "order_id").select(
        *shop.order.columns, "total_sum")
    if ordered:
        out = out.orderBy(F.col("order_created").desc_nulls_first(), F.col("order_id"))
    return out


def order_lines(shop: Shop, order_id: int) -> DataFrame:
    """Each line of one order with its item, price, quantity and exact line value."""
    lines = shop.lines.where(F.col("order_id") == F.lit(order_id)).select("item_id", QTY)
    return (lines.join(shop.item.select("item_id", "item_name", "item_price"), "item_id")
            .select("item_id", "item_name", "item_price", QTY,
                    _line_value().alias("total_sum")))


def _category_totals(shop: Shop, lines: DataFrame) -> DataFrame:
    """Units and value per known category over ``lines``.

    Lines are summed per item first, so a hot item becomes one row before any join;
    ``price * sum(qty)`` equals the sum of line values exactly.
    """
    per_item = (lines.where(F.col("item_id").isNotNull()).groupBy("item_id")
                .agg(F.sum(QTY).alias("units")))
    items = shop.item.where(F.col("category_id").isNotNull()).select(
        "item_id", "category_id", "item_price")
    valued = per_item.join(items, "item_id").withColumn(
        "value", F.col("units") * F.col("item_price"))
    per_category = valued.groupBy("category_id").agg(
        F.sum("units").alias("item_quantity"), F.sum("value").cast(TOTAL).alias("total_sum"))
    return (per_category.join(shop.category.select("category_id", "category_title"), "category_id")
            .select("category_id", "category_title", "item_quantity", "total_sum"))


def order_category_totals(shop: Shop, order_id: int) -> DataFrame:
    """Units and value of one order per shop category."""
    return _category_totals(shop, shop.lines.where(F.col("order_id") == F.lit(order_id)))


def category_sales(shop: Shop) -> DataFrame:
    """Units and value sold per shop category over all order lines."""
    return _category_totals(shop, shop.lines)


def customer_spend(shop: Shop) -> DataFrame:
    """Valued orders and total spend per customer."""
    per_order = shop.order.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id").join(order_value_by_order(shop), "order_id")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_sum").cast(T.DecimalType(38, 2)).alias("total_sum"))
    return (per_customer.join(shop.customer.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "orders", "total_sum"))


def daily_order_totals(shop: Shop) -> DataFrame:
    """Orders, lines, units and value per calendar day of order creation.

    Lines are reduced to one row per order before joining the orders, so the join
    and the day grouping see orders, not lines.
    """
    per_order = _priced_lines(shop).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(QTY).alias("units"),
        F.sum(_line_value()).alias("value"))
    orders = shop.order.where(F.col("order_created").isNotNull()).select(
        "order_id", F.to_date("order_created").alias("day"))
    return (per_order.join(orders, "order_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.sum("units").alias("units"), F.sum("value").cast(TOTAL).alias("total_sum"))
        .select("day", "orders", "lines", "units", "total_sum"))


def category_activity_windows(shop: Shop, as_of) -> DataFrame:
    """Per category, its lines in the last hour, today and since yesterday's midnight."""
    ts = F.col("order_created")
    hour, today = clock.last_hour(ts, as_of), clock.same_day(ts, as_of)
    since = clock.after_midnight(ts, as_of, 1)
    orders = shop.order.where(hour | today | since).select(
        "order_id", hour.alias("h"), today.alias("t"), since.alias("y"))
    items = shop.item.where(F.col("category_id").isNotNull()).select("item_id", "category_id")
    flagged = shop.lines.select("item_id", "order_id").join(orders, "order_id").join(items, "item_id")

    def count_if(flag: str, name: str) -> Column:
        return F.sum(F.when(F.col(flag), 1).otherwise(0)).cast("bigint").alias(name)

    counts = flagged.groupBy("category_id").agg(
        count_if("h", "lines_last_hour"), count_if("t", "lines_today"),
        count_if("y", "lines_since_yesterday"))
    names = ["lines_last_hour", "lines_today", "lines_since_yesterday"]
    return (shop.category.select("category_id").join(counts, "category_id", "left")
            .select("category_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                     for n in names]))


# -- customers ------------------------------------------------------------------------

def _with_known_item(shop: Shop, orders: DataFrame, category_id: int | None = None) -> DataFrame:
    """Of ``orders``, those with a line whose item exists (in the category, if given).

    Lines are reduced to the given orders before their items are looked up.
    """
    items = shop.item
    if category_id is not None:
        items = items.where(F.col("category_id") == F.lit(category_id))
    lines = shop.lines.select("item_id", "order_id").join(
        dealt(orders.select("order_id"), shop.lines.count(), "order_id"), "order_id", "left_semi")
    known = lines.join(items.select("item_id"), "item_id", "left_semi").select("order_id").distinct()
    return orders.join(known, "order_id", "left_semi")


def category_recent_customers(shop: Shop, category_id: int, as_of,
                              per_customer: bool = False) -> DataFrame:
    """Customers with an order of an item of the category after midnight three days back.

    One row per qualifying order, or with ``per_customer`` one per customer with
    the latest qualifying order time; ordered by ``customer_id``.
    """
    window = clock.after_midnight(F.col("order_created"), as_of, 3)
    orders = _with_known_item(shop, shop.order.where(window & F.col("customer_id").isNotNull()), category_id)
    return _customers_out(shop, orders, per_customer, names_only=False)


def customers_last_24h(shop: Shop, as_of, per_customer: bool = False) -> DataFrame:
    """Customer names with orders from the 24 hours before ``as_of`` on, by customer id."""
    window = clock.last_hours(F.col("order_created"), as_of, 24)
    orders = _with_known_item(shop, shop.order.where(window & F.col("customer_id").isNotNull()))
    return _customers_out(shop, orders, per_customer, names_only=True)


def _customers_out(shop: Shop, orders: DataFrame, per_customer: bool,
                   names_only: bool) -> DataFrame:
    rows = orders.select("customer_id", "order_created")
    if per_customer:
        rows = rows.groupBy("customer_id").agg(F.max("order_created").alias("order_created"))
    out = rows.join(shop.customer, "customer_id").select(
        *shop.customer.columns, "order_created").orderBy(F.col("customer_id"))
    if names_only:
        out = out.select("customer_name", "order_created")
    return out


def customers_of_item(shop: Shop, item_id: int, per_customer: bool = False) -> DataFrame:
    """Customers on every line holding the item, or once each with ``per_customer``."""
    lines = shop.lines.where(F.col("item_id") == F.lit(item_id)).select("order_id")
    orders = shop.order.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    if per_customer:
        buyers = orders.join(lines, "order_id", "left_semi").select("customer_id").distinct()
        return shop.customer.join(buyers, "customer_id", "left_semi")
    return (lines.join(orders, "order_id").select("customer_id")
            .join(shop.customer, "customer_id").select(*shop.customer.columns))


# -- derived tables -------------------------------------------------------------------

def category_image_urls(shop: Shop, base: str = DEFAULT_IMAGE_BASE,
                        full_path: bool = False) -> DataFrame:
    """Image address per category: enabled ones get ``base<id>`` (``base/<id>.jpg`` with
    ``full_path``), others ``base/<id>_disabled.jpg``; a NULL flag counts as disabled."""
    cid = F.col("category_id").cast("string")
    enabled = (F.concat(F.lit(base + "/"), cid, F.lit(".jpg")) if full_path
               else F.concat(F.lit(base), cid))
    disabled = F.concat(F.lit(base + "/"), cid, F.lit("_disabled.jpg"))
    url = F.when(F.col("category_enabled"), enabled).otherwise(disabled)
    return shop.category.withColumn("category_download_url", url)


def item_units(lines: DataFrame) -> DataFrame:
    """Units sold per item: the sum of non-NULL quantities over all its lines."""
    return (lines.where(F.col("item_id").isNotNull()).groupBy("item_id")
            .agg(F.sum(QTY).alias("units")))


def mark_popular_items(shop: Shop, threshold: int = 10, reset_others: bool = False) -> DataFrame:
    """The item table with ``item_popular`` TRUE where units sold exceed ``threshold``.

    Other items keep their stored flag, or become FALSE with ``reset_others``.
    """
    units = item_units(shop.lines)
    joined = shop.item.join(units, "item_id", "left")
    hot = F.col("units") > F.lit(threshold)
    flag = (F.coalesce(hot, F.lit(False)) if reset_others
            else F.when(hot, F.lit(True)).otherwise(F.col("item_popular")))
    return joined.select(*[flag.alias(c) if c == "item_popular" else F.col(c)
                           for c in shop.item.columns])


def enable_categories(shop: Shop, ids, null_as_false: bool = False) -> DataFrame:
    """Set ``category_enabled`` to membership of ``category_id`` in ``ids``.

    ``ids`` is a list or a one-column DataFrame.  As with SQL ``IN``, a NULL among the
    ids makes non-members NULL unless ``null_as_false``; an empty list gives FALSE.
    """
    category = shop.category
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("category_id"))
        has_null = (not null_as_false) and wanted.where(F.col("category_id").isNull()).limit(1).count() > 0
        members = wanted.where(F.col("category_id").isNotNull()).distinct().withColumn(
            "_member", F.lit(True))
        joined = category.join(members, "category_id", "left")
        miss = F.lit(None).cast("boolean") if has_null else F.lit(False)
        flag = F.when(F.col("_member"), F.lit(True)).otherwise(miss)
    else:
        values = list(ids)
        if null_as_false:
            values = [v for v in values if v is not None]
        joined = category
        flag = F.col("category_id").isin(values) if values else F.lit(False)
    return joined.select(*[flag.alias(c) if c == "category_enabled" else F.col(c)
                           for c in category.columns])


# -- estimates ------------------------------------------------------------------------

def _item_buyers(shop: Shop, rows: int) -> DataFrame:
    """Item and customer of every line that has both, of ``rows`` lines in all."""
    orders = shop.order.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return shop.lines.where(F.col("item_id").isNotNull()).select("item_id", "order_id").join(
        dealt(orders, rows, "order_id"), "order_id").select("item_id", "customer_id")


def _distinct_buyers(shop: Shop) -> DataFrame:
    """Each item and customer of :func:`_item_buyers` once."""
    rows = shop.lines.count()
    return dealt(_item_buyers(shop, rows), rows, "item_id", "customer_id").distinct()


def approx_item_buyers(shop: Shop, rsd: float | None = None) -> DataFrame:
    """Distinct customers per item.

    By default the count is exact: (item, customer) pairs are deduplicated first, then
    counted per item, which costs one shuffle of the pairs.  A
    register sketch (``rsd`` given, HyperLogLog++) bounds memory per item but, over
    many items with few buyers each, some register collisions are certain, so a
    small item can be off by a whole buyer (25% of four); use it only where such
    errors are acceptable.
    """
    if rsd is not None:
        return _item_buyers(shop, shop.lines.count()).groupBy("item_id").agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))
    return _distinct_buyers(shop).groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("buyers"))


def approx_category_buyers(shop: Shop, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per item category (HyperLogLog++).

    Lines are reduced to distinct (item, customer) pairs before categories are joined.
    Categories are few and hold many buyers each, so one mergeable sketch per
    category (partial sketches per task, merged after the shuffle) keeps memory
    bounded however many pairs a category has.
    """
    categories = shop.item.where(F.col("category_id").isNotNull()).select("item_id", "category_id")
    pairs = _distinct_buyers(shop).join(categories.hint("shuffle_hash"), "item_id")
    return pairs.groupBy("category_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))


def approx_popular_items(shop: Shop, threshold: int) -> DataFrame:
    """Items whose units sold exceed ``threshold``, with their unit totals.

    Unit totals are sums, which partial aggregation computes exactly at the cost of
    one small shuffle of per-item partial sums, so the estimate is exact.
    """
    units = item_units(shop.lines)
    return units.where(F.col("units") > F.lit(threshold)).select(
        "item_id", F.col("units").cast("double").alias("units"))
