"""Shop aggregates kept current while order lines arrive as a stream.

Order lines are the stream; items and orders are fixed tables joined to each
micro-batch.  Counts and totals are taken within each batch and added up on reading, so
late lines count without any state being kept.  Hourly lines keep one state per item and
hour, partitioned across the cluster.  Each job returns the current table, and its
``read_`` function returns it again later from the job's ``out`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.shop import QTY, order_value_by_order
from ..session import new_work_path
from ..sources import Shop, scan_table
from . import common

COUNTS_SCHEMA = "item_id bigint, order_count bigint"
TOTALS_SCHEMA = "order_id bigint, total_sum decimal(33,2)"
HOURLY_SCHEMA = "window_start timestamp_ntz, item_id bigint, lines bigint, units bigint"


def item_order_counts(lines: DataFrame, item: DataFrame) -> DataFrame:
    """Count of lines per existing item; lines are counted first, so no item's are moved."""
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.join(item.select("item_id"), "item_id")


def order_totals(lines: DataFrame, item: DataFrame, order: DataFrame) -> DataFrame:
    """Exact value per existing order over lines of existing items."""
    return order_value_by_order(Shop(lines=lines, item=item)).join(order.select("order_id"), "order_id")


def hourly_item_lines_stream(lines: DataFrame, order: DataFrame) -> DataFrame:
    """Lines and units per item per clock hour of order creation."""
    dated = (lines.where(F.col("item_id").isNotNull()).select("item_id", "order_id", QTY)
             .join(order.where(F.col("order_created").isNotNull())
                   .select("order_id", "order_created"), "order_id"))
    return dated.groupBy(F.window("order_created", "1 hour").alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(QTY).cast("bigint").alias("units")).select(
        F.col("w.start").alias("window_start"), "item_id", "lines", "units")


def _lines(spark: SparkSession, root: str, lines_path: str | None,
           max_files_per_trigger: int | None) -> DataFrame:
    if lines_path:
        return common.read_stream(spark, lines_path, "item__order", max_files_per_trigger)
    return common.table_stream(spark, root, "item__order", max_files_per_trigger)


def read_item_order_counts(spark: SparkSession, out: str) -> DataFrame:
    """The line count per item that ``stream_item_order_counts`` keeps under ``out``."""
    return common.summed(spark, f"{out.rstrip('/')}/log", COUNTS_SCHEMA, ["item_id"])


def stream_item_order_counts(spark: SparkSession, root: str, out: str | None = None,
                             lines_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             compact_every: int = common.COMPACT_EVERY) -> DataFrame:
    """Stream the order lines and keep the line count per item current."""
    out = out or new_work_path(spark, "stream_item_order_counts")
    item = scan_table(spark, root, "item")
    sink = common.totals_log_writer(f"{out.rstrip('/')}/log", lambda b: item_order_counts(b, item),
                                    COUNTS_SCHEMA, ["item_id"], compact_every)
    common.run(_lines(spark, root, lines_path, max_files_per_trigger), sink,
               f"{out.rstrip('/')}/checkpoint", "append").awaitTermination()
    return read_item_order_counts(spark, out)


def read_order_totals(spark: SparkSession, out: str) -> DataFrame:
    """The total value per order that ``stream_order_totals`` keeps under ``out``."""
    return common.summed(spark, f"{out.rstrip('/')}/log", TOTALS_SCHEMA, ["order_id"])


def stream_order_totals(spark: SparkSession, root: str, out: str | None = None,
                        lines_path: str | None = None,
                        max_files_per_trigger: int | None = None,
                        compact_every: int = common.COMPACT_EVERY) -> DataFrame:
    """Stream the order lines and keep each order's total value current."""
    out = out or new_work_path(spark, "stream_order_totals")
    item, order = scan_table(spark, root, "item"), scan_table(spark, root, "shop_order")
    sink = common.totals_log_writer(f"{out.rstrip('/')}/log", lambda b: order_totals(b, item, order),
                                    TOTALS_SCHEMA, ["order_id"], compact_every)
    common.run(_lines(spark, root, lines_path, max_files_per_trigger), sink,
               f"{out.rstrip('/')}/checkpoint", "append").awaitTermination()
    return read_order_totals(spark, out)


def read_hourly_item_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines and units per hour and item that ``stream_hourly_item_lines`` keeps."""
    return common.latest_per_key(spark, f"{out.rstrip('/')}/log", ["window_start", "item_id"],
                                 ["lines", "units"], schema=HOURLY_SCHEMA)


def stream_hourly_item_lines(spark: SparkSession, root: str, out: str | None = None,
                             lines_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             compact_every: int = common.COMPACT_EVERY) -> DataFrame:
    """Stream the order lines and count lines and units per item and hour."""
    out = out or new_work_path(spark, "stream_hourly_item_lines")
    lines = _lines(spark, root, lines_path, max_files_per_trigger)
    sink = common.batch_log_writer(f"{out.rstrip('/')}/log", ["window_start", "item_id"],
                                   ["lines", "units"], compact_every)
    common.run(hourly_item_lines_stream(lines, scan_table(spark, root, "shop_order")), sink,
               f"{out.rstrip('/')}/checkpoint").awaitTermination()
    return read_hourly_item_lines(spark, out)


# -- the same final results in SQL ----------------------------------------------------

STREAM_ITEM_ORDER_COUNTS_SQL = """
SELECT l.item_id, COUNT(*) AS order_count
FROM item__order l JOIN item i ON l.item_id = i.item_id GROUP BY l.item_id"""

STREAM_ORDER_TOTALS_SQL = """
SELECT o.order_id, CAST(SUM(l.item__order_quantity * i.item_price) AS DECIMAL(33, 2)) AS total_sum
FROM item__order l JOIN item i ON l.item_id = i.item_id JOIN shop_order o ON l.order_id = o.order_id
GROUP BY o.order_id"""

STREAM_HOURLY_ITEM_LINES_SQL = """
SELECT date_trunc('hour', o.order_created) AS window_start, l.item_id, COUNT(*) AS lines,
       CAST(SUM(l.item__order_quantity) AS BIGINT) AS units
FROM item__order l JOIN shop_order o ON l.order_id = o.order_id
WHERE l.item_id IS NOT NULL AND o.order_created IS NOT NULL
GROUP BY date_trunc('hour', o.order_created), l.item_id"""
