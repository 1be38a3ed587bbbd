"""Streams over tables split into several files: restart, late arrival, redelivery."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from relframe.sources import scan_table
from relframe.streaming import blog as blog_streams
from relframe.streaming import common
from relframe.streaming import shop as shop_streams

from oracle import assert_same_bag

AS_OF = 1711929600


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _write_parts(table: pa.Table, folder: str, parts: list[pa.Table], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (mtime, mtime))


def _thirds(table: pa.Table) -> list[pa.Table]:
    n = table.num_rows
    return [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]


def test_line_counts_resume_without_double_counting(spark, sf0001, scratch):
    lines = pq.read_table(os.path.join(sf0001, "item__order.parquet"))
    parts = _thirds(lines)
    folder, out = os.path.join(scratch, "lines"), os.path.join(scratch, "job")
    _write_parts(lines, folder, parts[:2])
    first = shop_streams.stream_item_order_counts(spark, sf0001, out, lines_path=folder,
                                                  max_files_per_trigger=1)
    assert first.count() > 0
    _write_parts(lines, folder, parts[2:], start=2)
    final = shop_streams.stream_item_order_counts(spark, sf0001, out, lines_path=folder,
                                                  max_files_per_trigger=1)
    assert_same_bag(final, sf0001, shop_streams.STREAM_ITEM_ORDER_COUNTS_SQL)
    batches = common.read_log(spark, os.path.join(out, "log")).select("_batch").distinct().count()
    assert batches == 3


def test_order_totals_and_hourly_lines_over_several_batches(spark, sf0001, scratch):
    lines = pq.read_table(os.path.join(sf0001, "item__order.parquet"))
    folder = os.path.join(scratch, "lines")
    _write_parts(lines, folder, _thirds(lines))
    totals = shop_streams.stream_order_totals(spark, sf0001, os.path.join(scratch, "t"),
                                              lines_path=folder, max_files_per_trigger=1,
                                              compact_every=2)
    assert_same_bag(totals, sf0001, shop_streams.STREAM_ORDER_TOTALS_SQL)
    assert common.latest_compaction(spark, os.path.join(scratch, "t", "log"))[0] == 1
    hourly = shop_streams.stream_hourly_item_lines(spark, sf0001, os.path.join(scratch, "h"),
                                                   lines_path=folder, max_files_per_trigger=1)
    assert_same_bag(hourly, sf0001, shop_streams.STREAM_HOURLY_ITEM_LINES_SQL)


def test_comment_counts_over_several_batches(spark, sf0001, scratch):
    comments = pq.read_table(os.path.join(sf0001, "post_comment.parquet"))
    folder = os.path.join(scratch, "comments")
    _write_parts(comments, folder, _thirds(comments))
    got = blog_streams.stream_comment_counts(spark, sf0001, os.path.join(scratch, "c"),
                                             comments_path=folder, max_files_per_trigger=1,
                                             compact_every=1)
    assert_same_bag(got, sf0001, blog_streams.STREAM_COMMENT_COUNTS_SQL)


def test_later_saves_can_edit_posts_the_stream_inserted(spark, sf0001, scratch):
    # A made-up feed: one new post, then an edit of the key it will get, a batch later.
    post = scan_table(spark, sf0001, "post")
    mark = post.agg(F.max("post_id")).first()[0]
    schema = scan_table(spark, sf0001, "post_save").schema
    first = spark.createDataFrame([(900001, None, "new title", "body", None, ["post_title", "post_content"],
                                    _ts("2024-02-01 10:00:00"))], schema)
    second = spark.createDataFrame([(900002, mark + 1, "edited", None, None, ["post_title"],
                                     _ts("2024-02-02 10:00:00"))], schema)
    folder = os.path.join(scratch, "saves")
    first.coalesce(1).write.parquet(os.path.join(folder, "a"))
    second.coalesce(1).write.parquet(os.path.join(folder, "b"))
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    for i, sub in enumerate(["a", "b"]):
        part = next(f for f in os.listdir(os.path.join(folder, sub)) if f.endswith(".parquet"))
        target = os.path.join(feed_dir, f"part-{i}.parquet")
        os.rename(os.path.join(folder, sub, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    strict = blog_streams.stream_post_saves(spark, sf0001, os.path.join(scratch, "s"),
                                            saves_path=feed_dir, as_of=AS_OF,
                                            max_files_per_trigger=1)
    assert strict.where(F.col("post_id") == mark + 1).first()["post_title"] == "new title"
    live = blog_streams.stream_post_saves(spark, sf0001, os.path.join(scratch, "l"),
                                          saves_path=feed_dir, as_of=AS_OF, max_files_per_trigger=1,
                                          updates_reach_new_posts=True)
    row = live.where(F.col("post_id") == mark + 1).first()
    assert (row["post_title"], row["post_content"], row["post_updated"]) == ("edited", "body", AS_OF)
    assert live.count() == post.count() + 1


def _feed(spark, root, folder: str, batches: list[list[tuple]]) -> str:
    """One file of made-up saves per batch."""
    schema = pq.read_schema(os.path.join(root, "post_save.parquet"))
    rows = [pa.Table.from_pylist([dict(zip(schema.names, r)) for r in b], schema) for b in batches]
    _write_parts(None, folder, rows)
    return folder


@pytest.mark.parametrize("compact_every", [1, 50])
def test_a_refused_save_delivered_again_is_quarantined_once(spark, sf0001, scratch, compact_every):
    save = (900001, -5, "title", None, None, ["post_title"], _ts("2024-02-01 10:00:00"))
    feed = _feed(spark, sf0001, os.path.join(scratch, "feed"), [[save], [save], [save]])
    out = os.path.join(scratch, "job")
    blog_streams.stream_post_saves(spark, sf0001, out, saves_path=feed, max_files_per_trigger=1,
                                   compact_every=compact_every)
    rows = blog_streams.read_quarantined_saves(spark, out).collect()
    assert [(r["save_id"], r["reason"]) for r in rows] == [(900001, "post_id names no post")]


def test_streams_without_any_file_give_empty_tables(spark, sf0001, scratch):
    empty = os.path.join(scratch, "nothing")
    os.makedirs(empty)
    jobs = [(shop_streams.stream_item_order_counts, "lines_path"),
            (shop_streams.stream_order_totals, "lines_path"),
            (shop_streams.stream_hourly_item_lines, "lines_path"),
            (blog_streams.stream_comment_counts, "comments_path")]
    for job, path in jobs:
        got = job(spark, sf0001, os.path.join(scratch, job.__name__), **{path: empty})
        assert got.count() == 0
        assert got.dtypes == job(spark, sf0001).dtypes
