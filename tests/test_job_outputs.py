"""What the writing jobs leave behind, and what they refuse to do."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from relframe.plans import jobs
from relframe.sources import PRIMARY_KEYS, attempts, tables, write_table


def _copy_table(source: str, target: str, table: str) -> None:
    os.makedirs(target, exist_ok=True)
    shutil.copy(os.path.join(source, f"{table}.parquet"), os.path.join(target, f"{table}.parquet"))


def test_rewrites_refuse_their_own_input(spark, sf0001, scratch):
    root = os.path.join(scratch, "root")
    for table in ("item", "item__order", "shop_category", "shop_customer", "shop_order"):
        _copy_table(sf0001, root, table)
    item_path = os.path.join(root, "item.parquet")
    before = spark.read.parquet(item_path).count()
    with pytest.raises(ValueError):
        jobs.refresh_popular_items(spark, root, out=item_path).collect()
    with pytest.raises(ValueError):
        jobs.set_enabled_categories(spark, root, out=os.path.join(root, "shop_category.parquet"))
    assert spark.read.parquet(item_path).count() == before


def test_rewrites_give_the_same_table_twice(spark, sf0001, scratch):
    first = jobs.refresh_popular_items(spark, sf0001, out=os.path.join(scratch, "a"))
    second = jobs.refresh_popular_items(spark, sf0001, out=os.path.join(scratch, "b"))
    assert sorted(first.collect(), key=str) == sorted(second.collect(), key=str)
    again = jobs.refresh_popular_items(spark, sf0001, out=os.path.join(scratch, "a"))
    assert sorted(again.collect(), key=str) == sorted(first.collect(), key=str)
    with pytest.raises(Exception):
        out = os.path.join(scratch, "c")
        jobs.set_enabled_categories(spark, sf0001, out=out)
        jobs.set_enabled_categories(spark, sf0001, out=out)


def test_saves_can_be_applied_again_after_a_stop_between_outputs(spark, sf0001, scratch, monkeypatch):
    out, whole = os.path.join(scratch, "stopped"), os.path.join(scratch, "whole")
    write = jobs.write_table

    def stop_at_key_map(df, path, *rest):
        if path.endswith("key_map"):
            raise RuntimeError("stopped")
        write(df, path, *rest)

    monkeypatch.setattr(jobs, "write_table", stop_at_key_map)
    with pytest.raises(RuntimeError):
        jobs.apply_post_saves(spark, sf0001, out)
    monkeypatch.setattr(jobs, "write_table", write)
    jobs.apply_post_saves(spark, sf0001, out)
    jobs.apply_post_saves(spark, sf0001, whole)
    for table in ("post", "key_map", "quarantine"):
        rows = [sorted(map(str, spark.read.parquet(f"{attempts.committed(spark, o)}/{table}").collect()))
                for o in (out, whole)]
        assert rows[0] == rows[1] and rows[0]


@pytest.mark.parametrize("form", ["plain", "file", "relative", "parent"])
def test_overwriting_the_input_is_refused_in_any_spelling(spark, sf0001, scratch, form):
    folder = os.path.join(scratch, "with space")
    path = os.path.join(folder, "table")
    spark.read.parquet(os.path.join(sf0001, "shop_category.parquet")).write.parquet(path)
    df = spark.read.parquet(path)
    before = df.count()
    target = {"plain": path, "file": f"file:{path}", "relative": os.path.relpath(path), "parent": folder}[form]
    with pytest.raises(ValueError):
        write_table(df, target, mode="overwrite")
    assert spark.read.parquet(path).count() == before > 0


def test_the_same_path_in_two_buckets_differs(spark):
    one, other = (tables._qualified(spark, f"s3a://{b}/data/item") for b in ("one", "two"))
    assert not tables._inside(one, other)
    assert tables._inside(tables._qualified(spark, "s3a://one/data/item/part%201", encoded=True), one)


@pytest.mark.parametrize("job,tables", [
    (jobs.load_shop_tables, ["shop_category", "item", "shop_customer", "shop_order", "item__order"]),
    (jobs.load_blog_tables, ["blog_category", "blog_user", "post", "post_comment", "tag", "post__tag"]),
])
def test_loading_keeps_clean_rows_and_quarantines_the_rest(spark, odd, scratch, job, tables):
    out = os.path.join(scratch, "load")
    summary = {r["table_name"]: r for r in job(spark, odd, out).collect()}
    assert set(summary) == set(tables)
    for table in tables:
        written = spark.read.parquet(os.path.join(out, table))
        kept = spark.read.parquet(os.path.join(out, table, "load_status=kept"))
        row = summary[table]
        assert row["rows_kept"] + row["rows_quarantined"] == row["rows_read"]
        assert kept.count() == row["rows_kept"]
        assert written.where(F.col("load_status") != "kept").count() == row["rows_quarantined"]
        assert "load_status" not in kept.columns
        key = PRIMARY_KEYS.get(table)
        if key:
            assert kept.where(F.col(key).isNull()).count() == 0
            assert kept.groupBy(key).count().where("count > 1").count() == 0
        rules = {r[0] for r in written.select("load_status").distinct().collect()}
        assert rules <= {"kept", "null_key", "duplicate_key", "null_item_id", "null_order_id",
                         "null_post_id", "null_tag_id", "orphan_category_id", "orphan_customer_id",
                         "orphan_item_id", "orphan_order_id", "orphan_post_id", "orphan_user_id",
                         "orphan_tag_id"}
