"""Post versions, merged tags, tables stored by key, and results that are made anew in time."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relframe.operators import duplicates, versions
from relframe.plans import blog, jobs
from relframe.sources import attempts, rows_in_reach, scan_table, tables, write_by_key

from oracle import assert_same_bag, rows_of

CASES = [
    (blog.section_overview, blog.SECTION_OVERVIEW_SQL),
    (blog.post_version_history, blog.POST_VERSION_HISTORY_SQL),
    (jobs.merge_duplicate_tags, jobs.MERGE_DUPLICATE_TAGS_SQL),
    (jobs.store_comments_by_post, jobs.STORE_COMMENTS_BY_POST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same_bag(query(spark, root), root, sql)


def test_last_versions_are_the_posts_after_all_saves(spark, sf0001):
    last = blog.post_version_history(spark, sf0001).where("valid_to is null")
    posts = jobs.apply_post_saves(spark, sf0001)
    columns = ["post_id", "post_title", "post_content", "category_id"]
    assert sorted(rows_of(last.select(columns)), key=str) == sorted(rows_of(posts.select(columns)), key=str)


def test_one_post_with_most_saves(spark):
    struct = lambda c, every: F.when(F.col("id") % every == 0, F.struct(F.concat(F.lit(c), F.col("id").cast("string")).alias("v")))
    changes = spark.range(1, 1001).select(
        F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(7).alias("post_id"), F.col("id").alias("save_id"),
        F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id)").alias("valid_from"),
        struct("t", 7).alias("post_title"), struct("c", 333).alias("post_content"),
        F.when(F.col("id") == 1, F.struct(F.lit(5).cast("long").alias("v"))).alias("category_id"))
    made = sorted((r for r in versions.carried_forward(changes).collect() if r.post_id == 7), key=lambda r: r.version)
    saves = [i for i in range(1, 1001) if i % 50]
    assert [(r.version, r.save_id) for r in made] == list(enumerate(saves, 1))
    for row, after in zip(made, [*made[1:], None]):
        titles = [i for i in saves if i % 7 == 0 and i <= row.save_id]
        contents = [i for i in saves if i % 333 == 0 and i <= row.save_id]
        assert row.post_title == (f"t{titles[-1]}" if titles else None)
        assert row.post_content == (f"c{contents[-1]}" if contents else None)
        assert row.category_id == 5 and row.valid_to == (after and after.valid_from)


def test_merged_tags(spark, sf001, scratch):
    tags = spark.createDataFrame([(4, " Größe\n"), (2, "GRÖSSE"), (3, "größe"), (5, "GRÖẞE\t"), (6, None), (7, " "), (8, ""), (9, "a b"), (1, "A  b")],
                                 "tag_id long, tag_name string")
    merged = duplicates.merged_keys(tags, "tag_id", "tag_name")
    assert sorted(rows_of(merged)) == [(4, 3), (5, 3)]
    links = spark.createDataFrame([(1, 4), (1, 3), (None, 5), (None, 3), (2, None), (2, None), (3, 99)], "post_id long, tag_id long")
    assert sorted(rows_of(duplicates.redirected(links, merged, "tag_id")), key=str) == [(1, 3), (2, None), (3, 99), (None, 3)]
    out = os.path.join(scratch, "tags")
    jobs.merge_duplicate_tags(spark, sf001, out)
    done = attempts.committed(spark, out)
    removed = {r.removed for r in spark.read.parquet(f"{done}/merged").collect()}
    stays = {r.tag_id for r in spark.read.parquet(f"{done}/tag").collect()}
    assert removed and not removed & stays
    assert duplicates.merged_keys(spark.read.parquet(f"{done}/tag"), "tag_id", "tag_name").count() == 0


def test_few_keys_touch_few_files(spark, sf001, scratch):
    comments, target = scan_table(spark, sf001, "post_comment"), os.path.join(scratch, "by post")
    write_by_key(comments, target, "post_id")
    hot = comments.groupBy("post_id").count().where("post_id is not null").orderBy(F.desc("count")).first()
    rare = comments.groupBy("post_id").count().where("post_id is not null").orderBy("count", "post_id").first()
    reach = rows_in_reach(spark, target, "post_id", [rare.post_id]).collect()
    assert sum(r.rows for r in reach) == comments.count()
    assert 0 < sum(r.rows for r in reach if r.opened) < comments.count() / 3
    assert spark.read.parquet(target).where(F.col("post_id") == hot.post_id).count() == hot["count"]
    with pytest.raises(ValueError):
        write_by_key(spark.read.parquet(target), target, "post_id")


def test_a_changed_parameter_or_table_gives_a_new_result(spark, sf0001, scratch):
    root, out = os.path.join(scratch, "root"), os.path.join(scratch, "out")
    os.makedirs(root)
    for name in ("item", "item__order"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(root, f"{name}.parquet"))
    flagged = lambda **p: jobs.refresh_popular_items(spark, root, out, **p).where("item_popular").count()
    few, done = flagged(threshold=10**6), attempts.committed(spark, out)
    assert flagged(threshold=10**6) == few and attempts.committed(spark, out) == done
    assert flagged(threshold=10) > few
    lines = pq.read_table(os.path.join(root, "item__order.parquet"))
    pq.write_table(lines.slice(0, 0), os.path.join(root, "item__order.parquet"))
    assert flagged(threshold=10) == few


def test_an_address_without_host_is_that_of_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://nn:8020")
    try:
        short, long, plain = (tables._qualified(spark, p) for p in
                              ("hdfs:///data/item.parquet", "hdfs://nn:8020/data/item.parquet", "/data/item.parquet"))
        assert short == long == plain
        assert tables._qualified(spark, "file:///data/item.parquet") != long
    finally:
        conf.set("fs.defaultFS", before)
