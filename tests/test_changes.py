"""Relationship, change and integrity cases on tiny hand-made tables."""

from __future__ import annotations

import datetime as dt

from relframe.functions import key_frame
from relframe.operators import integrity, relations

TAG = "tag_id bigint, tag_name string, tag_created int, tag_updated int"
AS_OF = 1711929600


def tags(spark):
    return spark.createDataFrame([(1, "a", 10, None), (2, "b", 20, None)], TAG)


def test_lookup_ignores_repeats_and_unknown_keys(spark):
    got = relations.lookup(tags(spark), key_frame(spark, [2, 2, 9, None], "tag_id"), "tag_id")
    assert [r["tag_id"] for r in got.collect()] == [2]


def test_fields_gives_null_for_unknown_names(spark):
    got = relations.fields(tags(spark), "tag", ["name", "colour"]).collect()
    assert sorted((r["id"], r["name"], r["colour"]) for r in got) == [(1, "a", None), (2, "b", None)]


def test_parent_missing_keeps_child(spark):
    post = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "post_id bigint, category_id bigint")
    category = spark.createDataFrame([(5, "news")], "category_id bigint, category_title string")
    got = sorted(relations.with_parent(post, category, "category_id").collect())
    assert [(r["post_id"], r["category_title"]) for r in got] == [(1, "news"), (2, None), (3, None)]


def test_children_and_related(spark):
    comments = spark.createDataFrame([(1, 1)], "comment_id bigint, post_id bigint")
    assert relations.children(key_frame(spark, [2], "post_id"), comments, "post_id").count() == 0
    link = spark.createDataFrame([(1, 2), (1, 2), (2, None)], "post_id bigint, tag_id bigint")
    got = relations.related(key_frame(spark, [1], "post_id"), link, tags(spark), "post_id", "tag_id")
    assert [(r["post_id"], r["tag_id"], r["tag_name"]) for r in got.collect()] == [(1, 2, "b")] * 2


def test_audit_times_units(spark):
    df = spark.createDataFrame([(1, 1700000000, None)], TAG.replace("tag_name string, ", ""))
    ms = relations.audit_times(df, "tag", "ms").first()
    s = relations.audit_times(df, "tag", "s").first()
    assert ms["tag_created"] == dt.datetime(1970, 1, 20, 16, 13, 20)
    assert s["tag_created"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert ms["tag_updated"] is None


def test_integrity_checks(spark):
    keys = spark.createDataFrame([(1,), (1,), (None,)], "tag_id bigint")
    found = sorted(integrity.primary_key_violations(keys, "tag_id").collect(),
                   key=lambda r: (r[0] is None, r[0]))
    assert [(r["key_value"], r["rows"]) for r in found] == [(1, 2), (None, 1)]
    child = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "comment_id bigint, tag_id bigint")
    assert [r["tag_id"] for r in integrity.orphans(child, "tag_id", tags(spark)).collect()] == [9]
    blocked = integrity.blocked_deletes(key_frame(spark, [1, 1, 2, None], "tag_id"), child, "tag_id")
    assert [r["tag_id"] for r in blocked.collect()] == [1]
    links = spark.createDataFrame([(1, None), (1, 2), (1, 2)], "post_id bigint, tag_id bigint")
    assert integrity.null_violations(links, ["post_id", "tag_id"]).count() == 1
    titles = spark.createDataFrame([(1, "a" * 50), (2, "a" * 51), (3, "a" * 50 + "   "),
                                    (4, " " + "a" * 50), (5, None)],
                                   "post_id bigint, post_title string")
    bad = integrity.length_violations(titles, "post_title", 50, "post_id").collect()
    assert sorted((r["post_id"], r["length"]) for r in bad) == [(2, 51), (4, 51)]


def test_link_table_column_order_does_not_depend_on_argument_order(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 2), (None, 3)], "post_id bigint, tag_id bigint")
    a = integrity.to_link_table(pairs, "tag", "post")
    b = integrity.to_link_table(pairs, "post", "tag")
    assert a.columns == b.columns == ["post_id", "tag_id"]
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    assert integrity.link_table_name("tag", "post") == "post__tag"
