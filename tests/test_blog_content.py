"""Deleting sections, comparing posts, taking in another blog, and suggestions: against SQL and by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relframe.operators import differences, suggestions
from relframe.plans import content, prices
from relframe.sources import attempts, scan_table, table_path, write_table

from oracle import assert_same_bag, rows_of

CASES = [
    (content.delete_sections, content.DELETE_SECTIONS_SQL),
    (content.find_changed_posts, content.FIND_CHANGED_POSTS_SQL),
    (content.suggest_post_tags, content.SUGGEST_POST_TAGS_SQL),
    (prices.suggest_items, prices.SUGGEST_ITEMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same_bag(query(spark, root), root, sql)


def same(a, b) -> bool:
    return sorted(rows_of(a), key=str) == sorted(rows_of(b), key=str)


def test_deleted_sections_can_be_restored_and_leave_nothing_behind(spark, sf0001, scratch):
    out = os.path.join(scratch, "sections")
    first = {r.table_name: r for r in content.delete_sections(spark, sf0001, out, [2, 5, 2]).collect()}
    assert all(r.rows_deleted > 0 for name, r in first.items())
    done = attempts.committed(spark, out)
    for name in content.SECTION_CONTENTS:
        kept, deleted = scan_table(spark, done, name), scan_table(spark, f"{done}/deleted", name)
        assert same(kept.union(deleted), scan_table(spark, sf0001, name))
    again = content.delete_sections(spark, done, os.path.join(scratch, "again"), [2, 5]).collect()
    assert [(r.rows_deleted, r.rows_kept) for r in again] == [(0, first[r.table_name].rows_kept) for r in again]
    assert {r.rows_deleted for r in content.delete_sections(spark, sf0001, ids=[]).collect()} == {0}
    with pytest.raises(ValueError):
        content.delete_sections(spark, done, out)


POSTS = "post_id long, title string, category_id long"


def test_row_changes(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "c", None), (4, "d ", 4), (5, None, None)], POSTS)
    new = spark.createDataFrame([(6, None, None), (4, "d", None), (2, "", 2), (1, "a", 1), (5, None, None)], POSTS)
    changes = differences.row_changes(old, new, "post_id")
    assert sorted(rows_of(changes)) == [
        (2, "updated", ("title",), "", 2), (3, "deleted", None, None, None),
        (4, "updated", ("title", "category_id"), "d", None), (6, "inserted", None, None, None)]
    assert same(differences.with_changes(old, changes, "post_id"), new)
    assert differences.row_changes(old, old, "post_id").count() == 0
    assert differences.row_changes(old.limit(0), new, "post_id").count() == 5


def test_written_changes_give_the_new_posts(spark, sf0001, scratch):
    from relframe.plans import jobs
    out = os.path.join(scratch, "changes")
    content.find_changed_posts(spark, sf0001, out, ids=[1, 2])
    post = scan_table(spark, sf0001, "post")
    written = content.changed_posts(spark, attempts.committed(spark, out), post)
    new = jobs.apply_post_saves(spark, sf0001).where("post_id not in (1, 2)")
    assert same(differences.with_changes(post, written, "post_id"), new)


def test_another_blog_is_taken_in(spark, sf0001, odd, scratch):
    out = os.path.join(scratch, "both")
    content.import_blog(spark, sf0001, odd, out)
    done = attempts.committed(spark, out)
    rows = lambda root, name: [r.asDict() for r in scan_table(spark, root, name).collect()]
    keys = {}
    for name in content.PARENTS:
        if name != "post__tag":
            key = f"{name.split('_')[-1]}_id"
            start = max(r[key] for r in rows(sf0001, name))
            keys[name] = {old: start + i for i, old in enumerate(sorted(r[key] for r in rows(odd, name)), 1)}
            written = spark.read.parquet(f"{done}/keys/{name}").collect()
            assert {r.old_key: r.new_key for r in written} == keys[name]
    for name, parents in content.PARENTS.items():
        expected = rows(sf0001, name)
        for row in rows(odd, name):
            moved = {column: keys[parent].get(row[column]) for column, parent in parents.items()}
            if name != "post__tag":
                key = f"{name.split('_')[-1]}_id"
                moved[key] = keys[name][row[key]]
            elif None in moved.values():
                continue
            expected.append(row | moved)
        assert sorted(map(str, rows(done, name))) == sorted(map(str, expected)), name
    left_out = spark.read.parquet(f"{done}/left_out").count()
    assert left_out == len(rows(sf0001, "post__tag")) + len(rows(odd, "post__tag")) - len(rows(done, "post__tag"))


def test_stored_tables_are_not_overwritten(spark, sf0001, scratch):
    root = os.path.join(scratch, "root")
    for name in content.PARENTS:
        write_table(scan_table(spark, sf0001, name), table_path(root, name))
    with pytest.raises(ValueError):
        content.import_blog(spark, root, sf0001, root)


def test_suggested_items(spark):
    orders = {1: [1, 2, 3], 2: [1, 2], 3: [1, 4], 4: [5], 5: [2, 3]}
    held = spark.createDataFrame([(o, i) for o, items in orders.items() for i in items], "order_id long, item_id long")
    bought = spark.createDataFrame([(3, 7), (4, 8), (5, 9), (1, None), (2, 99)], "order_id long, customer_id long")
    customers = spark.createDataFrame([(7,), (8,), (9,), (10,)], "customer_id long")
    got = lambda most: sorted(rows_of(suggestions.suggested_items(held, bought, customers, most)))
    # Customer 7 has items 1 and 4; 9 has 2 and 3; 8 has an item that is ordered alone.
    assert got(10) == [(7, 1, 2, 2), (7, 2, 3, 1), (9, 1, 1, 3)]
    # With one related item each (2 for 1, 1 for 4, 1 for 2, 2 for 3), fewer counts add up.
    assert got(1) == [(7, 1, 2, 2), (9, 1, 1, 2)]


def test_suggested_tags(spark):
    names = {1: "C++", 2: " data \n Science", 3: "DATA science", 4: ".net", 5: "été", 6: "++", 7: None, 8: " ",
             9: r"a\E.b", 10: "science", 11: "ЖУК", 12: "42"}
    texts = {1: ("Learn c++!", "data\tscience, not c"), 2: ("asp.net", "x .NET y"), 3: ("étés ÉTÉ", None),
             4: (None, "a++ +++"), 5: (r"A\e.B", r"aXb"), 6: ("data", "science"), 7: ("жуки", "(жук)"), 8: ("1423 42nd", "x42"),
             9: ("", "été"), 10: ("42", "42")}
    tag = spark.createDataFrame(list(names.items()), "tag_id long, tag_name string")
    post = spark.createDataFrame([(i, *t) for i, t in texts.items()], "post_id long, post_title string, post_content string")
    links = spark.createDataFrame([(6, 10), (1, 3), (None, 1), (10, None)], "post_id long, tag_id long")
    found = suggestions.suggested_tags(post, tag, links)
    # "c++" holds "++" only right after a letter; tag 3 is tag 2 by name, so post 1 carries it.
    assert sorted(rows_of(found)) == [(1, 1, True), (1, 10, False), (2, 4, False), (3, 5, True), (4, 6, False),
                                      (5, 9, True), (7, 11, False), (10, 12, True)]
    assert suggestions.suggested_tags(post, tag, links.union(found.select("post_id", "tag_id"))).count() == 0
    assert suggestions.suggested_tags(post, tag.limit(0), links).count() == 0


def test_names_of_one_word_need_no_search(spark, monkeypatch):
    post = spark.createDataFrame([(1, "Red", "a red-hot day"), (2, None, "red"), (3, "hundred", None)],
                                 "post_id long, post_title string, post_content string")
    tag = spark.createDataFrame([(1, " RED ")], "tag_id long, tag_name string")
    links = spark.createDataFrame([], "post_id long, tag_id long")
    monkeypatch.setattr(suggestions, "_names", lambda text, pattern: F.raise_error(F.concat(text, pattern)).cast("boolean"))
    found = suggestions.suggested_tags(post, tag, links)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, True), (2, 1, False)]
