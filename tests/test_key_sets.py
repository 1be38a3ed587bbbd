"""Blog jobs over a given key set: repeated, NULL and unknown keys, as a list and as a table."""

from __future__ import annotations

import pytest

from relframe.functions import key_frame
from relframe.plans import blog
from relframe.sources import scan_table

from oracle import rows_of, sql_rows

CASES = [
    (blog.lookup_by_keys, "post", "post_id", "SELECT * FROM post WHERE post_id IN ({})"),
    (blog.category_posts, "post", "category_id", "SELECT * FROM post WHERE category_id IN ({})"),
    (blog.post_comments, "post_comment", "post_id", "SELECT * FROM post_comment WHERE post_id IN ({})"),
    (blog.user_comments, "post_comment", "user_id", "SELECT * FROM post_comment WHERE user_id IN ({})"),
    (blog.delete_posts, "post", "post_id", "SELECT * FROM post WHERE post_id NOT IN ({})"),
    (blog.post_tags, "post__tag", "post_id",
     "SELECT l.post_id, t.* FROM post__tag l JOIN tag t USING (tag_id) WHERE l.post_id IN ({})"),
    (blog.tag_posts, "post__tag", "tag_id",
     "SELECT l.tag_id, p.* FROM post__tag l JOIN post p USING (post_id) WHERE l.tag_id IN ({})"),
]


@pytest.mark.parametrize("job,table,key,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_given_keys(spark, sf0001, job, table, key, sql):
    column = scan_table(spark, sf0001, table).where(f"{key} IS NOT NULL").select(key).distinct()
    known = [r[0] for r in column.orderBy(key).limit(3).collect()]
    keys = [*known, known[0], None, -1]
    _, expected = sql_rows(sf0001, sql.format(", ".join(str(k) for k in known)))
    assert expected
    for given in (keys, key_frame(spark, keys, "any_name")):
        assert sorted(rows_of(job(spark, sf0001, given)), key=str) == sorted(expected, key=str)
    none = job(spark, sf0001, []).count()
    assert none == (scan_table(spark, sf0001, table).count() if job is blog.delete_posts else 0)


def test_comments_of_all_users_by_default(spark, sf0001):
    _, expected = sql_rows(sf0001, "SELECT * FROM post_comment WHERE user_id IS NOT NULL")
    assert sorted(rows_of(blog.user_comments(spark, sf0001)), key=str) == sorted(expected, key=str)


def test_blocked_deletes_of_given_posts(spark, sf0001):
    _, counts = sql_rows(sf0001, "SELECT post_id, COUNT(*) FROM post_comment "
                                 "WHERE post_id IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 2")
    got = blog.blocked_deletes(spark, sf0001, [counts[0][0], counts[0][0], None, -1])
    assert [r[0] for r in rows_of(got)] == [counts[0][0]]
