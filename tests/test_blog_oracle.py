"""Each blog job against the same result in SQL, on the usual and the odd tables."""

from __future__ import annotations

import pytest

from relframe.plans import blog as plans

from oracle import assert_same_bag

CASES = [
    (plans.lookup_by_keys, plans.LOOKUP_BY_KEYS_SQL),
    (plans.entity_fields, plans.ENTITY_FIELDS_SQL),
    (plans.audit_times, plans.AUDIT_TIMES_SQL),
    (plans.post_with_category, plans.POST_WITH_CATEGORY_SQL),
    (plans.comment_with_post, plans.COMMENT_WITH_POST_SQL),
    (plans.comment_with_user, plans.COMMENT_WITH_USER_SQL),
    (plans.category_posts, plans.CATEGORY_POSTS_SQL),
    (plans.post_comments, plans.POST_COMMENTS_SQL),
    (plans.user_comments, plans.USER_COMMENTS_SQL),
    (plans.section_categories, plans.SECTION_CATEGORIES_SQL),
    (plans.post_tags, plans.POST_TAGS_SQL),
    (plans.tag_posts, plans.TAG_POSTS_SQL),
    (plans.insert_posts, plans.INSERT_POSTS_SQL),
    (plans.update_posts, plans.UPDATE_POSTS_SQL),
    (plans.set_post_category, plans.SET_POST_CATEGORY_SQL),
    (plans.delete_posts, plans.DELETE_POSTS_SQL),
    (plans.save_posts, plans.SAVE_POSTS_SQL),
    (plans.stamp_created, plans.STAMP_CREATED_SQL),
    (plans.stamp_updated, plans.STAMP_UPDATED_SQL),
    (plans.to_entity_table, plans.TO_ENTITY_TABLE_SQL),
    (plans.to_link_table, plans.TO_LINK_TABLE_SQL),
    (plans.primary_key_violations, plans.PRIMARY_KEY_VIOLATIONS_SQL),
    (plans.orphans, plans.ORPHANS_SQL),
    (plans.blocked_deletes, plans.BLOCKED_DELETES_SQL),
    (plans.null_violations, plans.NULL_VIOLATIONS_SQL),
    (plans.length_violations, plans.LENGTH_VIOLATIONS_SQL),
    (plans.blog_integrity_report, plans.BLOG_INTEGRITY_REPORT_SQL),
    (plans.post_overview, plans.POST_OVERVIEW_SQL),
    (plans.tag_post_counts, plans.TAG_POST_COUNTS_SQL),
    (plans.user_comment_counts, plans.USER_COMMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same_bag(query(spark, root), root, sql)
