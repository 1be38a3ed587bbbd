"""Ready-to-run blog jobs: relationships, table changes, checks and overviews.

Each job reads the blog tables under ``root`` and returns a DataFrame.  Jobs over a key
set take it as ``keys``, a list or a table whose first column is used; repeats, NULLs and
unknown keys are allowed.  Without ``keys`` most use a set from the data itself: the post
ids named by the save feed, the category ids it names, or a whole key column.  Beside each
job is the same result in plain SQL, for its default keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import key_frame
from ..operators import changes, integrity, relations, saves, versions
from ..operators.serial import high_water_mark
from ..sources import Blog, scan_table
from ..sources.schemas import BLOG_FOREIGN_KEYS, POST_SAVE_FIELDS

# Default parameters: field names to project (one unknown), the epoch unit of the
# audit columns, section codes and user ids to look up (with a repeat, a NULL and an
# unknown one), the title length limit and the trigger time in epoch seconds
# (2024-04-01 00:00:00 UTC).
FIELD_NAMES = ["title", "created", "colour"]
AUDIT_UNIT = "ms"
SECTION_KEYS = [1, 3, 5, 3, None, 99]
TITLE_LIMIT = 50
STAMP_AS_OF = 1711929600


def _blog(spark: SparkSession, root: str) -> Blog:
    return Blog.load(spark, root)


def _post_keys(spark: SparkSession, blog: Blog, keys) -> DataFrame:
    """The post ids given, or else those the save feed names."""
    return blog.saves.select("post_id") if keys is None else key_frame(spark, keys, "post_id")


# -- lookups and relationships ------------------------------------------------------

def lookup_by_keys(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Posts by id, by default those the save feed names; NULL and unknown ids give nothing."""
    blog = _blog(spark, root)
    return relations.lookup(blog.post, _post_keys(spark, blog, keys), "post_id")


def entity_fields(spark: SparkSession, root: str, names=tuple(FIELD_NAMES)) -> DataFrame:
    """Posts as ``id`` plus the named attributes without their prefix."""
    return relations.fields(scan_table(spark, root, "post"), "post", list(names))


def audit_times(spark: SparkSession, root: str, unit: str = AUDIT_UNIT) -> DataFrame:
    """Post audit columns decoded as epoch milliseconds (or seconds)."""
    return relations.audit_times(scan_table(spark, root, "post"), "post", unit)


def post_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Every post with its category's attributes, NULL when the category is missing."""
    blog = _blog(spark, root)
    return relations.with_parent(blog.post, blog.category, "category_id",
                                 ["category_title", "section_id", "category_created",
                                  "category_updated"])


def comment_with_post(spark: SparkSession, root: str) -> DataFrame:
    """Every comment with its post's attributes, NULL when the post is missing."""
    blog = _blog(spark, root)
    return relations.with_parent(blog.comment, blog.post, "post_id",
                                 ["post_title", "post_content", "category_id", "post_created",
                                  "post_updated"])


def comment_with_user(spark: SparkSession, root: str) -> DataFrame:
    """Every comment with its author's attributes, NULL when the user is missing."""
    blog = _blog(spark, root)
    return relations.with_parent(blog.comment, blog.user, "user_id",
                                 ["user_name", "user_email", "user_age", "user_created",
                                  "user_updated"])


def category_posts(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Posts of a set of categories, by default those the save feed names."""
    blog = _blog(spark, root)
    wanted = (blog.saves.select("category_id") if keys is None
              else key_frame(spark, keys, "category_id"))
    return relations.children(wanted, blog.post, "category_id")


def post_comments(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Comments of a set of posts, by default those the save feed names."""
    blog = _blog(spark, root)
    return relations.children(_post_keys(spark, blog, keys), blog.comment, "post_id")


def user_comments(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Comments written by a set of users, by default all who wrote one."""
    comment = scan_table(spark, root, "post_comment")
    wanted = comment.select("user_id") if keys is None else key_frame(spark, keys, "user_id")
    return relations.children(wanted, comment, "user_id")


def section_categories(spark: SparkSession, root: str, keys=tuple(SECTION_KEYS)) -> DataFrame:
    """Blog categories of a set of section codes."""
    category = scan_table(spark, root, "blog_category")
    return relations.children(key_frame(spark, keys, "section_id"), category, "section_id")


def post_tags(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Tags of a set of posts, by default those the save feed names; one row per link."""
    blog = _blog(spark, root)
    return relations.related(_post_keys(spark, blog, keys), blog.post_tag, blog.tag, "post_id", "tag_id")


def tag_posts(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Posts of a set of tags, by default every tag; one row per link."""
    blog = _blog(spark, root)
    wanted = blog.tag.select("tag_id") if keys is None else key_frame(spark, keys, "tag_id")
    return relations.related(wanted, blog.post_tag, blog.post, "tag_id", "post_id")


# -- changes ------------------------------------------------------------------------

def _insert_saves(blog: Blog) -> DataFrame:
    return saves.distinct_saves(blog.saves).where(F.col("post_id").isNull())


def insert_posts_with_keys(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The post table with the feed's new posts appended, and each insert's new key."""
    blog = _blog(spark, root)
    start = high_water_mark(blog.post, "post_id")
    new = saves.new_posts(_insert_saves(blog), blog.post.schema, start)
    return blog.post.unionByName(new.select(*blog.post.columns)), new.select("save_id", "post_id")


def insert_posts(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed's new posts with fresh serial keys."""
    return insert_posts_with_keys(spark, root)[0]


def update_posts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest save of each post, column by column as it names them."""
    blog = _blog(spark, root)
    batch = changes.latest_change(saves.distinct_saves(blog.saves), "post_id", POST_SAVE_FIELDS,
                                  saves.ORDER)
    return changes.update_rows(blog.post, batch, "post_id", POST_SAVE_FIELDS)


def set_post_category(spark: SparkSession, root: str) -> DataFrame:
    """Move each post to the category its latest category-setting save names."""
    blog = _blog(spark, root)
    moving = saves.distinct_saves(blog.saves).where(F.array_contains("set_fields", "category_id"))
    moves = changes.latest_change(moving, "post_id", ["category_id"], saves.ORDER)
    return changes.set_parent(blog.post, moves, "post_id", "category_id")


def delete_posts(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Remove posts by id, by default those the save feed names; comments and links stay."""
    blog = _blog(spark, root)
    return changes.delete_rows(blog.post, _post_keys(spark, blog, keys), "post_id")


def save_posts(spark: SparkSession, root: str) -> DataFrame:
    """Apply every save: insert without a key, update a known key, ignore the rest."""
    blog = _blog(spark, root)
    return saves.apply_saves(blog.post, blog.saves, None, stamp=False).post


def stamp_created(spark: SparkSession, root: str, as_of: int = STAMP_AS_OF) -> DataFrame:
    """New-post saves stamped with their creation time."""
    blog = _blog(spark, root)
    rows = saves.masked_values(_insert_saves(blog)).select(
        "save_id", *POST_SAVE_FIELDS, F.lit(None).cast("int").alias("post_created"),
        F.lit(None).cast("int").alias("post_updated"))
    return changes.stamp_created(rows, "post", as_of)


def stamp_updated(spark: SparkSession, root: str, as_of: int = STAMP_AS_OF) -> DataFrame:
    """Saves that update a stored post, stamped with the update time."""
    blog = _blog(spark, root)
    updating = saves.distinct_saves(blog.saves).join(blog.post.select("post_id"), "post_id",
                                                      "left_semi")
    rows = updating.select("save_id", "post_id", F.lit(None).cast("int").alias("post_updated"))
    return changes.stamp_updated(rows, "post", as_of)


def to_entity_table(spark: SparkSession, root: str) -> DataFrame:
    """New-post saves shaped as the declared ``article`` entity (title and text)."""
    blog = _blog(spark, root)
    raw = saves.masked_values(_insert_saves(blog))
    return integrity.to_entity_table(
        raw, "article", [("title", "post_title", T.StringType()), ("text", "post_content", T.StringType())],
        saves.ORDER)


def to_link_table(spark: SparkSession, root: str) -> DataFrame:
    """Post-tag pairs as the declared link table of ``post`` and ``tag``."""
    return integrity.to_link_table(scan_table(spark, root, "post__tag"), "tag", "post")


# -- checks -------------------------------------------------------------------------

def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Save ids held by several feed rows (redeliveries), or NULL."""
    return integrity.primary_key_violations(scan_table(spark, root, "post_save"), "save_id")


def orphans(spark: SparkSession, root: str) -> DataFrame:
    """Comments whose author names no user."""
    blog = _blog(spark, root)
    return integrity.orphans(blog.comment, "user_id", blog.user)


def blocked_deletes(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Of a set of posts, by default those the feed names, the ones a comment references."""
    blog = _blog(spark, root)
    return integrity.blocked_deletes(_post_keys(spark, blog, keys), blog.comment, "post_id")


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Post-tag links with a NULL key."""
    return integrity.null_violations(scan_table(spark, root, "post__tag"), ["post_id", "tag_id"])


def length_violations(spark: SparkSession, root: str, limit: int = TITLE_LIMIT) -> DataFrame:
    """Post titles over the length limit once trailing spaces are removed."""
    return integrity.length_violations(scan_table(spark, root, "post"), "post_title", limit,
                                       "post_id")


def blog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every key, foreign-key, NULL-link and title-length finding across the blog tables."""
    blog = _blog(spark, root)
    tables = {"blog_category": blog.category, "blog_user": blog.user, "post": blog.post,
              "post_comment": blog.comment, "tag": blog.tag, "post__tag": blog.post_tag}
    keys = {"blog_category": "category_id", "blog_user": "user_id", "post": "post_id",
            "post_comment": "comment_id", "tag": "tag_id"}
    return integrity.integrity_report(tables, keys, BLOG_FOREIGN_KEYS,
                                      {"post__tag": ["post_id", "tag_id"]},
                                      [("post", "post_title", TITLE_LIMIT, "post_id")])


# -- overviews ----------------------------------------------------------------------

def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def post_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per post: its category title, comment count and tag-link count."""
    blog = _blog(spark, root)
    comments = _count_by(blog.comment, "post_id", "comments")
    links = blog.post_tag.join(blog.tag.select("tag_id"), "tag_id", "left_semi")
    tags = _count_by(links, "post_id", "tags")
    out = (blog.post.select("post_id", "post_title", "category_id")
           .join(blog.category.select("category_id", "category_title"), "category_id", "left")
           .join(comments, "post_id", "left").join(tags, "post_id", "left"))
    return out.select("post_id", "post_title", "category_title",
                      F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
                      F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags"))


def tag_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: links to existing posts and the distinct posts among them.

    Links are counted per (tag, post) first, so the distinct count is a second,
    much smaller aggregation instead of a set per tag.
    """
    blog = _blog(spark, root)
    links = blog.post_tag.where(F.col("tag_id").isNotNull()).join(
        blog.post.select("post_id"), "post_id", "left_semi")
    pairs = links.groupBy("tag_id", "post_id").agg(F.count(F.lit(1)).alias("n"))
    per_tag = pairs.groupBy("tag_id").agg(F.sum("n").alias("links"), F.count(F.lit(1)).alias("posts"))
    return blog.tag.select("tag_id", "tag_name").join(per_tag, "tag_id", "left").select(
        "tag_id", "tag_name", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def user_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: comments written and the first and last comment times."""
    blog = _blog(spark, root)
    per_user = blog.comment.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"), F.min("comment_created").alias("first_created"),
        F.max("comment_created").alias("last_created"))
    return blog.user.select("user_id", "user_name").join(per_user, "user_id", "left").select(
        "user_id", "user_name", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        "first_created", "last_created")


def section_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per section: its categories, posts and comments, also for sections that only categories
    name.

    Comments are counted per post and posts per category before each join, so a post with a
    large share of all comments is one row by then.
    """
    blog = _blog(spark, root)
    comments = _count_by(blog.comment, "post_id", "comments")
    posts = blog.post.where(F.col("category_id").isNotNull()).select("post_id", "category_id").join(
        comments, "post_id", "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("comments").alias("comments"))
    counts = blog.category.where(F.col("section_id").isNotNull()).select("section_id", "category_id").join(
        posts, "category_id", "left").groupBy("section_id").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("posts").alias("posts"), F.sum("comments").alias("comments"))
    known = blog.section.select("section_id", "section_title", F.lit(True).alias("known"))
    return known.join(counts, "section_id", "full").select(
        "section_id", "section_title", F.coalesce("known", F.lit(False)).alias("known"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("categories", "posts", "comments")])


def post_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every post, rebuilt from the save feed, with the time it was valid."""
    blog = _blog(spark, root)
    return versions.post_versions(blog.post, blog.saves, blog.category)


# -- the same results in SQL --------------------------------------------------------

_SAVES = ("SELECT DISTINCT save_id, post_id, post_title, post_content, category_id, set_fields, "
          "saved_at FROM post_save")
_MASKED = ("CASE WHEN list_contains(set_fields, 'post_title') THEN post_title END AS post_title, "
           "CASE WHEN list_contains(set_fields, 'post_content') THEN post_content END AS post_content, "
           "CASE WHEN list_contains(set_fields, 'category_id') THEN category_id END AS category_id")
_NEW_KEY = ("(SELECT COALESCE(MAX(post_id), 0) FROM post) + "
            "ROW_NUMBER() OVER (ORDER BY saved_at, save_id)")

LOOKUP_BY_KEYS_SQL = "SELECT * FROM post WHERE post_id IN (SELECT post_id FROM post_save)"

ENTITY_FIELDS_SQL = """
SELECT post_id AS id, post_title AS title, post_created AS created, CAST(NULL AS VARCHAR) AS colour
FROM post"""

AUDIT_TIMES_SQL = """
SELECT post_id, make_timestamp(CAST(post_created AS BIGINT) * 1000) AS post_created,
       make_timestamp(CAST(post_updated AS BIGINT) * 1000) AS post_updated
FROM post"""

POST_WITH_CATEGORY_SQL = """
SELECT p.*, c.category_title, c.section_id, c.category_created, c.category_updated
FROM post p LEFT JOIN blog_category c ON p.category_id = c.category_id"""

COMMENT_WITH_POST_SQL = """
SELECT c.*, p.post_title, p.post_content, p.category_id, p.post_created, p.post_updated
FROM post_comment c LEFT JOIN post p ON c.post_id = p.post_id"""

COMMENT_WITH_USER_SQL = """
SELECT c.*, u.user_name, u.user_email, u.user_age, u.user_created, u.user_updated
FROM post_comment c LEFT JOIN blog_user u ON c.user_id = u.user_id"""

CATEGORY_POSTS_SQL = "SELECT * FROM post WHERE category_id IN (SELECT category_id FROM post_save)"
POST_COMMENTS_SQL = "SELECT * FROM post_comment WHERE post_id IN (SELECT post_id FROM post_save)"
USER_COMMENTS_SQL = "SELECT * FROM post_comment WHERE user_id IN (SELECT user_id FROM post_comment)"
SECTION_CATEGORIES_SQL = (
    "SELECT * FROM blog_category WHERE section_id IN ("
    + ", ".join(str(k) for k in SECTION_KEYS if k is not None) + ")")

POST_TAGS_SQL = """
SELECT l.post_id, l.tag_id, t.tag_name, t.tag_created, t.tag_updated
FROM post__tag l JOIN tag t ON l.tag_id = t.tag_id
WHERE l.post_id IN (SELECT post_id FROM post_save)"""

TAG_POSTS_SQL = """
SELECT l.tag_id, l.post_id, p.post_title, p.post_content, p.category_id, p.post_created,
       p.post_updated
FROM post__tag l JOIN post p ON l.post_id = p.post_id
WHERE l.tag_id IN (SELECT tag_id FROM tag)"""

INSERT_POSTS_SQL = f"""
SELECT * FROM post
UNION ALL
SELECT CAST({_NEW_KEY} AS BIGINT) AS post_id, {_MASKED},
       CAST(NULL AS INTEGER) AS post_created, CAST(NULL AS INTEGER) AS post_updated
FROM ({_SAVES} WHERE post_id IS NULL)"""

_LATEST = f"""
WITH s AS ({_SAVES} WHERE post_id IS NOT NULL {{extra}}),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id
                                                  ORDER BY saved_at DESC, save_id DESC) AS rn
                     FROM s) WHERE rn = 1)"""

UPDATE_POSTS_SQL = _LATEST.format(extra="") + """
SELECT p.post_id,
       CASE WHEN list_contains(l.set_fields, 'post_title') THEN l.post_title ELSE p.post_title END
         AS post_title,
       CASE WHEN list_contains(l.set_fields, 'post_content') THEN l.post_content
            ELSE p.post_content END AS post_content,
       CASE WHEN list_contains(l.set_fields, 'category_id') THEN l.category_id
            ELSE p.category_id END AS category_id,
       p.post_created, p.post_updated
FROM post p LEFT JOIN l ON p.post_id = l.post_id"""

SET_POST_CATEGORY_SQL = _LATEST.format(extra="AND list_contains(set_fields, 'category_id')") + """
SELECT p.post_id, p.post_title, p.post_content,
       CASE WHEN l.post_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
       p.post_created, p.post_updated
FROM post p LEFT JOIN l ON p.post_id = l.post_id"""

DELETE_POSTS_SQL = """
SELECT * FROM post
WHERE post_id NOT IN (SELECT post_id FROM post_save WHERE post_id IS NOT NULL)"""


def _column_wise_sql(accepted: str, created: str, updated: str) -> str:
    """Saves applied column by column: the latest accepted save naming a column wins it."""
    def latest(column: str) -> str:
        return (f"{column}_w AS (SELECT post_id, {column} AS v FROM (SELECT *, ROW_NUMBER() OVER "
                f"(PARTITION BY post_id ORDER BY saved_at DESC, save_id DESC) AS rn FROM a "
                f"WHERE post_id IS NOT NULL AND list_contains(set_fields, '{column}')) WHERE rn = 1)")
    return f"""
WITH s AS ({_SAVES}),
a AS (SELECT * FROM s WHERE {accepted}),
{latest('post_title')},
{latest('post_content')},
{latest('category_id')},
touched AS (SELECT DISTINCT post_id FROM a WHERE post_id IS NOT NULL)
SELECT p.post_id,
       CASE WHEN t.post_id IS NOT NULL THEN t.v ELSE p.post_title END AS post_title,
       CASE WHEN c.post_id IS NOT NULL THEN c.v ELSE p.post_content END AS post_content,
       CASE WHEN g.post_id IS NOT NULL THEN g.v ELSE p.category_id END AS category_id,
       p.post_created,
       CASE WHEN x.post_id IS NOT NULL THEN {updated} ELSE p.post_updated END AS post_updated
FROM post p
LEFT JOIN post_title_w t ON p.post_id = t.post_id
LEFT JOIN post_content_w c ON p.post_id = c.post_id
LEFT JOIN category_id_w g ON p.post_id = g.post_id
LEFT JOIN touched x ON p.post_id = x.post_id
UNION ALL
SELECT CAST({_NEW_KEY} AS BIGINT) AS post_id, {_MASKED},
       {created} AS post_created, CAST(NULL AS INTEGER) AS post_updated
FROM a WHERE post_id IS NULL"""


SAVE_POSTS_SQL = _column_wise_sql("TRUE", "CAST(NULL AS INTEGER)", "p.post_updated")

STAMP_CREATED_SQL = f"""
SELECT save_id, {_MASKED}, CAST({STAMP_AS_OF} AS INTEGER) AS post_created,
       CAST(NULL AS INTEGER) AS post_updated
FROM ({_SAVES} WHERE post_id IS NULL)"""

STAMP_UPDATED_SQL = f"""
SELECT DISTINCT save_id, post_id, CAST({STAMP_AS_OF} AS INTEGER) AS post_updated
FROM post_save WHERE post_id IN (SELECT post_id FROM post)"""

TO_ENTITY_TABLE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY saved_at, save_id) AS BIGINT) AS article_id,
       CASE WHEN list_contains(set_fields, 'post_title') THEN post_title END AS article_title,
       CASE WHEN list_contains(set_fields, 'post_content') THEN post_content END AS article_text,
       CAST(NULL AS TIMESTAMP) AS article_created, CAST(NULL AS TIMESTAMP) AS article_updated
FROM ({_SAVES} WHERE post_id IS NULL)"""

TO_LINK_TABLE_SQL = "SELECT post_id, tag_id FROM post__tag"

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT save_id AS key_value, COUNT(*) AS rows FROM post_save
GROUP BY save_id HAVING COUNT(*) > 1 OR save_id IS NULL"""

ORPHANS_SQL = """
SELECT c.* FROM post_comment c
WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM blog_user u WHERE u.user_id = c.user_id)"""

BLOCKED_DELETES_SQL = """
SELECT DISTINCT post_id FROM post_save
WHERE post_id IS NOT NULL AND post_id IN (SELECT post_id FROM post_comment)"""

NULL_VIOLATIONS_SQL = "SELECT post_id, tag_id FROM post__tag WHERE post_id IS NULL OR tag_id IS NULL"

LENGTH_VIOLATIONS_SQL = f"""
SELECT post_id, post_title, CAST(length(post_title) AS INTEGER) AS length
FROM post WHERE length(rtrim(post_title, ' ')) > {TITLE_LIMIT}"""


def integrity_report_sql(keys: dict[str, str], foreign_keys, links: dict[str, list[str]],
                lengths) -> str:
    """The integrity report over the given keys and rules, written as SQL."""
    parts = []
    for table, key in keys.items():
        parts.append(
            f"SELECT '{table}' AS table_name, '{key}' AS column_name, "
            f"CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, "
            f"CAST({key} AS BIGINT) AS value, COUNT(*) AS rows FROM {table} "
            f"GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1")
    for child, fk, parent, pk in foreign_keys:
        parts.append(
            f"SELECT '{child}', '{fk}', 'orphan', CAST({fk} AS BIGINT), COUNT(*) FROM {child} "
            f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} "
            f"WHERE {pk} IS NOT NULL) GROUP BY {fk}")
    for table, columns in links.items():
        for column in columns:
            parts.append(
                f"SELECT '{table}', '{column}', 'null_link', CAST(NULL AS BIGINT), COUNT(*) "
                f"FROM {table} WHERE {column} IS NULL HAVING COUNT(*) > 0")
    for table, column, limit, key in lengths:
        parts.append(
            f"SELECT '{table}', '{column}', 'too_long', CAST({key} AS BIGINT), CAST(1 AS BIGINT) "
            f"FROM {table} WHERE length(rtrim({column}, ' ')) > {limit}")
    return "\nUNION ALL\n".join(parts)


BLOG_INTEGRITY_REPORT_SQL = integrity_report_sql(
    {"blog_category": "category_id", "blog_user": "user_id", "post": "post_id",
     "post_comment": "comment_id", "tag": "tag_id"},
    BLOG_FOREIGN_KEYS, {"post__tag": ["post_id", "tag_id"]},
    [("post", "post_title", TITLE_LIMIT, "post_id")])

POST_OVERVIEW_SQL = """
SELECT p.post_id, p.post_title, c.category_title,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS comments, CAST(COALESCE(g.n, 0) AS BIGINT) AS tags
FROM post p
LEFT JOIN blog_category c ON p.category_id = c.category_id
LEFT JOIN (SELECT post_id, COUNT(*) AS n FROM post_comment GROUP BY post_id) m
  ON p.post_id = m.post_id
LEFT JOIN (SELECT l.post_id, COUNT(*) AS n FROM post__tag l JOIN tag t ON l.tag_id = t.tag_id
           GROUP BY l.post_id) g ON p.post_id = g.post_id"""

TAG_POST_COUNTS_SQL = """
SELECT t.tag_id, t.tag_name, CAST(COALESCE(x.links, 0) AS BIGINT) AS links,
       CAST(COALESCE(x.posts, 0) AS BIGINT) AS posts
FROM tag t
LEFT JOIN (SELECT l.tag_id, COUNT(*) AS links, COUNT(DISTINCT l.post_id) AS posts
           FROM post__tag l JOIN post p ON l.post_id = p.post_id GROUP BY l.tag_id) x
  ON t.tag_id = x.tag_id"""

USER_COMMENT_COUNTS_SQL = """
SELECT u.user_id, u.user_name, CAST(COALESCE(x.n, 0) AS BIGINT) AS comments,
       x.first_created, x.last_created
FROM blog_user u
LEFT JOIN (SELECT user_id, COUNT(*) AS n, MIN(comment_created) AS first_created,
                  MAX(comment_created) AS last_created
           FROM post_comment GROUP BY user_id) x ON u.user_id = x.user_id"""

SECTION_OVERVIEW_SQL = """
WITH sections AS (SELECT section_id FROM blog_section
                  UNION SELECT section_id FROM blog_category WHERE section_id IS NOT NULL)
SELECT s.section_id, b.section_title, b.section_id IS NOT NULL AS known,
       COUNT(DISTINCT c.category_id) AS categories, COUNT(DISTINCT p.post_id) AS posts,
       COUNT(DISTINCT m.comment_id) AS comments
FROM sections s LEFT JOIN blog_section b ON s.section_id = b.section_id
LEFT JOIN blog_category c ON c.section_id = s.section_id
LEFT JOIN post p ON p.category_id = c.category_id
LEFT JOIN post_comment m ON m.post_id = p.post_id
GROUP BY s.section_id, b.section_title, b.section_id"""

_CARRIED = ", ".join(
    f"struct_extract(LAST_VALUE(CASE WHEN save_id IS NULL OR list_contains(set_fields, '{c}') "
    f"THEN struct_pack(v := {c}) END IGNORE NULLS) OVER w, 'v') AS {c}" for c in POST_SAVE_FIELDS)
POST_VERSION_HISTORY_SQL = f"""
WITH a AS (SELECT * FROM ({_SAVES}) WHERE NOT COALESCE(
             list_contains(set_fields, 'category_id') AND category_id IS NOT NULL
             AND category_id NOT IN (SELECT category_id FROM blog_category), FALSE)),
e AS (
  SELECT post_id, NULL AS save_id, post_title, post_content, category_id, NULL AS set_fields,
         CAST(NULL AS TIMESTAMP) AS saved_at FROM post
  UNION ALL
  SELECT post_id, save_id, post_title, post_content, category_id, set_fields, saved_at
  FROM a WHERE post_id IN (SELECT post_id FROM post)
  UNION ALL
  SELECT {_NEW_KEY}, save_id, post_title, post_content, category_id, set_fields, saved_at
  FROM a WHERE post_id IS NULL)
SELECT post_id, ROW_NUMBER() OVER w AS version, save_id, {_CARRIED},
       saved_at AS valid_from, LEAD(saved_at) OVER w AS valid_to
FROM e WINDOW w AS (PARTITION BY post_id ORDER BY saved_at NULLS FIRST, save_id NULLS FIRST)"""
