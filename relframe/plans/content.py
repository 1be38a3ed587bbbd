"""Ready-to-run jobs over whole blogs: deleting sections with all they hold, comparing versions of
the posts, taking in another blog, and proposing tags.

Jobs write under ``out`` as those in :mod:`relframe.plans.jobs` do: a finished result is read back
as long as the tables and parameters it was made from stay the same.  They write tables as
``<table>.parquet``, so the folder of a result can be the ``root`` of the next job.  The same
results in SQL are at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import key_frame
from ..operators import saves, suggestions, transfer
from ..operators.changes import delete_rows
from ..operators.differences import row_changes
from ..sources import Blog, attempts, reads_from, scan_table, table_path, write_table
from ..sources.schemas import BLOG_FOREIGN_KEYS, PRIMARY_KEYS
from .blog import STAMP_AS_OF
from .jobs import APPLY_POST_SAVES_SQL, _out, _state

# Default parameters: sections to delete (one of them deleted before, with categories left
# behind), and posts to delete.
SECTION_IDS = [2, 5]
POST_IDS = [1, 2, 3]

# What a section holds, from the top down: each table with the column that names its parent.
SECTION_CONTENTS = {"blog_section": "section_id", "blog_category": "section_id", "post": "category_id",
                    "post_comment": "post_id", "post__tag": "post_id"}

# Every foreign key of the blog tables, by table: column and parent.
PARENTS = {"blog_section": {}, "blog_category": {"section_id": "blog_section"}, "blog_user": {}, "tag": {},
           **{t: {fk: parent for child, fk, parent, _ in BLOG_FOREIGN_KEYS if child == t}
              for t in ("post", "post_comment", "post__tag")}}


def _refuse_inputs(tables: dict[str, DataFrame], target: str) -> None:
    for name, rows in tables.items():
        if reads_from(rows, target):
            raise ValueError(f"refusing to write to {target}: {name} is read from it")


def delete_sections(spark: SparkSession, root: str, out: str | None = None, ids=tuple(SECTION_IDS)) -> DataFrame:
    """Delete blog sections with their categories, posts, comments and tag links.

    Writes the five new tables, and the deleted rows of each under ``deleted``.  Returns per table
    how many rows were read, deleted and kept.  Rows that named nothing before stay, but
    categories of a section in ``ids`` go even if the section itself is gone.
    """
    ids, target = sorted(set(ids)), _out(spark, out, "delete_sections")
    tables = {t: scan_table(spark, root, t) for t in SECTION_CONTENTS}
    _refuse_inputs(tables, target)

    def write(path: str) -> None:
        gone = {"section_id": key_frame(spark, ids, "section_id")}
        for name, column in SECTION_CONTENTS.items():
            rows, deleted = tables[name], table_path(f"{path}/deleted", name)
            write_table(rows.join(gone[column], column, "left_semi").select(*rows.columns), deleted)
            write_table(delete_rows(rows, gone[column], column), table_path(path, name))
            key = PRIMARY_KEYS.get(name)
            if key and key not in gone:
                gone[key] = spark.read.schema(rows.schema).parquet(deleted).select(key)

    done = attempts.once(spark, target, write, _state(spark, root, list(SECTION_CONTENTS), ids=ids))

    def summary(name: str) -> DataFrame:
        read = lambda folder: spark.read.schema(tables[name].schema).parquet(table_path(folder, name))
        both = read(done).select(F.lit(False).alias("deleted")).union(read(f"{done}/deleted").select(F.lit(True)))
        return both.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("deleted").alias("rows_deleted"),
                        F.count_if(~F.col("deleted")).alias("rows_kept")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(summary, SECTION_CONTENTS))


def find_changed_posts(spark: SparkSession, root: str, out: str | None = None, as_of: int = STAMP_AS_OF,
                       ids=tuple(POST_IDS)) -> DataFrame:
    """Which posts change when the save feed is applied and the posts in ``ids`` are deleted.

    Writes the changed rows only, so that a database can be brought up to date with them:
    ``change=inserted`` and ``change=updated`` hold rows with their new values, ``change=deleted``
    holds keys.  Returns each key with its kind of change and the columns that differ.
    """
    ids, target, blog = sorted(set(ids)), _out(spark, out, "changed_posts"), Blog.load(spark, root)
    _refuse_inputs({"post": blog.post}, target)

    def write(path: str) -> None:
        new = saves.apply_saves(blog.post, blog.saves, blog.category, as_of).post
        new = delete_rows(new, key_frame(spark, ids, "post_id"), "post_id")
        write_table(row_changes(blog.post, new, "post_id"), path, partition_by=["change"])

    done = attempts.once(spark, target, write, _state(
        spark, root, ["post", "post_save", "blog_category"], as_of=as_of, ids=ids))
    return changed_posts(spark, done, blog.post).select("post_id", "change", "changed_columns")


def changed_posts(spark: SparkSession, folder: str, post: DataFrame) -> DataFrame:
    """The changes that :func:`find_changed_posts` wrote to ``folder``, with all new values."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in post.schema)
    return spark.read.schema(f"{columns}, changed_columns array<string>, change string").parquet(folder)


def import_blog(spark: SparkSession, root: str, incoming: str, out: str | None = None) -> DataFrame:
    """Add the blog stored under ``incoming`` to the one under ``root``, with fresh keys.

    Writes the seven new tables; ``keys/<table>``, the new key of each incoming row; and
    ``left_out``, the incoming tag links that name no incoming post or tag, with the reason.
    Other references to missing rows become NULL.  Returns the new comments.
    """
    target = _out(spark, out, "import_blog")
    stored, added = ({t: scan_table(spark, folder, t) for t in PARENTS} for folder in (root, incoming))
    _refuse_inputs(stored, target)
    _refuse_inputs(added, target)

    def write(path: str) -> None:
        keys = {}
        for name in PARENTS:
            if name in PRIMARY_KEYS:
                write_table(transfer.fresh_keys(stored[name], added[name], PRIMARY_KEYS[name]), f"{path}/keys/{name}")
                keys[name] = spark.read.schema("old_key bigint, new_key bigint").parquet(f"{path}/keys/{name}")
        for name, parents in PARENTS.items():
            new = {column: keys[parent] for column, parent in parents.items()}
            if name in PRIMARY_KEYS:
                rows = transfer.rekeyed(added[name], {PRIMARY_KEYS[name]: keys[name], **new})
            else:
                write_table(transfer.broken_links(added[name], new), f"{path}/left_out")
                rows = transfer.rekeyed(added[name], new).dropna(subset=list(new))
            write_table(stored[name].unionByName(rows, allowMissingColumns=True), table_path(path, name))

    state = _state(spark, root, list(PARENTS), incoming=_state(spark, incoming, list(PARENTS)))
    return scan_table(spark, attempts.once(spark, target, write, state), "post_comment")


def suggest_post_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags that a post's title or content names but that the post doesn't carry."""
    blog = Blog.load(spark, root)
    return suggestions.suggested_tags(blog.post, blog.tag, blog.post_tag)


# -- the same results in SQL --------------------------------------------------------

_IDS = ", ".join(map(str, SECTION_IDS))
_GONE = {
    "blog_section": f"section_id IN ({_IDS})",
    "blog_category": f"section_id IN ({_IDS})",
    "post": f"category_id IN (SELECT category_id FROM blog_category WHERE section_id IN ({_IDS}))",
}
_GONE |= dict.fromkeys(["post_comment", "post__tag"], f"post_id IN (SELECT post_id FROM post WHERE {_GONE['post']})")
DELETE_SECTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE {gone}) AS rows_deleted, "
    f"COUNT(*) - COUNT(*) FILTER (WHERE {gone}) AS rows_kept FROM {t}" for t, gone in _GONE.items())

_COMPARED = ["post_title", "post_content", "category_id", "post_created", "post_updated"]
FIND_CHANGED_POSTS_SQL = f"""
WITH new AS (SELECT * FROM ({APPLY_POST_SAVES_SQL}) WHERE post_id NOT IN ({', '.join(map(str, POST_IDS))})),
both_versions AS (
  SELECT COALESCE(o.post_id, n.post_id) AS post_id,
         CASE WHEN o.post_id IS NULL THEN 'inserted' WHEN n.post_id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
         list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}],
                     lambda c: c IS NOT NULL) AS differ
  FROM post o FULL JOIN new n ON o.post_id = n.post_id)
SELECT post_id, change, CASE WHEN change = 'updated' THEN differ END AS changed_columns
FROM both_versions WHERE change <> 'updated' OR len(differ) > 0"""

_PLAIN = r"regexp_replace(lower({}), '[ \t\r\n]+', ' ', 'g')"
# Most names that a text contains stand by themselves at once, which one fixed pattern tells.
_STANDS_IN = r"""CASE WHEN NOT COALESCE(contains({0}, name), FALSE) THEN FALSE
  WHEN regexp_matches(replace({0}, name, chr(1)), '(^|[^\p{{L}}\p{{M}}\p{{Nd}}\x01])\x01($|[^\p{{L}}\p{{M}}\p{{Nd}}\x01])') THEN TRUE
  ELSE regexp_matches({0}, '(^|[^\p{{L}}\p{{M}}\p{{Nd}}])' || regexp_escape(name) || '($|[^\p{{L}}\p{{M}}\p{{Nd}}])') END"""
SUGGEST_POST_TAGS_SQL = f"""
WITH named AS MATERIALIZED (SELECT tag_id, trim({_PLAIN.format('tag_name')}) AS name FROM tag),
names AS MATERIALIZED (SELECT name, MIN(tag_id) AS tag_id FROM named WHERE name <> '' GROUP BY name),
texts AS MATERIALIZED (
  SELECT post_id, {_PLAIN.format('post_title')} AS title, {_PLAIN.format('post_content')} AS content FROM post),
found AS MATERIALIZED (
  SELECT post_id, tag_id, name, {_STANDS_IN.format('title')} AS in_title, {_STANDS_IN.format('content')} AS in_content
  FROM texts, names)
SELECT post_id, tag_id, in_title FROM found f
WHERE (in_title OR in_content) AND NOT EXISTS (
  SELECT 1 FROM post__tag l JOIN named n ON l.tag_id = n.tag_id WHERE l.post_id = f.post_id AND n.name = f.name)"""
