"""Jobs that write tables: guarded rewrites, applying the save feed, daily replay,
incremental key assignment and loading raw tables with quarantine.

A job writes under ``out``; when ``out`` is not given it takes a fresh folder under
the session's shared work folder (``spark.checkpoint.dir``).  Jobs never write to a
location they read and never remove or overwrite what is already there: simple
rewrites refuse an ``out`` that exists, and jobs that can be run again after a stop
keep their outputs in committed attempt folders (:mod:`relframe.sources.attempts`).
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import duplicates, loading, saves
from ..operators.changes import delete_rows
from ..operators import shop as shop_ops
from ..operators.integrity import integrity_report
from ..operators.serial import high_water_mark, number_rows
from ..session import new_work_path
from ..sources import Blog, Shop, attempts, reads_from, scan_table, table_path, write_by_key, write_table
from ..sources.schemas import (BLOG_FOREIGN_KEYS, PRIMARY_KEYS, SHOP_FOREIGN_KEYS)
from . import shop as shop_plans
from .blog import (_SAVES, STAMP_AS_OF, _column_wise_sql, integrity_report_sql)
from .shop import ENABLED_IDS, POPULAR_THRESHOLD


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out.rstrip("/") if out else new_work_path(spark, label)


def _state(spark: SparkSession, root: str, tables: list[str], **parameters) -> str:
    """What a finished result must have been made from to be read back."""
    return attempts.state_of(spark, [table_path(root, t) for t in tables], **parameters)


# -- guarded rewrites ---------------------------------------------------------------

def scan_post_table(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the stored post table."""
    return scan_table(spark, root, "post")


def write_comment_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the comment table to a new location and return it as read back."""
    target = _out(spark, out, "post_comment")
    comments = scan_table(spark, root, "post_comment")
    write_table(comments, target)
    return spark.read.schema(comments.schema).parquet(target)


def refresh_popular_items(spark: SparkSession, root: str, out: str | None = None,
                          threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Rewrite the item table with best sellers flagged popular, to a new location.

    A run that stopped is run again with the same ``out``; one that finished is read back, if
    neither the tables nor the threshold have changed since.
    """
    target = _out(spark, out, "item")
    items = shop_ops.mark_popular_items(Shop.load(spark, root), threshold)
    if reads_from(items, target):
        raise ValueError(f"refusing to write to {target}: the item table is read from it")
    state = _state(spark, root, ["item", "item__order"], threshold=threshold)
    done = attempts.once(spark, target, lambda path: write_table(items, path), state)
    return spark.read.schema(items.schema).parquet(done)


def set_enabled_categories(spark: SparkSession, root: str, out: str | None = None,
                           ids=tuple(ENABLED_IDS)) -> DataFrame:
    """Rewrite the category table so exactly ``ids`` are enabled, to a new location."""
    target = _out(spark, out, "shop_category")
    categories = shop_ops.enable_categories(Shop.load(spark, root), [i for i in ids if i is not None],
                                            null_as_false=True)
    write_table(categories, target)
    return spark.read.schema(categories.schema).parquet(target)


def merge_duplicate_tags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge tags of one name, up to case and outer white space, and move their post links.

    Writes the new ``tag`` table, the new ``post__tag`` table, which is returned, and ``merged``,
    the remaining tag of each removed one.  Run on its own results, the job changes nothing.
    """
    target, blog = _out(spark, out, "merged_tags"), Blog.load(spark, root)

    def write(path: str) -> None:
        write_table(duplicates.merged_keys(blog.tag, "tag_id", "tag_name"), f"{path}/merged")
        merged = spark.read.schema("removed bigint, kept bigint").parquet(f"{path}/merged")
        write_table(delete_rows(blog.tag, merged, "tag_id"), f"{path}/tag")
        write_table(duplicates.redirected(blog.post_tag, merged, "tag_id"), f"{path}/post__tag")

    done = attempts.once(spark, target, write, _state(spark, root, ["tag", "post__tag"]))
    return spark.read.schema(blog.post_tag.schema).parquet(f"{done}/post__tag")


def store_comments_by_post(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the comments so that those of a few posts are read without most of the others."""
    target, comments = _out(spark, out, "comments_by_post"), scan_table(spark, root, "post_comment")
    write_by_key(comments, target, "post_id")
    return spark.read.schema(comments.schema).parquet(target)


# -- the save feed ------------------------------------------------------------------

def apply_post_saves(spark: SparkSession, root: str, out: str | None = None,
                     as_of: int = STAMP_AS_OF) -> DataFrame:
    """Apply the whole save feed to the post table and write the result.

    Writes ``post`` (the new table), ``key_map`` (save id to new post id) and
    ``quarantine`` (rejected and ignored saves with the reason) together into one attempt
    folder under ``out``, which counts once all three are there.  A run that stopped is run
    again with the same ``out``; one that finished is read back, if neither the tables nor
    ``as_of`` have changed since.
    """
    target = _out(spark, out, "apply_post_saves")
    blog = Blog.load(spark, root)

    def write(path: str) -> None:
        result = saves.apply_saves(blog.post, blog.saves, blog.category, as_of)
        write_table(result.post, f"{path}/post")
        write_table(result.key_map, f"{path}/key_map")
        quarantine = result.classified.where(F.col("status").isin("rejected", "ignored")).withColumn(
            "reason", F.when(F.col("status") == "rejected", "category_id names no blog_category")
            .otherwise("post_id names no post"))
        write_table(quarantine, f"{path}/quarantine")

    done = attempts.once(spark, target, write, _state(spark, root, ["post", "post_save", "blog_category"], as_of=as_of))
    return spark.read.schema(blog.post.schema).parquet(f"{done}/post")


# Days whose tables are written at the same time.
DAYS_AT_ONCE = 4


def _days(feed: DataFrame) -> list[tuple]:
    """Each day of the feed with a mark that changes when its saves, or earlier ones, do."""
    contents = feed.where("day is not null").groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*feed.columns)).alias("bits"))
    found, before = [], ""
    for row in contents.orderBy("day").collect():
        before = hashlib.sha256(f"{before} {row.day} {row.n} {row.bits}".encode()).hexdigest()[:16]
        found.append((row.day, before))
    return found


def _plan_days(spark: SparkSession, blog: Blog, table: DataFrame, feed: DataFrame, first, last,
               path: str) -> None:
    """Classify the saves from ``first`` to ``last``, and write all states that posts go through
    from ``table`` on and the report of each day."""
    part = feed.where(F.col("day").between(F.lit(first), F.lit(last)))
    saves.plan_by_day(table, part, blog.category).write.parquet(f"{path}/saves")
    plan = spark.read.parquet(f"{path}/saves")
    applied = plan.where(F.col("status").isin("insert", "update"))
    saves.daily_states(table, applied, first, last).write.parquet(f"{path}/states")
    status = F.col("status")
    plan.groupBy("day").agg(
        F.count(F.lit(1)).alias("saves"), F.count(F.when(status == "insert", 1)).alias("inserted"),
        F.countDistinct(F.when(status == "update", F.col("post_id"))).alias("updated"),
        F.count(F.when(status == "ignored", 1)).alias("ignored"),
        F.count(F.when(status == "rejected", 1)).alias("rejected")).write.parquet(f"{path}/report")


def replay_post_saves_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the save feed one calendar day at a time and report per day.

    Day ``d`` applies its saves to the table left by the day before, stamped with the
    midnight ending ``d``; keys of new posts continue from the highest one so far.

    One plan holds every state that a post goes through and the days it lasts (see
    :func:`relframe.operators.saves.daily_states`).  From it, each day's post table is written
    and committed by itself, a few days at a time.  A rerun with the same ``out`` goes on after
    the finished days, by the same plan if there is one.  Days are named by the saves that they
    and all earlier ones applied, so new days are added, and where a finished day has gained
    late saves, it and all later ones are done again.
    """
    target = _out(spark, out, "replay_post_saves")
    blog = Blog.load(spark, root)
    feed = saves.distinct_saves(blog.saves).withColumn("day", F.to_date("saved_at"))
    days = [(day, f"{target}/days/{day}-{mark}") for day, mark in _days(feed)]
    done = list(takewhile(bool, (attempts.committed(spark, folder) for _, folder in days)))
    if len(done) < len(days):
        table = spark.read.schema(blog.post.schema).parquet(f"{done[-1]}/post") if done else blog.post
        first, last = days[len(done)][0], days[-1][0]
        plan = attempts.once(spark, f"{target}/plans/{days[-1][1].rsplit('/', 1)[1]}",
                             lambda path: _plan_days(spark, blog, table, feed, first, last, path))
        states = spark.read.parquet(f"{plan}/states")
        reports = {row.day: row for row in spark.read.parquet(f"{plan}/report").collect()}

        def apply(day, folder: str) -> str:
            def write(path: str) -> None:
                now = states.where(F.lit(day).between(F.col("_from"), F.col("_to")))
                now.select(*blog.post.columns).write.parquet(f"{path}/post")
                attempts.touch(spark, f"{path}/_REPORT", json.dumps(reports[day][1:]))
            return attempts.once(spark, folder, write)

        with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
            started = [pool.submit(apply, *day) for day in days[len(done):]]
            try:
                done += [each.result() for each in started]
            except BaseException:
                pool.shutdown(cancel_futures=True)
                raise
    attempt = attempts.new_attempt_id()
    attempts.touch(spark, f"{attempts.attempt_path(f'{target}/runs', attempt)}/_DAYS",
                   json.dumps({str(day): path for (day, _), path in zip(days, done)}))
    attempts.commit(spark, f"{target}/runs", attempt)
    rows = [(day, *json.loads(attempts.text_of(spark, f"{path}/_REPORT"))) for (day, _), path in zip(days, done)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


REPORT_SCHEMA = ("day date, saves bigint, inserted bigint, updated bigint, ignored bigint,"
                 " rejected bigint")


def replayed_table(spark: SparkSession, out: str, day) -> DataFrame:
    """The post table that the last finished replay under ``out`` left after ``day``."""
    run = attempts.committed(spark, f"{out.rstrip('/')}/runs")
    if run is None:
        raise ValueError(f"no finished replay under {out}")
    path = json.loads(attempts.text_of(spark, f"{run}/_DAYS")).get(str(day))
    if path is None:
        raise ValueError(f"the replay under {out} has no saves on {day}")
    return spark.read.parquet(f"{path}/post")


KEYS_SCHEMA = "save_id bigint, post_id bigint, day date"
MARKS_SCHEMA = "day date, mark bigint"


def assign_post_keys_incrementally(spark: SparkSession, root: str,
                                   out: str | None = None) -> DataFrame:
    """Give new posts serial keys day by day from the stored high-water mark.

    Each run is a committed attempt under ``out/runs`` holding the keys it gave and the
    highest key after each of its days.  A run numbers every
    new-post save that has no key yet, whatever its day, from the highest key given so far;
    keys already given never change.  So a save that arrives late gets a later key than one
    numbering of all saves would give it.  A run that stops before committing is never read.
    """
    target = _out(spark, out, "post_keys")
    post, feed = scan_table(spark, root, "post"), scan_table(spark, root, "post_save")
    pending = saves.distinct_saves(feed).where(F.col("post_id").isNull()).select(
        "save_id", "saved_at", F.to_date("saved_at").alias("day"))
    runs_base, start = f"{target}/runs", high_water_mark(post, "post_id")
    done = [f"{runs_base}/{name}" for name in attempts.subfolders(spark, runs_base)
            if attempts.exists(spark, f"{runs_base}/{name}/{attempts.MARK}")]
    if done:
        marks = spark.read.schema(MARKS_SCHEMA).parquet(*[f"{d}/marks" for d in done])
        start = max(start, high_water_mark(marks, "mark"))
        given = spark.read.schema(KEYS_SCHEMA).parquet(*[f"{d}/keys" for d in done])
        pending = pending.join(given.select("save_id"), "save_id", "left_anti")
    attempt = attempts.new_attempt_id()
    run = attempts.attempt_path(runs_base, attempt)
    keyed = number_rows(pending, saves.ORDER, "post_id", start).select("save_id", "day", "post_id")
    keyed.write.parquet(f"{run}/keys")
    written = spark.read.schema(KEYS_SCHEMA).parquet(f"{run}/keys")
    written.groupBy("day").agg(F.max("post_id").alias("mark")).write.parquet(f"{run}/marks")
    attempts.commit(spark, runs_base, attempt)
    keys = spark.read.schema(KEYS_SCHEMA).parquet(*[f"{d}/keys" for d in done + [run]])
    return keys.select("save_id", F.col("day").cast("date").alias("day"), "post_id")


# -- loading raw tables -------------------------------------------------------------

def _load(spark: SparkSession, root: str, out: str | None, label: str, tables: list[str],
          foreign_keys, links: dict[str, list[str]]) -> DataFrame:
    target = _out(spark, out, label)
    raw = {t: scan_table(spark, root, t) for t in tables}
    summaries = []
    for table in tables:
        fks = [(fk, raw[parent], pk) for child, fk, parent, pk in foreign_keys if child == table]
        tagged = loading.tag_rows(raw[table], PRIMARY_KEYS.get(table), fks,
                                  new_work_path(spark, f"{label}-broken-keys"), links.get(table))
        destination = f"{target}/{table}"
        loading.write_tagged(tagged, destination)
        summaries.append(loading.summary(spark, table, destination))
    return reduce(DataFrame.unionByName, summaries)


def load_shop_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the shop tables, keeping clean rows and quarantining key and link breaks."""
    tables = ["shop_category", "item", "shop_customer", "shop_order", "item__order"]
    return _load(spark, root, out, "shop_load", tables, SHOP_FOREIGN_KEYS,
                 {"item__order": ["item_id", "order_id"]})


def load_blog_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the blog tables, keeping clean rows and quarantining key and link breaks."""
    tables = ["blog_category", "blog_user", "post", "post_comment", "tag", "post__tag"]
    return _load(spark, root, out, "blog_load", tables, BLOG_FOREIGN_KEYS,
                 {"post__tag": ["post_id", "tag_id"]})


def shop_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every key, foreign-key and NULL-link finding across the shop tables."""
    shop = Shop.load(spark, root)
    tables = {"shop_category": shop.category, "item": shop.item, "shop_customer": shop.customer,
              "shop_order": shop.order, "item__order": shop.lines}
    keys = {t: PRIMARY_KEYS[t] for t in ("shop_category", "item", "shop_customer", "shop_order")}
    return integrity_report(tables, keys, SHOP_FOREIGN_KEYS, {"item__order": ["item_id", "order_id"]})


# -- the same results in SQL --------------------------------------------------------

SCAN_TABLE_SQL = "SELECT * FROM post"
WRITE_TABLE_SQL = "SELECT * FROM post_comment"
REFRESH_POPULAR_ITEMS_SQL = shop_plans.MARK_POPULAR_ITEMS_SQL
SET_ENABLED_CATEGORIES_SQL = f"""
SELECT category_id, category_title,
       COALESCE(category_id IN ({', '.join(str(i) for i in ENABLED_IDS)}), FALSE) AS category_enabled
FROM shop_category"""

MERGE_DUPLICATE_TAGS_SQL = r"""
WITH named AS (SELECT tag_id, lower(trim(tag_name, chr(32) || chr(9) || chr(10) || chr(13))) AS name FROM tag),
kept AS (SELECT name, MIN(tag_id) AS tag_id FROM named WHERE name <> '' GROUP BY name)
SELECT DISTINCT l.post_id, COALESCE(k.tag_id, l.tag_id) AS tag_id
FROM post__tag l LEFT JOIN named n ON l.tag_id = n.tag_id LEFT JOIN kept k ON n.name = k.name"""
STORE_COMMENTS_BY_POST_SQL = WRITE_TABLE_SQL

_ACCEPTED = ("NOT COALESCE(list_contains(set_fields, 'category_id') AND category_id IS NOT NULL "
             "AND category_id NOT IN (SELECT category_id FROM blog_category "
             "WHERE category_id IS NOT NULL), FALSE)")
APPLY_POST_SAVES_SQL = _column_wise_sql(_ACCEPTED, f"CAST({STAMP_AS_OF} AS INTEGER)",
                                        f"CAST({STAMP_AS_OF} AS INTEGER)")

ASSIGN_POST_KEYS_INCREMENTALLY_SQL = f"""
SELECT save_id, CAST(saved_at AS DATE) AS day,
       CAST((SELECT COALESCE(MAX(post_id), 0) FROM post)
            + ROW_NUMBER() OVER (ORDER BY saved_at, save_id) AS BIGINT) AS post_id
FROM ({_SAVES} WHERE post_id IS NULL)"""

SHOP_INTEGRITY_REPORT_SQL = integrity_report_sql(
    {t: PRIMARY_KEYS[t] for t in ("shop_category", "item", "shop_customer", "shop_order")},
    SHOP_FOREIGN_KEYS, {"item__order": ["item_id", "order_id"]}, [])


def _load_summary_sql(tables: list[str], foreign_keys, links: dict[str, list[str]]) -> str:
    parts = []
    for table in tables:
        bad = []
        for column in links.get(table, []):
            bad.append(f"{column} IS NULL")
        key = PRIMARY_KEYS.get(table)
        if key:
            bad.append(f"{key} IS NULL")
            bad.append(f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)")
        for child, fk, parent, pk in foreign_keys:
            if child == table:
                bad.append(f"({fk} IS NOT NULL AND {fk} NOT IN "
                           f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL))")
        condition = " OR ".join(bad) or "FALSE"
        parts.append(
            f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, "
            f"COUNT(*) FILTER (WHERE NOT bad) AS rows_kept, "
            f"COUNT(*) FILTER (WHERE bad) AS rows_quarantined "
            f"FROM (SELECT COALESCE({condition}, FALSE) AS bad FROM {table})")
    return "\nUNION ALL\n".join(parts)


LOAD_SHOP_TABLES_SQL = _load_summary_sql(
    ["shop_category", "item", "shop_customer", "shop_order", "item__order"], SHOP_FOREIGN_KEYS,
    {"item__order": ["item_id", "order_id"]})
LOAD_BLOG_TABLES_SQL = _load_summary_sql(
    ["blog_category", "blog_user", "post", "post_comment", "tag", "post__tag"], BLOG_FOREIGN_KEYS,
    {"post__tag": ["post_id", "tag_id"]})
