"""Suggestions: items that go with what a customer ordered, and tags that a post names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import dealt
from .baskets import bought_together
from .ranking import highest

# Orders of one customer whose items are added up in one task.
ORDERS_PER_PART = 200_000


def related_items(held: DataFrame, most: int, rows: int | None = None) -> DataFrame:
    """``item_id`` and ``related``: the ``most`` items that most orders hold together with it.

    ``held`` has distinct ``order_id, item_id``, about ``rows`` of them if known.  Each entry has an
    ``item_id`` and ``orders``; equal counts go by the lower id.  The lists are dealt out by item, in
    enough parts for ``rows`` rows that each look one up.
    """
    rows = held.count() if rows is None else rows
    pair = lambda item, other: F.struct(F.col(item).alias("item_id"), F.col(other).alias("other"), "orders")
    both = bought_together(held, rows=rows).select(F.inline(F.array(pair("item_a", "item_b"), pair("item_b", "item_a"))))
    best = highest(both, "item_id", "other", "orders", most)
    return dealt(best, rows * most, "item_id").groupBy("item_id").agg(
        F.collect_list(F.struct(F.col("other").alias("item_id"), "orders")).alias("related"))


def suggested_items(held: DataFrame, orders: DataFrame, customers: DataFrame, most: int = 10,
                    rows: int | None = None) -> DataFrame:
    """Up to ``most`` items per customer that go with what they ordered and that they don't have.

    The ``score`` of an item adds up, over the customer's items that it is related to, how many
    orders hold both; ``position`` numbers a customer's suggestions from 1, equal scores by item.
    ``rows`` is about how many rows ``held`` has, if known.
    """
    rows = held.count() if rows is None else rows
    parts = F.ceil(F.count(F.lit(1)) / ORDERS_PER_PART).cast("int").alias("parts")
    sized = orders.groupBy("customer_id").agg(parts).join(customers.select("customer_id"), "customer_id", "left_semi")
    buyers = orders.join(sized, "customer_id").select("order_id", "customer_id", "parts")
    own = held.join(buyers, "order_id").select("customer_id", "parts", "item_id").distinct()
    # An item that is related to another has related items itself, so every item that could be
    # suggested wrongly is still here to mark itself as owned, with NULL orders.
    itself = F.array(F.struct("item_id", F.lit(None).cast("bigint").alias("orders")))
    # Lists move to their customer as a whole and are taken apart there.  Taken apart by item, they
    # would fill each task with scores of nearly all customers.
    lists = dealt(own, rows * most, "item_id").join(related_items(held, most, rows), "item_id").select(
        "customer_id", "parts", F.concat(itself, "related").alias("offered"))
    # Each part of a very large customer gets the entries of its own share of the items.
    share = F.filter("offered", lambda o: F.pmod(F.xxhash64(o["item_id"]), "parts") == F.col("part"))
    parted = lists.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "customer_id", "part", F.when(F.col("parts") == 1, F.col("offered")).otherwise(share).alias("offered"))
    offered = dealt(parted, rows * most, "customer_id", "part").select("customer_id", "part", F.inline("offered"))
    scores = offered.groupBy("customer_id", "part", "item_id").agg(
        F.sum("orders").alias("score"), F.bool_or(F.col("orders").isNull()).alias("owned")).where("not owned")
    return highest(scores, "customer_id", "item_id", "score", most).select(
        "customer_id", "position", "item_id", "score")


# Letters, combining marks and digits; a name stands by itself if none of them touches it.
WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}]"
# A text's words, and each other character but the space by itself.
PIECE = rf"{WORD_CHARACTER}+|[^\p{{L}}\p{{M}}\p{{Nd}} ]"


def plain(text: Column) -> Column:
    """Text in lower case with one space for each run of spaces, tabs and line breaks."""
    return F.regexp_replace(F.lower(text), "[ \t\r\n]+", " ")


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _names(text: str, pattern: str) -> Column:
    # Few texts with a name's longest word hold the whole name, and only these need the pattern.
    return F.coalesce(F.contains(F.col(text), F.col("name")) & F.regexp_like(text, F.col(pattern)), F.lit(False))


def suggested_tags(post: DataFrame, tag: DataFrame, links: DataFrame) -> DataFrame:
    """``post_id``, ``tag_id`` and ``in_title`` for each tag that a post names but doesn't carry.

    Tags of one name are one tag, with the lowest id.  A name can only stand in a text that has
    the name's longest word, so posts and names meet by that word.  A name of one word is found
    with that; for longer names, only posts that have the word are searched.
    """
    named = tag.select("tag_id", F.btrim(plain(F.col("tag_name")), F.lit(" ")).alias("name")).where("name != ''")
    longest = F.array_max(F.transform(_pieces(F.col("name")), lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    escaped = F.regexp_replace("name", r"([^\p{L}\p{M}\p{Nd} ])", r"\\$1")
    one_word = F.regexp_like("name", F.lit(f"^{WORD_CHARACTER}+$"))
    names = named.groupBy("name").agg(F.min("tag_id").alias("tag_id")).select(
        "tag_id", "name", longest.alias("word"), one_word.alias("one_word"),
        F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), escaped, F.lit(f"(?!{WORD_CHARACTER})")).alias("pattern"))
    texts = post.select("post_id", plain(F.col("post_title")).alias("title"), plain(F.col("post_content")).alias("content"))
    in_title, in_content = [F.coalesce(_pieces(F.col(c)), F.array().cast("array<string>")) for c in ("title", "content")]
    marked = lambda words, titled: F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(titled).alias("in_title")))
    words = texts.select("post_id", F.inline(F.concat(
        marked(F.array_distinct(in_title), True), marked(F.array_except(in_content, in_title), False))))
    alone = words.join(names.where("one_word"), "word").select("post_id", "tag_id", "in_title")
    searched = words.select("post_id", "word").join(names.where("not one_word"), "word").join(texts, "post_id").select(
        "post_id", "tag_id", _names("title", "pattern").alias("in_title"), _names("content", "pattern").alias("in_content"))
    found = alone.unionByName(searched.where("in_title or in_content").drop("in_content"))
    lowest = named.select("tag_id", F.min("tag_id").over(Window.partitionBy("name")).alias("lowest"))
    carried = links.join(lowest, "tag_id").select("post_id", F.col("lowest").alias("tag_id"))
    return found.join(carried, ["post_id", "tag_id"], "left_anti").select(
        "post_id", "tag_id", "in_title")
