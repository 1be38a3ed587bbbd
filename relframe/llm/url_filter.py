"""Allow or block URLs by host and path rules, and by their characters where no rule fits.

The URLs that rules decide are the examples for two character models, one of allowed and
one of blocked URLs.  A model gives each character's probability after the up to ``ORDER``
characters before it: counts after the longest context are smoothed with the probability
after the next shorter one, so rare contexts lean on shorter ones.  A URL's score is the
mean difference of the two log probabilities over its host and path.  The score from which
URLs are allowed is the one with the fewest errors, class by class, on a quarter of the
examples that the models have not counted.

A null URL, or one without ``://``, has an empty host and path, fits no rule and scores 0.
Repeated URLs count as often as they occur.  Without examples of both kinds all is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import table_path

ORDER = 4
SMOOTHING = 2.0
ALPHABET = 100.0
START = "\x02" * ORDER
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path a URL must have (subdomains included), and what then happens to it.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, with its verdict, or null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def score_texts(texts: DataFrame) -> DataFrame:
    """Add ``score`` to distinct ``text`` with the counts ``allowed`` and ``blocked`` to learn
    from: the mean log probability ratio per character."""
    spell = F.concat(F.lit(START), F.col("text"))
    windows = texts.select("text", "allowed", "blocked", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("text")),
        lambda i: F.substring(spell, i, F.lit(ORDER + 1)))).alias("window"))
    windows = windows.where(F.col("text") != "")
    seen = windows.groupBy("window").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))

    # Each window needs the counts of its last characters (k before the last one, and it)
    # and of the context alone, for every k.
    ends = F.array(*[F.struct(F.lit(k).alias("k"), F.col("window").substr(ORDER + 1 - k, k + 1).alias("gram"),
                              F.col("window").substr(ORDER + 1 - k, k).alias("context"))
                     for k in range(ORDER + 1)])
    steps = seen.select("window", "allowed", "blocked", F.explode(ends).alias("e")).select(
        "window", "allowed", "blocked", "e.*")
    sums = [F.sum("allowed").alias("a"), F.sum("blocked").alias("b")]
    grams = steps.groupBy("k", "gram").agg(*sums)
    contexts = steps.groupBy("k", "context").agg(*sums).select("k", "context", F.col("a").alias("of_a"),
                                                               F.col("b").alias("of_b"))
    counted = steps.select("window", "k", "gram", "context").join(grams, ["k", "gram"]).join(
        contexts, ["k", "context"])
    by_length = F.array_sort(F.collect_list(F.struct("k", "a", "b", "of_a", "of_b")))

    def log_probability(n: str, of: str) -> Column:
        return F.log(F.aggregate(by_length, F.lit(1 / ALPHABET), lambda p, c: (
            c[n] + SMOOTHING * p) / (c[of] + SMOOTHING)))

    ratios = counted.groupBy("window").agg(
        (log_probability("a", "of_a") - log_probability("b", "of_b")).alias("ratio"))
    scores = windows.select("text", "window").join(ratios, "window").groupBy("text").agg(
        F.avg("ratio").alias("score"))
    return texts.join(scores, "text", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def threshold(scored: DataFrame) -> float:
    """The least score to allow, with the lowest sum of both error shares; ``scored`` has
    ``score`` and the examples ``allowed`` and ``blocked``."""
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    error = (F.coalesce(F.sum("a").over(below), F.lit(0)) / F.sum("a").over(every)
             + 1 - F.coalesce(F.sum("b").over(below), F.lit(0)) / F.sum("b").over(every))
    # Halfway to the next lower score, so that neither side has the whole gap.
    middle = (F.col("score") + F.coalesce(F.lag("score").over(Window.orderBy("score")), F.col("score") - 0.01)) / 2
    best = (steps.where("a + b > 0").select(middle.alias("middle"), error.alias("error"))
            .where("error is not null").orderBy("error", "middle").first())
    return best.middle if best else float("-inf")


def filter_urls(pages: DataFrame, rules=RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row."""
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url).cast("string"))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = parts.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("by"),
                          F.concat("host", "path").alias("text"))
    count = lambda verdict: F.count(F.when(F.col("by.verdict") == verdict, 1))
    texts = judged.groupBy("text").agg(count("allow").alias("n_allow"), count("block").alias("n_block"))
    held_back = F.crc32("text") % 4 == 0
    kinds = (("allowed", "n_allow"), ("blocked", "n_block"))
    texts = texts.select("*", *[F.when(held_back, 0).otherwise(F.col(n)).alias(c) for c, n in kinds])
    out = new_work_path(spark, "url-scores")
    score_texts(texts).select("text", "score", *[F.when(held_back, F.col(n)).otherwise(0).alias(c)
                                                 for c, n in kinds]).write.parquet(out)
    scores = spark.read.parquet(out)
    least = threshold(scores)
    ruled = judged.where("by is not null").select(key, "host", "path", "by.rule", "by.verdict")
    learned = judged.where("by is null").join(scores.select("text", "score"), "text").select(
        key, "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("score") >= least, "allow").otherwise("block").alias("verdict"))
    return ruled.unionByName(learned)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return filter_urls(spark.read.parquet(table_path(root, "pages")))
