"""Quality rules: fixed limits, then robust outliers of text statistics.

Documents that are very short or repeat themselves fail outright.  The others are judged by
how far their statistics lie from what is usual for their language and source.  What is
usual comes from a minimum covariance determinant estimate: mean and covariance are taken again
and again over the three quarters of a group that lie closest, so broken documents do not shift
them.  This starts at the group's medians and at a few single texts, and the estimate with the
smallest determinant counts.  Copies of a text count once in each group, so that
a text with many does not pass for what is usual; every copy is judged.  Spark computes each
step for all groups at once, from every text; only small sums per group are shuffled.

A null text has no words and fails.  A null language or source is a group of its own.  A
group needs ``LEAST_TEXTS`` different usable texts for an estimate; below that, its language's
is used, then that of all documents, then none, and nothing is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import table_path
from .files import unused, written
from .measures import with_measures

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_TEXTS = 100
CLOSEST = 0.75
STEPS = 4
# Texts at which further estimates of a group start.
MORE_STARTS = 3
# Squared distance from which a document is rejected: normal ones lie beyond it once in
# 200,000 cases.
FARTHEST = 30.0
# Spread that every statistic is granted, as most documents have no symbol or repeat at all.
SPREAD = (0.02, 0.03, 0.25, 0.09)
# Covariance over the closest three quarters of normal data, made good for the rest.
WIDEN = 1.6
N = len(SPREAD)


def base_failed(col=F.col) -> Column:
    return (col("n_words") < LEAST_WORDS) | (
        100 * col("n_repeat_words") > MOST_REPEATED_PERCENT * col("n_words"))


def statistics(col=F.col) -> list[Column]:
    """Length of words, share of symbols, repeated lines and repeated words, transformed so
    that usual documents lie in a symmetric cloud, short ones included."""
    words = col("n_words")
    return [F.log((col("word_chars") + 250) / (words + 50)),
            F.sqrt(col("n_symbols") / F.greatest(col("word_chars"), F.lit(1))),
            F.log1p(col("n_dup_lines").cast("double")),
            F.sqrt(col("n_repeat_words") / (words + 50))]


def distance(x: list[Column], mean: str = "mean", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance, with the inverse covariance as a flat array."""
    off = [x[i] - F.col(mean)[i] for i in range(N)]
    return sum((off[i] * off[j] * F.col(inverse)[i * N + j] for i in range(N) for j in range(N)),
               F.lit(0.0))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _inverse(mean: pd.Series, products: pd.Series) -> pd.Series:
    """Inverse covariance, widened and with the granted spread, from means of x[i] * x[j], and
    last the logarithm of the covariance's determinant."""
    def one(m: np.ndarray, p: np.ndarray) -> np.ndarray:
        covariance = np.zeros((N, N))
        covariance[np.triu_indices(N)] = p
        covariance = np.triu(covariance, 1).T + covariance - np.outer(m, m)
        covariance = covariance * WIDEN + np.diag(np.square(SPREAD))
        return np.append(np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1])

    return pd.Series([one(m, p) for m, p in zip(mean, products)], dtype=object)


def group_keys(by: tuple[str, ...]) -> list[Column]:
    """Keys of the groups a row belongs to: all of ``by``, then fewer, last all rows."""
    return [F.concat(F.lit(f"{n} "), F.to_json(F.struct(F.lit(0).alias("_"), *by[:n])))
            for n in range(len(by), -1, -1)]


def estimates(measured: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``mean`` and ``inverse`` covariance of usual documents for each ``key`` of a group.

    ``measured`` has a hash of each text in ``text_hash``.
    """
    x = [F.col(f"x{i}") for i in range(N)]
    usable = measured.where(~base_failed())
    rows = usable.select(F.explode(F.array(*group_keys(by))).alias("key"), "text_hash",
                         *[s.alias(f"x{i}") for i, s in enumerate(statistics())])
    rows = written(rows.distinct(), "quality-texts")
    texts = [F.min_by(F.array(*x), F.xxhash64("text_hash", F.lit(k))) for k in range(MORE_STARTS)]
    starts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.array(
        F.array(*[F.percentile_approx(c, 0.5) for c in x]), *texts).alias("means"))
    start = F.array(*[F.lit(1 / SPREAD[i] ** 2 if i == j else 0.0) for i in range(N) for j in range(N)])
    models = starts.where(F.col("n") >= LEAST_TEXTS).select(
        "key", F.posexplode("means").alias("start", "mean"), start.alias("inverse"))
    for _ in range(STEPS):
        # Written, models and limits are computed once, and their known size lets Spark join
        # them without moving the rows, a third or all of which share a key.  They have a few
        # rows per group, which many small files would make look large.
        models = written(models.repartition(1), "quality-step")
        far = rows.join(models, "key").select("key", "start", *x, distance(x).alias("far"))
        limits = far.groupBy("key", "start").agg(F.percentile_approx("far", CLOSEST).alias("most"))
        near = far.join(written(limits.repartition(1), "quality-limits"), ["key", "start"]).where("far <= most")
        products = F.array(*[F.avg(x[i] * x[j]) for i in range(N) for j in range(i, N)])
        models = near.groupBy("key", "start").agg(F.array(*map(F.avg, x)).alias("mean"), products.alias("p"))
        models = models.select("key", "start", "mean", _inverse("mean", "p").alias("inverse"))
    best = F.min_by(F.struct("mean", "inverse"), F.struct(F.element_at("inverse", -1), "start"))
    return models.groupBy("key").agg(best.alias("m")).select("key", "m.mean", "m.inverse")


def models_by_group(measured: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per finest group ``key``, the model of the smallest group around it that has one."""
    models = estimates(measured, by)
    around = measured.select(F.array(*group_keys(by)).alias("keys")).distinct()
    found = (around.select(F.col("keys")[0].alias("own"), F.posexplode("keys").alias("level", "key"))
             .join(models, "key"))
    return found.groupBy("own").agg(F.min_by(F.struct("mean", "inverse"), "level").alias("m")).select(
        "own", "m.mean", "m.inverse")


def judge(measured: DataFrame, models: DataFrame, by: tuple[str, ...] = ("lang", "source"),
          before: str = "") -> DataFrame:
    """Add ``base_failed`` and ``kept`` (both named with ``before`` in front)."""
    col = lambda name: F.col(before + name)
    models = models.select(*[F.col(c).alias(before + c) for c in ("own", "mean", "inverse")])
    joined = measured.join(models, group_keys(by)[0] == col("own"), "left")
    far = distance(statistics(col), before + "mean", before + "inverse")
    return joined.select(*measured.columns, base_failed(col).alias(before + "base_failed"),
                         (~base_failed(col) & ~F.coalesce(far > FARTHEST, F.lit(False))
                          ).alias(before + "kept"))


def measured_texts(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys``, group and measures of each document, with a hash in place of its text."""
    rows = with_measures(docs.select(*keys, "lang", "source", "text"))
    return written(rows.withColumn("text_hash", F.xxhash64("text")).drop("text"), "measures")


def quality_verdicts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, the measures of each text, ``base_failed`` and ``kept``."""
    measured = measured_texts(docs, key)
    models = written(models_by_group(measured), "quality-models")
    return judge(measured, models).drop("lang", "source", "text_hash")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that fail, all columns as they were.

    Texts are measured twice rather than moved: the models are a small table.
    """
    before = unused(docs, "_quality")
    models = written(models_by_group(measured_texts(docs)), "quality-models")
    judged = judge(with_measures(docs, before=before), models, before=before)
    return judged.where(F.col(before + "kept")).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(spark.read.parquet(table_path(root, "documents")))
