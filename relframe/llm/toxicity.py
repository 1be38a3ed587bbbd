"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts and digits used
as letters all give plain letters, and everything else parts words.  An Aho-Corasick
automaton then finds all lexicon words in one pass.  The lexicon also has beginnings of words,
so that other forms of an insult count as well; of all that match one word, the highest weight
counts.  Words inside an exception phrase don't count.  The score combines the total weight with
the weight per length, so one hit counts for less in a long text, as a probability.

Words and weights are learned from labelled documents: at most ``SAMPLE`` of each label,
picked by hash from all, which also bounds what is broadcast to find their texts.  A word
must stand after several different words, so that copies of one toxic text do not put their
whole vocabulary into the lexicon.  Two neighbouring words, one of them in the lexicon, become an
exception if clean texts are likelier to hold them than toxic ones.

A null or empty text has no hit and gets the score of clean texts.  Without labelled texts
of both kinds every score is 0.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import table_path
from .language_cnn import held_out

SAMPLE = 10_000
LEAST_TEXTS = 3
LEAST_WEIGHT = 2.5
# Two standard errors below its weight, a word must still speak for toxicity this much.
LEAST_SURE_WEIGHT = 1.0
# Beginnings are many, so more of them stand out by chance: this much, three standard errors below.
LEAST_SURE_BEGINNING = 1.5
# Letters of a word's beginning.
BEGINNING = range(5, 13)
# A word must follow as many different words as half its toxic texts, or this many.
NEIGHBOURS = 20
LEXICON_WORDS = 5_000
TOXIC_FROM = 0.7
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser")

# Letters of other scripts that look like Latin ones, and digits and signs read as letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁɡցαβεικνορτυχℓ", "abekmhopctyxijsdggabeikvoptuxl"))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}


class Folding(dict):
    """A translation table that works out each character when it first meets it."""

    def __missing__(self, code: int) -> str:
        plain = "".join(LOOK_ALIKES.get(c, c) for c in unicodedata.normalize("NFKD", chr(code)).lower())
        plain = "".join(DIGITS.get(c, c) for c in plain if not unicodedata.combining(c))
        # 1 stands for both i and l, so these are one letter.
        out = "".join("i" if c == "l" else c if c.isalpha() else " " for c in plain)
        # Marks that only change the letter before them, and invisible characters, vanish.
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            out = ""
        self[code] = out
        return out


_folding = Folding()
_word = re.compile("[^ ]+")


def fold(text: str | None) -> str:
    return f" {(text or '').translate(_folding)} "


@dataclass
class Lexicon:
    """Folded words with their weights, exception phrases, how scores are formed, and beginnings
    of words with their weights."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    fitted: bool = False
    beginnings: dict[str, float] = field(default_factory=dict)

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds words and beginnings, with their length and weight, and exception phrases, with
        their length and the places of their words."""
        if not self.weights and not self.beginnings:
            return None
        found = ahocorasick.Automaton()
        for ending, weights in ((" ", self.weights), ("", self.beginnings)):
            for word, weight in weights.items():
                found.add_word(f" {word}{ending}", (len(word) + 1 + len(ending), weight, ()))
        for phrase in self.exceptions:
            spared = f" {' '.join(fold(phrase).split())} "
            found.add_word(spared, (len(spared), 0.0, [i for i, c in enumerate(spared[:-1]) if c == " "]))
        found.make_automaton()
        return found


def toxic_words(folded: str, automaton: ahocorasick.Automaton) -> dict[int, float]:
    """The weight of each word that counts, by the place of the space before it."""
    found: dict[int, float] = {}
    spared = set()
    for end, (size, weight, places) in automaton.iter(folded):
        start = end + 1 - size
        if weight:
            found[start] = max(weight, found.get(start, weight))
        spared.update(start + place for place in places)
    return {start: weight for start, weight in found.items() if start not in spared}


def measure(texts: pa.Array, automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """Per text: weight of all hits, and weight per hundred words' length (both logged)."""
    out = np.zeros((len(texts), 2))
    if automaton is not None:
        for row, text in enumerate(texts):
            folded = re.sub(" +", " ", fold(text.as_py()))
            weight = sum(toxic_words(folded, automaton).values())
            if weight:
                out[row] = weight, 600 * weight / (len(folded) + 600)
    return np.log1p(out)


def scores(found: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    if not lexicon.fitted:
        return np.zeros(len(found))
    return 1 / (1 + np.exp(-(found @ np.array(lexicon.curve[:2]) + lexicon.curve[2])))


def count_words(labelled: DataFrame) -> DataFrame:
    """Per folded word of ``text``, with a space behind it, and per beginning of one: toxic and
    clean texts that have it, and how many different words it was seen after (by hash, up to 63)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = _word.findall(fold(text.as_py()))
                after: dict[str, int] = {}
                for word, before in dict(zip(words, ["", *words])).items():
                    bit = 1 << (sum(before.encode()) * 31 + len(before)) % 63
                    after[f"{word} "] = bit
                    for size in BEGINNING[:max(0, len(word) + 1 - BEGINNING.start)]:
                        after[word[:size]] = after.get(word[:size], 0) | bit
                for part, bits in after.items():
                    held = counts.setdefault(part, [0, 0, 0])
                    held[toxic] += 1
                    held[2] |= bits
            if counts:
                clean, toxic, after = zip(*counts.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts)), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64()),
                     pa.array(after, pa.int64())], ["word", "toxic", "clean", "after"])

    counts = labelled.select("text", "toxic").mapInArrow(run, "word string, toxic long, clean long, after long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                      F.bit_count(F.bit_or("after")).alias("neighbours"))


def count_phrases(labelled: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per two neighbouring words, one of them in the lexicon: toxic and clean texts that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            phrases, labels = [], []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                folded = re.sub(" +", " ", fold(text.as_py()))
                around = set()
                for start in toxic_words(folded, automaton):
                    end = folded.index(" ", start + 1)
                    if start:
                        around.add(folded[folded.rindex(" ", 0, start) + 1:end])
                    if end + 1 < len(folded):
                        around.add(folded[start + 1:folded.index(" ", end + 1)])
                phrases += around
                labels += [toxic] * len(around)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(labels, pa.int32())],
                                             ["phrase", "toxic"])

    return labelled.mapInArrow(run, "phrase string, toxic int").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def without_shorter(beginnings: dict[str, tuple[float, int]], words: dict[str, tuple[float, int]]) -> dict[str, float]:
    """The weights of beginnings, given with their toxic texts, but for those that nearly always
    go on to one longer entry, as ``idio`` does to ``idiot``."""
    most: dict[str, int] = {}
    for longer, (_, toxic) in beginnings.items():
        most[longer[:-1]] = max(toxic, most.get(longer[:-1], 0))
    for word, (_, toxic) in words.items():
        most[word] = max(toxic, most.get(word, 0))
    return {part: weight for part, (weight, toxic) in beginnings.items() if most.get(part, 0) < 0.9 * toxic}


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Lexicon, weights and score curve from labelled documents."""
    labels = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic")).where(
        "_key is not null and toxic in (0, 1)")
    all_of = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(all_of) < 2:
        return Lexicon({}, exceptions)
    picked = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("_key"), "_key").limit(SAMPLE)
              for t in (0, 1)]
    # At most 2 * SAMPLE rows of two numbers are broadcast.
    labelled = docs.select(F.col(key), F.col(text).alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), F.col(key) == F.col("_key")).select("text", "toxic")
    n = [min(SAMPLE, all_of[t]) for t in (0, 1)]
    weight = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    words = (count_words(labelled).select("*", weight.alias("weight"))
             .where((F.col("toxic") >= LEAST_TEXTS)
                    & F.when(F.col("word").endswith(" "), (F.col("weight") >= LEAST_WEIGHT)
                             & (F.col("weight") - 2 * error >= LEAST_SURE_WEIGHT))
                    .otherwise(F.col("weight") - 3 * error >= LEAST_SURE_BEGINNING)
                    & (F.col("neighbours") >= F.least(F.lit(NEIGHBOURS), F.col("toxic") / 2)))
             .orderBy(F.desc("toxic"), "word").limit(LEXICON_WORDS))
    whole, beginnings = {}, {}
    for r in words.collect():
        (whole if r.word.endswith(" ") else beginnings)[r.word.rstrip(" ")] = r.weight, r.toxic
    lexicon = Lexicon({word: w for word, (w, _) in whole.items()}, exceptions,
                      beginnings=without_shorter(beginnings, whole))
    if lexicon.automaton():
        spared = (count_phrases(labelled, lexicon).where((F.col("clean") >= LEAST_TEXTS) & (weight < 0))
                  .orderBy(F.desc("clean"), "phrase").limit(LEXICON_WORDS))
        lexicon.exceptions += tuple(r.phrase for r in spared.collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = measure(batch.column(0), automaton)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)], ["total", "dense", "toxic"])

    rows = labelled.mapInArrow(run, "total double, dense double, toxic int").toPandas()
    share = np.where(rows.toxic == 1, all_of[1] / n[1], all_of[0] / n[0])
    lexicon.curve = fit_curve(rows[["total", "dense"]].to_numpy(), rows.toxic.to_numpy(), share)
    lexicon.fitted = True
    return lexicon


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a little shrinkage."""
    x = np.c_[x, np.ones(len(x))]
    at = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ at).clip(-30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * at
        at = at - np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
    return tuple(float(a) for a in at)


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """Add the toxicity score of ``text``."""
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = scores(measure(batch.column(at), automaton), lexicon)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], schema.names)

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; labels of a third of them are never learned from."""
    docs = spark.read.parquet(table_path(root, "documents"))
    apart = held_out("doc_id", 3, 1)
    lexicon = learn(docs, spark.read.parquet(table_path(root, "labels")).where(~apart))
    scored = with_toxicity(docs.select("doc_id", apart.alias("held_out"), "text"), lexicon)
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
