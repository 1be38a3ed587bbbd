from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from relframe.llm import periodic_runs


def plain_runs(words):
    """All runs by comparing every word with every other."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def invented(rng: random.Random) -> list[str]:
    """Made-up words with planted repeats, some nested, some broken by another word."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("abcdefgh"[:rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.4:
            part = part * rng.randrange(2, 5) + ["x"] * rng.randrange(3)
        words += part * rng.choice([1, 1, 2, 3, 4, 7])
    if rng.random() < 0.5:
        words[rng.randrange(len(words))] = "y"
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    texts = [invented(rng) for _ in range(600)] + [["a"] * 23, ["a"] * 24, ["a"] * 5000, [], ["a", "b"] * 12]
    numbers = {w: i + 1 for i, w in enumerate("abcdefghxy")}
    words = np.array([numbers[w] for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    begin, stop, period = periodic_runs.find_runs(words, owner)
    first = np.cumsum([0, *map(len, texts)])
    found = {i: [] for i in range(len(texts))}
    for b, e, q in zip(begin.tolist(), stop.tolist(), period.tolist()):
        found[owner[b]].append((b - first[owner[b]], e - b, q))
    for i, text in enumerate(texts):
        assert found[i] == plain_runs(text), text


def test_a_sequence_whose_halves_mirror_each_other():
    # Sums modulo a power of two take these stretches for equal.
    bits = [bin(i).count("1") & 1 for i in range(1 << 13)]
    words = np.array(bits, np.uint64) + np.uint64(1)
    assert not len(periodic_runs.find_runs(words, np.zeros(len(words), np.int64))[0])


def test_documents(spark, docs, no_docs):
    made = {r.doc_id: r for r in periodic_runs.repeated_passages(docs).where("doc_id is not null").collect()}
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        got = made[row.doc_id]
        assert got.n_words == len(words)
        if len(words) < 5000:
            runs = plain_runs(words)
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert [tuple(r) for r in got.runs] == runs
            assert got.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.repeated_passages(docs).count() == docs.count()
    assert periodic_runs.run_summary(no_docs).count() == 0


def test_summary(spark):
    text = "x y z " + "a b " * 12 + "c " + "d " * 30
    row = periodic_runs.run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 28, 30, 1, 30000)
    none = periodic_runs.run_summary(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
