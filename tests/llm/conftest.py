"""Documents with everything that real tables hold: nulls, empty and long texts, repeats."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, score double, kept boolean,"
          " node long, _file string, ids string")
LETTERS = {"en": "the and of to in is that for with was", "de": "der und die nicht ein ist für größe auf über"}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words, for tests only."""
    rng = random.Random(seed)
    parts = LETTERS[lang].split()
    return " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(words)) + "."


def rows() -> list[tuple]:
    base = prose(1, 120)
    words = base.split()
    near = " ".join(["changed", *words[1:]])
    texts = [base, base, near, prose(2, 40), "", None, " \n\t", "one two", "one  TWO", "ß é 日本 <|endoftext|>",
             prose(3, 30_000), "x" * 5_000, "a b c d e " * 30, "12 34 !?", prose(4, 60, "de")]
    out = [(i, t, "de" if i == 14 else "en", "s", 0.5, True, 7, "f", "i") for i, t in enumerate(texts)]
    return [*out, out[3], (None, prose(5, 50), None, None, None, None, None, None, None), (None,) * 9]


@pytest.fixture(scope="session")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows(), SCHEMA).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)
