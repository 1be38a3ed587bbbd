"""Counts that tell broken or repetitive texts from prose."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import Texts, slices

SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
REPEAT_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes with ascending owners: which occur more than once within their owner, and
    which are not the first there."""
    again, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    order = np.lexsort((hashes, owner)) if len(hashes) else np.zeros(0, np.int64)
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    later[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, later


def measure(column: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    t = Texts(column)
    # Continuation bytes of UTF-8 are not counted as characters.
    word_chars = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum((t.data & 0xC0) != 0x80, out=word_chars[1:])
    word_chars = t.per_text(word_chars[t.ends] - word_chars[t.starts], t.first)

    feeds = np.flatnonzero(t.data == 10)
    starts = np.unique(np.concatenate([t.bounds[:-1], feeds + 1]))
    starts = starts[starts < len(t.data)]
    ends = np.append(starts, len(t.data))[1:]
    ends = ends - (t.data[ends - 1] == 10)
    worded = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(t.bounds, starts, side="right") - 1
    _, later = repeats(owner, t.hashes(starts, ends))
    dup_lines = np.bincount(owner[later], minlength=len(t))

    runs, at = t.windows(REPEAT_WORDS)
    again, _ = repeats(np.searchsorted(t.first, at, side="right") - 1, runs)
    cover = np.zeros(len(t.starts) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WORDS, -1)
    repeated = t.per_text(np.cumsum(cover[:-1]) > 0, t.first)
    return [t.n_words, word_chars, t.per_text(SYMBOL[t.data], t.bounds), dup_lines, repeated]


def with_measures(docs: DataFrame, text: str = "text", before: str = "") -> DataFrame:
    """Add the ``MEASURES`` of ``text`` as long columns, named with ``before`` in front."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(texts) for _, texts in slices(batch.column(at).cast(pa.string()))]
            sums = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
            if sums:
                yield pa.RecordBatch.from_arrays([*batch.columns, *sums], names)

    added = [T.StructField(before + m, T.LongType()) for m in MEASURES]
    schema = T.StructType([*docs.schema.fields, *added])
    names = schema.names
    return docs.mapInArrow(run, schema)
