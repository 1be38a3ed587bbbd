"""Passages that say one stretch of words over and over, found in a grammar of each text.

A run is a longest stretch of words in which words ``q`` apart are identical, ``q`` being the
smallest such number, its period.  Runs of at least ``LEAST_WORDS`` words and ``LEAST_TIMES``
periods count.  They are found without comparing all distances at all places:

1. Pairs of neighbouring symbols that occur more than once in a text are replaced by new
   symbols, the most frequent first, until no pair is left twice.  What remains is joined
   neighbour by neighbour to one symbol.  So each text is derived from a binary grammar.
2. Every run lies within the smallest symbol that spans it, and crosses the boundary between
   that symbol's two parts.  So for each symbol, however often it occurs, the runs that cross
   its boundary are searched once.
3. These are moved to all places where the symbol occurs.  Parts of a longer run, cut off where
   a symbol ends, lie within that run and are dropped.

Words are runs of bytes other than ASCII white space and are numbered from 0.  A null text
counts as an empty one; texts without words have no runs.  Each row is read by itself, so
repeated rows and null keys give a row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import keyed
from .text import SPACE, Texts, mix, slices

LEAST_WORDS = 24
LEAST_TIMES = 3
# Half a run, without its first period, has at least so many words.
SEED_WORDS = 4
# Boundaries and periods are compared in portions of about this many pairs.
PORTION = 1 << 20
RUN = "struct<start: long, length: long, period: long>"


class Stretches:
    """Compares stretches of a sequence by sums modulo two primes."""

    PRIMES = ((2147483647, 1103515245), (2147483629, 69069))

    def __init__(self, values: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in self.PRIMES:
            power = np.ones(1, np.uint64)
            while len(power) <= len(values):
                factor = np.uint64(int(power[-1]) * base % prime)
                power = np.concatenate([power, power * factor % np.uint64(prime)])
            held = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values % np.uint64(prime) * power[:len(values)] % np.uint64(prime), out=held[1:])
            self.sums.append(held % np.uint64(prime))
            self.powers.append(power)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``a`` and from ``b``, which lies behind it, are equal."""
        same = np.ones(len(a), bool)
        for (prime, _), sums, powers in zip(self.PRIMES, self.sums, self.powers):
            p = np.uint64(prime)
            left, right = (sums[at + length] + p - sums[at] for at in (a, b))
            same &= left % p * powers[b - a] % p == right % p
        return same

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` on (``step`` 1) or before them (-1)."""
        n = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            fits = np.flatnonzero(n + (1 << bit) <= most)
            moved = n[fits] if step > 0 else -n[fits] - (1 << bit)
            good = fits[self.equal(a[fits] + moved, b[fits] + moved, np.int64(1 << bit))]
            n[good] += 1 << bit
        return n


def derive(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The grammar of each text, whose symbols differ from those of other texts.

    Returns every place where a symbol of at least ``LEAST_WORDS`` words is derived: the
    symbol, its start, the boundary between its two parts, and its end.
    """
    start, end, made = np.arange(len(symbols)), np.arange(1, len(symbols) + 1), []
    fresh = np.ones(len(symbols), bool)  # pairs that may occur more than once
    free = int(symbols.max(initial=0)) + 1
    replacing = True
    while len(symbols) > 1:
        inside = text[1:] == text[:-1]
        rank = np.zeros(len(symbols) + 1, np.int64)
        if replacing:
            at = np.flatnonzero(fresh[:-1] & inside)
            _, pair, counts = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True,
                                        return_counts=True)
            # The most frequent pairs go first; equal ones in any fixed order without a trend.
            order = np.lexsort((mix(np.arange(len(counts), dtype=np.uint64)), counts))
            place = np.zeros(len(counts), np.int64)
            place[order] = np.arange(1, len(counts) + 1)
            fresh[at[counts[pair] == 1]] = False
            at, pair = at[counts[pair] > 1], pair[counts[pair] > 1]
            rank[at] = place[pair]
            # Of overlapping equal pairs, as in a a a a, every other one counts.
            new = np.flatnonzero(np.diff(rank, prepend=-1))
            odd = (np.arange(len(rank)) - np.repeat(new, np.diff(new, append=len(rank)))) & 1
            before = np.concatenate([[0], rank[:-2]])
            chosen = np.flatnonzero((rank[:-1] > 0) & (rank[:-1] >= before) & (rank[:-1] >= rank[1:])
                                    & (odd[:-1] == 0))
            if not len(chosen):
                replacing = False
                continue
        else:
            first = np.flatnonzero(np.concatenate([[True], ~inside]))
            number = np.arange(len(symbols)) - np.repeat(first, np.diff(first, append=len(symbols)))
            chosen = np.flatnonzero((number[:-1] & 1 == 0) & inside)
            if not len(chosen):
                break
            rank[chosen] = np.arange(1, len(chosen) + 1)
        long = chosen[end[chosen + 1] - start[chosen] >= LEAST_WORDS]
        made.append((free + rank[long], start[long], end[long], end[long + 1]))
        symbols[chosen] = free + rank[chosen]
        free += int(rank.max()) + 1
        end[chosen] = end[chosen + 1]
        fresh[chosen] = True
        fresh[np.maximum(chosen - 1, 0)] = True
        stays = np.ones(len(symbols), bool)
        stays[chosen + 1] = False
        symbols, start, end, text, fresh = (x[stays] for x in (symbols, start, end, text, fresh))
    if not made:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*made))


def crossing(words: np.ndarray, start: np.ndarray, middle: np.ndarray,
             end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within each span ``start`` to ``end`` that cross its ``middle``: the span's number,
    the run's limits and its period.  Multiples of a period may be among them.

    At least half of such a run lies on one side of the boundary.  So the words next to it
    agree with those one period further on that side.
    """
    stretches = Stretches(words)
    seeds = np.zeros(len(words), np.uint64)
    for k in range(SEED_WORDS):
        seeds[:len(words) - k] = mix(seeds[:len(words) - k] + words[k:])
    limits = np.zeros(len(start) + 1, np.int64)
    np.cumsum((end - start) // LEAST_TIMES, out=limits[1:])
    found = []
    for low in range(0, int(limits[-1]), PORTION):
        flat = np.arange(low, min(low + PORTION, int(limits[-1])))
        first, last = np.searchsorted(limits, [low, flat[-1]], side="right") - 1
        spans = np.arange(first, last + 1)
        sizes = np.minimum(limits[spans + 1], flat[-1] + 1) - np.maximum(limits[spans], low)
        span = np.repeat(spans, sizes)
        period = flat - limits[span] + 1
        # Words next to the boundary that agree at least: half the run without one period.
        agree = (np.maximum(LEAST_WORDS, LEAST_TIMES * period) + 1) // 2 - period
        for behind in (True, False):
            edge = middle[span]
            a = edge if behind else edge - period - agree
            fits = (a >= start[span]) & (a + period + agree <= end[span])
            at, p = a[fits], period[fits]
            some = seeds[at] == seeds[at + p]
            fits = np.flatnonzero(fits)[some]
            at, p = at[some], p[some]
            some = stretches.equal(at, at + p, agree[fits])
            fits, at, p = span[fits[some]], at[some], p[some]
            begin = at - stretches.shared(at, at + p, at - start[fits], -1)
            stop = at + p + stretches.shared(at, at + p, end[fits] - at - p, 1)
            whole = stop - begin >= np.maximum(LEAST_WORDS, LEAST_TIMES * p)
            found.append((fits[whole], begin[whole], stop[whole], p[whole]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and period of all runs, by start and period.

    ``words`` holds a hash of each word and ``text`` the ascending number of its text.
    """
    _, symbols = np.unique(mix(words + mix(text.astype(np.uint64))), return_inverse=True)
    symbol, start, middle, end = derive(symbols.astype(np.int64), text)
    _, once, which, times = np.unique(symbol, return_index=True, return_inverse=True, return_counts=True)
    node, begin, stop, period = crossing(words, start[once], middle[once], end[once])
    # To all places of the symbol.
    places, first = np.argsort(which, kind="stable"), np.cumsum(times) - times
    copies = times[node]
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    moved = start[places[np.repeat(first[node], copies) + nth]] - np.repeat(start[once[node]], copies)
    begin, stop, period = (np.repeat(x, copies) for x in (begin, stop, period))
    begin, stop = begin + moved, stop + moved
    # Parts of a run of the same period lie within it.
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + period * (len(words) + 1)) if len(stop) else stop
    whole = np.diff(reach, prepend=-1) > 0
    begin, stop, period = begin[whole], stop[whole], period[whole]
    # A stretch has the multiples of its period as well.
    order = np.lexsort((period, stop, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    least = (np.diff(begin, prepend=-1) != 0) | (np.diff(stop, prepend=-1) != 0)
    begin, stop, period = begin[least], stop[least], period[least]
    order = np.lexsort((period, begin))
    return begin[order], stop[order], period[order]


def collapse(t: Texts, dropped: np.ndarray) -> pa.Array:
    """The words of each text that are not ``dropped``, joined by single spaces."""
    stays = np.flatnonzero(~dropped)
    starts, ends = t.starts[stays], t.ends[stays]
    limits = np.searchsorted(stays, t.first)
    last = np.zeros(len(stays), bool)
    last[limits[1:][np.diff(limits) > 0] - 1] = True
    edges = np.zeros(len(t.data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + ~last] -= 1  # with the white space behind all words but the last
    held = np.cumsum(edges[:len(t.data)], dtype=np.int8) > 0
    before = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum(held, out=before[1:])
    data = t.data[held]
    data = np.where(SPACE[data], np.uint8(0x20), data)
    return pa.Array.from_buffers(pa.large_string(), len(t), [
        None, pa.py_buffer(before[t.bounds]), pa.py_buffer(data)])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, all ``runs`` of the text by start and period, and ``collapsed``: its
    words without those that a run holds after its first period, joined by single spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                t = Texts(texts)
                owner = np.repeat(np.arange(len(t)), t.n_words)
                begin, stop, period = find_runs(t.word_hashes(), owner)
                cover = np.zeros(len(t.starts) + 1, np.int64)
                np.add.at(cover, begin + period, 1)
                np.add.at(cover, stop, -1)
                ends = np.searchsorted(begin, t.first).astype(np.int32)
                runs = pa.StructArray.from_arrays(
                    [pa.array(begin - t.first[owner[begin]]), pa.array(stop - begin), pa.array(period)],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(t.n_words),
                     pa.ListArray.from_arrays(pa.array(ends), runs),
                     collapse(t, np.cumsum(cover[:-1]) > 0).cast(pa.string())],
                    [key, "n_words", "runs", "collapsed"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        run, keyed(docs, key, f"n_words long, runs array<{RUN}>, collapsed string"))


def run_summary(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, how many runs it has, the one repeated most often for its length (the first
    of equal ones; nulls without runs), and checksums of all runs and of the collapsed text."""
    found = repeated_passages(docs, key, text)
    strongest = F.aggregate(F.col("runs"), F.element_at(F.filter("runs", lambda r, i: i == 0), 1),
                            lambda best, r: F.when(r.length * best.period > best.length * r.period, r)
                            .otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(
        r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return found.withColumn("best", F.when(F.size("runs") > 0, strongest)).select(
        key, F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
