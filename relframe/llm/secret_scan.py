"""Find passwords, tokens and keys in texts, with an index of three-letter sequences.

Each rule is a regular expression.  From its parts follows which trigrams every match must
hold: a Boolean query of ANDs and ORs (see :func:`trigram_query`).  Texts are indexed in
portions of a few megabytes: for every trigram that some rule asks for, the portion's texts
that hold it.  These postings are intersected and united as the query says, and only the
texts left are searched with the expression.  A rule without such trigrams, like one for long
hexadecimal numbers, searches all texts.  So the index changes what is read, never the result.

Trigrams are taken from bytes with A-Z lower-cased, so one index serves rules of either kind.
Spans count characters and leave out the end.  A null text counts as empty; texts without a
secret have an empty list; repeated rows and null keys give a row each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from re import _constants as C
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .pieces import keyed
from .text import slices

SPAN = "struct<kind: string, start: long, end: long>"
INDEX_BYTES = 4 << 20
INDEX_TEXTS = 4096
# Alternative spellings of a part of an expression that are told apart in its query.
MOST_SPELLINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published token formats of common services, keys in text form, and passwords in addresses.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat_token", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)

# A query is True (every text), a trigram, or ("and" | "or", its parts).
Query = bool | str | tuple


def both(kind: str, parts: Sequence[Query]) -> Query:
    """``parts`` joined by ``kind``, without repeats and parts that change nothing."""
    parts = list(dict.fromkeys(parts))
    if kind == "and":
        parts = [p for p in parts if p is not True]
    elif True in parts:
        return True
    return True if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _holds(spelling: str) -> Query:
    raw = re.sub("[A-Z]", lambda m: m[0].lower(), spelling).encode().decode("latin-1")
    return both("and", [raw[i:i + 3] for i in range(len(raw) - 2)])


def _letters(items) -> set[str] | None:
    """The characters of a class, if they are few."""
    found: set[str] = set()
    for kind, value in items:
        if kind is C.LITERAL:
            found.add(chr(value))
        elif kind is C.RANGE and value[1] - value[0] < MOST_SPELLINGS:
            found |= {chr(c) for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= MOST_SPELLINGS else None


def _spellings(item) -> set[str] | None:
    """All texts that a part of an expression matches, or None if they are too many."""
    kind, value = item
    if kind is C.LITERAL:
        return {chr(value)}
    if kind is C.IN:
        return _letters(value)
    if kind is C.AT:
        return {""}
    if kind is C.SUBPATTERN:
        return _joined(value[3])
    if kind is C.BRANCH:
        parts = [_joined(part) for part in value[1]]
        found = None if None in parts else set().union(*parts)
        return found if found is not None and len(found) <= MOST_SPELLINGS else None
    if kind in (C.MAX_REPEAT, C.MIN_REPEAT) and value[1] is not C.MAXREPEAT and value[1] <= 8:
        once, found = _joined(value[2]), set()
        for n in range(value[0], value[1] + 1):
            made = None if once is None else _product([once] * n)
            if made is None:
                return None
            found |= made
        return found if len(found) <= MOST_SPELLINGS else None
    return None


def _product(parts: list[set[str]]) -> set[str] | None:
    made = {""}
    for part in parts:
        if len(made) * len(part) > MOST_SPELLINGS:
            return None
        made = {a + b for a in made for b in part}
    return made


def _joined(items) -> set[str] | None:
    parts = [_spellings(item) for item in items]
    return None if None in parts else _product(parts)


def _query(items) -> Query:
    """What each match of ``items``, one after the other, must hold."""
    needed, beside = [], {""}  # ``beside``: spellings of the parts since the last open one
    for item in [*items, None]:
        found = _spellings(item) if item else None
        longer = _product([beside, found]) if found is not None else None
        if longer is not None:
            beside = longer
            continue
        needed.append(both("or", [_holds(s) for s in sorted(beside)]))
        beside = found or {""}
        if item and found is None:
            kind, value = item
            if kind is C.SUBPATTERN:
                needed.append(_query(value[3]))
            elif kind is C.BRANCH:
                needed.append(both("or", [_query(part) for part in value[1]]))
            elif kind in (C.MAX_REPEAT, C.MIN_REPEAT) and value[0] > 0:
                needed.append(_query(value[2]))
    return both("and", needed)


@cache
def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of ``pattern`` holds; True if there are none."""
    return _query(_parser.parse(pattern, re.ASCII))


def trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams, query[1]))
    return set() if query is True else {query}


def index(texts: pa.Array, wanted: Sequence[str]) -> dict[str, np.ndarray]:
    """For each wanted trigram, the sorted numbers of the texts that hold it."""
    column = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held is not None else np.zeros(0, np.uint8)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data, bounds = lower[data], bounds - bounds[0]
    codes = np.array([int.from_bytes(g.encode("latin-1")) for g in wanted], np.int64)
    order = np.argsort(codes)
    starts = np.zeros(1 << 16, bool)  # most places fail by their first two bytes
    starts[codes >> 8] = True
    two = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
    at = np.flatnonzero(starts[two[:-1]]) if len(data) > 2 else np.zeros(0, np.int64)
    code = two[at].astype(np.int64) << 8 | data[at + 2]
    place = np.minimum(np.searchsorted(codes[order], code), len(codes) - 1)
    text = np.searchsorted(bounds, at, side="right") - 1
    good = (codes[order][place] == code) & (at + 3 <= bounds[text + 1])
    which, text = order[place[good]], text[good]
    return {g: np.unique(text[which == i]) for i, g in enumerate(wanted)}


def candidates(query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The numbers of the ``n`` texts that a query leaves."""
    if query is True:
        return np.arange(n)
    if isinstance(query, str):
        return postings[query]
    return reduce(np.intersect1d if query[0] == "and" else np.union1d,
                  [candidates(part, postings, n) for part in query[1]])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``secrets``: kind and span of each match, by start, then in order of rules."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted(set().union(*(trigrams(query) for *_, query in searched)))
        for batch in batches:
            for at, texts in slices(batch.column(1), INDEX_BYTES, INDEX_TEXTS):
                postings = index(texts, wanted) if wanted else {}
                held = texts.fill_null("").to_pylist()
                found: list[list[tuple]] = [[] for _ in held]
                for order, (rule, pattern, query) in enumerate(searched):
                    for i in candidates(query, postings, len(held)).tolist():
                        for m in pattern.finditer(held[i]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                found[i].append((m.start(), order, m.end()))
                spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(spans, kind)], [key, "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, keyed(docs, key, f"secrets array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def secret_summary(docs: DataFrame) -> DataFrame:
    """How many secrets of each basic kind every document has, a checksum of their places, and
    the places of all secrets."""
    found = find_secrets(docs)
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id", *[F.size(of_kinds(F.col("secrets"), k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of_kinds(F.col("secrets"), *kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    return secret_summary(spark.read.parquet(table_path(root, "documents")))
