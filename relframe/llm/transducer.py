"""Encode and decode texts with a word lexicon held as a minimal acyclic transducer.

The most frequent words of the corpus are counted by Spark and compiled, with the ids that
byte-pair merging gives them, into an automaton whose states share both prefixes and
suffixes.  Ids belong to a word's place in sorted order, which the automaton yields as the
sum of the numbers on the arcs taken.  It is written to one file in the session's checkpoint
folder, fetched by each executor once, and mapped into memory by all its workers.  Words that it lacks are merged exactly,
so the ids never depend on which words were compiled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from ..sources.tables import table_path
from .files import write_bytes, written
from .pieces import keyed
from .text import slices
from .tokens import LONGEST, WordTokenizer, default_tokenizer, gather, tokenizer

LEXICON_WORDS = 50_000
ENCODE_BYTES = 4 << 20


def compile_words(words: list[bytes], ids: list[np.ndarray]) -> dict[str, np.ndarray]:
    """The minimal automaton of sorted distinct ``words`` as flat arrays.

    ``arcs[state * width + class]`` is the next state (0: none), ``skips`` in the same
    place the number of words that sort before those behind the arc, ``final`` marks ends
    of words, and ``ids`` between ``limits`` are the outputs by word number.
    """
    letters = sorted({b for w in words for b in w})
    classes = np.zeros(256, np.uint8)
    classes[letters] = np.arange(1, len(letters) + 1)
    width = len(letters) + 1
    known: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple[tuple[int, int], ...]]] = [(False, ())]

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(nodes)
            nodes.append(key)
        return known[key]

    # Words come sorted: whatever the next word does not share is finished and can be
    # merged with an equal suffix seen before.
    path: list[list] = [[False, []]]
    before = b""
    for word in [*words, None]:
        shared = 0
        if word is not None:
            while shared < min(len(before), len(word)) and before[shared] == word[shared]:
                shared += 1
        while len(path) > shared + 1:
            made = freeze(path.pop())
            path[-1][1].append((before[len(path) - 1], made))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            before = word
    root = freeze(path[0])
    arcs = np.zeros(len(nodes) * width, np.int32)
    skips = np.zeros(len(nodes) * width, np.int32)
    below, place = [0] * len(nodes), classes.tolist()
    for state, (ends, out) in enumerate(nodes):  # a state's arcs lead to earlier states
        passed = int(ends)
        for byte, to in out:
            arcs[state * width + place[byte]] = to
            skips[state * width + place[byte]] = passed
            passed += below[to]
        below[state] = passed
    limits = np.zeros(len(words) + 1, np.int32)
    np.cumsum([len(x) for x in ids], out=limits[1:])
    return {"classes": classes, "head": np.array([root, width], np.int32), "arcs": arcs,
            "skips": skips, "final": np.array([e for e, _ in nodes], np.uint8), "limits": limits,
            "ids": np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)}


def packed(arrays: dict[str, np.ndarray]) -> bytes:
    """The arrays one after the other, each after its name, type and length."""
    return b"".join(f"{name:<8}{array.dtype.str:<8}{len(array):<16}".encode() + array.tobytes()
                    + b"\0" * (-array.nbytes % 32) for name, array in arrays.items())


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        held, at, arrays = np.memmap(path, np.uint8, "r"), 0, {}
        while at < len(held):
            head = held[at:at + 32].tobytes().decode()
            kind, n = np.dtype(head[8:16].strip()), int(head[16:])
            arrays[head[:8].strip()] = held[at + 32:at + 32 + n * kind.itemsize].view(kind)
            at += 32 + n * kind.itemsize + -(n * kind.itemsize) % 32
        self.classes, self.arcs, self.skips = arrays["classes"], arrays["arcs"], arrays["skips"]
        self.final, self.limits, self.ids = arrays["final"], arrays["limits"], arrays["ids"]
        self.root, self.width = map(int, arrays["head"])

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each word in the lexicon, or -1; all words advance together."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        if not len(words) or offsets[0] == offsets[-1]:
            return np.full(len(words), -1)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        at, ends = offsets[:-1], offsets[1:]
        found = np.full(len(words), -1)
        row, number = np.arange(len(words)), np.zeros(len(words), np.int64)
        state = np.full(len(words), self.root)
        while len(row):
            over = at == ends[row]
            hit = over & (self.final[state] > 0)
            found[row[hit]] = number[hit]
            row, at, state, number = row[~over], at[~over], state[~over], number[~over]
            arc = state * self.width + self.classes[data[at]]
            state = self.arcs[arc].astype(np.int64)
            number = number + self.skips[arc]
            on = state > 0
            row, at, state, number = row[on], at[on] + 1, state[on], number[on]
        return found

    def outputs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gather(self.ids, np.diff(self.limits).astype(np.int64), numbers)


class LexiconTokenizer(WordTokenizer):
    """A tokenizer that looks words up in a lexicon and merges only those it lacks."""

    def __init__(self, path: str, lexicon: Lexicon):
        self.__dict__ = dict(tokenizer(path).__dict__)
        self.lexicon = lexicon

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        numbers = self.lexicon.find(words)
        unseen = np.flatnonzero(numbers < 0)
        held, held_sizes = self.lexicon.outputs(numbers[numbers >= 0])
        made, made_sizes = self.merge(words.take(pa.array(unseen)))
        sizes = np.zeros(len(words), np.int64)
        sizes[numbers >= 0], sizes[unseen] = held_sizes, made_sizes
        from_made = np.repeat(numbers < 0, sizes)
        ids = np.zeros(len(from_made), np.int32)
        ids[from_made], ids[~from_made] = made, held
        return ids, sizes


def frequent_words(docs: DataFrame, tokenizer_path: str, most: int = LEXICON_WORDS,
                   text: str = "text") -> list[str]:
    """The most frequent words of all texts, as the tokenizer cuts them, ``most`` at most.

    How many words share each frequency tells from which one on they are few enough, so only
    these reach the driver.  Words of one frequency are taken all or none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0), ENCODE_BYTES):
                words, n = tokenizer(tokenizer_path).count_words(texts)
                # A word seen once here can still be frequent elsewhere, so all are sent.
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(n)], ["word", "n"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long")
    totals = written(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    sizes = totals.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(most).collect()
    fit = [row.n for row, sum_ in zip(sizes, accumulate(row.words for row in sizes)) if sum_ <= most]
    return [row.word for row in totals.where(F.col("n") >= fit[-1]).select("word").collect()] if fit else []


def compile_lexicon(spark: SparkSession, words: list[str], tokenizer_path: str) -> str:
    """Compile words with their ids and send the file to the executors; returns its name."""
    fit = sorted({w.encode() for w in words if 0 < len(w.encode()) <= LONGEST})
    ids, sizes = tokenizer(tokenizer_path).merge(pa.array([w.decode() for w in fit], pa.string()))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{work_dir(spark)}/{name}"
    write_bytes(spark, path, packed(compile_words(fit, np.split(ids, np.cumsum(sizes)[:-1]) if fit else [])))
    spark.sparkContext.addFile(path)
    return name


_lexicons: dict[tuple[str, str], LexiconTokenizer] = {}


def _mapped(tokenizer_path: str, name: str) -> LexiconTokenizer:
    if (tokenizer_path, name) not in _lexicons:
        _lexicons.clear()
        _lexicons[tokenizer_path, name] = LexiconTokenizer(
            tokenizer_path, Lexicon(SparkFiles.get(name)))
    return _lexicons[tokenizer_path, name]


def encode(docs: DataFrame, tokenizer_path: str, lexicon: str, key: str = "doc_id",
           text: str = "text", decoded: bool = False) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every text.

    With ``decoded``, also the text that the ids stand for, read back in the same pass.
    A null text counts as empty and has no ids; repeated rows are encoded each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1), ENCODE_BYTES):
                ids, counts = _mapped(tokenizer_path, lexicon).encode(texts)
                ends = np.zeros(len(counts) + 1, np.int32)
                np.cumsum(counts * 4, out=ends[1:])
                held = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                columns = [batch.column(0).slice(at, len(texts)), pa.array(counts), held]
                if decoded:
                    columns.append(tokenizer(tokenizer_path).decode(ids, counts).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = keyed(docs, key, "n_tokens long, ids binary" + ", decoded string" * decoded)
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for (null ids: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("ids")
            for at, held in slices(batch.column(column), ENCODE_BYTES):
                blobs = [x or b"" for x in held.to_pylist()]
                ids = np.frombuffer(b"".join(blobs), "<u4").astype(np.int64)
                text = tokenizer(tokenizer_path).decode(ids, np.array([len(x) // 4 for x in blobs]))
                rows = batch.slice(at, len(held))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, text.cast(pa.string())], [*rows.schema.names, "decoded"])

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(run, schema)


def round_trip(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and checksums of ids and text.
    Without ``tokenizer_path``, the tokenizer file lies in ``TOKENIZER_DIR``."""
    path = tokenizer_path or default_tokenizer()
    docs = spark.read.parquet(table_path(root, "documents"))
    lexicon = compile_lexicon(spark, frequent_words(docs, path), path)
    both = encode(docs, path, lexicon, decoded=True)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
