"""Group documents whose sets of word n-grams are similar.

Two documents are linked when their distinct shingles of ``WORDS`` lower-case words have a
Jaccard similarity of at least ``PERCENT``; groups are what links connect.  Links are found
in steps, none of which compares all documents or all pairs within a group:

1. Documents with equal sets become one node.
2. Each node shows its shingles with the smallest hashes, ``SHOWN`` at most.  Similar sets
   agree in most of them; a pair that shares fewer than ``SHARED`` slips through less often
   than once in 10**10.  Nodes with too few shingles that any other node shows drop out.
3. Nodes that show the same shingle meet in the block of the smallest of them, its leader.  As
   similar nodes share several, each leaves out those that most others show: a passage that
   many different texts quote does not bring them together.
4. Within a block a signature tree finds the links (see :mod:`.signature_tree`).
5. Links of all blocks are connected across the cluster.
6. Blocks over ``BLOCK`` nodes were split into parts, each with the leader.  Nodes connected
   with it, as nearly all in a large group of copies are, need not meet those of other parts.
   Only the others do, and new links are connected again.

A text of fewer than ``WORDS`` words has its whole sequence as one shingle.  A null text, or
one without words, has an empty set and is linked with nothing.  Shingles are compared by
52-bit hashes and equal sets by 64-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .components import connected
from .files import place, without, written
from .pieces import keyed
from .signature_tree import connect
from .text import Texts, mix, slices

WORDS = 5
PERCENT = 75
SHOWN = 32
SHARED = 7
BLOCK = 4096
# Shingles travel to the blocks with their highest 48 bits.
SENT_BYTES = 6
# Bits of the filter that spares most unconnected texts the way to the blocks.
FILTER_BITS = 1 << 22
TOKEN_BITS = 52


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of at most 4096 texts, the limits of each text's in them,
    and a hash of each set."""
    t = Texts(texts, lower=True)
    runs, at = t.windows(WORDS)
    owner = np.searchsorted(t.first, at, side="right") - 1
    short = np.flatnonzero((t.n_words > 0) & (t.n_words < WORDS))
    if len(short):
        words = t.word_hashes()
        whole = np.zeros(len(short), np.uint64)
        for k in range(WORDS - 1):
            there = t.n_words[short] > k
            whole[there] = mix(whole[there] + words[t.first[short[there]] + k])
        runs, owner = np.concatenate([runs, whole]), np.concatenate([owner, short])
    # The text's number in the highest bits: one sort orders all sets.
    both = owner.astype(np.uint64) << np.uint64(TOKEN_BITS) | runs >> np.uint64(64 - TOKEN_BITS)
    both.sort()
    both = both[np.diff(both, prepend=both[:1] + np.uint64(1)) != 0]
    limits = np.searchsorted(both, np.arange(len(t) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS))
    tokens = both & np.uint64((1 << TOKEN_BITS) - 1)
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=total[1:])
    sizes = np.diff(limits)
    return tokens, limits, mix(total[limits[1:]] - total[limits[:-1]] + sizes.astype(np.uint64))


def node_of(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: ``key``, ``size`` and ``node`` of its set, and the shingles it shows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1), rows=4096):
                tokens, limits, nodes = shingle_sets(texts)
                sizes = np.diff(limits)
                shown = np.minimum(np.minimum(sizes, SHOWN), sizes - (sizes * PERCENT + 99) // 100 + SHARED)
                ends = np.zeros(len(sizes) + 1, np.int32)
                np.cumsum(shown, out=ends[1:])
                at = np.repeat(limits[:-1] - ends[:-1], shown) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sizes), node_of(nodes),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[at].astype(np.int64)))],
                    [key, "size", "node", "shown"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        run, keyed(docs, key, "size long, node long, shown array<long>"))


def meetings(described: DataFrame) -> DataFrame:
    """``node``, ``leader`` and ``part``: where each node that may have a link meets others, and
    into how many ``parts`` its leader's block is split."""
    nodes = described.where("size > 0").groupBy("node").agg(F.first("size").alias("size"),
                                                            F.first("shown").alias("shown"))
    shown = nodes.select("node", "size", F.explode("shown").alias("shingle"))
    met = shown.groupBy("shingle").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    enough = F.least(F.lit(SHARED), F.ceil(F.col("size") * PERCENT / 100))
    # Of ``enough`` shared shingles, one is left when each side drops one fewer, in a common order.
    rare = F.slice(F.sort_array("shared"), F.lit(1), (F.size("shared") - enough + 1).cast("int"))
    near = (shown.join(met, "shingle").groupBy("node", "size")
            .agg(F.collect_list(F.struct("n", "shingle", "leader")).alias("shared"))
            .where(F.size("shared") >= enough)
            .select("node", F.explode(F.array_distinct(F.transform(rare, lambda s: s.leader))).alias("leader")))
    near = written(near, "meetings")
    parts = near.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"),
                                       F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(parts.drop("n"), "leader").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))


def first_blocks(met: DataFrame) -> DataFrame:
    """``node`` and ``block``: each node once per leader, and the leader in each part."""
    leaders = met.where("parts > 1").select(F.col("leader").alias("node"), "leader", "part")
    return met.select("node", "leader", "part").unionByName(leaders).distinct().select(
        "node", F.xxhash64("leader", "part").alias("block"))


def later_blocks(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and ``block``: nodes of split blocks that are not connected with their leader, and
    all that they have yet to meet."""
    split = met.where("parts > 1")
    own = groups.select("node", F.col("component").alias("own"))
    leaders = groups.select(F.col("node").alias("leader"), F.col("component").alias("leading"))
    apart = split.join(own, "node", "left").join(leaders, "leader", "left").where(
        "own is null or leading is null or own != leading").select("node", "leader", "parts")
    apart = written(apart, "apart")
    sizes = apart.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("others"))
    several = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = split.join(sizes, "leader").select("node", "leader", "part", several("others").alias("other"))
    asking = apart.join(sizes, "leader").select(
        "node", "leader", several("parts").alias("part"), F.pmod(F.xxhash64("node", F.lit(1)), "others").cast("int").alias("other"))
    return asked.unionByName(asking).distinct().select("node", F.xxhash64("leader", "part", "other").alias("block"))


def filter_bits(nodes: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest bits of ``node``; its size is fixed."""
    place = F.col("node").bitwiseAND(FILTER_BITS - 1)
    words = nodes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(node & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"]] = words["bits"]
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def sets_of(docs: DataFrame, text: str, wanted: np.ndarray) -> DataFrame:
    """``node`` and sorted ``shingles`` of texts whose node may be wanted."""
    bits = np.packbits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, sent = np.unpackbits(bits).astype(bool), set()
        for batch in batches:
            for _, texts in slices(batch.column(0), rows=4096):
                tokens, limits, nodes = shingle_sets(texts)
                rows = np.flatnonzero(passes[(nodes & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
                                      & (np.diff(limits) > 0))
                rows = [r for r in rows if nodes[r] not in sent and not sent.add(nodes[r])]
                if rows:
                    short = (tokens >> np.uint64(TOKEN_BITS - 8 * SENT_BYTES)).astype("<u8")
                    short = short.view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
                    held = [short[limits[r]:limits[r + 1]].tobytes() for r in rows]
                    yield pa.RecordBatch.from_arrays([node_of(nodes[rows]), pa.array(held, pa.binary())],
                                                     ["node", "shingles"])

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "node long, shingles binary")


def block_links(met: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect what is similar within each ``block``."""
    def links(nodes: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        names = sorted(nodes)
        groups = connect([nodes[n] for n in names], PERCENT)
        return [(names[i], names[g]) for i, g in enumerate(groups.tolist()) if i != g]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, out = None, {}, []
        for batch in batches:
            for of, node, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if of != block:
                    out += links(nodes) if len(nodes) > 1 else []
                    block, nodes = of, {}
                whole = np.zeros((len(held.as_buffer()) // SENT_BYTES, 8), np.uint8)
                whole[:, :SENT_BYTES] = np.frombuffer(held.as_buffer(), np.uint8).reshape(-1, SENT_BYTES)
                nodes[node] = whole.view("<u8").ravel()
        out += links(nodes) if len(nodes) > 1 else []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    return (met.select("block", "node", "shingles").repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, "a long, b long"))


def links_within(docs: DataFrame, text: str, blocks: DataFrame) -> DataFrame:
    """Links between the nodes that ``blocks`` brings together."""
    blocks = written(blocks, "blocks")
    return block_links(blocks.join(sets_of(docs, text, filter_bits(blocks)), "node"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key of the document's group.

    Repeated rows and keys are grouped like any others; a group without a key has a null id.
    """
    described = written(describe(docs, key, text), "shingles")
    met = written(meetings(described), "blocks")
    groups = connected(links_within(docs, text, first_blocks(met)))
    if not met.where("parts > 1").isEmpty():
        later = written(later_blocks(met, groups), "later-blocks")
        if not later.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = connected(known.unionByName(links_within(docs, text, later)))
    joined = described.select(key, "size", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    linked = joined.where("size > 0")
    least = linked.groupBy("group").agg(F.min(key).alias("least"))
    return (linked.join(least, "group").select(key, F.col("size").alias("n_shingles"), F.col("least").alias("component_id"))
            .unionByName(joined.where("size = 0").select(key, F.col("size").alias("n_shingles"), F.col(key).alias("component_id"))))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, read from files, with the row of the smallest key of each group only."""
    groups = similar_groups(docs.select(place(key).alias("place"), text), "place", text)
    return without(docs, groups.where(F.col("place") != F.col("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(spark.read.parquet(table_path(root, "documents")))
