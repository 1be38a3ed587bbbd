"""The tree of shared beginnings of conversations, and what sharing them would save.

A node stands for one beginning: the first ``d`` turns, role and text, of the conversations
that are its members; the root has no turn.  Training or serving with shared prefixes handles
the tokens of a node once instead of once per member.

1. A conversation becomes a path: a 128-bit digest of each turn, one after the other.  Equal
   conversations become one path with their number; the list of their keys is hashed in order
   as it streams by, so it is never held.
2. Paths are sorted across the cluster into shards by range.  A shard is worked off in segments
   of about ``SEGMENT_TURNS`` turns.  Their turns are numbered by a dictionary and inserted into
   a ternary search tree, middle path first, which keeps it balanced.  A walk from the leaves up
   adds up members, leaves and savings.
3. Only nodes on a segment's first and last path can reach into other segments.  Their parts are
   added up across the cluster; what two neighbouring segments both counted is taken off.

Null roles and texts count as empty, null turns lists as empty ones.  A conversation without
turns is a member of the root.  An empty table has no node.  Rows with one key are
conversations of their own; a null key counts as a member and is listed as an empty text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shuffle_partitions
from .files import written

TURN_BYTES = 16
SEGMENT_TURNS = 1 << 17
NO_KEYS = hashlib.sha256(b"").hexdigest()


def paths(chats: DataFrame, key: str, turns: str) -> DataFrame:
    """``key``, ``path`` (digests of all turns), ``whole`` (a digest of it) and the ``sizes`` of
    the turns' texts in bytes."""
    held = F.coalesce(F.col(turns), F.array().cast("array<struct<role: string, text: string>>"))
    empty = F.lit("")

    def digest(turn):
        role, text = F.coalesce(turn.role, empty), F.coalesce(turn.text, empty)
        # The length tells where the role ends.
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)

    path = F.unhex(F.array_join(F.transform(held, digest), ""))
    sizes = F.transform(held, lambda t: F.octet_length(F.coalesce(t.text, empty)))
    made = chats.select(F.col(key).alias("id"), path.alias("path"), sizes.alias("sizes"))
    return made.withColumn("whole", F.unhex(F.substring(F.sha2("path", 256), 1, 2 * TURN_BYTES)))


def as_batch(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    """Rows as a batch; columns that they lack at the end are null."""
    columns = list(zip(*rows))
    columns += [(None,) * len(columns[0])] * (len(kinds) - len(columns))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def listed_members(members: DataFrame) -> DataFrame:
    """Per ``whole``: its number of ids, the least one, and a hash of all in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, n, least, digest, kinds = None, 0, None, None, []
        for batch in batches:
            kinds = [pa.binary(), pa.int64(), batch.schema.field(1).type, pa.string()]
            wholes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            done, at = [], 0
            while at < len(wholes):
                upto = at + 1
                while upto < len(wholes) and wholes[upto] == wholes[at]:
                    upto += 1
                text = ",".join("" if i is None else str(i) for i in ids[at:upto]).encode()
                if wholes[at] == now:
                    digest.update(b"," + text)
                    n += upto - at
                    least = ids[at] if least is None else least
                else:
                    if now is not None:
                        done.append((now, n, least, digest.hexdigest()))
                    now, n, digest = wholes[at], upto - at, hashlib.sha256(text)
                    least = next((i for i in ids[at:upto] if i is not None), None)
                at = upto
            if done:
                yield as_batch(done, schema.names, kinds)
        if now is not None:
            yield as_batch([(now, n, least, digest.hexdigest())], schema.names, kinds)

    schema = T.StructType([*T.StructType.fromDDL("whole binary, n long").fields,
                           T.StructField("least", members.schema["id"].dataType), T.StructField("ends", T.StringType())])
    return (members.select("whole", "id").repartition("whole").sortWithinPartitions("whole", "id")
            .mapInArrow(run, schema))


class SearchTree:
    """A ternary search tree over lists of numbers.  Each entry of the lists is a node: its
    number, the nodes with smaller and larger numbers beside it, and the first of its children."""

    def __init__(self):
        self.number, self.low, self.high, self.child, self.parent, self.depth = [-1], [-1], [-1], [-1], [-1], [0]

    def _add(self, number: int, parent: int) -> int:
        for held, value in ((self.number, number), (self.low, -1), (self.high, -1), (self.child, -1),
                            (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            held.append(value)
        return len(self.number) - 1

    def insert(self, numbers: list[int]) -> int:
        """The node at which ``numbers`` ends."""
        node = 0
        for x in numbers:
            at = self.child[node]
            if at < 0:
                at = self.child[node] = self._add(x, node)
            while self.number[at] != x:
                side = self.low if x < self.number[at] else self.high
                if side[at] < 0:
                    side[at] = self._add(x, node)
                at = side[at]
            node = at
        return node


def middle_first(n: int) -> Iterator[int]:
    """0 to ``n`` - 1, the middle before both halves."""
    halves = [(0, n)]
    for low, high in halves:
        if low < high:
            middle = (low + high) // 2
            yield middle
            halves += [(low, middle), (middle + 1, high)]


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each beginning of a path, the empty one first."""
    digest = hashlib.sha256()
    found = [digest.digest()[:TURN_BYTES]]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        found.append(digest.copy().digest()[:TURN_BYTES])
    return found


# Of a node or a part of one; of what is taken off where segments meet, the first six.
NODE = {"key": "binary", "parent_key": "binary", "depth": "long", "n_children": "long", "n_leaves": "long",
        "saved": "long", "n_convs": "long", "ends": "string", "id": None, "parent_id": None}
NODE_KINDS = [pa.binary(), pa.binary(), *[pa.int64()] * 5, pa.string()]


def grow(segment: list[tuple]) -> Iterator[tuple]:
    """The nodes of a segment of sorted paths ``(path, sizes, n, least, ends)``.

    Nodes that other segments may share have a key; for their children, the parent's key
    stands in for its id.
    """
    split = [[path[i:i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)] for path, *_ in segment]
    number = {turn: i for i, turn in enumerate(sorted(set(chain.from_iterable(split))))}
    tree, ended = SearchTree(), [0] * len(segment)
    for i in middle_first(len(segment)):
        ended[i] = tree.insert([number[turn] for turn in split[i]])
    nodes = len(tree.number)
    size, members, children, leaves, saved = ([0] * nodes for _ in range(5))
    least, ends = [None] * nodes, [None] * nodes
    for node, (_, sizes, n, first, listed) in zip(ended, segment):
        members[node], least[node], ends[node] = n, first, listed
        for bytes_ in reversed(sizes):
            if size[node]:
                break
            size[node] = bytes_
            node = tree.parent[node]
    # A node is always younger than its parent.
    for node in range(nodes - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * size[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            if least[up] is None or least[node] is not None and least[node] < least[up]:
                least[up] = least[node]
    keys: dict[int, bytes] = {}
    for i in {0, len(segment) - 1}:
        node = ended[i]
        for key in reversed(prefix_keys(segment[i][0])):
            keys[node] = key
            node = tree.parent[node]
    for node in range(nodes):
        up = tree.parent[node]
        yield (keys.get(node), keys.get(up), tree.depth[node], children[node], leaves[node], saved[node],
               members[node], ends[node], least[node], None if up < 0 or up in keys else least[up])


def seam(before: bytes, after: bytes, sizes: list[int]) -> Iterator[tuple]:
    """What to add to the nodes that two neighbouring segments share, given the last path of one
    and the first of the next with its sizes."""
    shared = len(os.path.commonprefix([before, after])) // TURN_BYTES
    ended = int(len(before) == shared * TURN_BYTES)  # a leaf there, but it goes on here
    twice = 0
    keys = prefix_keys(after[:shared * TURN_BYTES])
    for depth in range(shared, -1, -1):
        twice += sizes[depth - 1] if depth else 0
        yield keys[depth], keys[depth - 1] if depth else None, depth, -int(depth < shared), -ended, twice


def shard_nodes(ordered: DataFrame) -> DataFrame:
    """The nodes of each shard of sorted paths, and a row with its first and last path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, turns, last, edge, kinds = [], 0, None, None, []

        def close() -> Iterator[pa.RecordBatch]:
            yield as_batch(grow(segment), schema.names, kinds)
            if last is not None:
                yield as_batch(seam(last, *segment[0][:2]), schema.names, kinds)

        for batch in batches:
            key = batch.schema.field("least").type
            kinds = [*NODE_KINDS, key, key, pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary()]
            for shard, *row in zip(*(c.to_pylist() for c in batch.columns)):
                edge = edge or (shard, row[0], row[1])
                segment.append(row)
                turns += len(row[1]) + 1
                if turns >= SEGMENT_TURNS:
                    yield from close()
                    segment, turns, last = [], 0, row[0]
        if segment:
            yield from close()
            last = segment[-1][0]
        if edge:
            yield as_batch([(None,) * len(NODE) + (*edge, last)], schema.names, kinds)

    fixed = T.StructType.fromDDL(", ".join(f"{c} {k}" for c, k in NODE.items() if k)).fields
    keys = [T.StructField(c, ordered.schema["least"].dataType) for c, k in NODE.items() if k is None]
    edge_fields = T.StructType.fromDDL("shard int, first binary, first_sizes array<int>, last binary").fields
    schema = T.StructType([*fixed, *keys, *edge_fields])
    return ordered.mapInArrow(run, schema)


def seams(edges: DataFrame) -> DataFrame:
    """What neighbouring shards counted twice; ``edges`` has one row per shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*(c.to_pylist() for c in batch.columns)):
                yield as_batch(seam(*pair), list(NODE)[:6], NODE_KINDS[:6])

    by_shard = Window.orderBy("shard")
    pairs = edges.select(F.lag("last").over(by_shard).alias("before"), "first", "first_sizes")
    return pairs.where("before is not null").mapInArrow(run, ", ".join(f"{c} {NODE[c]}" for c in list(NODE)[:6]))


def prefix_tree(chats: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node: ``key`` (its least member's), ``depth``, ``parent_<key>`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` of its subtree, ``saved_tokens`` (bytes that
    its subtree's nodes spare by being handled once), and ``ends_sha256``, a hash of the keys of
    members that end there, in order and joined by commas."""
    made = written(paths(chats, key, turns), "paths")
    distinct = made.groupBy("whole").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    distinct = written(distinct.join(listed_members(made), "whole").drop("whole"), "distinct-paths")
    ordered = distinct.repartitionByRange(shuffle_partitions(chats.sparkSession), "path").sortWithinPartitions("path")
    found = written(shard_nodes(ordered.select(F.spark_partition_id().alias("shard"), "path", "sizes", "n",
                                               "least", "ends")), "nodes")
    nodes = found.where("shard is null").select(*NODE)
    edges = found.where("shard is not null").select("shard", "first", "first_sizes", "last")
    parts = nodes.where("key is not null").unionByName(seams(edges), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved", "n_convs")]
    shared = written(parts.groupBy("key").agg(
        F.first("parent_key", True).alias("parent_key"), F.first("depth").alias("depth"), *sums,
        F.first("ends", True).alias("ends"), F.min("id").alias("id"), F.min("parent_id").alias("parent_id")), "shared-nodes")
    whole = nodes.where("key is null").unionByName(shared)
    above = shared.select(F.col("key").alias("parent_key"), F.col("id").alias("above"))
    below_shared = whole.where("parent_key is not null").join(above, "parent_key").withColumn("parent_id", F.col("above"))
    return whole.where("parent_key is null").unionByName(below_shared.drop("above")).select(
        F.col("id").alias(key), "depth", F.col("parent_id").alias(f"parent_{key}"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_KEYS)).alias("ends_sha256"))
