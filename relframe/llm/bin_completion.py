"""Pack token pieces into as few training sequences as possible by bin completion.

Pieces are dealt evenly into groups of bounded size and each group is packed on its own,
so memory and time per task do not depend on the size of the corpus; a group wastes less
than one sequence beyond its optimum.  Within a group, best fit decreasing gives a first
solution.  If that is not provably optimal, branch and bound looks for a better one: it
takes the longest piece left, enumerates the fillings around it that no other filling
dominates, and gives up a branch once its wasted room exceeds what a better solution can
afford.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import table_path
from .pieces import token_pieces
from .tokens import default_tokenizer

GROUP = 16_384
CAPACITY = 4096
END_ID = 1
# Branches tried in a group before its best solution so far is taken.
BRANCHES = 1_000
FILLINGS = 24
OPEN = 48


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Fill sequences with the longest piece first, each into the least room it fits."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r is set while a sequence has room r
    bins = []
    for length in sorted(lengths, reverse=True):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, []
            bins.append(target)
        target.append(length)
        by_room.setdefault(room - length, []).append(target)
        rooms |= 1 << (room - length)
    return bins


def fillings(left: Counter, sizes: list[int], room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces that are left, least waste first.

    A filling is dominated if a piece, or two together, could give way to one longer
    piece that is left and still fits.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = [FILLINGS * 40]

    def add(chosen: tuple[int, ...], room: int, at: int) -> None:
        steps[0] -= 1
        if len(found) >= FILLINGS or steps[0] < 0:
            return
        at = min(at, bisect_right(sizes, room))
        tried = False
        for k in range(at - 1, -1, -1):
            if left[sizes[k]] > chosen.count(sizes[k]):
                tried = True
                add((*chosen, sizes[k]), room - sizes[k], k + 1)
                if len(found) >= FILLINGS or steps[0] < 0:
                    return
        if not tried and not dominated(chosen, room):
            found.append((room, chosen))

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        parts = [*chosen, *(a + b for i, a in enumerate(chosen) for b in chosen[i + 1:])]
        for k, part in enumerate(parts):
            least = part + 1 if k < len(chosen) else part
            i = bisect_right(sizes, part + waste) - 1
            while i >= 0 and sizes[i] >= least:
                if left[sizes[i]] > chosen.count(sizes[i]):
                    return True
                i -= 1
        return False

    add((), room, len(sizes))
    return [chosen for _, chosen in sorted(found)]


def least_bins(lengths: list[int], capacity: int) -> int:
    """Fewest sequences possible by the total length, and by pieces too long to share."""
    least = -(-sum(lengths) // capacity)
    ordered = sorted(lengths, reverse=True)
    for small in {s for s in ordered if 2 * s <= capacity} | {0}:
        alone = [s for s in ordered if s > capacity - small]
        halves = [s for s in ordered if capacity - small >= s and 2 * s > capacity]
        rest = sum(s for s in ordered if small <= s and 2 * s <= capacity)
        room = len(halves) * capacity - sum(halves)
        least = max(least, len(alone) + len(halves) + max(0, -(-(rest - room) // capacity)))
    return least


def complete_bins(lengths: list[int], capacity: int, branches: int = BRANCHES) -> list[list[int]]:
    """Lengths grouped into sequences: best fit's solution, or a better one if found.

    The search rearranges ``OPEN`` sequences at a time: first those with the most room, then
    all that have room, in sets that each hold fuller and emptier ones.  This is repeated as
    long as it saves sequences and fewer are possible.
    """
    best, least = best_fit(lengths, capacity), -(-sum(lengths) // capacity)
    before = len(best) + 1
    while least < len(best) < before:
        before = len(best)
        best.sort(key=sum)
        best = search(best[:OPEN], capacity, branches) + best[OPEN:]
        unfilled = sorted((b for b in best if sum(b) < capacity), key=sum)
        best = [b for b in best if sum(b) == capacity]
        sets = -(-len(unfilled) // OPEN)
        for k in range(sets):
            best += search(unfilled[k::sets], capacity, branches)
    return best


def search(best: list[list[int]], capacity: int, branches: int) -> list[list[int]]:
    """Branch and bound for fewer sequences than ``best`` with the same pieces."""
    lengths = [s for b in best for s in b]
    total, least = sum(lengths), least_bins(lengths, capacity)
    if len(best) <= least:
        return best
    left = Counter(lengths)
    sizes = sorted(left)
    bins: list[list[int]] = []
    waste = [0]
    trail: list[Iterator[tuple[int, ...]]] = []

    def choices() -> tuple[int, Iterator[tuple[int, ...]]]:
        longest = next(s for s in reversed(sizes) if left[s])
        left[longest] -= 1
        return longest, iter(fillings(left, sizes, capacity - longest))

    heads: list[int] = []
    remaining = len(lengths)
    head, options = choices()
    heads.append(head)
    trail.append(options)
    while trail and branches > 0:
        branches -= 1
        if len(bins) == len(trail):  # come back from below: undo this level's filling
            undone = bins.pop()
            waste.pop()
            remaining += len(undone)
            for s in undone[1:]:
                left[s] += 1
        chosen = next(trail[-1], None)
        if chosen is None:
            left[heads.pop()] += 1
            trail.pop()
            continue
        lost = waste[-1] + capacity - heads[-1] - sum(chosen)
        # One sequence fewer than the best so far leaves this much room unused.
        if lost > (len(best) - 1) * capacity - total:
            continue
        for s in chosen:
            left[s] -= 1
        bins.append([heads[-1], *chosen])
        waste.append(lost)
        remaining -= 1 + len(chosen)
        if remaining:
            head, options = choices()
            heads.append(head)
            trail.append(options)
        elif len(bins) < len(best):
            best = [list(b) for b in bins]
            if len(best) <= least:
                break
    return best


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.flatnonzero(lengths >= capacity)
    sequence[full] = np.arange(len(full))
    rest = np.flatnonzero(lengths < capacity)
    if not len(rest):
        return sequence, offset
    waiting: dict[int, list[int]] = {}
    for row, length in zip(rest.tolist(), lengths[rest].tolist()):
        waiting.setdefault(length, []).append(row)
    for number, members in enumerate(complete_bins(lengths[rest].tolist(), capacity), len(full)):
        at = 0
        for length in members:
            row = waiting[length].pop()
            sequence[row], offset[row] = number, at
            at += length
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, n_rows: int | None = None,
         group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    ``n_rows``: about how many rows there are, if known, so that they need not be
    counted.  Other columns are kept as they are; an empty table stays empty.
    """
    n_rows = pieces.count() if n_rows is None else n_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        held, rows = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(held)
            sequence, offset = place(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(sequence + first))
            first += int(sequence.max()) + 1
            yield from table.append_column("offset", pa.array(offset)).to_batches()

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 2 * group:
                yield from packed()
                held, rows = [], 0
        if rows:
            yield from packed()

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    # Dealt in turn, not by a key, so no group grows with one document or length.
    return pieces.repartition(max(1, -(-n_rows // group))).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Whole documents as packed pieces, each with its ``ids``."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    return pack(pieces, capacity, n_rows=docs.count())


def packed_placement(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum
    of its ids.  Without ``tokenizer_path``, the file lies in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer(), CAPACITY, END_ID)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, CAPACITY, n_rows=docs.count())
