"""Write documents as fixed-length rows of token ids, ready for training.

Documents are encoded and packed inside the task that reads them, so nothing is shuffled
and memory does not depend on the corpus.  Pieces are placed longest first, each into the
open row with the least room that still fits; a segment tree over room sizes finds that
row.  Rows that are not yet full wait for the pieces of the next batch.

Each output row is one line of an id matrix: ``input_ids`` holds ``capacity`` little-endian
unsigned 32-bit ids, padded after the last document.  ``segment_ends`` are the cumulative
lengths of its pieces from 0 on, as variable-length attention kernels take them, and
``position_resets`` are the places where positions start again at 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..sources.tables import table_path
from .pieces import encoded_pieces
from .tokens import default_tokenizer

CAPACITY = 4096
END_ID = 1
PAD_ID = 0
# Pieces are packed when this many tokens have gathered, and rows with at most
# 1 / ROOM_SHARE of their length free are written without waiting further.
GATHER_TOKENS = 8 << 20
ROOM_SHARE = 256
# Tokens of other rows that wait for fitting pieces; beyond them the fullest rows are written.
MOST_WAITING = GATHER_TOKENS // 2


class RoomTree:
    """Open rows by the room they have left; finds the least room that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def place(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces (by number) of each row, in order."""
    tree, rows = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(piece)
        tree.add(row, room - length)
    return rows


def id_matrix(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
              end_id: int = END_ID, pad_id: int = PAD_ID, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """One row per packed sequence, with the documents it holds and which piece of each.

    Every document ends with ``end_id``; longer ones are cut without loss, each piece
    holding ``capacity`` ids but the last.  A null or empty text is its end id alone, and
    an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        waiting: list[tuple[object, int, np.ndarray]] = []
        tokens = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, tokens, number
            lengths = np.array([len(ids) for _, _, ids in waiting])
            rows = place(lengths, capacity)
            held = np.array([lengths[members].sum() for members in rows])
            order = np.argsort(held, kind="stable")
            waits = ((capacity - held[order]) * ROOM_SHARE > capacity) & (np.cumsum(held[order]) <= MOST_WAITING)
            n = 0 if last else int(waits.sum())
            kept, out = [rows[i] for i in order[:n]], [rows[i] for i in np.sort(order[n:])]
            for at in range(0, len(out), 512):
                yield matrix(out[at:at + 512], number + at)
            number += len(out)
            waiting = [waiting[piece] for members in kept for piece in members]
            tokens = 0

        def matrix(rows: list[list[int]], first: int) -> pa.RecordBatch:
            ids = np.full((len(rows), capacity), pad_id, "<u4")
            ends = []
            for row, members in zip(ids, rows):
                at = [0]
                for piece in members:
                    held = waiting[piece][2]
                    row[at[-1]:at[-1] + len(held)] = held
                    at.append(at[-1] + len(held))
                ends.append(at)
            columns = [
                range(first, first + len(rows)), [row.tobytes() for row in ids], ends,
                [at[:-1] for at in ends], [[waiting[p][0] for p in m] for m in rows],
                [[waiting[p][1] for p in m] for m in rows]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)

        for batch in batches:
            for keys, ids, piece, _, length in encoded_pieces(
                    batch, tokenizer_path, capacity, end_id):
                waiting += zip(keys.to_pylist(), piece.tolist(),
                               np.split(ids, np.cumsum(length)[:-1]))
                tokens += len(ids)
                if tokens >= GATHER_TOKENS:
                    yield from packed(last=False)
        if waiting:
            yield from packed(last=True)

    schema = T.StructType([
        *T.StructType.fromDDL("sequence_id long, input_ids binary, segment_ends array<int>,"
                              " position_resets array<int>").fields,
        T.StructField(f"{key}s", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def packed_id_matrix(spark: SparkSession, root: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """All documents as rows of packed ids.  Without ``tokenizer_path``, the tokenizer
    file lies in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return id_matrix(docs, tokenizer_path or default_tokenizer())
