"""Documents as runs of token ids, cut to the length of a training sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import slices
from .tokens import tokenizer

ENCODE_BYTES = 4 << 20


def cut(ids: np.ndarray, counts: np.ndarray, capacity: int, end_id: int):
    """End every document with ``end_id`` and cut those longer than ``capacity``.

    Returns all ids and, for each piece, its document, its number in it, its first id's
    place in the document, and its length.
    """
    ids = np.insert(ids, np.cumsum(counts), end_id)
    whole = counts + 1
    per_doc = -(-whole // capacity)
    doc = np.repeat(np.arange(len(counts)), per_doc)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    start = piece * capacity
    return ids, doc, piece, start, np.minimum(capacity, whole[doc] - start)


def encoded_pieces(batch: pa.RecordBatch, path: str, capacity: int, end_id: int):
    """The pieces of a batch (key column first, then text), a few megabytes at a time."""
    for at, texts in slices(batch.column(1), ENCODE_BYTES):
        ids, counts = tokenizer(path).encode(texts)
        ids, doc, piece, start, length = cut(ids, counts, capacity, end_id)
        yield batch.column(0).take(pa.array(at + doc)), ids, piece, start, length


def keyed(df: DataFrame, key: str, ddl: str) -> T.StructType:
    """A schema of the key column of ``df`` followed by the columns of ``ddl``."""
    return T.StructType([T.StructField(key, df.schema[key].dataType),
                         *T.StructType.fromDDL(ddl).fields])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document: key, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit ids.  A null or empty text is one piece
    with the end id alone; repeated rows give repeated pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, ids, piece, start, length in encoded_pieces(
                    batch, tokenizer_path, capacity, end_id):
                ends = np.zeros(len(length) + 1, np.int32)
                np.cumsum(length * 4, out=ends[1:])
                held = pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held],
                    [key, "piece", "start", "length", "ids"])

    schema = keyed(docs, key, "piece int, start long, length long, ids binary")
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)
