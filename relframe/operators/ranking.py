"""The first few rows of every group, found without sorting all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task ranks at a time, at least.
AT_ONCE = 1_000_000
# A power of two: groups are told apart by as many remainders.
BUCKETS = 1 << 20


def _gathered(batches: Iterator[pa.RecordBatch], least: Callable[[], int]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``least`` rows, which is asked again for each."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= least():
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _first(rows: pa.Table, most: int) -> pa.Table:
    """The ``most`` first rows of each group, in order, with their ``position`` from 1."""
    group, member, amount = (rows.column(i).to_numpy() for i in range(3))
    order = np.lexsort((member, -amount, group))
    ordered = group[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else order
    position = np.arange(1, len(order) + 1) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    kept = position <= most
    chosen = order[kept]
    return pa.table([group[chosen], member[chosen], amount[chosen], position[kept].astype("int32")],
                    [*rows.column_names[:3], "position"])


def _thinned(rows: pa.Table, most: int) -> list[pa.RecordBatch]:
    """``rows`` without those that ``most`` others of their group outdo.

    Only the rows of large groups are sorted: groups are counted by their last bits, and where no
    more than ``most`` rows share these, all of them stay.
    """
    bits = rows.column(0).to_numpy() & (BUCKETS - 1)
    large = np.bincount(bits, minlength=BUCKETS)[bits] > most
    rows = pa.table(rows.columns, rows.column_names)  # all columns may be null, as in the other part
    best = _first(rows.filter(pa.array(large)), most).drop_columns("position")
    return rows.filter(pa.array(~large)).to_batches() + best.to_batches()


def highest(df: DataFrame, group: str, member: str, amount: str, most: int, at_once: int = AT_ONCE) -> DataFrame:
    """The ``most`` members of each group with the highest amount, equal ones by the lower member.

    All three columns are whole numbers without NULL.  ``position`` numbers a group's members from
    1.  Each task first leaves out what others of its own rows outdo, so a large group is spread
    over the cluster; then the groups are put together.  A task holds the rows it ranks at a time
    and the members chosen so far.
    """
    columns = f"{group} bigint, {member} bigint, {amount} bigint"

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches, lambda: at_once):
            yield from _thinned(rows, most)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for rows in _gathered(batches, lambda: max(at_once, best.num_rows if best else 0)):
            best = _first(pa.concat_tables([best.drop_columns("position"), rows]) if best else rows, most)
        if best:
            yield from best.to_batches(max_chunksize=100_000)

    numbers = df.select(*[F.col(c).cast("bigint").alias(c) for c in (group, member, amount)])
    return numbers.mapInArrow(thin, columns).repartition(group).mapInArrow(choose, f"{columns}, position int")
