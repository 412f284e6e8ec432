"""Helpers shared by the corpus operators: intermediate tables, groups of rows inside a
task, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gleaner.operators.graph import components, stored

__all__ = [
    "components", "let", "map_texts", "runs", "sample_of", "small", "smallest_linked", "stored", "summed", "whole_groups",
]

BATCH_BYTES = 4 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``keys`` from rows sorted by them, one at a time.

    Only the group at hand and the batch it ends in are held in memory.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        columns = [table[k].to_numpy() for k in keys]
        change = np.zeros(table.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        change[0] = last is not None and first != last
        at = 0
        for cut in np.flatnonzero(change):
            held.append(table.slice(at, cut - at))
            yield pa.concat_tables(held)
            held, at = [], int(cut)
        held.append(table.slice(at))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.concat_tables(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that end where a group ends, with the positions at
    which the groups begin and the end of the last."""
    held: pa.Table | None = None
    for batch in (*batches, None):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
        if not held or not held.num_rows:
            continue
        change = np.zeros(held.num_rows, dtype=bool)
        change[0] = True
        for k in keys:
            c = held[k].to_numpy()
            change[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(change)
        stop = held.num_rows if batch is None else int(starts[-1])
        if stop:
            yield held.slice(0, stop).combine_chunks(), np.append(starts[starts < stop], stop)
            held = held.slice(stop)


def smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest node that the links ``a, b`` connect it with."""
    low = np.arange(count)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about :data:`BATCH_BYTES`, since lists and texts take
    several times their size as Python objects."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _values(column: pa.Array) -> list:
    """The rows of a column, lists of numbers as numpy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [
        flat[s:e] if there else None
        for s, e, there in zip(ends[:-1], ends[1:], column.is_valid().to_pylist(), strict=True)
    ]


def _column(rows: list | np.ndarray, kind: pa.DataType) -> pa.Array:
    """The opposite of :func:`_values`."""
    if not pa.types.is_list(kind) or not len(rows) or not all(isinstance(r, np.ndarray) for r in rows):
        return pa.array(rows, type=kind)
    ends = np.cumsum([0, *(len(r) for r in rows)], dtype=np.int32)
    flat = np.concatenate(rows).astype(kind.value_type.to_pandas_dtype(), copy=False)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), type=kind)


def map_texts(
    docs: DataFrame,
    keep: list[str],
    text: str,
    new: str,
    body: Callable[[list[str | None]], list],
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those of the DDL schema ``new``, which ``body``
    computes from a list of texts, as one array or list per new column. A new column takes
    the place of a kept one of its name. A text that is kept is sent to Python once."""
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")
    source = docs.select(kept) if text in keep else docs.select(kept, F.col(f"`{text}`").alias("text"))
    added = StructType.fromDDL(new)
    schema = StructType([source.schema["kept"], *added.fields])
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = batch.column(0).field(keep.index(text)) if text in keep else batch.column(1)
            columns = body(_values(texts))
            arrays = [_column(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    old = [F.col(f"kept.`{c}`") for c in keep if c not in added.names]
    return source.mapInArrow(run, schema).select(*old, *added.names)


def summed(docs: DataFrame, text: str, new: str, body: Callable[[Iterator[list[str | None]]], list]) -> DataFrame:
    """Rows of the DDL schema ``new`` that ``body`` computes once per task from all of the
    task's texts, which come in batches; to be added up by a later aggregation."""
    schema = StructType.fromDDL(new)
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = body(b.column(0).to_pylist() for b in batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=schema.names
        )

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, schema)


def sample_of(rows: DataFrame, row_id: str, limit: int) -> DataFrame:
    """About ``limit`` of ``rows``, or all if there are no more, chosen by the hash of their
    id alone, so that every run and every machine takes the same ones."""
    share = limit / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(row_id), F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
