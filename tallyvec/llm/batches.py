"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def texts_of(column: pa.Array) -> pa.Array:
    """The column as strings, null as the empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``max_bytes`` of text each; a longer text comes alone.

    They keep a kernel's working memory independent of the batch size that Spark chose.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + length]``, one after the other."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(total)]


def in_one(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows in one batch. Its texts and bytes get 64-bit offsets, as together they may exceed 2 GB."""
    large = {pa.binary(): pa.large_binary(), pa.string(): pa.large_string()}
    schema = pa.schema([f.with_type(large.get(f.type, f.type)) for f in batches[0].schema])
    [rows] = pa.Table.from_batches(batches).cast(schema).combine_chunks().to_batches()
    return rows


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that hold whole groups, and where each group begins (and the last ends).

    The rows must come sorted by the integer ``columns``; a group that reaches into the next
    batch waits for it.
    """

    def edges(rows: pa.RecordBatch) -> np.ndarray:
        change = np.zeros(max(rows.num_rows - 1, 0), bool)
        for column in columns:
            values = rows[column].to_numpy()
            change |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [rows.num_rows]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and any(held[-1][c][-1] != batch[c][0] for c in columns):
            rows = in_one(held)
            yield rows, edges(rows)
            held = []
        last = int(edges(batch)[-2])
        if last:
            rows = in_one([*held, batch.slice(0, last)])
            yield rows, edges(rows)
            held = []
        held.append(batch.slice(last))
    if held:
        rows = in_one(held)
        yield rows, edges(rows)
