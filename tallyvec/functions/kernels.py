"""NumPy kernels that executors run on Arrow batches.

Squared distances are summed over coordinates from first to last, exactly as
``columns.squared_distance`` does in Spark, so a kernel and a column expression
always give bit-identical values and tie-breaks agree everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sqdist(x: np.ndarray, y: np.ndarray, rows: int = 128) -> np.ndarray:
    """Matrix of squared distances between the rows of x (n, d) and y (m, d).

    Coordinates are read column by column from transposed copies and the output
    is filled in bands of ``rows`` rows, so each band stays in cache.
    """
    xt = np.ascontiguousarray(x.T, dtype=np.float64)
    yt = np.ascontiguousarray(y.T, dtype=np.float64)
    out = np.empty((x.shape[0], y.shape[0]), dtype=np.float64)
    for start in range(0, x.shape[0], rows):
        band = out[start:start + rows]
        band[:] = 0.0
        tmp = np.empty_like(band)
        for j in range(x.shape[1]):
            np.subtract.outer(xt[j, start:start + rows], yt[j], out=tmp)
            np.multiply(tmp, tmp, out=tmp)
            band += tmp
    return out


def product_sides(x: np.ndarray, y: np.ndarray, kind: type = np.float32) -> tuple:
    """(left, right, error): the rows of ``left @ right.T`` are squared distances of x to y, each off by at most ``error``.

    Both are None where products would leave the range of ``kind``.
    """
    centre = y.mean(axis=0)
    x0, y0 = x - centre, y - centre
    xx, yy = (x0 * x0).sum(axis=1), (y0 * y0).sum(axis=1)
    span = (np.sqrt(xx.max()) + np.sqrt(yy.max())) ** 2
    if not 1e-25 < span < 1e30:
        return None, None, 0.0
    left = np.column_stack([x0, xx, np.ones(len(x))]).astype(kind)
    right = np.column_stack([-2 * y0, np.ones(len(y)), yy]).astype(kind)
    return left, right, float(2 * (x.shape[1] + 4) * np.finfo(kind).eps * span)


def rough_sqdist(x: np.ndarray, y: np.ndarray, kind: type = np.float32) -> tuple[np.ndarray, float]:
    """Squared distances by one matrix product, many times faster than ``sqdist``, and the most any of them is off.

    Callers use them to rule pairs out and measure those that are left with ``measured``.
    """
    left, right, off = product_sides(x, y, kind)
    return (sqdist(x, y), off) if left is None else (left @ right.T, off)


def measured(x: np.ndarray, y: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, squared distance) of the wanted pairs, with the bits that ``sqdist`` gives."""
    r, c = np.nonzero(wanted)
    if len(r) > wanted.size // 32:
        return r, c, sqdist(x, y)[r, c]
    d2 = np.zeros(len(r))
    for j in range(x.shape[1]):
        d2 += (x[r, j] - y[c, j]) ** 2
    return r, c, d2


def matrix_of(arr: pa.Array, rows: np.ndarray | None = None) -> np.ndarray:
    """Dense (n, d) float64 matrix of a list<double> Arrow column of equal lengths."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = arr.offsets.to_numpy(zero_copy_only=False)
    values = arr.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    if rows is not None:
        starts = starts[rows]
        lengths = lengths[rows]
    if len(starts) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    d = int(lengths[0])
    if not np.all(lengths == d):
        raise ValueError("vectors of one group must have equal length")
    return values[starts[:, None] + np.arange(d)[None, :]]


def group_codes(table: pa.Table | pa.RecordBatch, keys: list[str]):
    """Integer code per row for the distinct combinations of the key columns."""
    if len(keys) == 0:
        return np.zeros(table.num_rows, dtype=np.int64), [()]
    if len(keys) == 1:
        column = table.column(keys[0])
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        encoded = column.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        return codes, [(value,) for value in encoded.dictionary.to_pylist()]
    cols = [table.column(k).to_pylist() for k in keys]
    tuples = list(zip(*cols))
    index: dict = {}
    codes = np.fromiter((index.setdefault(t, len(index)) for t in tuples),
                        dtype=np.int64, count=len(tuples))
    uniques = [None] * len(index)
    for t, i in index.items():
        uniques[i] = t
    return codes, uniques


def top_columns(d2: np.ndarray, m: int) -> np.ndarray:
    """Mask of the m best columns per row by (value desc, column asc); -inf never counts.

    Columns must be in ascending id order, so ties at the cut go to smaller ids.
    """
    n_rows, n_cols = d2.shape
    if m <= 0 or n_rows == 0 or n_cols == 0:
        return np.zeros(d2.shape, dtype=bool)
    if m >= n_cols:
        return np.isfinite(d2)
    cut = -np.partition(-d2, m - 1, axis=1)[:, m - 1]
    above = d2 > cut[:, None]
    at = d2 == cut[:, None]
    room = m - above.sum(axis=1)
    keep = above | (at & (np.cumsum(at, axis=1) <= room[:, None]))
    return keep & np.isfinite(d2)
