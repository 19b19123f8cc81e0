"""Distances from every point to a small set of chosen points of its group.

Chosen sets (centers, samples, anchors) have a size bounded by a parameter
(k or the anchor budget) per group. They are collected once and shipped inside
the task closure, like a broadcast; the points are never shuffled. Each Arrow
batch is reduced by a NumPy kernel and only partial results leave the task.
When a chosen set is larger than ``ref_bytes`` it is split into chunks,
each run as its own pass, and the exact partial results are merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.kernels import group_codes, matrix_of, sqdist
from .pairs import _arrow_type

REF_BYTES = 64 << 20   # largest payload of chosen points shipped with one pass
ROW_CHUNK_CELLS = 1 << 22  # rows x chosen points handled at once inside a kernel

MODES = ("nearest", "reach", "spread")


def collect_refs(refs: DataFrame, group_cols: list[str]) -> dict:
    """{group tuple: (ids sorted ascending, matrix)} from a small (group..., id, v) DataFrame."""
    out: dict = {}
    for r in refs.select(*group_cols, "id", "v").collect():
        out.setdefault(tuple(r[c] for c in group_cols), []).append((int(r["id"]), r["v"]))
    return {k: _pack(v) for k, v in out.items()}


def _pack(items):
    items = sorted(items, key=lambda t: t[0])
    ids = np.array([i for i, _ in items], dtype=np.int64)
    mat = np.array([list(v) for _, v in items], dtype=np.float64)
    return ids, mat


def _chunks(payload: dict, limit: int):
    """Split a payload into pieces of at most ``limit`` bytes of coordinates."""
    piece: dict = {}
    size = 0
    for key, (ids, mat) in payload.items():
        row_bytes = max(1, mat.shape[1] * 8) if mat.ndim == 2 else 8
        per = max(1, limit // row_bytes)
        for s in range(0, len(ids), per):
            part = (ids[s:s + per], mat[s:s + per])
            nbytes = part[1].nbytes
            if piece and size + nbytes > limit:
                yield piece
                piece, size = {}, 0
            piece.setdefault(key, []).append(part)
            size += nbytes
    if piece:
        yield piece


def _out_schema(points: DataFrame, group_cols: list[str], mode: str) -> T.StructType:
    g = [points.schema[c] for c in group_cols]
    extra = {
        "nearest": [T.StructField("id", T.LongType()), T.StructField("ref_id", T.LongType()),
                    T.StructField("d2", T.DoubleType())],
        "reach": [T.StructField("d2", T.DoubleType())],
        "spread": [T.StructField("dist_sum", T.DoubleType()), T.StructField("n_pairs", T.LongType())],
    }[mode]
    return T.StructType(g + extra)


def _kernel(mode: str, group_cols: list[str], payload: dict, exclude: dict,
            schema: T.StructType):
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            codes, uniques = group_codes(batch, group_cols)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            v = batch.column("v")
            out = {f.name: [] for f in schema.fields}
            for code, key in enumerate(uniques):
                pieces = payload.get(key)
                rows = np.nonzero(codes == code)[0]
                if pieces is None:
                    if mode == "nearest" and key not in exclude:
                        for c, val in zip(group_cols, key):
                            out[c].extend([val] * len(rows))
                        out["id"].extend(ids[rows].tolist())
                        out["ref_id"].extend([None] * len(rows))
                        out["d2"].extend([None] * len(rows))
                    continue
                ref_ids = np.concatenate([p[0] for p in pieces])
                ref_mat = np.concatenate([p[1] for p in pieces])
                order = np.argsort(ref_ids, kind="stable")
                ref_ids, ref_mat = ref_ids[order], ref_mat[order]
                taken = exclude.get(key, ref_ids)
                x_all = matrix_of(v, rows)
                step = max(1, ROW_CHUNK_CELLS // max(1, len(ref_ids)))
                best = None
                acc_sum, acc_cnt = 0.0, 0
                for s in range(0, len(rows), step):
                    sl = slice(s, s + step)
                    x = x_all[sl]
                    pid = ids[rows[sl]]
                    d2 = sqdist(x, ref_mat)
                    if mode == "nearest":
                        j = np.argmin(d2, axis=1)
                        for c, val in zip(group_cols, key):
                            out[c].extend([val] * len(pid))
                        out["id"].extend(pid.tolist())
                        out["ref_id"].extend(ref_ids[j].tolist())
                        out["d2"].extend(d2[np.arange(len(pid)), j].tolist())
                    elif mode == "reach":
                        free = ~np.isin(pid, taken)
                        if free.any():
                            top = float(d2[free].max())
                            best = top if best is None else max(best, top)
                    else:
                        other = pid[:, None] != ref_ids[None, :]
                        acc_sum += float(np.sqrt(d2[other]).sum())
                        acc_cnt += int(other.sum())
                if mode == "nearest":
                    continue
                if mode == "spread":
                    if acc_cnt == 0:
                        continue
                    vals = {"dist_sum": acc_sum, "n_pairs": acc_cnt}
                elif best is None:
                    continue
                else:
                    vals = {"d2": best}
                for c, val in zip(group_cols, key):
                    out[c].append(val)
                for name, val in vals.items():
                    out[name].append(val)
            if out[schema.fields[-1].name]:
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def against_refs(points: DataFrame, payload: dict, group_cols: list[str], mode: str,
                 ref_bytes: int = REF_BYTES) -> DataFrame:
    """Measure ``points`` (group..., id, v) against the chosen points and merge partials.

    nearest: per point (group..., id, ref_id, d2), the closest chosen point, ties
    to the smallest chosen id. reach: per group the largest distance from an unchosen point to a chosen
    one (group..., d2). spread: per group the sum and count of distances over
    (point, chosen point) pairs of distinct ids.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    src = points.select(*group_cols, "id", "v")
    chunks = list(_chunks(payload, ref_bytes)) or [{}]
    exclude = {k: ids for k, (ids, _) in payload.items()}
    schema = _out_schema(points, group_cols, mode)
    parts = [src.mapInArrow(_kernel(mode, group_cols, chunk, exclude, schema), schema)
             for chunk in chunks]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    if mode == "nearest":
        if len(chunks) == 1:
            return union
        best = F.min(F.struct("d2", "ref_id")).alias("b")
        return union.groupBy(*group_cols, "id").agg(best).select(
            *group_cols, "id", F.col("b.ref_id").alias("ref_id"), F.col("b.d2").alias("d2"))
    if mode == "reach":
        return union.groupBy(*group_cols).agg(F.max("d2").alias("d2"))
    return union.groupBy(*group_cols).agg(F.sum("dist_sum").alias("dist_sum"),
                                          F.sum("n_pairs").cast("long").alias("n_pairs"))
