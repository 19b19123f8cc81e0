"""The farthest pair of every group, without measuring pairs that cannot be the farthest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Materialized
from .distances import collect_refs
from .far_apart import BLOCK_BYTES, CELLS, SAMPLE, far_apart
from .selection import sample_points


def farthest_pairs(points: DataFrame, group_cols: list[str], pivots: int = CELLS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per group: n, d2, id_a < id_b, n_pairs, pairs_measured.

    d2 is the largest squared distance and (id_a, id_b) its pair, ties to the smallest id_a, then
    id_b; a single point has d2 = 0 and no pair. pairs_measured counts the pairs whose distance was
    computed. ``points`` has the group columns, a unique integer ``id`` and ``v`` (array<double>). Each group is
    divided around ``pivots`` centres, which are sent to all tasks, so groups should be few, like datasets; each may have any number of points.
    """
    with Materialized(points.select(*group_cols, "id", "v")) as points:
        sample = collect_refs(sample_points(points, group_cols, SAMPLE), group_cols)
        with far_apart(points, group_cols, 1, sample, pivots, block_bytes) as (pairs, sizes, compared):
            best = F.min(F.when(F.col("a").isNotNull(), F.struct((-F.col("d2")).alias("down"), "a", "b"))).alias("best")
            rows = pairs.groupBy(*group_cols).agg(best, F.sum("measured").alias("measured")).collect()
    found = {tuple(r[c] for c in group_cols): r for r in rows}
    out = []
    for key, n in sizes.items():
        r, all_pairs = found.get(key), n * (n - 1) // 2
        down, *pair = r["best"] if r and r["best"] else (0.0, None, None)
        out.append((*key, n, abs(down), *pair, all_pairs, min(all_pairs, compared[key] + (r["measured"] if r else 0))))
    fields = T.StructType.fromDDL("n long, d2 double, id_a long, id_b long, n_pairs long, pairs_measured long").fields
    return points.sparkSession.createDataFrame(out, T.StructType([*(points.schema[c] for c in group_cols), *fields]))
