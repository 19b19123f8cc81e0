"""The most isolated points of every group: exact distances to the m-th nearest neighbour, for few points only.

Points are dealt into blocks of near ones. The m-th nearest neighbour within its block is no closer than
the true one, so it gives an upper bound of a point's isolation. Points are then taken in order
of their bound and compared with all points, until those known exactly beat every bound that is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.kernels import group_codes, matrix_of, measured, rough_sqdist, sqdist
from ..session import Materialized
from .clusters import assign_to_centers
from .counting import check_positive
from .distances import collect_refs
from .pairs import group_sizes
from .selection import sample_points

PIVOTS, BLOCK_ROWS, FIRST = 32, 4096, 64
#: Points compared at once with all others never exceed this number for each group.
MOST = 16_384


def _bounds(points: DataFrame, group_cols: list[str], m: int, block_rows: int) -> DataFrame:
    """Adds ``bound``, the squared distance to the m-th nearest other point of the block; infinite in smaller blocks."""
    pivots, names = collect_refs(sample_points(points, group_cols, PIVOTS), group_cols), points.columns
    near = assign_to_centers(points, pivots, group_cols)
    cell = [*group_cols, "center_id"]
    parts = near.groupBy(*cell).agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    dealt = near.join(F.broadcast(parts), cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def bound(table: pa.Table) -> pa.Table:
        x = matrix_of(table.column("v"))
        found = np.full(len(x), np.inf)
        if len(x) > m:
            for a in range(0, len(x), 512):
                found[a:a + 512] = np.partition(sqdist(x[a:a + 512], x), m, axis=1)[:, m]  # the point itself is at distance 0
        return table.select(names).append_column("bound", pa.array(found))

    schema = T.StructType([*points.schema.fields, T.StructField("bound", T.DoubleType())])
    return dealt.select(*names, "center_id", "part").groupBy(*cell, "part").applyInArrow(bound, schema)


def _isolation(points: DataFrame, asked: dict, group_cols: list[str], m: int) -> list:
    """(group..., asked, d2) rows: the exact squared distance of each asked point to its m-th nearest other point.

    ``asked`` has the ids, coordinates and bounds of each group's points; only neighbours within the bound are measured.
    """

    def nearest(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, keys = group_codes(batch, group_cols)
            ids = batch.column("id").to_numpy()
            for code, key in enumerate(keys):
                if key not in asked:
                    continue
                rows = np.flatnonzero(codes == code)
                y = matrix_of(batch.column("v"), rows)
                for a in range(0, len(asked[key][0]), 512):
                    asked_ids, x, bounds = (part[a:a + 512] for part in asked[key])
                    rough, off = rough_sqdist(x, y)
                    i, j, d2 = measured(x, y, rough <= (bounds + off)[:, None])
                    other = asked_ids[i] != ids[rows[j]]
                    i, d2 = i[other], d2[other]
                    order = np.lexsort((d2, i))
                    i, d2 = i[order], d2[order]
                    nearest = np.arange(len(i)) - np.searchsorted(i, i) < m
                    taken = batch.select(group_cols).take(pa.array(np.full(nearest.sum(), rows[0])))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(asked_ids[i[nearest]]), pa.array(d2[nearest])],
                                                     names=[*group_cols, "asked", "d2"])

    schema = T.StructType([*(points.schema[c] for c in group_cols), *T.StructType.fromDDL("asked long, d2 double").fields])
    by = Window.partitionBy(*group_cols, "asked").orderBy("d2")
    return points.mapInArrow(nearest, schema).withColumn("place", F.row_number().over(by)).where(F.col("place") == m).collect()


def most_isolated(points: DataFrame, group_cols: list[str], m: int, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(group..., rank, id, isolation): the k points of each group with the farthest m-th nearest neighbour.

    Ties go to the smallest id. Points with equal coordinates are neighbours at distance 0. Groups of at most m
    points have no rows. ``points`` has the group columns, a unique integer ``id`` and ``v`` (array<double>).
    """
    m, k = check_positive("m", m), check_positive("k", k)
    spark, points = points.sparkSession, points.select(*group_cols, "id", "v")
    known: dict = {}
    with Materialized(points) as points:
        sizes = {tuple(r[c] for c in group_cols): r["n"] for r in group_sizes(points, group_cols)}
        open_groups = {key for key, n in sizes.items() if n > m}
        with Materialized(_bounds(points, group_cols, m, block_rows)) as bounded:
            by = Window.partitionBy(*group_cols).orderBy(F.col("bound").desc(), "id")
            last: dict = {}
            size = max(FIRST, 2 * k)
            while open_groups:
                # the next points in order of bound, after the last ones taken
                rest = bounded
                if last:
                    edge = spark.createDataFrame([(*key, *last[key]) for key in open_groups],
                                                 T.StructType([*(points.schema[c] for c in group_cols), *T.StructType.fromDDL("_bound double, _id long").fields]))
                    rest = rest.join(F.broadcast(edge), group_cols).where("bound < _bound or bound = _bound and id > _id")
                taken = rest.withColumn("place", F.row_number().over(by)).where(F.col("place") <= size + 1).select(*group_cols, "id", "v", "bound", "place").collect()
                asked: dict = {}
                upcoming: dict = {}
                for r in sorted(taken, key=lambda r: r["place"]):
                    key = tuple(r[c] for c in group_cols)
                    if key not in open_groups:
                        continue
                    if r["place"] > size:
                        upcoming[key] = (-r["bound"], r["id"])
                    else:
                        asked.setdefault(key, []).append((r["id"], r["v"], r["bound"]))
                        last[key] = (r["bound"], r["id"])
                refs = {key: tuple(map(np.array, zip(*rows))) for key, rows in asked.items()}
                for r in _isolation(points, refs, group_cols, m):
                    known.setdefault(tuple(r[c] for c in group_cols), []).append((-r["d2"], r["asked"]))
                for key in list(open_groups):
                    known[key] = sorted(known.get(key, []))[:k]
                    if key not in upcoming or len(known[key]) == k and known[key][-1] < upcoming[key]:
                        open_groups.discard(key)
                size = min(2 * size, MOST)
    rows = [(*key, rank, i, float(np.sqrt(-d2))) for key, best in known.items() for rank, (d2, i) in enumerate(best, 1)]
    return spark.createDataFrame(rows, T.StructType([*(points.schema[c] for c in group_cols), *T.StructType.fromDDL("rank int, id long, isolation double").fields]))
