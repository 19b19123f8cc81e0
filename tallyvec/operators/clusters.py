"""Size, spread and separation of clusters around given centers, in two passes over the points.

A point's mean squared distance to a cluster follows from the cluster's number of points, the mean of their
coordinates and their mean squared length, so no two points are compared. Coordinates are
taken relative to the cluster's center, which keeps the rounding small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.kernels import group_codes, matrix_of, sqdist


def assign_to_centers(points: DataFrame, centers: dict, group_cols: list[str]) -> DataFrame:
    """Adds to points (group..., id, v) the closest center's id and the distance (center_id, dist).

    ``centers`` is {group: (ids ascending, matrix)}. Ties go to the smallest center id; centers belong to themselves.
    """

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, keys = group_codes(batch, group_cols)
            center, dist = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            point_ids = batch.column("id").to_numpy()
            for code, key in enumerate(keys):
                ids, x = centers[key]
                rows = np.flatnonzero(codes == code)
                d2 = sqdist(matrix_of(batch.column("v"), rows), x)
                own = point_ids[rows, None] == ids
                d2[own] = -1.0
                center[rows], dist[rows] = ids[d2.argmin(axis=1)], np.sqrt(np.maximum(d2.min(axis=1), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(center), pa.array(dist)], names=[*batch.schema.names, "center_id", "dist"])

    schema = T.StructType([*points.schema.fields, *T.StructType.fromDDL("center_id long, dist double").fields])
    return points.mapInArrow(assign, schema)


def silhouettes(assigned: DataFrame, centers: dict, group_cols: list[str]) -> DataFrame:
    """(group..., center_id, n_points, radius, avg_dist, silhouette) of every cluster.

    silhouette is the mean of (b - a) / max(a, b): a is a point's mean squared distance to the others of its cluster, b the
    smallest such mean to another cluster. A point alone in its cluster, or with a = b = 0, counts as 0.
    """
    keys = [assigned.schema[c] for c in group_cols]

    def by_cluster(batch: pa.RecordBatch):
        codes, names = group_codes(batch, [*group_cols, "center_id"])
        for code, name in enumerate(names):
            yield name[:-1], name[-1], np.flatnonzero(codes == code)

    def moments(batches):
        for batch in batches:
            for key, center, rows in by_cluster(batch) if batch.num_rows else ():
                ids, x = centers[key]
                u = matrix_of(batch.column("v"), rows) - x[np.searchsorted(ids, center)]
                sums = np.append(u.sum(axis=0), (u ** 2).sum())
                taken = batch.select([*group_cols, "center_id"]).take(pa.array(np.full(len(sums), rows[0])))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.arange(len(sums))), pa.array(sums)], names=[*taken.schema.names, "place", "value"])

    sizes = (assigned.groupBy(*group_cols, "center_id")
             .agg(F.count("*").alias("n_points"), F.max("dist").alias("radius"), F.avg("dist").alias("avg_dist")))
    n = {(tuple(r[c] for c in group_cols), r["center_id"]): r["n_points"] for r in sizes.collect()}
    means = {(key, center): np.zeros(centers[key][1].shape[1] + 1) for key, center in n}
    totals = (assigned.mapInArrow(moments, T.StructType([*keys, *T.StructType.fromDDL("center_id long, place long, value double").fields]))
              .groupBy(*group_cols, "center_id", "place").agg(F.sum("value").alias("value")))
    for r in totals.collect():
        cluster = tuple(r[c] for c in group_cols), r["center_id"]
        means[cluster][r["place"]] = r["value"] / n[cluster]

    def score(batches):
        for batch in batches:
            for key, center, rows in by_cluster(batch) if batch.num_rows else ():
                ids, x = centers[key]
                v = matrix_of(batch.column("v"), rows)
                away = np.full((len(rows), len(ids)), np.inf)
                for i, other in enumerate(ids.tolist()):
                    if (key, other) in n:
                        u, mean = v - x[i], means[key, other]
                        away[:, i] = np.maximum((u ** 2).sum(axis=1) - 2 * u @ mean[:-1] + mean[-1], 0)
                own = int(np.searchsorted(ids, center))
                count = n[key, center]
                a = away[:, own] * count / max(count - 1, 1)
                away[:, own] = np.inf
                b = away.min(axis=1)
                most = np.maximum(a, b)
                scores = np.where((most > 0) & np.isfinite(b) & (count > 1), (b - a) / np.where(most > 0, most, 1), 0.0)
                taken = batch.select([*group_cols, "center_id"]).slice(int(rows[0]), 1)
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([scores.sum()])], names=[*taken.schema.names, "score"])

    scores = (assigned.mapInArrow(score, T.StructType([*keys, *T.StructType.fromDDL("center_id long, score double").fields]))
              .groupBy(*group_cols, "center_id").agg(F.sum("score").alias("score")))
    return sizes.join(scores, [*group_cols, "center_id"]).withColumn("silhouette", F.col("score") / F.col("n_points")).drop("score")
