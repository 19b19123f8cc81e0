"""Farthest-first centers that stay current while points land, closed day by day.

Each micro-batch adds its valid points to a table. As soon as a later day begins, the day before is closed:
farthest-first traversal picks k of its points, and the new centers are picked from those and the centers
so far. A point that lands late, in a closed day, closes that day and all later ones again. All
writes can be repeated, so a restart loses and repeats nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import DEFAULT_SEED
from ..functions.kernels import matrix_of, sqdist
from ..operators.counting import check_positive
from ..operators.selection import farthest_first
from ..sources import landing as S
from ..sources import tables as TB
from .counts import _reader, _start

CENTER_SCHEMA = "dataset string, rank int, point_id long, v array<double>, day long"


def choose(ids: np.ndarray, x: np.ndarray, k: int, seed: int) -> list[int]:
    """Row numbers of up to k points: the one of smallest hash, then always the farthest from those chosen, ties to the smallest id."""
    chosen = [min(range(len(ids)), key=lambda i: hashlib.md5(f"{seed}:{ids[i]}".encode()).hexdigest())]
    near = np.full(len(ids), np.inf)
    while len(chosen) < min(k, len(ids)):
        near = np.minimum(near, sqdist(x, x[chosen[-1:]])[:, 0])
        near[chosen] = -1.0
        chosen.append(int(np.lexsort((ids, -near))[0]))
    return chosen


def _close_days(spark: SparkSession, out: str, start: int, end: int | None, k: int, seed: int) -> None:
    """Writes the centers after each day from ``start`` to before ``end``."""
    points = spark.read.parquet(f"{out}/points").where(F.col("day") >= start)
    if end is not None:
        points = points.where(F.col("day") < end)
    if points.isEmpty():
        return
    by_day = farthest_first(points.select("dataset", "day", F.col("point_id").alias("id"), "v"), ["dataset", "day"], k, seed, strict=False)
    before: dict = {}
    for r in current_centers(spark, out, start).collect():  # k rows for each dataset
        before.setdefault(r.dataset, []).append((r.point_id, r.v))

    def merge(table: pa.Table) -> pa.Table:
        dataset, day = table.column("dataset")[0].as_py(), table.column("day").to_numpy()
        ids, x = table.column("id").to_numpy(), matrix_of(table.column("v"))
        held = before.get(dataset, [])
        held_ids, held_x = np.array([i for i, _ in held], np.int64), np.array([v for _, v in held]).reshape(-1, x.shape[1])
        rows = []
        for d in np.unique(day):
            _, first = np.unique(all_ids := np.concatenate([held_ids, ids[day == d]]), return_index=True)
            all_ids, all_x = all_ids[first], np.concatenate([held_x, x[day == d]])[first]
            picks = choose(all_ids, all_x, k, seed)
            held_ids, held_x = all_ids[picks], all_x[picks]
            rows += [(dataset, rank, int(i), v.tolist(), int(d)) for rank, (i, v) in enumerate(zip(held_ids, held_x), 1)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.int64()))],
                        names=["dataset", "rank", "point_id", "v", "day"])

    centers = by_day.select("dataset", "day", "id", "v").groupBy("dataset").applyInArrow(merge, CENTER_SCHEMA)
    centers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/centers")


def current_centers(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Each dataset's centers after its last closed day, or its last one before day ``before`` (days since 1970)."""
    if not TB.exists(spark, f"{out}/centers"):
        return spark.createDataFrame([], CENTER_SCHEMA)
    centers = spark.read.schema(CENTER_SCHEMA).parquet(f"{out}/centers")
    if before is not None:
        centers = centers.where(F.col("day") < before)
    return centers.join(F.broadcast(centers.groupBy("dataset").agg(F.max("day").alias("day"))), ["dataset", "day"]).select("dataset", "rank", "point_id", "v", "day")


def start_center_stream(spark: SparkSession, source: str, out: str, checkpoint: str, k: int = 8, seed: int = DEFAULT_SEED,
                        max_files: int | None = None, available_now: bool = True, schema=None) -> StreamingQuery:
    """Start the stream over a folder of Parquet files with the point_lines schema.

    Writes into ``out``: ``points``, ``rejects`` (invalid lines with the reason) and ``centers`` (after each closed day).
    """
    k = check_positive("k", k)

    def land(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        lines = batch.select("point_line_id", "dataset", "line", F.floor(F.unix_seconds("arrived_at") / 86_400).alias("day")).distinct()
        parsed = S.parse_point_lines(lines).persist()
        valid = parsed.where("reason is null").select(F.col("point_line_id").alias("point_id"), "dataset", "v", "day")
        first = valid.agg(F.min("day")).first()[0]
        TB.append_new(parsed.where("reason is not null").select("point_line_id", "dataset", "line", "reason"), f"{out}/rejects", ["point_line_id"])
        if first is not None:
            TB.append_new(valid, f"{out}/points", ["point_id"])
            days = session.read.parquet(f"{out}/points").agg(F.max("day")).first()[0]
            closed = current_centers(session, out).agg(F.max("day")).first()[0]
            _close_days(session, out, first if closed is None else min(first, closed + 1), days, k, seed)
        parsed.unpersist()

    schema = schema or spark.read.parquet(source).schema
    return _start(_reader(spark, source, schema, max_files), out, checkpoint, land, available_now, output_mode="append")


def close_last_day(spark: SparkSession, out: str, k: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Takes the last day as complete; returns the centers (dataset, rank, point_id)."""
    if TB.exists(spark, f"{out}/points"):
        closed = current_centers(spark, out).agg(F.max("day")).first()[0]
        _close_days(spark, out, -1 << 40 if closed is None else closed + 1, None, k, seed)
    return current_centers(spark, out).select("dataset", "rank", "point_id")
