"""Seeded sampling, farthest-first traversal (k-center) and diversity selection.

All operators take points as (group columns..., id, v) with a unique ``id`` and
work on every group at once. Picks are reproducible: they depend only on the
data, k, L and the seed, never on row order or partitioning. Ties always go to
the smallest id, and no id is ever picked twice.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import DEFAULT_SEED, seeded_hash, squared_distance
from ..session import Materialized
from .counting import check_positive
from .distances import collect_refs
from .far_apart import SAMPLE, far_apart
from .pairs import far_pairs, group_sizes

#: Up to this many points in a group, comparing all pairs takes less time than finding out which to leave out.
FEW = 10_000


def _selection_df(spark, points: DataFrame, group_cols: list[str], picks: dict,
                  id_name: str = "point_id") -> DataFrame:
    schema = T.StructType([points.schema[c] for c in group_cols]
                          + [T.StructField("rank", T.IntegerType(), False),
                             T.StructField(id_name, T.LongType(), False)])
    rows = [key + (rank, int(i)) for key, ids in picks.items() for rank, i in enumerate(ids, 1)]
    return spark.createDataFrame(rows, schema)


def sample_points(points: DataFrame, group_cols: list[str], k: int,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Per group the k points of smallest h(id) (all of a smaller group), with rank from 1.

    A row_number filter over a window lets Spark keep only k rows per group in
    each task before the shuffle (a window group limit), so a huge group sends
    at most k rows per task.
    """
    k = check_positive("k", k)
    w = Window.partitionBy(*group_cols).orderBy(F.col("_h"), F.col("id"))
    return (points.withColumn("_h", seeded_hash("id", seed))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*group_cols, F.col("rank").cast("int").alias("rank"), "id", "v"))


def require_more_than(sizes, group_cols: list[str], k: int) -> None:
    small = [tuple(r[c] for c in group_cols) for r in sizes if r["n"] <= k]
    if small:
        raise ValueError(f"k = {k} is not below the number of points of groups {small}")


def farthest_first(points: DataFrame, group_cols: list[str], k: int, seed: int = DEFAULT_SEED,
                   first_by: Column | None = None, strict: bool = True) -> DataFrame:
    """Farthest-first traversal in every group: (group..., rank, id, v, d2).

    The first center is the point of smallest h(id) (or of smallest ``first_by``);
    each next one is the unchosen point farthest from its closest chosen center,
    ties to the smallest id. d2 is that squared distance, null for the first.

    Every point carries its distance to the closest center so far, so a round
    measures it against the newest center alone. Only that center, one row per group,
    is sent to the points, and one row per group and task comes back; nothing is
    gathered by group. With ``strict``, a group with at most k points is an error;
    otherwise such a group contributes all of its points.
    """
    k = check_positive("k", k)
    if strict:
        require_more_than(group_sizes(points, group_cols), group_cols, k)
    left = points.select(*group_cols, "id", "v", F.lit(None).cast("double").alias("d2"))
    order = seeded_hash("id", seed) if first_by is None else first_by
    newest = _smallest(left, group_cols, order)
    chosen, held = [newest], None
    for _ in range(k - 1):
        center = newest.select(*group_cols, F.col("id").alias("_id"), F.col("v").alias("_v"))
        nearer = Materialized(left.join(F.broadcast(center), group_cols).where("id != _id").select(
            *group_cols, "id", "v", F.least("d2", squared_distance("v", "_v")).alias("d2")))
        left = nearer.df
        newest = _smallest(left, group_cols, -F.col("d2"))
        chosen.append(newest)
        if held:
            held.release()
        held = nearer
    if held:
        held.release()
    ranked = [c.withColumn("rank", F.lit(i)) for i, c in enumerate(chosen, 1)]
    return reduce(DataFrame.unionByName, ranked).select(*group_cols, "rank", "id", "v", "d2")


def _smallest(points: DataFrame, group_cols: list[str], order: Column) -> DataFrame:
    """The point of each group with the smallest ``order``, then id, computed once."""
    best = points.groupBy(*group_cols).agg(F.min(F.struct(order.alias("by"), "id", "v", "d2")).alias("b"))
    return Materialized(best.select(*group_cols, "b.id", "b.v", "b.d2"), reliable=True, eager=True).df


def _only_groups(points: DataFrame, group_cols: list[str], keys: list) -> DataFrame:
    if len(group_cols) == 1:
        return points.where(F.col(group_cols[0]).isin([k[0] for k in keys]))
    spark = points.sparkSession
    keep = spark.createDataFrame(keys, T.StructType([points.schema[c] for c in group_cols]))
    return points.join(F.broadcast(keep), group_cols, "left_semi")


def kcenter(points: DataFrame, group_cols: list[str], k: int, seed: int = DEFAULT_SEED,
            id_name: str = "point_id") -> DataFrame:
    """k farthest-first centers per group: (group..., rank, id). Needs more than k points."""
    return farthest_first(points, group_cols, k, seed).select(*group_cols, "rank", F.col("id").alias(id_name))


def coreset(points: DataFrame, group_cols: list[str], k: int, L: int,
            seed: int = DEFAULT_SEED, part_col: str = "part") -> DataFrame:
    """Farthest-first traversal inside every (group, part) of ``points`` (part given).

    Returns (group..., part, rank, id, v); a part with at most k points
    contributes all of them.
    """
    check_positive("L", L)
    return farthest_first(points, group_cols + [part_col], k, seed, strict=False).drop("d2")


def matching(points: DataFrame, group_cols: list[str], k: int,
             block_size: int | None = None, sizes=None) -> dict:
    """Greedy farthest-pair matching per group: {group: [id, ...]} in rank order.

    floor(k/2) times the farthest pair of unchosen points (ties to the smallest
    smaller id, then larger id), smaller id first; odd k adds the smallest
    unchosen id; a group of at most k points is returned whole by id.

    One pass over pairs of blocks keeps the pairs that can still be farthest after at most
    k - 2 points are taken, about 2 k^2 per pair of blocks. No more are taken before
    the last pair is chosen, so the rounds scan only these. In large groups, pairs
    that cannot be among them are left out unmeasured, unless ``block_size`` is given.
    ``sizes`` (of ``group_sizes``) saves counting the points.
    """
    k = check_positive("k", k)
    spark = points.sparkSession
    held = Materialized(points.select(*group_cols, "id", "v"))
    try:
        pts = held.df
        sizes = sizes if sizes is not None else group_sizes(pts, group_cols)
        picks: dict = {}
        big = []
        for r in sizes:
            key = tuple(r[c] for c in group_cols)
            if r["n"] <= k:
                picks[key] = None
            else:
                big.append(key)
                picks[key] = []
        whole = [key for key, v in picks.items() if v is None]
        if whole:
            rows = _only_groups(pts, group_cols, whole).select(*group_cols, "id").collect()
            for key in whole:
                picks[key] = []
            for r in rows:
                picks[tuple(r[c] for c in group_cols)].append(int(r["id"]))
            for key in whole:
                picks[key].sort()
        if big and k >= 2:
            big_pts = _only_groups(pts, group_cols, big)
            big_sizes = [r for r in sizes if tuple(r[c] for c in group_cols) in set(big)]
            with ExitStack() as stack:
                if block_size or max(r["n"] for r in big_sizes) <= FEW:
                    cands = far_pairs(big_pts, group_cols, k - 1, block_size, big_sizes)
                else:
                    sample = collect_refs(sample_points(big_pts, group_cols, SAMPLE), group_cols)
                    cands = stack.enter_context(far_apart(big_pts, group_cols, k - 1, sample))[0].where("a is not null")
                cands = stack.enter_context(Materialized(cands))
                _greedy_pairs(spark, pts, cands, group_cols, picks, big, k // 2)
        if big and k % 2 == 1:
            taken = _taken_df(spark, pts, group_cols, {key: picks[key] for key in big})
            rest = _only_groups(pts, group_cols, big)
            if taken is not None:
                rest = rest.join(F.broadcast(taken), group_cols + ["id"], "left_anti")
            for r in rest.groupBy(*group_cols).agg(F.min("id").alias("id")).collect():
                picks[tuple(r[c] for c in group_cols)].append(int(r["id"]))
        return picks
    finally:
        held.release()


def _greedy_pairs(spark, pts: DataFrame, cands: DataFrame, group_cols: list[str], picks: dict,
                  groups: list, pairs_wanted: int, fetch: int | None = None) -> None:
    """Accept pairs in global (d2 desc, a, b) order while both ends are free.

    Each pass fetches the top ``fetch`` live candidates of every unfinished
    group (a window with a group limit, so at most that many rows per group
    leave the tasks) and scans them in order. The scan is exact: a skipped pair
    touches a point already taken. A pass that runs out of candidates accepts at
    least one pair, so the loop ends after at most ``pairs_wanted`` passes.
    """
    fetch = fetch or max(64, 16 * pairs_wanted)
    need = {key: pairs_wanted for key in groups}
    while any(v > 0 for v in need.values()):
        todo = [key for key, v in need.items() if v > 0]
        live = _only_groups(cands, group_cols, todo)
        taken = _taken_df(spark, pts, group_cols, {key: picks[key] for key in todo})
        if taken is not None:
            live = (live.join(F.broadcast(taken.withColumnRenamed("id", "a")),
                              group_cols + ["a"], "left_anti")
                    .join(F.broadcast(taken.withColumnRenamed("id", "b")),
                          group_cols + ["b"], "left_anti"))
        w = Window.partitionBy(*group_cols).orderBy(F.col("d2").desc(), "a", "b")
        top = (live.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= fetch)
               .select(*group_cols, "a", "b", "d2", "_r").collect())
        rows: dict = {}
        for r in top:
            rows.setdefault(tuple(r[c] for c in group_cols), []).append(r)
        for key in todo:
            got = sorted(rows.get(key, []), key=lambda r: r["_r"])
            if not got:
                raise RuntimeError(f"no candidate pair left for group {key}")
            used = set(picks[key])
            for r in got:
                if need[key] == 0:
                    break
                a, b = int(r["a"]), int(r["b"])
                if a in used or b in used:
                    continue
                picks[key].extend([a, b])
                used.update((a, b))
                need[key] -= 1


def _taken_df(spark, points: DataFrame, group_cols: list[str], picks: dict):
    rows = [key + (int(i),) for key, ids in picks.items() for i in ids]
    if not rows:
        return None
    schema = T.StructType([points.schema[c] for c in group_cols] + [T.StructField("id", T.LongType())])
    return spark.createDataFrame(rows, schema)


def diverse_matching(points: DataFrame, group_cols: list[str], k: int,
                     block_size: int | None = None, id_name: str = "point_id") -> DataFrame:
    """(group..., rank, id) of the greedy farthest-pair matching."""
    picks = matching(points, group_cols, k, block_size)
    return _selection_df(points.sparkSession, points, group_cols, picks, id_name)


def diverse_subset(points: DataFrame, group_cols: list[str], k: int, L: int,
                   seed: int = DEFAULT_SEED, part_col: str = "part",
                   id_name: str = "point_id") -> DataFrame:
    """Two-round diversity maximization: per-part coresets, then matching on their union."""
    k = check_positive("k", k)
    check_positive("L", L)
    core = coreset(points, group_cols, k, L, seed, part_col).select(*group_cols, "id", "v")
    picks = matching(core, group_cols, k)
    return _selection_df(points.sparkSession, points, group_cols, picks, id_name)


def selected_vectors(points: DataFrame, selection: DataFrame, group_cols: list[str],
                     id_name: str = "point_id") -> DataFrame:
    """Join a small selection back to its vectors: (group..., rank, id, v)."""
    sel = selection.withColumnRenamed(id_name, "id")
    return points.join(F.broadcast(sel), group_cols + ["id"]).select(*group_cols, "rank", "id", "v")
