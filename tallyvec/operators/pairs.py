"""All-pairs statistics over point sets, computed in blocks.

The work is quadratic, so it is spread and never stored: the points of each
group are hashed into B blocks of about ``BLOCK_BYTES`` of coordinates, every point
is sent to the B block pairs it belongs to, and each block pair is one
``applyInArrow`` group. Its NumPy kernel takes ``TILE`` by ``TILE`` points at a
time, by a matrix product where that is close enough, and reduces them to a single row (farthest pair, distance sum, pair count)
or to the few pairs that can decide a matching. Large blocks keep the copies of a
point few, small tiles keep the distances of a task within a few megabytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.kernels import matrix_of, measured, rough_sqdist, top_columns

BLOCK_BYTES = 8 << 20
TILE = 512
MOST_PARTITIONS = 5_000
#: Distances of a matrix product count as they are if they exceed its largest error this many times.
SURE = 1e6


def group_sizes(points: DataFrame, group_cols: list[str]) -> list:
    """(group values..., n, dim) per group: one small row per group, to the driver."""
    return (points.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("dim")).collect())


def block_count(n: int, block_size: int, spread: int, min_block: int = 256) -> int:
    """Blocks for n points: at most block_size points each, and about ``spread`` blocks
    (so spread * (spread + 1) / 2 block pairs keep every core busy) while blocks
    stay above min_block points."""
    need = math.ceil(n / block_size)
    wide = min(spread, max(1, n // min_block))
    return max(1, need, wide)


def _blocked(points: DataFrame, group_cols: list[str], block_size: int | None, sizes: list) -> DataFrame:
    spark = points.sparkSession
    schema = T.StructType([points.schema[c] for c in group_cols]
                          + [T.StructField("_nb", T.IntegerType(), False)])
    spread = max(1, math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    rows = [tuple(r[c] for c in group_cols)
            + (block_count(r["n"], block_size or max(1, BLOCK_BYTES // (8 * max(1, r["dim"]))), spread),)
            for r in sizes]
    n_blocks = spark.createDataFrame(rows, schema)
    n_pairs = sum(r[-1] * (r[-1] + 1) // 2 for r in rows)
    blk = F.pmod(F.xxhash64(F.col("id")), F.col("_nb")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    return (points.join(F.broadcast(n_blocks), group_cols)
            .withColumn("_blk", blk)
            .select(*group_cols, "id", "v", "_blk", other.alias("_other"))
            .withColumn("_bi", F.least("_blk", "_other"))
            .withColumn("_bj", F.greatest("_blk", "_other"))
            .drop("_other")
            # a block pair is little data but much work: a fixed number of partitions keeps Spark from merging them by size
            .repartition(min(max(1, n_pairs), MOST_PARTITIONS), *group_cols, "_bi", "_bj"))


def _sides(table: pa.Table):
    """Ids and matrices of the two blocks of a block pair, each sorted by id."""
    ids = table.column("id").to_numpy()
    blk = table.column("_blk").to_numpy()
    bi = table.column("_bi")[0].as_py()
    bj = table.column("_bj")[0].as_py()
    v = table.column("v")

    def side(b):
        rows = np.nonzero(blk == b)[0]
        rows = rows[np.argsort(ids[rows], kind="stable")]
        return ids[rows], matrix_of(v, rows)

    a = side(bi)
    return (a, a, True) if bi == bj else (a, side(bj), False)


def _tiles(table: pa.Table, kind: type) -> Iterator[tuple]:
    """(ids, points, other ids, other points, squared distances, their largest error) of a block pair, tile by tile.

    Each unordered pair has one finite entry; the others of a tile are -inf.
    """
    (ia, xa), (ib, xb), same = _sides(table)
    for i in range(0, len(ia), TILE):
        for j in range(i if same else 0, len(ib), TILE):
            x, y = xa[i:i + TILE], xb[j:j + TILE]
            d2, off = rough_sqdist(x, y, kind)
            if same and i == j:
                d2[np.tril_indices(len(d2))] = -np.inf
            yield ia[i:i + TILE], x, ib[j:j + TILE], y, d2, off


def _pair_summary(table: pa.Table, group_cols: list[str]) -> dict:
    best, dist_sum, n_pairs = None, 0.0, 0
    for ia, x, ib, y, d2, off in _tiles(table, np.float64):
        top = d2.max()
        if top == -np.inf:
            continue
        least = top - off if best is None else max(top - off, -best[0])
        if top + off >= least:
            r, c, exact = measured(x, y, (d2 >= least - off) & (d2 > -np.inf))
            at = exact == exact.max()
            lo, hi = np.minimum(ia[r[at]], ib[c[at]]), np.maximum(ia[r[at]], ib[c[at]])
            pick = np.lexsort((hi, lo))[0]
            found = (-float(exact.max()), int(lo[pick]), int(hi[pick]))
            best = found if best is None else min(best, found)
        if off and d2.min() < SURE * off:
            r, c, exact = measured(x, y, (d2 < SURE * off) & (d2 > -np.inf))
            d2[r, c] = exact
        values = d2[d2 >= 0] if d2.min() < 0 else d2
        dist_sum += float(np.sqrt(values).sum())
        n_pairs += values.size
    d2, id_a, id_b = (-best[0], *best[1:]) if best else (None, None, None)
    return {c: table.column(c)[0].as_py() for c in group_cols} | {
        "d2": d2, "id_a": id_a, "id_b": id_b, "dist_sum": dist_sum, "n_pairs": n_pairs}


def _summary_schema(points: DataFrame, group_cols: list[str]) -> T.StructType:
    return T.StructType([points.schema[c] for c in group_cols] + [
        T.StructField("d2", T.DoubleType()), T.StructField("id_a", T.LongType()),
        T.StructField("id_b", T.LongType()), T.StructField("dist_sum", T.DoubleType()),
        T.StructField("n_pairs", T.LongType())])


def pair_stats(points: DataFrame, group_cols: list[str], block_size: int | None = None,
               sizes=None) -> DataFrame:
    """Per group with at least one point: n, max_d2, id_a < id_b of the farthest pair
    (ties to the smallest id_a, then id_b), dist_sum and n_pairs over unordered pairs.

    ``points`` has the group columns, ``id`` (unique) and ``v`` (array<double>).
    ``block_size`` sets the points of a block, ``sizes`` (of ``group_sizes``) saves counting them.
    """
    sizes = sizes if sizes is not None else group_sizes(points, group_cols)
    schema = _summary_schema(points, group_cols)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def kernel(table: pa.Table) -> pa.Table:
        row = _pair_summary(table, group_cols)
        return pa.Table.from_pylist([row], schema=arrow_schema)

    blocks = _blocked(points, group_cols, block_size, sizes)
    parts = blocks.groupBy(*group_cols, "_bi", "_bj").applyInArrow(kernel, schema)
    best = F.min(F.when(F.col("d2").isNotNull(),
                        F.struct((-F.col("d2")).alias("neg"), "id_a", "id_b")))
    agg = parts.groupBy(*group_cols).agg(best.alias("b"), F.sum("dist_sum").alias("dist_sum"),
                                         F.sum("n_pairs").cast("long").alias("n_pairs"))
    counts = points.sparkSession.createDataFrame(
        [tuple(r[c] for c in group_cols) + (int(r["n"]),) for r in sizes],
        T.StructType([points.schema[c] for c in group_cols] + [T.StructField("n", T.LongType())]))
    return (F.broadcast(counts).join(agg, group_cols, "left")
            .select(*group_cols, "n", (-F.col("b.neg")).alias("max_d2"),
                    F.col("b.id_a").alias("id_a"), F.col("b.id_b").alias("id_b"),
                    F.coalesce("dist_sum", F.lit(0.0)).alias("dist_sum"),
                    F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs")))


def deciding_pairs(d2: np.ndarray, a: np.ndarray, b: np.ndarray, m: int) -> list[int]:
    """Positions of the pairs (a < b) that can be farthest once fewer than m points are taken.

    Pairs are visited from the farthest on (ties to the smaller a, then b). One is hopeless if
    either end already has m better partners, as one of these is still free, and so are all after
    m pairs without a common end. At most about 2 m^2 pairs remain.
    """
    partners: Counter = Counter()
    apart: set = set()
    kept = []
    for i in np.lexsort((b, a, -d2)).tolist():
        x, y = int(a[i]), int(b[i])
        if partners[x] >= m or partners[y] >= m:
            continue
        kept.append(i)
        partners.update((x, y))
        if x not in apart and y not in apart:
            apart.update((x, y))
            if len(apart) == 2 * m:
                break
    return kept


class FarPairs:
    """The pairs (a, b, d2), a < b, of the tiles seen so far that ``deciding_pairs`` keeps. Pairs below ``bound`` are hopeless.

    Ids must ascend on both sides of a tile.
    """

    def __init__(self, m: int, bound: float = -np.inf):
        self.m, self.bound = m, np.float64(bound)
        self.a, self.b, self.d2 = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, ia: np.ndarray, x: np.ndarray, ib: np.ndarray, y: np.ndarray, rough: np.ndarray, off: float) -> None:
        """Takes in a tile: ids and points of both sides, their squared distances and the most these are off."""
        if rough.max() + off < max(self.bound, 0.0):
            return
        r, c, exact = measured(x, y, (rough >= self.bound - off) & (rough > -np.inf))
        d2 = np.full(rough.shape, -np.inf)
        d2[r, c] = np.where(exact >= self.bound, exact, -np.inf)
        if len(r) > TILE:
            r, c = np.nonzero(top_columns(d2, self.m))
        else:
            r, c = r[exact >= self.bound], c[exact >= self.bound]
        a = np.concatenate([self.a, np.minimum(ia[r], ib[c])])
        b = np.concatenate([self.b, np.maximum(ia[r], ib[c])])
        best = np.concatenate([self.d2, d2[r, c]])
        kept = deciding_pairs(best, a, b, self.m)
        self.a, self.b, self.d2 = a[kept], b[kept], best[kept]
        if _disjoint(self.a, self.b) >= self.m:
            self.bound = self.d2[-1]


def far_pairs(points: DataFrame, group_cols: list[str], m: int, block_size: int | None = None,
              sizes=None) -> DataFrame:
    """Pairs (group..., a, b, d2), a < b, that hold the farthest free pair of each group
    whichever fewer than m points are taken; ties go to the smaller a, then b.

    Each block pair contributes about 2 m^2 pairs, however many points it has.
    """
    sizes = sizes if sizes is not None else group_sizes(points, group_cols)
    schema = T.StructType([points.schema[c] for c in group_cols] + [
        T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
        T.StructField("d2", T.DoubleType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def kernel(table: pa.Table) -> pa.Table:
        found = FarPairs(m)
        for tile in _tiles(table, np.float32):
            found.add(*tile)
        cols = {c: pa.array([table.column(c)[0].as_py()] * len(found.a), type=arrow_schema.field(c).type)
                for c in group_cols}
        return pa.table(cols | {"a": found.a, "b": found.b, "d2": found.d2}, schema=arrow_schema)

    blocks = _blocked(points, group_cols, block_size, sizes)
    return blocks.groupBy(*group_cols, "_bi", "_bj").applyInArrow(kernel, schema)


def _disjoint(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the pairs, taken in order, share no end with those taken before."""
    seen: set = set()
    for x, y in zip(a.tolist(), b.tolist()):
        if x not in seen and y not in seen:
            seen.update((x, y))
    return len(seen) // 2


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
               T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"no Arrow type for {dt}")
