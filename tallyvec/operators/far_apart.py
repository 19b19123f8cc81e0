"""The pairs that can be the farthest of a group, without comparing most of the others.

Each point belongs to the closest of a few centres, which a sample of its group gives. For
two cells, a point has a place on the line through their centres and a distance from that line. Two
points are at most as far apart as two that have these places and lie on opposite sides of
the line. The largest such distance in a few directions, the reach, adds up over the two points, so that
one row per pair of cells tells a point whether it can be in a pair as far as some found already.
Only points that can are shuffled. Tasks sort them by their reach and leave out tiles in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.kernels import group_codes, matrix_of, product_sides, sqdist
from ..session import Materialized
from .distances import collect_refs
from .pairs import MOST_PARTITIONS, FarPairs

CELLS, ROUNDS = 24, 8
#: Points of each group that callers draw to place the centres.
SAMPLE = 4_096
#: Coordinates of one side of a block pair. Large blocks keep the copies of a point few.
BLOCK_BYTES = 32 << 20
TILE = 256
#: Pairs of cells that are searched for a first answer, and points taken from each of their cells.
SEARCHED, OUTERMOST = 8, 32
#: Room for rounding: of sums of squares, and of rounded distances that are added up and compared with a third.
ROOM, SLACK = 1e-13, 1 - 1e-9
ANGLES = np.linspace(0, np.pi / 2, 16)
WIDER = 1 / np.cos(ANGLES[1] / 2)  # a direction lies between two of the angles


def centres_of(x: np.ndarray, cells: int) -> np.ndarray:
    """At most ``cells`` centres of the points x, by k-means from points half of which lie far from each other."""
    picked = [0]
    near = sqdist(x, x[:1])[:, 0]
    while len(picked) < cells / 2:
        picked.append(int(near.argmax()))
        near = np.minimum(near, sqdist(x, x[picked[-1:]])[:, 0])
    picked += np.linspace(0, len(x) - 1, cells - len(picked)).astype(int).tolist()
    centres = np.unique(x[picked], axis=0)
    for _ in range(ROUNDS):
        own = sqdist(x, centres).argmin(axis=1)
        centres = np.unique([x[own == i].mean(axis=0) for i in np.unique(own)], axis=0)
    return centres


def reach(near: np.ndarray, far: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """(n, angles): a point of one cell and one of another are at most as far apart as the largest sum of their reaches.

    near and far are squared distances to the own and the other centre, gap is the distance between the two, 0 in one cell.
    """
    with np.errstate(all="ignore"):
        blur = ROOM * far / gap
        along = (far - near) / (2 * gap)
        before = np.abs(gap / 2 - along)
        aside = np.sqrt(np.maximum(near - before ** 2, 0) + ROOM * near + (2 * before + blur) * blur)
        apart = ((along + blur)[:, None] * np.cos(ANGLES) + aside[:, None] * np.sin(ANGLES)) * WIDER
    return np.where((gap > 0)[:, None], apart, np.sqrt(near)[:, None])


def _groups(batch: pa.RecordBatch, group_cols: list[str], centres: dict) -> Iterator[tuple]:
    """(key, row numbers, squared distances to the centres, own cell) of each group in the batch."""
    if batch.num_rows:
        codes, keys = group_codes(batch, group_cols)
        for code, key in enumerate(keys):
            rows = np.flatnonzero(codes == code)
            d2 = sqdist(matrix_of(batch.column("v"), rows), centres[key])
            yield key, rows, d2, d2.argmin(axis=1)


def _with(rows: pa.RecordBatch, **more) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, more.values())], names=[*rows.schema.names, *more])


def _first_answer(sides: dict, m: int) -> tuple[float, int]:
    """(squared distance that m pairs without a common end reach, or 0, pairs compared)."""
    found, compared = [], 0
    for place in {p for p, _ in sides}:
        (ids, x), (others, y) = (sides.get((place, right), sides.get((place, False))) for right in (False, True))
        d2 = sqdist(x, y)
        compared += d2.size
        best = np.argsort(-d2, axis=None)[:8 * m * m]
        i, j = np.unravel_index(best, d2.shape)
        found += zip((-d2[i, j]).tolist(), ids[i].tolist(), others[j].tolist())
    seen: set = set()
    for down, a, b in sorted(found):
        if a != b and a not in seen and b not in seen:
            seen.update((a, b))
            if len(seen) == 2 * m:
                return -down, compared
    return 0.0, compared


def _compare(sides: list, same: bool, reaches: list, least: float, m: int) -> tuple[FarPairs, int]:
    """The far pairs of two blocks and how many pairs were compared. The blocks are one if ``same``."""
    found, compared = FarPairs(m, least), 0
    column = (reaches[0].max(axis=0) + reaches[1].max(axis=0)).argmax()
    tiles = []
    for side in (0, 1):
        order = np.argsort(-reaches[side][:, column], kind="stable")
        # ids ascend within a tile, which settles ties
        order = order[np.lexsort((sides[side][0][order], np.arange(len(order)) // TILE))]
        sides[side] = [part[order] for part in sides[side]]
        tiles.append(np.maximum.reduceat(reaches[side][order], np.arange(0, len(order), TILE)))
    (ids, x), (others, y) = sides
    left, right, off = product_sides(x, y)
    for i, tile in enumerate(tiles[0]):
        bounds = (tile + tiles[1]).max(axis=1)
        a = slice(i * TILE, (i + 1) * TILE)
        for j in range(i if same else 0, len(bounds)):
            if bounds[j] < np.sqrt(found.bound) * SLACK:
                continue
            b = slice(j * TILE, (j + 1) * TILE)
            rough = sqdist(x[a], y[b]) if left is None else left[a] @ right[b].T
            compared += rough.size
            if same and i == j:
                rough[np.tril_indices(len(rough))] = -np.inf
                compared -= len(rough) * (len(rough) + 1) // 2
            found.add(ids[a], x[a], others[b], y[b], rough, off)
    return found, compared


@contextmanager
def far_apart(points: DataFrame, group_cols: list[str], m: int, sample: dict, cells: int = CELLS,
              block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[DataFrame, dict, dict]]:
    """(pairs, sizes, compared): rows (group..., a, b, d2, measured), a < b, that hold the farthest free pair of each group
    whichever fewer than m points are taken, ties to the smaller a, then b.

    ``points`` has the group columns, a unique integer ``id`` and ``v`` (array<double>) and is read several times. ``sample``
    holds some points of every group, as ``collect_refs`` gives them; they decide how much is left out, not the result. measured counts
    the pairs a task compared (rows without a pair have null a), compared those before, sizes the points. Groups should be few,
    like datasets, as their centres are sent to all tasks; each may have any number of points.
    """
    keys = [points.schema[c] for c in group_cols]
    centres = {key: centres_of(x, cells) for key, (_, x) in sample.items()}
    gaps = {key: np.sqrt(sqdist(c, c)) for key, c in centres.items()}
    columns = [f"r{k}" for k in range(len(ANGLES))]

    def schema(start: list, fields: str) -> T.StructType:
        return T.StructType([*start, *T.StructType.fromDDL(fields).fields])

    def outlines(batches):
        """The largest reach of each cell towards every other."""
        names, held = {}, {}
        for batch in batches:
            for key, rows, d2, own in _groups(batch, group_cols, centres):
                size = len(centres[key])
                if key not in held:
                    names[key] = batch.select(group_cols).slice(int(rows[0]), 1)
                    held[key] = np.zeros(size, np.int64), np.zeros((size, size)), np.zeros((size, size, len(ANGLES)))
                n, far, most = held[key]
                n += np.bincount(own, minlength=size)
                order = np.argsort(own, kind="stable")
                there, starts = np.unique(own[order], return_index=True)
                far[there] = np.maximum(far[there], np.maximum.reduceat(d2[order], starts))
                near = d2.min(axis=1)
                for other in range(size):
                    r = reach(near, d2[:, other], gaps[key][own, other])
                    most[there, other] = np.maximum(most[there, other], np.maximum.reduceat(r[order], starts))
        for key, (n, far, most) in held.items():
            cell, other = (part.ravel() for part in np.indices(far.shape))
            some = n[cell] > 0
            cell, other = cell[some], other[some]
            yield _with(names[key].take(pa.array(np.zeros(len(cell), int))), cell=cell, other=other, n=n[cell], far=far[cell, other],
                        **dict(zip(columns, most[cell, other].T)))

    outline = schema(keys, "cell long, other long, n long, far double, " + ", ".join(f"{c} double" for c in columns))
    rows = (points.mapInArrow(outlines, outline).groupBy(*group_cols, "cell", "other")
            .agg(F.sum("n").alias("n"), *(F.max(c).alias(c) for c in ["far", *columns])).collect())
    sizes: dict = {}
    farthest = {key: np.full(gap.shape, -np.inf) for key, gap in gaps.items()}
    most = {key: np.full((*gap.shape, len(ANGLES)), -np.inf) for key, gap in gaps.items()}
    for r in rows:
        key = tuple(r[c] for c in group_cols)
        farthest[key][r["cell"], r["other"]] = r["far"]
        most[key][r["cell"], r["other"]] = [r[c] for c in columns]
        if r["cell"] == r["other"]:
            sizes[key] = sizes.get(key, 0) + r["n"]
    searched = {}
    for key, far in farthest.items():
        likely = np.triu(far + far.T - gaps[key] ** 2) + np.tril(np.full(far.shape, -np.inf), -1)
        best = np.argsort(-likely, axis=None, kind="stable")[:SEARCHED]
        searched[key] = [(int(i), int(j)) for i, j in zip(*np.unravel_index(best, far.shape)) if likely[i, j] > -np.inf]
    taken = max(OUTERMOST, m)

    def outermost(batches):
        """The points of a searched pair of cells that are farthest from the other centre."""
        for batch in batches:
            for key, rows, d2, own in _groups(batch, group_cols, centres):
                for place, (i, j) in enumerate(searched[key]):
                    for cell, other, right in ((i, j, False), (j, i, True))[:1 if i == j else 2]:
                        there = np.flatnonzero(own == cell)
                        top = there[np.argsort(-d2[there, other], kind="stable")[:taken]]
                        yield _with(batch.select([*group_cols, "id", "v"]).take(pa.array(rows[top])), place=np.full(len(top), place),
                                    right=np.full(len(top), right), far=d2[top, other])

    row = [*keys, points.schema["id"], points.schema["v"]]
    side = [*group_cols, "place", "right"]
    by = Window.partitionBy(*side).orderBy(F.col("far").desc(), "id")
    sides: dict = {key: {} for key in sizes}
    outer = points.mapInArrow(outermost, schema(row, "place long, right boolean, far double")).withColumn("nth", F.row_number().over(by))
    for (*key, place, right), part in collect_refs(outer.where(F.col("nth") <= taken), side).items():
        sides[tuple(key)][place, right] = part
    answers = {key: _first_answer(found, m) for key, found in sides.items()}
    least = {key: d2 for key, (d2, _) in answers.items()}

    def promising(batches):
        """Points that can be in a pair as far as the first answer, with the cells of such partners."""
        for batch in batches:
            for key, rows, d2, own in _groups(batch, group_cols, centres):
                near, hopeful = d2.min(axis=1), np.zeros(d2.shape, bool)
                for other in range(d2.shape[1]):
                    bound = (reach(near, d2[:, other], gaps[key][own, other]) + most[key][other, own]).max(axis=1)
                    hopeful[:, other] = ~(bound < np.sqrt(least[key]) * SLACK)
                some = np.flatnonzero(hopeful.any(axis=1))
                others = pa.ListArray.from_arrays(np.append(0, np.cumsum(hopeful[some].sum(axis=1))).astype(np.int32), np.nonzero(hopeful[some])[1])
                yield _with(batch.select([*group_cols, "id", "v"]).take(pa.array(rows[some])), own_cell=own[some], others=others)

    # of points with equal coordinates, those with the smallest ids are taken first
    copies = Window.partitionBy(*group_cols, F.xxhash64("v"), "v").orderBy("id")
    left = (points.mapInArrow(promising, schema(row, "own_cell long, others array<long>"))
            .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= m + 1)
            .select(*group_cols, "id", "v", "own_cell", F.explode("others").alias("partner"))
            .select(*group_cols, "id", "v", F.least("own_cell", "partner").alias("low"), F.greatest("own_cell", "partner").alias("high"),
                    (F.col("own_cell") > F.col("partner")).alias("right")))
    cell_pair = [*group_cols, "low", "high"]
    with Materialized(left) as left:
        bytes_of = {name: F.sum(F.when(F.col("right") == side, F.size("v") * 8)) for name, side in (("lefts", False), ("rights", True))}
        counts = left.groupBy(*cell_pair).agg(*(F.coalesce(F.ceil(b / block_bytes), F.lit(0)).alias(name) for name, b in bytes_of.items()))
        counts = counts.where((F.col("low") == F.col("high")) | (F.least("lefts", "rights") > 0)).collect()
        n_blocks = sum(r["lefts"] * (r["rights"] or r["lefts"]) for r in counts)
        counts = points.sparkSession.createDataFrame(counts, schema(keys, "low long, high long, lefts long, rights long"))
        same = F.col("low") == F.col("high")
        own = F.pmod(F.xxhash64("id"), F.when(F.col("right"), F.col("rights")).otherwise(F.col("lefts")))
        others = F.when(same | F.col("right"), F.col("lefts")).otherwise(F.col("rights"))
        dealt = left.join(F.broadcast(counts), cell_pair).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
        dealt = (dealt.withColumn("a", F.when(same, F.least("own", "other")).when(F.col("right"), F.col("other")).otherwise(F.col("own")))
                 .withColumn("b", F.when(same, F.greatest("own", "other")).when(F.col("right"), F.col("own")).otherwise(F.col("other")))
                 .withColumn("right", F.when(same, (F.col("own") == F.col("b")) & (F.col("a") != F.col("b"))).otherwise(F.col("right"))))

        def compare(table: pa.Table) -> pa.Table:
            key = tuple(table.column(c)[0].as_py() for c in group_cols)
            low, high, a, b = (table.column(c)[0].as_py() for c in ("low", "high", "a", "b"))
            right, ids = table.column("right").to_numpy(), table.column("id").to_numpy()
            sides = [[ids[rows], matrix_of(table.column("v"), rows)] for rows in (np.flatnonzero(~right), np.flatnonzero(right))]
            one = low == high and a == b
            if one:
                sides[1] = list(sides[0])
            found, compared = FarPairs(m, least[key]), 0
            if all(len(ids) for ids, _ in sides):
                reaches = []
                for (_, x), cell, other in zip(sides, (low, high), (high, low)):
                    d2 = sqdist(x, centres[key][[cell, other]])
                    reaches.append(reach(d2[:, 0], d2[:, 1], np.full(len(x), gaps[key][cell, other])))
                found, compared = _compare(sides, one, reaches, least[key], m)
            n = max(1, len(found.a))
            pairs = [pa.array(part if len(part) else [None], kind) for part, kind in
                     ((found.a, pa.int64()), (found.b, pa.int64()), (found.d2, pa.float64()))]
            out = table.select(group_cols).take(pa.array(np.zeros(n, int)))
            for name, values in zip(("a", "b", "d2", "measured"), (*pairs, pa.array([compared] + [0] * (n - 1), pa.int64()))):
                out = out.append_column(name, values)
            return out

        # a block pair is little data but much work: a fixed number of partitions keeps Spark from merging them by size
        dealt = (dealt.select(*cell_pair, "a", "b", "right", "id", "v")
                 .repartition(min(max(1, n_blocks), MOST_PARTITIONS), *cell_pair, "a", "b"))
        yield (dealt.groupBy(*cell_pair, "a", "b").applyInArrow(compare, schema(keys, "a long, b long, d2 double, measured long")),
               sizes, {key: n for key, (_, n) in answers.items()})
