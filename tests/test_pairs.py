"""Pair jobs on blocks of several tiles, against all distances held in memory."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyvec.functions.kernels import sqdist
from tallyvec.operators.pairs import _blocked, deciding_pairs, group_sizes, pair_stats
from tallyvec.operators.selection import matching


def test_farthest_free_pair_is_always_kept():
    rng = np.random.default_rng(3)
    for m in (1, 2, 3):
        x = rng.integers(0, 4, (9, 2)).astype(float)  # a small grid makes most distances ties
        a, b = np.triu_indices(len(x), k=1)
        d2 = sqdist(x, x)[a, b]
        kept = set(deciding_pairs(d2, a, b, m))
        assert len(kept) <= 2 * m * m
        for taken in combinations(range(len(x)), m - 1):
            free = [i for i in range(len(a)) if a[i] not in taken and b[i] not in taken]
            assert min(free, key=lambda i: (-d2[i], a[i], b[i])) in kept


def test_blocks_of_several_tiles(spark):
    x = np.random.default_rng(4).integers(0, 90, (5_000, 2)).astype(float)
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(x.tolist())], "dataset string, id long, v array<double>")
    d2 = sqdist(x, x)
    d2[np.tril_indices(len(x))] = -1
    got = pair_stats(df.coalesce(1), ["dataset"]).first()
    assert (got.id_a, got.id_b) == np.unravel_index(d2.argmax(), d2.shape)
    assert got.n_pairs == 5_000 * 4_999 // 2 and got.dist_sum == pytest.approx(np.sqrt(d2[d2 >= 0]).sum())
    want = []
    for _ in range(3):
        want += map(int, np.unravel_index(d2.argmax(), d2.shape))
        d2[want[-2:]] = d2[:, want[-2:]] = -1
    assert matching(df, ["dataset"], 6) == {("s",): want}


def test_block_pairs_are_spread_over_tasks(spark):
    df = spark.range(3_000).selectExpr("'s' as dataset", "id", "array(double(id)) as v")
    parts = _blocked(df, ["dataset"], 300, group_sizes(df, ["dataset"])).select("_bi", "_bj", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(parts) == 55 and len({r.task for r in parts}) > 25
