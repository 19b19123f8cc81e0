"""The farthest pair with pruning against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyvec.operators.extremes import farthest_pairs
from tallyvec.session import Materialized


def brute(groups: dict) -> dict:
    out = {}
    for name, (ids, x) in groups.items():
        best = (0.0, None, None)
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        for i in range(len(ids) - 1):
            d2 = np.zeros(len(ids) - i - 1)
            for c in range(x.shape[1]):
                d2 += (x[i, c] - x[i + 1:, c]) ** 2
            j = int(d2.argmax())
            if best[1] is None or d2[j] > best[0]:
                best = (float(d2[j]), int(ids[i]), int(ids[i + 1 + j]))
        out[name] = best
    return out


@pytest.mark.parametrize("pivots, block_bytes", [(16, 1 << 20), (2, 1_500)])
def test_equals_all_pairs(spark, pivots, block_bytes):
    draw = np.random.RandomState(1)
    sets = {
        "grid": draw.randint(0, 5, (400, 2)) / 2,  # many ties
        "blobs": draw.normal(size=(12, 8))[draw.choice(12, 500, p=[0.45, *[0.05] * 11])] * 9 + draw.normal(size=(500, 8)) * 0.3,
        "shell": (lambda x: 10 * x / np.linalg.norm(x, axis=1, keepdims=True))(draw.normal(size=(300, 16))),
        "equal": np.ones((50, 3)), "two": np.array([[0.0], [0.0]]), "one": np.array([[5.0, 1.0]]),
    }
    sets["blobs"][:3] *= 20  # outliers
    groups, rows = {}, []
    for name, x in sets.items():
        ids = draw.permutation(10_000)[:len(x)]
        groups[name] = ids, x
        rows += [(name, int(i), v.tolist()) for i, v in zip(ids, x)]
    df = spark.createDataFrame(rows, "dataset string, id long, v array<double>").repartition(3)
    got = {r.dataset: r for r in farthest_pairs(df, ["dataset"], pivots, block_bytes).collect()}
    assert {k: (r.d2, r.id_a, r.id_b) for k, r in got.items()} == brute(groups)
    assert all(r.n == len(sets[k]) and r.pairs_measured <= r.n_pairs == r.n * (r.n - 1) // 2 for k, r in got.items())
    if pivots == 16:
        assert got["blobs"].pairs_measured < got["blobs"].n_pairs / 5
    assert farthest_pairs(df.limit(0), ["dataset"]).count() == 0


def test_cached_points_stay_cached(spark):
    points = spark.range(40).select(F.lit("line").alias("dataset"), "id", F.array(F.col("id").cast("double")).alias("v"))
    with Materialized(points) as held:
        assert farthest_pairs(held, ["dataset"]).first().d2 == 39.0 ** 2
        assert held.storageLevel.useMemory
    assert not points.storageLevel.useMemory
