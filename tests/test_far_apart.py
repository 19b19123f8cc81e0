"""Leaving out pairs that cannot be the farthest, against all pairs."""

from __future__ import annotations

import numpy as np

from tallyvec.functions.kernels import sqdist
from tallyvec.operators import selection
from tallyvec.operators.distances import collect_refs
from tallyvec.operators.far_apart import far_apart


def around_centres(draw, n: int) -> np.ndarray:
    x = draw.normal(size=(6, 32))[draw.choice(6, n)] + draw.normal(size=(n, 32)) * 0.14
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def frame(spark, sets: dict):
    rows = [(name, i, v) for name, x in sets.items() for i, v in enumerate(x.tolist())]
    return spark.createDataFrame(rows, "dataset string, id long, v array<double>").repartition(3)


def test_matching_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(selection, "FEW", 0)
    draw = np.random.default_rng(2)
    sets = {"clusters": around_centres(draw, 900), "grid": draw.integers(0, 4, (600, 2)).astype(float), "equal": np.ones((40, 3)),
            "outlier": np.append(draw.normal(size=(300, 2)), [[1e6, 0]], axis=0), "small": draw.normal(size=(9, 2))}
    got = selection.matching(frame(spark, sets), ["dataset"], 8)
    for name, x in sets.items():
        d2, want = sqdist(x, x), []
        d2[np.tril_indices(len(x))] = -1
        for _ in range(4):
            want += map(int, np.unravel_index(d2.argmax(), d2.shape))
            d2[want[-2:]] = d2[:, want[-2:]] = -1
        assert got[name,] == want, name


def test_few_pairs_are_compared(spark):
    x = around_centres(np.random.default_rng(3), 6_000)
    points = frame(spark, {"s": x}).cache()
    sample = collect_refs(selection.sample_points(points, ["dataset"], 1_000), ["dataset"])
    with far_apart(points, ["dataset"], 1, sample) as (pairs, sizes, compared):
        rows = pairs.collect()
    d2 = max(r.d2 for r in rows if r.a is not None)
    assert d2 == sqdist(x, x).max() and sizes == {("s",): 6_000}
    assert sum(r.measured for r in rows) + compared["s",] < 6_000 * 5_999 / 2 / 5
