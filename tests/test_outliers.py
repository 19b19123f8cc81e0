"""The most isolated points against all distances, and the pruned diameter against the full report."""

from __future__ import annotations

import numpy as np
import pytest

from tallyvec.operators.outliers import most_isolated
from tallyvec.plans import points


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_equals_all_distances(spark, block_rows):
    draw = np.random.RandomState(5)
    sets = {"grid": draw.randint(0, 9, (600, 2)) / 2, "blobs": np.concatenate([draw.normal(size=(500, 6)), draw.normal(size=(30, 6)) * 9]),
            "equal": np.ones((300, 2)), "small": np.arange(3.0)[:, None]}
    rows, want = [], []
    for name, x in sets.items():
        ids = draw.permutation(5_000)[:len(x)]
        rows += [(name, int(i), v.tolist()) for i, v in zip(ids, x)]
        if len(x) > 3:
            near = np.sort(np.sqrt(((x[:, None] - x) ** 2).sum(-1)), axis=1)[:, 3]
            best = sorted(zip(-near.round(9), ids.tolist()))[:10]
            want += [(name, rank, i, -d) for rank, (d, i) in enumerate(best, 1)]
    df = spark.createDataFrame(rows, "dataset string, id long, v array<double>")
    got = most_isolated(df, ["dataset"], 3, 10, block_rows).collect()
    assert sorted((r.dataset, r.rank, r.id, round(r.isolation, 9)) for r in got) == sorted(want)


def test_pruned_diameter_is_exact(spark, sf001, tmp_path):
    full = {r.dataset: r.diameter for r in points.exact_pairs(points.line_points(spark, sf001)).collect()}
    got = points.diameter_blocked_bound(spark, sf001, out=str(tmp_path)).collect()
    assert {r.dataset: r.diameter for r in got} == full and all(r.pairs_measured <= r.n_pairs for r in got)
    assert spark.read.parquet(f"{tmp_path}/rejects").count() > 0
