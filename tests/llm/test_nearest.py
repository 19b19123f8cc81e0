"""The search for nearest vectors against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyvec.llm.nearest import nearest_vectors


def brute(rows: list, every: int, k: int) -> list:
    good = {}
    for i, v in rows:
        if i is not None and v and None not in v and all(map(math.isfinite, v)) and any(v):
            good[i] = np.array(v, np.float32).astype(float)
    out = []
    for q in sorted(good):
        if q % every == 0:
            near = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(near[:k], 1)]
    return out


def search(df, every: int, k: int, **more) -> list:
    return sorted(map(tuple, nearest_vectors(df, F.col("vec_id") % every == 0, k, **more).collect()))


@pytest.mark.parametrize("block_bytes", [8 << 20, 4_000])
def test_equals_all_inner_products(spark, block_bytes):
    draw = np.random.RandomState(3)
    centres = draw.normal(size=(20, 24))
    vectors = centres[draw.randint(0, 20, 700)] + draw.normal(size=(700, 24)) * 0.01
    vectors[100:400] = vectors[100]  # one vector in many rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got, want = search(df, 5, 7, block_bytes=block_bytes), brute(rows, 5, 7)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=0, atol=1e-12)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
            (7, [2.0, 1.0]), (7, [2.0, 1.0]), (8, [-3.0, 1.0]), (9, [1.0, 2.0, 3.0]), (10, [1.0, 0.0]), (None, [5.0, 5.0]), (20, [2.0, -1.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, form string, rank int")
    assert search(df, 10, 3) == brute(rows, 10, 3)
    assert search(df, 10, 50) == brute(rows, 10, 50)
    assert search(df.limit(0), 10, 3) == []
    assert search(df.where("vec_id = 0"), 10, 3) == []
