"""Small hand-built point sets: ties, identical points, tiny partitions and error cases."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyvec.functions.columns import part_of, seeded_hash
from tallyvec.operators import pairs as P
from tallyvec.operators import distances as R
from tallyvec.operators import selection as Sel
from tallyvec.plans import points as PL
from tallyvec.sources import landing as S

G = ["dataset"]
F4 = [(0, 0), (3, 4), (6, 8), (6, 0), (0, 8), (1, 1)]


def _points(spark, coords, dataset="s"):
    rows = [(dataset, i, [float(x) for x in c]) for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, "dataset string, id long, v array<double>")


def _ids(picks, key=("s",)):
    return list(picks[key])


def _traversal(points, keys, k, **options):
    """{group: [id, ...]} in order of choice."""
    picks = {}
    for r in Sel.farthest_first(points, keys, k, **options).orderBy("rank").collect():
        picks.setdefault(tuple(r[c] for c in keys), []).append(r["id"])
    return picks


def test_f4_pairs(spark):
    pts = _points(spark, F4)
    for block in (1, 2, 4, 2048):
        r = P.pair_stats(pts, G, block_size=block).collect()[0]
        assert math.sqrt(r["max_d2"]) == 10.0
        assert (r["id_a"], r["id_b"]) == (0, 2)
        assert r["n_pairs"] == 15
        assert r["dist_sum"] / r["n_pairs"] == pytest.approx(6.252812, abs=1e-6)


def test_f4_hash_order_and_parts(spark):
    pts = _points(spark, F4)
    order = [r["id"] for r in pts.orderBy(seeded_hash("id"), "id").collect()]
    assert order == [0, 3, 4, 2, 5, 1]
    assert pts.select(seeded_hash(F.lit(0)).alias("h")).first()["h"] == "00bdb9071775be983bde78c2ee0f0851"
    parts = [r["p"] for r in pts.orderBy("id").select(part_of("id", 4).alias("p")).collect()]
    assert parts == [0, 3, 1, 3, 0, 2]


def test_f4_nearest_centers(spark):
    pts = _points(spark, F4)
    payload = R.collect_refs(pts.where(F.col("id").isin(0, 2)), G)
    got = {r["id"]: math.sqrt(r["d2"]) for r in R.against_refs(pts, payload, G, "nearest").collect()}
    assert [round(got[i], 6) for i in range(6)] == [0, 5, 0, 6, 6, 1.414214]


def test_f4_sampled_diameter(spark):
    pts = _points(spark, F4)
    assert PL.sampled_diameter(pts, 1).first()["diameter"] == pytest.approx(10.0)
    assert PL.sampled_diameter(pts, 4).first()["diameter"] == pytest.approx(8.602325, abs=1e-6)


def test_f4_kcenter_and_matching(spark):
    pts = _points(spark, F4)
    assert _ids(_traversal(pts, G, 4)) == [0, 2, 3, 4]
    want = {1: [0], 2: [0, 2], 3: [0, 2, 1], 4: [0, 2, 3, 4], 5: [0, 2, 3, 4, 1]}
    for k, ids in want.items():
        assert _ids(Sel.matching(pts, G, k, block_size=2)) == ids, k
    assert _ids(Sel.matching(pts, G, 6)) == [0, 1, 2, 3, 4, 5]


def test_f5_identical_points(spark):
    pts = _points(spark, [(1, 1)] * 4)
    assert P.pair_stats(pts, G).first()["max_d2"] == 0.0
    assert _ids(_traversal(pts, G, 3, first_by=F.col("id"))) == [0, 1, 2]
    assert _ids(Sel.matching(pts, G, 2)) == [0, 1]


def test_f6_small_parts(spark):
    pts = _points(spark, F4).withColumn("part", part_of("id", 4))
    core = Sel.coreset(pts, G, 2, 4).collect()
    assert sorted(r["id"] for r in core) == [0, 1, 2, 3, 4, 5]
    got = Sel.diverse_subset(pts, G, 2, 4).orderBy("rank").collect()
    assert [r["point_id"] for r in got] == [0, 2]


def test_f7_no_four_approximation(spark):
    coords = [(-1.0,)] * 10 + [(1.0,)] * 10 + [((i - 30) * 0.0001,) for i in range(20, 40)]
    pts = _points(spark, coords).withColumn("part", F.lit(0))
    chosen = Sel.diverse_subset(pts, G, 20, 1).collect()
    ids = [r["point_id"] for r in chosen]
    xs = np.array([coords[i][0] for i in ids])
    avg = np.mean([abs(a - b) for a, b in itertools.combinations(xs, 2)])
    assert len(set(ids)) == 20 and avg < 0.5


def test_k_errors(spark):
    pts = _points(spark, F4)
    with pytest.raises(ValueError):
        Sel.farthest_first(pts, G, 0)
    with pytest.raises(ValueError):
        Sel.farthest_first(pts, G, 6)
    with pytest.raises(ValueError):
        PL.sampled_diameter(pts, 6)
    with pytest.raises(ValueError):
        Sel.matching(pts, G, 0)


def test_one_and_zero_points(spark):
    one = _points(spark, [(1, 2)])
    r = PL.exact_pairs(one).first()
    assert r["diameter"] == 0.0 and r["avg_dist"] is None and r["n_pairs"] == 0
    empty = one.where(F.lit(False))
    assert PL.exact_pairs(empty).count() == 0


def _brute_kcenter(x, ids, first, k):
    chosen = [first]
    while len(chosen) < k:
        best = None
        for i in range(len(x)):
            if ids[i] in chosen:
                continue
            d = min(((x[i] - x[ids.index(c)]) ** 2).sum() for c in chosen)
            if best is None or d > best[0] or (d == best[0] and ids[i] < best[1]):
                best = (d, ids[i])
        chosen.append(best[1])
    return chosen


def _brute_matching(x, ids, k):
    free = list(ids)
    out = []
    for _ in range(k // 2):
        best = None
        for a, b in itertools.combinations(sorted(free), 2):
            d = ((x[ids.index(a)] - x[ids.index(b)]) ** 2).sum()
            if best is None or d > best[0]:
                best = (d, a, b)
        out += [best[1], best[2]]
        free.remove(best[1])
        free.remove(best[2])
    if k % 2:
        out.append(min(free))
    return out


def test_random_sets_match_brute_force(spark):
    rng = np.random.default_rng(5)
    for trial in range(3):
        n, d = 40, 3
        x = np.round(rng.normal(size=(n, d)), 1)  # rounding makes distance ties likely
        ids = [int(i) for i in rng.permutation(1000)[:n]]
        pts = spark.createDataFrame([("s", ids[i], x[i].tolist()) for i in range(n)],
                                    "dataset string, id long, v array<double>")
        first = min(ids, key=lambda i: pts.sparkSession.range(1).select(
            seeded_hash(F.lit(i)).alias("h")).first()["h"])
        for k in (2, 5):
            assert _ids(_traversal(pts, G, k)) == _brute_kcenter(x, ids, first, k)
            assert _ids(Sel.matching(pts, G, k, block_size=7)) == _brute_matching(x, ids, k)


def test_kcenter_prefix_and_l1_coreset(spark, sf001):
    pts = PL.vector_points(spark, sf001)
    k7 = _traversal(pts, G, 7)
    k8 = _traversal(pts, G, 8)
    for key in k8:
        assert k8[key][:7] == k7[key]
    core = Sel.coreset(pts.withColumn("part", F.lit(0)), G, 8, 1).orderBy("dataset", "rank").collect()
    for key in k8:
        assert [r["id"] for r in core if r["dataset"] == key[0]] == k8[key]


def test_radius_point_is_next_center(spark, sf001):
    radius = {r["dataset"]: r["farthest_id"] for r in PL.kcenter_radius(spark, sf001).collect()}
    nine = _traversal(PL.vector_points(spark, sf001), G, 9)
    for (dataset,), ids in nine.items():
        assert radius[dataset] == ids[8]


def test_diameter_estimates_within_bounds(spark, sf001):
    for r in PL.vector_diameter_report(spark, sf001).collect():
        if r["method"] == "exact":
            assert r["ratio"] == 1.0
        else:
            assert 0.5 <= r["ratio"] <= 1.0


def test_mean_distance_estimate_within_one_percent(spark, sf001):
    exact = {r["dataset"]: r["avg_dist"] for r in PL.avg_pairwise_distance(spark, sf001).collect()}
    full = {r["dataset"]: r["avg_dist"] for r in PL.avg_pairwise_distance_approx(spark, sf001).collect()}
    for key, value in exact.items():
        assert abs(full[key] - value) <= 0.01 * value


def test_mean_distance_estimate_holds_for_many_points_and_seeds(spark):
    rng = np.random.default_rng(8)
    n = 12000
    turn = np.where(rng.random(n) < 0.3, rng.uniform(0, 0.2, n), rng.uniform(0, 2 * np.pi, n))
    x = np.stack([np.cos(turn), np.sin(turn)], axis=1)
    true = sum(np.sqrt(((x[i:i + 1000, None] - x[None]) ** 2).sum(-1)).sum() for i in range(0, n, 1000)) / (n * (n - 1))
    pts = _points(spark, x).repartition(8).cache()
    for seed in range(12):
        r = PL.mean_distance_estimate(pts, seed=seed).first()
        assert r["n_pairs"] == n * (n - 1) // 2
        assert abs(r["avg_dist"] - true) <= 0.01 * true, seed
    pts.unpersist()


def test_reference_chunks_agree(spark, sf001):
    pts = PL.vector_points(spark, sf001)
    payload = R.collect_refs(Sel.sample_points(pts, G, 8), G)
    for mode in ("nearest", "reach", "spread"):
        whole = sorted(map(tuple, R.against_refs(pts, payload, G, mode).collect()))
        split = sorted(map(tuple, R.against_refs(pts, payload, G, mode, ref_bytes=64).collect()))
        if mode == "spread":
            assert [r[:1] + r[2:] for r in whole] == [r[:1] + r[2:] for r in split]
            assert all(abs(a[1] - b[1]) < 1e-9 * a[1] for a, b in zip(whole, split))
        else:
            assert whole == split, mode


def test_results_ignore_row_order(spark, sf001):
    pts = PL.vector_points(spark, sf001)
    shuffled = pts.repartition(7, "id").sortWithinPartitions(F.rand(3))
    assert _traversal(pts, G, 5) == _traversal(shuffled, G, 5)
    assert Sel.matching(pts, G, 5) == Sel.matching(shuffled, G, 5)


def test_point_line_parsing(spark):
    # made-up coordinate lines, one per rejection reason and odd valid forms
    lines = [("grid2", "1,2,"), ("grid2", " 1.5 , -2e1"), ("grid2", "1,,2"), ("grid2", "1,a"),
             ("grid2", "NaN,0"), ("grid2", ""), ("grid2", None), ("grid2", "1;2"),
             ("grid2", "1,2,3"), ("grid2", "1e999,0"), ("grid2", ".5,5."), ("blobs8", "1,2")]
    df = spark.createDataFrame([(i, d, v) for i, (d, v) in enumerate(lines)],
                               "point_line_id long, dataset string, line string")
    got = {r["point_line_id"]: (r["reason"], r["v"]) for r in S.parse_point_lines(df).collect()}
    assert got[0] == (None, [1.0, 2.0])
    assert got[1] == (None, [1.5, -20.0])
    assert [got[i][0] for i in range(2, 10)] == ["bad_number", "bad_number", "bad_number", "empty",
                                                 "empty", "bad_number", "wrong_dimension",
                                                 "bad_number"]
    assert got[10] == (None, [0.5, 5.0])
    assert got[11][0] == "wrong_dimension"


def test_vector_reasons(spark):
    rows = [(1, "ring2", None), (2, "ring2", []), (3, "ring2", [1.0, None]),
            (4, "ring2", [float("nan"), 0.0]), (5, "ring2", [1.0]), (6, "ring2", [1.0, 0.0]),
            (6, "ring2", [1.0, 0.0])]
    df = spark.createDataFrame(rows, "point_id long, dataset string, coords array<double>")
    got = {r["point_id"]: r["reason"] for r in S.checked_point_vectors(df).collect()}
    assert got == {1: "missing", 2: "missing", 3: "bad_value", 4: "bad_value",
                   5: "wrong_dimension", 6: None}


def test_traversal_of_parts_equals_that_of_each_part_alone(spark, sf001):
    pts = PL.vector_points(spark, sf001).withColumn("part", part_of("id", 3))
    together = _traversal(pts, G + ["part"], 8, strict=False)
    for part in range(3):
        alone = _traversal(pts.where(F.col("part") == part), G, 8, strict=False)
        assert alone == {key[:1]: ids for key, ids in together.items() if key[1] == part}


def test_distributed_traversal_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(30, 2)), 1)
    ids = list(range(100, 130))
    pts = spark.createDataFrame([("s", ids[i], x[i].tolist()) for i in range(30)],
                                "dataset string, id long, v array<double>")
    first = ids[0]
    got = _traversal(pts, G, 6, first_by=F.col("id"))
    assert _ids(got) == _brute_kcenter(x, ids, first, 6)


def test_diameter_report_methods(spark, sf001):
    rows = PL.vector_diameter_report(spark, sf001, methods=("sampled", "kcenter")).collect()
    assert {r["method"] for r in rows} == {"sampled", "kcenter"}
    assert all(r["ratio"] is None for r in rows)
    with pytest.raises(ValueError):
        PL.vector_diameter_report(spark, sf001, methods=("median",))
