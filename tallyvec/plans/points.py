"""Point-set jobs: validation, diameters, k-center and diversity selection.

Array points come from ``point_vectors`` and text points from ``point_lines``;
both are deduplicated by id and validated first, so every job sees the same
valid set. Each dataset is its own point set. Distances are Euclidean in
double precision, compared squared and rooted once at the end.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, POINT_LINE_DIMS, POINT_VECTOR_DIMS, part_of
from ..functions.kernels import sqdist
from ..operators import clusters, extremes, outliers
from ..operators import pairs as P
from ..operators import selection as Sel
from ..operators.counting import check_positive
from ..operators.distances import against_refs, collect_refs
from ..session import Materialized, new_folder
from ..sources import landing as S
from . import loads

K_DEFAULT = 8
L_DEFAULT = 4
TOLERANCE = 0.01  # allowed relative error of the mean-distance estimate
FIRST_SAMPLE, LEAST_ANCHORS = 1024, 256  # points that show the spread of distances; anchors for any spread
G = ["dataset"]


def vector_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid array points as (dataset, id, v)."""
    pv = S.read_table(spark, folder, "point_vectors")
    return S.valid_point_vectors(pv).select("dataset", F.col("point_id").alias("id"), "v")


def line_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid text points as (dataset, id, v)."""
    pl = S.read_table(spark, folder, "point_lines")
    return S.load_points(pl).select("dataset", F.col("point_id").alias("id"), "v")


def embedding_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid embeddings as one point set (dataset 'embeddings', id vec_id)."""
    emb = S.read_table(spark, folder, "embeddings")
    return S.valid_embeddings(emb).select("dataset", F.col("point_id").alias("id"), "v")


def _rows_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------- operators

def exact_pairs(points: DataFrame, sizes=None) -> DataFrame:
    """Per dataset: n, diameter, farthest pair, mean distance over all pairs.

    ``sizes`` (rows of dataset, n, dim) saves counting the points again.
    """
    stats = P.pair_stats(points, G, sizes=sizes)
    return stats.select(
        "dataset", "n", F.coalesce(F.sqrt("max_d2"), F.lit(0.0)).alias("diameter"),
        "id_a", "id_b", F.sqrt("max_d2").alias("dist"), "n_pairs",
        F.when(F.col("n_pairs") > 0, F.col("dist_sum") / F.col("n_pairs")).alias("avg_dist"))


def sampled_diameter(points: DataFrame, k: int, seed: int = DEFAULT_SEED,
                     sizes=None) -> DataFrame:
    """Per dataset the largest distance between the k sampled points and all others."""
    k = check_positive("k", k)
    Sel.require_more_than(sizes if sizes is not None else P.group_sizes(points, G), G, k)
    payload = collect_refs(Sel.sample_points(points, G, k, seed), G)
    reach = against_refs(points, payload, G, "reach")
    return reach.select("dataset", F.sqrt("d2").alias("diameter"))


def kcenter_diameter(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per dataset the exact diameter of the k farthest-first centers."""
    return exact_pairs(Sel.farthest_first(points, G, k, seed).select("dataset", "id", "v")).select("dataset", "diameter")


def nearest_to_sample(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    payload = collect_refs(Sel.sample_points(points, G, k, seed), G)
    return against_refs(points, payload, G, "nearest")


def mean_distance_estimate(points: DataFrame, tolerance: float = TOLERANCE,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Per dataset with two or more points: exact n_pairs and an estimated mean distance.

    The mean is taken over all pairs of an anchor and another point. How many
    anchors that needs follows from how much the mean distance differs from point to
    point, which a first sample shows: as many as keep four standard errors within
    ``tolerance`` of the mean. Anchors are drawn without replacement by a seeded hash, so
    the draw ignores row order and partitioning, and their number stays below that
    of the points and below a bound that does not grow with them.
    """
    spark = points.sparkSession
    sizes = {r["dataset"]: int(r["n"]) for r in P.group_sizes(points, G)}
    anchors = {}
    for (dataset,), (_, first) in collect_refs(Sel.sample_points(points, G, FIRST_SAMPLE, seed), G).items():
        if len(first) > 1:
            means = np.sqrt(sqdist(first, first)).sum(axis=1) / (len(first) - 1)
            errors = 4 * means.std() / (tolerance * means.mean()) if means.any() else 0.0
            wanted = max(float(errors) ** 2, LEAST_ANCHORS)
            anchors[dataset] = math.ceil(wanted / (1 + wanted / sizes[dataset]))
    none = _rows_df(spark, [], "dataset string, n_pairs long, avg_dist double")
    if not anchors:
        return none
    drawn = Sel.sample_points(points, G, max(anchors.values()), seed)
    limits = _rows_df(spark, list(anchors.items()), "dataset string, anchors int")
    payload = collect_refs(drawn.join(F.broadcast(limits), "dataset").where("rank <= anchors"), G)
    rows = [(r["dataset"], sizes[r["dataset"]] * (sizes[r["dataset"]] - 1) // 2, r["dist_sum"] / r["n_pairs"])
            for r in against_refs(points, payload, G, "spread").collect()]
    return _rows_df(spark, rows, none.schema)


# ------------------------------------------------------------ array jobs

def point_vector_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Array points no distance job may use, with the reason.

    They are written to the table ``rejects`` in ``out``, by default a new folder in shared
    storage, and read from there. ``out`` must not hold that table yet.
    """
    table = f"{out or new_folder(spark, 'point_vector_rejects')}/rejects"
    S.point_vector_rejects(S.read_table(spark, folder, "point_vectors")).write.parquet(table)
    return spark.read.parquet(table)


def assign_parts(spark: SparkSession, folder: str, L: int = L_DEFAULT,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Every valid point with its reproducible part in [0, L)."""
    L = check_positive("L", L)
    pts = vector_points(spark, folder)
    return pts.select(F.col("id").alias("point_id"), "dataset", part_of("id", L, seed).alias("part"))


def sample_points(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """k seeded sample points per dataset."""
    s = Sel.sample_points(vector_points(spark, folder), G, k, seed)
    return s.select("dataset", "rank", F.col("id").alias("point_id"))


def diameter_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact diameter per dataset."""
    return extremes.farthest_pairs(vector_points(spark, folder), G).select("dataset", F.sqrt("d2").alias("diameter"))


def diameter_sampled(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Largest distance between the k sampled points and the others, per dataset."""
    return sampled_diameter(vector_points(spark, folder), k, seed)


def farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The farthest pair of points per dataset with two or more points."""
    return (extremes.farthest_pairs(vector_points(spark, folder), G).where(F.col("id_a").isNotNull())
            .select("dataset", "id_a", "id_b", F.sqrt("d2").alias("dist")))


def nearest_center_distance(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Each point's distance to the closest of its dataset's k sample points."""
    near = nearest_to_sample(vector_points(spark, folder), k, seed)
    return near.select(F.col("id").alias("point_id"), "dataset", F.sqrt("d2").alias("dist"))


def avg_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance over all unordered pairs, per dataset."""
    return exact_pairs(vector_points(spark, folder)).select("dataset", "n_pairs", "avg_dist")


def avg_pairwise_distance_approx(spark: SparkSession, folder: str,
                                 tolerance: float = TOLERANCE) -> DataFrame:
    """Mean pairwise distance per dataset, estimated from seeded anchor points."""
    with Materialized(vector_points(spark, folder)) as pts:
        return mean_distance_estimate(pts, tolerance)


DIAMETER_METHODS = ("exact", "sampled", "kcenter")


def _diameter_rows(points: DataFrame, k: int, seed: int, methods=DIAMETER_METHODS) -> list:
    """(dataset, method, k, diameter) rows; leave 'exact' out of ``methods`` to skip the costliest."""
    unknown = set(methods) - set(DIAMETER_METHODS)
    if unknown:
        raise ValueError(f"unknown diameter methods {sorted(unknown)}")
    sizes = P.group_sizes(points, G)
    found: dict = {}
    if "exact" in methods:
        found["exact"] = {r["dataset"]: math.sqrt(r["d2"]) for r in extremes.farthest_pairs(points, G).collect()}
    if "sampled" in methods:
        found["sampled"] = {r["dataset"]: r["diameter"]
                            for r in sampled_diameter(points, k, seed, sizes).collect()}
    if "kcenter" in methods:
        found["kcenter"] = {r["dataset"]: r["diameter"]
                            for r in kcenter_diameter(points, k, seed).collect()}
    return [(r["dataset"], m, k, found[m].get(r["dataset"]))
            for r in sorted(sizes, key=lambda r: r["dataset"]) for m in DIAMETER_METHODS if m in found]


def vector_diameter_report(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                           seed: int = DEFAULT_SEED, methods=DIAMETER_METHODS) -> DataFrame:
    """Exact, sampled and k-center diameters per dataset, with their ratio to the exact one."""
    with Materialized(vector_points(spark, folder)) as pts:
        rows = _diameter_rows(pts, k, seed, methods)
    exact = {r[0]: r[3] for r in rows if r[1] == "exact"}
    out = [r + ((r[3] / exact[r[0]]) if exact.get(r[0]) else None,) for r in rows]
    return _rows_df(spark, out, "dataset string, method string, k int, diameter double, ratio double")


def kcenter(spark: SparkSession, folder: str, k: int = K_DEFAULT,
            seed: int = DEFAULT_SEED) -> DataFrame:
    """k farthest-first centers per dataset."""
    return Sel.kcenter(vector_points(spark, folder), G, k, seed)


def diameter_kcenter(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact diameter of the k farthest-first centers, per dataset."""
    return kcenter_diameter(vector_points(spark, folder), k, seed)


def _with_parts(points: DataFrame, L: int, seed: int) -> DataFrame:
    return points.withColumn("part", part_of("id", L, seed))


def kcenter_coreset(spark: SparkSession, folder: str, k: int = K_DEFAULT, L: int = L_DEFAULT,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Farthest-first traversal inside each of L reproducible parts of every dataset."""
    L = check_positive("L", L)
    pts = _with_parts(vector_points(spark, folder), L, seed)
    return Sel.coreset(pts, G, k, L, seed).select("dataset", "part", "rank", F.col("id").alias("point_id"))


def diverse_matching(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """Greedy farthest-pair matching of k points per dataset."""
    return Sel.diverse_matching(vector_points(spark, folder), G, k)


def diverse_subset(spark: SparkSession, folder: str, k: int = K_DEFAULT, L: int = L_DEFAULT,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Coreset of per-part traversals, then matching on the coreset."""
    L = check_positive("L", L)
    return Sel.diverse_subset(_with_parts(vector_points(spark, folder), L, seed), G, k, L, seed)


def _subset_avg(points: DataFrame, selection: DataFrame, counts=None) -> dict:
    chosen = Sel.selected_vectors(points, selection, G).select("dataset", "id", "v")
    return {r["dataset"]: r["avg_dist"] for r in exact_pairs(chosen, counts).collect()}


def diversity_rows(points: DataFrame, k: int, L: int, seed: int):
    """(dataset, n_points, k, L, avg_dist) rows and the chosen selection."""
    spark = points.sparkSession
    sizes = {r["dataset"]: r for r in P.group_sizes(points, G)}
    sel = Sel.diverse_subset(_with_parts(points, L, seed), G, k, L, seed)
    sel_rows = sel.collect()
    sel = spark.createDataFrame(sel_rows, sel.schema)
    picked: dict = {}
    for r in sel_rows:
        picked[r["dataset"]] = picked.get(r["dataset"], 0) + 1
    avg = _subset_avg(points, sel, [{"dataset": d, "n": n, "dim": sizes[d]["dim"]} for d, n in picked.items()])
    rows = [(d, int(sizes[d]["n"]), k, L, avg.get(d)) for d in sorted(sizes)]
    return rows, sel


def vector_diversity_report(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                            L: int = L_DEFAULT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per dataset: points, k, L and the mean distance of the diverse subset."""
    k = check_positive("k", k)
    L = check_positive("L", L)
    with Materialized(vector_points(spark, folder)) as pts:
        rows, _ = diversity_rows(pts, k, L, seed)
    return _rows_df(spark, rows, "dataset string, n_points long, k int, n_parts int, avg_dist double")


def kcenter_clusters(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Every point's closest center (ties to the smaller center id) and the distance."""
    pts = vector_points(spark, folder)
    payload = collect_refs(Sel.farthest_first(pts, G, k, seed), G)
    near = against_refs(pts, payload, G, "nearest")
    return near.select(F.col("id").alias("point_id"), "dataset", F.col("ref_id").alias("center_id"),
                       F.sqrt("d2").alias("dist"))


def kcenter_radius(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """The k-center objective per dataset and the point attaining it."""
    k = check_positive("k", k)
    with Materialized(vector_points(spark, folder)) as pts:
        Sel.require_more_than(P.group_sizes(pts, G), G, k)
        picks = Sel.farthest_first(pts, G, k + 1, seed, strict=False)
    return picks.where(F.col("rank") == k + 1).select("dataset", F.sqrt("d2").alias("radius"), F.col("id").alias("farthest_id"))


def kcenter_two_round(spark: SparkSession, folder: str, k: int = K_DEFAULT, L: int = L_DEFAULT,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Farthest-first traversal on the union of the per-part coresets."""
    k = check_positive("k", k)
    L = check_positive("L", L)
    core = Sel.coreset(_with_parts(vector_points(spark, folder), L, seed), G, k, L, seed)
    picks = Sel.farthest_first(core.select("dataset", "id", "v"), G, k, seed, strict=False)
    return picks.select("dataset", "rank", F.col("id").alias("point_id"))


# ------------------------------------------------------------- text jobs

def load_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid text points: point_id, dataset, v.

    Adds what is new to the tables ``points`` and ``rejects`` in ``out``, by default a new folder in shared storage.
    """
    loaded = loads.load_points(S.read_table(spark, folder, "point_lines"), out or new_folder(spark, "load_points"))
    return spark.read.parquet(loaded["points"])


def point_line_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Point lines that cannot become points, with the reason.

    They are written to the table ``rejects`` in ``out``, by default a new folder in shared storage, and read from
    there. ``out`` must not hold that table yet.
    """
    table = f"{out or new_folder(spark, 'point_line_rejects')}/rejects"
    S.point_line_rejects(S.read_table(spark, folder, "point_lines")).write.parquet(table)
    return spark.read.parquet(table)


def point_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and dataset: dimension, distinct ids and valid ids."""
    lines = S.parsed_point_lines(S.read_table(spark, folder, "point_lines"))
    vecs = S.checked_point_vectors(S.read_table(spark, folder, "point_vectors"))
    dims = {**POINT_LINE_DIMS, **POINT_VECTOR_DIMS}
    from ..functions.columns import dims_column

    def stats(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy("dataset")
                .agg(F.count(F.lit(1)).alias("n_ids"),
                     F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"))
                .select(F.lit(source).alias("source"), "dataset",
                        dims_column(F.col("dataset"), dims).alias("dim"), "n_ids", "n_valid"))

    return stats(lines, "point_lines").unionByName(stats(vecs, "point_vectors"))


def diameter_report(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                    seed: int = DEFAULT_SEED, methods=DIAMETER_METHODS, out: str | None = None) -> DataFrame:
    """Exact, sampled and k-center diameters per text point set.

    Invalid lines go to the table ``rejects`` in ``out``, by default a new folder in shared
    storage. ``out`` must not hold that table yet.
    """
    point_line_rejects(spark, folder, out or new_folder(spark, "diameter_report"))
    with Materialized(line_points(spark, folder)) as pts:
        rows = _diameter_rows(pts, k, seed, methods)
    return _rows_df(spark, rows, "dataset string, method string, k int, diameter double")


def diameter_blocked_bound(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact diameter per text point set, and how many of its pairs had to be measured.

    Invalid lines go to the table ``rejects`` in ``out``, by default a new folder in shared storage.
    """
    point_line_rejects(spark, folder, out or new_folder(spark, "diameter_blocked_bound"))
    return extremes.farthest_pairs(line_points(spark, folder), G).select("dataset", F.sqrt("d2").alias("diameter"), "n_pairs", "pairs_measured")


def clustering_report(spark: SparkSession, folder: str, k: int = K_DEFAULT, seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """The text points around k farthest-first centers: each cluster's size, spread and separation.

    cover_radius is the largest distance of any point to the closest of the centers chosen so far. Writes two tables into
    ``out``, by default a new folder in shared storage: ``rejects`` and ``clusters`` (dataset, point_id, center_id).
    ``out`` must not hold them yet. Each dataset needs more than k points.
    """
    k = check_positive("k", k)
    out = out or new_folder(spark, "clustering_report")
    point_line_rejects(spark, folder, out)
    with Materialized(line_points(spark, folder)) as pts:
        Sel.require_more_than(P.group_sizes(pts, G), G, k)
        picks = Sel.farthest_first(pts, G, k + 1, seed, strict=False)
        centers = collect_refs(picks.where(F.col("rank") <= k), G)
        with Materialized(clusters.assign_to_centers(pts, centers, G)) as assigned:
            assigned.select("dataset", F.col("id").alias("point_id"), "center_id").write.parquet(f"{out}/clusters")
            found = clusters.silhouettes(assigned, centers, G).collect()
    cover = picks.select("dataset", (F.col("rank") - 1).alias("rank"), F.sqrt("d2").alias("cover_radius"))
    figures = _rows_df(spark, found, "dataset string, center_id long, n_points long, radius double, avg_dist double, silhouette double")
    return (picks.select("dataset", "rank", F.col("id").alias("center_id")).join(cover, ["dataset", "rank"]).join(figures, ["dataset", "center_id"])
            .select("dataset", "rank", "center_id", "n_points", "radius", "avg_dist", "cover_radius", "silhouette"))


def point_outliers(spark: SparkSession, folder: str, m: int = 5, k: int = 20, out: str | None = None) -> DataFrame:
    """The k text points of each dataset that are farthest from their m-th nearest neighbour.

    Invalid lines go to the table ``rejects`` in ``out``, by default a new folder in shared storage.
    """
    point_line_rejects(spark, folder, out or new_folder(spark, "point_outliers"))
    return outliers.most_isolated(line_points(spark, folder), G, m, k).withColumnRenamed("id", "point_id")


def diversity_report(spark: SparkSession, folder: str, k: int = K_DEFAULT, L: int = L_DEFAULT,
                     seed: int = DEFAULT_SEED, out: str | None = None) -> DataFrame:
    """Per text point set: points, k, L and the mean distance of the diverse subset.

    Writes two tables into ``out``, by default a new folder in shared storage: ``rejects``
    (invalid lines with the reason) and ``chosen_points`` (dataset, rank, point_id).
    ``out`` must not hold them yet.
    """
    k = check_positive("k", k)
    L = check_positive("L", L)
    out = out or new_folder(spark, "diversity_report")
    point_line_rejects(spark, folder, out)
    with Materialized(line_points(spark, folder)) as pts:
        rows, chosen = diversity_rows(pts, k, L, seed)
    chosen.write.parquet(f"{out}/chosen_points")
    return _rows_df(spark, rows, "dataset string, n_points long, k int, n_parts int, avg_dist double")


# ------------------------------------------------------------- embeddings

def embedding_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact all-pairs statistics of the embeddings."""
    pts = embedding_points(spark, folder)
    stats = exact_pairs(pts).select(F.col("n").alias("n_points"), "diameter", "id_a", "id_b",
                                    "avg_dist")
    none = _rows_df(spark, [(0, 0.0, None, None, None)],
                    "n_points long, diameter double, id_a long, id_b long, avg_dist double")
    return (stats.unionByName(none)
            .agg(F.max("n_points").alias("n_points"), F.max("diameter").alias("diameter"),
                 F.max("id_a").alias("id_a"), F.max("id_b").alias("id_b"),
                 F.max("avg_dist").alias("avg_dist")))


def embedding_diameter_report(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                              seed: int = DEFAULT_SEED, methods=DIAMETER_METHODS) -> DataFrame:
    """Exact, sampled and k-center diameters of the embeddings."""
    with Materialized(embedding_points(spark, folder)) as pts:
        rows = _diameter_rows(pts, k, seed, methods)
    return _rows_df(spark, [r[1:] for r in rows], "method string, k int, diameter double")


def embedding_kcenter(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """k farthest-first centers of the embeddings."""
    sel = Sel.kcenter(embedding_points(spark, folder), G, k, seed, id_name="vec_id")
    return sel.select("rank", "vec_id")


def embedding_diverse_subset(spark: SparkSession, folder: str, k: int = K_DEFAULT,
                             L: int = L_DEFAULT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Diverse subset of the embeddings with its mean pairwise distance."""
    k = check_positive("k", k)
    L = check_positive("L", L)
    with Materialized(embedding_points(spark, folder)) as pts:
        rows, sel = diversity_rows(pts, k, L, seed)
    avg = rows[0][4] if rows else None
    out = [(int(r["rank"]), int(r["point_id"]), avg) for r in sel.collect()]
    return _rows_df(spark, out, "rank int, vec_id long, avg_dist double")


# ------------------------------------------------------------ DuckDB statements
# DuckDB statements over the raw tables, registered as views by name.

# Validity of array points: one row per point_id with its reason (null when valid).
_VECTOR_CHECKS = """
pv AS (SELECT point_id, any_value(dataset) AS dataset, any_value(coords) AS coords
       FROM point_vectors GROUP BY point_id),
checked AS (SELECT point_id, dataset, coords,
                   CASE WHEN coords IS NULL OR len(coords) = 0 THEN 'missing'
                        WHEN NOT list_bool_and(list_transform(coords,
                                 lambda x: x IS NOT NULL AND isfinite(x))) THEN 'bad_value'
                        WHEN len(coords) IS DISTINCT FROM
                             CASE dataset WHEN 'ring2' THEN 2 WHEN 'emb32' THEN 32 END
                             THEN 'wrong_dimension' END AS reason
            FROM pv),
pts AS (SELECT point_id AS id, dataset, coords AS v FROM checked WHERE reason IS NULL)"""

VALID_VECTORS_SQL = "WITH " + _VECTOR_CHECKS.strip() + "\n"

POINT_VECTOR_REJECTS_SQL = VALID_VECTORS_SQL + (
    "SELECT point_id, dataset, reason FROM checked WHERE reason IS NOT NULL")

ASSIGN_PARTS_SQL = VALID_VECTORS_SQL + """
SELECT id AS point_id, dataset,
       (('0x' || substr(md5('1238164:part:' || id), 1, 8))::BIGINT % 4)::INTEGER AS part FROM pts"""

SAMPLE_POINTS_SQL = VALID_VECTORS_SQL + """
SELECT dataset, rank, id AS point_id FROM (
  SELECT dataset, id, row_number() OVER (PARTITION BY dataset
                                         ORDER BY md5('1238164:' || id), id)::INTEGER AS rank
  FROM pts) WHERE rank <= 8"""

_PAIRS = """,
pairs AS (SELECT a.dataset, a.id AS id_a, b.id AS id_b, list_distance(a.v, b.v) AS d
          FROM pts a JOIN pts b ON a.dataset = b.dataset AND a.id < b.id)
"""

DIAMETER_EXACT_SQL = VALID_VECTORS_SQL + _PAIRS + """
SELECT p.dataset, coalesce(max(d), 0.0) AS diameter
FROM (SELECT DISTINCT dataset FROM pts) p LEFT JOIN pairs USING (dataset) GROUP BY p.dataset"""

FARTHEST_PAIR_SQL = VALID_VECTORS_SQL + _PAIRS + """
SELECT dataset, id_a, id_b, d AS dist FROM pairs
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY d DESC, id_a, id_b) = 1"""

AVG_PAIRWISE_DISTANCE_SQL = VALID_VECTORS_SQL + _PAIRS + """
SELECT p.dataset, (p.n * (p.n - 1) // 2)::BIGINT AS n_pairs, avg(d) AS avg_dist
FROM (SELECT dataset, count(*) AS n FROM pts GROUP BY dataset) p LEFT JOIN pairs USING (dataset)
GROUP BY p.dataset, p.n"""

_SAMPLE = """,
sample AS (SELECT * FROM pts QUALIFY row_number() OVER (PARTITION BY dataset
                                                        ORDER BY md5('1238164:' || id), id) <= 8)
"""

DIAMETER_SAMPLED_SQL = VALID_VECTORS_SQL + _SAMPLE + """
SELECT s.dataset, max(list_distance(s.v, p.v)) AS diameter
FROM sample s JOIN pts p ON p.dataset = s.dataset AND p.id NOT IN (SELECT id FROM sample)
GROUP BY s.dataset"""

NEAREST_CENTER_DISTANCE_SQL = VALID_VECTORS_SQL + _SAMPLE + """
SELECT p.id AS point_id, p.dataset, min(list_distance(p.v, s.v)) AS dist
FROM pts p JOIN sample s ON p.dataset = s.dataset GROUP BY p.id, p.dataset"""

# Validity of text points: one row per point_line_id with its reason.
_LINE_CHECKS = """
pl AS (SELECT point_line_id, any_value(dataset) AS dataset, any_value(line) AS line
       FROM point_lines GROUP BY point_line_id),
split AS (SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS raw
          FROM pl),
fields AS (SELECT *, list_transform(raw, lambda f: regexp_replace(f, '^\\s+|\\s+$', '', 'g')) AS f
           FROM split),
checked AS (SELECT point_line_id, dataset, line, f,
                   CASE WHEN line IS NULL OR len(raw) = 0 THEN 'empty'
                        WHEN NOT list_bool_and(list_transform(f, lambda x:
                               regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                               AND isfinite(TRY_CAST(x AS DOUBLE)))) THEN 'bad_number'
                        WHEN len(f) IS DISTINCT FROM
                             CASE dataset WHEN 'grid2' THEN 2 WHEN 'blobs8' THEN 8
                                          WHEN 'shell16' THEN 16 END THEN 'wrong_dimension'
                   END AS reason
            FROM fields),
pts AS (SELECT point_line_id AS id, dataset, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS v
        FROM checked WHERE reason IS NULL)"""

VALID_LINES_SQL = "WITH " + _LINE_CHECKS.strip() + "\n"

LOAD_POINTS_SQL = VALID_LINES_SQL + "SELECT id AS point_id, dataset, v FROM pts"

POINT_LINE_REJECTS_SQL = VALID_LINES_SQL + (
    "SELECT point_line_id, dataset, line, reason FROM checked WHERE reason IS NOT NULL")

_EMBEDDINGS = """
pts AS (SELECT 'embeddings' AS dataset, vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE embedding IS NOT NULL AND len(embedding) = 64
          AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))))"""

EMBEDDING_PAIR_STATS_SQL = "WITH " + _EMBEDDINGS.strip() + """,
pairs AS (SELECT a.id AS id_a, b.id AS id_b, list_distance(a.v, b.v) AS d
          FROM pts a JOIN pts b ON a.id < b.id),
best AS (SELECT id_a, id_b, d FROM pairs ORDER BY d DESC, id_a, id_b LIMIT 1)
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_points,
       coalesce((SELECT d FROM best), 0.0) AS diameter,
       (SELECT id_a FROM best) AS id_a, (SELECT id_b FROM best) AS id_b,
       (SELECT avg(d) FROM pairs) AS avg_dist"""


# The iterative jobs as recursive CTEs. ``groups`` is a relation (g, id, v) of
# valid points with g the point set (dataset, or dataset and part for coresets).
# Both generators handle even k.

def _groups_cte(group_expr: str) -> str:
    return f"""
groups AS (SELECT {group_expr} AS g, dataset, id, v, h, part FROM (
             SELECT dataset, id, v, md5('1238164:' || id) AS h,
                    (('0x' || substr(md5('1238164:part:' || id), 1, 8))::BIGINT % 4)::INTEGER AS part
             FROM pts))"""


def _traversal_ctes(source: str, k: int, name: str, walk: str = "walk") -> str:
    """Farthest-first traversal of every g in ``source`` (g, id, v, h), as CTE ``name``(g, ids)."""
    return f"""
{walk}(g, ids) AS (
  SELECT g, [arg_min(id, h)] FROM {source} GROUP BY g
  UNION ALL
  SELECT g, list_append(ids, first(id ORDER BY d DESC, id))
  FROM (SELECT w.g, w.ids, p.id, min(list_distance(p.v, c.v)) AS d
        FROM {walk} w
        JOIN {source} p ON p.g = w.g AND NOT list_contains(w.ids, p.id)
        JOIN {source} c ON c.g = w.g AND list_contains(w.ids, c.id)
        WHERE len(w.ids) < {k} GROUP BY ALL)
  GROUP BY g, ids),
{name} AS (SELECT g, ids FROM {walk}
           QUALIFY row_number() OVER (PARTITION BY g ORDER BY len(ids) DESC) = 1)"""


def _matching_ctes(source: str, k: int) -> str:
    """Greedy farthest-pair matching of every g in ``source`` (g, id, v), as CTE chosen(g, ids)."""
    return f"""
pairs AS (SELECT a.g, a.id AS a, b.id AS b, list_distance(a.v, b.v) AS d
          FROM {source} a JOIN {source} b ON a.g = b.g AND a.id < b.id),
picked(g, ids) AS (
  SELECT DISTINCT g, []::BIGINT[] FROM {source}
  UNION ALL
  SELECT p.g, ids || first([q.a, q.b] ORDER BY q.d DESC, q.a, q.b)
  FROM picked p JOIN pairs q ON p.g = q.g
  WHERE len(ids) + 2 <= {k} AND NOT list_contains(ids, q.a) AND NOT list_contains(ids, q.b)
  GROUP BY p.g, ids),
chosen AS (SELECT g, ids FROM picked
           QUALIFY row_number() OVER (PARTITION BY g ORDER BY len(ids) DESC) = 1)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(c.strip("\n") for c in ctes) + "\n"


_K = K_DEFAULT
_VECTOR_CENTERS = _with(_VECTOR_CHECKS, _groups_cte("dataset"),
                        _traversal_ctes("groups", _K, "centers"))

KCENTER_SQL = _VECTOR_CENTERS + """
SELECT g AS dataset, i::INTEGER AS rank, ids[i] AS point_id FROM centers, range(1, len(ids) + 1) r(i)"""

DIAMETER_KCENTER_SQL = _VECTOR_CENTERS + """
SELECT c.g AS dataset, max(list_distance(a.v, b.v)) AS diameter
FROM centers c JOIN groups a ON a.g = c.g AND list_contains(c.ids, a.id)
JOIN groups b ON b.g = c.g AND list_contains(c.ids, b.id) AND a.id < b.id GROUP BY c.g"""

KCENTER_CLUSTERS_SQL = _VECTOR_CENTERS + """
SELECT p.id AS point_id, p.g AS dataset,
       first(c.id ORDER BY list_distance(p.v, c.v), c.id) AS center_id,
       min(list_distance(p.v, c.v)) AS dist
FROM groups p JOIN centers w ON w.g = p.g
JOIN groups c ON c.g = p.g AND list_contains(w.ids, c.id)
GROUP BY p.id, p.g"""

KCENTER_RADIUS_SQL = _VECTOR_CENTERS + """,
near AS (SELECT p.g, p.id, min(list_distance(p.v, c.v)) AS d
         FROM groups p JOIN centers w ON w.g = p.g
         JOIN groups c ON c.g = p.g AND list_contains(w.ids, c.id) GROUP BY p.g, p.id)
SELECT g AS dataset, max(d) AS radius, first(id ORDER BY d DESC, id) AS farthest_id
FROM near GROUP BY g"""

_VECTOR_CORESET = _with(_VECTOR_CHECKS, _groups_cte("dataset || '/' || part"),
                        _traversal_ctes("groups", _K, "coresets"))

KCENTER_CORESET_SQL = _VECTOR_CORESET + """
SELECT split_part(g, '/', 1) AS dataset, split_part(g, '/', 2)::INTEGER AS part,
       i::INTEGER AS rank, ids[i] AS point_id FROM coresets, range(1, len(ids) + 1) r(i)"""

_CORE_POINTS = """
core AS (SELECT p.dataset AS g, p.id, p.v FROM groups p JOIN coresets c ON c.g = p.g
         AND list_contains(c.ids, p.id))"""

_VECTOR_SUBSET = _with(_VECTOR_CHECKS, _groups_cte("dataset || '/' || part"),
                       _traversal_ctes("groups", _K, "coresets"), _CORE_POINTS,
                       _matching_ctes("core", _K))

DIVERSE_SUBSET_SQL = _VECTOR_SUBSET + """
SELECT g AS dataset, i::INTEGER AS rank, ids[i] AS point_id FROM chosen, range(1, len(ids) + 1) r(i)"""

VECTOR_DIVERSITY_REPORT_SQL = _VECTOR_SUBSET + """,
sel AS (SELECT p.dataset AS g, p.id, p.v FROM pts p JOIN chosen c ON c.g = p.dataset
        AND list_contains(c.ids, p.id))
SELECT n.dataset, n.n_points, 8 AS k, 4 AS n_parts, s.avg_dist
FROM (SELECT dataset, count(*)::BIGINT AS n_points FROM pts GROUP BY dataset) n
LEFT JOIN (SELECT a.g, avg(list_distance(a.v, b.v)) AS avg_dist
           FROM sel a JOIN sel b ON a.g = b.g AND a.id < b.id GROUP BY a.g) s ON s.g = n.dataset"""

DIVERSE_MATCHING_SQL = _with(_VECTOR_CHECKS, _groups_cte("dataset"),
                             _matching_ctes("groups", _K)) + """
SELECT g AS dataset, i::INTEGER AS rank, ids[i] AS point_id FROM chosen, range(1, len(ids) + 1) r(i)"""

KCENTER_TWO_ROUND_SQL = _with(_VECTOR_CHECKS, _groups_cte("dataset || '/' || part"),
                              _traversal_ctes("groups", _K, "coresets"), _CORE_POINTS + """,
core_h AS (SELECT g, id, v, md5('1238164:' || id) AS h FROM core)""",
                              _traversal_ctes("core_h", _K, "centers", walk="walk2")) + """
SELECT g AS dataset, i::INTEGER AS rank, ids[i] AS point_id FROM centers, range(1, len(ids) + 1) r(i)"""

EMBEDDING_KCENTER_SQL = _with(_EMBEDDINGS, _groups_cte("dataset"),
                              _traversal_ctes("groups", _K, "centers")) + """
SELECT i::INTEGER AS rank, ids[i] AS vec_id FROM centers, range(1, len(ids) + 1) r(i)"""

EMBEDDING_DIVERSE_SUBSET_SQL = _with(_EMBEDDINGS, _groups_cte("dataset || '/' || part"),
                                     _traversal_ctes("groups", _K, "coresets"), _CORE_POINTS,
                                     _matching_ctes("core", _K)) + """,
sel AS (SELECT i AS rank, ids[i] AS id FROM chosen, range(1, len(ids) + 1) r(i)),
vecs AS (SELECT s.rank, s.id, p.v FROM sel s JOIN pts p ON p.id = s.id)
SELECT rank::INTEGER AS rank, id AS vec_id,
       (SELECT avg(list_distance(a.v, b.v)) FROM vecs a JOIN vecs b ON a.id < b.id) AS avg_dist
FROM vecs"""


def _diameter_report_ctes(k: int = K_DEFAULT) -> str:
    """exact, sampled and kcenter diameters per dataset of ``pts``, as CTE report."""
    return f"""
samp AS (SELECT * FROM groups QUALIFY row_number() OVER (PARTITION BY g ORDER BY h, id) <= {k}),
report AS (
  SELECT d.g AS dataset, 'exact' AS method,
         coalesce((SELECT max(list_distance(a.v, b.v)) FROM groups a JOIN groups b
                   ON a.g = b.g AND a.id < b.id WHERE a.g = d.g), 0.0) AS diameter
  FROM (SELECT DISTINCT g FROM groups) d
  UNION ALL
  SELECT s.g, 'sampled', max(list_distance(s.v, p.v))
  FROM samp s JOIN groups p ON p.g = s.g AND p.id NOT IN (SELECT id FROM samp) GROUP BY s.g
  UNION ALL
  SELECT c.g, 'kcenter', max(list_distance(a.v, b.v))
  FROM centers c JOIN groups a ON a.g = c.g AND list_contains(c.ids, a.id)
  JOIN groups b ON b.g = c.g AND list_contains(c.ids, b.id) AND a.id < b.id GROUP BY c.g)"""


VECTOR_DIAMETER_REPORT_SQL = _with(_VECTOR_CHECKS, _groups_cte("dataset"),
                                   _traversal_ctes("groups", _K, "centers"),
                                   _diameter_report_ctes()) + """
SELECT r.dataset, r.method, 8 AS k, r.diameter,
       CASE WHEN e.diameter = 0 THEN NULL ELSE r.diameter / e.diameter END AS ratio
FROM report r JOIN report e ON e.dataset = r.dataset AND e.method = 'exact'"""

DIAMETER_REPORT_SQL = _with(_LINE_CHECKS, _groups_cte("dataset"),
                            _traversal_ctes("groups", _K, "centers"),
                            _diameter_report_ctes()) + """
SELECT dataset, method, 8 AS k, diameter FROM report"""

EMBEDDING_DIAMETER_REPORT_SQL = _with(_EMBEDDINGS, _groups_cte("dataset"),
                                      _traversal_ctes("groups", _K, "centers"),
                                      _diameter_report_ctes()) + """
SELECT method, 8 AS k, diameter FROM report"""

DIVERSITY_REPORT_SQL = _with(_LINE_CHECKS, _groups_cte("dataset || '/' || part"),
                             _traversal_ctes("groups", _K, "coresets"), _CORE_POINTS,
                             _matching_ctes("core", _K)) + """,
sel AS (SELECT p.dataset AS g, p.id, p.v FROM pts p JOIN chosen c ON c.g = p.dataset
        AND list_contains(c.ids, p.id))
SELECT n.dataset, n.n_points, 8 AS k, 4 AS n_parts, s.avg_dist
FROM (SELECT dataset, count(*)::BIGINT AS n_points FROM pts GROUP BY dataset) n
LEFT JOIN (SELECT a.g, avg(list_distance(a.v, b.v)) AS avg_dist
           FROM sel a JOIN sel b ON a.g = b.g AND a.id < b.id GROUP BY a.g) s ON s.g = n.dataset"""

POINT_STATS_SQL = "WITH " + _LINE_CHECKS.strip() + """,
line_stats AS (SELECT 'point_lines' AS source, dataset, count(*)::BIGINT AS n_ids,
                      count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid
               FROM checked GROUP BY dataset),
""" + _VECTOR_CHECKS.strip().replace("checked AS", "vchecked AS").replace(
    "FROM checked WHERE", "FROM vchecked WHERE").replace("pts AS", "vpts AS") + """,
vector_stats AS (SELECT 'point_vectors' AS source, dataset, count(*)::BIGINT AS n_ids,
                        count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid
                 FROM vchecked GROUP BY dataset)
SELECT source, dataset,
       (CASE dataset WHEN 'grid2' THEN 2 WHEN 'blobs8' THEN 8 WHEN 'shell16' THEN 16
                     WHEN 'ring2' THEN 2 WHEN 'emb32' THEN 32 END)::INTEGER AS dim,
       n_ids, n_valid
FROM (SELECT * FROM line_stats UNION ALL SELECT * FROM vector_stats)"""

_LINE_PAIRS = """,
pairs AS (SELECT a.dataset, a.id AS id_a, b.id AS id_b, list_distance(a.v, b.v) AS d FROM pts a JOIN pts b ON a.dataset = b.dataset AND a.id != b.id)
"""

POINT_OUTLIERS_SQL = VALID_LINES_SQL + _LINE_PAIRS + """,
fifth AS (SELECT dataset, id_a AS point_id, d AS isolation FROM pairs QUALIFY row_number() OVER (PARTITION BY dataset, id_a ORDER BY d) = 5)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY isolation DESC, point_id)::INTEGER AS rank, point_id, isolation
FROM fifth QUALIFY rank <= 20"""

CLUSTERING_REPORT_SQL = _with(_LINE_CHECKS, _groups_cte("dataset"), _traversal_ctes("groups", K_DEFAULT, "centers")) + """,
chosen AS (SELECT g, unnest(ids) AS id, generate_subscripts(ids, 1)::INTEGER AS rank FROM centers),
dists AS (SELECT p.g, p.id, p.v, k.rank, k.id AS center_id, CASE WHEN k.id = p.id THEN -1 ELSE list_distance(p.v, c.v) END AS d
          FROM groups p JOIN chosen k ON k.g = p.g JOIN groups c ON c.g = k.g AND c.id = k.id),
near AS (SELECT g, id, v, first(center_id ORDER BY d, center_id) AS center_id, greatest(min(d), 0) AS dist FROM dists GROUP BY g, id, v),
cover AS (SELECT g, rank, max(d) AS cover_radius
          FROM (SELECT g, rank, min(greatest(d, 0)) OVER (PARTITION BY g, id ORDER BY rank) AS d FROM dists) GROUP BY g, rank),
means AS (SELECT a.g, a.id, a.center_id AS own, b.center_id AS other,
                 sum(pow(list_distance(a.v, b.v), 2)) / greatest(count(*) - (a.center_id = b.center_id)::INTEGER, 1) AS m,
                 a.center_id = b.center_id AND count(*) = 1 AS alone
          FROM near a JOIN near b ON a.g = b.g GROUP BY a.g, a.id, a.center_id, b.center_id),
sides AS (SELECT g, id, own, bool_or(alone) AS alone, max(m) FILTER (own = other) AS a, min(m) FILTER (own != other) AS b FROM means GROUP BY ALL),
scores AS (SELECT g, own, avg(CASE WHEN alone OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM sides GROUP BY ALL)
SELECT n.g AS dataset, k.rank, n.center_id, count(*)::BIGINT AS n_points, max(dist) AS radius, avg(dist) AS avg_dist,
       any_value(cover_radius) AS cover_radius, any_value(silhouette) AS silhouette
FROM near n JOIN chosen k ON k.g = n.g AND k.id = n.center_id JOIN cover c ON c.g = k.g AND c.rank = k.rank JOIN scores s ON s.g = n.g AND s.own = n.center_id
GROUP BY n.g, k.rank, n.center_id"""
