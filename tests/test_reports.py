"""Report jobs write their tables and quarantine beside the rows they return."""

from __future__ import annotations

import pytest

from tallyvec.operators.words import differing_counts
from tallyvec.plans import documents, points, records


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_class_count_report_tables(spark, tmp_path):
    # made-up lines: three valid entries, one of them delivered twice, and two invalid ones
    lines = [(1, 7, "5 b"), (1, 7, "5 b"), (2, 7, "6 b"), (3, 7, "6 a"), (4, 7, "x a"), (5, 7, None)]
    spark.createDataFrame(lines, "entry_id long, batch_id long, line string").write.parquet(f"{tmp_path}/label_lines.parquet")
    out = f"{tmp_path}/out"
    report = records.class_count_report(spark, str(tmp_path), K=1, out=out)
    assert _rows(report) == [("a", 1, 1, False, False), ("b", 2, 2, True, True)]
    assert _rows(spark.read.parquet(f"{out}/class_counts")) == [("a", 1), ("b", 2)]
    assert _rows(spark.read.parquet(f"{out}/rejects")) == [(4, 7, "x a", "bad_id"), (5, 7, None, "null")]
    assert _rows(spark.read.parquet(f"{out}/largest_partition")) == [(0, 3)]
    with pytest.raises(ValueError):
        records.class_count_report(spark, str(tmp_path), K=0)


def test_word_count_report_table(spark, sf0001, tmp_path):
    report = documents.word_count_report(spark, sf0001, out=str(tmp_path)).first()
    counts = spark.read.parquet(f"{tmp_path}/word_counts")
    assert _rows(counts) == _rows(documents.word_count(spark, sf0001))
    assert report["distinct_words"] == counts.count()


def test_differing_counts(spark):
    a, b = (spark.createDataFrame(rows, "word string, n long") for rows in ([("x", 1), ("y", 2), ("z", 1)], [("x", 1), ("y", 3)]))
    assert _rows(differing_counts(a, b)) == [("y",), ("z",)]
    assert _rows(differing_counts(a, a, a)) == []


def test_point_report_tables(spark, sf0001, tmp_path):
    report = points.diversity_report(spark, sf0001, k=3, L=2, out=f"{tmp_path}/diversity")
    chosen = spark.read.parquet(f"{tmp_path}/diversity/chosen_points")
    assert chosen.columns == ["dataset", "rank", "point_id"] and chosen.count() == 3 * report.count()
    points.diameter_report(spark, sf0001, k=3, methods=("sampled",), out=f"{tmp_path}/diameter")
    want = _rows(points.point_line_rejects(spark, sf0001))
    for job in ("diversity", "diameter"):
        assert _rows(spark.read.parquet(f"{tmp_path}/{job}/rejects")) == want


def test_diversity_report_measures_the_chosen_points(spark, tmp_path):
    lines = [(i, "grid2", f"{x},{y}", 0) for i, (x, y) in enumerate([(0, 0), (3, 4), (1, 1), (1, 2)])]
    spark.createDataFrame(lines, "point_line_id long, dataset string, line string, arrived_at long").write.parquet(f"{tmp_path}/point_lines.parquet")
    report = points.diversity_report(spark, str(tmp_path), k=2, L=1, out=f"{tmp_path}/out")
    assert _rows(report) == [("grid2", 4, 2, 1, 5.0)]


def test_embedding_diverse_subset_measures_the_chosen_vectors(spark, tmp_path):
    rows = [(i, [float(x)] + [0.0] * 63) for i, x in enumerate([0, 7, 2, 3])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert _rows(points.embedding_diverse_subset(spark, str(tmp_path), k=2, L=1)) == [(1, 0, 7.0), (2, 1, 7.0)]


def test_vector_diversity_report_measures_the_chosen_points(spark, tmp_path):
    rows = [(i, "ring2", [float(x), 0.0]) for i, x in enumerate([0, 7, 2, 3])]
    spark.createDataFrame(rows, "point_id long, dataset string, coords array<double>").write.parquet(f"{tmp_path}/point_vectors.parquet")
    assert _rows(points.vector_diversity_report(spark, str(tmp_path), k=2, L=1)) == [("ring2", 4, 2, 1, 7.0)]
