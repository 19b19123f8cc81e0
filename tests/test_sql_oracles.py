"""Every query with a DuckDB statement equals it, on sf0.01, sf0.001 and the odd tables."""

from __future__ import annotations

import pytest

from tallyvec.plans import classes, documents, points, quality, records, shared

from .helpers import duck_for, duck_rows, spark_rows

CASES = [
    (records, "class_count"), (records, "bucket_records"), (records, "class_count_sorted"),
    (records, "top_class"), (records, "most_frequent_classes"), (records, "max_class_frequency"),
    (records, "partition_sizes"), (records, "max_partition_size"), (records, "record_stats"),
    (records, "class_count_report"), (records, "class_count_by_batch"),
    (records, "load_label_records"), (records, "label_line_rejects"),
    (classes, "current_record_classes"), (classes, "class_transitions"), (classes, "class_count_drift"),
    (documents, "word_cooccurrence_top"), (documents, "file_keywords"), (documents, "rebalance_documents"),
    (documents, "load_documents"), (documents, "document_stats"),
    (documents, "tokenize_documents"), (documents, "tokenize_single_spaces"),
    (documents, "doc_term_counts"), (documents, "word_count"), (documents, "distinct_words"),
    (documents, "avg_word_length"), (documents, "top_words"), (documents, "word_count_report"),
    (points, "load_points"), (points, "point_line_rejects"), (points, "point_vector_rejects"),
    (points, "point_stats"),
    (points, "assign_parts"), (points, "sample_points"), (points, "diameter_exact"),
    (points, "diameter_sampled"), (points, "farthest_pair"), (points, "nearest_center_distance"),
    (points, "avg_pairwise_distance"), (points, "embedding_pair_stats"),
    (points, "clustering_report"), (points, "point_outliers"),
    (points, "kcenter"), (points, "diameter_kcenter"), (points, "kcenter_clusters"),
    (points, "kcenter_radius"), (points, "kcenter_coreset"), (points, "kcenter_two_round"),
    (points, "diverse_matching"), (points, "diverse_subset"), (points, "vector_diversity_report"),
    (points, "vector_diameter_report"), (points, "diameter_report"), (points, "diversity_report"),
    (points, "embedding_diameter_report"), (points, "embedding_kcenter"),
    (points, "embedding_diverse_subset"),
    (shared, "event_type_counts"), (shared, "event_top_type"),
    (shared, "event_most_frequent_types"), (shared, "event_partition_sizes"),
    (shared, "order_priority_most_frequent"), (shared, "document_word_count"),
    (shared, "document_word_stats"),
    (quality, "redelivered_files"), (quality, "label_case_variants"),
    (quality, "shared_coordinates"),
]

SAME_AS = [
    (records, "class_count_bucketed", "CLASS_COUNT_SQL"),
    (records, "class_count_partitioned", "CLASS_COUNT_SQL"),
    (documents, "word_count_salted", "WORD_COUNT_SQL"),
    (documents, "word_count_partitioned", "WORD_COUNT_SQL"),
]


def _check(spark, folder, module, name, sql):
    con = duck_for(folder)
    want = con.execute(sql).df()
    got = getattr(module, name)(spark, folder)
    assert set(want.columns) == set(got.columns), (name, want.columns, got.columns)
    cols = list(want.columns)
    assert spark_rows(got, cols) == duck_rows(con, sql, cols), name


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd", "sf0001"])
def test_matches_reference_sql(spark, request, which, module, name):
    folder = request.getfixturevalue(which)
    _check(spark, folder, module, name, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name,sql", SAME_AS, ids=[c[1] for c in SAME_AS])
def test_strategies_match_direct_sql(spark, sf001, module, name, sql):
    _check(spark, sf001, module, name, getattr(module, sql))
