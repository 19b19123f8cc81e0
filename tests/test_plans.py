"""Physical plans: counting stays in the JVM, scans are pruned, aggregation is partial."""

from __future__ import annotations

from tallyvec.plans import documents, points, records, shared

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_counting_plans_have_no_python(spark, sf001):
    for fn in (records.class_count, records.class_count_bucketed, records.class_count_partitioned,
               records.most_frequent_classes, records.top_class, records.partition_sizes,
               documents.word_count, documents.word_count_salted, documents.doc_term_counts,
               documents.distinct_words_approx, shared.event_type_counts,
               shared.document_word_count):
        plan = plan_of(fn(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(records.class_count(spark, sf001))
    schemas = read_schemas(plan)
    assert schemas and all("arrived_at" not in s and "batch_id" not in s for s in schemas)
    plan = plan_of(shared.event_type_counts(spark, sf001))
    assert all("props" not in s and "value" not in s for s in read_schemas(plan))
    plan = plan_of(points.assign_parts(spark, sf001))
    assert all("recorded_at" not in s for s in read_schemas(plan))


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(records.class_count(spark, sf001))
    assert "partial_count" in plan
    plan = plan_of(documents.word_count(spark, sf001))
    assert "partial_count" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(shared.event_type_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type)]" in plan


def test_most_frequent_joins_one_broadcast_row(spark, sf001):
    plan = plan_of(records.most_frequent_classes(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sample_keeps_k_rows_per_task(spark, sf001):
    df = points.sample_points(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text
