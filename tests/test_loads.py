"""Incremental loads: reruns and restarts leave every entry in its table exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from tallyvec.plans import documents, loads, points, records


def _rows(df, order):
    return sorted(map(tuple, df.select(*order).collect()))


def test_record_load_rerun_and_restart(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "label_lines.parquet"))
    out = tempfile.mkdtemp(prefix="load-")
    # a stopped first run: only part of the lines made it
    loads.load_label_records(lines.where(F.col("arrived_at") < F.lit("2026-03-01")), out)
    loads.load_label_records(lines, out)
    loads.load_label_records(lines, out)
    cols = ["entry_id", "record_id", "label", "batch_id"]
    got = spark.read.parquet(os.path.join(out, "records"))
    assert _rows(got, cols) == _rows(records.load_label_records(spark, sf001), cols)
    rej = spark.read.parquet(os.path.join(out, "rejects"))
    assert _rows(rej, ["entry_id", "reason"]) == _rows(
        records.label_line_rejects(spark, sf001), ["entry_id", "reason"])


def test_batch_counts_merge_late_lines(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "label_lines.parquet"))
    out = tempfile.mkdtemp(prefix="batch-")
    cut = lines.agg(F.expr("percentile_approx(unix_micros(arrived_at), 0.5)")).first()[0]
    early = lines.where(F.expr(f"unix_micros(arrived_at) < {cut}"))
    late = lines.where(F.expr(f"unix_micros(arrived_at) >= {cut}"))
    loads.update_batch_counts(early, out)
    loads.update_batch_counts(late, out)
    loads.update_batch_counts(late, out)
    got = loads.batch_counts(spark, out)
    cols = ["batch_id", "label", "n"]
    assert _rows(got, cols) == _rows(records.class_count_by_batch(spark, sf001), cols)


def test_documents_and_points_loads(spark, sf001):
    out = tempfile.mkdtemp(prefix="docs-")
    doc_lines = spark.read.parquet(os.path.join(sf001, "doc_lines.parquet"))
    first_day = doc_lines.where(F.col("loaded_at") < F.lit("2026-02-01"))
    loads.load_documents(first_day, out)
    loads.load_documents(doc_lines, out)
    cols = ["doc_id", "file_name", "line_no", "text"]
    got = spark.read.parquet(os.path.join(out, "documents"))
    assert _rows(got, cols) == _rows(documents.load_documents(spark, sf001), cols)
    point_lines = spark.read.parquet(os.path.join(sf001, "point_lines.parquet"))
    loads.load_points(point_lines, out)
    loads.load_points(point_lines, out)
    got = spark.read.parquet(os.path.join(out, "points"))
    assert _rows(got, ["point_id"]) == _rows(points.load_points(spark, sf001), ["point_id"])
