"""Incremental loads: parse newly landed rows into tables that reruns cannot corrupt.

Each load takes the landed rows (a DataFrame read from the landing table or a
new batch of it) and an output folder. Keys already loaded are skipped, so the
same input loaded twice, or a load restarted after a stop, leaves every entry
in its table exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import histories as H
from ..sources import landing as S
from ..sources import tables as TB

RECORD_SCHEMA = "entry_id long, record_id long, label string, batch_id long, arrived_at timestamp"
BATCH_COUNT_SCHEMA = "batch_id long, label string, n long"


def load_label_records(label_lines: DataFrame, out: str) -> dict:
    """Append new entries to ``out/records`` (valid) and ``out/rejects`` (quarantine)."""
    records, rejects = os.path.join(out, "records"), os.path.join(out, "rejects")
    parsed = S.parsed_label_lines(label_lines)
    valid = parsed.where(F.col("reason").isNull()).select(
        "entry_id", "record_id", "label", "batch_id", "arrived_at")
    bad = parsed.where(F.col("reason").isNotNull()).select("entry_id", "batch_id", "line", "reason")
    TB.append_new(valid, records, ["entry_id"], sort_by=["batch_id", "entry_id"], also_seen=[rejects])
    TB.append_new(bad, rejects, ["entry_id"], also_seen=[records])
    return {"records": records, "rejects": rejects}


def update_batch_counts(label_lines: DataFrame, out: str) -> str:
    """Load the landed lines, then refresh the per-batch class counts they touch.

    Counts of the touched batches are recomputed from the records table (late
    lines land in their own batch), merged into the previous counts snapshot and
    written as the next snapshot. Rerunning the same lines recomputes the same
    batches from the same records, so nothing is counted twice.
    """
    spark = label_lines.sparkSession
    loaded = load_label_records(label_lines, out)
    counts = os.path.join(out, "batch_counts")
    touched = TB.distinct_values(label_lines, "batch_id")
    recs = spark.read.parquet(loaded["records"])
    fresh = (recs.join(touched, "batch_id", "left_semi")
             .groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("n")))
    prev = TB.latest_snapshot(spark, counts, BATCH_COUNT_SCHEMA)
    kept = prev.join(touched, "batch_id", "left_anti")
    epochs = TB.committed_epochs(spark, counts)
    TB.write_snapshot(kept.unionByName(fresh), counts, (epochs[-1] + 1) if epochs else 0)
    return counts


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current per-batch class counts written by ``update_batch_counts``."""
    return TB.latest_snapshot(spark, os.path.join(out, "batch_counts"), BATCH_COUNT_SCHEMA)


def load_documents(doc_lines: DataFrame, out: str) -> dict:
    """Append documents whose (file_name, line_no) is not loaded yet to ``out/documents``."""
    docs = os.path.join(out, "documents")
    TB.append_new(S.load_documents(doc_lines), docs, ["file_name", "line_no"],
                  sort_by=["file_name", "line_no"])
    return {"documents": docs}


def load_points(point_lines: DataFrame, out: str) -> dict:
    """Append new valid points to ``out/points`` and invalid lines to ``out/rejects``."""
    pts, rejects = os.path.join(out, "points"), os.path.join(out, "rejects")
    parsed = S.parsed_point_lines(point_lines)
    valid = parsed.where(F.col("reason").isNull()).select(
        F.col("point_line_id").alias("point_id"), "dataset", "v")
    bad = parsed.where(F.col("reason").isNotNull()).select("point_line_id", "dataset", "line", "reason")
    TB.append_new(valid, pts, ["point_id"], sort_by=["dataset", "point_id"])
    TB.append_new(bad, rejects, ["point_line_id"])
    return {"points": pts, "rejects": rejects}


def update_current_classes(label_lines: DataFrame, out: str) -> None:
    """Load the landed lines, then refresh the current class of the record ids they touch.

    Only the time spans that got new lines are summed up again, from the records table, and merged with the
    stored summaries. Lines may land in any order, and again: the tables come out the same.
    """
    spark = label_lines.sparkSession
    loaded = load_label_records(label_lines, out)
    spans, current = os.path.join(out, "record_spans"), os.path.join(out, "current_classes")
    landed = S.load_label_records(label_lines.select("entry_id", "line", *S.RECORD_EXTRAS))
    touched = H.with_span(landed).select("record_id", "span").distinct()
    records = H.with_span(spark.read.parquet(loaded["records"])).join(touched, ["record_id", "span"], "left_semi")
    before = TB.latest_snapshot(spark, spans, H.SPAN_SCHEMA)
    epochs = TB.committed_epochs(spark, spans)
    epoch = (epochs[-1] + 1) if epochs else 0
    merged = before.join(touched, ["record_id", "span"], "left_anti").unionByName(H.span_summaries(records.drop("span")))
    TB.write_snapshot(merged, spans, epoch)
    TB.write_snapshot(H.current_labels(TB.latest_snapshot(spark, spans, H.SPAN_SCHEMA)), current, epoch)


def current_classes(spark: SparkSession, out: str) -> DataFrame:
    """The table of current classes written by ``update_current_classes``."""
    return TB.latest_snapshot(spark, os.path.join(out, "current_classes"),
                              "record_id long, label string, since_batch long, n_records long, n_changes long")
