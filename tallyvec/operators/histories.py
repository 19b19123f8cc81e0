"""How the label of a record changes over time, from summaries that fit together in any order.

A record's history is cut into spans of time. Each span is summed up on its own: its first and
last label, how many records and changes it has, and where its last run of equal labels begins. The
summaries of all spans give the current state, so a late line only touches its own span,
and a record with very many lines is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hourly batches of one span.
SPAN = 24 * 7
ORDER = ["batch_id", "arrived_at", "entry_id"]
SPAN_SCHEMA = ("record_id long, span long, n_records long, n_changes long, first_label string, first_batch long, "
               "last_label string, last_batch long, run_batch long")


def with_span(records: DataFrame) -> DataFrame:
    return records.withColumn("span", F.floor(F.col("batch_id") / SPAN))


def steps(records: DataFrame) -> DataFrame:
    """Adds the label and batch before (before, before_batch) within the record's span; null for its first."""
    earlier = Window.partitionBy("record_id", "span").orderBy(*ORDER)
    return with_span(records).select("*", F.lag("label").over(earlier).alias("before"), F.lag("batch_id").over(earlier).alias("before_batch"))


def span_summaries(records: DataFrame) -> DataFrame:
    """One row of ``SPAN_SCHEMA`` per record_id and span; run_batch is the batch where the last run begins.

    ``records`` has record_id, label (not null) and the columns of ``ORDER``, which make the order unique.
    """
    place, changed = F.struct(*ORDER), F.col("before") != F.col("label")
    return (steps(records).groupBy("record_id", "span")
            .agg(F.count("*").alias("n_records"), F.count_if(changed).alias("n_changes"),
                 F.min(F.struct(*ORDER, "label")).alias("first"), F.max(F.struct(*ORDER, "label")).alias("last"),
                 F.max(F.when(changed | F.col("before").isNull(), place)).alias("run"))
            .select("record_id", "span", "n_records", "n_changes", F.col("first.label").alias("first_label"), F.col("first.batch_id").alias("first_batch"),
                    F.col("last.label").alias("last_label"), F.col("last.batch_id").alias("last_batch"), F.col("run.batch_id").alias("run_batch")))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Adds the last label and batch of the record's span before (before, before_batch)."""
    earlier = Window.partitionBy("record_id").orderBy("span")
    return spans.select("*", F.lag("last_label").over(earlier).alias("before"), F.lag("last_batch").over(earlier).alias("before_batch"))


def current_labels(spans: DataFrame) -> DataFrame:
    """(record_id, label, since_batch, n_records, n_changes) from the summaries of all spans."""
    changed = F.col("before") != F.col("first_label")
    begins = changed | F.col("before").isNull() | (F.col("n_changes") > 0)
    return (joined_spans(spans).groupBy("record_id")
            .agg(F.max_by("last_label", "span").alias("label"), F.max(F.when(begins, F.struct("span", "run_batch")))["run_batch"].alias("since_batch"),
                 F.sum("n_records").alias("n_records"), (F.sum("n_changes") + F.count_if(changed)).alias("n_changes")))


def transitions(records: DataFrame) -> DataFrame:
    """(from_label, to_label, n, share, avg_hours) over all records that directly follow each other on one record_id."""
    within = steps(records).select("before", "label", "before_batch", "batch_id")
    across = joined_spans(span_summaries(records)).selectExpr("before", "first_label as label", "before_batch", "first_batch as batch_id")
    counts = (within.unionByName(across).where("before is not null").groupBy(F.col("before").alias("from_label"), F.col("label").alias("to_label"))
              .agg(F.count("*").alias("n"), F.avg(F.col("batch_id") - F.col("before_batch")).alias("avg_hours")))
    return counts.select("from_label", "to_label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy("from_label"))).alias("share"), "avg_hours")
