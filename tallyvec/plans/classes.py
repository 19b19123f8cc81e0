"""Analyses of labeled records: associations, current classes, transitions and drift.

Tables that a job writes go to ``out``, by default a new folder in shared storage; ``out`` must not
hold them yet unless the job says that it updates them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import associations, drift, histories
from ..session import new_folder
from ..sources import landing as S
from . import loads
from .records import VALID_RECORDS_SQL, label_line_rejects


def class_association_rules(spark: SparkSession, folder: str, support: Fraction = Fraction(1, 100), confidence: Fraction = Fraction(1, 2),
                            out: str | None = None) -> DataFrame:
    """Which classes go together on the same record id, as rules with support, confidence and lift.

    Writes the tables ``rejects`` (invalid lines with the reason) and ``label_sets`` (items, support).
    """
    out = out or new_folder(spark, "class_association_rules")
    label_line_rejects(spark, folder, out)
    records = S.load_label_records(S.read_table(spark, folder, "label_lines"), ())
    baskets = records.select(F.col("record_id").alias("basket"), F.col("label").alias("item")).distinct().checkpoint()
    n = baskets.select("basket").distinct().count()
    associations.frequent_sets(baskets, n, support).write.parquet(f"{out}/label_sets")
    return associations.rules(spark.read.parquet(f"{out}/label_sets"), n, confidence)


def current_record_classes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current class of every record id, since when it holds, and how often it changed.

    Updates the tables of ``loads.update_current_classes`` in ``out``, so lines that land later can be added.
    """
    out = out or new_folder(spark, "current_record_classes")
    loads.update_current_classes(S.read_table(spark, folder, "label_lines"), out)
    return loads.current_classes(spark, out)


def class_transitions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How often each class follows another on the same record id, and after how many hours.

    Writes the table ``rejects``.
    """
    label_line_rejects(spark, folder, out or new_folder(spark, "class_transitions"))
    return histories.transitions(S.load_label_records(S.read_table(spark, folder, "label_lines")))


def class_count_drift(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How far each hourly batch's mix of classes departs from the overall one.

    Writes the table ``class_shares`` with every class's share per batch beside its overall share.
    """
    table = f"{out or new_folder(spark, 'class_count_drift')}/class_shares"
    records = S.load_label_records(S.read_table(spark, folder, "label_lines"), ("batch_id",))
    drift.label_shares(records.groupBy("batch_id", "label").agg(F.count("*").alias("n")).checkpoint()).write.parquet(table)
    return drift.batch_drift(spark.read.parquet(table))


# ------------------------------------------------------------ DuckDB statements
_STEPS = VALID_RECORDS_SQL + """,
steps AS (SELECT *, lag(label) OVER w AS before, lag(batch_id) OVER w AS before_batch, row_number() OVER w AS place FROM records
          WINDOW w AS (PARTITION BY record_id ORDER BY batch_id, arrived_at, entry_id))"""

CURRENT_RECORD_CLASSES_SQL = _STEPS + """
SELECT record_id, arg_max(label, place) AS label, arg_max(batch_id, place) FILTER (before IS NULL OR before != label) AS since_batch,
       count(*)::BIGINT AS n_records, (count(*) FILTER (before != label))::BIGINT AS n_changes
FROM steps GROUP BY record_id"""

CLASS_TRANSITIONS_SQL = _STEPS + """,
counts AS (SELECT before AS from_label, label AS to_label, count(*)::BIGINT AS n, avg(batch_id - before_batch) AS avg_hours
           FROM steps WHERE before IS NOT NULL GROUP BY ALL)
SELECT from_label, to_label, n, n / sum(n) OVER (PARTITION BY from_label) AS share, avg_hours FROM counts"""

CLASS_COUNT_DRIFT_SQL = VALID_RECORDS_SQL + """,
batches AS (SELECT batch_id, count(*) AS nb FROM records GROUP BY ALL),
labels AS (SELECT label, count(*) AS nl, (SELECT count(*) FROM records) AS na FROM records GROUP BY ALL),
cells AS (SELECT batch_id, label, count(*) AS n FROM records GROUP BY ALL),
every AS (SELECT b.batch_id, l.label, nb, nl, na, coalesce(n, 0) AS n FROM batches b CROSS JOIN labels l LEFT JOIN cells c USING (batch_id, label))
SELECT batch_id, any_value(nb)::BIGINT AS n, sum(abs(n / nb - nl / na)) / 2 AS drift,
       2 * sum(CASE WHEN n > 0 THEN n * ln((n / nb) / (nl / na)) ELSE 0 END) AS g,
       first(label ORDER BY abs(n::HUGEINT * na - nl::HUGEINT * nb) DESC, label) AS top_label,
       first(n / nb - nl / na ORDER BY abs(n::HUGEINT * na - nl::HUGEINT * nb) DESC, label) AS top_diff
FROM every GROUP BY batch_id"""
