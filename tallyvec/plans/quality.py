"""Data-quality reports on the landing tables, for the teams that feed the counting jobs.

They explain differences a user sees in the counts: files that were delivered
more than once (counted once by the word counts), class labels that differ
only in letter case (counted apart by the class counts), and array points that
share coordinates with another id (distance 0, decided by id in every tie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import landing as S
from .records import VALID_RECORDS_SQL


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of doc_lines delivered more than once.

    One row per such file: n_lines (distinct line numbers), n_deliveries (the
    most copies any of its lines has), first_loaded_at and last_loaded_at.
    """
    lines = S.read_table(spark, folder, "doc_lines")
    per_line = (lines.groupBy("file_name", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first"),
                     F.max("loaded_at").alias("last")))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("copies").alias("n_deliveries"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"))
    return per_file.where(F.col("n_deliveries") > 1)


def label_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of valid records that collide with another label once lower-cased.

    One row per such label: folded (the lower-cased form), label and n, its
    number of records. Labels are otherwise kept exactly as written.
    """
    recs = S.load_label_records(S.read_table(spark, folder, "label_lines"), ())
    counts = recs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    folded = counts.withColumn("folded", F.lower("label"))
    clashes = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
               .where(F.col("variants") > 1).select("folded"))
    return folded.join(clashes, "folded").select("folded", "label", "n")


def shared_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid array points whose exact coordinates another point of the dataset also has.

    One row per such point: point_id, dataset, first_id (the smallest point_id
    with the same coordinates) and n_ids (how many ids share them).
    """
    pts = S.valid_point_vectors(S.read_table(spark, folder, "point_vectors"))
    groups = (pts.groupBy("dataset", "v")
              .agg(F.min("point_id").alias("first_id"), F.count(F.lit(1)).alias("n_ids"))
              .where(F.col("n_ids") > 1))
    return pts.join(groups, ["dataset", "v"]).select("point_id", "dataset", "first_id", "n_ids")


# ------------------------------------------------------------ DuckDB statements

REDELIVERED_FILES_SQL = """
WITH per_line AS (SELECT file_name, line_no, count(*) AS copies, min(loaded_at) AS f,
                         max(loaded_at) AS l FROM doc_lines GROUP BY file_name, line_no)
SELECT file_name, count(*)::BIGINT AS n_lines, max(copies)::BIGINT AS n_deliveries,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM per_line GROUP BY file_name HAVING max(copies) > 1"""

SHARED_COORDINATES_SQL = """
WITH pv AS (SELECT point_id, any_value(dataset) AS dataset, any_value(coords) AS coords
            FROM point_vectors GROUP BY point_id),
pts AS (SELECT * FROM pv WHERE coords IS NOT NULL AND len(coords) =
              CASE dataset WHEN 'ring2' THEN 2 WHEN 'emb32' THEN 32 END
              AND list_bool_and(list_transform(coords, lambda x: x IS NOT NULL AND isfinite(x)))),
g AS (SELECT dataset, coords, min(point_id) AS first_id, count(*)::BIGINT AS n_ids
      FROM pts GROUP BY dataset, coords HAVING count(*) > 1)
SELECT p.point_id, p.dataset, g.first_id, g.n_ids FROM pts p JOIN g USING (dataset, coords)"""

LABEL_CASE_VARIANTS_SQL = VALID_RECORDS_SQL + """,
counts AS (SELECT label, lower(label) AS folded, count(*)::BIGINT AS n FROM records GROUP BY label)
SELECT folded, label, n FROM counts
WHERE folded IN (SELECT folded FROM counts GROUP BY folded HAVING count(*) > 1)"""
