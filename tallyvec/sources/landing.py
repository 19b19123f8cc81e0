"""Parse raw landing tables into typed inputs, with quarantine of bad rows.

Each landing table may hold full copies of a delivered row. Copies are removed
with a hash aggregation over the needed columns (copies are whole-row equal),
which Spark combines map-side before the shuffle: even a single id repeated
across a third of the table reaches the exchange as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (EMBEDDING_DIM, NUMBER_PATTERN, POINT_LINE_DIMS,
                                 POINT_VECTOR_DIMS, RECORD_ID_PATTERN, comma_fields,
                                 dims_column, is_finite, java_space_split, strip_white)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are full copies.

    A plain ``distinct`` is used: with copies being whole-row equal it keeps one
    row per key, and unlike ``dropDuplicates`` (a sort-based aggregate of
    ``first`` values) it runs as a hash aggregate, combined inside each task
    before the shuffle.
    """
    del key
    return df.distinct()


# ---------------------------------------------------------------- records

def parse_record_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add record_id, label and reason (null when the line is a valid record).

    A line is split at every single space with trailing empty fields dropped; it
    needs two fields and a signed 64-bit decimal id first. The label is the
    second field exactly as written, and may be empty. The split is computed
    once per row and every check reads it.
    """
    fields = df.withColumn("_f", java_space_split(F.col(line)))
    first = F.get(F.col("_f"), 0)
    checked = fields.withColumn(
        "_id", F.when(first.rlike(RECORD_ID_PATTERN), first.try_cast("long")))
    reason = (F.when(F.col(line).isNull(), F.lit("null"))
              .when(F.coalesce(F.size("_f"), F.lit(0)) < 2, F.lit("missing_class"))
              .when(F.col("_id").isNull(), F.lit("bad_id")))
    return (checked.withColumn("reason", reason)
            .withColumn("record_id", F.when(F.col("reason").isNull(), F.col("_id")))
            .withColumn("label", F.when(F.col("reason").isNull(), F.get(F.col("_f"), 1)))
            .drop("_f", "_id"))


RECORD_EXTRAS = ("batch_id", "arrived_at")


def parsed_label_lines(label_lines: DataFrame, keep=RECORD_EXTRAS) -> DataFrame:
    """One parsed row per entry: entry_id, line, the ``keep`` columns, record_id, label, reason.

    Only the needed columns enter the copy removal, so the scan reads just those.
    """
    entries = one_per_key(label_lines.select("entry_id", "line", *keep), "entry_id")
    return parse_record_lines(entries)


def load_label_records(label_lines: DataFrame, keep=RECORD_EXTRAS) -> DataFrame:
    """Typed records, one per entry with a valid line: entry_id, record_id, label, keep...

    Lines are parsed where they are read, so copies are removed from the short typed rows.
    """
    parsed = parse_record_lines(label_lines.select("entry_id", "line", *keep))
    return one_per_key(parsed.where(F.col("reason").isNull()).select("entry_id", "record_id", "label", *keep), "entry_id")


def label_line_rejects(label_lines: DataFrame) -> DataFrame:
    """Entries whose line is not a record, with the first reason that applies."""
    parsed = parse_record_lines(label_lines.select("entry_id", "batch_id", "line"))
    return one_per_key(parsed.where(F.col("reason").isNotNull()).select("entry_id", "batch_id", "line", "reason"), "entry_id")


# -------------------------------------------------------------- documents

def load_documents(doc_lines: DataFrame) -> DataFrame:
    """One document per (file_name, line_no): the earliest-loaded copy, then smallest line_id.

    The winner is chosen by a min over a struct, an aggregation Spark combines
    map-side, so a file redelivered many times costs one row per task.
    """
    best = F.min(F.struct("loaded_at", "line_id", "text")).alias("w")
    return (doc_lines.groupBy("file_name", "line_no").agg(best)
            .select(F.col("w.line_id").alias("doc_id"), "file_name", "line_no",
                    F.col("w.text").alias("text"), F.col("w.loaded_at").alias("loaded_at")))


def document_texts(doc_lines: DataFrame) -> DataFrame:
    """(doc_id, text) of the deduplicated documents, for the counting jobs."""
    best = F.min(F.struct("loaded_at", "line_id", "text")).alias("w")
    return (doc_lines.groupBy("file_name", "line_no").agg(best)
            .select(F.col("w.line_id").alias("doc_id"), F.col("w.text").alias("text")))


# ----------------------------------------------------------------- points

def parse_point_lines(df: DataFrame, dims: dict[str, int] | None = None,
                      line: str = "line", dataset: str = "dataset") -> DataFrame:
    """Add v (array<double>) and reason (null for a valid point line).

    Fields are split at commas with trailing empty fields dropped, trimmed of
    white space, and must each be a finite decimal number; their count must be
    the dataset's dimension.
    """
    dims = dims or POINT_LINE_DIMS
    staged = (df.withColumn("_f", comma_fields(F.col(line)))
              .withColumn("_c", F.transform("_f", strip_white)))
    staged = staged.withColumn("_x", F.transform("_c", lambda s: F.when(
        s.rlike(NUMBER_PATTERN), s.try_cast("double"))))
    ok_numbers = F.forall("_x", lambda x: is_finite(x))
    dim = dims_column(F.col(dataset), dims)
    reason = (F.when(F.col(line).isNull() | (F.size("_f") == 0), F.lit("empty"))
              .when(~ok_numbers, F.lit("bad_number"))
              .when(dim.isNull() | (F.size("_f") != dim), F.lit("wrong_dimension")))
    return (staged.withColumn("reason", reason)
            .withColumn("v", F.when(F.col("reason").isNull(), F.col("_x")))
            .drop("_f", "_c", "_x"))


def parsed_point_lines(point_lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    entries = one_per_key(point_lines.select("point_line_id", "dataset", "line"), "point_line_id")
    return parse_point_lines(entries, dims)


def load_points(point_lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Valid points of the text point table: point_id, dataset, v."""
    return (parsed_point_lines(point_lines, dims).where(F.col("reason").isNull())
            .select(F.col("point_line_id").alias("point_id"), "dataset", "v"))


def point_line_rejects(point_lines: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    return (parsed_point_lines(point_lines, dims).where(F.col("reason").isNotNull())
            .select("point_line_id", "dataset", "line", "reason"))


def vector_reason(coords: Column, dim: Column) -> Column:
    """Why an array point is unusable, null when it is valid."""
    return (F.when(coords.isNull() | (F.size(coords) == 0), F.lit("missing"))
            .when(~F.forall(coords, lambda x: is_finite(x)), F.lit("bad_value"))
            .when(dim.isNull() | (F.size(coords) != dim), F.lit("wrong_dimension")))


def checked_point_vectors(point_vectors: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    dims = dims or POINT_VECTOR_DIMS
    df = one_per_key(point_vectors.select("point_id", "dataset", "coords"), "point_id")
    return df.withColumn("reason", vector_reason(F.col("coords"), dims_column(F.col("dataset"), dims)))


def valid_point_vectors(point_vectors: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Valid array points, one per point_id: point_id, dataset, v."""
    return (checked_point_vectors(point_vectors, dims).where(F.col("reason").isNull())
            .select("point_id", "dataset", F.col("coords").alias("v")))


def point_vector_rejects(point_vectors: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    return (checked_point_vectors(point_vectors, dims).where(F.col("reason").isNotNull())
            .select("point_id", "dataset", "reason"))


def valid_embeddings(embeddings: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Embeddings as points: point_id (vec_id), dataset 'embeddings', v widened to double."""
    v = F.col("embedding").cast("array<double>")
    ok = vector_reason(v, F.lit(dim)).isNull()
    return (embeddings.where(ok)
            .select(F.col("vec_id").alias("point_id"), F.lit("embeddings").alias("dataset"),
                    v.alias("v")))
