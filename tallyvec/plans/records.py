"""Class-count jobs over the record landing table ``label_lines``.

Every job reads the raw lines, keeps one row per entry_id, parses valid records
(see ``sources.landing.parse_record_lines``) and counts them. Each function
takes a Spark session and the folder holding the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, part_of
from ..operators import counting as C
from ..session import Materialized, new_folder
from ..sources import landing as S
from . import loads

K_DEFAULT = 4


def _records(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return S.load_label_records(S.read_table(spark, folder, "label_lines"), keep)


def load_label_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed records, one per entry with a valid line.

    Adds what is new to the tables ``records`` and ``rejects`` in ``out``, by default a new folder in shared storage.
    """
    loaded = loads.load_label_records(S.read_table(spark, folder, "label_lines"), out or new_folder(spark, "load_label_records"))
    return spark.read.parquet(loaded["records"])


def label_line_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Entries whose line cannot be parsed, with the reason.

    They are written to the table ``rejects`` in ``out``, by default a new folder in shared storage, and read from
    there. ``out`` must not hold that table yet.
    """
    table = f"{out or new_folder(spark, 'label_line_rejects')}/rejects"
    S.label_line_rejects(S.read_table(spark, folder, "label_lines")).write.parquet(table)
    return spark.read.parquet(table)


def class_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per class."""
    return C.class_count(_records(spark, folder))


def class_count_bucketed(spark: SparkSession, folder: str, K: int = K_DEFAULT) -> DataFrame:
    """Class counts in two rounds over record-id buckets mod K."""
    return C.class_count(_records(spark, folder), "bucketed", K)


def class_count_partitioned(spark: SparkSession, folder: str, K: int = K_DEFAULT) -> DataFrame:
    """Class counts per partition first (K partitions), then combined."""
    return C.class_count(_records(spark, folder), "partitioned", K)


def bucket_records(spark: SparkSession, folder: str, K: int = K_DEFAULT) -> DataFrame:
    """Every record with its bucket record_id mod K."""
    recs = _records(spark, folder)
    return C.bucket_records(recs, K).select("entry_id", "record_id", "label", "bucket")


def class_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts with their rank in ascending binary label order."""
    return C.sorted_counts(C.class_count(_records(spark, folder)))


def top_class(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent class, ties to the smallest label."""
    return C.top_key(C.class_count(_records(spark, folder)))


def most_frequent_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every class whose count is the largest."""
    return C.most_frequent(C.class_count(_records(spark, folder)))


def max_class_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The largest class count, null without records."""
    return C.max_frequency(C.class_count(_records(spark, folder)))


def partition_sizes(spark: SparkSession, folder: str, K: int = K_DEFAULT,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Records in each reproducible partition part(entry_id), empty ones included."""
    return C.partition_sizes(_records(spark, folder), "entry_id", K, seed)


def max_partition_size(spark: SparkSession, folder: str, K: int = K_DEFAULT,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """The largest reproducible partition and its size."""
    return C.max_partition(C.partition_sizes(_records(spark, folder), "entry_id", K, seed))


def record_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row, entry and validity totals of the landing table."""
    raw = S.read_table(spark, folder, "label_lines")
    parsed = S.parsed_label_lines(raw, ())
    valid = F.col("reason").isNull()
    rows = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    entries = parsed.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(~valid, 1)).alias("n_invalid"),
        F.count_distinct(F.when(valid, F.col("record_id"))).alias("n_record_ids"),
        F.count_distinct(F.when(valid, F.col("label"))).alias("n_labels"))
    return C.side_by_side(rows, entries).select(
        *[F.col(c).cast("long").alias(c) for c in
          ("n_rows", "n_entries", "n_valid", "n_invalid", "n_record_ids", "n_labels")])


def class_count_report(spark: SparkSession, folder: str, K: int = K_DEFAULT,
                       out: str | None = None) -> DataFrame:
    """Class counts with rank, is_most_frequent and is_top.

    Writes three tables into ``out``, by default a new folder in shared storage: ``rejects``
    (invalid lines with the reason), ``class_counts`` and ``largest_partition`` (of K
    partitions by entry). ``out`` must not hold them yet.
    """
    C.check_positive("K", K)
    out = out or new_folder(spark, "class_count_report")
    label_line_rejects(spark, folder, out)
    by_part = (_records(spark, folder).groupBy("label", part_of("entry_id", K).alias("part"))
               .agg(F.count(F.lit(1)).alias("n")))
    with Materialized(by_part) as cells:
        cells.groupBy("label").agg(F.sum("n").alias("n")).write.parquet(f"{out}/class_counts")
        C.max_partition(cells.groupBy("part").agg(F.sum("n").alias("n"))).write.parquet(f"{out}/largest_partition")
    return C.class_report(spark.read.parquet(f"{out}/class_counts"))


def class_count_by_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Class counts per hourly batch; late lines count in their own batch.

    Updates the tables of ``loads.update_batch_counts`` in ``out``, by default a new folder in shared storage.
    """
    out = out or new_folder(spark, "class_count_by_batch")
    loads.update_batch_counts(S.read_table(spark, folder, "label_lines"), out)
    return loads.batch_counts(spark, out)


# ------------------------------------------------------------ DuckDB statements
# DuckDB statements over the raw tables, registered as views by name. They state
# the same results independently of the Spark code and are used by the tests.

VALID_RECORDS_SQL = """
WITH entries AS (SELECT entry_id, any_value(line) AS line, any_value(batch_id) AS batch_id,
                        any_value(arrived_at) AS arrived_at
                 FROM label_lines GROUP BY entry_id),
fields AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END AS f
           FROM entries WHERE line IS NOT NULL),
records AS (SELECT entry_id, TRY_CAST(f[1] AS BIGINT) AS record_id, f[2] AS label, batch_id,
                   arrived_at
            FROM fields
            WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
              AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
"""

CLASS_COUNT_SQL = VALID_RECORDS_SQL + "SELECT label, count(*)::BIGINT AS n FROM records GROUP BY label"

LOAD_LABEL_RECORDS_SQL = VALID_RECORDS_SQL + (
    "SELECT entry_id, record_id, label, batch_id, arrived_at FROM records")

BUCKET_RECORDS_SQL = VALID_RECORDS_SQL + (
    "SELECT entry_id, record_id, label, ((record_id % 4) + 4) % 4 AS bucket FROM records")

CLASS_COUNT_SORTED_SQL = VALID_RECORDS_SQL + """
SELECT row_number() OVER (ORDER BY label)::INTEGER AS rank, label, n
FROM (SELECT label, count(*)::BIGINT AS n FROM records GROUP BY label)"""

TOP_CLASS_SQL = VALID_RECORDS_SQL + """
SELECT label, n FROM (SELECT label, count(*)::BIGINT AS n FROM records GROUP BY label)
ORDER BY n DESC, label LIMIT 1"""

MOST_FREQUENT_CLASSES_SQL = VALID_RECORDS_SQL + """,
counts AS (SELECT label, count(*)::BIGINT AS n FROM records GROUP BY label)
SELECT label, n FROM counts WHERE n = (SELECT max(n) FROM counts)"""

MAX_CLASS_FREQUENCY_SQL = VALID_RECORDS_SQL + """
SELECT max(n)::BIGINT AS n FROM (SELECT label, count(*) AS n FROM records GROUP BY label)"""

PARTITION_SIZES_SQL = VALID_RECORDS_SQL + """,
parts AS (SELECT (('0x' || substr(md5('1238164:part:' || entry_id), 1, 8))::BIGINT % 4)::INTEGER
                 AS part FROM records)
SELECT r.part::INTEGER AS part, count(p.part)::BIGINT AS n
FROM range(4) r(part) LEFT JOIN parts p ON p.part = r.part GROUP BY r.part"""

MAX_PARTITION_SIZE_SQL = PARTITION_SIZES_SQL.replace(
    "SELECT r.part::INTEGER AS part, count(p.part)::BIGINT AS n",
    "SELECT * FROM (SELECT r.part::INTEGER AS part, count(p.part)::BIGINT AS n") + (
    ") ORDER BY n DESC, part LIMIT 1")

RECORD_STATS_SQL = """
WITH entries AS (SELECT entry_id, any_value(line) AS line FROM label_lines GROUP BY entry_id),
fields AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM entries),
checked AS (SELECT *, line IS NOT NULL AND len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AS ok FROM fields)
SELECT (SELECT count(*) FROM label_lines)::BIGINT AS n_rows, count(*)::BIGINT AS n_entries,
       count(*) FILTER (WHERE ok)::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS n_invalid,
       count(DISTINCT CASE WHEN ok THEN TRY_CAST(f[1] AS BIGINT) END)::BIGINT AS n_record_ids,
       count(DISTINCT CASE WHEN ok THEN f[2] END)::BIGINT AS n_labels
FROM checked"""

LABEL_LINE_REJECTS_SQL = """
WITH entries AS (SELECT entry_id, any_value(line) AS line, any_value(batch_id) AS batch_id
                 FROM label_lines GROUP BY entry_id),
fields AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM entries),
checked AS (SELECT entry_id, batch_id, line,
                   CASE WHEN line IS NULL THEN 'null' WHEN len(f) < 2 THEN 'missing_class'
                        WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+')
                             OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_id' END AS reason
            FROM fields)
SELECT * FROM checked WHERE reason IS NOT NULL"""

CLASS_COUNT_REPORT_SQL = VALID_RECORDS_SQL + """,
counts AS (SELECT label, count(*)::BIGINT AS n FROM records GROUP BY label),
top AS (SELECT label FROM counts ORDER BY n DESC, label LIMIT 1)
SELECT label, n, row_number() OVER (ORDER BY label)::INTEGER AS rank,
       n = (SELECT max(n) FROM counts) AS is_most_frequent,
       label = (SELECT label FROM top) AS is_top
FROM counts"""

CLASS_COUNT_BY_BATCH_SQL = VALID_RECORDS_SQL + (
    "SELECT batch_id, label, count(*)::BIGINT AS n FROM records GROUP BY batch_id, label")
