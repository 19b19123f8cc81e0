"""Read folders of plain text files: documents, '<id> <class>' records, and points.

Line numbers are deterministic and do not depend on how files are split into
tasks. Each input split is numbered locally (rows of one split are consecutive
in its task), the splits are ordered by file name and byte offset, and a split's
first line number is the number of lines in the splits before it. Those numbers
take one small row per split. Lines meet them by broadcast or, beyond
``BROADCAST_SPLITS`` splits, by a join on the split, so no task ever gathers a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import POINT_LINE_DIMS
from ..operators.ranking import running_total
from .landing import parse_point_lines, parse_record_lines

ON_ERROR = ("fail", "drop")
BROADCAST_SPLITS = 50_000


class InvalidLinesError(ValueError):
    """Raised when a text input holds lines that cannot be parsed and on_error='fail'."""


def read_lines(spark: SparkSession, folder: str, strip_cr: bool = False) -> DataFrame:
    """Every line of the text files under ``folder``: file (relative path), line_no from 1,
    position (from 0 over all files in file, line order), text.

    Lines end at line feeds only; with ``strip_cr`` one carriage return right
    before the line feed is dropped too. Tabs and every other character are kept.
    """
    root = _qualified(spark, folder)
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(folder)
           .select(F.col("value").alias("text"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_mid")))
    # paths come percent-encoded, where a plus sign stands for itself
    decoded = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    splits = (raw.groupBy("_path", "_start")
              .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
              .withColumn("file", F.substring(decoded, len(root) + 2, 1 << 30)))
    splits = running_total(splits, ["file", "_start"], "_cnt", "_before")
    in_file = F.col("_before") - F.min("_before").over(Window.partitionBy("file"))
    offsets = splits.select("_path", "_start", "_first", "file", "_before", in_file.alias("_in_file"))
    if splits.count() <= BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    text = F.col("text")
    if strip_cr:
        text = F.regexp_replace(text, "\r\\z", "")
    in_split = F.col("_mid") - F.col("_first")
    return (raw.join(offsets, ["_path", "_start"])
            .select("file", (F.col("_in_file") + in_split + 1).alias("line_no"),
                    (F.col("_before") + in_split).alias("position"), text.alias("text")))


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as Spark reports file paths (scheme included, no trailing slash)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, one per line: doc_id (from 0 in file, line order), file, line_no, text."""
    lines = read_lines(spark, folder, strip_cr=True)
    return lines.select(F.col("position").alias("doc_id"), "file", "line_no", "text")


def _check_errors(rejects: DataFrame, on_error: str, what: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "fail":
        bad = rejects.limit(1).collect()
        if bad:
            raise InvalidLinesError(f"{what}: invalid line {bad[0].asDict()}")


def read_record_files(spark: SparkSession, folder: str, on_error: str = "fail"):
    """Records of '<id> <class>' lines: (records, rejects).

    records: line_index (from 0 in file, line order), record_id, label.
    rejects: line_index, line and reason, for lines that are not records.
    With on_error='fail' any invalid line raises InvalidLinesError.
    """
    lines = read_lines(spark, folder).withColumnsRenamed({"position": "line_index", "text": "line"})
    parsed = parse_record_lines(lines)
    records = parsed.where(F.col("reason").isNull()).select("line_index", "record_id", "label")
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_index", "line", "reason")
    _check_errors(rejects, on_error, folder)
    return records, rejects


def read_point_files(spark: SparkSession, folder: str, dims: dict[str, int] | None = None,
                     on_error: str = "fail"):
    """Points of comma-separated lines, one point set per file '<dataset>.txt': (points, rejects).

    points: dataset, point_id (line position in its file from 0), v.
    rejects: dataset, point_id, line and reason.
    """
    dims = dims or POINT_LINE_DIMS
    lines = read_lines(spark, folder)
    named = lines.select(F.regexp_replace(F.element_at(F.split("file", "/"), -1), r"\.txt\z", "")
                         .alias("dataset"),
                         (F.col("line_no") - 1).alias("point_id"), F.col("text").alias("line"))
    parsed = parse_point_lines(named, dims)
    points = parsed.where(F.col("reason").isNull()).select("dataset", "point_id", "v")
    rejects = parsed.where(F.col("reason").isNotNull()).select("dataset", "point_id", "line", "reason")
    _check_errors(rejects, on_error, folder)
    return points, rejects
