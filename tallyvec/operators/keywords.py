"""The words that set a file apart from the others, by term frequency against file frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import words_of
from .counting import check_positive


def word_weights(docs: DataFrame) -> DataFrame:
    """(file_name, word, n, n_files, weight) of all words but those that every file has.

    ``docs`` has file_name and text. n counts a word in a file's documents, n_files the files with it; the
    weight is n * ln(files / n_files), files without words included.
    """
    files = docs.select("file_name").distinct().agg(F.count("*").alias("files"))
    counts = docs.select("file_name", F.explode(words_of("text")).alias("word")).groupBy("file_name", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("n_files")).join(F.broadcast(files)).where("n_files < files")
    return counts.join(spread, "word").select("file_name", "word", "n", "n_files", (F.col("n") * F.log(F.col("files") / F.col("n_files"))).alias("weight"))


def top_keywords(docs: DataFrame, k: int) -> DataFrame:
    """(file_name, rank, word, n, n_files, score): each file's k words of largest weight, rounded to 6 decimals, ties to the smaller word."""
    k = check_positive("k", k)
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return (word_weights(docs).withColumn("score", F.round("weight", 6)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_name", "rank", "word", "n", "n_files", "score"))
