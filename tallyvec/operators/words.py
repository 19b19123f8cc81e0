"""Tokenizing and word-frequency operators over a (doc_id, text) DataFrame.

Words are the non-empty pieces of a text between spaces, carriage returns and
line feeds, kept exactly as written. The counts never collect a word's
occurrences in one place: every aggregation here is combined map-side first,
so the hot word costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, java_space_split, salt_of, words_of
from .counting import check_positive, side_by_side

WORD_STRATEGIES = ("direct", "salted", "partitioned")


def tokenize(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """(doc_id, pos, word): one row per word occurrence, pos from 0 within the document.

    keep_empty=True splits the way Java's String.split(" ") does: at single
    spaces, trailing empty pieces dropped, other empty pieces kept as empty words.
    """
    pieces = java_space_split("text") if keep_empty else words_of("text")
    return (docs.select("doc_id", F.posexplode(pieces).alias("pos", "word"))
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "word"))


def words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) occurrences, without positions."""
    return docs.select("doc_id", F.explode(words_of("text")).alias("word"))


def doc_term_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): occurrences of each word in each document."""
    return words(docs).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def salt_terms(doc_terms: DataFrame, K: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add bucket in [0, K), a seeded hash of (doc_id, word): stable across runs and retries."""
    K = check_positive("K", K)
    return doc_terms.withColumn("bucket", salt_of(seed, K, "doc_id", "word"))


def word_count(docs: DataFrame, strategy: str = "direct", K: int = 4,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """(word, n): corpus-wide occurrences of every word.

    direct: one group-by on word. salted: per (document, word) counts spread over
    K seeded buckets, summed per (bucket, word), then per word. partitioned:
    counted per (input partition, word) inside each task, then the partial
    counts are combined over K partitions hashed by word.
    """
    if strategy not in WORD_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {WORD_STRATEGIES}")
    K = check_positive("K", K)
    if strategy == "direct":
        return words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if strategy == "salted":
        salted = salt_terms(doc_term_counts(docs), K, seed)
        per_bucket = salted.groupBy("bucket", "word").agg(F.sum("n").alias("_n"))
    else:
        per_bucket = (words(docs).groupBy(F.spark_partition_id().alias("bucket"), "word")
                      .agg(F.count(F.lit(1)).alias("_n"))
                      .repartition(K, "word"))
    return per_bucket.groupBy("word").agg(F.sum("_n").cast("long").alias("n"))


def differing_counts(*counts: DataFrame) -> DataFrame:
    """(word): words that some of the tables (word, n) lack or count differently."""
    every = reduce(DataFrame.unionByName, counts)
    same = (F.count(F.lit(1)) == len(counts)) & (F.min("n") == F.max("n"))
    return every.groupBy("word").agg(same.alias("same")).where("not same").select("word")


def vocabulary_stats(counts: DataFrame) -> DataFrame:
    """From (word, n): distinct_words, avg_len and avg_len_floor (code points, distinct words)."""
    return (counts.agg(F.count(F.lit(1)).alias("distinct_words"),
                       F.avg(F.length("word").cast("double")).alias("avg_len"))
            .withColumn("avg_len_floor", F.floor("avg_len").cast("long")))


def distinct_words(docs: DataFrame) -> DataFrame:
    """One row: n, the exact number of distinct words."""
    return word_count(docs).agg(F.count(F.lit(1)).alias("n"))


def avg_word_length(docs: DataFrame) -> DataFrame:
    """Mean length of the distinct words, unweighted, and its floor; nulls without words."""
    return vocabulary_stats(word_count(docs)).select("avg_len", "avg_len_floor")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties to the smaller word: rank, word, n.

    orderBy + limit runs as a per-task top-k merged on one task, which holds at
    most k rows per input task.
    """
    k = check_positive("k", k)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def distinct_words_approx(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: n_estimate, a HyperLogLog++ estimate of the vocabulary size.

    Registers keep the maximum of hashed values, so the estimate ignores row
    order, partitioning and repeated words.
    """
    return (words(docs).agg(F.approx_count_distinct("word", rsd).cast("double")
                            .alias("n_estimate")))


def corpus_stats(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """n_documents, n_words, distinct_words, avg_len, avg_len_floor for a corpus."""
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_documents"))
    vocab = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
                       F.count(F.lit(1)).alias("distinct_words"),
                       F.avg(F.length("word").cast("double")).alias("avg_len"))
    return (side_by_side(n_docs, vocab)
            .select("n_documents", "n_words", "distinct_words", "avg_len",
                    F.floor("avg_len").cast("long").alias("avg_len_floor")))


def count_doc_terms(docs: DataFrame) -> DataFrame:
    """One row: n_doc_terms, the number of distinct (doc_id, word) pairs.

    The distinct words of a document are counted where it is read. Only documents that share their id
    with another one are split into rows, as they may have words in common.
    """
    sizes = (docs.select("doc_id", F.size(F.array_distinct(words_of("text"))).alias("n"))
             .groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n")))
    shared = sizes.where("rows > 1").select(F.col("doc_id").alias("_id"))
    several = words(docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")).distinct()
    parts = sizes.where("rows = 1").select("n").unionByName(several.agg(F.count(F.lit(1)).alias("n")))
    return parts.agg(F.sum("n").alias("n_doc_terms"))


def corpus_term_stats(docs: DataFrame) -> DataFrame:
    """corpus_stats plus n_doc_terms."""
    return side_by_side(corpus_stats(docs, word_count(docs)), count_doc_terms(docs))
