"""Counting jobs over general-purpose tables: events, orders and documents.

The class-count job applies to any table with an id and a class column
(``events.event_type``, ``orders.o_orderpriority``), and the word-count job to
any table of texts (``documents``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED
from ..operators import counting as C
from ..operators import words as W
from ..sources import landing as S

L_DEFAULT = 4


def _event_counts(spark: SparkSession, folder: str) -> DataFrame:
    events = S.read_table(spark, folder, "events")
    return C.keyed_count(events.where(F.col("event_type").isNotNull()), "event_type")


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per event type; every row counts."""
    return _event_counts(spark, folder)


def event_top_type(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent event type, ties to the smallest type."""
    return C.top_key(_event_counts(spark, folder), "event_type")


def event_most_frequent_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every event type whose count is the largest."""
    return C.most_frequent(_event_counts(spark, folder), "event_type")


def event_partition_sizes(spark: SparkSession, folder: str, L: int = L_DEFAULT,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Event rows in each reproducible partition part(event_id)."""
    events = S.read_table(spark, folder, "events").select("event_id")
    return C.partition_sizes(events, "event_id", L, seed)


def order_priority_most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Every order priority whose count is the largest."""
    orders = S.read_table(spark, folder, "orders")
    counts = C.keyed_count(orders.where(F.col("o_orderpriority").isNotNull()), "o_orderpriority")
    return C.most_frequent(counts, "o_orderpriority")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_table(spark, folder, "documents").select("doc_id", "text")


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over the multi-line documents."""
    return W.word_count(_documents(spark, folder))


def document_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, word occurrences, distinct (document, word) pairs, vocabulary, mean length."""
    stats = W.corpus_term_stats(_documents(spark, folder))
    return stats.select(
        "n_documents", "n_words", F.col("n_doc_terms").cast("long").alias("n_doc_terms"),
        "distinct_words", "avg_len", "avg_len_floor")


# ------------------------------------------------------------ DuckDB statements

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*)::BIGINT AS n FROM events WHERE event_type IS NOT NULL
GROUP BY event_type"""

EVENT_TOP_TYPE_SQL = EVENT_TYPE_COUNTS_SQL + " ORDER BY n DESC, event_type LIMIT 1"

EVENT_MOST_FREQUENT_TYPES_SQL = """
WITH c AS (SELECT event_type, count(*)::BIGINT AS n FROM events WHERE event_type IS NOT NULL
           GROUP BY event_type)
SELECT * FROM c WHERE n = (SELECT max(n) FROM c)"""

EVENT_PARTITION_SIZES_SQL = """
WITH p AS (SELECT ('0x' || substr(md5('1238164:part:' || event_id), 1, 8))::BIGINT % 4 AS part
           FROM events)
SELECT r.part::INTEGER AS part, count(p.part)::BIGINT AS n
FROM range(4) r(part) LEFT JOIN p ON p.part = r.part GROUP BY r.part"""

ORDER_PRIORITY_MOST_FREQUENT_SQL = """
WITH c AS (SELECT o_orderpriority, count(*)::BIGINT AS n FROM orders
           WHERE o_orderpriority IS NOT NULL GROUP BY o_orderpriority)
SELECT * FROM c WHERE n = (SELECT max(n) FROM c)"""

_DOC_TOKENS = """
WITH tokens AS (SELECT doc_id, unnest(list_filter(string_split_regex(coalesce(text, ''),
                                                                     '[ \\r\\n]+'),
                                                  lambda w: w <> '')) AS word FROM documents)
"""

DOCUMENT_WORD_COUNT_SQL = _DOC_TOKENS + "SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word"

DOCUMENT_WORD_STATS_SQL = _DOC_TOKENS + """,
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT (SELECT count(*) FROM documents)::BIGINT AS n_documents,
       coalesce(sum(n), 0)::BIGINT AS n_words,
       (SELECT count(*) FROM (SELECT DISTINCT doc_id, word FROM tokens))::BIGINT AS n_doc_terms,
       count(*)::BIGINT AS distinct_words, avg(length(word))::DOUBLE AS avg_len,
       floor(avg(length(word)))::BIGINT AS avg_len_floor
FROM counts"""
