"""Word-count jobs over the delivered text lines ``doc_lines``.

A document is one (file_name, line_no); a redelivered file counts once (the
earliest-loaded copy). Words are the non-empty pieces of the text between
spaces, carriage returns and line feeds, kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, words_of
from ..operators import cooccurrence, keywords
from ..operators import counting as C
from ..operators import partitioning as PT
from ..operators import words as W
from ..session import new_folder
from ..sources import landing as S
from . import loads

K_DEFAULT = 4
TOP_K = 20


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return S.document_texts(S.read_table(spark, folder, "doc_lines"))


def load_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per document, the earliest-loaded copy of each file line.

    Adds what is new to the table ``documents`` in ``out``, by default a new folder in shared storage.
    """
    loaded = loads.load_documents(S.read_table(spark, folder, "doc_lines"), out or new_folder(spark, "load_documents"))
    return spark.read.parquet(loaded["documents"])


def document_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines, documents, empty documents and word occurrences."""
    raw = S.read_table(spark, folder, "doc_lines")
    lines = raw.agg(F.count(F.lit(1)).alias("n_lines"))
    n_words = F.size(words_of("text"))
    docs = S.document_texts(raw).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count(F.when(n_words == 0, 1)).alias("n_empty"),
        F.coalesce(F.sum(n_words), F.lit(0)).alias("n_words"))
    return C.side_by_side(lines, docs).select(
        *[F.col(c).cast("long").alias(c) for c in ("n_lines", "n_documents", "n_empty", "n_words")])


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: doc_id, pos, word."""
    return W.tokenize(_docs(spark, folder))


def tokenize_single_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces split at single spaces with trailing empty pieces dropped and other empty pieces kept."""
    return W.tokenize(_docs(spark, folder), keep_empty=True)


def doc_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in each document."""
    return W.doc_term_counts(_docs(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus-wide word frequencies."""
    return W.word_count(_docs(spark, folder))


def word_count_salted(spark: SparkSession, folder: str, K: int = K_DEFAULT,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Word frequencies in two rounds over K seeded buckets per (document, word)."""
    return W.word_count(_docs(spark, folder), "salted", K, seed)


def word_count_partitioned(spark: SparkSession, folder: str, K: int = K_DEFAULT) -> DataFrame:
    """Word frequencies per partition first (K partitions), then combined."""
    return W.word_count(_docs(spark, folder), "partitioned", K)


def salt_terms(spark: SparkSession, folder: str, K: int = K_DEFAULT,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-document term counts with a seeded bucket in [0, K)."""
    return W.salt_terms(W.doc_term_counts(_docs(spark, folder)), K, seed)


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Exact vocabulary size."""
    return W.distinct_words(_docs(spark, folder))


def avg_word_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean code-point length of the distinct words, and its floor."""
    return W.avg_word_length(_docs(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent words."""
    return W.top_words(W.word_count(_docs(spark, folder)), k)


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass estimate of the vocabulary size."""
    return W.distinct_words_approx(_docs(spark, folder))


def word_count_report(spark: SparkSession, folder: str, K: int = K_DEFAULT,
                      out: str | None = None) -> DataFrame:
    """Documents, word occurrences, vocabulary size and mean distinct-word length.

    Writes the table ``word_counts`` (word, n) into ``out``, by default a new folder in
    shared storage, and checks that every counting strategy gives the same counts.
    ``out`` must not hold that table yet.
    """
    C.check_positive("K", K)
    docs = _docs(spark, folder)
    table = f"{out or new_folder(spark, 'word_count_report')}/word_counts"
    W.word_count(docs).write.parquet(table)
    counts = spark.read.parquet(table)
    differing = W.differing_counts(counts, W.word_count(docs, "salted", K), W.word_count(docs, "partitioned", K))
    if wrong := differing.take(5):
        raise RuntimeError(f"counting strategies disagree on {[r['word'] for r in wrong]}")
    return W.corpus_stats(docs, counts)


def word_cooccurrence_top(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k pairs of different words that occur together in most documents."""
    rows = [(rank, *pair) for rank, pair in enumerate(cooccurrence.top_pairs(_docs(spark, folder), k), 1)]
    return spark.createDataFrame(rows, "rank int, word_a string, word_b string, n_docs long")


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words that set each delivered file apart from the others."""
    return keywords.top_keywords(S.load_documents(S.read_table(spark, folder, "doc_lines")), k)


def rebalance_documents(spark: SparkSession, folder: str, K: int = 16, out: str | None = None) -> DataFrame:
    """Every document's words and its part, so that K parts hold nearly equal numbers of words.

    Writes the documents, texts included, to the table ``documents`` in ``out``, a folder for each part. By default ``out`` is
    a new folder in shared storage; it must not hold that table yet.
    """
    K = C.check_positive("K", K)
    docs = S.load_documents(S.read_table(spark, folder, "doc_lines"))
    parts = PT.balanced_parts(docs.select("doc_id", F.size(words_of("text")).cast("long").alias("n_words")), K, "n_words", "doc_id")
    table = f"{out or new_folder(spark, 'rebalance_documents')}/documents"
    PT.rebalance(docs.join(parts, "doc_id"), K, "part").write.partitionBy("part").parquet(table)
    return spark.read.schema("doc_id long, n_words long, part int").parquet(table)


# ------------------------------------------------------------ DuckDB statements
# DuckDB statements over the raw tables, registered as views by name.

DOCUMENTS_SQL = """
WITH docs AS (SELECT line_id AS doc_id, file_name, line_no, text, loaded_at FROM doc_lines
              QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                                         ORDER BY loaded_at, line_id) = 1),
tokens AS (SELECT doc_id, unnest(list_filter(string_split_regex(coalesce(text, ''), '[ \\r\\n]+'),
                                             lambda w: w <> '')) AS word FROM docs)
"""

LOAD_DOCUMENTS_SQL = DOCUMENTS_SQL + "SELECT * FROM docs"

WORD_COUNT_SQL = DOCUMENTS_SQL + "SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word"

DOC_TERM_COUNTS_SQL = DOCUMENTS_SQL + (
    "SELECT doc_id, word, count(*)::BIGINT AS n FROM tokens GROUP BY doc_id, word")

DISTINCT_WORDS_SQL = DOCUMENTS_SQL + "SELECT count(DISTINCT word)::BIGINT AS n FROM tokens"

AVG_WORD_LENGTH_SQL = DOCUMENTS_SQL + """
SELECT avg(length(word))::DOUBLE AS avg_len, floor(avg(length(word)))::BIGINT AS avg_len_floor
FROM (SELECT DISTINCT word FROM tokens)"""

TOP_WORDS_SQL = DOCUMENTS_SQL + """
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 20"""

WORD_COOCCURRENCE_TOP_SQL = DOCUMENTS_SQL + """,
present AS (SELECT DISTINCT doc_id, word FROM tokens),
pairs AS (SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS n_docs
          FROM present a JOIN present b ON a.doc_id = b.doc_id AND a.word < b.word GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n_docs DESC, word_a, word_b)::INTEGER AS rank, word_a, word_b, n_docs
FROM pairs QUALIFY rank <= 20"""

FILE_KEYWORDS_SQL = DOCUMENTS_SQL + """,
counts AS (SELECT file_name, word, count(*)::BIGINT AS n FROM tokens JOIN docs USING (doc_id) GROUP BY ALL),
spread AS (SELECT word, count(*)::BIGINT AS n_files, (SELECT count(DISTINCT file_name) FROM docs) AS files FROM counts GROUP BY word),
scored AS (SELECT file_name, word, n, n_files, round(n * ln(files / n_files), 6) AS score FROM counts JOIN spread USING (word) WHERE n_files < files)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INTEGER AS rank, word, n, n_files, score
FROM scored QUALIFY rank <= 10"""

REBALANCE_DOCUMENTS_SQL = DOCUMENTS_SQL + """,
sizes AS (SELECT docs.doc_id, count(word)::BIGINT AS n_words FROM docs LEFT JOIN tokens ON tokens.doc_id = docs.doc_id GROUP BY docs.doc_id)
SELECT doc_id, n_words, ((row_number() OVER (ORDER BY n_words DESC, doc_id) - 1) % 16)::INTEGER AS part FROM sizes"""

TOKENIZE_DOCUMENTS_SQL = """
WITH docs AS (SELECT line_id AS doc_id, text FROM doc_lines
              QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                                         ORDER BY loaded_at, line_id) = 1),
pieces AS (SELECT doc_id, list_filter(string_split_regex(coalesce(text, ''), '[ \\r\\n]+'),
                                      lambda w: w <> '') AS ws FROM docs)
SELECT doc_id, (i - 1)::INTEGER AS pos, ws[i] AS word
FROM pieces, range(1, len(ws) + 1) r(i)"""

TOKENIZE_SINGLE_SPACES_SQL = """
WITH docs AS (SELECT line_id AS doc_id, text FROM doc_lines
              QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                                         ORDER BY loaded_at, line_id) = 1),
pieces AS (SELECT doc_id, CASE WHEN text = '' THEN ['']
                               WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(text, ' '), ' ') END AS ws
           FROM docs WHERE text IS NOT NULL)
SELECT doc_id, (i - 1)::INTEGER AS pos, ws[i] AS word
FROM pieces, range(1, len(ws) + 1) r(i)"""

DOCUMENT_STATS_SQL = """
WITH docs AS (SELECT text FROM doc_lines
              QUALIFY row_number() OVER (PARTITION BY file_name, line_no
                                         ORDER BY loaded_at, line_id) = 1),
counted AS (SELECT len(list_filter(string_split_regex(coalesce(text, ''), '[ \\r\\n]+'),
                                   lambda w: w <> '')) AS nw FROM docs)
SELECT (SELECT count(*) FROM doc_lines)::BIGINT AS n_lines, count(*)::BIGINT AS n_documents,
       count(*) FILTER (WHERE nw = 0)::BIGINT AS n_empty, sum(nw)::BIGINT AS n_words
FROM counted"""

WORD_COUNT_REPORT_SQL = DOCUMENTS_SQL + """,
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT (SELECT count(*) FROM docs)::BIGINT AS n_documents,
       coalesce(sum(n), 0)::BIGINT AS n_words, count(*)::BIGINT AS distinct_words,
       avg(length(word))::DOUBLE AS avg_len, floor(avg(length(word)))::BIGINT AS avg_len_floor
FROM counts"""

WORD_COUNT_SALTED_SQL = WORD_COUNT_SQL
WORD_COUNT_PARTITIONED_SQL = WORD_COUNT_SQL
