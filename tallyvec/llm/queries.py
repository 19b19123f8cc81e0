"""The operators over the shared tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvec.llm.language import fit_languages, identify_language
from tallyvec.llm.mixing import mix_documents
from tallyvec.llm.nearest import nearest_vectors
from tallyvec.llm.neighbours import link_vectors
from tallyvec.llm.packing import pack_documents
from tallyvec.llm.personal_data import FORMS, find_personal_data, spelled
from tallyvec.llm.phrases import collocations
from tallyvec.llm.repeats import remove_repeats
from tallyvec.llm.token_counts import count_tokens
from tallyvec.llm.winnowing import fingerprint_documents


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row per piece."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_file("word_bpe_49k.json")).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowing fingerprints of every document and of an edited version of it."""
    return fingerprint_documents(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    model = fit_languages(documents.where(~F.col("held_out")))
    return identify_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


#: Sources and languages are evened out somewhat, topics keep their shares.
MIXTURE = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: The share of all tokens that the mixture keeps.
MIXTURE_BUDGET = 2 / 3


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability for the target mixture, and whether it is drawn."""
    return mix_documents(table(spark, folder, "documents"), MIXTURE, budget=MIXTURE_BUDGET).drop("text", "n_chars")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = (F.size(F.filter(kinds, lambda k: k == F.lit(i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(FORMS))
    return found.select("doc_id", *counts, F.sha2(spelled(F.col("known")), 256).alias("base_sha256"),
                        spelled(F.col("found")).alias("spans"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of the embeddings."""
    return link_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    found = remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    return collocations(table(spark, folder, "documents"))
