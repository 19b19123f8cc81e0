"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns what it leaves of ``docs``; all but the
last return the columns of ``docs``. Further columns may have any name. An empty table
gives an empty one, and rows with nulls are treated as the stage says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyvec.llm.language import UNKNOWN, fit_languages, identify_language
from tallyvec.llm.mixing import mix_documents
from tallyvec.llm.near_duplicates import drop_near_duplicates
from tallyvec.llm.packing import pack_documents
from tallyvec.llm.personal_data import find_personal_data, redacted
from tallyvec.llm.queries import MIXTURE, MIXTURE_BUDGET
from tallyvec.session import new_folder

#: Below this probability a text is in none of the known languages more than in the others.
LEAST_SCORE = 0.5
#: What the operators read. All other columns pass through them unseen.
READ = ["doc_id", "text", "source", "lang"]


def sealed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns outside ``READ`` in one, so that no operator's column can replace them."""
    return docs.select(*READ, F.struct(*(c for c in docs.columns if c not in READ)).alias("others"))


def opened(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """What is left of ``sealed(docs)``, with the columns of ``docs`` in their order."""
    return kept.select(*(c if c in READ else F.col("others")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those whose language stays unclear."""
    known = identify_language(sealed(docs), fit_languages(docs))
    return opened(known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; texts without words are one group."""
    return opened(drop_near_duplicates(sealed(docs)), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind; every document stays, and n_chars follows the new text."""
    text = redacted(F.col("text"), F.col("found"))
    return (opened(find_personal_data(sealed(docs)).withColumn("text", text), docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples documents so that sources and languages are more even; null ones are groups of their own."""
    return opened(mix_documents(sealed(docs), MIXTURE, budget=MIXTURE_BUDGET).where("sampled"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``.

    Each stage but the last is written as Parquet to the storage that all executors share, and the next one
    reads that, so a lost executor costs no more than the stage that runs. The files stay, as the result is
    computed from them.
    """
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return STAGES[-1][1](spark, docs, folder)
