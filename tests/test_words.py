"""Distinct words of documents, with ids that are unique, shared or missing."""

from __future__ import annotations

from tallyvec.operators.words import count_doc_terms


def test_doc_terms(spark):
    rows = [(1, "a b a"), (2, None), (3, "a c"), (3, "a d"), (3, "a d"), (None, "x"), (None, "x y"), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert count_doc_terms(docs).first().n_doc_terms == 2 + 3 + 2
    assert count_doc_terms(docs.limit(0)).first().n_doc_terms == 0
