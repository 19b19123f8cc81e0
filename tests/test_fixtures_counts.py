"""Small hand-built inputs for the counting operators, with their edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyvec.operators import counting as C
from tallyvec.operators import words as W
from tallyvec.sources import landing as S

LINES = ["0 rock", "1 jazz", "2 rock", "3 folk", "3 jazz", "-4 pop extra"]


def _records(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "entry_id long, line string")
    parsed = S.parse_record_lines(df)
    return parsed.where(F.col("reason").isNull()).select("entry_id", "record_id", "label")


def _as_dict(df, key="label", n="n"):
    return {r[key]: r[n] for r in df.collect()}


def test_classes_every_strategy(spark):
    recs = _records(spark, LINES)
    want = {"folk": 1, "jazz": 2, "pop": 1, "rock": 2}
    for strategy in C.STRATEGIES:
        for K in (1, 2, 3, 7):
            assert _as_dict(C.class_count(recs, strategy, K)) == want, (strategy, K)


def test_top_and_most_frequent(spark):
    counts = C.class_count(_records(spark, LINES))
    assert [tuple(r) for r in C.top_key(counts).collect()] == [("jazz", 2)]
    assert sorted(tuple(r) for r in C.most_frequent(counts).collect()) == [("jazz", 2), ("rock", 2)]
    assert C.max_frequency(counts).collect()[0]["n"] == 2
    ranked = [tuple(r) for r in C.sorted_counts(counts).orderBy("rank").collect()]
    assert ranked == [(1, "folk", 1), (2, "jazz", 2), (3, "pop", 1), (4, "rock", 2)]


def test_buckets_are_non_negative(spark):
    recs = _records(spark, LINES)
    got = [r["bucket"] for r in C.bucket_records(recs, 3).orderBy("entry_id").collect()]
    assert got == [0, 1, 2, 0, 0, 2]
    assert C.bucket_records(spark.createDataFrame([(-5,)], "record_id long"), 4).collect()[0]["bucket"] == 3


def test_empty_input(spark):
    recs = _records(spark, ["x rock", "5", ""])
    counts = C.class_count(recs)
    assert C.top_key(counts).count() == 0
    assert C.most_frequent(counts).count() == 0
    assert C.max_frequency(counts).collect()[0]["n"] is None
    sizes = C.partition_sizes(recs, "entry_id", 4)
    assert sorted(tuple(r) for r in sizes.collect()) == [(0, 0), (1, 0), (2, 0), (3, 0)]
    assert tuple(C.max_partition(sizes).collect()[0]) == (0, 0)


def test_reject_reasons(spark):
    # made-up record lines covering each rejection reason
    lines = [None, "", "12", "12\tjazz", " 12 jazz", "x12 jazz", "12.0 jazz",
             "99999999999999999999 jazz", "12  jazz", "+007 jazz ", "-9223372036854775808 min"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "entry_id long, line string")
    got = {r["entry_id"]: (r["reason"], r["record_id"], r["label"])
           for r in S.parse_record_lines(df).collect()}
    assert [got[i][0] for i in range(8)] == ["null", "missing_class", "missing_class",
                                             "missing_class", "bad_id", "bad_id", "bad_id", "bad_id"]
    assert got[8] == (None, 12, "")
    assert got[9] == (None, 7, "jazz")
    assert got[10] == (None, -9223372036854775808, "min")


def test_partition_sizes_sum_and_reject_k(spark):
    recs = _records(spark, LINES)
    sizes = C.partition_sizes(recs, "entry_id", 5)
    assert sum(r["n"] for r in sizes.collect()) == 6
    assert sizes.count() == 5
    with pytest.raises(ValueError):
        C.partition_sizes(recs, "entry_id", 0)
    with pytest.raises(ValueError):
        C.class_count(recs, "bucketed", 0)


DOCS = ["to be or not to be", "be  quick", "", "Be "]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_word_fixture(spark):
    docs = _docs(spark, DOCS)
    want = {"be": 3, "to": 2, "or": 1, "not": 1, "quick": 1, "Be": 1}
    for strategy in W.WORD_STRATEGIES:
        for K in (1, 3):
            assert _as_dict(W.word_count(docs, strategy, K), "word") == want
    row = W.avg_word_length(docs).collect()[0]
    assert row["avg_len"] == pytest.approx(16 / 6) and row["avg_len_floor"] == 2
    assert W.distinct_words(docs).collect()[0]["n"] == 6


def test_reference_tokenizer_keeps_empty_pieces(spark):
    docs = _docs(spark, DOCS + ["   ", None, " a\tb\r"])
    got = {}
    for r in W.tokenize(docs, keep_empty=True).collect():
        got.setdefault(r["doc_id"], []).append((r["pos"], r["word"]))
    assert [w for _, w in sorted(got[1])] == ["be", "", "quick"]
    assert [w for _, w in sorted(got[2])] == [""]
    assert [w for _, w in sorted(got[3])] == ["Be"]
    assert 4 not in got and 5 not in got
    assert [w for _, w in sorted(got[6])] == ["", "a\tb\r"]


def test_words_split_on_line_breaks_only(spark):
    # tabs and no-break spaces stay inside words; CR and LF split
    docs = _docs(spark, ["a\tb c\rd\ne f", "\U0001F600 café"])
    words = sorted(r["word"] for r in W.tokenize(docs).collect())
    assert words == sorted(["a\tb", "c", "d", "e f", "\U0001F600", "café"])
    stats = W.vocabulary_stats(W.word_count(docs)).collect()[0]
    assert stats["avg_len"] == pytest.approx((3 + 1 + 1 + 3 + 1 + 5) / 6)


def test_salt_buckets_in_range_and_stable(spark):
    terms = W.doc_term_counts(_docs(spark, DOCS * 5))
    a = {(r["doc_id"], r["word"]): r["bucket"] for r in W.salt_terms(terms, 4, 7).collect()}
    b = {(r["doc_id"], r["word"]): r["bucket"] for r in W.salt_terms(terms.repartition(3), 4, 7).collect()}
    assert a == b and set(a.values()) <= {0, 1, 2, 3}


def test_top_words_ties(spark):
    docs = _docs(spark, ["b a c", "a b"])
    got = [tuple(r) for r in W.top_words(W.word_count(docs), 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_approx_distinct_within_bound(spark, sf001):
    docs = S.document_texts(S.read_table(spark, sf001, "doc_lines"))
    exact = W.distinct_words(docs).collect()[0]["n"]
    est = W.distinct_words_approx(docs).collect()[0]["n_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    doubled = docs.unionByName(docs).repartition(5)
    assert W.distinct_words_approx(doubled).collect()[0]["n_estimate"] == est
