"""The stages of the corpus pipeline over odd rows, and the whole pipeline over small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

ENGLISH = "the river runs through the old town and the people walk along it every evening with their friends"
GERMAN = "der alte Mann geht jeden Abend durch die kleine Stadt und trifft seine Freunde an dem ruhigen Fluss"
#: Further columns carry names that the operators use themselves.
FIELDS = ("doc_id long, text string, lang string, source string, n_chars long, score string, known string, found string, "
          "topic string, probability string, sampled string, row string, _row string, lang_pred string")


@pytest.fixture(scope="module")
def docs(spark):
    def row(key, text, lang, source):
        return (key, text, lang, source, len(text or ""), *(f"{name} {key}" for name in "score known found topic probability sampled row _row lang_pred".split()))

    # the address is made up for the test
    rows = [row(1, ENGLISH, "en", "web"), row(2, GERMAN, "de", "web"), row(2, GERMAN, "de", "web"), row(3, ENGLISH, "en", None),
            row(4, f"write to someone@example.org about it, {ENGLISH[20:]}", None, "mail"), row(5, None, "en", "web"),
            row(6, "", "de", None), row(7, "12 34", None, None), row(None, f"und {GERMAN[30:]}", "de", "web"),
            row(8, " ".join(f"{ENGLISH} number{i}" for i in range(3_000)), "en", "web")]
    return spark.createDataFrame(rows, FIELDS)


def kept(stage, spark, docs):
    out = stage(spark, docs, "")
    assert out.dtypes == docs.dtypes
    rows = out.collect()
    # columns that no stage works on stay with their document
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in docs.columns[5:])
    return rows


def ids(rows):
    return sorted(str(r.doc_id) for r in rows)


def test_stages_on_odd_rows(spark, docs):
    assert ids(kept(pipeline.keep_known_languages, spark, docs)) == sorted("1 2 2 3 4 8 None".split())
    assert ids(kept(pipeline.keep_one_of_each_group, spark, docs)) == sorted("1 2 4 5 7 8 None".split())
    redacted = kept(pipeline.redact_personal_data, spark, docs)
    assert len(redacted) == docs.count()
    texts = {r.doc_id: r.text for r in redacted}
    assert texts[4] == f"write to <EMAIL> about it, {ENGLISH[20:]}" and texts[1] == ENGLISH and texts[5] is None
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in redacted)
    assert set(ids(kept(pipeline.sample_mixture, spark, docs))) <= set(ids(docs.collect()))


def test_stages_on_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES[:-1]:
        assert kept(stage, spark, docs.limit(0)) == []
    assert pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_pipeline_packs_what_the_stages_leave(spark, odd):
    packed = pipeline.run(spark, odd).toPandas()
    every = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").distinct().count()
    assert 0 < packed["doc_id"].nunique() <= every
    filled = packed.groupby("sequence_id").agg({"length": "sum", "offset": "max"})
    assert filled["length"].max() <= 2048
