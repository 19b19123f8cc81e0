"""Property tests: Spark parsing and tokenizing against plain-Python statements of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyvec.operators import words as W
from tallyvec.sources import landing as S

# made-up line fragments mixing separators, signs, digits, accents and line breaks
ALPHABET = [" ", "  ", "1", "07", "-", "+", "\t", "é", "é", "\r", "\n", ".", "e", ",", "x",
            "9999999999999999999", " ", "\U0001F600", "Cobalt"]


def java_split(text: str, sep: str) -> list[str]:
    """String.split(sep) with a literal one-character separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def record_of(line):
    if line is None:
        return ("null", None, None)
    fields = java_split(line, " ")
    if len(fields) < 2:
        return ("missing_class", None, None)
    if not re.fullmatch(r"[+-]?[0-9]+", fields[0]) or not -2**63 <= int(fields[0]) < 2**63:
        return ("bad_id", None, None)
    return (None, int(fields[0]), fields[1])


NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def point_of(line, dim):
    if line is None:
        return ("empty", None)
    raw = java_split(line, ",") if line != "" else []
    if not raw or all(f == "" for f in raw):
        return ("empty", None)
    values = []
    for f in raw:
        f = f.strip(" \t\n\r\x0b\x0c")
        if not NUMBER.fullmatch(f) or not math.isfinite(float(f)):
            return ("bad_number", None)
        values.append(float(f))
    if len(values) != dim:
        return ("wrong_dimension", None)
    return (None, values)


lines = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(ALPHABET), max_size=8).map("".join)),
                 min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(lines)
def test_record_lines_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "entry_id long, line string")
    got = {r["entry_id"]: (r["reason"], r["record_id"], r["label"])
           for r in S.parse_record_lines(df).collect()}
    assert got == {i: record_of(v) for i, v in enumerate(batch)}


point_parts = st.lists(st.sampled_from(["1", "-2.5", "3e2", " 4 ", "", ",", "NaN", "1e999", ".5",
                                        "7.", "x", ";", "+0"]), max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), point_parts.map(",".join)), min_size=1, max_size=60))
def test_point_lines_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, "grid2", v) for i, v in enumerate(batch)],
                               "point_line_id long, dataset string, line string")
    got = {r["point_line_id"]: (r["reason"], r["v"]) for r in S.parse_point_lines(df).collect()}
    assert got == {i: point_of(v, 2) for i, v in enumerate(batch)}


@settings(max_examples=15, deadline=None)
@given(lines)
def test_tokenizers_follow_the_rules(spark, batch):
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "doc_id long, text string")
    words, pieces = {}, {}
    for r in W.tokenize(docs).collect():
        words.setdefault(r["doc_id"], []).append((r["pos"], r["word"]))
    for r in W.tokenize(docs, keep_empty=True).collect():
        pieces.setdefault(r["doc_id"], []).append((r["pos"], r["word"]))
    for i, text in enumerate(batch):
        want = [w for w in re.split("[ \r\n]+", text or "") if w]
        assert [w for _, w in sorted(words.get(i, []))] == want
        want_pieces = [] if text is None else java_split(text, " ")
        assert [w for _, w in sorted(pieces.get(i, []))] == want_pieces
