"""Token counts and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyvec.llm.packing import complete_bins, pack_documents
from tallyvec.llm.token_counts import WordCounter, count_texts, count_tokens, whole_tokens
from tallyvec.llm.token_pieces import TextEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = st.lists(st.one_of(st.text(max_size=40), st.text("ab'sSΣς é9½.<|>\n\t ́", max_size=40)), min_size=1, max_size=20)
# made-up rows: empty, null, very long, special strings, repeated
ROWS = [(1, "a b"), (2, ""), (3, None), (4, "word " * 5000), (5, "x<|endoftext|>y"), (5, "x<|endoftext|>y"), (None, "a  b\n c ")]


@pytest.fixture(scope="module")
def counter():
    tokenizer = Tokenizer.from_file(WORDS)
    return WordCounter(tokenizer, whole_tokens(tokenizer))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(BYTES)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_counts_are_the_librarys(counter, texts):
    got = count_texts(pa.array(texts, pa.large_string()), counter, ["<|startoftext|>", "<|endoftext|>"])
    assert got.tolist() == [len(counter.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_ids_are_the_librarys(encoder, texts):
    for text in texts:
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_count_rows(spark):
    df = spark.createDataFrame([(*r, 7) for r in ROWS], "id int, text string, n_tokens int")
    got = {(r.id, r.text): r for r in count_tokens(df, WORDS).collect()}
    assert got[4, ROWS[3][1]].n_tokens == 5000 and got[4, ROWS[3][1]].over_limit
    assert (got[3, None].n_bytes, got[3, None].n_tokens, got[2, ""].n_tokens) == (0, 0, 0)
    assert count_tokens(df, WORDS).count() == len(ROWS)
    assert count_tokens(df.limit(0), WORDS).count() == 0


def test_packing_round_trip(spark):
    df = spark.createDataFrame([(*r, 7) for r in ROWS], "id int, text string, piece int")
    rows = pack_documents(df, BYTES, key="id").collect()
    encoder = Tokenizer.from_file(BYTES)
    by_id: dict = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    ids = np.array([*encoder.encode(ROWS[3][1], add_special_tokens=False).ids, 0], "<u4")
    pieces = sorted(by_id[4], key=lambda r: r.piece)
    assert sum(r.length for r in pieces) == len(ids) and all(r.length == 2048 for r in pieces[1:])
    assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    assert len(by_id[5]) == 2 and by_id[2][0].length == by_id[3][0].length == 1
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) == -(-sum(r.length for r in rows) // 2048)
    assert pack_documents(df.limit(0), BYTES, key="id").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_bins_hold_all_pieces(lengths):
    counts = np.bincount(lengths, minlength=21)
    packing = complete_bins(counts, 20)
    held = np.zeros(21, int)
    for filling, times in packing:
        assert sum(filling) <= 20
        np.add.at(held, list(filling), times)
    assert (held == counts).all()
    first_fit: list[int] = []
    for x in sorted(lengths, reverse=True):
        room = next((i for i, used in enumerate(first_fit) if used + x <= 20), None)
        if room is None:
            first_fit.append(x)
        else:
            first_fit[room] += x
    assert sum(t for _, t in packing) <= len(first_fit)


@pytest.mark.parametrize("text", [" " * 1_000_000, "x" + "\n" * 300_000 + "y"])
def test_long_runs_of_white_space(encoder, text):
    assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
