"""Token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tallyvec.llm.batches import slices, texts_of

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast loop can't split longer runs of white space; it takes some 600,000.
MOST_BLANKS = 100_000
LONG_BLANKS = re.compile(rf"\s{{{MOST_BLANKS}}}")
PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


class TextEncoder:
    """A byte-level tokenizer file's ids, from a merge loop that is several times as fast.

    In such a vocabulary the ids of merged tokens follow the order of the merges, so it
    can be read as a table of ranks. Texts that hold the string of a special token go
    through the tokenizer itself, which gives them that token, and so do those with very long runs of white space.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # printable bytes stand for themselves in the file, the others for the characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in self.specials}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if any(special in text for special in self.specials) or len(text) >= MOST_BLANKS and LONG_BLANKS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of the pieces: all full but the first, which holds the rest."""
    start, end = 0, len(ids) % size or min(size, len(ids))
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + size


def token_pieces(df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 size: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32.

    A document's ids are those of its whole text, then ``end_id``; a null text
    counts as empty, so every row has at least one id. Documents of up to ``size``
    ids stay whole, longer ones are cut into full pieces with the rest in the first.
    ids_crc32 is the unsigned CRC-32 of the piece's ids as little-endian 32-bit
    numbers. Repeated keys are cut row by row; other columns are not read.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, text):
                rows = []
                for i, value in enumerate(texts_of(part[text]).to_pylist()):
                    ids = np.append(encoder.ids(value), np.uint32(end_id)).astype("<u4")
                    rows += [(i, n, start, len(x), zlib.crc32(x)) for n, (start, x) in enumerate(cut(ids, size))]
                owner, piece, start, length, crc = (pa.array(x) for x in np.array(rows, np.int64).T)
                yield pa.RecordBatch.from_arrays([part[key].take(owner), piece.cast(pa.int32()), start, length, crc],
                                                 names=[key, "piece", "start", "length", "ids_crc32"])

    return df.select(key, text).mapInArrow(kernel, f"`{key}` {df.schema[key].dataType.simpleString()}, {PIECE_FIELDS}")
