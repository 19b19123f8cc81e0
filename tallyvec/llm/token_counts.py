"""Exact token counts of whole texts, mostly without running the tokenizer's merges.

A byte-pair tokenizer with word ends first splits a text into pre-tokens and then
merges the characters of each. Many pre-tokens end up as one token. Which ones is
a property of the vocabulary alone, so it is proved once: every vocabulary entry
that ends a word is merged alone, and those that come back whole are kept. A
pre-token among them counts as one; only the others are merged.

Such a tokenizer drops white space, and no pre-token reaches across it. A text's
count is therefore the sum over its words, and each distinct word of a batch is
looked at once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyvec.llm.batches import slices, texts_of

WORD_END = "</w>"
REMEMBERED_WORDS = 400_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens that the merges turn into exactly one token."""
    endings = (entry.removesuffix(WORD_END) for entry in tokenizer.get_vocab(with_added_tokens=False)
               if entry.endswith(WORD_END))
    return frozenset(x for x in endings if x and len(tokenizer.model.tokenize(x)) == 1)


class WordCounter:
    """Token counts of words without white space; remembers a bounded number of them."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole, self.known = tokenizer, whole, {}

    def count(self, word: str) -> int:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return sum(1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece)) for piece, _ in pieces)

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        found = np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            n = self.known.get(word)
            if n is None:
                n = self.known[word] = self.count(word)
            found[i] = n
        return found


def count_texts(texts: pa.Array, counter: WordCounter, specials: list[str]) -> np.ndarray:
    """Tokens of each text; texts that hold a special token's string go through the library whole."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    per_word = counter.counts(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    sums = np.concatenate([[0], np.cumsum(per_word)])
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    out = np.diff(sums[np.concatenate([[0], ends])])
    for special in specials:
        for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
            out[i] = len(counter.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids)
    return out


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit (n_tokens > limit) to every row.

    tokenizer_file: a byte-pair tokenizer with word ends that drops white space, in
    the JSON format of the tokenizers library, readable on every executor. Counts
    are the library's own, without special tokens at the ends, for whole texts. Null
    and empty texts have no bytes and no tokens. Repeated rows are counted each for
    itself. Columns of ``df`` with the names of the added ones are replaced.
    """
    added = [("n_bytes", "long"), ("n_tokens", "long"), ("over_limit", "boolean")]
    kept = df.drop(*(name for name, _ in added))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    whole = df.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))
    specials = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(Tokenizer.from_file(tokenizer_file), whole.value)
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part[text])
                tokens = count_texts(texts, counter, specials)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                    names=[*part.schema.names, *(name for name, _ in added)])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(kernel, f"{fields}, " + ", ".join(f"{n} {t}" for n, t in added))
