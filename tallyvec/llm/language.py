"""Language identification by prediction by partial matching.

For every language a context tree over bytes is counted from sample texts: how often
each byte follows the two, one or no bytes before it. A byte's probability comes
from its longest known context; where that context has never seen the byte, an escape
probability, estimated from how many different bytes it has seen, hands over to the
next shorter one. The statistics are then frozen, and every byte of a text costs minus
the logarithm of its probability. The language with the shortest code wins.

Frozen code lengths are whole numbers in a table, so a text's cost is one lookup per
byte and language, and exact in any order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvec.llm.batches import slices, texts_of

#: Code lengths are counted in these parts of a bit.
PARTS = 64
UNKNOWN = "und"


def lowered_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, end to end, and where each text begins (and the last ends)."""
    low = pc.utf8_lower(texts)
    ends = np.cumsum(pc.binary_length(low).to_numpy(), dtype=np.int64)
    return np.frombuffer("".join(low.to_pylist()).encode(), np.uint8), np.concatenate([[0], ends])


@dataclass
class LanguageModel:
    """symbols: byte to symbol (0: not in the sample); costs: by language, the two symbols before and the symbol."""

    languages: list[str]
    symbols: np.ndarray
    size: int
    costs: np.ndarray

    def places(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """For each byte, the place of its context and itself in a table of costs."""
        now = self.symbols[data]
        starts = edges[:-1][edges[:-1] < len(data)]
        one = np.concatenate([now[:1], now[:-1]])
        one[starts] = 0
        two = np.concatenate([one[:1], one[:-1]])
        two[starts] = 0
        return (two * self.size + one) * self.size + now

    def lengths(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Code length of each text (rows) in each language (columns)."""
        at = self.places(data, edges)
        sums = np.zeros((len(edges) - 1, len(self.languages)), np.int64)
        full = np.flatnonzero(np.diff(edges))
        if len(full):
            for i, costs in enumerate(self.costs):
                sums[full, i] = np.add.reduceat(costs[at], edges[:-1][full], dtype=np.int64)
        return sums


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Costs of a symbol after its two predecessors, from their counts, with escapes to shorter contexts."""
    size = counts.shape[0]
    chance = np.full(size, 1 / size)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total = seen.sum(-1, keepdims=True)
        kinds = (seen > 0).sum(-1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / whole, 1.0)
        chance = np.where(seen > 0, seen / whole, escape * chance)
    return np.minimum(np.round(-np.log2(chance) * PARTS), 32_000).astype(np.int16).ravel()


def fit_languages(df: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 400) -> LanguageModel:
    """Context trees for every language in ``lang``.

    About ``texts_per_language`` whole texts of each are used, those with the smallest
    hashes; this bounds what reaches the driver. Rows with a null text or language are left
    out. A table without labelled texts gives a model without languages.
    """
    rows = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    have = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not have:
        return LanguageModel([], np.zeros(256, np.int64), 1, np.zeros((0, 1), np.int16))
    share = F.create_map(*(F.lit(x) for lang, n in have.items() for x in (lang, min(1.0, texts_per_language / n))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6 < share[F.col("lang")]
    sample = rows.where(drawn).toArrow()
    languages = sorted(have)
    data = {}
    for name in languages:
        own = sample.filter(pc.equal(sample["lang"], name))["text"].combine_chunks()
        data[name] = lowered_bytes(texts_of(own))
    symbols = np.zeros(256, np.int64)
    used = np.unique(np.concatenate([d for d, _ in data.values()]))
    symbols[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    frame = LanguageModel(languages, symbols, size, np.zeros((0, 1), np.int16))
    costs = [code_lengths(np.bincount(frame.places(*data[x]), minlength=size ** 3).reshape(size, size, size))
             for x in languages]
    return LanguageModel(languages, symbols, size, np.stack(costs))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds lang_pred and score to every row, from its whole text alone.

    lang_pred is one of the model's languages; null texts, texts without a letter and all
    texts under a model without languages give 'und' with score 0. score is the
    probability of the language given equal chances before, between 0 and 1; ties go to
    the first language by name. Columns with these names are replaced, all others kept.
    """
    kept = [c for c in df.columns if c not in ("lang_pred", "score")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, text):
                texts = texts_of(part[text])
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                best = np.full(len(texts), len(names) - 1)
                score = np.zeros(len(texts))
                if len(names) > 1:
                    lengths = model.lengths(*lowered_bytes(texts)) / PARTS
                    best = np.where(known, lengths.argmin(1), best)
                    extra = np.minimum(lengths - lengths.min(1, keepdims=True), 1000)
                    score = np.where(known, 1 / np.exp2(-extra).sum(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), pa.array(names[best], pa.string()), pa.array(score)],
                    names=[*kept, "lang_pred", "score"])

    fields = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in kept)
    return df.select(*kept).mapInArrow(kernel, f"{fields}lang_pred string, score double")
