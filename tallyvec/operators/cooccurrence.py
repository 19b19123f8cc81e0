"""The pairs of words that most documents share, without writing out the pairs of long documents.

A pair is in no more documents than either of its words. Pairs of the most frequent words are
counted first. Their k-th best count then tells which words can be in a better pair at all: if some
of them were left out, the count is repeated with all of those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import words_of
from .counting import check_positive

FIRST = 64
#: Pairs held before equal ones are added up.
HELD = 1 << 22


def count_pairs(words: DataFrame, chosen: list[str]) -> DataFrame:
    """(a, b, n): in how many rows of ``words`` (distinct words of a document) two of the chosen occur, by their places."""
    value_set, size = pa.array(chosen, pa.string()), len(chosen)

    def count(batches):
        keys, counts, held = [], [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)

        for batch in batches:
            lists = batch.column("words")
            code = pc.index_in(lists.flatten(), value_set=value_set)
            there = code.is_valid().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[there]
            code = code.drop_null().to_numpy().astype(np.int64)
            order = np.lexsort((code, owner))
            owner, code = owner[order], code[order]
            for shift in range(1, int(np.bincount(owner).max(initial=0))):
                same = owner[shift:] == owner[:-shift]
                found, n = np.unique(code[:-shift][same] * size + code[shift:][same], return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held > HELD:
                    found, n = added()
                    keys, counts, held = [found], [n], len(found)
                    if held > HELD // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(found // size), pa.array(found % size), pa.array(n)], names=["a", "b", "n"])
                        keys, counts, held = [], [], 0
        if keys:
            found, n = added()
            yield pa.RecordBatch.from_arrays([pa.array(found // size), pa.array(found % size), pa.array(n)], names=["a", "b", "n"])

    return words.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def top_pairs(docs: DataFrame, k: int, first: int = FIRST) -> list[tuple[str, str, int]]:
    """The k pairs of different words that occur in most documents: (smaller word, larger word, documents).

    ``docs`` has a column text. Ties go to the smaller first word, then the smaller second one, in byte order.
    """
    k = check_positive("k", k)
    words = docs.select(F.array_distinct(words_of("text")).alias("words"))
    frequency = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).checkpoint()
    size, every = first, frequency.count()
    while True:
        chosen = sorted((r.word for r in frequency.orderBy(F.col("n").desc(), "word").limit(size).collect()), key=str.encode)
        best = count_pairs(words, chosen).orderBy(F.col("n").desc(), "a", "b").limit(k).collect()
        needed = frequency.where(F.col("n") >= best[-1].n).count() if len(best) == k else min(4 * size, every)
        if needed <= len(chosen):
            return [(chosen[r.a], chosen[r.b], r.n) for r in best]
        size = needed
