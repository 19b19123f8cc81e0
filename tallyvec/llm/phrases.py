"""Phrases whose words occur together far more often than chance, from a weighted graph of word runs.

From each word of a text starts an edge: the run of up to five words to the end of its piece.
Edges are weighted by how often they occur, and the count of a shorter phrase follows from
the graph: the weights of all edges that go on from it, plus those that end with it because
the piece does. Only edges whose neighbouring words are frequent pairs can belong to a
frequent phrase, so a first pass over the texts counts words and pairs, and the graph holds
no others. Where all occurrences of a phrase go on, or begin, with the same word, the graph
has no fork there, and the phrase is merged into the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvec.llm.batches import slices, texts_of
from tallyvec.llm.near_duplicates import MIX, mixed
from tallyvec.llm.repeats import range_hashes, running
from tallyvec.llm.winnowing import Powers

LONGEST = 5
#: A filter has a cell of 64 bits for each of so many leading bits' values of a hash: 16 MB, however large the corpus.
CELL_BITS = 21
#: Bits that are set for each hash.
BITS = 4
#: Bytes of text that a task works on at once; longer texts come alone.
SLICE = 1 << 19
#: The best of a language are first sought in so many parts of its phrases.
PARTS = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: 0 for the bytes of words, 1 between words, 2 between pieces.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2


class Words(NamedTuple):
    """The words of many texts: where each stands, its text, its hash, and whether the next one is in the same piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    joined: np.ndarray


def words_of(texts: pa.Array, powers: Powers) -> Words:
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(values or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    kind = KIND[data]
    inside, first = kind == 0, np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (first[1:] | ~np.append(inside[1:], False))) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    pieces = np.cumsum(kind == 2, dtype=np.int64)[start] + text
    return Words(data, start, end, text, range_hashes(running(data, powers), start, end, powers),
                 np.append(pieces[1:] == pieces[:-1], False)[:len(start)])


def later(values: np.ndarray, by: int) -> np.ndarray:
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


def runs_of(words: Words, languages: np.ndarray, joined: np.ndarray, longest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For 0 to ``longest`` words: the hash of the run from each word on, and whether there are as many."""
    hashes, there = [languages[words.text]], [np.ones(len(words.hash), bool)]
    for n in range(longest):
        hashes.append(mixed(hashes[-1] * MIX + later(words.hash, n)))
        there.append(there[-1] & later(joined, n - 1) if n else there[-1])
    return hashes, there


def found_in(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return cells[hashes >> np.uint64(64 - CELL_BITS)] & bits == bits


def filter_of(hashes: DataFrame) -> np.ndarray:
    """Cells in which ``found_in`` finds every value of the only column of ``hashes``, and few others."""
    hashes = hashes.toDF("x")
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(x, {6 * i}) & 63 as int))" for i in range(BITS)))
    found = hashes.groupBy(F.shiftrightunsigned("x", 64 - CELL_BITS).alias("cell")).agg(F.bit_or(bits).alias("bits")).toArrow()
    cells = np.zeros(1 << CELL_BITS, np.uint64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return cells


def parts_of(batches: Iterator[pa.RecordBatch], powers: Powers) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            yield part, words_of(texts_of(part["text"]), powers), part["language"].to_numpy().view(np.uint64)


def text_ids(part: pa.RecordBatch, words: Words) -> np.ndarray:
    return part["text_id"].to_numpy().view(np.uint64)[words.text]


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each pair of neighbours occurs, how many words each language has, and a text that has them."""
    for part, words, languages in parts_of(batches, Powers()):
        hashes, there = runs_of(words, languages, words.joined, 2)
        found, first, n = np.unique(np.concatenate([h[t] for h, t in zip(hashes, there)]), return_index=True, return_counts=True)
        texts = text_ids(part, words)
        texts = np.concatenate([texts[t] for t in there])[first]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(texts.view(np.int64))],
                                         names=["run", "n", "text_id"])


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(run, n, text_id) of all runs of up to five words that occur ``least`` times, and of no words for each language.

    text_id is one of the texts that have the run.
    """
    sent = docs.sparkSession.sparkContext.broadcast

    def often(runs: DataFrame) -> DataFrame:
        return runs.groupBy("run").agg(F.sum("n").alias("n"), F.min("text_id").alias("text_id")).where(F.col("n") >= least)

    short = often(docs.mapInArrow(count_pairs, "run long, n long, text_id long")).checkpoint()
    pairs = sent(filter_of(short.select("run")))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each longest run of three words or more, as the hashes of its first three, four and five words."""
        for part, words, languages in parts_of(batches, Powers()):
            hashes, _ = runs_of(words, languages, words.joined, LONGEST)
            _, there = runs_of(words, languages, words.joined & found_in(hashes[2], pairs.value), LONGEST)
            whole = np.select(there[:2:-1], hashes[:2:-1], np.uint64(0))
            at = np.flatnonzero(there[3])
            _, first, n = np.unique(whole[at], return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(hashes[i][at].view(np.int64), mask=~there[i][at]) for i in range(3, LONGEST + 1)), pa.array(n.astype(np.int64)),
                 pa.array(text_ids(part, words)[at].view(np.int64))], names=["three", "four", "five", "n", "text_id"])

    flow = docs.mapInArrow(edges, "three long, four long, five long, n long, text_id long")
    longer = often(flow.select(F.explode(F.array("three", "four", "five")).alias("run"), "n", "text_id").where("run is not null"))
    counts = short.unionByName(longer).checkpoint()
    pairs.unpersist()
    return counts


def spelled_phrases(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(run, lang, words, phrase, cuts) of the phrases in ``counts``, and of few others.

    words is the hash under which the language's words are counted; cuts has the hashes of the first words and the rest.
    Each phrase is read from the text that ``counts`` names, not from all that have it.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(counts.select(F.col("run").bitwiseXOR(F.col("text_id")))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for part, words, languages in parts_of(batches, Powers()):
            hashes, there = runs_of(words, languages, words.joined, LONGEST)
            data, rows, texts = words.data.tobytes(), [], text_ids(part, words)
            for n in range(2, LONGEST + 1):
                at = np.flatnonzero(there[n] & found_in(hashes[n] ^ texts, wanted.value))
                new, first = np.unique(hashes[n][at], return_index=True)
                fresh = ~np.isin(new, seen, assume_unique=True)
                seen = np.concatenate([seen, new[fresh]])
                for i in at[first[fresh]].tolist():
                    phrase = b" ".join(data[words.start[j]:words.end[j]] for j in range(i, i + n)).decode()
                    cuts = [{"first": int(hashes[k][i].view(np.int64)), "rest": int(hashes[n - k][i + k].view(np.int64))} for k in range(1, n)]
                    text = int(words.text[i])
                    rows.append({"run": int(hashes[n][i].view(np.int64)), "lang": part["lang"][text].as_py(),
                                 "words": part["language"][text].as_py(), "phrase": phrase, "cuts": cuts})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("run", pa.int64()), ("lang", pa.string()), ("words", pa.int64()), ("phrase", pa.string()),
                ("cuts", pa.list_(pa.struct([("first", pa.int64()), ("rest", pa.int64())])))]))

    schema = "run long, lang string, words long, phrase string, cuts array<struct<first: long, rest: long>>"
    spelled = docs.mapInArrow(spell, schema).groupBy("run").agg(F.min(F.struct("lang", "words", "phrase", "cuts")).alias("p"))
    spelled = spelled.join(counts.drop("text_id"), "run").select("run", "p.*", F.col("n").alias("a")).checkpoint()
    wanted.unpersist()
    return spelled


def collocations(df: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two to five words.

    A-Z are lower-cased. Pieces end at . , ; : ! ? and line ends, words at spaces and tabs. a is how often
    the phrase occurs, at least ``least`` times, and n how many words the language has. Cut in two,
    a phrase has a score of 1000 * a * n / (l * r), rounded down, where l and r count its first part and its
    rest; the cut with the lowest score counts, the earliest among equals. A phrase that occurs only within
    one longer phrase of up to five words is left out. Ties go to the more frequent, then the smaller phrase in byte order.

    Null texts count as empty, null languages as 'und'. Every row is a text of its own, repeated
    ones too. An empty table gives an empty result. Other columns are not read.

    Words are told apart by 64-bit hashes.
    """
    docs = df.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    docs = docs.withColumn("language", F.xxhash64("lang")).withColumn("text_id", F.xxhash64("text"))
    counts = frequent_phrases(docs, least)
    phrases = spelled_phrases(docs, counts)

    shorter = F.explode(F.array(F.element_at("cuts", -1)["first"], F.element_at("cuts", 1)["rest"]))
    longer = phrases.select(shorter.alias("run"), F.col("a").alias("within")).groupBy("run").agg(F.max("within").alias("within"))
    phrases = phrases.join(longer, "run", "left").where("within is null or within < a")

    cuts = phrases.select("run", "lang", "words", "phrase", "a", F.posexplode("cuts").alias("k", "cut")).select("*", "cut.first", "cut.rest")
    for part, n in (("first", "l"), ("rest", "r"), ("words", "n")):
        cuts = cuts.join(counts.select(F.col("run").alias(part), F.col("n").alias(n)), part)
    whole = {c: f"cast({c} as decimal(19, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {whole['a']} * {whole['n']}) div ({whole['l']} * {whole['r']})")
    scored = (cuts.withColumn("score", score).groupBy("run", "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("run", "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    for by in (["lang", F.pmod("run", F.lit(PARTS))], ["lang"]):
        best = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
