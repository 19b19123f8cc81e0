"""Removal of long passages that occur more than once, anywhere in the corpus.

Every string of ``LENGTH`` bytes that starts at two places is found, exactly and without
sorting the suffixes of the corpus. The smallest hash among the short grams of such a string
is its anchor. Equal strings have the same anchor at the same distance, so only strings
around equal anchors need comparing, and there are few anchors.

Successive strings with one anchor form a run. If a run's whole context occurs twice,
all its strings do. Where only the anchor is shared, as at the edge of a passage or around
an edited word, the contexts are brought together and compared string by string. An anchor
with more than ``CROWD`` contexts would fill a task, so the strings around it are dealt by
their own hashes to one task for every ``CROWD`` contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvec.llm.batches import whole_groups
from tallyvec.llm.winnowing import Powers

LENGTH, GRAM = 400, 32
CROWD = 1_000
HELD = 4_000_000  # strings that a task joins into spans at once
BYTES = np.random.RandomState(11).randint(1, 1 << 62, 256).astype(np.uint64)
LOW = np.uint64(0xFFFFFFFF)


def running(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Running sums from which the hash of any range follows."""
    up, _ = powers.upto(len(data) + 1)
    return np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * up[:-1], dtype=np.uint64)])


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, powers: Powers) -> np.ndarray:
    """64-bit hashes of the bytes from ``start`` to ``end``, the same wherever they stand."""
    x = (sums[end] - sums[start]) * powers.upto(len(sums))[1][start]
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def runs(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """(anchor hash, context hash, first string, last string) of each run of strings with one anchor."""
    sums = running(data, powers)
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM, powers)
    # positions count down, so that of equal grams the rightmost is the smallest
    keys = grams & ~LOW | LOW - at.astype(np.uint64)
    left, span = LENGTH - GRAM + 1, 1
    while span < left:
        step = min(span, left - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    last = np.append(first[1:], len(keys)) - 1
    anchor = (LOW - (keys[first] & LOW)).astype(np.int64)
    context = range_hashes(sums, first, last + LENGTH, powers)
    return grams[anchor].view(np.int64), (context ^ (anchor - first).astype(np.uint64)).view(np.int64), first, last


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        found, owner = [], []
        for row, text in zip(batch["row"].to_pylist(), batch["text"]):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.as_py() else ()
            if len(data) >= LENGTH:
                found.append(runs(data, powers))
                owner.append(np.full(len(found[-1][0]), row))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owner)), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                                             names=["row", "anchor", "context", "first", "last"])


def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(task, anchor, row, first, bytes) for every run in ``open`` of each text.

    A run dealt to several tasks gives one row for each of its strings instead, with the hash of the string in
    place of the anchor and no bytes. Equal strings have equal tasks.
    """
    powers, names = Powers(), ["task", "anchor", "row", "first", "bytes"]
    for batch in batches:
        out = []
        for row, text, wanted in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), batch["open"].to_pylist()):
            data = text.encode()
            out += [(r["anchor"], r["anchor"], row, r["first"], data[r["first"]:r["last"] + LENGTH]) for r in wanted if r["tasks"] == 1]
            crowded = [r for r in wanted if r["tasks"] > 1]
            sums = running(np.frombuffer(data, np.uint8), powers) if crowded else None
            for some in range(0, len(crowded), 1_000):
                part = crowded[some:some + 1_000]
                number = [r["last"] + 1 - r["first"] for r in part]
                anchor, tasks = (np.repeat([r[name] for r in part], number) for name in ("anchor", "tasks"))
                at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in part])
                hashes = range_hashes(sums, at, at + LENGTH, powers).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(anchor ^ hashes % tasks), pa.array(hashes), pa.array(np.full(len(at), row)), pa.array(at),
                                                  pa.nulls(len(at), pa.binary())], names=names)
            if len(out) > 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=names)


def joined(row: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """(row, start, end) of the bytes that strings cover; strings that touch or overlap give one span."""
    order = np.lexsort((first, row))
    row, first = row[order], first[order]
    begins = np.concatenate([[True], (row[1:] != row[:-1]) | (first[1:] > first[:-1] + LENGTH)])
    return pa.RecordBatch.from_arrays([pa.array(row[begins]), pa.array(first[begins]), pa.array(first[np.append(begins[1:], True)] + LENGTH)],
                                      names=["row", "start", "end"])


def equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, end) of the strings whose hash occurs twice. They come sorted by it, so a batch needs one row of the last."""
    before, held, n = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*before, batch.select(["anchor", "row", "first"])]).combine_chunks()
        hashes = rows["anchor"].to_numpy()
        same = hashes[1:] == hashes[:-1]
        hit = np.append(same, False) | np.insert(same, 0, False)
        held.append((rows["row"].to_numpy()[hit], rows["first"].to_numpy()[hit]))
        n += hit.sum()
        if n > HELD:
            yield joined(*map(np.concatenate, zip(*held)))
            held, n = [], 0
        before = rows.slice(len(rows) - 1).to_batches()
    if n:
        yield joined(*map(np.concatenate, zip(*held)))


def shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, end) of the strings that two contexts of one anchor share. Strings without bytes come last."""
    powers, bare = Powers(), []

    def contexts() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.is_valid(batch["bytes"])
            yield batch.filter(known)
            if pc.any(pc.invert(known)).as_py():
                bare.append(batch.filter(pc.invert(known)))
                return

    for rows, edges in whole_groups(contexts(), ["anchor"]):
        lengths = np.array([len(x.as_buffer()) for x in rows["bytes"]])
        starts = np.cumsum(lengths) - lengths
        group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        # groups are hashed a few at a time: this bounds the memory, not the size of a group
        part = np.searchsorted(np.cumsum(np.bincount(group, lengths)), np.arange(0, lengths.sum(), 4 << 20), "right")
        for a, b in zip(np.unique(part), [*np.unique(part)[1:], len(edges) - 1]):
            i, j = edges[a], edges[b]
            data = np.frombuffer(b"".join(rows["bytes"].slice(i, j - i).to_pylist()), np.uint8)
            number = lengths[i:j] - LENGTH + 1
            owner = np.repeat(np.arange(i, j), number)
            within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            at = starts[owner] - starts[i] + within
            hashes = range_hashes(running(data, powers), at, at + LENGTH, powers)
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            twice = np.zeros(len(hashes), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            hit = np.flatnonzero(twice)
            if len(hit):
                begins = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])])
                ends = np.append(begins[1:], True)
                first = rows["first"].to_numpy()[owner[hit]] + within[hit]
                yield pa.RecordBatch.from_arrays([pa.array(rows["row"].to_numpy()[owner[hit[begins]]]), pa.array(first[begins]),
                                                  pa.array(first[ends] + LENGTH)], names=["row", "start", "end"])
    yield from equal_neighbours(chain(bare, batches))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, kept, removed) for every row of ``df``.

    A text's UTF-8 bytes are removed where a string of 400 bytes covers them that also
    starts somewhere else, in another text or the same; strings never reach across texts.
    All copies go, the first one too. removed lists the spans taken out (start, end), kept holds the
    remaining bytes, which may end inside a character. Null texts count as empty. Rows repeated
    in full are texts of their own, so long ones lose everything. Other columns are not read.
    """
    docs = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("key", "text"))
    found = docs.select("row", "text").mapInArrow(find_runs, "row long, anchor long, context long, first long, last long").checkpoint()
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(F.struct("row", "first")).alias("one"))
    anchors = contexts.groupBy("anchor").agg(F.sum("times").alias("all"), F.count("*").alias("contexts")).where("all > 1")
    repeated = found.join(contexts.join(anchors.drop("all"), "anchor"), ["anchor", "context"]).checkpoint()
    whole = repeated.where("times > 1").select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    unsure = (repeated.where((F.col("contexts") > 1) & (F.struct("row", "first") == F.col("one"))).groupBy("row")
              .agg(F.collect_set(F.struct("anchor", "first", "last", F.ceil(F.col("contexts") / CROWD).alias("tasks"))).alias("open")))
    # all columns of docs are kept here, so that the last join reuses this shuffle of the texts
    shared = (docs.join(unsure, "row").mapInArrow(cut_contexts, "task long, anchor long, row long, first long, bytes binary")
              .repartition("task").sortWithinPartitions(F.isnull("bytes"), "anchor").mapInArrow(shared_strings, "row long, start long, end long"))
    spans = whole.unionByName(shared).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, kept, removed = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, gone = text.encode(), merged(spans)
                edges = [0, *(x for span in gone for x in span), len(data)]
                size.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in gone])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(size, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                             names=[key, "n_bytes", "kept", "removed"])

    return docs.join(spans, "row", "left").select("key", "text", "spans").mapInArrow(
        cut, f"`{key}` {df.schema[key].dataType.simpleString()}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
