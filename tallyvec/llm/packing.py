"""Packing of token pieces into as few sequences as possible.

How many sequences are needed depends only on how many pieces there are of each
length, and there are at most ``size`` lengths. The search therefore runs on that
small table of counts, whatever the number of documents, and its result, a list of
fillings and how often to use each, is dealt out to the pieces by their rank among
those of equal length.

The search is bin completion. It takes the largest length left, lists the fillings
of the room beside it that no other filling dominates, and uses the chosen one as
often as the counts allow. The first descent always takes the best fit and gives the
incumbent. Other fillings are tried depth first; a branch ends as soon as its waste
so far shows that it cannot need fewer sequences than the incumbent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvec.llm.token_pieces import token_pieces

#: A filling, as lengths from the largest down, and how often it is used.
Filling = tuple[tuple[int, ...], int]
RANKED_TOGETHER = 20_000


def fillings(counts: np.ndarray, room: int, width: int = 3) -> list[tuple[int, ...]]:
    """Up to ``width`` undominated fillings of ``room``, least waste first.

    A piece dominates all smaller ones that fit in its place, so the largest pieces go
    in until three or fewer can fill the rest, and those are chosen together. Among
    fillings of equal waste the one with the fewest and largest pieces stands.
    """
    counts, taken = counts[: room + 1].copy(), []
    while True:
        lengths = np.flatnonzero(counts[: room + 1])
        if not len(lengths) or room <= 3 * lengths[-1]:
            break
        top = int(lengths[-1])
        times = min(int(counts[top]), -(-(room - 3 * top) // top))
        taken += [top] * times
        counts[top] -= times
        room -= top * times
    if not len(lengths):
        return [tuple(taken)]
    found = {room - int(lengths[-1]): (int(lengths[-1]),)}

    def without(used: tuple[int, ...]) -> np.ndarray:
        left = counts.copy()
        np.subtract.at(left, list(used), 1)
        return left

    def pairs(room: int, first: tuple[int, ...]) -> None:
        left = without(first)
        largest = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
        a = np.flatnonzero(left[: room + 1])
        b = largest[np.minimum(room - a, a - (left[a] < 2))]
        if b.any():
            waste = np.where(b > 0, room - a - b, room + 1)
            i = len(a) - 1 - int(np.argmin(waste[::-1]))
            found.setdefault(int(waste[i]), (*first, int(a[i]), int(b[i])))

    if 0 not in found:
        pairs(room, ())
    for a in lengths[::-1][:64]:
        if 0 in found:
            break
        pairs(room - int(a), (int(a),))
    chosen = []
    for waste in sorted(found)[:width]:
        filling = found[waste]
        # where large pieces are few, more than three may fit
        while waste and (rest := np.flatnonzero(without(filling)[: waste + 1])).size:
            filling, waste = (*filling, int(rest[-1])), waste - int(rest[-1])
        chosen.append((*taken, *sorted(filling, reverse=True)))
    return sorted(set(chosen), key=lambda filling: (-sum(filling), len(filling)))


def complete_bins(counts: np.ndarray, size: int, branches: int = 5_000) -> list[Filling]:
    """Fillings that hold ``counts[length]`` pieces of each length in few sequences of ``size``.

    ``branches`` bounds the search after the first descent; the incumbent is
    returned when it runs out, or at once when no packing can be better.
    """
    total = int((counts * np.arange(len(counts))).sum())
    best, best_bins, left = [], None, branches
    stack: list[tuple[np.ndarray, list[Filling], int, int]] = [(counts.copy(), [], 0, 0)]
    while stack:
        counts, used, bins, waste = stack.pop()
        while True:
            if best_bins is not None:
                if left <= 0 or -(-(total + waste) // size) >= best_bins:
                    break
                left -= 1
            lengths = np.flatnonzero(counts)
            if not len(lengths):
                if best_bins is None or bins < best_bins:
                    best, best_bins = used, bins
                break
            top = int(lengths[-1])
            counts[top] -= 1
            options = fillings(counts, size - top)
            counts[top] += 1
            branch = []
            for filling in options:
                whole = (top, *filling)
                times = min(int(counts[x]) // whole.count(x) for x in whole)
                rest = counts.copy()
                np.subtract.at(rest, list(whole), times)
                branch.append((rest, [*used, (whole, times)], bins + times, waste + times * (size - sum(whole))))
            if len(stack) < 4 * size:
                stack += branch[:0:-1]
            counts, used, bins, waste = branch[0]
        if best_bins is not None and (left <= 0 or best_bins == -(-total // size)):
            break
    return best


def slots(packing: list[Filling], size: int) -> np.ndarray:
    """Rows of (length * 2**40 + first rank, first sequence, offset), sorted: who goes where."""
    rows, sequence, taken = [], 0, np.zeros(size + 1, np.int64)
    for filling, times in packing:
        offset = 0
        for length in filling:
            rows.append(((length << 40) + int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def ranked(pieces: DataFrame, order: list[str], groups: int) -> DataFrame:
    """Adds ``place``: the rank, from 0, among the pieces of equal length.

    Pieces of one length are ranked in ``groups`` hashed groups side by side, so that a
    frequent length does not meet in one task.
    """
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("length", "_group").count()
               .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    return (pieces.withColumn("_rank", F.row_number().over(within) - 1)
            .join(offsets, ["length", "_group"])
            .withColumn("place", F.col("_before") + F.col("_rank")).drop("_group", "_before", "_rank"))


def pack_documents(df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   size: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence_id and offset.

    Returns key, piece, start, length, ids_crc32 (see ``token_pieces``), sequence_id and
    offset. No sequence is longer than ``size``, and pieces stand in it without gaps from
    0. Only documents longer than ``size`` are cut. Null and empty texts have one id and are
    packed too; repeated keys are packed row by row; an empty table gives no rows.
    Pieces are checkpointed, so texts are encoded once and the ranks rest on fixed rows.
    """
    pieces = token_pieces(df, tokenizer_file, key, text, size).checkpoint()
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    table = slots(complete_bins(counts, size), size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (batch["length"].to_numpy() << 40) + batch["place"].to_numpy()
            row = table[np.searchsorted(table[:, 0], at, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 1] + at - row[:, 0]), pa.array(row[:, 2])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = [key, "piece", "start", "length", "ids_crc32"]
    placed = ranked(pieces, [key, "piece", "ids_crc32"], 64 + int(counts.sum()) // RANKED_TOGETHER)
    fields = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return placed.select(*columns, "place").mapInArrow(place, f"{fields}, sequence_id long, offset long")
