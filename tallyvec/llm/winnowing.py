"""Document fingerprints by winnowing, and how alike two of them are.

Every run of ``gram`` characters is hashed with a rolling hash, and of each window of
``window`` successive hashes the smallest is kept, the rightmost one among equals,
with its position. Two texts that share ``window + gram - 1`` characters in a row
therefore share a kept hash, wherever the passage stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts from 46 characters on share a hash with any text that has their first two thirds.
GRAM, WINDOW = 16, 16
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


class Powers:
    """Powers of the hash's base and of its inverse modulo 2**64, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", BASE), ("down", INVERSE)):
                powers = np.full(2 * n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up[:n], self.down[:n]


def gram_hashes(points: np.ndarray, gram: int, powers: Powers) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` code points, from running sums."""
    up, down = powers.upto(len(points) + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum((points + np.uint64(1)) * up[:-1], dtype=np.uint64)])
        mixed = (sums[gram:] - sums[:-gram]) * down[: len(points) - gram + 1]
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)


def fingerprint(text: str, gram: int, window: int, powers: Powers) -> np.ndarray:
    """Kept hashes and positions as ``hash << 32 | position``, by position.

    A text shorter than ``gram`` is hashed as one run, one with fewer hashes than
    ``window`` keeps its smallest; the empty text keeps nothing.
    """
    if not text:
        return np.zeros(0, np.uint64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashes = gram_hashes(points, min(gram, len(points)), powers)
    last = np.uint64(0xFFFFFFFF)
    # the position counts down, so that the smallest key is the rightmost of equal hashes
    keys = hashes << np.uint64(32) | last - np.arange(len(hashes), dtype=np.uint64)
    left, span = min(window, len(keys)), 1
    while span < left:
        step = min(span, left - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    kept = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return kept & ~last | last - (kept & last)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes, 0 to 1; two empty fingerprints are alike."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - shared
    return shared / every if every else 1.0


def spelled(marks: np.ndarray) -> str:
    """Sixteen hexadecimal digits for each kept hash: the hash, then its position."""
    return marks.astype(">u8").tobytes().hex()


def with_successor(df: DataFrame, key: str, text: str, kernel: Callable, schema: str, per_partition: int = 4) -> DataFrame:
    """Runs ``kernel(rows)`` on ranges of ``df`` by descending key.

    rows yields (key, text, next text), where the next text is that of the row that
    follows in the whole order, and for the last row that of the first. Rows with
    equal keys follow each other by text, null keys come last.

    Keys are cut into ranges at their quantiles. A copy of each range's first row
    travels with the range before it, so that texts are shuffled once.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.25 / ranges) or [0.0])

    @F.pandas_udf("int")
    def range_of(keys):
        at = len(cuts) - np.searchsorted(cuts, keys.to_numpy(float, na_value=-np.inf), "right")
        return keys.isna().astype("int32") + at.astype("int32")

    rows = rows.withColumn("part", range_of("key"))
    heads = sorted((r["part"], r["head"]) for r in rows.groupBy("part").agg(F.max("key").alias("head")).collect())
    follows = spark.createDataFrame([(heads[i - 1][0], part, head) for i, (part, head) in enumerate(heads)],
                                    f"before int, part int, head {df.schema[key].dataType.simpleString()}")
    copies = (rows.join(F.broadcast(follows), "part").where(F.col("key").eqNullSafe(F.col("head")))
              .select("key", "text", F.col("before").alias("part"), F.lit(1).alias("copy")))
    dealt = (rows.withColumn("copy", F.lit(0)).unionByName(copies).repartition("part")
             .sortWithinPartitions("part", "copy", F.col("key").desc_nulls_last(), "text"))

    def successors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for batch in batches:
            for key, text, part, copy in zip(*(batch[c].to_pylist() for c in ("key", "text", "part", "copy"))):
                if held and held[2] == part:
                    yield held[0], held[1], text
                held = None if copy else (key, text, part)

    return dealt.mapInArrow(lambda batches: kernel(successors(batches)), schema)


def fingerprint_documents(df: DataFrame, key: str = "doc_id", text: str = "text", gram: int = GRAM,
                          window: int = WINDOW) -> DataFrame:
    """Fingerprints of every whole text and of its edited text, and their likeness.

    The edited text has its last third replaced by the beginning of the next document in
    descending key order. Returns key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (see ``spelled``), near_edited and near_next. Null texts count
    as empty. Every row gives a row, repeated keys too; other columns are not read.
    """
    fields = ["n_chars long", "edited_sha256 string", "fingerprint string", "edited_fingerprint string",
              "near_edited double", "near_next double"]
    schema = pa.schema([(key, df.select(key).limit(0).toArrow().schema[0].type), ("n_chars", pa.int64()),
                        *((c.split()[0], pa.string()) for c in fields[1:4]), *((c.split()[0], pa.float64()) for c in fields[4:])])

    def kernel(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        powers, out, seen, print_of = Powers(), [], None, None
        for owner, text, following in rows:
            cut = len(text) // 3
            edited = text[: len(text) - cut] + following[:cut]
            own = print_of if seen == text else fingerprint(text, gram, window, powers)
            changed = fingerprint(edited, gram, window, powers)
            seen, print_of = following, fingerprint(following, gram, window, powers)
            out.append((owner, len(text), hashlib.sha256(edited.encode()).hexdigest(), spelled(own), spelled(changed),
                        likeness(own, changed), likeness(own, print_of)))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return with_successor(df, key, text, kernel, f"`{key}` {df.schema[key].dataType.simpleString()}, " + ", ".join(fields))
