"""Items that occur together: frequent sets of any size, and the rules they give.

The search goes from size to size. A set of n + 1 items is frequent only if all its parts of
n items are, so only such sets are counted. Every task counts them in its own baskets, so that
neither the baskets nor the sets they hold are written again for each size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reaches(part: Column, whole: Column | int, share: Fraction) -> Column:
    """Whether part / whole is at least ``share``, compared without rounding."""
    return part * share.denominator >= (F.lit(whole) if isinstance(whole, int) else whole) * share.numerator


def _larger(sets: set[tuple]) -> dict[tuple, list[int]]:
    """The items that can follow each set: with them, all parts of the larger set are known to be frequent."""
    followers: dict = {}
    for s in sorted(sets):
        followers.setdefault(s[:-1], []).append(s[-1])
    grown = {s: [x for x in followers[s[:-1]] if x > s[-1] and all((*s[:i], *s[i + 1:], x) in sets for i in range(len(s) - 1))] for s in sets}
    return {s: later for s, later in grown.items() if later}


def _count(contents: DataFrame, n_items: int, wanted: dict[tuple, list[int]]) -> DataFrame:
    """(items, support) of the sets ``wanted`` that any basket holds, counted where the baskets are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        support = {s: np.zeros(len(later), np.int64) for s, later in wanted.items()}
        for batch in batches:
            held = np.zeros((n_items, batch.num_rows), bool)
            lists = batch.column("content")
            held[lists.flatten().to_numpy(), np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())] = True
            bits = np.packbits(held, axis=1)  # one row of bits for each item, one bit for each basket
            for s, later in wanted.items():
                support[s] += np.bitwise_count(bits[later] & np.bitwise_and.reduce(bits[list(s)])).sum(axis=1, dtype=np.int64)
        found = [((*s, x), int(n)) for s, later in wanted.items() for x, n in zip(later, support[s]) if n]
        for start in range(0, len(found), 10_000):
            items, n = zip(*found[start:start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.list_(pa.int32())), pa.array(n, pa.int64())], names=["items", "support"])

    return contents.mapInArrow(count, "items array<int>, support long").groupBy("items").agg(F.sum("support").alias("support"))


def frequent_sets(baskets: DataFrame, n_baskets: int, share: Fraction) -> DataFrame:
    """(items, support): every set of items that at least ``share`` of all baskets contain.

    ``baskets`` has the distinct pairs (basket, item); items are strings and come in ascending
    byte order within a set. The baskets are stored once; each size of sets is one pass over them that
    sends out the sets to count and brings back the frequent ones.
    """
    spark = baskets.sparkSession
    singles = baskets.groupBy("item").agg(F.count("*").alias("support")).where(_reaches(F.col("support"), n_baskets, share)).collect()
    names = sorted(r["item"] for r in singles if r["item"] is not None)
    found = [([r["item"]], r["support"]) for r in singles]
    places = spark.createDataFrame(list(enumerate(names)), "place int, item string")
    contents = baskets.join(F.broadcast(places), "item").groupBy("basket").agg(F.collect_list("place").alias("content")).select("content").checkpoint()
    wanted = _larger({(i,) for i in range(len(names))})
    while wanted:
        sets = _count(contents, len(names), wanted).where(_reaches(F.col("support"), n_baskets, share)).collect()
        found += [([names[i] for i in r["items"]], r["support"]) for r in sets]
        wanted = _larger({tuple(r["items"]) for r in sets})
    return spark.createDataFrame(found, "items array<string>, support long")


def rules(sets: DataFrame, n_baskets: int, share: Fraction) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) of the rules whose confidence is at least ``share``.

    ``sets`` is the result of ``frequent_sets``, which holds all parts of its sets.
    """
    whole = sets.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    whole = whole.withColumn("antecedent", F.filter("items", lambda x: x != F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("n_given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("n_alone"))
    confidence = F.col("support") / F.col("n_given")
    return (whole.join(given, "antecedent").where(_reaches(F.col("support"), F.col("n_given"), share)).join(alone, "consequent")
            .select("antecedent", "consequent", "support", confidence.alias("confidence"),
                    (confidence / (F.col("n_alone") / F.lit(n_baskets))).alias("lift")))
