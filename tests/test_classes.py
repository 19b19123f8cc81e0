"""Associations against plain counting, and current classes that are loaded piece by piece."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from pathlib import Path

from pyspark.sql import functions as F

from tallyvec.operators.associations import frequent_sets, rules
from tallyvec.plans import classes, loads


def brute_sets(baskets: list[frozenset], share: Fraction) -> dict:
    items, found, size = sorted(set().union(*baskets)), {}, 1
    while True:
        level = {}
        for s in combinations(items, size):
            n = sum(b.issuperset(s) for b in baskets)
            if n >= share * len(baskets):
                level[s] = n
        if not level:
            return found
        found, size = found | level, size + 1


def test_sets_and_rules(spark):
    draw = random.Random(2)
    baskets = [frozenset(x for x, p in zip(["", "A", "a", "b", "é", "z", "~"], (0.2, 0.6, 0.5, 0.6, 0.3, 0.05, 0.5)) if draw.random() < p) or frozenset("b")
               for _ in range(300)]
    df = spark.createDataFrame([(i, x) for i, b in enumerate(baskets) for x in b], "basket long, item string")
    share = Fraction(1, 20)
    want = brute_sets(baskets, share)
    sets = frequent_sets(df, len(baskets), share)
    assert {tuple(r.items): r.support for r in sets.collect()} == want
    assert max(map(len, want)) > 3
    got = {(tuple(r.antecedent), r.consequent): (r.support, round(r.confidence, 9), round(r.lift, 9)) for r in rules(sets, len(baskets), Fraction(1, 2)).collect()}
    assert got == {(x, y): (n, round(n / want[x], 9), round(n / want[x] / (want[y,] / len(baskets)), 9))
                   for s, n in want.items() if len(s) > 1 for y in s for x in [tuple(i for i in s if i != y)] if 2 * n >= want[x]}


def test_association_tables(spark, sf0001, tmp_path):
    found = classes.class_association_rules(spark, sf0001, out=str(tmp_path))
    assert found.columns == ["antecedent", "consequent", "support", "confidence", "lift"] and found.count() > 0
    assert spark.read.parquet(f"{tmp_path}/rejects").count() > 0
    assert spark.read.parquet(f"{tmp_path}/label_sets").where("support <= 0").count() == 0


def test_late_lines_fit_in(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/label_lines.parquet")
    parts = lines.withColumn("load", F.pmod(F.xxhash64("entry_id"), F.lit(3)))
    for load in (2, 0, 1, 0):
        loads.update_current_classes(parts.where(F.col("load") == load).drop("load"), str(tmp_path))
    want = classes.current_record_classes(spark, sf0001)
    assert sorted(loads.current_classes(spark, str(tmp_path)).collect()) == sorted(want.collect())


def test_baskets_are_stored_once(spark):
    """Whatever the number of sets, nothing but the baskets is written while they are counted."""
    df = spark.createDataFrame([(i, f"item {j}") for i in range(20) for j in range(6) if i % 6 != j], "basket long, item string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.iterdir())
    assert frequent_sets(df, 20, Fraction(1, 10)).where(F.size("items") == 5).count() == 6
    assert len(set(folder.iterdir()) - before) == 1
