"""Rebalancing by part and weight, and physical partition sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyvec.functions.columns import part_of
from tallyvec.operators import counting as C
from tallyvec.operators import partitioning as PT


def test_rebalance_by_id_places_rows_by_part(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "entry_id")
    placed = PT.rebalance(df, 4, part_of("entry_id", 4)).select(
        "entry_id", F.spark_partition_id().alias("pid"), part_of("entry_id", 4).alias("part"))
    assert placed.where(F.col("pid") != F.col("part")).count() == 0
    sizes = {r["part"]: r["n"] for r in PT.physical_partition_sizes(PT.rebalance(df, 4, part_of("entry_id", 4))).collect()}
    want = {r["part"]: r["n"] for r in C.partition_sizes(df, "entry_id", 4).collect()}
    assert sizes == want


def test_physical_sizes_include_empty_partitions(spark):
    df = spark.range(0, 3).repartition(6)
    sizes = PT.physical_partition_sizes(df).collect()
    assert len(sizes) == 6 and sum(r["n"] for r in sizes) == 3
    assert C.row_count(df).first()["n"] == 3


def test_parts_are_balanced(spark):
    weights = [1000, 0, 0, 7, 7, 7, 500, *range(60)]
    df = spark.createDataFrame(list(enumerate(weights)), "doc_id long, n_words long")
    for K in (1, 4, 16, 100):
        sums = [0] * K
        for r in PT.balanced_parts(df, K, "n_words", "doc_id").collect():
            sums[r.part] += r.n_words
        assert max(sums) - min(sums) <= 1000 and sum(sums) == sum(weights)
