"""Spreading rows over partitions and measuring how even the spread is."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .counting import check_positive
from .ranking import rank_rows


def rebalance(df: DataFrame, K: int, part: Column | str | None = None, cache: bool = False) -> DataFrame:
    """Spread rows over K partitions, evenly or with every row in partition ``part``, 0 to K - 1.

    ``cache`` keeps the result in memory and on disk for repeated use.
    """
    K = check_positive("K", K)
    out = df.repartition(K) if part is None else df.repartitionById(K, F.col(part) if isinstance(part, str) else part)
    return out.persist(StorageLevel.MEMORY_AND_DISK) if cache else out


def balanced_parts(df: DataFrame, K: int, weight: str, key: str) -> DataFrame:
    """Adds part, 0 to K - 1, so that the parts' sums of ``weight`` differ by no more than the largest weight.

    Rows are numbered from the heaviest down (equal ones by the unique ``key``) and dealt out in turn. A part is
    ahead of a later one in every round, but never by more than its own next row makes up for.
    """
    K = check_positive("K", K)
    ranked = rank_rows(df, [F.col(weight).desc(), F.col(key)], "_place", start=0)
    return ranked.withColumn("part", (F.col("_place") % K).cast("int")).drop("_place")


def physical_partition_sizes(df: DataFrame) -> DataFrame:
    """(part, n): rows in each partition Spark holds for ``df``, empty partitions included."""
    spark = df.sparkSession
    n_parts = df.rdd.getNumPartitions()
    sizes = df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    every = spark.range(n_parts).select(F.col("id").cast("int").alias("part"))
    return (every.join(sizes, "part", "left")
            .select("part", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
