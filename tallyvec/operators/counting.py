"""Keyed frequency counts and the class-count operators built on them.

One counting core serves every strategy. ``direct`` is a plain group-by: Spark
counts each key inside every task (partial aggregation) and shuffles one row
per key and task, so a hot key never overloads a reducer. ``bucketed`` and
``partitioned`` are explicit two-round forms that spread the work over K
buckets or partitions by hand; their results agree with ``direct`` for every K.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_SEED, bucket_of, part_of
from .ranking import rank_rows

STRATEGIES = ("direct", "bucketed", "partitioned")


def check_positive(name: str, value: int) -> int:
    if value is None or int(value) < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return int(value)


def keyed_count(df: DataFrame, key: str, strategy: str = "direct", K: int = 4,
                bucket_col: str | None = None, out: str = "n") -> DataFrame:
    """Rows per distinct value of ``key`` as (key, n).

    bucketed: count per (bucket, key) with bucket = ``bucket_col`` mod K, then sum.
    partitioned: count per (input partition, key) inside each task, then combine
    the partial counts over K partitions hashed by key. Only one partial row per
    key and input partition crosses the network.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")
    K = check_positive("K", K)
    if strategy == "direct":
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    if strategy == "bucketed":
        bucket = bucket_of(bucket_col, K) if bucket_col else F.pmod(F.xxhash64(key), F.lit(K))
        per_bucket = df.groupBy(bucket.alias("_bucket"), F.col(key)).agg(F.count(F.lit(1)).alias("_n"))
    else:
        per_bucket = (df.groupBy(F.spark_partition_id().alias("_bucket"), F.col(key))
                      .agg(F.count(F.lit(1)).alias("_n"))
                      .repartition(K, key))
    return per_bucket.groupBy(key).agg(F.sum("_n").cast("long").alias(out))


def row_count(df: DataFrame) -> DataFrame:
    """One row: n, the number of rows (documents, records or points)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def class_count(records: DataFrame, strategy: str = "direct", K: int = 4) -> DataFrame:
    """(label, n): records per class. Repeated record ids all count."""
    return keyed_count(records, "label", strategy, K, bucket_col="record_id")


def bucket_records(records: DataFrame, K: int = 4, id_col: str = "record_id") -> DataFrame:
    """Every record with bucket = record id mod K, never negative."""
    K = check_positive("K", K)
    return records.withColumn("bucket", bucket_of(id_col, K))


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row, without a join."""
    names = [c for df in one_row for c in df.columns]
    parts = [df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in names])
             for df in one_row]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(c).alias(c) for c in names])


def max_frequency(counts: DataFrame, n: str = "n") -> DataFrame:
    """One row: the largest count, null without rows."""
    return counts.agg(F.max(n).alias(n))


def top_key(counts: DataFrame, key: str = "label", n: str = "n") -> DataFrame:
    """The key with the largest count, ties to the smallest key; no row without counts.

    A min over (-n, key) is an ordinary aggregate: partial per task, one row out.
    """
    best = counts.agg(F.min(F.struct((-F.col(n)).alias("neg"), F.col(key).alias("k"))).alias("b"))
    return (best.where(F.col("b").isNotNull())
            .select(F.col("b.k").alias(key), (-F.col("b.neg")).alias(n)))


def most_frequent(counts: DataFrame, key: str = "label", n: str = "n") -> DataFrame:
    """Every key whose count equals the maximum; all ties are kept.

    The maximum is a one-row aggregate, joined back on the count: a broadcast of
    exactly one row, so no window over all keys is needed.
    """
    top = counts.agg(F.max(n).alias("_max")).where(F.col("_max").isNotNull())
    return counts.join(F.broadcast(top), F.col(n) == F.col("_max")).select(key, n)


def sorted_counts(counts: DataFrame, key: str = "label", n: str = "n") -> DataFrame:
    """Counts with rank, the key's position from 1 in ascending binary order."""
    ranked = rank_rows(counts, [F.col(key).asc()], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, n)


def partition_sizes(df: DataFrame, id_col: str, K: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows in each reproducible partition part(id) in [0, K), empty partitions included."""
    K = check_positive("K", K)
    spark = df.sparkSession
    sizes = df.groupBy(part_of(id_col, K, seed).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    every = spark.range(K).select(F.col("id").cast("int").alias("part"))
    return (every.join(sizes, "part", "left")
            .select("part", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def max_partition(sizes: DataFrame) -> DataFrame:
    """The largest partition's size and the smallest part having it (0 and part 0 when empty)."""
    best = sizes.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("part").alias("p"))).alias("b"))
    return best.select(F.col("b.p").cast("int").alias("part"),
                       F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("n"))


def class_report(counts: DataFrame, key: str = "label", n: str = "n") -> DataFrame:
    """Counts with rank (binary key order), is_most_frequent and is_top."""
    peak = counts.agg(F.max(n).alias("_max"))
    top = top_key(counts, key, n).select(F.col(key).alias("_top"))
    ranked = rank_rows(counts, [F.col(key).asc()], name="rank")
    return (ranked.join(F.broadcast(peak), F.col(n) == F.col("_max"), "left")
            .join(F.broadcast(top), F.col(key) == F.col("_top"), "left")
            .select(key, n, F.col("rank").cast("int").alias("rank"),
                    F.col("_max").isNotNull().alias("is_most_frequent"),
                    F.col("_top").isNotNull().alias("is_top")))
