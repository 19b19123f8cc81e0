"""Global numbering and running totals in a sort order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
rows are range-partitioned and sorted inside each partition, each partition is
counted, and a partition's first number is the sum of the counts before it.
Only one row per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Materialized

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_rows(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None,
              start: int = 1) -> DataFrame:
    """Add ``name``: the row's position in ``order`` from ``start``. Order columns must be unique."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    stable = Materialized(ranged, reliable=True).df
    per_part = (stable.groupBy(F.shiftright("_mid", _LOCAL_BITS).alias("_pid"))
                .agg(F.count("*").alias("_cnt")).collect())
    offsets, total = [], 0
    for row in sorted(per_part, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), total))
        total += int(row["_cnt"])
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    local = F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOCAL_BITS), _LOCAL_BITS)
    out = (stable.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
           .join(F.broadcast(off_df), "_pid")
           .withColumn(name, (F.col("_off") + local + F.lit(start)))
           .drop("_pid", "_off", "_mid"))
    return out


def running_total(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one in ``order``.

    Order columns must be unique together. The result is stored once, as its ranges must not change.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    stable = Materialized(ranged, reliable=True).df
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stable.groupBy("_part").agg(F.sum(amount).alias("_sum"))
              .select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start_sum")))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (stable.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start_sum") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_part", "_start_sum"))
