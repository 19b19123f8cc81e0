"""How far the mix of labels in each batch departs from the overall mix, from one table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import rank_rows

EXACT = "decimal(19, 0)"


def label_shares(counts: DataFrame) -> DataFrame:
    """Adds to counts (batch_id, label, n) the sums n_batch, n_label and n_all, and both shares."""
    by_batch = counts.groupBy("batch_id").agg(F.sum("n").alias("n_batch"))
    by_label = counts.groupBy("label").agg(F.sum("n").alias("n_label"))
    every = counts.agg(F.sum("n").alias("n_all"))
    return (counts.join(by_batch, "batch_id").join(by_label, "label").join(F.broadcast(every))
            .withColumn("share", F.col("n") / F.col("n_batch")).withColumn("overall_share", F.col("n_label") / F.col("n_all")))


def batch_drift(shares: DataFrame) -> DataFrame:
    """(batch_id, n, drift, g, top_label, top_diff) from the result of ``label_shares``.

    A batch's labels that are missing from it count with share 0. Of those only the most frequent one can have
    the largest difference: it is the first gap among the batch's labels, ranked by their overall number.
    """
    labels = shares.select("label", "n_label", "n_all").distinct()
    ranked = rank_rows(labels, [F.col("n_label").desc(), F.col("label")], "place").select("label", "place", "n_label", "n_all")
    shares = shares.join(ranked.select("label", "place"), "label")
    n, n_batch, n_label, n_all = (F.col(c).cast(EXACT) for c in ("n", "n_batch", "n_label", "n_all"))
    away = n * n_all - n_label * n_batch
    choice = F.struct((-F.abs(away)).alias("order"), "label", (F.col("share") - F.col("overall_share")).alias("diff"))
    in_order = Window.partitionBy("batch_id").orderBy("place")
    found = (shares.withColumn("there", F.row_number().over(in_order)).groupBy("batch_id", "n_batch")
             .agg(F.sum(F.abs(F.col("share") - F.col("overall_share")) - F.col("overall_share")).alias("above"),
                  (2 * F.sum(F.col("n") * F.log(F.col("share") / F.col("overall_share")))).alias("g"), F.min(choice).alias("top"),
                  F.coalesce(F.min(F.when(F.col("place") != F.col("there"), F.col("there"))), F.count("*") + 1).alias("gap")))
    missing = ranked.select(F.col("place").alias("gap"), F.col("label").alias("gap_label"), "n_label", "n_all")
    absent = F.when(F.col("gap_label").isNotNull(), F.struct((-n_label * n_batch).alias("order"), F.col("gap_label").alias("label"),
                                                             (-F.col("n_label") / F.col("n_all")).alias("diff")))
    # least() leaves out nulls
    return (found.join(missing, "gap", "left").withColumn("top", F.least("top", absent.cast(found.schema["top"].dataType)))
            .select("batch_id", F.col("n_batch").alias("n"), F.greatest(F.lit(0.0), (F.col("above") + 1) / 2).alias("drift"), "g",
                    F.col("top.label").alias("top_label"), F.col("top.diff").alias("top_diff")))
