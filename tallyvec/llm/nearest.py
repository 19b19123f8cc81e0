"""The nearest vectors of many queries by inner product, found exactly by comparing blocks.

Queries and candidates are dealt into blocks, and every block of queries meets every
block of candidates in a task of its own. There, both are rounded to 8-bit codes. A product of
codes is off by no more than the rounding errors allow, so it bounds the true inner
product from both sides. Only candidates whose upper bound reaches the k-th best lower bound
are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block take about so many bytes.
BLOCK_BYTES = 8 << 20
#: Queries, and pairs in double precision, that a task works on at once.
ROWS, PAIRS = 256, 1 << 16
#: Sums of products of codes are exact in single precision up to this length of a vector.
EXACT = (1 << 24) // 127 ** 2
#: Room for the rounding of bounds that are themselves computed in single precision, as a part of both norms.
SLACK = 1e-5


def coded(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """(codes -127 to 127, scale, norm of the rounded vector, norm of the rounding error) of each row."""
    scale = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scale[:, None])
    rounded = codes * scale[:, None]
    kind = np.float32 if vectors.shape[1] <= EXACT else np.float64
    return codes.astype(kind), scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def best_pairs(queries: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, other, inner product) of each query's k largest products, ties to the smaller id."""
    codes, scale, norm, error = coded(queries)
    other_codes, other_scale, other_norm, other_error = coded(others)
    reach = (other_norm + other_error).astype(np.float32)
    found = []
    for a in range(0, len(queries), ROWS):
        b = slice(a, a + ROWS)
        near = codes[b] @ other_codes.T
        near *= scale[b, None].astype(near.dtype)
        near *= other_scale.astype(near.dtype)
        bound = np.outer(norm[b], other_error + SLACK * reach) + np.outer(error[b] * (1 + SLACK), reach)
        least = np.partition(near - bound, len(others) - k, axis=1)[:, len(others) - k] if len(others) > k else np.full(len(near), -np.inf)
        row, column = np.nonzero(near + bound >= least[:, None])
        products = np.concatenate([np.zeros(0)] + [(queries[a + row[i:i + PAIRS]] * others[column[i:i + PAIRS]]).sum(1)
                                                   for i in range(0, len(row), PAIRS)])
        order = np.lexsort((ids[column], -products, row))
        row, column, products = row[order], column[order], products[order]
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < k
        found.append((a + row[kept], column[kept], products[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_vectors(df: DataFrame, asked: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(query_id, rank, key, score): the k rows nearest to every row for which ``asked`` holds.

    Nearness is the inner product in double precision, largest first, ties to the smaller key. A
    row is never its own neighbour; a query with fewer than k candidates returns all. Rows whose
    vector is null, empty or zero or has null or non-finite components take no part, nor do
    those without a key, an integer. Of rows that share a key, one counts. Vectors of different lengths
    are not compared. An empty table gives an empty result. Other columns are not read.

    Of equal vectors only the k + 1 with the smallest keys can be among anybody's k nearest, and
    queries with equal vectors are searched for once; thus a vector may be repeated in any
    number of rows.
    """
    spark = df.sparkSession
    kind = np.dtype("<f4" if df.schema[vector].dataType.elementType.typeName() == "float" else "<f8")

    def pack(batches):
        for batch in batches:
            lists = batch["v"]
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
            ends = np.cumsum(np.array(lists.value_lengths().fill_null(0)))
            packed = []
            for start, end in zip(np.append(0, ends[:-1]), ends):
                v = values[start:end]
                packed.append((v + 0).tobytes() if np.isfinite(v).all() and v.any() else None)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["asked"], pa.array(packed, pa.binary())], names=["id", "asked", "v"])

    rows = df.select(F.col(key).cast("long").alias("id"), asked.alias("asked"), F.col(vector).alias("v")).where("id is not null")
    rows = rows.mapInArrow(pack, "id long, asked boolean, v binary").where("v is not null")
    rows = (rows.groupBy("id").agg(F.max("asked").alias("asked"), F.min("v").alias("v"))
            .withColumn("form", F.md5("v")).checkpoint())
    queries = rows.where("asked").groupBy("form").agg(F.min("v").alias("v"))
    copies = Window.partitionBy("form").orderBy("id")
    candidates = rows.select("id", "form", "v", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= k + 1)

    longest, n_rows, n_asked = rows.agg(F.max(F.length("v")), F.count("*"), F.count_if("asked")).first()
    size = max(1, block_bytes // (longest or 1))
    across = -(-n_asked // size) or 1
    down = max(-(-n_rows // size), -(-spark.sparkContext.defaultParallelism // across))
    left = (queries.withColumn("across", F.pmod(F.xxhash64("form"), F.lit(across)))
            .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    right = (candidates.withColumn("down", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int"))
             .withColumn("across", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long")))))

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        parts = []
        lengths, other_lengths = (np.array([len(x.as_buffer()) for x in t["v"]], int) for t in (queries, others))
        for length in np.intersect1d(lengths, other_lengths):
            mine, theirs = (t.filter(pa.array(n == length)) for t, n in ((queries, lengths), (others, other_lengths)))
            a, b = (np.frombuffer(b"".join(t["v"].to_pylist()), kind).reshape(t.num_rows, -1).astype(float) for t in (mine, theirs))
            ids = theirs["id"].to_numpy()
            row, column, products = best_pairs(a, b, ids, k + 1)
            parts.append(pa.table([mine["form"].take(pa.array(row)), pa.array(ids[column]), pa.array(products)], names=["form", "id", "score"]))
        none = pa.table([pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=["form", "id", "score"])
        return pa.concat_tables([none, *(p.cast(none.schema) for p in parts)])

    pairs = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(compare, "form string, id long, score double")

    def first(df: DataFrame, by: str, n: int) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.col("score").desc(), "id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    found = first(pairs, "form", k + 1).drop("rank")
    own = rows.where("asked").select(F.col("id").alias("query_id"), "form").join(found, "form").where("id != query_id")
    return first(own, "query_id", k).select("query_id", "rank", F.col("id").alias(key), "score")
