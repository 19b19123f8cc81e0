"""Near-duplicate embeddings by a neighbour graph that improves itself (NN-descent).

Every vector first gets its nearest neighbours among those close to it on a few random
lines. Then the neighbours of each vector, in both directions, are compared with each
other, and whoever finds a nearer one takes it, until hardly anyone does. A vector whose
whole list lies above the threshold is saturated: it may have more links than the list
holds. All vectors that links connect are compared exactly, block by block, so only links
that lead out of them are still of interest. Saturated vectors are therefore searched again
for neighbours outside their component, until no such link turns up.

Copies of a vector are one node of the graph. A sample of vectors is compared with all
others at the end, and as long as too many of them miss a link, the search is repeated with
longer lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyvec.llm.batches import whole_groups
from tallyvec.llm.components import connected_components

LINES, NEIGHBOURS, BLOCK = 4, 10, 256
#: Half-precision vectors are compared in the search; this much covers their rounding.
ROUNDING = 0.004
GRAPH = "a long, b long, near float"


def packed(vectors: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in vectors.astype(np.float16)], pa.binary())


def unpacked(column: pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(column.to_pylist()), np.float16)
    return values.reshape(len(column), -1).astype(np.float32)


def unit(column: pa.Array) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(node: np.ndarray, vectors: np.ndarray, floor: np.ndarray, component: np.ndarray, size: int) -> list[np.ndarray]:
    """(a, b, nearness) for each node's nearest ones of other components that are nearer than its floor."""
    near = vectors @ vectors.T
    near[component[:, None] == component] = -2
    size = min(size, len(node) - 1)
    best = np.argpartition(-near, size - 1, axis=1)[:, :size]
    value = np.take_along_axis(near, best, 1)
    row, column = np.nonzero(value > floor[:, None])
    return [node[row], node[best[row, column]], value[row, column]]


def compare(columns: list[str], size: int):
    """A kernel that looks for nearer neighbours within each group of rows (node, packed, floor, component)."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, columns):
            node, floor, component = (rows[c].to_numpy() for c in ("node", "floor", "component"))
            vectors, found = unpacked(rows["packed"]), []
            for start, end in zip(edges, edges[1:]):
                parts = np.array_split(np.arange(start, end), -(-(end - start) // BLOCK))
                found += [nearest(node[p], vectors[p], floor[p], component[p], size) for p in parts if len(p) > 1]
            if found:
                a, b, near = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near, pa.float32())], names=["a", "b", "near"])

    return kernel


def best_of(graph: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    return (graph.groupBy("a", "b").agg(F.max("near").alias("near")).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= size).drop("place").checkpoint())


def neighbour_graph(nodes: DataFrame, threshold: float, size: int, paths: DataFrame | None = None, rounds: int = 8) -> DataFrame:
    """(a, b, near): up to ``size`` near neighbours in other components of each node (node, label, packed, line, component).

    The search also follows ``paths`` (a, b), which may stay within a component.
    """
    graph = None
    for i in range(LINES):
        # successive rows on a line within a label, dealt into blocks as they come
        rows = (nodes.select("node", "packed", "component", "label", F.lit(-2.0).cast("float").alias("floor"), F.col("line")[i].alias("at"))
                .repartitionByRange("label", "at").sortWithinPartitions("label", "at"))
        found = rows.mapInArrow(compare(["label"], size), GRAPH)
        graph = found if graph is None else graph.unionByName(found)
    graph, count = best_of(graph, size), nodes.count()
    for _ in range(rounds):
        floors = graph.groupBy("a").agg(F.min("near").alias("least"), F.count("*").alias("n"))
        floor = F.when(F.col("n") < size, -2.0).when(F.col("least") >= threshold, 2.0).otherwise(F.col("least"))
        known = (nodes.join(floors.select(F.col("a").alias("node"), floor.cast("float").alias("floor")), "node", "left")
                 .withColumn("floor", F.coalesce("floor", F.lit(-2.0).cast("float"))))
        ways = graph.select("a", "b") if paths is None else graph.select("a", "b").unionByName(paths.select("a", "b"))
        both = ways.unionByName(ways.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        found = (both.withColumnRenamed("b", "node").join(known.select("node", "packed", "floor", "component"), "node")
                 .repartition("a").sortWithinPartitions("a").mapInArrow(compare(["a"], size), GRAPH).distinct())
        new = found.join(graph.select("a", "b"), ["a", "b"], "left_anti").checkpoint()
        graph = best_of(graph.unionByName(new), size)
        if new.count() <= 0.001 * size * count:
            break
    return graph


def near_components(nodes: DataFrame, threshold: float, size: int) -> DataFrame:
    """(node, component) for the nodes that links connect, as far as the search finds them.

    A link is lost only if both its ends have full lists of nearer ones. These nodes are
    searched again, each time for neighbours outside the components found so far.
    """
    paths = neighbour_graph(nodes.withColumn("component", F.col("node")), threshold, size)
    found = links = paths.where(F.col("near") >= threshold - ROUNDING)
    while True:
        near = connected_components(links)
        full = found.groupBy(F.col("a").alias("node")).count().where(F.col("count") >= size).select("node")
        full = nodes.join(full, "node").join(near, "node")
        several = full.groupBy("label").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        full = full.join(several.select("label"), "label", "left_semi").checkpoint()
        if full.isEmpty():
            return near
        found = neighbour_graph(full, threshold, size, paths).where(F.col("near") >= threshold - ROUNDING)
        if found.isEmpty():
            return near
        links = links.unionByName(found)


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """(node, n, root) from rows (component, node, vector, copies).

    n counts, with copies, the linked nodes of one block of the component; root is one node
    for all that the block's links connect.
    """
    sizes = members.groupBy("component").count().select("component", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asks = dealt.select("*", other.alias("other")).select("component", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(0).alias("side"), "node", "vector", "copies")
    told = dealt.select("*", other.alias("other")).select("component", F.col("other").alias("i"), F.col("own").alias("j"), F.lit(1).alias("side"), "node", "vector", "copies")

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, ["component", "i", "j"]):
            node, side, copies = (rows[c].to_numpy() for c in ("node", "side", "copies"))
            vectors, out = unit(rows["vector"]), []
            for start, end in zip(edges, edges[1:]):
                cut = start + int(np.searchsorted(side[start:end], 1))
                if cut in (start, end):
                    continue
                linked = (vectors[start:cut] @ vectors[cut:end].T >= threshold) & (node[start:cut, None] != node[None, cut:end])
                counts = linked @ copies[cut:end]
                left, none = np.arange(cut - start), end - start
                while True:
                    right = np.where(linked, left[:, None], none).min(0)
                    lower = np.minimum(left, np.where(linked, right[None], none).min(1))
                    if (lower == left).all():
                        break
                    left = lower
                out.append((node[start:cut], counts, node[start + left]))
                at = np.flatnonzero(right < none)
                out.append((node[cut:end][at], np.zeros(len(at), np.int64), node[start + right[at]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], names=["node", "n", "root"])

    return (asks.unionByName(told).repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "side")
            .mapInArrow(kernel, "node long, n long, root long"))


def missed_links(nodes: DataFrame, counts: DataFrame, threshold: float, asked: int = 200) -> float:
    """The share of nodes that miss a link in ``counts``, among those of a sample of ``asked`` that have any."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(5))).limit(asked).select("node", "label", "vector").toArrow()
    if not sample.num_rows:
        return 0.0
    asks, labels, vectors = sample["node"].to_numpy(), sample["label"].to_numpy(), unit(sample["vector"].combine_chunks())

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                linked = (vectors @ unit(batch["vector"]).T >= threshold) & (labels[:, None] == batch["label"].to_numpy()) & (
                    asks[:, None] != batch["node"].to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(asks), pa.array(linked @ batch["copies"].to_numpy())], names=["node", "true"])

    true = nodes.select("node", "label", "vector", "copies").mapInArrow(kernel, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    row = true.where(F.col("true") > 0).join(counts, "node", "left").agg(F.count("*"), F.count_if(F.coalesce("n", F.lit(0)) < F.col("true"))).first()
    return row[1] / row[0] if row[0] else 0.0


def link_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.98, most_missed: float = 0.01) -> DataFrame:
    """Adds n_links, component_id and kept to the key of every row.

    Vectors of the same label are linked if their cosine, in double precision, is at
    least ``threshold``. n_links counts a vector's links to other rows, component_id is the
    smallest key that links lead to, and kept marks the rows with that key. Rows with a null
    label, and vectors that are null, empty, zero or hold a null or non-finite number, are
    linked with nothing. All vectors of one label must have the same length.
    """
    values = F.col(vector).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = df.select(F.col(key).alias("key"), F.col(label).cast("long").alias("label"), values.alias("vector"),
                     F.when(F.coalesce(sound, F.lit(False)) & F.col(label).isNotNull(), F.xxhash64(label, vector)).alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("key").alias("key"), F.count("*").alias("copies"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = unit(batch["vector"])
                lines = np.random.RandomState(3).normal(size=(vectors.shape[1], LINES))
                yield pa.RecordBatch.from_arrays([*batch.columns, packed(vectors), pa.array(list(vectors @ lines), pa.list_(pa.float64()))],
                                                 names=[*batch.schema.names, "packed", "line"])

    fields = ", ".join(f"{c} {t}" for c, t in nodes.dtypes)
    nodes = nodes.mapInArrow(prepare, f"{fields}, packed binary, line array<double>").checkpoint()
    size, most = NEIGHBOURS, nodes.count()
    while True:
        near = near_components(nodes, threshold, size)
        links = exact_links(near.join(nodes.select("node", "vector", "copies"), "node"), threshold).checkpoint()
        counts = links.groupBy("node").agg(F.sum("n").alias("n"))
        if missed_links(nodes, counts, threshold) <= most_missed or size >= most:
            break
        size *= 2
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.select("node", "key", "copies").join(groups, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(heads, "component").select("node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("key", "node").join(named, "node", "left")
    own = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      own.alias("component_id"), F.coalesce(F.col("key") == own, F.lit(True)).alias("kept"))
