"""The prefix trie of many conversations: which openings they share, and what sharing them saves.

A node stands for the first turns of one or more conversations. Values of whole subtrees
are found by time-forward processing. Conversations are dealt into shards. In each, nodes
are sorted by depth, deepest first, and every node sends its total to its parent through a
priority queue that hands it over when the parent comes up. A node that lies in
several shards gets a part of its total from each, and these are added up.

Spark sorts the nodes, on disk where needed; a queue only ever holds what one level of its
shard sends to the next. Very long conversations are cut into pieces, which go to different shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longer conversations are cut.
PIECE = 100_000
#: Conversations whose ids agree but for so many bits are spelled in one go for the digests.
ID_BITS = 16
NODE, PARENT = ["depth", "x", "y"], ["depth - 1", "up_x", "up_y"]
OUT_ROWS = 1 << 15


def read_turns(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, depth, a, b, n_chars) for every turn: its place from 1, a 128-bit hash of role and text, and its length.

    Turns are ordered by ``turn``, null first, ties by role, then text. Null roles and texts count
    as empty, rows without a conversation are left out, and repeated rows are turns of their own.

    Rows are sorted over all tasks and numbered from task to task, so a conversation may
    have any number of turns.
    """
    rows = df.select(F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("text")).where("conv_id is not null")
    # the beginning of a text is enough to deal out rows, as equal ones stay together and are sorted by the whole
    rows = (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(40))).sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", F.monotonically_increasing_id().alias("at"), F.xxhash64("role", "text").alias("a"),
                    F.xxhash64(F.lit(1), "role", "text").alias("b"), F.length("text").cast("long").alias("n_chars"))
            .withColumn("task", F.shiftright("at", 33)).checkpoint())
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # at most one row for each task
    earlier = rows.groupBy("conv_id", "task").agg(F.count("*").alias("n")).withColumn("before", before).where("before > 0").drop("n")
    place = F.row_number().over(Window.partitionBy("conv_id", "task").orderBy("at"))
    return (rows.withColumn("place", place).join(earlier, ["conv_id", "task"], "left")
            .select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("depth"), "a", "b", "n_chars"))


def with_openings(turns: DataFrame, longest: int) -> DataFrame:
    """Adds to each turn the node of all turns up to it (depth, x, y), and the one before (up_x, up_y).

    x and y join the hashes of every turn and its place, so equal openings have equal nodes.
    """
    piece = F.floor(F.col("depth") / longest)
    turns = turns.select("*", piece.alias("piece"), F.xxhash64("depth", "a", "b").alias("x0"), F.xxhash64("b", "a", "depth").alias("y0"))
    whole = turns.groupBy("conv_id", "piece").agg(F.bit_xor("x0").alias("x1"), F.bit_xor("y0").alias("y1"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("conv_id", "piece", *(F.bit_xor(f"{c}1").over(earlier).alias(f"{c}1") for c in "xy")).where("x1 is not null")
    upto = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.select("*", *(F.bit_xor(f"{c}0").over(upto).alias(f"{c}2") for c in "xy")).join(whole, ["conv_id", "piece"], "left")
    nodes = {c: F.col(f"{c}2").bitwiseXOR(F.coalesce(f"{c}1", F.lit(0))) for c in "xy"}
    return turns.select("conv_id", "piece", "depth", "n_chars", *(n.alias(c) for c, n in nodes.items()),
                        *(n.bitwiseXOR(F.col(f"{c}0")).alias(f"up_{c}") for c, n in nodes.items()))


def pass_up(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """(node, leaves, saved) with the totals of all rows of a node and the nodes below it, in this shard.

    The rows come by depth, deepest first, then by node. Nothing is sent to a piece above.
    """
    names = [*NODE, "up_x", "up_y", "leaves", "saved"]
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names)))
    waiting: list[tuple] = []
    out: list[tuple] = []

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=[*NODE, "leaves", "saved"])

    for (depth, x, y), same in groupby(rows, itemgetter(0, 1, 2)):
        leaves = saved = 0
        for *_, up_x, up_y, more_leaves, more_saved in same:
            leaves, saved = leaves + more_leaves, saved + more_saved
        while waiting and waiting[0][:3] == (-depth, x, y):
            *_, more_leaves, more_saved = heappop(waiting)
            leaves, saved = leaves + more_leaves, saved + more_saved
        out.append((depth, x, y, leaves, saved))
        if depth % longest and (leaves or saved):
            heappush(waiting, (1 - depth, up_x, up_y, leaves, saved))
        if len(out) == OUT_ROWS:
            yield block()
            out.clear()
    if out:
        yield block()


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, digest) of the ids of each node, which come in blocks in ascending order."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])))
    out = []
    for node, blocks in groupby(rows, itemgetter(0, 1, 2)):
        digest = hashlib.sha256(next(blocks)[3].encode())
        for *_, ids in blocks:
            digest.update(f",{ids}".encode())
        out.append((*node, digest.hexdigest()))
        if len(out) == OUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=[*NODE, "digest"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=[*NODE, "digest"])


def subtree_totals(turns: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Parts of each node's subtree totals (node, leaves, saved), one from each shard that it lies in.

    Each node's own values count once, with the smallest conversation that reaches it.
    """
    values = ["leaves", "saved"]
    own = nodes.select("conv_id", F.floor(F.col("depth") / longest).alias("piece"), *NODE, "up_x", "up_y", *values)
    # where a conversation is cut, the last turn of a piece starts with the totals of the later pieces
    last = turns.where(F.col("depth") % longest == longest - 1).select("conv_id", "piece", *NODE, "up_x", "up_y")
    sums = own.where("piece > 0").select("conv_id", "piece", *values).unionByName(last.select("conv_id", "piece"), allowMissingColumns=True)
    below = Window.partitionBy("conv_id").orderBy(F.col("piece").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = (sums.groupBy("conv_id", "piece").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in values))
            .select("conv_id", "piece", *(F.sum(c).over(below).alias(c) for c in values)).where("leaves is not null"))
    passed = last.join(sums, ["conv_id", "piece"]).select(*own.columns)
    visited = turns.select("conv_id", "piece", *NODE, "up_x", "up_y", *(F.lit(0).cast("long").alias(c) for c in values))
    return (visited.unionByName(own).unionByName(passed).repartition("conv_id", "piece").sortWithinPartitions(F.col("depth").desc(), "x", "y")
            .mapInArrow(lambda batches: pass_up(batches, longest), "depth long, x long, y long, leaves long, saved long"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, longest: int = PIECE) -> DataFrame:
    """One row per node of the trie over the result of ``read_turns``.

    A node is a sequence of first turns that at least one conversation has; the root has none. Columns:

    conv_id, depth: the smallest conversation with these turns, and how many they are; together they name the node.
    parent_conv_id: conv_id of the node with one turn less, null for the root.
    n_convs, n_children: conversations that begin so, and the different turns that follow.
    n_leaves: nodes without children in the subtree, itself included.
    saved: over the subtree, the characters of each node's last turn times the conversations that share it, less one.
    ends_sha256: SHA-256 of the ascending ids, joined by commas, of the conversations that have no further turn.

    conversations: a table of conv_id that may name further conversations, without turns. Without
    any conversation there is no row.
    longest: turns of one conversation that stay together in a shard.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    start = ids.distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "n_chars")))
    turns = with_openings(turns.unionByName(start), longest).checkpoint()
    ends = turns.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node")).select("conv_id", "node.*")
    counted = turns.select("conv_id", *NODE, "up_x", "up_y", "n_chars", F.lit(1).alias("member"), F.lit(0).alias("last")).unionByName(
        ends.select("*", F.lit(0).alias("member"), F.lit(1).alias("last")), allowMissingColumns=True)
    nodes = (counted.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("up_x").alias("up_x"), F.max("up_y").alias("up_y"),
                                        F.sum("member").alias("n_convs"), F.sum("last").alias("n_ends"), F.max("n_chars").alias("n_chars"))
             .select("*", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
                     ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")).checkpoint())

    block = F.shiftright("conv_id", ID_BITS)
    spelled = ends.groupBy(*NODE, block.alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digest = (spelled.repartition(*NODE).sortWithinPartitions(*NODE, "block")
              .mapInArrow(digests, "depth long, x long, y long, digest string"))
    children = nodes.where("depth > 0").selectExpr(*(f"{p} as {n}" for p, n in zip(PARENT, NODE)), "1L as children")
    parts: list[DataFrame] = [nodes.drop("leaves", "saved"), subtree_totals(turns, nodes, longest), digest, children]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    found = every.groupBy(*NODE).agg(*(F.max(c).alias(c) for c in ("conv_id", "up_x", "up_y", "n_convs", "digest")),
                                     total("children"), total("leaves"), total("saved"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    return (found.join(parents, ["depth", "up_x", "up_y"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
                    "saved", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
