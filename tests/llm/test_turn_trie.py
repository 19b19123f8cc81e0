"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tallyvec.llm.turn_trie import conversation_trie, read_turns


def brute(rows: list, more: tuple = ()) -> list:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()} | {c: [] for c in more if c not in turns}
    members = defaultdict(list)
    for c, said in sorted(convs.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node, ids in members.items():
        children[node[:-1]] += bool(node)
        leaf = all(len(convs[c]) == len(node) for c in ids)
        for d in range(len(node) + 1):
            leaves[node[:d]] += leaf
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found(df, *more) -> list:
    return sorted(map(tuple, conversation_trie(read_turns(df), *more).collect()), key=lambda r: r[:2])


SCHEMA = "conv_id long, turn int, role string, text string, depth int"


@pytest.mark.parametrize("longest", [100_000, 3])
def test_equals_plain_trie(spark, longest):
    draw = random.Random(longest)
    # made-up chat turns
    rows = [(c * 30_000, t, "user" if t % 2 else None, draw.choice(["hi", "yes", "é😀", None]))
            for c in range(-2, 150) for t in range(draw.choice([1, 2, 3, 9]))]
    rows += [(7, t, "user", "again") for t in range(40)] + [(8, t, "user", "again") for t in range(37)]
    draw.shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(5)
    assert found(df, spark.createDataFrame([(5,), (7,)], "conv_id long"), longest) == brute(rows, (5, 7))


def test_odd_rows(spark):
    # made-up chat turns
    rows = [(1, None, "b", "x"), (1, None, "a", "z"), (1, 0, None, None), (1, 0, "", ""), (2, 5, "a", "z"), (2, 9, "b", "x"), (2, 9, "b", "x"),
            (3, 1, "a", "long " * 100_000), (None, 1, "a", "z"), (4, 1, "", "a"), (5, 1, "a", "")]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert found(df) == brute(rows)
    assert found(df.limit(0)) == []
