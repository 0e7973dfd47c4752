"""The conversation trie against plain Python. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import Row

from seatflow.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, n bigint"


def expected(told: dict[int, list[tuple[str, str]]]) -> list[Row]:
    """Every beginning's members, counted one by one."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for start, mine in members.items():
        below = [p for p in members if p[: len(start)] == start]
        ends = ",".join(str(c) for c in sorted(mine) if len(told[c]) == len(start))
        rows.append(
            Row(
                conv_id=min(mine),
                depth=len(start),
                parent_conv_id=min(members[start[:-1]]) if start else None,
                n_convs=len(mine),
                n_children=sum(len(p) == len(start) + 1 for p in below),
                n_leaves=sum(not any(q[: len(p)] == p and len(q) > len(p) for q in below) for p in below),
                saved_tokens=sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                ends_sha256=hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def rows_of(told: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, i, role or None, text or None, "extra", 1) for c, turns in told.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [3, 1 << 17])
def test_trie_counts_every_beginning(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    said = [("user", "hi"), ("user", "é" * 5), ("assistant", "hi"), ("", ""), ("user", "x" * 3000)]
    told = {c: rng.choices(said, [5, 2, 2, 1, 1], k=rng.choice([0, 1, 2, 3, 5, 9])) for c in range(120)}
    told |= {200 + i: [said[0]] * i for i in range(1, 12)} | {c: [said[0], said[2]] for c in range(300, 340)}
    ids = spark.createDataFrame([(c,) for c in told], "conv_id bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie.conversation_trie(spark.createDataFrame(rows_of(told), TURNS), ids).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(got, key=lambda r: (r.conv_id, r.depth)) == expected(told)


def test_turn_order_and_rows_without_conversation(spark):
    rows = [(1, 5, "user", "b", None, 0), (1, None, "user", "a", None, 0), (None, 0, "user", "lost", None, 0), (2, 0, "user", "a", None, 0)]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_median_order_is_balanced():
    tree = prefix_trie.SearchTree()
    for i in prefix_trie.median_order(1000):
        tree.insert([i])
    height = {0: 0}
    for node in range(len(tree.turn)):
        for link in (tree.lower, tree.higher, tree.below):
            if link[node]:
                height[link[node]] = height[node] + 1
    assert len(tree.turn) == 1001 and max(height.values()) <= 10
