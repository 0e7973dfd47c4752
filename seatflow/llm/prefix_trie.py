"""A trie of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns and dealt to range shards, so that those
with a common beginning are neighbours. Each shard builds a ternary search tree
and counts what lies below each node. A beginning whose conversations lie in
several shards is on the edge of each, so only nodes on edges must be merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatflow.llm.common import written

#: Bytes of a turn's key, an MD5 of its role and text.
KEY = 16

#: A shard ends when it has so many turns.
SHARD_TURNS = 1 << 17

NODES = (
    "shard bigint, node binary, parent binary, on_first boolean, on_last boolean, depth bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, size bigint, ends string"
)


class SearchTree:
    """A ternary search tree over sequences of whole numbers; every node stands for one beginning.

    A node's lower and higher neighbours continue the same beginning with another
    turn, the node below it continues its own. Node 0 is the empty beginning.
    """

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.below, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def insert(self, turns: list[int]) -> list[int]:
        """Add a sequence; the nodes of its beginnings, the empty one first."""
        path = [0]
        for turn in turns:
            links, at = self.below, path[-1]
            while (following := links[at]) and self.turn[following] != turn:
                links, at = self.lower if turn < self.turn[following] else self.higher, following
            if not following:
                following = links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.below, 0), (self.parent, path[-1]), (self.depth, len(path))):
                    column.append(value)
            path.append(following)
        return path


def median_order(count: int) -> Iterator[int]:
    """0 to count - 1, the middle one first, then the middles of both halves, and so on: sorted rows inserted so give a balanced tree."""
    waiting = [(0, count)]
    for low, high in waiting:
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, rows: list[dict]) -> pa.RecordBatch:
    """The trie nodes of a shard's distinct conversations, as if there were no other shards.

    rows are sorted by path. Nodes on the path of the first or last one also get
    a key, which is the same in all shards, and so do the nodes right below them
    for their parent.
    """
    turns = b"".join(r["path"] for r in rows)
    code = np.unique(np.frombuffer(turns, f"S{KEY}") if turns else np.empty(0, f"S{KEY}"), return_inverse=True)[1].tolist()
    ends = np.cumsum([0, *(len(r["sizes"]) for r in rows)]).tolist()

    tree, size, ending = SearchTree(), [0], {}
    for i in median_order(len(rows)):
        path = tree.insert(code[ends[i] : ends[i + 1]])
        ending[path[-1]] = rows[i]
        for depth, node in enumerate(path):
            if node == len(size):
                size.append(rows[i]["sizes"][depth - 1])

    total = len(tree.turn)
    convs, first, children, leaves, saved = ([0] * total for _ in range(5))
    for node in range(total):
        end = ending.get(node)
        convs[node], first[node] = (end["n"], end["conv_id"]) if end else (0, None)
    # A node is made after its parent, so going backwards meets all that is below a node before the node.
    for node in range(total - 1, -1, -1):
        leaves[node] += children[node] == 0
        saved[node] += (convs[node] - 1) * size[node]
        if node:
            up = tree.parent[node]
            convs[up] += convs[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])

    key, on_first, on_last = ([None] * total for _ in range(3))
    for side, i in ((on_first, 0), (on_last, len(rows) - 1)):
        name = b""
        for depth, node in enumerate(tree.insert(code[ends[i] : ends[i + 1]])):
            name = hashlib.md5(name + rows[i]["path"][(depth - 1) * KEY : depth * KEY] if depth else b"").digest()
            key[node], side[node] = name, True
    above = [None, *(key[p] for p in tree.parent[1:])]
    ended = [ending[n]["ends"] if n in ending else None for n in range(total)]
    columns = [[shard] * total, key, above, on_first, on_last, tree.depth, first, [None, *(first[p] for p in tree.parent[1:])], convs, children, leaves, saved, size, ended]
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [f.split() for f in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def build_shards(sequences: DataFrame) -> DataFrame:
    """The nodes of every shard of sequences (path, sizes, conv_id, n, ends), shards numbered in path order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                turns += 1 + len(row["sizes"])
                if turns >= SHARD_TURNS:
                    yield shard_nodes(shard, rows)
                    shard, rows, turns = shard + 1, [], 0
        if rows:
            yield shard_nodes(shard, rows)

    return sequences.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(run, NODES)


def merge_edges(nodes: DataFrame) -> DataFrame:
    """The nodes with a key, each merged over its shards.

    Sums over shards count some things once too often where two shards meet:
    what their shared beginnings would save, the next shared turn as a child, and
    a conversation as a leaf if the next shard continues it.
    """
    edges = nodes.where("node is not null")
    following = edges.select("shard").distinct().withColumn("_next", F.lead("shard").over(Window.orderBy("shard")))
    starts = edges.where("on_first").select(F.col("shard").alias("_next"), "node")
    shared = edges.where("on_last").join(following, "shard").join(starts, ["_next", "node"], "left_semi")
    deeper = Window.partitionBy("shard").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    twice = shared.select(
        "node",
        (-(F.count("*").over(deeper) > 1).cast("bigint")).alias("n_children"),
        (-(F.first("n_children").over(deeper) == 0).cast("bigint")).alias("n_leaves"),
        F.sum("size").over(deeper).alias("saved_tokens"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent", "depth", "ends")]
    return edges.unionByName(twice, allowMissingColumns=True).groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same)


def digest_members(sequences: DataFrame) -> DataFrame:
    """For each path_key of sequences (path_key, conv_id): the smallest conv_id, their number n, and ends, a digest of them all.

    ends is the SHA-256 of the ids in ascending order, comma-joined. Ids are
    read in that order and never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, least, n, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            keys, ids = batch.column("path_key"), batch.column("conv_id").to_pylist()
            found: dict[str, list] = {"conv_id": [], "n": [], "ends": []}
            runs = pc.run_end_encode(keys)
            start = 0
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                text = ",".join(map(str, ids[start:end])).encode()
                if key == open_key:
                    digest.update(b"," + text)
                    n += end - start
                else:
                    if n:
                        for column, value in zip(found.values(), (least, n, digest.hexdigest()), strict=True):
                            column.append(value)
                    open_key, least, n, digest = key, ids[start], end - start, hashlib.sha256(text)
                start = end
            yield pa.RecordBatch.from_pydict(found, schema)
        if n:
            yield pa.RecordBatch.from_pydict({"conv_id": [least], "n": [n], "ends": [digest.hexdigest()]}, schema)

    schema = pa.schema({"conv_id": pa.int64(), "n": pa.int64(), "ends": pa.string()})
    return sequences.repartition("path_key").sortWithinPartitions("path_key", "conv_id").mapInArrow(run, "conv_id bigint, n bigint, ends string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in turns (conv_id, turn, role, text).

    A beginning of depth d is a sequence of d turns (role and text), the one of
    depth 0 is empty. Its members are the conversations that start with it;
    conversations (conv_id) may name more of them, which have no turns. Returns
    conv_id (the smallest member), depth, parent_conv_id (the smallest member of
    the beginning one turn shorter), n_convs (members), n_children, n_leaves
    (beginnings that nothing continues, itself included), saved_tokens (UTF-8
    bytes of turns that need no second computation, if what members share is
    computed once, here and further down) and ends_sha256 (see digest_members,
    of the members that end here).

    Turns are in the order of turn, null first; equal turns of a conversation in
    the order of a hash. A null role or text is empty, rows without conv_id are
    left out. Without any conversation there are no rows. A conversation's turns
    are held together as 20 bytes each.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key"), F.octet_length(text).alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(said.alias("said"))
    path = F.unhex(F.array_join("said.key", ""))
    whole = written(whole.select("conv_id", path.alias("path"), F.col("said.size").alias("sizes")))
    sequences = whole.join(digest_members(whole.select(F.md5("path").alias("path_key"), "conv_id")), "conv_id")

    nodes = written(build_shards(sequences))
    merged = written(merge_edges(nodes))
    inner = nodes.where("node is null")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_edges = inner.where("parent is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True).join(parents, "parent", "left")
    every = inner.where("parent is null").unionByName(below_edges, allowMissingColumns=True)
    ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return every.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
