"""The prefix tree of conversations: which beginnings many conversations share.

Every distinct turn gets a number, so a conversation is a row of numbers. Equal
conversations are counted first; the distinct ones are dealt to shards by ranges,
so a shard holds neighbours. A shard's task builds ternary search trees of bounded
size: each tree node holds a turn, smaller and larger turns at the same place hang
left and right of it, and what follows the turn hangs below. Sorted conversations
go in median first, which keeps the trees balanced. Only the nodes on the way to a
tree's first and last conversation can go on in its neighbours; a last pass over
these few joins them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import stored

TURNS_AT_ONCE = 200_000
IDS_AT_ONCE = 1 << 14

_COUNTS = "n_convs long, n_children long, n_leaves long, saved long"
_NODES = f"conv_id long, depth long, parent_conv_id long, {_COUNTS}, ending binary, node binary, parent binary"
_SHARD = f"{_NODES}, size long, shard int, tree int, place long"


class Trie(NamedTuple):
    """`nodes` has a row per shared beginning, `endings` one per conversation; both have `ending`."""

    nodes: DataFrame
    endings: DataFrame


def dictionary(turns: DataFrame) -> DataFrame:
    """A number and the length in code points for every distinct turn, by the digest of role and text."""
    return stored(turns.groupBy("turn_key").agg(F.first("size").alias("size"))
                  .withColumn("code", F.monotonically_increasing_id()), "turn-codes")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its turns as numbers, their lengths, and a digest of the numbers."""
    text = lambda column: F.coalesce(F.col(column), F.lit(""))
    keyed = turns.select(
        "conv_id", "turn", F.length(text("text")).alias("size"),
        F.unhex(F.md5(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")))).alias("turn_key"))
    coded = keyed.drop("size").join(dictionary(keyed), "turn_key")
    rows = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "turn_key", "code", "size"))).alias("t"))
    found = rows.select("conv_id", F.col("t.code").alias("codes"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        found = conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
            "conv_id", F.coalesce("codes", F.array().cast("array<bigint>")).alias("codes"),
            F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))
    return stored(found.withColumn("ending", F.unhex(F.md5(F.array_join(F.col("codes").cast("array<string>"), ",")))),
                  "conversations")


class TernaryTree:
    """A ternary search tree over rows of turn numbers, in lists indexed by node; node 0 is the root."""

    def __init__(self) -> None:
        self.code, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.left, self.right, self.below = [-1], [-1], [-1]
        self.members, self.first = [0], [None]
        self.ending: list[bytes | None] = [None]

    def _add(self, code: int, size: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.size, size), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.left, -1), (self.right, -1),
                              (self.below, -1), (self.members, 0), (self.first, None), (self.ending, None)):
            column.append(value)
        return len(self.code) - 1

    def _child(self, parent: int, code: int, size: int) -> int:
        """The node of a turn below another, found or made."""
        links, at = self.below, parent
        while links[at] >= 0:
            at = links[at]
            if self.code[at] == code:
                return at
            links = self.left if code < self.code[at] else self.right
        links[at] = self._add(code, size, parent)
        return links[at]

    def insert(self, codes: list[int], sizes: list[int], members: int, first: int, ending: bytes) -> list[int]:
        """Add a conversation that `members` ids share; returns the nodes on its way."""
        path = [0]
        for code, size in zip(codes, sizes):
            path.append(self._child(path[-1], code, size))
        for node in path:
            self.members[node] += members
            held = self.first[node]
            self.first[node] = first if held is None else min(held, first)
        self.ending[path[-1]] = ending
        return path


def medians(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of each stretch before its halves."""
    stretches = [(0, count)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(middle + 1, end), (start, middle)]


def _tree_rows(held: list[tuple], shard: int, tree_number: int) -> list[tuple]:
    """The nodes of one tree: whole ones, and those that its neighbours may share, in reading order."""
    tree = TernaryTree()
    paths = {k: tree.insert(*held[k]) for k in medians(len(held))}
    edge = {}
    for path in (paths[0], paths[len(held) - 1]):
        digest = hashlib.blake2b(digest_size=16)
        for node in path:
            digest.update(b"%d," % tree.code[node])
            edge.setdefault(node, digest.copy().digest())
    children, leaves, saved = ([0] * len(tree.code) for _ in range(3))
    rows = []
    # A node is made after its parent, so the way back meets children first.
    for node in range(len(tree.code) - 1, -1, -1):
        if node in edge:
            continue
        parent = tree.parent[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * tree.size[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        rows.append((tree.first[node], tree.depth[node], None if parent in edge else tree.first[parent],
                     tree.members[node], children[node], leaves[node], saved[node], tree.ending[node],
                     None, edge.get(parent), None, None, None, None))
    rows += [(tree.first[node], tree.depth[node], None, tree.members[node], children[node], leaves[node], saved[node],
              tree.ending[node], key, edge.get(tree.parent[node]), tree.size[node], shard, tree_number, place)
             for place, (node, key) in enumerate(edge.items())]
    return rows


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[column.split()[0] for column in schema.split(", ")], dtype=object)


def _build(batches: Iterable[pd.DataFrame], turns_at_once: int) -> Iterator[pd.DataFrame]:
    """Trees of a bounded number of turns from the sorted conversations of a shard."""
    shard, number, held, turns = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for row in zip(*(batch[c] for c in ("codes", "sizes", "members", "first", "ending"))):
            held.append((row[0].tolist(), row[1].tolist(), *row[2:]))
            turns += len(row[0]) + 1
            if turns >= turns_at_once:
                yield _frame(_tree_rows(held, shard, number), _SHARD)
                number, held, turns = number + 1, [], 0
    if held:
        yield _frame(_tree_rows(held, shard, number), _SHARD)


def _merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the nodes that neighbouring trees share; only the way to the last one seen is held."""
    way: list[dict] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(way) > depth:
            node = way.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved"] += (node["n_convs"] - 1) * node["size"]
            if way:
                way[-1]["n_children"] += 1
                way[-1]["n_leaves"] += node["n_leaves"]
                way[-1]["saved"] += node["saved"]
            yield tuple(node[column.split()[0]] for column in _NODES.split(", "))

    for batch in batches:
        closed = []
        for row in batch.to_dict("records"):
            depth = row["depth"]
            if depth < len(way) and way[depth]["node"] == row["node"]:
                held = way[depth]
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                held["ending"] = held["ending"] or row["ending"]
                for column in ("n_convs", "n_children", "n_leaves", "saved"):
                    held[column] += row[column]
            else:
                closed += close(depth)
                way.append(row)
        yield _frame(closed, _NODES)
    yield _frame(list(close(0)), _NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                turns_at_once: int = TURNS_AT_ONCE) -> Trie:
    """The tree of all beginnings of conversations.

    `turns` has conv_id, turn, role and text; `conversations` may list further
    conv_ids that have no turns. One tree holds about `turns_at_once` turns. Turns come in order of `turn`, null first; equal
    ones in a fixed order. Null role or text counts as empty. Every distinct row
    of first turns is a node, from the root without turns: its smallest conv_id,
    depth, parent_conv_id (null for the root), the conversations that start so
    (n_convs), its children, the childless nodes under it (itself if it has none),
    and `saved`: what the subtree saves in code points if each shared turn is kept
    once. `ending` is null unless a conversation ends there, and equals that of
    its rows in `endings`. Rows that repeat a turn are turns of their own; rows
    without a conv_id are left out; without conversations there are no nodes.
    """
    rows = sequences(turns.where("conv_id is not null"), conversations)
    distinct = rows.groupBy("ending").agg(F.first("codes").alias("codes"), F.first("sizes").alias("sizes"),
                                          F.count("*").alias("members"), F.min("conv_id").alias("first"))
    shards = distinct.repartitionByRange("codes").sortWithinPartitions("codes")
    built = stored(shards.mapInPandas(lambda batches: _build(batches, turns_at_once), _SHARD), "conversation-trees")
    # Two ways from root to leaf per tree, whatever the number of conversations.
    shared = built.where("node is not null").repartition(1).sortWithinPartitions("shard", "tree", "place")
    joined = stored(shared.mapInPandas(_merge, _NODES), "shared-beginnings")
    nodes = built.where("node is null").select(*joined.columns).union(joined)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("__parent"))
    return Trie(nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "__parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved", "ending"), rows.select("conv_id", "ending"))


def ending_digests(endings: DataFrame) -> DataFrame:
    """Per `ending` the SHA-256 of its conv_ids in decimal, ascending, joined by commas.

    Ids are sorted and written out in blocks of bounded size; one pass then hashes
    the blocks of each ending in order, holding one at a time.
    """
    blocks = endings.groupBy("ending", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        key, held = None, None
        for batch in batches:
            done = []
            for ending, rows in groupby(zip(batch["ending"], batch["ids"]), key=lambda row: row[0]):
                for _, ids in rows:
                    if ending != key:
                        if held:
                            done.append((key, held.hexdigest()))
                        key, held = ending, hashlib.sha256(ids.encode())
                    else:
                        held.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["ending", "ids_sha256"])
        if held:
            yield pd.DataFrame([(key, held.hexdigest())], columns=["ending", "ids_sha256"])

    return (blocks.repartition("ending").sortWithinPartitions("ending", "block").select("ending", "ids")
            .mapInPandas(digest, "ending binary, ids_sha256 string"))
