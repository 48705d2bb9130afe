"""The trie of all conversation prefixes, for planning which prefixes to compute once and share.

Conversations are sorted by their turns and dealt out in ranges. A range's turns are numbered and
its conversations put into a ternary search tree, median first, so that the tree is balanced.
Going through it once from the last node to the first adds up members, leaves and savings. Only
the first and the last conversation of a range share prefixes with other ranges; the nodes on
these two paths are merged afterwards.

Defined cases: turns are ordered by their number, null first, then by role and text; a null role or
text counts as empty; turns without a conversation id belong to no conversation; equal
conversations are one path with several members; a conversation without turns is a member of the
root; no conversations give no nodes, not even a root; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root

#: Turns in a tree; a range with more is divided, a longer conversation has a tree of its own.
BLOCK = 1 << 19

_PARTS = {"path": pa.binary(), "parent_path": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(),
          "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
          "saved": pa.int64(), "size": pa.int64(), "ends": pa.int64()}
_PARTS_TYPE = ", ".join(f"{n} {'binary' if t == pa.binary() else 'long'}" for n, t in _PARTS.items())


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order as an array of ``role`` and ``text``."""
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _median_first(n: int) -> Iterator[int]:
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            yield (middle := (a + b) // 2)
            ranges += [(a, middle), (middle + 1, b)]


class _Tree:
    """A ternary search tree: under a node's ``down`` hang the turns that follow it, themselves a
    search tree by ``less`` and ``more``. Node 0 is the root of the trie."""

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.down = [-1], [0], [0], [0]
        self.parent, self.size, self.members, self.least, self.ends = [0], [0], [0], [None], [None]

    def _new(self, turn: int, parent: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.down, 0), (self.parent, parent),
                              (self.size, size), (self.members, 0), (self.least, None), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int], members: int, least: int) -> list[int]:
        """Add a conversation; the nodes on its path."""
        at, path = 0, [0]
        for turn, size in zip(turns, sizes):
            branch, above, node = self.down, at, self.down[at]
            while node and self.turn[node] != turn:
                branch, above = (self.less if turn < self.turn[node] else self.more), node
                node = branch[node]
            if not node:
                node = branch[above] = self._new(turn, at, size)
            at = node
            path.append(at)
        for node in path:
            self.members[node] += members
            if self.least[node] is None or least < self.least[node]:
                self.least[node] = least
        self.ends[at] = least
        return path


def _paths(turns: list[int]) -> list[bytes]:
    """A name for every prefix, the same in all ranges."""
    names = [b""]
    for i in range(0, len(turns), 2):
        names.append(hashlib.blake2b(names[-1] + b"%d,%d" % (turns[i], turns[i + 1]), digest_size=16).digest())
    return names


def _grow(rows: list[dict]) -> pa.RecordBatch:
    """The nodes of some neighbouring conversations. Those on the first and last path have a
    ``path`` and leave out what lies below others of them; the rest are complete."""
    tree, number, named = _Tree(), {}, {}
    for i in _median_first(len(rows)):
        key = rows[i]["key"]
        turns = [number.setdefault(pair, len(number)) for pair in zip(key[::2], key[1::2])]
        path = tree.insert(turns, rows[i]["sizes"], rows[i]["members"], rows[i]["least"])
        if i in (0, len(rows) - 1):
            named.update(zip(path, _paths(key)))
    n = len(tree.turn)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):  # a node is younger than its parent
        if node not in named:
            saved[node] += (tree.members[node] - 1) * tree.size[node]
            leaves[node] = leaves[node] or 1
            up = tree.parent[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    depth = [0] * n
    for node in range(1, n):
        depth[node] = depth[tree.parent[node]] + 1
    above = [None, *tree.parent[1:]]
    columns = ([named.get(i) for i in range(n)], [named.get(p) for p in above], tree.least, depth,
               [None if p is None else tree.least[p] for p in above], tree.members, children, leaves, saved,
               tree.size, tree.ends)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PARTS.values())], list(_PARTS))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for row in (r for i in range(0, batch.num_rows, 1000) for r in batch.slice(i, 1000).to_pylist()):
            if rows and size + len(row["sizes"]) > BLOCK:
                yield _grow(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row["sizes"]) + 1
    if rows:
        yield _grow(rows)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the merged nodes, which come deepest first, with what lies below others of them."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            children, leaves, saved = below.pop(r["path"], (0, 0, 0))
            r["n_children"] += children
            r["n_leaves"] = r["n_leaves"] + leaves or 1
            r["saved"] += saved + (r["n_convs"] - 1) * r["size"]
            if r["parent_path"] is not None:
                up = below.setdefault(r["parent_path"], [0, 0, 0])
                for i, more in enumerate((1, r["n_leaves"], r["saved"])):
                    up[i] += more
            out.append(r)
        yield pa.RecordBatch.from_pylist(out, pa.schema(list(_PARTS.items())))


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations`` (``conv_id`` and ``turns`` as ``gather_turns`` returns them), as
    two tables.

    Nodes: ``conv_id``, the smallest member, and ``depth``, which together name the node;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of its subtree, the latter in characters that need not be computed again;
    ``ends``, which names the conversations that end here, if any. Members: ``conv_id`` and
    ``ends`` of every conversation."""
    spark = conversations.sparkSession
    checkpoint_root(spark)
    # Two hashes of a turn stand for it: 128 bits, in which different turns don't meet.
    keyed = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(
            F.xxhash64(t["role"], t["text"]), F.xxhash64(F.lit(1), t["text"], t["role"])))).alias("key"),
        F.transform("turns", lambda t: F.char_length(t["text"])).alias("sizes")).checkpoint()
    paths = keyed.groupBy("key").agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("members"),
                                     F.min("conv_id").alias("least")).checkpoint()
    parts = (paths.repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(_trees, _PARTS_TYPE).checkpoint())
    # Few: two paths for each tree.
    shared = parts.where("path IS NOT NULL").groupBy("path").agg(
        F.first("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.first("size").alias("size"), F.min("ends").alias("ends"))
    shared = (shared.select(*_PARTS).coalesce(1).sortWithinPartitions(F.desc("depth"))
              .mapInArrow(_add_up, _PARTS_TYPE).checkpoint())
    nodes = parts.where("path IS NULL").unionByName(shared)
    above = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("_above"))
    nodes = nodes.join(above, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("_above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), "ends")
    return nodes, keyed.select("conv_id", "key").join(paths.select("key", F.col("least").alias("ends")), "key").drop("key")
