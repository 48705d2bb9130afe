"""The trie of conversation prefixes against a plain one, on chat turns made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from catalogsync.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string, depth int"


def plain(turns):
    """Nodes and members by the definition."""
    own = defaultdict(list)
    for c, number, role, text in turns:
        own[c].append((number is not None, number or 0, role or "", text or ""))
    own = {c: tuple(t[2:] for t in sorted(v)) for c, v in own.items() if c is not None}
    members = defaultdict(list)
    for c, path in own.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in below if p}
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            sorted(c for c in convs if own[c] == path))
    return nodes


def found(conversations):
    nodes, members = prefix_trie.prefix_trie(conversations)
    ends = defaultdict(list)
    for r in members.collect():
        ends[r.ends].append(r.conv_id)
    rows = nodes.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                   sorted(ends[r.ends]) if r.ends is not None else []) for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_trie(spark, seed):
    rng = random.Random(seed)
    turns = [(c, i, rng.choice(["user", "bot"]), rng.choice(["hi", "yes", "no?"])) for c in range(60)
             for i in range(rng.randint(1, 6))]
    turns += [(70 + c, i, "user", f"{i}") for c in range(40) for i in range(5)]  # equal conversations
    turns += [(200, None, None, None), (201, 1, "user", None), (201, 1, "user", ""), (None, 1, "user", "hi"),
              *((300, i, "bot", "日本") for i in range(700))]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    assert found(prefix_trie.gather_turns(table)) == plain(turns)


def test_empty_conversations(spark):
    turns = prefix_trie.gather_turns(spark.createDataFrame([(1, 1, "user", "hi", "", 0)], TURNS))
    without = turns.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns")
    assert found(turns.union(without)) == {(1, 0): (None, 2, 1, 1, 0, [2]), (1, 1): (1, 1, 0, 1, 0, [1])}
    assert found(turns.limit(0)) == {}


def test_small_trees_are_merged(spark, monkeypatch):
    """A range dealt out over many trees gives the same nodes as one tree."""
    rng = random.Random(5)
    keys = sorted({tuple(x for _ in range(rng.randint(0, 5)) for x in (rng.randint(0, 2), 7)) for _ in range(80)})
    rows = [{"key": list(k), "sizes": [1] * (len(k) // 2), "members": 1, "least": i} for i, k in enumerate(keys)]
    whole = {(r["conv_id"], r["depth"]): r for r in prefix_trie._grow(rows).to_pylist() if r["path"] is None}
    monkeypatch.setattr(prefix_trie, "BLOCK", 12)
    import pyarrow as pa
    batch = pa.RecordBatch.from_pylist(rows)
    parts = [b.to_pylist() for b in prefix_trie._trees(iter([batch]))]
    assert len(parts) > 5
    merged = defaultdict(list)
    for r in (r for p in parts for r in p if r["path"] is not None):
        merged[r["path"]].append(r)
    sums = ("n_convs", "n_children", "n_leaves", "saved")
    shared = [v[0] | {k: sum(r[k] for r in v) for k in sums} | {"conv_id": min(r["conv_id"] for r in v)} for v in merged.values()]
    shared.sort(key=lambda r: -r["depth"])
    done = next(prefix_trie._add_up(iter([pa.RecordBatch.from_pylist(shared, pa.schema(list(prefix_trie._PARTS.items())))]))).to_pylist()
    every = {(r["conv_id"], r["depth"]): r for r in [*done, *(r for p in parts for r in p if r["path"] is None)]}
    for name, node in whole.items():
        assert all(every[name][k] == node[k] for k in sums)
    root = every[0, 0]
    assert (root["n_convs"], root["saved"]) == (len(keys), sum(r["saved"] for r in every.values() if r["depth"] == 1))
