"""The similarity join of shingle sets against all pairs, on texts made up for these tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from catalogsync.llm import shingle_join

DOCS = "doc_id long, text string, name string, size int, signature long"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    top = list(range(len(rows)))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            top[find(i)] = find(j)
    return sorted((rows[i][0], len(s), min(rows[j][0] for j in range(len(rows)) if find(j) == find(i)))
                  for i, s in enumerate(sets))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups(spark, width, percent):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b  c d e f", "x " * 400]
    passage = rng.choices(vocabulary, k=50)
    for length in (6, 9, 15, 40, 120, 700):
        base = rng.choices(vocabulary, k=length)
        texts += [edited(rng, base, rng.randint(0, 1 + length // 40)) for _ in range(12)]
    # Many texts that share a passage, and a chain of near copies whose ends differ.
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(90)]
    chain = rng.choices(vocabulary, k=200)
    for _ in range(60):
        chain[rng.randrange(200)] = f"new{rng.random()}"
        texts.append(" ".join(chain))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCS)
    found = shingle_join.similar_documents(docs, width, percent).collect()
    assert sorted(tuple(r) for r in found) == groups(rows, width, percent)


def test_many_changed_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng, compared, near = random.Random(3), [], shingle_join._near
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(400):  # a few changes leave a copy similar to the text, more do not; some drop words as well
        words = edited(rng, base, rng.randint(1, 6)).split()
        texts.append(" ".join(words[i % 4:]))

    def counted(pairs, *args):
        compared.append(pairs.count())
        return near(pairs, *args)
    monkeypatch.setattr(shingle_join, "_near", counted)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCS)
    assert sorted(map(tuple, shingle_join.similar_documents(docs, 4, 85).collect())) == groups(rows, 4, 85)
    assert sum(compared) < 40 * len(rows)


def test_crowded_signatures_pair_one_set_with_all():
    crowd = range(shingle_join.FEW + 4)
    rows = [(1, 5), (2, 3), (2, 3), (2, 4), (2, 6), *((3, n) for n in crowd), (4, 1), (4, 2)]
    batches = [pa.RecordBatch.from_pylist([{"signature": s, "name": n} for s, n in rows[i:i + 3]]) for i in range(0, len(rows), 3)]
    found = sorted(tuple(r.values()) for b in shingle_join._candidates(iter(batches)) for r in b.to_pylist())
    assert found == [(2, 3, 4, False), (2, 3, 6, False), (2, 4, 6, False), *((3, 0, n, True) for n in crowd), (4, 1, 2, False)]


def test_rows_without_id_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text, "", 0, 0), (7, text, "", 0, 0), (7, text, "", 0, 0), (None, "x", "", 0, 0),
                                  (3, None, "", 0, 0)], DOCS)
    found = sorted(map(tuple, shingle_join.similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (3, 0, 3)], key=str)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_sets_share_a_signature(percent):
    rng, sets = random.Random(percent), []
    for size in (1, 4, 6, 7, 9, 14, 30, 100, 900):
        for _ in range(4):
            base = [rng.getrandbits(64) for _ in range(size)]
            for _ in range(5):
                drop = rng.randint(0, size * (100 - percent) // 100)
                sets.append({*base[drop:], *(rng.getrandbits(64) for _ in range(rng.randint(0, 1 + drop)))})
    hashes = np.concatenate([np.sort(np.array(list(s), np.uint64)) for s in sets])
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found, owner = shingle_join.signatures(hashes, of, np.array([len(s) for s in sets]), percent)
    signed = [set(found[owner == i].tolist()) for i in range(len(sets))]
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] != sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            assert signed[i] & signed[j]
    # The rarest shingles alone give similar sets a signature, too.
    held = Counter(itertools.chain.from_iterable(sets))
    rare = []
    for one in sets:
        shared = sorted((h for h in one if held[h] > 1), key=lambda h: (held[h], h))
        found, ranks = shingle_join.rare_signatures(np.array(shared, np.uint64), len(one), percent)
        rare.append((set(found[ranks < 0].tolist()), set(found[ranks >= 0].tolist())))
    for (a, larger), (b, smaller) in itertools.permutations(zip(sets, rare), 2):
        if len(a) >= len(b) and 100 * len(a & b) >= percent * len(a | b):
            assert larger[0] & smaller[1]
