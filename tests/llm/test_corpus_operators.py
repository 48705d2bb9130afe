"""The corpus operators against plain computations on small rows made up for these tests: nulls,
empty and long texts, repeated rows, clashing extra columns and empty tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from catalogsync.llm import (context_tree, inner_products, packing, quality_rules, sharding, simhash_dedup,
                             source_mixing, token_counts, toxic_segments, warc_zstd)

DOCS = "doc_id long, text string, source string, fp long, key string, size int, n int"
WORDS = ["alpha", "beta,", "Gamma", "delta.", "é́", "日本", "x", "don't"]


def _texts() -> list[str | None]:
    rng = random.Random(1)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(40)]
    long = " ".join(rng.choices([*WORDS, *map(str, range(500))], k=9000))
    near = long.split(" ")
    near[17] = "changed"
    return [None, "", " \n\t ", "one", "a b c a b c\nq\n q\nq\n\n", "  a   b \n c\t", "$$ <|endoftext|> #!", *made,
            made[0], made[0], long, " ".join(near), "THE END " * 60, "\x0b\x1c\x85 \xa0"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 5, "k", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "s1", 5, "k", 1, 2), rows[8]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(rows, *names):
    return sorted((tuple(-1 if r[n] is None else r[n] for n in names) for r in rows), key=str)


def test_quality_measurements(docs, empty):
    def plain(text):
        words = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text or "").split(" ") if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= {i, i + 1, i + 2} if seen[w] > 1 else set()
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(covered))

    ledger = quality_rules.build_ledger(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert _ids(ledger.collect(), "doc_id", *names) == sorted(
        ((-1 if r.doc_id is None else r.doc_id, *plain(r.text)) for r in docs.collect()), key=str)
    assert quality_rules.build_ledger(empty).count() == 0


def test_policies_and_ablations(docs):
    policy = quality_rules.POLICIES["base"]
    ledger = quality_rules.build_ledger(docs, keep=True)
    rows = quality_rules.apply_policy(ledger, policy).collect()
    assert all(r.kept == (r.n_words >= 50 and 2 * r.n_repeat_words <= r.n_words) for r in rows)
    # Filtering the ledger gives back whole input rows.
    assert ledger.where(quality_rules.passes(policy)).select("document.*").columns == docs.columns
    found = {r.rule: r for r in quality_rules.ablations(ledger, policy).collect()}
    few = [r for r in rows if r.failures & 1]
    assert found["few_words"].n_failed == len(few)
    assert found["few_words"].n_only_here == sum(not r.failures & 2 for r in few)


def test_simhash_groups(docs, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    fps = [fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if (fps[i] ^ fps[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    least = {g: min(r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None)
             for g, r in zip(group, rows) if r.doc_id is not None}
    found = simhash_dedup.near_duplicates(docs).collect()
    assert _ids(found, "doc_id", "fp", "component_id") == sorted(
        ((-1 if r.doc_id is None else r.doc_id, f - (f >> 63 << 64), least.get(g, -1))
         for r, f, g in zip(rows, fps, group)), key=str)
    assert simhash_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_of_crowded_fingerprints(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(3)]
    fps = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(60)}
    fps = {f - (f >> 63 << 64) for f in fps} | {b - (b >> 63 << 64) ^ (1 << i) for b in base for i in range(40)}
    table = spark.createDataFrame([(f,) for f in fps], "fp long")

    def groups(pairs):
        top = {f: f for f in fps}
        def find(x):
            while top[x] != x:
                x = top[x]
            return x
        for a, b in pairs:
            top[find(a)] = find(b)
        return sorted(sorted(f for f in fps if find(f) == g) for g in {find(f) for f in fps})

    close = [(a, b) for a, b in itertools.combinations(fps, 2) if ((a ^ b) % 2 ** 64).bit_count() <= distance]
    assert groups([tuple(r) for r in simhash_dedup.links(table, distance).collect()]) == groups(close)


def test_toxic_passages(spark, docs, empty):
    best = toxic_segments.segments(list("aabbaacccaabb"), {"a": 2.0, "b": -1.0, "c": -3.0}, 0.0)
    assert best == [(0, 6, 6.0), (9, 11, 4.0)]
    rng = random.Random(3)
    # Made-up words; "bad0" to "bad4" stand for toxic ones.
    rows = [(i, " ".join(rng.choices([f"w{'abcdefgh'[k]}" for k in range(8)], k=60) + ["bad" + "vwxyz"[rng.randrange(5)]] * (i % 5 == 0)
                         + ["bad" + "vwxyz"[rng.randrange(5)] for _ in range(4 * (i % 5 == 0))]), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_segments.fit(table.drop("toxic"), table.drop("text"), F.col("doc_id") < 400)
    scored = {r.doc_id: r.score for r in toxic_segments.score(table, model).where("doc_id >= 400").collect()}
    assert np.mean([(scored[i] >= 0.5) == toxic for i, _, toxic in rows[400:]]) > 0.97
    assert all(0 <= r.score < 0.5 for r in toxic_segments.score(docs, model).collect())
    nothing = toxic_segments.fit(empty, table.drop("text"))
    assert toxic_segments.score(docs, nothing).where("score between 0 and 1").count() == docs.count()


def test_archives_round_trip(spark, scratch):
    page = "<p>made up</p>" * 100
    rows = [(1, "http://a/\r\nx", page), (2, None, page), (3, "u", page), (3, "u", page), (None, "v", page), (4, "w", None),
            (5, "w", ""), (6, "é", "short"), (7, "z", "long " * 300_000), *((i, f"u{i}", f"page {i} " * 30) for i in range(10, 60))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    warc_zstd.write_archives(table, f"{scratch}/a")
    found = warc_zstd.read_archives(spark, f"{scratch}/a").collect()
    data = [(i, (h or "").encode()) for i, _, h in rows]
    assert _ids(found, "page_id", "payload_bytes", "payload_digest") == sorted(
        ((-1 if i is None else i, len(h), hashlib.sha1(h).hexdigest()) for i, h in data), key=str)
    assert sorted((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == [(1, 3), (2, 3)]
    warc_zstd.write_archives(table.limit(0), f"{scratch}/b")
    assert warc_zstd.read_archives(spark, f"{scratch}/b").count() == 0
    with pytest.raises(ValueError):
        warc_zstd.parse(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")


def test_context_tree_follows_its_definition(docs, empty):
    """Weights over whole trees, computed by recursion for each decision."""
    rows = docs.where("length(text) < 900 or text is null").collect()
    depth, pad = context_tree.DEPTH, bytes([context_tree.END])
    coded = [(r.doc_id, pad * depth + (r.text or "").encode().lower() + pad) for r in rows]
    train = [t for i, t in coded if i is not None and i % 3]
    nodes: dict = {}
    for t in train:
        for i in range(depth, len(t)):
            for k in range(8):
                for d in range(depth + 1):
                    nodes.setdefault(((1 << k) | t[i] >> (8 - k), t[i - d:i]), [0, 0])[t[i] >> (7 - k) & 1] += 1
    below: dict = {}
    for prefix, context in nodes:
        if context:
            below.setdefault((prefix, context[1:]), []).append((prefix, context))

    def block(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    total: dict = {}
    for node in sorted(nodes, key=lambda x: -len(x[1])):
        own = block(*nodes[node])
        total[node] = own if len(node[1]) == depth else np.logaddexp(own, sum(total[c] for c in below[node])) - math.log(2)

    def bit(prefix, t, i, b, d=0):
        node = (prefix, t[i - d:i])
        own = (nodes[node][b] + .5) / (sum(nodes[node]) + 1)
        if d == depth or (prefix, t[i - d - 1:i]) not in nodes:
            return own
        weight = math.exp(block(*nodes[node]) - math.log(2) - total[node])
        return weight * own + (1 - weight) * bit(prefix, t, i, b, d + 1)

    expected = []
    for i, t in coded:
        log = 0.0
        for j in range(depth, len(t)):
            for k in range(8):
                prefix = (1 << k) | t[j] >> (8 - k)
                log += math.log10(bit(prefix, t, j, t[j] >> (7 - k) & 1) if (prefix, b"") in nodes else 0.5)
        expected.append((-1 if i is None else i, round(log, 2)))
    small = docs.where("length(text) < 900 or text is null")
    whole = context_tree.fit(small, F.col("doc_id") % 3 != 0)
    # This one has never seen the texts that it didn't learn from.
    part = context_tree.fit(small.where("doc_id % 3 <> 0"), F.lit(True))
    for model, known in ((whole, True), (part, False)):
        found = context_tree.score(small, model, known=known).collect()
        assert len(found) == len(expected)
        for (i, a), (j, b) in zip(sorted(expected), sorted((-1 if r.doc_id is None else r.doc_id, r.score) for r in found)):
            assert i == j and abs(a - b) < 0.02
    assert context_tree.score(empty, context_tree.fit(empty, F.lit(True))).count() == 0


def test_mix_of_overlapping_sources(spark, docs, empty):
    rng = random.Random(5)
    rows = [(i, rng.choice([["a"], ["a", "b"], ["b"], ["c"], None]), rng.randint(0, 40)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source array<string>, words long")
    weights = {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0}
    mixed = source_mixing.mix(table, lambda s: {x: weights[x] for x in s}, size=F.col("words")).collect()
    taken, sizes = Counter(), Counter()
    for r in mixed:
        assert r.mix_copies <= 3 and len(r.mix_sources) == r.mix_copies
        assert set(r.mix_sources) <= set(r.source or [None])
        for s in r.source or [None]:
            sizes[s] += r.words
        for s in r.mix_sources:
            taken[s] += r.words
    goal = source_mixing.targets(dict(sizes), weights)
    assert all(abs(taken[s] - goal[s]) <= 45 for s in goal)
    assert source_mixing.mix(docs).count() == docs.count() and source_mixing.mix(empty).count() == 0


def test_targets_share_what_is_over():
    assert source_mixing.targets({"a": 100, "b": 10, "c": 90}, {"a": 1, "b": 8, "c": 1}) == {"a": 85.0, "b": 30.0, "c": 85.0}


@pytest.mark.parametrize("block", [7, 16_384])
def test_largest_products(spark, monkeypatch, block):
    monkeypatch.setattr(inner_products, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6) * rng.choice([0.1, 1, 3])]) for i in range(60)]
    vectors += [(100 + i, vectors[3][1]) for i in range(5)] + [(200, None), (201, [1.0, None]), (202, [float("nan")]), (None, [1.0]), (203, [2.5])]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<float>, norm int")
    valid = {i: np.floor(np.array(np.float32(v), float) * 256) for i, v in vectors[:65]} | {203: np.array([640.0])}
    expected = []
    for q in (i for i in valid if i % 10 == 0):
        best = sorted((-int(sum(a * b for a, b in zip(valid[q], v))), i) for i, v in valid.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = inner_products.largest_products(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # A repeated id asks once, with its longest vector, and each of its rows can be found.
    again = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (0, [2.0]), (1, [3.0]), (1, [3.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    found = inner_products.largest_products(again, F.col("vec_id") == 0, scale=1.0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 6), (0, 2, 1, 6), (0, 3, 2, 2)]
    assert inner_products.largest_products(table.limit(0), F.lit(True)).count() == 0


def test_packing_plan_and_layout(docs, empty, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    expected = []
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 512 or 512 if len(ids) > 512 else len(ids)
        cuts = [0, *range(first, len(ids) + 1, 512)]
        expected += [(-1 if r.doc_id is None else r.doc_id, j, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for j, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    packed = packing.pack(packing.pieces(docs, tokenizer, 512), 512).collect()
    assert _ids(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(expected, key=str)
    for _, rows in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in rows:
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert packing.pack(packing.pieces(empty, tokenizer)).count() == 0


def test_reduction_keeps_the_best_number_of_sequences():
    def best(items, capacity):
        fewest = len(items)
        def place(i, room):
            nonlocal fewest
            if len(room) >= fewest:
                return
            if i == len(items):
                fewest = len(room)
                return
            for j in range(len(room)):
                if room[j] >= items[i] and room[j] not in room[:j]:
                    place(i + 1, [*room[:j], room[j] - items[i], *room[j + 1:]])
            place(i + 1, [*room, capacity - items[i]])
        place(0, [])
        return fewest

    rng = random.Random(7)
    for _ in range(150):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = dict(Counter(items))
        fixed = packing.reduce(counts, 20)
        rest = sorted(Counter(counts).elements(), reverse=True)
        assert sum(g.n for g in fixed) + best(rest, 20) == best(items, 20)
        assert Counter(items) == Counter(counts) + sum((Counter({x: k * g.n}) for g in fixed for x, k in g.parts), Counter())


def test_shards(spark, docs, empty):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy " * 20).otherwise(
        F.repeat(F.col("id").cast("string"), (F.col("id") % 40).cast("int"))).alias("text"))
    found = sharding.shard(rows, 24, range_bytes=10_000).toPandas()
    sizes = found.groupby("shard").shard_size.sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() < 0.01 * sizes.mean() + 400
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert sharding.shard(docs, 4).count() == docs.count() and sharding.shard(empty, 4).count() == 0


def test_token_counts_equal_the_library(docs, empty, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    found = token_counts.count_tokens(docs, tokenizer)
    assert _ids(found.collect(), "doc_id", "n_bytes", "n_tokens") == sorted(
        ((-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()),
          len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()), key=str)
    assert token_counts.count_tokens(empty, tokenizer).count() == 0
