"""Every corpus job over whole tables against a plain computation of what it promises."""

from __future__ import annotations

import hashlib
import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from catalogsync.llm import jobs, source_mixing


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _fold(i: int) -> int:
    return zlib.crc32(str(i).encode()) % 5


def _groups(ids: list[int], linked) -> dict[int, int]:
    """The smallest id reachable from each, by comparing all pairs."""
    group = {i: i for i in ids}
    for i, j in itertools.combinations(ids, 2):
        if group[i] != group[j] and linked(i, j):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_quality_verdicts(spark, folder, texts):
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len(_words(t)) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_near_duplicate_groups(spark, folder, texts):
    def fingerprint(text):
        words = _words(text)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = _groups(list(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    found = jobs.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_similar_document_groups(spark, folder, texts):
    sets = {i: {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if (w := _words(t)) else set() for i, t in texts.items()}
    group = _groups(list(texts), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    found = jobs.similar_document_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


def test_toxicity_of_documents_set_aside(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert all(r.held_out == (_fold(r.doc_id) == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)
    held = [r.predicted == toxic[r.doc_id] for r in rows if r.held_out and toxic.get(r.doc_id) is not None]
    assert np.mean(held) > 0.95
    # Labels of documents set aside change nothing.
    aside = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels.withColumn("toxic", F.when(aside, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{scratch}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{scratch}/documents.parquet")
    again = {r.doc_id: r.score for r in jobs.toxicity_scores(spark, scratch).collect()}
    assert all(abs(again[r.doc_id] - r.score) < 1e-6 for r in rows)


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for i, html in sorted(pages.items()):
        last[html] = i
    expected = {i: (len(h), hashlib.sha1(h).hexdigest(), *(("revisit", last[h]) if len(h) >= 1000 and last[h] != i else ("response", None)))
                for i, h in pages.items()}
    found = jobs.page_archives(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    assert len(found) == len(pages)


def test_text_likelihoods(spark, folder, texts):
    tokens = {i: [*_words(t), b""] for i, t in texts.items()}  # no word is empty, so this stands for the end
    counts = Counter(w for i, ws in tokens.items() if _fold(i) != 1 for w in ws)
    n, v = counts.total(), len(counts)
    found = {r.doc_id: r for r in jobs.text_likelihoods(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            _fold(i) == 1, len(tokens[i]), sum(w in counts for w in tokens[i]), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-6) and r.score < 0


def test_source_mix(spark, data_dir):
    rows = jobs.source_mix(spark, f"{data_dir}/sf0.01").collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.taken == 0 if r["size"] == 0 else r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:  # sources at three times their size leave the rest to others
        left = size.total() - sum(3 * size[s] for s in full)
        share = left / sum(w for s, w in weight.items() if s not in full)
        over = {s for s in size if s not in full and weight[s] * share > 3 * size[s]}
        if not over:
            break
        full |= over
    for s in size:
        assert math.isclose(target[s], 3 * size[s] if s in full else weight[s] * share, rel_tol=1e-6)
        assert abs(taken[s] - target[s]) <= 0.01 * target[s]


def test_flow_is_the_cheapest():
    """Against all ways to divide whole words."""
    patterns = {("a",): 3, ("a", "b"): 4, ("b",): 2}
    for a, b in ((3, 2), (6, 3), (9, 2), (2, 8), (8, 8)):
        costs = []
        for x, y in itertools.product(range(a + 1), range(b + 1)):  # what the shared pattern gives to each
            uses = {("a",): a - x, ("a", "b"): x + y, ("b",): b - y}
            if all(n <= 3 * patterns[p] for p, n in uses.items()):
                costs.append(sum(i // patterns[p] for p, n in uses.items() for i in range(n)))
        flow = source_mixing.cheapest_flow(patterns, {"a": float(a), "b": float(b)})
        assert [round(sum(f.get(s, 0) for f in flow.values())) for s in "ab"] == [a, b]
        used = {p: round(sum(f.values())) for p, f in flow.items()}
        assert sum(i // patterns[p] for p, n in used.items() for i in range(n)) == min(costs)


def test_nearest_by_product(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    name = next(f for f in rows[0].asDict() if isinstance(rows[0][f], list))
    whole = {r.vec_id: np.floor(256 * np.array(r[name], float)).astype(int) for r in rows
             if r[name] is not None and all(x is not None and math.isfinite(x) for x in r[name])}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = jobs.nearest_by_product(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_packed_sequences_hold_all_tokens(spark, folder, texts):
    counted = {r.doc_id: r for r in jobs.document_tokens(spark, folder).collect()}
    assert {i: r.n_bytes for i, r in counted.items()} == {i: len((t or "").encode()) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 512) for r in counted.values())
    length, places = Counter(), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        length[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert length == {i: r.n_tokens + 1 for i, r in counted.items()}
    for held in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    fewest = -(-length.total() // 2048)
    assert len(places) <= fewest + 1


def test_byte_shards(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.byte_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 8, None if t is None else zlib.crc32(t.encode())) for i, t in texts.items()}
    shard, slots, size = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        assert r.law == "bytes" and r.grown_shard is None
        shard[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shard.values())  # equal texts stay together
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.15 * size.total() / 24
