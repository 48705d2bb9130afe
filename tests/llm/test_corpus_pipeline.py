"""The pipeline on small documents made up for these tests, with odd rows and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, source string, document int, fp long, key string, mix_hash long, _before int"
STAGES = dict(corpus_pipeline.STAGES)


def _text(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def _rows(texts: list[tuple]) -> list[tuple]:
    return [(i, t, s, 1, 2, "k", 3, 4) for i, t, s in texts]


@pytest.fixture(scope="module")
def docs(spark):
    plain = [(i, _text(i), f"s{i % 3}") for i in range(60)]
    odd = [(100, None, "s0"), (101, "", None), (102, _text(102, 6000), None), (None, _text(103), "s1"), (None, _text(5), "s1"),
           (7, _text(7), "s1"), (7, _text(104), "s1"), (105, _text(8), "s2"), (106, _text(8), "s2")]
    return spark.createDataFrame(_rows(plain + odd), DOCS)


def _kept(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_quality_stage_drops_texts_without_enough_words(spark, docs, scratch):
    kept = STAGES["quality rules"](spark, docs, scratch)
    assert kept.columns == docs.columns
    assert _kept(docs) - _kept(kept) == Counter({(100, None): 1, (101, ""): 1})


def test_one_document_of_each_group_stays(spark, docs, scratch):
    kept = STAGES["near duplicates"](spark, docs, scratch)
    assert kept.columns == docs.columns
    # Of equal texts, the smallest id stays; a text that shares its id with another stays too.
    gone = [(101, ""), (None, _text(5)), (7, _text(7)), (105, _text(8)), (106, _text(8))]
    assert _kept(docs) - _kept(kept) == Counter(gone) and (7, _text(104)) in _kept(kept)


def test_mix_returns_whole_documents(spark, docs, scratch):
    mixed = STAGES["source weights"](spark, docs, scratch)
    assert mixed.columns == docs.columns
    taken, given = _kept(mixed), _kept(docs)
    assert taken and all(n <= 3 * given[row] for row, n in taken.items())


def test_toxicity_stage_without_labels_keeps_all(spark, docs, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = STAGES["toxicity"](spark, docs, scratch)
    assert kept.columns == docs.columns and _kept(kept) == _kept(docs)


def test_toxicity_stage_drops_toxic_texts(spark, scratch):
    # Made-up words; "vile" stands for a toxic one.
    rows = [(i, _text(i) + " vile" * (5 * (i % 4 == 0)), "s0") for i in range(400)]
    marked = spark.createDataFrame(_rows([*rows, (None, _text(400), "s0"), (401, None, "s0")]), DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = STAGES["toxicity"](spark, marked, scratch)
    assert _kept(kept) == _kept(marked.where("text is null or not contains(text, 'vile')"))


@pytest.mark.parametrize("rows", [None, 0])
def test_all_stages(spark, docs, scratch, rows):
    table = docs if rows is None else docs.limit(rows)
    table.write.parquet(f"{scratch}/documents.parquet")
    # These labels say nothing about the texts; some belong to no document.
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(80)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "piece", "length", "sequence_id", "offset"} <= set(packed.columns)
    assert (packed.count() > 0) == (rows is None)
