"""Toxic passages as maximum-scoring segments of token log-odds.

Each token gets the log-odds of appearing in toxic rather than other documents, with a Dirichlet
prior from all training text, so rare tokens stay near zero; a document counts a token once, and
exact copies count once, so that repetition is no evidence. Every other token costs a little, so the
sum rises only where toxic tokens stand close together. One linear scan finds all maximal
segments. A segment's score is judged as an extreme value: a longer text reaches a given score by
chance more often. The most significant passages give the document's probability.

The model is fitted on at most ``TRAIN_ROWS`` labelled documents, which also bound its tokens; every
document is scored on its whole text, however long.

Defined cases: a null or empty text has no passages and gets the probability of a text without
any; labels that are null or belong to no document are ignored; without labelled documents of both
kinds every score is the share of toxic ones; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

TRAIN_ROWS = 40_000
#: Weight of the prior against the counts; the least z-score of a token that counts; the cost of
#: any other token.
PRIOR, LEAST_Z, COST = 0.1, 4.0, 0.02
WORD = re.compile(r"[^\W\d_]+")
SPANS = "array<struct<start:int,end:int,score:double,expected:double>>"


@dataclass(frozen=True)
class Model:
    """Token scores, the extreme-value scale and the curve from significance to probability."""

    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    rate: float = 1e-3
    slope: float = 0.0
    level: float = -3.0

    def log_expected(self, score: float, n_tokens: int) -> float:
        """Log of how many segments of at least ``score`` a clean text of this length has by chance."""
        return math.log(self.rate * max(n_tokens, 1)) - self.decay * score

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.level, -30, 30)))


def segments(tokens: list[str], weights: dict[str, float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), disjoint and in order, in linear time.

    Only tokens with a positive score can start or end one, so just these are visited. A segment
    is merged with the last earlier one that starts lower, as long as that raises the sum."""
    found: list[list] = []  # start, end, sum before, sum after, the last earlier one that starts lower
    total, last = 0.0, 0
    for i, w in enumerate(map(weights.get, tokens)):
        if w is None:
            continue
        total -= cost * (i - last)
        last = i + 1
        if w <= 0:
            total += w
            continue
        new = [i, i + 1, total, total + w, -1]
        total += w
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new[0], new[2] = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _evidence(model: Model, spans: list, n_tokens: int) -> float:
    """Minus the log of the joint chance of the passages found, none giving zero."""
    return sum(max(0.0, -model.log_expected(s, n_tokens)) for _, _, s in spans)


def _counts(train: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for b in batches:
            for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                for t in set(_tokens(text)):
                    seen.setdefault(t, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), *(pa.array((v[k] for v in seen.values()), pa.int64()) for k in (0, 1))],
            ["token", "clean", "toxic"])

    return (train.select("text", F.col("toxic").cast("int").alias("label"))
            .mapInArrow(rows, "token string, clean long, toxic long")
            .groupBy("token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _log_odds(counts: DataFrame) -> dict[str, float]:
    """Scores of all telling tokens."""
    total = counts.agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t")).first()
    if not total.c or not total.t:
        return {}
    prior, extra = PRIOR * (F.col("clean") + F.col("toxic")), PRIOR * (total.c + total.t)
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    scored = counts.select(
        "token",
        (F.log(a / (total.t + extra - a)) - F.log(b / (total.c + extra - b))).alias("w"),
        F.sqrt(1 / a + 1 / b).alias("sd"))
    return {r.token: r.w for r in scored.where(F.abs("w") > LEAST_Z * F.col("sd")).collect()}


def fit(docs: DataFrame, labels: DataFrame, use: Column | None = None, toxic: str = "toxic",
        id_col: str = "doc_id", text_col: str = "text", rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of the id. ``use``, a
    condition on ``doc_id``, keeps others out of training."""
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(toxic).alias("toxic"))
              .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()))
    chosen = (chosen if use is None else chosen.where(use)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    train = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "doc_id").persist())  # at most ``rows`` ids and labels
    try:
        once = train.groupBy(F.xxhash64("text"), "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
        weights = _log_odds(_counts(train.join(F.broadcast(once), "doc_id", "left_semi")))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                out = []
                for text in b.column(0).to_pylist():
                    tokens = _tokens(text)
                    out.append((len(tokens), [s for _, _, s in segments(tokens, weights)]))
                yield pa.RecordBatch.from_arrays(
                    [b.column(1), pa.array([n for n, _ in out]), pa.array([s for _, s in out], pa.list_(pa.float64()))],
                    ["toxic", "n", "scores"])

        seen = train.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
            best, "toxic int, n long, scores array<double>").collect()
    finally:
        train.unpersist()
    return _calibrate(weights, seen)


def _calibrate(weights: dict[str, float], seen: list) -> Model:
    """Scale of chance scores from clean documents, then a logistic curve over the evidence."""
    share = (sum(r.toxic for r in seen) + 0.5) / (len(seen) + 1)
    if not weights:
        return Model(level=float(np.log(share / (1 - share))))
    clean = [r for r in seen if not r.toxic]
    chance = np.array([s for r in clean for s in r.scores] or [1.0])
    # Scores above a threshold fall off exponentially; the rate is how often they occur at all.
    decay = float(np.clip(1 / max(chance.mean(), 1e-6), 0.2, 3.0))
    rate = max(len(chance), 1) / max(sum(r.n for r in clean), 1)
    model = Model(weights, decay, rate)
    x = np.array([_evidence(model, [(0, 0, s) for s in r.scores], r.n) for r in seen])
    y = np.array([r.toxic for r in seen], float)
    design, beta = np.stack([x, np.ones_like(x)], 1), np.array([0.0, np.log(share / (1 - share))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return Model(weights, decay, rate, float(max(beta[0], 0.0)), float(beta[1]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", keep: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1) and ``passages``, the significant segments as
    token positions with their score and the number expected by chance; with ``keep`` also
    ``document``, the row of ``docs``, so that filtering needs no join."""
    kept = ["document"] * keep

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            evidence, spans = [], []
            for text in b.column(1):
                tokens = _tokens(text.as_py())
                found = segments(tokens, model.weights)
                evidence.append(_evidence(model, found, len(tokens)))
                spans.append([{"start": s, "end": e, "score": x, "expected": v} for s, e, x in found
                              if (v := math.exp(model.log_expected(x, len(tokens)))) < 1])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(model.probability(np.array(evidence, float))), pa.array(spans, kind), *b.columns[2:]],
                ["doc_id", "score", "passages", *kept])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         *[F.struct("*").alias("document")] * keep)
    schema = StructType([source.schema["doc_id"], StructField("score", DoubleType()),
                         StructField("passages", DataType.fromDDL(SPANS)), *(source.schema[c] for c in kept)])
    return source.mapInArrow(rows, schema)
