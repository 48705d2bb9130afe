"""A byte-level language model by context-tree weighting.

Each byte is coded as eight binary decisions. For each decision, the Krichevsky-Trofimov estimate
in every context from no byte to the last ``DEPTH`` bytes is mixed by the weights that follow from
how well each context explained the training text. Training counts are frozen before scoring, so
the probability of a text depends on no other scored text, and those of all texts sum to one.

All statistics are of byte strings of ``DEPTH + 1`` bytes (``gram``, packed into one long), counted
over the whole corpus with a combiner in each task. Contexts that share their last three bytes form
a subtree of their own, of at most 2 ** 24 strings, and are folded together; the levels above are
summed one by one, and their nodes, fewer than 2 ** 24, are sent to all tasks. Frequent strings and
words are then looked up in tables of a fixed size, and what they lack is joined, so every byte and
word of every text counts at any corpus size.

Defined cases: a null or empty text codes only its end; repeated rows are scored alike; null ids
are kept; an empty training set gives every bit one half; extra columns are ignored; an empty table
gives no scores; very long texts are used whole, in memory one at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root

DEPTH = 5
END = 0xFF  # never part of UTF-8: marks the end of a text and fills the context before it
#: Context bytes that name a subtree.
TOP = 3
#: Slots of the table of frequent strings, frequent words, and strings folded in one task.
SLOT_BITS, WORDS, FOLDED = 22, 100_000, 400_000
#: Bytes of text worked on at once, and counts held by a task before it passes them on.
CHUNK, HELD = 1 << 20, 1_500_000
END_WORD = b""  # no word is empty


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The string that ends at each byte of the texts and at their ends, and where each text starts."""
    pad = bytes([END]) * DEPTH
    data = np.frombuffer(pad + b"".join(t + pad for t in texts), np.uint8)
    gram = np.zeros(len(data) - DEPTH, np.int64)
    for j in range(DEPTH + 1):
        gram = (gram << 8) | data[j:len(data) - DEPTH + j]
    sizes = np.array([len(t) + DEPTH for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    real = np.ones(len(gram), bool)  # all but the filling after each end
    ends = starts + sizes - DEPTH
    for j in range(1, DEPTH):
        real[ends + j] = False
    return gram[real], starts - np.arange(len(texts)) * (DEPTH - 1)


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The lower-cased texts of a batch in runs of about ``CHUNK`` bytes."""
    held, size = [], 0
    for t in column.cast(pa.binary()):
        held.append((t.as_py() or b"").lower())
        size += len(held[-1])
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a block with these counts."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        y = x + 6  # Stirling's series is exact enough from here on
        low = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
        return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - low

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weigh(block: np.ndarray, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of a node's weighted probability, and the weight of its own estimate."""
    total = np.logaddexp(block, children) - np.log(2)
    return total, np.exp(block - np.log(2) - total)


def fold(gram: np.ndarray, n: np.ndarray, top: int) -> Iterator[tuple]:
    """For each of the eight decisions: the root of each string's subtree at depth ``top`` with its
    zeros, ones and log of the weighted probability, each string's root, and the probability of its
    bit mixed from ``top`` down. Contexts without training bytes don't take part."""
    symbol = gram & 255
    for k in range(8):
        bit, prefix = symbol >> (7 - k) & 1, (1 << k) | symbol >> (8 - k)
        levels = []
        for d in range(top, DEPTH + 1):
            node = (gram >> 8 & (1 << 8 * d) - 1) << 8 | prefix
            names, first, at = np.unique(node, return_index=True, return_inverse=True)
            ones = np.bincount(at, n * bit, len(names))
            levels.append((names, first, at, np.bincount(at, n, len(names)) - ones, ones))
        mixed = total = None
        for names, first, at, zeros, ones in reversed(levels):
            block = _log_block(zeros, ones)
            own = (np.where(bit, ones[at], zeros[at]) + 0.5) / (zeros + ones + 1)[at]
            if mixed is None:
                total, mixed = block, own
            else:
                children = np.bincount(at[below_first], total, len(names))
                total, weight = _weigh(block, children)
                mixed = np.where(below_seen, weight[at] * own + (1 - weight[at]) * mixed, own)
            below_first, below_seen = first, (zeros + ones)[at] > 0
        yield names, zeros, ones, total, at, np.where(below_seen, mixed, np.nan)


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with their counts and the sum of their children's weighted probabilities: their own
    weighted probability, estimate of a one, and its weight."""
    for b in batches:
        zeros, ones, below = (c.to_numpy() for c in b.columns[1:])
        total, weight = _weigh(_log_block(zeros, ones), below)
        yield pa.RecordBatch.from_arrays(
            [*b.columns[:3], *map(pa.array, (total, (ones + 0.5) / (zeros + ones + 1), weight))],
            ["node", "zeros", "ones", "total", "one", "weight"])


def _upper_levels(roots: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """The nodes with training bytes above the subtrees, from the deepest level up: their sorted
    names, estimates of a one, and weights. Each list ends with a name that no node has."""
    levels, nodes = [], roots
    for depth in reversed(range(TOP)):
        parent = F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("node")
        sums = nodes.groupBy(parent).agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "total"))).where("zeros + ones > 0")
        nodes = sums.mapInArrow(
            _weighed, "node long, zeros double, ones double, total double, one double, weight double").checkpoint()
        table = nodes.select("node", "one", "weight").toArrow()
        node, one, weight = (table.column(c).to_numpy() for c in table.column_names)
        order = np.argsort(node)
        levels.append((np.append(node[order], 1 << 62), np.append(one[order], np.nan), np.append(weight[order], np.nan)))
    return levels


def _log_probabilities(gram: np.ndarray, n: np.ndarray, levels: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Log10 of the probability of each string's last byte after the ones before it."""
    out, symbol = np.zeros(len(gram)), gram & 255
    for k, (roots, *_, at, mixed) in enumerate(fold(gram, n, TOP)):
        bit = symbol >> (7 - k) & 1
        for depth, (names, one, weight) in zip(reversed(range(TOP)), levels):
            node = roots & (1 << 8 * (depth + 1)) - 1
            place = np.searchsorted(names, node)
            place[names[place] != node] = len(names) - 1
            own, share = one[place][at], weight[place][at]
            own = np.where(bit, own, 1 - own)
            mixed = np.where(np.isnan(mixed), own, share * own + (1 - share) * mixed)
        out += np.log10(np.where(np.isnan(mixed), 0.5, mixed))
    return out


def _word_key(word: bytes) -> int:
    """A word's key: negative, so that it is never a string's."""
    return ~(xxhash.xxh64_intdigest(word) >> 1)


def _count(source: DataFrame) -> DataFrame:
    """``key`` and ``n``: how often each string and word occurs in training texts. Strings of other
    texts are listed with 0, so that the model has a probability for each."""

    def merged(keys: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
        names, at = np.unique(np.concatenate(keys), return_inverse=True)
        return names, np.bincount(at, np.concatenate(counts), len(names)).astype(np.int64)

    def batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    def word_batch(words: Counter) -> pa.RecordBatch:
        return batch(np.fromiter(map(_word_key, words), np.int64, len(words)),
                     np.fromiter(words.values(), np.int64, len(words)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, words, size = [], [], Counter(), 0
        for b in batches:
            for use in (True, False):
                for texts in _chunks(b.column(1).filter(pc.equal(b.column(2), use))):
                    names, n = np.unique(_grams(texts)[0], return_counts=True)
                    keys.append(names)
                    counts.append(n * use)
                    size += len(names)
                    if use:
                        for t in texts:
                            words.update(t.split())
                        words[END_WORD] += len(texts)
                    if len(words) > 2 * WORDS:
                        yield word_batch(words)
                        words = Counter()
                    if size > HELD:
                        names, n = merged(keys, counts)
                        keys, counts, size = [names], [n], len(names)
                        if size > HELD // 2:
                            yield batch(names, n)
                            keys, counts, size = [], [], 0
        if keys:
            yield batch(*merged(keys, counts))
        yield word_batch(words)

    return source.mapInArrow(rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a partition, which holds whole subtrees."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and weighted probabilities of the subtrees' roots, summed by the node above."""
    gram, n = _whole(batches)
    for names, zeros, ones, total, *_ in fold(gram, n, TOP) if len(gram) else ():
        nodes, at = np.unique(names & (1 << 8 * TOP) - 1, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), *(pa.array(np.bincount(at, x, len(nodes))) for x in (zeros, ones, total))],
            ["node", "zeros", "ones", "total"])


def _frequent(table: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, ``limit`` at most, cut between powers of 2 ** 0.25."""
    step = F.floor(4 * F.log2(F.col("n").cast("double")))
    seen = table.where("n > 0")
    least, total = None, 0
    for r in sorted(seen.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += r["count"]
        if total > limit:
            break
        least = r.step
    return seen.where("false") if least is None else seen.where(step >= least)


class Lookup:
    """What a task looks up without a join: the frequent strings by hashed slot, the more frequent
    one where two meet, and the frequent words."""

    def __init__(self, strings: pa.Table, words: pa.Table):
        gram, n, value = (strings.column(c).to_numpy() for c in ("key", "n", "value"))
        order = np.argsort(n, kind="stable")
        at = self.slot(gram[order])
        self.gram, self.value = np.full(1 << SLOT_BITS, -1, np.int64), np.zeros(1 << SLOT_BITS, np.float32)
        self.gram[at], self.value[at] = gram[order], value[order]
        self.words = dict(zip(words.column("key").to_pylist(), words.column("n").to_pylist()))

    @staticmethod
    def slot(gram: np.ndarray) -> np.ndarray:
        mixed = gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class WordScores(dict):
    """Log10 of the smoothed share of a frequent word, NaN for others; filled as words come up."""

    def __init__(self, words: dict[int, int], total: float):
        super().__init__()
        self.words, self.total = words, total

    def __missing__(self, word: bytes) -> float:
        if len(self) > 2 * WORDS:
            self.clear()
        n = self.words.get(_word_key(word))
        self[word] = score = float("nan") if n is None else float(np.log10((n + 0.5) / self.total))
        return score


@dataclass(frozen=True)
class Model:
    """``table`` has a probability (``value``, log10) for every string and a count for every word."""

    table: DataFrame
    lookup: Broadcast
    n_tokens: int
    n_words: int


def fit(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from the rows of ``docs`` for which ``train``, a condition on ``doc_id``, holds. The
    model then knows every string in the texts of ``docs``, all of them."""
    checkpoint_root(docs.sparkSession)
    return _model(_count(_source(docs, train, id_col, text_col)).checkpoint())


def extend(model: Model, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """The same model, which now also knows every string in the texts of ``docs``. It learns nothing
    from them: where they bring new contexts, shorter ones decide."""
    new = _count(_source(docs, F.lit(False), id_col, text_col))
    return _model(model.table.select("key", "n").union(new).groupBy("key").agg(F.sum("n").alias("n")).checkpoint())


def _model(counts: DataFrame) -> Model:
    words, grams = counts.where("key < 0"), counts.where("key >= 0")
    tokens = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    subtree = F.shiftright("key", 8).bitwiseAND((1 << 8 * TOP) - 1)
    trees = grams.repartition(grams.count() // FOLDED + 24, subtree).checkpoint()
    context = counts.sparkSession.sparkContext
    levels = context.broadcast(_upper_levels(trees.mapInArrow(_roots, "node long, zeros double, ones double, total double")))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, n = _whole(batches)
        if len(gram):
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(n), pa.array(_log_probabilities(gram, n, levels.value).astype(np.float32))],
                ["key", "n", "value"])

    strings = trees.mapInArrow(value, "key long, n long, value float").checkpoint()
    lookup = Lookup(_frequent(strings, 1 << SLOT_BITS - 1).toArrow(), _frequent(words, WORDS).toArrow())
    table = strings.union(words.select("key", "n", F.lit(None).cast("float").alias("value")))
    return Model(table, context.broadcast(lookup), tokens[0] or 0, tokens[1])


def _source(docs: DataFrame, train: Column, id_col: str, text_col: str) -> DataFrame:
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return named.withColumn("train", F.coalesce(train, F.lit(False)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", known: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (log10 of the text's probability), ``n_bytes`` (with the
    end), and for comparison the words' own smoothed shares: ``n_tokens``, ``n_known``,
    ``base_score``. The model is first extended to ``docs``, unless they are ``known``: the table it
    was fitted with or extended to, or rows of it."""
    model = model if known else extend(model, docs, id_col, text_col)
    total, lookup = model.n_tokens + 0.5 * (model.n_words + 1), model.lookup
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["row", "key", "doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "score"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lookup.value
        words = WordScores(known.words, total)
        for b in batches:
            done = 0
            for texts in _chunks(b.column(2)):
                ids = b.column(0).slice(done, len(texts))
                row = ids.to_numpy()
                gram, starts = _grams(texts)
                at = known.slot(gram)
                hit = known.gram[at] == gram
                value = np.add.reduceat(np.where(hit, known.value[at], 0), starts, dtype=np.float64)
                rare = np.flatnonzero(~hit)
                rare_rows, rare_keys = [row[np.searchsorted(starts, rare, "right") - 1]], [gram[rare]]
                tokens, base = np.zeros((2, len(texts)), np.int64), np.zeros(len(texts))
                for i, t in enumerate(texts):
                    split = [*t.split(), END_WORD]
                    each = np.fromiter(map(words.__getitem__, split), float, len(split))
                    other = np.flatnonzero(np.isnan(each))
                    tokens[:, i], base[i] = (len(split), len(split) - len(other)), np.nansum(each)
                    rare_keys.append(np.fromiter((_word_key(split[j]) for j in other), np.int64, len(other)))
                    rare_rows.append(np.full(len(other), row[i]))
                # A text's own row goes through the join too, under a key that nothing has.
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(row | 1 << 62), b.column(1).slice(done, len(texts)),
                     pa.array(np.diff(starts, append=len(gram))), *map(pa.array, (*tokens, base, value))], names)
                keys = np.concatenate(rare_keys)
                empty = [pa.nulls(len(keys), b.column(1).type), *(pa.nulls(len(keys), t) for t in
                         (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rare_rows)), pa.array(keys), *empty], names)
                done += len(texts)

    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.col(text_col).alias("text")).mapInArrow(
        rows, f"row long, key long, doc_id {kind}, n_bytes long, n_tokens long, n_known long, base_score double, score double")
    word, own = F.col("key") < 0, F.col("n_bytes").isNotNull()
    n = F.coalesce("n", F.lit(0))
    joined = parts.join(model.table, "key", "left").select(
        "row", "doc_id", "n_bytes", "n_tokens",
        F.when(own, F.col("n_known")).when(word & (n > 0), 1).otherwise(0).alias("n_known"),
        F.when(own, F.col("base_score")).when(word, F.log10((n + 0.5) / total)).otherwise(0.0).alias("base_score"),
        F.when(own, F.col("score")).when(word, 0.0).otherwise(F.col("value").cast("double")).alias("score"))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        *(F.sum(c).alias(c) for c in ("n_bytes", "n_tokens", "n_known", "base_score", "score"))).drop("row")
