"""Periodic runs of words, found through a grammar of each text.

A run is a stretch of words that repeats itself with some period and that no neighbouring word
continues. The words of a text are numbered and compressed by Re-Pair: the most frequent pair of
neighbouring symbols becomes a new symbol, again and again, until no pair repeats. Every run lies
in a smallest symbol of that grammar, or in the top sequence, and crosses the boundary between two
of its parts. So each symbol's boundary is searched once, what is found there holds wherever the
symbol stands, and parts of longer runs are dropped in the end.

Texts are worked through in blocks with numpy, so pairs are counted for many texts at once; words
of different texts get different numbers, and nothing is shared between texts.

Defined cases: a null or empty text has no runs; repeated rows and ids give a row each; very long
texts are processed whole, in a block of their own; a null id is kept; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs have at least this many words, and at least two periods.
MIN_LENGTH = 12
#: Words compared first; every run repeats as many beside each of its boundaries.
GRAM = 3
#: Words in a block; a longer text is a block of its own.
BLOCK = 1 << 18
#: Pairs of places that are compared at a time.
AT_ONCE = 1 << 20

Rules = list[tuple[np.ndarray, int, int]]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the number of its group, and for each group its size."""
    order = np.argsort(keys, kind="stable")
    new = np.empty(len(keys), bool)
    new[:1] = True
    np.not_equal(keys[order[1:]], keys[order[:-1]], out=new[1:])
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, np.diff(np.append(np.flatnonzero(new), len(keys)))


def re_pair(words: np.ndarray) -> tuple[np.ndarray, Rules]:
    """The grammar of ``words``: where symbols of the top sequence begin (a flag for each word),
    and for every rule the places where it stands, the length of its left part and its own.

    In a round all pairs are replaced that are more frequent than the pairs they overlap, which is
    what replacing one pair at a time comes to. A pair that occurs once never occurs again, so
    symbols between two such pairs leave the working sequence."""
    top, rules = np.ones(len(words), bool), []
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end = start + 1
    fresh = int(symbol.max(initial=0)) + 1
    while len(symbol) > 1:
        pairs = np.flatnonzero(end[:-1] == start[1:])
        group, size = _groups(symbol[pairs] * fresh + symbol[pairs + 1])
        rank = np.full(len(symbol) + 1, -1)  # of the pair that begins here; -1: none that repeats
        repeats = size[group] > 1
        rank[pairs[repeats]] = (size[group] * len(size) + group)[repeats]
        before, rank = np.append(-1, rank[:-2]), rank[:-1]
        # Overlapping equal pairs, as in "a a a a", are taken alternately from the left.
        first = rank != before
        first[0] = True
        chain = np.cumsum(first) - 1
        heads = np.flatnonzero(first)
        after = np.append(rank[heads[1:]], -1)
        best = (rank[heads] > before[heads]) & (rank[heads] > after)
        taken = np.flatnonzero(best[chain] & ((np.arange(len(rank)) - heads[chain]) % 2 == 0))
        if not len(taken):
            break
        group, size = _groups(rank[taken])
        long = end[taken + 1] - start[taken] >= MIN_LENGTH  # shorter symbols hold no runs
        order = np.argsort(group[long], kind="stable")
        for places in np.split(taken[long][order], np.flatnonzero(np.diff(group[long][order])) + 1):
            if len(places):
                i = places[0]
                rules.append((start[places], int(end[i] - start[i]), int(end[i + 1] - start[i])))
        top[start[taken + 1]] = False
        symbol[taken], end[taken] = fresh + group, end[taken + 1]
        fresh += len(size)
        keep = rank >= 0
        keep[1:] |= before[1:] >= 0
        keep[taken + 1] = False
        symbol, start, end = symbol[keep], start[keep], end[keep]
    return top, rules


class _Grams:
    """Hashes of the stretches of 3, 6, 12, ... words that begin at each word."""

    def __init__(self, words: np.ndarray, longest: int):
        self.words, self.levels = words, []
        level = words.astype(np.uint64)
        with np.errstate(over="ignore"):
            level = self._mix(self._mix(level[:-2], level[1:-1]), level[2:]) if len(words) >= GRAM else level[:0]
            size = GRAM
            while len(level) and size <= longest:
                self.levels.append((size, level))
                level, size = self._mix(level[:-size], level[size:]), 2 * size

    @staticmethod
    def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        h = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
        return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def common(self, x: np.ndarray, y: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``x`` and ``y`` on are equal [going back from the words before]."""
        done = np.zeros(len(x), np.int64)
        for size, level in [*self.levels[::-1], (1, self.words), (1, self.words)]:
            a, b = (x - done - size, y - done - size) if back else (x + done, y + done)
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(level))
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            done += size * (inside & (level[a] == level[b]))
        return done


def _search(grams: _Grams, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows of boundary, start, end and period: the runs that cross the boundaries ``at``, as far as
    they lie between ``low`` and ``high``.

    A run of period q leaves half its length on one side of the boundary. So the words that begin
    or end there come again at a distance q, as many as a quarter of q or more; only such places
    are compared further. Boundaries deep inside a run need no search for longer periods, as two
    runs that share so many words are one."""
    found, n = np.empty((0, 4), np.int64), len(grams.words)
    alive, left_over = None, np.arange(len(at))
    for size, level in grams.levels:
        if alive is None:
            alive = np.arange(len(level))
        else:  # a long stretch comes again only if both its halves do
            half, again = size // 2, np.zeros(n, bool)
            again[alive] = True
            alive = alive[alive < len(level)]
            alive = alive[again[alive + half]]
        group, count = _groups(level[alive])
        more = count[group] > 1
        alive, group = alive[more], group[more]
        if not len(alive):
            break
        keys = group * (n + 1) + alive
        keys.sort()
        of = np.full(n + 1, -1)
        of[alive] = group
        near, far = (1 if size == GRAM else 2 * size), 4 * size
        who, start, end, _ = found.T
        deep = (start <= np.maximum(low[who], at[who] - 2 * far)) & (end >= np.minimum(high[who], at[who] + 2 * far))
        left_over = np.setdiff1d(left_over, who[deep], True) if deep.any() else left_over
        # A longer stretch beside the boundary comes again only if this one does.
        before, after = of[at[left_over] - size] >= 0, of[at[left_over]] >= 0
        before &= at[left_over] - size >= low[left_over]
        new = [found]
        for x, which in ((at, left_over[after]), (at - size, left_over[before])):
            for sign in (1, -1):
                a, b = (x + near, x + far - 1) if sign > 0 else (x - far + 1, x - near)
                a, b = np.maximum(a, low)[which], np.minimum(b, high - size)[which]
                base = of[x[which]] * (n + 1)
                i = np.searchsorted(keys, base + a)
                k = np.maximum(np.searchsorted(keys, base + b, "right") - i, 0) * (b >= a)
                ends = np.cumsum(k)
                done = 0
                while done < len(k):
                    upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + AT_ONCE)))
                    part = slice(done, upto)
                    who = np.repeat(which[part], k[part])
                    step = np.arange(len(who)) - np.repeat(np.cumsum(k[part]) - k[part], k[part])
                    there = keys[np.repeat(i[part], k[part]) + step] % (n + 1)
                    here, done = x[who], upto
                    left, right = np.minimum(here, there), np.maximum(here, there)
                    start = np.maximum(left - grams.common(left, right, True), low[who])
                    end = np.minimum(right + grams.common(left, right, False), high[who])
                    q = right - left
                    good = (end - start >= np.maximum(MIN_LENGTH, 2 * q)) & (start < at[who]) & (at[who] < end)
                    new.append(np.stack([who, start, end, q], 1)[good])
        left_over = left_over[before | after]
        found = np.concatenate(new)
        found = found[np.lexsort(found.T)]
        found = found[np.append(True, (found[1:] != found[:-1]).any(axis=1))] if len(found) else found
    return found


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows of start, end and period, in order, of all runs in ``words``: numbers that differ
    between texts. ``texts`` has the first word of every text that is not empty, then the end."""
    if len(texts) < 2:
        return np.empty((0, 3), np.int64)
    top, rules = re_pair(words)
    top[texts[:-1]] = False
    at = np.flatnonzero(top)
    text = np.searchsorted(texts, at, "right")
    grams = _Grams(words, int(np.diff(texts).max()))
    first = np.array([(r[0][0], r[1], r[2]) for r in rules], np.int64).reshape(-1, 3)
    places = np.concatenate([at, first[:, 0] + first[:, 1]])
    runs = _search(grams, places, np.concatenate([texts[text - 1], first[:, 0]]),
                   np.concatenate([texts[text], first[:, 0] + first[:, 2]]))
    inside = runs[runs[:, 0] >= len(at)] - [len(at), 0, 0, 0]
    # What a symbol holds is repeated for every place where the symbol stands.
    stands = np.concatenate([r[0] - r[0][0] for r in rules] or [at[:0]])
    count = np.array([len(r[0]) for r in rules], np.int64)
    times, begin = count[inside[:, 0]], (np.cumsum(count) - count)[inside[:, 0]]
    which = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())
    moved = np.repeat(inside[:, 1:], times, axis=0) + stands[which][:, None] * [1, 1, 0]
    return _maximal(np.concatenate([runs[runs[:, 0] < len(at), 1:], moved]), texts)


def _maximal(runs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Without parts of longer runs of the same period, and with the smallest period of each."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    if len(runs):
        reach = runs[:, 2] * (texts[-1] + 1) + runs[:, 1]  # ends, apart for every period
        runs = runs[np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, words in enumerate(texts):
        if size and size + len(words) > BLOCK:
            yield first, i
            first, size = i, 0
        size += len(words)
    if first < len(texts):
        yield first, len(texts)


def _describe(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without repetitions."""
    numbers, size = [], 0
    for words in texts:
        known = {w: i for i, w in enumerate(dict.fromkeys(words), size)}
        size += len(known)
        numbers.extend(map(known.__getitem__, words))
    ends = np.cumsum([len(w) for w in texts])
    runs = find_runs(np.array(numbers, np.int64), np.unique(np.append(0, ends)))
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    of = np.searchsorted(runs[:, 0], np.append(0, ends))
    rows, short = [], []
    for i, words in enumerate(texts):
        begin = int(ends[i]) - len(words)
        mine = runs[of[i]:of[i + 1]].tolist()
        rows.append([{"start": a - begin, "length": b - a, "period": q} for a, b, q in mine])
        short.append(b" ".join([w for w, k in zip(words, kept[begin:ends[i]].tolist()) if k] if mine else words))
    return rows, short


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``; ``runs``, an array of ``start`` (number of the word, from
    0), ``length`` and ``period`` in words, ordered by start and period; and ``collapsed``, the
    text's words joined by single spaces, of every run only one period."""
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = [(t.as_py() or b"").split() for t in part.column(1).cast(pa.binary())]
                for a, b in _blocks(texts):
                    runs, short = _describe(texts[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).slice(a, b - a), pa.array(runs, kind), pa.array(short, pa.binary()).cast(pa.string())],
                        ["doc_id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
