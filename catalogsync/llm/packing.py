"""Packing documents into sequences of a fixed number of tokens.

Only the counts of lengths matter for how to fill sequences, so the plan is made on a histogram
with one entry for each length. First, sets of documents that are at least as good as any other
way to fill a sequence are fixed for good (dominance after Martello and Toth): a document that
nothing fits beside; one with its exact complement; one beside the largest that fits, where no two
others could use the room better. The counts shrink, and best-fit takes the rest in falling length.
Each document finds its place from its length and its rank among equal lengths.

Defined cases: a null or empty text is its closing token alone; longer documents than a sequence
are cut from the end into full pieces, so the first may be shorter; repeated rows are packed like
others; null ids are kept; very long texts are tokenized whole; extra columns are ignored; an empty
table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.llm.byte_pairs import TokenizerFile, UnitIds
from catalogsync.llm.running import running_total

CAPACITY, CLOSING = 2048, 0
#: Pieces of one length ranked by one task, about.
RANKED = 200_000


@dataclass
class Filled:
    """``n`` sequences filled alike: (length, how many) in order."""

    n: int
    parts: list[tuple[int, int]]

    @property
    def used(self) -> int:
        return sum(length * times for length, times in self.parts)


def reduce(counts: dict[int, int], capacity: int) -> list[Filled]:
    """Take dominating sets out of ``counts`` until none is left to find."""
    fixed, changed = [], True

    def take(a: int, b: int | None) -> None:
        n = counts[a] if b is None else counts[a] // 2 if a == b else min(counts[a], counts[b])
        for x in (a, b) if b is not None else (a,):
            counts[x] -= n
            if not counts[x]:
                counts.pop(x, None)
        fixed.append(Filled(n, [(a, 1)] if b is None else [(a, 2)] if a == b else [(a, 1), (b, 1)]))

    def others(a: int) -> list[int]:
        """Lengths besides one document of length ``a``, rising."""
        return sorted(x for x, n in counts.items() if n > (x == a))

    while changed:
        changed = False
        for a in sorted(counts, reverse=True):
            while counts.get(a):
                rest, free = others(a), capacity - a
                fits = [x for x in rest if x <= free]
                if not fits:
                    take(a, None) if counts[a] == 1 or 2 * a > capacity else None
                    changed |= a not in counts
                    break
                b = fits[-1]
                if b == free or _pair_below(fits, counts, a, free) <= b and not _three_fit(fits, counts, a, free):
                    take(a, b)
                    changed = True
                    continue
                break
    return fixed


def _smallest(fits: list[int], counts: dict[int, int], a: int, n: int) -> int | None:
    """The total of the ``n`` shortest documents besides one of length ``a``; None if there are fewer."""
    total = 0
    for x in fits:
        some = min(n, counts[x] - (x == a))
        total, n = total + some * x, n - some
        if not n:
            return total
    return None


def _three_fit(fits: list[int], counts: dict[int, int], a: int, free: int) -> bool:
    total = _smallest(fits, counts, a, 3)
    return total is not None and total <= free


def _pair_below(fits: list[int], counts: dict[int, int], a: int, free: int) -> int:
    """The largest total of two documents that fit into ``free``, 0 if none do."""
    best, i, j = 0, 0, len(fits) - 1
    while i <= j:
        if fits[i] + fits[j] > free:
            j -= 1
        elif i == j and counts[fits[i]] - (fits[i] == a) < 2:
            break
        else:
            best = max(best, fits[i] + fits[j])
            i += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Filled]:
    """Best-fit in falling length over groups of sequences that are filled alike."""
    room: dict[int, list[Filled]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                group, free = Filled(-(-left // (capacity // length)), []), capacity
            else:
                group = room[free].pop()
                if not room[free]:
                    del room[free]
            times = free // length
            full = min(group.n, left // times)
            last = left - full * times if full < group.n else 0
            for n, k in ((full, times), (int(last > 0), last), (group.n - full - (last > 0), 0)):
                if n:
                    parts = [*group.parts, (length, k)] if k else group.parts
                    room.setdefault(free - k * length, []).append(Filled(n, parts))
            left -= full * times + last
    return [g for groups in room.values() for g in groups]


def places(filled: list[Filled]) -> np.ndarray:
    """Where the documents of each length go: rows of length, first rank, documents of this length
    in a sequence, first sequence and offset there, sorted by length and rank."""
    rows, rank, sequence = [], {}, 0
    for g in filled:
        offset = 0
        for length, times in g.parts:
            rows.append((length, rank.get(length, 0), times, sequence, offset))
            rank[length] = rank.get(length, 0) + g.n * times
            offset += length * times
        sequence += g.n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' tokens under the byte-level BPE file at ``tokenizer``, closed by ``CLOSING``
    and cut to ``capacity``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids`` as little-endian 32-bit numbers."""
    shipped = docs.sparkSession.sparkContext.broadcast(UnitIds(TokenizerFile.read(tokenizer)))
    closing = np.array([CLOSING], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, value in enumerate(b.column(1)):
                data = shipped.value.ids(value.as_py() or "") + closing
                n = len(data) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for j, (x, y) in enumerate(zip(cuts, cuts[1:])):
                    at.append(i)
                    piece.append(j)
                    start.append(x)
                    length.append(y - x)
                    crc.append(zlib.crc32(data[4 * x:4 * y]))
                    if keep_ids:
                        ids.append(data[4 * x:4 * y])
            columns = [b.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(ids, pa.binary())] * keep_ids], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``. They need ``doc_id``, ``piece`` and ``length``
    (1 to ``capacity``); the plan has at most ``capacity`` lengths, however many rows there are."""
    checkpoint_root(parts.sparkSession)
    parts = parts.checkpoint()
    counts = {r.length: r["count"] for r in parts.groupBy("length").count().collect()}
    total = max(counts.values(), default=0)
    plan = places(reduce(counts, capacity) + best_fit(counts, capacity))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(total // RANKED + 1))
    ranked = running_total(parts.withColumn("_part", part), F.lit(1).cast("long"), ["length"], ["_part"],
                           ["doc_id", "piece"], "_rank").drop("_part")
    starts = (plan[:, 0] << 44) + plan[:, 1]

    def assign(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, times, sequence, offset = plan[np.searchsorted(starts, (length << 44) + rank, "right") - 1].T
        nth = rank - first
        return pd.DataFrame({"sequence_id": sequence + nth // times, "offset": offset + nth % times * length})

    place = F.pandas_udf(assign, "sequence_id long, offset long")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        *parts.columns, "_place.sequence_id", "_place.offset")
