"""Token counts by byte-pair merging over a heap and a linked list.

A piece of text starts as one symbol for each byte. The adjacent pair of the lowest rank is popped
from a heap and merged in a linked list, again and again. Each merge takes away one symbol, so the
count is the number of bytes less the number of merges, and no token is ever looked up.

Defined cases: a null or empty text has no tokens; repeated rows are counted alike; null ids are
kept; extra columns are ignored; long pieces take n log n steps; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.llm.byte_pairs import PIECES, TokenizerFile, byte_letters, split

#: Units remembered by a task; longer ones are counted anew each time.
KEPT, KEPT_LENGTH = 600_000, 64


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a rank."""
    n = len(symbols)
    if n < 2:
        return n
    after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
    heap = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(pair)) is not None]
    heapify(heap)
    while heap:
        _, i, (a, b) = heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                heappush(heap, (r, i, pair))
        h = before[i]
        if h >= 0 and (r := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
            heappush(heap, (r, h, pair))
    return left


class Counts(dict):
    """Token counts of pieces, filled as they come up."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks, self.letters = ranks, byte_letters()

    def __missing__(self, piece: str) -> int:
        n = merged_count([self.letters[b] for b in piece.encode()], self.ranks)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[piece] = n
        return n


class UnitCounts(dict):
    """Token counts of units that follow a space. One is shipped empty to each Python worker, which
    keeps what it learns from task to task."""

    def __init__(self, file: TokenizerFile):
        super().__init__()
        self.file = file

    def __reduce__(self):
        return UnitCounts, (self.file,)

    @cached_property
    def pieces(self) -> Counts:
        return Counts(self.file.ranks)

    def count(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def __missing__(self, unit: str) -> int:
        n = self.count(" " + unit)
        if len(unit) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[unit] = n
        return n


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each whole text under the byte-level BPE file at
    ``tokenizer``. The strings of its special tokens count as one token each."""
    shipped = docs.sparkSession.sparkContext.broadcast(UnitCounts(TokenizerFile.read(tokenizer)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = shipped.value
        special = units.file.special

        def count(text: str) -> int:
            first, rest = split(text)
            return units.count(first) + sum(map(units.__getitem__, rest))

        for b in batches:
            n = []
            for value in b.column(1):
                text = value.as_py() or ""
                parts = special.split(text) if special else [text]
                n.append(sum(map(count, parts)) + len(parts) - 1)
            size = pc.fill_null(pc.binary_length(b.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), size, pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        rows, f"doc_id {kind}, n_bytes long, n_tokens long")
