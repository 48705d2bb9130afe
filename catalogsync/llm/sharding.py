"""Shards of equal size by histogram sort.

Documents are ordered by a hash of their text, then by id. The boundaries between shards are found
by counting: each step sums the exact bytes below candidate boundaries in every partition, and
only the neighbourhood of boundaries that are still off by more than the tolerance is divided
further. When all are near enough, the documents are exchanged once. Equal texts share a shard,
unless a boundary falls on copies that are a large part of a shard by themselves.

Defined cases: a null text has 0 bytes and its row counts 8, as every row does; null ids come first
among equal texts; repeated rows are neighbours; empty tables give no rows; very long texts count in
full, and a shard is off by half of one at most. Other columns are kept, but for those named
``shard``, ``shard_size`` and ``slot``, which are replaced.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.llm.running import running_total

ROW_BYTES = 8
#: Bits of the key that each step resolves; the key is a hash and an id of 64 bits each.
STEP, BITS = 12, 128
TOLERANCE = 0.002
#: Part of a shard above which copies of one text are divided.
DIVIDED = 0.1
RANGE_BYTES = 256 << 20


def _prefix(bits: int):
    """The first ``bits`` of the key as two longs, the rest being zero."""
    def cut(name: str, keep: int):
        drop = 64 - keep
        return F.shiftleft(F.shiftright(name, drop), drop) if 0 < keep < 64 else F.col(name) if keep else F.lit(0).cast("long")
    return cut("shard_hash", min(bits, 64)).alias("a"), cut("shard_tie", max(bits - 64, 0)).alias("b")


def splitters(keys: DataFrame, n: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """``n - 1`` boundaries (hash, id) that cut ``keys`` (shard_hash, shard_tie, shard_size) into
    ``n`` runs of nearly equal size: off by at most ``tolerance`` of a run, or half of what one text takes."""
    total = keys.agg(F.sum("shard_size")).first()[0] or 0
    found: dict[int, tuple[int, int]] = {}
    # Interval of keys that still holds a boundary -> size below it, and the boundaries' numbers.
    unsure: dict[tuple[int, int] | None, tuple[int, list[int]]] = {None: (0, list(range(1, n)))}
    known = 0
    while unsure and total:
        bits = min(known + STEP, 64) if known < 64 else min(known + STEP, BITS)
        rows = keys
        if known:
            a, b = _prefix(known)
            wanted = keys.sparkSession.createDataFrame(list(unsure), "a long, b long")
            rows = keys.select("*", a, b).join(F.broadcast(wanted), ["a", "b"], "left_semi").drop("a", "b")
        counts = rows.groupBy(*_prefix(bits)).agg(F.sum("shard_size").alias("n")).orderBy("a", "b").collect()
        place: dict = {}
        if known:
            drop_a, drop_b = 64 - min(known, 64), 64 - max(known - 64, 0)
            parent = lambda r: (r.a >> drop_a << drop_a, r.b >> drop_b << drop_b if drop_b < 64 else 0)
        else:
            parent = lambda r: None
        for r in counts:
            place.setdefault(parent(r), []).append(r)
        further: dict = {}
        for interval, (below, numbers) in unsure.items():
            parts, sums = place[interval], [below]
            for r in parts:
                sums.append(sums[-1] + r.n)
            for j in numbers:
                goal = total * j / n
                i = min(bisect_right(sums, goal) - 1, len(parts) - 1)
                left, right = goal - sums[i], sums[i + 1] - goal
                whole = bits == 64 and parts[i].n <= DIVIDED * total / n
                if min(left, right) <= tolerance * total / n or bits == BITS or whole:
                    at = i if left <= right else i + 1
                    # The end of the last part is where the next interval begins.
                    found[j] = (parts[at].a, parts[at].b) if at < len(parts) else _next(parts[i], bits)
                else:
                    further.setdefault((parts[i].a, parts[i].b), (sums[i], []))[1].append(j)
        unsure, known = further, bits
    return [found[j] for j in sorted(found)]


def _next(part, bits: int) -> tuple[int, int]:
    """The first key after the interval that starts at ``part`` and shares its first ``bits``."""
    low, high = -(1 << 63), (1 << 63) - 1
    if bits > 64 and part.b + (1 << 128 - bits) <= high:
        return part.a, part.b + (1 << 128 - bits)
    a = part.a + (1 << 64 - min(bits, 64))
    return (a, low) if a <= high else (high, high)


def shard(docs: DataFrame, n: int = 24, tolerance: float = TOLERANCE, range_bytes: int = RANGE_BYTES,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard_size`` (bytes of the text plus 8), ``shard`` (from 0) and ``slot``, the
    row's place in its shard's order. Shards above ``range_bytes`` are sorted in several tasks."""
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("shard", "shard_size", "slot")]
    # The input stays in a column of its own, whatever its columns are called.
    docs = docs.select(
        F.struct(*kept).alias("row"), F.xxhash64(text_col).alias("shard_hash"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("shard_tie"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES).alias("shard_size"))
    keys = docs.select("shard_hash", "shard_tie", "shard_size").checkpoint()
    shard_of = F.lit(0)
    for a, b in splitters(keys, n, tolerance):
        beyond = (F.col("shard_hash") > a) | (F.col("shard_hash") == a) & (F.col("shard_tie") >= b)
        shard_of = shard_of + beyond.cast("int")
    # A shard is put in order by ranges of the hash. Where copies of one text outgrow a range, it
    # is divided by id; there are at most as many such ranges as the total has range sizes.
    total = keys.agg(F.sum("shard_size")).first()[0] or 0
    drop = 64 - (total // range_bytes).bit_length()
    part = (F.shiftright("shard_hash", drop) if drop < 64 else F.lit(0).cast("long")).alias("shard_part")
    large = (keys.groupBy(part).agg((F.sum("shard_size") / (4 * range_bytes) + 1).cast("int").alias("shard_subs"))
             .where("shard_subs > 1"))
    docs = docs.select("*", part, shard_of.alias("shard")).join(F.broadcast(large), "shard_part", "left")
    docs = docs.withColumn("shard_sub", F.pmod(F.xxhash64("shard_tie"), F.coalesce("shard_subs", F.lit(1))))
    docs = running_total(docs, F.lit(1).cast("long"), ["shard"], ["shard_part", "shard_sub"],
                         ["shard_hash", "shard_tie"], "slot")
    return docs.select(*[F.col("row")[c].alias(c) for c in kept], "shard_size", "shard", "slot")
