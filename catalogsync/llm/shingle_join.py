"""Documents whose sets of word shingles have a high Jaccard similarity, found by PartEnum signatures.

Sets are compared within bands of similar size. In a band, sets that are similar enough differ in at
most k shingles. The space of all shingles is cut into parts, somewhat more than k / 2, and each part
into two halves. So some parts hold at most one difference, and one of their halves holds none:
listing every half by itself gives two similar sets a signature in common. Only sets with a common
signature are compared, and the comparison is exact.

Many sets under one signature, as copies of one text with many changes, are not compared pair by pair.
They sign anew with their rarest shingles, those that the fewest of them hold. Two similar sets have one
of these in common, but a set that is too far from the common text lists none of that text's shingles.
Before that, all are compared with one of them, and sets that are in one group by then are not compared
again. The few pairs that this leaves are compared at once. Only where they are many, rounds compare some
of them first, until nothing is left to compare.

Defined cases: a document without words, or with a null text, has an empty set and is linked with
nothing; fewer words than a shingle are one shingle; equal sets are linked, compared once and named by
64 bits, which two different sets among a billion share with a chance of 3 %; very long texts are
used whole; a row without an id joins the group of its equals, and gives no group its name unless it
has no other row; extra columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsync.functions.storage import checkpoint_root
from catalogsync.llm.components import connected_components

#: Words in a block; a longer text is a block of its own.
BLOCK = 1 << 18
#: Each band of sizes ends this much above the one before, in percent.
BAND = 130
#: Sets under a signature up to which all are compared. More are told apart by their rarest shingles, and
#: compared at once if that takes no more than so many pairs for each.
FEW = 8
#: Bits of a sketch. Each is the parity of the number of shingles in one part of their space, so sets
#: have at least as many differences as their sketches.
BITS = 512
SKETCH = [f"s{i}" for i in range(BITS // 64)]
#: Ids that are sent to every executor, of 8 bytes each; more are joined by a shuffle.
SENT = 1 << 21


def _mix(h: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ np.uint64(salt) if isinstance(salt, int) else h ^ salt.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[list[bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of some texts as hashes, ordered by text, and each one's text."""
    words = [w for text in texts for w in text]
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    length = np.array([len(t) for t in texts], np.int64)
    of = np.repeat(np.arange(len(texts)), length)
    left = np.repeat(np.cumsum(length), length) - np.arange(len(words))  # words from here to the text's end
    begins = np.flatnonzero((left >= width) | (left == np.minimum(length, width - 1)[of]) & (length[of] < width))
    rolled = np.zeros(len(begins), np.uint64)
    for i in range(width):
        there = left[begins] > i
        rolled = np.where(there, _mix(rolled, hashes[np.minimum(begins + i, len(words) - 1)]), rolled)
    of = of[begins]
    order = np.lexsort((rolled, of))
    rolled, of = rolled[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (of[1:] != of[:-1])
    return rolled[new], of[new]


def _bands(percent: int, largest: int) -> np.ndarray:
    """The largest set of every band. Sets up to the first are only similar if equal."""
    ends = [max(n for n in range(1, 2 * 100) if (2 * n * (100 - percent)) // (100 + percent) == 0)]
    while len(ends) < 2 or ends[-2] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * max(BAND, 10_000 // percent + 1) // 100))
    return np.array(ends, np.int64)


def signatures(shingles: np.ndarray, of: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures, and the set of each. A set signs for its band, and for the next one if a similar
    set may lie there."""
    ends = _bands(percent, int(size.max(initial=1)))
    own = np.searchsorted(ends, size)
    found, owner = [], []
    for band, signs in ((own, own > 0), (own + 1, size * 100 // percent > ends[own])):
        most = 2 * ends[band] * (100 - percent) // (100 + percent)  # differences of similar sets
        spare = 1 + most // 48
        parts = np.where(signs, most // 2 + 1 + spare, 0)
        first = np.cumsum(2 * parts) - 2 * parts
        mine = signs[of]
        h, s = shingles[mine], of[mine]
        seed = _mix(h, band[s] + 1)
        half = first[s] + 2 * ((seed >> np.uint64(1)) % np.maximum(parts[s], 1).astype(np.uint64)).astype(np.int64)
        half += (seed & np.uint64(1)).astype(np.int64)
        total = int(2 * parts.sum())
        content, count = np.zeros(total, np.uint64), np.bincount(half, minlength=total)
        np.add.at(content, half, _mix(h, 77))
        set_of = np.repeat(np.arange(len(size)), 2 * parts)
        place = np.arange(total) - first[set_of]
        full = count > 0
        found.append(_mix(_mix(content[full], place[full]), band[set_of[full]]))
        owner.append(set_of[full])
        # Two sets with too many empty halves may have nothing but these in common. They also sign
        # with their smallest shingles, of which similar sets share one.
        empty = np.bincount(set_of[::2], weights=~(full[::2] & full[1::2]), minlength=len(size)) > spare
        if empty.any():
            place = np.arange(len(of)) - np.searchsorted(of, of)
            few = (empty & signs)[of] & (place <= size[of] - -(-size[of] * percent // 100))
            found.append(_mix(_mix(shingles[few], 99), band[of[few]]))
            owner.append(of[few])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Ids and lower-cased words of the texts, in blocks."""
    for batch in batches:
        texts, size, start = [], 0, 0
        for i, text in enumerate(batch.column(1).cast(pa.binary())):
            words = (text.as_py() or b"").lower().split()
            if texts and size + len(words) > BLOCK:
                yield batch.column(0).slice(start, i - start), texts
                texts, size, start = [], 0, i
            texts.append(words)
            size += len(words)
        if texts:
            yield batch.column(0).slice(start), texts


def _lists(values: np.ndarray, of: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def _names(shingles: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """A name for every set, whatever the order of its shingles."""
    names = np.zeros(n, np.uint64)
    np.add.at(names, of, _mix(shingles, 55))
    return names.view(np.int64)


def _sketches(shingles: np.ndarray, of: np.ndarray, n: int) -> list[pa.Array]:
    part = of * BITS + (_mix(shingles, 33) % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount(part, minlength=n * BITS).astype(np.uint8) & 1
    return [pa.array(c) for c in np.packbits(odd).view(np.int64).reshape(n, -1).T.copy()]


def _signed(width: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks(batches):
            shingles, of = shingle_sets(texts, width)
            size, names = np.bincount(of, minlength=len(texts)), _names(shingles, of, len(texts))
            # Of equal sets in a block one signs for all.
            one = np.zeros(len(texts), bool)
            one[np.unique(names, return_index=True)[1]] = True
            signs, owner = signatures(shingles[one[of]], of[one[of]], np.where(one, size, 0), percent)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size, pa.int64()), pa.array(names), _lists(signs, owner, len(texts)), *_sketches(shingles, of, len(texts))],
                ["doc_id", "n_shingles", "name", "signatures", *SKETCH])
    return rows


def _whole_sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _blocks(batches):
            shingles, of = shingle_sets(texts, width)
            yield pa.RecordBatch.from_arrays([pa.array(_names(shingles, of, len(texts))), _lists(shingles, of, len(texts)),
                                              pa.array(np.bincount(of, minlength=len(texts)), pa.int64())], ["name", "shingles", "size"])
    return rows


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (u, v) of sets under one signature, from rows sorted by signature and name that hold all of a
    signature's. Of a crowd, more than ``FEW`` sets, the first is paired with each, itself included."""
    signature = name = np.zeros(0, np.int64)
    for batch in itertools.chain(batches, [None]):
        end = len(signature)
        if batch is not None:  # the last signature may go on in the next batch
            signature, name = (np.append(a, b.to_numpy()) for a, b in zip((signature, name), batch.columns))
            end = np.searchsorted(signature, signature[-1]) if len(signature) else 0
        s, n, signature, name = signature[:end], name[:end], signature[end:], name[end:]
        new = np.append(True, (s[1:] != s[:-1]) | (n[1:] != n[:-1]))[:end]
        s, n = s[new], n[new]
        first = np.searchsorted(s, s)
        sets = np.searchsorted(s, s, "right") - first
        crowd = np.flatnonzero(sets > FEW)
        left, right = [first[crowd]], [crowd]
        for step in range(1, FEW):
            left.append(np.flatnonzero((sets <= FEW) & (np.arange(len(s)) - first + step < sets)))
            right.append(left[-1] + step)
        u, v = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(s[u]), pa.array(n[u]), pa.array(n[v]), pa.array(sets[u] > FEW)],
                                         ["signature", "u", "v", "crowd"])


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` with one of the ``ids``, a single column. These are sent to the rows unless they are many."""
    ids = ids.distinct().checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= SENT else ids, ids.columns[0], "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (u, v) that are similar enough. Only sets in a pair are moved."""
    sets = _only(sets, pairs.select(F.explode(F.array("u", "v")).alias("name")))
    left = sets.select(F.col("name").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("name").alias("v"), F.col("shingles").alias("b"))
    both = pairs.join(left, "u").join(right, "v").select(
        "u", "v", F.size("a").alias("n"), F.size("b").alias("m"), F.size(F.array_intersect("a", "b")).alias("common"))
    return both.where(f"100L * common >= {percent}L * (n + m - common)").select("u", "v")


def _may_be_similar(percent: int) -> str:
    """Whether the sketches of a set and of another, whose columns begin with _, allow it."""
    apart = " + ".join(f"bit_count({c} ^ _{c})" for c in SKETCH)
    return f"{100 + percent}L * ({apart}) <= {100 - percent}L * (size + _size)"


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (u, v) whose sketches allow that they are similar."""
    left = sketches.withColumnRenamed("name", "u")
    right = sketches.select(F.col("name").alias("v"), *[F.col(c).alias(f"_{c}") for c in ("size", *SKETCH)])
    return pairs.join(left, "u").join(right, "v").where(_may_be_similar(percent)).select("u", "v")


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``rows`` with the ``component`` that each ``name`` has by now."""
    return (rows.drop("component").join(groups.withColumnRenamed("node", "name"), "name", "left")
            .withColumn("component", F.coalesce("component", "name")))


@functools.lru_cache(1 << 16)
def _partners(size: int, percent: int) -> list[tuple[int, int, int]]:
    """Ranges that divide the sizes of similar sets up to ``size``: width, number and least size of each.
    They are the wider the further they are from ``size``, which has a range of its own."""
    ranges, top, least = [], size, -(-size * percent // 100)
    while top >= least:
        width = 1
        while 2 * width <= size - top and (top + 1) % (2 * width) == 0:
            width *= 2
        ranges.append((width, top // width, max(least, top + 1 - width)))
        top -= width
    return ranges


def rare_signatures(shared: np.ndarray, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set from its rarest shingles, and the rank of each one's shingle in the set, or -1.

    ``shared`` are those of its ``size`` shingles that other sets also hold, rarest first. Two similar
    sets share one of their rarest, and the nearer their sizes, the fewer of these need be listed.
    The smaller set signs with ranks, the larger or equal one with -1."""
    alone, found, ranks = size - len(shared), [], []

    def sign(other: int, width: int, number: int, ranked: bool) -> None:
        first = shared[:max(0, size + 1 + (-percent * (size + other) // (100 + percent)) - alone)]
        found.append(_mix(first, (width << 40) + number))
        ranks.append(np.arange(alone, alone + len(first)) if ranked else np.full(len(first), -1))

    width = 1
    while width == 1 or width <= size * (100 - percent) // percent:
        sign(size, width, size // width, True)
        width *= 2
    for width, number, least in _partners(size, percent):
        sign(least, width, number, False)
    return np.concatenate(found), np.concatenate(ranks)


def _rare(sets: DataFrame, percent: int) -> DataFrame:
    """``signature``, ``name`` and ``rank`` by the rarest shingles of the ``sets``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, shared in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                found, ranks = rare_signatures(shared.values.to_numpy().view(np.uint64), size, percent)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), name)), pa.array(ranks)],
                                                 ["signature", "name", "rank"])

    each = sets.select("name", "size", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = each.join(held, "shingle").groupBy("name", "size").agg(F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("s"))
    return shared.select("name", "size", F.col("s.shingle")).mapInArrow(rows, "signature long, name long, rank long")


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` by rare shingles whose signature has a counterpart in another group, with the largest
    group (``main``) under their signature and whether it has ``many`` pairs of sets from two groups."""
    members = _grouped(members.select("signature", "name", "rank"), groups)
    sides = members.groupBy("signature", "component").agg(F.count_if(F.expr("rank < 0")).alias("l"), F.count_if(F.expr("rank >= 0")).alias("s"))
    pairs = F.sum("l") * F.sum("s") - F.sum(F.expr("l * s"))
    apart = sides.groupBy("signature").agg(pairs.alias("pairs"), F.sum(F.expr("l + s")).alias("sets"),
                                           F.max(F.struct(F.expr("l + s"), "component"))["component"].alias("main"))
    apart = apart.where("pairs > 0").select("signature", "main", F.expr(f"pairs > {FEW} * sets").alias("many"))
    return members.join(apart, "signature")


def _groups(candidates: DataFrame, sketches: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The groups of sets connected by similarity: ``node`` and ``component`` of every set that has a
    similar one. ``candidates`` are pairs of sets by signature, ``sets`` gives the sets with some names."""
    sketches = F.broadcast(sketches) if sketches.count() <= SENT // 10 else sketches  # of 80 bytes each
    near = _near(candidates.where("u < v").select("u", "v").distinct(), sketches, percent).checkpoint()
    crowds = candidates.where("crowd").select("signature", F.col("v").alias("name"))
    sets = sets(near.select(F.explode(F.array("u", "v")).alias("name")).union(crowds.select("name"))).checkpoint()
    groups = connected_components(_similar(near, sets, percent))

    several = _grouped(crowds, groups).groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    many = _only(sets, crowds.join(several, "signature", "left_semi").select("name"))
    members, pivots = _unsettled(_rare(many, percent), groups).checkpoint(), 1
    while not members.isEmpty():
        # Every signature compares its smaller sets with the larger ones in other groups: all if these are few
        # pairs, else some of them, first those with the fewest rare shingles, and is done with these.
        slot = F.expr(f"IF(many, pmod(xxhash64(name, {pivots}), {pivots}), name)").alias("slot")
        chosen = members.where("rank >= 0").groupBy("signature", "main", slot).agg(F.min(F.struct("rank", "name", "component")).alias("p"))
        chosen = chosen.select("signature", F.col("p.name").alias("other"), F.col("p.component").alias("group"),
                               F.expr("p.component = main").alias("in_main")).checkpoint()
        # Two sets of the largest group never meet.
        larger = members.where("rank < 0").withColumn("in_main", F.explode(F.expr("IF(component = main, array(false), array(false, true))")))
        pairs = larger.join(chosen, ["signature", "in_main"]).where("component <> group").select(
            F.least("name", "other").alias("u"), F.greatest("name", "other").alias("v")).distinct()
        new = _similar(_near(pairs, sketches, percent).checkpoint(), sets, percent).checkpoint()
        if not new.isEmpty():
            # Groups found before are one step deep, so joining them takes few steps.
            groups = connected_components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(new))
        members = members.where("many")
        if not members.isEmpty():
            done = chosen.select("signature", F.col("other").alias("name"), F.lit(True).alias("done"))
            members = members.join(done, ["signature", "name"], "left").where("rank < 0 OR done IS NULL")
            members, pivots = _unsettled(members, groups).checkpoint(), 4 * pivots
    return groups


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, the size of its set of shingles of ``width``
    words, and ``component_id``, the smallest id reachable through documents whose sets have in
    common at least ``percent`` (over 50) per cent of the shingles in either."""
    if not 50 < percent < 100:
        raise ValueError("percent must lie between 50 and 100")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = f"{checkpoint_root(spark)}/shingle-sets-{uuid.uuid4().hex}"
    sketch = ", ".join(f"{c} long" for c in SKETCH)
    docs.mapInArrow(_signed(width, percent), f"doc_id {id_type}, n_shingles long, name long, signatures array<long>, {sketch}").write.parquet(path)
    signed = spark.read.parquet(path)
    names = signed.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first_id")).checkpoint()

    listed = signed.select(F.explode("signatures").alias("signature"), "name")
    candidates = (listed.repartition("signature").sortWithinPartitions("signature", "name")
                  .mapInArrow(_candidates, "signature long, u long, v long, crowd boolean").checkpoint())
    sketches = _only(signed.select("name", F.col("n_shingles").alias("size"), *SKETCH), candidates.select(F.explode(F.array("u", "v")).alias("name")))

    def sets(wanted: DataFrame) -> DataFrame:
        ids = names.join(wanted.distinct(), "name", "left_semi").select(F.col("first_id").alias("doc_id"))
        return _only(docs, ids).mapInArrow(_whole_sets(width), "name long, shingles array<long>, size long")

    groups = _groups(candidates, sketches.dropDuplicates(["name"]).checkpoint(), sets, percent).withColumnRenamed("node", "name")
    grouped = names.join(groups, "name", "left").withColumn("component", F.coalesce("component", "name"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(least, "component").select("name", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "name").join(classes, "name", "left").select(
        "doc_id", "n_shingles", alone.alias("component_id"))
