"""Mixing overlapping sources to target weights as a minimum-cost flow.

Documents are summed by membership pattern, the set of sources they belong to. Each pattern offers
its words up to ``repeats`` times, and each further repetition costs more. The cheapest flow from
patterns to source quotas says how many words each pattern gives to each source. It depends on
the number of patterns alone. Documents are then laid out in a seeded order along each
pattern's words; those that lie within the flow are taken.

Defined cases: a null or empty text has size 0 and nothing to take; a null source, or an empty or
null list of sources, is a source of its own, ordered last; repeated rows are documents of their
own; a very long text is taken where that brings its source nearer to its target; an empty table gives
an empty mix; other columns are kept, and none may start with ``mix_``.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsync.llm.running import running_total

WORD_BREAK = r"[\x20\x09-\x0D]+"
REPEATS = 3
#: Documents of one pattern and size class laid out by one task, about.
LAID_OUT = 50_000
#: Documents of one pattern and size class offered to fill a gap.
OFFERED = 4


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")).cast("long")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], repeats: int = REPEATS) -> dict[str | None, float]:
    """Share all words among sources by weight. No source gets more than ``repeats`` times its own
    size; what is over goes to the others by weight."""
    out, free, left = {}, [s for s in sizes if weights[s] > 0], float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = [s for s in free if weights[s] * unit > repeats * sizes[s]]
        for s in full or free:
            out[s] = float(repeats * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left -= sum(out[s] for s in full)
        free = [s for s in free if s not in full]
    return {s: out.get(s, 0.0) for s in sizes}


def cheapest_flow(patterns: dict[tuple, int], quotas: dict, repeats: int = REPEATS) -> dict[tuple, dict]:
    """Words that each pattern gives to each of its sources, by successive cheapest paths.

    The n-th use of a pattern's words costs n, so words are repeated only where a quota needs it."""
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # to, capacity left, cost; the reverse arc follows
    leaving: dict[tuple, list[int]] = {}

    def add(a: tuple, b: tuple, capacity: float, cost: float) -> None:
        for node, arc in ((a, [b, capacity, cost]), (b, [a, 0.0, -cost])):
            leaving.setdefault(node, []).append(len(arcs))
            arcs.append(arc)

    for p, size in patterns.items():
        for n in range(repeats):
            add(start, ("pattern", p), float(size), float(n))
        for s in p:
            add(("pattern", p), ("source", s), float("inf"), 0.0)
    for s, quota in quotas.items():
        add(("source", s), end, quota, 0.0)
    least = 1e-9 * max(1.0, sum(quotas.values()))
    while True:
        cost, by, queue = {start: 0.0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for i in leaving.get(a, ()):
                b, capacity, c = arcs[i]
                if capacity > least and cost[a] + c < cost.get(b, float("inf")) - 1e-9:
                    cost[b], by[b] = cost[a] + c, i
                    queue.append(b)
        if end not in by:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    return {p: {arcs[i][0][1]: arcs[i ^ 1][1] for i in leaving[("pattern", p)] if arcs[i][0][0] == "source"}
            for p in patterns}


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights by code-point order of the names, null last, repeating ``cycle``."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix(docs: DataFrame, weights=cyclic_weights, seed: int = 0, repeats: int = REPEATS, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_copies`` (how often the document is taken, 0 too) and
    ``mix_sources`` (the source that each copy counts for).

    ``source_col`` holds a name or an array of names. ``weights`` gives each source's weight from
    the list of sources. The copies' words of a source come as near its target as the smallest
    documents allow: in the seeded order, the sample's small documents come last and the rest's
    first, so the cut falls between small ones. What it leaves is closed by exchanging a few."""
    kind = docs.schema[source_col].dataType.typeName()
    named = F.sort_array(F.array_distinct(source_col)) if kind == "array" else F.array(source_col)
    members = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(None).cast("string")))
    docs = docs.withColumns({"mix_members": members, "mix_size": word_count(F.col(text_col)) if size is None else size})
    docs = docs.withColumn("mix_pattern", F.to_json(F.struct("mix_members"), {"ignoreNullFields": "false"}))
    rows = docs.groupBy("mix_pattern").agg(F.first("mix_members").alias("p"), F.sum("mix_size").alias("n"),
                                           F.count(F.lit(1)).alias("docs")).collect()
    patterns = {tuple(r.p): r.n for r in rows}
    sizes: dict[str | None, int] = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    goal = targets(sizes, weights(list(sizes)), repeats)
    flow = cheapest_flow(patterns, goal, repeats)
    plan = []
    for r in rows:
        upto, steps = 0.0, []
        for s, words in sorted(flow[tuple(r.p)].items(), key=lambda x: (x[0] is None, x[0] or "")):
            upto += words
            steps.append((s, upto))
        plan.append((r.mix_pattern, r.n, upto, upto / r.n % 1 if r.n else 0.0, r.docs // LAID_OUT + 1, steps))
    table = docs.sparkSession.createDataFrame(
        plan, "mix_pattern string, mix_total long, mix_flow double, mix_rate double, mix_parts long, "
              "mix_steps array<struct<source:string,upto:double>>")
    # One row for each membership pattern.
    docs = docs.join(F.broadcast(table), "mix_pattern")
    docs = docs.withColumn("mix_hash", F.xxhash64(F.lit(seed), id_col))
    # A document that would fill much of what is left to sample is no part of a fair sample.
    chosen = ((F.shiftrightunsigned("mix_hash", 11) / F.lit(float(1 << 53)) < F.col("mix_rate"))
              & (8 * F.col("mix_size") <= F.col("mix_rate") * F.col("mix_total")))
    step = F.floor(4 * F.log2(F.col("mix_size") + 1.0)).cast("int")
    docs = docs.withColumns({"mix_class": F.when(chosen, -1 - step).otherwise(step),
                             "mix_part": F.pmod("mix_hash", "mix_parts")})
    docs = running_total(docs, F.col("mix_size"), ["mix_pattern"], ["mix_class", "mix_part"],
                         ["mix_hash", F.col(id_col), "mix_size"], "mix_start")
    places = F.expr(f"""filter(transform(sequence(0, {repeats - 1}), i -> i * mix_total + mix_start + mix_size / 2D),
                               x -> x < mix_flow AND x + mix_size / 2D < mix_flow + 0.5D)""")
    docs = docs.withColumn("mix_places", places)
    docs = docs.join(F.broadcast(_exchanges(docs, repeats)), "mix_pattern", "left")
    docs = docs.withColumn("mix_places", F.expr("""CASE
        WHEN mix_size > 0 AND array_contains(mix_more, mix_start) THEN concat(mix_places, array(mix_flow - 0.25D))
        WHEN mix_size > 0 AND array_contains(mix_less, mix_start) THEN slice(mix_places, 1, size(mix_places) - 1)
        ELSE mix_places END"""))
    docs = docs.withColumns({
        "mix_copies": F.size("mix_places"),
        "mix_sources": F.expr("transform(mix_places, x -> get(filter(mix_steps, s -> x < s.upto), 0).source)")})
    return docs.drop("mix_pattern", "mix_members", "mix_total", "mix_flow", "mix_rate", "mix_parts", "mix_steps",
                     "mix_hash", "mix_class", "mix_part", "mix_start", "mix_places", "mix_more", "mix_less")


def _greedy(offers: str, room: str) -> str:
    """SQL for the offers, largest first, that fit in the room the ones before left."""
    return f"""aggregate({offers}, named_struct('room', {room}, 'starts', cast(array() AS array<bigint>)),
        (a, o) -> if(o.mix_size < a.room + 0.5D,
                     named_struct('room', a.room - o.mix_size, 'starts', concat(a.starts, array(o.mix_start))), a))"""


def _exchanges(laid: DataFrame, repeats: int) -> DataFrame:
    """For each pattern, where those documents start that are taken once more (``mix_more``) or once less
    (``mix_less``), to fill what whole documents leave of its flow.

    A few documents of every size class are offered. Either free ones are added, or the smallest free
    one is, and taken ones make room for it: whichever comes closer."""
    copies, laps = F.size("mix_places"), F.floor(F.try_divide("mix_flow", "mix_total"))
    document, order = F.struct("mix_size", "mix_start"), F.struct("mix_hash", "mix_start")
    free = (F.col("mix_size") > 0) & (copies < repeats) & (copies <= laps)
    held = (F.col("mix_size") > 0) & (copies > laps)
    offered = laid.groupBy("mix_pattern", "mix_class", F.pmod("mix_hash", F.lit(OFFERED))).agg(
        F.first("mix_flow").alias("flow"), F.sum(copies * F.col("mix_size")).alias("taken"),
        F.min_by(document, F.when(free, order)).alias("free"), F.min_by(document, F.when(held, order)).alias("held"))
    gaps = offered.groupBy("mix_pattern").agg(
        (F.first("flow") - F.sum("taken")).alias("gap"),
        *(F.sort_array(F.collect_list(c), asc=False).alias(c) for c in ("free", "held")))
    gaps = gaps.withColumns({"more": F.expr(_greedy("free", "gap")), "next": F.expr("get(free, size(free) - 1)")})
    gaps = gaps.withColumn("less", F.expr(_greedy("held", "next.mix_size - gap")))
    swap = F.expr("next.mix_size >= gap AND less.room < more.room")
    return gaps.select("mix_pattern", F.when(swap, F.array("next.mix_start")).otherwise(F.col("more.starts")).alias("mix_more"),
                       F.when(swap, F.col("less.starts")).alias("mix_less"))


def source_targets(docs: DataFrame, weights=cyclic_weights, repeats: int = REPEATS,
                   source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``source``, ``source_size`` and ``target`` of documents that have one source each."""
    rows = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("n")).collect()
    sizes = {r.source: r.n for r in rows}
    goal = targets(sizes, weights(list(sizes)), repeats)
    return docs.sparkSession.createDataFrame([(s, n, goal[s]) for s, n in sizes.items()],
                                             "source string, source_size long, target double")
