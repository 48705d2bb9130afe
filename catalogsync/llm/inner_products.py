"""Exact search for the largest inner products over vectors sorted by length.

Vectors are processed in blocks of falling length. All vectors are rotated to the axes of their
singular value decomposition, which gathers most of the length in the first components. A pair's
product is then at most its partial sum over those components plus the product of the lengths of
what remains (Cauchy-Schwarz). Pairs that can't reach a query's k-th best product are dropped, the
rest are computed exactly in whole numbers. The longest vectors come first and set the bar, so a
query meets later blocks only while their length still allows a better product.

Defined cases: null vectors and vectors with null or non-finite components take no part, nor do
null ids; an empty vector is zero; shorter vectors count as padded with zeros; a query never meets
rows with its own id; rows that repeat an id are candidates of their own, but the id asks once, with
its longest vector; equal products go to smaller ids; extra columns are ignored; an empty table gives
no rows. Products of any size are exact as far as they fit in 64 bits; beyond that they are the nearest
number that does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsync.functions.ordering import number_rows
from catalogsync.functions.storage import checkpoint_root

#: Vectors in a block, queries in a block, and candidates compared at once.
BLOCK, QUERIES, STEP = 16_384, 8_192, 1_024
#: Share of the squared length that the first components hold after rotation.
LEADING = 0.7
#: Components beyond this count as this.
LARGEST = 2.0 ** 62
FOUND = "query_id long, vec_id long, score long"


def whole(vectors: DataFrame, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``v`` (the components times ``scale``, rounded down) and ``norm`` of the valid vectors."""
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & valid).select(F.col(id_col).cast("long").alias("vec_id"), parts.alias("v"))
    return rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """The right singular vectors, from the sum of outer products, and how many of them lead."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for b in batches:
            m = _matrix(b["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"row": range(width), "values": list(total)})

    rows = (vectors.select("v").mapInPandas(sums, "row int, values array<double>")
            .groupBy("row").agg(F.array(*[F.sum(F.col("values")[i]) for i in range(width)]).alias("values"))
            .orderBy("row").collect())
    if not rows:
        return np.eye(width), width
    energy, axes = np.linalg.eigh(np.array([r["values"] for r in rows]))
    share = np.cumsum(energy[::-1]) / max(energy.sum(), 1e-300)
    return axes[:, ::-1], int(np.searchsorted(share, LEADING)) + 1


def _scores(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers. Large ones are summed as integers, which come out right if the
    product fits in 64 bits; one that doesn't is given as the nearest number that does."""
    near = p @ q
    if np.abs(p).max(initial=0) * np.abs(q).max(initial=0) * len(q) < 1 << 52:
        return np.rint(near).astype(np.int64)
    exact = np.clip(p, -LARGEST, LARGEST).astype(np.int64) @ np.clip(q, -LARGEST, LARGEST).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.where(near >= 2.0 ** 63, ends.max, np.where(near <= -2.0 ** 63, ends.min + 1, exact))


def search_block(ids: np.ndarray, q: np.ndarray, bar: np.ndarray, other: np.ndarray, p: np.ndarray,
                 k: int, axes: np.ndarray, lead: int) -> pd.DataFrame:
    """The ``k`` best products of each query with the candidates, which come by falling length, that
    reach the query's ``bar``."""
    bar, best = bar.copy(), [np.zeros((0, 2), np.int64)] * len(ids)
    turned, length = q @ axes, np.sqrt((q * q).sum(1))
    rest = np.sqrt((turned[:, lead:] ** 2).sum(1))
    for start in range(0, len(other), STEP):
        block = p[start:start + STEP]
        slack = 1e-6 * (1 + length * np.sqrt((block[0] ** 2).sum()))
        active = np.flatnonzero(length * np.sqrt((block[0] ** 2).sum()) + slack >= bar)
        if not len(active):
            break
        spun = block @ axes
        bound = (turned[active, :lead] @ spun[:, :lead].T + np.outer(rest[active], np.sqrt((spun[:, lead:] ** 2).sum(1))))
        near = bound + slack[active, None] >= bar[active, None]
        near &= ids[active, None] != other[None, start:start + STEP]
        for i, row in zip(active, near):
            at = np.flatnonzero(row)
            if not len(at):
                continue
            score = _scores(block[at], q[i])
            both = np.concatenate([best[i], np.stack([-score, other[start + at]], 1)])
            both = both[np.lexsort((both[:, 1], both[:, 0]))][:k]
            best[i] = both
            if len(both) == k:
                bar[i] = max(bar[i], -both[-1, 0])
    n = [len(b) for b in best]
    rows = np.concatenate([*best, np.zeros((0, 2), np.int64)])
    return pd.DataFrame({"query_id": np.repeat(ids, n), "vec_id": rows[:, 1], "score": -rows[:, 0]})


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` largest inner products of
    each vector for which ``is_query``, a condition on ``vec_id``, holds, with all other vectors.

    Memory is bounded by the block sizes: a task holds one block of candidates and one of queries."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = number_rows(whole(vectors, scale, id_col, vector_col), [F.desc("norm"), "vec_id"], "place")
    rows = rows.withColumn("block", F.floor((F.col("place") - 1) / BLOCK).cast("int")).checkpoint()
    width = max(rows.agg(F.max(F.size("v"))).first()[0] or 1, 1)
    axes, lead = rotation(rows, width)
    longest = rows.where("block = 0").orderBy("place").select("vec_id", "v").toPandas()
    first = spark.sparkContext.broadcast((longest["vec_id"].to_numpy(np.int64), _matrix(longest["v"], width)))

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i in range(0, len(b), STEP):
                part = b.iloc[i:i + STEP]
                yield search_block(part["vec_id"].to_numpy(), _matrix(part["v"], width), np.full(len(part), -np.inf),
                                   *first.value, k, axes, lead)

    # A fixed number of partitions: small tables of queries would else be searched in one task.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries = (rows.where(is_query).repartition(n, "vec_id").groupBy("vec_id")
               .agg(F.max_by("v", F.struct("norm", "v")).alias("v"), F.max("norm").alias("norm")).checkpoint())
    found = queries.select("vec_id", "v").mapInPandas(begin, FOUND).checkpoint()
    blocks = rows.groupBy("block").agg(F.max("norm").alias("top")).where("block > 0").orderBy("block").collect()
    if not blocks:
        return _best(found, k).select("query_id", "rank", "vec_id", "score")
    # The k-th best so far is the bar; a query goes on to the blocks whose longest vector may reach it.
    bars = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    bars = bars.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("least").cast("double")).alias("bar"))
    bar = F.coalesce("bar", F.lit(float("-inf")))
    tops = F.array(*[F.lit(b.top) for b in blocks])
    queries = queries.join(bars, "vec_id", "left").select("vec_id", "v", bar.alias("bar"), (
        F.size(F.filter(tops, lambda t: t * F.col("norm") * (1 + 1e-9) + 1e-6 >= bar))).alias("blocks"))
    parts = queries.count() // QUERIES + 1
    queries = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).where("blocks > 0")
               .withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks")))))
    # A block goes only to the groups of queries that it may hold something for.
    wanted = queries.select(F.col("block").alias("to_block"), F.col("part").alias("to_part")).distinct()
    others = rows.select(F.col("block").alias("to_block"), "place", F.col("vec_id").alias("other_id"),
                         F.col("v").alias("w")).join(wanted, "to_block")

    def compare(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if q.empty or p.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        p = p.sort_values("place")
        return search_block(q["vec_id"].to_numpy(), _matrix(q["v"], width), q["bar"].to_numpy(float),
                            p["other_id"].to_numpy(), _matrix(p["w"], width), k, axes, lead)

    more = (queries.select("block", "part", "vec_id", "v", "bar").groupBy("block", "part")
            .cogroup(others.groupBy("to_block", "to_part"))
            .applyInPandas(compare, FOUND))
    return _best(found.union(more), k).select("query_id", "rank", "vec_id", "score")
