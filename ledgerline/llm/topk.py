"""Exact top-k inner products by reading sorted lists without random access.

Every dimension is a list of the candidates, sorted by what the dimension adds
to a query's score. All lists are read down to one common level. What has been
read gives each candidate a lower bound; the level limits what the unread
lists can still add, which gives an upper bound. The level sinks until few
candidates can reach the k-th best lower bound. Only their final scores are
then worked out. Contributions are shifted so that the least one in a list is
zero, which moves all scores of a query by the same amount.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates, and queries, that meet in one group.
BLOCK_ROWS = 8_192
# Share of the longest list's range down to which the lists are first read; each further step halves it.
FIRST_LEVEL = 0.2
RESULT = "query_id bigint, vec_id bigint, score bigint"


class SortedLists:
    """The lists of one block of candidates: ids and shifted values, from either end."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        ranked = np.take_along_axis(vectors, order, axis=0).T.astype(np.float64)
        up, down = order.T, order[::-1].T
        self.span = ranked[:, -1] - ranked[:, 0]
        # For a negative weight the smallest component adds most.
        self.ids = (np.ascontiguousarray(down), np.ascontiguousarray(up))
        self.values = (np.ascontiguousarray((ranked - ranked[:, :1])[:, ::-1]),
                       np.ascontiguousarray(ranked[:, -1:] - ranked))
        # Negated, so that they ascend for binary search.
        self.keys = tuple(-v for v in self.values)

    def best(self, query: np.ndarray, k: int) -> np.ndarray:
        """Candidates that hold the k best scores, ties at the k-th place included."""
        n = len(self.vectors)
        weights = np.abs(query).astype(np.float64)
        spans = weights * self.span
        lists = [(d, int(query[d] < 0)) for d in np.flatnonzero(spans).tolist()]
        # One sum per candidate holds what was read and, as multiples of ``unit``, in how many lists.
        sums, unit = np.zeros(n), 2.0 * spans.sum() + 1
        done = dict.fromkeys(range(len(query)), 0)
        level = FIRST_LEVEL * spans.max(initial=0.0)
        while n > 4 * k and lists:
            if max(done.values()) == n:
                level = 0.0  # one list is read already: the others are read to their ends
            ids, added = [], []
            for d, end in lists:
                if spans[d] < level or done[d] == n:
                    continue
                stop = int(np.searchsorted(self.keys[end][d], -level / weights[d], side="right"))
                ids.append(self.ids[end][d, done[d]:stop])
                added.append(self.values[end][d, done[d]:stop] * weights[d])
                done[d] = stop
            if ids:
                sums += np.bincount(np.concatenate(ids), np.concatenate(added) + unit, n)
            seen = np.floor(sums / unit)
            read = sums - seen * unit
            # A candidate not met in a list lies below the level there.
            upper = read - level * seen + np.minimum(spans, level).sum()
            bar = np.partition(read, n - k)[n - k]
            able = np.flatnonzero(upper >= bar - 1e-6 * abs(bar) - 1)
            if len(able) <= max(4 * k, n // 20) or not level:
                return able
            level /= 2
        return np.arange(n)


def one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that share an id, only the one with the greatest vector."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.append(np.diff(ids[order]) != 0, True)]
    return ids[order], vectors[order]


def top_k_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   k: int) -> pd.DataFrame:
    """The k best candidates of a block for each query, itself excluded; ties go to smaller ids."""
    lists, found = SortedLists(vectors), []
    for query_id, query in zip(query_ids.tolist(), queries):
        able = lists.best(query, k + 1)  # one more: the query itself may be among them
        able = able[ids[able] != query_id]
        scores = vectors[able] @ query
        first = np.lexsort((ids[able], -scores))[:k]
        found.append((np.full(len(first), query_id), ids[able][first], scores[first]))
    return pd.DataFrame({name: np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64)
                         for i, name in enumerate(("query_id", "vec_id", "score"))})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query among all vectors but its own.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.
    Rows whose id, vector or any component is NULL take no part; a shorter
    vector counts as filled up with zeros. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``. Of rows with a repeated id the greatest vector counts.

    Candidates and queries are hashed into blocks of bounded size, and every
    block of queries meets every block of candidates once.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(
            F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))

    vectors, queries = usable(vectors), usable(queries)
    n_blocks = vectors.count() // BLOCK_ROWS + 1
    n_query_blocks = queries.count() // BLOCK_ROWS + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    candidates = vectors.select("*", own(n_blocks).alias("block"), every(n_query_blocks).alias("query_block"))
    asked = queries.select("*", own(n_query_blocks).alias("query_block"), every(n_blocks).alias("block"))

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *map(len, q["vector"]), *map(len, c["vector"])])

        def matrix(column: pd.Series) -> np.ndarray:
            out = np.zeros((len(column), width), dtype=np.int64)
            for i, v in enumerate(column):
                out[i, :len(v)] = v
            return out

        if q.empty or c.empty or not width:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return top_k_of_block(*one_per_id(q["vec_id"].to_numpy(), matrix(q["vector"])),
                              *one_per_id(c["vec_id"].to_numpy(), matrix(c["vector"])), k)

    # A task for each pair of blocks: their rows are few but their work is not.
    blocks, n_tasks = ["block", "query_block"], n_blocks * n_query_blocks
    asked, candidates = (df.repartition(n_tasks, *blocks).groupBy(*blocks) for df in (asked, candidates))
    found = asked.cogroup(candidates).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(embedding: str = "embedding", scale: int = 256):
    """Components as whole numbers, ``floor(scale * x)``; a vector with a component that is not finite is NULL."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale)))
