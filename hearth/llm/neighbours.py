"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

Rows are dealt evenly into blocks by a hash of their id, and each block indexes its
rows in several trees. A tree is a sorted array of 64-bit strings, one sign bit per
random hyperplane. A query descends every tree to its longest matching prefix, then
all trees ascend together, one bit at a time, until they hold enough candidates,
which are ranked by their exact cosine. How many are enough is measured in the block:
for a few of its queries the true neighbours are computed, and the ascent goes on
until the forest finds them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.texts import column

TREES = 24
BLOCK_ROWS = 16_384
QUERY_ROWS = 8_192
#: Queries per block whose true neighbours are computed to tune the ascent, and the share to be found.
PROBES = 64
RECALL = 0.97


class Forest:
    """Sorted hash strings of unit vectors, one array per tree."""

    def __init__(self, unit: np.ndarray, trees: int = TREES, seed: int = 11):
        self.centre = unit.mean(0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, 64, unit.shape[1]))
        keys = self.keys(unit)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.sorted = np.take_along_axis(keys, self.order, 1)

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One 64-bit string per tree and vector."""
        shifted = unit - self.centre
        return np.stack([np.packbits(shifted @ p.T > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes])

    def ranges(self, keys: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree's strings share the query's first ``depth`` bits."""
        free = np.where(depth == 0, np.uint64(2**64 - 1), (np.uint64(1) << (64 - depth).clip(0, 63).astype(np.uint64)) - np.uint64(1))
        low, high = keys & ~free, keys | free
        return (np.stack([np.searchsorted(s, k, "left") for s, k in zip(self.sorted, low)]),
                np.stack([np.searchsorted(s, k, "right") for s, k in zip(self.sorted, high)]))

    def candidates(self, unit: np.ndarray, wanted: int):
        """For each query the rows under the longest common prefix length that gives ``wanted`` rows over all trees."""
        keys = self.keys(unit)
        low, high = np.zeros(len(unit), np.int64), np.full(len(unit), 64)
        while (low < high).any():
            depth = (low + high + 1) // 2
            start, end = self.ranges(keys, depth)
            enough = (end - start).sum(0) >= wanted
            low, high = np.where(enough, depth, low), np.where(enough, high, depth - 1)
        start, end = self.ranges(keys, low)
        for q in range(len(unit)):
            found = np.zeros(self.sorted.shape[1], bool)
            for order, a, b in zip(self.order, start[:, q], end[:, q]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def best_rows(query, query_id, norm, vectors, norms, ids, rows, k):
    """The ``k`` rows of largest cosine among ``rows``, the query's own id left out; ties to smaller ids."""
    rows = rows[ids[rows] != query_id]
    rough = vectors[rows] @ query / (norms[rows] * norm)
    if len(rows) > k:
        rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9]
    scores = (vectors[rows] * query).sum(1) / (norms[rows] * norm)
    first = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[first]], scores[first]


def search_block(ids, vectors, query_ids, queries, k: int):
    """``(query_id, vec_id, score)`` columns: each query's ``k`` nearest of the block's rows."""
    norms, query_norms = np.sqrt((vectors ** 2).sum(1)), np.sqrt((queries ** 2).sum(1))
    unit = queries / query_norms[:, None]
    forest = Forest(vectors / norms[:, None])
    best = lambda q, rows: best_rows(queries[q], query_ids[q], query_norms[q], vectors, norms, ids, rows, k)
    probes = np.argsort(query_ids)[:: max(1, len(queries) // PROBES)][:PROBES]
    truth = [set(best(q, np.arange(len(ids)))[0]) for q in probes]
    wanted = 16 * k
    while wanted < len(ids) * TREES:
        found = [len(t & set(best(q, rows)[0])) for q, t, rows in zip(probes, truth, forest.candidates(unit[probes], wanted))]
        if sum(found) >= RECALL * sum(map(len, truth)):
            break
        wanted = wanted * 3 // 2
    results = [best(q, rows) for q, rows in enumerate(forest.candidates(unit, wanted))]
    return (np.repeat(query_ids, [len(r[0]) for r in results]), np.concatenate([r[0] for r in results]),
            np.concatenate([r[1] for r in results]))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` nearest rows of ``vectors``.

    Nearness is the cosine in double precision; ties go to the smaller id. Rows with
    a null id, and vectors that are null, zero or hold a null or non-finite component,
    take no part. An id that occurs with several vectors counts with the smallest;
    only vectors of equal length are compared. Every query meets every block, so work
    grows with queries times blocks.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = lambda df: (df.select(column(id_col).cast("long").alias("id"), column(vector_col).cast("array<double>").alias("vector"))
                        .where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
                        .groupBy("id").agg(F.min("vector").alias("vector")))
    rows, asked = valid(vectors), valid(queries)
    n_blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    n_chunks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("*", part(n_blocks).alias("block"), every(n_chunks).alias("chunk"), F.lit(False).alias("asks")).unionByName(
        asked.select("*", every(n_blocks).alias("block"), part(n_chunks).alias("chunk"), F.lit(True).alias("asks")))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        else:
            found = search_block(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = (dealt.withColumn("size", F.size("vector")).groupBy("size", "block", "chunk")
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
