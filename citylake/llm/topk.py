"""Exact inner-product search over quantised vectors, score at a time.

The index is cut into shards. A shard keeps posting lists: for each dimension, the vectors that have
a component there. They are grouped into segments by the size of their impact: all components
from 64 to 127, all from 32 to 63, and so on. A search adds up the segments in descending order.
After each one, the components still to come bound how far any score can move (Cauchy-Schwarz).
Once this proves that only a few vectors can be among the best, those are scored exactly and the
other segments are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Components in one shard of the index: 65,536 vectors of 64 dimensions.
SHARD_COMPONENTS = 1 << 22
# Queries whose partial scores a task holds at a time.
STEP = 64
# Candidates per wanted result at which exact scoring is cheaper than another segment.
ENOUGH = 8
LONG = (-(2**63), 2**63 - 1)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v`` with each component as ``floor(scale * x)``. Vectors that are null or hold a
    null or non-finite component are left out, and rows without an id."""
    x = lambda c: c.cast("double")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(x(c)) & (F.abs(x(c)) < float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(x(c) * scale).cast("double")).alias("v")
    )


def _norm(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix**2).sum(axis=1))


class Shard:
    """Part of the index: its vectors, and their components as posting lists by impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.longest = _norm(vectors).max(initial=0)
        impact = np.frexp(np.abs(vectors))[1]
        # Per segment, highest impact first: its lists, and the length of what each vector has left.
        self.segments: list[tuple[list[tuple], np.ndarray]] = []
        for level in np.unique(impact[vectors != 0])[::-1]:
            dimensions, members = np.nonzero(impact.T == level)
            values = vectors[members, dimensions]
            starts = np.flatnonzero(np.diff(dimensions, prepend=-1))
            lists = list(zip(dimensions[starts], np.split(members, starts[1:]), np.split(values, starts[1:])))
            self.segments.append((lists, _norm(np.where(impact < level, vectors, 0))))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """Yield ``(query id, vector ids, scores)`` with the ``k`` best vectors for each query, best
        first, ties to the smaller id. A query doesn't find its own id."""
        if _norm(queries).max(initial=0) * self.longest >= 2.0**53:
            yield from self._best_of_large(query_ids, queries, k)
            return
        for at in range(0, len(queries), STEP):
            ids, block = query_ids[at : at + STEP], queries[at : at + STEP]
            possible = self._possible(ids, block, k)
            for i, query in enumerate(block):
                members = np.flatnonzero(possible[:, i])
                exact = self.vectors[members] @ query
                order = np.lexsort((self.ids[members], -exact))[:k]
                yield ids[i], self.ids[members[order]], exact[order].astype(np.int64)

    def _possible(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Which vectors (rows) may be among the ``k`` best for which queries (columns)."""
        others = self.ids[:, None] != query_ids[None, :]
        possible = others
        score = np.where(others, 0.0, -np.inf)
        size = _norm(queries)
        for lists, left in self.segments:
            for dimension, members, values in lists:
                score[members] += values[:, None] * queries[None, :, dimension]
            if len(self.ids) > k:
                # Rounding can't exceed the last unit: all sums are whole numbers.
                slack = np.ceil(left[:, None] * size[None, :] * (1 + 1e-12))
                bound = np.partition(score - slack, len(self.ids) - k, axis=0)[len(self.ids) - k]
                possible = (score + slack >= bound) & others
            if possible.sum() <= ENOUGH * k * len(queries):
                break
        return possible

    def _best_of_large(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """The same for sums beyond the exact range of doubles, in plain integers."""
        whole = [[int(c) for c in v] for v in self.vectors]
        for own, query in zip(query_ids, queries):
            q = [int(c) for c in query]
            score = [sum(a * b for a, b in zip(v, q)) for v in whole]
            order = sorted(np.flatnonzero(self.ids != own), key=lambda j: (-score[j], self.ids[j]))[:k]
            yield own, self.ids[order], [min(max(score[j], LONG[0]), LONG[1]) for j in order]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(shard, dim), is_query, ids, matrix`` of neighbouring rows of one kind."""
    for batch in batches:
        shard, dim, is_query, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        kinds = np.stack([shard, dim, is_query.astype(np.int32)])
        starts = np.flatnonzero(np.r_[True, (np.diff(kinds) != 0).any(axis=0)]) if len(ids) else []
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            matrix = batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, dim[a])
            yield (shard[a], dim[a]), is_query[a], ids[a:b], matrix


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` others with the highest inner product.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``; ties go to the smaller id, and fewer
    rows come if there are fewer others. Components count as ``floor(scale * x)``. Vectors of
    different lengths never match; two without components score 0. Rows that repeat a query's id
    are no result for it, and equal rows ask once; other repeated rows are results of their own.
    Scores beyond a 64-bit integer stop at its ends.

    The index is shuffled once. Each task builds its shard and lets all queries pass by.
    """
    rows = quantised(vectors, scale)
    components = rows.agg(F.sum(F.size("v"))).first()[0] or 0
    shards = max(math.ceil(components / SHARD_COMPONENTS), vectors.sparkSession.sparkContext.defaultParallelism)
    # Rows that share an id are spread by the partition that they come from.
    shard = F.pmod(F.xxhash64("vec_id") + F.spark_partition_id(), F.lit(shards)).cast("int")
    form = lambda df, where, asks: df.select(where.alias("shard"), F.size("v").alias("dim"), F.lit(asks).alias("is_query"), "vec_id", "v")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = form(rows, shard, False).unionAll(form(rows.where(is_query).distinct(), every_shard, True))
    dealt = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "dim", "is_query")

    def search(batches):
        built, index, waiting = None, None, []
        for place, asks, ids, matrix in _stretches(batches):
            if place != built:
                built, index, waiting = place, None, []
            if not asks:
                waiting.append((ids, matrix))
                continue
            if waiting:
                index = Shard(*(np.concatenate(part) for part in zip(*waiting)))
                waiting = []
            if index is not None:
                found = list(index.best(ids, matrix, k))
                columns = [np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]), *(np.concatenate([f[n] for f in found]) for n in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
