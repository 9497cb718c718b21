"""Exact search for the vectors with the largest integer inner products.

Queries and candidates are dealt into cells, so that every block of queries meets every
candidate once. In a cell, candidates become postings: for each dimension those whose
weight is not zero. The queries that use a dimension add their weight times its
postings into dense score arrays. Each cell keeps the best of its candidates by
partition selection, and the cells' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.frames import slices, stored

#: Queries of a cell on average, and candidates scored at a time.
QUERY_BLOCK = 2048
CANDIDATES = 1024
#: Queries whose scores are summed together, so that these stay in a core's cache.
TOGETHER = 64
#: Sums below this are exact in double precision.
EXACT = 2.0 ** 53


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with ``floor(scale * x)``; without null or non-finite vectors."""
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    sound = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.coalesce(sound, F.lit(False)) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows padded with zeros or cut to ``width`` dimensions (by default those of the longest)."""
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    rows = np.zeros((len(column), width), np.int64)
    for row, x in zip(rows, np.split(flat, np.cumsum(sizes)[:-1])):
        row[:min(width, len(x))] = x[:width]
    return rows


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every query with every candidate, one dimension at a time."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float64 if most < EXACT else np.int64  # sums are exact either way
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    columns = candidates.T.copy()
    postings = list(map(np.flatnonzero, columns))
    scores, product = np.zeros((len(queries), len(candidates)), kind), np.empty((TOGETHER, len(candidates)), kind)
    for start in range(0, len(queries), TOGETHER):
        some, sums = queries[start:start + TOGETHER], scores[start:start + TOGETHER]
        for weights, column, places in zip(some.T, columns, postings):
            asking = np.flatnonzero(weights)
            if 2 * len(asking) > len(weights) and 2 * len(places) > len(column):  # few zeros, which add nothing
                sums += np.multiply(weights[:, None], column, out=product[:len(weights)])
            elif len(asking) and len(places):
                sums[np.ix_(asking, places)] += weights[asking, None] * column[places]
    return scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class _Cell:
    """The queries of one cell and the best candidates that they have met."""

    def __init__(self, k: int):
        self.k, self.ids, self.parts = k, np.zeros(0, np.int64), []

    def ask(self, ids: np.ndarray, vectors: pa.Array) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.parts.append(vectors)

    def meet(self, ids: np.ndarray, vectors: pa.Array) -> None:
        if self.parts:
            self.weights = _matrix(pa.concat_arrays(self.parts))
            self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.ids)
            self.parts = []
        if not len(self.ids):
            return
        scores = accumulate(self.weights, _matrix(vectors, self.weights.shape[1]))
        least = np.array([x[1][-1] if len(x[1]) == self.k else np.iinfo(np.int64).min for x in self.best])
        for q in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
            good = (scores[q] >= least[q]) & (ids != self.ids[q])
            found, values = np.concatenate([self.best[q][0], ids[good]]), np.concatenate([self.best[q][1], scores[q][good]])
            places = _best(values, found, self.k)
            self.best[q] = found[places], values[places]

    def result(self) -> pa.RecordBatch:
        best = [] if self.parts or not len(self.ids) else self.best
        none = np.zeros(0, np.int64)
        columns = [np.repeat(self.ids[:len(best)], [len(x[0]) for x in best]) if best else none, *(np.concatenate([none, *(x[i] for x in best)]) for i in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query_id", "id", "score"])


def search(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` best rows of ``vectors`` for each of ``queries``.

    The score is the inner product of the components ``floor(scale * x)``. Rows with
    the query's id are no candidates; ties go to the smaller id, and a query with
    fewer candidates gets them all. Vectors that are null or hold null or non-finite
    components take no part, nor do rows with a null id. Shorter vectors count as
    padded with zeros. Repeated query ids are asked once, with one of their vectors.

    One job answers any number of queries. A cell holds about ``QUERY_BLOCK`` of them
    and a share of the candidates, which pass by in slices.
    """
    spark = vectors.sparkSession
    asked = stored(quantised(queries, id_col, vector_col, scale).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    blocks, shares = max(1, math.ceil(asked.count() / QUERY_BLOCK)), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    one = asked.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shares).alias("share"), F.lit(0).alias("candidate"), "id", "vector")
    # row numbers deal candidates evenly, whatever ids repeat
    other = quantised(vectors, id_col, vector_col, scale).select(
        every(blocks).alias("block"), F.pmod(F.monotonically_increasing_id(), F.lit(shares)).cast("int").alias("share"), F.lit(1).alias("candidate"), "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, cell = None, _Cell(k)
        for part in slices(batches, CANDIDATES):
            keys = np.stack([part.column(i).to_numpy() for i in range(3)], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if at != tuple(keys[a, :2]):
                    yield cell.result()
                    at, cell = tuple(keys[a, :2]), _Cell(k)
                (cell.meet if keys[a, 2] else cell.ask)(part.column(3).to_numpy()[a:b], part.column(4).slice(a, b - a))
        yield cell.result()

    cells = one.union(other).repartition("block", "share").sortWithinPartitions("block", "share", "candidate")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (cells.mapInArrow(run, "query_id bigint, id bigint, score bigint").withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
