"""Ranked lexical search with MaxScore bounds tightened by pairs of terms.

Texts are read once into a table of the query terms that they hold. Tasks turn its
rows into small index blocks, with a list of impacts for each term and, for pairs of
terms that stand together in a query, the list of documents with both and their
highest joint impact. A pair adds at most that or the higher single impact, which is
often far less than the sum of both maxima. Lists whose bounds together can't lift a
document to a query's k-th best score so far are not searched for candidates.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.decontamination import words
from meterflow.llm.frames import slices, stored, utf8

#: Query words asked at a time, documents of an index block, and pairs combined at a time.
QUERY_WORDS = 20_000
BLOCK = 1024
PAIRS = 500

TERMS = "id bigint, n bigint, terms array<int>, counts array<int>"


def weight(documents: int, having: int) -> int:
    """Weight of a term that ``having`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


@dataclass
class Queries:
    """Queries as places in the lists of terms and of pairs; ``alone`` are terms without a partner."""

    pairs: np.ndarray
    terms: list[np.ndarray]
    paired: list[np.ndarray]
    alone: list[np.ndarray]


def paired(queries: list[list[int]], having: np.ndarray) -> Queries:
    """Pair the terms of each query, the most frequent ones first, since these share most documents."""
    places: dict[tuple[int, int], int] = {}
    out = Queries(np.zeros((0, 2), np.int64), [], [], [])
    for terms in queries:
        ordered = sorted(terms, key=lambda t: (-having[t], t))
        pairs = list(zip(ordered[::2], ordered[1::2]))
        out.terms.append(np.array(ordered, np.int64))
        out.paired.append(np.array([places.setdefault(p, len(places)) for p in pairs], np.int64))
        out.alone.append(np.array(ordered[2 * len(pairs):], np.int64))
    if places:
        out.pairs = np.array(list(places))
    return out


class Block:
    """The index of some documents: impacts by term, and the documents and highest impact of each pair."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, queries: Queries, n_terms: int):
        self.ids = ids
        present, places = np.unique(terms, return_inverse=True)
        self.place = np.full(n_terms, len(present))  # the last row is for terms that no document has
        self.place[present] = np.arange(len(present))
        self.impacts = np.zeros((len(present) + 1, len(ids)), np.int64)
        self.impacts[places, rows] = impacts
        self.has = self.impacts > 0
        self.most = self.impacts.max(axis=1)
        a, b = self.place[queries.pairs.T]
        self.both = self.has[a] & self.has[b]
        joint = [((self.impacts[a[i:i + PAIRS]] + self.impacts[b[i:i + PAIRS]]) * self.both[i:i + PAIRS]).max(axis=1) for i in range(0, len(a), PAIRS)]
        self.either = np.maximum(self.most[a], self.most[b])
        self.joint = np.maximum(np.concatenate([np.zeros(0, np.int64), *joint]), self.either)
        self.ends = np.stack([a, b], axis=1)

    def search(self, queries: Queries, q: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents of query ``q``, among them all that score ``least`` or more."""
        pairs, alone = queries.paired[q], self.place[queries.alone[q]]
        highest = np.concatenate([self.joint[pairs], self.most[alone]])
        order = np.argsort(highest)
        sums = np.cumsum(highest[order])
        idle = int(np.searchsorted(sums, least))  # these together stay below least
        if idle == len(order):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        left, spent = order[idle:], int(sums[idle - 1]) if idle else 0
        # of the next pairs, only documents with both terms can lift a score to least
        single = np.concatenate([self.either[pairs], self.most[alone]])[left]
        order = np.argsort(single)
        meeting = int(np.searchsorted(spent + np.cumsum(single[order]), least))
        meet, full = left[order[:meeting]], left[order[meeting:]]
        lists = np.concatenate([self.ends[pairs[full[full < len(pairs)]]].ravel(), alone[full[full >= len(pairs)] - len(pairs)]])
        chosen = self.has[lists].any(axis=0) | self.both[pairs[meet[meet < len(pairs)]]].any(axis=0)
        found = np.flatnonzero(chosen)
        return self.ids[found], self.impacts[np.ix_(self.place[queries.terms[q]], found)].sum(axis=0)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def term_rows(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)`` of rows with any term: their number of terms and those in ``vocabulary``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = sent.value.get
        for part in slices(batches):
            ids, sizes, found = [], [], []
            for key, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                if split := words(text):
                    ids.append(key)
                    sizes.append(len(split))
                    own = Counter(map(get, split, repeat(-1)))
                    own.pop(-1, None)
                    found.append(own)
            ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array([x for own in found for x in values(own)], pa.int32())) for values in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, TERMS)


def _ranked(rows: DataFrame, queries: Queries, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The best ``k`` documents of each task for each query, as ``(query, id, score)``."""
    sent = rows.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = sent.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked.terms)
        for part in slices(batches, BLOCK):
            ids, sizes = part.column(0).to_numpy(), part.column(1).to_pylist()
            lists = np.diff(part.column(2).offsets.to_numpy())
            terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            norm = np.array([50 + 50 * n * documents // length for n in sizes], np.int64)
            rows = np.repeat(np.arange(len(ids)), lists)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[rows]))
            block = Block(ids, rows, terms, impacts, asked, len(weights))
            for q, (known, scores) in enumerate(best):
                least = int(scores[-1]) if len(scores) == k else 1
                found, values = block.search(asked, q, least)
                good = values >= least
                if good.any():
                    found, values = np.concatenate([known, found[good]]), np.concatenate([scores, values[good]])
                    places = _best(found, values, k)
                    best[q] = found[places], values[places]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), [len(x[0]) for x in best]).astype(np.int32)),
                                          *(pa.array(np.concatenate([none, *(x[i] for x in best)])) for i in (0, 1))], names=["query", "id", "score"])

    return rows.mapInArrow(run, "query int, id bigint, score bigint")


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[dict]:
    """The distinct terms of each query, in blocks of about ``QUERY_WORDS``."""
    block, size = {}, 0
    rows = queries.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).groupBy(id_col).agg(F.array_sort(F.collect_set(text_col)))
    for query, texts in rows.toLocalIterator():
        terms = sorted({w for x in texts for w in words(x.encode())})
        if block and size + len(terms) > QUERY_WORDS:
            yield block
            block, size = {}, 0
        if terms:
            block[query] = terms
            size += len(terms)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text", k: int = 50) -> DataFrame:
    """``(query_id_col, rank, id_col, score)``: the ``k`` best documents for each query.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A
    query's terms count once each. A term adds its weight times an impact that grows
    with its count in the document and falls with the document's length, all in whole
    numbers. Equal scores rank by ascending id; documents that score 0 are left out.
    Queries without id or terms find nothing, and rows that share a query id ask
    with the terms of all. Null and empty texts have no terms and do not count as
    documents. A document without id counts in the statistics but is never returned;
    repeated rows are documents of their own.

    Queries are sent to the tasks in blocks of about ``QUERY_WORDS`` different words;
    with several blocks, each takes one more pass over the texts.
    """
    spark, plain = docs.sparkSession, docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    kind, found = queries.schema[query_id_col].dataType, []
    for block in _blocks(queries, query_id_col, query_text_col):
        vocabulary = {w: i for i, w in enumerate(sorted({w for terms in block.values() for w in terms}))}
        rows = stored(term_rows(plain, vocabulary), "query-terms")
        documents, length = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        having = np.zeros(len(vocabulary), np.int64)
        for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query word
            having[term] = n
        weights = np.array([weight(documents, int(n)) for n in having], np.int64)
        asked = paired([[vocabulary[w] for w in terms] for terms in block.values()], having)
        best = _ranked(rows.filter("id is not null"), asked, weights, documents, length, k)
        names = spark.createDataFrame(list(enumerate(block)), T.StructType([T.StructField("query", T.IntegerType()), T.StructField("name", kind)]))
        found.append(best.join(F.broadcast(names), "query").select("name", "id", "score"))
    if not found:
        names = ((query_id_col, kind), ("rank", T.IntegerType()), (id_col, T.LongType()), ("score", T.LongType()))
        return spark.createDataFrame([], T.StructType([T.StructField(*x) for x in names]))
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "id"))
    return (reduce(DataFrame.union, found).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
