"""Removal of long repeated passages through a compacted De Bruijn graph of words.

A window of ``k`` consecutive words is an edge of the graph. Consecutive edges
that share their smallest short word sequence, the anchor, form a path, and a
text becomes a row of such paths. If an anchor always lies in one and the same
path, that path does not branch: it is one row in the joins, however many edges
it has. Only where an anchor lies in different paths does the graph branch, and
only there are the edges compared one by one. Words count as equal to earlier ones
only if two 64-bit hashes of them agree, ``content`` and ``check``. The two hash words
differently and combine them with different multipliers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.frames import slices, stored, utf8

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ANCHOR_WORDS = 8
#: Odd multipliers of the two sequence hashes.
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
WORD_HASHES = (xxhash.xxh64_intdigest, xxhash.xxh3_64_intdigest)
#: Documents handled at a time.
SLICE = 200

PATHS = "id bigint, start int, edges int, anchor bigint, content bigint, check bigint"
EDGES = "id bigint, start int, anchor bigint, edge bigint, check bigint"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class Sequences:
    """Hashes of any run of consecutive words of one text, each in constant time."""

    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    inverses = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        self.sums = []
        for i, (base, word_hash) in enumerate(zip(BASES, WORD_HASHES)):
            hashes = np.fromiter(map(word_hash, words), np.uint64, self.n)
            self._extend(i, base, self.n + 1)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[i][:self.n], dtype=np.uint64)]))

    @classmethod
    def _extend(cls, i: int, base: np.uint64, n: int) -> None:
        if len(cls.powers[i]) < n:
            for table, factor in ((cls.powers, base), (cls.inverses, np.uint64(pow(int(base), -1, 1 << 64)))):
                steps = np.full(2 * n, factor, np.uint64)
                steps[0] = 1
                table[i] = np.multiply.accumulate(steps)

    def runs(self, i: int, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash ``i`` of the words from ``start`` up to ``end``."""
        inverse = self.inverses[i][:self.n + 1][start]
        return _mixed((self.sums[i][end] - self.sums[i][start]) * inverse)

    def windows(self, i: int, size: int) -> np.ndarray:
        return self.runs(i, slice(0, self.n - size + 1), slice(size, self.n + 1))


def _anchors(text: Sequences, window: int) -> np.ndarray:
    """The smallest anchor hash in each window."""
    short = min(ANCHOR_WORDS, window)
    least, width, most = text.windows(0, short), 1, window - short + 1
    while width < most:
        step = min(width, most - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _paths(text: Sequences, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of edges, anchor and the two hashes of each path of a text."""
    anchors = _anchors(text, window)
    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    edges = np.diff(np.append(start, len(anchors)))
    end = start + edges + window - 1
    return start, edges, anchors[start], text.runs(1, start, end), text.runs(0, start, end)


def _again(content: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Whether both hashes of a window also stand earlier in the arrays."""
    order = np.lexsort((check, content))
    content, check = content[order], check[order]
    again = np.zeros(len(order), bool)
    again[order[1:]] = (content[1:] == content[:-1]) & (check[1:] == check[:-1])
    return again


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:n]) > 0


def path_rows(docs: DataFrame, window: int) -> DataFrame:
    """The paths of every text, as ``(id, start, edges, anchor, content, check)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 3]
            for key, value in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                words = (value or b"").split()
                if len(words) >= window:
                    start, *rest = _paths(Sequences(words), window)
                    found.append([np.full(len(start), key), start, *rest])
            ids, start, edges, anchor, content, check = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(edges.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(check.view(np.int64))],
                names=["id", "start", "edges", "anchor", "content", "check"])
    return docs.filter("id is not null").select("id", "text").mapInArrow(run, PATHS)


def _edge_rows(docs: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """The single edges of the given paths, hashed from the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            found = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 3]
            for key, value, starts, edges in zip(part.column(0).to_pylist(), utf8(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist()):
                text = Sequences((value or b"").split())
                if text.n < window:
                    continue
                at = np.unique(np.concatenate([np.arange(s, s + n) for s, n in zip(starts, edges)]))
                at = at[at <= text.n - window]
                edge, check = text.runs(1, at, at + window), text.runs(0, at, at + window)
                new = ~_again(edge, check)
                at = at[new]
                found.append([np.full(len(at), key), at, _anchors(text, window)[at], edge[new], check[new]])
            ids, start, anchor, edge, check = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(edge.view(np.int64)), pa.array(check.view(np.int64))],
                names=["id", "start", "anchor", "edge", "check"])
    asked = paths.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("edges").alias("edges"))
    return docs.join(asked, "id").select("id", "text", "starts", "edges").mapInArrow(run, EDGES)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``(id, start, edges, content, check)`` of paths and edges that a smaller id also has.

    ``docs`` has a bigint ``id`` and a string ``text``. ``content`` and ``check`` are
    the hashes of the span's words, equal to those of the earlier occurrence. They
    tell rows that share an id apart.
    """
    paths = path_rows(docs, window)
    anchors = (paths.groupBy("anchor")
               .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("content").alias("low"), F.max("content").alias("high"),
                    F.min("check").alias("low_check"), F.max("check").alias("high_check"))
               .filter("first < last").select("anchor", "first", F.expr("low <> high or low_check <> high_check").alias("branches")))
    shared = stored(paths.join(anchors, "anchor").filter("branches or id > first"), "shared-paths")
    whole = shared.filter("not branches").select("id", "start", "edges", "content", "check")
    edges = stored(_edge_rows(docs, shared.filter("branches"), window), "branching-edges")
    first = edges.groupBy("anchor", "edge", "check").agg(F.min("id").alias("first"))
    single = (edges.join(first, ["anchor", "edge", "check"]).filter("id > first")
              .select("id", "start", F.lit(1).alias("edges"), F.col("edge").alias("content"), "check"))
    return whole.union(single)


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without its runs of removed words; all white space around them stays."""
    at = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    parts, kept = [], 0
    for first, end in edges.reshape(-1, 2):
        parts.append(text[kept:at[first][0]])
        kept = at[end - 1][1]
    return b"".join([*parts, text[kept:]])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, keep_layout: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of ``window`` words whose words also start
    earlier: in a document with a smaller id, or earlier in the same one. Windows
    are judged on the texts as given. ``kept_text`` joins the remaining words by a
    single space. With ``keep_layout`` it is the text as given instead, only without
    the characters of each removed passage from its first to its last word. Words
    are separated by ASCII white space and compared unchanged.
    Null texts have no words. ``id_col`` is an integer column; a row with a null id
    only loses what repeats within itself and never counts as earlier. Rows that
    share an id are not earlier than each other, and each is cut by its own text.
    Columns of ``docs`` with the names of the results are replaced.
    """
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    spans = stored(repeated_spans(plain, window), "repeated-spans")
    spans = (spans.groupBy("id").agg(F.collect_set(F.struct("start", "edges", "content", "check")).alias("__spans"))
             .withColumnRenamed("id", "__id"))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    joined = (docs.drop(*(f.name for f in fields)).join(spans, F.col(id_col) == F.col("__id"), "left").drop("__id"))
    return _cut(joined, text_col, window, keep_layout, fields).drop("__spans")


def _cut(docs: DataFrame, text_col: str, window: int, keep_layout: bool, fields: list[T.StructField]) -> DataFrame:
    names = [*docs.columns, *(f.name for f in fields)]
    text_at, spans_at = docs.columns.index(text_col), docs.columns.index("__spans")

    def cut(value: bytes | None, spans: pa.Scalar) -> tuple[int, int, bytes]:
        words = (value or b"").split()
        n = len(words)
        if n < window:
            return n, 0, (value or b"") if keep_layout else b" ".join(words)
        text = Sequences(words)
        again = np.flatnonzero(_again(text.windows(1, window), text.windows(0, window)))
        starts, ends = [again], [again + window]
        if spans.is_valid:
            start, edges, content, check = (spans.values.field(i).to_numpy() for i in range(4))
            start, end = start.astype(np.int64), start.astype(np.int64) + edges + window - 1
            inside = end <= n
            start, end = start[inside], end[inside]
            same = (text.runs(1, start, end) == content[inside].view(np.uint64)) & (text.runs(0, start, end) == check[inside].view(np.uint64))
            starts, ends = [again, start[same]], [again + window, end[same]]
        gone = _covered(n, np.concatenate(starts), np.concatenate(ends))
        removed = int(gone.sum())
        if keep_layout:
            return n, removed, _without(value, gone) if removed else value
        return n, removed, b" ".join(words if not removed else [words[i] for i in np.flatnonzero(~gone)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            rows = [cut(x, spans) for x, spans in zip(utf8(part.column(text_at)), part.column(spans_at))]
            results = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                       pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*part.columns, *results], names=names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))
