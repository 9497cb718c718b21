"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Documents and benchmark items are normalised to words, and each benchmark word
becomes one symbol. The automaton holds every window of the items as a string of
symbols and reads each document once, leaving out words that no item has: for
these it would try all words that start a window. Hits are mapped back to
positions in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.frames import stored, with_text_results

#: Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
NORMAL = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
WORD = re.compile(rb"[^ ]+")
#: Benchmark words that one automaton holds; more items take further passes.
AUTOMATON_WORDS = 200_000
FIRST_SYMBOL = 0x10000
UNKNOWN = "\0"

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField("spans", SPANS)]


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class Automaton:
    """Finds the windows of some benchmark items in texts."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            line = "".join(self.symbols.setdefault(w, chr(FIRST_SYMBOL + len(self.symbols))) for w in text)
            for start in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[start:start + window], set()).add(item)
        self.found = ahocorasick.Automaton()
        for passage, ids in owners.items():
            self.found.add_word(passage, (len(passage), tuple(ids)))
        if owners:
            self.found.make_automaton()
        #: A window can only lie in a row of benchmark words that is no shorter than the shortest window.
        self.stretch = re.compile(f"[^{UNKNOWN}]{{{min(map(len, owners), default=1)},}}")

    def scan(self, text: bytes | None) -> tuple[int, int, set[str], list[tuple[int, int]]]:
        """Number of words and of hit words, the items found, and the hit character ranges."""
        normal = (text or b"").translate(NORMAL)
        split = normal.split()
        line = "".join(map(self.symbols.get, split, repeat(UNKNOWN)))
        hits = [hit for m in self.stretch.finditer(line) for hit in self.found.iter(line, *m.span())]
        if not hits:
            return len(split), 0, set(), []
        steps, items = np.zeros(len(split) + 1, np.int64), set()
        for end, (size, ids) in hits:
            steps[end + 1 - size] += 1
            steps[end + 1] -= 1
            items.update(ids)
        inside = np.diff(np.concatenate([[0], np.cumsum(steps) > 0]).astype(np.int8))
        firsts, after = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
        at = [m.span() for m in WORD.finditer(normal)]
        spans, chars, seen = [], 0, 0
        for first, end in zip(firsts, after):
            edges = []
            for byte in (at[first][0], at[end - 1][1]):
                chars, seen = chars + len(text[seen:byte].decode("utf-8", "ignore")), byte
                edges.append(chars)
            spans.append(tuple(edges))
        return len(split), int((after - firsts).sum()), items, spans


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, least_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark in blocks of bounded size; very long items become parts that share no window."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        split = words(text.encode() if text else None)
        if item is None or len(split) < max(1, least_words):
            continue
        for start in range(0, max(1, len(split) - window + 1), AUTOMATON_WORDS):
            part = split[start:start + AUTOMATON_WORDS + window - 1]
            if block and size + len(part) > AUTOMATON_WORDS:
                yield block
                block, size = [], 0
            block.append((item, part))
            size += len(part)
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10, least_words: int = 1, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    A document word is hit if it lies in an occurrence of any ``window``
    consecutive words of a benchmark item; an item with fewer words counts as a
    whole, but one with fewer than ``least_words`` is not looked for. ``item_ids`` are the items found, as sorted text, and ``spans`` the
    character ranges of the original text that the hit words take up. Null texts
    have no words; items without id or words are never found; repeated items count
    once. Columns of ``docs`` with the names of the results are replaced; without
    ``keep_text`` the texts are left out.

    The items are sent to the tasks in blocks of about ``AUTOMATON_WORDS`` words at
    most. With several blocks, each takes one more pass over the documents.
    """
    blocks = _blocks(benchmark, item_id_col, item_text_col, window, least_words)
    block, more = next(blocks), next(blocks, None)
    if more:
        found = _several(docs, chain([block, more], blocks), text_col, window)
        return found if keep_text else found.drop(text_col)
    return _scanned(docs, block, text_col, window, keep_text)


def _scanned(docs: DataFrame, block: list, text_col: str, window: int, keep_text: bool = True) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def start():
        automaton = Automaton(sent.value, window)

        def run(texts: list[bytes | None]) -> list:
            rows = [automaton.scan(x) for x in texts]
            spans = [[{"start": a, "end": b} for a, b in r[3]] for r in rows]
            return [[r[0] for r in rows], [r[1] for r in rows], [sorted(r[2]) for r in rows], spans]
        return run

    return with_text_results(docs, text_col, FIELDS, start, keep_text)


def _several(docs: DataFrame, blocks: Iterable[list], text_col: str, window: int) -> DataFrame:
    """One pass for each block, then the union of their hits as words of the text.

    A pass writes only the hits, once for each different text, under the text's
    digest. Driver and tasks hold one block at a time.
    """
    kept = docs.drop(*(f.name for f in FIELDS))
    texts = kept.filter(F.col(text_col).isNotNull()).select(F.sha2(text_col, 256).alias("__digest"), F.col(text_col).alias("text"))
    passes = [stored(_scanned(texts, block, "text", window, keep_text=False).filter("n_hit > 0")
                     .select("__digest", "item_ids", "spans").dropDuplicates(["__digest"]), "benchmark-hits") for block in blocks]
    hits = reduce(DataFrame.union, passes).groupBy("__digest").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"), F.flatten(F.collect_list("spans")).alias("__spans"))
    merged = (kept.withColumn("__digest", F.sha2(text_col, 256)).join(hits, "__digest", "left")
              .select(*kept.columns, F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                      F.coalesce("__spans", F.array().cast(SPANS)).alias("__spans")))
    width, text_at, names = len(kept.columns), kept.columns.index(text_col), [*kept.columns, *(f.name for f in FIELDS)]

    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(text_at).to_pylist(), batch.column(width + 1).to_pylist()):
                joined: list[list[int]] = []
                for a, b in sorted((s["start"], s["end"]) for s in spans):
                    if joined and not words(text[joined[-1][1]:a].encode()):
                        joined[-1][1] = max(joined[-1][1], b)
                    else:
                        joined.append([a, b])
                rows.append((len(words((text or "").encode())), sum(len(words(text[a:b].encode())) for a, b in joined),
                             [{"start": a, "end": b} for a, b in joined]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 batch.column(width), pa.array([r[2] for r in rows], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=names)

    return merged.mapInArrow(union, T.StructType([*kept.schema.fields, *FIELDS]))
