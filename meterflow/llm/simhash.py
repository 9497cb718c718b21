"""Near-duplicate groups from SimHash fingerprints, searched by a general pigeonhole.

The 64 bits of the fingerprints are grouped into parts of correlated bits. Two
fingerprints within ``d`` bits of each other must be within ``t`` bits in some
part whenever the thresholds ``t + 1`` of all parts add up to ``d + 1``. Each
fingerprint gets thresholds of its own: dynamic programming picks those with the
fewest expected candidates, so that parts with a common value are left out.
Fingerprints for which every choice is costly lie in a crowd of near copies. Two
of those are linked through a value that both can reach by flipping half of the
allowed bits, which costs a fixed number of rows for each instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.components import connected_components
from meterflow.llm.frames import slices, stored, with_text_results

BITS = 64
SEED = 42
#: Shingles hashed at a time.
BLOCK = 1 << 16
#: Counters for the values of one part.
CELLS = 1 << 16
#: Candidates are cheaper than shuffled rows by this factor.
CANDIDATES_PER_ROW = 4
#: Largest threshold tried in one part.
MAX_RADIUS = 2


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64.

    Words are split at ASCII white space after A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        block = np.fromiter(hashes, np.dtype("<u8"), min(BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, keep_text: bool = True) -> DataFrame:
    """``docs``, with or without the texts, and a bigint column ``fingerprint`` that holds the 64 bits."""
    def start():
        return lambda texts: [np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64).tolist()]
    return with_text_results(docs, text_col, [T.StructField("fingerprint", T.LongType())], start, keep_text)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_parts(prints: DataFrame, n_parts: int) -> list[list[int]]:
    """Group the bit positions so that correlated bits share a part.

    The co-occurrence counts come from all fingerprints; only the 64 x 64 sums
    reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for part in slices(batches, BLOCK):
            bits = _bits(part.column(0).to_numpy().view(np.uint64)).astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n).astype(np.int64))], names=["cell", "n"])

    sums = np.zeros(BITS * BITS + 1)
    for cell, n in prints.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    n = max(sums[-1], 1)
    both = sums[:-1].reshape(BITS, BITS) / n
    mean = both.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    close = np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))
    left, parts = list(range(BITS)), []
    for k in range(n_parts):
        part = [left.pop(0)]
        while len(part) < (BITS * (k + 1)) // n_parts - (BITS * k) // n_parts:
            part.append(left.pop(int(np.argmax(close[np.ix_(part, left)].mean(axis=0)))))
        parts.append(sorted(part))
    return parts


def _flips(positions: list[int], radius: int) -> np.ndarray:
    """Every mask of exactly ``radius`` of the given bits."""
    return np.array([sum(1 << p for p in c) for c in combinations(positions, radius)], np.uint64)


def _cells(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _value_counts(prints: DataFrame, masks: list[int]) -> np.ndarray:
    """How many fingerprints fall in each of ``CELLS`` cells, for each part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(masks), CELLS), np.int64)
        for part in slices(batches, BLOCK):
            values = part.column(0).to_numpy().view(np.uint64)
            for k, mask in enumerate(masks):
                sums[k] += np.bincount(_cells(values & np.uint64(mask)), minlength=CELLS)
        flat = sums.ravel()
        full = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(flat[full])], names=["cell", "n"])

    rows = prints.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(len(masks) * CELLS)
    sums[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy()
    return sums.reshape(len(masks), CELLS)


class Plan:
    """Chooses the thresholds of each fingerprint and lists its probes."""

    def __init__(self, parts: list[list[int]], counts: np.ndarray, distance: int):
        self.distance = distance
        self.masks = [sum(1 << p for p in part) for part in parts]
        self.flips = [[_flips(part, r) for r in range(min(MAX_RADIUS, distance) + 1)] for part in parts]
        total = counts[0].sum()
        self.expected = np.maximum(counts - total / CELLS, 0) + np.array([[total / 2.0 ** len(p)] for p in parts])
        self.reach = sum(len(_flips(list(range(BITS)), r)) for r in range(distance - distance // 2 + 1))
        self.most = self.reach * CANDIDATES_PER_ROW

    def choose(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Thresholds of each value and part (-1: not probed) and whether it is crowded."""
        need = self.distance + 1
        best = np.full((need + 1, len(values)), np.inf)
        best[0] = 0
        picks = []
        for mask, flips, expected in zip(self.masks, self.flips, self.expected):
            own, cost, costs = values & np.uint64(mask), np.zeros(len(values)), []
            for masks in flips:
                found = expected[_cells(own[:, None] ^ masks[None, :])]
                cost = cost + np.where(found > self.most, np.inf, found + CANDIDATES_PER_ROW).sum(axis=1)
                costs.append(cost)
            then, pick = best.copy(), np.full(best.shape, -1, np.int8)
            for radius, cost in enumerate(costs):
                for k in range(radius + 1, need + 1):
                    total = best[k - radius - 1] + cost
                    better = total < then[k]
                    then[k][better], pick[k][better] = total[better], radius
            best = then
            picks.append(pick)
        radii, k = np.empty((len(values), len(picks)), np.int8), np.full(len(values), need)
        for i in range(len(picks) - 1, -1, -1):
            radii[:, i] = picks[i][k, np.arange(len(values))]
            k = k - radii[:, i] - 1
        return radii, ~(best[need] <= self.most)

    def rows(self, values: np.ndarray) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Rows ``(role, part, key, fingerprint)``: entries to be found, probes, and crowded values.

        Nobody probes a cell with more than ``most`` candidates, so it has no entries.
        """
        radii, crowded = self.choose(values)
        for i, (mask, flips) in enumerate(zip(self.masks, self.flips)):
            own = values & np.uint64(mask)
            found = self.expected[i][_cells(own)] <= self.most
            yield "entry", i, own[found], values[found]
            for r, masks in enumerate(flips):
                asks = ~crowded & (radii[:, i] >= r)
                yield "probe", i, (own[asks][:, None] ^ masks).ravel(), np.repeat(values[asks], len(masks))
        yield "crowded", -1, values[crowded], values[crowded]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one bigint column without repeats or nulls. Every two such
    fingerprints are connected, if not always by a link of their own.
    """
    parts = correlated_parts(prints, distance + 1)
    plan = Plan(parts, _value_counts(prints, [sum(1 << p for p in part) for part in parts]), distance)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2000):
            for role, i, keys, values in plan.rows(part.column(0).to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([role] * len(keys), pa.string()), pa.array(np.full(len(keys), i, np.int32)),
                     pa.array(keys.view(np.int64)), pa.array(values.view(np.int64))],
                    names=["role", "part", "key", "fingerprint"])

    planned = stored(prints.mapInArrow(rows, "role string, part int, key bigint, fingerprint bigint"), "probes")
    entries = planned.filter("role = 'entry'").select("part", "key", F.col("fingerprint").alias("b"))
    probes = planned.filter("role = 'probe'").select("part", "key", F.col("fingerprint").alias("a"))
    found = (probes.join(entries, ["part", "key"])
             .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    return found.union(_crowd_links(planned.filter("role = 'crowded'").select("fingerprint"), distance))


def _crowd_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that meet at a value half of ``distance`` away from each.

    A value has at most as many members as there are masks of so few bits. With
    an odd distance, the centre of a star must be on the nearer side.
    """
    near, far = distance // 2, distance - distance // 2
    masks = np.concatenate([_flips(list(range(BITS)), r) for r in range(far + 1)])
    nearer = np.concatenate([np.full(len(_flips(list(range(BITS)), r)), r <= near) for r in range(far + 1)])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max(1, BLOCK // len(masks))):
            values = part.column(0).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((values[:, None] ^ masks).ravel().view(np.int64)), pa.array(np.repeat(values, len(masks)).view(np.int64)),
                 pa.array(np.tile(nearer, len(values)))], names=["key", "fingerprint", "near"])

    return (prints.mapInArrow(reach, "key bigint, fingerprint bigint, near boolean")
            .groupBy("key").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("b"),
                                F.collect_set("fingerprint").alias("members"))
            .filter(F.col("b").isNotNull() & (F.size("members") > 1))
            .select(F.explode("members").alias("a"), "b").filter("a <> b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that can be reached, the document's
    own included. Null and empty texts have the fingerprint zero and are linked
    like any other. Rows with a null id belong to a component but never name it
    (null if all its ids are null). Repeated rows and other columns do no harm.
    ``fingerprint`` is written as 16 hexadecimal digits.
    """
    ids = fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle_words, keep_text=False)
    ids = stored(ids, "fingerprints")
    groups = _rooted(stored(ids.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints"), distance)
    named = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(groups.join(named, "root").select("fingerprint", "component_id"), "near-duplicates")
    return (ids.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def _rooted(distinct: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, least, root)``: rows of distinct fingerprints with the root of their component."""
    roots = connected_components(links(distinct.select("fingerprint"), distance))
    return (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
            .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near duplicates.

    Groups are those of ``near_duplicates``. The row with the smallest id stays; a row
    with a null id stays only if all ids of its group are null. Among rows with the
    same id, or with none, the smallest digest of the whole row decides, and of equal
    rows one stays.
    """
    digest = F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    rows = stored(docs.withColumns({"__row": F.monotonically_increasing_id(), "__digest": digest}), "numbered-rows")
    prints = fingerprints(rows.select(F.col(id_col).alias("id"), "__digest", "__row", F.col(text_col).alias("text")), "text", shingle_words, keep_text=False)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "__digest", "__row")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("least")), "distinct-fingerprints")
    kept = _rooted(distinct, distance).groupBy("root").agg(F.min("least").alias("least")).select("least.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)
