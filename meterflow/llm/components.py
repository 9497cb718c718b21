"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import slices, stored

#: Links that a task contracts together before they are shuffled.
BLOCK_LINKS = 200_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each block by links from its nodes to their smallest node."""
    for part in slices(batches, BLOCK_LINKS):
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        links = [(x, r) for x in list(parent) if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    smaller = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of a link table with two bigint columns.

    ``root`` is the smallest node that can be reached, the node itself included.
    Each round writes the links to shared storage and the rounds end when nothing
    changes. A hub with very many links is spread: its smallest neighbour comes
    from a pre-aggregated minimum and the joins have one row for each node on one
    side. Links with a null end are left out; links of a node to itself only say
    that it exists.
    """
    links = links.toDF("a", "b").filter("a is not null and b is not null")
    loops = links.filter("a = b").select("a", "b").distinct()
    links = stored(links.filter("a <> b").mapInArrow(_contract, "a bigint, b bigint"), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select("b").distinct().select("b", "b")
    return links.union(roots).union(loops.join(links, "a", "left_anti")).toDF("node", "root").distinct()
