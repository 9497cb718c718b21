"""Mixing the documents of overlapping sources to target shares.

Documents that belong to the same sources form one pattern. The words of the patterns
flow to the sources' targets at the least cost, where each further copy of a document
costs more than the one before. Whole documents are then drawn in an order set by a
seed until each pattern has given its words.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.frames import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of the seeded order that are weighed as a whole; only one of each pattern is looked into.
PARTS_BITS = 16
#: Documents on each side of the last one drawn among which the choice is refined.
NEAR = 32


def targets(sizes: dict, weights: dict, most: int) -> dict:
    """Each source's share of all words by weight, at most ``most`` times its size.

    What a source can't take goes to the others by weight.
    """
    found, left, open_ = {}, float(sum(sizes.values())), dict(weights)
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * share > most * sizes[s]]
        if not full:
            return found | {s: w * share for s, w in open_.items()}
        for s in full:
            found[s] = float(most * sizes[s])
            left -= found[s]
            del open_[s]
    return found


def route(words: dict[tuple, int], quotas: dict, copies: int) -> dict[tuple, int]:
    """Words that each pattern of sources gives so that the quotas are met at the least cost.

    The cost of a path is that of the pattern's next copy; moving words between
    sources costs nothing. So the cheapest flow uses every first copy that helps
    before any second one, and finds, level by level, paths to a source with room.
    """
    room, given = dict(quotas), dict.fromkeys(words, 0)
    flow: dict = {s: {} for s in quotas}  # source -> pattern -> words

    def path(start: tuple) -> list | None:
        before, queue = {start: None}, deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if ("to", source) in before:
                    continue
                before["to", source] = pattern
                if room[source] > 0:
                    steps, at = [], ("to", source)
                    while at is not None:
                        steps.append(at)
                        at = before[at]
                    return steps[::-1]
                for other, n in flow[source].items():
                    if n > 0 and other not in before:
                        before[other] = ("to", source)
                        queue.append(other)
        return None

    for _ in range(copies):
        for pattern, size in words.items():
            left = size
            while left > 0 and (steps := path(pattern)):
                # steps: pattern, source, pattern that gives way there, source, ...
                moved = [(steps[i + 1][1], steps[i + 2]) for i in range(0, len(steps) - 2, 2)]
                n = min([left, room[steps[-1][1]], *(flow[s][p] for s, p in moved)])
                for i in range(0, len(steps), 2):
                    into = flow[steps[i + 1][1]]
                    into[steps[i]] = into.get(steps[i], 0) + n
                for source, other in moved:
                    flow[source][other] -= n
                room[steps[-1][1]] -= n
                left -= n
            given[pattern] += size - left
    return given


def mix(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, seed: int = 1) -> DataFrame:
    """``(id, sources, size, source_sizes, targets, taken)`` for every row of ``docs``.

    ``source_col`` is one source or an array of sources; null is a source of its own, and
    an empty array counts as null. ``weights`` is a function that gets the list of all sources, by code
    point with null last, and returns the weight of each. The mix has as many words as
    all sources have. ``size`` is the number of words, null texts having none, and
    ``taken`` is ``size`` times the copies in the mix, at most ``most``. The sum of what
    a pattern of sources gives misses its share by less than a document. Rows that
    share an id are taken together. The same rows and seed always give the same mix.

    For each pattern of sources, its size and ``2 * NEAR`` ids go through the driver.
    """
    source = F.col(source_col) if docs.schema[source_col].dataType.typeName() == "array" else F.array(source_col)
    source = F.when(F.size(source) > 0, source).otherwise(F.array(F.lit(None).cast("string")))
    names = F.array_sort(F.array_distinct(F.transform(source, lambda x: F.coalesce(F.concat(F.lit("="), x), F.lit("")))))  # null: ""
    rows = stored(docs.select(F.col(id_col).alias("id"), names.alias("pattern"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                              F.xxhash64(F.lit(seed), id_col).alias("draw")), "sized-documents")
    part = F.shiftright("draw", 64 - PARTS_BITS)
    parts = stored(rows.groupBy("pattern", part.alias("part")).agg(F.sum("size").alias("size")), "sized-parts")
    words = {tuple(r[0]): r[1] for r in parts.groupBy("pattern").agg(F.sum("size")).collect()}
    if not words:
        return rows.select("id", F.col("pattern").alias("sources"), "size", F.array("size").alias("source_sizes"), F.array(F.lit(0.0)).alias("targets"), F.lit(0).cast("bigint").alias("taken"))
    sources = sorted({s for p in words for s in p}, key=lambda s: (not s, s))
    sizes = {s: sum(n for p, n in words.items() if s in p) for s in sources}
    wanted = targets(sizes, dict(zip(sources, weights([s[1:] if s else None for s in sources]))), most)
    given = route(dict(sorted(words.items())), {s: round(t) for s, t in wanted.items()}, most)
    plan = [(list(p), [s[1:] if s else None for s in p], [sizes[s] for s in p], [wanted[s] for s in p],
             *(divmod(given[p], n) if n else (0, 0))) for p, n in words.items()]
    plan = docs.sparkSession.createDataFrame(plan, "pattern array<string>, sources array<string>, source_sizes array<bigint>, targets array<double>, copies bigint, rest bigint")
    drawn = _drawn(rows, parts, plan, part)
    extra = (F.struct("draw", "id") <= F.col("last")) != F.array_contains("changed", F.struct("draw", "id"))
    return (rows.join(F.broadcast(plan), "pattern").join(F.broadcast(drawn), "pattern", "left")
            .select("id", "sources", "size", "source_sizes", "targets",
                    (F.col("size") * (F.col("copies") + F.coalesce(extra, F.lit(False)).cast("bigint"))).alias("taken")))


def _drawn(rows: DataFrame, parts: DataFrame, plan: DataFrame, part) -> DataFrame:
    """``(pattern, last, changed)``: the documents that give the ``rest`` of each pattern.

    These are all up to ``last`` in the seeded order, but for ``changed``: some before
    it that stay out and some after it that come in, to get nearer to the words asked for.
    """
    spark, key = rows.sparkSession, rows.schema["id"].dataType
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("part"))
    edge = (parts.withColumn("end", so_far).join(F.broadcast(plan.select("pattern", "rest").filter("rest > 0")), "pattern").filter("end > rest")
            .groupBy("pattern").agg(F.min(F.struct("part", (F.col("end") - F.col("size")).alias("before"), "rest")).alias("edge"))
            .select("pattern", "edge.part", "edge.before", "edge.rest"))
    edge = stored(edge, "edge-parts")
    inside = rows.withColumn("part", part).join(F.broadcast(edge), ["pattern", "part"])
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("draw", "id"))
    last = (inside.withColumn("reached", reached).filter("reached <= rest").groupBy("pattern")
            .agg(F.max(F.struct("draw", "id")).alias("last"), F.max("reached").alias("reached")))
    # without any document of the edge part, all parts before it count; a null id comes before all others
    start = F.struct(F.shiftleft("part", 64 - PARTS_BITS).alias("draw"), F.lit(None).cast(key).alias("id"))
    last = stored(edge.join(last, "pattern", "left").select(
        "pattern", F.coalesce("last", start).alias("last"), (F.col("rest") - F.coalesce("reached", "before")).alias("missing")), "last-drawn")
    near = rows.filter("size > 0").join(F.broadcast(last), "pattern").withColumn("inside", F.struct("draw", "id") <= F.col("last"))
    order = Window.partitionBy("pattern", "inside").orderBy(F.when(F.col("inside"), F.bitwise_not("draw")).otherwise(F.col("draw")), "id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEAR)
    choice: dict[tuple, dict] = {}
    missing = {}
    for r in near.select("pattern", "missing", "draw", "id", "size", "inside").collect():
        pattern = tuple(r.pattern)
        missing[pattern] = r.missing
        size, _ = choice.setdefault(pattern, {}).get((r.draw, r.id), (0, None))
        choice[pattern][r.draw, r.id] = size + r["size"], r.inside
    changed = [(list(p), _changed(own, missing[p])) for p, own in choice.items()]
    kind = T.StructType([T.StructField("pattern", T.ArrayType(T.StringType())),
                         T.StructField("changed", T.ArrayType(T.StructType([T.StructField("draw", T.LongType()), T.StructField("id", key)])))])
    return last.select("pattern", "last").join(F.broadcast(spark.createDataFrame(changed, kind)), "pattern")


def _changed(near: dict[tuple, tuple[int, bool]], missing: int) -> list[tuple]:
    """What to swap so that the larger documents that fit come first, until no other fits."""
    room = missing + sum(size for size, inside in near.values() if inside)
    changed = []
    for key, (size, inside) in sorted(near.items(), key=lambda x: (-x[1][0], x[0][0])):
        if (size <= room) != inside:
            changed.append(key)
        if size <= room:
            room -= size
    return changed
