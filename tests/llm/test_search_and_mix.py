"""Lexical search, source mixing and fill-in-the-middle texts against plain readings."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from meterflow.llm import lexical, middle, mixing
from meterflow.llm.queries import documents_for_benchmark, middle_filled, mixed_sources

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def plain_search(docs, items, k):
    split = [(i, terms(t)) for i, t in docs]
    split = [(i, Counter(x)) for i, x in split if x]
    n_docs, length = len(split), sum(x.total() for _, x in split)
    having = Counter(t for _, x in split for t in x)
    found = {}
    for item, text in items:
        scores = []
        for i, own in split:
            m = 50 + 50 * own.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text)) if own[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        if scores:
            found[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def ranked(rows, item="item_id", doc="doc_id"):
    found = {}
    for r in sorted(rows, key=lambda r: (str(r[item]), r["rank"])):
        found.setdefault(r[item], []).append((r[doc], r.score))
        assert r["rank"] == len(found[r[item]])
    return found


@pytest.mark.parametrize("block", [4, 1024])
def test_search_finds_the_best_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "QUERY_WORDS", 30)
    draw = random.Random(block)
    letters = [f"w{int(draw.expovariate(0.1))}" for _ in range(400)] + ["É", "éa", "Ab9", "日本"]
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(letters, k=draw.randint(0, 40)))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 320)] + [(400, None), (401, ""), (402, "... !"), (None, docs[7][1]), (7, docs[7][1])]
    items = [(f"q{i}", " ".join(draw.choices(letters, k=draw.randint(1, 12)))) for i in range(25)] + [("none", "unheard of"), ("null", None), ("empty", "?")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    queries = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id string, text string")
    assert ranked(lexical.search(df, queries, k=7).collect()) == plain_search(docs, items, 7)
    assert lexical.search(df.limit(0), queries).count() == lexical.search(df, queries.limit(0)).count() == 0


def test_pairs_leave_out_documents_that_lists_alone_would_not():
    import numpy as np
    # terms 0 and 1 are in many documents, but never together
    rows, ids = np.arange(8), np.arange(8)
    queries = lexical.paired([[0, 1]], np.array([4, 4]))
    block = lexical.Block(ids, rows, rows % 2, np.full(8, 10), queries, 2)
    assert len(block.search(queries, 0, 11)[0]) == 0 and len(block.search(queries, 0, 10)[0]) == 8


def test_search_of_sample_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()
    assert ranked(documents_for_benchmark(spark, odd).collect()) == plain_search(docs, items, 50)


def test_targets_stop_at_a_multiple_of_each_size():
    assert mixing.targets({"a": 10, "b": 50, "c": 60}, {"a": 1, "b": 1, "c": 1}, 3) == {"a": 30, "b": 45, "c": 45}
    assert mixing.targets({"a": 0, "b": 0}, {"a": 1, "b": 2}, 3) == {"a": 0, "b": 0}


def test_words_of_shared_documents_flow_where_they_are_missing():
    words = {("a", "b"): 10, ("a",): 10, ("b", "c"): 10, ("c",): 1}
    given = mixing.route(words, {"a": 10, "b": 10, "c": 10}, 3)
    assert sum(given.values()) == 30 and all(given[p] <= n for p, n in words.items())  # without any second copy
    assert mixing.route({("a",): 5, ("b",): 5}, {"a": 20, "b": 3}, 3) == {("a",): 15, ("b",): 3}


def test_mix_of_sample_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = mixed_sources(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(docs)
        assert sorted(rows) == sorted(mixed_sources(spark, folder).collect())
        sizes, taken, target = Counter(), Counter(), {}
        for r in rows:
            source = docs[r.doc_id].source
            assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or ""))
            assert 0 <= r.taken <= 3 * r["size"] and (not r["size"] or r.taken % r["size"] == 0)
            sizes[source] += r["size"]
            taken[source] += r.taken
            target[source] = (r.target, r.source_size)
        weights = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
        expected = mixing.targets(sizes, weights, 3)
        for s in sizes:
            assert target[s] == (pytest.approx(expected[s]), sizes[s])
            assert abs(taken[s] - expected[s]) <= 0.01 * expected[s] + 2
        assert sum(taken.values()) == pytest.approx(sum(sizes.values()), rel=0.001)


def test_mix_of_overlapping_sources(spark):
    rows = [(i, "w " * (1 + i % 7), [["x"], ["x", "y"], ["y", None], [], None][i % 5]) for i in range(500)] + [(None, "a b", ["x"]), (3, None, ["x"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source array<string>")
    mixed = mixing.mix(docs, lambda sources: [3, 1, 1][:len(sources)]).collect()
    assert len(mixed) == len(rows) and {tuple(r.sources) for r in mixed} == {("x",), ("x", "y"), (None, "y"), (None,)}
    assert sum(r.taken for r in mixed) == pytest.approx(sum(r.targets[0] / 1 for r in {tuple(r.sources): r for r in mixed}.values() if len(r.sources) == 1) + next(t for r in mixed for s, t in zip(r.sources, r.targets) if s == "y"), abs=8)
    assert mixing.mix(docs.limit(0), lambda sources: []).count() == 0


def arranged(key, text):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parts_around_the_middle_come_back(spark, monkeypatch):
    monkeypatch.setattr(middle, "PIECE", 7)
    draw = random.Random(3)
    texts = ["", "a", "<P", "x<M>y", "P>S>M>" * 9, "<<<<<<<<<", *("".join(draw.choices("ab<>PSM \nß日\U0001f600", k=draw.randint(0, 90))) for _ in range(300))]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(8, texts[8], 5), (-4, None, 5)]
    docs = spark.createDataFrame([*rows, (None, "some text", 5)], "doc_id bigint, text string, place int").repartition(4)
    pieces = middle.fill_in_middle(docs)
    expected = sorted((i, *arranged(i, t or "")[::3]) for i, t, _ in rows)
    assert sorted(tuple(r) for r in middle.texts(pieces).collect() if r.id is not None) == expected
    assert sorted((r.id, r.text) for r in middle.texts(middle.restored(pieces)).collect() if r.id is not None) == sorted((i, t or "") for i, t, _ in rows)
    assert {r.form for r in middle.digests(pieces).collect()} == {"plain", "psm", "spm"}
    assert middle.digests(middle.fill_in_middle(docs.limit(0))).count() == 0


def test_middles_of_sample_tables(spark, odd):
    found = {r.doc_id: tuple(r)[1:] for r in middle_filled(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for key, text in docs:
        form, before, inside, output = arranged(key, text or "")
        assert found[key] == (len(text or ""), form, before, inside, sha256(output), sha256(text or ""))
