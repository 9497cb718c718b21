"""Near duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from meterflow.llm import decontamination, substring_dedup
from meterflow.llm.components import connected_components
from meterflow.llm.decontamination import Automaton, find_benchmark
from meterflow.llm.simhash import fingerprint, links, near_duplicates
from meterflow.llm.substring_dedup import remove_repeats

DOCS = "doc_id bigint, text string, kept_text string, start int, fingerprint string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], DOCS)


def groups(values, near):
    """The smallest member of the component of each value."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            best = min(root[b] for b in values if near(a, b))
            if best < root[a]:
                root[a], changed = best, True
    return root


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(300, 340)]
    df = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(df).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 300 for i in range(300, 340)}, 500: 300, 7: 7}
    assert connected_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_crowds_and_lone_pairs(spark, distance):
    draw = random.Random(distance)
    centre = draw.getrandbits(64)
    crowd = {centre ^ sum(1 << b for b in draw.sample(range(14), draw.randint(0, 5))) for _ in range(900)}
    lone = {draw.getrandbits(64) for _ in range(100)}
    lone |= {x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for x in list(lone)[:50]}
    values = np.array(sorted(crowd | lone), np.uint64).view(np.int64).tolist()
    found = {r.node: r.root for r in connected_components(
        links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), distance)).collect()}
    expected = groups(values, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance)
    assert {v: found.get(v, v) for v in values} == expected


def test_fingerprint_takes_the_majority_of_the_shingle_hashes():
    words = ["A", "bÄ", "c", "D", "e"]
    hashes = [xxhash.xxh64_intdigest(" ".join(w.replace("A", "a").replace("D", "d") for w in words[i:i + 3]).encode(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint("A bÄ\tc\nD  e".encode(), 3) == expected
    assert fingerprint("A b".encode(), 3) == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, " "), (1, "one two three four"), (2, "ONE two\nthree four"), (2, "ONE two\nthree four"), (None, "one two three four"), (8, "other words stand here")]
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (None, 1), (8, 8)}
    assert {r.fingerprint for r in found if r.component_id == 3} == {"0" * 16}
    assert near_duplicates(documents(spark, rows).limit(0)).count() == 0


def cut(docs, window):
    """Brute force: number of words, of removed words, and the rest of each document."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for p in range(len(words) - window + 1):
            key = tuple(words[p:p + window])
            if key in seen:
                gone[p:p + window] = [True] * window
            seen.add(key)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("window", [3, 12])
def test_repeated_passages_match_brute_force(spark, window):
    draw = random.Random(window)
    passages = [[draw.choice("abcdefghij") for _ in range(draw.randint(5, 60))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, "la " * 3000)]
    for i in range(4, 160):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.randint(0, 30))]
        for p in draw.sample(passages, 3):
            at = draw.randint(0, len(words))
            words[at:at] = p
        rows.append((i, "  ".join(words)))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(documents(spark, rows), window=window).collect()}
    assert found == cut(rows, window)


def test_equal_hashes_of_different_words_remove_nothing(spark, monkeypatch):
    original = substring_dedup.Sequences

    class Colliding(original):
        """The hash of the contents is the same for all words."""

        def runs(self, i, start, end):
            return original.runs(self, i, start, end) * np.uint64(i == 0)

    monkeypatch.setattr(substring_dedup, "Sequences", Colliding)
    shared = " ".join(f"s{i}" for i in range(10))
    rows = [(i, f"{' '.join(f'a{i}x{k}' for k in range(6))} {shared} {' '.join(f'b{i}x{k}' for k in range(6))}") for i in range(40)]
    rows += [(50, rows[3][1]), (51, f"{shared} c {rows[5][1]} d")]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(documents(spark, rows), window=12).collect()}
    assert found == cut(rows, 12)


def test_rows_that_share_an_id_are_cut_by_their_own_text(spark):
    passage = " ".join(f"p{i}" for i in range(8))
    rows = [(1, passage), (2, f"{passage} x"), (2, f"y y2 y3 {passage}"), (None, passage)]
    found = sorted((r.doc_id or 0, r.kept_text) for r in remove_repeats(documents(spark, rows), window=5).collect())
    assert found == [(0, passage), (1, passage), (2, "x"), (2, "y y2 y3")]


@pytest.mark.parametrize("most", [200_000, 15])
def test_benchmark_passages(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", most)
    items = [(1, "What is the Capital of France?"), (2, "a b c d e f g"), (3, "Ja!"), (4, None), (5, "..."), (None, "x y"), (2, "a b c d e f g")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, [(1, "ää what IS, the capital of x"), (2, "so: b c d-e f g! ja"), (3, None), (4, ""), (5, "a b c x d e f"), (6, "jaja")])
    found = {r.doc_id: r for r in find_benchmark(docs, bench, window=4).collect()}
    assert {k: (r.n_words, r.n_hit, r.item_ids) for k, r in found.items()} == {
        1: (7, 5, ["1"]), 2: (8, 7, ["2", "3"]), 3: (0, 0, []), 4: (0, 0, []), 5: (7, 0, []), 6: (1, 0, [])}
    assert [found[1].text[s.start:s.end] for s in found[1].spans] == ["what IS, the capital of"]
    assert [found[2].text[s.start:s.end] for s in found[2].spans] == ["b c d-e f g! ja"]
    assert find_benchmark(docs, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_only_rows_of_benchmark_words_are_searched():
    automaton = Automaton([("a", decontamination.words(b"one two three four")), ("b", decontamination.words(b"four five six"))], 3)
    found, searched = automaton.found, []

    class Watched:
        def __len__(self):
            return len(found)

        def iter(self, line, start=0, end=None):
            searched.append(line[start:end])
            return found.iter(line, start, len(line) if end is None else end)

    automaton.found = Watched()
    text = b"One two, x one y two three four five six"
    assert automaton.scan(text) == (10, 5, {"a", "b"}, [(17, 40)]) and [len(x) for x in searched] == [5]
    assert automaton.scan(b"x y z") == (3, 0, set(), []) and automaton.scan(None) == (0, 0, set(), [])
    assert len(searched) == 1


@pytest.mark.parametrize("seed", range(30))
def test_benchmark_words_match_a_plain_reading(seed):
    draw = random.Random(seed)
    window = draw.choice([2, 3, 4])
    items = [(str(i), [draw.choice("abcd") for _ in range(draw.randint(1 + seed % 2 * window, 6))]) for i in range(4)]
    text = [draw.choice("abcdxy") for _ in range(60)]
    hit, ids = set(), set()
    for item, line in items:
        size = min(window, len(line))
        for start in range(len(line) - size + 1):
            for at in range(len(text) - size + 1):
                if text[at:at + size] == line[start:start + size]:
                    hit.update(range(at, at + size))
                    ids.add(item)
    automaton = Automaton([(i, decontamination.words(" ".join(line).encode())) for i, line in items], window)
    n_words, n_hit, found, spans = automaton.scan(" ".join(text).encode())
    assert (n_words, n_hit, found) == (60, len(hit), ids)
    assert {k // 2 for a, b in spans for k in range(a, b, 2)} == hit


def test_benchmark_item_longer_than_a_block_is_found_in_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 7)
    item = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([("long", " ".join(item)), ("short", "w3 w4")], "item_id string, text string")
    docs = spark.createDataFrame([(i, "x " + " ".join(item[i:i + 5]) + " y") for i in range(36)] + [(99, " ".join(item[:4]))], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in find_benchmark(docs, items, window=5, least_words=3).collect()}
    assert found == {**{i: (5, ["long"]) for i in range(36)}, 99: (0, [])}
