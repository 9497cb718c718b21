"""Tokens, archives, conversations and vector search: exact results and round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import bpe, chat, topk, warc

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    draw = random.Random(4)
    letters = "aaabcd  eéß\n\t.,'s're!=-_12日本　\U0001f600lLoO"
    texts = ["", " ", "<|endoftext|> a<|endoftext|>", "a" * 5000, "x\u0085y\u001cz  ", "don't  stop", *("".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, 1)], "doc_id bigint, text string, token_ids int")
    library = Tokenizer.from_file(VOCABULARY)
    for packed in (False, True):
        found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, VOCABULARY, packed=packed), VOCABULARY).collect()}
        for i, text in enumerate(texts):
            ids = found[i].token_ids
            assert (np.frombuffer(ids, "<u4").tolist() if packed else ids) == library.encode(text, add_special_tokens=False).ids
            assert found[i].decoded_text == text
        assert len(found[-1].token_ids) == 0 and found[-1].decoded_text == ""
    checked = {r.doc_id: r for r in bpe.encode_checked(docs, VOCABULARY).collect()}
    assert len(checked) == len(texts) + 1 and all(r.round_trip for r in checked.values())
    assert all(checked[i].token_ids == np.frombuffer(r.token_ids, "<u4").tolist() for i, r in found.items())
    assert bpe.encode(docs.limit(0), VOCABULARY).count() == 0


def test_very_long_text_is_split_at_safe_places(monkeypatch):
    text = "it's  a \n test, 12 of   many words " * 50
    whole = bpe.PIECES.findall(text)
    monkeypatch.setattr(bpe, "CHUNK", 20)
    parts = list(bpe._chunks(text))
    assert len(parts) > 20 and [p for x in parts for p in bpe.PIECES.findall(x)] == whole


def test_archive_gives_back_its_pages(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 3000)
    long, short = "<p>ä\r\n\r\n" + "x" * 1200, "<p>short"
    pages = [(i, f"http://a.example/{i}", long if i % 3 == 0 else f"{i}" * 400) for i in range(60)]
    pages += [(100, "http://a.example/\r\nX: 1", short), (101, None, short), (102, "u", None), (103, "u", ""), (None, "u", long)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    manifest = warc.write_archive(df, f"{scratch}/a")
    found = warc.read_archive(manifest, payloads=True).collect()
    assert len(found) == len(pages) and manifest.count() > 3
    rows = {r.id: r for r in found}
    for i, _, html in pages:
        payload = (html or "").encode()
        revisit = html == long and i is not None and i != 57
        r = rows[i]
        assert (r.record_type, r.refers_to) == (("revisit", 57) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload is None if revisit else bytes(r.payload) == payload
    again = warc.write_archive(df.repartition(5), f"{scratch}/b")
    digest = F.sha1("content")
    files = [{r[0]: r[1] for r in spark.read.format("binaryFile").load(f"{scratch}/{x}").select(F.substring_index("path", "/", -1), digest).collect()} for x in "ab"]
    assert files[0] == files[1] and len(files[0]) == again.count()
    assert all(3000 - 800 < r.bytes < 3000 + 1200 for r in manifest.collect() if r.number < manifest.count() - 1)  # a record is shorter than 800
    assert warc.read_archive(warc.write_archive(df.limit(0))).count() == 0


def test_one_far_off_page_leaves_the_ranges_even(spark):
    pages = [(i, "u", f"{i}" * 50) for i in [*range(1000), 10 ** 15]] + [(None, "u", f"none {i}") for i in range(500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would end up in one task
    try:
        records = warc._records(spark.createDataFrame(pages, "id bigint, url string, html string").repartition(4), "2024-01-01T00:00:00Z")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in records.groupBy("part").count().collect()]
    assert sum(sizes) == 1501 and max(sizes) < 600


TURNS = "conv_id bigint, turn bigint, role string, text string, part int"


def test_conversations_read_back(spark):
    # made-up turns, some of which look like control strings
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|text|>", "\\", "<|", "", "a\\<|b", None, "[INST"]
    rows = [(c, t, r, texts[(c + t) % len(texts)], 0) for c in range(8) for t, r in enumerate(["system", "user", "assistant", "<|x", None, "assistant"])]
    for size in (1 << 20, 10):
        parts = sorted(chat.format_conversations(spark.createDataFrame(rows, TURNS), part_chars=size).collect())
        for c in range(8):
            own = [p for p in parts if p.conv_id == c]
            expected = [(r or "", t or "") for i, _, r, t, _ in rows if i == c]
            assert list(chat.read_turns(p.text for p in own)) == expected
            assert "".join(chat.unescape(p.text[s.start:s.end]) for p in own for s in p.learnt) == "".join(t for r, t in expected if r == "assistant")
        assert size > 10 or len(parts) > 40
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_template_language():
    def render(template, *texts):
        return "".join(t for t, _ in chat.compile_template(template)([{"role": "user", "text": t} for t in texts]))

    assert render("{% for m in messages %}{{ loop.index }}{{ m['text'] | trim | upper }}{% if not loop.last %}, {% endif %}{% endfor %}", " a", "b ") == "1A, 2B"
    assert render("{% for m in messages %}{% if m.text == 'a' or 'z' in m.text %}1{% elif loop.first %}2{% else %}3{% endif %}{% endfor %}", "x", "a", "oz", "y") == "2113"
    assert chat.parse("a{{ 'b' + 'c' }}{% if 1 == 1 and true %}d{% else %}e{% endif %}{{ ('f') | upper }}") == [("write", ("const", "abcdF"))]
    for wrong in ("{% for m in messages %}", "{% endif %}", "{{ m.__class__ }}", "{{ a( }}", "{{ x | run }}", "{% import os %}"):
        with pytest.raises(ValueError):
            chat.parse(wrong)


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, draw.random()]) for _ in range(6)]) for i in range(80)]
    rows += [(i, rows[0][1]) for i in range(80, 100)]
    odd = [(200, None), (300, [None] * 6), (400, [float("nan")] * 6), (500, [float("inf")] * 6), (None, rows[0][1])]
    df = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>").repartition(4)
    found = {}
    for r in topk.search(df, df.filter("vec_id % 10 = 0"), k=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    for q in range(0, 100, 10):
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:7]
        assert [found[q][k] for k in range(1, 8)] == [(i, -s) for s, i in best]
    assert len(found) == 10
    assert topk.search(df, df.filter("vec_id = 200")).count() == 0
    assert topk.search(df.filter("vec_id < 3"), df.filter("vec_id = 0")).count() == 2


def test_search_of_sparse_and_of_very_large_vectors():
    draw = np.random.default_rng(6)
    for high, share in ((1000, 0.05), (1000, 1.0), (2 ** 29, 0.5)):
        queries, candidates = (draw.integers(-high, high, (n, 40)) * (draw.random((n, 40)) < share) for n in (7, 50))
        assert (topk.accumulate(queries, candidates) == [[sum(int(a) * int(b) for a, b in zip(q, c)) for c in candidates] for q in queries]).all()
