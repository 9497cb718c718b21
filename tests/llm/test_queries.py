"""The corpus queries on tables with nulls and repeats, against plain readings of their rules."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer

from meterflow.llm import queries


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    bits = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
    return sum(1 << b for b, n in enumerate(bits) if 2 * n > len(shingles))


def test_near_duplicate_groups(spark, odd):
    docs = rows(spark, odd, "documents", "doc_id", "text")
    prints = {i: fingerprint(t) for i, t in docs}
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    root = ids.copy()
    while True:
        least = np.where(near, root, root.max()).min(axis=1)
        if (least == root).all():
            break
        root = least
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, odd).collect()}
    assert found == {int(i): (f"{prints[i]:016x}", int(c)) for i, c in zip(ids, root)}


def test_benchmark_leaks(spark, odd):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in rows(spark, odd, "benchmark", "item_id", "text"):
        split = word.findall(lower(text))
        for i in range(max(1, len(split) - 9) if split else 0):
            windows.setdefault(tuple(split[i:i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    found = {r.doc_id: r for r in queries.benchmark_leaks(spark, odd).collect()}
    for doc, text in rows(spark, odd, "documents", "doc_id", "text"):
        split, hit, items = word.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(split) - size + 1):
                if owners := windows.get(tuple(split[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= owners
        r = found.pop(doc)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(split), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    assert not found


def test_nearest_vectors(spark, odd):
    vectors = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in rows(spark, odd, "embeddings", "vec_id", "embedding")
               if v is not None and None not in v and np.isfinite(v).all()}
    found = {}
    for r in queries.nearest_vectors(spark, odd).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    for q in (i for i in vectors if i % 100 == 0):
        scores = matrix @ vectors[q]
        best = [p for p in np.lexsort((ids, -scores)) if ids[p] != q][:10]
        assert found.pop(q) == {k: (int(ids[p]), int(scores[p])) for k, p in enumerate(best, 1)}
    assert not found


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages(spark, odd):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows(spark, odd, "documents", "doc_id", "text")}
    seen, found = set(), {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, odd).collect()}
    for doc in sorted(texts):
        words, gone = texts[doc], set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found.pop(doc) == (len(words), len(gone), sha256(kept))
    assert not found


def test_token_digests(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.token_digests(spark, odd).collect()}
    for doc, text in rows(spark, odd, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found.pop(doc) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded))
    assert not found


def test_archived_pages(spark, odd):
    payloads = {i: (html or "").encode() for i, html in rows(spark, odd, "pages", "page_id", "html")}
    last = {payloads[i]: i for i in sorted(payloads) if len(payloads[i]) >= 1000}
    found = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, odd).collect()}
    for page, payload in payloads.items():
        response = last.get(payload, page)
        kind = ("response", None) if response == page else ("revisit", response)
        assert found.pop(page) == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert not found


def test_held_out_documents(spark, odd):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, in rows(spark, odd, "documents", "doc_id")}
    quality = queries.document_quality(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in quality} == held
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in quality)
    texts = dict(rows(spark, odd, "documents", "doc_id", "text"))
    found = queries.document_languages(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in found} == held
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) and 0 <= r.score <= 1 for r in found)
