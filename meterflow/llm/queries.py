"""The corpus operators applied to the corpus tables.

Every function takes the session and the folder of the tables (``documents``,
``labels``, ``benchmark``, ``pages``, ``embeddings``, ``conversations``) and works
on whole tables and whole texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, chat, decontamination, language, lexical, middle, mixing, quality, simhash, substring_dedup, topk, toxicity, warc
from meterflow.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: three-word shingles, two bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, distance=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of 20 words which start earlier."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeats(docs, window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity grade of the toxic language in each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs.filter(~held_out()), _table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, keep_text=False).select("doc_id", held_out().alias("held_out"), "severity", "toxic")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's BPE token ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, path, packed=True, keep_text=False), path)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; scores from 0.3 count as good."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs.filter(~held_out()), _table(spark, data_dir, "labels").filter(~held_out()))
    return quality.score(docs, model, threshold=0.3, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), F.col("good").cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as a web archive and list the records read back from it."""
    archive = warc.write_archive(_table(spark, data_dir, "pages"))
    return warc.read_archive(archive).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, _table(spark, data_dir, "benchmark"), window=10, keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(~held_out()))
    return language.predict(docs.select("doc_id", "text"), model, spans=False, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.search(vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes from each document; the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), lambda sources: [1 + k % 3 for k in range(len(sources))])
    return mixed.select(F.col("id").alias("doc_id"), "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def middle_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle text and of the text restored from it."""
    return middle.digests(middle.fill_in_middle(_table(spark, data_dir, "documents"))).withColumnRenamed("id", "doc_id")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text, read back from formatted conversations."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for conv, parts in groupby(rows, key=lambda r: r["conv_id"]):
            size, learnt_chars, learnt = 0, 0, hashlib.sha256()

            def texts() -> Iterator[str]:
                nonlocal size, learnt_chars
                for part in parts:
                    size += len(part["text"])
                    for span in part["learnt"]:
                        text = chat.unescape(part["text"][span["start"]:span["end"]])
                        learnt_chars += len(text)
                        learnt.update(text.encode())
                    yield part["text"]

            n, digest = 0, hashlib.sha256()
            for n, (role, text) in enumerate(chat.read_turns(texts()), 1):
                digest.update(f"{role}\n{text}\n".encode())
            values = (conv, n, digest.hexdigest(), learnt_chars, learnt.hexdigest(), size)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string() if isinstance(x, str) else pa.int64()) for x in values], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return chat.format_conversations(turns).mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
