"""A training corpus from raw documents, in five stages.

``run(spark, data_dir)`` reads the table ``documents`` and applies ``STAGES`` in
order. Each stage takes all rows that the one before kept, and its result is
written to the session's shared scratch space before the next one starts. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, decontamination, language, simhash, substring_dedup
from meterflow.llm.frames import delete_stored, stored, temporary_tables
from meterflow.llm.queries import TOKENIZER_FILE
from meterflow.sources.tables import table_path


def _named_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names that no operator gives to a result."""
    return docs.toDF(*(f"own_{c}" for c in docs.columns))


def _own_columns(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their names, out of what an operator made of ``_named_apart``."""
    return found.select(*(F.col(f"`own_{c}`").alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go.

    If no document has a language label, all texts with a letter stay.
    """
    model = language.train(docs)
    if not model.langs:
        return language.with_letters(docs)
    found = language.predict(_named_apart(docs), model, text_col="own_text", spans=False)
    return _own_columns(found.filter(F.col("lang_pred") != language.UNDETERMINED), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Repeated rows count as near duplicates. A row without an id stays if no row of its
    group has one and it comes first by a digest of the row.
    """
    return simhash.first_of_each_group(docs, shingle_words=3, distance=2)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that start earlier; texts left empty go.

    The rest of a text stays as it is, line breaks and indentation included.
    """
    cut = substring_dedup.remove_repeats(_named_apart(docs), id_col="own_doc_id", text_col="own_text", window=20, keep_layout=True)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("own_text"))
    size = F.when(changed, F.length("kept_text").cast("bigint")).otherwise(F.col("own_n_chars"))
    kept = cut.filter(~changed | (F.col("n_removed") < F.col("n_words")))
    return _own_columns(kept.withColumns({"own_text": text, "own_n_chars": size}), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that contain no ten-word window of a benchmark item.

    Items of fewer words, such as one-word answers, also stand in clean documents and
    remove none.
    """
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontamination.find_benchmark(_named_apart(docs), benchmark, text_col="own_text", window=10, least_words=10)
    return _own_columns(found.filter("n_hit = 0"), docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids, after checking that they decode to it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"), path)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"), "round_trip")


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark passages", without_benchmark),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenised corpus: one row for each document that is left.

    The tables that a stage works with, its input included, are deleted once its result is stored.
    """
    docs, before = spark.read.parquet(table_path(data_dir, "documents")), None
    for name, stage in STAGES:
        with temporary_tables(spark) as written:
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
            result = written.pop()
        if before:
            delete_stored(spark, before)
        before = result
    return docs
