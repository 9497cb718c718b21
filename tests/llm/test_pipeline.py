"""The corpus pipeline on the sample tables: every stage's decision takes effect."""

from __future__ import annotations

import os

from meterflow import workspace
from meterflow.llm.queries import benchmark_leaks, near_duplicate_groups


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    folder = os.path.join(workspace.shared_root(spark).removeprefix("file:"), "meterflow")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    left = corpus_pipeline.run(spark, sf0001)
    assert [x.rsplit("-", 1)[0] for x in set(os.listdir(folder)) - before] == ["tokens"]  # nothing else is left
    ids = {r.doc_id for r in left.collect()}
    assert left.filter("not round_trip").count() == 0
    groups = near_duplicate_groups(spark, sf0001)
    copies = {r.doc_id for r in groups.filter("doc_id <> component_id").collect()}
    leaks = {r.doc_id for r in benchmark_leaks(spark, sf0001).filter("contaminated").collect()}
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not ids & copies
    assert len(everything - copies - leaks - ids) <= 0.01 * len(everything)


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], DOCUMENTS)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    import corpus_pipeline

    first, second, third, fourth = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, first, "en"), (1, first, "en"), (2, first.upper(), "en"), (None, first, "en"),  # a table loaded twice, and copies
            (None, second, "en"), (None, third, "en"), (None, third, "en"), (None, third.upper(), "en"),
            (7, fourth, None), (7, fourth, "en")]
    docs = documents(spark, rows)
    left = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in left) == [(0, second), (0, third), (1, first), (7, fourth)]
    again = corpus_pipeline.distinct_documents(spark, docs.repartition(5), "").collect()
    assert set(again) == set(left) and len(again) == 4


def test_texts_with_letters_stay_without_any_language_label(spark):
    import corpus_pipeline

    texts = ["some words", "12 %% ½", None, "", "да", "3 x"]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 4, 5]


def test_text_around_a_cut_passage_keeps_its_layout(spark):
    import corpus_pipeline

    passage = " ".join(f"w{i}" for i in range(25))
    code = f"def f(x):\n    if x:\n\treturn  1\n\n{passage}\n\n    print(f(2))\n"
    docs = documents(spark, [(1, f"First {passage} end", "en"), (2, f"so  {passage}", "en"), (3, code, "en"), (4, passage, "en"), (5, None, "en")])
    docs = docs.selectExpr("*", "999 as n_words", "'mine' as kept_text")
    left = {r.doc_id: r for r in corpus_pipeline.distinct_passages(spark, docs, "").collect()}
    assert {i: r.text for i, r in left.items()} == {1: f"First {passage} end", 2: "so  ", 3: code.replace(passage, ""), 5: None}
    assert {(r.n_words, r.kept_text) for r in left.values()} == {(999, "mine")}
    assert all(r.n_chars == len(r.text or "") for r in left.values())


def test_short_benchmark_answers_remove_no_document(spark, scratch):
    import corpus_pipeline

    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Paris"), (2, "42"), (3, long)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, "Paris has 42 parks", "en"), (2, f"so {long.upper()}", "en"), (3, None, "en")]).selectExpr("*", "999 as n_hit")
    left = corpus_pipeline.without_benchmark(spark, docs, scratch).collect()
    assert sorted((r.doc_id, r.n_hit) for r in left) == [(1, 999), (3, 999)]
