"""The learnt operators on small texts made up for these tests, with held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import language, quality, toxicity

SYLLABLES = {"aa": "ka lo mi ne pu ra so ti".split(), "bb": "schen ung keit ver zu der ein lich".split()}


def sentence(draw, lang, n=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    return [(i, sentence(draw, lang := "ab"[i % 2] * 2), lang) for i in range(200)]


def test_language_of_held_out_and_mixed_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language.train(docs.filter("doc_id < 100"))
    found = language.predict(docs.filter("doc_id >= 100"), model).collect()
    assert all(r.lang == r.lang_pred for r in found)
    first, second = texts[100][1], texts[101][1]
    odd = spark.createDataFrame([(1, f"{first}. {second} {second}"), (2, None), (3, "12 %% ½"), (4, ""), (5, "да")], "doc_id bigint, text string")
    mixed = {r.doc_id: r for r in language.predict(odd, model).collect()}
    assert [s.lang for s in mixed[1].lang_spans] == ["aa", "bb"]
    assert abs(mixed[1].lang_spans[0].end - len(first)) < 15
    assert mixed[1].lang_pred == "bb" and 0.6 < mixed[1].lang_score < 0.72
    assert [mixed[k].lang_pred for k in (2, 3, 4)] == ["und"] * 3
    assert mixed[5].lang_pred in ("aa", "bb") and mixed[5].lang_score == 0  # no learned language uses the script
    empty = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.predict(odd, empty, spans=False).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_large_table(spark, texts):
    rare = [(1000 + i, " ".join(chr(0x61 + 2 * i + k % 2) * (2 + k % 5) for k in range(40)), f"r{i}") for i in range(10)]
    docs = spark.createDataFrame(texts + rare, "doc_id bigint, text string, lang string")
    model = language.train(docs, sample_rows=20)
    assert model.langs == ["aa", "bb", *(f"r{i}" for i in range(10))]
    found = language.predict(docs.filter("doc_id >= 1000"), model, spans=False).collect()
    assert len(found) == 10 and all(r.lang == r.lang_pred for r in found)


def test_long_texts_are_labelled_in_pieces(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language.train(docs.filter("doc_id < 100"))
    words = [x for _, text, _ in sorted(texts[100:], key=lambda r: r[2]) for x in text.split()]
    whole = language.Labeller(model, 12.0).label([words, [], words[:3]])
    monkeypatch.setattr(language, "PIECE_WORDS", 150)
    monkeypatch.setattr(language, "BLOCK_SCORES", 1000)
    pieces = language.Labeller(model, 12.0).label([words, [], words[:3]])
    assert [len(labels) for labels, _ in pieces] == [len(words), 0, 3]
    for (a, _), (b, _) in zip(whole, pieces):
        assert (a == b).all()


def test_quality_of_held_out_texts(spark, texts):
    draw = random.Random(2)
    rows = [(i, t if i % 3 else draw.choice([t.upper() + "!!", " ".join([t[:6]] * 40), t.replace(" ", " | ")])) for i, t, _ in texts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    model = quality.train(docs.filter("doc_id < 150"), labels)
    found = quality.score(docs, model).filter("doc_id >= 150").collect()
    assert sum(r.good == (r.doc_id % 3 > 0) for r in found) >= 0.95 * len(found)
    odd = quality.score(spark.createDataFrame([(1, None), (2, ""), (3, " ")], docs.schema), model).collect()
    assert all(0 <= r.quality_score <= 1 for r in odd)
    assert len({r.quality_score for r in odd}) == 1
    only_good = quality.train(docs, labels.filter("quality = 1"))
    assert quality.score(docs, only_good).filter("not good").count() == 0
    assert quality.score(docs, quality.train(docs.limit(0), labels)).count() == len(rows)


def test_quality_is_learned_from_all_labelled_texts(spark):
    # the poor texts are few, and last by a hash of their ids
    order = [r.id for r in spark.range(20_300).orderBy(F.xxhash64("id")).collect()]
    docs = spark.createDataFrame([(i, "ka lo mi" if k < 20_000 else "KA !! LO") for k, i in enumerate(order)], "doc_id bigint, text string")
    labels = docs.select("doc_id", F.col("text").startswith("ka").cast("int").alias("quality"))
    found = quality.score(docs, quality.train(docs, labels)).groupBy("text", "good").count().collect()
    assert {tuple(r) for r in found} == {("ka lo mi", True, 20_000), ("KA !! LO", False, 300)}


def test_weights_are_the_best_over_all_pairs(spark):
    draw = np.random.default_rng(5)
    values = draw.random((400, quality.WIDTH))
    good = values[:, 0] + values[:, 1] + draw.normal(0, 0.4, 400) > 0.7
    model = quality.fit(spark.sparkContext.parallelize([(values[:250], good[:250]), (values[250:], good[250:])], 2), decay=0.01)
    own = np.zeros((400, len(model.weights)))
    np.put_along_axis(own, model.columns(values), 1.0, axis=1)
    raw = model.raw(values)
    miss = 1 / (1 + np.exp(raw[good][:, None] - raw[~good]))
    slope = (miss.sum(axis=0) @ own[~good] - miss.sum(axis=1) @ own[good]) / miss.size + 0.01 * model.weights
    assert np.abs(slope).max() < 1e-3 < np.abs(model.weights).max()
    assert abs((raw > model.cut).sum() - good.sum()) <= 1


def test_severity_grows_with_telling_words(spark):
    marks = "grrk blarg znort fleep".split()  # stand for insults
    draw = random.Random(3)
    grades = {i: 0 if i % 2 else i // 2 % 4 for i in range(400)}
    rows = []
    for i, grade in grades.items():
        words = sentence(draw, "aa").split() + draw.sample(marks, grade)
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for top in (3, 1):  # with severity grades, and with toxic or not alone
        model = toxicity.train(docs.filter("doc_id < 300"), spark.createDataFrame([(i, min(top, g)) for i, g in grades.items()], "doc_id bigint, toxic int"))
        assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(model.thresholds)
        found = toxicity.score(docs, model).filter("doc_id >= 300").collect()
        assert sum(r.toxic == (grades[r.doc_id] > 0) for r in found) >= 0.9 * len(found)
        by_grade = [[r.severity for r in found if grades[r.doc_id] == g] for g in range(4)]
        means = [sum(x) / len(x) for x in by_grade]
        assert means[0] < 0.5 < means[1] < means[3]
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "")], docs.schema), model).collect()
    assert not any(r.toxic for r in odd)
    nobody = toxicity.train(docs, spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int"))
    assert toxicity.score(docs, nobody).filter("toxic").count() == 0


def test_hundreds_of_languages_take_no_more_jobs(spark):
    # made-up languages, each with letters of its own
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 600)]
    texts = [(f"l{k:03d}", " ".join("".join(letters[3 * k + (i + j) % 3] for j in range(4)) for i in range(20))) for k in range(200)]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id bigint, text string, lang string")
    jobs = []
    for some in (docs.filter("doc_id < 3"), docs):
        group = f"languages-{len(jobs)}"
        spark.sparkContext.setJobGroup(group, group)
        model = language.train(some)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2
    assert {r.doc_id: r.lang_pred for r in language.predict(docs.drop("lang"), model).collect()} == {i: lang for i, (lang, _) in enumerate(texts)}
