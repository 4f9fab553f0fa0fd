"""Held-out accuracy of the classifiers on sentences made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from territoria.llm.languages import identify_languages
from territoria.llm.quality import score_quality
from territoria.llm.toxicity import TextFilters, labelled_texts, score_toxicity, shorten

SCHEMA = "doc_id long, text string, lang string, score string, _stats string"
PROSE = {
    "en": "the old bridge over this river was built with stones that farmers had brought from the hills and it is still used when people walk to town",
    "fr": "le vieux pont sur la rivière est fait de pierres que les paysans avaient apportées des collines et il sert encore quand on marche vers la ville",
    "de": "die alte brücke über den fluss ist aus steinen gebaut die der bauer von den hügeln gebracht hat und wird noch immer auf dem weg zur stadt benutzt",
}
RUDE = ["blorgface", "snivelwort"]  # invented insults


def sentence(rng, lang="en", n=40):
    return " ".join(rng.choices(PROSE[lang].split(), k=n)).capitalize() + "."


def accuracy(scored, truth):
    found = {r["doc_id"]: r["score"] >= 0.3 for r in scored.collect() if r["doc_id"] in truth}
    assert len(found) == len(truth)
    return sum(found[i] == bool(y) for i, y in truth.items()) / len(truth)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    good = [sentence(rng) for _ in range(300)]
    junk = [" ".join(rng.choice(["BUY!!", "$$%%", "NOW", "||", "0000"]) for _ in range(40)) for _ in range(300)]
    rude = [" ".join([sentence(rng), *rng.sample(RUDE, 1), sentence(rng, n=10)]) for _ in range(300)]
    return good, junk, rude


ODD = [(9001, None, None, "s", "t"), (9002, "", None, "s", "t"), (None, "text without id", None, "s", "t"), (9003, "word " * 200_000, None, "s", "t")]


@pytest.mark.parametrize(("score", "label", "other"), [(score_quality, "quality", 1), (score_toxicity, "toxic", 2)])
def test_labels_of_unseen_rows(spark, texts, score, label, other):
    # good text has quality 1 and toxic 0
    rows = [(i, t, int((label == "quality") == (k == 0))) for i, (t, k) in enumerate([(t, k) for k in (0, 1) for t in (texts[0], texts[other])[k]])]
    docs = spark.createDataFrame([(i, t, None, "own", "own") for i, t, _ in rows] + ODD, SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (9001, None)], f"doc_id long, {label} int")
    scored = score(docs, labels, F.col("doc_id") % 3 != 0)
    assert sorted(scored.columns) == sorted(docs.columns)
    assert {r["_stats"] for r in scored.select("_stats").distinct().collect()} == {"own", "t"}
    assert accuracy(scored, {i: y for i, _, y in rows if i % 3 == 0}) >= 0.95
    odd = {r["doc_id"]: r["score"] for r in scored.filter("doc_id is null or doc_id > 9000").collect()}
    assert len(odd) == 4
    assert all(0 <= v <= 1 for v in odd.values())
    assert odd[9001] == odd[9002]


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_without_labels_or_rows(spark, score, label):
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert len({r["score"] for r in score(docs, labels, F.lit(True)).collect()}) == 1
    assert score(docs.limit(0), labels, F.lit(True)).count() == 0


def test_languages_of_unseen_rows(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang, 15), lang) for i, lang in enumerate(list(PROSE) * 60)]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows] + ODD + [(9004, "123 !?", "en", "a", "b")], SCHEMA)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, F.col("doc_id") % 4 != 0).collect()}
    unseen = [(i, lang) for i, _, lang in rows if i % 4 == 0]
    assert sum(found[i][0] == lang for i, lang in unseen) >= 0.95 * len(unseen)
    assert [found[i] for i in (9001, 9002, 9004)] == [("und", 0.0)] * 3
    assert found[9003][0] in PROSE
    assert {r["lang_pred"] for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(8000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    known = labelled_texts(docs, labels, F.col("doc_id") % 4 != 2)
    assert {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()} == {0: 2000, 1: 4000}


def test_labels_meet_word_ids_not_whole_texts(spark, monkeypatch):
    """Only what training needs of a text is shuffled to its label."""
    monkeypatch.setattr("territoria.llm.toxicity.store", lambda rows: rows)
    docs = spark.range(9).selectExpr("id as doc_id", "concat('text ', id) as text").localCheckpoint()
    known = labelled_texts(docs, spark.range(8).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic"), F.lit(True))
    above, join, _ = known._jdf.queryExecution().optimizedPlan().toString().partition("Join Inner")
    assert join and "text#" not in above
    assert known.count() == 8


def test_filters_respond_alike_to_texts_with_shortened_runs():
    rng = np.random.default_rng(0)
    words = np.vstack([np.zeros(3), rng.normal(size=(4, 3))])
    filters = {w: rng.normal(size=(w, 3, 2)) for w in (1, 2, 3)}
    model = TextFilters(np.arange(4), words, filters, {w: rng.normal(size=2) for w in filters}, np.ones(6), np.zeros(1), [])
    for _ in range(100):
        ends = np.cumsum(rng.integers(0, 12, 6))
        rows = np.where(rng.random(ends[-1]) < 0.7, 0, rng.integers(1, 5, ends[-1]))
        assert np.allclose(model.pool(rows, ends, model.tables())[0], model.pool(*shorten(rows, ends, 3), model.tables())[0])
