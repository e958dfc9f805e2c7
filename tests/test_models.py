"""Classifier properties on small separable reviews (made up for the test)."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models import classifiers as M
from reviewsense.plans import training


def _reviews(spark, n=90):
    rows = []
    for i in range(n):
        cls = i % 3
        word = ["awful", "great", "plain"][cls]
        counts = {0: (0, 0, 4), 1: (0, 4, 0), 2: (4, 0, 0)}[cls]
        rows.append((f"r{i:03d}", f"{word} {word} text {i % 7}", float(cls), *counts))
    return spark.createDataFrame(
        rows,
        "review_id string, body string, label double, neutral_word_counts bigint, "
        "positive_word_counts bigint, negative_word_counts bigint",
    )


@pytest.mark.parametrize("name", M.MODEL_NAMES)
def test_separable_classes_are_learned(spark, name):
    df = _reviews(spark)
    params = {"numTrees": 10} if name == M.RANDOM_FOREST else {}
    trained = M.fit_classifier(df, name, vocab_size=50, **params)
    scored = M.score(trained.model, df).collect()
    for r in scored:
        probs = [r[c] for c in M.PROBABILITY_COLUMNS]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-9)
        assert r["prediction"] == float(np.argmax(probs))
        assert r["prediction"] == r["label"]


def test_unknown_model_name_is_rejected():
    with pytest.raises(ValueError):
        M.make_classifier("svm")


def test_naive_bayes_parameters_are_closed_form(spark):
    df = _reviews(spark, 30)
    trained = M.fit_classifier(df, M.NAIVE_BAYES, vocab_size=50)
    params = training.naive_bayes_parameters(spark, trained.model)
    priors = {r["label"]: r["log_prior"] for r in params.select("label", "log_prior").distinct().collect()}
    assert sum(math.exp(p) for p in priors.values()) == pytest.approx(1.0)
    assert priors[0.0] == pytest.approx(math.log((10 + 1) / (30 + 3)))
    for label in C.CLASS_CODES:
        total = params.where(F.col("label") == label).agg(F.sum(F.exp("log_likelihood"))).first()[0]
        assert total == pytest.approx(1.0)


@pytest.mark.parametrize("absent", C.CLASS_CODES)
def test_naive_bayes_knows_only_the_classes_present(spark, scratch, absent):
    df = _reviews(spark, 30)
    trained = M.fit_classifier(df.where(F.col("label") != absent), M.NAIVE_BAYES, vocab_size=50)
    params = training.naive_bayes_parameters(spark, trained.model)
    priors = {r["label"]: r["log_prior"] for r in params.select("label", "log_prior").distinct().collect()}
    assert set(priors) == set(C.CLASS_CODES) - {absent}
    assert sum(math.exp(p) for p in priors.values()) == pytest.approx(1.0)
    trained.model.write().save(f"{scratch}/model")
    for r in M.score(PipelineModel.load(f"{scratch}/model"), df).collect():
        probs = [r[c] for c in M.PROBABILITY_COLUMNS]
        assert probs[int(absent)] == 0.0 and sum(probs) == pytest.approx(1.0)
        assert r["prediction"] == float(np.argmax(probs))
        assert r["label"] in (r["prediction"], absent)


def test_forest_does_not_depend_on_the_order_of_rows(spark):
    df = _reviews(spark)
    settings = {"vocab_size": 50, "numTrees": 5, "maxDepth": 3}
    texts = [
        M.fit_classifier(rows, M.RANDOM_FOREST, **settings).model.stages[-1].toDebugString.split("\n", 1)[1]
        for rows in (df.repartition(2), df.orderBy(F.desc("review_id")).repartition(5))
    ]
    assert texts[0] == texts[1]
