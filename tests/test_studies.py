"""Studies of the classifier on small reviews (made up for the test)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models import classifiers as M
from reviewsense.models.explain import feature_weights

WORDS = ["awful", "great", "plain"]
TABLE = (
    "review_id string, date timestamp, business_id string, body string, label double, "
    "neutral_word_counts bigint, positive_word_counts bigint, negative_word_counts bigint"
)


@pytest.fixture(autouse=True)
def small_fits(monkeypatch):
    fit = M.fit_classifier
    monkeypatch.setattr(M, "fit_classifier", lambda rows, *a, **kw: fit(rows, *a, **{"vocab_size": 50, "maxIter": 15, **kw}))


def _row(i, label, month=1, word=None):
    counts = [int(label == 2), int(label == 1), int(label == 0)]
    return (f"r{i:04d}", dt.datetime(2020 + (month - 1) // 12, (month - 1) % 12 + 1, 28, 23), "b", f"{word or WORDS[label]} text {i % 7}", float(label), *counts)


def test_weights_tell_what_one_more_word_does(spark):
    train = spark.createDataFrame([_row(i, i % 3, word=WORDS[(i * i) % 3]) for i in range(90)], TABLE)
    model = M.fit_classifier(train).model
    weights = feature_weights(spark, model).collect()
    by_feature = {}
    for r in weights:
        by_feature.setdefault(r["feature"], {})[r["label"]] = r["weight"]
    assert all(abs(sum(w.values())) < 1e-6 for w in by_feature.values())
    for label in C.CLASS_CODES:
        ranked = sorted((r for r in weights if r["label"] == label), key=lambda r: (-r["weight"], r["position"]))
        assert [r["rank"] for r in ranked] == list(range(1, len(by_feature) + 1))
    text = spark.createDataFrame([_row(1, 1)], TABLE)
    for feature, more in (("great", {"body": F.concat("body", F.lit(" great"))}), (C.NEGATIVE_COUNT, {C.NEGATIVE_COUNT: F.lit(1)})):
        before, after = (M.score(model, df).first() for df in (text, text.withColumns(more)))
        odds = [math.log(r["prob_positive"] / r["prob_negative"]) for r in (before, after)]
        assert odds[1] - odds[0] == pytest.approx(by_feature[feature][C.POSITIVE] - by_feature[feature][C.NEGATIVE], abs=1e-6)
    two = feature_weights(spark, model, [1.0, 0.0]).groupBy("position").agg(F.sum("weight"), F.count("*")).collect()
    assert all(abs(r[1]) < 1e-6 and r[2] == 2 for r in two)
