"""Training, tuning and publishing jobs on small reviews (made up for the test)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models import classifiers as M
from reviewsense.operators.complaints import log_likelihood_ratio
from reviewsense.operators.lexicon import add_lexicon_counts
from reviewsense.plans import confidence, jobs, queries

WORDS = ["awful", "great", "plain"]
TABLE = "review_id string, date timestamp, business_id string, body string, label double"


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame([("great", 1.0, 1), ("awful", 0.0, 2)], "word string, word_class double, line_no bigint").persist()


def _table(spark, classes, n=150, mistakes=0):
    """Reviews whose words tell their class, but for the first ``mistakes`` of every ten."""
    rows = [
        (f"r{i:04d}", dt.datetime(2020, 1, 1), f"b{i % 4}", f"{WORDS[i % 3]} text {i}", float((i + (i // 3 % 10 < mistakes)) % 3)) for i in range(n)
    ]
    return add_lexicon_counts(spark.createDataFrame(rows, TABLE), classes)


@pytest.fixture()
def small_fits(monkeypatch):
    fit = M.fit_classifier
    monkeypatch.setattr(M, "fit_classifier", lambda rows, *a, **kw: fit(rows, *a, **{"vocab_size": 60, "maxIter": 15, **kw}))


def test_class_weights_act_like_copies(spark, classes):
    table = _table(spark, classes, n=90, mistakes=3)
    weighted = table.withColumn("classWeight", F.when(F.col("label") == 0, 3.0).otherwise(1.0))
    copied = table.unionByName(table.where("label = 0")).unionByName(table.where("label = 0"))
    featurizer = M.fit_featurizer(table, 60)
    settings = {"featurizer": featurizer, "standardization": False, "maxIter": 200, "tol": 1e-10, "regParam": 0.01}
    one = M.fit_classifier(weighted, weight_col="classWeight", **settings).model
    two = M.fit_classifier(copied, **settings).model
    scores = [M.score(m, table).orderBy("review_id").select(*M.PROBABILITY_COLUMNS).collect() for m in (one, two)]
    assert all(tuple(a) == pytest.approx(tuple(b), abs=1e-3) for a, b in zip(*scores))


def test_preview_and_cap(spark, sf0001):
    assert queries.capped_reviews(spark, sf0001, n=7).count() == 7
    everything = spark.read.parquet(f"{sf0001}/reviews.parquet")
    assert queries.capped_reviews(spark, sf0001).exceptAll(everything).count() == 0
    assert queries.capped_reviews(spark, sf0001).count() == everything.count()
    scored = queries.train_logistic(spark, sf0001).orderBy(*C.REVIEW_KEY).limit(5).collect()
    preview = queries.prediction_preview(spark, sf0001).collect()
    assert [r["review_id"] for r in preview] == [r["review_id"] for r in scored]
    for shown, full in zip(preview, scored):
        assert shown["prediction"] == full["prediction"]
        assert shown["probability"] == pytest.approx([full[p] for p in M.PROBABILITY_COLUMNS], abs=1e-6)


def test_copying_again_leaves_one_row_per_key(spark, scratch, classes):
    table, target = _table(spark, classes, n=20), {"path": f"{scratch}/copy"}
    assert jobs.copy_table(table.limit(15), "orc", target).count() == 15
    for _ in range(2):
        copied = jobs.copy_table(table, "orc", target)
        assert sorted(map(tuple, copied.collect())) == sorted(map(tuple, table.collect()))
    with pytest.raises(ValueError, match="other versions"):
        jobs.copy_table(table.withColumn("body", F.lit("new")), "orc", target)
    with pytest.raises(Exception, match="no_such_format"):
        jobs.copy_table(table, "no_such_format", target)


# -- studies that use confidence ------------------------------------------------------
def test_contradicted_labels_are_suspect(spark, classes, small_fits):
    table = _table(spark, classes, n=300)
    wrong = table.withColumn("label", F.when(F.col("review_id").isin("r0001", "r0050"), 0.0).otherwise(F.col("label")))
    found = {r["review_id"]: r for r in confidence.mislabelled_reviews(wrong).collect()}
    assert len(found) == 300 and found["r0001"]["suspect"] and found["r0050"]["suspect"]
    assert sum(r["suspect"] for r in found.values()) < 10
    assert all(math.isclose(sum(r[p] for p in M.PROBABILITY_COLUMNS), 1, abs_tol=1e-9) for r in found.values())
    two = confidence.mislabelled_reviews(table.where("label < 2")).collect()
    assert {r["prob_neutral"] for r in two} == {0.0}
    assert confidence.mislabelled_reviews(table.limit(0)).count() == 0


def test_threshold_is_the_lowest_that_is_right_often_enough(spark):
    import random

    rng = random.Random(4)
    rows = [(round(rng.uniform(0.34, 1), 2), 0) for _ in range(600)]
    rows = [(p, (1 - p) / 2, (1 - p) / 2, 0.0, 0.0 if rng.random() < p + 0.2 else 1.0) for p, _ in rows]
    scored = spark.createDataFrame(rows, "prob_negative double, prob_positive double, prob_neutral double, prediction double, label double")
    enough = []
    for t in {max(r[:3]) for r in rows}:
        above = [r[3] == r[4] for r in rows if max(r[:3]) >= t]
        a = sum(above) / len(above)
        if a - 2 * math.sqrt(a * (1 - a) / len(above)) > 0.9:
            enough.append(t)
    assert confidence.confidence_threshold(scored) == min(enough)
    assert confidence.confidence_threshold(scored.where("prediction != label")) is None


def test_confident_model_abstains_after_loading(spark, scratch, classes, small_fits):
    table, location = _table(spark, classes, n=300), f"{scratch}/confident"
    found = confidence.publish_confident_model(spark, table, classes, location)
    assert found.published and found.accuracy > 0.9 and 0 < found.answered <= found.test_rows
    texts = spark.createDataFrame([(1, "great great great"), (2, None), (3, "unheard of")], "text_id bigint, body string")
    answers = {r["text_id"]: r for r in confidence.answer_texts(spark, location, texts).collect()}
    for r in answers.values():
        sure = max(r[p] for p in M.PROBABILITY_COLUMNS) >= found.threshold
        assert (r["prediction"] is not None) == sure
    assert answers[1]["prediction"] == 1.0


def test_complaint_score(spark):
    score = log_likelihood_ratio(*[F.lit(x) for x in (3, 4, 10, 100)])
    assert spark.range(1).select(score).first()[0] == pytest.approx(8.852918, abs=1e-6)
