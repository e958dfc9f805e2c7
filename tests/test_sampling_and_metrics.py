"""Balance, weights, splits and metrics on hand-made labels (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from reviewsense.operators import sampling


def _labels(spark, pos, neg, neu):
    rows = [(f"p{i}", 1.0) for i in range(pos)] + [(f"n{i}", 0.0) for i in range(neg)]
    rows += [(f"u{i}", 2.0) for i in range(neu)]
    return spark.createDataFrame(rows, "review_id string, label double")


def test_balance_plan_examples(spark):
    got = {r["label"]: (r["target"], r["fraction"]) for r in sampling.balance_plan(_labels(spark, 100, 80, 20)).collect()}
    assert got == {1.0: (80, 1.0), 0.0: (80, 1.0), 2.0: (80, 4.0)}
    got = {r["label"]: (r["target"], r["fraction"]) for r in sampling.balance_plan(_labels(spark, 10, 5, 0)).collect()}
    assert got == {1.0: (8, 1.0), 0.0: (8, 1.6)}


def test_class_weight_example(spark):
    got = {r["label"]: r["weight"] for r in sampling.class_weights(_labels(spark, 6, 3, 1)).collect()}
    assert got[1.0] == pytest.approx(1.666666, abs=1e-6)
    assert got[0.0] == pytest.approx(3.333332, abs=1e-6)
    assert got[2.0] == pytest.approx(9.999990, abs=1e-6)


def test_keyed_oversampling_keeps_every_original(spark):
    df = _labels(spark, 50, 10, 7)
    copies = sampling.oversample_keyed(df)
    per_id = {r["review_id"]: r["n"] for r in copies.groupBy("review_id").agg(F.count("*").alias("n")).collect()}
    assert set(per_id) == {r["review_id"] for r in df.collect()}
    assert all(per_id[f"p{i}"] == 1 for i in range(50))
    assert all(4 <= per_id[f"n{i}"] <= 5 for i in range(10))
    again = sampling.oversample_keyed(df.repartition(3))
    assert sorted(map(tuple, copies.collect())) == sorted(map(tuple, again.collect()))


def test_random_balance_hits_target(spark):
    df = _labels(spark, 1000, 200, 50)
    out = sampling.balance_classes(df, seed=7)
    counts = {r["label"]: r["n"] for r in sampling.class_counts(out).collect()}
    assert counts[1.0] == 1000
    for label in (0.0, 2.0):
        assert abs(counts[label] - 800) <= 5 * 800 ** 0.5


def test_keyed_split_and_folds_keep_reviews_together(spark):
    df = spark.createDataFrame([(f"r{i % 40}", float(i)) for i in range(200)], "review_id string, x double")
    sided = sampling.add_folds(sampling.split_keyed(df))
    per_id = sided.groupBy("review_id").agg(
        F.countDistinct("is_test").alias("sides"), F.countDistinct("fold").alias("folds")
    )
    assert per_id.where((F.col("sides") > 1) | (F.col("folds") > 1)).count() == 0


def _confusion_fixture(spark):
    cells = {(0.0, 0.0): 2, (0.0, 1.0): 1, (1.0, 1.0): 3, (1.0, 2.0): 1, (2.0, 0.0): 1, (2.0, 1.0): 1, (2.0, 2.0): 1}
    rows = [(a, b) for (a, b), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_large_copy_counts_are_chunked(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPY_CHUNK", 7)
    df = _labels(spark, 100, 3, 0)
    copies = sampling.oversample_keyed(df)
    per_id = {r["review_id"]: sorted(r["copies"]) for r in copies.groupBy("review_id").agg(F.collect_list("copy").alias("copies")).collect()}
    for i in range(3):
        n = len(per_id[f"n{i}"])
        assert n in (26, 27)
        assert per_id[f"n{i}"] == list(range(1, n + 1))
    assert all(per_id[f"p{i}"] == [1] for i in range(100))


def test_large_sampling_fractions_keep_their_mean(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPY_CHUNK", 5)
    df = _labels(spark, 2000, 40, 0)
    out = sampling.balance_classes(df, seed=3)
    counts = {r["label"]: r["n"] for r in sampling.class_counts(out).collect()}
    assert counts[1.0] == 2000
    assert abs(counts[0.0] - 1600) <= 5 * 1600 ** 0.5
