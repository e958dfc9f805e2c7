"""Large lexicons, narrow plans, one row per key, and joins that spare the base."""

import pytest
from pyspark.sql import functions as F

from reviewsense.operators import lexicon
from reviewsense.plans import inputs, queries, training
from reviewsense.sources.keyed_table import merged_view

COUNTED = ["lexicon_counts", "lexicon_hits", "class_lexicon_profile", "lexicon_coverage", "lexicon_word_frequency", "corpus_statistics", "lexicon_rule_baseline"]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", COUNTED)
def test_a_lexicon_above_the_inline_limit_changes_nothing(spark, odd, monkeypatch, name):
    query = getattr(queries, name)
    want = rows(query(spark, odd))
    monkeypatch.setattr(lexicon, "INLINE_WORD_LIMIT", 10)
    assert rows(query(spark, odd)) == want


def test_label_counts_read_no_text(spark, sf0001):
    assert "text:string" not in queries.corpus_statistics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_one_row_stays_of_different_rows_with_one_key(spark, sf0001):
    from reviewsense.operators.reviews import prepare_reviews

    raw = spark.createDataFrame(
        [("r", "u", "b", s, 0, 0, 0, t, "2020-01-01 00:00:00") for s, t in ((5.0, "x"), (4.0, "y"), (1.0, "z"), (5.0, "x"))],
        inputs.raw_reviews(spark, sf0001).schema,
    )
    classes = inputs.word_classes(spark, sf0001)
    for part in (1, 3):
        (kept,) = prepare_reviews(raw.repartition(part), classes).collect()
        assert (kept["label"], kept["stars"], kept["body"]) == (1.0, 5, "x")
    assert [r["label"] for r in prepare_reviews(raw, classes, ["label"]).collect()] == [1.0]


def test_random_split_is_disjoint_and_complete(spark, sf0001):
    table = inputs.review_table(spark, sf0001)
    split = training.keyed_split(table, "random")
    ids = [{tuple(r) for r in side.select("review_id", "date", "business_id").collect()} for side in (split.train, split.test)]
    split.release()
    assert not ids[0] & ids[1] and len(ids[0] | ids[1]) == table.count()


def test_a_small_delivery_does_not_shuffle_the_base(spark, scratch):
    spark.range(20_000).select("id", F.lit(5).alias("at"), F.lit("old").alias("v")).write.parquet(f"{scratch}/base")
    spark.createDataFrame([(1, 9, "new"), (2, 1, "late"), (90_000, 1, "new")], "id long, at int, v string").write.parquet(f"{scratch}/rows")
    base, delivery = spark.read.parquet(f"{scratch}/base"), spark.read.parquet(f"{scratch}/rows")
    merged = merged_view(base, delivery, ["id"], "at")
    base_join = merged._jdf.queryExecution().executedPlan().toString().split("Union")[1].splitlines()[1]
    assert "BroadcastHashJoin" in base_join and "LeftAnti" in base_join
    changed = {r["id"]: r["v"] for r in merged.where("v != 'old'").collect()}
    assert changed == {1: "new", 90_000: "new"} and merged.count() == 20_001


def test_copy_through_another_format(spark, odd):
    merged = queries.upsert_review_updates(spark, odd)
    copied = queries.copy_review_table(spark, odd)
    assert copied.dtypes == merged.dtypes and rows(copied) == rows(merged)


def test_balancing_shuffles_the_texts_once(spark, sf0001):
    plan = queries.balance_classes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Exchange" not in plan


def test_training_features_are_not_cached_beside_the_learner_s_copy(spark, sf0001):
    from reviewsense.models import classifiers, featurizer

    split = training.keyed_split(inputs.review_table(spark, sf0001))
    featured = classifiers.featurize_for_fit(featurizer.fit_featurizer(split.train, 50), split.train)
    for held in (split.marked, featured):
        assert not held.storageLevel.useMemory and not held.storageLevel.useDisk
    assert featured.count() == split.train.count()
