"""Named queries that keep stored tables and models current.

Like :mod:`reviewsense.plans.queries`, each takes ``(spark, folder)`` and returns
a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewsense import config as C
from reviewsense.models.store import save_model
from reviewsense.operators.learned_lexicon import learn_lexicon as learned_words
from reviewsense.plans import inputs, jobs, scores, studies, training
from reviewsense.session import new_work_dir


def learn_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity of every word of the labelled reviews, learned from their stars."""
    return learned_words(inputs.raw_reviews(spark, folder), inputs.word_classes(spark, folder))


def recount_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The stored review table recounted with the lexicon learned from its own words."""
    path = new_work_dir(spark, "review-table")
    raw = inputs.raw_reviews(spark, folder)
    jobs.ingest_reviews(spark, raw, inputs.lexicon(spark, folder), path)
    return jobs.recount_reviews(spark, learn_lexicon(spark, folder), path).read()


def _stored_tables(spark: SparkSession, folder: str):
    """Reviews before and after the delivery, and a model trained before it, stored."""
    path, location = new_work_dir(spark, "review-table"), new_work_dir(spark, "model")
    lexicon = inputs.lexicon(spark, folder)
    before = jobs.ingest_reviews(spark, inputs.raw_reviews(spark, folder), lexicon, path).table.read()
    model = training.train_model(before, balance=False)
    save_model(spark, model, inputs.word_classes(spark, folder), location)
    updates = inputs.review_updates(spark, folder)
    after = jobs.upsert_review_updates(spark, updates, lexicon, path).table.read()
    return before, after, location


def refresh_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score table after a delivery; only new and changed reviews are scored again."""
    before, after, location = _stored_tables(spark, folder)
    path = new_work_dir(spark, "scores")
    scores.refresh_scores(spark, before, location, path)
    return scores.refresh_scores(spark, after, location, path).read().select(
        *C.REVIEW_KEY, "label", *scores.SCORES, "rescored"
    )


def retrain_and_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and retrained model on the same test rows after a delivery, and which one stays."""
    _, after, location = _stored_tables(spark, folder)
    found = studies.retrain_and_replace(spark, after, inputs.word_classes(spark, folder), location)
    return spark.createDataFrame(
        [(c.name, c.test_rows, c.accuracy, c.f1, c.kept) for c in found],
        "model string, test_rows bigint, accuracy double, f1 double, kept boolean",
    )
