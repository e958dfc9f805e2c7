"""A stored table of review scores, brought up to date after each delivery."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C
from reviewsense.models import classifiers as M
from reviewsense.models.store import load_model, newest_version
from reviewsense.operators.lexicon import add_lexicon_counts
from reviewsense.sources import KeyedTable

SCORES = ("prediction", *M.PROBABILITY_COLUMNS)
SCORE_SCHEMA = T.StructType(
    [
        *[f for f in C.REVIEW_TABLE_SCHEMA.fields if f.name in (*C.REVIEW_KEY, "label")],
        *[T.StructField(name, T.DoubleType()) for name in SCORES],
        T.StructField("rescored", T.BooleanType()),
        T.StructField("body_digest", T.StringType()),
    ]
)


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """The score table at ``path``: one row per review key.

    ``body_digest`` tells which text was scored (null for a null text), and
    ``rescored`` whether the latest refresh scored it. Each version is tagged with
    the model version behind it.
    """
    return KeyedTable(spark, path, SCORE_SCHEMA, C.REVIEW_KEY)


def _digest() -> Column:
    return F.sha2(F.col("body").cast("binary"), 256)


def _scored(model: PipelineModel, classes: DataFrame, rows: DataFrame) -> DataFrame:
    counted = add_lexicon_counts(rows.select(*C.REVIEW_KEY, "label", "body"), classes)
    return M.score(model, counted).select(
        *C.REVIEW_KEY, "label", *SCORES, F.lit(True).alias("rescored"), _digest().alias("body_digest")
    )


def refresh_scores(spark: SparkSession, reviews: DataFrame, location: str, path: str) -> KeyedTable:
    """Bring the score table at ``path`` in line with ``reviews``, as one new version.

    Only reviews that are new or whose text has changed are scored, with the model
    and lexicon stored at ``location``; the others keep their scores and take over
    their present label. Reviews that are gone leave the table. When the table does
    not exist yet, or another model version scored it, every review is scored.

    Old and new texts are compared by digest, so no text is shuffled to find the
    changes; while these are few, their keys are broadcast to fetch the texts.
    """
    table, version = score_table(spark, path), newest_version(spark, location)
    model, classes = load_model(spark, location)
    if table.latest_tag() != version:
        table.write_version(_scored(model, classes, reviews), tag=version)
        return table
    known = table.read().select(*C.REVIEW_KEY, *SCORES, "body_digest", F.lit(True).alias("known"))
    present = reviews.select(*C.REVIEW_KEY, "label", _digest().alias("digest"))
    same = F.col("known") & F.col("digest").eqNullSafe(F.col("body_digest"))
    held = present.join(known, list(C.REVIEW_KEY), "left").withColumn("same", F.coalesce(same, F.lit(False))).persist()
    try:
        kept = held.where("same").withColumn("rescored", F.lit(False)).select(*SCORE_SCHEMA.names)
        changed = reviews.join(held.where("NOT same").select(*C.REVIEW_KEY), list(C.REVIEW_KEY), "left_semi")
        table.write_version(kept.unionByName(_scored(model, classes, changed)), tag=version)
    finally:
        held.unpersist()
    return table
