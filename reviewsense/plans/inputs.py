"""Loading the workload's input tables from a folder of Parquet files.

The folder holds ``reviews``, ``review_updates``, ``lexicon`` and
``labelled_texts`` as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewsense import config as C
from reviewsense.operators.lexicon import lexicon_classes
from reviewsense.operators.reviews import prepare_reviews
from reviewsense.sources import read_table


def raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def review_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_updates")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon")


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_texts")


def word_classes(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_classes(lexicon(spark, folder))


def review_table(
    spark: SparkSession, folder: str, columns: Sequence[str] = C.REVIEW_TABLE_COLUMNS
) -> DataFrame:
    """The rows review ingest stores, computed without writing them; only ``columns``."""
    return prepare_reviews(raw_reviews(spark, folder), word_classes(spark, folder), columns)
