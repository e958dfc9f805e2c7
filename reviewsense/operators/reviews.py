"""From raw reviews to rows of the keyed review table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import name_label, parse_review_date, star_label, stored_stars
from reviewsense.operators.lexicon import add_lexicon_counts


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """One row per ``review_id``: repeated lines of a review are exact copies.

    ``distinct`` over the projected columns groups on the columns themselves,
    which plans as a hash aggregate with map-side deduplication;
    ``dropDuplicates`` on the id would carry the other columns through
    ``first()`` buffers and fall back to a sort-based aggregate.
    """
    return raw.distinct()


def label_from_stars(raw: DataFrame) -> DataFrame:
    """``review_id, stars, label, stored_stars`` for reviews whose stars give a label."""
    return (
        distinct_reviews(raw.select("review_id", "stars"))
        .select(
            "review_id",
            "stars",
            star_label("stars").alias("label"),
            stored_stars("stars").alias("stored_stars"),
        )
        .where(F.col("label").isNotNull())
    )


def label_from_name(texts: DataFrame, name_col: str = "label_str") -> DataFrame:
    """Rows whose label name is exactly positive, negative or neutral, with ``label``."""
    return texts.withColumn("label", name_label(name_col)).where(F.col("label").isNotNull())


def parse_dates(raw: DataFrame) -> DataFrame:
    """``review_id, date_raw, date`` with the strict UTC parse, one row per review."""
    return distinct_reviews(raw.select("review_id", "date")).select(
        "review_id", F.col("date").alias("date_raw"), parse_review_date("date").alias("date")
    )


def _labelled(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id",
        F.col("text").alias("body"),
        star_label("stars").alias("label"),
        "user_id",
        stored_stars("stars").alias("stars"),
        parse_review_date("date").alias("date"),
        "business_id",
    ).where(F.col("label").isNotNull())


def _key_is_null():
    return F.col("review_id").isNull() | F.col("date").isNull() | F.col("business_id").isNull()


_COUNTS = (C.POSITIVE_COUNT, C.NEGATIVE_COUNT, C.NEUTRAL_COUNT)
#: Decides between different rows with one key: the greatest in this order stays.
_PRECEDENCE = ("label", "stars", *_COUNTS, "user_id", "body")


def prepare_reviews(
    raw: DataFrame, classes: DataFrame, columns: Sequence[str] = C.REVIEW_TABLE_COLUMNS
) -> DataFrame:
    """Rows of the review table built from raw reviews.

    Drops rows whose stars give no label and rows with a null key column
    (see :func:`prepare_rejects`), adds the three lexicon counts and keeps one
    row per key ``(review_id, date, business_id)``: of different rows with one
    key the same one on every run. Only the columns that ``columns`` needs are
    read and shuffled, so a caller that wants labels alone reads no text.
    """
    rows = _labelled(raw).where(~_key_is_null())
    wanted = [i for i, c in enumerate(_PRECEDENCE) if c in columns]
    held = _PRECEDENCE[: wanted[-1] + 1] if wanted else ()
    if set(held) & set(_COUNTS):
        rows = add_lexicon_counts(rows, classes, text_col="body")
    if not held:
        return rows.select(*C.REVIEW_KEY).distinct().select(*columns)
    # whole-row distinct first: exact copies, the usual case, combine before the shuffle
    copies = rows.select(*C.REVIEW_KEY, *held).distinct()
    kept = copies.groupBy(*C.REVIEW_KEY).agg(F.max(F.struct(*held)).alias("_row"))
    return kept.select(*C.REVIEW_KEY, "_row.*").select(*columns)


def prepare_rejects(raw: DataFrame) -> DataFrame:
    """Labelled rows the keyed table refuses because a key column is null."""
    return _labelled(raw).where(_key_is_null())


def review_rejects(raw: DataFrame) -> DataFrame:
    """Raw reviews ingest does not store: ``review_id, stars, date, reason``.

    ``no_label`` when the stars give no label, else ``bad_date`` when the date
    is null or not exactly ``yyyy-MM-dd HH:mm:ss``.
    """
    reason = F.when(star_label("stars").isNull(), F.lit("no_label")).when(
        parse_review_date("date").isNull(), F.lit("bad_date")
    )
    return (
        distinct_reviews(raw.select("review_id", "stars", "date"))
        .select("review_id", "stars", "date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_versions(updates: DataFrame, order_col: str = "received_at") -> DataFrame:
    """Newest delivered version per ``(review_id, date, business_id)``.

    The key uses the date as delivered text (null is its own value). Rows
    sharing ``review_id`` and ``order_col`` are identical, so there is no tie.
    ``max_by`` over a struct sorts within each task, but it also combines there,
    so a hot key collapses before the shuffle.
    """
    others = [c for c in updates.columns if c not in C.REVIEW_KEY]
    agg = updates.groupBy(*C.REVIEW_KEY).agg(
        F.max_by(F.struct(*others), F.col(order_col)).alias("_row")
    )
    return agg.select(*C.REVIEW_KEY, "_row.*").select(*updates.columns)


def delivered_labels(updates: DataFrame) -> DataFrame:
    """Key, ``label`` and ``received_at`` of the rows :func:`prepare_updates` gives; reads no text."""
    rows = updates.select(
        "review_id",
        parse_review_date("date").alias("date"),
        "business_id",
        star_label("stars").alias("label"),
        "received_at",
    )
    return latest_versions(rows.where(F.col("label").isNotNull() & ~_key_is_null()))


def prepare_updates(updates: DataFrame, classes: DataFrame) -> DataFrame:
    """Review-table rows of a delivery, one per parsed key, newest ``received_at`` winning.

    Keeps ``received_at`` so callers can order versions.
    """
    rows = (
        updates.select(
            "review_id",
            F.col("text").alias("body"),
            star_label("stars").alias("label"),
            "user_id",
            stored_stars("stars").alias("stars"),
            parse_review_date("date").alias("date"),
            "business_id",
            "received_at",
        )
        .where(F.col("label").isNotNull())
        .where(~_key_is_null())
    )
    newest = latest_versions(rows)
    counted = add_lexicon_counts(newest, classes, text_col="body")
    return counted.select(*C.REVIEW_TABLE_COLUMNS, "received_at")
