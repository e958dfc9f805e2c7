"""Sentiment labels from star ratings and from label names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsense import config as C


def star_label(stars: Column | str) -> Column:
    """Class code from a star rating, first match winning; null when unusable.

    At least 4 gives positive, at most 2 negative, exactly 3 neutral. There is
    no range check (0 and 6 are labelled). Null, NaN and in-between values such
    as 2.5 give null. NaN is excluded first because Spark orders NaN above
    every number, so ``NaN >= 4`` would be true.
    """
    s = F.col(stars) if isinstance(stars, str) else stars
    usable = s.isNotNull() & ~F.isnan(s)
    return (
        F.when(usable & (s >= C.POSITIVE_MIN_STARS), F.lit(C.POSITIVE))
        .when(usable & (s <= C.NEGATIVE_MAX_STARS), F.lit(C.NEGATIVE))
        .when(usable & (s == C.NEUTRAL_STARS), F.lit(C.NEUTRAL))
        .cast("double")
    )


def stored_stars(stars: Column | str) -> Column:
    """Whole-star rating as stored: truncated toward zero (4.5 becomes 4)."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(~F.isnan(s), s.try_cast("bigint"))


def name_label(name: Column | str) -> Column:
    """Class code from an exact, case-sensitive label name; null otherwise."""
    n = F.col(name) if isinstance(name, str) else name
    expr = None
    for label_name, code in C.CLASS_NAMES.items():
        expr = (F.when if expr is None else expr.when)(n == label_name, F.lit(code))
    return expr.cast("double")
