"""Lexicon polarity parsing and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions.text import strip_white_space

# A decimal number: optional sign, digits with an optional fraction, or NaN.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+|NaN)$"


def is_decimal(text: Column | str) -> Column:
    """True when the text, without surrounding white space, is a decimal number."""
    t = strip_white_space(text)
    return F.coalesce(t.rlike(_DECIMAL), F.lit(False))


def polarity_value(text: Column | str) -> Column:
    """The polarity as a double, or null when it is not a decimal number."""
    t = strip_white_space(text)
    return F.when(is_decimal(text), t.try_cast("double"))


def polarity_class(value: Column | str) -> Column:
    """Bucket a polarity: above 0.1 positive, below -0.1 negative, else neutral.

    The band edges and NaN are neutral.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(F.isnan(v), F.lit(C.NEUTRAL))
        .when(v > C.POLARITY_BAND, F.lit(C.POSITIVE))
        .when(v < -C.POLARITY_BAND, F.lit(C.NEGATIVE))
        .otherwise(F.lit(C.NEUTRAL))
        .cast("double")
    )
