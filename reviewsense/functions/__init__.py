"""Column expressions: labels, dates, tokens and hashes.

Everything here builds on built-in Spark SQL functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from reviewsense.functions.dates import parse_review_date, utc_month
from reviewsense.functions.hashing import unit_hash
from reviewsense.functions.labels import name_label, star_label, stored_stars
from reviewsense.functions.polarity import is_decimal, polarity_class, polarity_value
from reviewsense.functions.text import letter_tokens, strip_white_space, with_term_histogram

__all__ = [
    "is_decimal",
    "letter_tokens",
    "name_label",
    "parse_review_date",
    "polarity_class",
    "polarity_value",
    "star_label",
    "stored_stars",
    "strip_white_space",
    "with_term_histogram",
    "unit_hash",
    "utc_month",
]
