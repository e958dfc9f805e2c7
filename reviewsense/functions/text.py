"""Text helpers: letters-only tokens, white-space trimming, per-row term counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def letter_tokens(text: Column | str) -> Column:
    """Tokens the lexicon counter matches.

    Lower-case, delete every character that is neither an ASCII letter nor
    white space, split on runs of white space and drop empty pieces. So
    ``don't`` becomes ``dont`` and ``good,bad`` becomes ``goodbad``. Null text
    gives an empty array.
    """
    cleaned = F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))), r"[^a-z\s]", "")
    return F.filter(F.split(cleaned, r"\s+"), lambda t: t != F.lit(""))


def with_term_histogram(df: DataFrame, terms: str, out: str) -> DataFrame:
    """Add ``out``: the row's term counts as ``array<struct<term, count>>``, sorted by term.

    Sorting the row's terms and measuring the runs keeps the work inside the
    row: no explode-and-regroup shuffle is needed to count terms per row.
    The sorted array and the run starts are separate projections, so each
    lambda reads materialised columns; a lambda that re-derived them would
    redo the sort for every element.
    """
    sorted_col, starts_col = f"_{out}_sorted", f"_{out}_starts"
    staged = df.withColumn(sorted_col, F.array_sort(F.col(terms)))
    s = F.col(sorted_col)
    n = F.size(s)
    staged = staged.withColumn(
        starts_col,
        F.when(
            n > 0,
            F.filter(
                F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                lambda i: (i == 1) | (F.element_at(s, i) != F.element_at(s, i - 1)),
            ),
        ).otherwise(F.array().cast("array<int>")),
    )
    starts = F.col(starts_col)
    runs = F.transform(
        starts,
        lambda start, j: F.struct(
            F.element_at(s, start).alias("term"),
            (F.coalesce(F.get(starts, j + 1), n + 1) - start).cast("bigint").alias("count"),
        ),
    )
    return staged.withColumn(out, runs).drop(sorted_col, starts_col)
