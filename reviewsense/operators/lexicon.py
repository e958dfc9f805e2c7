"""The polarity lexicon: word classes, rejected lines, tokens, hits and counts."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import (
    is_decimal,
    letter_tokens,
    polarity_class,
    polarity_value,
    strip_white_space,
    with_term_histogram,
)

# Above this many matchable words the counter switches from a set lookup in
# each task to an explode-and-join plan, so no task holds an unbounded lexicon.
INLINE_WORD_LIMIT = 100_000

_LETTERS = re.compile(r"^[a-z]+$")


def _entries(lexicon: DataFrame) -> DataFrame:
    """Each lexicon line with its normalised key, parsed polarity and validity."""
    return lexicon.select(
        "line_no",
        "word",
        "polarity",
        F.lower(strip_white_space("word")).alias("key"),
        is_decimal("polarity").alias("numeric"),
        polarity_value("polarity").alias("value"),
    )


def lexicon_classes(lexicon: DataFrame) -> DataFrame:
    """Word-to-class map: ``word, word_class, line_no``, one row per word.

    Lines with a null word or a polarity that is not a decimal number are
    dropped. The word is trimmed and lower-cased; among kept lines sharing a
    word the largest ``line_no`` wins. Entries with non-letters are kept even
    though no letters-only token can match them.
    """
    kept = _entries(lexicon).where(F.col("word").isNotNull() & F.col("numeric"))
    return (
        kept.groupBy(F.col("key").alias("word"))
        .agg(F.max_by(F.col("value"), F.col("line_no")).alias("value"), F.max("line_no").alias("line_no"))
        .select("word", polarity_class("value").alias("word_class"), "line_no")
    )


def lexicon_rejects(lexicon: DataFrame) -> DataFrame:
    """Lexicon lines that add nothing to the word map, with the reason.

    ``null_word``, else ``bad_polarity``, else ``superseded`` when a later
    valid line has the same key.
    """
    entries = _entries(lexicon)
    valid = entries.where(F.col("word").isNotNull() & F.col("numeric"))
    winners = valid.groupBy("key").agg(F.max("line_no").alias("winning_line"))
    reason = (
        F.when(F.col("word").isNull(), F.lit("null_word"))
        .when(~F.col("numeric"), F.lit("bad_polarity"))
        .when(F.col("line_no") < F.col("winning_line"), F.lit("superseded"))
    )
    return (
        entries.join(winners, "key", "left")
        .select("line_no", "word", "polarity", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def lexicon_tokens(reviews: DataFrame, id_col: str = "review_id", text_col: str = "text") -> DataFrame:
    """One row per letters-only token: ``id, pos`` (1-based), ``token``."""
    return reviews.select(
        F.col(id_col), F.posexplode(letter_tokens(text_col)).alias("pos", "token")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def _matchable(classes: DataFrame) -> DataFrame:
    """Only letters-only words can equal a token; the rest never match."""
    return classes.where(F.col("word").rlike("^[a-z]+$"))


def collect_word_sets(classes: DataFrame, limit: int | None = None) -> dict[float, list[str]] | None:
    """The matchable words of each class, or None when there are more than
    ``limit`` (``INLINE_WORD_LIMIT`` unless given).

    At most ``limit + 1`` rows are ever brought to the driver.
    """
    limit = INLINE_WORD_LIMIT if limit is None else limit
    rows = _matchable(classes).select("word", "word_class").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    sets: dict[float, list[str]] = {code: [] for code in C.CLASS_CODES}
    for row in rows:
        word = row["word"]
        if not _LETTERS.match(word):
            raise ValueError(f"unexpected lexicon word {word!r}")
        sets[float(row["word_class"])].append(word)
    return {code: sorted(words) for code, words in sets.items()}


_COUNTS = {C.POSITIVE_COUNT: C.POSITIVE, C.NEGATIVE_COUNT: C.NEGATIVE, C.NEUTRAL_COUNT: C.NEUTRAL}


def _inline_counts(text_col: str, word_sets: dict[float, list[str]]) -> Column:
    """A struct of the three match counts of each text, many texts at a time.

    The tokens are those of :func:`letter_tokens`.
    """
    words = {word: i for i, code in enumerate(_COUNTS.values()) for word in word_sets.get(code) or []}
    known, place = pa.array(words, pa.string()), np.array([*words.values(), len(_COUNTS)])

    def run(texts: pa.Array) -> pa.Array:
        letters = pc.replace_substring_regex(texts, r"[^a-z \t\n\v\f\r]+", "")
        tokens = pc.ascii_split_whitespace(letters)
        rows = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy())
        # a word of no class goes to a last column, which is left out
        found = place[pc.index_in(tokens.flatten(), value_set=known).fill_null(-1).to_numpy()]
        width = len(_COUNTS) + 1
        counts = np.bincount(rows * width + found, minlength=len(texts) * width).reshape(-1, width)
        return pa.StructArray.from_arrays([pa.array(counts[:, i]) for i in range(len(_COUNTS))], list(_COUNTS))

    # annotations are text in this module, but Spark reads the types themselves
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    fields = ", ".join(f"{name} bigint" for name in _COUNTS)
    return F.arrow_udf(run, f"struct<{fields}>")(F.lower(F.coalesce(F.col(text_col), F.lit(""))))


def add_lexicon_counts(
    df: DataFrame,
    classes: DataFrame | dict,
    text_col: str = "body",
    key: Sequence[str] | None = None,
    method: str = "auto",
) -> DataFrame:
    """Add ``positive/negative/neutral_word_counts`` to every row; never null.

    Unknown tokens count towards no class. Null, empty and blank text count
    nothing.

    ``method="inline"`` looks each row's tokens up in the lexicon's word
    sets, in batches of rows and with no shuffle; the lexicon is a bounded dictionary, so its words are collected once and checked against
    ``INLINE_WORD_LIMIT``. ``method="join"`` serves lexicons too large for
    that: it counts words inside the row, joins the word counts to the lexicon
    and sums them per row ``key``, or without one per digest of the text, as
    equal texts have equal counts. Both give the same rows; ``"auto"`` picks by
    lexicon size.
    ``classes`` may also be the word sets from :func:`collect_word_sets`,
    so repeated calls (one per stream batch) collect the lexicon only once.
    """
    word_sets = classes if isinstance(classes, dict) else None
    if method in ("auto", "inline") and word_sets is None:
        word_sets = collect_word_sets(classes)
        if word_sets is None and method == "inline":
            raise ValueError("lexicon too large to inline; use method='join'")
    if method == "auto":
        method = "inline" if word_sets is not None else "join"
    if method == "inline":
        counted = df.withColumn("_lexicon_counts", _inline_counts(text_col, word_sets))
        return counted.select(*df.columns, *[F.col(f"_lexicon_counts.{name}").alias(name) for name in _COUNTS])
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    if isinstance(classes, dict):
        raise ValueError("the join method needs the lexicon classes as a DataFrame")
    names = (C.POSITIVE_COUNT, C.NEGATIVE_COUNT, C.NEUTRAL_COUNT)
    digest = F.struct(*key) if key else F.md5(F.col(text_col).cast("binary"))
    keyed = df.withColumn("_text_key", digest)
    counted = with_term_histogram(
        keyed.select("_text_key", letter_tokens(text_col).alias("_terms")), "_terms", "_counts"
    ).select("_text_key", F.explode_outer("_counts").alias("_count"))
    # rows with one key hold the same words, so the largest count is each row's
    words = counted.groupBy("_text_key", F.col("_count.term").alias("word")).agg(F.max("_count.count").alias("n"))
    hits = (
        words.join(_matchable(classes).select("word", "word_class"), "word")
        .groupBy(F.col("_text_key").alias("_hit_key"))
        .agg(
            *[
                F.sum(F.when(F.col("word_class") == code, F.col("n"))).alias(f"_{name}")
                for name, code in zip(names, (C.POSITIVE, C.NEGATIVE, C.NEUTRAL))
            ]
        )
    )
    joined = keyed.join(hits, F.col("_text_key") == F.col("_hit_key"), "left")
    return joined.select(
        *df.columns, *[F.coalesce(F.col(f"_{name}"), F.lit(0)).cast("bigint").alias(name) for name in names]
    )


def distinct_counts(
    reviews: DataFrame, classes: DataFrame, id_col: str = "review_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and the three counts, repeated rows once; no text is shuffled."""
    counted = add_lexicon_counts(reviews.select(id_col, text_col), classes, text_col=text_col)
    return counted.drop(text_col).distinct()


def lexicon_hits(
    reviews: DataFrame, classes: DataFrame, id_col: str = "review_id", text_col: str = "text"
) -> DataFrame:
    """Per row id and word class with at least one hit: ``n`` matching occurrences.

    Repeated rows count once; the text is dropped before they are removed."""
    counts = distinct_counts(reviews, classes, id_col, text_col)
    stacked = counts.select(
        id_col,
        F.explode(
            F.array(
                F.struct(F.lit(C.NEGATIVE).alias("word_class"), F.col(C.NEGATIVE_COUNT).alias("n")),
                F.struct(F.lit(C.POSITIVE).alias("word_class"), F.col(C.POSITIVE_COUNT).alias("n")),
                F.struct(F.lit(C.NEUTRAL).alias("word_class"), F.col(C.NEUTRAL_COUNT).alias("n")),
            )
        ).alias("hit"),
    )
    return stacked.select(id_col, "hit.word_class", "hit.n").where(F.col("n") > 0)
