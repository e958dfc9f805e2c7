"""A lexicon learned from the star labels of reviews, and counting with one as large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import letter_tokens, star_label, with_term_histogram

#: Polarities this close to an edge of the neutral band count as on it.
EDGE = 1e-9
#: Words that are counted inside each row, as they are too common to be joined.
COMMON_WORDS = 5_000
#: Share of the rows that the common words are taken from.
COMMON_SAMPLE = 0.02


def learned_class(polarity: Column) -> Column:
    """Word class of a learned polarity; one within ``EDGE`` of the band is neutral."""
    band = C.POLARITY_BAND + EDGE
    return F.when(polarity > band, C.POSITIVE).when(polarity < -band, C.NEGATIVE).otherwise(C.NEUTRAL).cast("double")


def learn_lexicon(raw: DataFrame, classes: DataFrame) -> DataFrame:
    """``word, reviews, polarity, word_class, known_class`` of every word in labelled reviews.

    The tone of some reviews is the share of positive ones less that of negative
    ones. A word's ``polarity`` is the tone of the ``reviews`` that use it less the
    tone of all labelled reviews, so a word that everyone uses has none. No word is
    too rare. ``known_class`` is its class in the lexicon ``classes``, if it has one.

    Each review is reduced to its different words before repeated lines are removed,
    and words are counted in each task before they are shuffled.
    """
    words = F.array_distinct(letter_tokens("text")).alias("words")
    rows = raw.select("review_id", star_label("stars").alias("label"), words).where(F.col("label").isNotNull())
    sign = F.when(F.col("label") == C.POSITIVE, 1).when(F.col("label") == C.NEGATIVE, -1).otherwise(0)
    reviews = rows.distinct().select(sign.alias("sign"), "words")
    counted = reviews.select("sign", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
    counted = counted.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), (F.sum("sign") / F.count(F.lit(1))).alias("tone"))
    labels = raw.select("review_id", star_label("stars").alias("label")).where(F.col("label").isNotNull()).distinct()
    overall = labels.select(sign.alias("sign")).agg((F.sum("sign") / F.count(F.lit(1))).alias("overall"))
    polarity = F.col("tone") - F.col("overall")
    learned = counted.crossJoin(F.broadcast(overall)).select("word", "reviews", polarity.alias("polarity"))
    known = classes.select("word", F.col("word_class").alias("known_class"))
    return learned.join(known, "word", "left").select(
        "word", "reviews", "polarity", learned_class(F.col("polarity")).alias("word_class"), "known_class"
    )


def common_words(table: DataFrame, text_col: str, limit: int, share: float) -> list[str]:
    """The ``limit`` words that a sample of the rows uses most."""
    words = table.sample(share, seed=C.SPLIT_SEED).select(F.explode(letter_tokens(text_col)).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    return [r["word"] for r in top.collect()]


def recount(
    table: DataFrame,
    classes: DataFrame,
    key: Sequence[str] = C.REVIEW_KEY,
    common: int = COMMON_WORDS,
    share: float = COMMON_SAMPLE,
) -> DataFrame:
    """``table`` with its three lexicon counts taken anew from ``classes``.

    The lexicon (``word, word_class``) may have any number of words. The few words
    that make up most of every text are looked up inside each row, so they are never
    shuffled and no task has to hold all rows with one of them. The other words are
    counted per row, joined with the lexicon and added up by ``key``. Which words are
    common is judged from a sample; it changes the work, never the counts.
    """
    names = {C.POSITIVE: C.POSITIVE_COUNT, C.NEGATIVE: C.NEGATIVE_COUNT, C.NEUTRAL: C.NEUTRAL_COUNT}
    listed = common_words(table, "body", common, share)
    spark = table.sparkSession
    head = spark.createDataFrame([(w,) for w in listed], "word string").join(classes, "word").select("word", "word_class")
    by_class = {code: [] for code in names}
    for word, code in head.collect():
        by_class[code].append(word)

    def among(words: list[str]) -> str:
        # tokens hold the letters a to z only, so they need no escaping
        return f"t IN ({', '.join(repr(w) for w in words)})" if words else "false"

    rows = table.drop(*names.values()).withColumn("_tokens", letter_tokens("body"))
    for code, name in names.items():
        rows = rows.withColumn(f"_{name}", F.expr(f"size(filter(_tokens, t -> {among(by_class[code])}))"))
    rare = F.expr(f"filter(_tokens, t -> NOT ({among(listed)}))").alias("_rare")
    counted = with_term_histogram(rows.select(*key, rare), "_rare", "_counts")
    counted = counted.select(*key, F.explode_outer("_counts").alias("_count")).where(F.col("_count").isNotNull())
    hits = counted.select(*key, F.col("_count.term").alias("word"), F.col("_count.count").alias("n")).join(
        classes.select("word", "word_class"), "word"
    )
    sums = hits.groupBy(*key).agg(*[F.sum(F.when(F.col("word_class") == code, F.col("n"))).alias(name) for code, name in names.items()])
    total = {name: (F.coalesce(F.col(name), F.lit(0)) + F.col(f"_{name}")).cast("bigint").alias(name) for name in names.values()}
    return rows.join(sums, list(key), "left").select(*[total.get(c, c) for c in table.columns])
