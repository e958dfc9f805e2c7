"""Descriptive reports over reviews and lexicon counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import letter_tokens, star_label, utc_month
from reviewsense.operators.lexicon import _matchable, add_lexicon_counts, collect_word_sets
from reviewsense.operators.reviews import distinct_reviews


def labelled_reviews(raw: DataFrame) -> DataFrame:
    """Distinct raw reviews whose stars give a label, whatever their date."""
    return (
        distinct_reviews(raw.select("review_id", "stars", "text"))
        .select("review_id", star_label("stars").alias("label"), "text")
        .where(F.col("label").isNotNull())
    )


def counted_reviews(raw: DataFrame, classes: DataFrame, with_tokens: bool = False) -> DataFrame:
    """``review_id, label`` and the lexicon counts of distinct reviews whose stars give a
    label; ``with_tokens`` adds the number of ``tokens``. Words are counted in the row, so
    no text is shuffled."""
    rows = raw.select("review_id", star_label("stars").alias("label"), "stars", "text")
    counted = add_lexicon_counts(rows.where(F.col("label").isNotNull()), classes, text_col="text")
    if with_tokens:
        counted = counted.withColumn("tokens", F.size(letter_tokens("text")))
    return counted.drop("text").distinct()


def class_lexicon_profile(raw: DataFrame, classes: DataFrame) -> DataFrame:
    """Per star-derived label: review count and the sums of the three lexicon counts."""
    return counted_reviews(raw, classes).groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(C.POSITIVE_COUNT).alias("positive_words"),
        F.sum(C.NEGATIVE_COUNT).alias("negative_words"),
        F.sum(C.NEUTRAL_COUNT).alias("neutral_words"),
    )


def lexicon_word_frequency(raw: DataFrame, classes: DataFrame, top: int = 20) -> DataFrame:
    """Per label, the ``top`` lexicon words by occurrences (ties by word).

    Each review's tokens are first reduced in the row to those in the
    lexicon (an ``InSet`` lookup when the lexicon is within the inline limit),
    so only matches are exploded. The (label, word) aggregate is combined
    map-side, so each task ships at most labels x words rows.
    """
    matchable = _matchable(classes).select("word", "word_class")
    word_sets = collect_word_sets(classes)
    tokens = letter_tokens("text")
    if word_sets is not None:
        # one SQL expression for the whole list (words are [a-z]+ only)
        listed = ", ".join(f"'{w}'" for w in sorted(w for ws in word_sets.values() for w in ws))
        rows = raw.select("review_id", "stars", star_label("stars").alias("label"), letter_tokens("text").alias("_tokens"))
        matched = F.expr(f"filter(_tokens, t -> t IN ({listed}))").alias("_matched")
        base = rows.where(F.col("label").isNotNull()).select("review_id", "stars", "label", matched).distinct()
        tokens = F.col("_matched")
    else:
        base = labelled_reviews(raw)
    hits = (
        base.select("label", F.explode_outer(tokens).alias("word"))
        .where(F.col("word").isNotNull())
        .join(matchable, "word")
        .groupBy("label", "word", "word_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranking = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        hits.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("label", "word", "word_class", "n", F.col("rank").cast("int"))
    )


def rule_prediction(table: DataFrame) -> DataFrame:
    """Class from lexicon counts alone: more positive words is positive, more
    negative words negative, anything else (ties, no hits) neutral."""
    pos, neg = F.col(C.POSITIVE_COUNT), F.col(C.NEGATIVE_COUNT)
    prediction = (
        F.when(pos > neg, F.lit(C.POSITIVE))
        .when(neg > pos, F.lit(C.NEGATIVE))
        .otherwise(F.lit(C.NEUTRAL))
    )
    return table.select(*C.REVIEW_KEY, "label", prediction.alias("prediction"))


def business_sentiment_profile(table: DataFrame) -> DataFrame:
    """Per business: rows, class counts, mean stored stars and lexicon word totals.

    Plain sums and counts aggregate partially on the map side, so a business
    holding a large share of all reviews does not overload one task.
    """
    return table.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("label") == C.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == C.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == C.NEUTRAL).alias("neutral"),
        F.avg("stars").alias("mean_stars"),
        F.sum(C.POSITIVE_COUNT).alias("positive_words"),
        F.sum(C.NEGATIVE_COUNT).alias("negative_words"),
        F.sum(C.NEUTRAL_COUNT).alias("neutral_words"),
    )


#: Columns that count a month's rows by label.
MONTH_COUNTS = {"negative": C.NEGATIVE, "positive": C.POSITIVE, "neutral": C.NEUTRAL}


def monthly_counts(table: DataFrame, weight: str | None = None) -> DataFrame:
    """``business_id, month`` and the rows per label; a row counts ``weight`` times."""
    times = F.lit(1) if weight is None else F.col(weight)
    return table.groupBy("business_id", utc_month("date").alias("month")).agg(
        *[F.sum(F.when(F.col("label") == code, times).otherwise(0)).cast("bigint").alias(name) for name, code in MONTH_COUNTS.items()]
    )


def monthly_trend(counts: DataFrame) -> DataFrame:
    """Monthly sentiment of each business from its :func:`monthly_counts`.

    ``net_positive`` is (positive - negative) / reviews, ``change`` its difference
    from the business's latest earlier month with reviews, null for its first. The
    window sees one row per month, so a business with very many reviews is no
    large group.
    """
    reviews = F.col("negative") + F.col("positive") + F.col("neutral")
    months = counts.withColumn("reviews", reviews).where(F.col("reviews") > 0)
    months = months.withColumn("net_positive", (F.col("positive") - F.col("negative")) / F.col("reviews"))
    earlier = F.lag("net_positive").over(Window.partitionBy("business_id").orderBy("month"))
    return months.select(
        "business_id", "month", "reviews", *MONTH_COUNTS, "net_positive", (F.col("net_positive") - earlier).alias("change")
    )


def duplicate_texts(raw: DataFrame) -> DataFrame:
    """Texts held by two or more review ids: first id, number of copies, all ids.

    Texts are compared byte for byte. A first pass groups fixed-size digests
    (md5 and byte length) to find candidate texts cheaply; only reviews whose
    digest repeats are shuffled with their full text for the exact grouping,
    so a digest collision can never merge two different texts. The id list of
    one text is returned whole, as asked; it grows with the copies of that
    text, not with the corpus.
    """
    reviews = distinct_reviews(raw.select("review_id", "text")).where(F.col("text").isNotNull())
    digested = reviews.select(
        "review_id",
        "text",
        F.md5(F.col("text")).alias("digest"),
        F.octet_length("text").alias("bytes"),
    )
    repeated = (
        digested.groupBy("digest", "bytes")
        .agg(F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") >= 2)
        .select("digest", "bytes")
    )
    candidates = digested.join(repeated, ["digest", "bytes"], "left_semi")
    grouped = candidates.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("review_id")).alias("review_ids"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.get(F.col("review_ids"), 0).alias("first_review_id"),
        "copies",
        "review_ids",
    )


def lexicon_coverage(raw: DataFrame, classes: DataFrame) -> DataFrame:
    """Per star-derived label: how much of the text the lexicon can see.

    ``reviews``, ``reviews_with_hit`` (at least one lexicon word), ``tokens``
    (letters-only tokens), ``hit_tokens`` (tokens matching a lexicon word) and
    ``hit_share`` = hit_tokens / tokens. A low share means the three counts
    carry little signal for that class.
    """
    counted = counted_reviews(raw, classes, with_tokens=True)
    hits = F.col(C.POSITIVE_COUNT) + F.col(C.NEGATIVE_COUNT) + F.col(C.NEUTRAL_COUNT)
    summary = counted.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(hits > 0).alias("reviews_with_hit"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum(hits).cast("bigint").alias("hit_tokens"),
    )
    share = F.when(F.col("tokens") > 0, F.col("hit_tokens") / F.col("tokens"))
    return summary.withColumn("hit_share", share)
