"""What the unhappy customers of each business write about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import letter_tokens


def log_likelihood_ratio(k: Column, n: Column, others_k: Column, others_n: Column) -> Column:
    """How surely a word's share among ``n`` reviews differs from that among ``others_n``.

    Twice the sum of observed x ln(observed / expected) over the four counts of reviews
    with and without the word; empty cells add nothing.
    """
    with_word, total = k + others_k, n + others_n

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    return 2 * (
        cell(k, n, with_word)
        + cell(n - k, n, total - with_word)
        + cell(others_k, others_n, with_word)
        + cell(others_n - others_k, others_n, total - with_word)
    )


def business_complaints(table: DataFrame, top: int = 10) -> DataFrame:
    """``business_id, rank, word, reviews, share, share_elsewhere, score``: the ``top`` complaints.

    A complaint is a word that a larger share of a business's negative reviews uses than
    of its other reviews, and than of all other businesses' negative ones. Words count
    once per review. The score tells how surely the word belongs to this business's
    negative reviews; equal scores are ranked by word.

    Words are counted per business in each task first, so that a business with very many
    reviews is no large group; totals elsewhere are overall totals less its own.
    """
    bad = F.col("label") == C.NEGATIVE
    sizes = table.groupBy("business_id").agg(F.count_if(bad).alias("n"), F.count_if(~bad).alias("others"))
    everywhere = F.broadcast(sizes.agg(F.sum("n").alias("all_n")))
    used = table.select("business_id", "label", F.explode(F.array_distinct(letter_tokens("body"))).alias("word"))
    counts = used.groupBy("business_id", "word").agg(F.count_if(bad).alias("k"), F.count_if(~bad).alias("k_others"))
    counts = counts.where(F.col("k") > 0)
    totals = counts.groupBy("word").agg(F.sum("k").alias("all_k"))
    rows = counts.join(totals, "word").join(sizes, "business_id").crossJoin(everywhere)
    k, n = F.col("k"), F.col("n")
    others_k, others_n = F.col("all_k") - k, F.col("all_n") - n
    share_elsewhere = F.when(others_n > 0, others_k / others_n).otherwise(0.0)
    share_here = F.when(F.col("others") > 0, F.col("k_others") / F.col("others")).otherwise(0.0)
    found = rows.select(
        "business_id",
        "word",
        k.alias("reviews"),
        (k / n).alias("share"),
        share_elsewhere.alias("share_elsewhere"),
        share_here.alias("share_here"),
        log_likelihood_ratio(k, n, others_k, others_n).alias("score"),
    ).where((F.col("share") > F.col("share_elsewhere")) & (F.col("share") > F.col("share_here")))
    order = Window.partitionBy("business_id").orderBy(F.round("score", 8).desc(), "word")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("business_id", "rank", "word", "reviews", "share", "share_elsewhere", "score")
