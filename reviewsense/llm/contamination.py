"""Find benchmark items in training documents, even with words exchanged.

A mask is laid over each run of words; it reads some positions and ignores the
others, so a run hashes alike when only ignored words differ. Documents and
benchmark items that share such a hash are aligned at the hit, and the aligned
words around it are compared one by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense.llm import bitmaps
from reviewsense.llm.common import fresh, let, settle, words

#: Masks for items of at least so many words; 1: the word is read, 0: it may
#: differ. Wherever a fifth of the words of a 16-word passage or of a shorter
#: item is exchanged, some run under one of its masks reads none of them.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1111", "10111", "11011", "11101"),
    10: ("111011", "1101011", "1110011"),
    15: ("111011", "110100011"),
}
#: Seeds of all benchmark items that may be broadcast (about 24 bytes each).
BROADCAST_SEEDS = 4_000_000


def seeds(tokens: Column, masks: Sequence[str]) -> Column:
    """Hashes of every masked run; run i of mask m stands at ``i * len(masks) + m``.

    It is null where the mask would reach beyond the last word.
    """
    span = min(map(len, masks))

    def hashed(w: Column) -> Column:
        def of(i: Column) -> Column:
            return F.array(*[
                F.when(
                    i + len(mask) <= F.size(w),
                    F.xxhash64(F.lit(int(mask, 2)), *[F.get(w, i + k) for k, read in enumerate(mask) if read == "1"]),
                )
                for mask in masks
            ])

        runs = F.flatten(F.transform(F.sequence(F.lit(0), F.size(w) - span), of))
        return F.when(F.size(w) >= span, runs).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(tokens, lambda x: F.xxhash64(x)), hashed)


def placed_seeds(rows: DataFrame, tokens: Column, masks: Sequence[str], *columns: str) -> DataFrame:
    """``columns``, each ``seed`` of the row and ``at``, the word where its run starts."""
    found = rows.select(*columns, F.posexplode(seeds(tokens, masks)).alias("place", "seed")).where("seed is not null")
    return found.select(*columns, "seed", F.floor(F.col("place") / len(masks)).cast("int").alias("at"))


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: Mapping[int, Sequence[str]] = MASKS,
    window: int = 16,
    least: float = 0.8,
) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    A pair counts when, aligned at a hit, some ``window`` consecutive words (or
    the whole item, if it is shorter) agree in at least ``least`` of the
    positions, whatever their case. Returns ``doc_id, item_id, matched``, the
    most words that agree in one alignment; each pair once. ``MASKS`` find all such
    pairs for the default ``window`` and ``least``. Null texts are empty, and
    empty items are in no document. Rows that share a ``doc_id`` count as parts
    of one document.
    """
    items = settle(
        benchmark.select("item_id", words(F.lower("text")).alias("item")).distinct(), "benchmark-items"
    )
    size = F.size("item")
    tier = F.array_max(F.filter(F.lit(sorted(masks)), lambda least_words: least_words <= size))
    used = sorted(r[0] for r in items.select(tier).distinct().collect() if r[0])
    if not used:
        return docs.select("doc_id").join(items.select("item_id"), F.lit(False)).withColumn("matched", F.lit(0).cast("long"))
    # A run that reads a whole item is a match wherever it stands, so one will do.
    keys = [
        placed_seeds(
            items.where(tier == t).withColumn("whole", (size == t) & F.lit("1" * t in masks[t])),
            F.col("item"), masks[t], "item_id", "whole",
        )
        for t in used
    ]
    keys = settle(reduce(DataFrame.union, keys).withColumnRenamed("at", "item_at"), "benchmark-seeds")
    if keys.count() <= BROADCAST_SEEDS:
        keys = F.broadcast(keys)
    runs = placed_seeds(docs, words(F.lower("text")), sorted({m for t in used for m in masks[t]}), "doc_id")
    offset = F.col("at") - F.col("item_at")
    hits = settle(
        runs.join(keys, "seed")
        .groupBy("doc_id", "item_id", F.when(~F.col("whole"), offset).alias("apart"))
        .agg(F.min(offset).alias("offset"))
        .drop("apart"),
        "benchmark-hits",
    )
    aligned = hits.join(items, "item_id")
    # few documents have a hit: the other texts are passed over before the shuffle
    texts = bitmaps.among(docs.select(F.col("doc_id").alias("of_doc"), "text"), F.xxhash64("of_doc"), hits.select(F.xxhash64("doc_id")))
    rows = aligned.join(texts, F.col("doc_id").eqNullSafe(F.col("of_doc")))

    def agreeing(w: Column) -> Column:
        return F.transform(
            F.col("item"),
            lambda x, i: F.when(F.get(w, i + F.col("offset")) == x, 1).otherwise(0),
        )

    def verdict(same: Column) -> Column:
        width = F.least(F.lit(window), F.size(same))
        found = F.exists(
            F.sequence(F.lit(1), F.size(same) - width + 1),
            lambda i: F.aggregate(F.slice(same, i, width), F.lit(0), lambda a, b: a + b) >= least * width,
        )
        return F.when(found, F.aggregate(same, F.lit(0), lambda a, b: a + b))

    return (
        rows.select("doc_id", "item_id", let(let(words(F.lower("text")), agreeing), verdict).alias("same"))
        .where("same is not null")
        .groupBy("doc_id", "item_id")
        .agg(F.max("same").cast("long").alias("matched"))
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """``docs`` without the documents that share a passage with ``benchmark``.

    Items of fewer than ``least_words`` words are left aside: an answer such as "Yes"
    stands in many documents that have never seen the benchmark.
    """
    telling = benchmark.where(F.size(words(F.col("text"))) >= least_words)
    found = settle(overlaps(docs, telling).select("doc_id").distinct(), "benchmark-leaks")
    leaked = fresh(docs, "leaked_id")
    return docs.join(
        found.withColumnRenamed("doc_id", leaked), docs["doc_id"].eqNullSafe(F.col(leaked)), "left_anti"
    )
