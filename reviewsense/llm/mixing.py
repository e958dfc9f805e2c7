"""Mix the sources of a corpus to target weights, without sorting documents.

Every document has a hash that fixes its place in its source. The words of a
source are summed by the leading bits of that hash; the running sums show in
which bucket the source's budget ends, and only that bucket is summed again by
its next bits, until it holds one document. What is left is one threshold per
source, and a document is taken when its hash lies below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsense.llm.common import fresh, settle, words

#: Hash bits that one histogram resolves; five histograms resolve 60 bits.
LEVEL_BITS = 12
LEVELS = 5


def place(docs: DataFrame) -> Column:
    """The hash that orders a document in its source; equal rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: float = 3.0
) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order,
    null last, take ``weights`` in turn and share the total by them. No target
    exceeds ``most`` times its source; the excess goes to the others by weight.
    Returns ``source, source_size, target``. One row per source is ordered in
    one task; documents are not.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    # A source reaches its cap when the common level passes most * size / weight,
    # so in this order the capped sources come first.
    order = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    cap = most * F.col("source_size")
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    ) / F.sum("w").over(onward)
    leveled = weighted.withColumn("level", level)
    first_open = F.min_by(
        F.when(cap >= F.col("w") * F.col("level"), F.col("level")),
        F.when(cap >= F.col("w") * F.col("level"), F.struct(F.col("source_size") / F.col("w"), F.col("source").isNull(), "source")),
    ).over(everything)
    return leveled.withColumn("target", F.least(cap, F.col("w") * first_open)).select(
        "source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")
    )


def mixing_plan(
    sized: DataFrame, weights: Sequence[int] = (1, 2, 3), most: float = 3.0
) -> DataFrame:
    """One row per source: its target, whole repeats and hash threshold.

    ``sized`` has ``source, size, place``. Returns ``source, source_size,
    target, repeats, shift, bucket, boundary``: a document is taken ``repeats``
    times, once more if its place shifted right by ``shift`` lies below
    ``bucket``, or equals it and ``boundary`` is true.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = settle(
        source_targets(sizes, weights, most)
        .withColumn("repeats", F.floor(ratio))
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long"))
        .withColumn("bucket", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in range(1, LEVELS + 1):
        shift = 64 - level * LEVEL_BITS
        known = state.withColumnRenamed("source", "own")
        inside = sized.join(known, F.col("source").eqNullSafe(F.col("own")))
        if level > 1:
            inside = inside.where(F.shiftrightunsigned("place", shift + LEVEL_BITS) == F.col("bucket"))
        sums = inside.groupBy("source", F.shiftrightunsigned("place", shift).alias("next")).agg(
            F.sum("size").alias("held"), F.count(F.lit(1)).alias("rows"),
            F.first("below").alias("before"), F.first("budget").alias("limit"),
        )
        running = F.sum("held").over(
            Window.partitionBy("source").orderBy("next").rowsBetween(Window.unboundedPreceding, 0)
        )
        ends = (
            sums.withColumn("reach", F.col("before") + running)
            .groupBy("source")
            .agg(
                # the first bucket that passes the budget, or the last of all
                F.coalesce(
                    F.min(F.when(F.col("reach") > F.col("limit"), F.struct("next", "reach", "held", "rows"))),
                    F.max(F.struct("next", "reach", "held", "rows")),
                ).alias("end")
            )
            .withColumnRenamed("source", "ended")
        )
        state = settle(
            state.drop("below", "bucket")
            .join(ends, F.col("source").eqNullSafe(F.col("ended")))
            .select(
                *[c for c in state.columns if c not in ("below", "bucket", "shift", "held", "rows")],
                (F.col("end.reach") - F.col("end.held")).alias("below"),
                F.col("end.next").alias("bucket"),
                F.lit(shift).alias("shift"),
                F.col("end.held").alias("held"),
                F.col("end.rows").alias("rows"),
            ),
            "mix-thresholds",
        )
        if not state.where(F.col("rows") > 1).limit(1).count():
            break
    nearer = F.col("below") + F.col("held") - F.col("budget") < F.col("budget") - F.col("below")
    return state.select(
        "source", "source_size", "target", "repeats", "shift", "bucket", nearer.alias("boundary")
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, place`` of every document; null texts have size 0."""
    return docs.select(
        "doc_id", "source", F.size(words(docs["text"])).cast("long").alias("size"), place(docs).alias("place")
    )


def _repeats(rows: DataFrame, plan: DataFrame, source: str, placed: str) -> DataFrame:
    """``rows`` with the plan's columns and ``repeats``, the times each is taken."""
    own = fresh(rows, "plan_source")
    at = F.expr(f"shiftrightunsigned(`{placed}`, shift)")
    more = (at < F.col("bucket")) | ((at == F.col("bucket")) & F.col("boundary"))
    return rows.join(
        plan.withColumnRenamed("source", own), F.col(source).eqNullSafe(F.col(own))
    ).withColumn("repeats", F.col("repeats") + more.cast("long"))


def words_taken(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: float = 3.0
) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken``: sizes are words,
    ``taken`` counts repeats. A null or empty text has size 0; a null source
    is a source of its own, the last one. Rows with equal id and text share a
    place and are taken or left together. Empty input gives no rows.
    """
    sized = settle(sized_documents(docs), "mix-sizes")
    taken = _repeats(sized, mixing_plan(sized, weights, most), "source", "place")
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: float = 3.0
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    The columns stay as they are. Only the plan of one row per source is
    joined, so texts are not shuffled while that plan is small.
    """
    sized = settle(sized_documents(docs), "mix-sizes")
    plan = mixing_plan(sized, weights, most)
    columns = [F.col(f"held.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("held"),
        docs["source"].alias("of_source"),
        place(docs).alias("placed"),
    )
    return (
        _repeats(rows, plan, "of_source", "placed")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int"))))
        .select(*columns)
    )
