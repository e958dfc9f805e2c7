"""Class balance, class weights, random and keyed sampling, splits and folds.

Keyed variants derive their randomness from a salted hash of the review id
(:func:`reviewsense.functions.unit_hash`), so they give the same rows under
any partitioning or row order and keep all rows of one review together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import unit_hash

SPLIT_SALT = f"{C.SPLIT_SEED}:"

# A row that must be copied more than this many times has its copies
# produced in chunks spread over tasks, so a tiny class balanced against a
# huge one never makes one task emit an unbounded run of copies.
COPY_CHUNK = 10_000
FOLD_SALT = "fold:"
COPY_SALT = "copy:"


def class_counts(table: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, n`` for each label present."""
    return table.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))


def balance_plan(table: DataFrame, factor: float = C.BALANCE_FACTOR) -> DataFrame:
    """Oversampling target and per-class fractions.

    ``target = floor(factor * largest n)``; a class strictly below the target
    gets ``target / n``, any other class 1.0 (never downsampled). Absent
    classes get no row. The window runs over the per-class counts only,
    a handful of rows.
    """
    counts = class_counts(table)
    everything = Window.partitionBy()
    target = F.floor(F.lit(factor) * F.max("n").over(everything)).cast("bigint")
    with_target = counts.withColumn("target", target)
    fraction = F.when(
        F.col("n") < F.col("target"), F.col("target") / F.col("n")
    ).otherwise(F.lit(1.0))
    return with_target.select("label", "n", "target", fraction.alias("fraction"))


def class_weights(table: DataFrame, epsilon: float = C.WEIGHT_EPSILON) -> DataFrame:
    """Inverse-frequency weights: ``N / (n + epsilon)`` per label present."""
    counts = class_counts(table)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (total / (F.col("n") + F.lit(epsilon))).alias("weight"))


def add_class_weights(
    table: DataFrame, weights: DataFrame | None = None, weight_col: str = "classWeight"
) -> DataFrame:
    """Attach each row's class weight (computed over ``table`` unless given).

    The weights table has one row per class, so it is broadcast.
    """
    weights = class_weights(table) if weights is None else weights
    return table.join(
        F.broadcast(weights.select("label", F.col("weight").alias(weight_col))), "label", "left"
    )


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Poisson sample: each row appears a random number of times with mean ``fraction``."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _poisson_copies(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample with replacement at ``fraction``; large fractions are split.

    With a fraction above ``COPY_CHUNK`` each row is first replicated into
    ``k`` replicas spread over tasks and each replica sampled at
    ``fraction / k``: a sum of k Poisson(f/k) draws is a Poisson(f) draw, so
    the distribution is unchanged while no task emits all copies of a row.
    """
    if fraction <= COPY_CHUNK:
        return sample_with_replacement(rows, fraction, seed)
    replicas = math.ceil(fraction / COPY_CHUNK)
    spread = (
        rows.withColumn("_replica", F.explode(F.sequence(F.lit(1), F.lit(replicas))))
        .repartition(_shuffle_partitions(rows))
        .drop("_replica")
    )
    return sample_with_replacement(spread, fraction / replicas, seed)


def balance_classes(
    table: DataFrame, factor: float = C.BALANCE_FACTOR, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """Oversample minority classes at random towards the balance target.

    Classes at or above the target are kept as they are; a class below it is
    replaced by a sample with replacement of its own rows at its fraction.
    Labels other than the three class codes are dropped. Only the per-class
    plan (at most three rows) reaches the driver.
    """
    plan = {
        float(r["label"]): float(r["fraction"])
        for r in balance_plan(table.where(F.col("label").isin(list(C.CLASS_CODES))), factor).collect()
    }
    full = [label for label, f in plan.items() if f <= 1.0]
    parts = []
    if full:
        parts.append(table.where(F.col("label").isin(full)))
    for i, (label, f) in enumerate(sorted(plan.items())):
        if f > 1.0:
            parts.append(_poisson_copies(table.where(F.col("label") == label), f, seed + i))
    if not parts:
        return table.limit(0)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def oversample_keyed(
    table: DataFrame, plan: DataFrame | None = None, salt: str = COPY_SALT
) -> DataFrame:
    """Repeatable oversampling: each row gets ``floor(f)`` copies, plus one
    when its hash falls below the fractional part. Every original survives.

    Adds ``copy`` (1 to the row's copy count). The plan has one row per
    class, so it is broadcast. Copies are generated inside each row; rows
    with more than ``COPY_CHUNK`` copies first split their copy range into
    chunks that are spread over tasks.
    """
    plan = balance_plan(table) if plan is None else plan
    joined = table.join(F.broadcast(plan.select("label", "fraction")), "label")
    whole = F.floor(F.col("fraction"))
    copies = (
        whole + F.when(unit_hash(salt, "review_id") < F.col("fraction") - whole, 1).otherwise(0)
    ).cast("int")
    counted = joined.withColumn("_copies", copies).drop("fraction")
    few = counted.where(F.col("_copies") <= COPY_CHUNK).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    )
    chunked = (
        counted.where(F.col("_copies") > COPY_CHUNK)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_CHUNK).cast("int"))))
        .repartition(_shuffle_partitions(table))
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    F.col("_chunk") * COPY_CHUNK + 1,
                    F.least(F.col("_copies"), (F.col("_chunk") + 1) * COPY_CHUNK),
                )
            ),
        )
        .drop("_chunk")
    )
    return few.unionByName(chunked).drop("_copies")


def split_random(
    table: DataFrame, test_fraction: float = 1 - C.TRAIN_FRACTION, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``: a seeded per-row draw, not stratified by label."""
    return table.withColumn("is_test", F.rand(seed) >= F.lit(1 - test_fraction))


def split_keyed(
    table: DataFrame, train_fraction: float = C.TRAIN_FRACTION, salt: str = SPLIT_SALT
) -> DataFrame:
    """Add ``is_test``: true when the salted hash of ``review_id`` is at least
    ``train_fraction``. Rows of one review land on the same side."""
    return table.withColumn("is_test", unit_hash(salt, "review_id") >= F.lit(train_fraction))


def add_folds(table: DataFrame, k: int = 3, salt: str = FOLD_SALT) -> DataFrame:
    """Add ``fold`` in 0..k-1 from a salted hash of ``review_id``; copies of a
    review share its fold."""
    return table.withColumn("fold", F.floor(F.lit(k) * unit_hash(salt, "review_id")).cast("int"))


def leakage(table_with_side: DataFrame) -> DataFrame:
    """How many test rows share their exact body or their id with a training row.

    Bodies are first matched on fixed-size digests (md5 and byte length);
    only bodies whose digest occurs on both sides are then compared byte for
    byte, so full texts are shuffled only for likely matches.
    """
    rows = table_with_side.select(
        "review_id",
        "body",
        "is_test",
        F.md5(F.col("body")).alias("digest"),
        F.octet_length("body").alias("bytes"),
    )
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    digest = ["digest", "bytes"]
    shared = (
        train.select(*digest)
        .where(F.col("digest").isNotNull())
        .distinct()
        .join(test.select(*digest).distinct(), digest, "left_semi")
    )
    train_bodies = (
        train.join(shared, digest, "left_semi")
        .select("body")
        .distinct()
        .withColumn("_text_hit", F.lit(True))
    )
    train_ids = train.select("review_id").distinct().withColumn("_id_hit", F.lit(True))
    marked = (
        test.join(train_bodies, "body", "left")
        .join(train_ids, "review_id", "left")
    )
    return marked.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("_text_hit")).alias("text_in_train"),
        F.count_if(F.col("_id_hit")).alias("id_in_train"),
    )
