"""Word vectors from co-occurrence counts, for vocabularies of any size.

Each word has a random direction, fixed by its hash. A word's vector is the sum of the
directions of the words around it, each weighted by how much more often the two meet
than chance would have it. So words used alike point the same way, and no step needs
the vocabulary in one place: pairs are counted, joined with the words' totals and
added up like any other table.

Vectors are kept as whole numbers, so sums do not depend on the order of rows: texts
with the same words get exactly the same vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.session import reliable

#: Length of every word vector, as a whole number.
UNIT = 1 << 24
#: Meetings of two words that make them half as telling as very many would.
DOUBT = 10
#: Words whose vectors every task holds; all others are joined.
COMMON_WORDS = 20_000
#: Words whose vectors are added up at a time.
WORDS_AT_ONCE = 1 << 14


def word_pairs(docs: DataFrame, terms_col: str, window: int) -> DataFrame:
    """``term, other, n``: how often two words stand within ``window`` places, both ways round."""
    following = F.transform(terms_col, lambda t, i: F.struct(t.alias("term"), F.slice(terms_col, i + 2, window).alias("after")))
    pairs = docs.select(F.explode(following).alias("at")).select("at.term", F.explode("at.after").alias("other"))
    counted = pairs.groupBy(F.least("term", "other").alias("a"), F.greatest("term", "other").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    ways = F.array(F.struct(F.col("a").alias("term"), F.col("b").alias("other")), F.struct(F.col("b").alias("term"), F.col("a").alias("other")))
    return counted.select(F.explode(ways).alias("way"), "n").select("way.*", "n")


def directions(seeds: np.ndarray, size: int) -> np.ndarray:
    """``size`` random signs for each 64-bit seed."""
    steps = np.arange(1, -(-size // 64) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = seeds[:, None] + steps[None, :]
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    bits = np.unpackbits(np.ascontiguousarray(x).view(np.uint8), axis=1)[:, :size]
    return bits.astype(np.int64) * 2 - 1


def word_vectors(
    docs: DataFrame, size: int = 100, window: int = 5, seed: int = C.SPLIT_SEED, terms_col: str = "ngrams"
) -> DataFrame:
    """``term, total, vector`` of every word: ``vector`` has length ``UNIT``, ``total`` counts its neighbours.

    A word without neighbours keeps its own direction.
    """
    pairs = reliable(word_pairs(docs, terms_col, window))
    totals = pairs.groupBy("term").agg(F.sum("n").alias("total"))
    everything = F.broadcast(totals.agg(F.sum("total").alias("everything")))
    others = totals.select(F.col("term").alias("other"), F.col("total").alias("other_total"))
    # products of such counts can pass 64 bits
    ratio = F.col("n").cast("double") * F.col("everything") / (F.col("total").cast("double") * F.col("other_total"))
    # meeting a few times may be chance, so rare pairs count for less
    weight = F.round(F.greatest(F.log(ratio), F.lit(0.0)) * F.col("n") / (F.col("n") + DOUBT) * 1024).cast("long")
    weighted = pairs.join(totals, "term").join(others, "other").crossJoin(everything)
    own = docs.select(F.explode(terms_col).alias("term")).distinct().join(totals, "term", "left")
    own = own.select("term", F.coalesce("total", F.lit(0)).alias("total"), F.xxhash64("term", F.lit(seed)).alias("seed"), F.lit(1).cast("long").alias("weight"))
    rows = weighted.select("term", "total", F.xxhash64("other", F.lit(seed)).alias("seed"), weight.alias("weight")).unionByName(own)
    return summed_directions(rows, size)


def summed_directions(rows: DataFrame, size: int) -> DataFrame:
    """``term, total, vector``: each word's weighted directions added up, scaled to length ``UNIT``.

    ``rows`` holds ``term, total, seed, weight``, with one ``total`` for each word.
    """

    def finished(term: str, total: int, vector: np.ndarray) -> pa.RecordBatch:
        length = max(np.sqrt((vector.astype(np.float64) ** 2).sum()), 1.0)
        scaled = np.rint(vector * (UNIT / length)).astype(np.int64)
        return pa.record_batch([pa.array([term]), pa.array([total]), pa.array([scaled])], ["term", "total", "vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            terms, totals = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if not terms:
                continue
            starts = [0, *(i for i in range(1, len(terms)) if terms[i] != terms[i - 1])]
            signs = directions(batch.column(2).to_numpy().view(np.uint64), size)
            sums = np.add.reduceat(signs * batch.column(3).to_numpy()[:, None], starts, axis=0)
            for at, vector in zip(starts, sums):
                if held and held[0] == terms[at]:
                    held = (*held[:2], held[2] + vector)
                    continue
                if held:
                    yield finished(*held)
                held = (terms[at], totals[at], vector)
        if held:
            yield finished(*held)

    # By both columns: rows already placed by word alone would stay where they are, and
    # those of two joined tables may then lie apart.
    placed = rows.repartition("term", "total").sortWithinPartitions("term")
    return placed.mapInArrow(run, "term string, total long, vector array<long>")


def mean_vectors(docs: DataFrame, vectors: DataFrame, key: Sequence[str], size: int, terms_col: str = "ngrams") -> DataFrame:
    """``key..., vector``: the mean of the vectors of each row's words, repeats counted.

    The vectors of the ``COMMON_WORDS`` most used words go to every task and are added
    up inside each row. Only the other words are joined, so few vectors are shuffled.
    Rows without words get zeros.
    """
    common = vectors.orderBy(F.desc("total"), "term").limit(COMMON_WORDS).select("term", "vector").collect()
    known = pa.array([r["term"] for r in common], pa.string())
    matrix = np.array([r["vector"] for r in common], np.int32).reshape(-1, size)
    sent = docs.sparkSession.sparkContext.broadcast((known, matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, matrix = sent.value
        for batch in batches:
            terms = batch.column(len(key))
            place = pc.index_in(terms.flatten(), value_set=known)
            here = place.is_valid().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            sums = np.zeros((len(terms), size), np.int64)
            found, owner = place.drop_null().to_numpy(), row[here]
            for at in range(0, len(found), WORDS_AT_ONCE):
                own = owner[at : at + WORDS_AT_ONCE]
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                sums[own[starts]] += np.add.reduceat(matrix[found[at : at + WORDS_AT_ONCE]], starts, axis=0, dtype=np.int64)
            rest = np.append(0, np.cumsum(np.bincount(row[~here], minlength=len(terms))))
            others = pa.ListArray.from_arrays(pa.array(rest, pa.int32()), terms.flatten().filter(pa.array(~here)))
            offsets = pa.array(np.arange(len(terms) + 1) * size, pa.int32())
            held = pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))
            yield pa.record_batch([*batch.columns[: len(key)], pa.array(np.bincount(row, minlength=len(terms))), held, others], [*key, "words", "sums", "others"])

    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in key)
    rows = docs.select(*key, F.coalesce(terms_col, F.array()).alias(terms_col))
    rows = reliable(rows.mapInArrow(run, f"{types}, words long, sums array<long>, others array<string>"))
    rare = rows.select(*key, F.explode("others").alias("term")).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    added = rare.join(vectors.select("term", "vector"), "term").groupBy(*key).agg(
        F.array(*[F.sum(F.col("n") * F.get("vector", F.lit(i))) for i in range(size)]).alias("added")
    )
    total = F.when(F.col("added").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "added", lambda a, b: a + b))
    mean = F.transform(total, lambda x: F.when(F.col("words") > 0, x / (F.col("words") * UNIT)).otherwise(0.0))
    return rows.join(added, list(key), "left").select(*key, mean.alias("vector"))
