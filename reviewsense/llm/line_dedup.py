"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are sets of lower-case words; two match at a Jaccard similarity of
``least`` or more. Words are ordered by rarity, and two matching lines must
share one of the few rarest words of each (the prefix). Lines that share one
are paired if their lengths, the word's positions and 128 parities of
their words allow a match; the pairs left are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import fresh, settle
from reviewsense.llm.token_files import grouped

#: Counters of word hashes that tell rare words from frequent ones.
COUNTERS = 1 << 16
#: Lines that share a word of their prefixes before a few of them lead.
CROWD = 1024
#: Lines of such a word that the others are first compared with.
LEADERS = 16


#: Base of the word hashes and its inverse, modulo 2^64.
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: Words that are hashed at a time.
WORDS_AT_ONCE = 1 << 14


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)), dtype=np.uint64)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word ``raw[start:end]``, from running sums over the bytes."""
    found = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        a, b = starts[at : at + WORDS_AT_ONCE], ends[at : at + WORDS_AT_ONCE]
        part = raw[a[0] : b[-1]].astype(np.uint64) + np.uint64(1)
        longest = 1 << max(18, len(part).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(part * powers(BASE, longest)[: len(part)]))
        found[at : at + WORDS_AT_ONCE] = (sums[b - a[0]] - sums[a - a[0]]) * powers(INVERSE, longest)[a - a[0]]
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    found = (found ^ found >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return found ^ found >> np.uint64(32)


def read_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number and word count of each line that has words; hashes of all words.

    Words are parted by ASCII white space.
    """
    lower = [(t or "").lower().encode() for t in texts.to_pylist()]
    raw = np.frombuffer(b"\n".join([*lower, b""]), np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13))])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    line_ends = np.flatnonzero(raw == 10)
    size = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    last = np.searchsorted(line_ends, np.cumsum([len(t) + 1 for t in lower]) - 1)
    lines = np.diff(last, prepend=-1)
    owner = np.repeat(np.arange(len(lower)), lines)
    number = np.arange(len(line_ends)) - np.repeat(last - lines + 1, lines)
    held = size > 0
    return owner[held], number[held].astype(np.int32), size[held], word_hashes(raw, starts, ends)


def rarity(docs: DataFrame) -> np.ndarray:
    """Place of each counter, from the least used to the most, over all lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for some in grouped(batch):
                counts += np.bincount((read_lines(some.column(1))[3] >> np.uint64(48)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    counts = np.zeros(COUNTERS, np.int64)
    counted = docs.select("doc_id", "text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n"))
    for counter, n in counted.collect():
        counts[counter] = n
    place = np.empty(COUNTERS, np.uint64)
    place[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return place


def line_sets(docs: DataFrame, place: np.ndarray | None = None) -> DataFrame:
    """Each line with words: ``doc_id, line, id`` and, given ``place``,
    ``n, bits, more_bits, words``.

    ``id`` depends on the line's words only. ``words`` are the ``n`` different
    words, rarest first. Each of them flips one of 128 bits, so the bits in
    which two lines differ are never more than the words that only one has.
    """

    def sets(size: np.ndarray, flat: np.ndarray) -> list[pa.Array]:
        own = flat >> np.uint64(32)
        line = np.repeat(np.arange(len(size), dtype=np.uint64), size)
        keys = np.sort(line << np.uint64(48) | place[own >> np.uint64(16)] << np.uint64(32) | own)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        line, word = keys >> np.uint64(48), keys & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        flip, second = np.uint64(1) << (word & np.uint64(63)), word & np.uint64(64) > 0
        bits = [np.bitwise_xor.reduceat(np.where(half, flip, np.uint64(0)), starts).view(np.int64) for half in (~second, second)]
        offsets = np.append(starts, len(word)).astype(np.int32)
        words = pa.ListArray.from_arrays(offsets, pa.array(word.astype(np.uint32).view(np.int32)))
        return [pa.array(np.diff(offsets)), *map(pa.array, bits), words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in grouped(batch):
                owner, number, size, flat = read_lines(some.column(1))
                ends = np.cumsum(size)
                for at in range(0, len(size), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    own = flat[ends[at] - size[at] : ends[part][-1]]
                    ids = np.add.reduceat(own, ends[part] - size[part] - (ends[at] - size[at]))
                    columns = [some.column(0).take(pa.array(owner[part])), pa.array(number[part]), pa.array(ids.view(np.int64))]
                    if place is not None:
                        columns += sets(size[part], own)
                    yield pa.record_batch(columns, ["doc_id", "line", "id", "n", "bits", "more_bits", "words"][: len(columns)])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    more = "" if place is None else ", n int, bits long, more_bits long, words array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, line int, id long{more}")


def _needed(n: Column, m: Column, least: float) -> Column:
    """Words that sets of ``n`` and ``m`` words must share to match."""
    return F.ceil((n + m) * (least / (1 + least)) - 1e-9)


def _may_match(least: float) -> Column:
    """Whether lines ``x`` and ``y`` may match, by the first word that they share."""
    n, m = F.col("x.n"), F.col("y.n")
    needed = _needed(n, m, least)

    def differing(bits: str) -> Column:
        return F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}")))

    return (
        (F.least(n, m) >= F.greatest(n, m) * least - 1e-9)
        & (F.least(n - F.col("x.at"), m - F.col("y.at")) >= needed)
        & (differing("bits") + differing("more_bits") <= n + m - 2 * needed)
    )


def _matched(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``id`` of the later lines of ``pairs`` that do match."""
    pairs = settle(pairs.distinct(), "line-pairs")
    x = sets.select(F.col("id").alias("later"), F.col("words").alias("x"))
    y = sets.select(F.col("id").alias("earlier"), F.col("words").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    both = pairs.join(x, "later").join(y, "earlier")
    return both.where(shared >= _needed(F.size("x"), F.size("y"), least)).select(F.col("later").alias("id")).distinct()


def repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, n_lines, n_removed, removed`` of every document.

    ``removed`` numbers (from 0) the lines that match an earlier line, by
    ``doc_id`` and then place in the text; null ids come first. Lines without
    words stay and are not counted. Null texts are empty. Rows that share a
    ``doc_id`` make one row.
    """
    sets = settle(
        line_sets(docs, rarity(docs)).groupBy("id").agg(
            F.min(F.struct("doc_id", "line")).alias("first"), *[F.first(c).alias(c) for c in ("n", "bits", "more_bits", "words")]
        ),
        "line-sets",
    )
    prefix = F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.posexplode(F.slice("words", F.lit(1), prefix)).alias("at", "word")).drop("words")

    def pairs(x: DataFrame, y: DataFrame, condition: Column) -> DataFrame:
        joined = x.alias("x").join(y.alias("y"), (F.col("x.word") == F.col("y.word")) & condition & _may_match(least))
        later = F.col("x.first") > F.col("y.first")
        x_id, y_id = F.col("x.id"), F.col("y.id")
        return joined.select(F.when(later, x_id).otherwise(y_id).alias("later"), F.when(later, y_id).otherwise(x_id).alias("earlier"))

    # Words that very many lines share are signs of a large group of near copies.
    # Their lines are dealt to LEADERS parts, and the first of each part leads.
    # Most lines match a leader; only the others are compared with all.
    shared = sets.select(F.explode(F.slice("words", F.lit(1), prefix)).alias("word")).groupBy("word").count()
    crowded = settle(shared.where(F.col("count") >= CROWD).select("word"), "line-words")
    held = keyed(sets).join(crowded, "word")
    leaders = held.groupBy("word", F.pmod("id", F.lit(LEADERS)).alias("part")).agg(F.min(F.struct("first", "id", "n", "bits", "more_bits", "at")).alias("lead"))
    leaders = leaders.select("word", "lead.*")
    near = settle(_matched(pairs(held, leaders, F.col("x.first") > F.col("y.first")), sets, least), "line-matches")
    judged = sets.join(near.withColumn("near", F.lit(True)), "id", "left").withColumn("open", F.col("near").isNull()).drop("near")
    longer = F.struct("x.n", "x.id") > F.struct("y.n", "y.id")
    undecided = F.when(F.col("x.first") > F.col("y.first"), F.col("x.open")).otherwise(F.col("y.open"))
    # Both sides are the same rows, so they are shuffled once.
    others = _matched(pairs(keyed(judged), keyed(judged), longer & undecided), sets, least)
    gone = settle(near.unionByName(others), "line-matches")
    known = settle(
        sets.select("id", "first").join(gone.withColumn("near", F.lit(True)), "id", "left").select(
            F.col("id").alias("of_id"), "first", F.coalesce("near", F.lit(False)).alias("near")
        ),
        "line-firsts",
    )
    judged = line_sets(docs).join(known, F.col("id") == F.col("of_id"))
    later = F.col("near") | ~F.struct("doc_id", "line").eqNullSafe(F.col("first"))
    counted = judged.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_set(F.when(later, F.col("line")))).alias("removed")
    )
    counted = counted.withColumnRenamed("doc_id", "of_doc")
    return docs.select("doc_id").distinct().join(counted, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def without_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; other columns stay."""
    found = settle(repeated_lines(docs, least).where("n_removed > 0").select("doc_id", "removed"), "line-removed")
    key, cut = fresh(docs, "cut_id"), fresh(docs, "cut_lines")
    joined = docs.join(found.toDF(key, cut), docs["doc_id"].eqNullSafe(F.col(key)), "left")
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains(F.col(cut), i)), "\n")
    text = F.when(F.col(cut).isNull(), docs["text"]).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
