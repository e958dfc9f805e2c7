"""Phrases whose words occur together more often than by chance.

Texts are parsed into chunks that begin wherever the words there meet a condition,
so passages that repeat give the same chunks. Neighbouring chunks share the few
words that a phrase could span, and each phrase belongs to the chunk that its first
word belongs to. The different chunks and how often each occurs form a dictionary;
phrases are counted in it, once per chunk, times the chunk's frequency.

A phrase is frequent only if all shorter phrases in it are. So words are counted
first, then pairs of frequent words, then triples of frequent pairs; longer phrases
must consist of frequent triples. What is frequent is looked up in bitmaps of fixed
size, which may let some rare phrases pass but stop no frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsense.llm import bitmaps
from reviewsense.llm.common import settle
from reviewsense.llm.line_dedup import word_hashes
from reviewsense.llm.minhash import mixed
from reviewsense.llm.token_files import grouped

#: Bytes that end a piece of text; no phrase reaches over them: . , ; : ! ? and line breaks.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: One of this many places begins a chunk.
CHUNK_WORDS = 16
#: Counts that a task gathers before it adds up those of equal phrases.
COUNTS_AT_ONCE = 1 << 22
#: Parts that each language's phrases are ranked in first.
RANK_PARTS = 64


def rolled(word: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last ones wrap around."""
    found = np.zeros(len(word), np.uint64)
    for j in range(n):
        found = found * np.uint64(0x9E3779B97F4A7C15) + np.roll(word, -j)
    return mixed(found ^ np.uint64(n))


def slices(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts ``raw[start:end]``."""
    size = ends - starts
    offsets = np.append(0, np.cumsum(size))
    data = raw[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)]
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def chunks(texts: pa.Array, longest: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Of all texts' chunks: the text's number, the chunk's words with single blanks
    between, and how many of them begin a phrase of the chunk's own."""
    held = [(t.as_py() or b"").lower() for t in texts]
    raw = np.frombuffer(b"\n".join([*held, b""]), np.uint8)
    breaks = np.isin(raw, np.frombuffer(BREAKS, np.uint8))
    inside = np.concatenate([[False], ~breaks & (raw != 32) & (raw != 9)])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, pa.array([], pa.string()), starts
    piece = np.cumsum(breaks)[starts]
    new = np.append(True, piece[1:] != piece[:-1])
    piece_end = np.append(np.flatnonzero(new)[1:], len(starts))[np.cumsum(new) - 1]
    shared = longest - 1
    word = np.arange(len(starts))
    trigger = (rolled(word_hashes(raw, starts, ends), shared) % np.uint64(CHUNK_WORDS) == 0) & (word + shared <= piece_end)
    first = np.flatnonzero(new | trigger)
    following = np.append(first[1:], len(starts))
    own = following - first
    last = np.where(following < piece_end[first], following + shared, following)
    # each word and the one character after it, so that chunks have single blanks
    size = ends - starts + 1
    place = np.append(0, np.cumsum(size))
    spaced = raw[np.arange(place[-1]) + np.repeat(starts - place[:-1], size)]
    spaced[place[1:] - 1] = 32
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in held]), starts[first], "right")
    return text, slices(spaced, place[first], place[last] - 1), own


def chunk_dictionary(docs: DataFrame, longest: int) -> DataFrame:
    """``lang, chunk, own, n``: each different chunk and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in grouped(batch):
                text, chunk, own = chunks(some.column(1).cast(pa.binary()), longest)
                table = pa.table([some.column(0).take(pa.array(text)), chunk, pa.array(own, pa.int64())], ["lang", "chunk", "own"])
                counted = table.group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")])
                yield from counted.select(["lang", "chunk", "own", "count_all"]).rename_columns(["lang", "chunk", "own", "n"]).to_batches()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = rows.mapInArrow(run, "lang string, chunk string, own long, n long")
    return found.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))


class Chunks:
    """The words of a batch of the dictionary, with hashes that differ by language."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        self.raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        self.ends = np.flatnonzero(self.raw == 32)
        self.starts = np.append(0, self.ends[:-1] + 1)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        last = np.searchsorted(self.ends, text_ends - 1) + 1
        size = np.diff(last, prepend=0)
        self.row = np.repeat(np.arange(len(texts)), size)
        self.until = np.repeat(last, size)
        own = batch.column(2).to_numpy(zero_copy_only=False)
        self.owned = np.arange(len(self.row)) < np.repeat(last - size + own, size)
        self.n = batch.column(3).to_numpy(zero_copy_only=False)
        lang = {x: xxhash.xxh64_intdigest(x.encode()) for x in set(batch.column(0).to_pylist())}
        salt = np.array([lang[x] for x in batch.column(0).to_pylist()], np.uint64)
        self.word = mixed(word_hashes(self.raw, self.starts, self.ends) ^ salt[self.row])

    def phrases(self, n: int, parts: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word and hash of each phrase of ``n`` words in which
        all phrases of ``parts`` words are ``frequent``."""
        held = self.owned & (np.arange(len(self.word)) + n <= self.until)
        if frequent is not None:
            known = bitmaps.holds(frequent, rolled(self.word, parts))
            for j in range(n - parts + 1):
                held &= np.roll(known, -j)
        return np.flatnonzero(held), rolled(self.word, n)[held]


def added(phrase: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different phrase with the sum of its counts."""
    found, place = np.unique(np.concatenate(phrase), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, place, np.concatenate(n))
    return found, total


def frequent_map(dictionary: DataFrame, n: int, shorter: np.ndarray | None, least: int) -> np.ndarray:
    """Bitmap of the phrases of ``n`` words that occur ``least`` times or more, among
    those in which all phrases of a word less are in the bitmap ``shorter``."""
    known = dictionary.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase, count, held = [], [], 0
        for batch in batches:
            words = Chunks(batch)
            at, found = words.phrases(n, n - 1, known.value)
            phrase.append(found)
            count.append(words.n[words.row[at]])
            held += len(at)
            if held > COUNTS_AT_ONCE:
                some, total = added(phrase, count)
                if len(some) > COUNTS_AT_ONCE // 2:
                    yield pa.record_batch([pa.array(some.view(np.int64)), pa.array(total)], ["phrase", "n"])
                    some, total = some[:0], total[:0]
                phrase, count, held = [some], [total], len(some)
        if phrase:
            some, total = added(phrase, count)
            yield pa.record_batch([pa.array(some.view(np.int64)), pa.array(total)], ["phrase", "n"])

    counted = dictionary.mapInArrow(run, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    return bitmaps.collected(counted.where(F.col("n") >= least).select("phrase"))


def totals(counts: pa.Table) -> pa.Table:
    """``counts`` with one row for each phrase."""
    added = counts.group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
    return added.select(["lang", "phrase", "words", "n_sum"]).rename_columns(["lang", "phrase", "words", "n"])


def frequent_phrases(dictionary: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, words, f``: every phrase of up to ``longest`` words that
    occurs ``least`` times or more in its language, and how often it does."""
    maps: list[np.ndarray | None] = [None]
    for n in range(1, min(3, longest) + 1):
        maps.append(frequent_map(dictionary, n, maps[-1], least))
    known = dictionary.sparkSession.sparkContext.broadcast(maps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Chunks(batch)
            for n in range(1, longest + 1):
                parts = min(n, 3)
                at, _ = words.phrases(n, parts, known.value[parts])
                text, row = slices(words.raw, words.starts[at], words.ends[at + n - 1]), words.row[at]
                columns = [batch.column(0).take(pa.array(row)), text, pa.array(np.full(len(at), n)), pa.array(words.n[row])]
                yield from totals(pa.table(columns, ["lang", "phrase", "words", "n"])).to_batches()

    counted = dictionary.mapInArrow(run, "lang string, phrase string, words long, n long")
    total = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f"))
    return total.where(F.col("f") >= least)


def scored(cuts: DataFrame) -> DataFrame:
    """``cuts`` with ``score``, floor(1000 a n / (l r)) in integers of any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, n, l, r = (batch.column(c).to_pylist() for c in ("a", "n", "l", "r"))
            score = [1000 * a * n // (l * r) for a, n, l, r in zip(a, n, l, r)]
            yield pa.record_batch([*batch.columns, pa.array(score, pa.int64())], [*batch.schema.names, "score"])

    return cuts.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cuts.schema) + ", score long")


def joined_words(phrase: Column, first: Column, n: Column) -> Column:
    """``n`` words of ``phrase`` from number ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts are split at ``.,;:!?`` and line breaks, words at blanks and tabs; A to Z
    count as lower case. A phrase has 2 to ``longest`` words and occurs ``a`` times,
    at least ``least``. It is cut in two where that explains it best: its parts occur
    ``l`` and ``r`` times among ``n`` words, and ``score`` is 1,000 times the ratio of
    ``a`` to what chance would give, rounded down. Phrases that only ever occur
    inside one longer phrase are left out. Ties go to the more frequent phrase, then
    to the first in byte order. Null texts are empty; a null ``lang`` is ``und``.
    Repeated rows count each time. A language without such phrases has no rows.
    """
    dictionary = settle(chunk_dictionary(docs, longest), "phrase-chunks")
    sizes = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    counted = settle(frequent_phrases(dictionary, longest, least), "phrases")
    phrases = counted.where("words > 1")
    words = F.col("words").cast("int")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        joined_words(F.col("phrase"), F.lit(1), F.col("k")).alias("first"),
        joined_words(F.col("phrase"), F.col("k") + 1, words - F.col("k")).alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        known = counted.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
        cuts = cuts.join(known, ["lang", part])
    cuts = scored(cuts.join(F.broadcast(sizes), "lang").select("lang", "phrase", "a", "k", "l", "r", "n"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").select("lang", "words", "phrase", "f", F.explode(F.sequence(F.lit(2), words - 1)).alias("m"))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), words - F.col("m") + 1)))
    inner = inner.select("lang", joined_words(F.col("phrase"), F.col("at"), F.col("m")).alias("phrase"), "f")
    covers = inner.groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    kept = best.join(covers, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    leading = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
