"""Identify the language of texts from all evidence that comes with them.

The text gives a likelihood per language. The language that the markup
declares is weighed by how often such declarations agree with texts. The host
gives a prior: shares of languages among its texts, smoothed towards those of
its address suffix, and these towards the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import fresh, let, settle
from reviewsense.llm.token_files import grouped

#: Hash buckets of the three-byte sequences that tell languages apart.
BUCKETS = 1 << 14
#: Sequences overlap and repeat, so a text counts as this many at most.
INDEPENDENT = 100


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each three-byte sequence of the lower-case texts, and how many
    each text has. White space is one blank; digits and signs do not count."""
    coded = [f"  {t.lower()}".encode() for t in texts]
    flat = np.frombuffer(b"".join(coded), np.uint8)
    letter = ((flat >= 97) & (flat <= 122)) | (flat >= 128)
    kept = np.where(letter, flat, 32).astype(np.uint32)
    mixed = (kept[:-2] << 16 | kept[1:-1] << 8 | kept[2:]) * np.uint32(2654435761) >> np.uint32(32 - 14)
    owner = np.repeat(np.arange(len(coded)), [len(c) for c in coded])
    use = (owner[2:] == owner[:-2]) & (letter[:-2] | letter[1:-1] | letter[2:])
    return mixed[use], np.bincount(owner[2:][use], minlength=len(coded))


def train(texts: DataFrame, per_language: int) -> tuple[list[str], np.ndarray]:
    """Names of all declared languages and their log-shares of each bucket, from
    about ``per_language`` texts of each, chosen by hash."""
    known = texts.where("declared is not null and text is not null")
    sizes = sorted(tuple(r) for r in known.groupBy("declared").count().collect())
    names = [name for name, _ in sizes]
    rows = [(name, i, min(1.0, per_language / count)) for i, (name, count) in enumerate(sizes)]
    shares = texts.sparkSession.createDataFrame(rows, "declared string, number long, share double")
    chosen = known.join(F.broadcast(shares), "declared").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("number", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in grouped(batch):
                found, n = sequences(some.column(1).to_pylist())
                used, times = np.unique(np.repeat(some.column(0).to_numpy(), n) * BUCKETS + found, return_counts=True)
                yield pa.record_batch([pa.array(used), pa.array(times)], ["cell", "n"])

    counts = np.full(len(names) * BUCKETS, 0.5)
    for r in chosen.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["cell"]] += r["n"]
    counts = counts.reshape(-1, BUCKETS)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32) if names else counts


def text_shares(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """``key``, ``declared``, ``host`` and ``likely``: the share of each language
    that the text alone gives; ``read`` is false for texts without letters."""
    types = {f.name: f.dataType.simpleString() for f in texts.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in grouped(batch):
                found, n = sequences([t or "" for t in some.column(1).to_pylist()])
                ends = np.cumsum(n)
                sums = np.zeros((len(n), len(table)))
                full = np.flatnonzero(n)
                if len(full):
                    sums[full] = np.stack([np.add.reduceat(row[found], (ends - n)[full], dtype=np.float64) for row in table], axis=1)
                sums *= (np.minimum(n, INDEPENDENT) / np.maximum(n, 1))[:, None]
                shares = np.exp(sums - sums.max(axis=1, keepdims=True))
                shares /= shares.sum(axis=1, keepdims=True)
                likely = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, len(table), dtype=np.int32), shares.ravel())
                yield pa.record_batch([some.column(0), some.column(2), some.column(3), likely, pa.array(n > 0)], ["key", "declared", "host", "likely", "read"])

    return texts.select("key", "text", "declared", "host").mapInArrow(
        run, f"key {types['key']}, declared string, host string, likely array<double>, read boolean"
    )


def _sums(shares: Column, n: int) -> Column:
    """The sum of each of the ``n`` places of an array over the rows of a group."""
    return F.array(*[F.sum(shares[i]) for i in range(n)])


def _smoothed(sums: Column, parent: Column, weight: float) -> Column:
    total = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.zip_with(sums, parent, lambda x, p: (x + weight * p) / (t + weight)))


def identify(
    texts: DataFrame,
    per_language: int = 3000,
    weight: float = 20.0,
    least: float = 0.5,
) -> DataFrame:
    """The language of each row of ``texts`` (``key, text, declared, host``).

    The text model is fitted on about ``per_language`` texts of every language
    that is declared. ``weight`` is how many texts a parent's shares count for
    in host priors. Returns ``key, lang, confidence,
    kept``: ``kept`` is false for texts without letters and for those whose best
    language has a probability below ``least``. Null texts count as empty; null
    hosts and declarations say nothing of their own. If no row declares a
    language, ``lang`` is null and nothing is kept. Each row gives one row.
    """
    texts = texts.withColumn("declared", F.lower(F.regexp_extract("declared", "^[A-Za-z]{2,8}", 0)))
    texts = texts.withColumn("declared", F.when(F.col("declared") != "", F.col("declared")))
    names, table = train(texts, per_language)
    if not names:
        return texts.select("key", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    n = len(names)
    scored = settle(text_shares(texts, table), "language-texts")
    suffix = F.regexp_extract("host", r"\.([A-Za-z]+)$", 1)

    told = F.when(F.col("read"), F.col("likely")).otherwise(F.array_repeat(F.lit(0.0), n))
    hosts = settle(scored.groupBy(F.col("host").alias("of_host"), suffix.alias("suffix")).agg(_sums(told, n).alias("sums")), "language-hosts")
    whole = [x or 0.0 for x in hosts.agg(_sums(F.col("sums"), n)).first()[0]]
    shares = F.lit([(x + 1.0) / (sum(whole) + n) for x in whole])
    suffixes = hosts.groupBy(F.col("suffix").alias("of_suffix")).agg(_sums(F.col("sums"), n).alias("above"))
    suffixes = suffixes.select("of_suffix", _smoothed(F.col("above"), shares, weight).alias("above"))
    priors = settle(
        hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of_suffix"))).select(
            "of_host", _smoothed(F.col("sums"), F.col("above"), weight).alias("prior")
        ),
        "language-priors",
    )
    # How often texts of each language declare what this row declares.
    said = scored.groupBy(F.col("declared").alias("of_declared")).agg(_sums(told, n).alias("said"))
    said = settle(said.select("of_declared", F.zip_with("said", F.lit([x + n + 1.0 for x in whole]), lambda x, t: (x + 1.0) / t).alias("said")), "language-declared")
    seen = F.zip_with("likely", "prior", lambda x, p: F.greatest(x, F.lit(1e-30)) * p)
    weighed = (
        scored.join(priors, F.col("host").eqNullSafe(F.col("of_host")))
        .join(said, F.col("declared").eqNullSafe(F.col("of_declared")))
        .withColumn("joint", F.zip_with(seen, "said", lambda x, s: x * s))
    )
    best = F.array_max("joint")
    confidence = best / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)
    name = F.element_at(F.array(*map(F.lit, names)), F.array_position("joint", best).cast("int"))
    return weighed.select("key", name.alias("lang"), confidence.alias("confidence"), (F.col("read") & (confidence >= least)).alias("kept"))


def document_texts(docs: DataFrame) -> DataFrame:
    """Plain documents as evidence: ``lang`` is declared, ``source`` is the host."""
    return docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: visible text, ``lang`` of the markup, host of the address."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").alias("key"),
        visible.alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1)).alias("host"),
    )


def identified_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told.

    Rows that share a ``doc_id`` go together if one of them is rejected.
    """
    rejected = settle(identify(document_texts(docs)).where(~F.col("kept")).select("key").distinct(), "language-rejected")
    key = fresh(docs, "rejected_id")
    return docs.join(rejected.withColumnRenamed("key", key), docs["doc_id"].eqNullSafe(F.col(key)), "left_anti")
