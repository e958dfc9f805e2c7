"""Short codes for vectors: each part of a vector becomes the nearest entry of a codebook.

The codebooks are learned by Lloyd's algorithm over all vectors, in integers. A
vector keeps its codes and their exact distances from one round to the next. Where
a part's entry has not moved, its distance still holds, and only entries that have
moved can be nearer; all other parts are compared with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import settle

#: Components after scaling stay below this, so that squared distances are exact.
LARGEST = 1 << 28
STATE = "vec_id {0}, label {1}, vector array<int>, code binary, distance array<long>"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``parts`` to each of ``entries``."""
    total = np.zeros((len(parts), len(entries)), np.int64)
    for x, e in zip(parts.T, entries.T):
        difference = x[:, None] - e[None, :]
        total += difference * difference
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and distance of each part, compared with every entry; ties to the lower index."""
    code = np.empty((len(vectors), len(books)), np.uint8)
    distance = np.empty(code.shape, np.int64)
    for p, entries in enumerate(books):
        apart = distances(vectors[:, p], entries)
        code[:, p] = apart.argmin(axis=1)
        distance[:, p] = apart.min(axis=1)
    return code, distance


def refreshed(
    vectors: np.ndarray, code: np.ndarray, distance: np.ndarray, before: np.ndarray, books: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """:func:`nearest` after the codebooks changed from ``before`` to ``books``.

    ``code`` and ``distance`` are those under ``before``.
    """
    code, distance = code.copy(), distance.copy()
    for p, entries in enumerate(books):
        moved = (entries != before[p]).any(axis=1)
        again = moved[code[:, p]]
        if again.any():
            apart = distances(vectors[again, p], entries)
            code[again, p] = apart.argmin(axis=1)
            distance[again, p] = apart.min(axis=1)
        rest, active = np.flatnonzero(~again), np.flatnonzero(moved)
        if len(rest) and len(active):
            apart = distances(vectors[rest, p], entries[active])
            best, least = active[apart.argmin(axis=1)], apart.min(axis=1)
            held = distance[rest, p]
            better = (least < held) | ((least == held) & (best < code[rest, p]))
            code[rest[better], p] = best[better]
            distance[rest[better], p] = least[better]
    return code, distance


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: vectors of finite components, scaled and rounded down."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floors = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    kept = embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", "label", floors.alias("vector"))
    checked = F.when(fits, F.col("vector").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a component reaches {LARGEST // scale}"))
    )
    return kept.select("vec_id", "label", checked.alias("vector"))


def matrix(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a list column, each cut into ``parts`` equal parts."""
    n = len(column)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    size = len(flat) // max(n, 1)
    if size % parts or (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    return flat.reshape(n, parts, size // parts)


def first_books(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the ``entries`` vectors with the least ids."""
    rows = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    column = pa.array([r["vector"] for r in rows], pa.list_(pa.int32()))
    return matrix(column, parts).transpose(1, 0, 2)


def assigned(vectors: DataFrame, books: np.ndarray, before: np.ndarray | None = None) -> DataFrame:
    """``vectors`` with ``code`` and ``distance`` under ``books``.

    With ``before``, ``vectors`` carries the codes and distances under those books.
    """
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(2), parts)
            if before is None:
                code, distance = nearest(x, books)
            else:
                code = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, parts)
                distance = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(-1, parts)
                code, distance = refreshed(x, code, distance, before, books)
            offsets = pa.array(np.arange(len(x) + 1) * parts, pa.int32())
            yield pa.record_batch(
                [
                    *batch.columns[:3],
                    pa.array([row.tobytes() for row in code], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(distance.ravel())),
                ],
                ["vec_id", "label", "vector", "code", "distance"],
            )

    types = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return vectors.mapInArrow(run, STATE.format(*types))


def moved_books(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(0), parts)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            slot = (code + np.arange(parts) * entries).ravel()
            counts += np.bincount(slot, minlength=len(counts))
            np.add.at(sums, slot, x.reshape(-1, size))
        used = np.flatnonzero(counts)
        held = pa.ListArray.from_arrays(
            pa.array(np.arange(len(used) + 1) * size, pa.int32()), pa.array(sums[used].ravel())
        )
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), held], ["slot", "n", "sums"])

    found = coded.select("vector", "code").mapInArrow(run, "slot long, n long, sums array<long>")
    totals = found.groupBy("slot").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(size)])
    moved = books.reshape(-1, size).copy()
    for slot, n, *total in totals.collect():
        moved[slot] = [s // n for s in total]
    return moved.reshape(books.shape)


def compressed(
    embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, vector, code, distance`` of every usable vector, and the codebooks.

    Vectors that are null or hold null or non-finite components are left out.
    Components are multiplied by ``scale`` and rounded down. The codebooks start as
    the parts of the ``entries`` (at most 256) vectors with the least ``vec_id``;
    fewer vectors make shorter codebooks. ``code`` has one byte a part,
    ``distance`` its squared distance. Repeated rows each give a row. Vectors of
    different lengths, or of one that ``parts`` does not divide, are an error.
    Only the codebooks and their sums reach the driver.
    """
    vectors = settle(whole_vectors(embeddings, scale), "vectors")
    books, before, coded = first_books(vectors, parts, entries), None, vectors
    if not books.size:
        types = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
        return vectors.sparkSession.createDataFrame([], STATE.format(*types)), books
    for _ in range(rounds):
        coded = settle(assigned(coded, books, before), "vector-codes")
        before, books = books, moved_books(coded, books)
    return settle(assigned(coded, books, before), "vector-codes"), books


def code_report(embeddings: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of :func:`compressed`.

    ``code`` is written in hexadecimal, ``error`` sums the squared distances of a
    vector, ``label_error`` those of all vectors with its label (nulls together).
    """
    coded, books = compressed(embeddings)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda total, d: total + d)
    rows = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(settle(labels, "label-errors"), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
