"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``2 r`` bits of each other have a value between them
that is within ``r`` bits of both. So every fingerprint emits all values within
``r`` bits of itself, and those that emit the same value are linked.

Values are not shuffled one by one. The 64 bits are dealt to ``k`` groups, and
the parities of the groups name the block of a value. A fingerprint's values
lie in few blocks, so it is sent once to each and emits the values there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import fresh, settle
from reviewsense.llm.components import connected_components, local_roots

#: Values that one task sorts at a time.
VALUES_AT_ONCE = 1 << 22


def fingerprint(text: bytes, width: int = 4) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if over half the
    shingles' XXH64 (seed 42) have it. A to Z count as lower case; a text of
    fewer than ``width`` words is one shingle; without words it is 0."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    width = min(width, len(tokens))
    starts = np.concatenate([[0], ends[: len(ends) - width]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id, fp`` of every document; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", width) for t in texts], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def flips(k: int, radius: int) -> dict[int, np.ndarray]:
    """Flips of up to ``radius`` bits, by the change they make to the block."""
    found: dict[int, list[int]] = {}
    for n in range(radius + 1):
        for bits in combinations(range(64), n):
            change = flip = 0
            for b in bits:
                change ^= 1 << (b % k)
                flip |= 1 << b
            found.setdefault(change, []).append(flip)
    return {c: np.array(f, dtype=np.uint64) for c, f in found.items()}


def block_of(fps: np.ndarray, k: int) -> np.ndarray:
    """The parities of the ``k`` bit groups of each fingerprint."""
    out = np.zeros(len(fps), np.int64)
    for g in range(k):
        mask = np.uint64(sum(1 << b for b in range(g, 64, k)))
        out |= (np.bitwise_count(fps & mask) & 1).astype(np.int64) << g
    return out


def linked_in_block(fps: np.ndarray, block: int, k: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints that emit equal values in ``block``.

    Each fingerprint of a set of linked ones is tied to the least of them. The
    values are emitted in slices by their own bits, so memory stays bounded
    however many fingerprints lie close together.
    """
    made = flips(k, radius)
    change = block_of(fps, k) ^ block
    total = sum(int((change == c).sum()) * len(f) for c, f in made.items())
    slices = 1 << max(0, math.ceil(math.log2(max(1, total) / VALUES_AT_ONCE)))
    spread = np.uint64(0x9E3779B97F4A7C15)
    a, b = [], []
    for part in range(slices):
        values, owners = [], []
        for c, f in made.items():
            own = np.flatnonzero(change == c)
            step = max(1, VALUES_AT_ONCE // len(f))
            for at in range(0, len(own), step):
                some = own[at : at + step]
                v = (fps[some, None] ^ f[None, :]).ravel()
                o = np.repeat(some, len(f))
                if slices > 1:
                    mine = (v * spread) >> np.uint64(64 - int(math.log2(slices))) == part
                    v, o = v[mine], o[mine]
                values.append(v)
                owners.append(o)
        if not values:
            continue
        v, o = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(v)
        v, o = v[order], o[order]
        same = np.flatnonzero(v[1:] == v[:-1])
        pairs = np.unique(np.stack([o[same], o[same + 1]], axis=1), axis=0)
        close = np.bitwise_count(fps[pairs[:, 0]] ^ fps[pairs[:, 1]]) <= 2 * radius
        a.append(pairs[close, 0])
        b.append(pairs[close, 1])
    if not a:
        return fps[:0], fps[:0]
    root = local_roots(len(fps), np.concatenate(a), np.concatenate(b))
    tied = np.flatnonzero(root != np.arange(len(fps)))
    return fps[tied], fps[root[tied]]


def fingerprint_links(distinct: DataFrame, n: int, distance: int = 4) -> DataFrame:
    """``a, b``: links that join all of ``n`` distinct ``fp`` within ``distance`` bits."""
    radius = distance // 2
    per_fp = sum(math.comb(64, r) for r in range(radius + 1))
    k = min(40, max(4, math.ceil(math.log2(max(1, n) * per_fp / VALUES_AT_ONCE))))
    changes = sorted(flips(k, radius))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            own = block_of(fps.view(np.uint64), k)
            for at in range(0, len(fps), 1 << 14):
                blocks = own[at : at + (1 << 14), None] ^ np.array(changes)[None, :]
                yield pa.record_batch(
                    [pa.array(blocks.ravel()), pa.array(np.repeat(fps[at : at + (1 << 14)], len(changes)))], ["block", "fp"]
                )

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        fps = np.sort(group["fp"].to_numpy()).view(np.uint64)
        a, b = linked_in_block(fps, int(key[0]), k, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = distinct.select("fp").mapInArrow(send, "block long, fp long")
    return sent.groupBy("block").applyInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` (an even number
    of) bits are linked; ``component_id`` is the least ``doc_id`` that links
    reach, the document's own included. ``fingerprint`` has 16 hex digits.
    Documents without words share fingerprint 0. Null ids take part but are
    never the least. Every input row gives one row.
    """
    prints = settle(fingerprints(docs, width), "simhash-fingerprints")
    held = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    links = settle(fingerprint_links(held, held.count(), distance), "simhash-links")
    roots = connected_components(links)
    rooted = held.join(roots, held["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = settle(rooted.join(least, "root").select(F.col("fp").alias("of_fp"), "component_id"), "simhash-components")
    return prints.join(named, F.col("fp") == F.col("of_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: its least id.

    Rows without an id stay only where their whole group has none.
    """
    found = near_duplicates(docs, width, distance)
    rest = settle(
        found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct(), "simhash-repeats"
    )
    repeat = fresh(docs, "repeat_id")
    return docs.join(rest.withColumnRenamed("doc_id", repeat), docs["doc_id"].eqNullSafe(F.col(repeat)), "left_anti")
