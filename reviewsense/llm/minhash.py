"""Near-duplicate documents by MinHash with one shifted permutation, then by their sets.

A document's set holds its different word shingles. A first permutation scatters
the shingles over ``UNIVERSE`` places; a second one ranks the places, and is
shifted by one place for each further coordinate. So the ranks of a shingle under
all coordinates are neighbours in one table, and a signature is the least of
these rows. Documents that agree in a band of coordinates are candidates.

Candidates form families, which links between each candidate and the least one of
its bucket hold together. Each family's whole sets are then compared, so that
only pairs of the wanted similarity count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense.llm import bitmaps
from reviewsense.llm.common import settle
from reviewsense.llm.components import connected_components
from reviewsense.llm.line_dedup import word_hashes
from reviewsense.llm.token_files import grouped

#: Places that the first permutation scatters shingles over.
UNIVERSE = 1 << 20
#: A pair of similarity 0.85 shares none of the bands once in 4 million times.
BANDS, ROWS = 32, 6
#: Shingles whose ranks are looked up at a time.
SHINGLES_AT_ONCE = 1 << 12
#: Text of a family that one task compares with itself or another such part.
FAMILY_BYTES = 4 << 20


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the ranks of each place under all shifts."""
    rng = np.random.default_rng(1)
    scatter, ranks = (rng.permutation(UNIVERSE).astype(np.int32) for _ in range(2))
    lanes = BANDS * ROWS
    return scatter, sliding_window_view(np.append(ranks, ranks[: lanes - 1]), lanes)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with all bits stirred, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text, ascending, and where each
    text's begin. A text of fewer than ``width`` words is one shingle."""
    held = [(t.as_py() or b"").lower() for t in texts]
    raw = np.frombuffer(b"\n".join([*held, b""]), np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13))])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    word = word_hashes(raw, edges[::2], edges[1::2]) if len(edges) else np.empty(0, np.uint64)
    last = np.searchsorted(edges[::2], np.cumsum([len(t) + 1 for t in held]))
    first = np.append(0, last[:-1])
    count = np.where(last > first, np.maximum(last - first - width + 1, 1), 0)
    text = np.repeat(np.arange(len(held)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    shingle = np.zeros(len(text), np.uint64)
    for j in range(width):
        there = at + j < last[text]
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15)
        shingle[there] += word[at[there] + j]
    shingle = mixed(shingle)
    for a, b in zip((np.cumsum(count) - count).tolist(), np.cumsum(count).tolist()):
        shingle[a:b].sort()
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1]))[: len(text)]
    return shingle[new], np.append(0, np.cumsum(np.bincount(text[new], minlength=len(held))))


def signatures(shingle: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least rank among the shingles from each start to the next, for each shift."""
    scatter, ranks = permutations()
    place = scatter[(shingle >> np.uint64(44)).astype(np.int64)]
    least = np.full((len(starts), ranks.shape[1]), UNIVERSE, np.int32)
    for at in range(0, len(place), SHINGLES_AT_ONCE):
        a = np.searchsorted(starts, at, "right") - 1
        b = np.searchsorted(starts, at + SHINGLES_AT_ONCE)
        rows = ranks[place[at : at + SHINGLES_AT_ONCE]]
        found = np.minimum.reduceat(rows, np.maximum(starts[a:b] - at, 0), axis=0)
        np.minimum(least[a:b], found, out=least[a:b])
    return least


def set_ids(shingle: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, the same for equal sets."""
    return mixed(np.add.reduceat(mixed(shingle ^ np.uint64(0x5851F42D4C957F2D)), starts)).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n, node, buckets``: size and id of each document's set, and a value
    for each band of its signature. Without words ``node`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, 1 + BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS)
        for batch in batches:
            for some in grouped(batch):
                shingle, starts = shingle_sets(some.column(1).cast(pa.binary()), width)
                n = np.diff(starts)
                full = n > 0
                node, bands = np.zeros(len(n), np.int64), np.zeros((0, BANDS), np.int64)
                if full.any():
                    node[full] = set_ids(shingle, starts[:-1][full])
                    least = signatures(shingle, starts[:-1][full]).astype(np.uint64)
                    bands = mixed((least.reshape(-1, BANDS, ROWS) * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
                offsets = pa.array(np.append(0, np.cumsum(full * BANDS)), pa.int32())
                buckets = pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))
                yield pa.record_batch(
                    [some.column(0), pa.array(n), pa.array(node, mask=~full), buckets], ["doc_id", "n", "node", "buckets"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, node long, buckets array<long>")


def similar_sets(shingle: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first of those that links of ``percent`` Jaccard similarity reach.

    Each set that is reached is compared with those not reached yet.
    """
    size = np.diff(starts)
    place, uses = np.unique(shingle, return_inverse=True, return_counts=True)[1:]
    root = np.arange(len(size))
    # a set with too many shingles of its own is like no other
    shared = np.add.reduceat(uses[place] > 1, starts[:-1], dtype=np.int64)
    left = np.flatnonzero(100 * shared >= percent * size)
    flat = place[np.repeat(100 * shared >= percent * size, size)]
    reached, held = [], np.zeros(len(uses), bool)
    while len(left):
        if reached:
            one = reached.pop()
            mine = place[starts[one] : starts[one + 1]]
            held[mine] = True
            both = np.add.reduceat(held[flat], np.cumsum(size[left]) - size[left], dtype=np.int64)
            held[mine] = False
            near = 100 * both >= percent * (size[one] + size[left] - both)
            root[left[near]] = root[one]
            reached += left[near].tolist()
        else:
            near = np.arange(len(left)) == 0
            reached.append(int(left[0]))
        if near.any():
            flat, left = flat[np.repeat(~near, size[left])], left[~near]
    return root


def candidate_families(sketched: DataFrame) -> DataFrame:
    """``node, family`` of each set that shares a bucket with another one."""
    held = sketched.where("node IS NOT NULL").select("node", "buckets").distinct()
    placed = settle(held.select("node", F.explode("buckets").alias("bucket")), "minhash-buckets")
    crowds = placed.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    links = placed.join(crowds.select("bucket", "least"), "bucket").select(F.col("node").alias("a"), F.col("least").alias("b"))
    roots = settle(connected_components(links), "minhash-families")
    return roots.select("node", F.col("root").alias("family")).unionByName(
        roots.select(F.col("root").alias("node"), F.col("root").alias("family")).distinct()
    )


def family_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links that join the similar sets of each family.

    ``members`` holds ``of_doc, family``. A family's text is dealt to parts of about
    ``FAMILY_BYTES``, and each two parts meet in one group of rows.
    """
    # most documents are in no family: their texts are passed over before the shuffle
    texts = bitmaps.among(docs.select("doc_id", "text"), F.xxhash64("doc_id"), members.select(F.xxhash64("of_doc")))
    texts = texts.join(members, F.col("doc_id").eqNullSafe(F.col("of_doc")))
    texts = settle(texts.select("family", F.xxhash64("doc_id").alias("deal"), F.octet_length("text").alias("bytes"), "text"), "minhash-texts")
    parts = texts.groupBy(F.col("family").alias("of")).agg(F.ceil(F.sum("bytes") / FAMILY_BYTES).cast("int").alias("parts"))
    dealt = texts.join(parts, F.col("family") == F.col("of")).withColumn("part", F.pmod("deal", "parts").cast("int"))
    others = F.when(F.col("parts") < 2, F.array("part")).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    )
    met = dealt.withColumn("other", F.explode(others))
    met = met.select("family", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "text")

    def compare(texts: list[pa.Array]) -> pa.RecordBatch:
        shingle, starts = shingle_sets(pa.concat_arrays(texts).cast(pa.binary()), width)
        node = set_ids(shingle, starts[:-1])
        root = similar_sets(shingle, starts, percent)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if held and keys[a] != key:
                    yield compare(held)
                    held = []
                key = keys[a]
                held.append(batch.column(3).slice(a, b - a))
        if held:
            yield compare(held)

    group = ("family", "one", "two")
    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when ``percent`` % of the different shingles that either
    has are in both. ``component_id`` is the least ``doc_id`` that links reach, the
    document's own included; ``kept`` marks it. Words are parted by ASCII white
    space, A to Z count as lower case. A document without words, or with a null
    text, has no shingles and is linked with none. Null ids take part but are never
    the least, and are kept only where their whole group has none. Every input row
    gives one row. Signatures make candidates likely, not certain: below
    ``percent`` = 85 the bands miss more links.
    """
    found = settle(sketches(docs, width), "minhash-sketches")
    held = found.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("of_doc"))
    members = candidate_families(found).join(held, "node").select("of_doc", "family").distinct()
    links = settle(family_links(docs, settle(members, "minhash-members"), width, percent), "minhash-links")
    roots = settle(connected_components(links), "minhash-roots")
    rooted = held.join(roots, "node", "left").select("node", "of_doc", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("of_doc").alias("component_id"))
    named = settle(rooted.join(least, "root").select(F.col("node").alias("of_node"), "component_id"), "minhash-components")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.join(named, F.col("node") == F.col("of_node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
