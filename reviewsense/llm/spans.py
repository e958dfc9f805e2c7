"""Spans that detectors find in texts, and their digests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.token_files import grouped

#: kind, first code point, code point after the last, found by a base pattern.
Span = tuple[str, int, int, bool]
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def find_spans(docs: DataFrame, detector: Callable[[], Callable[[list[str]], list[list[Span]]]]) -> DataFrame:
    """``doc_id, spans`` of every document; null texts count as empty.

    ``detector`` is called once in each task and returns the function that
    takes a group of texts and gives the spans of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = detector()
        for batch in batches:
            for some in grouped(batch):
                found = find([t or "" for t in some.column(1).to_pylist()])
                rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in spans] for spans in found]
                yield pa.record_batch([some.column(0), pa.array(rows, _ARROW)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans {SPANS}")


def span_digest(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts of base spans by kind, a checksum of them, and all spans as text.

    Spans read ``kind:start:end``, ordered by start and then as the detector
    gives them, joined by commas.
    """

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in kinds],
        F.sha2(joined(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
