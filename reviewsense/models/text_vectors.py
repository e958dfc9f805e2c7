"""Count and weigh the terms of training texts, many texts at a time.

A model's own stages turn texts into vectors row by row, which suits scoring. A
fit reads every training text twice: to choose the vocabulary, and to make the
features. Both passes are made here over Arrow batches, with the same terms and
the same vectors as those stages give.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct terms that a task holds before it passes their counts on.
TERMS_AT_ONCE = 1 << 18
#: Rows that are made into vectors together.
ROWS_AT_ONCE = 1 << 10

def text_terms(texts: pa.Array, stop_words: frozenset[str], n: int = 1) -> tuple[np.ndarray, pa.Array]:
    """The n-grams of lower-case texts, and the number of the text that each is from.

    Every white-space character ends a token: inner empty tokens count, trailing
    ones do not, and an empty text is one empty token. N-grams of more than one
    token are built without ``stop_words``.
    """
    kept = pc.ascii_rtrim(pc.replace_substring_regex(texts, r"[\t\n\v\f\r]", " "), " ")
    tokens = pc.split_pattern(kept, " ")
    # a text of white space alone has no token
    tokens = pc.if_else(pc.and_(pc.equal(kept, ""), pc.not_equal(texts, "")), pa.scalar([], tokens.type), tokens)
    if n > 1:
        grams = []
        for words in tokens.to_pylist():
            words = [w for w in words if w not in stop_words]
            grams.append([" ".join(words[i : i + n]) for i in range(len(words) - n + 1)])
        tokens = pa.array(grams, tokens.type)
    return np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy()), tokens.flatten()


def _stop_words() -> frozenset[str]:
    return frozenset(w.lower() for w in StopWordsRemover().getStopWords())


def term_stats(texts: DataFrame, text_col: str, n: int = 1) -> DataFrame:
    """``term, total, docs``: occurrences and number of rows of each term of the texts."""
    stop = _stop_words()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            # single words are sorted out once they are counted
            terms = [t for t in total if n > 1 or t not in stop]
            columns = [pa.array(terms, pa.string()), *[pa.array([c[t] for t in terms], pa.int64()) for c in (total, docs)]]
            return pa.record_batch(columns, ["term", "total", "docs"])

        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows, terms = text_terms(batch.column(0).slice(at, ROWS_AT_ONCE), stop, n)
                coded = terms.dictionary_encode()
                names, width = coded.dictionary.to_pylist(), max(1, len(coded.dictionary))
                cells, times = np.unique(rows * width + coded.indices.to_numpy(), return_counts=True)
                total.update(dict(zip(names, np.bincount(cells % width, times, width).astype(np.int64).tolist())))
                docs.update(dict(zip(names, np.bincount(cells % width, minlength=width).tolist())))
                if len(total) >= TERMS_AT_ONCE:
                    yield counted()
                    total.clear()
                    docs.clear()
        yield counted()

    lower = texts.select(F.lower(text_col).alias("text"))
    found = lower.mapInArrow(run, "term string, total long, docs long")
    return found.groupBy("term").agg(F.sum("total").alias("total"), F.sum("docs").alias("docs"))


def text_vectors(text_col: str, counts: Sequence[str], vocabulary: Sequence[str], weights: np.ndarray, n: int = 1) -> Column:
    """Sparse vectors of weighted term counts, followed by the columns ``counts``."""
    # no single word of a vocabulary is a stop word
    stop, width = _stop_words() if n > 1 else frozenset(), len(vocabulary)
    known = pa.array(vocabulary, pa.string())
    size = width + len(counts)
    scale = np.append(weights, np.ones(len(counts)))

    def vectors(texts: pa.Array, numbers: list[np.ndarray]) -> pa.Array:
        found, terms = text_terms(texts, stop, n)
        places = pc.index_in(terms, value_set=known).fill_null(-1).to_numpy().astype(np.int64)
        rows = np.arange(len(texts), dtype=np.int64)
        cells = (found * size + places)[places >= 0]
        cells, times = np.unique(cells, return_counts=True)
        cells = np.concatenate([cells, *[rows * size + width + i for i in range(len(numbers))]])
        values = np.concatenate([times, *numbers]) * scale[cells % size]
        order = np.argsort(cells, kind="stable")
        order = order[values[order] != 0]
        cells = cells[order]
        ends = np.searchsorted(cells, np.append(rows, len(rows)) * size).astype(np.int32)
        parts = [
            pa.array(np.zeros(len(rows), np.int8)),
            pa.array(np.full(len(rows), size, np.int32)),
            pa.ListArray.from_arrays(ends, pa.array((cells % size).astype(np.int32))),
            pa.ListArray.from_arrays(ends, pa.array(values[order])),
        ]
        return pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])

    def run(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(texts)), ROWS_AT_ONCE)
        return pa.concat_arrays(
            [vectors(texts.slice(at, ROWS_AT_ONCE), [c.slice(at, ROWS_AT_ONCE).to_numpy(zero_copy_only=False) for c in numbers]) for at in starts]
        )

    run.__annotations__ = {"texts": pa.Array, "numbers": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, VectorUDT())(F.lower(text_col), *[F.col(c).cast("double") for c in counts])
