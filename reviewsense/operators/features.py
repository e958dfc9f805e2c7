"""Text features: model tokens, stop words, n-grams, vocabulary, TF-IDF.

Token stages are Spark ML's own transformers (JVM-side), so the long-form
tables here and the fitted model pipelines agree by construction. Per-row
term counts come from :func:`reviewsense.functions.with_term_histogram`, which
counts inside each row; only the per-term aggregate is shuffled, after
map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import NGram, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import with_term_histogram

TEXT_COL = "body_text"


def text_stages(n: int = 1, text_col: str = "body") -> list:
    """Transformers from raw text to n-grams.

    A null text is read as empty. Tokenizer lower-cases and splits at every
    single white-space character (keeping inner empty tokens, dropping
    trailing ones); StopWordsRemover drops the default English stop words,
    ignoring case; NGram joins runs of ``n`` tokens with a space. A run of one
    token is the token itself, so ``n = 1`` takes the tokens as they are.
    """
    if n == 1:
        runs = SQLTransformer(statement="SELECT *, filtered AS ngrams FROM __THIS__")
    else:
        runs = NGram(n=n, inputCol="filtered", outputCol="ngrams")
    return [
        SQLTransformer(
            statement=f"SELECT *, coalesce(`{text_col}`, '') AS {TEXT_COL} FROM __THIS__"
        ),
        Tokenizer(inputCol=TEXT_COL, outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="filtered"),
        runs,
    ]


def text_features(df: DataFrame, n: int = 1, text_col: str = "body") -> DataFrame:
    """``df`` plus ``tokens``, ``filtered`` and ``ngrams`` columns."""
    return PipelineModel(text_stages(n, text_col)).transform(df).drop(TEXT_COL)


def _runs(hist: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """One row ``h`` per (row, term) run of a histogram column ``_hist``.

    ``explode_outer`` is used on purpose: plain ``explode`` makes the
    optimiser add a ``size(_hist) > 0`` filter below the projections, which
    inlines the whole histogram expression into it.
    """
    return hist.select(*key, F.explode_outer("_hist").alias("h")).where(F.col("h").isNotNull())


def term_stats(
    docs: DataFrame, terms_col: str = "ngrams", among: DataFrame | None = None
) -> DataFrame:
    """``term, total, docs``: occurrences and number of rows containing each term.

    With ``among`` (distinct ``term`` rows, few enough to broadcast) only those terms.
    Each row gives all its terms and, apart from them, its distinct ones, so both
    numbers are plain counts that combine in each task.
    """
    lists = F.array(
        F.struct(F.col(terms_col).alias("terms"), F.lit(False).alias("once")),
        F.struct(F.array_distinct(terms_col).alias("terms"), F.lit(True).alias("once")),
    )
    found = docs.select(F.explode(lists).alias("list")).select(F.explode("list.terms").alias("term"), "list.once")
    found = found.where(F.col("term").isNotNull())
    if among is not None:
        found = found.join(F.broadcast(among), "term", "left_semi")
    return found.groupBy("term").agg(F.count_if(~F.col("once")).alias("total"), F.count_if("once").alias("docs"))


def _rank(terms: DataFrame, size: int) -> DataFrame:
    """Keep the ``size`` terms with the largest totals (ties by term); add ``idx``.

    The top-k is taken per partition first, so at most ``size`` rows per
    partition meet in the final ranking.
    """
    top = terms.orderBy(F.col("total").desc(), F.col("term").asc()).limit(size)
    order = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    return top.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def vocabulary(
    docs: DataFrame,
    vocab_size: int = C.VOCAB_SIZE,
    max_doc_freq: float = C.MAX_DOC_FREQ,
    terms_col: str = "ngrams",
) -> DataFrame:
    """``term, idx, total, docs``: terms in at most ``max_doc_freq`` of the rows,
    the ``vocab_size`` with most occurrences, ranked by total then term.

    Independent of partitioning (ties are broken by the term itself).
    """
    return most_used(term_stats(docs, terms_col), docs.count(), vocab_size, max_doc_freq)


def most_used(stats: DataFrame, n_docs: int, vocab_size: int = C.VOCAB_SIZE, max_doc_freq: float = C.MAX_DOC_FREQ) -> DataFrame:
    """The :func:`vocabulary` of ``n_docs`` rows from the ``stats`` of their terms."""
    limit = max_doc_freq * n_docs if max_doc_freq < 1.0 else max_doc_freq
    kept = stats.where(F.col("docs") <= F.lit(limit))
    return _rank(kept, vocab_size).select("term", "idx", "total", "docs")


#: Sketches that meet in the last task of :func:`approx_vocabulary`.
SKETCHES = 64


def approx_vocabulary(
    docs: DataFrame,
    vocab_size: int = C.VOCAB_SIZE,
    max_doc_freq: float = C.MAX_DOC_FREQ,
    terms_col: str = "ngrams",
    counters: int | None = None,
) -> DataFrame:
    """Approximately :func:`vocabulary`, without shuffling every distinct term.

    A frequent-items sketch of ``counters`` terms (default twice the
    vocabulary) finds the candidates, and a second pass counts these exactly.
    The sketch errs by at most 2.7 x T / ``counters`` (T all occurrences), so
    only terms that close to the last place can be missed. ``counters`` must
    exceed the vocabulary by the number of terms in over ``max_doc_freq`` of the
    rows. Each task holds one sketch, however many distinct terms there are.
    """
    k = counters or 2 * vocab_size
    terms = docs.select((F.spark_partition_id() % SKETCHES).alias("part"), F.explode(terms_col).alias("term"))
    sketches = terms.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(term, {k})").alias("sketch"))
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {k})").alias("sketch"))
    found = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("found"))
    candidates = found.select(F.col("found.item").alias("term"))

    n_docs = docs.count()
    limit = max_doc_freq * n_docs if max_doc_freq < 1.0 else max_doc_freq
    kept = term_stats(docs, terms_col, among=candidates).where(F.col("docs") <= F.lit(limit))
    return _rank(kept, vocab_size).select("term", "idx", "total")


def term_counts(
    docs: DataFrame, vocab: DataFrame, key: Sequence[str], terms_col: str = "ngrams"
) -> DataFrame:
    """``key..., term, idx, count`` for each vocabulary term occurring in a row.

    The vocabulary is bounded by its size parameter, so it is broadcast.
    """
    runs = _runs(
        with_term_histogram(docs.select(*key, terms_col), terms_col, "_hist"), key
    ).select(*key, F.col("h.term").alias("term"), F.col("h.count").alias("count"))
    return runs.join(F.broadcast(vocab.select("term", "idx")), "term").select(
        *key, "term", "idx", "count"
    )


def idf_weights(docs_count: int, vocab: DataFrame) -> DataFrame:
    """``term, idx, docs, idf`` with ``idf = ln((N + 1) / (docs + 1))``."""
    return vocab.select(
        "term",
        "idx",
        "docs",
        F.log((F.lit(docs_count) + 1) / (F.col("docs") + 1)).alias("idf"),
    )


def tfidf(counts: DataFrame, idf: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key..., term, idx, value`` with ``value = count * idf`` (unnormalised)."""
    return counts.join(F.broadcast(idf.select("term", "idf")), "term").select(
        *key, "term", "idx", (F.col("count") * F.col("idf")).alias("value")
    )


def assembled(
    table: DataFrame, weights: DataFrame, vocab_size: int, key: Sequence[str]
) -> DataFrame:
    """Sparse long form of the model features: ``key..., position, value``.

    Positions ``0..V-1`` hold TF-IDF values; ``V``, ``V+1`` and ``V+2`` hold
    the neutral, positive and negative lexicon counts. Zero values are absent.
    """
    counts = table.select(
        *key,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(vocab_size + i).cast("int").alias("position"),
                        F.col(name).cast("double").alias("value"),
                    )
                    for i, name in enumerate(C.COUNT_COLUMNS)
                ]
            )
        ).alias("p"),
    ).select(*key, "p.position", "p.value")
    text = weights.select(*key, F.col("idx").alias("position"), "value")
    return text.unionByName(counts).where(F.col("value") != 0)
