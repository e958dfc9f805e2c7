"""Fit the feature pipeline: n-grams -> vocabulary counts -> TF-IDF -> assembly."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, NGram, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from reviewsense import config as C
from reviewsense.models import text_vectors
from reviewsense.operators.features import TEXT_COL, most_used, text_stages

FEATURES_COL = "features"


def fit_featurizer(
    train: DataFrame,
    vocab_size: int = C.VOCAB_SIZE,
    max_doc_freq: float = C.MAX_DOC_FREQ,
    n: int = 1,
    text_col: str = "body",
) -> PipelineModel:
    """Fit the featurisation stages on training rows only.

    The vocabulary is chosen with a partition-independent ranking (total
    occurrences, then term) and handed to ``CountVectorizerModel``. The pass
    that ranks the terms also counts their rows, which gives the IDF weights. The assembled vector holds the TF-IDF values
    followed by the neutral, positive and negative lexicon counts, so
    ``train`` must already carry those counts.
    """
    stages = text_stages(n, text_col)
    n_docs = train.count()
    stats = text_vectors.term_stats(stages[0].transform(train), TEXT_COL, n)
    vocab = most_used(stats, n_docs, vocab_size, max_doc_freq).orderBy("idx").collect()
    if not vocab:
        raise ValueError("no vocabulary terms in the training rows")
    counter = CountVectorizerModel.from_vocabulary(
        [r["term"] for r in vocab], inputCol="ngrams", outputCol="term_counts"
    )
    weights = [math.log((n_docs + 1) / (r["docs"] + 1)) for r in vocab]
    idf = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="term_counts", outputCol="tfidf")
    assembler = VectorAssembler(
        inputCols=["tfidf", *C.COUNT_COLUMNS], outputCol=FEATURES_COL
    )
    return PipelineModel([*stages, counter, idf, assembler])


def featurized(featurizer: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus the features that ``featurizer`` (of :func:`fit_featurizer`) gives.

    The vectors are those of its stages, but made for many rows at a time.
    """
    found = {type(stage): stage for stage in featurizer.stages}
    vectors = text_vectors.text_vectors(
        TEXT_COL,
        C.COUNT_COLUMNS,
        found[CountVectorizerModel].vocabulary,
        found[ElementwiseProduct].getScalingVec().toArray(),
        found[NGram].getN() if NGram in found else 1,
    )
    return featurizer.stages[0].transform(rows).withColumn(FEATURES_COL, vectors).drop(TEXT_COL)


def vocabulary_size(featurizer: PipelineModel) -> int:
    for stage in featurizer.stages:
        if isinstance(stage, CountVectorizerModel):
            return len(stage.vocabulary)
    raise ValueError("pipeline has no vocabulary stage")
