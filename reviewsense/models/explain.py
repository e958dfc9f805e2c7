"""What a fitted logistic regression has learned, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import DataFrame, SparkSession

from reviewsense import config as C


def _stage(model: PipelineModel, kind: type):
    found = next((stage for stage in model.stages if isinstance(stage, kind)), None)
    if found is None:
        raise ValueError(f"the pipeline has no {kind.__name__}")
    return found


def feature_weights(
    spark: SparkSession, model: PipelineModel, labels: Sequence[float] = C.CLASS_CODES
) -> DataFrame:
    """``label, position, feature, weight, rank`` for each of the classes ``labels``.

    ``weight`` is what one more occurrence of a term, or of a word that a lexicon
    count counts, adds to the logarithm of the class's probability, less the mean of
    that over the classes. A term's coefficient applies to its TF-IDF value, so it is
    multiplied by the term's IDF. ``rank`` orders the features of a class by weight.
    The result is as long as the model is wide, which the vocabulary size bounds.
    """
    labels = sorted(labels)
    terms = _stage(model, CountVectorizerModel).vocabulary
    idf = _stage(model, ElementwiseProduct).getScalingVec().toArray()
    coefficients = _stage(model, LogisticRegressionModel).coefficientMatrix.toArray()
    scale = np.append(idf, np.ones(len(C.COUNT_COLUMNS)))
    weights = coefficients[[int(label) for label in labels]] * scale
    weights -= weights.mean(axis=0)
    position = np.arange(len(scale), dtype=np.int32)
    parts = []
    for label, weight in zip(labels, weights):
        rank = np.empty(len(weight), np.int32)
        rank[np.lexsort((position, -weight))] = position + 1
        parts.append(
            pd.DataFrame({"label": label, "position": position, "feature": [*terms, *C.COUNT_COLUMNS], "weight": weight, "rank": rank})
        )
    schema = "label double, position int, feature string, weight double, rank int"
    return spark.createDataFrame(pd.concat(parts), schema)
