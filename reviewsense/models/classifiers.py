"""The three sentiment classifiers, training and scoring."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models.featurizer import FEATURES_COL, featurized, fit_featurizer
from reviewsense.session import stored

LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
RANDOM_FOREST = "random_forest"
MODEL_NAMES = (LOGISTIC_REGRESSION, NAIVE_BAYES, RANDOM_FOREST)


def make_classifier(name: str, weight_col: str | None = None, **params):
    """A classifier with the workload's settings, overridable by ``params``.

    logistic regression: multinomial, L2 0.0001, at most 100 iterations;
    naive Bayes: multinomial, smoothing 1; random forest: 300 trees of
    depth 10, Gini impurity, seed 12345. Unknown names raise ``ValueError``.
    """
    common = {"featuresCol": FEATURES_COL, "labelCol": "label"}
    if name == LOGISTIC_REGRESSION:
        settings = {"family": "multinomial", "regParam": 1e-4, "maxIter": 100, **params}
        if weight_col:
            settings["weightCol"] = weight_col
        return LogisticRegression(**common, **settings)
    if name == NAIVE_BAYES:
        settings = {"modelType": "multinomial", "smoothing": 1.0, **params}
        if weight_col:
            settings["weightCol"] = weight_col
        return NaiveBayes(**common, **settings)
    if name == RANDOM_FOREST:
        settings = {"numTrees": 300, "maxDepth": 10, "seed": C.SPLIT_SEED, "impurity": "gini", **params}
        if weight_col:
            settings["weightCol"] = weight_col
        return RandomForestClassifier(**common, **settings)
    raise ValueError(f"unknown model {name!r}; expected one of {', '.join(MODEL_NAMES)}")


def with_class_metadata(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Declare the label nominal with three values, so every classifier
    produces three class probabilities even when a class is absent."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": len(C.CLASS_CODES), "name": label_col}}
    return df.withColumn(label_col, F.col(label_col).cast("double").alias(label_col, metadata=meta))


@dataclass
class TrainedModel:
    name: str
    model: PipelineModel


def fit_classifier(
    train: DataFrame,
    name: str = LOGISTIC_REGRESSION,
    weight_col: str | None = None,
    vocab_size: int = C.VOCAB_SIZE,
    max_doc_freq: float = C.MAX_DOC_FREQ,
    featurizer: PipelineModel | None = None,
    present_only: bool = False,
    **params,
) -> TrainedModel:
    """Fit featurisation (unless given) and a classifier on ``train``.

    ``train`` holds review-table rows; the featurizer is fitted on these rows
    only and the featurised rows are stored for the optimiser's passes. With
    ``present_only`` a class that ``train`` lacks gets probability 0, as it always
    does from naive Bayes.
    """
    classifier = make_classifier(name, weight_col=weight_col, **params)
    if featurizer is None:
        featurizer = fit_featurizer(train, vocab_size, max_doc_freq)
    featured = featurize_for_fit(featurizer, train, weight_col, name)
    if name == NAIVE_BAYES or present_only:
        fitted = _fit_present(classifier, featured)
    else:
        fitted = [classifier.fit(featured)]
    return TrainedModel(name, PipelineModel([*featurizer.stages, *fitted]))


# Partitioning of stored training features. Logistic regression and naive
# Bayes aggregate a dense coefficient-sized vector from every partition at
# every step, so small inputs fit fastest in few partitions; a forest's
# per-node statistics are compute-heavy and want many cores busy. Partitions
# hold ROWS_PER_PARTITION rows until there are WIDTH of them, then they grow to
# MAX_ROWS_PER_PARTITION. The count follows from the rows alone: a forest draws
# its samples per partition and must not change with the cluster.
ROWS_PER_PARTITION = {LOGISTIC_REGRESSION: 50_000, NAIVE_BAYES: 50_000, RANDOM_FOREST: 2_000}
WIDTH = 256
MAX_ROWS_PER_PARTITION = 500_000


def fit_partitions(n_rows: int, model_name: str) -> int:
    """How many partitions to give ``n_rows`` training rows."""
    by_size = math.ceil(n_rows / ROWS_PER_PARTITION[model_name])
    return max(1, min(by_size, WIDTH), math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


def featurize_for_fit(
    featurizer: PipelineModel,
    rows: DataFrame,
    weight_col: str | None = None,
    model_name: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Featurised ``label, features[, weight]`` rows, sized and stored for fitting.

    They are not cached: the learners cache their own form of the rows, and a
    second copy would push it out of memory. Rows are placed and ordered by their key, so each partition holds the same
    rows in the same order on every run.
    """
    columns = ["label", FEATURES_COL] + ([weight_col] if weight_col else [])
    key = [c for c in C.REVIEW_KEY if c in rows.columns]
    featured = with_class_metadata(featurized(featurizer, rows)).select(*key, *columns)
    placed = featured.repartition(fit_partitions(rows.count(), model_name), *key)
    return stored(placed.sortWithinPartitions(*key, "label").select(*columns))


#: Codes of the classes behind a model's probabilities, where it lacks some.
CLASSES_COL = "class_codes"


def _fit_present(classifier, featured: DataFrame) -> list:
    """The fitted model, and a stage that adds the codes of its classes.

    The model knows only the classes present in the rows, numbered from 0.
    """
    present = sorted(r["label"] for r in featured.select("label").distinct().collect())
    number = F.array_position(F.array(*[F.lit(c) for c in present]), F.col("label")) - 1
    codes = ", ".join(f"{c}D" for c in present)
    return [
        classifier.fit(featured.withColumn("label", number.cast("double"))),
        SQLTransformer(statement=f"SELECT *, array({codes}) AS {CLASSES_COL} FROM __THIS__"),
    ]


PROBABILITY_COLUMNS = ("prob_negative", "prob_positive", "prob_neutral")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows of ``df`` plus ``prediction`` and the three class probabilities.

    ``df`` needs ``body`` and the three lexicon counts; a null body is scored
    as empty text. A class the model has not seen has probability 0.
    Intermediate feature columns are dropped.
    """
    scored = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    if CLASSES_COL not in scored.columns:
        scored = scored.withColumn(CLASSES_COL, F.array(*[F.lit(c) for c in C.CLASS_CODES]))

    def probability(code: float):
        place = F.array_position(CLASSES_COL, F.lit(code)).cast("int") - 1
        return F.coalesce(F.get(probs, place), F.lit(0.0))

    return scored.select(
        *df.columns,
        F.get(CLASSES_COL, F.col("prediction").cast("int")).alias("prediction"),
        *[probability(code).alias(name) for code, name in zip(C.CLASS_CODES, PROBABILITY_COLUMNS)],
    )
