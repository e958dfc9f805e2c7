"""Training, evaluation, tuning, publishing and scoring jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C
from reviewsense.functions import name_label
from reviewsense.models import classifiers as M
from reviewsense.models import tuning
from reviewsense.models.featurizer import fit_featurizer
from reviewsense.models.store import load_model, save_model
from reviewsense.operators import evaluation, sampling
from reviewsense.operators.lexicon import add_lexicon_counts
from reviewsense.session import stored


@dataclass
class Split:
    """Train and test sides of the review table, read from one stored table."""

    train: DataFrame
    test: DataFrame
    marked: DataFrame

    def release(self) -> None:
        """Free the memory of the table, where a caller has cached it."""
        self.marked.unpersist()


def keyed_split(table: DataFrame, method: str = "keyed", seed: int = C.SPLIT_SEED) -> Split:
    """Train and test sides: ``"keyed"`` hashes the review id (repeatable under
    any partitioning); ``"random"`` draws per row with ``seed``."""
    if method == "keyed":
        sided = sampling.split_keyed(table)
    elif method == "random":
        sided = sampling.split_random(table, seed=seed)
    else:
        raise ValueError(f"unknown split method {method!r}")
    # A random draw may differ when it is computed again, so it is stored once:
    # every row then lies on exactly one side.
    marked = stored(sided)
    return Split(
        marked.where(~F.col("is_test")).drop("is_test"), marked.where("is_test").drop("is_test"), marked
    )


def training_rows(
    train: DataFrame, balance: bool = False, weighted: bool = False, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """Training rows, optionally oversampled (:func:`balance_classes`) and then
    given per-class weights computed over the resulting rows."""
    rows = sampling.balance_classes(train, seed=seed) if balance else train
    if weighted:
        rows = sampling.add_class_weights(rows)
    return rows


@dataclass
class Evaluation:
    model_name: str
    model: PipelineModel
    test_rows: int
    accuracy: float
    f1: float
    confusion: DataFrame
    predictions: DataFrame
    published: bool = False
    location: str | None = None


def evaluate(model_name: str, model: PipelineModel, test: DataFrame) -> Evaluation:
    """Score the test rows once and derive every metric from that scoring."""
    predictions = M.score(model, test).persist()
    counts = evaluation.pair_counts(predictions).persist()
    metrics = evaluation.metrics_from_counts(counts).first()
    return Evaluation(
        model_name=model_name,
        model=model,
        test_rows=int(metrics["rows"]),
        accuracy=float(metrics["accuracy"]) if metrics["accuracy"] is not None else 0.0,
        f1=float(metrics["f1"]) if metrics["f1"] is not None else 0.0,
        confusion=evaluation.confusion_matrix(predictions),
        predictions=predictions,
    )


def publish(
    spark: SparkSession,
    result: Evaluation,
    classes: DataFrame,
    location: str | None,
    saving: bool = True,
    threshold: float = C.PUBLISH_ACCURACY,
) -> Evaluation:
    """Save the model and its lexicon only when saving is on and accuracy > threshold."""
    if saving and location and result.accuracy > threshold:
        save_model(spark, result.model, classes, location)
        result.published, result.location = True, location
    return result


def train_and_evaluate(
    spark: SparkSession,
    table: DataFrame,
    classes: DataFrame,
    model_name: str = M.LOGISTIC_REGRESSION,
    balance: bool = True,
    publish_to: str | None = None,
    saving: bool = True,
    split_method: str = "keyed",
    balance_before_split: bool = False,
) -> Evaluation:
    """Split by key, balance the training side, fit featurisation and the
    classifier on it, evaluate on the test side, publish when accurate enough.

    ``balance_before_split=True`` oversamples the whole table before a split,
    so copies of one review can land on both sides; with
    ``split_method="random"`` this is the older workflow, kept for comparison.
    Its test scores are optimistic.
    """
    if model_name not in M.MODEL_NAMES:
        raise ValueError(f"unknown model {model_name!r}")
    if balance_before_split:
        table = sampling.balance_classes(table)
    split = keyed_split(table, split_method)
    rows = training_rows(split.train, balance=balance and not balance_before_split)
    trained = M.fit_classifier(rows, model_name)
    result = evaluate(model_name, trained.model, split.test)
    split.release()
    return publish(spark, result, classes, publish_to, saving)


def train_model(
    table: DataFrame, model_name: str = M.LOGISTIC_REGRESSION, balance: bool = True
) -> PipelineModel:
    """The model of :func:`train_and_evaluate`, without scoring the test side."""
    split = keyed_split(table)
    try:
        return M.fit_classifier(training_rows(split.train, balance=balance), model_name).model
    finally:
        split.release()


def compare_classifiers(
    spark: SparkSession, table: DataFrame, balance: bool = True
) -> list[Evaluation]:
    """The three classifiers on the same rows and the same fitted features.

    The fits are independent, so they run from a thread pool and Spark
    schedules their jobs side by side.
    """
    split = keyed_split(table)
    rows = training_rows(split.train, balance=balance).persist()
    featurizer = fit_featurizer(rows)

    def run(name: str) -> Evaluation:
        trained = M.fit_classifier(rows, name, featurizer=featurizer)
        return evaluate(name, trained.model, split.test)

    with ThreadPoolExecutor(max_workers=len(M.MODEL_NAMES)) as pool:
        results = list(pool.map(run, M.MODEL_NAMES))
    rows.unpersist()
    split.release()
    return results


def grid_search(
    table: DataFrame, balance: bool = False, grid=tuning.DEFAULT_GRID, **kwargs
) -> list[tuning.GridResult]:
    """Grid search over the keyed folds of the training side of ``table``."""
    split = keyed_split(table)
    rows = sampling.add_folds(training_rows(split.train, balance=balance, weighted=True)).persist()
    try:
        return tuning.grid_search(rows, grid=grid, **kwargs)
    finally:
        rows.unpersist()
        split.release()


def tune_and_evaluate(
    spark: SparkSession,
    table: DataFrame,
    grid=tuning.DEFAULT_GRID,
    classes: DataFrame | None = None,
    publish_to: str | None = None,
    saving: bool = True,
    **kwargs,
) -> tuple[tuning.GridResult, Evaluation]:
    """Balance and weight the training side, choose the setting with the best
    mean fold F1, refit it on all training rows and evaluate on the test side.
    With ``publish_to`` and the lexicon ``classes`` the model is saved there if
    it passes the gate of :func:`publish`."""
    split = keyed_split(table)
    rows = sampling.add_folds(training_rows(split.train, balance=True, weighted=True)).persist()
    results = tuning.grid_search(rows, grid=grid, **kwargs)
    chosen = tuning.best(results)
    trained = M.fit_classifier(
        rows,
        M.LOGISTIC_REGRESSION,
        weight_col="classWeight",
        regParam=chosen.setting.reg_param,
        elasticNetParam=chosen.setting.elastic_net,
        maxIter=chosen.setting.max_iter,
    )
    rows.unpersist()
    result = evaluate(M.LOGISTIC_REGRESSION, trained.model, split.test)
    split.release()
    return chosen, publish(spark, result, classes, publish_to, saving)


def naive_bayes_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``label, position, log_prior, log_likelihood`` of a fitted naive Bayes,
    for the classes present in its training rows.

    The model's matrices are as wide as the feature vector (vocabulary + 3),
    a size fixed by the vocabulary parameter.
    """
    nb = next((stage for stage in model.stages if isinstance(stage, NaiveBayesModel)), None)
    if nb is None:
        raise ValueError("the pipeline has no naive Bayes model")
    priors = nb.pi.toArray()
    likelihoods = nb.theta.toArray()
    labels = model.stages[-1].transform(spark.range(1)).first()[M.CLASSES_COL]
    rows = [
        (float(labels[c]), j, float(priors[c]), float(likelihoods[c, j]))
        for c in range(len(priors))
        for j in range(likelihoods.shape[1])
    ]
    schema = T.StructType(
        [
            T.StructField("label", T.DoubleType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("log_prior", T.DoubleType()),
            T.StructField("log_likelihood", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def score_texts(model: PipelineModel, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Score submitted texts: lexicon counts with the model's lexicon, then the model.

    ``label`` is the class code of an exact expected label name, else null;
    rows are never dropped for their label. A null body is scored as empty.
    """
    counted = add_lexicon_counts(texts.select("text_id", "body", "label_str"), classes, text_col="body")
    scored = M.score(model, counted)
    return scored.select(
        "text_id",
        name_label("label_str").alias("label"),
        "prediction",
        *M.PROBABILITY_COLUMNS,
    )


def score_stored(spark: SparkSession, location: str, texts: DataFrame) -> DataFrame:
    """Load the newest model saved at ``location`` and score ``texts`` with it."""
    model, classes = load_model(spark, location)
    return score_texts(model, classes, texts)


__all__ = [
    "Evaluation",
    "compare_classifiers",
    "evaluate",
    "grid_search",
    "keyed_split",
    "naive_bayes_parameters",
    "publish",
    "score_stored",
    "score_texts",
    "train_and_evaluate",
    "train_model",
    "tune_and_evaluate",
]
