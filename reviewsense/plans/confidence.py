"""Using how sure the classifier is: doubtful labels, and answers only where it is sure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.functions import unit_hash
from reviewsense.models import classifiers as M
from reviewsense.models.store import load_model, model_note, save_model
from reviewsense.operators import sampling
from reviewsense.operators.lexicon import add_lexicon_counts
from reviewsense.plans import training
from reviewsense.session import reliable

#: L2 penalty of models whose probabilities are used; a weaker one makes them too sure.
PENALTY = 0.1
#: Bins that the confidences are counted in before any are put in order.
BINS = 1 << 16


def _confidence():
    return F.greatest(*M.PROBABILITY_COLUMNS)


# -- doubtful labels -----------------------------------------------------------------
def mislabelled_reviews(table: DataFrame, parts: int = 3) -> DataFrame:
    """Key, ``label``, ``prediction``, probabilities and ``suspect`` of every row.

    Rows are parted by their text, and each part is scored by a model that has seen the
    other parts only; so no text, copies included, is judged by a model that knows it.
    A label is suspect when another class is predicted at least as surely as that class
    is, on average, in the rows that carry its label.
    """
    part = F.floor(F.lit(parts) * unit_hash(sampling.FOLD_SALT, F.coalesce("body", F.lit("")))).cast("int")
    rows = reliable(table.withColumn("part", part))
    scored = []
    for i in range(parts):
        train, rest = rows.where(F.col("part") != i), rows.where(F.col("part") == i)
        if rest.isEmpty():
            continue
        model = M.fit_classifier(train, regParam=PENALTY, present_only=True).model
        scored.append(reliable(M.score(model, rest).select(*C.REVIEW_KEY, "label", "prediction", *M.PROBABILITY_COLUMNS)))
    columns = ", ".join(f"{c} double" for c in ("label", "prediction", *M.PROBABILITY_COLUMNS))
    found = table.sparkSession.createDataFrame([], f"review_id string, date timestamp, business_id string, {columns}")
    for more in scored:
        found = found.unionByName(more)
    own = dict(zip(C.CLASS_CODES, M.PROBABILITY_COLUMNS))
    usual = found.agg(*[F.avg(F.when(F.col("label") == code, F.col(p))).alias(p) for code, p in own.items()]).first()
    sure = F.lit(False)
    for code, p in own.items():
        if usual[p] is not None:
            sure = sure | ((F.col("prediction") == code) & (F.col(p) >= usual[p]))
    rows.unpersist()
    return found.withColumn("suspect", (F.col("prediction") != F.col("label")) & sure)


# -- answers only where sure ---------------------------------------------------------
def confidence_threshold(scored: DataFrame, least: float = C.PUBLISH_ACCURACY) -> float | None:
    """The lowest confidence from which answers are right more often than ``least``.

    Two standard errors are allowed for. None when no confidence is enough. Rows are
    counted in bins of confidence; only inside a bin are they put in order.
    """
    right = (F.col("prediction") == F.col("label")).cast("long")
    counts = scored.groupBy(_confidence().alias("confidence")).agg(F.count(F.lit(1)).alias("n"), F.sum(right).alias("right"))
    counts = counts.withColumn("bin", F.floor(F.col("confidence") * BINS))
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = counts.groupBy("bin").agg(F.sum("n").alias("bin_n"), F.sum("right").alias("bin_right"))
    bins = bins.select("bin", *[F.coalesce(F.sum(f"bin_{c}").over(above), F.lit(0)).alias(f"above_{c}") for c in ("n", "right")])
    within = Window.partitionBy("bin").orderBy(F.desc("confidence"))
    n, right = ((F.sum(c).over(within) + F.col(f"above_{c}")) for c in ("n", "right"))
    sums = counts.join(F.broadcast(bins), "bin").select("confidence", n.alias("n"), (right / n).alias("a"))
    enough = F.col("a") - 2 * F.sqrt(F.col("a") * (1 - F.col("a")) / F.col("n")) > least
    return sums.where(enough).agg(F.min("confidence")).first()[0]


def confident_answers(model: PipelineModel, rows: DataFrame, threshold: float | None) -> DataFrame:
    """``rows`` scored, with a null ``prediction`` where the model is not sure enough."""
    sure = F.lit(False) if threshold is None else _confidence() >= threshold
    return M.score(model, rows).withColumn("prediction", F.when(sure, F.col("prediction")))


@dataclass
class ConfidentModel:
    threshold: float | None
    test_rows: int
    answered: int
    accuracy: float | None
    published: bool
    location: str | None


def publish_confident_model(
    spark: SparkSession, table: DataFrame, classes: DataFrame, location: str, saving: bool = True
) -> ConfidentModel:
    """Publish a model that abstains when unsure, if its answers are right often enough.

    Two folds of the training side fit the model, the third sets the confidence from
    which it answers. The test side then decides: the model is saved at ``location``,
    with its lexicon and threshold, only when more than 90% of its answers are right.
    """
    split = training.keyed_split(table)
    rows = reliable(sampling.add_folds(split.train))
    model = M.fit_classifier(rows.where("fold > 0"), regParam=PENALTY).model
    threshold = confidence_threshold(M.score(model, rows.where("fold = 0")))
    answers = confident_answers(model, split.test, threshold)
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    test_rows, answered, accuracy = answers.agg(F.count(F.lit(1)), F.count("prediction"), right).first()
    rows.unpersist()
    split.release()
    published = saving and (accuracy or 0.0) > C.PUBLISH_ACCURACY
    if published:
        save_model(spark, model, classes, location, note=repr(threshold))
    return ConfidentModel(threshold, test_rows, answered, accuracy, published, location if published else None)


def answer_texts(spark: SparkSession, location: str, texts: DataFrame) -> DataFrame:
    """``texts`` (with a ``body``) scored by the model published at ``location``; null where it abstains."""
    model, classes = load_model(spark, location)
    return confident_answers(model, add_lexicon_counts(texts, classes), float(model_note(spark, location)))
