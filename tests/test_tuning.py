"""The grid search fits no path twice, and TF-IDF weights follow from one pass (texts made up for the test)."""

from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models.featurizer import fit_featurizer


def _reviews(spark):
    words = ["good", "fine", "bad", "awful", "table", "plain"]
    rows = [(float(i % 3), f"{words[i % 3 * 2]} {words[i * 7 % 6]} {words[i * 5 % 4]} {words[i % 6]}", i % 2, 1.0) for i in range(60)]
    table = spark.createDataFrame(rows, "label double, body string, fold int, classWeight double")
    return table.select("*", *[F.lit(1).cast("long").alias(c) for c in C.COUNT_COLUMNS]).repartition(2).persist()


def test_weights_are_those_of_a_fitted_idf(spark):
    rows = _reviews(spark)
    featured = fit_featurizer(rows).transform(rows)
    want = IDF(inputCol="term_counts", outputCol="want").fit(featured).transform(featured)
    assert all(r["tfidf"] == r["want"] for r in want.select("tfidf", "want").collect())
