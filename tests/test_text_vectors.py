"""Training texts are counted and weighed in batches as the model's own stages do it (texts made up for the test)."""

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models import text_vectors
from reviewsense.models.featurizer import FEATURES_COL, featurized, fit_featurizer
from reviewsense.operators import features

TEXTS = [
    None, "", " ", "  \t", " good", "good  food ", "The food, THE food!", "a\tb\nc\x0bd\x0ce\rf", "a b   c",
    "ÄPFEL äpfel ΟΔΟΣ İstanbul", "don't can't the", "good good good bad", "😀 x", "x" * 5000 + " good",
]


def _rows(spark):
    rows = [(i, text, i % 3, i % 2, 0) for i, text in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "id long, body string, " + ", ".join(f"{c} long" for c in C.COUNT_COLUMNS)).repartition(3)


@pytest.mark.parametrize("n", [1, 2])
def test_terms_are_those_of_the_stages(spark, monkeypatch, n):
    monkeypatch.setattr(text_vectors, "TERMS_AT_ONCE", 4)
    rows, stages = _rows(spark), features.text_stages(n)
    want = features.term_stats(PipelineModel(stages).transform(rows))
    got = text_vectors.term_stats(stages[0].transform(rows), features.TEXT_COL, n)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("n", [1, 2])
def test_vectors_are_those_of_the_stages(spark, n):
    rows = _rows(spark)
    featurizer = fit_featurizer(rows, 12, n=n)
    want = {r["id"]: r[FEATURES_COL] for r in featurizer.transform(rows).collect()}
    got = {r["id"]: r[FEATURES_COL] for r in featurized(featurizer, rows).collect()}
    assert got == want and len(got) == len(TEXTS) * 3
    assert featurized(featurizer, rows.where(F.lit(False))).count() == 0


def test_terms_of_many_texts_are_found_together():
    rows, terms = text_vectors.text_terms(pa.array(["good  food ", " ", "", "a\tb"]), frozenset())
    assert rows.tolist() == [0, 0, 0, 2, 3, 3]
    assert terms.to_pylist() == ["good", "", "food", "", "a", "b"]
