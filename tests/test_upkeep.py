"""Keeping derived tables, lexicons and models current (all reviews made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models import classifiers as M
from reviewsense.operators.learned_lexicon import learn_lexicon, recount
from reviewsense.operators.lexicon import add_lexicon_counts
from reviewsense.plans import scores

DAY = dt.datetime(2020, 1, 2, 3, 4, 5)
TABLE = "review_id string, date timestamp, business_id string, body string, label double"


def _counted(df):
    for name in C.COUNT_COLUMNS:
        df = df.withColumn(name, F.lit(0).cast("bigint"))
    return df


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame(
        [("great", 1.0, 1), ("awful", 0.0, 2)], "word string, word_class double, line_no bigint"
    ).persist()


@pytest.fixture(scope="module")
def model(spark, classes):
    words = ["awful", "great", "plain"]
    rows = [(f"r{i:03d}", DAY, "b", f"{words[i % 3]} {words[i % 3]} text {i % 7}", float(i % 3)) for i in range(60)]
    train = add_lexicon_counts(spark.createDataFrame(rows, TABLE), classes)
    return M.fit_classifier(train, vocab_size=50, maxIter=10).model


def test_learned_polarity(spark, classes):
    stars = [5.0] * 5 + [1.0] * 3 + [3.0] * 2
    texts = ["Rare! rare", "it's rare,"] + ["it's all"] * 3 + ["great all"] * 3 + [None, "all"]
    rows = [(f"r{i}", s, t) for i, (s, t) in enumerate(zip(stars, texts))]
    raw = spark.createDataFrame([*rows, rows[0], ("unlabelled", 2.5, "rare unseen")], "review_id string, stars double, text string")
    got = {r["word"]: r for r in learn_lexicon(raw, classes).collect()}
    assert set(got) == {"rare", "its", "all", "great"}
    assert got["rare"]["reviews"] == 2 and got["rare"]["polarity"] == pytest.approx(0.8) and got["rare"]["word_class"] == 1.0
    assert got["great"]["word_class"] == 0.0 and got["great"]["known_class"] == 1.0
    # the edge of the neutral band: (5 - 3) / 10 is the tone of all, and 0 / 7 that of "all"
    assert got["all"]["polarity"] == pytest.approx(0 / 7 - 0.2) and got["all"]["known_class"] is None


@pytest.mark.parametrize("common,share", [(0, 0.0), (2, 1.0), (5000, 1.0)])
def test_recount_with_a_lexicon_of_every_word(spark, classes, common, share):
    rows = [("a", DAY, "b", "great great food", 1.0), ("a", DAY, "b2", "awful!", 0.0), ("b", DAY, "b", None, 0.0), ("c", DAY, "b", "42", 0.0)]
    table = _counted(spark.createDataFrame(rows, TABLE)).withColumn(C.POSITIVE_COUNT, F.lit(9).cast("bigint"))
    lexicon = classes.select("word", "word_class").union(spark.createDataFrame([("food", 2.0)], "word string, word_class double"))
    counted = recount(table, lexicon, common=common, share=share)
    assert counted.columns == table.columns
    got = {(r["review_id"], r["business_id"]): tuple(r[c] for c in C.COUNT_COLUMNS) for r in counted.collect()}
    assert got == {("a", "b"): (1, 2, 0), ("a", "b2"): (0, 0, 1), ("b", "b"): (0, 0, 0), ("c", "b"): (0, 0, 0)}
    again = recount(counted, lexicon, common=common, share=share)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, counted.collect()), key=repr)


def _labelled(spark, classes, wrong):
    """Reviews whose words tell their class; ``wrong`` turns all labels round."""
    words = ["awful", "great", "plain"]
    rows = [(f"r{i:03d}", DAY, "b", f"{words[i % 3]} text {i % 7}", float((i + wrong) % 3)) for i in range(90)]
    return add_lexicon_counts(spark.createDataFrame(rows, TABLE), classes)
