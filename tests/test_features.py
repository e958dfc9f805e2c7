"""Model tokens, stop words, vocabulary and IDF on hand-made texts (made up for the test)."""


import pytest

from reviewsense.functions import with_term_histogram
from reviewsense.operators import features


def test_model_tokens_follow_whitespace_split(spark):
    texts = [(1, "Not  good, REALLY!"), (2, " a b  "), (3, ""), (4, "   "), (5, None)]
    df = spark.createDataFrame(texts, "id int, body string")
    got = {r["id"]: (r["tokens"], r["filtered"]) for r in features.text_features(df).collect()}
    assert got[1] == (["not", "", "good,", "really!"], ["", "good,", "really!"])
    assert got[2] == (["", "a", "b"], ["", "b"])
    assert got[3] == ([""], [""])
    assert got[4] == ([], [])
    assert got[5] == ([""], [""])


def test_term_histogram_counts_runs(spark):
    df = spark.createDataFrame([(["b", "a", "b", "", "b"],), ([],), (["x"],)], "t array<string>")
    rows = with_term_histogram(df, "t", "h").select("h").collect()
    got = [[(e["term"], e["count"]) for e in r["h"]] for r in rows]
    assert got == [[("", 1), ("a", 1), ("b", 3)], [], [("x", 1)]]


def _ten_documents(spark):
    docs = []
    for i in range(10):
        terms = ["all"]
        if i < 9:
            terms.append("nine")
        if i < 2:
            terms.append("two")
        if i == 0:
            terms += ["rep"] * 20
        docs.append((i, terms))
    return spark.createDataFrame(docs, "id int, ngrams array<string>")


def test_vocabulary_and_idf_example(spark):
    docs = _ten_documents(spark)
    vocab = features.vocabulary(docs)
    assert [r["term"] for r in vocab.orderBy("idx").collect()] == ["rep", "nine", "two"]
    idf = {r["term"]: r["idf"] for r in features.idf_weights(10, vocab).collect()}
    assert idf["rep"] == pytest.approx(1.704748, abs=1e-6)
    assert idf["nine"] == pytest.approx(0.095310, abs=1e-6)
    assert idf["two"] == pytest.approx(1.299283, abs=1e-6)


def test_vocabulary_does_not_depend_on_partitioning(spark, sf001):
    from reviewsense.plans import inputs

    text = features.text_features(inputs.review_table(spark, sf001)).select("ngrams")
    a = [tuple(r) for r in features.vocabulary(text, vocab_size=500).orderBy("idx").collect()]
    b = [tuple(r) for r in features.vocabulary(text.repartition(7), vocab_size=500).orderBy("idx").collect()]
    assert a == b


def test_approx_vocabulary_within_bounds(spark, sf001):
    from reviewsense.plans import inputs

    text = features.text_features(inputs.review_table(spark, sf001)).select("ngrams").repartition(4).persist()
    size = 300
    exact = {r["term"]: r["total"] for r in features.term_stats(text).collect()}
    docs = {r["term"]: r["docs"] for r in features.term_stats(text).collect()}
    n = text.count()
    assert len(exact) > 1000
    total = sum(exact.values())
    approx = features.approx_vocabulary(text, vocab_size=size, counters=400).collect()
    assert len(approx) <= size
    kept = sorted((t for t in exact if docs[t] <= 0.9 * n), key=lambda t: (-exact[t], t))
    cutoff = exact[kept[size - 1]]
    returned = {r["term"]: r["total"] for r in approx}
    for term, est in returned.items():
        assert abs(est - exact[term]) <= 0.001 * total
        assert exact[term] >= cutoff - 0.002 * total
        assert docs[term] <= 0.9 * n + 0.001 * n
    for term in kept:
        if exact[term] > cutoff + 0.002 * total:
            assert term in returned
    text.unpersist()


def test_assembled_positions(spark):
    table = spark.createDataFrame(
        [("r1", 3, 0, 2)], "review_id string, neutral_word_counts bigint, positive_word_counts bigint, negative_word_counts bigint"
    )
    weights = spark.createDataFrame([("r1", 0, 1.5), ("r1", 4, 2.0)], "review_id string, idx int, value double")
    got = sorted(tuple(r) for r in features.assembled(table, weights, 5, ["review_id"]).collect())
    assert got == [("r1", 0, 1.5), ("r1", 4, 2.0), ("r1", 5, 3.0), ("r1", 7, 2.0)]


def test_reference_stop_list_is_spark_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    from reviewsense.plans.reference_sql import ENGLISH_STOP_WORDS

    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_runs_of_one_token_are_the_tokens(spark):
    from pyspark.ml.feature import NGram

    docs = spark.createDataFrame([("a b  c the a",), ("",), (None,), ("  ",)], "body string")
    found = features.text_features(docs)
    assert not any(isinstance(stage, NGram) for stage in features.text_stages(1))
    for r in NGram(n=1, inputCol="filtered", outputCol="joined").transform(found).collect():
        assert r["ngrams"] == r["joined"]
    assert [r["ngrams"] for r in features.text_features(docs, n=2).limit(1).collect()] == [["b ", " c"]]
