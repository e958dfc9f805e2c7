"""Lexicon classes and counts on a hand-made lexicon (made up for the test)."""

from pyspark.sql import functions as F

from reviewsense.operators.lexicon import (
    add_lexicon_counts,
    lexicon_classes,
    lexicon_rejects,
    lexicon_tokens,
)

LEXICON = [
    (1, "good", "1.9"),
    (2, "  Bad  ", "-2.5"),
    (3, "okay", "0.1"),
    (4, "meh", "-0.1"),
    (5, "fine", "0.11"),
    (6, "dull", "-0.11"),
    (7, "twice", "2.0"),
    (8, "TWICE", "-2.0"),
    (9, "don't", "-1.0"),
    (10, ":)", "2.0"),
    (11, "broken", "x"),
    (12, None, "1.0"),
]

BODIES = [
    (1, "Good good, BAD!", 2, 1, 0),
    (2, "it was okay", 0, 0, 1),
    (3, "not good", 1, 0, 0),
    (4, "good,bad", 0, 0, 0),
    (5, "Don't stop :)", 0, 0, 0),
    (6, "Café 123", 0, 0, 0),
    (7, "meh\tfine\nGOOD", 2, 0, 1),
    (8, "dull twice", 0, 2, 0),
    (9, "", 0, 0, 0),
    (10, "!!!", 0, 0, 0),
    (11, None, 0, 0, 0),
    (12, "good\x0bbad", 1, 1, 0),
]


def _lexicon(spark):
    return spark.createDataFrame(
        [(n, w, p, None, None) for n, w, p in LEXICON],
        "line_no bigint, word string, polarity string, std_dev string, scores_raw string",
    )


def test_classes_follow_the_last_valid_line(spark):
    got = {r["word"]: (r["word_class"], r["line_no"]) for r in lexicon_classes(_lexicon(spark)).collect()}
    assert got["good"] == (1.0, 1)
    assert got["bad"] == (0.0, 2)
    assert got["okay"][0] == 2.0 and got["meh"][0] == 2.0
    assert got["fine"][0] == 1.0 and got["dull"][0] == 0.0
    assert got["twice"] == (0.0, 8)
    assert got["don't"][0] == 0.0 and got[":)"][0] == 1.0
    assert "broken" not in got and None not in got


def test_rejects_give_a_reason_per_line(spark):
    got = {r["line_no"]: r["reason"] for r in lexicon_rejects(_lexicon(spark)).collect()}
    assert got == {7: "superseded", 11: "bad_polarity", 12: "null_word"}


def test_counts_inline_and_join_agree(spark):
    bodies = spark.createDataFrame(
        [(i, b) for i, b, *_ in BODIES], "id bigint, body string"
    )
    classes = lexicon_classes(_lexicon(spark))
    inline = add_lexicon_counts(bodies, classes, method="inline")
    joined = add_lexicon_counts(bodies, classes, method="join", key=["id"])
    cols = ["id", "positive_word_counts", "negative_word_counts", "neutral_word_counts"]
    expected = {(i, p, n, u) for i, _, p, n, u in BODIES}
    assert {tuple(r) for r in inline.select(*cols).collect()} == expected
    assert {tuple(r) for r in joined.select(*cols).collect()} == expected


def test_counts_are_stable_under_repartitioning(spark):
    bodies = spark.createDataFrame([(i, b) for i, b, *_ in BODIES], "id bigint, body string")
    classes = lexicon_classes(_lexicon(spark))
    a = add_lexicon_counts(bodies, classes).collect()
    b = add_lexicon_counts(bodies.repartition(5), classes).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_letter_tokens_keep_positions(spark):
    df = spark.createDataFrame([("r1", "Don't  stop, GOOD!"), ("r2", None), ("r3", "  ")], "review_id string, text string")
    got = [tuple(r) for r in lexicon_tokens(df).orderBy("review_id", "pos").collect()]
    assert got == [("r1", 1, "dont"), ("r1", 2, "stop"), ("r1", 3, "good")]
    assert lexicon_tokens(df).where(F.col("review_id") != "r1").count() == 0


def test_inline_and_join_counts_agree_on_sample_reviews(spark, sf001):
    from reviewsense.plans import inputs

    reviews = inputs.raw_reviews(spark, sf001).select("review_id", "text").distinct()
    classes = inputs.word_classes(spark, sf001)
    cols = ["review_id", "positive_word_counts", "negative_word_counts", "neutral_word_counts"]
    inline = add_lexicon_counts(reviews, classes, text_col="text", method="inline").select(*cols)
    joined = add_lexicon_counts(reviews, classes, text_col="text", method="join", key=["review_id"]).select(*cols)
    assert inline.exceptAll(joined).count() == 0
    assert joined.exceptAll(inline).count() == 0


def test_words_are_counted_in_batches_of_texts(spark):
    bodies = spark.createDataFrame([(1, "good")], "id bigint, body string")
    plan = add_lexicon_counts(bodies, lexicon_classes(_lexicon(spark)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan
