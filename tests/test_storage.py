"""Keyed table, JSON-lines and TSV round trips on hand-made rows (made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.plans import jobs
from reviewsense.sources import (
    KeyedTable,
    read_lexicon_tsv,
    read_reviews_json,
    write_lexicon_tsv,
    write_reviews_json,
)

RAW = "review_id string, user_id string, business_id string, stars double, text string, date string"


def _lexicon(spark):
    return spark.createDataFrame(
        [(1, "good", "2.0", None, None), (2, "bad", "-2.0", None, None)],
        "line_no bigint, word string, polarity string, std_dev string, scores_raw string",
    )


def test_keyed_sink_semantics(spark, scratch):
    raw = spark.createDataFrame(
        [
            ("r1", "u", "b1", 5.0, "good", "2020-01-02 03:04:05"),
            ("r1", "u", "b1", 5.0, "good", "2020-01-02 03:04:05"),
            ("r2", "u", "b1", 1.0, "bad bad", "2020-01-02 03:04:05"),
            ("r3", "u", "b1", 3.0, "meh", "nope"),
            ("r4", "u", "b1", 2.5, "odd", "2020-01-02 03:04:05"),
        ],
        RAW,
    )
    path = f"{scratch}/table"
    first = jobs.ingest_reviews(spark, raw, _lexicon(spark), path)
    rows = {r["review_id"]: r for r in first.table.read().collect()}
    assert set(rows) == {"r1", "r2"}
    assert rows["r2"]["negative_word_counts"] == 2 and rows["r1"]["positive_word_counts"] == 1
    assert [r["review_id"] for r in first.rejects.collect()] == ["r3"]

    again = jobs.ingest_reviews(spark, raw, _lexicon(spark), path)
    assert sorted(map(tuple, again.table.read().collect())) == sorted(map(tuple, first.table.read().collect()))

    changed = spark.createDataFrame(
        [
            ("r1", "u", "b1", 1.0, "bad now", "2020-01-02 03:04:05"),
            ("r2", "u", "b2", 1.0, "moved", "2020-01-02 03:04:05"),
        ],
        RAW,
    )
    jobs.ingest_reviews(spark, changed, _lexicon(spark), path)
    table = jobs.review_table(spark, path).read()
    r1 = table.where("review_id = 'r1'").collect()
    assert len(r1) == 1 and r1[0]["body"] == "bad now" and r1[0]["label"] == 0.0
    assert table.where("review_id = 'r2'").count() == 2


def test_uncommitted_version_is_invisible(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", C.REVIEW_TABLE_SCHEMA, C.REVIEW_KEY)
    table.create_if_absent()
    row = spark.createDataFrame(
        [("r", "x", 1.0, "u", 5, dt.datetime(2020, 1, 1), "b", 0, 0, 0)], C.REVIEW_TABLE_SCHEMA
    )
    table.write_version(row, commit=False)
    assert table.read().count() == 0
    table.merge(row)
    assert table.read().count() == 1


def test_merge_with_order_keeps_newest(spark, scratch):
    schema = "k string, v string, t long"
    table = KeyedTable(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema, ["k"])
    table.create_if_absent()
    table.merge(spark.createDataFrame([("a", "new", 2), ("b", "one", None)], schema), order_col="t")
    table.merge(spark.createDataFrame([("a", "old", 1), ("b", "two", 5)], schema), order_col="t")
    got = {r["k"]: r["v"] for r in table.read().collect()}
    assert got == {"a": "new", "b": "two"}


def test_json_round_trip_keeps_odd_values(spark, scratch):
    rows = [
        ("r1", "u", "b", float("nan"), "tab\there\nnew line", "2020-01-02 03:04:05"),
        ("r2", "u", "b", None, None, None),
        ("r3", "u", "b", 4.5, "", "  "),
        ("r3", "u", "b", 4.5, "", "  "),
        ("r4", "u", "b", 1.0, "émoji 😀 – ünïcode", "2020-01-02"),
    ]
    df = spark.createDataFrame(rows, RAW)
    write_reviews_json(df.withColumn("useful", F.lit(3)), f"{scratch}/json")
    back = read_reviews_json(spark, f"{scratch}/json")
    assert back.columns == ["review_id", "user_id", "business_id", "stars", "text", "date"]

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(norm, back.collect()), key=repr) == sorted(map(norm, df.collect()), key=repr)


def test_broken_json_lines_are_rejects(spark, scratch):
    # made-up lines, some broken on purpose
    whole = '{"review_id":"r1","user_id":"u","business_id":"b","stars":5.0,"text":"good","date":"2020-01-02 03:04:05"}'
    broken = [whole[:60], "no json", '{"review_id":"r2","stars":"many"}']
    lines = spark.createDataFrame([(line,) for line in [whole, "", *broken]], "value string")
    lines.write.text(f"{scratch}/json")
    result = jobs.ingest_reviews_json(spark, f"{scratch}/json", _lexicon(spark), f"{scratch}/table")
    assert [r["review_id"] for r in result.table.read().collect()] == ["r1"]
    assert sorted(r["broken_line"] for r in result.rejects.collect()) == sorted(broken)
    assert result.rejects.count() == 3


def test_tsv_round_trip_numbers_lines(spark, scratch):
    lexicon = spark.createDataFrame(
        [
            (1, '"quoted', "1.4", "0.5", "[1, 2]"),
            (2, "  padded ", "x", None, None),
            (3, None, None, None, None),
            (4, "good", "", "0.1", "[]"),
        ],
        "line_no bigint, word string, polarity string, std_dev string, scores_raw string",
    )
    write_lexicon_tsv(lexicon, f"{scratch}/lexicon")
    back = {r["line_no"]: tuple(r) for r in read_lexicon_tsv(spark, f"{scratch}/lexicon").collect()}
    assert back[1] == (1, '"quoted', "1.4", "0.5", "[1, 2]")
    assert back[2] == (2, "  padded ", "x", None, None)
    assert back[3] == (3, None, None, None, None)
    assert back[4] == (4, "good", None, "0.1", "[]")


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, f"{scratch}/none", C.REVIEW_TABLE_SCHEMA, C.REVIEW_KEY).read()
