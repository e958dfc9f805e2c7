"""Labels, dates, polarity and hashing on hand-made rows (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from reviewsense.functions import (
    is_decimal,
    name_label,
    parse_review_date,
    polarity_class,
    polarity_value,
    star_label,
    stored_stars,
    unit_hash,
)


def test_star_labels_and_stored_stars(spark):
    stars = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 4.5, 1.5, 2.5, 3.5, None, float("nan")]
    df = spark.createDataFrame([(s,) for s in stars], "stars double")
    got = {
        (r["stars"] if r["stars"] == r["stars"] else "nan"): (r["label"], r["kept"])
        for r in df.select("stars", star_label("stars").alias("label"), stored_stars("stars").alias("kept")).collect()
    }
    assert got[0.0] == (0.0, 0) and got[1.0][0] == 0.0 and got[2.0][0] == 0.0
    assert got[3.0] == (2.0, 3)
    assert got[4.0][0] == 1.0 and got[5.0][0] == 1.0 and got[6.0] == (1.0, 6)
    assert got[4.5] == (1.0, 4)
    assert got[1.5][0] == 0.0
    assert got[2.5][0] is None and got[3.5][0] is None
    assert got[None][0] is None and got["nan"][0] is None


def test_name_labels_are_exact(spark):
    names = ["positive", "negative", "neutral", "Positive", " neutral", "mixed", "", None, "pos"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", name_label("n").alias("label")).collect())
    assert got["positive"] == 1.0 and got["negative"] == 0.0 and got["neutral"] == 2.0
    assert all(got[n] is None for n in ["Positive", " neutral", "mixed", "", None, "pos"])


def test_strict_utc_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [
            "2020-01-02 03:04:05",
            "2020-01-02",
            "2020-01-02 03:04:05.6",
            "nope",
            "",
            "2020-13-02 03:04:05",
            "2020-02-30 03:04:05",
            "2020-01-02 24:00:00",
            "2020-01-02 03:04:60",
            "2020-1-02 03:04:05",
            "2020-01-02 03:04:05\n",
            " 2020-01-02 03:04:05",
            None,
        ]
        df = spark.createDataFrame([(t,) for t in texts], "d string")
        got = dict(
            df.select("d", F.unix_timestamp(parse_review_date("d")).alias("epoch")).collect()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert got["2020-01-02 03:04:05"] == expected
    assert all(v is None for k, v in got.items() if k != "2020-01-02 03:04:05")


def test_polarity_parsing_and_bands(spark):
    values = ["1.9", "+1.2", " -2.5 ", "NaN", "0.1", "-0.1", "0.11", "-0.11", "x", "", "1,5", "n/a", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    rows = df.select(
        "p", is_decimal("p").alias("ok"), polarity_class(polarity_value("p")).alias("cls")
    ).collect()
    got = {r["p"]: (r["ok"], r["cls"]) for r in rows}
    assert got["1.9"] == (True, 1.0)
    assert got["+1.2"] == (True, 1.0)
    assert got[" -2.5 "] == (True, 0.0)
    assert got["NaN"] == (True, 2.0)
    assert got["0.1"] == (True, 2.0) and got["-0.1"] == (True, 2.0)
    assert got["0.11"] == (True, 1.0) and got["-0.11"] == (True, 0.0)
    for bad in ["x", "", "1,5", "n/a", None]:
        assert got[bad][0] is False


def test_unit_hash_matches_known_digest(spark):
    row = spark.createDataFrame([("7",)], "k string").select(
        (unit_hash("12345:", "k") * 4294967296).cast("bigint").alias("v")
    ).first()
    assert row["v"] == 700233557
