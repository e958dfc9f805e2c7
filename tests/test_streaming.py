"""Streaming jobs against their batch counterparts on hand-made deliveries (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.plans import jobs
from reviewsense.operators.profiles import monthly_counts, monthly_trend
from reviewsense.streaming import business_trend, class_counts, updates

RAW = "review_id string, user_id string, business_id string, stars double, text string, date string"
UPD = RAW + ", received_at timestamp"


def _lexicon(spark):
    return spark.createDataFrame(
        [(1, "good", "2.0", None, None), (2, "bad", "-2.0", None, None)],
        "line_no bigint, word string, polarity string, std_dev string, scores_raw string",
    )


def _t(hour):
    return dt.datetime(2027, 1, 2, hour)


def test_update_stream_equals_batch_upsert(spark, scratch):
    base = spark.createDataFrame(
        [
            ("r1", "u", "b", 5.0, "good", "2020-01-02 03:04:05"),
            ("r2", "u", "b", 1.0, "bad", "2020-01-02 03:04:05"),
        ],
        RAW,
    )
    # the newer r1 version arrives first; the older one in a later file
    phase0 = spark.createDataFrame(
        [
            ("r1", "u", "b", 1.0, "bad now", "2020-01-02 03:04:05", _t(5)),
            ("r3", "u", "b", 4.0, "good late", "2013-05-06 07:08:09", _t(1)),
            ("r3", "u", "b", 4.0, "good late", "2013-05-06 07:08:09", _t(1)),
        ],
        UPD,
    )
    phase1 = spark.createDataFrame(
        [
            ("r1", "u", "b", 5.0, "good again", "2020-01-02 03:04:05", _t(2)),
            ("r2", "u", "b2", 2.0, "moved", "2020-01-02 03:04:05", _t(3)),
            ("r4", "u", "b", None, "no label", "2020-01-02 03:04:05", _t(4)),
        ],
        UPD,
    )
    lexicon = _lexicon(spark)
    batch_path = f"{scratch}/batch"
    jobs.ingest_reviews(spark, base, lexicon, batch_path)
    jobs.upsert_review_updates(spark, phase0.unionByName(phase1), lexicon, batch_path)
    expected = sorted(map(tuple, jobs.review_table(spark, batch_path).read().collect()))

    table_path, checkpoint, source = f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/source"
    updates.load_base(spark, base, lexicon, table_path)
    phase0.write.parquet(f"{source}/phase-0")
    updates.apply_update_stream(spark, f"{source}/*", lexicon, table_path, checkpoint)
    phase1.repartition(2).write.parquet(f"{source}/phase-1")
    table = updates.apply_update_stream(spark, f"{source}/*", lexicon, table_path, checkpoint)
    got = sorted(map(tuple, updates.current_rows(table).collect()))
    assert got == expected
    r1 = [r for r in got if r[0] == "r1"]
    assert len(r1) == 1 and r1[0][1] == "bad now"

    # a restart with nothing new changes nothing
    again = updates.apply_update_stream(spark, f"{source}/*", lexicon, table_path, checkpoint)
    assert sorted(map(tuple, updates.current_rows(again).collect())) == expected

    # compaction folds the changes into the base without changing the rows
    again.compact()
    assert again.base_covers() >= 0
    assert sorted(map(tuple, updates.current_rows(again).collect())) == expected


def test_replayed_batch_is_applied_once(spark, scratch):
    table = updates.ChangeLogTable(spark, f"{scratch}/t")
    updates.load_base(spark, spark.createDataFrame([], RAW), _lexicon(spark), table.path)
    rows = spark.createDataFrame(
        [("r1", "x", 1.0, "u", 5, dt.datetime(2020, 1, 1), "b", 0, 0, 0, _t(1))],
        updates.VERSIONED_TABLE_SCHEMA,
    )
    table.append_batch(rows, 0)
    table.append_batch(rows, 0)
    assert len(table.committed_batches()) == 1
    assert table.read().count() == 1


def test_class_counts_count_each_review_once(spark, scratch):
    rows = [
        ("a", "u", "b", 5.0, "x", "d"),
        ("b", "u", "b", 1.0, "x", "d"),
        ("c", "u", "b", 2.5, "x", "d"),
    ]
    repeat = [("a", "u", "b", 5.0, "x", "d"), ("d", "u", "b", 3.0, "x", "d")]
    source, table_path, checkpoint = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/cp"
    spark.createDataFrame(rows, RAW).write.parquet(f"{source}/phase-0")
    class_counts.run_class_counts(spark, f"{source}/*", table_path, checkpoint)
    spark.createDataFrame(repeat, RAW).write.parquet(f"{source}/phase-1")
    table = class_counts.run_class_counts(spark, f"{source}/*", table_path, checkpoint)
    got = {r["label"]: r["n"] for r in table.read().collect()}
    assert got == {C.POSITIVE: 1, C.NEGATIVE: 1, C.NEUTRAL: 1}


def test_business_trend_takes_back_what_corrected_reviews_counted(spark, scratch):
    day, later = "2020-01-02 03:04:05", "2020-03-01 00:00:00"
    base = spark.createDataFrame(
        [("r1", "u", "b", 5.0, "good", day), ("r2", "u", "b", 1.0, "bad", day), ("r3", "u", "b", 3.0, "so", later), ("r9", "u", "c", 3.0, "so", later)], RAW
    )
    phases = [
        [("r1", "u", "b", 1.0, "bad now", day, _t(5)), ("r4", "u", "b", 4.0, "late", "2013-05-06 07:08:09", _t(1))],
        # an older version of r1, r1 again as delivered before, a newer r4, rows the table refuses
        [("r1", "u", "b", 5.0, "good", day, _t(2)), ("r1", "u", "b", 1.0, "bad now", day, _t(5)), ("r4", "u", "b", 2.0, "late", "2013-05-06 07:08:09", _t(6))],
        [("r2", "u", "b", 2.5, "no label", day, _t(8)), ("r5", "u", "b", 1.0, "no date", "nope", _t(8)), ("r3", "u", "b", 5.0, "good", later, _t(9))],
    ]
    lexicon, path, source = _lexicon(spark), f"{scratch}/trend", f"{scratch}/src"
    table = jobs.ingest_reviews(spark, base, lexicon, f"{scratch}/batch").table
    business_trend.BusinessTrend(spark, path).start(table.read())
    delivered = spark.createDataFrame([], UPD)
    for i, rows in enumerate(phases):
        phase = spark.createDataFrame(rows, UPD)
        phase.write.parquet(f"{source}/phase-{i}")
        trend = business_trend.run_business_trend(spark, f"{source}/*", path, f"{scratch}/cp", compact_every=2)
        delivered = delivered.unionByName(phase)
        merged = f"{scratch}/merged-{i}"
        jobs.ingest_reviews(spark, base, lexicon, merged)
        want = jobs.upsert_review_updates(spark, delivered, lexicon, merged).table.read()
        got = sorted(map(tuple, trend.read().collect()))
        assert got == sorted(map(tuple, monthly_trend(monthly_counts(want)).collect()))
    assert [r[2:6] for r in got if r[0] == "b"] == [(1, 1, 0, 0), (2, 2, 0, 0), (1, 0, 1, 0)]
    assert [r[7] for r in got if r[0] == "b"] == [None, 0.0, 2.0]


def test_a_stopped_batch_of_the_trend_is_counted_once(spark, scratch, monkeypatch):
    trend = business_trend.BusinessTrend(spark, f"{scratch}/trend")
    trend.start(spark.createDataFrame([], C.REVIEW_TABLE_SCHEMA))
    batch = spark.createDataFrame([("r1", "u", "b", 5.0, "good", "2020-01-02 03:04:05", _t(1))], UPD)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(trend.ledger, "append_batch", stop)  # after the counts, before the ledger
        try:
            trend.apply(batch, 0)
        except InterruptedError:
            pass
    for _ in range(2):
        trend.apply(batch, 0)
        assert [r["reviews"] for r in trend.read().collect()] == [1]
    trend.apply(batch.withColumn("stars", F.lit(1.0)).withColumn("received_at", F.lit(_t(2))), 1)
    assert [(r["reviews"], r["negative"]) for r in trend.read().collect()] == [(1, 1)]
