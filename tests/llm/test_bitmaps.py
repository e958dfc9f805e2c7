"""Bitmaps of values hold all of them and few others."""

import numpy as np
from pyspark.sql import functions as F

from reviewsense.llm import bitmaps


def test_rows_are_found_by_their_values(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("block"))
    some = rows.where("id % 7 = 0").select("block")
    found = [r["id"] for r in bitmaps.among(rows, F.col("block"), some).collect()]
    assert len(found) == len(set(found)) and {i for i in range(0, 20000, 7)} <= set(found) and len(found) < 2900
    values = np.array([r["block"] for r in rows.orderBy("id").collect()]).view(np.uint64)
    assert np.flatnonzero(bitmaps.holds(bitmaps.collected(some), values)).tolist() == sorted(found)
    assert bitmaps.among(rows, F.col("block"), some.limit(0)).count() == 0
