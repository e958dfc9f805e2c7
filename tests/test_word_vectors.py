"""Word vectors and text means (texts made up for the test)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewsense.operators import word_vectors as W


def _texts():
    rng = random.Random(2)
    food, room = (["soup", "bread", "salad", "tasty"], ["bed", "towel", "pillow", "clean"])
    return [[rng.choice(rng.choice([food, food, food, ["the"]]) if i % 2 else rng.choice([room, room, room, ["the"]])) for _ in range(12)] for i in range(200)]


@pytest.mark.parametrize("common", [3, 20_000])
def test_means_follow_from_word_vectors(spark, monkeypatch, common):
    monkeypatch.setattr(W, "COMMON_WORDS", common)
    monkeypatch.setattr(W, "WORDS_AT_ONCE", 100)
    texts = [*_texts(), [], None, ["once"], ["soup", "bed", "soup", "rare"], ["rare", "soup", "soup", "bed"]]
    texts += [["soup"], ["bed"], ["rare"]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, ngrams array<string>").repartition(4)
    vectors = W.word_vectors(docs, size=70).persist()
    words = {r["term"]: np.array(r["vector"]) / W.UNIT for r in vectors.collect()}
    assert set(words) == {w for t in texts for w in t or ()}
    assert all(np.linalg.norm(v) == pytest.approx(1, abs=1e-4) for v in words.values())
    assert min(words["soup"] @ words[w] for w in ("bread", "salad")) > 0.3 + max(words["soup"] @ words[w] for w in ("towel", "clean"))

    got = {r["id"]: r["vector"] for r in W.mean_vectors(docs, vectors, ["id"], 70).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = np.mean([words[w] for w in t], axis=0) if t else np.zeros(70)
        assert got[i] == pytest.approx(want, abs=1e-12)
    base = 200
    assert got[base + 3] == got[base + 4]  # the same words in another order, bit for bit


def test_a_word_whose_rows_come_from_two_tables_gets_one_vector(spark):
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    number = F.col("id")
    words = [F.concat(F.lit("w"), number % 500).alias("term"), F.lit(9).cast("long").alias("total"), F.xxhash64(number).alias("seed")]
    many = spark.range(50_000).select(*words, F.lit(3).cast("long").alias("weight"))
    few = spark.range(500).select(*words, F.lit(1).cast("long").alias("weight"))
    # both tables already lie by word, the large one in more partitions than the small one
    rows = many.repartition("term").unionByName(few.repartition("term"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        terms = [r["term"] for r in W.summed_directions(rows, 70).select("term").collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(terms) == len(set(terms)) == 500
