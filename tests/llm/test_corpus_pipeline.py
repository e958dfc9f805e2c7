"""The whole preparation of a small corpus (texts made up for the test)."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import SCHEMA


def test_each_stage_keeps_clean_documents(spark, scratch):
    rng = random.Random(8)
    words = {
        "en": "the of and to in is that it was for on are with they be at this have from".split(),
        "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein".split(),
    }
    rows = [(i, " ".join(rng.choices(words[lang], k=90)), lang, "web") for i, lang in enumerate(["en", "de"] * 30)]
    item = " ".join(rng.choices(words["en"], k=20))
    rows += [(100, rows[4][1], "en", "web"), (101, f"{rows[6][1]} {item} {rows[8][1]}", "en", "web"), (102, None, "en", "web")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "the")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    # a copy, a document with a benchmark passage and one without text are gone
    assert [r["doc_id"] for r in found] == list(range(60))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = [len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for _, text, *_ in rows[:60]]
    assert [r["n_tokens"] for r in found] == sizes
    assert [r["start"] for r in found] == [sum(sizes[:i]) for i in range(60)]
