"""Corpus queries over a folder of tables, one function per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsense.llm import (
    contamination,
    language,
    line_dedup,
    minhash,
    mixing,
    personal_data,
    phrases,
    quality,
    secrets,
    simhash,
    token_counts,
    token_files,
    vector_codes,
)
from reviewsense.llm.common import documents
from reviewsense.llm.spans import span_digest
from reviewsense.session import new_work_dir


def tokenizer(name: str) -> str:
    """The JSON of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as model:
        return model.read()


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(documents(spark, folder))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, checksum and places."""
    return span_digest(personal_data.personal_data(documents(spark, folder)), personal_data.KINDS)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item."""
    return contamination.overlaps(
        documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document and web page, and whether it can be told.

    Documents have a ``doc_id``, pages a ``page_id``; the other id is null.
    """
    docs = language.document_texts(documents(spark, folder))
    pages = language.page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
    keyed = [t.withColumn("key", F.struct(F.lit(k).alias("table"), F.col("key").cast("long").alias("id"))) for k, t in (("doc", docs), ("page", pages))]
    found = language.identify(keyed[0].unionByName(keyed[1]))
    ids = [F.when(F.col("key.table") == k, F.col("key.id")).alias(f"{k}_id") for k in ("doc", "page")]
    return found.select(*ids, "lang", "confidence", "kept")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the token files."""
    index = token_files.write_token_files(
        documents(spark, folder), tokenizer("word_bpe_49k.json"), new_work_dir(spark, "tokens")
    )
    return token_files.read_token_files(index)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, checksum and places."""
    return span_digest(secrets.secret_spans(documents(spark, folder)), secrets.KINDS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(documents(spark, folder), tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, to reach its source's target."""
    return mixing.words_taken(documents(spark, folder))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document and whether it is kept."""
    return quality.judged_documents(documents(spark, folder)).drop("cleaned")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, folder))


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document by its word shingles, and the one kept."""
    return minhash.near_duplicates(documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, folder))


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each embedding, its error and that of its label."""
    return vector_codes.code_report(spark.read.parquet(f"{folder}/embeddings.parquet"))
