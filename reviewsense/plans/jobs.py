"""Composite jobs: ingest, merge a delivery, store and reload."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.operators.learned_lexicon import recount
from reviewsense.operators.lexicon import lexicon_classes
from reviewsense.operators.reviews import prepare_rejects, prepare_reviews, prepare_updates
from reviewsense.sources import KeyedTable, broken_review_lines, read_reviews_json


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed review table stored at ``path``."""
    return KeyedTable(spark, path, C.REVIEW_TABLE_SCHEMA, C.REVIEW_KEY)


@dataclass
class IngestResult:
    table: KeyedTable
    version: int
    rejects: DataFrame


def ingest_reviews(
    spark: SparkSession, raw: DataFrame, lexicon: DataFrame, table_path: str
) -> IngestResult:
    """Label, parse, count and upsert raw reviews into the keyed table.

    Creates the table when absent. Rows whose stars give no label are
    dropped; labelled rows with a null key column are returned as rejects and
    not stored. Each stored row replaces any row with its key, so running the
    same ingest again leaves the table unchanged.
    """
    table = review_table(spark, table_path)
    table.create_if_absent()
    rows = prepare_reviews(raw, lexicon_classes(lexicon))
    version = table.merge(rows, tag="ingest")
    return IngestResult(table, version, prepare_rejects(raw))


def ingest_reviews_json(
    spark: SparkSession, json_path: str, lexicon: DataFrame, table_path: str
) -> IngestResult:
    """:func:`ingest_reviews` reading JSON-lines review files with the fixed schema.

    The rejects also hold each line that could not be read, in ``broken_line``.
    """
    result = ingest_reviews(spark, read_reviews_json(spark, json_path), lexicon, table_path)
    broken = broken_review_lines(spark, json_path)
    result.rejects = result.rejects.unionByName(broken, allowMissingColumns=True)
    return result


def copy_table(
    rows: DataFrame, format: str, options: dict[str, str], key: Sequence[str] = C.REVIEW_KEY
) -> DataFrame:
    """Write ``rows`` through any Spark connector and read them back from there.

    ``format`` and ``options`` go to the connector as they are (``path`` for file
    formats, ``url`` and ``dbtable`` for JDBC, and so on), for writing and for
    reading. When the target holds rows already, only those whose ``key`` it lacks are
    added, so copying again leaves one row per key. A stored row that differs from its
    source is an error: a plain connector cannot replace it, and nothing is deleted.
    """
    spark = rows.sparkSession

    def stored() -> DataFrame:
        return spark.read.format(format).options(**options).load().select(*rows.columns)

    try:
        rows.write.format(format).options(**options).mode("errorifexists").save()
    except AnalysisException as error:
        if not (error.getCondition() or "").endswith("ALREADY_EXISTS"):
            raise
        digest = F.xxhash64(*rows.columns)
        held = stored().select(*key, digest.alias("held"))
        changed = rows.select(*key, digest.alias("new")).join(held, list(key)).where("new != held")
        if not changed.isEmpty():
            raise ValueError("the target holds other versions of some rows; copy to a new target") from error
        missing = rows.join(held, list(key), "left_anti").select(*rows.columns)
        missing.write.format(format).options(**options).mode("append").save()
    return stored()


def upsert_review_updates(
    spark: SparkSession, updates: DataFrame, lexicon: DataFrame, table_path: str
) -> IngestResult:
    """Merge a delivery of new and changed reviews into the keyed table.

    Within the delivery the newest ``received_at`` per key wins; each winner
    replaces the stored row with its key. A changed date or business is a new
    key. The merged table is committed as one new version, so readers see
    either the old or the new table, never a mix.
    """
    table = review_table(spark, table_path)
    table.create_if_absent()
    rows = prepare_updates(updates, lexicon_classes(lexicon)).drop("received_at")
    version = table.merge(rows, tag="upsert")
    return IngestResult(table, version, prepare_rejects(updates))


def recount_reviews(spark: SparkSession, classes: DataFrame, table_path: str) -> KeyedTable:
    """Count lexicon words anew over the whole stored table, after the lexicon was replaced.

    ``classes`` (``word, word_class``) may be as large as the reviews' vocabulary.
    The recounted rows are committed as one new version, so readers see the old
    counts or the new ones, never a mix.
    """
    table = review_table(spark, table_path)
    table.write_version(recount(table.read(), classes), tag="recount")
    return table
