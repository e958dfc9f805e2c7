"""Running count of distinct labelled reviews per class over a stream of review files.

Seen review ids live in the stream's checkpointed deduplication state, so a
review repeated in a later batch, or replayed after a restart, is counted
once. Each batch commits the complete counts as a new table version tagged
with its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C
from reviewsense.functions import star_label
from reviewsense.sources import KeyedTable

COUNTS_SCHEMA = T.StructType(
    [T.StructField("label", T.DoubleType()), T.StructField("n", T.LongType())]
)


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COUNTS_SCHEMA, ["label"])


def run_class_counts(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> KeyedTable:
    """Consume the review files available under ``source_path``; return the counts table."""
    table = counts_table(spark, table_path)
    stream = (
        spark.readStream.schema(C.RAW_REVIEW_SCHEMA)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(source_path)
    )
    labelled = stream.select("review_id", star_label("stars").alias("label")).where(
        F.col("label").isNotNull()
    )
    counts = labelled.dropDuplicates(["review_id"]).groupBy("label").agg(F.count(F.lit(1)).alias("n"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.latest_tag() != tag:
            table.write_version(batch, tag=tag)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
