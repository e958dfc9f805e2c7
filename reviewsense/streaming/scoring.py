"""Score delivered review versions with a stored model as deliveries stream in.

The model and its lexicon are loaded once, before the stream starts. Exact
repeats (same review id and delivery time) are dropped with streaming
deduplication. There is no watermark: delivery files may be picked up in any
order, and a watermark would silently drop rows older than it. The state
therefore keeps every (review id, delivery time) key seen; for long-running
streams use the RocksDB state store provider, which keeps it on local disk
and checkpoints it incrementally. Each batch is scored like any table, with a
lexicon of any size, and written to a folder named by the batch; a batch that
runs again after a restart replaces its own folder, so each row appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsense.models import classifiers as M
from reviewsense.models.store import load_model
from reviewsense.operators.lexicon import add_lexicon_counts, collect_word_sets
from reviewsense.streaming.updates import UPDATE_SCHEMA


def run_scoring_stream(
    spark: SparkSession,
    source_path: str,
    model_location: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every delivery file available under ``source_path``; return the output table."""
    model, classes = load_model(spark, model_location)
    lexicon = collect_word_sets(classes) or classes
    stream = (
        spark.readStream.schema(UPDATE_SCHEMA)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(source_path)
    )
    distinct = stream.dropDuplicates(["review_id", "received_at"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("review_id", "received_at", F.col("text").alias("body"))
        scored = M.score(model, add_lexicon_counts(rows, lexicon, text_col="body"))
        scored.select("review_id", "received_at", "prediction", *M.PROBABILITY_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{output_path}/batch={batch_id}")

    query = (
        distinct.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_path).drop("batch")
