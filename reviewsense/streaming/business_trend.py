"""Monthly sentiment per business, kept current while review deliveries stream in.

A corrected review must take back what its earlier version counted. So next to the
monthly counts the job keeps a ledger: key, label and delivery time of each stored
review, without its text. Each batch is looked up in the ledger. Its rows that are
newer than the stored version add one to their month, and take one from where the
stored version was counted; an older version that arrives late changes nothing.

Each batch commits the new counts, tagged with its id, before it enters the ledger.
A batch that runs again after a stop finds its tag and leaves the counts alone, or
finds neither and is applied as if for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C
from reviewsense.operators.profiles import MONTH_COUNTS, monthly_counts, monthly_trend
from reviewsense.operators.reviews import delivered_labels
from reviewsense.sources import KeyedTable
from reviewsense.streaming.updates import UPDATE_SCHEMA, ChangeLogTable

LEDGER_SCHEMA = T.StructType(
    [
        *[f for f in C.REVIEW_TABLE_SCHEMA.fields if f.name in (*C.REVIEW_KEY, "label")],
        T.StructField("received_at", T.TimestampType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("month", T.DateType()),
        *[T.StructField(name, T.LongType()) for name in MONTH_COUNTS],
    ]
)


class BusinessTrend:
    """The monthly counts below ``path`` and the ledger they are kept with."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = ChangeLogTable(spark, f"{path.rstrip('/')}/ledger", LEDGER_SCHEMA)
        self.counts = KeyedTable(spark, f"{path.rstrip('/')}/counts", COUNTS_SCHEMA, ("business_id", "month"))

    def start(self, table: DataFrame) -> None:
        """Count the rows of the review table, unless that has been done."""
        if not self.ledger.base.exists():
            rows = table.select(*C.REVIEW_KEY, "label").withColumn("received_at", F.lit(None).cast("timestamp"))
            self.ledger.base.write_version(rows, tag="base")
        if not self.counts.exists():
            self.counts.write_version(monthly_counts(self.ledger.base.read()), tag="base")

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Count a delivery, once per ``batch_id``."""
        tag = f"batch-{batch_id}"
        delivered = delivered_labels(updates).persist()
        try:
            if self.counts.latest_tag() != tag:
                self.counts.write_version(self._recounted(delivered), tag=tag)
            self.ledger.append_batch(delivered, batch_id)
        finally:
            delivered.unpersist()

    def _recounted(self, delivered: DataFrame) -> DataFrame:
        """The counts after a delivery; each month it touches is replaced."""
        stored = self.ledger.read().select(
            *C.REVIEW_KEY, F.col("label").alias("old_label"), F.col("received_at").alias("old_time"), F.lit(1).alias("known")
        )
        # the delivery is the small side: its keys can be broadcast to the ledger
        held = stored.join(delivered.select(*C.REVIEW_KEY), list(C.REVIEW_KEY), "left_semi")
        newer = delivered.join(held, list(C.REVIEW_KEY), "left").where(
            F.col("old_time").isNull() | (F.col("old_time") <= F.col("received_at"))
        )
        added = newer.select("business_id", "date", "label", F.lit(1).alias("times"))
        taken = newer.where("known = 1").select("business_id", "date", F.col("old_label").alias("label"), F.lit(-1).alias("times"))
        changes = monthly_counts(added.unionByName(taken), weight="times")
        both = self.counts.read().unionByName(changes)
        return both.groupBy("business_id", "month").agg(*[F.sum(name).alias(name) for name in MONTH_COUNTS])

    def read(self) -> DataFrame:
        """The current figures, one row per business and month with reviews."""
        return monthly_trend(self.counts.read())


def run_business_trend(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 8,
) -> BusinessTrend:
    """Count every delivery file available under ``source_path``; return the trend.

    :meth:`BusinessTrend.start` must have counted the review table before. Run it
    again with the same paths when more deliveries have arrived.
    """
    trend = BusinessTrend(spark, table_path)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        trend.apply(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            trend.ledger.compact()

    stream = (
        spark.readStream.schema(UPDATE_SCHEMA)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(source_path)
    )
    query = (
        stream.writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return trend
