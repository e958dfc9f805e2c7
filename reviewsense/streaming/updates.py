"""Apply review deliveries arriving as files to the keyed review table.

Each micro-batch is prepared like a batch ingest (label, stored stars,
strict date, lexicon counts) and reduced to the newest version per key.
Rewriting the whole table per micro-batch would cost a full table write for
every batch, so the table is kept merge-on-read:

- ``base/`` is a versioned snapshot (:class:`KeyedTable`) with each row's
  ``received_at`` (null for rows loaded by the batch ingest);
- ``changes/`` holds one committed folder per micro-batch with that batch's
  prepared rows, so a batch costs a write of its own size;
- reading resolves, per key, the row with the latest ``received_at`` over the
  base and the changes newer than it, so an older version arriving in a
  later batch never replaces a newer one, whatever the batch split;
- every ``compact_every`` batches the resolved rows become a new base
  version that records the last batch it includes; older change folders are
  then ignored (never deleted).

Exactly once: progress lives in the stream checkpoint, and a batch folder is
marked committed only after its data is written. A batch replayed after a
failure finds its committed folder and is skipped; a half-written attempt
is never marked and never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C
from reviewsense.operators.lexicon import collect_word_sets, lexicon_classes
from reviewsense.operators.reviews import prepare_reviews, prepare_updates
from reviewsense.sources import KeyedTable, fs
from reviewsense.sources.keyed_table import merged_view

UPDATE_SCHEMA = T.StructType(
    [
        *[f for f in C.RAW_REVIEW_SCHEMA.fields],
        T.StructField("received_at", T.TimestampType()),
    ]
)

VERSIONED_TABLE_SCHEMA = T.StructType(
    [*C.REVIEW_TABLE_SCHEMA.fields, T.StructField("received_at", T.TimestampType())]
)

_MARKER = "_committed"


class ChangeLogTable:
    """Keyed review table as a base snapshot plus per-batch change folders.

    ``schema`` holds the review key, ``received_at`` and whatever else is kept.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = VERSIONED_TABLE_SCHEMA) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = KeyedTable(spark, f"{self.path}/base", schema, C.REVIEW_KEY)
        self.changes_path = f"{self.path}/changes"

    # -- change folders ---------------------------------------------------------
    def committed_batches(self, after: int = -1) -> dict[int, str]:
        """Batch id -> folder of the committed change folders with id > ``after``.

        Folder names carry the batch id, so only folders of interest have
        their commit marker checked.
        """
        out = {}
        for name in fs.list_children(self.spark, self.changes_path):
            if not name.startswith("batch="):
                continue
            batch_id = int(name[len("batch="):].split("-", 1)[0])
            folder = f"{self.changes_path}/{name}"
            if batch_id > after and fs.exists(self.spark, f"{folder}/{_MARKER}"):
                out[batch_id] = folder
        return out

    def base_covers(self) -> int:
        """The last batch folded into the base (-1 when none)."""
        tag = self.base.latest_tag() or ""
        return int(tag.split("=", 1)[1]) if tag.startswith("through=") else -1

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows as a committed change folder, once per batch id."""
        if batch_id in self.committed_batches(after=batch_id - 1):
            return
        folder = f"{self.changes_path}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(
            folder
        )
        fs.write_text(self.spark, f"{folder}/{_MARKER}", str(batch_id))

    # -- reading and compaction ---------------------------------------------------
    def read(self) -> DataFrame:
        """Newest version per key over the base and the changes newer than it."""
        covered = self.base_covers()
        folders = [f for _, f in sorted(self.committed_batches(after=covered).items())]
        rows = self.base.read()
        if not folders:
            return rows
        changes = self.spark.read.schema(self.schema).parquet(*folders)
        others = [c for c in rows.columns if c not in C.REVIEW_KEY]
        # the newest delivered version per key among the changes (small),
        # then applied to the base like a merge, without rewriting it
        newest = changes.groupBy(*C.REVIEW_KEY).agg(
            F.max_by(F.struct(*others), F.col("received_at")).alias("_row")
        )
        latest = newest.select(*C.REVIEW_KEY, "_row.*").select(*rows.columns)
        return merged_view(rows, latest, C.REVIEW_KEY, order_col="received_at")

    def compact(self) -> None:
        """Fold every committed change into a new base version."""
        batches = self.committed_batches(after=self.base_covers())
        if not batches:
            return
        self.base.write_version(self.read(), tag=f"through={max(batches)}")


def versioned_table(spark: SparkSession, path: str) -> ChangeLogTable:
    return ChangeLogTable(spark, path)


def load_base(spark: SparkSession, raw: DataFrame, lexicon: DataFrame, table_path: str) -> ChangeLogTable:
    """Create the table from the review dump when it has no committed base yet."""
    table = ChangeLogTable(spark, table_path)
    if not table.base.exists():
        rows = prepare_reviews(raw, lexicon_classes(lexicon)).withColumn(
            "received_at", F.lit(None).cast("timestamp")
        )
        table.base.write_version(rows, tag="base")
    return table


def apply_update_stream(
    spark: SparkSession,
    source_path: str,
    lexicon: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 8,
) -> ChangeLogTable:
    """Consume every delivery file available under ``source_path`` and return the table.

    Runs with an available-now trigger: it processes what is there, in
    batches of ``max_files_per_trigger`` files (all at once unless given), and stops. Run it again
    (same checkpoint) when more deliveries have arrived.
    """
    table = ChangeLogTable(spark, table_path)
    word_sets = collect_word_sets(lexicon_classes(lexicon))
    classes = word_sets if word_sets is not None else lexicon_classes(lexicon)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(prepare_updates(batch, classes), batch_id)
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    stream = (
        spark.readStream.schema(UPDATE_SCHEMA)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(source_path)
    )
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def current_rows(table: ChangeLogTable) -> DataFrame:
    """The table's rows in review-table shape (without the delivery time)."""
    return table.read().select(*C.REVIEW_TABLE_COLUMNS)
