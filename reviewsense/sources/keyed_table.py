"""A keyed table kept as Parquet snapshots.

Each write produces a complete new version folder; a small marker file is
written only after Spark has committed the data, and readers take the newest
marked version. A reader therefore never sees a half-written table, and a
writer that dies mid-way leaves an unmarked folder that nobody reads.

Merging a delivery reads the current version and writes the next one, so the
source and target of a write are never the same path (Spark cannot overwrite
a path its own plan reads). Only one writer may commit at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense.sources import fs

_MARKER = "_committed"
_PREFIX = "v="


class KeyedTable:
    """Versioned Parquet table with one row per ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)

    # -- versions ---------------------------------------------------------
    def _version_dir(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def committed_versions(self) -> list[int]:
        versions = []
        for name in fs.list_children(self.spark, self.path):
            if name.startswith(_PREFIX) and fs.exists(
                self.spark, f"{self.path}/{name}/{_MARKER}"
            ):
                versions.append(int(name[len(_PREFIX):]))
        return sorted(versions)

    def latest_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def latest_tag(self) -> str | None:
        """The tag recorded with the newest committed version, if any."""
        version = self.latest_version()
        if version is None:
            return None
        return fs.read_text(self.spark, f"{self._version_dir(version)}/{_MARKER}") or None

    def _next_version(self) -> int:
        taken = [
            int(name[len(_PREFIX):])
            for name in fs.list_children(self.spark, self.path)
            if name.startswith(_PREFIX)
        ]
        return (max(taken) + 1) if taken else 0

    # -- reading and writing ------------------------------------------------
    def exists(self) -> bool:
        return self.latest_version() is not None

    def create_if_absent(self) -> None:
        """Create an empty table with the fixed schema when none is committed."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.schema)
            self.write_version(empty, tag="create")

    def read(self) -> DataFrame:
        """The newest committed version, with the table's own schema."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed table at {self.path}")
        return self.spark.read.schema(self.schema).parquet(self._version_dir(version))

    def write_version(self, df: DataFrame, tag: str = "", commit: bool = True) -> int:
        """Write ``df`` as the next complete version and mark it committed.

        With ``commit=False`` the data is written but not marked, which is what
        a job that dies before its commit leaves behind.
        """
        version = self._next_version()
        target = self._version_dir(version)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "errorifexists"
        ).parquet(target)
        if commit:
            fs.write_text(self.spark, f"{target}/{_MARKER}", tag)
        return version

    def merge(
        self,
        rows: DataFrame,
        order_col: str | None = None,
        tag: str = "",
    ) -> int:
        """Upsert ``rows`` (one per key) and commit the merged table as a new version.

        A delivered row replaces the stored row with its key; other stored rows
        stay; new keys are added. With ``order_col`` (a column of both the
        table and ``rows``) a delivered row only replaces a stored row whose
        order value is null or not newer, so an older version arriving later
        changes nothing.
        """
        current = self.read()
        if current.isEmpty():
            # first load: nothing to replace, so no join against the delivery
            return self.write_version(rows.select(*current.columns), tag=tag)
        return self.write_version(merged_view(current, rows, self.key, order_col), tag=tag)


def merged_view(
    current: DataFrame, rows: DataFrame, key: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """``current`` with ``rows`` (one per key) applied, without writing anything.

    A delivered row replaces the stored row with its key; with ``order_col``
    only when the stored order value is null or not newer. Stored rows are
    only joined to delivered keys, in joins that can broadcast the delivery:
    while it is small, no stored row is shuffled.
    """
    key = list(key)
    winners = rows
    if order_col is not None:
        stored = current.select(*key, F.col(order_col).alias("_stored_order"))
        stale = (
            stored.join(rows.select(*key, order_col), key)
            .where(F.col("_stored_order") > F.col(order_col))
            .select(*key)
        )
        winners = rows.join(stale, key, "left_anti")
    kept = current.join(winners.select(*key), key, "left_anti")
    return kept.unionByName(winners.select(*current.columns))
