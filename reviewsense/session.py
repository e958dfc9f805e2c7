"""Where jobs keep the files they make: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    It must be storage every executor can reach (HDFS, S3, a shared mount).
    Jobs that cut lineage or keep intermediate tables write below it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/reviewsense/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Cuts the lineage, so later steps and lost executors cost a read of the
    checkpoint files rather than a recomputation of everything upstream. The
    rows take no memory between reads.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def reliable(df: DataFrame) -> DataFrame:
    """:func:`stored`, and cached as well, for rows that are read many times."""
    return stored(df).persist()
