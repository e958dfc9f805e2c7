"""Raw reviews as JSON lines: one object per line, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C


def write_reviews_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, writing null fields as JSON null.

    Fails when ``path`` already exists, so an earlier export is never clobbered.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Read review JSON lines with the explicit raw schema; no inference pass.

    Extra fields (the vote counts, anything new) are ignored. A line that is no
    such object gives null fields; :func:`broken_review_lines` returns it.
    """
    return (
        spark.read.schema(C.RAW_REVIEW_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )


def broken_review_lines(spark: SparkSession, path: str) -> DataFrame:
    """``broken_line``: the lines that do not hold a JSON object of the raw schema."""
    schema = T.StructType([*C.RAW_REVIEW_SCHEMA.fields, T.StructField("broken_line", T.StringType())])
    options = {"columnNameOfCorruptRecord": "broken_line", "allowNonNumericNumbers": "true"}
    parsed = F.from_json("value", schema, options)
    return spark.read.text(path).select(parsed["broken_line"].alias("broken_line")).where("broken_line IS NOT NULL")
