"""The polarity lexicon as a headerless tab-separated text file.

Fields are ``word, polarity, std_dev, scores_raw``. Quoting is off, so a word
that starts with a double quote is kept literally. Line positions matter
(the last line wins on a repeated word), so the reader numbers lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsense import config as C


def write_lexicon_tsv(lexicon: DataFrame, path: str) -> None:
    """Write the lexicon in ``line_no`` order as one text file, nulls as empty fields.

    The lexicon is a small fixed-size dictionary, so a single file is right.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in C.LEXICON_FIELDS])
    (
        lexicon.orderBy("line_no")
        .select(line.alias("value"))
        .coalesce(1)
        .write.mode("errorifexists")
        .text(path)
    )


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lexicon file with 1-based ``line_no``; empty fields read as null.

    Lines are numbered with ``zipWithIndex``, which follows file order across
    partitions, so the numbering stays exact when the file is split.
    """
    lines = spark.read.text(path)
    numbered = lines.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    schema = T.StructType(
        [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
    )
    df = spark.createDataFrame(numbered, schema)
    fields = F.split(F.col("value"), "\t", -1)
    return df.select(
        "line_no",
        *[F.nullif(F.get(fields, i), F.lit("")).alias(name) for i, name in enumerate(C.LEXICON_FIELDS)],
    )
