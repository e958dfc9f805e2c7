"""Sets of 64-bit values as bitmaps of fixed size.

A bitmap holds every value that was put in and, rarely, seems to hold others. Its
size does not grow with the data, so it can be sent to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map, a power of two, and those of one row of its table.
MAP_BITS, BLOCK_BITS = 1 << 26, 1 << 15


def _block(value: Column) -> Column:
    return F.shiftright(value.bitwiseAND(MAP_BITS - 1), 15)


def blocks(values: DataFrame) -> DataFrame:
    """``block, bits`` of the map of all values in the one column of ``values``."""
    value = F.col(values.columns[0])
    return values.select(_block(value).alias("block"), value.bitwiseAND(BLOCK_BITS - 1).alias("bit")).groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits")
    )


def collected(values: DataFrame) -> np.ndarray:
    """The map of ``values`` as bytes, on the driver."""
    bitmap = np.zeros(MAP_BITS // 8, np.uint8)
    for block, bits in blocks(values).collect():
        at = block * BLOCK_BITS // 8
        bitmap[at : at + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap


def holds(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` (unsigned) is in the map of :func:`collected`."""
    bit = values & np.uint64(MAP_BITS - 1)
    return bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def among(df: DataFrame, value: Column, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``value`` is in ``values``, and rarely others.

    The map is joined by broadcast, so no row of ``df`` is shuffled.
    """
    keyed = df.select(F.struct(*df.columns).alias("row"), value.alias("value")).withColumn("block", _block(F.col("value")))
    found = keyed.join(F.broadcast(blocks(values)), "block")
    place = F.col("value").bitwiseAND(BLOCK_BITS - 1)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return found.where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).select("row.*")
