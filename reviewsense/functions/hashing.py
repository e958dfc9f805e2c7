"""Repeatable pseudo-random numbers derived from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(salt: str, key: Column | str) -> Column:
    """A number in [0, 1) fixed by ``salt`` and ``key``.

    The first eight hex digits of ``md5(salt || key)`` read as an integer and
    divided by 2^32. Unlike ``rand`` it depends on neither partitioning nor
    row order, and any SQL engine with md5 computes the same value.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
