"""Seeded, partition-independent pseudo-random numbers derived from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_from_key(key: Column, seed: int) -> Column:
    """A number in [0, 1) determined by ``seed`` and ``key`` alone.

    It takes the first 32 bits of ``md5('<seed>:<key>')``, so copies of a row get
    the same value and the result does not change with partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(4294967296.0)
