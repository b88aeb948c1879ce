"""A sample whose membership depends only on the seed and the row, never on partitioning.

A row is kept when the first 8 hex digits of MD5(seed ':' text), read as an unsigned 32-bit
integer, are below ``fraction * 2^32``.  Every copy of a repeated row shares its fate, and the
same rows come out on any number of partitions (unlike ``DataFrame.sample``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(text: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keep(text: Column, fraction: float, seed: int) -> Column:
    return hash_bucket(text, seed) < F.lit(fraction * 2 ** 32)
