"""Layout-independent hashing for sampling and splits.

Spark's ``rand`` and ``randomSplit`` depend on partitioning, so a rerun on a
differently laid-out table picks different rows. Hashing the key instead gives
every record or customer a fixed pseudo-random number from the seed alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_u32(seed: int | str, key: Column | str) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an integer in [0, 2^32)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(seed: int | str, key: Column | str) -> Column:
    """``hash_u32`` scaled to [0, 1)."""
    return hash_u32(seed, key) / F.lit(float(2 ** 32))
