"""Placement of documents on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, so that every step visits every slot
SHARDS = 64


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Owner (position in ``shards``) of each of ``size`` slots.

    Every shard has its own order of preference over the slots, an offset and a
    step drawn from its name. Shards take turns, each claiming its next free
    slot, so their shares differ by one slot at most. When a shard joins or
    leaves, few slots change hands between the others.
    """
    if size < 2 or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("between one shard and a shard per slot are needed, with distinct names")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        k = turn % len(shards)
        while owner[at[k]] >= 0:
            at[k] = (at[k] + step[k]) % size
        owner[at[k]] = k
    return owner


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of these names are replaced.

    The slot is the hash of the key, so rows with the same key share a shard
    whatever the order or number of rows. Rows without a key are spread by the
    hash of all their columns. The lookup table has ``size`` rows whatever the
    data, and is broadcast.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, size))],
        "slot int, shard string")
    rows = rows.drop("slot", "shard")
    place = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*rows.columns))
    return (rows.withColumn("slot", F.pmod(place, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard"))
