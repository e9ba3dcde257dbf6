"""Blocks of vectors, and every block of queries beside every block of candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_blocks(vectors: DataFrame, rows: int, prefix: str, *more: str) -> DataFrame:
    """Deal rows of ``vec_id``, ``v`` and ``more`` columns into blocks of about ``rows``.

    Returns ``<prefix>_dims``, the common length of a block's vectors, their ids
    in ``<prefix>_ids``, their components end to end in ``<prefix>_values``, and
    an array ``<prefix>_<name>`` for each of the ``more`` columns.
    """
    n = max(1, -(-vectors.count() // rows))
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block"),
                            F.size("v").alias("dims"))
            .agg(F.collect_list(F.struct("vec_id", "v", *more)).alias("rows"))
            .select(F.col("dims").alias(f"{prefix}_dims"), F.col("rows.vec_id").alias(f"{prefix}_ids"),
                    F.flatten("rows.v").alias(f"{prefix}_values"),
                    *[F.col(f"rows.{name}").alias(f"{prefix}_{name}") for name in more]))


# Numbers that the candidate blocks are dealt to, and the queries copied to, at most.
MAX_NUMBERS = 256


def block_pairs(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of candidates (``x_dims``, ...) with every one of queries of equal length.

    The candidate blocks are dealt to numbers, and each query block is copied to
    every number. The join is on the number, so that neither side has a hot key.
    The copies stay a fixed multiple of the queries, however many candidates there
    are. They are far larger than the table they are made from, by whose size Spark
    would choose to broadcast them, so the join asks for a shuffle.
    """
    n = min(MAX_NUMBERS, max(1, candidates.count()))
    numbered = candidates.withColumn("number", F.pmod(F.xxhash64("x_ids"), F.lit(n)))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    copies = queries.withColumn("number", F.explode(numbers))
    return numbered.join(copies.hint("merge"), "number").where("x_dims = q_dims AND x_dims > 0").drop("number")
