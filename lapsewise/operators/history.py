"""History selection: cutoff, reproducible sampling and key sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import hash_u32, unit_hash
from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL

# Bits of the 32-bit record hash used by each level of the sampling histogram.
_LEVEL_BITS = 16


def drop_leaky_rows(typed: DataFrame, cutoff: str | dt.date = "2024-04-01") -> DataFrame:
    """Records strictly before ``cutoff``; null or unparseable dates drop out."""
    cut = F.lit(cutoff).cast("date") if not isinstance(cutoff, dt.date) else F.lit(cutoff)
    return typed.where(F.col("transaction_date") < cut)


def kept_rows_report(history: DataFrame, cutoff: str | dt.date = "2024-04-01") -> DataFrame:
    """One row for the run report: the ``cutoff`` and the number of ``kept_rows`` before it."""
    return history.agg(F.lit(cutoff).cast("date").alias("cutoff"),
                       F.count(F.lit(1)).alias("kept_rows"))


def sample_customers(rows: DataFrame, share: float, seed: int = 42) -> DataFrame:
    """Every record of a seeded share of customers.

    Sampling records splits customer histories, which distorts per-customer
    features such as gaps and counts; sampling customers keeps each history
    whole. The choice depends only on the seed and the key, so it is the same
    whatever the layout, and a larger share gives a superset.
    """
    return rows.where(unit_hash(seed, F.col("customer_key")) < F.lit(float(share)))


def customer_keys(rows: DataFrame) -> DataFrame:
    """Distinct customer keys of an activity input (no date filter)."""
    return rows.select("customer_key").distinct()


def sample_rows(typed: DataFrame, n: int = 10000, seed: int = 42, key: str = "row_id"
                ) -> DataFrame:
    """The ``n`` records with the smallest seeded hash of their key (ties by key).

    Exact and distributed. The hash is uniform, so a histogram of its top 16
    bits (an aggregate of at most 65,536 rows) locates the bucket holding the
    n-th smallest value; a second histogram on the next 16 bits inside that
    bucket narrows it to one hash value. Everything below is kept by a plain
    filter; only the records sharing the boundary hash are ordered. A larger
    ``n`` always gives a superset.
    """
    hashed = typed.withColumn("_h", hash_u32(seed, F.col(key)))
    lo_bits = 32 - _LEVEL_BITS
    level1 = (hashed.groupBy(F.shiftright("_h", lo_bits).alias("_b"))
              .agg(F.count(F.lit(1)).alias("_c")).orderBy("_b").collect())
    below, boundary = 0, None
    for r in level1:
        if below + r["_c"] >= n:
            boundary = r["_b"]
            break
        below += r["_c"]
    total = sum(r["_c"] for r in level1)
    if boundary is None or n >= total:
        return hashed.drop("_h")
    prefix = F.shiftright("_h", lo_bits)
    in_bucket = hashed.where(prefix == F.lit(boundary))
    level2 = (in_bucket.groupBy((F.col("_h") % (1 << lo_bits)).alias("_l"))
              .agg(F.count(F.lit(1)).alias("_c")).orderBy("_l").collect())
    below2, boundary_h = below, None
    for r in level2:
        if below2 + r["_c"] >= n:
            boundary_h = (boundary << lo_bits) + r["_l"]
            break
        below2 += r["_c"]
    need = n - below2
    clear = hashed.where(F.col("_h") < F.lit(boundary_h))
    tie = (hashed.where(F.col("_h") == F.lit(boundary_h)).orderBy(F.col(key)).limit(need))
    return clear.unionByName(tie).drop("_h")


# Equivalent SQL (DuckDB): the 10,000 typed records with the smallest seed-42 hash.
SAMPLE_ROWS_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT row_id, customer_key, transaction_date, registration_date, birth_year, gender, channel,
       segment, bet_nb, bet_amount, deposit_nb, net_revenue
FROM typed
ORDER BY CAST('0x' || substr(md5(concat('42:', CAST(row_id AS VARCHAR))), 1, 8) AS BIGINT), row_id
LIMIT 10000
"""

# Equivalent SQL (DuckDB): seeded test split of history customers.
TRAIN_TEST_SPLIT_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT customer_key,
       CAST('0x' || substr(md5(concat('42:', CAST(customer_key AS VARCHAR))), 1, 8) AS BIGINT)
           / 4294967296.0 < 0.2 AS is_test
FROM (SELECT DISTINCT customer_key FROM history)
"""
