"""Hash sampling: exact against sorting, stable, and nested in n."""

from pyspark.sql import functions as F

from lapsewise.functions import hash_u32
from lapsewise.operators.history import sample_customers, sample_rows


def test_sample_equals_sorted_prefix_and_grows_as_superset(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("row_id"), (F.col("id") % 7).alias("x"))
    brute = [r["row_id"] for r in df.withColumn("h", hash_u32(42, "row_id"))
             .orderBy("h", "row_id").limit(1234).collect()]
    small = {r["row_id"] for r in sample_rows(df, 1234, 42).collect()}
    assert small == set(brute)
    big = {r["row_id"] for r in sample_rows(df, 3000, 42).collect()}
    assert small <= big and len(big) == 3000
    assert sample_rows(df, 10_000, 42).count() == 5000


def test_hash_matches_known_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    got = [r[0] for r in df.select(hash_u32(42, "k")).collect()]
    assert got == [1494077868, 2010484695, 1061633326]


def test_customer_sample_keeps_whole_histories_and_nests(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("row_id"),
                                     (F.col("id") % 300).alias("customer_key"))
    small = sample_customers(df, 0.2, 42)
    per_customer = small.groupBy("customer_key").count().collect()
    assert per_customer and all(r["count"] == 10 for r in per_customer)
    keys_small = {r["customer_key"] for r in per_customer}
    keys_big = {r["customer_key"] for r in sample_customers(df, 0.5, 42)
                .select("customer_key").distinct().collect()}
    assert keys_small < keys_big
