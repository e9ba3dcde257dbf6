"""Stratified folds for cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.session import materialize


def stratified_folds(labels: DataFrame, n_folds: int = 5) -> DataFrame:
    """``customer_key``, ``is_churner`` and the ``fold`` (from 0) of every customer.

    Each class is cut, in order of the key, into runs whose sizes differ by one
    at most, larger ones first. The order is laid out over all partitions, and
    customers are numbered within theirs from where the one before ended, so no
    task orders a whole class.
    """
    placed = materialize(
        labels.select("customer_key", "is_churner").repartitionByRange("is_churner", "customer_key")
        .withColumn("_part", F.spark_partition_id()), "folds")
    of_class = Window.partitionBy("is_churner")
    starts = placed.groupBy("is_churner", "_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "is_churner", "_part", F.sum("_size").over(of_class).alias("_n"),
        (F.sum("_size").over(of_class.orderBy("_part")) - F.col("_size")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("is_churner", "_part").orderBy("customer_key")) - 1
    numbered = placed.join(starts, ["is_churner", "_part"]).withColumn("_at", F.col("_start") + place)
    short = F.floor(F.col("_n") / n_folds)
    longer = F.col("_n") % n_folds  # this many runs have one customer more
    in_longer = longer * (short + 1)
    fold = F.when(F.col("_at") < in_longer, F.floor(F.col("_at") / (short + 1))).otherwise(
        longer + F.floor((F.col("_at") - in_longer) / F.greatest(short, F.lit(1))))
    return numbered.select("customer_key", "is_churner", fold.cast("int").alias("fold"))
