"""Streaming jobs over the activity log.

All of them first store each record once. What they derive is written per
micro-batch, in a folder of the batch, so a batch that is repeated after a
failure replaces its own output and nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import fresh_dir, table_exists
from lapsewise.sources.activity import TYPED_COLUMNS
from lapsewise.streaming.sources import activity_stream, ingest_day, typed_stream

STATE_COLUMNS = ["customer_key", "n_records", "first_date", "last_date", "total_bet_amount",
                 "total_deposit_nb"]


def _of_batch(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def store_new_records(spark: SparkSession, source_dir: str, out_dir: str,
                      then: Callable[[DataFrame, int], None] | None = None,
                      files_per_trigger: int = 256) -> DataFrame:
    """Append every record of the streamed log once to the table ``typed``, and return it.

    However late a record is, it is kept. Copies of a record share their arrival
    time, so a batch is compared only with what is stored for the arrival days
    that it touches. ``then`` gets the new records of each batch.
    """
    typed = os.path.join(out_dir, "typed")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (typed_stream(batch).withColumn("arrival_day", ingest_day())
                .withColumn("arrival_month", F.trunc("arrival_day", "month")).dropDuplicates(["row_id"]))
        first, last = rows.agg(F.min("arrival_day"), F.max("arrival_day")).first()
        if batch_id and first and table_exists(spark, typed):
            stored = spark.read.parquet(typed).where(
                (F.col("batch_id") < batch_id) & F.col("arrival_day").between(first, last)
                & F.col("arrival_month").between(first.replace(day=1), last))
            rows = rows.join(stored.select("row_id"), "row_id", "left_anti")
        rows.write.mode("overwrite").partitionBy("arrival_month").parquet(_of_batch(typed, batch_id))
        if then and first:
            then(spark.read.parquet(typed).where(F.col("batch_id") == batch_id), batch_id)

    query = (activity_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(typed)


def run_dedup_activity(spark: SparkSession, source_dir: str, out_dir: str,
                       files_per_trigger: int = 256) -> DataFrame:
    """Typed activity, continued from the checkpoint in ``out_dir``."""
    return store_new_records(spark, source_dir, out_dir,
                             files_per_trigger=files_per_trigger).select(*TYPED_COLUMNS)


def stream_dedup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity produced continuously from the streamed log."""
    return run_dedup_activity(spark, data_dir, fresh_dir(spark, "stream_dedup_activity"))


def run_customer_activity_state(spark: SparkSession, source_dir: str, out_dir: str,
                                files_per_trigger: int = 256) -> DataFrame:
    """Per-customer running state.

    Each batch adds one row per customer it touches; the state is their sum, so
    an update rewrites nothing and late records count like any other.
    """
    parts = os.path.join(out_dir, "state")

    def add(new: DataFrame, batch_id: int) -> None:
        new.where(F.col("transaction_date").isNotNull()).groupBy("customer_key").agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.coalesce(F.sum("bet_amount"), F.lit(0.0)).alias("total_bet_amount"),
            F.coalesce(F.sum("deposit_nb"), F.lit(0)).cast("bigint").alias("total_deposit_nb"),
        ).write.mode("overwrite").parquet(_of_batch(parts, batch_id))

    store_new_records(spark, source_dir, out_dir, add, files_per_trigger)
    return spark.read.parquet(parts).groupBy("customer_key").agg(
        F.sum("n_records").alias("n_records"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.sum("total_bet_amount").alias("total_bet_amount"),
        F.sum("total_deposit_nb").alias("total_deposit_nb")).select(*STATE_COLUMNS)


def stream_customer_activity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer state from the streamed log."""
    return run_customer_activity_state(spark, data_dir,
                                       fresh_dir(spark, "stream_customer_activity_state"))


def _daily_totals(parts: DataFrame) -> DataFrame:
    per_customer = parts.groupBy("transaction_date", "customer_key").agg(
        F.sum("n").alias("n"), F.sum("stake").alias("stake"))
    return per_customer.groupBy("transaction_date").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("stake"), F.lit(0.0)).alias("stake"))


def run_daily_activity(spark: SparkSession, source_dir: str, out_dir: str,
                       allowed_delay_days: int = 7, files_per_trigger: int = 256) -> DataFrame:
    """Daily totals of records that arrived within the lateness allowance.

    A day closes once the input has reached a later arrival day than the day
    plus the allowance; its totals are then emitted to the table ``closed``.
    Days still open are only listed in the result and go on counting in a later
    run. Should files come out of order and bring a record that still counts for
    a closed day, the day is emitted again. ``progress`` has the number of late
    records dropped by each batch.
    """
    parts, closed, progress = (os.path.join(out_dir, n) for n in ("parts", "closed", "progress"))

    def add(new: DataFrame, batch_id: int) -> None:
        dated = new.where(F.col("transaction_date").isNotNull())
        on_time = F.col("arrival_day") <= F.date_add("transaction_date", allowed_delay_days)
        (dated.where(on_time).groupBy("transaction_date", "customer_key")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("bet_amount").alias("stake"))
         .withColumn("month", F.trunc("transaction_date", "month"))
         .write.mode("overwrite").partitionBy("month").parquet(_of_batch(parts, batch_id)))
        before = None
        if batch_id and table_exists(spark, progress):
            before = spark.read.parquet(progress).where(F.col("batch_id") < batch_id).agg(
                F.max("reached")).first()[0]
        (new.agg(F.count_if(F.col("transaction_date").isNotNull() & ~on_time).alias("n_dropped"),
                 F.max("arrival_day").alias("reached"))
         .write.mode("overwrite").parquet(_of_batch(progress, batch_id)))
        reached = spark.read.parquet(progress).where(F.col("batch_id") <= batch_id).agg(
            F.max("reached")).first()[0]
        if reached is None:
            return
        counted = spark.read.parquet(parts)
        end = F.date_add("transaction_date", allowed_delay_days)
        due = counted.where((end < F.lit(reached)) & (
            (F.col("batch_id") == batch_id) | (F.lit(before is None) | (end >= F.lit(before)))))
        # A day is one date: the days that a batch closes are as few as the calendar has.
        days = [r[0] for r in due.select("transaction_date").distinct().collect()]
        if days:
            months = sorted({d.replace(day=1) for d in days})
            (_daily_totals(counted.where(F.col("month").isin(months)
                                         & F.col("transaction_date").isin(days)))
             .write.mode("overwrite").parquet(_of_batch(closed, batch_id)))

    store_new_records(spark, source_dir, out_dir, add, files_per_trigger)
    return _daily_totals(spark.read.parquet(parts)).select(
        "transaction_date", "n_records", "active_customers", "stake")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals from the streamed log."""
    return run_daily_activity(spark, data_dir, fresh_dir(spark, "stream_daily_activity"))
