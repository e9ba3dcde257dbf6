"""Streaming ingest of uploaded activity files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import fresh_dir, table_exists
from lapsewise.sources.upload import (
    UPLOAD_COLUMNS,
    accepted_lines,
    parse_upload_lines,
    rejected_lines,
    without_known_lines,
)
from lapsewise.streaming.sources import upload_stream


def run_upload_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                      files_per_trigger: int = 256) -> DataFrame:
    """Type and validate upload lines batch by batch; keep each content once.

    Each micro-batch quarantines its rejected lines and appends its accepted
    lines that no earlier batch accepted (compared by content, nulls
    included). Outputs are written per
    batch id with overwrite of that batch only, so a replayed batch replaces
    itself; the file source's log guarantees no file is read twice.
    """
    accepted_path = os.path.join(out_dir, "accepted")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_upload_lines(batch)
        (rejected_lines(parsed).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_path))
        fresh = accepted_lines(parsed)
        if batch_id and table_exists(spark, accepted_path):
            earlier = spark.read.parquet(accepted_path).where(F.col("batch_id") < batch_id)
            fresh = without_known_lines(fresh, earlier)
        staged = fresh_dir(spark, "upload_staging")
        fresh.withColumn("batch_id", F.lit(batch_id)).write.parquet(staged)
        (spark.read.parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(accepted_path))

    query = (upload_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(accepted_path).select(*UPLOAD_COLUMNS)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_upload_ingest(spark, data_dir, fresh_dir(spark, "stream_upload_ingest"))
