"""Streaming readers over folders where table files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions import canonical_channel, parse_day, utc_day
from lapsewise.sources.activity import RAW_ACTIVITY_SCHEMA
from lapsewise.sources.upload import RAW_UPLOAD_SCHEMA


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 files_per_trigger: int = 256) -> DataFrame:
    """Stream the Parquet tables of ``folder`` whose name starts with ``name``, oldest file first.

    A table may be a single file or a folder of part files.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False)
            .parquet(f"{folder}/{name}*.parquet"))


def activity_stream(spark: SparkSession, folder: str, files_per_trigger: int = 256) -> DataFrame:
    """Raw activity rows as a stream."""
    return table_stream(spark, folder, "bet_activity", RAW_ACTIVITY_SCHEMA, files_per_trigger)


def upload_stream(spark: SparkSession, folder: str, files_per_trigger: int = 256) -> DataFrame:
    """Raw upload lines as a stream."""
    return table_stream(spark, folder, "activity_upload", RAW_UPLOAD_SCHEMA, files_per_trigger)


def typed_stream(raw: DataFrame) -> DataFrame:
    """Typed activity columns plus ``ingested_at`` (the arrival time)."""
    return raw.select(
        "row_id", "customer_key",
        parse_day("transaction_date").alias("transaction_date"),
        parse_day("registration_date").alias("registration_date"),
        "birth_year", "gender", canonical_channel("channel").alias("channel"), "segment",
        "bet_nb", "bet_amount", "deposit_nb", "net_revenue", "ingested_at")


def ingest_day():
    return utc_day("ingested_at")
