"""Logged churn scores from past scoring runs, with observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("p_churn", T.DoubleType()),
    T.StructField("is_churner", T.BooleanType()),
])


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the score log with its fixed schema."""
    return spark.read.schema(SCORES_SCHEMA).parquet(path).select(*SCORES_SCHEMA.fieldNames())


def scored_rows(scores: DataFrame) -> DataFrame:
    """Scores that can be evaluated: a probability and a known outcome."""
    return scores.where(F.col("p_churn").isNotNull() & F.col("is_churner").isNotNull())
