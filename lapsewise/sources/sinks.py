"""Writers for outputs that other tools read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTION_FILE_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("is_churner", T.StringType()),
])


def write_prediction_file(flags: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``customer_key;is_churner`` text with a header, booleans as True/False.

    Executors write the part files in parallel; campaign tools read the folder.
    """
    out = flags.select(
        F.col("customer_key").cast("bigint").alias("customer_key"),
        F.when(F.col("is_churner"), F.lit("True"))
        .when(~F.col("is_churner"), F.lit("False")).alias("is_churner"),
    )
    out.write.mode(mode).option("header", True).option("sep", ";").csv(path)


def read_prediction_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction file back, parsing ``True``/``False`` into booleans."""
    raw = (spark.read.option("header", True).option("sep", ";")
           .schema(PREDICTION_FILE_SCHEMA).csv(path))
    return raw.select(
        "customer_key",
        F.when(F.col("is_churner") == "True", F.lit(True))
        .when(F.col("is_churner") == "False", F.lit(False)).alias("is_churner"),
    )
