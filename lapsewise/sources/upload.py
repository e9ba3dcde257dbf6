"""Activity uploads: ``;``-separated files whose fields are all still text.

Each line is validated and typed. Lines that cannot be attributed to a
customer and a day are quarantined with a reason instead of being dropped
silently, and a line resent in a later file is kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions import (
    parse_day,
    parse_decimal_text,
    parse_integer_text,
    parse_key_text,
    strip_space,
)

RAW_UPLOAD_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "customer_key", "transaction_date", "registration_date", "birth_year",
        "gender", "channel", "segment", "bet_nb", "bet_amount", "deposit_nb",
        "net_revenue")]
)

UPLOAD_COLUMNS = [
    "line_id", "customer_key", "transaction_date", "registration_date", "birth_year",
    "gender", "channel", "segment", "bet_nb", "bet_amount", "deposit_nb", "net_revenue",
]
# Typed fields that decide whether two accepted lines are the same line.
CONTENT_COLUMNS = UPLOAD_COLUMNS[1:]


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded lines held as a Parquet table of text fields."""
    return spark.read.schema(RAW_UPLOAD_SCHEMA).parquet(path).select(
        *RAW_UPLOAD_SCHEMA.fieldNames())


def read_upload_files(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read raw upload files straight from delimited text.

    Every field stays text. ``line_id`` is built from the file name and line
    number, which identify a line whatever the partitioning.
    """
    raw = (spark.read.option("header", True).option("sep", sep)
           .schema(T.StructType([f for f in RAW_UPLOAD_SCHEMA.fields[3:]]))
           .csv(path)
           .withColumn("file_name", F.input_file_name()))
    w = Window.partitionBy("file_name").orderBy(F.monotonically_increasing_id())
    lined = raw.withColumn("line_no", F.row_number().over(w) + 1)
    return lined.select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no",
        *[f.name for f in RAW_UPLOAD_SCHEMA.fields[3:]])


def _text_or_null(col: str):
    t = strip_space(col)
    return F.when(t != "", t)


def parse_upload_lines(raw: DataFrame) -> DataFrame:
    """Type every uploaded line and attach a rejection reason (null if accepted)."""
    typed = raw.select(
        "line_id", "file_name", "line_no",
        parse_key_text("customer_key").alias("customer_key"),
        parse_day("transaction_date").alias("transaction_date"),
        parse_day("registration_date").alias("registration_date"),
        parse_integer_text("birth_year", "int").alias("birth_year"),
        _text_or_null("gender").alias("gender"),
        parse_integer_text("channel").cast("string").alias("channel"),
        _text_or_null("segment").alias("segment"),
        parse_integer_text("bet_nb").alias("bet_nb"),
        parse_decimal_text("bet_amount").alias("bet_amount"),
        parse_integer_text("deposit_nb").alias("deposit_nb"),
        parse_decimal_text("net_revenue").alias("net_revenue"),
        strip_space("customer_key").alias("_raw_key"),
        strip_space("transaction_date").alias("_raw_day"),
    )
    reason = (
        F.when(F.col("_raw_key").isNull() | (F.col("_raw_key") == ""), F.lit("missing customer_key"))
        .when(F.col("customer_key").isNull(), F.lit("invalid customer_key"))
        .when(F.col("_raw_day").isNull() | (F.col("_raw_day") == ""), F.lit("missing transaction_date"))
        .when(F.col("transaction_date").isNull(), F.lit("invalid transaction_date"))
    )
    return typed.withColumn("reason", reason).drop("_raw_key", "_raw_day")


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines, one per distinct typed content, keeping the smallest ``line_id``.

    Resent lines are equal in every typed field. Grouping on the content with
    ``min(line_id)`` is a map-side-combinable aggregate, so a line resent many
    times is reduced before the shuffle.
    """
    ok = parsed.where(F.col("reason").isNull())
    return (ok.groupBy(*CONTENT_COLUMNS).agg(F.min("line_id").alias("line_id"))
            .select(*UPLOAD_COLUMNS))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: where they came from and why they were rejected."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason")


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """One row of accepted, rejected and duplicate line counts for the run report."""
    ok = F.col("reason").isNull()
    totals = parsed.agg(
        F.count_if(ok).alias("n_accepted_lines"),
        F.count_if(~ok).alias("n_rejected"),
    )
    distinct = accepted_lines(parsed).agg(F.count(F.lit(1))).scalar()
    return totals.select(
        distinct.alias("n_accepted"), "n_rejected",
        (F.col("n_accepted_lines") - distinct).alias("n_duplicates"))


def without_known_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The ``lines`` whose content is not in ``known``; missing fields equal missing fields."""
    content = F.xxhash64(*CONTENT_COLUMNS)
    seen = known.select(content.alias("_h"), *[F.col(c).alias(f"_{c}") for c in CONTENT_COLUMNS])
    same = F.col("_own") == F.col("_h")
    for c in CONTENT_COLUMNS:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return lines.withColumn("_own", content).join(seen, same, "left_anti").drop("_own")


# -- Equivalent SQL (DuckDB) over a view named ``activity_upload`` ------------

def _int_sql(col: str, to: str = "BIGINT") -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0)?') "
            f"THEN TRY_CAST(regexp_replace({t}, '\\.0$', '') AS {to}) END")


def _dec_sql(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.,][0-9]+)?') "
            f"THEN TRY_CAST(replace({t}, ',', '.') AS DOUBLE) END")


def _upload_day_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND NOT starts_with({t}, '0000') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND NOT ends_with({t}, '/0000') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END"
    )


UPLOAD_PARSED_CTE_SQL = f"""
parsed AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN regexp_full_match(trim(customer_key), '[0-9]+')
              THEN TRY_CAST(trim(customer_key) AS BIGINT) END AS customer_key,
         {_upload_day_sql('transaction_date')} AS transaction_date,
         {_upload_day_sql('registration_date')} AS registration_date,
         {_int_sql('birth_year', 'INTEGER')} AS birth_year,
         NULLIF(trim(gender), '') AS gender,
         CAST({_int_sql('channel')} AS VARCHAR) AS channel,
         NULLIF(trim(segment), '') AS segment,
         {_int_sql('bet_nb')} AS bet_nb,
         {_dec_sql('bet_amount')} AS bet_amount,
         {_int_sql('deposit_nb')} AS deposit_nb,
         {_dec_sql('net_revenue')} AS net_revenue
  FROM activity_upload),
accepted AS (
  SELECT min(line_id) AS line_id, customer_key, transaction_date, registration_date, birth_year,
         gender, channel, segment, bet_nb, bet_amount, deposit_nb, net_revenue
  FROM parsed
  WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY ALL)
"""

INGEST_ACTIVITY_UPLOAD_SQL = f"WITH {UPLOAD_PARSED_CTE_SQL} SELECT * FROM accepted"
