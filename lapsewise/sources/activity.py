"""The raw betting activity log and its typed form.

The log is read with an explicit schema and columns are selected by name, so
extra or reordered columns in an export do not change the result. Typing
parses the text dates, canonicalises the channel and keeps one row per record:
a record delivered twice is one ``row_id`` seen twice.
"""

from __future__ import annotations

import csv
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions import canonical_channel, parse_day

RAW_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("registration_date", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("bet_nb", T.LongType()),
    T.StructField("bet_amount", T.DoubleType()),
    T.StructField("deposit_nb", T.LongType()),
    T.StructField("net_revenue", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Columns of typed activity, in output order.
TYPED_COLUMNS = [
    "row_id", "customer_key", "transaction_date", "registration_date", "birth_year",
    "gender", "channel", "segment", "bet_nb", "bet_amount", "deposit_nb", "net_revenue",
]

# Records of a customer that one task takes at most when records are dealt out by customer,
# and tasks that share the records of a customer with more.
MAX_TOGETHER = 100_000
SHARES = 64

# Measures summed, averaged or spread per customer.
MEASURES = ["bet_nb", "bet_amount", "deposit_nb", "net_revenue"]
CATEGORICALS = ["gender", "channel", "segment"]


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw activity log (Parquet) with the fixed schema, by column name."""
    return (
        spark.read.schema(RAW_ACTIVITY_SCHEMA).parquet(path)
        .select(*RAW_ACTIVITY_SCHEMA.fieldNames())
    )


# Records per exported file. Quoted fields may hold line breaks, so that a file can
# only be read from its start, by one task.
RECORDS_PER_EXPORT_FILE = 2_000_000


def read_activity_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read an activity export written as delimited text, each file with its own header line.

    Columns are found by name in every file, so files may order them differently,
    hold further ones (ignored) or lack some (null). Every field is read as text
    and cast. Quoted fields may hold separators, line breaks and doubled quotes,
    for which reason a file is one task's work: keep files of other origin to a
    few hundred megabytes. No files, or only empty ones, give no rows.
    """
    parts = [_read_csv_alike(spark, files, header, sep)
             for header, files in sorted(files_by_header(spark, path, sep).items())]
    if not parts:
        return spark.createDataFrame([], RAW_ACTIVITY_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def files_by_header(spark: SparkSession, path: str, sep: str = ";") -> dict[tuple[str, ...], list[str]]:
    """The files below ``path``, grouped by the column names in their first line.

    Only names and headers reach the driver, in as many reads at a time as a
    thread pool allows. Compressed files are known by their ending.
    """
    # Listing alone: the contents are not selected and so not read.
    files = [r["path"] for r in spark.read.format("binaryFile").load(path)
             .where("length > 0").select("path").collect()]
    context = spark.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(file: str) -> tuple[str, ...]:
        where = jvm.org.apache.hadoop.fs.Path(file)
        stream = where.getFileSystem(conf).open(where)
        codec = codecs.getCodec(where)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            line = (reader.readLine() or "").removeprefix("\ufeff")
        finally:
            reader.close()
        return tuple(next(csv.reader([line], delimiter=sep), ()))

    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(header, files))
    grouped: dict[tuple[str, ...], list[str]] = {}
    for file, names in zip(files, headers):
        grouped.setdefault(names, []).append(file)
    return grouped


def _read_csv_alike(spark: SparkSession, files: list[str], header: tuple[str, ...], sep: str) -> DataFrame:
    """Raw activity from files that share a header. Of columns that repeat a name the first counts."""
    known = {}
    for place, name in enumerate(header):
        known.setdefault(name, f"c{place}")
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(header))])
    raw = spark.read.schema(schema).csv(files, header=True, sep=sep, multiLine=True, escape='"')
    return raw.select(*[
        (F.col(known[f.name]) if f.name in known else F.lit(None).cast("string"))
        .try_cast(f.dataType).alias(f.name) for f in RAW_ACTIVITY_SCHEMA.fields])


def write_activity_csv(raw: DataFrame, path: str, sep: str = ";") -> None:
    """Write the log as delimited text that ``read_activity_csv`` reads back unchanged.

    Missing values and empty text both become empty fields.
    """
    raw.write.option("maxRecordsPerFile", RECORDS_PER_EXPORT_FILE).csv(
        path, header=True, sep=sep, escape='"', quoteAll=False, emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def type_rows(raw: DataFrame) -> DataFrame:
    """Type every raw row (no de-duplication): dates parsed, channel canonical.

    Gender and segment are kept exactly as delivered; measures, birth year and
    keys pass through unchanged, nulls and placeholder years included.
    """
    return raw.select(
        "row_id",
        "customer_key",
        parse_day("transaction_date").alias("transaction_date"),
        parse_day("registration_date").alias("registration_date"),
        "birth_year",
        "gender",
        canonical_channel("channel").alias("channel"),
        "segment",
        "bet_nb",
        "bet_amount",
        "deposit_nb",
        "net_revenue",
    )


def one_per_record(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep one row per record id.

    Copies of a record are identical, so any copy will do. Spark plans this as
    an aggregate with a map-side partial step, so even a record delivered a
    huge number of times is collapsed before the shuffle.
    """
    return rows.dropDuplicates([key])


def records_by_customer(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per record of ``rows``, typed from ``raw``, with a customer's records side by side.

    For tables that are written once and aggregated per customer several times:
    each of these aggregates then has little to shuffle. Copies of a record share
    their customer, so that dealing out by customer brings them together too.
    They also share their texts, which are part of the key: without texts to
    update, rows are hashed and not sorted. The few customers with more than
    ``MAX_TOGETHER`` records are split among ``SHARES`` tasks.
    """
    large = (raw.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_TOGETHER)
             .select("customer_key", F.lit(SHARES).alias("_shares")))
    dealt = (rows.join(F.broadcast(large), "customer_key", "left")
             .withColumn("_share", F.pmod(F.xxhash64("row_id"), F.coalesce("_shares", F.lit(1))))
             .repartition("customer_key", "_share"))
    return dealt.dropDuplicates(["customer_key", "_share", "row_id", *CATEGORICALS]).select(*TYPED_COLUMNS)


def typed_activity(raw: DataFrame) -> DataFrame:
    """Typed activity: one row per distinct ``row_id`` with parsed fields."""
    return one_per_record(type_rows(raw)).select(*TYPED_COLUMNS)


def history_rows(raw: DataFrame, cutoff: str | dt.date = "2024-04-01") -> DataFrame:
    """Typed rows strictly before ``cutoff``, records delivered twice included.

    Minimum, maximum and distinct are the same with repeated records, so jobs
    that need no more than these read the rows without a shuffle by record.
    """
    cut = F.lit(cutoff).cast("date") if not isinstance(cutoff, dt.date) else F.lit(cutoff)
    return type_rows(raw).where(F.col("transaction_date") < cut)


def history(raw: DataFrame, cutoff: str | dt.date = "2024-04-01") -> DataFrame:
    """Typed records strictly before ``cutoff``; null or bad dates drop out.

    The cutoff filter runs before de-duplication (copies share their date), so
    post-cutoff rows never reach the shuffle.
    """
    return one_per_record(history_rows(raw, cutoff)).select(*TYPED_COLUMNS)


def write_typed_activity(typed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed activity as Parquet, partitioned by activity month.

    Month partitions let later cutoff filters prune whole folders. The rows are
    balanced by size before they are written: small months share a task and
    large ones are split, so that the number of files follows the data and not
    the number of tasks.
    """
    (typed.withColumn("activity_month", F.trunc("transaction_date", "month"))
     .hint("rebalance", F.col("activity_month"))
     .write.mode(mode).partitionBy("activity_month").parquet(path))


def read_typed_activity(spark: SparkSession, path: str) -> DataFrame:
    """Typed activity as ``write_typed_activity`` left it, also where it had no rows to write."""
    schema = typed_activity(spark.createDataFrame([], RAW_ACTIVITY_SCHEMA)).schema
    return spark.read.schema(schema.add("activity_month", T.DateType())).parquet(path).select(*TYPED_COLUMNS)


# -- Equivalent SQL (DuckDB) ----------------------------------------------------
# The same typing written as plain SQL over a view named ``bet_activity``; the
# tests compare the Spark jobs with these statements.

def _day_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND NOT starts_with({t}, '0000') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND NOT ends_with({t}, '/0000') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END"
    )


TYPED_ACTIVITY_CTES_SQL = f"""
typed_rows AS (
  SELECT row_id, customer_key,
         {_day_sql('transaction_date')} AS transaction_date,
         {_day_sql('registration_date')} AS registration_date,
         birth_year, gender,
         NULLIF(regexp_replace(trim(channel), '^([0-9]+)\\.0$', '\\1'), '') AS channel,
         segment, bet_nb, bet_amount, deposit_nb, net_revenue
  FROM bet_activity),
typed AS (SELECT DISTINCT * FROM typed_rows),
history AS (SELECT * FROM typed WHERE transaction_date < DATE '2024-04-01')
"""

NORMALIZE_TYPES_SQL = f"WITH {TYPED_ACTIVITY_CTES_SQL} SELECT * FROM typed"
DROP_LEAKY_ROWS_SQL = f"WITH {TYPED_ACTIVITY_CTES_SQL} SELECT * FROM history"
CUSTOMER_KEYS_SQL = "SELECT DISTINCT customer_key FROM bet_activity"
