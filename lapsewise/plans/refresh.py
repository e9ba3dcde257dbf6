"""Keep a stored per-customer activity summary current as uploads arrive.

The summary is a Parquet table partitioned by a hash bucket of the customer
key. Merging a batch of upload lines rewrites only the buckets holding
customers that changed (dynamic partition overwrite); every other file stays
as it was. Merges are idempotent and resumable:

1. New lines (not yet in the ledger) are appended to the ledger under their
   batch id, with overwrite of that batch only, so a retried batch replaces
   its own entries.
2. Each touched bucket is recomputed as the base summary of the bucket plus
   all ledger lines of the bucket, so recomputing after a crash gives the same
   content instead of adding a batch twice.
3. A marker records that the batch's buckets were rewritten; on resume,
   batches without a marker are rewritten again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import fresh_dir, table_exists
from lapsewise.sources.upload import without_known_lines

DEFAULT_BUCKETS = 64
SUMMARY_COLUMNS = [
    "customer_key", "transaction_nb", "first_date", "last_date", "total_bet_nb",
    "total_bet_amount", "total_deposit_nb", "total_net_revenue",
]


def bucket_of(key: str = "customer_key", n_buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")


def partial_summary(rows: DataFrame) -> DataFrame:
    """Per-customer partial sums of dated records (mergeable by addition, min and max)."""
    dated = rows.where(F.col("transaction_date").isNotNull())
    return dated.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("transaction_nb"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.coalesce(F.sum("bet_nb"), F.lit(0)).cast("bigint").alias("total_bet_nb"),
        F.coalesce(F.sum("bet_amount"), F.lit(0.0)).alias("total_bet_amount"),
        F.coalesce(F.sum("deposit_nb"), F.lit(0)).cast("bigint").alias("total_deposit_nb"),
        F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("total_net_revenue"))


def merge_summaries(parts: DataFrame) -> DataFrame:
    """Combine partial summaries of the same customers."""
    return parts.groupBy("customer_key").agg(
        F.sum("transaction_nb").cast("bigint").alias("transaction_nb"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("total_bet_nb").cast("bigint").alias("total_bet_nb"),
        F.sum("total_bet_amount").alias("total_bet_amount"),
        F.sum("total_deposit_nb").cast("bigint").alias("total_deposit_nb"),
        F.sum("total_net_revenue").alias("total_net_revenue"))


class CustomerSummaryStore:
    """A bucketed per-customer summary with an upload ledger, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = DEFAULT_BUCKETS):
        self.spark, self.root, self.n_buckets = spark, root, n_buckets
        self.base = os.path.join(root, "base")
        self.current = os.path.join(root, "current")
        self.ledger = os.path.join(root, "ledger")
        self.markers = os.path.join(root, "applied")

    def _write_buckets(self, df: DataFrame, path: str) -> None:
        (df.withColumn("bucket", bucket_of(n_buckets=self.n_buckets))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path))

    def initialise(self, typed: DataFrame) -> None:
        """Write the base summary (from typed activity) and the first current table."""
        base = partial_summary(typed)
        self._write_buckets(base, self.base)
        self._write_buckets(self.spark.read.parquet(self.base).drop("bucket"), self.current)

    def _ledger_lines(self) -> DataFrame | None:
        exists = table_exists(self.spark, self.ledger)
        return self.spark.read.parquet(self.ledger) if exists else None

    def merge(self, lines: DataFrame, batch_id: int) -> None:
        """Merge accepted upload lines (with ``line_id``) as batch ``batch_id``.

        Lines whose content an earlier batch brought are resent ones and do not count again.
        """
        ledger = self._ledger_lines()
        new = lines
        if ledger is not None:
            new = without_known_lines(lines, ledger.where(F.col("batch_id") != batch_id))
        (new.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.ledger))
        self._apply(batch_id)

    def _apply(self, batch_id: int) -> None:
        ledger = self.spark.read.parquet(self.ledger)
        bucket = bucket_of(n_buckets=self.n_buckets)
        touched = (ledger.where(F.col("batch_id") == batch_id)
                   .select(bucket.alias("bucket")).distinct())
        base = self.spark.read.parquet(self.base).join(F.broadcast(touched), "bucket")
        lines = (ledger.withColumn("bucket", bucket).join(F.broadcast(touched), "bucket")
                 .drop("bucket"))
        content = merge_summaries(base.drop("bucket").unionByName(partial_summary(lines)))
        staging = fresh_dir(self.spark, "summary_staging")
        content.write.parquet(staging)
        self._write_buckets(self.spark.read.parquet(staging), self.current)
        self.spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("append").parquet(
            self.markers)

    def resume(self) -> None:
        """Rewrite the buckets of any ledger batch whose rewrite did not finish."""
        ledger = self._ledger_lines()
        if ledger is None:
            return
        batches = {r[0] for r in ledger.select("batch_id").distinct().collect()}
        done = set()
        if table_exists(self.spark, self.markers):
            done = {r[0] for r in self.spark.read.parquet(self.markers).collect()}
        for b in sorted(batches - done):
            self._apply(b)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.current).select(*SUMMARY_COLUMNS)


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary from the activity log, then merge the accepted upload lines."""
    from lapsewise.sources.activity import read_activity, typed_activity
    from lapsewise.sources.upload import accepted_lines, parse_upload_lines, read_upload

    store = CustomerSummaryStore(spark, fresh_dir(spark, "customer_summary"))
    store.initialise(typed_activity(read_activity(spark, os.path.join(data_dir, "bet_activity.parquet"))))
    lines = accepted_lines(parse_upload_lines(
        read_upload(spark, os.path.join(data_dir, "activity_upload.parquet"))))
    store.merge(lines, batch_id=1)
    store.resume()
    return store.table()


# Equivalent SQL (DuckDB): the summary computed at once over log and upload lines.
def _refresh_sql() -> str:
    from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL
    from lapsewise.sources.upload import UPLOAD_PARSED_CTE_SQL
    return f"""
WITH {TYPED_ACTIVITY_CTES_SQL}, {UPLOAD_PARSED_CTE_SQL},
both_rows AS (
  SELECT customer_key, transaction_date, bet_nb, bet_amount, deposit_nb, net_revenue FROM typed
  UNION ALL
  SELECT customer_key, transaction_date, bet_nb, bet_amount, deposit_nb, net_revenue FROM accepted)
SELECT customer_key, count(*) AS transaction_nb, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       CAST(coalesce(sum(bet_nb), 0) AS BIGINT) AS total_bet_nb,
       coalesce(sum(bet_amount), 0.0) AS total_bet_amount,
       CAST(coalesce(sum(deposit_nb), 0) AS BIGINT) AS total_deposit_nb,
       coalesce(sum(net_revenue), 0.0) AS total_net_revenue
FROM both_rows WHERE transaction_date IS NOT NULL GROUP BY customer_key
"""


REFRESH_CUSTOMER_FEATURES_SQL = _refresh_sql()
