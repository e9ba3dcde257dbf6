"""Data-quality and operational summaries of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import canonical_channel, parse_day, utc_day
from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL

# Raw columns profiled by the quality report, and which of them are typed
# (so that a non-null raw value can fail typing).
PROFILED_COLUMNS = [
    "customer_key", "transaction_date", "registration_date", "birth_year", "gender",
    "channel", "segment", "bet_nb", "bet_amount", "deposit_nb", "net_revenue",
]
_TYPED = {
    "transaction_date": parse_day,
    "registration_date": parse_day,
    "channel": canonical_channel,
}


def activity_quality_report(raw: DataFrame) -> DataFrame:
    """Per column: records, nulls, values failing typing, and re-deliveries.

    One aggregate collapses copies per row_id (counting them), a second one
    profiles every column at once; the result is unpivoted to one row per
    column.
    """
    records = raw.groupBy("row_id").agg(
        *[F.first(c).alias(c) for c in PROFILED_COLUMNS],
        F.count(F.lit(1)).alias("_copies"))
    aggs = [F.count(F.lit(1)).alias("_records"), F.sum("_copies").alias("_rows")]
    for c in PROFILED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        if c in _TYPED:
            aggs.append(F.count_if(F.col(c).isNotNull() & _TYPED[c](c).isNull())
                        .alias(f"_bad_{c}"))
    prof = records.agg(*aggs)
    items = [F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"_null_{c}").alias("n_null"),
        (F.col(f"_bad_{c}") if c in _TYPED else F.lit(0)).cast("bigint").alias("n_invalid"))
        for c in PROFILED_COLUMNS]
    return prof.select(
        F.col("_records").alias("n_records"),
        (F.col("_rows") - F.col("_records")).alias("n_redelivered"),
        F.inline(F.array(*items)),
    ).select("column_name", "n_records", F.col("n_null").cast("bigint"), "n_invalid",
             F.col("n_redelivered").cast("bigint"))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per activity month: records, late records (over 1 day), max and share late."""
    rows = raw.select(
        "row_id", parse_day("transaction_date").alias("transaction_date"),
        utc_day("ingested_at").alias("_ingest_day"))
    records = rows.dropDuplicates(["row_id"]).where(F.col("transaction_date").isNotNull())
    delay = F.datediff("_ingest_day", "transaction_date")
    agg = records.groupBy(F.trunc("transaction_date", "month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(delay > 1).alias("n_late"),
        F.max(delay).alias("max_delay_days"))
    return agg.withColumn("share_late", F.col("n_late") / F.col("n_records"))


def daily_activity_summary(typed: DataFrame) -> DataFrame:
    """Per activity day: records, active customers and the day's totals.

    Two aggregation levels, (day, customer) then day, count distinct customers
    exactly with map-side combining at both levels and no row expansion.
    """
    dated = typed.where(F.col("transaction_date").isNotNull())
    per_customer = dated.groupBy("transaction_date", "customer_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("bet_nb").alias("_bets"), F.sum("deposit_nb").alias("_deposits"),
        F.sum("bet_amount").alias("_stake"), F.sum("net_revenue").alias("_rev"))
    per_day = per_customer.groupBy("transaction_date").agg(
        F.sum("_n").alias("n_records"),
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("_bets"), F.lit(0)).cast("bigint").alias("bets"),
        F.coalesce(F.sum("_deposits"), F.lit(0)).cast("bigint").alias("deposits"),
        F.coalesce(F.sum("_stake"), F.lit(0.0)).alias("stake"),
        F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("net_revenue"))
    return per_day.select("transaction_date", F.col("n_records").cast("bigint"),
                          "active_customers", "bets", "deposits", "stake", "net_revenue")


def approx_active_customers(typed: DataFrame, rsd: float = 0.01, exact_below: int = 1000
                            ) -> DataFrame:
    """Active customers per activity month from a HyperLogLog++ sketch.

    Months whose estimate could be at most ``exact_below`` (estimate under
    twice that) are recounted exactly; there are at most as many months as the
    calendar span, so the list of small months is broadcast safely.
    """
    dated = typed.where(F.col("transaction_date").isNotNull()).select(
        F.trunc("transaction_date", "month").alias("activity_month"), "customer_key")
    est = dated.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("customer_key", rsd).alias("_estimate"))
    small = est.where(F.col("_estimate") <= 2 * exact_below).select("activity_month")
    exact = (dated.join(F.broadcast(small), "activity_month")
             .groupBy("activity_month", "customer_key").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("activity_month").agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, "activity_month", "left").select(
        "activity_month", "n_records",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("active_customers"))


def approx_stake_quantiles(typed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and sketched 50th, 90th and 99th stake percentiles per channel.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy``; the sketches merge map-side, so no channel is sorted.
    """
    rows = typed.where(F.col("bet_amount").isNotNull())
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.percentile_approx("bet_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("channel", "n_records", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_column_medians(wide: DataFrame, features: list[str], accuracy: int = 1000
                          ) -> DataFrame:
    """One row of sketched medians (rank error at most n / accuracy) per column."""
    return wide.agg(*[F.percentile_approx(F.col(f).cast("double"), 0.5, accuracy).alias(f)
                      for f in features])


# -- Equivalent SQL (DuckDB) over ``bet_activity`` -------------------------------

ACTIVITY_QUALITY_REPORT_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
raw_records AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM bet_activity),
joined AS (SELECT r.*, t.transaction_date AS t_day, t.registration_date AS t_reg,
                  t.channel AS t_channel
           FROM raw_records r JOIN typed t USING (row_id)),
redelivered AS (SELECT (SELECT count(*) FROM bet_activity)
                       - (SELECT count(DISTINCT row_id) FROM bet_activity) AS n)
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count(*) AS n_records, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {t} IS NULL)" if t else "CAST(0 AS BIGINT)")
    + " AS n_invalid, (SELECT n FROM redelivered) AS n_redelivered FROM joined"
    for c, t in [("customer_key", None), ("transaction_date", "t_day"),
                 ("registration_date", "t_reg"), ("birth_year", None), ("gender", None),
                 ("channel", "t_channel"), ("segment", None), ("bet_nb", None),
                 ("bet_amount", None), ("deposit_nb", None), ("net_revenue", None)])}
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
arrivals AS (SELECT DISTINCT row_id, CAST(ingested_at AS DATE) AS ingest_day FROM bet_activity),
recs AS (SELECT t.transaction_date,
                CAST(date_diff('day', t.transaction_date, a.ingest_day) AS INTEGER) AS delay
         FROM typed t JOIN arrivals a USING (row_id) WHERE t.transaction_date IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month,
       count(*) AS n_records, count(*) FILTER (WHERE delay > 1) AS n_late,
       max(delay) AS max_delay_days,
       (count(*) FILTER (WHERE delay > 1))::DOUBLE / count(*) AS share_late
FROM recs GROUP BY 1
"""

DAILY_ACTIVITY_SUMMARY_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT transaction_date, count(*) AS n_records, count(DISTINCT customer_key) AS active_customers,
       CAST(coalesce(sum(bet_nb), 0) AS BIGINT) AS bets,
       CAST(coalesce(sum(deposit_nb), 0) AS BIGINT) AS deposits,
       coalesce(sum(bet_amount), 0.0) AS stake, coalesce(sum(net_revenue), 0.0) AS net_revenue
FROM typed WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""

# The exact answer, which the approximate job must reproduce within its bounds.
APPROX_ACTIVE_CUSTOMERS_EXACT_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month,
       count(*) AS n_records, count(DISTINCT customer_key) AS active_customers
FROM typed WHERE transaction_date IS NOT NULL GROUP BY 1
"""

# Per-customer activity state over every dated typed record (what the streamed
# state must equal once the whole log has been read).
CUSTOMER_ACTIVITY_STATE_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT customer_key, count(*) AS n_records, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, coalesce(sum(bet_amount), 0.0) AS total_bet_amount,
       CAST(coalesce(sum(deposit_nb), 0) AS BIGINT) AS total_deposit_nb
FROM typed WHERE transaction_date IS NOT NULL GROUP BY customer_key
"""

# Daily totals of records that arrived within 7 days of their activity day.
STREAM_DAILY_ACTIVITY_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
arrivals AS (SELECT DISTINCT row_id, CAST(ingested_at AS DATE) AS ingest_day FROM bet_activity)
SELECT transaction_date, count(*) AS n_records, count(DISTINCT customer_key) AS active_customers,
       coalesce(sum(bet_amount), 0.0) AS stake
FROM typed JOIN arrivals USING (row_id)
WHERE transaction_date IS NOT NULL AND ingest_day <= transaction_date + INTERVAL 7 DAY
GROUP BY transaction_date
"""
