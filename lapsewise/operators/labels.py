"""Churn labels.

The trailing label is the default churn definition: after the cutoff has
removed later rows, a customer churned when their last activity is more than
``churn_days`` before the latest activity day of the whole history. It covers
the same period as the features. The forward label is the forecasting target:
no activity in the ``churn_days`` days starting at the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import materialize
from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL

DEFAULT_CHURN_DAYS = 90


def latest_activity_date(history: DataFrame) -> DataFrame:
    """One row: the latest transaction_date of the history (null when empty)."""
    return history.agg(F.max("transaction_date").alias("latest_date"))


def days_since_last_activity(history: DataFrame) -> DataFrame:
    """Days between the history's latest day and each customer's latest day.

    The per-customer latest days are written once (one row per customer); the
    global maximum is a scalar subquery over that small table, so the history
    is aggregated once and no join is needed.
    """
    per_customer = materialize(
        history.groupBy("customer_key").agg(F.max("transaction_date").alias("_last")),
        "customer_last_day")
    latest = per_customer.agg(F.max("_last")).scalar()
    return per_customer.select(
        "customer_key", F.datediff(latest, F.col("_last")).alias("days_inactive"))


def trailing_churn_label(history: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """is_churner: inactive for strictly more than ``churn_days`` (90 is not churned)."""
    d = days_since_last_activity(history)
    return d.select("customer_key", "days_inactive",
                    (F.col("days_inactive") > churn_days).alias("is_churner"))


def forward_churn_label(typed: DataFrame, cutoff: str | dt.date = "2024-04-01",
                        churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """is_churner: no record in ``[cutoff, cutoff + churn_days)``, for customers with history.

    One aggregate over the typed activity decides both membership (a record
    before the cutoff) and the outcome (a record in the window).
    """
    cut = F.lit(cutoff).cast("date") if not isinstance(cutoff, dt.date) else F.lit(cutoff)
    end = F.date_add(cut, churn_days)
    day = F.col("transaction_date")
    rows = typed.where(day.isNotNull() & (day < end)).select("customer_key", day)
    agg = rows.groupBy("customer_key").agg(
        F.max((day < cut).cast("int")).alias("_has_history"),
        F.max((day >= cut).cast("int")).alias("_active_after"))
    return agg.where(F.col("_has_history") == 1).select(
        "customer_key", (F.col("_active_after") == 0).alias("is_churner"))


def churn_summary(history: DataFrame, as_of: str | dt.date = "2024-07-01",
                  churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Per customer: activity count, tenure, inactivity and trailing churn flag.

    One aggregation pass over the history, written once; the latest day of
    the history is a scalar subquery over that customer-level table.
    """
    as_of_day = F.lit(as_of).cast("date") if not isinstance(as_of, dt.date) else F.lit(as_of)
    per_customer = materialize(history.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("transaction_nb"),
        F.datediff(as_of_day, F.min("registration_date")).alias("tenure_days"),
        F.max("transaction_date").alias("_last"),
    ), "churn_summary_customers")
    latest = per_customer.agg(F.max("_last")).scalar()
    out = per_customer.withColumn("days_inactive", F.datediff(latest, F.col("_last")))
    return out.select("customer_key", "transaction_nb", "tenure_days", "days_inactive",
                      (F.col("days_inactive") > churn_days).alias("is_churner"))


def churn_by_tenure_band(history: DataFrame, as_of: str | dt.date = "2024-07-01",
                         churn_days: int = DEFAULT_CHURN_DAYS, band_days: int = 365) -> DataFrame:
    """Customers, churners and churn rate per band of tenure and segment.

    A band is the tenure over ``band_days``, rounded down; customers without a
    registration date form a band of their own (null). The history is aggregated
    once; repeated records change nothing.
    """
    as_of_day = F.lit(as_of).cast("date") if not isinstance(as_of, dt.date) else F.lit(as_of)
    customers = materialize(history.groupBy("customer_key").agg(
        F.floor(F.datediff(as_of_day, F.min("registration_date")) / band_days).cast("int").alias("tenure_band"),
        F.coalesce(F.max("segment"), F.lit("missing")).alias("segment"),
        F.max("transaction_date").alias("_last")), "tenure_bands")
    latest = customers.agg(F.max("_last")).scalar()
    gone = (F.datediff(latest, F.col("_last")) > churn_days).cast("int")
    counts = customers.withColumn("_gone", gone).groupBy("tenure_band", "segment").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("_gone").alias("n_churners"))
    return counts.withColumn("churn_rate", F.col("n_churners") / F.col("n_customers"))


def label_agreement(trailing: DataFrame, forward: DataFrame) -> DataFrame:
    """Counts and shares of the four (trailing, forward) label pairs, zeros included."""
    pairs = trailing.select("customer_key", F.col("is_churner").alias("trailing")).join(
        forward.select("customer_key", F.col("is_churner").alias("forward")), "customer_key")
    counts = pairs.groupBy("trailing", "forward").agg(F.count(F.lit(1)).alias("n"))
    spark = trailing.sparkSession
    grid = spark.createDataFrame(
        [(t, f) for t in (False, True) for f in (False, True)], "trailing boolean, forward boolean")
    total = counts.agg(F.sum("n")).scalar()
    out = grid.join(counts, ["trailing", "forward"], "left").withColumn("_total", total)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "trailing", "forward", n.alias("n_customers"),
        F.when(F.col("_total") > 0, n / F.col("_total")).otherwise(F.lit(0.0)).alias("share"))


# -- Equivalent SQL (DuckDB) over ``bet_activity`` -------------------------------

LATEST_ACTIVITY_DATE_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT max(transaction_date) AS latest_date FROM history
"""

DAYS_SINCE_LAST_ACTIVITY_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT customer_key,
       CAST(date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM history))
            AS INTEGER) AS days_inactive
FROM history GROUP BY customer_key
"""

CHURN_LABEL_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
d AS (SELECT customer_key,
             CAST(date_diff('day', max(transaction_date),
                            (SELECT max(transaction_date) FROM history)) AS INTEGER) AS days_inactive
      FROM history GROUP BY customer_key)
SELECT customer_key, days_inactive, days_inactive > 90 AS is_churner FROM d
"""

CHURN_SUMMARY_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT customer_key,
       count(*) AS transaction_nb,
       CAST(date_diff('day', min(registration_date), DATE '2024-07-01') AS INTEGER) AS tenure_days,
       CAST(date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM history))
            AS INTEGER) AS days_inactive,
       date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM history)) > 90
           AS is_churner
FROM history GROUP BY customer_key
"""

CHURN_LABEL_FORWARD_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT customer_key,
       NOT bool_or(transaction_date >= DATE '2024-04-01'
                   AND transaction_date < DATE '2024-04-01' + INTERVAL 90 DAY) AS is_churner
FROM typed
WHERE transaction_date IS NOT NULL
GROUP BY customer_key
HAVING bool_or(transaction_date < DATE '2024-04-01')
"""

LABEL_MODE_AGREEMENT_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
tr AS (SELECT customer_key,
              date_diff('day', max(transaction_date),
                        (SELECT max(transaction_date) FROM history)) > 90 AS "trailing"
       FROM history GROUP BY customer_key),
fw AS (SELECT customer_key,
              NOT bool_or(transaction_date >= DATE '2024-04-01'
                          AND transaction_date < DATE '2024-04-01' + INTERVAL 90 DAY) AS forward
       FROM typed WHERE transaction_date IS NOT NULL GROUP BY customer_key
       HAVING bool_or(transaction_date < DATE '2024-04-01')),
pairs AS (SELECT "trailing" AS t, forward AS f FROM tr JOIN fw USING (customer_key)),
grid AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true))
         g(t, f))
SELECT g.t AS "trailing", g.f AS forward,
       (SELECT count(*) FROM pairs p WHERE p.t = g.t AND p.f = g.f) AS n_customers,
       (SELECT count(*) FROM pairs p WHERE p.t = g.t AND p.f = g.f)
           / greatest((SELECT count(*) FROM pairs), 1)::DOUBLE AS share
FROM grid g
"""

CHURN_BY_TENURE_BAND_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
customers AS (
  SELECT CAST(floor(date_diff('day', min(registration_date), DATE '2024-07-01') / 365.0) AS INTEGER)
           AS tenure_band,
         coalesce(max(segment), 'missing') AS segment,
         date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM history)) > 90 AS gone
  FROM history GROUP BY customer_key)
SELECT tenure_band, segment, count(*) AS n_customers, count(*) FILTER (WHERE gone) AS n_churners,
       (count(*) FILTER (WHERE gone))::DOUBLE / count(*) AS churn_rate
FROM customers GROUP BY tenure_band, segment
"""
