"""Outcomes of past churn scores, observed in later activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.labels import DEFAULT_CHURN_DAYS
from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL
from lapsewise.sources.upload import UPLOAD_PARSED_CTE_SQL


def score_outcomes(scores: DataFrame, activity: DataFrame, observed_until: str | dt.date,
                   churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Every row of ``scores`` with ``observed_churner``, and ``is_churner`` completed by it.

    A customer has churned if ``activity`` (``customer_key``, ``transaction_date``)
    has no day of theirs in the ``churn_days`` days from the run date on. Runs whose
    window has days after ``observed_until``, the last day that was delivered,
    have no observed outcome yet. Logged outcomes are never overwritten.
    Repeated activity changes nothing, and neither do null dates.

    The days of all windows are a table of at most the days in the calendar times
    ``churn_days``; activity is looked up there and shrinks to a row per customer
    and run before it meets the scores.
    """
    runs = scores.select("run_date").distinct()
    windows = runs.select("run_date", F.explode(F.sequence(
        "run_date", F.date_add("run_date", churn_days - 1))).alias("transaction_date"))
    active = (activity.join(F.broadcast(windows), "transaction_date")
              .select("customer_key", "run_date").distinct().withColumn("_active", F.lit(True)))
    finished = F.date_add("run_date", churn_days - 1) <= F.lit(observed_until).cast("date")
    observed = F.when(finished, F.col("_active").isNull())
    return scores.join(active, ["customer_key", "run_date"], "left").select(
        "score_id", "run_date", "model", "customer_key", "p_churn",
        F.coalesce("is_churner", observed).alias("is_churner"), observed.alias("observed_churner"))


# -- Equivalent SQL (DuckDB) over ``churn_scores``, ``bet_activity`` and ``activity_upload`` --

SCORE_OUTCOMES_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}, {UPLOAD_PARSED_CTE_SQL},
days AS (SELECT customer_key, transaction_date FROM typed
         UNION SELECT customer_key, transaction_date FROM accepted),
observed AS (
  SELECT s.*, CASE WHEN run_date + 89 <= DATE '2024-09-30' THEN NOT EXISTS (
           SELECT 1 FROM days d WHERE d.customer_key = s.customer_key
             AND d.transaction_date >= s.run_date AND d.transaction_date < s.run_date + 90)
         END AS observed_churner
  FROM churn_scores s)
SELECT score_id, run_date, model, customer_key, p_churn,
       coalesce(is_churner, observed_churner) AS is_churner, observed_churner
FROM observed
"""
