"""Spells of activity, separated by silence long enough to count as churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.labels import DEFAULT_CHURN_DAYS
from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL


def activity_spells(typed: DataFrame, churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """One row per customer and spell, from one row per record; undated records are left out.

    A spell starts at the first active day and at each one more than
    ``churn_days`` after the active day before. ``days_away`` is the silence
    until the next spell, null for the last. Records are added up per active day
    first, so that what is put in order per customer is bounded by the calendar,
    however many records a customer has.
    """
    days = (typed.where(F.col("transaction_date").isNotNull())
            .groupBy("customer_key", "transaction_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("bet_amount").alias("stake")))
    by_day = Window.partitionBy("customer_key").orderBy("transaction_date")
    silence = F.datediff("transaction_date", F.lag("transaction_date").over(by_day))
    starts = (silence.isNull() | (silence > churn_days)).cast("int")
    spells = (days.withColumn("starts", starts)
              .withColumn("spell_no", F.sum("starts").over(by_day).cast("int"))
              .groupBy("customer_key", "spell_no")
              .agg(F.min("transaction_date").alias("start_date"), F.max("transaction_date").alias("end_date"),
                   F.sum("n").alias("n_records"), F.coalesce(F.sum("stake"), F.lit(0.0)).alias("stake")))
    following = F.lead("start_date").over(Window.partitionBy("customer_key").orderBy("spell_no"))
    return spells.withColumn("days_away", F.datediff(following, "end_date"))


# -- Equivalent SQL (DuckDB) over ``bet_activity`` -------------------------------

ACTIVITY_SPELLS_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL},
marked AS (
  SELECT *, lag(transaction_date) OVER w AS before
  FROM typed WHERE transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_key ORDER BY transaction_date, row_id)),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR transaction_date - before > 90 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_key ORDER BY transaction_date, row_id) AS spell_no
  FROM marked)
SELECT customer_key, CAST(spell_no AS INTEGER) AS spell_no,
       min(transaction_date) AS start_date, max(transaction_date) AS end_date,
       count(*) AS n_records, coalesce(sum(bet_amount), 0) AS stake,
       CAST(lead(min(transaction_date)) OVER (PARTITION BY customer_key ORDER BY spell_no)
            - max(transaction_date) AS INTEGER) AS days_away
FROM numbered GROUP BY customer_key, spell_no
"""
