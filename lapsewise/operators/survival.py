"""How long customers stay, with those who are still active counted fairly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.labels import DEFAULT_CHURN_DAYS
from lapsewise.operators.spells import ACTIVITY_SPELLS_SQL


def survival_curve(spells: DataFrame, groups: DataFrame, last_day: str | dt.date, group: str = "channel",
                   churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Share of customers who stay longer than ``days``, by ``group`` (Kaplan-Meier).

    ``spells`` are those of ``activity_spells``, ``groups`` has each customer's
    ``group``. A customer stays from the first day of the first spell to its last, and
    has churned if more than ``churn_days`` passed without activity before
    ``last_day``, the end of the log, or before they came back. Customers who have not
    count among those at risk as long as they were seen. One row per group and duration
    at which someone churned. Only counts per group and duration are put in order.
    """
    away = F.datediff(F.lit(last_day).cast("date"), "end_date") > churn_days
    stays = spells.where("spell_no = 1").select(
        "customer_key", F.datediff("end_date", "start_date").alias("days"),
        (F.col("days_away").isNotNull() | away).alias("churned"))
    ended = stays.join(groups.select("customer_key", group), "customer_key").groupBy(group, "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("n_churned"))
    longest_first = Window.partitionBy(group).orderBy(F.desc("days"))
    shortest_first = Window.partitionBy(group).orderBy("days")
    at_risk = ended.withColumn("n_at_risk", F.sum("n").over(longest_first)).where("n_churned > 0")
    return at_risk.select(group, "days", "n_at_risk", "n_churned", F.product(
        1 - F.col("n_churned") / F.col("n_at_risk")).over(shortest_first).alias("survival"))


# Equivalent SQL (DuckDB) over ``bet_activity``.
SURVIVAL_BY_CHANNEL_SQL = f"""
WITH spells AS ({ACTIVITY_SPELLS_SQL}),
channels AS (
  SELECT customer_key, coalesce(max(NULLIF(regexp_replace(trim(channel), '^([0-9]+)\\.0$', '\\1'), '')), 'missing')
         AS channel
  FROM bet_activity GROUP BY customer_key),
stays AS (
  SELECT channel, end_date - start_date AS days,
         days_away IS NOT NULL OR DATE '2024-06-30' - end_date > 90 AS churned
  FROM spells JOIN channels USING (customer_key) WHERE spell_no = 1),
steps AS (
  SELECT channel, days, count(*) FILTER (churned) AS n_churned,
         sum(count(*)) OVER (PARTITION BY channel ORDER BY days DESC) AS n_at_risk
  FROM stays GROUP BY channel, days)
SELECT channel, CAST(days AS INTEGER) AS days, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_churned,
       product(1 - n_churned / n_at_risk) OVER (PARTITION BY channel ORDER BY days) AS survival
FROM steps WHERE n_churned > 0
"""
