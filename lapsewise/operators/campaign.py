"""Retention campaigns: whom to contact by past outcomes, and whether it helped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import unit_hash
from lapsewise.operators.categories import CUSTOMER_CATEGORIES_SQL, MISSING
from lapsewise.operators.evaluation import DEFAULT_THRESHOLD, descending_running_totals
from lapsewise.operators.outcomes import SCORE_OUTCOMES_SQL


def cheapest_threshold(past: DataFrame, miss_cost: float, contact_cost: float) -> float | None:
    """The threshold that would have cost least on scores of known outcome, None without any.

    Candidates are 0 and every distinct score. A churner at or below the threshold
    costs ``miss_cost``, a loyal customer above it ``contact_cost``. Among equally
    cheap thresholds the greatest wins. The counts above every candidate are running
    sums in two levels, so no task orders all scores.
    """
    points = past.groupBy("model", F.col("p_churn").alias("threshold")).agg(
        F.count_if("is_churner").alias("pos"), F.count_if(~F.col("is_churner")).alias("neg"))
    zero = past.select("model").distinct().select(
        "model", F.lit(0.0).alias("threshold"), F.lit(0).alias("pos"), F.lit(0).alias("neg"))
    points = points.unionByName(zero).groupBy("model", "threshold").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # Churners missed are all of them less those flagged; the former is the same everywhere.
    flagged = descending_running_totals(points, ["model"], "threshold", ["pos", "neg"])
    cost = (contact_cost * (F.col("cum_neg") - F.col("neg"))
            - miss_cost * (F.col("cum_pos") - F.col("pos")))
    best = flagged.agg(F.min(F.struct(cost.alias("cost"), (-F.col("threshold")).alias("below")))).first()[0]
    return None if best is None else 0.0 - best["below"]


def plan_campaign(scores: DataFrame, model: str = "gb", miss_cost: float = 5.0, contact_cost: float = 1.0,
                  control_share: float = 0.1, seed: int = 42) -> DataFrame:
    """One row per customer of the newest scoring run whose score is above the threshold.

    The threshold is the cheapest on earlier runs of the ``model``, or the standard one
    where these have no outcome yet. ``is_control`` marks a seeded share of the
    customers who are not to be contacted, so that the effect can be measured. Of
    several scores of a customer the highest counts; rows without a score are left out.
    """
    scores = scores.where((F.col("model") == model) & F.col("p_churn").isNotNull())
    newest = scores.agg(F.max("run_date")).first()[0]
    past = scores.where((F.col("run_date") < F.lit(newest)) & F.col("is_churner").isNotNull())
    threshold = cheapest_threshold(past, miss_cost, contact_cost)
    threshold = DEFAULT_THRESHOLD if threshold is None else threshold
    draw = unit_hash(seed, F.concat_ws(":", "run_date", "customer_key"))
    return (scores.where((F.col("run_date") == F.lit(newest)) & (F.col("p_churn") > threshold))
            .groupBy("run_date", "customer_key").agg(F.max("p_churn").alias("p_churn"))
            .select("run_date", "customer_key", "p_churn", F.lit(threshold).alias("threshold"),
                    (draw < control_share).alias("is_control")))


def campaign_effect(planned: DataFrame) -> DataFrame:
    """Churn of contacted customers against the control group, per segment and over all.

    ``planned`` has a row per customer: ``segment``, ``is_control`` and
    ``observed_churner``, null while it is unknown. The row over all customers has no
    segment. ``effect`` is how much less of the contacted churned, between the ends of
    its 95 % interval. A group without customers or outcomes has no rate.
    """
    control = F.col("is_control")
    churned = F.col("observed_churner").cast("int")
    counts = planned.groupBy(F.coalesce("segment", F.lit(MISSING)).alias("segment")).agg(
        F.count_if(~control).alias("n_contacted"), F.count_if(control).alias("n_control"),
        F.sum(F.when(~control, churned)).alias("contacted"), F.sum(F.when(control, churned)).alias("control"))
    whole = counts.agg(F.lit(None).cast("string").alias("segment"), *[
        (F.coalesce(F.sum(c), F.lit(0)) if c.startswith("n_") else F.sum(c)).alias(c) for c in counts.columns[1:]])
    p1, p0 = F.col("contacted_rate"), F.col("control_rate")
    margin = 1.96 * F.sqrt(p1 * (1 - p1) / F.col("n_contacted") + p0 * (1 - p0) / F.col("n_control"))
    rate = lambda churners, n: F.when(F.col(n) > 0, F.col(churners) / F.col(n))
    return (counts.unionByName(whole)
            .select("segment", "n_contacted", "n_control", rate("contacted", "n_contacted").alias("contacted_rate"),
                    rate("control", "n_control").alias("control_rate"))
            .withColumn("effect", p0 - p1)
            .withColumns({"effect_low": F.col("effect") - margin, "effect_high": F.col("effect") + margin}))


# -- Equivalent SQL (DuckDB) over ``churn_scores``, ``bet_activity`` and ``activity_upload`` --

PLAN_CAMPAIGN_SQL = """
WITH gb AS (SELECT * FROM churn_scores WHERE model = 'gb' AND p_churn IS NOT NULL),
newest AS (SELECT max(run_date) AS run_date FROM gb),
past AS (SELECT * FROM gb WHERE run_date < (SELECT run_date FROM newest) AND is_churner IS NOT NULL),
sums AS (SELECT p_churn AS t, count(*) FILTER (is_churner) AS pos, count(*) FILTER (NOT is_churner) AS neg
         FROM (SELECT p_churn, is_churner FROM past UNION ALL SELECT 0, NULL FROM past) GROUP BY p_churn),
costs AS (SELECT t, 5 * sum(pos) OVER (ORDER BY t)
                    + coalesce(sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cost
          FROM sums),
best AS (SELECT coalesce((SELECT t FROM costs ORDER BY cost, t DESC LIMIT 1), 0.46) AS threshold)
SELECT run_date, customer_key, max(p_churn) AS p_churn, threshold,
       CAST('0x' || substr(md5(concat('42:', CAST(run_date AS VARCHAR), ':', CAST(customer_key AS VARCHAR))), 1, 8)
            AS BIGINT) / 4294967296.0 < 0.1 AS is_control
FROM gb, best WHERE run_date = (SELECT run_date FROM newest) AND p_churn > threshold
GROUP BY run_date, customer_key, threshold
"""

CAMPAIGN_EFFECT_SQL = f"""
WITH plan AS ({PLAN_CAMPAIGN_SQL}),
outcomes AS (SELECT DISTINCT run_date, customer_key, observed_churner FROM ({SCORE_OUTCOMES_SQL})),
segments AS (
  {CUSTOMER_CATEGORIES_SQL.replace("DATE '2024-04-01'", "(SELECT max(run_date) FROM churn_scores WHERE model = 'gb' AND p_churn IS NOT NULL)")}),
rows AS (
  SELECT coalesce(s.segment, 'missing') AS segment, p.is_control, CAST(o.observed_churner AS INTEGER) AS churned
  FROM plan p JOIN outcomes o USING (run_date, customer_key) LEFT JOIN segments s USING (customer_key)),
rates AS (
  SELECT segment, count(*) FILTER (NOT is_control) AS n_contacted, count(*) FILTER (is_control) AS n_control,
         avg(churned) FILTER (NOT is_control) AS contacted_rate, avg(churned) FILTER (is_control) AS control_rate
  FROM rows GROUP BY GROUPING SETS ((segment), ())),
margins AS (
  SELECT *, control_rate - contacted_rate AS effect,
         1.96 * sqrt(contacted_rate * (1 - contacted_rate) / n_contacted
                     + control_rate * (1 - control_rate) / n_control) AS margin
  FROM rates)
SELECT segment, n_contacted, n_control, contacted_rate, control_rate, effect,
       effect - margin AS effect_low, effect + margin AS effect_high
FROM margins
"""
