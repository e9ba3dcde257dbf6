"""Error analysis of scored customers: the scored frame and its slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.evaluation import DEFAULT_THRESHOLD, flag
from lapsewise.operators.features import NUMERIC_FEATURES, RAW_FEATURES_CTES_SQL


def scored_frame(scores: DataFrame, features: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Target, prediction, probability, correctness and features per scored customer."""
    s = scores.select("customer_key", F.col("is_churner").alias("target"), "p_churn")
    joined = s.join(features, "customer_key")
    predicted = flag("p_churn", threshold)
    return joined.select(
        "customer_key", "target", predicted.alias("predicted"), "p_churn",
        (F.col("target") == predicted).alias("correct"), *NUMERIC_FEATURES)


def error_cohort_profile(frame: DataFrame, below: float = 0.2) -> DataFrame:
    """Mean features of confidently missed churners beside those of all churners."""
    churners = frame.where(F.col("target"))
    is_error = F.col("p_churn") < F.lit(below)
    aggs = [F.count(F.lit(1)).alias("_n_churners"), F.count_if(is_error).alias("_n_errors")]
    for f in NUMERIC_FEATURES:
        aggs += [F.avg(F.when(is_error, F.col(f))).alias(f"_e_{f}"), F.avg(f).alias(f"_c_{f}")]
    agg = churners.agg(*aggs)
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"_e_{f}").cast("double").alias("errors_mean"),
                      F.col(f"_c_{f}").cast("double").alias("churners_mean"))
             for f in NUMERIC_FEATURES]
    return agg.select("_n_errors", "_n_churners", F.inline(F.array(*items))).select(
        "feature", F.col("_n_errors").cast("bigint").alias("n_errors"), "errors_mean",
        F.col("_n_churners").cast("bigint").alias("n_churners"), "churners_mean")


def activity_by_correctness(frame: DataFrame) -> DataFrame:
    """Rows, minimum and mean transaction count per correctness, with an overall row."""
    out = frame.rollup("correct").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("transaction_nb").alias("min_transaction_nb"),
        F.avg("transaction_nb").alias("mean_transaction_nb"),
        F.grouping("correct").alias("_overall"))
    return out.where(F.col("correct").isNotNull() | (F.col("_overall") == 1)).select(
        "correct", "n", F.col("min_transaction_nb").cast("bigint"), "mean_transaction_nb")


# -- Equivalent SQL (DuckDB) over ``churn_scores`` and ``bet_activity`` ----------

SCORED_FRAME_CTES_SQL = f"""{RAW_FEATURES_CTES_SQL},
frame AS (
  SELECT s.customer_key, s.is_churner AS target, s.p_churn > 0.46 AS predicted, s.p_churn,
         s.is_churner = (s.p_churn > 0.46) AS correct,
         {', '.join('f.' + c for c in NUMERIC_FEATURES)}
  FROM churn_scores s JOIN numeric_features f USING (customer_key)
  WHERE s.model = 'gb' AND s.run_date = DATE '2024-04-01'
    AND s.p_churn IS NOT NULL AND s.is_churner IS NOT NULL)
"""

SCORED_FRAME_SQL = f"WITH {SCORED_FRAME_CTES_SQL} SELECT * FROM frame"

ERROR_COHORT_PROFILE_SQL = f"""
WITH {SCORED_FRAME_CTES_SQL}
{' UNION ALL '.join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE p_churn < 0.2) AS n_errors, "
    f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE p_churn < 0.2) AS errors_mean, "
    f"count(*) AS n_churners, avg(CAST({c} AS DOUBLE)) AS churners_mean FROM frame WHERE target"
    for c in NUMERIC_FEATURES)}
"""

ACTIVITY_BY_CORRECTNESS_SQL = f"""
WITH {SCORED_FRAME_CTES_SQL}
SELECT correct, count(*) AS n, min(transaction_nb) AS min_transaction_nb,
       avg(transaction_nb) AS mean_transaction_nb
FROM frame GROUP BY ROLLUP (correct)
"""
