"""Per-customer activity features.

Everything that can be computed with constant-size aggregation state (counts,
sums, means, sample variances, the last record's bet count, first and last
days) comes out of a single ``groupBy("customer_key")``. Spark combines these
map-side, so a customer holding a large share of the log costs no more than
any other at the reducer. Order-dependent features use either telescoping
(the mean of consecutive gaps is the span over ``n - 1``) or a top-k window
that Spark limits per partition before the shuffle. Medians are taken from a
customer's values at once, or by the bounded exact quantile operator where a
customer has very many.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.quantiles import exact_quantiles
from lapsewise.session import materialize
from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL

# Days per year used to turn an age in days into years.
DAYS_PER_YEAR = 365.4

# The fourteen numeric features, in feature-table order.
NUMERIC_FEATURES = [
    "age", "transaction_nb", "last_bet_nb", "median_bet_amount", "total_deposit_nb",
    "median_deposit_nb", "tenure_days", "mean_deposit_nb", "mean_gap_last3",
    "mean_gap_all", "deposit_nb_var", "bet_amount_var", "bet_nb_var", "net_revenue_var",
]
# Features whose gaps are filled with medians across customers at fit time.
IMPUTED_FEATURES = [
    "age", "mean_gap_last3", "mean_gap_all", "deposit_nb_var", "bet_amount_var",
    "bet_nb_var", "net_revenue_var",
]
VARIANCE_FEATURES = ["deposit_nb_var", "bet_amount_var", "bet_nb_var", "net_revenue_var"]
# Columns that the medians per customer are taken of.
_MEASURED = {"age": "birth_year", "median_bet_amount": "bet_amount", "median_deposit_nb": "deposit_nb"}
# Records of a customer that a task may hold to find their medians.
MAX_HELD_ROWS = 10_000


def _day(value: str | dt.date) -> Column:
    return F.lit(value) if isinstance(value, dt.date) else F.lit(value).cast("date")


def activity_aggregates(history: DataFrame, as_of: str | dt.date = "2024-07-01") -> DataFrame:
    """Constant-state per-customer aggregates over history, in one pass.

    Date-based columns count dated records only (all of them in a history).
    Columns: transaction_nb, tenure_days, total_deposit_nb, mean_deposit_nb,
    the four sample variances, mean_gap_all, first_date and last_date. Every
    aggregate has a fixed-width buffer, so Spark runs it as a code-generated
    hash aggregate with a map-side partial step.
    """
    n = F.count("transaction_date")
    span = F.datediff(F.max("transaction_date"), F.min("transaction_date"))
    return history.groupBy("customer_key").agg(
        n.alias("transaction_nb"),
        F.datediff(_day(as_of), F.min("registration_date")).alias("tenure_days"),
        F.coalesce(F.sum("deposit_nb"), F.lit(0)).cast("bigint").alias("total_deposit_nb"),
        F.avg("deposit_nb").alias("mean_deposit_nb"),
        F.var_samp("deposit_nb").alias("deposit_nb_var"),
        F.var_samp("bet_amount").alias("bet_amount_var"),
        F.var_samp("bet_nb").alias("bet_nb_var"),
        F.var_samp("net_revenue").alias("net_revenue_var"),
        F.when(n > 1, span / (n - 1)).alias("mean_gap_all"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def latest_records(history: DataFrame, order_by: str = "date") -> DataFrame:
    """Features of each customer's latest records: last_bet_nb and mean_gap_last3.

    Records are ordered by (transaction_date, row_id), or by row_id alone (the
    source order) with ``order_by="row_id"``. ``last_bet_nb`` is the bet count
    of the last record, null when that record's count is null.
    ``mean_gap_last3`` uses telescoping: the mean of the last ``k`` gaps is the
    day span of the last ``k + 1`` records over ``k``, so only the four latest
    records matter. Spark keeps at most four per customer and partition before
    the shuffle (a partial window group limit), so no customer's whole history
    is ever sorted in one task.
    """
    order = ([F.desc("transaction_date"), F.desc("row_id")] if order_by == "date"
             else [F.desc("row_id")])
    w = Window.partitionBy("customer_key").orderBy(*order)
    last4 = (history.where(F.col("transaction_date").isNotNull())
             .select("customer_key", "transaction_date", "row_id", "bet_nb")
             .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 4))
    k = F.count(F.lit(1))
    gap_days = F.datediff(F.min_by("transaction_date", "_rn"), F.max_by("transaction_date", "_rn"))
    return last4.groupBy("customer_key").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("bet_nb"))).alias("last_bet_nb"),
        F.when(k > 1, gap_days / (k - 1)).alias("mean_gap_last3"))


def transaction_gaps(history: DataFrame) -> DataFrame:
    """Days between each record and the customer's previous one (null for the first).

    A record that is not the first of its day (by row_id) follows a same-day
    record, so its gap is 0. Only each day's first record needs the previous
    active day, which a window over the customer's distinct days provides; the
    number of distinct days is bounded by the calendar, not by the volume.
    """
    days = history.groupBy("customer_key", "transaction_date").agg(
        F.min("row_id").alias("_first_row"))
    w = Window.partitionBy("customer_key").orderBy("transaction_date")
    days = days.withColumn("_prev_day", F.lag("transaction_date").over(w))
    rows = history.select("row_id", "customer_key", "transaction_date")
    joined = rows.join(days, ["customer_key", "transaction_date"])
    gap = F.when(F.col("row_id") == F.col("_first_row"),
                 F.datediff("transaction_date", "_prev_day")).otherwise(F.lit(0))
    return joined.select("row_id", "customer_key", "transaction_date", gap.alias("gap_days"))


def age_in_years(birth_year: Column | str, as_of: str | dt.date) -> Column:
    """(as_of - 1 January of the birth year) in days over 365.4; null for no year."""
    y = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    start = F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))
    return F.datediff(_day(as_of), start) / F.lit(DAYS_PER_YEAR)


def customer_medians(history: DataFrame, as_of: str | dt.date = "2024-07-01",
                     measures: tuple[str, ...] = ("age", "median_bet_amount", "median_deposit_nb")
                     ) -> DataFrame:
    """Exact per-customer medians: age (rounded half to even), stake and deposits.

    A customer without any value of a measure gets null. What the medians need of
    the history is written once.
    """
    needed = {_MEASURED[m] for m in measures}
    rows = materialize(history.select("customer_key", *sorted(needed)), "measured")
    keys = rows.select("customer_key").distinct()
    return keys.join(_known_medians(rows, as_of, measures), "customer_key", "left")


def _known_medians(history: DataFrame, as_of: str | dt.date, measures: Sequence[str],
                   max_held: int = MAX_HELD_ROWS) -> DataFrame:
    """``customer_medians`` of the customers that have a key, from a written history.

    Customers with more than ``max_held`` records are few; their values are stacked
    and share a single exact-quantile job, which never gathers them.
    """
    sources = {m: age_in_years(c, as_of) if m == "age" else F.col(c).cast("double")
               for m, c in _MEASURED.items()}
    values = history.where("customer_key IS NOT NULL").select(
        "customer_key", *[F.when(~F.isnan(sources[m]), sources[m]).alias(m) for m in measures])
    large = F.broadcast(values.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") > max_held).select("customer_key"))
    ordinary = values.join(large, "customer_key", "left_anti").groupBy("customer_key").agg(
        *[F.percentile(m, F.lit(0.5)).alias(m) for m in measures])
    stacked = values.join(large, "customer_key", "left_semi").select(
        "customer_key",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])))
    med = exact_quantiles(stacked, ["customer_key", "measure"], "x", [0.5], ["m"])
    wide = ordinary.unionByName(med.groupBy("customer_key").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("m"))).alias(m) for m in measures]))
    if "age" in measures:
        wide = wide.withColumn("age", F.bround("age", 0))
    return wide


def raw_numeric_features(history: DataFrame, as_of: str | dt.date = "2024-07-01",
                         features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Numeric features per customer before any imputation; only the medians asked for are made."""
    joined = activity_aggregates(history, as_of).join(latest_records(history), "customer_key", "left")
    measures = [m for m in ("age", "median_bet_amount", "median_deposit_nb") if m in features]
    if measures:
        joined = joined.join(_known_medians(history, as_of, measures), "customer_key", "left")
    return joined.select("customer_key", *features)


# -- Equivalent SQL (DuckDB) over ``bet_activity`` -------------------------------

# Per-customer features before imputation, as one CTE chain.
FEATURE_CTES_SQL = """
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key
                               ORDER BY transaction_date DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY customer_key) AS n
  FROM history),
raw_features AS (
  SELECT customer_key,
         round_even(median(CAST(date_diff('day', CASE WHEN birth_year BETWEEN 1 AND 9999
                     THEN make_date(birth_year, 1, 1) END, DATE '2024-07-01') AS DOUBLE) / 365.4), 0)
             AS age,
         count(*) AS transaction_nb,
         max(CASE WHEN rn = 1 THEN bet_nb END) AS last_bet_nb,
         median(CAST(bet_amount AS DOUBLE)) AS median_bet_amount,
         CAST(coalesce(sum(deposit_nb), 0) AS BIGINT) AS total_deposit_nb,
         median(CAST(deposit_nb AS DOUBLE)) AS median_deposit_nb,
         CAST(date_diff('day', min(registration_date), DATE '2024-07-01') AS INTEGER) AS tenure_days,
         avg(deposit_nb) AS mean_deposit_nb,
         CASE WHEN count(*) > 1 THEN
           date_diff('day', max(CASE WHEN rn = least(n, 4) THEN transaction_date END),
                            max(CASE WHEN rn = 1 THEN transaction_date END))
           / (least(count(*), 4) - 1)::DOUBLE END AS mean_gap_last3,
         CASE WHEN count(*) > 1 THEN
           date_diff('day', min(transaction_date), max(transaction_date)) / (count(*) - 1)::DOUBLE
         END AS mean_gap_all,
         var_samp(deposit_nb) AS deposit_nb_var,
         var_samp(bet_amount) AS bet_amount_var,
         var_samp(bet_nb) AS bet_nb_var,
         var_samp(net_revenue) AS net_revenue_var
  FROM ordered GROUP BY customer_key),
medians AS (
  SELECT median(age) AS m_age, median(mean_gap_last3) AS m_gap3, median(mean_gap_all) AS m_gapall,
         median(deposit_nb_var) AS m_dv, median(bet_amount_var) AS m_bav,
         median(bet_nb_var) AS m_bnv, median(net_revenue_var) AS m_nrv
  FROM raw_features),
numeric_features AS (
  SELECT customer_key,
         coalesce(age, (SELECT m_age FROM medians), 0) AS age,
         transaction_nb, last_bet_nb, median_bet_amount, total_deposit_nb, median_deposit_nb,
         tenure_days, mean_deposit_nb,
         coalesce(mean_gap_last3, (SELECT m_gap3 FROM medians), 0) AS mean_gap_last3,
         coalesce(mean_gap_all, (SELECT m_gapall FROM medians), 0) AS mean_gap_all,
         coalesce(deposit_nb_var, (SELECT m_dv FROM medians), 0) AS deposit_nb_var,
         coalesce(bet_amount_var, (SELECT m_bav FROM medians), 0) AS bet_amount_var,
         coalesce(bet_nb_var, (SELECT m_bnv FROM medians), 0) AS bet_nb_var,
         coalesce(net_revenue_var, (SELECT m_nrv FROM medians), 0) AS net_revenue_var
  FROM raw_features)
"""
RAW_FEATURES_CTES_SQL = f"{TYPED_ACTIVITY_CTES_SQL},{FEATURE_CTES_SQL}"


def _feature_sql(*columns: str) -> str:
    return f"WITH {RAW_FEATURES_CTES_SQL} SELECT customer_key, {', '.join(columns)} FROM raw_features"


CUSTOMER_AGE_SQL = _feature_sql("age")
TRANSACTION_COUNT_SQL = _feature_sql("transaction_nb")
CUSTOMER_TENURE_SQL = _feature_sql("tenure_days")
LAST_BET_COUNT_SQL = _feature_sql("last_bet_nb")
MEDIAN_BET_AMOUNT_SQL = _feature_sql("median_bet_amount")
DEPOSIT_TOTAL_SQL = _feature_sql("total_deposit_nb")
DEPOSIT_MEDIAN_SQL = _feature_sql("median_deposit_nb")
DEPOSIT_MEAN_SQL = _feature_sql("mean_deposit_nb")
ACTIVITY_VARIANCES_SQL = _feature_sql("deposit_nb_var", "bet_amount_var", "bet_nb_var",
                                      "net_revenue_var")
MEAN_GAP_LAST3_SQL = _feature_sql("mean_gap_last3")
MEAN_GAP_ALL_SQL = _feature_sql("mean_gap_all")

FEATURE_MEDIANS_SQL = f"""
WITH {RAW_FEATURES_CTES_SQL}
SELECT m_age AS age, m_gap3 AS mean_gap_last3, m_gapall AS mean_gap_all,
       m_dv AS deposit_nb_var, m_bav AS bet_amount_var, m_bnv AS bet_nb_var,
       m_nrv AS net_revenue_var
FROM medians
"""

NUMERIC_FEATURES_SQL = f"WITH {RAW_FEATURES_CTES_SQL} SELECT * FROM numeric_features"

TRANSACTION_GAPS_SQL = f"""
WITH {TYPED_ACTIVITY_CTES_SQL}
SELECT row_id, customer_key, transaction_date,
       CAST(date_diff('day', lag(transaction_date) OVER w, transaction_date) AS INTEGER) AS gap_days
FROM history
WINDOW w AS (PARTITION BY customer_key ORDER BY transaction_date, row_id)
"""

CHECK_FEATURES_SQL = f"""
WITH {RAW_FEATURES_CTES_SQL}
SELECT count(*) AS n_rows, count(DISTINCT customer_key) AS n_customers,
       (SELECT count(DISTINCT customer_key) FROM history) AS n_history_customers,
       CAST(coalesce(sum((age IS NULL)::INT + (mean_gap_last3 IS NULL)::INT
                         + (mean_gap_all IS NULL)::INT + (deposit_nb_var IS NULL)::INT
                         + (bet_amount_var IS NULL)::INT + (bet_nb_var IS NULL)::INT
                         + (net_revenue_var IS NULL)::INT), 0) AS BIGINT) AS n_null_imputed,
       count(*) = count(DISTINCT customer_key)
         AND count(*) = (SELECT count(DISTINCT customer_key) FROM history)
         AND coalesce(sum((age IS NULL)::INT + (mean_gap_last3 IS NULL)::INT
                          + (mean_gap_all IS NULL)::INT + (deposit_nb_var IS NULL)::INT
                          + (bet_amount_var IS NULL)::INT + (bet_nb_var IS NULL)::INT
                          + (net_revenue_var IS NULL)::INT), 0) = 0 AS passed
FROM numeric_features
"""
