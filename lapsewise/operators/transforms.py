"""Fitted numeric transforms: median imputation, min-max scaling, quantile bins.

Fitting produces a handful of numbers per feature (medians, minima, maxima,
bin edges) that are fetched to the driver as state and applied as literals,
so transforming never joins or shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.categories import CATEGORY_CTES_SQL
from lapsewise.operators.features import (
    FEATURE_CTES_SQL,
    NUMERIC_FEATURES,
    RAW_FEATURES_CTES_SQL,
)
from lapsewise.operators.quantiles import exact_quantiles


def long_form(wide: DataFrame, features: Sequence[str], key: str = "customer_key",
              names: Sequence[str] | None = None) -> DataFrame:
    """(key, feature, value) rows from named double columns of a wide table."""
    names = list(names) if names is not None else list(features)
    items = [F.struct(F.lit(n).alias("feature"), F.col(f).cast("double").alias("value"))
             for f, n in zip(features, names)]
    return wide.select(key, F.inline(F.array(*items)))


def column_medians(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: the exact median over rows of each column's non-null values."""
    med = exact_quantiles(long_form(wide, features), ["feature"], "value", [0.5], ["median"])
    return med.groupBy().agg(
        *[F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f) for f in features])


def fit_medians(wide: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Exact medians per feature as driver-side state (None when all null)."""
    row = column_medians(wide, features).collect()
    if not row:
        return {f: None for f in features}
    return {f: row[0][f] for f in features}


def impute(wide: DataFrame, medians: Mapping[str, float | None],
           fallback: float = 0.0) -> DataFrame:
    """Fill nulls with the given medians; a missing median fills with ``fallback``."""
    return wide.withColumns({
        f: F.coalesce(F.col(f).cast("double"),
                      F.lit(float(m) if m is not None else fallback))
        for f, m in medians.items()
    })


def fit_ranges(wide: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each feature, one global aggregate."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.min(F.col(f).cast("double")).alias(f"lo{i}"),
                 F.max(F.col(f).cast("double")).alias(f"hi{i}")]
    row = wide.agg(*aggs).collect()[0]
    return {f: (row[f"lo{i}"], row[f"hi{i}"]) for i, f in enumerate(features)}


def scaled(col: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), or x - lo for a constant feature; unclipped."""
    lo_v = float(lo) if lo is not None else 0.0
    hi_v = float(hi) if hi is not None else lo_v
    if hi_v == lo_v:
        return col.cast("double") - F.lit(lo_v)
    return (col.cast("double") - F.lit(lo_v)) / F.lit(hi_v - lo_v)


def min_max_scale(wide: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Scale every feature in ``ranges`` with its fitted minimum and maximum."""
    return wide.withColumns({f: scaled(F.col(f), lo, hi) for f, (lo, hi) in ranges.items()})


def fit_bin_edges(wide: DataFrame, features: Sequence[str], n_bins: int = 12
                  ) -> dict[str, list[float]]:
    """Exact quantile edges at k / n_bins, k = 1 .. n_bins - 1, per feature."""
    probs = [k / n_bins for k in range(1, n_bins)]
    names = [f"e{k}" for k in range(1, n_bins)]
    edges = exact_quantiles(long_form(wide, features), ["feature"], "value", probs, names).collect()
    found = {r["feature"]: [r[n] for n in names] for r in edges}
    return {f: found.get(f, []) for f in features}


def quantile_bin(col: Column, edges: Sequence[float]) -> Column:
    """Number of edges less than or equal to the value (repeated edges kept)."""
    if not edges:
        return F.lit(0)
    return sum(((col >= F.lit(float(e))).cast("int") for e in edges), F.lit(0))


# -- Equivalent SQL (DuckDB) over ``bet_activity`` -------------------------------

# Training features with every gap filled by the column median over customers.
IMPUTED_CTES_SQL = f"""{RAW_FEATURES_CTES_SQL},
all_medians AS (
  SELECT {', '.join(f"median(CAST({f} AS DOUBLE)) AS m_{f}" for f in NUMERIC_FEATURES)}
  FROM raw_features),
imputed AS (
  SELECT customer_key,
         {', '.join(f"coalesce(CAST({f} AS DOUBLE), (SELECT m_{f} FROM all_medians), 0) AS {f}"
                    for f in NUMERIC_FEATURES)}
  FROM raw_features),
imputed_long AS (
  {' UNION ALL '.join(f"SELECT customer_key, '{f}' AS feature, {f} AS value FROM imputed"
                      for f in NUMERIC_FEATURES)})
"""

MIN_MAX_SCALE_SQL = f"""
WITH {IMPUTED_CTES_SQL},
bounds AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM imputed_long GROUP BY feature)
SELECT customer_key, feature,
       CASE WHEN hi = lo THEN value - lo ELSE (value - lo) / (hi - lo) END AS value
FROM imputed_long JOIN bounds USING (feature)
"""

QUANTILE_BINS_SQL = f"""
WITH {IMPUTED_CTES_SQL},
edges AS (
  SELECT feature, unnest(quantile_cont(value, [{', '.join(repr(k / 12) for k in range(1, 12))}]))
             AS edge
  FROM imputed_long GROUP BY feature)
SELECT i.customer_key, i.feature, CAST(count(e.edge) AS INTEGER) AS bin
FROM imputed_long i LEFT JOIN edges e ON e.feature = i.feature AND e.edge <= i.value
GROUP BY i.customer_key, i.feature
"""

IMPUTE_MEDIANS_SQL = f"""
WITH {IMPUTED_CTES_SQL},
s_ordered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key
                               ORDER BY transaction_date DESC, row_id DESC) AS rn,
         count(transaction_date) OVER (PARTITION BY customer_key) AS n
  FROM typed),
s_raw AS (
  SELECT customer_key,
         round_even(median(CAST(date_diff('day', CASE WHEN birth_year BETWEEN 1 AND 9999
                     THEN make_date(birth_year, 1, 1) END, DATE '2024-07-01') AS DOUBLE) / 365.4), 0)
             AS age,
         count(transaction_date) AS transaction_nb,
         max(CASE WHEN rn = 1 AND transaction_date IS NOT NULL THEN bet_nb END) AS last_bet_nb,
         median(CAST(bet_amount AS DOUBLE)) AS median_bet_amount,
         coalesce(sum(deposit_nb), 0) AS total_deposit_nb,
         median(CAST(deposit_nb AS DOUBLE)) AS median_deposit_nb,
         date_diff('day', min(registration_date), DATE '2024-07-01') AS tenure_days,
         avg(deposit_nb) AS mean_deposit_nb,
         CASE WHEN count(transaction_date) > 1 THEN
           date_diff('day', max(CASE WHEN rn = least(n, 4) THEN transaction_date END),
                            max(CASE WHEN rn = 1 THEN transaction_date END))
           / (least(count(transaction_date), 4) - 1)::DOUBLE END AS mean_gap_last3,
         CASE WHEN count(transaction_date) > 1 THEN
           date_diff('day', min(transaction_date), max(transaction_date))
           / (count(transaction_date) - 1)::DOUBLE END AS mean_gap_all,
         var_samp(deposit_nb) AS deposit_nb_var, var_samp(bet_amount) AS bet_amount_var,
         var_samp(bet_nb) AS bet_nb_var, var_samp(net_revenue) AS net_revenue_var
  FROM s_ordered GROUP BY customer_key)
SELECT customer_key,
       {', '.join(f"coalesce(CAST({f} AS DOUBLE), (SELECT m_{f} FROM all_medians), 0) AS {f}"
                  for f in NUMERIC_FEATURES)}
FROM s_raw
"""

# Unscaled training features in long form: indicators beside the numeric block
# (age, gap and variance gaps filled by medians, other gaps kept).
ASSEMBLE_FEATURES_SQL = f"""
WITH {CATEGORY_CTES_SQL}, {FEATURE_CTES_SQL}
SELECT m.customer_key, v.column_name || '=' || v.value AS feature,
       CASE WHEN m.value = v.value THEN 1.0 ELSE 0.0 END AS value
FROM mapped_long m JOIN vocab v ON v.column_name = m.column_name
UNION ALL
{' UNION ALL '.join(f"SELECT customer_key, '{f}' AS feature, CAST({f} AS DOUBLE) AS value "
                    "FROM numeric_features" for f in NUMERIC_FEATURES)}
"""
