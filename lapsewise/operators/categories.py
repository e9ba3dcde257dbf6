"""Customer categories and the fitted rare-value map.

Each customer gets one value per categorical column: the greatest non-null
value of their rows in code-point order (``'missing'`` when all are null).
Values held by few customers are then merged into ``'<column>_other'``, or
folded into the column's most common value when that bucket would be tiny.
All counting is by customers, never by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.sources.activity import TYPED_ACTIVITY_CTES_SQL

CATEGORY_COLUMNS = ["gender", "channel", "segment"]
MISSING = "missing"
DEFAULT_ROBUST_THRESHOLD = 100
DEFAULT_MIN_OTHER = 50


def customer_categories(rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One value per customer and column: the code-point maximum, or ``'missing'``."""
    return rows.groupBy("customer_key").agg(
        *[F.coalesce(F.max(c), F.lit(MISSING)).alias(c) for c in columns])


def long_categories(cats: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(customer_key, column_name, value) rows from the wide category table."""
    return cats.select(
        "customer_key",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                           for c in columns])))


def category_frequencies(cats: DataFrame, robust_thres: int = DEFAULT_ROBUST_THRESHOLD,
                         columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Customers per (column, value); ``frequent`` when strictly above the threshold."""
    counts = long_categories(cats, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_customers"))
    return counts.withColumn("frequent", F.col("n_customers") > robust_thres)


def category_mode(freqs: DataFrame) -> DataFrame:
    """Most common value per column, ties to the smallest value.

    Two small aggregates instead of a sort over all values of a column: the
    top count per column (one row per column, broadcast), then the smallest
    value reaching it.
    """
    top = freqs.groupBy("column_name").agg(F.max("n_customers").alias("_top"))
    return (freqs.join(F.broadcast(top), "column_name")
            .where(F.col("n_customers") == F.col("_top"))
            .groupBy("column_name")
            .agg(F.min("value").alias("mode"), F.first("_top").alias("n_customers")))


def fit_category_map(freqs: DataFrame, mode: DataFrame,
                     robust_thres: int = DEFAULT_ROBUST_THRESHOLD,
                     min_other: int = DEFAULT_MIN_OTHER) -> DataFrame:
    """Replacement for every rare value (held by at most ``robust_thres`` customers).

    When the rare values of a column hold at least ``min_other`` customers in
    total they map to ``'<column>_other'``; otherwise to the column's mode,
    even a rare mode. Frequent values have no row.
    """
    rare = freqs.where(F.col("n_customers") <= robust_thres)
    bucket = rare.groupBy("column_name").agg(F.sum("n_customers").alias("_bucket"))
    per_column = bucket.join(mode.select("column_name", "mode"), "column_name")
    replacement = F.when(F.col("_bucket") >= min_other,
                         F.concat(F.col("column_name"), F.lit("_other"))).otherwise(F.col("mode"))
    return (rare.join(F.broadcast(per_column), "column_name")
            .select("column_name", "value", replacement.alias("replacement")))


def apply_category_map(cats: DataFrame, cmap: DataFrame,
                       columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace mapped values; values the map does not name pass through.

    One left join per column on the value. The map has one row per rare value;
    adaptive execution broadcasts it when its measured size is small and keeps
    a shuffle join otherwise.
    """
    out = cats
    for c in columns:
        m = cmap.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("replacement").alias(f"_r_{c}"))
        out = (out.join(m, c, "left")
               .withColumn(c, F.coalesce(F.col(f"_r_{c}"), F.col(c))).drop(f"_r_{c}"))
    return out.select("customer_key", *columns, *[x for x in cats.columns
                                                  if x not in columns and x != "customer_key"])


def vocabulary(mapped: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, place) of every mapped value; places count from 0 in order of the value.

    After rare values are merged, every entry but the 'other' bucket is held by
    more customers than the threshold, so the table is small next to the
    customers. It stays a table: its size has no limit.
    """
    return with_places(long_categories(mapped, columns).select("column_name", "value").distinct())


def with_places(values: DataFrame) -> DataFrame:
    """Add the ``place`` of each distinct (column_name, value) among the values of its column."""
    order = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(order) - 1).alias("place"))


def indicator_name(column: Column | str, value: Column | str) -> Column:
    """Name of the indicator feature for one vocabulary entry."""
    return F.concat(column, F.lit("="), value)


def one_hot_long(mapped: DataFrame, vocab: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                 scaled: bool = False) -> DataFrame:
    """(customer_key, feature, value) rows, one per customer and vocabulary entry.

    The value is 1 where the customer's mapped category is the entry and 0
    elsewhere; an unseen category gives 0 in all entries of its column. ``scaled``
    applies the range of the training customers, which matters where a column has
    a single entry: minimum and maximum are both 1 then. The entries enter as one
    value, so the plan is the same for ten of them as for ten thousand.
    """
    alone = F.count(F.lit(1)).over(Window.partitionBy("column_name")) == 1
    entries = vocab.select("column_name", "value", alone.alias("alone")).agg(
        F.collect_list(F.struct("column_name", F.col("value").alias("entry"), "alone"))).scalar()
    rows = mapped.select("customer_key", *columns, F.inline(entries))
    own = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in columns])
    value = (own == F.col("entry")).cast("double")
    return rows.select("customer_key", indicator_name("column_name", "entry").alias("feature"),
                       (F.when(F.col("alone"), value - 1).otherwise(value) if scaled else value).alias("value"))


def churn_rate_by_category(cats: DataFrame, labels: DataFrame,
                           columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Customers, churners and churn rate per (column, value)."""
    joined = long_categories(cats, columns).join(
        labels.select("customer_key", "is_churner"), "customer_key")
    agg = joined.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("is_churner")).alias("n_churners"))
    return agg.withColumn("churn_rate", F.col("n_churners") / F.col("n_customers"))


# -- Equivalent SQL (DuckDB) over ``bet_activity`` -------------------------------

CATEGORY_CTES_SQL = f"""{TYPED_ACTIVITY_CTES_SQL},
cats AS (
  SELECT customer_key, coalesce(max(gender), 'missing') AS gender,
         coalesce(max(channel), 'missing') AS channel, coalesce(max(segment), 'missing') AS segment
  FROM history GROUP BY customer_key),
cats_long AS (
  SELECT customer_key, 'gender' AS column_name, gender AS value FROM cats
  UNION ALL SELECT customer_key, 'channel', channel FROM cats
  UNION ALL SELECT customer_key, 'segment', segment FROM cats),
freqs AS (
  SELECT column_name, value, count(*) AS n_customers, count(*) > 100 AS frequent
  FROM cats_long GROUP BY column_name, value),
modes AS (
  SELECT column_name, min(value) AS mode, max(n_customers) AS n_customers
  FROM (SELECT *, max(n_customers) OVER (PARTITION BY column_name) AS top FROM freqs)
  WHERE n_customers = top GROUP BY column_name),
cmap AS (
  SELECT f.column_name, f.value,
         CASE WHEN b.bucket >= 50 THEN f.column_name || '_other' ELSE m.mode END AS replacement
  FROM freqs f
  JOIN (SELECT column_name, sum(n_customers) AS bucket FROM freqs WHERE n_customers <= 100
        GROUP BY column_name) b USING (column_name)
  JOIN modes m USING (column_name)
  WHERE f.n_customers <= 100),
mapped_long AS (
  SELECT c.customer_key, c.column_name, coalesce(m.replacement, c.value) AS value
  FROM cats_long c LEFT JOIN cmap m ON m.column_name = c.column_name AND m.value = c.value),
vocab AS (SELECT DISTINCT column_name, value FROM mapped_long)
"""

CUSTOMER_CATEGORIES_SQL = f"WITH {CATEGORY_CTES_SQL} SELECT * FROM cats"
CATEGORY_FREQUENCIES_SQL = f"WITH {CATEGORY_CTES_SQL} SELECT * FROM freqs"
CATEGORY_MODE_SQL = f"WITH {CATEGORY_CTES_SQL} SELECT * FROM modes"
FIT_CATEGORY_MAP_SQL = f"WITH {CATEGORY_CTES_SQL} SELECT * FROM cmap"

APPLY_CATEGORY_MAP_SQL = f"""
WITH {CATEGORY_CTES_SQL},
scoring AS (
  SELECT customer_key, coalesce(max(gender), 'missing') AS gender,
         coalesce(max(channel), 'missing') AS channel, coalesce(max(segment), 'missing') AS segment
  FROM typed GROUP BY customer_key)
SELECT s.customer_key,
       coalesce(g.replacement, s.gender) AS gender,
       coalesce(c.replacement, s.channel) AS channel,
       coalesce(t.replacement, s.segment) AS segment
FROM scoring s
LEFT JOIN cmap g ON g.column_name = 'gender' AND g.value = s.gender
LEFT JOIN cmap c ON c.column_name = 'channel' AND c.value = s.channel
LEFT JOIN cmap t ON t.column_name = 'segment' AND t.value = s.segment
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {CATEGORY_CTES_SQL}
SELECT m.customer_key, v.column_name || '=' || v.value AS feature,
       CASE WHEN m.value = v.value THEN 1.0 ELSE 0.0 END AS value
FROM mapped_long m JOIN vocab v ON v.column_name = m.column_name
"""

CHURN_RATE_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_CTES_SQL},
lab AS (SELECT customer_key,
               date_diff('day', max(transaction_date),
                         (SELECT max(transaction_date) FROM history)) > 90 AS is_churner
        FROM history GROUP BY customer_key)
SELECT column_name, value, count(*) AS n_customers, count(*) FILTER (WHERE is_churner) AS n_churners,
       (count(*) FILTER (WHERE is_churner))::DOUBLE / count(*) AS churn_rate
FROM cats_long JOIN lab USING (customer_key)
GROUP BY column_name, value
"""
