"""Comparison of customers to be scored with those that the models learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.categories import (
    apply_category_map,
    category_frequencies,
    category_mode,
    customer_categories,
    fit_category_map,
)
from lapsewise.operators.features import NUMERIC_FEATURES, raw_numeric_features
from lapsewise.operators.transforms import fit_ranges, long_form
from lapsewise.session import materialize

# Relative distance from the training range that counts as within it.
TOLERANCE = 1e-9


def numeric_drift(train: DataFrame, new: DataFrame) -> DataFrame:
    """Means, missing values and values outside the training range, per numeric feature."""
    bounds = fit_ranges(train, NUMERIC_FEATURES)

    def outside(feature: str):
        low, high = bounds[feature]
        if low is None:
            return F.lit(False)
        x = F.col(feature).cast("double")
        return F.coalesce((x < low - TOLERANCE * abs(low)) | (x > high + TOLERANCE * abs(high)), F.lit(False))

    marked = new.select("customer_key", *NUMERIC_FEATURES, *[
        outside(f).cast("int").alias(f"_{f}") for f in NUMERIC_FEATURES])
    far = long_form(marked, [f"_{f}" for f in NUMERIC_FEATURES], names=NUMERIC_FEATURES).groupBy(
        "feature").agg(F.sum("value").cast("long").alias("n_outside"))
    seen = long_form(marked, NUMERIC_FEATURES).groupBy("feature").agg(
        F.avg("value").alias("upload_mean"), F.count_if(F.col("value").isNull()).alias("n_missing"))
    means = long_form(train, NUMERIC_FEATURES).groupBy("feature").agg(F.avg("value").alias("train_mean"))
    found = means.join(seen, "feature", "full").join(far, "feature", "left")
    return found.select("feature", F.lit(None).cast("string").alias("category"), "train_mean", "upload_mean",
                        F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
                        F.coalesce("n_outside", F.lit(0)).alias("n_outside"))


def category_drift(train: DataFrame, new: DataFrame) -> DataFrame:
    """Share of customers per mapped category on either side, also for those that one side lacks."""
    sides = []
    for cats, name in ((train, "train"), (new, "upload")):
        counts = category_frequencies(cats).select("column_name", "value", F.col("n_customers").alias(f"n_{name}"))
        sides.append(counts.withColumn(f"{name}_mean", F.col(f"n_{name}") / F.lit(cats.count())))
    return sides[0].join(sides[1], ["column_name", "value"], "full").select(
        F.col("column_name").alias("feature"), F.col("value").alias("category"),
        F.coalesce("train_mean", F.lit(0.0)).alias("train_mean"),
        F.coalesce("upload_mean", F.lit(0.0)).alias("upload_mean"), F.lit(0).cast("long").alias("n_missing"),
        F.when(F.col("n_train").isNull(), F.col("n_upload")).otherwise(0).alias("n_outside"))


def scoring_input_drift(history: DataFrame, new_rows: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row per numeric feature and one per category value; see the two functions above.

    ``history`` is what training saw, ``new_rows`` the activity to be scored. Both
    are aggregated to customers once. Numeric values are those before gaps are
    filled; categories are mapped by what training learned about rare values.
    """
    numeric = [materialize(raw_numeric_features(rows, as_of), "drift_features") for rows in (history, new_rows)]
    train = materialize(customer_categories(history), "customer_categories")
    freqs = category_frequencies(train)
    cmap = materialize(fit_category_map(freqs, category_mode(freqs)), "category_map")
    mapped = [materialize(apply_category_map(cats, cmap), "mapped_categories")
              for cats in (train, customer_categories(new_rows))]
    return numeric_drift(*numeric).unionByName(category_drift(*mapped))
