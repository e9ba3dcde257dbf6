"""Preprocessing state: learned on training history, reused when scoring.

Fitting learns four pieces of state on the customers of a training history:

* the rare-category map (one row per rare value),
* the indicator vocabulary (mapped values seen in training),
* the median of every numeric feature (used to fill gaps),
* the minimum and maximum of every feature (used to scale).

The state is kept as one table of ``(kind, feature, category, replacement,
number)`` rows, which is what gets saved and reloaded. Medians and ranges are
applied as column expressions; the category map and the vocabulary stay tables
and are joined, so that neither has a limit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.operators.categories import (
    CATEGORY_COLUMNS,
    DEFAULT_MIN_OTHER,
    DEFAULT_ROBUST_THRESHOLD,
    apply_category_map,
    category_frequencies,
    category_mode,
    customer_categories,
    fit_category_map,
    indicator_name,
    one_hot_long,
    vocabulary,
    with_places,
)
from lapsewise.operators.features import NUMERIC_FEATURES, raw_numeric_features
from lapsewise.operators.models import for_all_cores
from lapsewise.operators.transforms import fit_medians, fit_ranges, impute, long_form, min_max_scale
from lapsewise.session import fresh_dir, latest_dir, materialize, table_exists

STATE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("replacement", T.StringType()),
    T.StructField("number", T.DoubleType()),
])
STATE_KINDS = ("map", "vocabulary", "median", "min", "max")


class MissingStateError(RuntimeError):
    """Raised when saved preprocessing state or a saved model is incomplete."""


# Sparse vector of all scaled features, in the order of ``PreprocessingState.feature_names``.
FEATURE_VECTOR = "feature_vector"


@dataclass
class PreprocessingState:
    """Fitted preprocessing state; see the module docstring."""

    category_map: DataFrame | None = None
    vocabulary: DataFrame | None = None
    medians: dict[str, float | None] = field(default_factory=dict)
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        """Indicator names in vocabulary order, then the fourteen numerics."""
        rows = self.vocabulary.collect()
        order = {c: i for i, c in enumerate(CATEGORY_COLUMNS)}
        rows.sort(key=lambda r: (order[r["column_name"]], r["place"]))
        return [f"{r['column_name']}={r['value']}" for r in rows] + list(NUMERIC_FEATURES)

    # -- applying ---------------------------------------------------------

    def unscaled(self, customers: DataFrame) -> DataFrame:
        """Wide table: customer_key, mapped categories and numeric features, gaps filled."""
        cats = apply_category_map(customers.select("customer_key", *CATEGORY_COLUMNS), self.category_map)
        numbers = customers.select("customer_key", *NUMERIC_FEATURES)
        return cats.join(impute(numbers, self.medians), "customer_key")

    def scale(self, wide: DataFrame) -> DataFrame:
        """Scale every numeric feature with the fitted minimum and maximum (unclipped)."""
        return min_max_scale(wide, {f: self.ranges[f] for f in NUMERIC_FEATURES})

    def transform(self, rows: DataFrame, as_of: str | dt.date = "2024-07-01") -> DataFrame:
        """Scaled wide feature table of the customers in ``rows`` (no cutoff)."""
        return self.transform_customers(customers_of(rows, as_of))

    def transform_customers(self, customers: DataFrame) -> DataFrame:
        """Scaled wide feature table from a written table of ``customers_of``."""
        self.require_complete()
        return self.scale(self.unscaled(customers))

    def long(self, scaled: DataFrame) -> DataFrame:
        """(customer_key, feature, value) rows of all features from a scaled wide table."""
        return one_hot_long(scaled, self.vocabulary, scaled=True).unionByName(
            long_form(scaled, NUMERIC_FEATURES))

    def listed(self, scaled: DataFrame) -> DataFrame:
        """One row per customer: all ``indicators`` as a list in order of their names, then the numerics."""
        alone = F.count(F.lit(1)).over(Window.partitionBy("column_name")) == 1
        entries = self.vocabulary.select(
            indicator_name("column_name", "value").alias("feature"), "column_name", "value",
            alone.cast("double").alias("least")).agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
        own = lambda e: F.coalesce(*[F.when(e["column_name"] == c, F.col(c)) for c in CATEGORY_COLUMNS])
        indicators = F.transform("_entries", lambda e: F.struct(
            e["feature"].alias("feature"), ((own(e) == e["value"]).cast("double") - e["least"]).alias("value")))
        return scaled.withColumn("_entries", entries).select(
            "customer_key", indicators.alias("indicators"), *NUMERIC_FEATURES)

    def vectors(self, scaled: DataFrame, *keep: str) -> DataFrame:
        """(customer_key, keep, feature_vector) from a scaled wide table, for model fitting.

        A customer's indicators take three entries of a sparse vector, however
        large the vocabulary. A column with a single entry is constant after
        scaling and gives zeros. Customers are dealt out over all cores.
        """
        sizes = {r["column_name"]: r["n"] for r in
                 self.vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        for c in CATEGORY_COLUMNS:
            known = self.vocabulary.where(F.col("column_name") == c).select(
                F.col("value").alias(c), F.col("place").alias(f"_{c}"))
            if sizes[c] == 1:
                known = known.limit(0)
            # A place beyond the last stands for an unseen value.
            scaled = scaled.join(known, c, "left").withColumn(
                f"_{c}", F.coalesce(f"_{c}", F.lit(sizes[c])).cast("double"))
        places, encoded = ([f"{sign}{c}" for c in CATEGORY_COLUMNS] for sign in ("_", "__"))
        encoder = OneHotEncoder(inputCols=places, outputCols=encoded, handleInvalid="keep").fit(
            scaled.sparkSession.createDataFrame([[float(sizes[c] - 1) for c in CATEGORY_COLUMNS]], places))
        assembler = VectorAssembler(inputCols=[*encoded, *NUMERIC_FEATURES], outputCol=FEATURE_VECTOR)
        return for_all_cores(
            assembler.transform(encoder.transform(scaled)).select("customer_key", *keep, FEATURE_VECTOR))

    # -- persistence ------------------------------------------------------

    def require_complete(self) -> None:
        if self.vocabulary is None or self.vocabulary.isEmpty():
            raise MissingStateError("preprocessing state has no vocabulary")
        if any(f not in self.medians or f not in self.ranges for f in NUMERIC_FEATURES):
            raise MissingStateError("preprocessing state lacks ranges or medians")

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """The state as ``(kind, feature, category, replacement, number)`` rows."""
        small = [("median", f, None, None, None if m is None else float(m))
                 for f, m in self.medians.items()]
        for n, (lo, hi) in self.ranges.items():
            small += [("min", n, None, None, None if lo is None else float(lo)),
                      ("max", n, None, None, None if hi is None else float(hi))]
        rows = spark.createDataFrame(small, STATE_SCHEMA)
        if self.vocabulary is not None:
            entries = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
            named = self.vocabulary.select(
                indicator_name("column_name", "value").alias("feature"), "value",
                # Some customer holds every entry, and all do only where there is no other.
                F.when(entries == 1, 1.0).otherwise(0.0).alias("low"))
            for kind, category, number in (("vocabulary", F.col("value"), F.lit(None)),
                                           ("min", F.lit(None), F.col("low")), ("max", F.lit(None), F.lit(1.0))):
                rows = rows.unionByName(named.select(
                    F.lit(kind).alias("kind"), "feature", category.cast("string").alias("category"),
                    F.lit(None).cast("string").alias("replacement"), number.cast("double").alias("number")))
        if self.category_map is not None:
            rows = rows.unionByName(self.category_map.select(
                F.lit("map").alias("kind"), F.col("column_name").alias("feature"),
                F.col("value").alias("category"), "replacement",
                F.lit(None).cast("double").alias("number")))
        return rows

    def save(self, path: str) -> None:
        """Write the state table (Parquet) under ``path``; fails if it exists."""
        self.require_complete()
        self.to_rows(self.category_map.sparkSession).write.parquet(path)

    def save_part(self, spark: SparkSession, name: str) -> str:
        """Write the fitted pieces at hand below the checkpoint folder, as state ``name``.

        Returns the folder, from which ``load_saved`` reads just these pieces.
        """
        path = fresh_dir(spark, f"state_{name}")
        self.to_rows(spark).write.parquet(path)
        return path

    @classmethod
    def load_part(cls, spark: SparkSession, name: str) -> PreprocessingState:
        """The pieces last saved as ``name``; what was not saved with them is empty."""
        path = latest_dir(spark, f"state_{name}")
        if path is None:
            raise MissingStateError(f"no state saved as {name}")
        return cls.load_saved(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreprocessingState:
        """Reload saved state; raises ``MissingStateError`` when it is absent or partial."""
        if not table_exists(spark, path):
            raise MissingStateError(f"no preprocessing state at {path}")
        state = cls.load_saved(spark, path)
        state.require_complete()
        return state

    @classmethod
    def load_saved(cls, spark: SparkSession, path: str) -> PreprocessingState:
        """The pieces in the folder ``path``, complete or not."""
        rows = spark.read.schema(STATE_SCHEMA).parquet(path)
        medians, lo, hi = {}, {}, {}
        numbers = rows.where(F.col("kind").isin("median", "min", "max")
                             & F.col("feature").isin(NUMERIC_FEATURES))
        for r in numbers.collect():
            {"median": medians, "min": lo, "max": hi}[r["kind"]][r["feature"]] = r["number"]
        vocab = with_places(rows.where(F.col("kind") == "vocabulary").select(
            F.substring_index("feature", "=", 1).alias("column_name"), F.col("category").alias("value")))
        cmap = rows.where(F.col("kind") == "map").select(
            F.col("feature").alias("column_name"), F.col("category").alias("value"), "replacement")
        return cls(cmap, vocab, medians, {n: (lo[n], hi.get(n)) for n in lo})


def customers_of(rows: DataFrame, as_of: str | dt.date = "2024-07-01") -> DataFrame:
    """Categories and numeric features per customer as the activity has them, written once.

    Sums of fractions depend in their last bits on the order in which rows arrive,
    so what is to be compared exactly must start from the same written table.
    """
    return materialize(customer_categories(rows).join(raw_numeric_features(rows, as_of), "customer_key"),
                       "customers")


def state_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete preprocessing state is saved at ``path``."""
    try:
        PreprocessingState.load(spark, path)
        return True
    except MissingStateError:
        return False


@dataclass
class FittedPreprocessing:
    """Result of fitting: the state plus the training tables it was learned from."""

    state: PreprocessingState
    unscaled: DataFrame
    scaled: DataFrame
    raw_numeric: DataFrame
    categories: DataFrame


def fit_preprocessing(history: DataFrame, as_of: str | dt.date = "2024-07-01",
                      robust_thres: int = DEFAULT_ROBUST_THRESHOLD,
                      min_other: int = DEFAULT_MIN_OTHER) -> FittedPreprocessing:
    """Learn the preprocessing state on a training history and transform it.

    ``history`` should be a materialized table when it is large: it is read
    once for categories and once for numeric features. The per-customer
    tables are written once below the checkpoint folder; every later fitting
    step (medians, vocabulary, ranges) and the returned matrices read them
    instead of re-reading the activity log.
    """
    cats = materialize(customer_categories(history), "customer_categories")
    if cats.isEmpty():
        raise ValueError("there is no history to learn from: no activity before the cutoff")
    freqs = category_frequencies(cats, robust_thres)
    cmap = materialize(fit_category_map(freqs, category_mode(freqs), robust_thres, min_other),
                       "category_map")
    mapped = apply_category_map(cats, cmap)
    vocab = materialize(vocabulary(mapped), "vocabulary")
    raw = materialize(raw_numeric_features(history, as_of), "raw_numeric_features")
    medians = fit_medians(raw, NUMERIC_FEATURES)
    unscaled = materialize(mapped.join(impute(raw, medians), "customer_key"), "unscaled_features")
    state = PreprocessingState(cmap, vocab, medians, fit_ranges(unscaled, NUMERIC_FEATURES))
    return FittedPreprocessing(state, unscaled, state.scale(unscaled), raw, cats)


def write_feature_table(listed: DataFrame, names: list[str], path: str) -> None:
    """Write ``PreprocessingState.listed`` rows as Parquet with one named column per feature.

    ``names`` are the feature names in any order. Values that differ in case alone
    get columns of their own.
    """
    spark = listed.sparkSession
    indicators = sorted(set(names) - set(NUMERIC_FEATURES))
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        listed.select("customer_key", *NUMERIC_FEATURES, *[
            F.get("indicators", F.lit(i))["value"].alias(name) for i, name in enumerate(indicators)]
        ).write.parquet(path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
