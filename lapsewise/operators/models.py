"""Classifier presets on MLlib and what can be read from fitted models.

Presets carry tuned settings for churn data. Trees of "unlimited" depth use
MLlib's deepest setting (30); extremely randomised trees become a
bootstrapped entropy random forest, because MLlib splits on binned
thresholds rather than random ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import unit_hash

# MLlib's maximum tree depth, standing in for "no depth limit".
MAX_TREE_DEPTH = 30
# Memory for split statistics per pass; more lets a pass grow more tree nodes, so
# deep forests need fewer passes over the data, but every task fills and shuffles it.
TREE_MEMORY_MB = 256
# Labelled customers that trees learn from at most. Unlimited trees have a leaf for
# every few of them, and hundreds of trees must fit in the driver's memory.
MAX_TREE_ROWS = 100_000
TREE_PARTITIONS = 8

# Tuned presets: logistic regression, gradient boosting, the default entropy
# forest of the training run ('etf'), an entropy forest with smaller leaves
# ('etf_small_leaf') and a shallow Gini forest ('rf'), plus the untuned forests
# used when comparing model families ('rf_untuned', 'etf_untuned').
PRESETS: dict[str, dict] = {
    "lr": {"family": "logistic", "maxIter": 1000, "regParam": 0.0, "tol": 1e-4, "balanced": True},
    "gb": {"family": "boosting", "maxIter": 78, "stepSize": 0.026324967240336495,
           "subsamplingRate": 0.7542915097577992, "featureSubsetStrategy": "0.5135820722988753",
           "minInstancesPerNode": 35, "maxDepth": MAX_TREE_DEPTH, "seed": 1},
    "etf": {"family": "forest", "numTrees": 363, "impurity": "entropy",
            "featureSubsetStrategy": "0.88", "minInstancesPerNode": 9,
            "maxDepth": MAX_TREE_DEPTH, "seed": 0},
    "etf_small_leaf": {"family": "forest", "numTrees": 363, "impurity": "entropy",
                     "featureSubsetStrategy": "0.9159744542919692", "minInstancesPerNode": 4,
                     "maxDepth": MAX_TREE_DEPTH, "seed": 0},
    "rf": {"family": "forest", "numTrees": 341, "impurity": "gini", "maxDepth": 4,
           "featureSubsetStrategy": "0.4674665741764695", "minInstancesPerNode": 3, "seed": 4},
    "rf_untuned": {"family": "forest", "numTrees": 100, "seed": 0},
    "etf_untuned": {"family": "forest", "numTrees": 100, "impurity": "entropy",
                    "maxDepth": MAX_TREE_DEPTH, "seed": 0},
}
# Presets accepted by the training run.
TRAINING_PRESETS = ("etf", "lr", "gb")


def class_weights(df: DataFrame, label: str = "label") -> tuple[float, float]:
    """Balanced weights ``n / (2 * n_class)`` for classes 0 and 1 (one aggregate)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(label)).alias("pos")).collect()[0]
    n, pos = row["n"], float(row["pos"] or 0.0)
    neg = n - pos
    return (n / (2.0 * neg) if neg else 0.0, n / (2.0 * pos) if pos else 0.0)


def make_estimator(preset: str | dict, features: str = "features", label: str = "label",
                   weight: str | None = None):
    """MLlib estimator for a preset name or a dict of the same shape."""
    cfg = dict(PRESETS[preset]) if isinstance(preset, str) else dict(preset)
    family = cfg.pop("family")
    cfg.pop("balanced", None)
    common = {"featuresCol": features, "labelCol": label}
    # Rows remember their place in each tree: a pass need not send the trees and walk
    # every row down from the root. The trees are the same.
    trees = {"maxMemoryInMB": TREE_MEMORY_MB, "cacheNodeIds": True}
    if family == "logistic":
        est = LogisticRegression(**common, family="binomial", **cfg)
        if weight:
            est = est.setWeightCol(weight)
        return est
    if family == "boosting":
        return GBTClassifier(**common, lossType="logistic", **trees, **cfg)
    if family == "forest":
        return RandomForestClassifier(**common, bootstrap=True, **trees, **cfg)
    raise ValueError(f"unknown model family {family!r}")


def choose_for_trees(train: DataFrame, max_rows: int = MAX_TREE_ROWS) -> DataFrame:
    """About ``max_rows`` rows of ``train`` at most, chosen by a hash of the customer.

    Dealt out and ordered by customer: trees draw their samples by place, so that
    equal rows and seed give equal trees, whatever the layout of ``train``.
    """
    n = train.count()
    if n > max_rows:
        train = train.where(unit_hash(17, F.col("customer_key")) < max_rows / n)
    return train.repartition(TREE_PARTITIONS, "customer_key").sortWithinPartitions("customer_key")


def for_all_cores(customers: DataFrame) -> DataFrame:
    """``customers`` dealt out by key, two parts to a core.

    A customer takes a model far longer to learn from or score than its few bytes
    tell, and adaptive execution, which goes by bytes, would leave them all to a
    task or two.
    """
    return customers.repartition(2 * customers.sparkSession.sparkContext.defaultParallelism, "customer_key")


def fit_classifier(train: DataFrame, features: Sequence[str] | Sequence[int], preset: str | dict,
                   label: str = "is_churner", vector: str = "feature_vector",
                   max_tree_rows: int = MAX_TREE_ROWS) -> PipelineModel:
    """Fit a classifier on a table with a boolean label column.

    ``features`` are columns, of numbers or vectors, or places in the column
    ``vector``. Logistic presets marked ``balanced`` get per-row weights so both
    classes weigh the same in total, and learn from all rows. Trees grow with
    their input and end up on the driver; they learn from ``max_tree_rows``
    labelled rows at most (see ``choose_for_trees``).
    """
    cfg = PRESETS[preset] if isinstance(preset, str) else preset
    if cfg["family"] != "logistic":
        train = choose_for_trees(train, max_tree_rows)
    data = train.withColumn("label", F.col(label).cast("double"))
    weight = None
    if cfg.get("balanced"):
        w0, w1 = class_weights(data)
        data = data.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w1)).otherwise(F.lit(w0)))
        weight = "weight"
    if all(isinstance(f, int) for f in features):
        chosen = VectorSlicer(inputCol=vector, outputCol="features", indices=list(features))
    else:
        chosen = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[chosen, make_estimator(preset, weight=weight)]).fit(data)


def churn_probability(model: PipelineModel, wide: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Probability of the churn class per row: ``customer_key``, ``keep``, ``p_churn``."""
    scored = model.transform(wide)
    return scored.select("customer_key", *keep,
                         vector_to_array("probability")[1].alias("p_churn"))


def classifier_of(model: PipelineModel):
    """The fitted classifier stage of an assembler + classifier pipeline."""
    return model.stages[-1]


def coefficient_table(model: PipelineModel, names: Sequence[str]) -> list[tuple]:
    """(feature, coefficient, |coefficient|, rank) of a logistic model, ties by name."""
    coefs = classifier_of(model).coefficients.toArray()
    rows = sorted(((n, float(c), abs(float(c))) for n, c in zip(names, coefs)),
                  key=lambda r: (-r[2], r[0]))
    return [(n, c, a, i + 1) for i, (n, c, a) in enumerate(rows)]


def importance_table(model: PipelineModel, names: Sequence[str], top: int = 20) -> list[tuple]:
    """(feature, importance, rank) of a tree model, normalised to sum 1, top ``top``."""
    imp = classifier_of(model).featureImportances.toArray()
    total = float(imp.sum())
    rows = sorted(((n, float(v) / total if total else 0.0) for n, v in zip(names, imp)),
                  key=lambda r: (-r[1], r[0]))
    return [(n, v, i + 1) for i, (n, v) in enumerate(rows[:top])]
