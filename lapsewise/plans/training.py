"""Training, scoring and model selection runs over the preprocessing state."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import threading
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions import unit_hash
from lapsewise.operators.evaluation import log_loss_term
from lapsewise.operators.labels import trailing_churn_label
from lapsewise.operators.models import (
    PRESETS,
    TRAINING_PRESETS,
    churn_probability,
    coefficient_table,
    fit_classifier,
    for_all_cores,
    importance_table,
)
from lapsewise.operators.folds import stratified_folds
from lapsewise.plans.preprocess import (
    FEATURE_VECTOR,
    FittedPreprocessing,
    MissingStateError,
    PreprocessingState,
    fit_preprocessing,
)


def in_test(seed: int = 42, test_share: float = 0.2) -> Column:
    """Whether a customer is held out, from a seeded hash of the key, whatever the layout."""
    return unit_hash(seed, F.col("customer_key")) < F.lit(test_share)


def split_customers(customers: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """``is_test`` per customer; see ``in_test``."""
    return customers.select("customer_key", in_test(seed, test_share).alias("is_test"))


@dataclass
class TrainingData:
    """A labelled, persisted table of feature vectors and how it was made."""

    fitted: FittedPreprocessing
    table: DataFrame  # customer_key, is_churner, feature_vector

    @property
    def feature_names(self) -> list[str]:
        return self.fitted.state.feature_names

    def release(self) -> None:
        self.table.unpersist()


def training_data(history: DataFrame, as_of: str | dt.date = "2024-07-01", churn_days: int = 90,
                  labels: DataFrame | None = None) -> TrainingData:
    """Fit preprocessing on history, attach labels, persist the result.

    Without ``labels`` (``customer_key``, ``is_churner``) the trailing label is used.

    The table has one row per history customer, so it is small next to the
    activity log; it is kept in memory and on disk because every model fit
    scans it many times.
    """
    fitted = fit_preprocessing(history, as_of)
    if labels is None:
        labels = trailing_churn_label(history, churn_days)
    labels = labels.select("customer_key", "is_churner")
    table = fitted.state.vectors(fitted.scaled.join(labels, "customer_key"), "is_churner")
    return TrainingData(fitted, table.persist(StorageLevel.MEMORY_AND_DISK))


def fit_and_score(data: TrainingData, preset: str | dict, seed: int = 42,
                  test_share: float = 0.2) -> tuple[PipelineModel, DataFrame]:
    """Fit ``preset`` on the training split; score the held-out customers."""
    split = data.table.withColumn("is_test", in_test(seed, test_share))
    model = fit_classifier(split.where(~F.col("is_test")), [FEATURE_VECTOR], preset)
    scores = churn_probability(model, split.where(F.col("is_test")), keep=["is_churner"])
    return model, scores


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted assembler + classifier pipeline."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Reload a saved model; raises ``MissingStateError`` when absent."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:  # a missing path surfaces as a Py4J or analysis error
        raise MissingStateError(f"no saved model at {path}") from exc


def model_exists(path: str) -> bool:
    """Whether a complete model is saved at ``path``."""
    try:
        load_model(path)
        return True
    except MissingStateError:
        return False


def train_churn_model(history: DataFrame, out_dir: str, preset: str = "etf",
                      as_of: str | dt.date = "2024-07-01") -> tuple[DataFrame, TrainingData]:
    """Fit state and the chosen preset on all history customers; save both.

    Writes ``<out_dir>/state`` and ``<out_dir>/model``. Returns in-sample
    ``customer_key, is_churner, p_churn`` and the training data.
    """
    if preset not in TRAINING_PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {TRAINING_PRESETS}")
    data = training_data(history, as_of)
    data.fitted.state.save(os.path.join(out_dir, "state"))
    model = fit_classifier(data.table, [FEATURE_VECTOR], preset)
    save_model(model, os.path.join(out_dir, "model"))
    return churn_probability(model, data.table, keep=["is_churner"]), data


def score_rows(spark: SparkSession, rows: DataFrame, model_dir: str,
               as_of: str | dt.date = "2024-07-01") -> DataFrame:
    """Churn probability per customer of ``rows`` with saved state and model.

    Fails with ``MissingStateError`` when either is missing.
    """
    state = PreprocessingState.load(spark, os.path.join(model_dir, "state"))
    model = load_model(os.path.join(model_dir, "model"))
    return churn_probability(model, state.vectors(state.transform(rows, as_of)))


# -- model selection ------------------------------------------------------------

def mean_log_loss(scores: DataFrame) -> float:
    """Clipped log loss of a ``is_churner, p_churn`` table (one aggregate)."""
    return scores.agg(F.avg(log_loss_term(F.col("is_churner"), F.col("p_churn")))).collect()[0][0]


# Model fits run concurrently, as MLlib's tuning estimators do with their
# ``parallelism`` parameter: each fit is a chain of small Spark jobs, and the
# scheduler interleaves the jobs of independent fits.
DEFAULT_PARALLELISM = 4


def _fold_loss(folded: DataFrame, preset: str | dict, k: int) -> float:
    model = fit_classifier(folded.where(F.col("_fold") != k), [FEATURE_VECTOR], preset)
    return mean_log_loss(churn_probability(model, folded.where(F.col("_fold") == k),
                                           keep=["is_churner"]))


def cross_validate(data: TrainingData, presets: Sequence[str], n_folds: int = 5,
                   parallelism: int = DEFAULT_PARALLELISM) -> list[tuple]:
    """Mean negative log loss over ``n_folds`` stratified folds per preset.

    Fold fits run ``parallelism`` at a time.
    """
    folds = stratified_folds(data.table, n_folds).select("customer_key", F.col("fold").alias("_fold"))
    folded = for_all_cores(data.table.join(folds, "customer_key")).persist()
    tasks = [(preset, k) for preset in presets for k in range(n_folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        losses = list(pool.map(lambda t: _fold_loss(folded, t[0], t[1]), tasks))
    folded.unpersist()
    out = []
    for i, preset in enumerate(presets):
        mine = losses[i * n_folds:(i + 1) * n_folds]
        out.append((preset, n_folds, -sum(mine) / len(mine)))
    return out


def _eliminate(train: DataFrame, places: Sequence[int], preset: str, step: int, min_features: int,
               held_out: DataFrame | None = None) -> list[tuple]:
    """(features, log loss on ``held_out``) per subset size, dropping the weakest each time.

    Weakness is the absolute logistic coefficient, or the impurity importance
    for tree presets, of the model fitted on ``train`` with the current subset.
    """
    current, curve = list(places), []
    while current:
        model = fit_classifier(train, current, preset)
        loss = None if held_out is None else mean_log_loss(
            churn_probability(model, held_out, keep=["is_churner"]))
        curve.append((current, loss))
        if len(current) <= min_features:
            break
        ranked = (coefficient_table(model, current) if PRESETS[preset]["family"] == "logistic"
                  else [(n, v, v, r) for n, v, r in importance_table(model, current, len(current))])
        weakest = [r[0] for r in sorted(ranked, key=lambda r: (r[2], r[0]))[:step]]
        current = [c for c in current if c not in weakest]
    return curve


def recursive_feature_elimination(data: TrainingData, preset: str = "lr", n_folds: int = 2,
                                  step: int = 1, min_features: int = 1) -> list[tuple]:
    """Drop the weakest feature(s) repeatedly; score each subset size by CV log loss.

    Each fold eliminates features by its own training part, so the customers
    that score a subset had no say in its choice. The features reported per
    size are those that elimination on all customers keeps. Returns
    ``(n_features, mean_neg_log_loss, features)`` per subset size, largest
    first.
    """
    names = data.feature_names
    folds = stratified_folds(data.table, n_folds).select("customer_key", F.col("fold").alias("_fold"))
    folded = for_all_cores(data.table.join(folds, "customer_key")).persist()
    parts = [(folded.where(F.col("_fold") != k), folded.where(F.col("_fold") == k))
             for k in range(n_folds)] + [(data.table, None)]
    with ThreadPoolExecutor(max_workers=DEFAULT_PARALLELISM) as pool:
        *scored, whole = pool.map(
            lambda p: _eliminate(p[0], range(len(names)), preset, step, min_features, p[1]), parts)
    folded.unpersist()
    return [(len(kept), -sum(fold[i][1] for fold in scored) / n_folds, [names[c] for c in kept])
            for i, (kept, _) in enumerate(whole)]


# Parameter ranges sampled by the search, per model family.
SEARCH_SPACE = {
    "logistic": {"regParam": ("log", 1e-6, 1.0), "elasticNetParam": ("uniform", 0.0, 1.0)},
    "forest": {"numTrees": ("int", 20, 200), "maxDepth": ("int", 2, 15),
               "minInstancesPerNode": ("int", 1, 50),
               "featureSubsetStrategy": ("fraction", 0.2, 1.0),
               "impurity": ("choice", "gini", "entropy")},
    "boosting": {"maxIter": ("int", 10, 100), "maxDepth": ("int", 2, 8),
                 "stepSize": ("log", 0.01, 0.3), "subsamplingRate": ("uniform", 0.5, 1.0),
                 "minInstancesPerNode": ("int", 1, 50)},
}


def _sample(rng: random.Random, spec: tuple):
    kind = spec[0]
    if kind == "log":
        return math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
    if kind == "uniform":
        return rng.uniform(spec[1], spec[2])
    if kind == "int":
        return rng.randint(spec[1], spec[2])
    if kind == "fraction":
        return f"{rng.uniform(spec[1], spec[2]):.4f}"
    return rng.choice(spec[1:])


def search_models(data: TrainingData, n_trials: int = 12, trial_timeout_s: float = 30.0,
                  seed: int = 42, validation_share: float = 0.2,
                  parallelism: int = 1) -> list[tuple]:
    """Seeded random search over model families for the lowest validation log loss.

    Each trial samples a family and its parameters (all drawn up front from
    the seed, so results do not depend on timing), fits on the training part
    of a hashed split and scores the validation part. Trials run one at a
    time by default (``parallelism``), so that a trial's time limit measures
    the trial alone; each runs in its own Spark job group, and a trial over
    its time limit is cancelled through that group. Returns
    ``(trial, family, params, status, val_log_loss, seconds)`` rows.
    """
    spark = data.table.sparkSession
    sc = spark.sparkContext
    rng = random.Random(seed)
    split = data.table.withColumn("is_test", in_test(seed + 1, validation_share))
    train, valid = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    plans = []
    for i in range(n_trials):
        family = rng.choice(sorted(SEARCH_SPACE))
        params = {k: _sample(rng, v) for k, v in SEARCH_SPACE[family].items()}
        cfg = ({"family": family, "seed": seed + i, **params} if family != "logistic"
               else {"family": family, "maxIter": 200, **params})
        plans.append((i, family, params, cfg))

    def run(plan):
        i, family, params, cfg = plan
        group = f"search-{uuid.uuid4().hex}"
        ended = threading.Event()

        def stop_when_late():
            wait = trial_timeout_s
            while not ended.wait(wait):  # again and again: between two jobs there is none to stop
                sc.cancelJobGroup(group)
                wait = 0.5

        started = time.time()
        status, loss = "ok", None
        sc.setJobGroup(group, f"model search trial {i}", interruptOnCancel=True)
        threading.Thread(target=stop_when_late, daemon=True).start()
        try:
            model = fit_classifier(train, [FEATURE_VECTOR], cfg)
            loss = mean_log_loss(churn_probability(model, valid, keep=["is_churner"]))
        except Exception as exc:  # a cancelled trial surfaces as a job failure
            status = "timeout" if time.time() - started >= trial_timeout_s else f"error: {exc}"[:200]
        finally:
            ended.set()
            sc.setLocalProperty("spark.jobGroup.id", None)
        return (i, family, str(sorted(params.items())), status, loss,
                round(time.time() - started, 3))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(run, plans))


TRIALS_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("val_log_loss", T.DoubleType()),
    T.StructField("seconds", T.DoubleType()),
])
