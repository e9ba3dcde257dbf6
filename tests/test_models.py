"""Model presets on a planted signal, and preprocessing-state persistence."""

import os

import pytest
from pyspark.sql import functions as F

from lapsewise.functions import unit_hash
from lapsewise.operators.models import (
    make_estimator,
    choose_for_trees,
    churn_probability,
    coefficient_table,
    fit_classifier,
    importance_table,
)
from lapsewise.plans.preprocess import (
    MissingStateError,
    PreprocessingState,
    fit_preprocessing,
    state_exists,
)
from lapsewise.plans.training import split_customers
from lapsewise.session import fresh_dir, materialize
from lapsewise.sources.activity import history, read_activity, typed_activity
from tests.conftest import DATA_ROOT

FEATURES = ["x1", "x2", "x3", "x4"]


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 customers; the label is x1 above 0.7, the other features are noise."""
    base = spark.range(1, 2001).select(F.col("id").alias("customer_key"))
    cols = {f"x{i}": unit_hash(i, F.col("customer_key")) for i in range(1, 5)}
    df = base.withColumns(cols).withColumn("is_churner", F.col("x1") > 0.7)
    return df.join(split_customers(df), "customer_key").cache()


@pytest.mark.parametrize("preset", ["lr", "gb", "rf", "etf_small_leaf"])
def test_presets_learn_a_threshold_rule(planted, preset):
    model = fit_classifier(planted.where(~F.col("is_test")), FEATURES, preset)
    scores = churn_probability(model, planted.where(F.col("is_test")), keep=["is_churner"])
    row = scores.agg(F.avg(((F.col("p_churn") > 0.5) == F.col("is_churner")).cast("double")),
                     F.min("p_churn"), F.max("p_churn")).collect()[0]
    assert row[0] > 0.9
    assert 0.0 <= row[1] <= row[2] <= 1.0


def test_planted_feature_ranks_first(planted):
    train = planted.where(~F.col("is_test"))
    lr = fit_classifier(train, FEATURES, "lr")
    assert coefficient_table(lr, FEATURES)[0][0] == "x1"
    for preset in ("rf", "gb"):
        assert importance_table(fit_classifier(train, FEATURES, preset), FEATURES)[0][0] == "x1"


def test_forest_depth_limit(planted):
    model = fit_classifier(planted, FEATURES, "rf")
    assert max(t.depth for t in model.stages[-1].trees) <= 4


def test_trees_learn_from_a_bounded_choice_whatever_the_layout(planted):
    few = choose_for_trees(planted, max_rows=500)
    kept = {r["customer_key"] for r in few.collect()}
    assert 400 < len(kept) < 600
    assert kept == {r["customer_key"] for r in choose_for_trees(planted.repartition(7), max_rows=500).collect()}
    assert choose_for_trees(planted, max_rows=2000).count() == 2000
    trees = {"family": "forest", "numTrees": 3, "maxDepth": 30, "seed": 1}
    sizes = [sum(t.numNodes for t in fit_classifier(df, FEATURES[1:], trees, max_tree_rows=300).stages[-1].trees)
             for df in (planted.where("customer_key <= 600"), planted)]
    assert sizes[1] < 1.5 * sizes[0]


@pytest.mark.parametrize("preset", ["gb", "etf", "rf"])
def test_rows_remember_their_place_in_the_trees(preset):
    assert make_estimator(preset).getCacheNodeIds()


def test_state_round_trip_and_missing_state(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    hist = history(raw, "2024-04-01")
    fitted = fit_preprocessing(hist, "2024-07-01", robust_thres=5, min_other=3)
    path = fresh_dir(spark, "state_test")
    fitted.state.save(path)
    again = PreprocessingState.load(spark, path)
    assert again.feature_names == fitted.state.feature_names
    typed = typed_activity(raw)
    a = fitted.state.transform(typed, "2024-07-01")
    b = again.transform(typed, "2024-07-01")
    a, b = materialize(a, "state_a"), materialize(b, "state_b")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    low, high, n = fitted.state.long(fitted.scaled).agg(F.min("value"), F.max("value"), F.count("value")).first()
    assert (low, high) == (0.0, 1.0)
    assert n == fitted.scaled.count() * len(again.feature_names)
    with pytest.raises(MissingStateError):
        PreprocessingState.load(spark, path + "-absent")
    assert state_exists(spark, path) and not state_exists(spark, path + "-absent")
