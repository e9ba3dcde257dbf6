"""Training, scoring and selection runs from history to scores."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lapsewise import jobs
from lapsewise.operators.labels import trailing_churn_label
from lapsewise.plans import training
from lapsewise.plans.preprocess import MissingStateError, PreprocessingState
from lapsewise.session import fresh_dir, materialize
from lapsewise.sources.activity import history, read_activity, typed_activity
from tests.conftest import DATA_ROOT

SMALL_TREES = {"family": "boosting", "maxIter": 4, "maxDepth": 3, "subsamplingRate": 0.7, "seed": 1}


@pytest.fixture(scope="module")
def raw(spark):
    return read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))


@pytest.fixture(scope="module")
def trained(spark, raw):
    out = fresh_dir(spark, "training_test")
    scores, data = training.train_churn_model(materialize(history(raw), "history"), out, "lr")
    return out, {r["customer_key"]: r for r in scores.collect()}, data


def test_every_history_customer_is_scored_with_their_label(trained, raw):
    _, scores, _ = trained
    labels = {r["customer_key"]: r["is_churner"] for r in trailing_churn_label(history(raw)).collect()}
    assert {k: r["is_churner"] for k, r in scores.items()} == labels
    assert all(0 <= r["p_churn"] <= 1 for r in scores.values())


def test_saved_model_scores_new_rows(spark, trained, raw):
    out, scores, _ = trained
    again = {r["customer_key"]: r["p_churn"]
             for r in training.score_rows(spark, materialize(history(raw), "history"), out).collect()}
    assert again == pytest.approx({k: r["p_churn"] for k, r in scores.items()})
    later = training.score_rows(spark, typed_activity(raw), out)
    assert later.count() == raw.select("customer_key").distinct().count()
    with pytest.raises(MissingStateError):
        training.score_rows(spark, raw, out + "-absent")


def test_same_seed_gives_the_same_trees(trained):
    data = trained[2]
    first, second = ({r["customer_key"]: r["p_churn"]
                      for r in training.fit_and_score(data, SMALL_TREES)[1].collect()} for _ in "ab")
    assert first and first == second


def test_models_learn_and_score_on_all_cores(spark, trained, raw, monkeypatch):
    out, _, data = trained
    cores, seen = spark.sparkContext.defaultParallelism, []
    assert data.table.rdd.getNumPartitions() >= cores
    assert training.score_rows(spark, typed_activity(raw), out).rdd.getNumPartitions() >= cores
    monkeypatch.setattr(training, "_fold_loss", lambda folded, *_: seen.append(folded.rdd.getNumPartitions()) or 0.0)
    training.cross_validate(data, ["lr"], 2)
    assert min(seen) >= cores


def test_elimination_drops_features_one_step_at_a_time(trained):
    data = trained[2]
    n = len(data.feature_names)
    curve = training.recursive_feature_elimination(data, "lr", step=8, min_features=n - 8)
    assert [c[0] for c in curve] == [n, n - 8]
    assert set(curve[1][2]) < set(curve[0][2]) and all(c[1] < 0 for c in curve)


def test_fitted_parts_can_be_loaded(spark, sf0001):
    jobs.numeric_features(spark, sf0001)
    medians = PreprocessingState.load_part(spark, "numeric_features").medians
    expected = jobs.feature_medians(spark, sf0001).first().asDict()
    assert medians == pytest.approx(expected)
    jobs.one_hot_encode(spark, sf0001)
    assert PreprocessingState.load_part(spark, "one_hot_encode").vocabulary.count() >= 3
    with pytest.raises(MissingStateError):
        PreprocessingState.load_part(spark, "never_saved")


def test_reloaded_state_is_compared_on_the_same_features(spark, sf0001, monkeypatch):
    # Made-up noise in the last digits, as sums have it when rows arrive in another order.
    noisy = F.udf(lambda x: x and x * (1 + random.random() * 1e-12), "double").asNondeterministic()
    rows = jobs._upload_rows(spark, sf0001).withColumn("bet_amount", noisy("bet_amount"))
    monkeypatch.setattr(jobs, "_upload_rows", lambda *_: rows)
    assert jobs.persist_preprocessor(spark, sf0001).where("kind = 'median'").count() == 14


@pytest.mark.parametrize("job", [
    jobs.latest_activity_date, jobs.churn_label, jobs.churn_label_forward, jobs.customer_tenure,
    jobs.customer_categories, jobs.category_mode, jobs.train_test_split])
def test_no_shuffle_by_record(spark, sf0001, job):
    assert "row_id" not in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
