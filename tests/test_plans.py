"""Physical-plan properties that matter at scale."""

import os

from lapsewise.operators import features as feat
from lapsewise.sources.activity import history, read_activity, typed_activity
from lapsewise.operators.quality import daily_activity_summary
from tests.conftest import DATA_ROOT


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark):
    return read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))


def test_feature_plans_stay_in_the_jvm(spark):
    plan = _plan(feat.raw_numeric_features(history(_raw(spark)), "2024-07-01"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


def test_main_aggregate_is_hash_based_with_partial_step(spark):
    plan = _plan(feat.activity_aggregates(history(_raw(spark)), "2024-07-01"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "partial_" in plan


def test_latest_records_limit_before_the_shuffle(spark):
    df = feat.latest_records(history(_raw(spark)))
    df.explain()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark):
    df = daily_activity_summary(typed_activity(_raw(spark))).select("transaction_date", "n_records")
    plan = _plan(df)
    assert "segment" not in plan.split("ReadSchema")[1].split("\n")[0]
