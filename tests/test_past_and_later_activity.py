"""Spells, observed outcomes, drift and replayed quarters on hand-made activity."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewise import jobs
from lapsewise.operators.outcomes import score_outcomes
from lapsewise.operators.spells import activity_spells
from lapsewise.plans import backtest, drift
from lapsewise.session import materialize
from lapsewise.sources.activity import one_per_record, read_activity, type_rows, typed_activity

DAY = dt.date(2024, 1, 1)


def _later(days):
    return DAY + dt.timedelta(days=days)


def _records(spark, rows):
    """(row_id, customer_key, days after the first, stake); a day of None stands for no date."""
    return spark.createDataFrame([(i, k, None if d is None else _later(d), x) for i, k, d, x in rows],
                                 "row_id long, customer_key long, transaction_date date, bet_amount double")


def test_spells_end_after_more_than_the_churn_window(spark):
    rows = [(1, 1, 0, 2.0), (2, 1, 90, None), (3, 1, 181, 5.0), (4, 1, 181, 1.5), (4, 1, 181, 1.5), (5, 1, None, 9.0),
            (6, 2, 7, None), (7, 3, None, 1.0)]
    # One customer with very many records on two days far apart.
    rows += [(100 + i, 9, 200 * (i % 2), 1.0) for i in range(4000)]
    found = activity_spells(one_per_record(_records(spark, rows)))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, _later(0), _later(90), 2, 2.0, 91), (1, 2, _later(181), _later(181), 2, 6.5, None),
        (2, 1, _later(7), _later(7), 1, 0.0, None),
        (9, 1, _later(0), _later(0), 2000, 2000.0, 200), (9, 2, _later(200), _later(200), 2000, 2000.0, None)]


def test_outcomes_are_observed_in_finished_windows_only(spark):
    schema = "score_id long, run_date date, model string, customer_key long, p_churn double, is_churner boolean"
    scores = spark.createDataFrame([
        (1, _later(0), "lr", 1, 0.5, None), (2, _later(0), "lr", 2, None, None), (3, _later(0), "lr", 3, 0.5, None),
        (4, _later(0), "gb", 3, 0.5, False), (5, _later(0), "lr", 4, 0.1, True), (6, _later(1), "lr", 1, 0.5, None),
        (7, _later(1), "lr", 2, 0.5, True)], schema)
    # Customer 1 is active on the last day of the window, 2 the day after, 3 the day before, 4 within.
    days = _records(spark, [(1, 1, 89, 0.0), (2, 2, 90, 0.0), (3, 3, -1, 0.0), (4, 4, 5, 0.0), (4, 4, 5, 0.0),
                            (5, 2, None, 0.0)])
    found = {r["score_id"]: (r["is_churner"], r["observed_churner"])
             for r in score_outcomes(scores, days, _later(89)).collect()}
    assert found == {1: (False, False), 2: (True, True), 3: (True, True), 4: (False, True), 5: (True, False),
                     6: (None, None), 7: (True, None)}


def test_drift_counts_what_training_never_saw(spark):
    features = {f: None for f in drift.NUMERIC_FEATURES}
    table = lambda ages: spark.createDataFrame(
        [tuple([k, *(features | {"age": a}).values()]) for k, a in enumerate(ages)],
        "customer_key long, " + ", ".join(f"{f} double" for f in features))
    rows = {r["feature"]: tuple(r)[2:] for r in drift.numeric_drift(
        table([20.0, 40.0, None]), table([40.0 + 1e-9, 41.0, 10.0, None, None])).collect()}
    assert rows["age"] == (30.0, pytest.approx(91 / 3), 2, 2)
    assert rows["transaction_nb"] == (None, None, 5, 0) and len(rows) == 14
    cats = lambda genders: spark.createDataFrame(
        [(k, g, "1", "s") for k, g in enumerate(genders)], "customer_key long, gender string, channel string, segment string")
    shares = {r["category"]: tuple(r)[2:] for r in drift.category_drift(
        cats(["F", "F", "M", "U"]), cats(["F", "f", "f", "M "])).where("feature = 'gender'").collect()}
    assert shares == {"F": (0.5, 0.25, 0, 0), "M": (0.25, 0.0, 0, 0), "U": (0.25, 0.0, 0, 0),
                      "f": (0.0, 0.5, 0, 2), "M ": (0.0, 0.25, 0, 1)}


def test_drift_of_an_upload_equals_a_recount(spark, sf0001):
    rows = jobs.scoring_input_drift(spark, sf0001).collect()
    numeric = {r["feature"]: r for r in rows if r["category"] is None}
    upload = jobs.ingest_activity_upload(spark, sf0001).toPandas()
    counts = upload.groupby("customer_key").size()
    assert numeric["transaction_nb"]["upload_mean"] == pytest.approx(counts.mean())
    assert numeric["transaction_nb"]["train_mean"] == pytest.approx(
        jobs.transaction_count(spark, sf0001).toPandas()["transaction_nb"].mean())
    for column in ("gender", "channel", "segment"):
        own = [r for r in rows if r["feature"] == column]
        assert sum(r["train_mean"] for r in own) == pytest.approx(1)
        assert sum(r["upload_mean"] for r in own) == pytest.approx(1)


def test_replayed_scores_know_nothing_of_later_activity(spark, sf0001):
    raw = read_activity(spark, f"{sf0001}/bet_activity.parquet")
    cutoff = dt.date(2023, 10, 1)
    whole = materialize(typed_activity(raw), "typed_activity")
    known = materialize(typed_activity(type_rows(raw).where(F.col("transaction_date") < F.lit(cutoff))), "typed_activity")
    a, b = ({r["customer_key"]: r for r in backtest.replay(t, cutoff).collect()} for t in (whole, known))
    assert a.keys() == b.keys() == {r["customer_key"] for r in known.select("customer_key").distinct().collect()}
    assert {k: r["p_churn"] for k, r in a.items()} == pytest.approx({k: r["p_churn"] for k, r in b.items()}, abs=1e-9)
    assert all(r["is_churner"] for r in b.values()) and not all(r["is_churner"] for r in a.values())
    with pytest.raises(ValueError, match="no history"):
        backtest.replay(whole, dt.date(2022, 2, 1))
