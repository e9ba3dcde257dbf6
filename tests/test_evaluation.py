"""Score metrics on a ten-customer scored table with known answers."""

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import evaluation as ev

# Made-up outcomes and scores for ten customers, chosen to hit ties and the
# 0.46 and 0.5 thresholds exactly.
LABELS = [True, True, False, True, True, False, False, True, False, False]
PROBS = [0.9, 0.8, 0.7, 0.5, 0.47, 0.46, 0.3, 0.1, 0.1, 0.05]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(k + 1, y, p) for k, (y, p) in enumerate(zip(LABELS, PROBS))]
    return spark.createDataFrame(rows, "customer_key bigint, is_churner boolean, p_churn double") \
        .withColumn("run_date", F.lit("2024-01-01").cast("date")).withColumn("model", F.lit("m"))


def test_confusion_counts_at_both_thresholds(scored):
    rows = ev.confusion_matrix(scored).collect()
    cells = {(r["threshold"], r["actual"], r["predicted"]): r["n"] for r in rows}
    assert (cells[(0.5, True, True)], cells[(0.5, False, True)],
            cells[(0.5, True, False)], cells[(0.5, False, False)]) == (2, 1, 3, 4)
    assert (cells[(0.46, True, True)], cells[(0.46, False, True)],
            cells[(0.46, True, False)], cells[(0.46, False, False)]) == (4, 1, 1, 4)
    shares = {(r["threshold"], r["actual"]): 0.0 for r in rows}
    for r in rows:
        shares[(r["threshold"], r["actual"])] += r["share"]
    assert all(s == pytest.approx(1.0) for s in shares.values())


def test_accuracy_log_loss_and_average_precision(scored):
    acc = {r["threshold"]: r["accuracy"] for r in ev.accuracy(scored).collect()}
    assert acc == pytest.approx({0.5: 0.6, 0.46: 0.8})
    assert ev.log_loss(scored).collect()[0]["log_loss"] == pytest.approx(0.641275, abs=1e-6)
    ap = ev.precision_recall_curve(scored).collect()[0]["average_precision"]
    assert ap == pytest.approx(0.821111, abs=1e-6)


def test_only_confident_error_is_customer_8(scored):
    rows = ev.confident_errors(scored).collect()
    assert [(r["rank"], r["customer_key"]) for r in rows] == [(1, 8)]


def test_sweep_does_not_flag_a_score_equal_to_the_threshold(scored):
    row = [r for r in ev.threshold_sweep(scored).collect() if r["threshold"] == 0.46][0]
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (4, 1, 1, 4)


def test_running_totals_match_brute_force(spark):
    import random
    rng = random.Random(7)
    pts = [(rng.choice(["a", "b"]), round(rng.random(), 3), rng.randint(0, 5)) for _ in range(400)]
    df = spark.createDataFrame(pts, "g string, s double, w long").groupBy("g", "s").agg(
        F.sum("w").alias("w"))
    got = {(r["g"], r["s"]): r["cum_w"]
           for r in ev.descending_running_totals(df, ["g"], "s", ["w"], buckets=16).collect()}
    for (g, s), cum in got.items():
        assert cum == sum(w for gg, ss, w in pts if gg == g and ss >= s)


def test_histogram_puts_decimal_edges_in_the_upper_bin(spark):
    rows = [(1, "2024-01-01", "m", 1, p, None) for p in (0.05, 0.7, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "score_id long, run_date string, model string, "
                                     "customer_key long, p_churn double, is_churner boolean")
    out = {r["bin"]: r["n"] for r in ev.score_distribution(df).collect()}
    assert out[1] == 1 and out[14] == 1 and out[19] == 1 and out[0] == 1
    assert sum(out.values()) == 4 and len(out) == 20
