"""Per-customer features, labels and medians on the boundary fixture."""

import math

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import features as feat
from lapsewise.operators import labels as lab
from lapsewise.operators.categories import customer_categories
from lapsewise.operators.quantiles import exact_quantiles
from lapsewise.operators.transforms import fit_medians
from lapsewise.sources.activity import history, type_rows, typed_activity
from tests.fixtures import BOUNDARY_AS_OF, BOUNDARY_CUTOFF, boundary_raw

EXPECTED = {
    "age": {1: 40, 2: 25, 3: 50, 5: None},
    "transaction_nb": {1: 5, 2: 1, 3: 2, 5: 2},
    "last_bet_nb": {1: 5, 2: 7, 3: 6, 5: 3},
    "median_bet_amount": {1: 30, 2: 5, 3: 10, 5: 6},
    "total_deposit_nb": {1: 5, 2: 1, 3: 2, 5: 3},
    "median_deposit_nb": {1: 1, 2: 1, 3: 1, 5: 1.5},
    "tenure_days": {1: 632, 2: 208, 3: 1197, 5: 268},
    "mean_deposit_nb": {1: 1, 2: 1, 3: 1, 5: 1.5},
    "mean_gap_last3": {1: 166 / 3, 2: None, 3: 0, 5: 7},
    "mean_gap_all": {1: 44, 2: None, 3: 0, 5: 7},
    "deposit_nb_var": {1: 1, 2: None, 3: 2, 5: 4.5},
    "bet_amount_var": {1: 250, 2: None, 3: 8, 5: None},
    "bet_nb_var": {1: 2.5, 2: None, 3: 8, 5: 2},
    "net_revenue_var": {1: 5, 2: None, 3: 2, 5: 50},
}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module", params=[1, 3], ids=["once", "redelivered"])
def boundary_features(spark, request):
    raw = boundary_raw(spark, copies=request.param)
    hist = history(raw, BOUNDARY_CUTOFF)
    return hist, feat.raw_numeric_features(hist, BOUNDARY_AS_OF).collect()


def test_numeric_features_match_hand_computed_values(boundary_features):
    _, rows = boundary_features
    got = {r["customer_key"]: r for r in rows}
    assert sorted(got) == [1, 2, 3, 5]
    for name, want in EXPECTED.items():
        for key, value in want.items():
            assert _same(got[key][name], value), (name, key, got[key][name], value)


def test_fitted_medians_over_customers(boundary_features, spark):
    hist, _ = boundary_features
    raw = feat.raw_numeric_features(hist, BOUNDARY_AS_OF)
    med = fit_medians(raw, feat.IMPUTED_FEATURES)
    assert med == pytest.approx({"age": 40, "mean_gap_last3": 7, "mean_gap_all": 7,
                                 "deposit_nb_var": 2, "bet_amount_var": 129,
                                 "bet_nb_var": 2.5, "net_revenue_var": 5})


def test_last_bet_in_source_order(spark):
    hist = history(boundary_raw(spark), BOUNDARY_CUTOFF)
    got = {r["customer_key"]: r["last_bet_nb"]
           for r in feat.latest_records(hist, order_by="row_id").collect()}
    assert got[1] == 4


def test_categories_take_code_point_maximum(spark):
    hist = history(boundary_raw(spark), BOUNDARY_CUTOFF)
    got = {r["customer_key"]: (r["channel"], r["segment"])
           for r in customer_categories(hist).collect()}
    assert got == {1: ("11", "ext_1"), 2: ("13", "ext_2"), 3: ("9", "ext_3"), 5: ("11", "ext_1")}


def test_trailing_and_forward_labels(spark):
    raw = boundary_raw(spark)
    hist = history(raw, BOUNDARY_CUTOFF)
    trailing = {r["customer_key"]: (r["days_inactive"], r["is_churner"])
                for r in lab.trailing_churn_label(hist).collect()}
    assert trailing == {1: (0, False), 2: (90, False), 3: (91, True), 5: (138, True)}
    forward = {r["customer_key"]: r["is_churner"]
               for r in lab.forward_churn_label(typed_activity(raw), BOUNDARY_CUTOFF).collect()}
    assert forward == {1: False, 2: True, 3: False, 5: True}


def test_rows_on_or_after_cutoff_never_change_features(spark):
    raw = boundary_raw(spark)
    before = feat.raw_numeric_features(history(raw, BOUNDARY_CUTOFF), BOUNDARY_AS_OF)
    later = raw.where(F.col("row_id") <= 5).unionByName(raw.where(F.col("row_id") > 5))
    extra = later.limit(0).unionByName(later).withColumn(
        "transaction_date", F.when(F.col("row_id").isin(6, 10, 11), F.lit("2020-01-01"))
        .otherwise(F.col("transaction_date")))
    after = feat.raw_numeric_features(history(extra, BOUNDARY_CUTOFF), BOUNDARY_AS_OF)
    assert sorted(before.collect()) == sorted(after.collect())


def test_transaction_gaps_by_day_and_row(spark):
    hist = history(boundary_raw(spark), BOUNDARY_CUTOFF)
    gaps = {r["row_id"]: r["gap_days"] for r in feat.transaction_gaps(hist).collect()}
    assert gaps == {1: None, 2: 10, 4: 2, 5: 4, 3: 160, 7: None, 8: None, 9: 0, 12: None, 13: 7}


def test_typing_keeps_rows_with_bad_values(spark):
    raw = boundary_raw(spark).withColumn(
        "transaction_date", F.when(F.col("row_id") == 1, F.lit("N/A"))
        .otherwise(F.col("transaction_date")))
    typed = type_rows(raw)
    assert typed.count() == 13
    assert typed.where("row_id = 1").first()["transaction_date"] is None


def test_medians_hold_ordinary_customers_and_select_for_large_ones(spark, monkeypatch):
    rows = [(k, 1950 + (7 * i) % 41, float((i * i) % 17), (i * k) % 5) for k, n in ((1, 4), (2, 9), (3, 30), (4, 31))
            for i in range(n)] + [(5, None, float("nan"), None), (None, 1980, 1.0, 1)]
    log = spark.createDataFrame(rows, "customer_key long, birth_year int, bet_amount double, deposit_nb long")
    selected = []

    def watched(df, *args):
        selected.append({r[0] for r in df.select("customer_key").distinct().collect()})
        return exact_quantiles(df, *args)

    monkeypatch.setattr(feat, "exact_quantiles", watched)
    measures = ("age", "median_bet_amount", "median_deposit_nb")
    held, mixed, none_held = (
        {tuple(r) for r in feat._known_medians(log, "2024-07-01", measures, n).collect() if r["customer_key"] < 5}
        for n in (100, 30, 0))
    assert selected == [set(), {4}, {1, 2, 3, 4, 5}]
    assert held == mixed == none_held and len(held) == 4
    by_key = {r["customer_key"]: r for r in feat.customer_medians(log).collect()}
    assert by_key[2]["median_bet_amount"] == sorted((i * i) % 17 for i in range(9))[4]
    assert by_key[5]["median_bet_amount"] is None and set(by_key) == {1, 2, 3, 4, 5, None}
