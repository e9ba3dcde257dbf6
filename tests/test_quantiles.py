"""Exact quantiles against a brute-force computation, including a hot group."""

import random

import numpy as np
import pytest

from lapsewise.operators.quantiles import exact_quantiles

PROBS = [0.0, 1 / 12, 0.25, 0.5, 0.75, 0.9, 1.0]


def _brute(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("coalesce", ["true", "false"], ids=["one-partition", "over-partitions"])
def test_matches_brute_force(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    rng = random.Random(3)
    rows = []
    # One hot group (with heavy ties and a long tail), several small ones, a
    # single-value group and a group that is all null.
    rows += [("hot", rng.choice([0.0, 0.0, 1.0, 2.5]) if rng.random() < 0.5
              else round(rng.lognormvariate(2, 2), 2)) for _ in range(6000)]
    for g in range(12):
        rows += [(f"g{g}", float(rng.randint(0, 20))) for _ in range(rng.randint(1, 40))]
    rows += [("one", 4.5), ("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", PROBS, names).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k]["n"] == len(values)
        for name, p in zip(names, PROBS):
            assert got[k][name] == pytest.approx(_brute(values, p), rel=1e-12, abs=1e-12), (k, p)


def test_global_median_without_keys(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 2]], "v double")
    row = exact_quantiles(df, [], "v", [0.5], ["m"]).collect()[0]
    assert row["m"] == 3.0 and row["n"] == 4


def test_extreme_and_close_values(spark):
    step = 2.0 ** -52
    values = [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, float("inf"), float("-inf")]
    close = [1.0 + k * step for k in range(3000)] + [1.0 + 1e-9 * k for k in range(2001)]
    df = spark.createDataFrame([("far", v) for v in values] + [("near", v) for v in close]
                               + [("near", float("nan"))], "k string, v double")
    probs = [k / 7 for k in range(8)]
    got = {r["k"]: list(r)[2:] for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    assert got["far"] == sorted(values)
    assert got["near"] == pytest.approx([_brute(close, p) for p in probs], rel=1e-15)


def test_values_are_written_once_and_never_sorted(spark, monkeypatch):
    from lapsewise.operators import quantiles
    written = []

    def note(df, name):
        written.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
        return materialize(df, name)

    materialize = quantiles.materialize
    monkeypatch.setattr(quantiles, "materialize", note)
    # One customer holds nine rows in ten, with values that share their first digit.
    df = spark.range(20_000).selectExpr("if(id % 10 < 9, 0, id) AS k", "100 + rand(3) / 10 AS v")
    found = {r["k"]: r["m"] for r in quantiles.exact_quantiles(df, ["k"], "v", [0.5], ["m"]).collect()}
    rows = df.collect()
    assert found[0] == pytest.approx(np.median([r["v"] for r in rows if r["k"] == 0]), abs=1e-15)
    assert len(found) == 2001 and [n for n, _ in written].count("values") == 1
    assert not any("Sort [_v" in plan or "collect_" in plan for _, plan in written)
