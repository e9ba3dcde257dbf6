"""Rare-value map, mode, vocabulary and scaling on hand-built counts."""

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.categories import (
    apply_category_map,
    category_frequencies,
    category_mode,
    fit_category_map,
    one_hot_long,
    vocabulary,
)
from lapsewise.operators.features import NUMERIC_FEATURES
from lapsewise.operators.transforms import fit_ranges, min_max_scale
from lapsewise.plans.preprocess import PreprocessingState
from lapsewise.session import materialize


def _cats(spark, counts):
    rows, key = [], 0
    for value, n in counts.items():
        for _ in range(n):
            key += 1
            rows.append((key, value))
    return spark.createDataFrame(rows, "customer_key bigint, c string")


CASES = [
    ({"a": 150, "b": 101}, {}, ["a", "b"]),
    ({"a": 150, "b": 100}, {"b": "c_other"}, ["a", "c_other"]),
    ({"a": 150, "b": 30, "d": 20}, {"b": "c_other", "d": "c_other"}, ["a", "c_other"]),
    ({"a": 150, "b": 30, "d": 19}, {"b": "a", "d": "a"}, ["a"]),
    ({"a": 120, "b": 120, "d": 5}, {"d": "a"}, ["a", "b"]),
    ({"a": 10, "b": 20}, {"a": "b", "b": "b"}, ["b"]),
]


@pytest.mark.parametrize("counts,mapping,vocab", CASES)
def test_rare_values_merge_or_fold(spark, counts, mapping, vocab):
    cats = _cats(spark, counts)
    freqs = category_frequencies(cats, 100, columns=["c"])
    cmap = fit_category_map(freqs, category_mode(freqs), 100, 50)
    got = {r["value"]: r["replacement"] for r in cmap.collect()}
    assert got == mapping
    mapped = apply_category_map(cats, cmap, columns=["c"])
    found = vocabulary(mapped, columns=["c"]).orderBy("place").collect()
    assert [(r["value"], r["place"]) for r in found] == [(v, k) for k, v in enumerate(vocab)]


def test_unseen_value_gives_all_zero_indicators(spark):
    cats = _cats(spark, {"a": 150, "b": 101})
    freqs = category_frequencies(cats, 100, columns=["c"])
    cmap = fit_category_map(freqs, category_mode(freqs), 100, 50)
    vocab = vocabulary(apply_category_map(cats, cmap, columns=["c"]), columns=["c"])
    new = spark.createDataFrame([(1, "zzz"), (2, "a")], "customer_key bigint, c string")
    rows = one_hot_long(apply_category_map(new, cmap, columns=["c"]), vocab, ["c"]).collect()
    got = {(r["customer_key"], r["feature"]): r["value"] for r in rows}
    assert got == {(1, "c=a"): 0.0, (1, "c=b"): 0.0, (2, "c=a"): 1.0, (2, "c=b"): 0.0}


def test_mode_ties_go_to_smallest_value(spark):
    freqs = category_frequencies(_cats(spark, {"b": 5, "a": 5, "c": 1}), 100, columns=["c"])
    row = category_mode(freqs).collect()[0]
    assert (row["mode"], row["n_customers"]) == ("a", 5)


def test_min_max_scaling_is_unclipped_and_handles_constants(spark):
    train = spark.createDataFrame([(1, 10.0, 7.0), (2, 20.0, 7.0), (3, 30.0, 7.0)],
                                  "customer_key bigint, x double, k double")
    ranges = fit_ranges(train, ["x", "k"])
    assert [r["x"] for r in min_max_scale(train, ranges).orderBy("customer_key").collect()] \
        == [0.0, 0.5, 1.0]
    later = spark.createDataFrame([(4, 40.0, 9.0)], "customer_key bigint, x double, k double")
    row = min_max_scale(later, ranges).collect()[0]
    assert (row["x"], row["k"]) == (1.5, 2.0)


def test_ten_thousand_frequent_values(spark):
    """Every value is frequent here; features stay three entries of a sparse vector."""
    n = 10_001
    rows = spark.range(2 * n).select(
        F.col("id").alias("customer_key"), F.lit("F").alias("gender"),
        F.format_string("%05d", F.col("id") % n).alias("channel"),
        F.format_string("s%d", F.col("id") % 2).alias("segment"))
    freqs = category_frequencies(rows, 1)
    cmap = fit_category_map(freqs, category_mode(freqs), 1, 1)
    mapped = materialize(apply_category_map(rows, cmap), "mapped")
    vocab = materialize(vocabulary(mapped), "vocabulary")
    assert vocab.count() == n + 3
    some = mapped.where("customer_key IN (3, 20001)")
    held = one_hot_long(some, vocab).groupBy("customer_key").agg(
        F.count("value"), F.sum("value"), F.collect_list(F.when(F.col("value") == 1, F.col("feature"))))
    assert {r[0]: (r[1], r[2], sorted(r[3])) for r in held.collect()} == {
        3: (n + 3, 3.0, ["channel=00003", "gender=F", "segment=s1"]),
        20001: (n + 3, 3.0, ["channel=10000", "gender=F", "segment=s1"])}
    state = PreprocessingState(cmap, vocab)
    wide = some.withColumns({f: F.lit(0.5) for f in NUMERIC_FEATURES}).unionByName(
        some.limit(1).withColumns({f: F.lit(0.0) for f in NUMERIC_FEATURES} | {
            "customer_key": F.lit(-1).cast("long"), "channel": F.lit("unseen")}))
    vectors = {r["customer_key"]: r["feature_vector"] for r in state.vectors(wide).collect()}
    names = state.feature_names
    held = lambda v: {names[int(i)]: x for i, x in zip(v.indices, v.values) if names[int(i)] not in NUMERIC_FEATURES}
    assert {len(v) for v in vectors.values()} == {len(names)} == {n + 3 + 14}
    # All customers share one gender, which scaling turns into a constant zero.
    assert held(vectors[3]) == {"channel=00003": 1.0, "segment=s1": 1.0}
    assert held(vectors[-1]) == {"segment=s1": 1.0}
