"""Folds hold equal shares of each class, in runs of ascending keys."""

import pytest

from lapsewise.operators.folds import stratified_folds


@pytest.mark.parametrize("churners, others, coalesce", [(12, 23, "true"), (3, 40, "false")])
def test_folds_equal_a_plain_cut(spark, churners, others, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    keys = {True: [k * 7 for k in range(churners)], False: [k * 7 + 1 for k in range(others)]}
    rows = [(k, c) for c, ks in keys.items() for k in reversed(ks)]
    got = {r["customer_key"]: r["fold"] for r in stratified_folds(
        spark.createDataFrame(rows, "customer_key long, is_churner boolean").repartition(5)).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {}
    for ks in keys.values():
        at = 0
        for fold in range(5):
            size = len(ks) // 5 + (fold < len(ks) % 5)
            expected |= {k: fold for k in ks[at:at + size]}
            at += size
    assert got == expected
