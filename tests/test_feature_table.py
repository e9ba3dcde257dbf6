"""The wide feature table against the long matrix."""

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from lapsewise.operators.features import NUMERIC_FEATURES
from lapsewise.plans.preprocess import fit_preprocessing, write_feature_table
from lapsewise.sources.activity import history, read_activity


def test_the_wide_table_holds_the_long_matrix(spark, sf0001, tmp_path):
    # Half of the genders in lower case: names that differ in case alone.
    rows = history(read_activity(spark, f"{sf0001}/bet_activity.parquet")).withColumn(
        "gender", F.when(F.col("customer_key") % 2 == 0, F.lower("gender")).otherwise(F.col("gender")))
    fitted = fit_preprocessing(rows.withColumn("segment", F.lit("one")), robust_thres=5, min_other=2)
    expected = {(r["customer_key"], r["feature"]): r["value"]
                for r in fitted.state.long(fitted.scaled).collect()}
    listed = fitted.state.listed(fitted.scaled)
    found = {}
    for r in listed.collect():
        names = [i["feature"] for i in r["indicators"]]
        assert names == sorted(names)
        found |= {(r["customer_key"], i["feature"]): i["value"] for i in r["indicators"]}
        found |= {(r["customer_key"], f): r[f] for f in NUMERIC_FEATURES}
    assert found == pytest.approx(expected) and {k[1] for k in found} >= {"gender=M", "gender=m", "segment=one"}

    write_feature_table(listed, fitted.state.feature_names, str(tmp_path / "wide"))
    wide = ds.dataset(tmp_path / "wide", format="parquet").to_table().to_pylist()
    assert {(r["customer_key"], f): v for r in wide for f, v in r.items() if f != "customer_key"
            } == pytest.approx(expected)
