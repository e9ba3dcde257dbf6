"""Delimited-text sources and sinks round-trip by column name."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lapsewise import jobs
from lapsewise.jobs import normalize_types, scan_activity_csv, write_predictions
from lapsewise.plans import backtest
from lapsewise.sources import activity
from lapsewise.sources.activity import (
    RAW_ACTIVITY_SCHEMA,
    files_by_header,
    read_activity_csv,
    read_typed_activity,
    type_rows,
    typed_activity,
    write_activity_csv,
    write_typed_activity,
)
from lapsewise.sources.sinks import read_prediction_file, write_prediction_file
from tests.fixtures import boundary_raw


def test_activity_export_reads_by_name_whatever_the_column_order(spark):
    raw = boundary_raw(spark)
    first = ["net_revenue", "segment", "row_id", "customer_key"]
    shuffled = raw.select(*first, *[c for c in reversed(raw.columns) if c not in first])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    shuffled.withColumn("unused_column", shuffled["row_id"] * 0).write.option(
        "header", True).option("sep", ";").csv(path)
    back = read_activity_csv(spark, path)
    assert back.columns == raw.columns
    a = sorted(type_rows(back).collect())
    b = sorted(type_rows(raw).collect())
    assert a == b


def test_prediction_file_round_trip(spark):
    flags = spark.createDataFrame([(1, True), (2, False), (3, True)],
                                  "customer_key bigint, is_churner boolean")
    path = os.path.join(tempfile.mkdtemp(prefix="pred-"), "preds")
    write_prediction_file(flags, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert "customer_key;is_churner" in text and "1;True" in text and "2;False" in text
    assert sorted(read_prediction_file(spark, path).collect()) == sorted(flags.collect())


def test_export_keeps_awkward_text(spark):
    # Made-up values with everything that delimited text can trip over.
    texts = ['a;b', 'say "x"', "back\\slash", "two\nlines", "  padded  ", "ñandú", '"', None]
    raw = boundary_raw(spark).limit(1)
    rows = raw.crossJoin(spark.createDataFrame(list(enumerate(texts)), "k long, t string")).withColumn(
        "row_id", F.col("k")).withColumn("segment", F.col("t")).select(raw.columns)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_activity_csv(rows, path)
    back = {r["row_id"]: r["segment"] for r in read_activity_csv(spark, path).collect()}
    assert back == dict(enumerate(texts))


def test_no_predictions_when_the_model_missed_the_last_run(spark):
    data = tempfile.mkdtemp(prefix="scores-")
    rows = [(1, "2024-06-01", "gb", 7, 0.9, True), (2, "2024-07-01", "lr", 7, 0.9, None)]
    spark.createDataFrame(rows, "score_id long, run_date string, model string, customer_key long, "
                          "p_churn double, is_churner boolean").withColumn(
        "run_date", F.to_date("run_date")).write.parquet(os.path.join(data, "churn_scores.parquet"))
    assert write_predictions(spark, data).count() == 0


def test_every_file_is_read_by_its_own_header(spark):
    raw = boundary_raw(spark)
    n = raw.count()
    path = tempfile.mkdtemp(prefix="csv-")
    parts = [raw.where("row_id % 3 = 0"), raw.where("row_id % 3 = 1"), raw.where("row_id % 3 = 2")]
    turned = parts[1].select(*reversed(raw.columns)).withColumn("a ; \"note\"", F.lit("x;y"))
    for k, part in enumerate([parts[0], turned, parts[2].drop("gender", "net_revenue")]):
        write_activity_csv(part.coalesce(1), os.path.join(path, f"delivery={k}"))
    open(os.path.join(path, "empty.csv"), "w").close()
    assert len(files_by_header(spark, path)) == 3
    back = {r["row_id"]: r for r in type_rows(read_activity_csv(spark, path)).collect()}
    expected = {r["row_id"]: r.asDict() for r in type_rows(raw).collect()}
    assert len(back) == len(expected) and read_activity_csv(spark, path).count() == n
    for k, row in expected.items():
        lacking = {"gender": None, "net_revenue": None} if k % 3 == 2 else {}
        assert back[k].asDict() == row | lacking


def test_compressed_exports_and_a_header_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    raw = boundary_raw(spark)
    raw.write.csv(path, header=True, sep=";", compression="gzip")
    assert sorted(type_rows(read_activity_csv(spark, path)).collect()) == sorted(type_rows(raw).collect())
    only = os.path.join(tempfile.mkdtemp(prefix="csv-"), "header.csv")
    with open(only, "w") as file:
        file.write("\ufeffrow_id;customer_key\n")
    assert read_activity_csv(spark, only).count() == 0


def test_an_empty_log_is_typed_exported_and_read_back(spark):
    data = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], RAW_ACTIVITY_SCHEMA).write.parquet(os.path.join(data, "bet_activity.parquet"))
    assert normalize_types(spark, data).count() == 0
    assert scan_activity_csv(spark, data).count() == 0


def test_files_of_typed_activity_follow_the_data_not_the_tasks(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/bet_activity.parquet").repartition(40)
    path = os.path.join(tempfile.mkdtemp(prefix="typed-"), "table")
    write_typed_activity(typed_activity(raw), path)
    months = [d for d in os.listdir(path) if d.startswith("activity_month=")]
    files = [f for m in months for f in os.listdir(os.path.join(path, m)) if f.endswith(".parquet")]
    assert len(months) > 20 and len(files) <= 2 * len(months)
    assert read_typed_activity(spark, path).count() == typed_activity(raw).count()


def test_records_dealt_out_by_customer_come_once_and_unsorted(spark, monkeypatch):
    # Made-up rows: every record was delivered three times.
    raw = boundary_raw(spark, copies=3)
    expected = sorted(map(str, typed_activity(boundary_raw(spark)).collect()))
    for most in (activity.MAX_TOGETHER, 2):
        monkeypatch.setattr(activity, "MAX_TOGETHER", most)
        dealt = activity.records_by_customer(type_rows(raw), raw)
        assert sorted(map(str, dealt.collect())) == expected
        assert "SortAggregate" not in dealt._jdf.queryExecution().toString()


@pytest.fixture
def several_files(spark):
    """Small tables are written to more than one file."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _assert_customers_together(written):
    places = written.select("customer_key", F.input_file_name().alias("file")).distinct()
    assert places.select("file").distinct().count() > 1
    assert places.count() == written.select("customer_key").distinct().count()


def test_written_history_keeps_the_records_of_a_customer_together(spark, sf0001, several_files):
    _assert_customers_together(jobs._history_table(spark, sf0001))


def test_replayed_quarters_read_the_records_of_a_customer_together(spark, sf0001, several_files, monkeypatch):
    monkeypatch.setattr(backtest, "backtest", lambda typed, *_, **__: (typed, typed.limit(0)))
    typed = jobs.backtest_churn_model(spark, sf0001)
    _assert_customers_together(typed)
    dated = jobs._typed_dated(spark, sf0001).select(typed.columns)
    assert sorted(map(str, typed.collect())) == sorted(map(str, dated.collect()))
