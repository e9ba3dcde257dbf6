"""Streaming jobs resume without losing or repeating records; upserts are idempotent."""

import os
import tempfile

from pyspark.sql import functions as F

from lapsewise.plans.refresh import CustomerSummaryStore, merge_summaries, partial_summary
from lapsewise.sources.activity import read_activity, typed_activity
from lapsewise.streaming.activity import (
    run_customer_activity_state,
    run_daily_activity,
    run_dedup_activity,
)
from lapsewise.streaming.upload import run_upload_ingest
from lapsewise.sources.upload import accepted_lines, parse_upload_lines, read_upload
from tests.conftest import DATA_ROOT


def _land(spark, raw, folder, name, predicate):
    raw.where(predicate).coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")]
    os.rename(os.path.join(folder, "_tmp_" + name, part[0]), os.path.join(folder, name))


def test_dedup_stream_resumes_across_files(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    split = raw.agg(F.expr("percentile_approx(ingested_at, 0.5)")).collect()[0][0]
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, raw, src, "bet_activity_1.parquet", F.col("ingested_at") < F.lit(split))
    first = run_dedup_activity(spark, src, out).count()
    _land(spark, raw, src, "bet_activity_2.parquet", F.col("ingested_at") >= F.lit(split))
    result = run_dedup_activity(spark, src, out)
    expected = typed_activity(raw)
    assert first < result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0


def test_state_stream_upserts_to_batch_summary(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    split = raw.agg(F.expr("percentile_approx(ingested_at, 0.5)")).collect()[0][0]
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, raw, src, "bet_activity_1.parquet", F.col("ingested_at") < F.lit(split))
    run_customer_activity_state(spark, src, out)
    _land(spark, raw, src, "bet_activity_2.parquet", F.col("ingested_at") >= F.lit(split))
    state = run_customer_activity_state(spark, src, out)
    batch = partial_summary(typed_activity(raw)).select(
        "customer_key", F.col("transaction_nb").alias("n_records"), "first_date", "last_date",
        "total_bet_amount", "total_deposit_nb")
    got = {r["customer_key"]: r for r in state.collect()}
    want = {r["customer_key"]: r for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert got[k]["n_records"] == r["n_records"] and got[k]["last_date"] == r["last_date"]
        assert abs(got[k]["total_bet_amount"] - r["total_bet_amount"]) < 1e-6


def test_summary_merge_is_idempotent_and_resumable(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    lines = accepted_lines(parse_upload_lines(
        read_upload(spark, os.path.join(DATA_ROOT, "sf0.001", "activity_upload.parquet"))))
    store = CustomerSummaryStore(spark, tempfile.mkdtemp(prefix="summary-"), n_buckets=8)
    store.initialise(typed_activity(raw))
    store.merge(lines, batch_id=1)
    once = sorted(store.table().collect())
    store.merge(lines, batch_id=1)
    store.merge(lines, batch_id=2)
    store.resume()
    assert sorted(store.table().collect()) == once
    expected = merge_summaries(partial_summary(typed_activity(raw)).unionByName(
        partial_summary(lines.withColumnRenamed("line_id", "row_id"))))
    assert len(once) == expected.count()


def _daily(spark, source, out, **how):
    return {tuple(r)[:3]: round(r["stake"], 4)
            for r in run_daily_activity(spark, source, out, **how).collect()}


def test_streams_over_a_folder_of_overlapping_files(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    # Part files in no order of arrival, read a few at a time.
    raw.repartition(6).write.parquet(os.path.join(src, "bet_activity.parquet"))
    expected = typed_activity(raw)
    result = run_dedup_activity(spark, src, tempfile.mkdtemp(prefix="out-"), files_per_trigger=2)
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0
    single = tempfile.mkdtemp(prefix="stream-src-")
    _land(spark, raw, single, "bet_activity.parquet", F.lit(True))
    assert _daily(spark, src, tempfile.mkdtemp(prefix="out-"), files_per_trigger=2) == _daily(
        spark, single, tempfile.mkdtemp(prefix="out-"))


def test_open_days_go_on_counting_after_a_stop(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    split = raw.agg(F.expr("percentile_approx(ingested_at, 0.5)")).collect()[0][0]
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, raw, src, "bet_activity_1.parquet", F.col("ingested_at") < F.lit(split))
    _daily(spark, src, out)
    closed = spark.read.parquet(os.path.join(out, "closed"))
    assert closed.agg(F.max("transaction_date")).first()[0] < split.date()
    _land(spark, raw, src, "bet_activity_2.parquet", F.col("ingested_at") >= F.lit(split))
    whole = tempfile.mkdtemp(prefix="stream-src-")
    _land(spark, raw, whole, "bet_activity.parquet", F.lit(True))
    assert _daily(spark, src, out) == _daily(spark, whole, tempfile.mkdtemp(prefix="out-"))


def test_resent_upload_lines_with_missing_fields_are_dropped(spark):
    lines = read_upload(spark, os.path.join(DATA_ROOT, "sf0.001", "activity_upload.parquet"))
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, lines, src, "activity_upload_1.parquet", F.lit(True))
    once = run_upload_ingest(spark, src, out).count()
    stored = spark.read.parquet(os.path.join(out, "accepted"))
    assert stored.where("bet_amount IS NULL OR net_revenue IS NULL OR birth_year IS NULL").count() > 0
    again = lines.withColumn("line_id", F.col("line_id") + 10_000_000)
    _land(spark, again, src, "activity_upload_2.parquet", F.lit(True))
    assert run_upload_ingest(spark, src, out).count() == once


def test_a_resend_in_a_later_batch_changes_no_summary(spark):
    raw = read_activity(spark, os.path.join(DATA_ROOT, "sf0.001", "bet_activity.parquet"))
    lines = accepted_lines(parse_upload_lines(
        read_upload(spark, os.path.join(DATA_ROOT, "sf0.001", "activity_upload.parquet"))))
    store = CustomerSummaryStore(spark, tempfile.mkdtemp(prefix="summary-"), n_buckets=4)
    store.initialise(typed_activity(raw))
    store.merge(lines, batch_id=1)
    once = sorted(store.table().collect())
    store.merge(lines.withColumn("line_id", F.col("line_id") + 10_000_000), batch_id=2)
    assert sorted(store.table().collect()) == once
