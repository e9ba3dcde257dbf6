"""Every SQL-checkable job against its equivalent SQL, run by DuckDB on the same tables."""

import pytest

from lapsewise import jobs
from lapsewise import streaming
from lapsewise.operators import campaign, categories, evaluation, features, history, labels, outcomes
from lapsewise.operators import quality, spells, survival, transforms
from lapsewise.plans import analysis, refresh
from lapsewise.sources import activity, upload
from tests.compare import duckdb_result, mismatches

CASES = {
    "normalize_types": (jobs.normalize_types, activity.NORMALIZE_TYPES_SQL),
    "drop_leaky_rows": (jobs.drop_leaky_rows, activity.DROP_LEAKY_ROWS_SQL),
    "customer_keys": (jobs.customer_keys, activity.CUSTOMER_KEYS_SQL),
    "sample_rows": (jobs.sample_rows, history.SAMPLE_ROWS_SQL),
    "train_test_split": (jobs.train_test_split, history.TRAIN_TEST_SPLIT_SQL),
    "ingest_activity_upload": (jobs.ingest_activity_upload, upload.INGEST_ACTIVITY_UPLOAD_SQL),
    "activity_quality_report": (jobs.activity_quality_report, quality.ACTIVITY_QUALITY_REPORT_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "daily_activity_summary": (jobs.daily_activity_summary, quality.DAILY_ACTIVITY_SUMMARY_SQL),
    "latest_activity_date": (jobs.latest_activity_date, labels.LATEST_ACTIVITY_DATE_SQL),
    "days_since_last_activity": (jobs.days_since_last_activity,
                                 labels.DAYS_SINCE_LAST_ACTIVITY_SQL),
    "activity_spells": (jobs.activity_spells, spells.ACTIVITY_SPELLS_SQL),
    "churn_by_tenure_band": (jobs.churn_by_tenure_band, labels.CHURN_BY_TENURE_BAND_SQL),
    "score_outcomes": (jobs.score_outcomes, outcomes.SCORE_OUTCOMES_SQL),
    "plan_campaign": (jobs.plan_campaign, campaign.PLAN_CAMPAIGN_SQL),
    "campaign_effect": (jobs.campaign_effect, campaign.CAMPAIGN_EFFECT_SQL),
    "survival_by_channel": (jobs.survival_by_channel, survival.SURVIVAL_BY_CHANNEL_SQL),
    "churn_label": (jobs.churn_label, labels.CHURN_LABEL_SQL),
    "churn_summary": (jobs.churn_summary, labels.CHURN_SUMMARY_SQL),
    "churn_label_forward": (jobs.churn_label_forward, labels.CHURN_LABEL_FORWARD_SQL),
    "label_mode_agreement": (jobs.label_mode_agreement, labels.LABEL_MODE_AGREEMENT_SQL),
    "customer_age": (jobs.customer_age, features.CUSTOMER_AGE_SQL),
    "transaction_count": (jobs.transaction_count, features.TRANSACTION_COUNT_SQL),
    "customer_tenure": (jobs.customer_tenure, features.CUSTOMER_TENURE_SQL),
    "last_bet_count": (jobs.last_bet_count, features.LAST_BET_COUNT_SQL),
    "median_bet_amount": (jobs.median_bet_amount, features.MEDIAN_BET_AMOUNT_SQL),
    "deposit_total": (jobs.deposit_total, features.DEPOSIT_TOTAL_SQL),
    "deposit_median": (jobs.deposit_median, features.DEPOSIT_MEDIAN_SQL),
    "deposit_mean": (jobs.deposit_mean, features.DEPOSIT_MEAN_SQL),
    "activity_variances": (jobs.activity_variances, features.ACTIVITY_VARIANCES_SQL),
    "mean_gap_last3": (jobs.mean_gap_last3, features.MEAN_GAP_LAST3_SQL),
    "mean_gap_all": (jobs.mean_gap_all, features.MEAN_GAP_ALL_SQL),
    "feature_medians": (jobs.feature_medians, features.FEATURE_MEDIANS_SQL),
    "numeric_features": (jobs.numeric_features, features.NUMERIC_FEATURES_SQL),
    "transaction_gaps": (jobs.transaction_gaps, features.TRANSACTION_GAPS_SQL),
    "check_features": (jobs.check_features, features.CHECK_FEATURES_SQL),
    "customer_categories": (jobs.customer_categories, categories.CUSTOMER_CATEGORIES_SQL),
    "category_frequencies": (jobs.category_frequencies, categories.CATEGORY_FREQUENCIES_SQL),
    "category_mode": (jobs.category_mode, categories.CATEGORY_MODE_SQL),
    "fit_category_map": (jobs.fit_category_map, categories.FIT_CATEGORY_MAP_SQL),
    "apply_category_map": (jobs.apply_category_map, categories.APPLY_CATEGORY_MAP_SQL),
    "one_hot_encode": (jobs.one_hot_encode, categories.ONE_HOT_ENCODE_SQL),
    "churn_rate_by_category": (jobs.churn_rate_by_category,
                               categories.CHURN_RATE_BY_CATEGORY_SQL),
    "min_max_scale": (jobs.min_max_scale, transforms.MIN_MAX_SCALE_SQL),
    "impute_medians": (jobs.impute_medians, transforms.IMPUTE_MEDIANS_SQL),
    "assemble_features": (jobs.assemble_features, transforms.ASSEMBLE_FEATURES_SQL),
    "flag_churners": (jobs.flag_churners, evaluation.FLAG_CHURNERS_SQL),
    "average_ensemble": (jobs.average_ensemble, evaluation.AVERAGE_ENSEMBLE_SQL),
    "accuracy": (jobs.accuracy, evaluation.ACCURACY_SQL),
    "log_loss": (jobs.log_loss, evaluation.LOG_LOSS_SQL),
    "confusion_matrix": (jobs.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "precision_recall_curve": (jobs.precision_recall_curve,
                               evaluation.PRECISION_RECALL_CURVE_SQL),
    "score_distribution": (jobs.score_distribution, evaluation.SCORE_DISTRIBUTION_SQL),
    "prediction_by_target": (jobs.prediction_by_target, evaluation.PREDICTION_BY_TARGET_SQL),
    "confident_errors": (jobs.confident_errors, evaluation.CONFIDENT_ERRORS_SQL),
    "threshold_sweep": (jobs.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "write_predictions": (jobs.write_predictions, evaluation.WRITE_PREDICTIONS_SQL),
    "calibration_curve": (jobs.calibration_curve, evaluation.CALIBRATION_CURVE_SQL),
    "score_stability": (jobs.score_stability, evaluation.SCORE_STABILITY_SQL),
    "scored_frame": (jobs.scored_frame, analysis.SCORED_FRAME_SQL),
    "error_cohort_profile": (jobs.error_cohort_profile, analysis.ERROR_COHORT_PROFILE_SQL),
    "activity_by_correctness": (jobs.activity_by_correctness,
                                analysis.ACTIVITY_BY_CORRECTNESS_SQL),
    "stream_dedup_activity": (streaming.stream_dedup_activity, activity.NORMALIZE_TYPES_SQL),
    "stream_upload_ingest": (streaming.stream_upload_ingest, upload.INGEST_ACTIVITY_UPLOAD_SQL),
    "stream_customer_activity_state": (streaming.stream_customer_activity_state,
                                       quality.CUSTOMER_ACTIVITY_STATE_SQL),
    "stream_daily_activity": (streaming.stream_daily_activity, quality.STREAM_DAILY_ACTIVITY_SQL),
    "refresh_customer_features": (refresh.refresh_customer_features,
                                  refresh.REFRESH_CUSTOMER_FEATURES_SQL),
}

# Jobs whose typing and per-customer logic meet nulls, repeated rows and keys.
ODD_CASES = ["normalize_types", "customer_keys", "ingest_activity_upload",
             "activity_quality_report", "churn_summary", "numeric_features",
             "customer_categories", "fit_category_map", "transaction_gaps", "impute_medians",
             "precision_recall_curve", "average_ensemble", "refresh_customer_features"]


def _check(spark, name, data_dir):
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    want = duckdb_result(sql, data_dir)
    diffs = mismatches(got, want)
    assert not diffs, diffs


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_equivalent_sql(spark, sf0001, name):
    _check(spark, name, sf0001)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_equivalent_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, name, odd_dir)


def test_quantile_bins_agree_except_at_float_ties(spark, sf0001):
    """Bins match the equivalent SQL except where a value equals an edge up to rounding.

    Sample variances differ in their last bits between engines; a customer
    whose variance is itself an edge may then land one bin apart.
    """
    got = jobs.quantile_bins(spark, sf0001).toPandas()
    want = duckdb_result(transforms.QUANTILE_BINS_SQL, sf0001)
    merged = got.merge(want, on=["customer_key", "feature"], suffixes=("", "_ref"))
    assert len(merged) == len(got) == len(want)
    off = merged[merged["bin"] != merged["bin_ref"]]
    assert (abs(off["bin"] - off["bin_ref"]) <= 1).all()
    assert len(off) <= max(2, len(merged) // 1000)
