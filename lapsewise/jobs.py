"""Named jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the Parquet tables ``bet_activity``,
``activity_upload`` and ``churn_scores``. Each job reads what it needs, runs
the library's operators with the standard parameters (cutoff 2024-04-01,
as-of date 2024-07-01, churn window 90 days) and returns a DataFrame. Jobs
that persist something (typed tables, state, models, prediction files) write
it below the session's checkpoint folder and say so in their docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import categories as cat_ops
from lapsewise.operators import evaluation as ev
from lapsewise.operators import features as feat
from lapsewise.operators import labels as lab
from lapsewise.operators import campaign, quality
from lapsewise.operators.folds import stratified_folds as _stratified_folds
from lapsewise.operators.history import customer_keys as _customer_keys
from lapsewise.operators.history import kept_rows_report
from lapsewise.operators.history import sample_rows as _sample_rows
from lapsewise.operators.outcomes import score_outcomes as _outcomes
from lapsewise.operators.spells import activity_spells as _spells
from lapsewise.operators.survival import survival_curve
from lapsewise.operators.transforms import (
    fit_bin_edges,
    fit_medians,
    fit_ranges,
    impute,
    long_form,
    quantile_bin,
    column_medians,
)
from lapsewise.session import checkpoint_root, fresh_dir, materialize
from lapsewise.sources import activity as act
from lapsewise.sources import upload as upl
from lapsewise.sources.scores import read_scores, scored_rows
from lapsewise.sources.sinks import write_prediction_file

CUTOFF = "2024-04-01"
AS_OF = "2024-07-01"
CHURN_DAYS = 90
SCORED_RUN = "2024-04-01"
SCORED_MODEL = "gb"
# Last day for which activity has been delivered.
OBSERVED_UNTIL = "2024-09-30"
# Last day of the activity log itself.
LOG_END = "2024-06-30"
BACKTEST_CUTOFFS = ("2023-07-01", "2023-10-01", "2024-01-01", "2024-04-01")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.read_activity(spark, table_path(data_dir, "bet_activity"))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.typed_activity(_raw(spark, data_dir))


def _typed_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records with a parsed activity day, filtered before de-duplication."""
    rows = act.type_rows(_raw(spark, data_dir)).where(F.col("transaction_date").isNotNull())
    return act.one_per_record(rows)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.history(_raw(spark, data_dir), CUTOFF)


def _history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with repeated records, for results that these cannot change."""
    return act.history_rows(_raw(spark, data_dir), CUTOFF)


def _history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History written once, by customer, for jobs that read it several times.

    Typing and de-duplication (a shuffle of the whole log) then run once per
    job instead of once per feature branch.
    """
    return materialize(act.records_by_customer(_history_rows(spark, data_dir), _raw(spark, data_dir)), "history")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, table_path(data_dir, "churn_scores"))


def _upload_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return upl.parse_upload_lines(upl.read_upload(spark, table_path(data_dir, "activity_upload")))


# -- typing, cutoff, sampling -------------------------------------------------

def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity, written once as a month-partitioned table and read back."""
    out = fresh_dir(spark, "typed_activity")
    act.write_typed_activity(_typed(spark, data_dir), out)
    return act.read_typed_activity(spark, out)


def scan_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log exported as ';'-separated text, read back and typed."""
    path = fresh_dir(spark, "activity_export")
    act.write_activity_csv(_raw(spark, data_dir), path)
    return act.typed_activity(act.read_activity_csv(spark, path))


def drop_leaky_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History before the cutoff, written once with a report of the kept rows beside it."""
    out = fresh_dir(spark, "history")
    _history(spark, data_dir).write.parquet(os.path.join(out, "rows"))
    history = spark.read.parquet(os.path.join(out, "rows"))
    kept_rows_report(history, CUTOFF).write.parquet(os.path.join(out, "report"))
    return history


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 typed records chosen by seeded hash (seed 42)."""
    return _sample_rows(_typed(spark, data_dir), 10000, 42)


def latest_activity_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.latest_activity_date(_history_rows(spark, data_dir))


def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_keys(_raw(spark, data_dir))


def ingest_activity_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines; rejected lines and counts are written beside them."""
    parsed = _upload_parsed(spark, data_dir)
    out = fresh_dir(spark, "activity_upload_ingest")
    upl.accepted_lines(parsed).write.parquet(os.path.join(out, "accepted"))
    upl.rejected_lines(parsed).write.parquet(os.path.join(out, "quarantine"))
    accepted = spark.read.parquet(os.path.join(out, "accepted"))
    upl.ingest_counts(parsed).write.parquet(os.path.join(out, "report"))
    return accepted.select(*upl.UPLOAD_COLUMNS)


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.activity_quality_report(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(_raw(spark, data_dir))


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_activity_summary(_typed_dated(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_active_customers(_typed_dated(spark, data_dir))


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_stake_quantiles(_typed(spark, data_dir))


# -- labels -------------------------------------------------------------------

def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.churn_summary(_history(spark, data_dir), AS_OF, CHURN_DAYS)


def days_since_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.days_since_last_activity(_history_rows(spark, data_dir))


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.trailing_churn_label(_history_rows(spark, data_dir), CHURN_DAYS)


def churn_label_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.forward_churn_label(act.type_rows(_raw(spark, data_dir)), CUTOFF, CHURN_DAYS)


def label_mode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    trailing = lab.trailing_churn_label(_history_rows(spark, data_dir), CHURN_DAYS)
    forward = lab.forward_churn_label(act.type_rows(_raw(spark, data_dir)), CUTOFF, CHURN_DAYS)
    return lab.label_agreement(trailing, forward)


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by year of tenure and customer segment."""
    return lab.churn_by_tenure_band(_history_rows(spark, data_dir), AS_OF, CHURN_DAYS)


def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers' activity falls into spells, and how long those who came back were away."""
    return _spells(_typed_dated(spark, data_dir), CHURN_DAYS)


def survival_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers of each acquisition channel stay before they churn."""
    channels = cat_ops.customer_categories(act.type_rows(_raw(spark, data_dir)), ["channel"])
    return survival_curve(activity_spells(spark, data_dir), channels, LOG_END, "channel", CHURN_DAYS)


# -- per-customer features ----------------------------------------------------

def _aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.activity_aggregates(_history(spark, data_dir), AS_OF)


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_medians(_history(spark, data_dir), AS_OF, ("age",))


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregates(spark, data_dir).select("customer_key", "transaction_nb")


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.activity_aggregates(_history_rows(spark, data_dir), AS_OF).select(
        "customer_key", "tenure_days")


def last_bet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.latest_records(_history(spark, data_dir)).select("customer_key", "last_bet_nb")


def median_bet_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_medians(_history(spark, data_dir), AS_OF, ("median_bet_amount",))


def deposit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregates(spark, data_dir).select("customer_key", "total_deposit_nb")


def deposit_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_medians(_history(spark, data_dir), AS_OF, ("median_deposit_nb",))


def deposit_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregates(spark, data_dir).select("customer_key", "mean_deposit_nb")


def activity_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregates(spark, data_dir).select("customer_key", *feat.VARIANCE_FEATURES)


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.transaction_gaps(_history(spark, data_dir))


def mean_gap_last3(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.latest_records(_history(spark, data_dir)).select("customer_key", "mean_gap_last3")


def mean_gap_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregates(spark, data_dir).select("customer_key", "mean_gap_all")


def _raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(feat.raw_numeric_features(_history_table(spark, data_dir), AS_OF),
                       "raw_numeric_features")


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = feat.raw_numeric_features(_history_table(spark, data_dir), AS_OF, feat.IMPUTED_FEATURES)
    return column_medians(raw, feat.IMPUTED_FEATURES)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = feat.raw_numeric_features(_history_table(spark, data_dir), AS_OF, feat.IMPUTED_FEATURES)
    return quality.approx_column_medians(raw, feat.IMPUTED_FEATURES)


def _numeric_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    raw = _raw_features(spark, data_dir)
    medians = fit_medians(raw, feat.IMPUTED_FEATURES)
    filled = raw.withColumns({
        f: F.coalesce(F.col(f), F.lit(float(m) if m is not None else 0.0))
        for f, m in medians.items()})
    return filled.select("customer_key", *feat.NUMERIC_FEATURES), medians


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature block; the fitted medians are saved as state rows."""
    filled, medians = _numeric_features(spark, data_dir)
    from lapsewise.plans.preprocess import PreprocessingState
    PreprocessingState(medians=medians).save_part(spark, "numeric_features")
    return filled


def check_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation row for the numeric block; raises when the check fails."""
    filled, _ = _numeric_features(spark, data_dir)
    hist_customers = _history_rows(spark, data_dir).select("customer_key").distinct().agg(
        F.count(F.lit(1))).scalar()
    nulls = sum((F.col(f).isNull().cast("bigint") for f in feat.IMPUTED_FEATURES), F.lit(0))
    block = filled.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct("customer_key").alias("n_customers"),
                       F.sum(nulls).cast("bigint").alias("n_null_imputed"))
    check = block.select(
        "n_rows", "n_customers", hist_customers.alias("n_history_customers"),
        F.coalesce(F.col("n_null_imputed"), F.lit(0)).cast("bigint").alias("n_null_imputed"))
    check = check.withColumn(
        "passed", (F.col("n_rows") == F.col("n_customers"))
        & (F.col("n_rows") == F.col("n_history_customers")) & (F.col("n_null_imputed") == 0))
    row = check.collect()[0]
    if not row["passed"]:
        raise AssertionError(f"feature block failed validation: {row.asDict()}")
    return spark.createDataFrame([row], check.schema)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features over all typed activity, gaps filled with training medians."""
    train = _raw_features(spark, data_dir)
    medians = fit_medians(train, feat.NUMERIC_FEATURES)
    typed = materialize(_typed(spark, data_dir), "typed_activity")
    scoring = feat.raw_numeric_features(typed, AS_OF)
    return impute(scoring, medians).select("customer_key", *feat.NUMERIC_FEATURES)


def _imputed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_features(spark, data_dir)
    medians = fit_medians(raw, feat.NUMERIC_FEATURES)
    return impute(raw, medians).select("customer_key", *feat.NUMERIC_FEATURES)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled numeric features (long form); the fitted ranges are saved as state rows."""
    imputed = _imputed_training(spark, data_dir)
    ranges = fit_ranges(imputed, feat.NUMERIC_FEATURES)
    from lapsewise.plans.preprocess import PreprocessingState
    PreprocessingState(ranges=ranges).save_part(spark, "min_max_scale")
    from lapsewise.operators.transforms import min_max_scale as _scale
    return long_form(_scale(imputed, ranges), feat.NUMERIC_FEATURES)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = _imputed_training(spark, data_dir)
    edges = fit_bin_edges(imputed, feat.NUMERIC_FEATURES, 12)
    items = [F.struct(F.lit(f).alias("feature"), quantile_bin(F.col(f), edges[f]).alias("bin"))
             for f in feat.NUMERIC_FEATURES]
    return imputed.select("customer_key", F.inline(F.array(*items)))


# -- categories ---------------------------------------------------------------

def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat_ops.customer_categories(_history_rows(spark, data_dir))


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _categories(spark, data_dir)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat_ops.category_frequencies(_categories(spark, data_dir))


def category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat_ops.category_mode(cat_ops.category_frequencies(_categories(spark, data_dir)))


def _category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    freqs = cat_ops.category_frequencies(_categories(spark, data_dir))
    return cat_ops.fit_category_map(freqs, cat_ops.category_mode(freqs))


def fit_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare-value map, saved as state rows and returned from the saved table."""
    from lapsewise.plans.preprocess import PreprocessingState
    saved = PreprocessingState(_category_map(spark, data_dir)).save_part(spark, "fit_category_map")
    return PreprocessingState.load_saved(spark, saved).category_map


def apply_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    cmap = materialize(_category_map(spark, data_dir), "category_map")
    scoring = cat_ops.customer_categories(act.type_rows(_raw(spark, data_dir)))
    return cat_ops.apply_category_map(scoring, cmap)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows of training customers; the vocabulary is saved as state rows."""
    checkpoint_root(spark)
    cats = materialize(_categories(spark, data_dir), "customer_categories")
    freqs = cat_ops.category_frequencies(cats)
    cmap = cat_ops.fit_category_map(freqs, cat_ops.category_mode(freqs))
    mapped = cat_ops.apply_category_map(cats, cmap)
    vocab = materialize(cat_ops.vocabulary(mapped), "vocabulary")
    from lapsewise.plans.preprocess import PreprocessingState
    PreprocessingState(vocabulary=vocab).save_part(spark, "one_hot_encode")
    return cat_ops.one_hot_long(mapped, vocab)


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _history_rows(spark, data_dir)
    return cat_ops.churn_rate_by_category(cat_ops.customer_categories(hist),
                                          lab.trailing_churn_label(hist, CHURN_DAYS))


# -- logged scores ------------------------------------------------------------

def flag_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flag_churners(_scores(spark, data_dir))


def average_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_ensemble(_scores(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy(scored_rows(_scores(spark, data_dir)))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.log_loss(scored_rows(_scores(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored_rows(_scores(spark, data_dir)))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_recall_curve(scored_rows(_scores(spark, data_dir)))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_distribution(_scores(spark, data_dir))


def prediction_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_by_target(scored_rows(_scores(spark, data_dir)))


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confident_errors(scored_rows(_scores(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(scored_rows(_scores(spark, data_dir)))


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of model gb in the latest run, written as a ';'-separated file.

    The latest run of all models counts: where gb has no scores in it, there are none to write.
    """
    scores = _scores(spark, data_dir)
    latest = scores.agg(F.max("run_date").alias("run_date"))
    run = (scores.where(F.col("model") == SCORED_MODEL).join(F.broadcast(latest), "run_date")
           .where(F.col("p_churn").isNotNull()))
    flags = run.select("customer_key", ev.flag("p_churn", ev.DEFAULT_THRESHOLD).alias("is_churner"))
    out = fresh_dir(spark, "predictions")
    write_prediction_file(flags, out)
    from lapsewise.sources.sinks import read_prediction_file
    return read_prediction_file(spark, out)


def _scored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scored_rows(_scores(spark, data_dir)).where(
        (F.col("model") == SCORED_MODEL) & (F.col("run_date") == F.lit(SCORED_RUN).cast("date")))
    filled, _ = _numeric_features(spark, data_dir)
    from lapsewise.plans.analysis import scored_frame as _frame
    return _frame(scores, filled)


def scored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_frame(spark, data_dir)


def error_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.plans.analysis import error_cohort_profile as _profile
    return _profile(_scored_frame(spark, data_dir))


def activity_by_correctness(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.plans.analysis import activity_by_correctness as _by
    return _by(_scored_frame(spark, data_dir))


def _active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and days of all activity, uploads included.

    Days repeat: repeated deliveries change no outcome, so no record needs to be looked for twice.
    """
    uploaded = _upload_parsed(spark, data_dir).where(F.col("reason").isNull())
    return act.type_rows(_raw(spark, data_dir)).select("customer_key", "transaction_date").unionByName(
        uploaded.select("customer_key", "transaction_date"))


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score log with the outcomes that activity up to September 2024 reveals, written anew."""
    return materialize(_outcomes(_scores(spark, data_dir), _active_days(spark, data_dir), OBSERVED_UNTIL,
                                 CHURN_DAYS), "score_log")


def plan_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers to contact after the newest scoring run, and a control group; the plan is written."""
    return materialize(campaign.plan_campaign(_scores(spark, data_dir), SCORED_MODEL), "campaign_plan")


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later churn of the contacted customers against the control group, per segment."""
    plan = plan_campaign(spark, data_dir)
    unknown = plan.withColumns({"score_id": F.lit(None).cast("bigint"), "model": F.lit(SCORED_MODEL),
                                "is_churner": F.lit(None).cast("boolean")})
    observed = _outcomes(unknown, _active_days(spark, data_dir), OBSERVED_UNTIL, CHURN_DAYS)
    run_date = plan.agg(F.max("run_date")).first()[0]
    before = act.type_rows(_raw(spark, data_dir)).where(F.col("transaction_date") < F.lit(run_date))
    return campaign.campaign_effect(
        plan.select("customer_key", "is_control")
        .join(observed.select("customer_key", "observed_churner"), "customer_key")
        .join(cat_ops.customer_categories(before, ["segment"]), "customer_key", "left"))


# -- preprocessing state and models -------------------------------------------

def _upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines as activity rows (line_id stands in for row_id), written once."""
    accepted = materialize(upl.accepted_lines(_upload_parsed(spark, data_dir)), "accepted_lines")
    return accepted.withColumnRenamed("line_id", "row_id")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.plans.training import split_customers
    return split_customers(_customer_keys(_history_rows(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled training features (indicators, then numerics with gaps kept) in long form."""
    checkpoint_root(spark)
    history = _history_table(spark, data_dir)
    raw = materialize(feat.raw_numeric_features(history, AS_OF), "raw_numeric_features")
    medians = fit_medians(raw, feat.IMPUTED_FEATURES)
    filled = raw.withColumns({
        f: F.coalesce(F.col(f), F.lit(float(m) if m is not None else 0.0))
        for f, m in medians.items()})
    cats = materialize(cat_ops.customer_categories(history), "customer_categories")
    freqs = cat_ops.category_frequencies(cats)
    mapped = cat_ops.apply_category_map(
        cats, cat_ops.fit_category_map(freqs, cat_ops.category_mode(freqs)))
    vocab = materialize(cat_ops.vocabulary(mapped), "vocabulary")
    return cat_ops.one_hot_long(mapped, vocab).unionByName(long_form(filled, feat.NUMERIC_FEATURES))


def _fit_and_save(spark: SparkSession, data_dir: str):
    from lapsewise.plans.preprocess import fit_preprocessing
    checkpoint_root(spark)
    history = _history_table(spark, data_dir)
    fitted = fit_preprocessing(history, AS_OF)
    base = fresh_dir(spark, "preprocessing")
    out = os.path.join(base, "state")
    fitted.state.save(out)
    kept_rows_report(history, CUTOFF).write.parquet(os.path.join(base, "report"))
    return fitted, out, history


def prepare_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training matrix (long form), validated; the fitted state and a report of the
    kept rows are saved."""
    fitted, _, _ = _fit_and_save(spark, data_dir)
    check = fitted.unscaled.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("k"),
        F.sum(sum((F.col(c).isNull().cast("int") for c in fitted.unscaled.columns),
                  F.lit(0))).alias("nulls")).collect()[0]
    if check["n"] != check["k"] or (check["nulls"] or 0) != 0:
        raise AssertionError(f"training matrix failed validation: {check.asDict()}")
    return fitted.state.long(fitted.scaled)


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled training matrix, one row per customer; a table with one named column per
    feature is written for tools outside Spark."""
    from lapsewise.plans.preprocess import write_feature_table
    fitted, base, _ = _fit_and_save(spark, data_dir)
    listed = materialize(fitted.state.listed(fitted.scaled), "customer_features")
    write_feature_table(listed, fitted.state.feature_names, os.path.join(os.path.dirname(base), "feature_table"))
    return listed


def prepare_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features of the upload customers with state reloaded from storage."""
    from lapsewise.plans.preprocess import PreprocessingState
    _, path, _ = _fit_and_save(spark, data_dir)
    state = PreprocessingState.load(spark, path)
    wide = materialize(state.transform(_upload_rows(spark, data_dir), AS_OF), "upload_features")
    counts = wide.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("k")
                      ).collect()[0]
    if counts["n"] != counts["k"]:
        raise AssertionError("more than one feature row for a customer")
    return state.long(wide)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, history = _fit_and_save(spark, data_dir)
    labels = lab.trailing_churn_label(history, CHURN_DAYS)
    return fitted.state.long(fitted.scaled).join(
        labels.select("customer_key", "is_churner"), "customer_key")


def persist_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """State rows, after saving, reloading and checking the reload transforms identically."""
    from lapsewise.plans.preprocess import PreprocessingState, customers_of, state_exists
    fitted, path, _ = _fit_and_save(spark, data_dir)
    if not state_exists(spark, path):
        raise AssertionError(f"no complete preprocessing state at {path}")
    reloaded = PreprocessingState.load(spark, path)
    customers = customers_of(_upload_rows(spark, data_dir), AS_OF)
    a = materialize(fitted.state.transform_customers(customers), "transform_fitted")
    b = materialize(reloaded.transform_customers(customers), "transform_reloaded")
    if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
        raise AssertionError("reloaded preprocessing state transforms differently")
    return reloaded.to_rows(spark)


def _train_split_model(spark: SparkSession, data_dir: str, preset: str):
    from lapsewise.plans.training import fit_and_score, save_model, training_data
    checkpoint_root(spark)
    data = training_data(_history_table(spark, data_dir), AS_OF, CHURN_DAYS)
    model, scores = fit_and_score(data, preset)
    save_model(model, fresh_dir(spark, f"model_{preset}"))
    return model, scores, data


def _split_scores(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    _, scores, _ = _train_split_model(spark, data_dir, preset)
    return scores.select("customer_key", "is_churner", "p_churn")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_scores(spark, data_dir, "lr")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_scores(spark, data_dir, "gb")


def train_entropy_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_scores(spark, data_dir, "etf_small_leaf")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_scores(spark, data_dir, "rf")


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.operators.models import coefficient_table
    model, _, data = _train_split_model(spark, data_dir, "lr")
    rows = coefficient_table(model, data.feature_names)
    return spark.createDataFrame(
        rows, "feature string, coefficient double, abs_coefficient double, rank int")


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.operators.models import importance_table
    from lapsewise.plans.training import fit_and_score, training_data
    checkpoint_root(spark)
    data = training_data(_history_table(spark, data_dir), AS_OF, CHURN_DAYS)
    rows = []
    for name, preset in (("rf", "rf"), ("gb", "gb")):
        model, _ = fit_and_score(data, preset)
        rows += [(name, f, v, r) for f, v, r in importance_table(model, data.feature_names, 20)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy and log loss of the four presets and the tree average."""
    from lapsewise.plans.training import fit_and_score, training_data
    checkpoint_root(spark)
    data = training_data(_history_table(spark, data_dir), AS_OF, CHURN_DAYS)
    parts = []
    for name, preset in (("lr", "lr"), ("gb", "gb"), ("etf", "etf_small_leaf"), ("rf", "rf")):
        _, scores = fit_and_score(data, preset)
        parts.append(materialize(scores.select(F.lit(name).alias("model"), "customer_key",
                                               "is_churner", "p_churn"), f"holdout_{name}"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    trees = scored.where(F.col("model").isin("gb", "rf", "etf")).groupBy("customer_key").agg(
        F.first("is_churner").alias("is_churner"),
        ((F.max(F.when(F.col("model") == "gb", F.col("p_churn")))
          + F.max(F.when(F.col("model") == "rf", F.col("p_churn")))
          + F.max(F.when(F.col("model") == "etf", F.col("p_churn")))) / 3.0).alias("p_churn"))
    scored = scored.unionByName(trees.select(F.lit("avg").alias("model"), "customer_key",
                                             "is_churner", "p_churn"))
    acc = ev.accuracy(scored, group=["model"])
    loss = ev.log_loss(scored, group=["model"]).select("model", "log_loss")
    return acc.join(loss, "model").select(
        "model", "threshold", F.col("n_scored").alias("n_test"), "accuracy", "log_loss")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of the history's customers with equal shares of churners."""
    return _stratified_folds(churn_label(spark, data_dir), 5)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.plans.training import cross_validate as _cv, training_data
    checkpoint_root(spark)
    data = training_data(_history_table(spark, data_dir), AS_OF, CHURN_DAYS)
    rows = _cv(data, ["rf_untuned", "lr", "etf_untuned"], 5)
    names = {"rf_untuned": "rf", "lr": "lr", "etf_untuned": "etf"}
    return spark.createDataFrame([(names[m], n, s) for m, n, s in rows],
                                 "model string, n_folds int, mean_neg_log_loss double")


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score curve of recursive elimination with the logistic preset and two folds."""
    from lapsewise.plans.training import recursive_feature_elimination as _rfe, training_data
    checkpoint_root(spark)
    data = training_data(_history_table(spark, data_dir), AS_OF, CHURN_DAYS)
    curve = _rfe(data, "lr", n_folds=2, step=1)
    best = max(curve, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame(
        [(n, s, feats, n == best) for n, s, feats in curve],
        "n_features int, mean_neg_log_loss double, features array<string>, selected boolean")


def search_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials of a seeded random search over model families (12 trials, 30 s each)."""
    from lapsewise.plans.training import TRIALS_SCHEMA, search_models as _search, training_data
    checkpoint_root(spark)
    data = training_data(_history_table(spark, data_dir), AS_OF, CHURN_DAYS)
    trials = _search(data, n_trials=12, trial_timeout_s=30.0, seed=42)
    df = spark.createDataFrame(trials, TRIALS_SCHEMA)
    ok = [t for t in trials if t[4] is not None]
    best = min(ok, key=lambda t: t[4])[0] if ok else -1
    return df.withColumn("is_best", F.col("trial") == F.lit(best))


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample scores of the default preset; state and model saved side by side."""
    from lapsewise.plans.training import train_churn_model as _train
    checkpoint_root(spark)
    scores, _ = _train(_history_table(spark, data_dir), fresh_dir(spark, "churn_model"), "etf", AS_OF)
    return scores.select("customer_key", "is_churner", "p_churn")


def _trained_model_dir(spark: SparkSession, data_dir: str) -> str:
    from lapsewise.plans.training import train_churn_model as _train
    checkpoint_root(spark)
    out = fresh_dir(spark, "churn_model")
    _, data = _train(_history_table(spark, data_dir), out, "etf", AS_OF)
    data.release()
    return out


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    from lapsewise.plans.training import score_rows
    model_dir = _trained_model_dir(spark, data_dir)
    return score_rows(spark, _upload_rows(spark, data_dir), model_dir, AS_OF)


def predict_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring run: upload → saved state and model → flags, written as a ';' file."""
    from lapsewise.plans.training import score_rows
    from lapsewise.sources.sinks import read_prediction_file
    model_dir = _trained_model_dir(spark, data_dir)
    parsed = _upload_parsed(spark, data_dir)
    upl.rejected_lines(parsed).write.parquet(os.path.join(model_dir, "quarantine"))
    scores = materialize(score_rows(spark, _upload_rows(spark, data_dir), model_dir, AS_OF),
                         "upload_scores")
    flags = scores.select("customer_key", "p_churn",
                          ev.flag("p_churn", ev.DEFAULT_THRESHOLD).alias("is_churner"))
    out = os.path.join(model_dir, "predictions")
    write_prediction_file(flags, out)
    written = read_prediction_file(spark, out)
    expected = flags.select("customer_key", "is_churner")
    if expected.exceptAll(written).limit(1).count() or written.exceptAll(expected).limit(1).count():
        raise AssertionError("written prediction file differs from the scores")
    return flags


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save state and model, reload both, and report existence and score agreement."""
    from lapsewise.plans.training import load_model, model_exists, train_churn_model as _train
    from lapsewise.operators.models import churn_probability
    from lapsewise.plans.preprocess import PreprocessingState
    checkpoint_root(spark)
    out = fresh_dir(spark, "churn_model")
    scores, data = _train(_history_table(spark, data_dir), out, "etf", AS_OF)
    state = PreprocessingState.load(spark, os.path.join(out, "state"))
    model = load_model(os.path.join(out, "model"))
    again = churn_probability(model, state.vectors(state.scale(data.fitted.unscaled)))
    diff = scores.join(again.withColumnRenamed("p_churn", "_p2"), "customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("p_churn") - F.col("_p2"))).alias("d")
    ).collect()[0]
    rows = [("model", os.path.join(out, "model"), model_exists(os.path.join(out, "model")),
             int(diff["n"]), float(diff["d"] or 0.0)),
            ("state", os.path.join(out, "state"), True, int(diff["n"]), float(diff["d"] or 0.0)),
            ("missing", os.path.join(out, "absent"), model_exists(os.path.join(out, "absent")),
             0, None)]
    return spark.createDataFrame(
        rows, "item string, path string, exists boolean, n_rescored bigint, max_abs_diff double")


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded customers against those of the training history, feature by feature."""
    from lapsewise.plans.drift import scoring_input_drift as _drift
    return _drift(_history_table(spark, data_dir), _upload_rows(spark, data_dir), AS_OF)


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that the logistic preset would have given at four past quarters, with what followed.

    Accuracy and log loss per quarter are written beside the scores.
    """
    from lapsewise.plans.backtest import backtest
    out = fresh_dir(spark, "backtest")
    raw = _raw(spark, data_dir)
    dated = act.type_rows(raw).where(F.col("transaction_date").isNotNull())
    typed = materialize(act.records_by_customer(dated, raw), "dated_activity")
    scored, report = backtest(typed, BACKTEST_CUTOFFS, churn_days=CHURN_DAYS)
    report.write.parquet(os.path.join(out, "report"))
    return scored


# -- further score monitoring ---------------------------------------------------

def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate against mean probability per score decile, run and model."""
    return ev.calibration_curve(scored_rows(_scores(spark, data_dir)))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of each model's scores between consecutive runs."""
    return ev.score_stability(_scores(spark, data_dir))
