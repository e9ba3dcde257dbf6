"""Evaluation of churn scores: flags, metrics, curves and error slices.

Every metric is an aggregate over a scored table grouped by run and model (or
any other grouping columns), so each group is reduced map-side however many
scores it holds. Score-ordered curves use a two-level prefix sum: totals per
score bucket first, then running sums inside each bucket, so no group's
scores are ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.quantiles import exact_quantiles

DEFAULT_THRESHOLD = 0.46
REPORT_THRESHOLDS = (0.5, 0.46)
# Probability clip used by log loss, as in common ML libraries.
LOG_LOSS_EPS = 1e-15
GROUP = ("run_date", "model")
# Candidate campaign thresholds: 0.05 to 0.95 in steps of 0.05, plus 0.46.
SWEEP_THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20)) + (0.46,)


def flag(p: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Churn flag: probability strictly greater than the threshold."""
    c = F.col(p) if isinstance(p, str) else p
    return c > F.lit(float(threshold))


def flag_churners(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every logged score with a probability, flagged above the threshold."""
    return scores.where(F.col("p_churn").isNotNull()).select(
        "score_id", "run_date", "model", "customer_key", "p_churn",
        flag("p_churn", threshold).alias("is_flagged"))


def average_ensemble(scores: DataFrame, models: Sequence[str] = ("gb", "rf", "etf"),
                     threshold: float = 0.5) -> DataFrame:
    """Mean probability of the tree models per (run, customer), flagged above 0.5.

    A customer needs a probability from every listed model in the run. The
    label is copied from the first model's row.
    """
    rows = scores.where(F.col("p_churn").isNotNull() & F.col("model").isin(list(models)))
    wide = rows.groupBy("run_date", "customer_key").agg(
        *[F.max(F.when(F.col("model") == m, F.col("p_churn"))).alias(f"_p_{m}") for m in models],
        F.max(F.when(F.col("model") == models[0], F.col("is_churner").cast("int"))).alias("_y"),
        F.count_if(F.col("model") == models[0]).alias("_n_first"),
    )
    complete = F.lit(True)
    for m in models:
        complete = complete & F.col(f"_p_{m}").isNotNull()
    total = F.col(f"_p_{models[0]}")
    for m in models[1:]:
        total = total + F.col(f"_p_{m}")
    p_mean = total / F.lit(float(len(models)))
    return wide.where(complete).select(
        "run_date", "customer_key", p_mean.alias("p_mean"),
        flag(p_mean, threshold).alias("is_flagged"),
        F.col("_y").cast("boolean").alias("is_churner"))


def _clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))


def log_loss_term(label: Column, p: Column) -> Column:
    """Negative log-likelihood of one outcome under a clipped probability."""
    q = _clipped(p)
    return -F.when(label, F.log(q)).otherwise(F.log(F.lit(1.0) - q))


def accuracy(scored: DataFrame, group: Sequence[str] = GROUP,
             thresholds: Sequence[float] = REPORT_THRESHOLDS,
             label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """Share of correct flags per group and threshold (one aggregate pass)."""
    y, s = F.col(label), F.col(p)
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_scored"),
        *[F.avg((flag(s, t) == y).cast("double")).alias(f"_a{i}")
          for i, t in enumerate(thresholds)])
    items = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_a{i}").alias("accuracy"))
             for i, t in enumerate(thresholds)]
    return agg.select(*group, F.inline(F.array(*items)), "n_scored").select(
        *group, "threshold", "n_scored", "accuracy")


def log_loss(scored: DataFrame, group: Sequence[str] = GROUP,
             label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """Mean clipped negative log-likelihood per group."""
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(log_loss_term(F.col(label), F.col(p))).alias("log_loss"))


def confusion_matrix(scored: DataFrame, group: Sequence[str] = GROUP,
                     thresholds: Sequence[float] = REPORT_THRESHOLDS,
                     label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """Four (actual, predicted) cells per group and threshold, empty cells as 0.

    ``share`` divides by the group's rows of the same actual class.
    """
    y, s = F.col(label), F.col(p)
    aggs = [F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg")]
    cells = []
    for i, t in enumerate(thresholds):
        for a in (True, False):
            for pr in (True, False):
                name = f"_c{i}_{int(a)}{int(pr)}"
                aggs.append(F.count_if((y == F.lit(a)) & (flag(s, t) == F.lit(pr))).alias(name))
                cells.append(F.struct(
                    F.lit(float(t)).alias("threshold"), F.lit(a).alias("actual"),
                    F.lit(pr).alias("predicted"), F.col(name).alias("n"),
                    F.col("_pos" if a else "_neg").alias("_class_n")))
    agg = scored.groupBy(*group).agg(*aggs)
    out = agg.select(*group, F.inline(F.array(*cells)))
    return out.select(
        *group, "threshold", "actual", "predicted", F.col("n").cast("bigint").alias("n"),
        F.when(F.col("_class_n") > 0, F.col("n") / F.col("_class_n")).otherwise(F.lit(0.0))
        .alias("share"))


def descending_running_totals(points: DataFrame, group: Sequence[str], score: str,
                              totals: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Running sums of ``totals`` over descending ``score`` within each group.

    ``points`` holds one row per (group, distinct score). Scores are first
    bucketed (monotone in the score, clamped to ``buckets`` for probabilities)
    and bucket totals accumulated with a window over at most ``buckets`` rows
    per group; the per-score running sums are then formed inside each bucket
    and offset by the buckets above. Output adds ``cum_<total>`` columns
    counting every row with a score greater than or equal to the row's score.
    """
    group = list(group)
    b = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1))
    pts = points.withColumn("_bucket", b.cast("int"))
    per_bucket = pts.groupBy(*group, "_bucket").agg(*[F.sum(t).alias(f"_b_{t}") for t in totals])
    above = (Window.partitionBy(*group).orderBy(F.desc("_bucket"))
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(
        *group, "_bucket",
        *[F.coalesce(F.sum(f"_b_{t}").over(above), F.lit(0)).alias(f"_o_{t}") for t in totals])
    within = (Window.partitionBy(*group, "_bucket").orderBy(F.desc(score))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = pts.select(*pts.columns, *[F.sum(t).over(within).alias(f"_w_{t}") for t in totals])
    joined = run.join(offsets, group + ["_bucket"])
    return joined.select(
        *points.columns,
        *[(F.col(f"_o_{t}") + F.col(f"_w_{t}")).alias(f"cum_{t}") for t in totals])


def precision_recall_curve(scored: DataFrame, group: Sequence[str] = GROUP,
                           label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """Precision and recall of the churn class at every distinct score, with AP.

    Average precision sums, over thresholds, the recall gained at the
    threshold (churners scored exactly there over all churners) times the
    precision there, so it is one more aggregate, not an ordered pass.
    """
    group = list(group)
    points = scored.groupBy(*group, F.col(p).alias("threshold")).agg(
        F.count_if(F.col(label)).cast("bigint").alias("pos"),
        F.count_if(~F.col(label)).cast("bigint").alias("neg"))
    curve = descending_running_totals(points, group, "threshold", ["pos", "neg"])
    positives = points.groupBy(*group).agg(F.sum("pos").alias("_all_pos"))
    curve = curve.join(positives, group)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    curve = curve.select(
        *group, "threshold", tp.alias("tp"), fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("_all_pos") > 0, tp / F.col("_all_pos")).alias("recall"),
        F.when(F.col("_all_pos") > 0, F.col("pos") / F.col("_all_pos")).alias("_gain"))
    ap = curve.groupBy(*group).agg(
        F.sum(F.col("_gain") * F.col("precision")).alias("average_precision"))
    return curve.join(ap, group).select(
        *group, "threshold", "tp", "fp", "precision", "recall", "average_precision")


def score_distribution(scores: DataFrame, n_bins: int = 20, group: Sequence[str] = GROUP,
                       p: str = "p_churn") -> DataFrame:
    """Histogram and density of probabilities over [0, 1] per group, empty bins as 0.

    The bin is computed on the decimal that prints the probability, so 0.05
    lands in bin 1 of 20 rather than slipping below by a rounding error.
    """
    group = list(group)
    rows = scores.where(F.col(p).isNotNull())
    exact = F.col(p).cast("string").cast("decimal(38,18)")
    b = F.least(F.floor(exact * F.lit(n_bins)), F.lit(n_bins - 1)).cast("int")
    counts = rows.groupBy(*group, b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*group).agg(F.sum("_n").alias("_rows"))
    grid = sizes.select(*group, "_rows", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = grid.join(counts, group + ["bin"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(
        *group, "bin", (F.col("bin") / F.lit(float(n_bins))).alias("bin_start"), n.alias("n"),
        (n / (F.col("_rows") * F.lit(1.0 / n_bins))).alias("density"))


def prediction_by_target(scored: DataFrame, group: Sequence[str] = GROUP,
                         label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """Count, mean, min, exact quartiles and max of the probability per actual class."""
    keys = list(group) + [label]
    basic = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"),
        F.min(p).alias("min_p"), F.max(p).alias("max_p"))
    quarts = exact_quantiles(scored, keys, p, [0.25, 0.5, 0.75], ["q1_p", "median_p", "q3_p"])
    return basic.join(quarts.drop("n"), keys).select(
        *keys, "n", "mean_p", "min_p", "q1_p", "median_p", "q3_p", "max_p")


def confident_errors(scored: DataFrame, group: Sequence[str] = GROUP, below: float = 0.2,
                     k: int = 5, label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """The ``k`` churners with the lowest probability under ``below``, per group.

    A top-k window: Spark keeps at most ``k`` rows per group and partition
    before the shuffle.
    """
    missed = scored.where(F.col(label) & (F.col(p) < F.lit(below)))
    w = Window.partitionBy(*group).orderBy(F.col(p), F.col("customer_key"))
    ranked = missed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*group, F.col("rank").cast("int"), "customer_key", p)


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS,
                    group: Sequence[str] = GROUP, label: str = "is_churner",
                    p: str = "p_churn") -> DataFrame:
    """Confusion counts, recall, contact rate and accuracy at each candidate threshold."""
    y, s = F.col(label), F.col(p)
    aggs = [F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg")]
    items = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(y & flag(s, t)).alias(f"_tp{i}"),
                 F.count_if(~y & flag(s, t)).alias(f"_fp{i}")]
        items.append(F.struct(F.lit(float(t)).alias("threshold"),
                              F.col(f"_tp{i}").alias("tp"), F.col(f"_fp{i}").alias("fp")))
    agg = scored.groupBy(*group).agg(*aggs)
    out = agg.select(*group, "_pos", "_neg", F.inline(F.array(*items)))
    tp, fp = F.col("tp").cast("bigint"), F.col("fp").cast("bigint")
    fn, tn = (F.col("_pos") - tp).cast("bigint"), (F.col("_neg") - fp).cast("bigint")
    return out.select(
        *group, "threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(fp + tn > 0, fp / (fp + tn)).alias("contact_rate"),
        ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"))


# -- Equivalent SQL (DuckDB) over ``churn_scores`` -------------------------------

SCORED_CTE_SQL = """
scored AS (SELECT * FROM churn_scores WHERE p_churn IS NOT NULL AND is_churner IS NOT NULL),
thresholds AS (SELECT * FROM (VALUES (0.5), (0.46)) t(threshold))
"""

FLAG_CHURNERS_SQL = """
SELECT score_id, run_date, model, customer_key, p_churn, p_churn > 0.46 AS is_flagged
FROM churn_scores WHERE p_churn IS NOT NULL
"""

AVERAGE_ENSEMBLE_SQL = """
WITH g AS (SELECT run_date, customer_key, p_churn AS p_gb, is_churner FROM churn_scores
           WHERE model = 'gb' AND p_churn IS NOT NULL),
r AS (SELECT run_date, customer_key, p_churn AS p_rf FROM churn_scores
      WHERE model = 'rf' AND p_churn IS NOT NULL),
e AS (SELECT run_date, customer_key, p_churn AS p_etf FROM churn_scores
      WHERE model = 'etf' AND p_churn IS NOT NULL)
SELECT run_date, customer_key, (p_gb + p_rf + p_etf) / 3.0 AS p_mean,
       (p_gb + p_rf + p_etf) / 3.0 > 0.5 AS is_flagged, is_churner
FROM g JOIN r USING (run_date, customer_key) JOIN e USING (run_date, customer_key)
"""

ACCURACY_SQL = f"""
WITH {SCORED_CTE_SQL}
SELECT run_date, model, threshold::DOUBLE AS threshold, count(*) AS n_scored,
       avg(CAST((p_churn > threshold) = is_churner AS DOUBLE)) AS accuracy
FROM scored CROSS JOIN thresholds GROUP BY run_date, model, threshold
"""

LOG_LOSS_SQL = f"""
WITH {SCORED_CTE_SQL}
SELECT run_date, model, count(*) AS n_scored,
       avg(-CASE WHEN is_churner THEN ln(least(greatest(p_churn, 1e-15), 1 - 1e-15))
                 ELSE ln(1 - least(greatest(p_churn, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM scored GROUP BY run_date, model
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE_SQL},
cells AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false))
          c(actual, predicted)),
groups AS (SELECT run_date, model, count(*) FILTER (WHERE is_churner) AS pos,
                  count(*) FILTER (WHERE NOT is_churner) AS neg
           FROM scored GROUP BY run_date, model),
counts AS (SELECT run_date, model, threshold, is_churner AS actual,
                  p_churn > threshold AS predicted, count(*) AS n
           FROM scored CROSS JOIN thresholds GROUP BY ALL)
SELECT g.run_date, g.model, t.threshold::DOUBLE AS threshold, c.actual, c.predicted,
       coalesce(k.n, 0) AS n,
       CASE WHEN (CASE WHEN c.actual THEN g.pos ELSE g.neg END) > 0
            THEN coalesce(k.n, 0)::DOUBLE / (CASE WHEN c.actual THEN g.pos ELSE g.neg END)
            ELSE 0.0 END AS share
FROM groups g CROSS JOIN thresholds t CROSS JOIN cells c
LEFT JOIN counts k ON k.run_date = g.run_date AND k.model = g.model
     AND k.threshold = t.threshold AND k.actual = c.actual AND k.predicted = c.predicted
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {SCORED_CTE_SQL},
pts AS (SELECT run_date, model, p_churn AS threshold,
               count(*) FILTER (WHERE is_churner) AS pos, count(*) FILTER (WHERE NOT is_churner) AS neg
        FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY run_date, model) AS all_pos
        FROM pts
        WINDOW w AS (PARTITION BY run_date, model ORDER BY threshold DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (SELECT run_date, model, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
                 tp::DOUBLE / (tp + fp) AS precision,
                 CASE WHEN all_pos > 0 THEN tp::DOUBLE / all_pos END AS recall,
                 CASE WHEN all_pos > 0 THEN pos::DOUBLE / all_pos END AS gain
          FROM cum)
SELECT run_date, model, threshold, tp, fp, precision, recall,
       sum(gain * precision) OVER (PARTITION BY run_date, model) AS average_precision
FROM curve
"""

SCORE_DISTRIBUTION_SQL = """
WITH rows AS (SELECT run_date, model,
                     CAST(least(floor(CAST(CAST(p_churn AS VARCHAR) AS DECIMAL(38, 18)) * 20), 19)
                          AS INTEGER) AS bin
              FROM churn_scores WHERE p_churn IS NOT NULL),
sizes AS (SELECT run_date, model, count(*) AS total FROM rows GROUP BY ALL),
counts AS (SELECT run_date, model, bin, count(*) AS n FROM rows GROUP BY ALL),
grid AS (SELECT run_date, model, total, CAST(unnest(range(20)) AS INTEGER) AS bin FROM sizes)
SELECT g.run_date, g.model, g.bin, g.bin / 20.0 AS bin_start, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (g.total * (1.0 / 20)) AS density
FROM grid g LEFT JOIN counts c USING (run_date, model, bin)
"""

PREDICTION_BY_TARGET_SQL = f"""
WITH {SCORED_CTE_SQL}
SELECT run_date, model, is_churner, count(*) AS n, avg(p_churn) AS mean_p, min(p_churn) AS min_p,
       quantile_cont(p_churn, 0.25) AS q1_p, quantile_cont(p_churn, 0.5) AS median_p,
       quantile_cont(p_churn, 0.75) AS q3_p, max(p_churn) AS max_p
FROM scored GROUP BY run_date, model, is_churner
"""

CONFIDENT_ERRORS_SQL = f"""
WITH {SCORED_CTE_SQL},
ranked AS (SELECT run_date, model, customer_key, p_churn,
                  row_number() OVER (PARTITION BY run_date, model
                                     ORDER BY p_churn, customer_key) AS rank
           FROM scored WHERE is_churner AND p_churn < 0.2)
SELECT run_date, model, CAST(rank AS INTEGER) AS rank, customer_key, p_churn
FROM ranked WHERE rank <= 5
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_CTE_SQL},
sweep AS (SELECT * FROM (VALUES {', '.join(f'({t})' for t in SWEEP_THRESHOLDS)}) s(threshold)),
c AS (SELECT run_date, model, threshold,
             count(*) FILTER (WHERE is_churner AND p_churn > threshold) AS tp,
             count(*) FILTER (WHERE NOT is_churner AND p_churn > threshold) AS fp,
             count(*) FILTER (WHERE is_churner AND NOT p_churn > threshold) AS fn,
             count(*) FILTER (WHERE NOT is_churner AND NOT p_churn > threshold) AS tn
      FROM scored CROSS JOIN sweep GROUP BY ALL)
SELECT run_date, model, threshold::DOUBLE AS threshold, tp, fp, fn, tn,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) END AS contact_rate,
       (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy
FROM c
"""

WRITE_PREDICTIONS_SQL = """
SELECT customer_key, p_churn > 0.46 AS is_churner
FROM churn_scores
WHERE model = 'gb' AND p_churn IS NOT NULL
  AND run_date = (SELECT max(run_date) FROM churn_scores WHERE model = 'gb')
"""


def _decimal_bin(p: Column, n_bins: int) -> Column:
    exact = p.cast("string").cast("decimal(38,18)")
    return F.least(F.greatest(F.floor(exact * F.lit(n_bins)), F.lit(0)), F.lit(n_bins - 1)).cast("int")


def calibration_curve(scored: DataFrame, n_bins: int = 10, group: Sequence[str] = GROUP,
                      label: str = "is_churner", p: str = "p_churn") -> DataFrame:
    """Observed churn rate against mean predicted probability per score bin.

    A well-calibrated model has ``observed_rate`` close to ``mean_p`` in every
    bin. Bins without scores are left out.
    """
    group = list(group)
    return scored.groupBy(*group, _decimal_bin(F.col(p), n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))


# Floor for an empty bin's share in the stability index, so its log stays finite.
PSI_FLOOR = 1e-4


def score_stability(scores: DataFrame, n_bins: int = 10, p: str = "p_churn") -> DataFrame:
    """Population stability index of each model's scores between consecutive runs.

    ``psi = sum over bins of (share_now - share_before) * ln(share_now / share_before)``
    with empty-bin shares floored at 1e-4. Values above about 0.25 usually mean
    the scored population or the model changed.
    """
    rows = scores.where(F.col(p).isNotNull())
    counts = rows.groupBy("model", "run_date", _decimal_bin(F.col(p), n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy("model", "run_date").agg(F.sum("_c").alias("_t"))
    w = Window.partitionBy("model").orderBy("run_date")
    runs = totals.withColumn("previous_run_date", F.lag("run_date").over(w)).where(
        F.col("previous_run_date").isNotNull())
    grid = runs.select("model", "run_date", "previous_run_date",
                       F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    share = counts.join(totals, ["model", "run_date"]).select(
        "model", "run_date", "bin", (F.col("_c") / F.col("_t")).alias("_s"))
    now = share.withColumnRenamed("_s", "_a")
    before = share.select("model", F.col("run_date").alias("previous_run_date"), "bin",
                          F.col("_s").alias("_e"))
    joined = (grid.join(now, ["model", "run_date", "bin"], "left")
              .join(before, ["model", "previous_run_date", "bin"], "left"))
    a = F.greatest(F.coalesce(F.col("_a"), F.lit(0.0)), F.lit(PSI_FLOOR))
    e = F.greatest(F.coalesce(F.col("_e"), F.lit(0.0)), F.lit(PSI_FLOOR))
    return joined.groupBy("model", "run_date", "previous_run_date").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"))


CALIBRATION_CURVE_SQL = f"""
WITH {SCORED_CTE_SQL}
SELECT run_date, model,
       CAST(least(greatest(floor(CAST(CAST(p_churn AS VARCHAR) AS DECIMAL(38, 18)) * 10), 0), 9)
            AS INTEGER) AS bin,
       count(*) AS n, avg(p_churn) AS mean_p, avg(CAST(is_churner AS DOUBLE)) AS observed_rate
FROM scored GROUP BY ALL
"""

SCORE_STABILITY_SQL = """
WITH rows AS (SELECT model, run_date,
                     CAST(least(greatest(floor(CAST(CAST(p_churn AS VARCHAR) AS DECIMAL(38, 18))
                                               * 10), 0), 9) AS INTEGER) AS bin
              FROM churn_scores WHERE p_churn IS NOT NULL),
counts AS (SELECT model, run_date, bin, count(*) AS c FROM rows GROUP BY ALL),
totals AS (SELECT model, run_date, sum(c) AS t FROM counts GROUP BY ALL),
shares AS (SELECT model, run_date, bin, c / t AS s FROM counts JOIN totals USING (model, run_date)),
runs AS (SELECT model, run_date, lag(run_date) OVER (PARTITION BY model ORDER BY run_date) AS prev
         FROM totals),
grid AS (SELECT model, run_date, prev, unnest(range(10)) AS bin FROM runs WHERE prev IS NOT NULL)
SELECT g.model, g.run_date, g.prev AS previous_run_date,
       sum((greatest(coalesce(a.s, 0.0), 1e-4) - greatest(coalesce(e.s, 0.0), 1e-4))
           * ln(greatest(coalesce(a.s, 0.0), 1e-4) / greatest(coalesce(e.s, 0.0), 1e-4))) AS psi
FROM grid g
LEFT JOIN shares a ON a.model = g.model AND a.run_date = g.run_date AND a.bin = g.bin
LEFT JOIN shares e ON e.model = g.model AND e.run_date = g.prev AND e.bin = g.bin
GROUP BY g.model, g.run_date, g.prev
"""
