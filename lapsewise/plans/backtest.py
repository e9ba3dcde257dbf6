"""Replay of past quarters: what a model trained then would have said of the customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.evaluation import accuracy, log_loss
from lapsewise.operators.labels import DEFAULT_CHURN_DAYS, forward_churn_label
from lapsewise.operators.models import churn_probability, fit_classifier
from lapsewise.plans.preprocess import FEATURE_VECTOR
from lapsewise.plans.training import training_data
from lapsewise.session import materialize


def replay(typed: DataFrame, cutoff: dt.date, preset: str = "lr",
           churn_days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Scores and later outcomes of the customers known at ``cutoff``.

    The model and its preprocessing learn from activity before the day
    ``churn_days`` earlier, with labels from the days between, all of which had
    passed by the cutoff. It scores every customer by their activity before the
    cutoff. Later activity decides ``is_churner`` alone. Fails where there was no
    activity to learn from.
    """
    learned_at = cutoff - dt.timedelta(days=churn_days)
    before = lambda day: typed.where(F.col("transaction_date") < F.lit(day))
    data = training_data(before(learned_at), learned_at,
                         labels=forward_churn_label(before(cutoff), learned_at, churn_days))
    model = fit_classifier(data.table, [FEATURE_VECTOR], preset)
    state = data.fitted.state
    scores = churn_probability(model, state.vectors(state.transform(before(cutoff), cutoff)))
    outcomes = forward_churn_label(typed, cutoff, churn_days)
    found = materialize(outcomes.join(scores, "customer_key").select(
        F.lit(cutoff).alias("cutoff"), "customer_key", "is_churner", "p_churn"), "replay")
    data.release()
    return found


def backtest(typed: DataFrame, cutoffs: Sequence[str], preset: str = "lr",
             churn_days: int = DEFAULT_CHURN_DAYS) -> tuple[DataFrame, DataFrame]:
    """``replay`` at each of the ``cutoffs``, and a report of accuracy and log loss per cutoff.

    ``typed`` is read several times per cutoff; pass a written table, best one
    that was dealt out by customer.
    """
    scored = reduce(DataFrame.unionByName, [
        replay(typed, dt.date.fromisoformat(c), preset, churn_days) for c in cutoffs])
    report = accuracy(scored, group=["cutoff"]).join(
        log_loss(scored, group=["cutoff"]).select("cutoff", "log_loss"), "cutoff")
    return scored, report
