"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (shares as they are). The exponent is found by bisection
so that the mix meets a target: a limit to how often a document may be
repeated, or a wanted entropy. The weights are then realised as blocks: every
block of a source is a new permutation of its documents, all blocks but the
last are complete, and the last ends where the source's token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.text import words
from lapsewise.session import materialize

MAX_REPEATS = 2.0
SEED = 42
# Documents of a source are dealt to this many steps; a budget ends on a step.
STEPS = 1 << 16
BISECTIONS = 50


def _bisect(too_flat) -> float:
    """Smallest exponent in [0, 1] that is not ``too_flat``, which 1 never is."""
    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mixing_exponent(shares: DataFrame, max_repeats: float | None = MAX_REPEATS,
                    entropy: float | None = None) -> float:
    """The exponent for sources with a ``share`` each of all tokens.

    With ``entropy`` (in bits), the exponent whose mix has it, or the nearest
    that exponents from 0 to 1 allow. Otherwise the flattest mix in which no
    source is used more than ``max_repeats`` times as often as the least used
    one. Each step of the bisection is a sum over the table of sources.
    """
    if entropy is not None:
        def more_than_wanted(a: float) -> bool:
            power = F.pow("share", F.lit(a))
            total, weighted = shares.agg(F.sum(power), F.sum(power * F.log2(power))).first()
            return math.log2(total) - weighted / total > entropy
        return _bisect(more_than_wanted)
    least, most = shares.agg(F.min("share"), F.max("share")).first()
    return _bisect(lambda a: (most / least) ** (1 - a) > max_repeats)


def plan_mix(docs: DataFrame, budget_tokens: float | None = None,
             max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
             seed: int = SEED) -> DataFrame:
    """One row per source: tokens, weight, ``full_blocks`` and ``last_step``.

    Without ``budget_tokens`` the budget is the smallest that uses every
    document at least once.
    """
    dealt = docs.select("source", _step(seed).alias("step"),
                        F.size(words("text")).cast("long").alias("tokens"))
    steps = materialize(dealt.groupBy("source", "step").agg(F.sum("tokens").alias("tokens")),
                        "mix_steps")
    sources = materialize(steps.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
                          .where("source_tokens > 0"), "mix_sources")
    total = sources.agg(F.sum("source_tokens")).first()[0] or 0
    shares = sources.withColumn("share", F.col("source_tokens") / F.lit(float(total or 1)))
    if total:
        power = F.pow("share", F.lit(mixing_exponent(shares, max_repeats, entropy)))
        norm, least = shares.agg(F.sum(power), F.max(F.col("source_tokens") / power)).first()
        budget = least * norm if budget_tokens is None else budget_tokens
        shares = shares.withColumn("weight", power / norm)
    else:
        budget, shares = 0.0, shares.withColumn("weight", F.lit(0.0))
    # A hair more than exact, so that rounding cannot cut a complete block short.
    blocks = F.col("weight") * budget / F.col("source_tokens") + 1e-9
    plan = shares.withColumn("full_blocks", F.floor(blocks).cast("int")).withColumn(
        "rest", (blocks - F.floor(blocks)) * F.col("source_tokens"))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("step"))
    last = (steps.withColumn("running", running).join(plan, "source")
            .where(F.col("running") <= F.col("rest"))
            .groupBy("source").agg(F.max("step").alias("last_step")))
    return plan.join(last, "source", "left").select(
        "source", "source_tokens", "weight", "full_blocks",
        F.coalesce("last_step", F.lit(-1)).alias("last_step"))


def _step(seed: int):
    """Place of a document among the ``STEPS`` of its source; rows without an id go by text."""
    own = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.lit(seed), "doc_id")).otherwise(
        F.xxhash64(F.lit(seed), "text"))
    return F.pmod(own, F.lit(STEPS)).cast("int")


def mix_sources(docs: DataFrame, budget_tokens: float | None = None,
                max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs`` once per block that uses them.

    Adds ``mix_block`` and ``mix_order``; read in this order, each block is a
    permutation of its source. Only complete steps of a source (at most one
    part in ``STEPS`` of its documents) enter the last block, so a source never
    exceeds its budget. Documents without a source form a source of their own.
    Sources without a single word have nothing to offer and are left out.
    """
    whole = F.struct(*[c for c in docs.columns if c not in ("mix_block", "mix_order")])
    named = docs.select(whole.alias("row"), "doc_id", "text", F.coalesce("source", F.lit("")).alias("source"))
    plan = materialize(plan_mix(named, budget_tokens, max_repeats, entropy, seed), "mix_plan")
    uses = F.col("full_blocks") + (F.col("step") <= F.col("last_step")).cast("int")
    return (named.withColumn("step", _step(seed))
            .join(plan.select("source", "full_blocks", "last_step"), "source")
            .withColumn("uses", uses).where("uses > 0")
            .withColumn("mix_block", F.explode(F.sequence(F.lit(1), F.col("uses"))))
            .withColumn("mix_order", F.xxhash64("mix_block", F.lit(seed), "doc_id"))
            .select("row.*", "mix_block", "mix_order"))
