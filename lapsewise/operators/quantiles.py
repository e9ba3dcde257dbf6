"""Exact quantiles per group, whatever the size of a group.

Spark's exact ``percentile`` buffers every distinct value of a group in one
task, which breaks when one customer (or the whole table, for a global median)
holds a large share of the rows. Here a rank is selected digit by digit, as in
a radix selection, and no values are ever sorted or gathered. The first digit of
a value is its size on a logarithmic scale. Rows are counted per group and
digit, with the least and greatest value; running totals tell the digit that
holds a wanted rank. Where all values of that digit are equal, or the rank is
the first or last of them, the value is known. That settles nearly all ordinary
groups. The others read the values once more, keep those with the right digit
and split them into ``PARTS`` by their next digit, until every rank is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.session import materialize

# First digits per doubling of the value, and parts that each further digit makes.
STEPS_PER_DOUBLING = 1024
PARTS = 1024


def _rank(p: Fraction) -> tuple[Column, Column, Column]:
    """Whole ranks below and above position ``p * (n - 1)``, and the part between them.

    Computed in whole numbers, so that a position that falls on a rank is exactly there.
    """
    scaled = F.col("_n").cast("decimal(20,0)") * F.lit(p.numerator) - p.numerator
    low = F.floor(scaled / p.denominator).cast("long")
    rest = (scaled - low * F.lit(p.denominator)).cast("double") / p.denominator
    return low, low + (rest > 0).cast("int"), rest


def _first_digit(v: Column) -> Column:
    """A whole number that never falls as the value rises, from its sign and logarithm."""
    size = F.floor(F.least(F.log2(F.abs(v)), F.lit(1100.0)) * STEPS_PER_DOUBLING) + 1100 * STEPS_PER_DOUBLING
    return F.when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size).cast("int")


def _next_digit(v: Column, low: Column, high: Column) -> Column:
    """Which of ``PARTS`` equal parts from ``low`` to ``high`` holds the value."""
    return F.least(F.floor((v - low) / (high - low) * PARTS), F.lit(PARTS - 1)).cast("int")


def _cells(rows: DataFrame, group: list[str], digit: Column) -> DataFrame:
    """Count, least and greatest value per group and digit, and how many values come before."""
    cells = rows.groupBy(*group, digit.alias("_digit")).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    return cells.withColumn(
        "_start", F.sum("_size").over(Window.partitionBy(*group).orderBy("_digit")) - F.col("_size"))


def _settled() -> Column:
    """The value at place ``_at`` of a cell, null where its least and greatest do not tell."""
    return (F.when((F.col("_at") == 0) | (F.col("_min") == F.col("_max")), F.col("_min"))
            .when(F.col("_at") == F.col("_size") - 1, F.col("_max")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, nulls ignored.

    The quantile ``p`` of ``n`` sorted values is interpolated linearly between
    the order statistics at positions ``floor(p*(n-1))`` and ``ceil(p*(n-1))``
    (so ``p = 0.5`` is the usual median). Returns ``keys``, ``n`` (non-null
    values) and one double column per entry of ``probs`` (named by ``names``).
    Groups without any non-null value are absent. The values are written once.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{j}" for j in range(len(probs))]
    ranks = [_rank(Fraction(p).limit_denominator(1_000_000)) for p in probs]
    group = keys or ["_all"]
    x = df.withColumn("_all", F.lit(0)).select(*group, F.col(value).cast("double").alias("_v"))
    values = materialize(x.where(F.col("_v").isNotNull() & ~F.isnan("_v")), "values")

    # Every group wants a lower and an upper rank for each quantile, numbered as slots.
    wanted = F.array(*[F.struct(F.lit(slot).alias("slot"), r.alias("rank"))
                       for slot, r in enumerate(r for low, high, _ in ranks for r in (low, high))])
    inside = F.filter(wanted, lambda w: (w["rank"] >= F.col("_start"))
                      & (w["rank"] < F.col("_start") + F.col("_size")))
    total = F.sum("_size").over(Window.partitionBy(*group))
    found = (_cells(values, group, _first_digit(F.col("_v"))).withColumn("_n", total)
             .select(*group, "_n", "_size", "_min", "_max", "_start", F.explode(inside).alias("_w"))
             .select(*group, "_n", F.col("_w.slot").alias("_slot"), "_size", "_min", "_max",
                     (F.col("_w.rank") - F.col("_start")).alias("_at")))
    done = []
    while True:
        found = materialize(found.withColumn("_value", _settled()), "ranks")
        done.append(found.where("_value IS NOT NULL").select(*group, "_n", "_slot", "_value"))
        left = found.where("_value IS NULL")
        if left.isEmpty():
            break
        left = left.select(*group, "_n", "_slot", F.col("_at").alias("_rank"),
                           F.col("_min").alias("_low"), F.col("_max").alias("_high"))
        ranges = left.select(*group, "_low", "_high").distinct()
        rows = values.join(ranges, group).where("_v BETWEEN _low AND _high")
        narrower = _cells(rows, [*group, "_low", "_high"],
                          _next_digit(F.col("_v"), F.col("_low"), F.col("_high")))
        found = (left.join(narrower, [*group, "_low", "_high"])
                 .where("_rank >= _start AND _rank < _start + _size")
                 .select(*group, "_n", "_slot", "_size", "_min", "_max",
                         (F.col("_rank") - F.col("_start")).alias("_at")))

    picked = reduce(DataFrame.unionByName, done).groupBy(*group).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(F.col("_slot") == slot, F.col("_value"))).alias(f"_{slot}")
          for slot in range(2 * len(ranks))])
    return picked.select(*keys, F.col("_n").alias("n"), *[
        _between(F.col(f"_{2 * j}"), F.col(f"_{2 * j + 1}"), rest).alias(name)
        for j, ((_, _, rest), name) in enumerate(zip(ranks, names))])


def _between(low: Column, high: Column, part: Column) -> Column:
    return (F.when(low == high, low).when(part == 0.5, (low + high) / 2)
            .otherwise(low + part * (high - low)))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, keys, value, [0.5], [name])
