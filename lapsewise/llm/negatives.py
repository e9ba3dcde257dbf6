"""Hard negatives: rows of another label that lie almost as near as a positive.

Scores are inner products. A row's positives are its nearest rows of the same
label; the negatives of each are the best rows of another label whose score
lies within a share of the positive's. Both searches meet all rows, block by
block, and score few of them: vectors are summarised by the mean and the
deviation of their segments. In a segment of width w the product of two vectors
is w times the product of the means, plus or minus at most the product of the
deviations, which bounds a score from both sides. A few wide segments rule out
most candidates, more and narrower ones most of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.blocks import block_pairs, vector_blocks
from lapsewise.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Least and greatest score of a negative, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
CANDIDATE_BLOCK = 2048
QUERY_BLOCK = 256
# Segments per vector, coarse to fine.
LEVELS = (4, 16)


def summarise(x: np.ndarray) -> np.ndarray:
    """A row per vector: its norm, then for each of ``LEVELS`` the segments' means and deviations.

    Means are scaled by the root of the width, so that products need no factor.
    """
    x = x.astype(float)
    columns = [np.linalg.norm(x, axis=1)]
    for count in LEVELS:
        parts = np.array_split(x, min(count, x.shape[1]), axis=1)
        columns += [p.mean(1) * np.sqrt(p.shape[1]) for p in parts]
        columns += [np.linalg.norm(p - p.mean(1, keepdims=True), axis=1) for p in parts]
    return np.stack(columns, 1)


class VectorBlock:
    """Vectors with their ids, labels and stored summaries."""

    def __init__(self, ids, labels, values, summaries, dims: int):
        self.ids, self.labels = np.asarray(ids), np.asarray(labels)
        self.x = np.asarray(values).reshape(-1, dims)
        stored = np.asarray(summaries).reshape(len(self.ids), -1)
        sizes = np.repeat([min(count, dims) for count in LEVELS], 2)
        norms, *parts = np.split(stored, np.cumsum([1, *sizes[:-1]]), axis=1)
        self.slack = 1e-6 * (1 + norms[:, 0])  # more than the rounding error of a bound
        self.levels = list(zip(parts[::2], parts[1::2]))
        # Floating point gives whole products exactly, and faster, as long as they are this small.
        if norms.max() ** 2 < 2 ** 52:
            self.x = self.x.astype(float)

    def bounds(self, level: int, k: int | slice, others: VectorBlock, rows: np.ndarray | slice
               ) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that vector ``k`` can have with ``rows`` of ``others``."""
        (means, spread), (x_means, x_spread) = self.levels[level], others.levels[level]
        middle = means[k] @ x_means[rows].T
        reach = spread[k] @ x_spread[rows].T + np.multiply.outer(self.slack[k], others.slack[rows])
        return middle - reach, middle + reach


def best_in_ranges(q: VectorBlock, k: int, coarse: tuple[np.ndarray, np.ndarray], x: VectorBlock,
                   rows: np.ndarray, count: int, ranges: list[tuple[float, float]]
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of ``rows`` that hold the ``count`` best of each range, best first.

    ``coarse`` has the bounds of the first level. Ties go to the smaller id. Rows
    whose bounds leave all ranges are ruled out, and so are those that cannot
    beat ``count`` others that are surely in a range.
    """
    for level in range(len(LEVELS)):
        low, high = ((b[k, rows] for b in coarse) if level == 0 else q.bounds(level, k, x, rows))
        floors = []
        for least, most in ranges:
            sure = low[(low >= least) & (high <= most)]
            floors.append(np.partition(sure, -count)[-count] if len(sure) >= count else least)
        rows = rows[(high >= min(floors)) & (low <= max(most for _, most in ranges))]
    scores = (x.x[rows] @ q.x[k]).astype(np.int64)
    order = np.lexsort((x.ids[rows], -scores))
    return x.ids[rows][order], scores[order]


def usable_vectors(vectors: DataFrame, label: Column, scale: int) -> DataFrame:
    """(vec_id, label, v) with components floor(scale * x) of the rows that can take part."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & label.isNotNull() & F.coalesce(finite, F.lit(False))
                         ).select("vec_id", label.cast("long").alias("label"),
                                  F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def _summarised_blocks(vectors: DataFrame, rows: int, prefix: str, *more: str) -> DataFrame:
    """Blocks of vectors with the summaries of their segments in ``<prefix>_summaries``."""
    @F.pandas_udf("array<double>")
    def summaries(values: pd.Series, dims: pd.Series) -> pd.Series:
        return pd.Series([summarise(np.asarray(v).reshape(-1, d)).ravel() for v, d in zip(values, dims)])

    blocks = vector_blocks(vectors.where(F.size("v") > 0), rows, prefix, "label", *more)
    return materialize(blocks.withColumn(f"{prefix}_summaries", summaries(f"{prefix}_values", f"{prefix}_dims")),
                       f"{prefix}_blocks")


def _search(pairs: DataFrame, schema: str, find) -> DataFrame:
    """Rows that ``find(pair, q, coarse bounds, x)`` yields for each pair of blocks."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                q = VectorBlock(p.q_ids, p.q_label, p.q_values, p.q_summaries, p.q_dims)
                x = VectorBlock(p.x_ids, p.x_label, p.x_values, p.x_summaries, p.x_dims)
                found = list(find(p, q, q.bounds(0, slice(None), x, slice(None)), x))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pd.DataFrame(dict(zip(names, columns)))

    names = [field.split()[0] for field in schema.split(", ")]
    return pairs.mapInPandas(search, schema)


def _nearest_alike(pair, q: VectorBlock, coarse, x: VectorBlock):
    for k, own in enumerate(q.ids):
        rows = np.flatnonzero((x.labels == q.labels[k]) & (x.ids != own))
        ids, scores = best_in_ranges(q, k, coarse, x, rows, POSITIVES, [(-np.inf, np.inf)])
        ids, scores = ids[:POSITIVES], scores[:POSITIVES]
        yield np.full(len(ids), own), ids, scores


def _hard_for_each(pair, q: VectorBlock, coarse, x: VectorBlock):
    for k, (own, positives) in enumerate(zip(q.ids, pair.q_positives)):
        # Whole numbers n with LEAST * p <= 100 * n <= MOST * p.
        wanted = [(p["positive_id"], p["positive_score"], -(-LEAST_PERCENT * p["positive_score"] // 100),
                   MOST_PERCENT * p["positive_score"] // 100) for p in positives]
        wanted = [w for w in wanted if w[2] <= w[3]]
        if not wanted:
            continue
        ids, scores = best_in_ranges(q, k, coarse, x, np.flatnonzero(x.labels != q.labels[k]), NEGATIVES,
                                     [w[2:] for w in wanted])
        for positive, score, least, most in wanted:
            begin, end = np.searchsorted(-scores, [-most, 1 - least])
            part = slice(begin, min(end, begin + NEGATIVES))
            n = len(ids[part])
            yield np.full(n, own), np.full(n, positive), np.full(n, score), ids[part], scores[part]


def _first(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _with_ids(vectors: DataFrame, others: DataFrame, how: str = "inner") -> DataFrame:
    """``vectors`` joined to ``others`` on ``vec_id`` by a shuffle.

    Small whole numbers take up to ten times less room in a file than in memory, so
    that Spark would choose by the file's size to send a large table through the driver.
    """
    return vectors.join(others.hint("merge"), "vec_id", how)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column | str = "label",
                        scale: int = SCALE) -> DataFrame:
    """Up to ``NEGATIVES`` negatives for each of the ``POSITIVES`` positives of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and whatever ``is_anchor`` and
    ``label`` refer to. Rows without an id or a label, and vectors that are null
    or hold a null, infinite or NaN component, take no part; vectors of
    different length never meet. Equal scores go to the smaller id. Rows that
    repeat an id are anchors once and candidates each. Where no row lies in the
    range, the positive has no result, which is always so if its score is below
    zero.
    """
    label = F.col(label) if isinstance(label, str) else label
    marked = vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
    whole = materialize(usable_vectors(marked, label, scale), "labelled_vectors")
    anchor_ids = marked.where("_anchor AND vec_id IS NOT NULL").select("vec_id").distinct()
    anchors = materialize(_with_ids(whole.dropDuplicates(["vec_id"]), anchor_ids, "left_semi"), "anchors")
    x = _summarised_blocks(whole, CANDIDATE_BLOCK, "x")

    q = _summarised_blocks(anchors, QUERY_BLOCK, "q")
    alike = _search(block_pairs(x, q), "anchor_id long, positive_id long, positive_score long", _nearest_alike)
    positives = materialize(
        _first(alike, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    q = _summarised_blocks(_with_ids(anchors, positives), QUERY_BLOCK, "q", "positives")
    hard = _search(block_pairs(x, q), "anchor_id long, positive_id long, positive_score long, "
                                      "negative_id long, negative_score long", _hard_for_each)
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
