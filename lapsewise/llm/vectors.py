"""Exact top-k search over embeddings by inner product.

Queries and candidates are dealt into blocks of bounded size, and each block of
queries meets each block of candidates once. Inside such a pair, vectors are
summarised by the mean and the deviation of their segments. These give a lower
bound to the distance of two vectors and with it an upper bound to their inner
product (q*x = (|q|^2 + |x|^2 - |q-x|^2) / 2). Few wide segments rule out most
candidates, more and narrower ones the next, and only survivors are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.blocks import block_pairs
from lapsewise.session import materialize

SCALE = 1024
TOP = 10
# Rows per block: with 64 components a pair of blocks takes a few megabytes.
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 512
SEGMENTS = (4, 16)

RESULT = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with components floor(scale * x); unusable vectors are left out."""
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c)
                                      & (F.abs(c) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def _blocks(vectors: DataFrame, rows: int, n_rows: int, prefix: str) -> DataFrame:
    """Deal (vec_id, v) rows into blocks of about ``rows``; vectors of a block lie end to end."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n_rows // rows))))
    return (vectors.groupBy(block.alias("block"), F.size("v").alias("dims"))
            .agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
            .select(F.col("rows.vec_id").alias(f"{prefix}_ids"),
                    F.flatten("rows.v").alias(f"{prefix}_values"),
                    F.col("dims").alias(f"{prefix}_dims")))


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations per segment; their inner products bound those of the rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    means = np.stack([p.mean(1) for p in parts], 1)
    width = np.array([p.shape[1] for p in parts])
    deviations = np.stack([np.sqrt(((p - m[:, None]) ** 2).sum(1))
                           for p, m in zip(parts, means.T)], 1)
    return np.hstack([means * np.sqrt(width), deviations])


def search_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray,
                 top: int = TOP) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, candidate ids, scores) of the ``top`` candidates of each query.

    ``q`` and ``x`` hold whole numbers; ties go to the smaller id. A query is no
    candidate of its own.
    """
    qf, xf = q.astype(float), x.astype(float)
    levels = [(segment_statistics(qf, s), segment_statistics(xf, s)) for s in SEGMENTS]
    # Whole products are exact in floating point, and faster, as long as they are this small.
    if np.abs(qf).max(initial=0) * np.abs(xf).max(initial=0) * x.shape[1] < 2 ** 52:
        q, x = qf, xf
    # Bounds are floating point: widen them by more than their rounding error.
    slack = 1e-9 * np.outer(np.linalg.norm(qf, axis=1), np.linalg.norm(xf, axis=1)) + 1e-6
    coarse, *finer = (of_q @ of_x.T + slack for of_q, of_x in levels)
    for k, own in enumerate(q_ids):
        bound = np.where(ids == own, -np.inf, finer[-1][k])
        first = np.argpartition(-bound, top)[:top] if len(ids) > top else np.arange(len(ids))
        first = first[ids[first] != own]
        full = len(first) == top
        least = (x[first] @ q[k]).min() if full else -np.inf
        left = np.flatnonzero((coarse[k] >= least) & (ids != own))
        for of_level in finer:
            left = left[of_level[k, left] >= least]
        # Where most are left, picking their rows would take longer than scoring all.
        scores = x[left] @ q[k] if 4 * len(left) < len(ids) else (x @ q[k])[left]
        if len(left) > top:
            high = scores >= np.partition(scores, -top)[-top]
            left, scores = left[high], scores[high]
        best = np.lexsort((ids[left], -scores))[:top]
        yield own, ids[left][best], scores[best].astype(np.int64)


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP,
                scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best matches.

    Queries are the rows of ``vectors`` (``vec_id``, ``embedding``) for which
    ``is_query`` holds; candidates are all rows but the query's own. Vectors that
    are null or hold a null, infinite or NaN component take no part, and vectors
    of different length never match. A query with fewer than ``top`` candidates
    gets all of them. Rows that repeat an id are candidates of their own.
    """
    asked = vectors.where(is_query).where("vec_id IS NOT NULL").select("vec_id").distinct()
    whole = materialize(whole_vectors(vectors, scale), "whole_vectors")
    queries = whole.join(asked, "vec_id", "left_semi").dropDuplicates(["vec_id"])
    x = materialize(_blocks(whole, CANDIDATE_BLOCK, whole.count(), "x"), "vector_blocks")
    q = materialize(_blocks(queries, QUERY_BLOCK, queries.count(), "q"), "query_blocks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                found = search_block(
                    np.asarray(pair.q_ids), np.asarray(pair.q_values).reshape(-1, pair.q_dims),
                    np.asarray(pair.x_ids), np.asarray(pair.x_values).reshape(-1, pair.x_dims),
                    top)
                owns, ids, scores = zip(*found)
                yield pd.DataFrame({"query_id": np.repeat(owns, [len(i) for i in ids]),
                                    "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (block_pairs(x, q).mapInPandas(search, RESULT).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score"))
