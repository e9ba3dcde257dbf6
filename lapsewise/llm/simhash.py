"""Near duplicates by SimHash fingerprints.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form groups.

Search. Copies share a fingerprint, so only distinct fingerprints are compared.
Each is cut into 21 segments of three bits (the first has four) and mapped to its
count of set bits per segment, a point in a 21-dimensional grid. The Manhattan distance of two
points never exceeds the bit distance, so linked fingerprints lie in grid cells
that are at most ``max_bits`` steps apart, and some cell is half way between
both. Every fingerprint is entered in the cells within half the distance;
those that meet no other fingerprint there are done. The rest are verified
exactly in the same half-way manner on the bits themselves: two fingerprints
within ``max_bits`` share a half-way pattern, and everything that meets at a
pattern is linked to its smallest member. No step lists the pairs of a group,
so thousands of near copies cost no more per document than two.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.llm.text import LOWER_ASCII
from lapsewise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Short segments make it rare that fingerprints without a link meet in a cell.
SEGMENT_BITS = 3
SEGMENTS = 21
# Shingle hashes voted on at once, which bounds memory for very long texts.
VOTE_BLOCK = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of one text; 0 where it has no word."""
    w = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not w:
        return 0
    n = max(1, len(w) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTE_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(w[i:i + shingle_words]), SEED)
                           for i in range(at, min(n, at + VOTE_BLOCK))], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column, as signed longs."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _flips(steps: int) -> list[int]:
    """Signed masks with at most ``steps`` of 64 bits set."""
    masks = [sum(1 << b for b in c) for k in range(steps + 1) for c in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _moves(steps: int) -> list[int]:
    """Differences between a grid point and the cells within ``steps`` of it."""
    moves = {0}
    for _ in range(steps):
        moves |= {m + s for m in moves for k in range(SEGMENTS)
                  for s in (-(1 << SEGMENT_BITS * k), 1 << SEGMENT_BITS * k)}
    return sorted(moves)


def _segment_counts(fp: Column) -> Column:
    """Set bits of each segment, in the place of that segment; the last bit counts for the first."""
    lowest = F.lit(sum(1 << SEGMENT_BITS * k for k in range(SEGMENTS)))
    return sum((F.shiftrightunsigned(fp, k).bitwiseAND(lowest) for k in range(SEGMENT_BITS)),
               F.shiftrightunsigned(fp, 63))


def similar_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints ``fp`` within ``max_bits``.

    Every link joins two fingerprints at most ``max_bits`` apart, and two that
    close are always connected, directly or through common neighbours. Cells and
    patterns are many times as many as the fingerprints, by whose size Spark would
    choose to broadcast them, so their joins ask for a shuffle.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2

    def each(fps: DataFrame, values: list[int]) -> DataFrame:
        return fps.withColumn("x", F.explode(F.array(*map(F.lit, values))))

    cells = each(prints.select("fp", _segment_counts(F.col("fp")).alias("point")),
                 _moves(outer)).select("fp", (F.col("point") + F.col("x")).alias("cell"))
    shared = (cells.groupBy("cell").agg(F.min("fp").alias("a"), F.max("fp").alias("b"))
              .where("a <> b").select("cell"))
    close = materialize(cells.join(shared.hint("merge"), "cell", "left_semi").select("fp").distinct(),
                        "simhash_candidates")

    def half_way(steps: int) -> DataFrame:
        return each(close, _flips(steps)).select(
            "fp", F.col("fp").bitwiseXOR(F.col("x")).alias("pattern"))

    anchors = half_way(inner).groupBy("pattern").agg(F.min("fp").alias("dst"))
    return (half_way(outer).withColumnRenamed("fp", "src").join(anchors.hint("merge"), "pattern")
            .where("src <> dst")
            .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
            .select("src", "dst").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included; it is null only where no document of the group has
    an id. Null texts count as empty. Texts without a word have fingerprint
    zero and are linked like any other.
    """
    prints = materialize(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")),
                         "simhash")
    first = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                        "simhash_distinct")
    groups = connected_components(similar_links(first.select("fp"), max_bits))
    rooted = (first.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("component", "fp")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id cannot be told
    apart and all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    copies = found.where("doc_id <> component_id").select("doc_id")
    named = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    return named.dropDuplicates(["doc_id"]).select(docs.columns).unionByName(
        docs.where("doc_id IS NULL"))
