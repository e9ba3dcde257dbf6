"""SentencePiece encoding and decoding as joins.

Texts are cut into short units: runs of letters, of digits or of other signs,
each with the space before it. Every distinct unit is encoded once. Its lattice
is a table: all substrings up to the longest piece, joined to the piece table.
The edges of a unit are gathered, and a fold over its characters keeps the best
segmentation up to each of them (Viterbi). Documents then look their units up:
frequent ones in a broadcast table of bounded size, which leaves gaps for the
rare ones, and those are joined in. Decoding looks the pieces up in a broadcast
table, row by row.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from lapsewise.llm.text import MAX_FREQUENT_WORDS, frequent_from
from lapsewise.session import materialize

SPACE = "▁"  # stands for a space in pieces
# Longer runs are cut, which bounds the lattice of a unit.
MAX_UNIT = 24
UNIT = re.compile(
    rf" ?[^\W\d_]{{1,{MAX_UNIT}}}| ?\d{{1,{MAX_UNIT}}}"
    rf"| ?(?:_|[^\w\x20\x09-\x0D]){{1,{MAX_UNIT}}}|[\x20\x09-\x0D]")
# Documents whose units are held in a Python process at once.
ROWS_AT_ONCE = 256
# Distinct units that a Python process counts before it hands them on.
UNITS_AT_ONCE = 300_000
# Text whose distinct units are encoded in one task: some 20,000 units of 30 edges each.
BYTES_PER_TASK = 4_000_000
# Log probability of a byte where a character has no piece: worse than any piece.
BYTE_SCORE = -20.0


def read_pieces(spark: SparkSession, model_path: str) -> tuple[DataFrame, int]:
    """The piece table (piece, id, score) of a model file, and the id of byte zero.

    Unigram models score pieces by log probability. Those made by merging only
    rank them; a piece of rank r then gets the probability that Zipf's law gives
    the r-th most frequent of as many words.
    """
    model = SentencePieceProcessor(model_file=model_path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                      or model.is_unused(i)) and model.get_score(i) > -1e8
              and model.id_to_piece(i) != SPACE * len(model.id_to_piece(i))]
    ranked = all(model.get_score(i) == int(model.get_score(i)) for i in usable)
    score = (lambda s: -log((2 - s) * log(len(usable)))) if ranked else float
    rows = [(model.id_to_piece(i), i, score(model.get_score(i))) for i in usable]
    rows.append((SPACE, model.piece_to_id(SPACE), score(-float(len(rows)) if ranked else -10.0)))
    return (spark.createDataFrame(rows, "piece string, id int, score double"),
            model.piece_to_id("<0x00>"))


def encode_units(units: DataFrame, pieces: DataFrame, byte_zero: int) -> DataFrame:
    """``units``, a table of distinct units ``unit``, with their piece ``ids``.

    Units that are dealt out by ``unit``, as ``count_units`` leaves them, stay in
    their tasks: no edge is shuffled.
    """
    kept = units.columns
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    # Swapped, so that the sign for a space is not taken for one where a text contains it.
    marked = F.translate("unit", SPACE + " ", " " + SPACE)
    starts = units.select(*kept, marked.alias("m"), F.explode(
        F.sequence(F.lit(1), F.length("unit"))).alias("start"))
    parts = starts.withColumn("size", F.explode(F.sequence(F.lit(1), F.least(
        F.lit(longest), F.length("m") - F.col("start") + 1))))
    parts = parts.select(*kept, "start", "size", F.expr("substring(m, start, size)").alias("piece"))
    # The piece table is part of the model and has a fixed size.
    edges = parts.join(F.broadcast(pieces), "piece", "left").where("id IS NOT NULL OR size = 1")
    sign = F.hex(F.when(F.col("piece") == " ", SPACE).otherwise(F.col("piece")))
    in_bytes = F.transform(F.sequence(F.lit(1), F.length(sign), F.lit(2)), lambda i: (
        F.conv(F.substr(sign, i, F.lit(2)), 16, 10).cast("int") + byte_zero))
    edge = F.struct(
        (F.col("start") + F.col("size") - 1).alias("end"), (F.col("start") - 1).alias("begin"),
        F.coalesce("score", F.octet_length("piece") * F.lit(BYTE_SCORE)).alias("score"),
        F.when(F.col("id").isNotNull(), F.array("id")).otherwise(in_bytes).alias("ids"))
    lattice = edges.groupBy(*kept).agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def extend(state, e):
        """Take in one edge, in order of where edges end.

        ``best`` has the (score, ids) up to each character before the current
        end, ``last`` that up to the current end.
        """
        moved = e["end"] > state["end"]
        best = F.when(moved, F.array_append(state["best"], state["last"])).otherwise(state["best"])
        begin = F.when(moved & (e["begin"] == state["end"]), state["last"]).otherwise(
            F.get(state["best"], e["begin"]))
        score = begin["score"] + e["score"]
        last = F.when(moved | (score > state["last"]["score"]), F.struct(
            score.alias("score"), F.concat(begin["ids"], e["ids"]).alias("ids"))).otherwise(state["last"])
        return F.struct(best.alias("best"), last.alias("last"), e["end"].alias("end"))

    path = "struct<score:double,ids:array<int>>"
    nothing = F.struct(F.lit(0.0), F.array()).cast(path)
    origin = F.struct(F.array().cast(f"array<{path}>").alias("best"), nothing.alias("last"), F.lit(0).alias("end"))
    return lattice.select(*kept, F.aggregate("edges", origin, extend, lambda s: s["last"]["ids"]).alias("ids"))


def count_units(docs: DataFrame) -> DataFrame:
    """Distinct units of all texts and how often each occurs: (unit, n), dealt out by unit.

    Each task adds up its units before anything is shuffled, ``UNITS_AT_ONCE`` at a time.
    """
    def as_batch(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["unit", "n"])

    def count(batches):
        found = Counter()
        for part in _small_parts(batches):
            for text in part["text"].to_pylist():
                found.update(UNIT.findall(text))
            if len(found) > UNITS_AT_ONCE:
                yield as_batch(found)
                found = Counter()
        yield as_batch(found)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (docs.where("text IS NOT NULL").select("text").mapInArrow(count, "unit string, n long")
            .repartition(size // BYTES_PER_TASK + 1, "unit").groupBy("unit").agg(F.sum("n").alias("n")))


def _small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that few texts are held in pieces at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _packed(numbers: array, sizes: list[int], kind: np.dtype) -> pa.Array:
    """One binary value per size: the bytes of as many of the ``numbers``, in turn."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * kind.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.asarray(numbers).astype(kind))]).cast(pa.binary())


def look_up(docs: DataFrame, frequent: Broadcast, kind: np.dtype) -> DataFrame:
    """``docs`` with ``packed`` piece ids, as numbers of ``kind``, and ``rare`` units for the text.

    Rare units are those not in ``frequent``. In their places among the ids
    stands the greatest number of ``kind``.
    """
    gap = int(np.iinfo(kind).max)

    def find(batches):
        known = frequent.value
        for part in _small_parts(batches):
            ids, sizes, rare = array("i"), [], []
            for text in part["text"].to_pylist():
                before, missing = len(ids), []
                for unit in UNIT.findall(text or ""):
                    if unit in known:
                        ids.extend(known[unit])
                    else:
                        missing.append(unit)
                        ids.append(gap)
                sizes.append(len(ids) - before)
                rare.append(missing)
            kept = part.drop_columns("text")
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, _packed(ids, sizes, kind), pa.array(rare, pa.list_(pa.string()))],
                [*kept.schema.names, "packed", "rare"])

    schema = docs.drop("text").schema.add("packed", T.BinaryType()).add("rare", T.ArrayType(T.StringType()))
    return docs.mapInArrow(find, schema)


def unpack(packed: Column, gaps: Column, kind: np.dtype) -> Column:
    """Piece ids from ``packed`` ones, with the ids of the rare units, in order, in their places."""
    gap = np.iinfo(kind).max

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def fill(packed: pa.Array, gaps: pa.Array) -> pa.Array:
        done = []
        for at in range(0, len(packed), ROWS_AT_ONCE):
            some, units = packed.slice(at, ROWS_AT_ONCE), gaps.slice(at, ROWS_AT_ONCE).flatten()
            ids = np.frombuffer(b"".join(some.to_pylist()), kind).astype(np.int32)
            sizes = np.ones(len(ids), np.int64)  # what each number turns into
            sizes[ids == gap] = pc.list_value_length(units).to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.concatenate([[0], np.cumsum(pc.binary_length(some).to_numpy())]) // kind.itemsize
            whole = np.repeat(ids, sizes)
            whole[np.repeat(ids == gap, sizes)] = units.flatten().to_numpy()
            done.append(pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(whole)))
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    return fill(packed, gaps)


def encode(docs: DataFrame, model_path: str,
           max_frequent: int = MAX_FREQUENT_WORDS) -> DataFrame:
    """``doc_id`` and the piece ``ids``, in order, for every row of ``docs``.

    Null and empty texts have no pieces. Repeated rows and rows without an id
    are encoded like any other. At most ``max_frequent`` units are broadcast.
    Until the rare units have joined them, ids are kept in as few bytes as the
    piece table needs.
    """
    spark = docs.sparkSession
    pieces, byte_zero = read_pieces(spark, model_path)
    most = max(byte_zero + 255, pieces.agg(F.max("id")).first()[0])
    kind = np.dtype("<u2" if most < (1 << 16) - 1 else "<i4")
    encoded = materialize(encode_units(count_units(docs), pieces, byte_zero), "piece_encodings", "zstd")
    common = F.col("n") >= frequent_from(encoded, max_frequent)
    frequent = spark.sparkContext.broadcast(
        {r["unit"]: array("i", r["ids"]) for r in encoded.where(common).select("unit", "ids").collect()})
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    looked_up = materialize(look_up(numbered, frequent, kind), "piece_ids", "zstd")
    rare = (looked_up.select("row", F.posexplode("rare").alias("at", "unit"))
            .join(encoded.where(~common).select("unit", "ids"), "unit")
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("gaps"))
            .select("row", F.col("gaps.ids").alias("gaps")))
    whole = F.size("rare") == 0
    none = F.array().cast("array<array<int>>")
    filled = looked_up.where(whole).select("doc_id", "packed", none.alias("gaps")).unionByName(
        looked_up.where(~whole).select("doc_id", "row", "packed").join(rare, "row").drop("row"))
    return filled.select("doc_id", unpack(F.col("packed"), F.col("gaps"), kind).alias("ids"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the ``text`` that its piece ``ids`` stand for; the inverse of ``encode``.

    Every row is decoded by itself, also where rows repeat an id or have none.
    Rows without pieces give empty texts.
    """
    spark = encoded.sparkSession
    pieces, byte_zero = read_pieces(spark, model_path)
    signs = {byte_zero + b: bytes([b]) for b in range(256)}
    signs |= {r["id"]: r["piece"].replace(SPACE, " ").encode() for r in pieces.collect()}
    table = spark.sparkContext.broadcast([signs.get(i, b"") for i in range(max(signs) + 1)])

    @F.arrow_udf("binary")
    def join_pieces(ids: pa.Array) -> pa.Array:
        known = pa.array(table.value, pa.binary())
        texts = []
        for at in range(0, len(ids), ROWS_AT_ONCE):
            part = pc.fill_null(ids.slice(at, ROWS_AT_ONCE), pa.scalar([], ids.type))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy())])
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.take(part.flatten()))
            texts.append(pc.binary_join(parts, b""))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.binary())

    return encoded.withColumn("text", F.decode(join_pieces("ids"), "UTF-8"))
