"""Preparation of a text corpus, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written
as Parquet and read again as the input of the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm import mixing, pii, quality, sentencepiece, simhash
from lapsewise.session import materialize


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.keep_good(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def personal_data_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind."""
    return pii.redact(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Small sources are repeated up to twice; every document stays.

    The rows are put in the order of the mix, block by block.
    """
    return mixing.mix_sources(docs).orderBy("mix_block", "mix_order").select(docs.columns)


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as piece ids, for the model file in the folder ``TOKENIZER_DIR``."""
    return sentencepiece.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                   "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("source mix", mixing_stage),
    ("pieces", encoding_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
