"""Named corpus queries: functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import (infill, language_model, languages, licenses, mixing, negatives, pii, quality,
                           sentencepiece, sharding, simhash, tokens, vectors)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge(_documents(spark, data_dir))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_rate")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = pii.find_personal_data(_documents(spark, data_dir))
    return found.select("doc_id", *[f"n_{k}" for k in pii.BASE_KINDS],
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans",
                        *[f"n_{k}" for k in pii.MODEL_KINDS])


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names, notices and tags in every document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents enter the mixed corpus, how often and in which order."""
    return mixing.mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "source", "mix_block", "mix_order")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, for the tokenizer file in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(_documents(spark, data_dir), path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors_table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vectors.top_matches(vectors_table, F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    names = [f"shard-{k:04d}" for k in range(sharding.SHARDS)]
    return sharding.assign_shards(_documents(spark, data_dir), names).select("doc_id", "slot", "shard")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under word counts and under the attention model."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return language_model.score_documents(_documents(spark, data_dir), path)


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece.encode(_documents(spark, data_dir), path)
    return sentencepiece.decode(encoded.withColumn("n_pieces", F.size("ids")), path)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle example."""
    made = infill.fill_in_middle(_documents(spark, data_dir))
    restored = infill.restore("output", "form")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    Every seventh label is set to another one first, so that some rows of a
    label lie among those of others, as in data labelled by hand.
    """
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_hard_negatives(table, F.col("vec_id") % 100 == 0, label)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in four is kept from learning."""
    docs = _documents(spark, data_dir)
    model = languages.learn_languages(docs.where(~languages.held_out()))
    return languages.predict_languages(docs, model).select(
        "doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")
