"""The language of every document, learned from those that are labelled.

The model is the byte network of ``recurrent``. It is fitted on the driver to a
bounded number of passages per language; every byte of every text is then
labelled in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm import recurrent

# Labelled documents per language that give the network a passage each.
PASSAGES_PER_LANGUAGE = 1000
PASSAGE_CHARS = 200
UNKNOWN = "und"
# Bytes of text labelled together.
BYTES_AT_ONCE = recurrent.BLOCK * recurrent.WINDOW


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]


def held_out() -> Column:
    """Whether a document is kept from learning: one in four, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def has_letter(text: Column | str) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def learn_languages(docs: DataFrame, per_language: int = PASSAGES_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``per_language`` documents of each language, chosen by a hash of the
    id, give one passage each, from a place that the hash chooses. Rows without
    a label or a letter teach nothing. All languages count alike, however many
    documents they have.
    """
    labelled = docs.where("lang IS NOT NULL")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.xxhash64("doc_id")
    # Twice as many as wanted, so that the exact choice sorts few rows of any language.
    near = F.pmod(place, F.lit(1 << 40)) <= F.lit(2.0 * per_language * (1 << 40)) / F.col("n")
    begin = F.pmod(place, F.greatest(F.lit(1), F.length("text") - PASSAGE_CHARS)).cast("int") + 1
    order = Window.partitionBy("lang").orderBy("place", "passage")
    # One row per language, as in the model itself.
    rows = (labelled.join(F.broadcast(counts), "lang").where(near).where(has_letter("text"))
            .select("lang", place.alias("place"),
                    F.substr("text", begin, F.lit(PASSAGE_CHARS)).alias("passage"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
            .select("lang", "rank", "passage").toPandas().sort_values(["lang", "rank"]))
    languages, target = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    if not len(languages):
        return LanguageModel([], {})
    passages = [p.encode("utf-8", "surrogatepass") for p in rows["passage"]]
    return LanguageModel([str(x) for x in languages], recurrent.train(passages, target, len(languages)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    Only the text counts, and all of it. Null texts and those without a letter
    are ``und`` with score 0, and so is everything if the model knows no
    language. Columns of ``docs`` named like a result are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            best, score = [], []
            for part in _parts(texts):
                p = recurrent.pooled(known.weights, part)
                best += [known.languages[k] for k in p.argmax(1)]
                score += np.minimum(p.max(1), 1.0).tolist()
            yield pd.DataFrame({"lang_pred": best, "score": score})

    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    # Texts that need no reading are sent as a single sign.
    found = docs.withColumn("_found", predict(F.when(has_letter("text"), F.col("text")).otherwise("-")))
    read = has_letter("text")
    return found.withColumns({
        "lang_pred": F.when(read, F.col("_found.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(read, F.col("_found.score")).otherwise(0.0)}).drop("_found")


def _parts(texts: pd.Series) -> Iterator[list[bytes]]:
    """The texts as bytes, few enough at a time to be held with their labels."""
    part, size = [], 0
    for text in texts:
        part.append(text.encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size >= BYTES_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part
