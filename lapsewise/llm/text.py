"""Words and per-document sums over word tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space; everything between it is a word.
SPACE = r"[\x20\x09-\x0D]+"

# Maps A-Z to a-z and leaves every other byte (also of UTF-8 sequences) alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# A row that stands for the document itself among its words: white space, so no
# word can equal it.
DOCUMENT_MARK = "\n"

# Of the distinct words at most this many, the most frequent, are looked up in a
# broadcast table.
MAX_FREQUENT_WORDS = 200_000


def lower_ascii(column: Column | str) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(column, upper, upper.lower())


def words(text: Column | str) -> Column:
    """The words of a text in order; an empty array for null and blank texts."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def document_words(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word of every document, plus one ``DOCUMENT_MARK`` row each."""
    return docs.select("doc_id", *keep, F.explode(
        F.array_append(words("text"), F.lit(DOCUMENT_MARK))).alias("word"))


def frequent_from(counts: DataFrame, limit: int = MAX_FREQUENT_WORDS) -> int:
    """The smallest ``n`` that at most ``limit`` rows of ``counts`` reach.

    Read off a histogram with sixteen steps per doubling, so that it is small
    for any corpus.
    """
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(
        F.count(F.lit(1)).alias("words"), F.min("n").alias("least"), F.max("n").alias("most"))
    reached, least = 0, None
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        reached += row["words"]
        if reached > limit:
            return row["most"] + 1
        least = row["least"]
    return least or 1


def sum_over_words(tokens: DataFrame, table: DataFrame, values: list[str],
                   keys: list[str]) -> DataFrame:
    """Sum per-word ``values`` over the words of each document.

    ``table`` has one row per distinct word with its number of occurrences
    ``n`` in all documents. Text follows a power law: a few words make up most
    of it. The ``MAX_FREQUENT_WORDS`` most frequent are joined by broadcast and
    summed before anything is shuffled; only the rare rest, whose keys cannot be
    hot, is joined by a shuffle on the word.
    """
    common = F.col("n") >= frequent_from(table)
    columns = table.select("word", *values)
    frequent = F.broadcast(columns.where(common))
    rare = columns.where(~common)
    sums = [F.sum(v).alias(v) for v in values]
    near = tokens.join(frequent, "word").groupBy(*keys).agg(*sums)
    far = (tokens.join(frequent.select("word"), "word", "left_anti")
           .join(rare, "word").groupBy(*keys).agg(*sums))
    return near.unionByName(far).groupBy(*keys).agg(*sums)
