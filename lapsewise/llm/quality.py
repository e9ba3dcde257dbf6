"""Quality rules with a verdict on the host that a document comes from.

Every document is measured by columns alone. Two hard rules (too few words, too
much repeated wording) reject a document outright. Softer rules only count as
failures; they are added up per host, and each host's failure rate is shrunk
towards the corpus with a beta prior fitted to all hosts. The shrunk rate sets
how far a document may go beyond the soft rules: on a host without failures up to
the loose limits, less the more of its documents fail, and not at all on a host
that fails often. Documents that break no rule are always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.text import SPACE, words
from lapsewise.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Soft rules: share of symbols per word, and of lines that repeat earlier ones.
MAX_SYMBOL_SHARE = 0.5
MAX_DUPLICATE_LINES = 0.3
# What a host without failures may have of both.
LOOSE_SYMBOL_SHARE = 2.0
LOOSE_DUPLICATE_LINES = 0.9
# Shrunk share of failing documents from which on a host gets no allowance.
STRICT_HOST_RATE = 0.2

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures, ``_n_lines`` and both rule outcomes, ``base_failed`` and ``soft_failed``.

    Works on whole texts inside one row, so no document is shuffled. Words in
    repeated windows: the window hashes of a text are compared as a set first;
    only texts that repeat one are sorted to find the words covered.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
        lambda i: F.xxhash64(*[F.element_at("_words", i + k) for k in range(WINDOW)])))
    # The window hashes with their places, sorted, for texts that repeat one.
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    # Places whose hash equals that of a neighbour.
    repeated = F.sort_array(F.array_compact(F.transform("_placed", lambda x, k: F.when(
        (x["h"] == F.get("_placed", k - 1)["h"]) | (x["h"] == F.get("_placed", k + 1)["h"]),
        x["i"]))))
    # Each place covers the words up to the next one, at most a window.
    covered = F.aggregate(
        "_repeated", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"),
                              i.alias("last")),
        lambda a: a["n"])
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return (
        docs.withColumn("_words", words("text")).withColumn("_lines", lines)
        .withColumn("_windows", windows).withColumn("_placed", placed)
        .withColumn("_repeated", repeated)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, SPACE, "")).cast("long"))
        .withColumn("n_symbols", symbols.cast("long"))
        .withColumn("_n_lines", F.size("_lines"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines")))
                    .cast("long"))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_words", "_lines", "_windows", "_placed", "_repeated")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("soft_failed", _exceeds(F.lit(MAX_SYMBOL_SHARE), F.lit(MAX_DUPLICATE_LINES))))


def _exceeds(symbol_share: Column, duplicate_lines: Column) -> Column:
    """Whether a measured document has more symbols or repeated lines than these shares."""
    return ((F.col("n_symbols") > symbol_share * F.col("n_words"))
            | (F.col("n_dup_lines") > duplicate_lines * F.col("_n_lines")))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Failure rate per host, shrunk with a beta prior fitted by moments.

    Returns one row per non-null host with ``n_docs``, ``n_failed`` and
    ``host_rate`` = (failed + a) / (docs + a + b). Where all hosts fail alike
    the prior is strong and hosts hardly differ; where they differ much it is
    weak and each host speaks for itself.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("base_failed") | F.col("soft_failed")).alias("n_failed")))
    hosts = materialize(hosts, "host_failures")
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    mean = mean or 0.0
    # a + b by moments, held between one and a thousand documents' worth.
    weight = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1000.0
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * weight)
                            / (F.col("n_docs") + weight))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """All documents with their measures, ``host_rate`` and the verdict ``kept``.

    Null texts count as empty and fail; documents without a host are judged by
    the hard rules alone. Repeated rows are judged one by one; an empty table
    gives an empty result. Columns of ``docs`` that bear the name of a result
    column are replaced.
    """
    measured = measure(docs.drop(*MEASURES, "base_failed", "soft_failed", "host_rate", "kept"))
    rates = host_rates(measured, host).select(host, "host_rate")
    trust = F.greatest(F.lit(0.0), 1 - F.col("host_rate") / STRICT_HOST_RATE)
    beyond = F.coalesce(_exceeds(
        MAX_SYMBOL_SHARE + (LOOSE_SYMBOL_SHARE - MAX_SYMBOL_SHARE) * trust,
        MAX_DUPLICATE_LINES + (LOOSE_DUPLICATE_LINES - MAX_DUPLICATE_LINES) * trust)
        & F.col("host_rate").isNotNull(), F.lit(False))
    # One sum instead of two conditions: a filter on the first alone would be moved below
    # the measures and compute them anew for each use.
    faults = F.col("base_failed").cast("int") + beyond.cast("int")
    judged = measured.join(rates, host, "left").withColumn("kept", faults == 0)
    return judged.select(*measured.columns, "host_rate", "kept").drop("_n_lines")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs.select(host, "text", F.struct("*").alias("_row")), host).where(
        "kept").select("_row.*")
