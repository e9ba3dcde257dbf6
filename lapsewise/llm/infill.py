"""Fill-in-the-middle training examples.

A text is cut at two line ends, and its parts are put in another order, so that a
model learns to write the middle from what stands before and after it. The
places to cut are ranks ("after the 812th line"); the offsets they stand for come
from a compressed set of all line ends. The set is split by the upper bits of
the offsets into containers, each kept as whichever is smallest: a sorted array,
a bitmap or a list of runs. The running number of members before each container
leads to the right one, which then selects the member by its local rank.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Signs that open the three parts; texts that hold one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SIGNS = "<[PSM]>"
SEED = 7
RESULT = ["n", "form", "prefix_chars", "middle_chars", "output"]

CONTAINER_BITS = 16


@dataclass
class ArrayContainer:
    """Few members: their values in order."""

    values: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.values[rank])


@dataclass
class BitmapContainer:
    """Many scattered members: a bit for each possible value."""

    words: np.ndarray  # 64 values each, the lowest bit first
    ends: np.ndarray  # members up to and with each word

    @classmethod
    def of(cls, values: np.ndarray) -> BitmapContainer:
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[values] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        return cls(words, np.cumsum(np.bitwise_count(words), dtype=np.int32))

    def select(self, rank: int) -> int:
        k = int(np.searchsorted(self.ends, rank, "right"))
        word = int(self.words[k])
        for _ in range(rank - (int(self.ends[k - 1]) if k else 0)):
            word &= word - 1  # drops the lowest member
        return 64 * k + (word & -word).bit_length() - 1


@dataclass
class RunContainer:
    """Members that follow each other: the first value of each run and its place."""

    firsts: np.ndarray
    ranks: np.ndarray  # rank of each run's first value

    def select(self, rank: int) -> int:
        k = int(np.searchsorted(self.ranks, rank, "right")) - 1
        return int(self.firsts[k]) + rank - int(self.ranks[k])


def container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted 16-bit ``values``."""
    at = np.flatnonzero(np.diff(values.astype(np.int32), prepend=-2) != 1)
    sizes = {"array": 2 * len(values), "runs": 4 * len(at), "bitmap": 1 << CONTAINER_BITS - 3}
    kind = min(sizes, key=sizes.get)
    if kind == "runs":
        return RunContainer(values[at], at)
    return ArrayContainer(values) if kind == "array" else BitmapContainer.of(values)


class BoundarySet:
    """A set of offsets, built from them in ascending order, with selection by rank."""

    def __init__(self, offsets: np.ndarray):
        upper = offsets >> CONTAINER_BITS
        first = np.flatnonzero(np.diff(upper, prepend=-1))
        lower = (offsets & (1 << CONTAINER_BITS) - 1).astype(np.uint16)
        self.bases = upper[first] << CONTAINER_BITS
        self.ends = np.append(first[1:], len(offsets))
        self.containers = [container(part) for part in np.split(lower, first[1:])] if len(first) else []

    def __len__(self) -> int:
        return int(self.ends[-1])

    def select(self, rank: int) -> int:
        """The member that ``rank`` others precede."""
        k = int(np.searchsorted(self.ends, rank, "right"))
        return int(self.bases[k]) + self.containers[k].select(rank - (int(self.ends[k - 1]) if k else 0))


def line_ends(text: str) -> np.ndarray:
    """Offset after each line of a text, in code points; a last line may lack its line feed."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.flatnonzero(points == 10) + 1
    return ends if not len(points) or points[-1] == 10 else np.append(ends, len(points))


def cut_text(text: str | None, first: int, second: int) -> tuple[int, int, int]:
    """Number of lines, and the offsets of two cuts drawn by ``first`` and ``second``."""
    ends = line_ends(text or "")
    n = len(ends)
    lines = BoundarySet(ends) if n else None
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, lines.select(low - 1) if low else 0, lines.select(high - 1) if high else 0


@F.pandas_udf(T.StructType().add("n", T.LongType()).add("first_cut", T.IntegerType())
              .add("second_cut", T.IntegerType()))
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_text(*row) for row in zip(texts, first, second)],
                        columns=["n", "first_cut", "second_cut"])


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = SEED) -> DataFrame:
    """``docs`` with ``output``, the text rearranged for infilling, for every row.

    Also adds ``n`` (lines), ``form``, and the code points of prefix and middle.
    ``percent`` of the documents are rearranged, the others are ``plain``; of the
    former ``suffix_first_percent`` take the form ``spm`` (suffix, prefix, middle)
    and the rest ``psm``. The id and ``seed`` alone decide on form and cuts, so
    rows that repeat an id with the same text give the same example; rows without
    an id share one draw. Empty and null texts, and those that already hold one
    of the signs, are ``plain``; for a null text the output is empty. Columns of
    ``docs`` named like a result are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    form = (F.when((text == "") | text.rlike(SIGNS) | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = docs.drop(*RESULT).withColumns({"_cut": _cuts("text", draws[0], draws[1]), "form": form})
    a, b = F.col("_cut.first_cut"), F.col("_cut.second_cut")
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), a))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, a + 1, b - a))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, b + 1))
    moved = F.col("form") != "plain"
    return cut.withColumns({
        "n": F.col("_cut.n"),
        "prefix_chars": F.when(moved, a.cast("long")), "middle_chars": F.when(moved, (b - a).cast("long")),
        "output": F.when(~moved, text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)),
    }).select(*[c for c in cut.columns if c not in ("_cut", "form")], *RESULT)


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, SIGNS)  # nothing stands before the first sign
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
