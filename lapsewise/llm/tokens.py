"""Token counts of documents without tokenizing them one by one."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewise.llm.text import DOCUMENT_MARK, document_words, sum_over_words
from lapsewise.session import materialize

MAX_TOKENS = 2048


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    ``tokenizer_path`` is a tokenizer file (JSON) that never joins text across
    white space, so a document has as many tokens as its words have. Each
    distinct word of the corpus is tokenized once; documents only look up and
    add the counts, and no token ids are kept. The file is read here and sent
    to the tasks, so executors need no copy.

    Null texts count as empty (0 bytes, 0 tokens). Rows that repeat a
    ``doc_id`` with a text of equal size are counted together.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def pieces(words: pd.Series) -> pd.Series:
        encoded = _tokenizer(definition).encode_batch_fast(
            ["" if w == DOCUMENT_MARK else w for w in words], add_special_tokens=False)
        return pd.Series([len(x) for x in encoded], dtype="int64")

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                        .cast("long").alias("n_bytes"))
    tokens = document_words(sized, "n_bytes")
    counts = materialize(tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word_counts")
    table = materialize(counts.withColumn("n_tokens", pieces("word")), "word_pieces")
    return (sum_over_words(tokens, table, ["n_tokens"], ["doc_id", "n_bytes"])
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
