"""Quality rules, licences, token counts and sharding against plain recounts."""

import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lapsewise.llm import licenses, quality, sharding, tokens

# Made up for the tests: blank, null, repeated, very long and oddly spaced texts.
ODD_TEXTS = [
    None, "", " \n\t ", "one two", "a b c d e " * 40, "x" * 50_000,
    "Straße ÉCOLE été ǅ Σίσυφος ς <|endoftext|> don't it's",
    "line one here\nline one here\n\nlast line", "### $$$ *** &&& words with signs % | < >",
    "MIT License\nGNU General\nPublic License, Apache-License; the MIT license",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause\n",
]


def _table(spark, texts=ODD_TEXTS):
    rows = [(i, t, "host-a" if i % 3 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


def test_quality_measures_equal_a_recount(spark):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    judged = {r["doc_id"]: r for r in quality.judge(_table(spark)).collect()}
    assert len(judged) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        w = word.findall(text or "")
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1
                    for j in range(5)}
        lines = [x for x in (text or "").split("\n") if word.search(x)]
        got = judged[i]
        assert [got[m] for m in quality.MEASURES] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)]
        assert got["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_bad_hosts_lose_only_documents_that_break_a_rule(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    noisy = " ".join(f"word{i} ###" for i in range(30))
    rows = [(i, noisy, "bad") for i in range(40)] + [(100, clean, "bad"), (101, noisy, "good")]
    rows += [(200 + i, clean, "good") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == {100, 101, *range(200, 240)}
    assert quality.keep_good(docs).columns == docs.columns


def test_ordinary_hosts_lose_what_goes_far_beyond_the_soft_rules(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = quality.judge(docs).join(labels, "doc_id", "left").collect()
    assert max(r["host_rate"] for r in rows) < 0.5
    soft = [r for r in rows if r["soft_failed"] and not r["base_failed"]]
    assert sum(not r["kept"] for r in soft) > 0.8 * len(soft) > 0
    assert all(r["kept"] for r in rows if r["quality"] == 1 and not r["base_failed"])


def test_the_limits_tighten_with_the_failures_of_a_host(spark):
    text = {n: " ".join(f"word{i}" + n * "#" for i in range(30)) for n in (0, 1, 3)}
    rows = [(f"{host} with {n}", text[n], host) for host in ("good", "fair") for n in text]
    rows += [(None, text[3 if i < failing else 0], host)
             for host, failing in (("good", 0), ("fair", 30)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(docs).where("doc_id IS NOT NULL").collect()}
    assert kept == {"good with 0", "good with 1", "fair with 0"}


def test_empty_tables_give_empty_results(spark):
    none = _table(spark).limit(0)
    assert quality.judge(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert sharding.assign_shards(none, ["a", "b"]).count() == 0


def test_license_places_and_labels(spark):
    found = {r["doc_id"]: r for r in licenses.scan_licenses(_table(spark)).collect()}
    names = found[9]
    assert (names["n_words"], names["n_base"]) == (11, 4)
    assert (names["first_word"], names["last_word"]) == (0, 9)
    assert names["base_labels"] == names["labels"] == "apache,gpl,mit"
    assert found[10]["labels"] == "bsd,gpl,mit"
    assert found[0]["score"] == 0 and found[0]["first_word"] is None


@pytest.mark.parametrize("text, labels, freedom", [
    ("MIT", {"mit"}, 1.0),
    ("MIT AND GPL-3.0-or-later", {"mit", "gpl"}, 0.3),
    ("GPL-3.0 OR MIT AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.3),
    ("(GPL-3.0 OR MIT) AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.2),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.65),
    ("MIT and the rest is prose", {"mit"}, 1.0),
    ("(MIT", {"mit"}, 1.0),
])
def test_license_expressions(text, labels, freedom):
    found = licenses.parse_expression(text)
    assert found[0] == labels and found[1] == pytest.approx(freedom)


def test_unreadable_expressions_hold_nothing():
    assert licenses.parse_expression("") is None
    assert licenses.parse_expression("AND OR )(") is None


def test_token_counts_equal_whole_text_tokenization(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for row in tokens.count_tokens(_table(spark), path).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), n)
        assert row["over_limit"] == (n > 2048)


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    before = sharding.lookup_table(names, 1009)
    share = Counter(before)
    assert max(share.values()) - min(share.values()) <= 1
    after = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(before, after) if b < 9 and a < 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(300).selectExpr("cast(null as long) AS doc_id", "id AS other")
    placed = sharding.assign_shards(rows, [f"s{i}" for i in range(4)])
    assert placed.count() == 300 and placed.select("shard").distinct().count() == 4
