"""Licence statements in documents: notice phrases and identifier tags.

An Aho-Corasick automaton finds all phrases in one pass over a text reduced to
its words, so line breaks, punctuation and comment signs do not hide a notice.
Where it meets an ``SPDX-License-Identifier`` tag, the expression behind it is
read by a shunting-yard parser that knows ``and``, ``or``, ``with`` and
brackets.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short names whose mention alone marks a licence.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, from the opening words of common licence texts.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "boost software license": "bsl",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How freely text under a licence may be reused, from 0 (not) to 1 (with a notice).
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "unlicense": 1.0,
    "cc0": 1.0, "cc-by": 1.0, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.4, "gpl": 0.3,
    "agpl": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.0
# An exception lets more be done than the bare licence: half of what is missing.
EXCEPTION_GAIN = 0.5

# Certainty of a statement by where it was found.
CERTAINTY = {"tag": 1.0, "base": 0.9, "notice": 0.8}

# Word bytes are digits, letters (lower-cased) and everything beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256))
_TAG_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRIORITY = {"or": 1, "and": 2, "with": 3}

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, freedom double")


def license_family(name: str) -> str | None:
    """Label of a licence identifier such as ``GPL-2.0-only``; None if it is none known."""
    name = name.lower().rstrip("+")
    known = [k for k in FREEDOM if name == k or name.startswith(k + "-")]
    return max(known, key=len) if known else None


def parse_expression(text: str) -> tuple[set[str], float] | None:
    """Labels named by the licence expression that ``text`` starts with, and its freedom.

    ``and`` binds to all terms (the least free counts), ``or`` leaves the choice
    (the freest counts), ``with`` adds an exception. Whatever follows the last
    complete term is prose and ignored. None where no expression starts.
    """
    tokens = _TOKEN.findall(text)
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        op, right, left = operators.pop(), values.pop(), values.pop()
        values.append(left + (1 - left) * EXCEPTION_GAIN if op == "with"
                      else min(left, right) if op == "and" else max(left, right))

    term = True  # whether a term is due, else an operator
    for i, token in enumerate(tokens):
        word = token.lower()
        if term and token == "(":
            operators.append("(")
        elif term and word not in _PRIORITY and token != ")":
            exception = operators[-1:] == ["with"]
            family = license_family(token)
            if family is None and not exception and values and "(" not in operators:
                break  # the operator before it belonged to the prose
            if not exception:
                labels.add(family or "other")
            values.append(FREEDOM.get(family, UNKNOWN_FREEDOM))
            term = False
        elif not term and word in _PRIORITY:
            while operators and _PRIORITY.get(operators[-1], 0) >= _PRIORITY[word]:
                apply()
            operators.append(word)
            term = True
        elif not term and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if term and operators and operators[-1] != "(":
        operators.pop()  # an operator without its second term
    while operators:
        if operators[-1] == "(" or len(values) < 2:
            operators.pop()
        else:
            apply()
    return (labels, values[0]) if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    phrases: dict[str, list[tuple[str, str]]] = {TAG: [("tag", "")]}
    for kind, table in (("base", BASE_PHRASES), ("notice", NOTICE_PHRASES)):
        for phrase, label in table.items():
            phrases.setdefault(phrase, []).append((kind, label))
    for phrase, meanings in phrases.items():
        found.add_word(f" {phrase} ", (phrase.count(" ") + 1, meanings))
    found.make_automaton()
    return found


def scan_text(text: str | None) -> tuple:
    """The ``RESULT`` fields of one text; null and blank texts hold no statement."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places: list[int] = []
    base: set[str] = set()
    notices: dict[int, str] = {}  # by first word; of several the longest, which ends last
    certainty = 0.0
    at = before = 0
    tagged = False
    for end, (length, meanings) in _automaton().iter(line):
        before += line.count(" ", at, end)  # words that ended before this space
        at = end
        for kind, label in meanings:
            if kind == "tag":
                tagged = True
                continue
            certainty = max(certainty, CERTAINTY[kind])
            if kind == "base":
                places.append(before - length)
                base.add(label)
            else:
                notices[before - length] = label
    labels = base.union(notices.values())
    freedom = [FREEDOM[x] for x in labels]
    if tagged:
        for tag in _TAG_LINE.finditer(text):
            if parsed := parse_expression(tag[1]):
                labels |= parsed[0]
                freedom.append(parsed[1])
                certainty = CERTAINTY["tag"]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), certainty,
            min(freedom, default=None))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the licence statements of its text.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where the
    short licence names stand; ``labels`` also holds what notices and tags name;
    ``score`` is the certainty of the surest statement (0 without any) and
    ``freedom`` how freely the text may be reused if all statements hold (null
    without any). Texts are scanned whole; null texts count as empty.
    """
    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in RESULT.split(", ")]
        found = pd.DataFrame([scan_text(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64", "freedom": "float64"})

    return docs.select("doc_id", scan("text").alias("_found")).select("doc_id", "_found.*")
