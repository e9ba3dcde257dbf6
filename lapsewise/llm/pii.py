"""Personal data in texts: pattern matches and a semi-Markov model.

E-mail addresses, IP addresses, card numbers and phone numbers have a form that
patterns and checks decide. Secrets, identity numbers, dates of birth and bank
accounts do not: what a number is depends on the whole span and on the words
before it. For these a semi-Markov conditional random field scores segments of
one to ``MAX_SEGMENT`` words by features of the whole segment, and dynamic
programming picks the best division of a passage into entities and other words,
boundaries and types at once. It runs only where a text has digits that no
pattern explains.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("secret", "identity", "birth_date", "account")
KINDS = BASE_KINDS + MODEL_KINDS

Span = tuple[int, int, str]

# -- Patterns ------------------------------------------------------------------

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Addresses by their ``@`` signs, so that long words without one cost nothing."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Pattern matches as (start, end, kind), by start and then kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), "phone"))
    return _sorted(spans)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# -- Segment model ---------------------------------------------------------------

MAX_SEGMENT = 9  # an account number of 34 characters in groups of four
CONTEXT = 4  # words before a segment that may announce it

# Words that announce a kind of entity.
CUES = {
    "token": "secret", "key": "secret", "password": "secret", "secret": "secret",
    "passwd": "secret", "apikey": "secret", "credential": "secret",
    "ssn": "identity", "passport": "identity", "licence": "identity", "identity": "identity",
    "born": "birth_date", "birth": "birth_date", "dob": "birth_date", "birthday": "birth_date",
    "iban": "account", "account": "account", "bank": "account",
}
_TRIM = string.punctuation.replace("+", "")
_FORMS = [  # the first that fits the whole segment is its form
    ("iban", re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")),
    ("date", re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
                        r"|[0-9]{1,2} [A-Z][a-z]{2,8} [0-9]{4}")),
    ("identity", re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?")),
    ("hex", re.compile(r"(?=.*[0-9])(?:[0-9a-f]{24,}|[0-9A-F]{24,})")),
    ("code", re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=!#$%*-]{8,}")),
    ("digits", re.compile(r"[0-9][0-9 .,-]*")),
]


def _features(text: str, words: list[tuple[int, int]], i: int, j: int) -> tuple[str, ...]:
    """Features of the segment of words ``i`` to ``j`` - 1, seen as a whole."""
    span = text[words[i][0]:words[j - 1][1]].strip(_TRIM + " ")
    form = next((name for name, fits in _FORMS if fits.fullmatch(span)), "other")
    cue = "none"
    for a, b in words[max(0, i - CONTEXT):i]:
        cue = CUES.get(text[a:b].strip(_TRIM).lower(), cue)
    return (f"form={form}", f"cue={cue}", f"{form}&{cue}", f"words={j - i}", "any")


def _segments(text: str, words: list[tuple[int, int]]) -> list[list[tuple[int, tuple]]]:
    """For each end, the (start, features) of the segments that end there."""
    return [[(i, _features(text, words, i, j)) for i in range(max(0, j - MAX_SEGMENT), j)]
            for j in range(1, len(words) + 1)]


def _score(weights: dict, kind: str, features: tuple) -> float:
    return sum(weights.get((kind, f), 0.0) for f in features)


def best_segments(text: str, words: list[tuple[int, int]], weights: dict
                  ) -> list[tuple[int, int, str]]:
    """The division of ``words`` with the highest score, as (first, end, kind) of its entities.

    A word outside entities scores zero.
    """
    best: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
    for j, ending in enumerate(_segments(text, words), 1):
        options = [(best[j - 1][0], j - 1, None)]
        for i, features in ending:
            options += [(best[i][0] + _score(weights, k, features), i, k) for k in MODEL_KINDS]
        best.append(max(options, key=lambda o: o[0]))
    found, j = [], len(words)
    while j:
        _, i, kind = best[j]
        if kind:
            found.append((i, j, kind))
        j = i
    return found[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def fit(examples: list[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.5,
        decay: float = 1e-3) -> dict:
    """Weights that maximise the likelihood of the marked segments, by gradient steps.

    The expected features come from sums over all divisions, forwards and
    backwards. ``examples`` are texts with the word ranges of their entities.
    """
    weights: dict = {}
    prepared = []
    for text, entities in examples:
        words = [m.span() for m in re.finditer(r"\S+", text)]
        prepared.append((_segments(text, words), {(i, j): k for i, j, k in entities}))
    for turn in range(rounds):
        for segments, gold in prepared:
            n = len(segments)
            forward, backward = [0.0], [0.0] * (n + 1)
            scored = [[(i, f, k, _score(weights, k, f)) for i, f in ending for k in MODEL_KINDS]
                      for ending in segments]
            for j in range(1, n + 1):
                forward.append(_log_sum([forward[j - 1]]
                                        + [forward[i] + s for i, _, _, s in scored[j - 1]]))
            into: list[list[float]] = [[] for _ in range(n + 1)]
            for j in range(n, 0, -1):
                backward[j] = _log_sum(into[j]) if into[j] else 0.0
                into[j - 1].append(backward[j])
                for i, _, _, s in scored[j - 1]:
                    into[i].append(backward[j] + s)
            change: Counter = Counter()
            for j in range(1, n + 1):
                for i, features, kind, s in scored[j - 1]:
                    p = math.exp(forward[i] + s + backward[j] - forward[n])
                    miss = (gold.get((i, j)) == kind) - p
                    if abs(miss) > 1e-4:
                        for f in features:
                            change[kind, f] += miss
            for key, miss in change.items():
                weights[key] = weights.get(key, 0.0) * (1 - decay) + rate / (1 + turn) ** 0.5 * miss
    return weights


def made_up_examples(n: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Short passages with invented entities and look-alikes, to train the model on."""
    r = random.Random(seed)
    digits = lambda k: "".join(r.choices(string.digits, k=k))
    letters = lambda k: "".join(r.choices(string.ascii_lowercase, k=k))
    code = lambda k: "".join(r.choices(string.ascii_letters + string.digits, k=k - 2)) + "a7"
    month = lambda: r.choice("January March May June August October December".split())
    date = lambda: r.choice([f"{r.randint(1940, 2010)}-0{r.randint(1, 9)}-{r.randint(10, 28)}",
                             f"{r.randint(1, 28)}.{r.randint(1, 12)}.{r.randint(1940, 2010)}",
                             f"{r.randint(1, 28)} {month()} {r.randint(1940, 2010)}"])
    hexes = lambda: hashlib.sha256(digits(9).encode()).hexdigest()[:r.choice((32, 40, 64))]

    def iban() -> str:
        number = r.choice(("DE", "FR", "IT", "PL", "MT")) + digits(r.randint(16, 32))
        return " ".join(number[k:k + 4] for k in range(0, len(number), 4))

    filler = lambda: " ".join(letters(r.randint(1, 9)) for _ in range(r.randint(1, 4)))
    entities = [
        (("token =", "api key:", "secret =", "key", "credential"), hexes, "secret"),
        (("password:", "password is", "passwd =", "token"), lambda: code(r.randint(10, 24)),
         "secret"),
        (("ssn", "ssn:", "identity number"), lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
         "identity"),
        (("passport", "passport no", "licence number"), lambda: "C" + digits(8), "identity"),
        (("born", "born on", "date of birth:", "dob"), date, "birth_date"),
        (("iban", "bank account", "account:", ""), iban, "account"),
    ]
    others = [date, lambda: digits(r.randint(1, 9)), lambda: f"version {digits(1)}.{digits(1)}",
              lambda: f"{digits(2)},{digits(3)} of {digits(3)}", hexes, lambda: code(9),
              lambda: f"key {digits(2)}", lambda: f"born in {digits(4)}",
              lambda: f"account {digits(3)}", lambda: f"{month()} {digits(2)}", filler]
    examples = []
    for _ in range(n):
        words, marked = filler().split(), []
        if r.random() < 0.6:
            cue, make, kind = r.choice(entities)
            words += r.choice(cue).split()
            value = make().split()
            marked.append((len(words), len(words) + len(value), kind))
            value[0], value[-1] = (q := r.choice(['"', "", ""])) + value[0], value[-1] + q
            words += value
        else:
            words += r.choice(others)().split()
        examples.append((" ".join(words + filler().split()), marked))
    return examples


@cache
def trained_weights() -> dict:
    """The model, trained on made-up passages; the same in every run."""
    return fit(made_up_examples(400, seed=1))


_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DIGIT = re.compile(r"[0-9]")


def model_spans(text: str, taken: list[Span], weights: dict) -> list[Span]:
    """Entities that the model finds outside the spans ``taken``."""
    spans: list[Span] = []
    free, at = [], 0
    for start, end, _ in sorted(taken):
        if start > at:
            free.append((at, start))
        at = max(at, end)
    free.append((at, len(text)))
    for low, high in free:
        if not _DIGIT.search(text, low, high):
            continue
        words = [m.span() for m in _WORD.finditer(text, low, high)]
        # Passages: words with a digit and those around them.
        near, until = [], 0
        for k, (a, b) in enumerate(words):
            if _DIGIT.search(text, a, b):
                if near and k - CONTEXT <= until:
                    near[-1][1] = k + 2
                else:
                    near.append([max(0, k - CONTEXT), k + 2])
                until = k + 2
        for first, end in near:
            passage = words[first:end]
            for i, j, kind in best_segments(text, passage, weights):
                a, b = passage[i][0], passage[j - 1][1]
                core = text[a:b].strip(_TRIM)
                if core:
                    a += text[a:b].index(core)
                    spans.append((a, a + len(core), kind))
    return spans


def find_spans(text: str | None, weights: dict) -> list[Span]:
    """All spans of a text: the pattern matches, and what the model adds between them."""
    if not text:
        return []
    base = base_spans(text)
    return _sorted(base + model_spans(text, base, weights))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


RESULT = ", ".join([*(f"n_{k} long" for k in KINDS), "base_spans string", "spans string"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the number of spans of each kind and the spans themselves.

    Spans are written ``kind:start:end`` in code points, end exclusive, by start
    and then kind, joined by commas; ``base_spans`` has those of the patterns
    alone. Null texts count as empty, repeated rows give a result each, and an
    empty table gives none.
    """
    weights = trained_weights()

    @F.pandas_udf(RESULT)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text, weights)
            n = Counter(s[2] for s in spans)
            rows.append((*(n[k] for k in KINDS),
                         _joined([s for s in spans if s[2] in BASE_KINDS]), _joined(spans)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return docs.select("doc_id", find("text").alias("_found")).select("doc_id", "_found.*")


def redact_text(text: str | None, weights: dict) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in find_spans(text, weights):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; ``n_chars``, where there is one, follows.

    Null texts stay null.
    """
    weights = trained_weights()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact_text(t, weights))

    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
