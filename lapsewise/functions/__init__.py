"""Column expressions shared by the operators: parsing, hashing, scoring maths."""

from lapsewise.functions.dates import parse_day, strip_space, utc_day
from lapsewise.functions.hashing import unit_hash, hash_u32
from lapsewise.functions.numbers import (
    canonical_channel,
    parse_decimal_text,
    parse_integer_text,
    parse_key_text,
)

__all__ = [
    "parse_day",
    "strip_space",
    "utc_day",
    "unit_hash",
    "hash_u32",
    "canonical_channel",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_key_text",
]
