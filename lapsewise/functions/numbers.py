"""Text-to-number parsing for hand-exported and uploaded files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.dates import strip_space

# Integer text: optional sign, digits, optional trailing ".0" (a float export).
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0)?$"
# Decimal text: optional sign, digits, optional fraction after "." or ",".
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+([.,][0-9]+)?$"
# A customer key: digits only.
KEY_TEXT_PATTERN = r"^[0-9]+$"


def _text(col: Column | str) -> Column:
    return strip_space(F.col(col) if isinstance(col, str) else col)


def parse_integer_text(col: Column | str, to: str = "bigint") -> Column:
    """Integer from text such as ``12``, ``-3`` or ``1984.0``; null otherwise."""
    t = _text(col)
    digits = F.regexp_replace(t, r"\.0$", "")
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), digits.try_cast(to))


def parse_decimal_text(col: Column | str) -> Column:
    """Decimal from text with ``.`` or ``,`` as separator; null for ``NaN`` or junk."""
    t = _text(col)
    return F.when(
        t.rlike(DECIMAL_TEXT_PATTERN), F.translate(t, ",", ".").try_cast("double")
    )


def parse_key_text(col: Column | str) -> Column:
    """Customer key from digits-only text; null for anything else."""
    t = _text(col)
    return F.when(t.rlike(KEY_TEXT_PATTERN), t.try_cast("bigint"))


def canonical_channel(col: Column | str) -> Column:
    """Acquisition channel as text: trimmed, ``7.0`` written ``7``, empty as null."""
    t = _text(col)
    t = F.regexp_replace(t, r"^([0-9]+)\.0$", "$1")
    return F.when(t != "", t)
