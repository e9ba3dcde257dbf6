"""Date parsing for exported activity files.

Exports carry days as text, mostly ``YYYY-MM-DD`` and sometimes day-first
``DD/MM/YYYY``. Anything else (``N/A``, empty text, impossible days such as
``2023-02-30`` or ``0000-00-00``) is treated as missing rather than failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted day layouts, as anchored patterns over the trimmed text.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Characters removed from both ends of text fields before parsing.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_day(col: Column | str) -> Column:
    """Parse an exported day into a ``date``; null unless it names a real day.

    The layout is checked with an anchored pattern first, so partial matches
    such as ``2023-1-5`` or ``2023-01-05T00`` stay null; days that do not exist
    are rejected then. Year 0 is not a calendar year. The common layout is cast,
    which takes far less time than a parser with a pattern.
    """
    text = strip_space(col)
    iso = F.when(
        text.rlike(ISO_DAY_PATTERN) & ~text.startswith("0000"),
        text.try_cast("date"),
    )
    day_first = F.when(
        text.rlike(DAY_FIRST_PATTERN) & ~text.endswith("/0000"),
        F.try_to_date(text, "dd/MM/yyyy"),
    )
    return F.coalesce(iso, day_first)


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
