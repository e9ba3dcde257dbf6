"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lapsewise.sources.activity import RAW_ACTIVITY_SCHEMA

# Made-up activity rows for the tests: boundary cases for cutoff 2019-06-27
# and as-of date 2019-09-25. Customer 1 is
# out of date order and has a row on the cutoff day; customer 2 has one row
# exactly 90 days before the latest day; customer 3 has two same-day rows 91
# days before it with conflicting categories and returns after the cutoff;
# customer 4 appears only after the cutoff; customer 5 has nulls.
BOUNDARY_ROWS = [
    (1, 1, "2019-01-01", "2018-01-01", 1980, "M", "11", "ext_1", 1, 10.0, 0, 1.0),
    (2, 1, "2019-01-11", "2018-01-01", 1980, "M", "11", "ext_1", 2, 20.0, 1, -2.0),
    (3, 1, "2019-06-26", "2018-01-01", 1980, "M", "11", "ext_1", 5, 50.0, 2, 4.0),
    (4, 1, "2019-01-13", "2018-01-01", 1980, "M", "11", "ext_1", 3, 30.0, 0, 0.0),
    (5, 1, "2019-01-17", "2018-01-01", 1980, "M", "11", "ext_1", 4, 40.0, 2, 2.0),
    (6, 1, "2019-06-27", "2018-01-01", 1980, "M", "11", "ext_1", 9, 90.0, 9, 9.0),
    (7, 2, "2019-03-28", "2019-03-01", 1995, "F", "13", "ext_2", 7, 5.0, 1, 3.0),
    (8, 3, "2019-03-27", "2017-06-15", 1970, "M", "9", "ext_1", 2, 8.0, 0, -1.0),
    (9, 3, "2019-03-27", "2016-06-15", 1970, "M", "26", "ext_3", 6, 12.0, 2, 1.0),
    (10, 3, "2019-08-01", "2017-06-15", 1970, "M", "26", "ext_3", 1, 4.0, 0, 0.0),
    (11, 4, "2019-07-15", "2019-07-15", 2000, "F", "11", "ext_2", 1, 2.0, 1, 2.0),
    (12, 5, "2019-02-01", "2018-12-31", None, "M", "11", "ext_1", 1, None, 0, 5.0),
    (13, 5, "2019-02-08", "2018-12-31", None, "M", "11", "ext_1", 3, 6.0, 3, -5.0),
]
BOUNDARY_CUTOFF = "2019-06-27"
BOUNDARY_AS_OF = "2019-09-25"


def boundary_raw(spark: SparkSession, copies: int = 1):
    """The boundary rows as a raw activity table; ``copies`` re-delivers every row."""
    ts = dt.datetime(2019, 10, 1, 12, 0, 0)
    rows = [r + (ts,) for r in BOUNDARY_ROWS for _ in range(copies)]
    return spark.createDataFrame(rows, RAW_ACTIVITY_SCHEMA)
