"""Typed literals that keep comparisons on bare columns, so that range
filters on timestamps reach the Parquet scan as pushed filters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal.  Strings may be a date or a date-time."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")
