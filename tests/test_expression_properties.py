"""Randomised checks of the exact expressions against Python's decimal and
datetime arithmetic.  Each example is a whole list evaluated in one Spark job."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(bool)),
                 min_size=1, max_size=200)
# exact halves of 0.01: a / b = (2k + 1) / 200
ties = st.lists(st.tuples(st.integers(-10**4, 10**4), st.integers(1, 10**3), st.booleans()),
                min_size=1, max_size=50).map(
    lambda xs: [((2 * k + 1) * m * (-1 if neg else 1), 200 * m) for k, m, neg in xs])


def _rounded(a, b, mode):
    return float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=mode))


@SETTINGS
@given(rows=st.one_of(pairs, ties))
def test_ratio_rounding_matches_decimal(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", X.round_ratio_half_up(F.col("a"), F.col("b")).alias("up"),
                    X.round_ratio_half_even(F.col("a"), F.col("b")).alias("even")).collect()
    for r in got:
        assert r.up == _rounded(r.a, r.b, ROUND_HALF_UP)
        assert r.even == _rounded(r.a, r.b, ROUND_HALF_EVEN)


instants = st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2090, 12, 31))


@SETTINGS
@given(rows=st.lists(st.tuples(instants, instants), min_size=1, max_size=200))
def test_elapsed_days_and_micros_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select("a", "b", X.elapsed_days("b", "a").alias("d"),
                    X.interval_micros("b", "a").alias("us")).collect()
    for r in got:
        us = (r.b - r.a) // dt.timedelta(microseconds=1)
        whole = abs(us) // 86_400_000_000
        assert r.d == (whole if us >= 0 else -whole)
        assert r.us == us
