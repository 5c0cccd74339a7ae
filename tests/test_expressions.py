import datetime as dt
import math
from statistics import NormalDist

import duckdb
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X


def test_half_up_and_half_even_percentages(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 5), (5, 5), (1, 8), (3, 8)], "a long, b long")
    rows = df.select(X.percent_half_up(F.col("a"), F.col("b")).alias("up"),
                     X.percent_half_even(F.col("a"), F.col("b")).alias("even")).collect()
    assert [(r.up, r.even) for r in rows] == [
        (3.13, 3.12), (33.33, 33.33), (66.67, 66.67), (0.0, 0.0), (100.0, 100.0), (12.5, 12.5), (37.5, 37.5)]


def test_ratio_rounding_signs_and_zero(spark):
    df = spark.createDataFrame([(-1, 8), (1, -8), (-3, 200), (5, 0), (None, 3)], "a long, b long")
    rows = df.select(X.round_ratio_half_up(F.col("a"), F.col("b")).alias("r")).collect()
    # -1/8 = -0.125 rounds away from zero to -0.13; -3/200 = -0.015 to -0.02
    assert [r.r for r in rows] == [-0.13, -0.13, -0.02, None, None]


def test_week_label_matches_duckdb_over_many_years(spark):
    days = spark.range(0, 365 * 12).select(F.date_add(F.lit("2018-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    ours = {r.d: r.w for r in days.select("d", X.monday_week_label(F.col("d").cast("timestamp_ntz")).alias("w")).collect()}
    con = duckdb.connect()
    ref = dict(con.execute("SELECT d::DATE, strftime(d, '%Y-%W') FROM range(DATE '2018-01-01', DATE '2018-01-01' + "
                           "INTERVAL 4380 DAY, INTERVAL 1 DAY) t(d)").fetchall())
    assert ours == ref


def test_elapsed_days_truncates_toward_zero(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), 0),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 21, 36), 1),
        (dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 2), 0),
        (dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 1, 12), -1),
        (dt.datetime(2024, 2, 28), dt.datetime(2024, 3, 30), 31),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(X.elapsed_days("b", "a").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


def test_interval_micros_is_exact(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 1), dt.datetime(2024, 3, 1, 5, 6, 7, 891011))],
                               "a timestamp_ntz, b timestamp_ntz")
    us = df.select(X.interval_micros("b", "a").alias("us")).first().us
    want = (dt.datetime(2024, 3, 1, 5, 6, 7, 891011) - dt.datetime(2024, 1, 1, 0, 0, 0, 1)) // dt.timedelta(microseconds=1)
    assert us == want


def test_normal_cdf_accuracy(spark):
    xs = [i / 10 for i in range(-90, 91)] + [-40.0, 40.0, 7.5, -7.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", X.normal_cdf(F.col("x")).alias("p")).collect()
    nd = NormalDist()
    assert max(abs(r.p - nd.cdf(r.x)) for r in got) < 1e-12
    assert df.select(X.normal_cdf(F.lit(None).cast("double")).alias("p")).first().p is None


def test_exact_mean_of_two_decimal_amounts(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),), (Decimal("1.01"),), (None,)], "a decimal(18,2)")
    m = df.agg(X.exact_mean("a").alias("m")).first().m
    assert math.isclose(m, 3.02 / 3, rel_tol=0, abs_tol=1e-15)


def test_ratio_rounding_is_exact_for_large_longs(spark):
    from decimal import ROUND_HALF_UP, Decimal
    big = 2**61 + 12345
    df = spark.createDataFrame([(big, 3), (big + 1, 7), (-(big // 100), 9)], "a long, b long")
    got = [r.r for r in df.select(X.round_ratio_half_up(F.col("a"), F.col("b"), scale=1).alias("r")).collect()]
    want = [float((Decimal(a) / Decimal(b)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            for a, b in [(big, 3), (big + 1, 7), (-(big // 100), 9)]]
    assert got == want
