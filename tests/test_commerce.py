"""Shop reports on small hand-made tables with known answers, and against
plain SQL over the exported tables."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import commerce as C
from ledgerlens.sources.tables import read_table

USERS = "user_id long, country string, registration_date timestamp_ntz"
ORDERS = "order_id long, user_id long, order_date timestamp_ntz, amount decimal(18,2), status string"
EVENTS = "event_id long, user_id long, event_time timestamp_ntz"


def T(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def users(spark):
    rows = [(1, "UA", T("2024-01-01 00:00:00")), (2, "UA", T("2024-01-15 23:00:00")),
            (3, "PL", T("2024-01-31 00:00:00")), (4, "PL", T("2023-12-31 23:59:59")),
            (5, None, T("2024-12-31 23:59:59")), (6, "DE", T("2025-01-01 00:00:00")),
            (2, "UA", T("2024-01-15 23:00:00"))]  # an exact repeated export row
    return spark.createDataFrame(rows, USERS)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, 1, "2024-12-23", "10.00", "completed"), (2, 1, "2024-12-24", "10.02", "failed"),
            (3, 1, "2024-12-30", "20.00", "failed"), (4, 1, "2024-12-31", None, "failed"),
            (5, 2, "2025-01-01", "0.00", "failed"), (6, 2, "2025-01-06", "30.00", None),
            (7, 2, "2025-01-07", "50.00", "Completed"), (8, 2, "2025-01-27", "30.00", "failed"),
            (9, 4, "2025-01-28", "30.00", "failed"), (10, 4, "2025-01-28", "30.00", "failed"),
            (11, 4, "2025-01-28", "30.00", "failed"), (11, 4, "2025-01-28", "30.00", "failed")]
    return spark.createDataFrame(
        [(o, u, T(d), Decimal(a) if a else None, s) for o, u, d, a, s in rows], ORDERS)


@pytest.fixture(scope="module")
def events(spark):
    rows = [(1, 1, "2024-01-02 00:00:00"), (2, 1, "2024-01-02 12:00:00"), (3, 1, "2024-01-08 00:00:00"),
            (4, 2, "2024-01-16 01:00:00"), (5, 2, "2024-01-23 22:00:00"), (6, 3, "2024-03-01 00:00:00"),
            (7, 99, "2024-01-02 00:00:00"), (8, None, "2024-01-02 00:00:00")]
    return spark.createDataFrame([(e, u, T(t)) for e, u, t in rows], EVENTS)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_top_countries(users):
    out = C.top_countries(users).orderBy("rank_no").collect()
    assert [(r.rank_no, r.country, r.user_cnt) for r in out] == [(1, "UA", 2), (2, "PL", 1), (3, None, 1)]


def test_monthly_conversion_joined_rows(users, orders):
    got = rows(C.monthly_conversion(users, orders), "month", "total_users", "total_buyers", "conversion_rate")
    assert got == sorted([("2023-12", 3, 1, 33.33), ("2024-01", 9, 2, 22.22), ("2024-12", 1, 0, 0.0),
                          ("2025-01", 1, 0, 0.0)], key=repr)


def test_monthly_conversion_per_user(users, orders):
    got = rows(C.monthly_conversion(users, orders, "users"), "month", "total_users", "total_buyers",
               "conversion_rate")
    assert got == sorted([("2023-12", 1, 1, 100.0), ("2024-01", 3, 2, 66.67), ("2024-12", 1, 0, 0.0),
                          ("2025-01", 1, 0, 0.0)], key=repr)


def test_never_completed_users(orders):
    assert rows(C.never_completed_users(orders), "user_id", "transaction_cnt") == [(2, 4)]


def test_cohort_retention(users, events):
    got = {r.cohort_month: (r.total_users, r.retention_day1, r.retention_day7, r.retention_day30)
           for r in C.cohort_retention(users, events).collect()}
    assert got["2024-01"] == (3, 33.33, 66.67, 33.33)
    assert got["2023-12"] == (1, 0.0, 0.0, 0.0)
    assert got["2024-12"] == (1, 0.0, 0.0, 0.0)
    assert got["2025-01"] == (1, 0.0, 0.0, 0.0)


def test_retention_curve_agrees_with_retention(users, events):
    curve = {(r.cohort_month, r.day_n): r.retention for r in C.cohort_retention_curve(users, events).collect()}
    assert len(curve) == 4 * 31
    for r in C.cohort_retention(users, events).collect():
        assert curve[(r.cohort_month, 1)] == r.retention_day1
        assert curve[(r.cohort_month, 7)] == r.retention_day7
        assert curve[(r.cohort_month, 30)] == r.retention_day30


def test_weekly_aov_growth(orders):
    got = [(r.week_num, r.AOV, r.prev_AOV, r.percent_change) for r in C.weekly_aov_growth(orders).collect()]
    assert got == [("2024-52", 10.01, None, None), ("2024-53", 20.0, 10.01, 99.8),
                   ("2025-00", 0.0, 20.0, -100.0), ("2025-01", 40.0, 0.0, None),
                   ("2025-04", 30.0, 40.0, -25.0)]


def test_results_do_not_depend_on_partitioning(users, orders, events):
    a = C.cohort_retention(users, events).collect()
    b = C.cohort_retention(users.repartition(5), events.repartition(3, "event_id")).collect()
    assert sorted(a) == sorted(b)
    a = C.weekly_aov_growth(orders).collect()
    b = C.weekly_aov_growth(orders.repartition(7)).collect()
    assert a == b


def test_retention_plan_has_no_expand_or_python(spark, users, events):
    plan = C.cohort_retention(users, events)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "Python" not in plan
    assert "CartesianProduct" not in plan


def test_approximate_counts_stay_close(sf001, spark):
    from ledgerlens.plans import reports as R
    exact = {r.month: r for r in R.monthly_conversion_per_user_report(spark, sf001).collect()}
    approx = {r.month: r for r in R.monthly_conversion_approx_report(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for col in ("total_users", "total_buyers"):
            tol = 2 if e[col] < 40 else 0.05 * e[col]
            assert abs(a[col] - e[col]) <= tol
    exact = {r.cohort_month: r for r in R.cohort_retention_report(spark, sf001).collect()}
    approx = {r.cohort_month: r for r in R.cohort_retention_approx_report(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for col in ("retention_day1", "retention_day7", "retention_day30"):
            tol = 0.5 if e[col] < 5 else 0.1 * e[col]
            assert abs(a[col] - e[col]) <= tol + 1e-9
            assert 0 <= a[col] <= 100


def test_repeat_purchase_rate_by_hand(spark):
    """Made-up users and orders: b's second order comes one second too late, c's both at once."""
    at = dt.datetime.fromisoformat
    users = spark.createDataFrame([("a", at("2024-01-05")), ("b", at("2024-01-06")), ("c", at("2024-01-07")), ("d", at("2024-02-01")),
                                   ("e", None), ("a", at("2024-01-05"))], "user_id string, registration_date timestamp_ntz")
    orders = spark.createDataFrame([
        (1, "a", at("2024-03-01 10:00:00")), (2, "a", at("2024-03-31 10:00:00")), (1, "a", at("2024-03-01 10:00:00")),
        (3, "b", at("2024-03-01 10:00:00")), (4, "b", at("2024-03-31 10:00:01")), (5, "c", at("2024-03-01")), (6, "c", at("2024-03-01")),
        (7, None, at("2024-03-01")), (8, "zz", at("2024-03-01")), (9, "e", None)], "order_id long, user_id string, order_date timestamp_ntz")
    got = {r.cohort_month: tuple(r)[1:] for r in C.repeat_purchase_rate(users, orders).collect()}
    assert got == {"2024-01": (3, 2, 66.67), "2024-02": (0, 0, None), None: (0, 0, None)}


def test_hot_user_is_split_in_retention(spark, sf001):
    """With small thresholds and no broadcast, the busiest user's join partition is split.
    Only rows of several tasks can be split, hence the repartitioning of the small table."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = C.cohort_retention(read_table(spark, sf001, "shop_users"), read_table(spark, sf001, "shop_events").repartition(8))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
