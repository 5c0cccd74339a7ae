"""Reports over small made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import commerce as C
from ledgerlens.operators import diagnostics as D

at = dt.datetime.fromisoformat
EVENTS = ("event_id long, user_id long, event_time timestamp_ntz, ingested_at timestamp_ntz, event_type string, "
          "platform string, traffic_source string, element string, gateway string, error_code string")


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in df.collect()}


@pytest.fixture(scope="module")
def events(spark):
    day, late = "2025-03-03", at("2025-03-03 12:00:00")
    made = [  # Monday 3 March; event 1 arrives twice, event 7 belongs to nobody
        (1, 5, "10:00:00", "impression", "web", "paid", "buy_button", None, None), (1, 5, "10:00:00", "impression", "web", "paid", "buy_button", None, None),
        (2, 5, "10:01:00", "click", "ios", "email", "buy_button", None, None), (3, 5, "10:02:00", "payment_start", "web", "paid", None, "g1", None),
        (4, 5, "10:03:00", "error", "web", "paid", None, "g1", "e1"), (5, 5, "10:04:00", "purchase", "web", "paid", None, "g1", None),
        (6, 6, "11:00:00", "error", "web", "paid", None, "g2", "e2"), (7, None, "11:00:00", "impression", "web", "paid", "promo_banner", None, None)]
    return spark.createDataFrame([(i, u, at(f"{day} {t}"), late if n == 1 else at(f"{day} {t}"), *rest)
                                  for n, (i, u, t, *rest) in enumerate(made)], EVENTS)


def test_event_reports(events):
    day, monday = dt.date(2025, 3, 3), dt.date(2025, 3, 3)
    assert rows(D.click_through_rate(events), "event_date", "element") == {(day, "buy_button"): (1, 1, 1.0), (day, "promo_banner"): (1, 0, 0.0)}
    assert rows(D.error_rate(events), "event_date", "gateway") == {(day, "g1"): (1, 1, 1.0), (day, "g2"): (0, 1, None)}
    assert rows(D.gateway_error_codes(events), "week_start", "gateway", "error_code") == {
        (monday, "g1", "e1"): (1, 0.5), (monday, "g2", "e2"): (1, 0.5)}
    assert rows(D.late_events_report(events), "event_date") == {(day,): (8, 1, 1, 7200.0)}
    visits = D.daily_visits(events)
    assert rows(visits, "user_id", "visit_date") == {(5, day): ("web", "paid", 5, True), (6, day): ("web", "paid", 1, False)}
    assert rows(D.weekday_seasonality(visits), "weekday") == {(1,): (2, 1, 0.5, 1.0)}
    assert rows(D.daily_conversion(visits), "visit_date", "platform") == {(day, "web"): (2, 1, 0.5)}
    change = rows(D.conversion_change(visits, split="2025-03-03"), "platform")
    assert change == {("web",): (0, 0, None, 2, 1, 0.5, None, None)}


def test_periods_around_a_split_keep_whole_days(spark, events, workdir):
    assert D.in_periods(events, "2025-03-04", 1).count() == events.count()
    assert D.in_periods(events, "2025-03-05", 1).count() == D.in_periods(events, "2025-03-02", 1).count() == 0
    events.write.parquet(f"{workdir}/events")
    plan = D.daily_visits(D.in_periods(spark.read.parquet(f"{workdir}/events")))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan


def test_order_reports(spark):
    orders = spark.createDataFrame([
        (1, 1, at("2025-03-03 08:00:00"), Decimal("10.00"), "\tcompleted\n", "web", Decimal("2.00")),
        (1, 1, at("2025-03-03 08:00:00"), Decimal("10.00"), "\tcompleted\n", "web", Decimal("2.00")),
        (2, 1, at("2025-03-09 23:59:59"), Decimal("20.00"), " Completed ", "web", None), (3, 1, None, None, "failed", "web", None),
        (4, None, at("2025-03-10"), Decimal("5.00"), "completed", "ios", None), (5, 9, at("2025-03-10"), Decimal("7.00"), None, "ios", None)],
        "order_id long, user_id long, order_date timestamp_ntz, amount decimal(18,2), status string, platform string, delivery_cost decimal(10,2)")
    assert rows(C.user_order_summary(orders), "user_id") == {
        (1,): (3, 2, Decimal("30.00"), Decimal("30.00"), at("2025-03-03 08:00:00"), at("2025-03-09 23:59:59")),
        (9,): (1, 0, Decimal("7.00"), None, at("2025-03-10"), at("2025-03-10"))}
    assert [r.order_id for r in C.orphan_orders(orders, spark.createDataFrame([(1,)], "user_id long")).collect()] == [5]
    assert rows(D.weekly_price_delivery_trend(orders), "week_start", "platform") == {
        (dt.date(2025, 3, 3), "web"): (2, 1, 15.0, 2.0), (dt.date(2025, 3, 10), "ios"): (2, 1, 6.0, None)}
    ends = spark.createDataFrame([("P", at("2025-03-10"))], "promo_code string, ends_at timestamp_ntz")
    effect = D.promotion_end_effect(orders, ends).first().asDict()
    assert (effect["orders_before"], effect["orders_after"], effect["avg_amount_before"], effect["avg_amount_after"]) == (2, 2, 15.0, 6.0)


ORDERS = "order_id long, user_id long, order_date timestamp_ntz, amount decimal(18,2), status string"


def test_cohort_revenue_has_every_month(spark):
    users = spark.createDataFrame([(1, at("2024-11-30 10:00:00")), (2, at("2024-11-01")), (3, at("2025-01-05")), (4, None), (5, at("2025-03-01"))],
                                  "user_id long, registration_date timestamp_ntz")
    orders = spark.createDataFrame([
        (1, 1, at("2024-11-30"), Decimal("10.00"), "completed"), (1, 1, at("2024-11-30"), Decimal("10.00"), "completed"),
        (2, 2, at("2025-01-31"), Decimal("5.01"), " Completed"), (3, 1, at("2024-10-01"), Decimal("99.00"), "completed"),
        (4, 3, at("2025-01-06"), None, "completed"), (5, 9, at("2025-02-01"), Decimal("1.00"), "failed")], ORDERS)
    zero, ten, all_of_it = Decimal("0.00"), Decimal("10.00"), Decimal("15.01")
    assert rows(C.cohort_revenue(users, orders), "cohort_month", "month_n") == {
        ("2024-11", 0): (2, ten, ten, 5.0), ("2024-11", 1): (2, zero, ten, 5.0), ("2024-11", 2): (2, Decimal("5.01"), all_of_it, 7.505),
        ("2024-11", 3): (2, zero, all_of_it, 7.505), ("2025-01", 0): (1, zero, zero, 0.0), ("2025-01", 1): (1, zero, zero, 0.0)}
    assert C.cohort_revenue(users, orders.where("false")).count() == 0


def test_traffic_source_revenue_adds_up(spark):
    day = dt.date.fromisoformat
    visits = spark.createDataFrame([(1, day("2025-03-01"), "email"), (1, day("2025-03-30"), "paid"), (1, day("2025-03-31"), "email"),
                                    (1, day("2025-02-28"), "old"), (1, day("2025-04-01"), "late"), (2, day("2025-03-01"), "paid")],
                                   "user_id long, visit_date date, traffic_source string")
    orders = spark.createDataFrame([
        (1, 1, at("2025-03-31 09:00:00"), Decimal("30.00"), "completed"), (2, None, at("2025-03-31"), Decimal("4.00"), "completed"),
        (3, 2, at("2025-03-31"), Decimal("6.00"), "completed"), (4, 2, at("2025-03-31"), Decimal("6.00"), "failed"),
        (5, 2, None, Decimal("6.00"), "completed"), (6, 2, at("2025-05-01"), Decimal("7.00"), "completed")], ORDERS)
    assert rows(C.traffic_source_revenue(orders, visits), "month", "traffic_source") == {
        ("2025-03", "email"): (1, Decimal("30.00"), 20.0), ("2025-03", "paid"): (1, Decimal("6.00"), 16.0),
        ("2025-03", None): (1, Decimal("4.00"), 4.0), ("2025-05", None): (1, Decimal("7.00"), 7.0)}


def test_payment_error_recovery(spark):
    made = [(1, "s", "10:00:00", "add_to_cart", None, 5.0), (2, "s", "10:01:00", "add_to_cart", None, 7.0), (3, "s", "10:01:00", "add_to_cart", None, 8.0),
            (4, "s", "10:02:00", "error", "g1", None), (4, "s", "10:02:00", "error", "g1", None), (5, "s", "10:02:00", "purchase", "g1", 8.0),
            (6, "s", "10:03:00", "error", "g1", None), (7, "s", "10:03:00", "add_to_cart", None, 99.0),
            (8, "t", "10:00:00", "error", None, None), (9, "t", "10:00:01", "purchase", "g2", 3.0), (10, "u", "10:00:00", "error", "g1", None)]
    events = spark.createDataFrame([(i, s, at(f"2025-03-09 {t}"), kind, g, v) for i, s, t, kind, g, v in made],
                                   "event_id long, session_id string, event_time timestamp_ntz, event_type string, gateway string, value double")
    monday = dt.date(2025, 3, 3)
    assert rows(D.payment_error_recovery(events), "week_start", "gateway") == {(monday, "g1"): (2, 0, 0.0, 8.0), (monday, None): (1, 1, 1.0, 0.0)}


def test_checkout_step_delay(spark):
    made = [(1, "2025-03-09", "home_view", "10:00:00"), (1, "2025-03-09", "add_to_cart", "10:00:10.5"), (2, "2025-03-09", "home_view", "10:00:00"),
            (2, "2025-03-09", "add_to_cart", "10:00:20"), (2, "2025-03-09", "payment_start", "10:01:20"), (3, "2025-03-10", "home_view", "10:00:00"),
            (3, "2025-03-10", "add_to_cart", "10:00:03"), (3, "2025-04-07", "home_view", "10:00:00"), (3, "2025-04-07", "add_to_cart", "10:00:09")]
    events = spark.createDataFrame([(n, u, at(f"{day} {t}"), kind, "web") for n, (u, day, kind, t) in enumerate(made)],
                                   "event_id long, user_id long, event_time timestamp_ntz, event_type string, platform string")
    assert rows(D.checkout_step_delay(events), "platform", "step_no") == {
        ("web", 2): ("add_to_cart", 2, 15.25, 1, 3.0), ("web", 3): ("payment_start", 1, 60.0, 0, None)}
    assert D.checkout_step_delay(events.limit(0)).count() == 0


def test_acquisition_quality(spark):
    start = "2025-01-31 12:00:00"
    users = spark.createDataFrame([(1, at(start), "paid"), (1, at(start), "paid"), (2, at(start), "paid"), (3, at(start), "email"), (4, None, "paid")],
                                  "user_id long, registration_date timestamp_ntz, traffic_source string")
    events = spark.createDataFrame([(1, 1, at("2025-02-01 12:00:00")), (2, 1, at("2025-02-02")), (3, 2, at("2025-02-01 11:59:59")),
                                    (4, 2, at("2025-03-02 12:00:00")), (5, None, at("2025-02-02"))], "event_id long, user_id long, event_time timestamp_ntz")
    orders = spark.createDataFrame([
        (1, 1, at(start), Decimal("30.00"), " Completed"), (1, 1, at(start), Decimal("30.00"), " Completed"), (2, 1, at("2025-02-09"), None, "completed"),
        (3, 2, at("2025-03-02 11:59:59"), Decimal("1.00"), "completed"), (4, 2, at("2025-03-02 12:00:00"), Decimal("9.00"), "completed"),
        (5, 3, at("2025-02-02"), Decimal("9.00"), "failed"), (6, None, at("2025-02-02"), Decimal("9.00"), "completed")], ORDERS)
    assert rows(C.acquisition_quality(users, orders, events), "month", "traffic_source") == {
        ("2025-01", "paid"): (2, 1, 2, Decimal("31.00"), 15.5), ("2025-01", "email"): (1, 0, 0, Decimal("0.00"), 0.0)}
