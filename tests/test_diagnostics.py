"""Funnels, mix decomposition and alerts against direct computations."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlens.operators import diagnostics as D
from ledgerlens.sources.tables import read_table


def _funnel_direct(rows):
    """Reach per step from (user, time, type) rows, one user-day at a time."""
    by_day = {}
    for user, t, typ, platform, eid in rows:
        by_day.setdefault((user, t.date()), []).append((t, eid, typ, platform))
    reach = [0, 0, 0, 0]
    for evs in by_day.values():
        evs.sort()
        prev = None
        for k, step in enumerate(D.FUNNEL_STEPS):
            cand = [e for e in evs if e[2] == step and (prev is None or e[0] > prev)]
            if not cand:
                break
            prev = min(c[0] for c in cand)
            reach[k] += 1
    return reach


def test_funnel_matches_direct(spark, sf001):
    ev = read_table(spark, sf001, "shop_events").where(F.col("user_id").isNotNull())
    rows = [(r.user_id, r.event_time, r.event_type, r.platform, r.event_id)
            for r in ev.select("user_id", "event_time", "event_type", "platform", "event_id").collect()]
    got = [r.reached for r in D.funnel(ev).orderBy("step_no").collect()]
    assert got == _funnel_direct(rows)
    assert got == sorted(got, reverse=True)


def test_funnel_by_platform_adds_up(spark, sf001):
    ev = read_table(spark, sf001, "shop_events")
    total = {r.step_no: r.reached for r in D.funnel(ev).collect()}
    per = {}
    for r in D.funnel_by_platform(ev).collect():
        per[r.step_no] = per.get(r.step_no, 0) + r.reached
    assert per == total


def test_strictly_later_steps(spark):
    T = dt.datetime
    rows = [(1, 1, T(2025, 1, 1, 10), "home_view", "web"), (2, 1, T(2025, 1, 1, 10), "add_to_cart", "web"),
            (3, 1, T(2025, 1, 1, 11), "add_to_cart", "web"), (4, 1, T(2025, 1, 1, 11), "payment_start", "web"),
            (5, 1, T(2025, 1, 1, 12), "purchase", "web"),
            (6, 2, T(2025, 1, 1, 9), "purchase", "ios"), (7, 2, T(2025, 1, 1, 10), "home_view", "ios")]
    ev = spark.createDataFrame(rows, "event_id long, user_id long, event_time timestamp_ntz, event_type string, "
                                     "platform string")
    assert [r.reached for r in D.funnel(ev).orderBy("step_no").collect()] == [2, 1, 0, 0]


def test_traffic_mix_parts_add_up(spark, sf001):
    visits = D.daily_visits(read_table(spark, sf001, "shop_events"))
    mix = D.traffic_mix_effect(visits).collect()
    allc = D.conversion_drop_investigation(visits).where("dimension = 'all'").first()
    total = sum(r.mix_effect + r.rate_effect for r in mix)
    assert math.isclose(total, allc.rate_after - allc.rate_before, abs_tol=1e-12)


def test_alerts_follow_the_rule(spark, sf001):
    visits = D.daily_visits(read_table(spark, sf001, "shop_events"))
    daily = {(r.platform, r.visit_date): r.rate for r in D.daily_conversion(visits).collect()}
    want = {(p, d) for (p, d), rate in daily.items()
            if (p, d - dt.timedelta(days=7)) in daily and daily[(p, d - dt.timedelta(days=7))] > 0
            and rate <= 0.85 * daily[(p, d - dt.timedelta(days=7))]}
    got = {(r.platform, r.visit_date) for r in D.conversion_drop_alerts(D.daily_conversion(visits)).collect()}
    assert got == want


def test_root_cause_ranks_harmful_moves_first(spark, sf001):
    from ledgerlens.plans.root_cause import root_cause_report
    rows = root_cause_report(spark, sf001).orderBy("rank_no").collect()
    assert [r.rank_no for r in rows] == list(range(1, len(rows) + 1))
    impacts = [r.impact for r in rows if r.impact is not None]
    assert impacts == sorted(impacts, reverse=True)
    assert {r.check for r in rows} >= {"conversion", "payment_errors", "funnel", "pricing", "traffic_mix"}


def test_root_cause_finds_the_source_that_fell(spark):
    """Made-up traffic: paid visits stop converting after the split; a tiny source loses its only buyer."""
    from ledgerlens.operators.root_cause import root_cause_report
    events, n = [], 0
    for day, after in (("2025-03-01", False), ("2025-03-20", True)):
        for user in range(220):
            source = "tiny" if user >= 218 else "paid" if user % 2 else "organic"
            steps = ["home_view", "add_to_cart", "payment_start"]
            if user % 3 == 0 and not (after and source != "organic") or user == 218 and not after:
                steps.append("purchase")
            for k, step in enumerate(steps):
                n += 1
                t = dt.datetime.fromisoformat(f"{day} 10:00:00") + dt.timedelta(minutes=k)
                events.append((n, user, t, t, step, "web", source, "gw" if k > 1 else None))
    events = spark.createDataFrame(events, "event_id long, user_id long, event_time timestamp_ntz, ingested_at timestamp_ntz, "
                                           "event_type string, platform string, traffic_source string, gateway string")
    orders = spark.createDataFrame([], "order_id long, order_date timestamp_ntz, amount decimal(18,2), delivery_cost decimal(10,2), "
                                       "platform string, promo_code string")
    rows = root_cause_report(events, orders, spark.createDataFrame([("P",)], "promo_code string")).orderBy("rank_no").collect()
    causes = [r.segment for r in rows if r.dimension == "traffic_source"]
    assert causes[0] == "paid" and causes.index("tiny") > 0
