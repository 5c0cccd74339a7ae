"""Conversion-drop diagnostics over the client event log and orders.

Most reports work on *visits*: one row per user and calendar day with
activity (:func:`daily_visits`).  Visits are built with one aggregation keyed
by (user, day) after dropping redelivered copies; the monitoring user that
produces a large share of events is spread over many (user, day) keys, and
the per-visit ``min_by`` is computed partially on the map side.

Periods are inclusive date ranges; rates are plain ratios (NULL without a
denominator); per-segment tables are small, so comparisons between periods
are column arithmetic on one aggregated row per segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    exact_mean,
    interval_micros,
    safe_ratio,
    week_start,
)
from ledgerlens.functions.literals import date_lit
from ledgerlens.operators.joins import join_busy_keys
from ledgerlens.operators.quantiles import exact_median
from ledgerlens.sources.tables import distinct_events, distinct_orders

FUNNEL_STEPS = ("home_view", "add_to_cart", "payment_start", "purchase")
SPLIT_DATE = "2025-03-10"
PERIOD_DAYS = 28


def periods(split: str = SPLIT_DATE, days: int = PERIOD_DAYS) -> tuple[tuple[str, str], tuple[str, str]]:
    """``days`` before the split and ``days`` from it on, inclusive bounds."""
    s = dt.date.fromisoformat(split)
    one = dt.timedelta(days=1)
    before = ((s - dt.timedelta(days=days)).isoformat(), (s - one).isoformat())
    after = (s.isoformat(), (s + dt.timedelta(days=days) - one).isoformat())
    return before, after


def in_periods(events: DataFrame, split: str = SPLIT_DATE, days: int = PERIOD_DAYS) -> DataFrame:
    """Events of the whole days around a split date. The bounds are on the bare
    column, so the scan skips the rest of the history."""
    (first, _), (_, last) = periods(split, days)
    end = (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat()
    return events.where((F.col("event_time") >= F.lit(first).cast("timestamp_ntz"))
                        & (F.col("event_time") < F.lit(end).cast("timestamp_ntz")))


def daily_visits(events: DataFrame) -> DataFrame:
    """One row per user and calendar day of ``event_time``: distinct events,
    platform and traffic source of the earliest event (smallest
    ``event_id`` on a tie) and whether a purchase happened."""
    e = distinct_events(events.where(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "event_time", "event_type", "platform", "traffic_source"))
    first = F.min_by(F.struct("platform", "traffic_source"), F.struct("event_time", "event_id"))
    v = e.groupBy("user_id", F.to_date("event_time").alias("visit_date")).agg(
        first.alias("_f"), F.count(F.lit(1)).alias("events"),
        F.max(F.col("event_type") == "purchase").alias("converted"))
    return v.select("user_id", "visit_date", F.col("_f.platform").alias("platform"),
                    F.col("_f.traffic_source").alias("traffic_source"), "events", "converted")


def click_through_rate(events: DataFrame) -> DataFrame:
    """Impressions, clicks and clicks per impression per day and element."""
    e = distinct_events(events.where(F.col("element").isNotNull()
                                     & F.col("event_type").isin("impression", "click"))
                        .select("event_id", "event_time", "element", "event_type"))
    g = e.groupBy(F.to_date("event_time").alias("event_date"), "element").agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"))
    return g.select("*", safe_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"))


def error_rate(events: DataFrame) -> DataFrame:
    """Daily payment attempts, errors and error rate per gateway."""
    e = distinct_events(events.where(F.col("gateway").isNotNull()
                                     & F.col("event_type").isin("payment_start", "error"))
                        .select("event_id", "event_time", "gateway", "event_type"))
    g = e.groupBy(F.to_date("event_time").alias("event_date"), "gateway").agg(
        F.count_if(F.col("event_type") == "payment_start").alias("attempts"),
        F.count_if(F.col("event_type") == "error").alias("errors"))
    return g.select("*", safe_ratio(F.col("errors"), F.col("attempts")).alias("error_rate"))


def _in(c: Column, bounds: tuple[str, str]) -> Column:
    return (c >= date_lit(bounds[0])) & (c <= date_lit(bounds[1]))


def _period_counts(visits: DataFrame, by: list[str], before: tuple[str, str],
                   after: tuple[str, str]) -> DataFrame:
    d = F.col("visit_date")
    v = visits.where(_in(d, before) | _in(d, after))
    return v.groupBy(*by).agg(
        F.count_if(_in(d, before)).alias("visits_before"),
        F.count_if(_in(d, before) & F.col("converted")).alias("conversions_before"),
        F.count_if(_in(d, after)).alias("visits_after"),
        F.count_if(_in(d, after) & F.col("converted")).alias("conversions_after"))


def conversion_change(visits: DataFrame, split: str = SPLIT_DATE, by: str = "platform",
                      days: int = PERIOD_DAYS) -> DataFrame:
    """Visit conversion per segment in the ``days`` before and after a split."""
    before, after = periods(split, days)
    c = _period_counts(visits, [by], before, after)
    rb = safe_ratio(F.col("conversions_before"), F.col("visits_before"))
    ra = safe_ratio(F.col("conversions_after"), F.col("visits_after"))
    return c.select(by, "visits_before", "conversions_before", rb.alias("rate_before"),
                    "visits_after", "conversions_after", ra.alias("rate_after"),
                    (ra - rb).alias("abs_change"),
                    F.when(rb != 0, (ra - rb) / rb).alias("rel_change"))


def traffic_mix_effect(visits: DataFrame, split: str = SPLIT_DATE, by: str = "traffic_source",
                       days: int = PERIOD_DAYS) -> DataFrame:
    """Split the change in overall conversion into a traffic-mix part and a
    within-source rate part per source; the parts add up to the change."""
    before, after = periods(split, days)
    c = _period_counts(visits, [by], before, after)
    tot = Window.partitionBy()  # one row per source: a small table
    sb = safe_ratio(F.col("visits_before"), F.sum("visits_before").over(tot))
    sa = safe_ratio(F.col("visits_after"), F.sum("visits_after").over(tot))
    rb = safe_ratio(F.col("conversions_before"), F.col("visits_before"))
    ra = safe_ratio(F.col("conversions_after"), F.col("visits_after"))
    c = c.select(by, F.coalesce(sb, F.lit(0.0)).alias("share_before"),
                 F.coalesce(sa, F.lit(0.0)).alias("share_after"),
                 F.coalesce(rb, ra).alias("rate_before"), F.coalesce(ra, rb).alias("rate_after"))
    return c.select(
        "*",
        ((F.col("share_after") - F.col("share_before"))
         * (F.col("rate_before") + F.col("rate_after")) / 2).alias("mix_effect"),
        ((F.col("rate_after") - F.col("rate_before"))
         * (F.col("share_before") + F.col("share_after")) / 2).alias("rate_effect"))


def daily_conversion(visits: DataFrame, by: str = "platform") -> DataFrame:
    """Visits, converted visits and their rate per day and segment."""
    g = visits.groupBy("visit_date", by).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("converted")).alias("conversions"))
    return g.select("*", safe_ratio(F.col("conversions"), F.col("visits")).alias("rate"))


def conversion_drop_alerts(daily: DataFrame, by: str = "platform", drop: float = 0.15,
                           lag_days: int = 7) -> DataFrame:
    """Days whose rate fell by ``drop`` or more against the same weekday
    ``lag_days`` earlier in the same segment.  A self join on (segment,
    date - lag): both sides are the small daily table."""
    prev = daily.select(by, F.date_add("visit_date", lag_days).alias("visit_date"),
                        F.col("rate").alias("rate_week_before"))
    j = daily.join(prev, [by, "visit_date"])
    j = j.where((F.col("rate_week_before") > 0) & (F.col("rate") <= (1 - drop) * F.col("rate_week_before")))
    return j.select(by, "visit_date", "rate", "rate_week_before",
                    (F.col("rate") / F.col("rate_week_before") - 1).alias("rel_change"))


def conversion_drop_investigation(visits: DataFrame, split: str = SPLIT_DATE,
                                  dims: Sequence[str] = ("platform", "traffic_source"),
                                  drop: float = 0.15, days: int = PERIOD_DAYS) -> DataFrame:
    """Before/after conversion overall and per segment of each dimension,
    flagging relative drops of ``drop`` or more.  One pass over the visits:
    grouping sets over the dimensions."""
    before, after = periods(split, days)
    v = visits.select(*dims, "visit_date", "converted").withColumn("_all", F.lit("all"))
    d = F.col("visit_date")
    v = v.where(_in(d, before) | _in(d, after))
    rows = F.array(F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
                   *[F.struct(F.lit(x).alias("dimension"), F.col(x).alias("segment")) for x in dims])
    v = v.select(F.explode(rows).alias("_k"), "visit_date", "converted")
    c = _period_counts(v.select("_k.dimension", "_k.segment", "visit_date", "converted"),
                       ["dimension", "segment"], before, after)
    rb = safe_ratio(F.col("conversions_before"), F.col("visits_before"))
    ra = safe_ratio(F.col("conversions_after"), F.col("visits_after"))
    rel = F.when(rb != 0, ra / rb - 1)
    return c.select("dimension", "segment", "visits_before", "visits_after", rb.alias("rate_before"),
                    ra.alias("rate_after"), rel.alias("rel_change"),
                    F.coalesce(rel <= -drop, F.lit(False)).alias("flagged"))


def _step_times(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per user-day: the time of each funnel step, where step k is the
    earliest event of its type strictly after step k-1 (step 1: earliest).

    Step 1 is a partial aggregate per user-day; each later step joins the events
    of its type to the steps so far on the (user, day) key and keeps the earliest
    later one, so the events are read once per step."""
    # redelivered copies repeat type, time and platform, so they cannot move
    # a step time and need no deduplication here
    e = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
    e = e.select("user_id", F.to_date("event_time").alias("day"), "event_time", "event_type",
                 "platform", "event_id")
    # step 1: earliest home view of the user-day, with its platform
    keys = ["user_id", "day"]
    s1 = (e.where(F.col("event_type") == steps[0]).groupBy(*keys)
          .agg(F.min_by(F.struct("event_time", "platform"), F.struct("event_time", "event_id")).alias("_s"))
          .select(*keys, F.col("_s.event_time").alias("t1"), F.col("_s.platform").alias("platform")))
    cur = s1
    for k, step in enumerate(steps[1:], start=2):
        later = e.where(F.col("event_type") == step).select(*keys, F.col("event_time").alias("_t"))
        cur = (cur.join(later, keys, "left").groupBy(*cur.columns)
               .agg(F.min(F.when(F.col("_t") > F.col(f"t{k - 1}"), F.col("_t"))).alias(f"t{k}")))
    return cur


def _reach(times: DataFrame, steps: Sequence[str], by: list[str]) -> DataFrame:
    aggs = [F.count_if(F.col(f"t{k}").isNotNull()).alias(f"r{k}") for k in range(1, len(steps) + 1)]
    return times.groupBy(*by).agg(*aggs)


def _steps_long(reach: DataFrame, steps: Sequence[str], by: list[str], suffix: str = "") -> DataFrame:
    rows = F.array(*[F.struct(F.lit(k).alias("step_no"), F.lit(s).alias("step"),
                              F.col(f"r{k}").cast("long").alias("reached"),
                              (F.col(f"r{k - 1}") if k > 1 else F.lit(None)).cast("long").alias("_prev"))
                     for k, s in enumerate(steps, start=1)])
    return reach.select(*by, F.inline(rows))


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Reach and step-to-step rate along the purchase funnel within each
    user's day."""
    r = _reach(_step_times(events, steps), steps, [])
    out = _steps_long(r, steps, [])
    return out.select("step_no", "step", "reached",
                      safe_ratio(F.col("reached"), F.col("_prev")).alias("rate_from_previous"))


def funnel_by_platform(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The funnel per platform of each user-day's first home view."""
    t = _step_times(events, steps)
    r = _reach(t, steps, ["platform"])
    out = _steps_long(r, steps, ["platform"])
    return out.select("platform", "step_no", "step", "reached",
                      safe_ratio(F.col("reached"), F.col("_prev")).alias("rate_from_previous"))


def funnel_step_change(events: DataFrame, split: str = SPLIT_DATE,
                       steps: Sequence[str] = FUNNEL_STEPS, days: int = PERIOD_DAYS) -> DataFrame:
    """The funnel in the periods before and after a split date, step by step."""
    before, after = periods(split, days)
    t = _step_times(events, steps)
    t = t.withColumn("_period", F.when(_in(F.col("day"), before), F.lit("b"))
                     .when(_in(F.col("day"), after), F.lit("a")))
    aggs = []
    for p in ("b", "a"):
        aggs += [F.count_if((F.col("_period") == p) & F.col(f"t{k}").isNotNull()).alias(f"{p}{k}")
                 for k in range(1, len(steps) + 1)]
    r = t.agg(*aggs)
    rows = []
    for k, s in enumerate(steps, start=1):
        rb = safe_ratio(F.col(f"b{k}"), F.col(f"b{k - 1}")) if k > 1 else F.lit(None).cast("double")
        ra = safe_ratio(F.col(f"a{k}"), F.col(f"a{k - 1}")) if k > 1 else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(k).alias("step_no"), F.lit(s).alias("step"),
                             F.col(f"b{k}").cast("long").alias("reached_before"),
                             F.col(f"a{k}").cast("long").alias("reached_after"),
                             rb.alias("rate_before"), ra.alias("rate_after"),
                             (ra - rb).alias("rate_change")))
    return r.select(F.inline(F.array(*rows)))


def checkout_step_delay(events: DataFrame, split: str = SPLIT_DATE,
                        steps: Sequence[str] = FUNNEL_STEPS, days: int = PERIOD_DAYS) -> DataFrame:
    """Median seconds from each funnel step to the next per platform, in the periods
    before and after a split date. A period without such delays has a NULL median."""
    before, _ = periods(split, days)
    delays = F.array(*[F.struct(F.lit(k).alias("step_no"), F.lit(step).alias("step"),
                                interval_micros(f"t{k}", f"t{k - 1}").alias("_us"))
                       for k, step in enumerate(steps[1:], start=2)])
    reached = (_step_times(in_periods(events, split, days), steps)
               .select("platform", _in(F.col("day"), before).alias("_before"), F.inline(delays)).where("_us is not null"))
    medians = exact_median(reached, ["platform", "step_no", "step", "_before"], "_us", bin_width=1_000_000)

    def of(period: Column, name: str) -> list[Column]:
        return [F.coalesce(F.max(F.when(period, F.col("n"))), F.lit(0)).cast("long").alias(f"n_{name}"),
                (F.max(F.when(period, F.col("median"))) / 1e6).alias(f"median_{name}")]

    return medians.groupBy("platform", "step_no", "step").agg(*of(F.col("_before"), "before"), *of(~F.col("_before"), "after"))


def promotion_end_effect(orders: DataFrame, promotions: DataFrame, window_days: int = 14) -> DataFrame:
    """Orders, mean amount and mean delivery cost in the ``window_days``
    before and after each promotion's end.

    Orders are matched to promotion ends by day: each order is tagged with
    the end dates within reach of its date through an equi-join on a day
    key, so no order is compared with every promotion."""
    o = distinct_orders(orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "amount", "delivery_cost"))
    p = promotions.where(F.col("ends_at").isNotNull()).select("promo_code", "ends_at")
    # every day a promotion's +-window covers, as an equi-join key
    p = p.select("promo_code", "ends_at", F.explode(F.sequence(
        F.to_date(F.col("ends_at") - F.expr(f"INTERVAL {window_days} DAYS")),
        F.to_date(F.col("ends_at") + F.expr(f"INTERVAL {window_days} DAYS")))).alias("_day"))
    j = o.withColumn("_day", F.to_date("order_date")).join(p, "_day")
    e = F.col("ends_at")
    before = (F.col("order_date") >= e - F.expr(f"INTERVAL {window_days} DAYS")) & (F.col("order_date") < e)
    after = (F.col("order_date") >= e) & (F.col("order_date") < e + F.expr(f"INTERVAL {window_days} DAYS"))
    g = j.groupBy("promo_code").agg(
        F.count_if(before).alias("orders_before"), F.count_if(after).alias("orders_after"),
        exact_mean(F.when(before, F.col("amount"))).alias("avg_amount_before"),
        exact_mean(F.when(after, F.col("amount"))).alias("avg_amount_after"),
        exact_mean(F.when(before, F.col("delivery_cost"))).alias("avg_delivery_before"),
        exact_mean(F.when(after, F.col("delivery_cost"))).alias("avg_delivery_after"))
    all_p = promotions.where(F.col("ends_at").isNotNull()).select("promo_code")
    out = all_p.join(g, "promo_code", "left")
    return out.select("promo_code",
                      F.coalesce(F.col("orders_before"), F.lit(0)).cast("long").alias("orders_before"),
                      F.coalesce(F.col("orders_after"), F.lit(0)).cast("long").alias("orders_after"),
                      "avg_amount_before", "avg_amount_after", "avg_delivery_before", "avg_delivery_after")


def weekday_seasonality(visits: DataFrame) -> DataFrame:
    """Visit conversion per weekday (1 = Monday) against the overall rate."""
    g = visits.groupBy((F.weekday("visit_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("converted")).alias("conversions"))
    tot = Window.partitionBy()  # at most seven rows
    overall = safe_ratio(F.sum("conversions").over(tot), F.sum("visits").over(tot))
    rate = safe_ratio(F.col("conversions"), F.col("visits"))
    return g.select(F.col("weekday").cast("int"), "visits", "conversions", rate.alias("rate"),
                    F.when(overall != 0, rate / overall).alias("rate_index"))


def weekly_price_delivery_trend(orders: DataFrame, by: str = "platform") -> DataFrame:
    """Weekly (Monday-start) orders, completed orders, mean amount and mean
    delivery cost per segment."""
    o = distinct_orders(orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "amount", "delivery_cost", "status", by))
    return o.groupBy(week_start("order_date").alias("week_start"), by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.lower(F.trim("status")) == "completed").alias("completed_orders"),
        exact_mean("amount").alias("avg_amount"),
        exact_mean("delivery_cost").alias("avg_delivery_cost"))


def gateway_error_codes(events: DataFrame) -> DataFrame:
    """Weekly errors per gateway and error code, with their share of the
    week's errors."""
    e = distinct_events(events.where(F.col("event_type") == "error")
                        .select("event_id", "event_time", "gateway", "error_code"))
    g = e.groupBy(week_start("event_time").alias("week_start"), "gateway", "error_code").agg(
        F.count(F.lit(1)).alias("errors"))
    wk = Window.partitionBy("week_start")  # a few gateway x code rows per week
    return g.select("*", safe_ratio(F.col("errors"), F.sum("errors").over(wk)).alias("share_of_week"))


def late_events_report(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: rows delivered, redelivered copies, late arrivals and
    the worst arrival lag in seconds."""
    lag_us = interval_micros("ingested_at", "event_time")
    day = F.to_date("event_time").alias("event_date")
    per_day = events.select(day, "event_id", lag_us.alias("_lag")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("event_id").alias("_ids"),
        F.count_if(F.col("_lag") > late_after_seconds * 1_000_000).alias("late_rows"),
        F.max("_lag").alias("_max"))
    return per_day.select("event_date", "row_count", (F.col("row_count") - F.col("_ids")).alias("copies"),
                          "late_rows", (F.col("_max") / 1e6).alias("max_lag_seconds"))


def payment_error_recovery(events: DataFrame) -> DataFrame:
    """Per week and gateway: checkouts hit by a payment error, how many of them still
    ended in a purchase, and the basket value of the others.

    A failed checkout is a session and gateway (NULL is one too) at its first error. A
    later purchase in the session, on any gateway, recovers it; otherwise the basket
    that the session had last before the error is lost. A long session's events are
    dealt over several tasks and combined there."""
    e = distinct_events(events.where(F.col("event_type").isin("error", "purchase", "add_to_cart")).select(
        "event_id", "session_id", "event_time", "event_type", "gateway", "value"))
    failed = e.where("event_type = 'error'").groupBy("session_id", "gateway").agg(F.min("event_time").alias("_failed_at"))
    others = e.where("event_type <> 'error'").select("event_id", "session_id", "event_time", "event_type", "value")
    purchase = F.col("event_type") == "purchase"
    later = F.col("event_time") > F.col("_failed_at")
    basket_before = ~purchase & (F.col("event_time") < F.col("_failed_at"))
    checkouts = join_busy_keys(failed, others, "session_id", "event_id", "left").groupBy("session_id", "gateway", "_failed_at").agg(
        F.coalesce(F.max(purchase & later), F.lit(False)).alias("_recovered"),
        F.max_by(F.struct("value"), F.when(basket_before, F.struct("event_time", "event_id")))["value"].alias("_basket"))
    lost = F.when(F.col("_recovered") | F.col("_basket").isNull(), 0.0).otherwise(F.col("_basket"))
    return (checkouts.groupBy(week_start("_failed_at").alias("week_start"), "gateway")
            .agg(F.count("*").alias("failed"), F.count_if("_recovered").alias("recovered"), F.sum(lost).alias("lost_value"))
            .select("week_start", "gateway", "failed", "recovered", (F.col("recovered") / F.col("failed")).alias("recovery_rate"), "lost_value"))
