"""One ranked explanation of a conversion drop.

Gathers the before/after comparisons of the separate checks into one table
of (check, dimension, segment, metric, before, after) rows and ranks them by
how much each can explain: its relative move in the harmful direction (a fall
for conversion and funnel rates and for a promotion's orders, a rise for error
rates, order prices and delivery costs) times its share of the visits, payments
or orders.  A segment with a dozen visits therefore cannot lead.  Each check is
a small aggregate, so the union and the ranking run over a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import exact_mean, safe_ratio
from ledgerlens.operators import diagnostics as D
from ledgerlens.sources.tables import distinct_events, distinct_orders

_COLS = ("check", "dimension", "segment", "metric", "before", "after", "weight", "worse_when")


def _as_col(v):
    return F.lit(v) if isinstance(v, str) else v


def _rows(df: DataFrame, check: str, dimension, segment, metric: str, before, after,
          worse_when: str, weight=None) -> DataFrame:
    return df.select(F.lit(check).alias("check"), _as_col(dimension).alias("dimension"),
                     _as_col(segment).cast("string").alias("segment"), F.lit(metric).alias("metric"),
                     before.cast("double").alias("before"), after.cast("double").alias("after"),
                     (F.lit(1.0) if weight is None else F.coalesce(weight, F.lit(0.0))).alias("weight"),
                     F.lit(worse_when).alias("worse_when"))


def _share(volume):
    """Part of the column's total over a small table."""
    return safe_ratio(volume, F.sum(volume).over(Window.partitionBy()))


def _period(c, before, after):
    return (F.when(D._in(c, before), F.lit("b")).when(D._in(c, after), F.lit("a")))


def root_cause_report(events: DataFrame, orders: DataFrame, promotions: DataFrame, split: str = D.SPLIT_DATE,
                      days: int = D.PERIOD_DAYS) -> DataFrame:
    """Ranked explanations; ``flagged`` marks those with an impact of at least 0.05."""
    before, after = D.periods(split, days)
    events = D.in_periods(events, split, days)
    visits = D.daily_visits(events)
    conv = D.conversion_drop_investigation(visits, split, days=days)
    visits_seen = F.col("visits_before") + F.col("visits_after")  # most in the row for all visits
    parts = [_rows(conv, "conversion", F.col("dimension"), F.col("segment"), "visit_conversion",
                   F.col("rate_before"), F.col("rate_after"), "lower",
                   safe_ratio(visits_seen, F.max(visits_seen).over(Window.partitionBy())))]

    mix = D.traffic_mix_effect(visits, split, days=days)
    parts.append(_rows(mix, "traffic_mix", "traffic_source", F.col("traffic_source"), "visit_share",
                       F.col("share_before"), F.col("share_after"), "lower",
                       (F.col("share_before") + F.col("share_after")) / 2))

    e = distinct_events(events.where(F.col("gateway").isNotNull()
                                     & F.col("event_type").isin("payment_start", "error"))
                        .select("event_id", "event_time", "gateway", "event_type"))
    e = e.withColumn("_p", _period(F.to_date("event_time"), before, after)).where(F.col("_p").isNotNull())
    err = e.groupBy("gateway").agg(*[
        safe_ratio(F.count_if((F.col("_p") == p) & (F.col("event_type") == "error")),
                   F.count_if((F.col("_p") == p) & (F.col("event_type") == "payment_start"))).alias(p)
        for p in ("b", "a")], F.count("*").alias("n"))
    parts.append(_rows(err, "payment_errors", "gateway", F.col("gateway"), "error_rate",
                       F.col("b"), F.col("a"), "higher", _share(F.col("n"))))

    fun = D.funnel_step_change(events, split, days=days).where(F.col("step_no") > 1)
    parts.append(_rows(fun, "funnel", "step", F.col("step"), "step_rate",
                       F.col("rate_before"), F.col("rate_after"), "lower"))

    o = distinct_orders(orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "amount", "delivery_cost", "platform", "promo_code"))
    o = o.withColumn("_p", _period(F.to_date("order_date"), before, after)).where(F.col("_p").isNotNull())
    price = o.groupBy("platform").agg(*[
        exact_mean(F.when(F.col("_p") == p, F.col(c))).alias(f"{c}_{p}")
        for c in ("amount", "delivery_cost") for p in ("b", "a")], F.count("*").alias("n"))
    parts.append(_rows(price, "pricing", "platform", F.col("platform"), "mean_order_amount",
                       F.col("amount_b"), F.col("amount_a"), "higher", _share(F.col("n"))))
    parts.append(_rows(price, "pricing", "platform", F.col("platform"), "mean_delivery_cost",
                       F.col("delivery_cost_b"), F.col("delivery_cost_a"), "higher", _share(F.col("n"))))

    used = o.groupBy(F.upper(F.trim("promo_code")).alias("code")).agg(
        *[F.count_if(F.col("_p") == p).alias(p) for p in ("b", "a")])
    whole = Window.partitionBy()
    used = used.select("code", *[safe_ratio(F.col(p), F.sum(p).over(whole)).alias(p) for p in ("b", "a")])
    codes = promotions.select(F.upper(F.trim("promo_code")).alias("code")).distinct()
    parts.append(_rows(used.join(codes, "code"), "promotions", "promo_code", F.col("code"), "order_share",
                       F.col("b"), F.col("a"), "lower", F.col("b")))

    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    rel = F.when(F.col("before") != 0, F.col("after") / F.col("before") - 1)
    harm = F.when(F.col("worse_when") == "lower", -rel).otherwise(
        F.when((F.col("before") == 0) & (F.col("after") > 0), F.lit(1.0)).otherwise(rel))
    impact = harm * F.col("weight")
    allr = allr.select(*_COLS, rel.alias("rel_change"), impact.alias("impact"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("impact"), "check", "dimension",
                                              F.asc_nulls_last("segment"), "metric"))
    explanation = F.format_string("%s %s of %s=%s moved from %.4f to %.4f (%+.1f%%)",
                                  F.col("check"), F.col("metric"), F.col("dimension"),
                                  F.coalesce(F.col("segment"), F.lit("NULL")),
                                  F.coalesce(F.col("before"), F.lit(float("nan"))),
                                  F.coalesce(F.col("after"), F.lit(float("nan"))),
                                  F.coalesce(F.col("rel_change") * 100, F.lit(float("nan"))))
    return allr.select(rank.cast("int").alias("rank_no"), "check", "dimension", "segment", "metric",
                       "before", "after", "rel_change", "impact",
                       (F.col("impact") >= 0.05).alias("flagged"), explanation.alias("explanation"))
