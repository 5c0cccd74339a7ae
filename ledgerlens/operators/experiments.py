"""A/B-test audit: experiment units, lift, significance, power, duration,
segments, guardrails and time to purchase.

The unit of analysis is one (experiment, user) pair with a counted exposure,
built by :func:`exposure_units`.  Every metric is an aggregate over units;
per-variant tables are tiny (experiments x variants), so comparisons with
the control are windows over a handful of rows.  The experiment registry is
joined by key and Spark broadcasts it from its file size, not from a hint.

Statistics follow the usual two-proportion formulas, with NULL wherever a
divisor is 0 or missing:

* z = (p1 - p0) / sqrt(p(1 - p)(1/n0 + 1/n1)), p the pooled rate;
* interval = (p1 - p0) -/+ z_a * sqrt(p0(1 - p0)/n0 + p1(1 - p1)/n1);
* s = sqrt(p0(1 - p0)(1/n0 + 1/n1)), mde = (z_a + z_b) * s,
  n per group = ceil(2 p0(1 - p0)((z_a + z_b)/d)^2),
  power = F(d/s - z_a) + F(-d/s - z_a).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    MICROS_PER_HOUR,
    cents,
    clean_lower,
    interval_micros,
    mean_of_cents,
    normal_cdf,
    safe_ratio,
)
from ledgerlens.operators.joins import join_busy_keys
from ledgerlens.operators.quantiles import exact_median
from ledgerlens.sources.tables import distinct_events, distinct_exposures, distinct_orders

#: Two-sided 5% normal quantile and the 80% power quantile.
Z_975 = 1.959964
Z_80 = 0.841621


def counted_exposures(exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """Exposures (one per ``exposure_id``) inside their experiment's window:
    at or after ``started_at`` and before ``ended_at`` (open when NULL)."""
    e = experiments.select("experiment_id", "started_at", "ended_at", "control_variant")
    x = distinct_exposures(exposures).join(e, "experiment_id")
    return x.where((F.col("exposed_at") >= F.col("started_at"))
                   & (F.col("ended_at").isNull() | (F.col("exposed_at") < F.col("ended_at"))))


def _assignments(counted: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("variant", "platform", "user_type", "exposed_at"),
                     F.struct("exposed_at", "exposure_id"))
    a = counted.groupBy("experiment_id", "user_id").agg(
        first.alias("_f"),
        F.count(F.lit(1)).alias("n_exposures"),
        (F.min("variant") != F.max("variant")).alias("conflicting"),
        F.first("ended_at").alias("ended_at"),
        F.first("control_variant").alias("control_variant"))
    return a.select("experiment_id", "user_id",
                    F.col("_f.variant").alias("variant"),
                    F.col("_f.exposed_at").alias("first_exposed_at"),
                    F.col("_f.platform").alias("platform"),
                    F.col("_f.user_type").alias("user_type"),
                    "n_exposures", "conflicting", "ended_at", "control_variant")


def _window_orders(units: DataFrame, orders: DataFrame) -> DataFrame:
    """Each unit's orders (one per ``order_id``) from its first exposure up
    to the experiment's end."""
    return _unit_orders(units, orders).where("_in_window")


def _unit_orders(units: DataFrame, orders: DataFrame) -> DataFrame:
    """Each unit's dated orders (one per ``order_id``), marked ``_in_window`` and ``_before``
    its first exposure. The orders of a busy user are dealt over several tasks."""
    o = distinct_orders(orders.select("order_id", "user_id", "order_date", "amount", "status")).where(
        F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    u = units.select("experiment_id", "user_id", "first_exposed_at", "ended_at")
    before = F.col("order_date") < F.col("first_exposed_at")
    open_still = F.col("ended_at").isNull() | (F.col("order_date") < F.col("ended_at"))
    return (join_busy_keys(u, o, "user_id", "order_id")
            .withColumns({"_before": before, "_in_window": ~before & open_still}))


def exposure_units(exposures: DataFrame, experiments: DataFrame, orders: DataFrame,
                   keep_internal: bool = False) -> DataFrame:
    """One row per experiment and exposed user: variant, platform and user
    type of the first counted exposure, exposure count, a conflict flag, and
    whether (and when first) the user completed an order in the window."""
    units = _assignments(counted_exposures(exposures, experiments))
    done = _window_orders(units, orders.where(clean_lower("status") == "completed"))
    first = done.groupBy("experiment_id", "user_id").agg(F.min("order_date").alias("first_order_at"))
    out = units.join(first, ["experiment_id", "user_id"], "left").withColumn(
        "converted", F.col("first_order_at").isNotNull())
    cols = ["experiment_id", "user_id", "variant", "first_exposed_at", "platform", "user_type",
            "n_exposures", "conflicting", "converted", "first_order_at"]
    if keep_internal:
        cols += ["ended_at", "control_variant"]
    return out.select(*cols)


def _variant_counts(units: DataFrame, segment: str | None = None) -> DataFrame:
    keys = ["experiment_id", *([segment] if segment else []), "variant"]
    return units.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("converted")).alias("conversions"),
        F.first("control_variant").alias("control_variant"))


def _with_control(counts: DataFrame, segment: str | None = None) -> DataFrame:
    """Attach the control's users and conversions to every variant row of the
    same experiment (and segment): a window over a few rows."""
    part = ["experiment_id", *([segment] if segment else [])]
    w = Window.partitionBy(*part)
    is_ctrl = F.col("variant") == F.col("control_variant")
    return counts.select(
        "*",
        F.max(F.when(is_ctrl, F.col("users"))).over(w).alias("_n0"),
        F.max(F.when(is_ctrl, F.col("conversions"))).over(w).alias("_c0"),
        is_ctrl.alias("_is_control"))


def lift(units: DataFrame) -> DataFrame:
    """Users, conversions and rate per experiment and variant, with the
    control's rate and the absolute and relative lift over it."""
    c = _with_control(_variant_counts(units))
    rate = safe_ratio(F.col("conversions"), F.col("users"))
    control_rate = safe_ratio(F.col("_c0"), F.col("_n0"))
    abs_lift = rate - control_rate
    return c.select(
        "experiment_id", "variant", "users", "conversions", rate.alias("rate"),
        control_rate.alias("control_rate"), abs_lift.alias("abs_lift"),
        F.when(control_rate != 0, abs_lift / control_rate).alias("rel_lift"))


def _inv(n: Column) -> Column:
    return F.try_divide(F.lit(1.0), n.cast("double"))


def _z_test(n0: Column, c0: Column, n1: Column, c1: Column) -> dict[str, Column]:
    p0, p1 = safe_ratio(c0, n0), safe_ratio(c1, n1)
    pooled = safe_ratio(c0 + c1, n0 + n1)
    se = F.sqrt(pooled * (1 - pooled) * (_inv(n0) + _inv(n1)))
    z = F.when(se > 0, (p1 - p0) / se)
    p_value = 2 * (1 - normal_cdf(F.abs(z)))
    half = Z_975 * F.sqrt(p0 * (1 - p0) * _inv(n0) + p1 * (1 - p1) * _inv(n1))
    return {"p0": p0, "p1": p1, "z": z, "p_value": p_value,
            "ci_low": (p1 - p0) - half, "ci_high": (p1 - p0) + half}


def _pairs(units: DataFrame, segment: str | None = None) -> DataFrame:
    c = _with_control(_variant_counts(units, segment), segment)
    return c.where(~F.col("_is_control")).select(
        "experiment_id", *([segment] if segment else []), "variant",
        F.coalesce(F.col("_n0"), F.lit(0)).cast("long").alias("n0"),
        F.coalesce(F.col("_c0"), F.lit(0)).cast("long").alias("c0"),
        F.col("users").cast("long").alias("n1"),
        F.col("conversions").cast("long").alias("c1"))


def significance(units: DataFrame) -> DataFrame:
    """Pooled two-proportion z test of every non-control variant against the
    control, with the two-sided p-value and a 95% interval for the lift."""
    p = _pairs(units)
    t = _z_test(F.col("n0"), F.col("c0"), F.col("n1"), F.col("c1"))
    return p.select("experiment_id", "variant", "n0", "c0", "n1", "c1",
                    t["z"].alias("z"), t["p_value"].alias("p_value"),
                    t["ci_low"].alias("ci_low"), t["ci_high"].alias("ci_high"))


def segments(units: DataFrame, by: str = "platform") -> DataFrame:
    """Significance of each variant against the control separately per
    segment (``platform`` or ``user_type`` of the first exposure)."""
    p = _pairs(units, by)
    t = _z_test(F.col("n0"), F.col("c0"), F.col("n1"), F.col("c1"))
    return p.select("experiment_id", by, "variant", "n0", "c0", "n1", "c1",
                    t["p0"].alias("p0"), t["p1"].alias("p1"), (t["p1"] - t["p0"]).alias("abs_lift"),
                    t["z"].alias("z"), t["p_value"].alias("p_value"))


def _power_columns(n0: Column, n1: Column, p0: Column, effect: float, z_a: float,
                   z_b: float) -> dict[str, Column]:
    k = z_a + z_b
    var0 = p0 * (1 - p0)
    s = F.sqrt(var0 * (_inv(n0) + _inv(n1)))
    ok = (s > 0) & (p0 > 0)
    ratio = F.try_divide(F.lit(effect), s)
    return {
        "mde": F.when(ok, k * s),
        "n_required": F.when(ok, F.ceil(2 * var0 * (k / effect) ** 2)).cast("long"),
        "power": F.when(ok, normal_cdf(ratio - z_a) + normal_cdf(-ratio - z_a)),
    }


def power(units: DataFrame, effect: float = 0.0025, z_a: float = Z_975,
          z_b: float = Z_80) -> DataFrame:
    """Minimum detectable effect, users needed per group and achieved power
    for an absolute ``effect``, per experiment and non-control variant."""
    p = _pairs(units)
    p0 = safe_ratio(F.col("c0"), F.col("n0"))
    pc = _power_columns(F.col("n0"), F.col("n1"), p0, effect, z_a, z_b)
    return p.select("experiment_id", "variant", "n0", "n1", p0.alias("p0"),
                    pc["mde"].alias("mde"), pc["n_required"].alias("n_required"),
                    pc["power"].alias("power"))


def duration(exposures: DataFrame, experiments: DataFrame, min_days: int = 7) -> DataFrame:
    """Calendar days between the first and last counted exposure of each
    variant (both days included), against a minimum of ``min_days``."""
    c = counted_exposures(exposures, experiments)
    d = c.groupBy("experiment_id", "variant").agg(
        F.min("exposed_at").alias("first_exposure"), F.max("exposed_at").alias("last_exposure"))
    days = (F.datediff(F.to_date("last_exposure"), F.to_date("first_exposure")) + 1).cast("int")
    return d.select("*", days.alias("days_covered"), (days >= min_days).alias("long_enough"))


def guardrails(units: DataFrame, orders: DataFrame) -> DataFrame:
    """Per experiment and variant: window orders, completed orders, mean
    completed order value, revenue per user with its sample variance
    (units without revenue count as 0) and refund rate.

    Revenue is kept in integer cents, so the variance is computed exactly
    from the sums of x and x^2 and does not depend on partitioning."""
    wo = _window_orders(units, orders)
    st = clean_lower("status")
    per_unit = wo.groupBy("experiment_id", "user_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(st == "completed").alias("_completed"),
        F.count_if(st == "refunded").alias("_refunded"),
        F.sum(F.when(st == "completed", cents("amount"))).alias("_rev"),
        F.count(F.when(st == "completed", F.col("amount"))).alias("_n_amt"))
    u = units.select("experiment_id", "user_id", "variant").join(
        per_unit, ["experiment_id", "user_id"], "left")
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(38,0)")
    g = u.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.coalesce(F.col("_orders"), F.lit(0))).cast("long").alias("orders"),
        F.sum(F.coalesce(F.col("_completed"), F.lit(0))).cast("long").alias("completed_orders"),
        F.sum(F.coalesce(F.col("_refunded"), F.lit(0))).alias("_refunded"),
        F.sum(rev).alias("_s1"), F.sum(rev * rev).alias("_s2"),
        F.sum(F.coalesce(F.col("_n_amt"), F.lit(0))).alias("_n_amt"))
    n = F.col("users").cast("decimal(38,0)")
    num = n * F.col("_s2") - F.col("_s1") * F.col("_s1")
    var = F.when(F.col("users") >= 2, num.cast("double")
                 / (F.col("users").cast("double") * (F.col("users") - 1).cast("double") * 10000.0))
    return g.select(
        "experiment_id", "variant", "users", "orders", "completed_orders",
        mean_of_cents(F.col("_s1"), F.col("_n_amt")).alias("aov"),
        mean_of_cents(F.col("_s1"), F.col("users")).alias("revenue_per_user"),
        var.alias("revenue_var"),
        safe_ratio(F.col("_refunded"), F.col("orders")).alias("refund_rate"))


def revenue_test(units: DataFrame, orders: DataFrame) -> DataFrame:
    """Tests each variant's revenue per user against the control, as it is and adjusted
    for what users spent before the experiment.

    The adjustment takes ``theta`` times the earlier spending off the revenue, theta
    being the slope of revenue over earlier spending in both groups together. This
    leaves the expected difference and removes the part of the variance that habits
    explain. Units without orders count 0. Means, variances and covariances come from
    exact sums of cents, so they do not depend on how rows are partitioned."""
    done = _unit_orders(units, orders.where(clean_lower("status") == "completed"))
    spent = done.groupBy("experiment_id", "user_id").agg(
        F.sum(F.when(F.col("_in_window"), cents("amount"))).alias("_y"), F.sum(F.when(F.col("_before"), cents("amount"))).alias("_x"))
    y, x = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,0)") for c in ("_y", "_x"))
    sums = {"n": F.count("*"), "y": F.sum("y"), "x": F.sum("x"), "yy": F.sum(F.col("y") * F.col("y")),
            "xx": F.sum(F.col("x") * F.col("x")), "xy": F.sum(F.col("x") * F.col("y"))}
    groups = (units.select("experiment_id", "user_id", "variant", "control_variant")
              .join(spent, ["experiment_id", "user_id"], "left").withColumns({"y": y, "x": x})
              .groupBy("experiment_id", "variant")
              .agg(F.first("control_variant").alias("control_variant"), F.struct(*[v.alias(k) for k, v in sums.items()]).alias("_1")))
    is_control = F.col("variant") == F.col("control_variant")
    control = F.max_by("_1", F.when(is_control, 1)).over(Window.partitionBy("experiment_id"))  # a row per variant
    pairs = groups.withColumn("_0", control).where(~is_control)

    def centred(g: dict[str, Column], a: str, b: str) -> Column:
        """n times the sum of (a - mean of a) * (b - mean of b), in squared cents: exact."""
        return g["n"].cast("decimal(38,0)") * g[a + b] - g[a] * g[b]

    def of(group: str) -> dict[str, Column]:
        return {k: F.col(group)[k] for k in sums}

    g0, g1 = of("_0"), of("_1")
    both = {k: g0[k] + g1[k] for k in sums}
    theta = F.coalesce(F.try_divide(centred(both, "x", "y").cast("double"), centred(both, "x", "x").cast("double")), F.lit(0.0))
    # without a control, the slope over the variant's own units
    alone = F.coalesce(F.try_divide(centred(g1, "x", "y").cast("double"), centred(g1, "x", "x").cast("double")), F.lit(0.0))
    pairs = pairs.withColumn("theta", F.when(F.col("_0").isNull(), alone).otherwise(theta))

    def test(slope: Column, names: tuple[str, str, str], df: DataFrame) -> DataFrame:
        def mean(g: dict[str, Column]) -> Column:
            return (g["y"].cast("double") - slope * g["x"].cast("double")) / (g["n"] * 100.0)

        def error(g: dict[str, Column]) -> Column:
            """Squared standard error of the mean."""
            spread = (centred(g, "y", "y").cast("double") - 2 * slope * centred(g, "x", "y").cast("double")
                      + slope * slope * centred(g, "x", "x").cast("double"))
            n = g["n"].cast("double")
            return F.when(g["n"] > 1, F.greatest(spread, F.lit(0.0)) / (n * n * (n - 1) * 10000.0))

        diff, se, p_value = names
        df = df.withColumns({diff: mean(g1) - mean(g0), se: F.sqrt(error(g0) + error(g1))})
        return df.withColumn(p_value, 2 * (1 - normal_cdf(F.abs(F.try_divide(diff, se)))))

    tested = test(F.lit(0.0), ("diff", "se", "p_value"), pairs)
    tested = test(F.col("theta"), ("adj_diff", "adj_se", "adj_p_value"), tested)
    return tested.select("experiment_id", "variant", F.coalesce(g0["n"], F.lit(0)).alias("n0"), g1["n"].alias("n1"),
                         "diff", "se", "p_value", "theta", "adj_diff", "adj_se", "adj_p_value")


def _purchase_hours(units: DataFrame) -> DataFrame:
    return units.where(F.col("converted")).select(
        "experiment_id", "variant",
        interval_micros("first_order_at", "first_exposed_at").alias("_us"))


def time_to_purchase(units: DataFrame) -> DataFrame:
    """Mean and exact median hours from first exposure to first completed
    order among converted units, per experiment and variant."""
    h = _purchase_hours(units)
    means = h.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.col("_us").cast("decimal(38,0)")).alias("_s"))
    med = exact_median(h, ["experiment_id", "variant"], "_us", MICROS_PER_HOUR)
    out = means.join(med.drop("n"), ["experiment_id", "variant"])
    return out.select("experiment_id", "variant", "buyers",
                      (F.col("_s").cast("double") / (F.col("buyers") * float(MICROS_PER_HOUR))).alias("mean_hours"),
                      (F.col("median") / MICROS_PER_HOUR).alias("median_hours"))


def time_to_purchase_approx(units: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`time_to_purchase` but with a mergeable quantile sketch for
    the median: rank error at most ``buyers / accuracy``."""
    h = _purchase_hours(units)
    g = h.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.col("_us").cast("decimal(38,0)")).alias("_s"),
        F.percentile_approx("_us", 0.5, accuracy).alias("_m"))
    return g.select("experiment_id", "variant", "buyers",
                    (F.col("_s").cast("double") / (F.col("buyers") * float(MICROS_PER_HOUR))).alias("mean_hours"),
                    (F.col("_m") / MICROS_PER_HOUR).alias("median_hours"))


def audit(units: DataFrame, exposures: DataFrame, experiments: DataFrame,
          alpha: float = 0.05, effect: float = 0.0025, min_days: int = 7) -> DataFrame:
    """One decision row per experiment and non-control variant: sizes,
    rates, lift, p-value, interval, detectable effect and days covered,
    labelled 'too_short', 'significant' or 'not_significant'."""
    from statistics import NormalDist
    z_a = Z_975 if alpha == 0.05 else NormalDist().inv_cdf(1 - alpha / 2)
    p = _pairs(units)
    t = _z_test(F.col("n0"), F.col("c0"), F.col("n1"), F.col("c1"))
    half = z_a * F.sqrt(t["p0"] * (1 - t["p0"]) * _inv(F.col("n0")) + t["p1"] * (1 - t["p1"]) * _inv(F.col("n1")))
    pc = _power_columns(F.col("n0"), F.col("n1"), t["p0"], effect, z_a, Z_80)
    dur = duration(exposures, experiments, min_days)
    ctrl = experiments.select("experiment_id", "control_variant")
    d_ctrl = dur.join(ctrl, "experiment_id").where(F.col("variant") == F.col("control_variant")).select(
        "experiment_id", F.col("days_covered").alias("_d0"))
    d_var = dur.select("experiment_id", "variant", F.col("days_covered").alias("_d1"))
    p = (p.join(d_var, ["experiment_id", "variant"], "left")
         .join(d_ctrl, "experiment_id", "left"))
    days = F.least(F.col("_d0"), F.col("_d1"))
    p_value = t["p_value"]
    decision = (F.when((F.col("n0") == 0) | days.isNull() | (days < min_days), F.lit("too_short"))
                .when(p_value < alpha, F.lit("significant"))
                .otherwise(F.lit("not_significant")))
    return p.select(
        "experiment_id", "variant", "n0", "n1", t["p0"].alias("p0"), t["p1"].alias("p1"),
        (t["p1"] - t["p0"]).alias("abs_lift"), p_value.alias("p_value"),
        ((t["p1"] - t["p0"]) - half).alias("ci_low"), ((t["p1"] - t["p0"]) + half).alias("ci_high"),
        pc["mde"].alias("mde"), days.cast("int").alias("days_covered"), decision.alias("decision"))


def button_ctr(units: DataFrame, events: DataFrame, element: str = "buy_button") -> DataFrame:
    """Impressions, clicks and click-through rate of one interface element
    per experiment and variant, counting each unit's events from its first
    exposure to the experiment's end."""
    ev = (events.where((F.col("element") == element) & F.col("user_id").isNotNull()
                       & F.col("event_type").isin("impression", "click"))
          .select("event_id", "user_id", "event_time", "event_type"))
    ev = distinct_events(ev)
    u = units.select("experiment_id", "user_id", "variant", "first_exposed_at", "ended_at")
    j = u.join(ev, "user_id").where(
        (F.col("event_time") >= F.col("first_exposed_at"))
        & (F.col("ended_at").isNull() | (F.col("event_time") < F.col("ended_at"))))
    per = j.groupBy("experiment_id", "variant").agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"))
    sizes = units.groupBy("experiment_id", "variant").agg(F.count(F.lit(1)).alias("users"))
    out = sizes.join(per, ["experiment_id", "variant"], "left")
    imp = F.coalesce(F.col("impressions"), F.lit(0)).cast("long")
    clk = F.coalesce(F.col("clicks"), F.lit(0)).cast("long")
    return out.select("experiment_id", "variant", "users", imp.alias("impressions"),
                      clk.alias("clicks"), F.when(imp > 0, clk / imp).alias("ctr"))


def variant_conflicts(exposures: DataFrame, experiments: DataFrame) -> DataFrame:
    """Users whose counted exposures in one experiment show more than one
    variant, with those variants sorted, the exposure count and the first
    exposure time."""
    c = counted_exposures(exposures, experiments)
    g = c.groupBy("experiment_id", "user_id").agg(
        F.array_sort(F.collect_set("variant")).alias("variants"),
        F.count(F.lit(1)).alias("n_exposures"),
        F.min("exposed_at").alias("first_exposed_at"))
    return g.where(F.size("variants") > 1)


def chi_square_p_value(x, freedom: int):
    """Probability that a chi-square variable with ``freedom`` degrees of freedom is at
    least ``x``, by its finite sum: over powers of x/2 for an even number, plus the
    normal tail for an odd one."""
    term, total = (F.lit(1.0), F.lit(0.0)) if freedom % 2 == 0 else (F.sqrt(x), F.lit(0.0))
    for i in range(freedom // 2):
        total = total + term
        term = term * x / (2 * (i + 1) if freedom % 2 == 0 else 2 * i + 3)
    if freedom % 2 == 0:
        return F.exp(-x / 2) * total
    return 2 * normal_cdf(-F.sqrt(x)) + F.exp(-x / 2) * total * math.sqrt(2 / math.pi)


def sample_ratio_mismatch(units: DataFrame, plan: DataFrame) -> DataFrame:
    """Per planned experiment, a chi-square test of its users per variant against the
    planned shares. Users in variants outside the plan are counted but not tested.

    Users are counted per variant first; everything after works on a row per variant."""
    plan = (plan.where("planned_pct > 0").dropDuplicates(["experiment_id", "variant"])
            .select("experiment_id", "variant", "planned_pct"))
    seen = units.groupBy("experiment_id", "variant").agg(F.count("*").alias("n"))
    known = plan.select("experiment_id").distinct()
    rows = (plan.join(seen, ["experiment_id", "variant"], "full")
            .join(known, "experiment_id", "left_semi").withColumn("n", F.coalesce("n", F.lit(0))))
    planned = F.col("planned_pct").isNotNull()
    sums = rows.groupBy("experiment_id").agg(
        F.count_if(planned).alias("variants"), F.sum(F.when(planned, F.col("n")).otherwise(0)).alias("users"),
        F.sum(F.when(planned, F.lit(0)).otherwise(F.col("n"))).alias("unplanned_users"), F.sum("planned_pct").alias("_pct"))
    expected = F.col("users") * F.col("planned_pct") / F.col("_pct")
    tested = (rows.where(planned).join(sums.where("users > 0 and variants > 1"), "experiment_id")
              .groupBy("experiment_id").agg(F.sum((F.col("n") - expected) * (F.col("n") - expected) / expected).alias("chi_square")))
    p_value = F.lit(None).cast("double")
    for (variants,) in sums.select("variants").distinct().collect():  # from the small plan
        if variants > 1:
            p_value = F.when(F.col("variants") == variants, chi_square_p_value(F.col("chi_square"), variants - 1)).otherwise(p_value)
    return (sums.join(tested, "experiment_id", "left")
            .select("experiment_id", "variants", "users", "unplanned_users", "chi_square", p_value.alias("p_value")))
