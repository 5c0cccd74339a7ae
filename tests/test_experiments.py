"""A/B statistics against worked examples and a direct computation."""

import datetime as dt
import math
from decimal import Decimal
from statistics import NormalDist, mean, median, variance

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import experiments as X
from ledgerlens.operators.quantiles import exact_median


def _units(spark, n0, c0, n1, c1, control="control", treat="treatment"):
    rows = [("e", i, control, i < c0) for i in range(n0)] + \
           [("e", n0 + i, treat, i < c1) for i in range(n1)]
    return (spark.createDataFrame(rows, "experiment_id string, user_id long, variant string, converted boolean")
            .withColumn("control_variant", F.lit(control)))


def test_significance_worked_example(spark):
    r = X.significance(_units(spark, 10000, 500, 10000, 525)).first()
    assert (r.n0, r.c0, r.n1, r.c1) == (10000, 500, 10000, 525)
    assert round(r.z, 6) == 0.801682
    assert round(r.p_value, 6) == 0.422737
    assert round(r.ci_low, 6) == -0.003612 and round(r.ci_high, 6) == 0.008612


def test_power_worked_example(spark):
    r = X.power(_units(spark, 10000, 500, 10000, 500)).first()
    assert round(r.mde, 6) == 0.008635
    assert r.n_required == 119303
    assert round(r.power, 6) == 0.128101


def test_lift_and_missing_control(spark):
    u = _units(spark, 4, 1, 5, 2).unionByName(
        spark.createDataFrame([("f", 99, "treatment", True, "control")],
                              "experiment_id string, user_id long, variant string, converted boolean, "
                              "control_variant string"))
    got = {(r.experiment_id, r.variant): r for r in X.lift(u).collect()}
    assert got[("e", "control")].abs_lift == 0.0
    assert math.isclose(got[("e", "treatment")].rel_lift, (0.4 - 0.25) / 0.25)
    assert got[("f", "treatment")].control_rate is None and got[("f", "treatment")].rel_lift is None
    sig = {r.experiment_id: r for r in X.significance(u).collect()}
    assert sig["f"].n0 == 0 and sig["f"].z is None and sig["f"].p_value is None


def test_exact_median_against_python(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 1001), ("d", 1000)):
        for _ in range(n):
            rows.append((g, rnd.randrange(0, 10 ** 9)))
    rows += [("e", 5)] * 500 + [("e", 7)] * 501  # many equal values in one bin
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", 10 ** 7).collect()}
    want = {}
    for g in "abcde":
        want[g] = float(median([v for k, v in rows if k == g]))
    assert got == want


def test_time_to_purchase_approx_rank_bound(spark, sf001):
    from ledgerlens.plans import experiment_reports as E
    units = E._units(spark, sf001)
    hours = {}
    for r in units.where("converted").collect():
        h = (r.first_order_at - r.first_exposed_at) / dt.timedelta(hours=1)
        hours.setdefault((r.experiment_id, r.variant), []).append(h)
    for r in E.time_to_purchase_approx(spark, sf001).collect():
        vals = sorted(hours[(r.experiment_id, r.variant)])
        n = len(vals)
        mid = math.ceil(n / 2)
        tol = max(1, int(0.01 * n))
        ok = [vals[k - 1] for k in range(max(1, mid - tol), min(n, mid + tol) + 1)]
        assert any(math.isclose(r.median_hours, v, abs_tol=1e-9) for v in ok)
        assert r.buyers == n


def test_audit_decisions(spark, sf001):
    from ledgerlens.plans import experiment_reports as E
    sig = {(r.experiment_id, r.variant): r for r in E.significance(spark, sf001).collect()}
    for r in E.audit(spark, sf001).collect():
        s = sig[(r.experiment_id, r.variant)]
        assert r.p_value == s.p_value
        if r.days_covered is None or r.days_covered < 7 or r.n0 == 0:
            assert r.decision == "too_short"
        else:
            assert r.decision == ("significant" if r.p_value is not None and r.p_value < 0.05 else "not_significant")


def test_guardrail_variance_matches_direct(spark, sf001):
    from ledgerlens.plans import experiment_reports as E
    from ledgerlens.sources.tables import read_table
    units = E._units(spark, sf001)
    orders = read_table(spark, sf001, "shop_orders")
    g = {(r.experiment_id, r.variant): r for r in X.guardrails(units, orders).collect()}
    wo = X._window_orders(units, orders).where(F.lower(F.trim("status")) == "completed").collect()
    rev = {}
    for r in wo:
        if r.amount is not None:
            rev[(r.experiment_id, r.user_id)] = rev.get((r.experiment_id, r.user_id), 0) + float(r.amount)
    per = {}
    for u in units.collect():
        per.setdefault((u.experiment_id, u.variant), []).append(rev.get((u.experiment_id, u.user_id), 0.0))
    for k, xs in per.items():
        n = len(xs)
        mean = sum(xs) / n
        var = sum((x - mean) ** 2 for x in xs) / (n - 1) if n > 1 else None
        assert math.isclose(g[k].revenue_per_user, mean, rel_tol=1e-12, abs_tol=1e-12)
        assert (var is None and g[k].revenue_var is None) or math.isclose(g[k].revenue_var, var, rel_tol=1e-9)


def _direct_tests(units, by=None):
    """Two-proportion tests of each variant against its experiment's
    control (within each segment when ``by`` is given), from unit rows."""
    Phi = NormalDist().cdf
    counts = {}
    for u in units:
        key = (u.experiment_id, getattr(u, by) if by else None)
        n, c = counts.setdefault(key, {}).get(u.variant, (0, 0))
        counts[key][u.variant] = (n + 1, c + int(u.converted))
    control = {u.experiment_id: u.control_variant for u in units}
    out = {}
    for (exp, seg), per in counts.items():
        n0, c0 = per.get(control[exp], (0, 0))
        for v, (n1, c1) in per.items():
            if v == control[exp]:
                continue
            z = pv = None
            if n0 and n1:
                p = (c0 + c1) / (n0 + n1)
                se = math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
                if se > 0:
                    z = (c1 / n1 - c0 / n0) / se
                    pv = 2 * (1 - Phi(abs(z)))
            out[(exp, seg, v)] = (n0, c0, n1, c1, z, pv)
    return out


def _close(a, b, tol):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


@pytest.mark.parametrize("by", [None, "platform", "user_type"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tests_match_direct_computation(spark, request, which, by):
    from ledgerlens.sources.tables import read_table
    folder = request.getfixturevalue(which)
    t = {n: read_table(spark, folder, n) for n in ("ab_exposures", "experiments", "shop_orders")}
    units = X.exposure_units(t["ab_exposures"], t["experiments"], t["shop_orders"], keep_internal=True)
    want = _direct_tests(units.collect(), by)
    got_df = X.significance(units) if by is None else X.segments(units, by)
    got = {(r.experiment_id, r[by] if by else None, r.variant): r for r in got_df.collect()}
    assert got.keys() == want.keys()
    for k, (n0, c0, n1, c1, z, pv) in want.items():
        r = got[k]
        assert (r.n0, r.c0, r.n1, r.c1) == (n0, c0, n1, c1)
        assert _close(r.z, z, 1e-9) and _close(r.p_value, pv, 1e-7)


def test_sample_ratio_mismatch_by_hand(spark):
    """Made-up unit counts, with p-values from published chi-square tables."""
    units = spark.createDataFrame([("x", v) for v, n in (("a", 5100), ("b", 4900), ("other", 7)) for _ in range(n)]
                                  + [("y", v) for v, n in (("a", 60), ("b", 40), ("c", 50)) for _ in range(n)] + [("none", "a")],
                                  "experiment_id string, variant string")
    plan = spark.createDataFrame([("x", "a", 50.0), ("x", "b", 50.0), ("x", "b", 50.0), ("x", "zero", 0.0), ("y", "a", 1.0), ("y", "b", 1.0),
                                  ("y", "c", 1.0), ("empty", "a", 1.0), ("empty", "b", 1.0)], "experiment_id string, variant string, planned_pct double")
    got = {r.experiment_id: tuple(r)[1:] for r in X.sample_ratio_mismatch(units, plan).collect()}
    assert got["x"] == (2, 10000, 7, 4.0, pytest.approx(0.0455003, abs=1e-7))
    assert got["y"] == (3, 150, 0, pytest.approx(4.0), pytest.approx(0.1353353, abs=1e-7))
    assert got["empty"] == (2, 0, 0, None, None) and set(got) == {"x", "y", "empty"}
    for freedom, x in ((3, 7.8147279), (4, 9.4877290), (5, 11.0704977), (6, 12.5915872)):
        (r,) = spark.range(1).select(X.chi_square_p_value(F.lit(x), freedom)).collect()
        assert r[0] == pytest.approx(0.05, abs=1e-7)


def _revenue_units(spark, spent):
    """Units exposed on 10 March and their completed orders: (variant, earlier amounts, later amounts) each."""
    start = dt.datetime(2025, 3, 10)
    units = [("e", i, v, start, None, "control") for i, (v, _, _) in enumerate(spent)]
    orders = [(i, start + dt.timedelta(days=d), Decimal(a), " Completed") for i, (_, x, y) in enumerate(spent)
              for d, amounts in ((-5, x), (3, y)) for a in amounts]
    return (spark.createDataFrame(units, "experiment_id string, user_id long, variant string, first_exposed_at timestamp_ntz, "
                                         "ended_at timestamp_ntz, control_variant string"),
            spark.createDataFrame([(n, *o) for n, o in enumerate(orders)] + [(900, 0, start, Decimal(500), "failed")],
                                  "order_id long, user_id long, order_date timestamp_ntz, amount decimal(18,2), status string"))


def test_revenue_test_against_a_direct_computation(spark):
    spent = [("control", ["10.00"], ["12.50"]), ("control", [], []), ("control", ["4.00", "5.00"], ["8.25", "1.00"]), ("control", ["1.00"], []),
             ("new", ["20.00"], ["31.00"]), ("new", [], ["2.00"]), ("new", ["7.00"], ["9.99"])]
    r = X.revenue_test(*_revenue_units(spark, spent)).first()
    x, y = ([sum(map(float, s[i])) for s in spent] for i in (1, 2))
    mx, my = mean(x), mean(y)
    theta = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
    assert (r.variant, r.n0, r.n1) == ("new", 4, 3) and math.isclose(r.theta, theta)
    for values, got in ((y, (r.diff, r.se, r.p_value)), ([b - theta * a for a, b in zip(x, y)], (r.adj_diff, r.adj_se, r.adj_p_value))):
        diff = mean(values[4:]) - mean(values[:4])
        se = math.sqrt(variance(values[:4]) / 4 + variance(values[4:]) / 3)
        assert all(math.isclose(a, b, abs_tol=1e-7) for a, b in zip(got, (diff, se, 2 * (1 - NormalDist().cdf(abs(diff / se))))))
    assert r.adj_se < r.se


def test_revenue_test_without_comparison(spark):
    r = X.revenue_test(*_revenue_units(spark, [("control", [], ["3.00"]), ("new", [], ["5.00"]), ("new", [], ["5.00"])])).first()
    assert (r.diff, r.se, r.p_value, r.theta, r.adj_diff) == (2.0, None, None, 0.0, 2.0)
    r = X.revenue_test(*_revenue_units(spark, [("new", [], ["5.00"]), ("new", ["1.00"], ["5.00"])])).first()
    assert (r.n0, r.n1, r.diff, r.se, r.p_value, r.theta) == (0, 2, None, None, None, 0.0)
    same = X.revenue_test(*_revenue_units(spark, [(v, [], ["5.00"]) for v in ("control", "control", "new", "new")])).first()
    assert (same.diff, same.se, same.p_value) == (0.0, 0.0, None)


def test_a_busy_user_is_split_over_tasks(spark, workdir):
    """One made-up user has nearly all orders; the join that meets them must be a split one."""
    start = dt.datetime(2025, 3, 10)
    spark.range(20).select(F.lit("e").alias("experiment_id"), F.col("id").alias("user_id"), F.lit("new").alias("variant"),
                           F.lit(start).cast("timestamp_ntz").alias("first_exposed_at"), F.lit(None).cast("timestamp_ntz").alias("ended_at"),
                           F.lit("control").alias("control_variant")).write.parquet(f"{workdir}/units")
    spark.range(400000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 50 > 0, 1).otherwise(F.col("id") % 20).alias("user_id"),
                               F.lit(start).cast("timestamp_ntz").alias("order_date"), F.lit(1).cast("decimal(18,2)").alias("amount"),
                               F.lit("completed").alias("status")).write.parquet(f"{workdir}/orders")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        result = X.guardrails(*(spark.read.parquet(f"{workdir}/{t}") for t in ("units", "orders")))
        assert result.collect()[0].orders == 400000
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
