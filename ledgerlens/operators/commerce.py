"""Shop reports: registrations, conversion, buyers, retention and order value.

Every function maps raw export DataFrames (``shop_users``, ``shop_orders``,
``shop_events`` as delivered, repeated rows included) to a report DataFrame.
Repeated rows are removed inside the functions, on the key each report is
defined over, so callers pass the raw tables.

Plans are written so that heavy keys never funnel into one task: counts are
pre-aggregated before any join, the event side of a join is the streamed
side (so adaptive execution can split a hot user across tasks), and the only
unpartitioned windows run over a handful of rows per week or per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    cents,
    clean_lower,
    elapsed_days,
    floor_div,
    mean_of_cents,
    month_label,
    monday_week_label,
    percent_half_up,
    round_ratio_half_up,
)
from ledgerlens.functions.literals import ts_ntz
from ledgerlens.operators.joins import join_busy_keys
from ledgerlens.sources.tables import distinct_orders, distinct_users


def top_countries(users: DataFrame, start: str = "2024-01-01",
                  end: str = "2025-01-01", k: int = 10) -> DataFrame:
    """The ``k`` countries with most registrations in ``[start, end)``.

    Countries are grouped exactly as stored (case, spaces, the empty string
    and NULL are groups of their own); each user counts once; ties go to
    the smaller country in binary order, NULL last."""
    reg = F.col("registration_date")
    counts = (users.where((reg >= ts_ntz(start)) & (reg < ts_ntz(end)))
              .groupBy("country")
              .agg(F.count_distinct("user_id").alias("user_cnt")))
    order = [F.desc("user_cnt"), F.asc_nulls_last("country")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "country", "user_cnt")


def _orders_per_user(orders: DataFrame) -> DataFrame:
    """Number of distinct orders of every user that has one."""
    return (distinct_orders(orders.select("order_id", "user_id"))
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_orders")))


def monthly_conversion(users: DataFrame, orders: DataFrame,
                       denominator: str = "joined_rows") -> DataFrame:
    """Registered users, buyers and conversion percentage per registration
    month.

    ``denominator='joined_rows'`` counts a user once per order, as a
    users-orders join does; ``'users'`` counts every user once.  Any order of
    any status or date makes a buyer."""
    if denominator not in ("joined_rows", "users"):
        raise ValueError("denominator must be 'joined_rows' or 'users'")
    u = distinct_users(users.select("user_id", "registration_date")).select(
        "user_id", month_label("registration_date").alias("month"))
    per_user = u.join(_orders_per_user(orders), "user_id", "left")
    weight = (F.coalesce(F.col("n_orders"), F.lit(1)) if denominator == "joined_rows"
              else F.lit(1))
    agg = per_user.groupBy("month").agg(
        F.sum(weight).cast("long").alias("total_users"),
        F.count("n_orders").alias("total_buyers"))
    return agg.select(
        "month", "total_users", "total_buyers",
        percent_half_up(F.col("total_buyers"), F.col("total_users")).alias("conversion_rate"))


def monthly_conversion_approx(users: DataFrame, orders: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """Per-user monthly conversion with HyperLogLog++ distinct counts.

    Neither users nor orders are deduplicated by a shuffle on their key:
    sketches ignore repeats.  The only exchange of user rows is the join
    with the (pre-aggregated, one row per user) set of buyers."""
    buyers = (orders.where(F.col("user_id").isNotNull())
              .select("user_id").distinct().withColumn("_buyer", F.lit(True)))
    u = users.select("user_id", month_label("registration_date").alias("month"))
    joined = u.join(buyers, "user_id", "left")
    agg = joined.groupBy("month").agg(
        F.approx_count_distinct("user_id", rsd).alias("total_users"),
        F.approx_count_distinct(F.when(F.col("_buyer"), F.col("user_id")), rsd).alias("total_buyers"))
    agg = agg.select("month", "total_users",
                     F.least(F.col("total_buyers"), F.col("total_users")).alias("total_buyers"))
    return agg.select("month", "total_users", "total_buyers",
                      percent_half_up(F.col("total_buyers"), F.col("total_users")).alias("conversion_rate"))


def never_completed_users(orders: DataFrame, more_than: int = 3,
                          success: str = "completed") -> DataFrame:
    """Users with more than ``more_than`` orders and none whose status is
    exactly ``success`` (case and spaces matter; NULL is not a success)."""
    o = distinct_orders(orders.select("order_id", "user_id", "status")).where(
        F.col("user_id").isNotNull())
    agg = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_cnt"),
        F.count_if(F.col("status") == success).alias("_ok"))
    return (agg.where((F.col("transaction_cnt") > more_than) & (F.col("_ok") == 0))
            .select("user_id", "transaction_cnt"))


def _registered(users: DataFrame) -> DataFrame:
    return distinct_users(users.select("user_id", "registration_date")).select(
        "user_id", "registration_date",
        month_label("registration_date").alias("cohort_month"))


def _active_days(users: DataFrame, events: DataFrame, max_day: int) -> DataFrame:
    """(user_id, cohort_month, day_n) for every elapsed day 0..max_day on which the user
    had an event.  The rows are dealt out anew by user and day after the join,
    so adaptive execution may split a very active user's part of the join
    over several tasks, and no task gets all of a user's events."""
    # repeated user rows go with the final distinct; removing them here would keep Spark from splitting the join
    reg = users.where(F.col("registration_date").isNotNull()).select(
        "user_id", "registration_date", month_label("registration_date").alias("cohort_month"))
    ev = events.where(F.col("user_id").isNotNull()).select("user_id", "event_time")
    j = ev.join(reg, "user_id")
    day = elapsed_days("event_time", "registration_date")
    return (j.select("user_id", "cohort_month", day.alias("day_n"))
            .where((F.col("day_n") >= 0) & (F.col("day_n") <= max_day))
            .repartition("user_id", "day_n").distinct())


def cohort_retention(users: DataFrame, events: DataFrame,
                     days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Cohort size and the percentage of users active exactly N whole days
    after registering, for each N in ``days``, per registration month."""
    u = _registered(users)
    active = _active_days(users, events, max(days)).where(F.col("day_n").isin(list(days)))
    flags = active.groupBy("user_id").agg(
        *[F.max((F.col("day_n") == n).cast("int")).alias(f"_d{n}") for n in days])
    per_user = u.join(flags, "user_id", "left")
    agg = per_user.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("total_users"),
        *[F.sum(F.coalesce(F.col(f"_d{n}"), F.lit(0))).alias(f"_a{n}") for n in days])
    return agg.select(
        "cohort_month", "total_users",
        *[percent_half_up(F.col(f"_a{n}"), F.col("total_users")).alias(f"retention_day{n}")
          for n in days])


def cohort_retention_curve(users: DataFrame, events: DataFrame, max_day: int = 30) -> DataFrame:
    """Retention of every registration cohort on each day 0..max_day."""
    u = _registered(users)
    sizes = u.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (_active_days(users, events, max_day)
              .groupBy("cohort_month", "day_n").agg(F.count(F.lit(1)).alias("active_users")))
    grid = sizes.select("cohort_month", "cohort_users",
                        F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day_n"))
    out = grid.join(active, ["cohort_month", "day_n"], "left")
    return out.select(
        "cohort_month", F.col("day_n").cast("int").alias("day_n"), "cohort_users",
        F.coalesce(F.col("active_users"), F.lit(0)).alias("active_users"),
        percent_half_up(F.coalesce(F.col("active_users"), F.lit(0)),
                        F.col("cohort_users")).alias("retention"))


def cohort_retention_approx(users: DataFrame, events: DataFrame,
                            days: Sequence[int] = (1, 7, 30), rsd: float = 0.01) -> DataFrame:
    """Cohort retention with HyperLogLog++ counts: no per-user exchange.

    Cohort sizes and active users per cohort are sketched with partial
    aggregation on the map side, so only one small row per cohort and task
    is shuffled after the events-users join."""
    u = users.select("user_id", "registration_date",
                     month_label("registration_date").alias("cohort_month"))
    sizes = u.groupBy("cohort_month").agg(
        F.approx_count_distinct("user_id", rsd).alias("total_users"))
    ev = events.where(F.col("user_id").isNotNull()).select("user_id", "event_time")
    j = ev.join(u.where(F.col("registration_date").isNotNull()), "user_id")
    day = elapsed_days("event_time", "registration_date")
    act = (j.where(day.isin(list(days)))
           .groupBy("cohort_month")
           .agg(*[F.approx_count_distinct(F.when(day == n, F.col("user_id")), rsd).alias(f"_a{n}")
                  for n in days]))
    out = sizes.join(act, "cohort_month", "left")
    return out.select(
        "cohort_month", "total_users",
        *[percent_half_up(F.least(F.coalesce(F.col(f"_a{n}"), F.lit(0)), F.col("total_users")),
                          F.col("total_users")).alias(f"retention_day{n}") for n in days])


def weekly_aov_growth(orders: DataFrame) -> DataFrame:
    """Mean order amount per Monday-based week and its percentage change from
    the previous week that has orders.

    Means and changes are rounded exactly on integer cents (halves away from
    zero); the change uses the rounded means.  The window that looks back
    one week runs over one row per week, so it stays tiny at any scale."""
    o = distinct_orders(orders.select("order_id", "order_date", "amount"))
    weekly = o.groupBy(monday_week_label("order_date").alias("week_num")).agg(
        F.sum(cents("amount")).alias("_c"), F.count("amount").alias("_n"))
    c, n = F.col("_c"), F.col("_n")
    aov_cents = F.when(n > 0, F.when(c < 0, -1).otherwise(1)
                       * floor_div(F.abs(c) * 2 + n, n * 2))
    weekly = weekly.select("week_num", aov_cents.alias("_a"))
    prev = F.lag("_a").over(Window.orderBy(F.asc_nulls_first("week_num")))
    weekly = weekly.select("week_num", "_a", prev.alias("_p"))
    return weekly.select(
        "week_num",
        (F.col("_a") / 100.0).alias("AOV"),
        (F.col("_p") / 100.0).alias("prev_AOV"),
        round_ratio_half_up((F.col("_a") - F.col("_p")) * 100, F.col("_p")).alias("percent_change"),
    ).orderBy(F.asc_nulls_first("week_num"))


def user_order_summary(orders: DataFrame) -> DataFrame:
    """One row per buyer: order counts, completed orders, exact amounts and
    first and last order time.  Users unknown to the user table are kept."""
    o = distinct_orders(orders.select("order_id", "user_id", "order_date", "amount", "status")).where(
        F.col("user_id").isNotNull())
    done = clean_lower("status") == "completed"
    return o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum(F.when(done, F.col("amount"))).cast("decimal(28,2)").alias("completed_amount"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"))


def orphan_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders naming a user id that is absent from the user table (guest
    orders with a NULL user are not orphans).  An anti join: the user side
    needs no deduplication, and order rows are deduplicated first."""
    o = distinct_orders(orders).where(F.col("user_id").isNotNull())
    return o.join(users.select("user_id"), "user_id", "left_anti").select(*orders.columns)


def repeat_purchase_rate(users: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Per registration month: buyers, and the percentage of them whose second
    order came at most ``days`` times 24 hours after the first.

    Spark keeps a user's two earliest orders in every task before it shuffles them,
    so a user with many orders is never gathered."""
    o = distinct_orders(orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
                        .select("order_id", "user_id", "order_date"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date", "order_id"))
    soon = F.max("order_date") <= F.min("order_date") + F.make_dt_interval(F.lit(days))
    buyers = (o.withColumn("_place", place).where("_place <= 2").groupBy("user_id")
              .agg(((F.count("*") == 2) & soon).alias("_repeat")))
    agg = _registered(users).join(buyers, "user_id", "left").groupBy("cohort_month").agg(
        F.count("_repeat").alias("total_buyers"), F.count_if("_repeat").alias("repeat_buyers"))
    return agg.select("*", percent_half_up(F.col("repeat_buyers"), F.col("total_buyers")).alias("repeat_rate"))


def cohort_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue of completed orders per monthly registration cohort, month by month
    after registration, with its running total and that total per registered user.

    Every cohort has a row for each calendar month up to the last one with any order.
    Orders are summed per user and month before they meet the users."""
    dated = orders.where(F.col("order_date").isNotNull())
    month = F.trunc("order_date", "month")
    spent = (distinct_orders(dated.select("order_id", "user_id", "order_date", "amount", "status"))
             .where(F.col("user_id").isNotNull() & (clean_lower("status") == "completed"))
             .groupBy("user_id", month.alias("_month")).agg(F.sum(cents("amount")).alias("_c")))
    cohorts = distinct_users(users.where(F.col("registration_date").isNotNull()).select("user_id", "registration_date")).select(
        "user_id", F.trunc("registration_date", "month").alias("_cohort"))

    def months(later: str, earlier: str) -> Column:
        return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)

    revenue = (cohorts.join(spent, "user_id").withColumn("month_n", months("_month", "_cohort")).where("month_n >= 0")
               .groupBy("_cohort", "month_n").agg(F.sum("_c").alias("_c")))
    last = dated.agg(F.max(month).alias("_last"))
    grid = (cohorts.groupBy("_cohort").agg(F.count("*").alias("cohort_users")).withColumn("_last", last.scalar())
            .where(F.col("_cohort") <= F.col("_last"))
            .select("_cohort", "cohort_users", F.explode(F.sequence(F.lit(0), months("_last", "_cohort"))).alias("month_n")))
    so_far = Window.partitionBy("_cohort").orderBy("month_n")  # a row per month
    filled = (grid.join(revenue, ["_cohort", "month_n"], "left").withColumn("_c", F.coalesce("_c", F.lit(0)))
              .withColumn("_total", F.sum("_c").over(so_far)))
    return filled.select(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "month_n", "cohort_users",
                         (F.col("_c").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("revenue"),
                         (F.col("_total").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("cumulative_revenue"),
                         mean_of_cents(F.col("_total"), F.col("cohort_users")).alias("revenue_per_user"))


def traffic_source_revenue(orders: DataFrame, visits: DataFrame, days: int = 30) -> DataFrame:
    """Revenue of completed orders per month and traffic source of the buyer's visits in
    the ``days`` days up to the order: once credited whole to the latest visit, once
    shared equally by all visits.

    ``visits`` has a row per user and day. Orders without a visit are credited to a
    NULL source. A busy user's visits are dealt over several tasks; per order they are
    counted by source before they are shuffled, so an order has a row per source."""
    bought = (distinct_orders(orders.select("order_id", "user_id", "order_date", "amount", "status"))
              .where(F.col("order_date").isNotNull() & F.col("amount").isNotNull() & (clean_lower("status") == "completed"))
              .select("order_id", "user_id", F.to_date("order_date").alias("_day"), cents("amount").alias("_c")))
    seen = (join_busy_keys(visits.select("user_id", "visit_date", "traffic_source"), bought, "user_id", "order_id")
            .where((F.col("visit_date") <= F.col("_day")) & (F.col("visit_date") >= F.date_sub("_day", days)))
            .groupBy("order_id", "traffic_source").agg(F.count("*").alias("_n"), F.max("visit_date").alias("_latest")))
    order = Window.partitionBy("order_id")
    shares = seen.select("order_id", "traffic_source", (F.col("_n") / F.sum("_n").over(order)).alias("_share"),
                         (F.col("_latest") == F.max("_latest").over(order)).alias("_last"))
    credited = (bought.join(shares, "order_id", "left")
                .withColumns({"_share": F.coalesce("_share", F.lit(1.0)), "_last": F.coalesce("_last", F.lit(True))}))
    sums = credited.groupBy(month_label("_day").alias("month"), "traffic_source").agg(
        F.count_if("_last").alias("last_visit_orders"), F.sum(F.when(F.col("_last"), F.col("_c")).otherwise(0)).alias("_whole"),
        (F.sum(F.col("_c") * F.col("_share")) / 100).alias("shared_revenue"))
    return sums.select("month", "traffic_source", "last_visit_orders",
                       (F.col("_whole").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("last_visit_revenue"), "shared_revenue")


def acquisition_quality(users: DataFrame, orders: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Per registration month and traffic source: users, those who came back after the
    first 24 hours, buyers and revenue, all within ``days`` times 24 hours of registering.

    Events and orders of a busy user are dealt over several tasks and reduced there."""
    acquired = distinct_users(users.where(F.col("registration_date").isNotNull())
                              .select("user_id", "registration_date", "traffic_source"))
    joined = acquired.select("user_id", F.col("registration_date").alias("_from"),
                             (F.col("registration_date") + F.make_dt_interval(F.lit(days))).alias("_until"))
    next_day = F.col("_from") + F.make_dt_interval(F.lit(1))
    returned = (join_busy_keys(joined, events.select("user_id", "event_id", "event_time"), "user_id", "event_id")
                .where((F.col("event_time") >= next_day) & (F.col("event_time") < F.col("_until")))
                .groupBy("user_id").agg(F.lit(True).alias("_returned")))
    completed = (distinct_orders(orders.select("order_id", "user_id", "order_date", "amount", "status"))
                 .where(clean_lower("status") == "completed").select("order_id", "user_id", "order_date", cents("amount").alias("_c")))
    bought = (join_busy_keys(joined, completed, "user_id", "order_id")
              .where((F.col("order_date") >= F.col("_from")) & (F.col("order_date") < F.col("_until")))
              .groupBy("user_id").agg(F.lit(True).alias("_bought"), F.sum("_c").alias("_c")))
    sums = (acquired.join(returned, "user_id", "left").join(bought, "user_id", "left")
            .groupBy(month_label("registration_date").alias("month"), "traffic_source")
            .agg(F.count("*").alias("users"), F.count("_returned").alias("returning_users"), F.count("_bought").alias("buyers"),
                 F.coalesce(F.sum("_c"), F.lit(0)).cast("decimal(26,0)").alias("_c")))
    return sums.select("month", "traffic_source", "users", "returning_users", "buyers",
                       (F.col("_c") / 100).cast("decimal(28,2)").alias("revenue"),
                       (F.col("_c").cast("double") / 100 / F.col("users")).alias("revenue_per_user"))
