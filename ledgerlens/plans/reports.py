"""Ready-to-run reports over an export folder.

Each function takes a ``SparkSession`` and the folder holding the exported
Parquet tables and returns the report as a lazy DataFrame.  They are thin:
the logic lives in :mod:`ledgerlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import commerce
from ledgerlens.operators.diagnostics import daily_visits
from ledgerlens.sources.tables import read_table


def top_countries_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.top_countries(read_table(spark, folder, "shop_users"))


def monthly_conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.monthly_conversion(read_table(spark, folder, "shop_users"),
                                       read_table(spark, folder, "shop_orders"))


def monthly_conversion_per_user_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.monthly_conversion(read_table(spark, folder, "shop_users"),
                                       read_table(spark, folder, "shop_orders"),
                                       denominator="users")


def monthly_conversion_approx_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.monthly_conversion_approx(read_table(spark, folder, "shop_users"),
                                              read_table(spark, folder, "shop_orders"))


def never_completed_users_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.never_completed_users(read_table(spark, folder, "shop_orders"))


def cohort_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.cohort_retention(read_table(spark, folder, "shop_users"),
                                     read_table(spark, folder, "shop_events"))


def cohort_retention_curve_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.cohort_retention_curve(read_table(spark, folder, "shop_users"),
                                           read_table(spark, folder, "shop_events"))


def cohort_retention_approx_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.cohort_retention_approx(read_table(spark, folder, "shop_users"),
                                            read_table(spark, folder, "shop_events"))


def weekly_aov_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.weekly_aov_growth(read_table(spark, folder, "shop_orders"))


def user_order_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.user_order_summary(read_table(spark, folder, "shop_orders"))


def orphan_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.orphan_orders(read_table(spark, folder, "shop_orders"),
                                  read_table(spark, folder, "shop_users"))


def repeat_purchase_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.repeat_purchase_rate(read_table(spark, folder, "shop_users"),
                                         read_table(spark, folder, "shop_orders"))


def cohort_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.cohort_revenue(read_table(spark, folder, "shop_users"), read_table(spark, folder, "shop_orders"))


def traffic_source_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.traffic_source_revenue(read_table(spark, folder, "shop_orders"),
                                           daily_visits(read_table(spark, folder, "shop_events")))


def acquisition_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.acquisition_quality(*[read_table(spark, folder, t) for t in ("shop_users", "shop_orders", "shop_events")])
