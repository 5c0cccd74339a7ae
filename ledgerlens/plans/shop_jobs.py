"""Batch jobs that write tables: clean ingests and the shop KPI refresh.

Every job takes its output location as an argument and overwrites what it
wrote before, so a rerun replaces outputs instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import commerce
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import ShopSnapshot, distinct_orders, distinct_users, read_table

#: Characters stripped around a typed country code, as a regex class:
#: space, tab and the zero-width space U+200B.
COUNTRY_PADDING = r"[ \t\u200B]"


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user with ``country_clean``: the country without
    surrounding spaces, tabs and zero-width spaces, upper-cased; NULL when
    nothing is left.  Other spellings are kept, upper-cased."""
    pad = COUNTRY_PADDING
    stripped = F.regexp_replace(F.col("country"), f"^{pad}+|{pad}+$", "")
    clean = F.when(stripped != "", F.upper(stripped))
    cols = [c for c in users.columns if c != "country_clean"]
    return distinct_users(users.select(*cols)).select(*cols, clean.alias("country_clean"))


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order with ``status_clean`` (trimmed, lower case) and
    ``promo_code_clean`` (trimmed, upper case)."""
    cols = [c for c in orders.columns if c not in ("status_clean", "promo_code_clean")]
    return distinct_orders(orders.select(*cols)).select(
        *cols, F.lower(F.trim("status")).alias("status_clean"),
        F.upper(F.trim("promo_code")).alias("promo_code_clean"))


def ingest_users(users: DataFrame, path: str) -> str:
    clean_users(users).write.mode("overwrite").parquet(path)
    return path


def ingest_orders(orders: DataFrame, path: str, quarantine_path: str) -> str:
    """Write dated orders to ``path`` (partitioned by order month) and orders
    without a date to ``quarantine_path`` with the reason."""
    dated = F.col("order_date").isNotNull()
    # both filters reach the Parquet scan; copies are identical, so filtering
    # before deduplication gives the same rows
    (clean_orders(orders.where(dated))
     .withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("order_month").parquet(path))
    (clean_orders(orders.where(~dated))
     .withColumn("reason", F.lit("missing order_date"))
     .write.mode("overwrite").parquet(quarantine_path))
    return path


def users_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    path = job_dir(spark, "users_clean", folder)
    ingest_users(read_table(spark, folder, "shop_users"), path)
    return spark.read.parquet(path)


def orders_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    path = job_dir(spark, "orders_clean", folder)
    ingest_orders(read_table(spark, folder, "shop_orders"), path, job_dir(spark, "orders_quarantine", folder))
    return spark.read.parquet(path).drop("order_month")


KPI_REPORTS = ("top_countries", "monthly_conversion", "never_completed_users",
               "cohort_retention", "weekly_aov_growth")


def refresh_kpis(snapshot: ShopSnapshot, output: str) -> DataFrame:
    """Compute the five standard shop reports from one snapshot of users,
    orders and events, write each as its own table under ``output`` and
    return (report, row_count) for the written tables."""
    s = snapshot
    reports = {
        "top_countries": commerce.top_countries(s.shop_users),
        "monthly_conversion": commerce.monthly_conversion(s.shop_users, s.shop_orders),
        "never_completed_users": commerce.never_completed_users(s.shop_orders),
        "cohort_retention": commerce.cohort_retention(s.shop_users, s.shop_events),
        "weekly_aov_growth": commerce.weekly_aov_growth(s.shop_orders),
    }
    out = output.rstrip("/")
    counts = []
    for name in KPI_REPORTS:
        reports[name].write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(s.spark.read.parquet(f"{out}/{name}")
                      .select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def commerce_kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_kpis(ShopSnapshot(spark, folder), job_dir(spark, "commerce_kpi_refresh", folder))
