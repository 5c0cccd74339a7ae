"""Ready-to-run conversion diagnostics over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import diagnostics as D
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_events")


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_visits(_events(spark, folder))


def _visits_around_split(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_visits(D.in_periods(_events(spark, folder)))


def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the visit table; return it read back."""
    path = job_dir(spark, "daily_visits", folder)
    _visits(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def click_through_rate(spark: SparkSession, folder: str) -> DataFrame:
    return D.click_through_rate(_events(spark, folder))


def conversion_change(spark: SparkSession, folder: str) -> DataFrame:
    return D.conversion_change(_visits_around_split(spark, folder))


def traffic_mix_effect(spark: SparkSession, folder: str) -> DataFrame:
    return D.traffic_mix_effect(_visits_around_split(spark, folder))


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return D.error_rate(_events(spark, folder))


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    return D.funnel(_events(spark, folder))


def funnel_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return D.funnel_by_platform(_events(spark, folder))


def funnel_step_change(spark: SparkSession, folder: str) -> DataFrame:
    return D.funnel_step_change(D.in_periods(_events(spark, folder)))


def promotion_end_effect(spark: SparkSession, folder: str) -> DataFrame:
    return D.promotion_end_effect(read_table(spark, folder, "shop_orders"),
                                  read_table(spark, folder, "promotions"))


def weekday_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return D.weekday_seasonality(_visits(spark, folder))


def daily_conversion_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_conversion(_visits(spark, folder))


def conversion_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.conversion_drop_alerts(D.daily_conversion(_visits(spark, folder)))


def conversion_drop_investigation(spark: SparkSession, folder: str) -> DataFrame:
    return D.conversion_drop_investigation(_visits_around_split(spark, folder))


def weekly_price_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.weekly_price_delivery_trend(read_table(spark, folder, "shop_orders"))


def gateway_error_codes(spark: SparkSession, folder: str) -> DataFrame:
    return D.gateway_error_codes(_events(spark, folder))


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_events_report(_events(spark, folder))


def payment_error_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return D.payment_error_recovery(_events(spark, folder))


def checkout_step_delay(spark: SparkSession, folder: str) -> DataFrame:
    return D.checkout_step_delay(_events(spark, folder))
