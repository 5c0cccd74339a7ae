"""Ready-to-run A/B-test reports over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import experiments as X
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import read_table


def _units(spark: SparkSession, folder: str, internal: bool = True) -> DataFrame:
    return X.exposure_units(read_table(spark, folder, "ab_exposures"),
                            read_table(spark, folder, "experiments"),
                            read_table(spark, folder, "shop_orders"),
                            keep_internal=internal)


def exposure_units(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the unit table; return it read back."""
    path = job_dir(spark, "ab_exposure_units", folder)
    _units(spark, folder, internal=False).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lift(spark: SparkSession, folder: str) -> DataFrame:
    return X.lift(_units(spark, folder))


def significance(spark: SparkSession, folder: str) -> DataFrame:
    return X.significance(_units(spark, folder))


def power(spark: SparkSession, folder: str) -> DataFrame:
    return X.power(_units(spark, folder))


def duration(spark: SparkSession, folder: str) -> DataFrame:
    return X.duration(read_table(spark, folder, "ab_exposures"),
                      read_table(spark, folder, "experiments"))


def segments_platform(spark: SparkSession, folder: str) -> DataFrame:
    return X.segments(_units(spark, folder), "platform")


def segments_user_type(spark: SparkSession, folder: str) -> DataFrame:
    return X.segments(_units(spark, folder), "user_type")


def guardrails(spark: SparkSession, folder: str) -> DataFrame:
    return X.guardrails(_units(spark, folder), read_table(spark, folder, "shop_orders"))


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return X.time_to_purchase(_units(spark, folder))


def time_to_purchase_approx(spark: SparkSession, folder: str) -> DataFrame:
    return X.time_to_purchase_approx(_units(spark, folder))


def audit(spark: SparkSession, folder: str, alpha: float = 0.05, effect: float = 0.0025) -> DataFrame:
    """Build and write the audit table; return it read back."""
    path = job_dir(spark, "ab_test_audit", folder)
    X.audit(_units(spark, folder), read_table(spark, folder, "ab_exposures"),
            read_table(spark, folder, "experiments"), alpha, effect
            ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def button_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return X.button_ctr(_units(spark, folder), read_table(spark, folder, "shop_events"))


def variant_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return X.variant_conflicts(read_table(spark, folder, "ab_exposures"),
                               read_table(spark, folder, "experiments"))


def sample_ratio_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return X.sample_ratio_mismatch(_units(spark, folder), read_table(spark, folder, "experiment_plan"))


def revenue_test(spark: SparkSession, folder: str) -> DataFrame:
    return X.revenue_test(_units(spark, folder), read_table(spark, folder, "shop_orders"))
