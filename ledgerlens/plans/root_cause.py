"""Ready-to-run root-cause report over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import root_cause as RC
from ledgerlens.sources.tables import read_table


def root_cause_report(spark: SparkSession, folder: str) -> DataFrame:
    return RC.root_cause_report(read_table(spark, folder, "shop_events"),
                                read_table(spark, folder, "shop_orders"),
                                read_table(spark, folder, "promotions"))
