"""Ready-to-run streaming jobs over an export folder.

Each job reads one exported table as a file stream, runs until all
available input is processed and returns its final table.  Checkpoints and
outputs live under the session's shared folder, keyed by the input location,
so running a job again resumes from its checkpoint instead of re-reading
input it has already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import job_dir
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import ingest


def _dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = job_dir(spark, name, folder)
    return f"{base}/out", f"{base}/checkpoint"


def events_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "events_stream_ingest", folder)
    return ingest.ingest_events(spark, table_path(folder, "shop_events"), out, cp)


def orders_stream_weekly_aov(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "orders_stream_weekly_aov", folder)
    return ingest.weekly_aov_stream(spark, table_path(folder, "shop_orders"), out, cp)


def streaming_gateway_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "streaming_gateway_error_rate", folder)
    return ingest.gateway_error_stream(spark, table_path(folder, "shop_events"), out, cp)


def visits_stream_daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "visits_stream_daily_conversion", folder)
    return ingest.visits_conversion_stream(spark, table_path(folder, "shop_events"), out, cp)


def credit_files_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = _dirs(spark, "credit_files_stream_ingest", folder)
    return ingest.credit_files_stream(spark, table_path(folder, "credit_files"), out, cp)
