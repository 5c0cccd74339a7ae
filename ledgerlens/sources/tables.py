"""Readers for the shop and credit exports.

Each export is one Parquet dataset per table inside a folder.  Readers only
declare the scan; column pruning and filter pushdown happen when the callers'
plans are optimised.  The ``distinct_*`` helpers turn raw exports, which carry
exact repeated rows, into one row per business key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHOP_TABLES = ("shop_users", "shop_orders", "shop_events", "ab_exposures",
               "experiments", "promotions", "credit_files")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one exported table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class ShopSnapshot:
    """All tables of one export folder, read once.

    Reusing the same DataFrames across reports keeps every report of a job on
    the same files, and lets Spark reuse exchanges it has already built."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SHOP_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for exports whose rows sharing the key are exact
    copies.  A single hash exchange on the key; the copies are dropped on the
    map side first."""
    return df.dropDuplicates(list(keys))


def distinct_users(users: DataFrame) -> DataFrame:
    return distinct_by(users, "user_id")


def distinct_orders(orders: DataFrame) -> DataFrame:
    return distinct_by(orders, "order_id")


def distinct_exposures(exposures: DataFrame) -> DataFrame:
    return distinct_by(exposures, "exposure_id")


def first_arrival_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy that arrived first.

    Redelivered copies repeat every column except ``ingested_at``; the
    earliest arrival is kept with all its columns."""
    cols = [c for c in events.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.col("ingested_at"))
    return (events.groupBy("event_id").agg(first.alias("_r"))
            .select("event_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` where ``ingested_at`` does not matter: every
    copy carries the same event columns, so any copy will do."""
    return events.dropDuplicates(["event_id"])
