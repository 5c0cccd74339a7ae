"""Continuous ingestion with Structured Streaming.

Sources are file streams over delivered Parquet (or any file format Spark
streams); progress lives in each query's checkpoint folder, so a restart
resumes after the last committed micro-batch.

Sinks are written with ``foreachBatch`` in a way that makes a replayed batch
harmless: every table written by batch ``b`` carries ``batch_id = b`` as a
partition column and is written with dynamic partition overwrite, and all
deduplication against earlier data only looks at ``batch_id < b``.  A batch
that failed half-way and is run again therefore replaces its own output
instead of adding to it, and sees exactly the history it saw the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MICROS_PER_HOUR, floor_div, interval_micros, monday_week_label
from ledgerlens.operators import credit
from ledgerlens.operators.diagnostics import daily_conversion, daily_visits
from ledgerlens.sources.credit_files import xml_names


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has data files. Batches without rows write none, and a
    folder without any has no schema to read."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def _history(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches wrote to ``path``, or None if there are none."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def _touched(rows: DataFrame, part: str) -> list:
    """Distinct values of the calendar partition column ``part`` (a day,
    week or month) in a batch.  Their number is bounded by the calendar, not
    by the data, so they are fetched to the driver and used as a partition
    filter on history: Spark does not prune partitions on the right side of
    an anti join by itself, and without the filter every batch would read
    the whole history."""
    return [r[0] for r in rows.select(part).distinct().collect()]


def _history_in(spark: SparkSession, path: str, batch_id: int, rows: DataFrame,
                part: str) -> DataFrame | None:
    """History of ``path`` restricted to the partitions ``rows`` touch."""
    hist = _history(spark, path, batch_id)
    if hist is None:
        return None
    values = _touched(rows, part)
    return hist.where(F.col(part).isin(values) if values else F.lit(False))


def _write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    if partition_by:
        # group rows by partition value so each value gets few files; the
        # rebalance hint lets adaptive execution split a large value (a busy
        # day) over several writers and merge small ones, where a plain
        # repartition would send each value to a single task
        df = df.hint("rebalance", *partition_by)
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None, available_now: bool = True):
    """Start ``stream`` with ``handler`` as its batch function and block until
    all available input is processed (``available_now``) or return the
    running query."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the files of a table.  ``path`` is the folder files are
    delivered to, or a single delivered file, in which case its folder is
    watched for that name only."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


# --------------------------------------------------------------------------- events

LATE_AFTER_US = MICROS_PER_HOUR


def _event_rows(batch: DataFrame) -> DataFrame:
    """First arrival per ``event_id`` within the batch, with event date and
    lateness."""
    cols = [c for c in batch.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.col("ingested_at"))
    b = batch.groupBy("event_id").agg(first.alias("_r")).select(
        "event_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    return b.select("*", *_calendar(),
                    (interval_micros("ingested_at", "event_time") > LATE_AFTER_US).alias("is_late"))


def _calendar() -> list:
    """The day and month partition columns of an event."""
    return [F.to_date("event_time").alias("event_date"),
            F.date_format("event_time", "yyyy-MM").alias("event_month")]


def new_first_arrivals(spark: SparkSession, batch: DataFrame, table: str, batch_id: int,
                       part: str = "event_date") -> DataFrame:
    """Events of the batch whose ``event_id`` no earlier batch wrote to
    ``table``, which is partitioned by ``part`` (``event_date`` or
    ``event_month``).  Copies share ``event_time``, so the anti join on
    (part, event_id) only needs the table's partitions the batch touches,
    and only those are read.  The partitions are taken from the raw batch
    (copies share ``event_time``), which needs no shuffle."""
    rows = _event_rows(batch)
    hist = _history_in(spark, table, batch_id, batch.select(*_calendar()), part)
    if hist is not None:
        rows = rows.join(hist.select(part, "event_id"), [part, "event_id"], "left_anti")
    other = "event_month" if part == "event_date" else "event_date"
    return rows.drop(other) if other == "event_month" else rows


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Stream delivered events into ``table`` (partitioned by ``event_date``),
    keeping the first arrival of every ``event_id`` and flagging arrivals
    more than an hour after the event.  Returns the table."""
    schema = spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_first_arrivals(spark, batch, table, batch_id), table, batch_id, "event_date")

    run_stream(file_stream(spark, source, schema, max_files), handle, checkpoint)
    if not _exists(spark, table):
        return _event_rows(spark.createDataFrame([], schema)).drop("event_month")
    return spark.read.parquet(table).select(*schema.fieldNames(), "event_date", "is_late")


def gateway_error_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Hourly payment attempts, errors and error rate per gateway over the
    event stream.  Each event counts once, at its first arrival; an event of
    any type whose first arrival is more than an hour after it happened goes
    to the ``late`` output instead.  Hourly counts are additive, so each batch writes
    only its own counts and the result sums them."""
    schema = spark.read.parquet(source).schema
    out = output.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        narrow = batch.select("event_id", "event_time", "ingested_at", "gateway", "event_type")
        new = new_first_arrivals(spark, narrow, f"{out}/arrivals", batch_id, "event_month").select(
            "event_id", "event_month", "event_time", "ingested_at", "gateway", "event_type", "is_late")
        _write_batch(new, f"{out}/arrivals", batch_id, "event_month")
        if not _exists(spark, f"{out}/arrivals"):
            return
        # later outputs of the batch read its written arrivals: one anti join per batch
        mine = spark.read.parquet(f"{out}/arrivals").where(F.col("batch_id") == batch_id).drop("batch_id")
        _write_batch(mine.where(F.col("is_late")).drop("is_late"), f"{out}/late", batch_id)
        hours = (mine.where(~F.col("is_late") & F.col("gateway").isNotNull()
                            & F.col("event_type").isin("payment_start", "error"))
                 .groupBy("gateway", F.date_trunc("hour", "event_time").alias("window_start"))
                 .agg(F.count_if(F.col("event_type") == "payment_start").alias("attempts"),
                      F.count_if(F.col("event_type") == "error").alias("errors")))
        _write_batch(hours, f"{out}/hourly_counts", batch_id)

    run_stream(file_stream(spark, source, schema, max_files), handle, checkpoint)
    if not _exists(spark, f"{out}/hourly_counts"):
        return spark.createDataFrame([], "gateway string, window_start timestamp_ntz, window_end timestamp_ntz, "
                                         "attempts bigint, errors bigint, error_rate double")
    h = spark.read.parquet(f"{out}/hourly_counts").groupBy("gateway", "window_start").agg(
        F.sum("attempts").cast("long").alias("attempts"), F.sum("errors").cast("long").alias("errors"))
    return h.select("gateway", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                    (F.col("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "attempts", "errors",
                    F.when(F.col("attempts") > 0, F.col("errors") / F.col("attempts")).alias("error_rate"))


def visits_conversion_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    """Daily visit conversion per platform kept current from the event
    stream.  New first arrivals are appended; the visits of every day they
    touch are rebuilt from the stored events of that day (a late event can
    change an earlier day or a visit's platform), and the day's conversion
    rows are written again by that batch.  Reading keeps, per day, the rows
    of the newest batch that rebuilt it."""
    schema = spark.read.parquet(source).schema
    out = output.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_first_arrivals(spark, batch.drop("properties"), f"{out}/events", batch_id, "event_month")
        _write_batch(new.drop("is_late"), f"{out}/events", batch_id, "event_month")
        if not _exists(spark, f"{out}/events"):
            return
        mine = spark.read.parquet(f"{out}/events").where(F.col("batch_id") == batch_id)
        days = mine.select("event_month", "event_date").distinct()
        months = _touched(mine, "event_month")
        stored = spark.read.parquet(f"{out}/events").where(
            (F.col("batch_id") <= batch_id) & F.col("event_month").isin(months))
        touched = stored.join(days, ["event_month", "event_date"], "left_semi")
        conv = daily_conversion(daily_visits(touched.drop("batch_id", "event_month", "event_date")))
        # every touched day is rebuilt whole; the newest batch per day wins on read
        _write_batch(conv, f"{out}/daily_conversion", batch_id)

    run_stream(file_stream(spark, source, schema, max_files), handle, checkpoint)
    if not _exists(spark, f"{out}/daily_conversion"):
        return spark.createDataFrame([], "visit_date date, platform string, visits bigint, "
                                         "conversions bigint, rate double")
    d = spark.read.parquet(f"{out}/daily_conversion")
    newest = F.max("batch_id").over(Window.partitionBy("visit_date"))
    return (d.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))
            .select("visit_date", "platform", "visits", "conversions", "rate"))


# --------------------------------------------------------------------------- orders

def weekly_aov_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Weekly order count and rounded mean order value kept current as orders
    arrive.  Each batch keeps the orders whose ``order_id`` no earlier batch
    stored (copies share their week, so the anti join reads only those week
    partitions) and writes its own per-week sums; the result adds them up."""
    schema = spark.read.parquet(source).schema
    out = output.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        o = (batch.select("order_id", monday_week_label("order_date").alias("week_num"), "amount")
             .dropDuplicates(["order_id"]))
        o = o.withColumn("_wk", F.coalesce(F.col("week_num"), F.lit("none")))
        hist = _history_in(spark, f"{out}/orders", batch_id, o, "_wk")
        if hist is not None:
            o = o.join(hist.select("_wk", "order_id"), ["_wk", "order_id"], "left_anti")
        _write_batch(o.select("order_id", "_wk"), f"{out}/orders", batch_id, "_wk")
        sums = o.groupBy("week_num").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum((F.col("amount") * 100).cast("long")).alias("cents"),
            F.count("amount").alias("n_amount"))
        _write_batch(sums, f"{out}/weekly_sums", batch_id)

    run_stream(file_stream(spark, source, schema, max_files), handle, checkpoint)
    if not _exists(spark, f"{out}/weekly_sums"):
        return spark.createDataFrame([], "week_num string, orders bigint, AOV double")
    s = spark.read.parquet(f"{out}/weekly_sums").groupBy("week_num").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("cents").alias("c"),
        F.sum("n_amount").alias("n"))
    c, n = F.col("c"), F.col("n")
    aov = F.when(n > 0, F.when(c < 0, -1).otherwise(1)
                 * floor_div(F.abs(c) * 2 + n, n * 2) / 100.0)
    return s.select("week_num", "orders", aov.alias("AOV"))


# --------------------------------------------------------------------------- credit files

def credit_files_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files: int | None = None, fallbacks: bool = False) -> DataFrame:
    """Turn every new credit-file delivery into loan-state rows.

    A delivery is one (file name, delivery time); identical repeats count
    once, also across batches (checked against the delivery log).  Accepted
    ``.xml`` deliveries append their states with ``received_at``; rejected
    ones are logged with the reason.  Earlier deliveries of a name are kept."""
    schema = spark.read.parquet(source).schema
    out = output.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = (xml_names(batch).groupBy("file_name", "received_at")
             .agg(F.max("content").alias("content")))
        hist = _history(spark, f"{out}/deliveries", batch_id)
        if hist is not None:
            d = d.join(hist.select("file_name", "received_at"), ["file_name", "received_at"], "left_anti")
        # the batch's documents feed two outputs; keep them parsed in memory
        # (recomputed from the batch if an executor is lost) instead of
        # parsing them once per output
        parsed = credit.classify(credit.parse_documents(d)).persist()
        try:
            _write_batch(parsed.select("file_name", "received_at", "status"), f"{out}/deliveries", batch_id)
            if not _exists(spark, f"{out}/deliveries"):
                return
            log = spark.read.parquet(f"{out}/deliveries").where(F.col("batch_id") == batch_id)
            _write_batch(log.where(F.col("status") != "ok").select(
                "file_name", "received_at", F.col("status").alias("reason")), f"{out}/rejected", batch_id)
            ok = parsed.where(F.col("status") == "ok")
            states = credit.states_from_documents(ok, fallbacks, keep=("received_at",))
            _write_batch(states, f"{out}/loan_states", batch_id)
        finally:
            parsed.unpersist()

    run_stream(file_stream(spark, source, schema, max_files), handle, checkpoint)
    cols = ["Client_id", "received_at", *credit.STATE_COLUMNS[1:]]
    if not _exists(spark, f"{out}/loan_states"):
        return spark.createDataFrame([], "Client_id string, received_at timestamp_ntz, Loan_id string, "
                                         "Report_Date timestamp_ntz, Loan_Status bigint, Days_Expired bigint, "
                                         "Expired_Amount double, deal_pos bigint, state_pos bigint")
    return spark.read.parquet(f"{out}/loan_states").select(*cols)
