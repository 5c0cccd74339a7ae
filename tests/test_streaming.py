"""Streaming jobs: the final tables equal the batch computations however the
input is split into deliveries and however often the job is stopped and
started again."""

import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import credit as C
from ledgerlens.operators import commerce
from ledgerlens.operators import diagnostics as D
from ledgerlens.sources.credit_files import xml_names
from ledgerlens.sources.tables import first_arrival_events, read_table
from ledgerlens.streaming import ingest as S


def _deliver(spark, df, order_col, landing, slices, start, stop):
    """Write slices [start, stop) of ``df`` (cut by ``order_col``) as one file
    each, oldest first, so the stream sees them in arrival order."""
    bounds = df.select(F.percentile_approx(order_col, [i / slices for i in range(1, slices)], 10000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(start, stop):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        tmp = os.path.join(landing + "_parts", f"p{i}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.replace(os.path.join(tmp, f), os.path.join(landing, f"slice_{i:03d}.parquet"))
        time.sleep(1.1)  # distinct modification times keep the delivery order


def _rows(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()), key=repr)


def _same(a, b):
    return _rows(a) == _rows(b)


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_table(spark, sf001, "shop_events")


def test_event_ingest_restart(spark, events, workdir):
    landing, out, cp = (os.path.join(workdir, x) for x in ("landing", "events", "cp"))
    _deliver(spark, events, "ingested_at", landing, 4, 0, 2)
    S.ingest_events(spark, landing, out, cp, max_files=1)
    _deliver(spark, events, "ingested_at", landing, 4, 2, 4)
    got = S.ingest_events(spark, landing, out, cp, max_files=1)
    want = first_arrival_events(events).select(
        "*", F.to_date("event_time").alias("event_date"),
        ((F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp")))
         > 3_600_000_000).alias("is_late"))
    assert got.count() == events.select("event_id").distinct().count()
    assert _same(got.select(*want.columns), want)
    # running again with nothing new changes nothing
    again = S.ingest_events(spark, landing, out, cp, max_files=1)
    assert again.count() == got.count()


def test_event_streams_match_batch(spark, events, workdir):
    landing = os.path.join(workdir, "landing")
    _deliver(spark, events, "ingested_at", landing, 3, 0, 3)
    conv = S.visits_conversion_stream(spark, landing, os.path.join(workdir, "v"), os.path.join(workdir, "vcp"),
                                      max_files=1)
    assert _same(conv, D.daily_conversion(D.daily_visits(events)))
    gw = S.gateway_error_stream(spark, landing, os.path.join(workdir, "g"), os.path.join(workdir, "gcp"),
                                max_files=1)
    first = first_arrival_events(events).where(F.col("gateway").isNotNull())
    late = (F.unix_micros(F.col("ingested_at").cast("timestamp"))
            - F.unix_micros(F.col("event_time").cast("timestamp"))) > 3_600_000_000
    kept = first.where(~late & F.col("event_type").isin("payment_start", "error"))
    want = kept.groupBy("gateway", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count_if(F.col("event_type") == "payment_start").alias("attempts"),
        F.count_if(F.col("event_type") == "error").alias("errors"))
    got = gw.select("gateway", "window_start", "attempts", "errors")
    assert _same(got, want)
    n_late = first_arrival_events(events).where(late).count()
    assert spark.read.parquet(os.path.join(workdir, "g", "late")).count() == n_late


def test_weekly_aov_stream_matches_batch(spark, sf001, workdir):
    orders = read_table(spark, sf001, "shop_orders")
    landing = os.path.join(workdir, "landing")
    # repeat every order in a later delivery too: repeats must change nothing
    _deliver(spark, orders.unionByName(orders), "order_id", landing, 3, 0, 3)
    got = S.weekly_aov_stream(spark, landing, os.path.join(workdir, "w"), os.path.join(workdir, "wcp"), max_files=1)
    want = commerce.weekly_aov_growth(orders).select("week_num", "AOV")
    assert _same(got.select("week_num", "AOV"), want)
    n = {r.week_num: r.orders for r in got.collect()}
    counts = {r.week_num: r.n for r in orders.dropDuplicates(["order_id"]).groupBy(
        commerce.monday_week_label("order_date").alias("week_num")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert n == counts


def test_credit_stream_keeps_every_delivery(spark, sf001, workdir):
    files = read_table(spark, sf001, "credit_files")
    landing = os.path.join(workdir, "landing")
    _deliver(spark, files, "received_at", landing, 3, 0, 2)
    S.credit_files_stream(spark, landing, os.path.join(workdir, "c"), os.path.join(workdir, "ccp"), max_files=1)
    _deliver(spark, files, "received_at", landing, 3, 2, 3)
    got = S.credit_files_stream(spark, landing, os.path.join(workdir, "c"), os.path.join(workdir, "ccp"),
                                max_files=1)
    d = xml_names(files).dropDuplicates(["file_name", "received_at"])
    want = C.states_from_documents(C.accepted_documents(d), keep=("received_at",))
    assert _same(got, want.select(*got.columns))


@pytest.mark.parametrize("stream,name,empty", [
    (S.ingest_events, "shop_events", "false"), (S.gateway_error_stream, "shop_events", "false"),
    (S.visits_conversion_stream, "shop_events", "false"), (S.weekly_aov_stream, "shop_orders", "false"),
    (S.credit_files_stream, "credit_files", "not endswith(file_name, '.xml')")])
def test_streams_go_on_after_a_first_batch_without_rows(spark, data_root, workdir, stream, name, empty):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), name)
    landing, out, cp = (os.path.join(workdir, x) for x in ("landing", "out", "cp"))
    rows.where(empty).coalesce(1).write.parquet(landing)
    assert stream(spark, landing, out, cp, max_files=1).count() == 0
    rows.coalesce(1).write.mode("append").parquet(landing)
    assert stream(spark, landing, out, cp, max_files=1).count() > 0
