"""Loan histories: made-up states with results worked out by hand, and the
delivery table against plain restatements of the rules."""

import datetime as dt
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import credit as C
from ledgerlens.operators import credit_history as H
from ledgerlens.operators.default_model import FEATURES, fit_default_model, score_clients
from ledgerlens.plans import credit_reports
from ledgerlens.sources.tables import read_table

at = dt.datetime.fromisoformat
STATES = ("Client_id string, Loan_id string, Report_Date timestamp_ntz, Loan_Status long, Days_Expired long, "
          "Expired_Amount double, deal_pos long, state_pos long")


@pytest.fixture(scope="module")
def states(spark):
    """One client with a loan in arrears twice, one still behind, and dates that do not count."""
    made = [("c", "A", "2024-01-31", 1, 31, 5.0), ("c", "A", "2024-02-29", 1, 30, 9.0), ("c", "A", "2024-03-31", 1, 45, None),
            ("c", "A", "2024-05-31", 1, 95, 20.0), ("c", "A", "2024-06-30", 2, 99, 8.0), ("c", "A", "2024-06-30", 2, 0, 0.0),
            ("c", "B", "2024-06-30", 1, 61, 7.5), ("c", "B", "1900-01-01", 1, 500, 1.0), ("c", "B", None, 1, 500, 1.0),
            ("d", "A", "2025-06-30", 1, 31, 1.0), ("e", "A", "2024-06-30", 1, 1, 1.0), ("e", "A", "2025-07-01", 1, 90, 1.0)]
    rows = [(c, loan, at(day) if day else None, s, d, a, 0, i) for i, (c, loan, day, s, d, a) in enumerate(made)]
    return spark.createDataFrame(rows, STATES).repartition(3)


def test_episodes(states):
    got = {(r.Client_id, r.Loan_id, r.started_at): tuple(r)[3:] for r in H.delinquency_episodes(states).collect()}
    assert got == {
        ("c", "A", at("2024-01-31")): (at("2024-01-31"), 1, 31, 5.0, at("2024-02-29"), "cured"),
        ("c", "A", at("2024-03-31")): (at("2024-05-31"), 2, 95, 20.0, at("2024-06-30"), "closed"),
        ("c", "B", at("2024-06-30")): (at("2024-06-30"), 1, 61, 7.5, None, "ongoing"),
        ("d", "A", at("2025-06-30")): (at("2025-06-30"), 1, 31, 1.0, None, "ongoing"),
        ("e", "A", at("2025-07-01")): (at("2025-07-01"), 1, 90, 1.0, None, "ongoing")}
    assert H.delinquency_episodes(states.where("false")).count() == 0


def test_roll_rates(states):
    assert {tuple(r) for r in H.roll_rates(states).collect()} == {
        ("2024-01", "31-60", "1-30", 1, 1.0), ("2024-02", "1-30", "31-60", 1, 1.0), ("2024-05", "91+", "closed", 1, 1.0)}
    two = states.where("Client_id = 'c' and Loan_id = 'A'").withColumn("Days_Expired", F.when(F.month("Report_Date") == 2, 0).otherwise(F.col("Days_Expired")))
    both = {tuple(r) for r in H.roll_rates(states.union(two.withColumn("Loan_id", F.lit("Z")))).collect()}
    assert {r for r in both if r[0] == "2024-01"} == {("2024-01", "31-60", "1-30", 1, 0.5), ("2024-01", "31-60", "0", 1, 0.5)}


def test_scoring_dataset_keeps_the_future_out_of_the_features(states):
    got = {r.Client_id: tuple(r)[1:] for r in H.client_scoring_dataset(states).collect()}
    assert got == {"c": (2, 1, 7.5, at("2024-01-31"), 99, 4, None), "e": (1, 0, 0.0, at("2024-06-30"), 1, 0, None)}
    changed = states.withColumn("Days_Expired", F.when(F.col("Report_Date") > "2024-06-30", 400).otherwise(F.col("Days_Expired")))
    assert {tuple(r)[:-1] for r in H.client_scoring_dataset(changed).collect()} == {(k, *v[:-1]) for k, v in got.items()}
    early = {r.Client_id: r.outcome for r in H.client_scoring_dataset(states, "2024-02-29").collect()}
    assert early == {"c": True}
    assert H.years_from("2024-02-29", -1) == "2023-02-28"


def test_default_model_reaches_the_minimum(spark):
    rng = np.random.default_rng(3)
    rows = [(f"c{i}", int(n), int(rng.integers(0, n + 1)), float(rng.integers(0, 2) * 50), int(rng.integers(-3, 200)), int(rng.integers(0, 13)))
            for i, n in enumerate(rng.integers(1, 9, 400))]
    rows = [(*r, None if i % 7 == 0 else bool(rng.random() < 1 / (1 + math.exp(2 - r[5] / 3)))) for i, r in enumerate(rows)]
    data = spark.createDataFrame(rows, "Client_id string, loans long, closed_loans long, overdue_amount double, max_days long, "
                                       "overdue_dates_year long, outcome boolean")
    model = fit_default_model(data)
    known = [r for r in rows if r[6] is not None]
    x = np.array([[1, math.log(r[1]), r[2] / r[1], r[3] > 0, math.log1p(max(r[4], 0)), r[5]] for r in known], float)
    w = np.array([model[f] for f in FEATURES])
    slope = (1 / (1 + np.exp(-x @ w)) - np.array([r[6] for r in known])) @ x + w
    assert np.abs(slope).max() < 1e-6  # the loss is convex, so this is its minimum
    got = {r.Client_id: r.probability for r in score_clients(data, model).collect()}
    assert len(got) == len(rows) and math.isclose(got[known[0][0]], 1 / (1 + math.exp(-x[0] @ w)))
    assert set(fit_default_model(data.where("false")).values()) == {0.0}


def test_state_history_shows_what_was_known_at_any_time(spark):
    """Made-up deliveries: a month is added, then corrected, dropped and restored; one is cut off."""
    def doc(*months):
        return "<u><crdeal dlref='L'>" + "".join(f"<deallife dldateclc='{m}' dlflstat='1' dldayexp='{d}'/>" for m, d in months) + "</crdeal></u>"
    jan, feb = ("2024-01-31", 0), ("2024-02-29", 5)
    delivered = [doc(jan), doc(jan, feb), "<u><crdeal", doc(jan, ("2024-02-29", 9)), doc(jan), doc(jan, feb)]
    files = spark.createDataFrame([("c.xml", at(f"2024-03-0{i + 1}"), text) for i, text in enumerate(delivered)] * 2
                                  + [("note.txt", at("2024-03-01"), "x")], "file_name string, received_at timestamp_ntz, content string")
    history = H.history_of_documents(H.deliveries_for_history(files)).collect()
    got = sorted((r.Report_Date.month, r.known_from.day, r.known_until and r.known_until.day, r.Days_Expired) for r in history)
    assert got == [(1, 1, None, 0), (2, 2, 4, 5), (2, 4, 5, 9), (2, 6, None, 5)]


def test_state_history_of_odd_deliveries(spark):
    """Made-up deliveries: a date given twice in a file, amounts without a number, an
    empty file between equal ones, and one without a delivery time."""
    def doc(*amounts):
        return "<u><crdeal>" + "".join(f"<deallife dldateclc='2024-01-31' dlamtexp='{a}'/>" for a in amounts) + "</crdeal></u>"
    delivered = {1: doc("7", "nan"), 2: doc("nan"), 3: doc("nan", "7"), 4: "<u/>", 5: doc("7"), None: doc("9")}
    files = spark.createDataFrame([(name, day and at(f"2024-03-0{day}"), text) for name in ("c.xml", "d.xml") for day, text in delivered.items()],
                                  "file_name string, received_at timestamp_ntz, content string")
    history = H.history_of_documents(H.deliveries_for_history(files))
    got = sorted((r.Client_id, r.Loan_id, r.known_from.day, r.known_until and r.known_until.day, r.Expired_Amount) for r in history.collect())
    assert got == [(c, "unknown", *run) for c in ("c.xml", "d.xml") for run in ((1, 3, None), (3, 4, 7.0), (5, None, 7.0))]


def test_versions_of_a_state_meet_in_one_shuffle(spark):
    files = spark.createDataFrame([], "file_name string, received_at timestamp_ntz, content string")
    plan = H.history_of_documents(H.deliveries_for_history(files.repartition(2)))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*Loan_id", plan)) == 1


def test_history_law_on_the_delivery_table(spark, sf001):
    files = read_table(spark, sf001, "credit_files")
    history = credit_reports.state_history(spark, sf001)
    instant = at("2024-12-31")
    known = history.where((F.col("known_from") <= instant) & (F.col("known_until").isNull() | (F.col("known_until") > instant)))
    accepted = H.deliveries_for_history(files.where(F.col("received_at") <= instant))
    newest = accepted.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    states = H.dated_states(C.states_from_documents(accepted.join(newest, ["file_name", "received_at"])))
    want = {}
    for r in states.orderBy("deal_pos", "state_pos").collect():
        want[r.Client_id, r.Loan_id, r.Report_Date] = (r.Loan_Status, r.Days_Expired, r.Expired_Amount)
    rows = known.collect()
    assert {(r.Client_id, r.Loan_id, r.Report_Date): (r.Loan_Status, r.Days_Expired, r.Expired_Amount) for r in rows} == want
    assert len(rows) == len(want)


def test_episodes_and_scoring_match_a_plain_restatement(spark, sf001):
    rows = H.dated_states(C.loan_states(read_table(spark, sf001, "credit_files"))).orderBy("deal_pos", "state_pos").collect()
    loans = defaultdict(dict)
    for r in rows:
        loans[r.Client_id, r.Loan_id][r.Report_Date] = r
    runs = set()
    for loan, by_date in loans.items():
        run = []
        for r in [by_date[d] for d in sorted(by_date)] + [None]:
            if r and r.Days_Expired > 30:
                run.append(r)
            elif run:
                runs.add((*loan, run[0].Report_Date, len(run), max(x.Days_Expired for x in run), r and r.Report_Date))
                run = []
    got = {(r.Client_id, r.Loan_id, r.started_at, r.states, r.max_days, r.ended_at)
           for r in credit_reports.delinquency_episodes(spark, sf001).collect()}
    assert got == runs
    clients = defaultdict(set)
    for r in rows:
        if at("2023-06-30") < r.Report_Date <= at("2024-06-30") and r.Days_Expired > 30:
            clients[r.Client_id].add(r.Report_Date)
    data = credit_reports.scoring_dataset(spark, sf001).collect()
    assert {r.Client_id for r in data} == {r.Client_id for r in rows if r.Report_Date <= at("2024-06-30")}
    assert all(r.overdue_dates_year == len(clients[r.Client_id]) for r in data)
