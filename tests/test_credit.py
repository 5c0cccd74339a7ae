"""Credit pipeline: hand-computed documents, real XML folders, and the whole
delivery table against a direct single-process statement of the rules."""

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

import brute_credit as B
from ledgerlens.operators import credit as C
from ledgerlens.sources import credit_files
from ledgerlens.sources.credit_files import latest_deliveries, read_xml_folder

FILES = "file_name string, received_at timestamp_ntz, content string"
HERE = os.path.dirname(__file__)
WHEN = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def docs():
    # hand-written documents, made up for the tests
    with open(os.path.join(HERE, "fixtures", "credit_docs.json"), encoding="utf-8") as f:
        return json.load(f)


@pytest.fixture(scope="module")
def files(spark, docs):
    return spark.createDataFrame([(k, WHEN, v) for k, v in docs.items()], FILES)


def report_of(df):
    return {r.Client_id: (r.Total_Loans, r.Ratio_Closed, r.Sum_Expired_30_plus) for r in df.collect()}


def test_report_on_hand_made_documents(files):
    rep = report_of(C.client_risk_report(C.latest_loan_snapshot(C.loan_states(files))))
    assert rep == {
        "basic.xml": (3, 33.33, 100.5),
        "ties.xml": (1, 100.0, 3.0),
        "dirty.xml": (4, 25.0, 100.0),
        "empty date.xml": (1, 0.0, 7.0),
        "sample_shape.xml": (1, 0.0, 0.0),
        "commented.xml": (1, 0.0, 1200.0),
    }


def test_fallbacks_read_the_older_layout(files):
    st = C.loan_states(files, fallbacks=True).where(F.col("Client_id") == "sample_shape.xml")
    got = sorted((r.Loan_id, r.Report_Date, r.Loan_Status) for r in st.collect())
    assert got == [("L9", dt.datetime(2024, 9, 30), 2), ("L9", dt.datetime(2024, 11, 30), 1)]
    rep = report_of(C.client_risk_report(C.latest_loan_snapshot(C.loan_states(files, fallbacks=True))))
    assert rep["sample_shape.xml"] == (1, 0.0, 250.0)


def test_bad_files_are_rejected_whole(spark):
    # made-up deliveries: a document cut off mid-way, an impossible date,
    # a good file and a plain-text note
    rows = [("trunc.xml", WHEN, '<r><crdeal dlref="A"><deallife dlflstat="1"/></crdeal><crdeal'),
            ("baddate.xml", WHEN, '<r><crdeal dlref="A"><deallife dldateclc="2025-02-30"/></crdeal></r>'),
            ("good.xml", WHEN, '<r><crdeal dlref="A"><deallife dldateclc="2024-02-29" dlflstat="2"/></crdeal></r>'),
            ("notes.txt", WHEN, "plain text")]
    files = spark.createDataFrame(rows, FILES)
    assert {r.Client_id for r in C.loan_states(files).collect()} == {"good.xml"}
    assert {(r.file_name, r.reason) for r in C.rejected_documents(files).collect()} == {
        ("trunc.xml", "malformed"), ("baddate.xml", "bad_date")}
    status = {r.file_name: r.status for r in C.file_validation(files).collect()}
    assert status == {"trunc.xml": "malformed", "baddate.xml": "bad_date", "good.xml": "ok", "notes.txt": "skipped"}


def test_latest_delivery_wins_and_identical_copies_count_once(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("a.xml", t1, "<r/>"), ("a.xml", t2, "<r><x/></r>"), ("a.xml", t2, "<r><x/></r>"),
            ("b.xml", t1, "<r><b/></r>"), ("b.xml", t1, "<r><a/></r>")]
    got = {r.file_name: (r.received_at, r.deliveries, r.content)
           for r in latest_deliveries(spark.createDataFrame(rows, FILES)).collect()}
    assert got == {"a.xml": (t2, 2, "<r><x/></r>"), "b.xml": (t1, 1, "<r><b/></r>")}


def _table(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "credit_files.parquet"))
    return df, [tuple(r) for r in df.collect()]


def _same(a, b):
    return len(a) == len(b) and all(
        x[:-1] == y[:-1] and (x[-1] == y[-1] or (isinstance(x[-1], float) and math.isclose(x[-1], y[-1], abs_tol=1e-6)))
        for x, y in zip(sorted(a, key=repr), sorted(b, key=repr)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fallbacks", [False, True])
def test_pipeline_matches_direct_statement(spark, request, which, fallbacks):
    df, raw = _table(spark, request.getfixturevalue(which))
    want_states = B.loan_states(raw, fallbacks)
    states = C.loan_states(df, fallbacks)
    got_states = [tuple(r) for r in states.collect()]
    assert sorted(got_states, key=repr) == sorted(want_states, key=repr)
    snap = C.latest_loan_snapshot(states)
    assert sorted((tuple(r) for r in snap.collect()), key=repr) == sorted(B.latest(want_states), key=repr)
    got = [(r.Client_id, r.Total_Loans, r.Ratio_Closed, r.Sum_Expired_30_plus)
           for r in C.client_risk_report(snap).collect()]
    assert _same(got, B.report(B.latest(want_states)))


def test_validation_matches_direct_statement(spark, sf001):
    df, raw = _table(spark, sf001)
    want = {}
    for name, received, content in raw:
        status, _ = B.parse_file(name, content)
        want[(name, received)] = status
    got = {(r.file_name, r.received_at): r.status for r in C.file_validation(df).collect()}
    assert got == want


def test_side_reports_laws(spark, sf001):
    df, _ = _table(spark, sf001)
    states = C.loan_states(df)
    snap = C.latest_loan_snapshot(states)
    rep = {r.Client_id: r for r in C.client_risk_report(snap).collect()}
    over = {}
    for r in C.overdue_loans(snap).collect():
        assert r.Days_Expired > 30
        over[r.Client_id] = over.get(r.Client_id, 0.0) + (r.Expired_Amount or 0.0)
    for c, r in rep.items():
        assert math.isclose(over.get(c, 0.0), r.Sum_Expired_30_plus, abs_tol=1e-6)
    q = C.parse_quality(df).collect()
    n = states.count()
    assert len(q) == 4 and all(r.valid + r.absent + r.empty + r.invalid == n for r in q)
    p = C.portfolio_risk_summary(snap).first()
    assert p.clients == len(rep) and p.loans == snap.count()
    asof = C.client_risk_report_as_of(states).collect()
    last = {}
    for r in sorted(asof, key=lambda r: (r.Client_id, r.as_of)):
        assert r.Total_Loans >= last.get(r.Client_id, 0)
        last[r.Client_id] = r.Total_Loans


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_as_of_matches_direct_statement(spark, request, which):
    df, raw = _table(spark, request.getfixturevalue(which))
    states = [s for s in B.loan_states(raw) if s[2] is not None]
    got = {(r.as_of, r.Client_id): (r.Total_Loans, r.Ratio_Closed, r.Sum_Expired_30_plus)
           for r in C.client_risk_report_as_of(C.loan_states(df)).collect()}
    import calendar
    want = {}
    for y, m in [(2024, m) for m in range(1, 13)] + [(2025, m) for m in range(1, 7)]:
        me = dt.date(y, m, calendar.monthrange(y, m)[1])
        kept = [s for s in states if s[2].date() <= me]
        for c, n, ratio, s in B.report(B.latest(kept)):
            want[(me, c)] = (n, ratio, s)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-6)


def test_deals_raw_counts_every_deal(spark, sf001):
    df, raw = _table(spark, sf001)
    import xml.etree.ElementTree as ET
    want = 0
    for name, _, content in B.current_files(raw):
        status, _ = B.parse_file(name, content)
        if status == "ok":
            want += len(ET.fromstring(content.encode("utf-8")).findall(".//crdeal"))
    assert C.deals_raw(df).count() == want


def test_odd_attribute_texts(spark):
    """Made-up texts: surrounded by white space, out of range, or with a line end that is no white space."""
    texts = [None, "", " ", " +07\r\n", "12\u0085", "1 2", "9" * 20, "-3", " 1e999", "NaN ", ".5", "5\u2028", "2024-02-29 ", "2023-02-29", " Closed\t"]
    t = F.col("t")
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, t string").orderBy("i").select(
        C.int_or_null(t), C.int_or_zero(t), C.amount_or_zero(t), C.report_date(t).cast("string"), C.status_from_label(t),
        C.status_from_label(t, {"Closed": 5, "closed": 6}), C.status_from_label(t, {}), C.month_end_date(F.lit("2024"), t).cast("string")).collect()
    whole, zero, amount, date, status, first, none, month = (dict(enumerate(column)) for column in zip(*rows, strict=True))
    assert {i: v for i, v in whole.items() if v is not None} == {3: 7, 7: -3}
    assert zero == {i: v or 0 for i, v in whole.items()}
    assert {i: v for i, v in amount.items() if v != 0.0} == {3: 7.0, 4: None, 6: 1e20, 7: -3.0, 8: None, 9: None, 10: 0.5, 11: None}
    assert {i: v for i, v in date.items() if v} == {0: "1900-01-01 00:00:00", 12: "2024-02-29 00:00:00"}
    assert [{i: v for i, v in found.items() if v} for found in (status, first, none)] == [{14: 2}, {14: 5}, {}]
    assert {i: v for i, v in month.items() if v} == {3: "2024-07-31 00:00:00"}


def test_typing_states_is_small_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times as long per state."""
    documents = credit_files.classify(credit_files.parse_documents(
        spark.createDataFrame([], "file_name string, received_at timestamp_ntz, content string")))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = C.states_from_documents(documents, fallbacks=True)._jdf.queryExecution().explainString(mode)
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_older_layout_status_words_are_configurable(spark):
    # made-up older-layout document whose status words are written in Ukrainian
    doc = ('<r><comp><crdeal><dlref>K1</dlref>'
           '<deallife dlyear="2024" dlmonth="1" dlflstatref=" Відкрита "/>'
           '<deallife dlyear="2024" dlmonth="2" dlflstatref="закрита"/></crdeal></comp></r>')
    files = spark.createDataFrame([("ua.xml", WHEN, doc)], FILES)
    english = [r.Loan_Status for r in C.loan_states(files, fallbacks=True, status_labels={"closed": 2, "open": 1})
               .orderBy("state_pos").collect()]
    assert english == [0, 0]
    rows = C.loan_states(files, fallbacks=True).orderBy("state_pos").collect()
    assert [(r.Loan_id, r.Report_Date.date(), r.Loan_Status) for r in rows] == [
        ("K1", dt.date(2024, 1, 31), 1), ("K1", dt.date(2024, 2, 29), 2)]


def test_folder_reader_decodes_declared_charsets(spark, workdir):
    folder = os.path.join(workdir, "enc")
    os.makedirs(folder)
    # made-up files in several encodings, one naming a charset that does not exist
    files = {
        "cp.xml": ('<?xml version="1.0" encoding="windows-1251"?><r><comp><crdeal><dlref>K1</dlref>'
                   '<deallife dlyear="2024" dlmonth="1" dlflstatref="закрита"/></crdeal></comp></r>').encode("cp1251"),
        "bom.xml": b'\xef\xbb\xbf<?xml version="1.0"?><r><crdeal dlref="U"><deallife dlflstat="2"/></crdeal></r>',
        "wide.xml": ('<?xml version="1.0" encoding="UTF-16"?><r><crdeal dlref="W"><deallife dlflstat="1"/>'
                     '</crdeal></r>').encode("utf-16"),
        "bogus.xml": b'<?xml version="1.0" encoding="no-such-charset"?><r/>',
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    docs = read_xml_folder(spark, folder)
    got = sorted(map(tuple, C.loan_states(docs, fallbacks=True)
                     .select("Client_id", "Loan_id", "Loan_Status").collect()))
    assert got == [("bom.xml", "U", 2), ("cp.xml", "K1", 2), ("wide.xml", "W", 1)]
    assert [tuple(r) for r in C.rejected_documents(docs).select("file_name", "reason").collect()] == [
        ("bogus.xml", "malformed")]


def test_declared_charset_reads_the_prolog(spark):
    from ledgerlens.sources.credit_files import declared_charset
    rows = [(b"<?xml version='1.0' encoding='windows-1251'?><r/>",),
            (b'  <?xml version="1.0"   encoding = "utf-8" ?><r/>',),
            (b"<r/>",),
            ("<r/>".encode("utf-16"),),
            (b'<?xml version="1.0"?><r a="encoding=\'koi8-r\'"/>',)]
    df = spark.createDataFrame(rows, "raw binary")
    got = [r.cs for r in df.select(declared_charset(F.col("raw")).alias("cs")).collect()]
    assert got == ["WINDOWS-1251", "UTF-8", "UTF-8", "UTF-16", "UTF-8"]


def _deliver(spark, *documents):
    """Made-up deliveries, one client per document."""
    rows = [(f"c{i}.xml", f"2024-01-0{i + 1} 00:00:00", d) for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, "file_name string, at string, content string").select(
        "file_name", F.col("at").cast("timestamp_ntz").alias("received_at"), "content")


def _deal(ref, amount="1", date="2024-01-31", inner=""):
    return (f'<crdeal dlref="{ref}"><deallife dldateclc="{date}" dlflstat="1" dldayexp="40" dlamtexp="{amount}"/>'
            f'{inner}</crdeal>')


def test_deals_at_any_depth_in_document_order(spark):
    doc = (f'<r><comp>{_deal("a")}</comp>{_deal("b", inner=_deal("c"))}<x><y>{_deal("d")}</y></x>'
           f'<!-- {_deal("gone")} --></r>')
    got = C.loan_states(_deliver(spark, doc)).orderBy("deal_pos").collect()
    assert [(r.Loan_id, r.deal_pos, r.state_pos) for r in got] == [("a", 0, 0), ("b", 1, 0), ("c", 2, 0), ("d", 3, 0)]


def test_documents_that_are_not_well_formed_are_refused_whole(spark):
    files = _deliver(spark, f'<r>{_deal("a")}</r>junk', f'<r>{_deal("a")}</r><r/>', f'<r>{_deal("a")}', "", None,
                     f'<r>{_deal("ok")}</r>\n')
    assert [r.Loan_id for r in C.loan_states(files).collect()] == ["ok"]
    assert C.rejected_documents(files).where("reason = 'malformed'").count() == 5


def test_folder_with_an_undecodable_file(spark, workdir):
    """The second file is deliberately corrupted: its bytes are no UTF-8."""
    for name, data in (("good.xml", f'<r>{_deal("a")}</r>'.encode()), ("bad.xml", b"<r>\xff\xfe\xfa</r>"),
                       ("long.xml", f'<?xml version="1.0" {" " * 600} encoding="windows-1251"?><r>{_deal("б")}</r>'.encode("cp1251"))):
        with open(f"{workdir}/{name}", "wb") as f:
            f.write(data)
    files = read_xml_folder(spark, workdir)
    assert {r.Loan_id for r in C.loan_states(files).collect()} == {"a", "б"}
    assert [(r.file_name, r.reason) for r in C.rejected_documents(files).collect()] == [("bad.xml", "malformed")]


def test_risk_report_by_currency(spark):
    """Made-up loans; the attribute's case and padding do not matter."""
    loans = [("a", 'dlcurrref="usd"'), ("b", 'dlcurrref=" USD "'), ("c", 'dlcurrref=" "'), ("d", "")]
    doc = "".join(["<r>", *[_deal(ref, "10").replace("dlref=", f"{currency} dlref=") for ref, currency in loans], "</r>"])
    got = {r.currency: tuple(r)[2:] for r in C.client_risk_report_by_currency(_deliver(spark, doc)).collect()}
    assert got == {"USD": (2, 0.0, 20.0), None: (2, 0.0, 20.0)}
