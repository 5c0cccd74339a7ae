"""Credit-risk analyses over client XML deliveries.

Pipeline: deliveries → :func:`loan_states` (one typed row per historical
state) → :func:`latest_loan_snapshot` (newest state per client and loan) →
:func:`client_risk_report` (three metrics per client).  Side reports cover
file validation, raw deals, attribute quality, point-in-time reports and the
30+ overdue detail.

All typing is done with column expressions on the parsed arrays; amounts are
summed as doubles, which hold any amount a file can state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import percent_half_even
from ledgerlens.sources.credit_files import (
    classify,
    current_xml_files,
    is_iso_date,
    parse_documents,
    trimmed,
)

STATE_COLUMNS = ("Client_id", "Loan_id", "Report_Date", "Loan_Status", "Days_Expired",
                 "Expired_Amount", "deal_pos", "state_pos")
_INT_TEXT = r"^[+-]?[0-9]+$"
_INT_IN_SPACE = r"^\s*([+-]?[0-9]+)\s*\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NON_FINITE_TEXT = r"^[+-]?(?i)(nan|inf|infinity)$"
MISSING_DATE = "1900-01-01 00:00:00"


def int_or_zero(text: Column) -> Column:
    """Base-10 integer text (optional sign, ASCII digits, surrounding white
    space ignored) as a long; anything else, absent included, is 0."""
    return F.coalesce(int_or_null(text), F.lit(0).cast("long"))


def int_or_null(text: Column) -> Column:
    return F.regexp_extract(text, _INT_IN_SPACE, 1).try_cast("long")


def amount_or_zero(text: Column) -> Column:
    """Decimal text with an optional exponent as a double; 'nan' and
    infinite values are NULL; anything else, absent included, is 0.0."""
    t = trimmed(text)
    v = t.try_cast("double")
    finite = F.when(F.abs(v) < float("inf"), v)  # NaN ranks above infinity
    return F.when(t.rlike(f"{_DECIMAL_TEXT}|{_NON_FINITE_TEXT}"), finite).otherwise(F.lit(0.0))


def report_date(text: Column) -> Column:
    """State date: absent → 1900-01-01, empty → NULL, else the day at midnight."""
    return (F.when(text.isNull(), F.lit(MISSING_DATE).cast("timestamp_ntz"))
            .otherwise(F.try_to_date(trimmed(text), "yyyy-MM-dd").cast("timestamp_ntz")))


def month_end_date(year_text: Column, month_text: Column) -> Column:
    """Last day of the month named by integer year and month texts, at
    midnight; NULL when they do not form a valid month."""
    y, m = int_or_null(year_text), int_or_null(month_text)
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.last_day(F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))
                  .cast("timestamp_ntz"))


#: Status words of the older layout's ``dlflstatref``, in English and Ukrainian, and the codes they stand for.
STATUS_LABELS = {"closed": 2, "open": 1, "закрита": 2, "відкрита": 1}


def status_from_label(label: Column, labels: Mapping[str, int] = STATUS_LABELS) -> Column:
    """Status code of a status word (trimmed, compared in lower case); 0 for
    any other word or none."""
    codes = {word.lower(): code for word, code in reversed(list(labels.items()))}  # of equal words the first counts
    by_word = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair]).cast("map<string,long>")
    return F.coalesce(by_word[F.lower(trimmed(label))], F.lit(0).cast("long"))


def accepted_documents(files: DataFrame) -> DataFrame:
    """Parsed deliveries that pass validation (well-formed, valid dates)."""
    return classify(parse_documents(files)).where(F.col("status") == "ok")


def rejected_documents(files: DataFrame) -> DataFrame:
    """Deliveries refused whole, with the reason ('malformed', 'bad_date')."""
    return (classify(parse_documents(files))
            .where(F.col("status").isin("malformed", "bad_date"))
            .select("file_name", *(["received_at"] if "received_at" in files.columns else []),
                    F.col("status").alias("reason")))


def _explode_deals(docs: DataFrame, keep: list[str]) -> DataFrame:
    return docs.select(*keep, F.posexplode("deals").alias("deal_pos", "deal"))


def states_from_documents(docs: DataFrame, fallbacks: bool = False,
                          keep: tuple[str, ...] = (),
                          status_labels: Mapping[str, int] = STATUS_LABELS) -> DataFrame:
    """One typed row per ``deallife`` of accepted documents.

    With ``fallbacks``, an absent id, date or status is read from the older
    layout: the first child ``dlref`` element, ``dlyear``/``dlmonth`` (last
    day of that month) and ``dlflstatref`` through ``status_labels``. ``keep``
    names further columns of the deliveries, and may name those of the loan:
    ``currency`` (in upper case), and ``Currency`` and ``Role`` as delivered."""
    deals = _explode_deals(docs, ["file_name", *[c for c in keep if c not in ("currency", "Currency", "Role")]])
    st = deals.select("*", F.posexplode("deal.deallife").alias("state_pos", "st"))
    d, s = F.col("deal"), F.col("st")
    loan = d["_dlref"]
    date = report_date(s["_dldateclc"])
    status = int_or_zero(s["_dlflstat"])
    if fallbacks:
        child = trimmed(F.get(d["dlref"], 0))
        loan = F.coalesce(loan, F.when(child != "", child))
        date = F.when(s["_dldateclc"].isNull(),
                      F.coalesce(month_end_date(s["_dlyear"], s["_dlmonth"]),
                                 F.lit(MISSING_DATE).cast("timestamp_ntz"))).otherwise(date)
        status = F.when(s["_dlflstat"].isNull(), status_from_label(s["_dlflstatref"], status_labels)).otherwise(status)
    of_loan = {"currency": F.upper(F.nullif(trimmed(d["_dlcurrref"]), F.lit(""))),
               "Currency": d["_dlcurrref"], "Role": d["_dlrolesubref"]}
    return st.select(
        F.col("file_name").alias("Client_id"),
        *[of_loan[c].alias(c) if c in of_loan else c for c in keep],
        F.coalesce(loan, F.lit("unknown")).alias("Loan_id"),
        date.alias("Report_Date"),
        status.alias("Loan_Status"),
        int_or_zero(s["_dldayexp"]).alias("Days_Expired"),
        amount_or_zero(s["_dlamtexp"]).alias("Expired_Amount"),
        F.col("deal_pos").cast("long").alias("deal_pos"),
        F.col("state_pos").cast("long").alias("state_pos"),
    )


def loan_states(files: DataFrame, fallbacks: bool = False,
                status_labels: Mapping[str, int] = STATUS_LABELS) -> DataFrame:
    """Loan-state table of the delivery folder: the current ``.xml`` files,
    minus rejected ones, flattened to one typed row per state."""
    return states_from_documents(accepted_documents(current_xml_files(files)), fallbacks,
                                 status_labels=status_labels)


def _latest_order() -> list[Column]:
    return [F.col("Report_Date").desc_nulls_first(), F.col("deal_pos").desc(),
            F.col("state_pos").desc()]


def latest_loan_snapshot(states: DataFrame, keys: tuple[str, ...] = ("Client_id", "Loan_id")) -> DataFrame:
    """The newest state of every loan: latest ``Report_Date`` (NULL ranks
    above any date), later position in the file on ties.  A rank-1 window
    filter, which Spark evaluates partially before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_latest_order())
    return (states.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def risk_metrics(snapshot: DataFrame, keys: list[str], closed_status: int = 2,
                 dpd: int = 30) -> DataFrame:
    over = F.col("Days_Expired") > dpd
    agg = snapshot.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Total_Loans"),
        F.count_if(F.col("Loan_Status") == closed_status).alias("_closed"),
        F.sum(F.when(over, F.col("Expired_Amount"))).alias("_over"))
    return agg.select(
        *keys, "Total_Loans",
        percent_half_even(F.col("_closed"), F.col("Total_Loans")).alias("Ratio_Closed"),
        F.coalesce(F.col("_over"), F.lit(0.0)).alias("Sum_Expired_30_plus"))


def client_risk_report(snapshot: DataFrame, closed_status: int = 2, dpd: int = 30) -> DataFrame:
    """Per client: loans, percentage closed (two decimals, halves to even)
    and the overdue amount of loans more than ``dpd`` days past due."""
    return risk_metrics(snapshot, ["Client_id"], closed_status, dpd)


def client_risk_report_by_currency(files: DataFrame, closed_status: int = 2, dpd: int = 30) -> DataFrame:
    """The client risk report split by loan currency; loans without one form a group of their own."""
    states = states_from_documents(accepted_documents(current_xml_files(files)), keep=("currency",))
    return risk_metrics(latest_loan_snapshot(states), ["Client_id", "currency"], closed_status, dpd)


def overdue_loans(snapshot: DataFrame, dpd: int = 30) -> DataFrame:
    """Latest loan states more than ``dpd`` days past due, closed or not."""
    return snapshot.where(F.col("Days_Expired") > dpd).select(*STATE_COLUMNS[:6])


def portfolio_risk_summary(snapshot: DataFrame, closed_status: int = 2, dpd: int = 30) -> DataFrame:
    """One row for the whole portfolio.  Aggregated per client first (partial
    aggregation, one exchange keyed by client), then globally over one row
    per client."""
    over = F.col("Days_Expired") > dpd
    per_client = snapshot.groupBy("Client_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("Loan_Status") == closed_status).alias("closed"),
        F.sum(F.when(over, F.col("Expired_Amount"))).alias("over"),
        F.max(over & (F.col("Expired_Amount") > 0)).alias("exposed"))
    tot = per_client.agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("loans").cast("long").alias("loans"),
        F.sum("closed").cast("long").alias("closed_loans"),
        F.sum("over").alias("exposure_30"),
        F.count_if(F.col("exposed")).alias("clients_with_exposure"))
    return tot.select(
        F.col("clients").cast("long"),
        F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
        F.coalesce(F.col("closed_loans"), F.lit(0)).cast("long").alias("closed_loans"),
        F.try_divide(F.col("closed_loans") * 100.0, F.col("loans").cast("double")).alias("ratio_closed"),
        F.coalesce(F.col("exposure_30"), F.lit(0.0)).alias("exposure_30"),
        F.col("clients_with_exposure").cast("long"))


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def client_risk_report_as_of(states: DataFrame, first: str = "2024-01-31",
                             last: str = "2025-06-30", closed_status: int = 2,
                             dpd: int = 30) -> DataFrame:
    """The client risk report as it stood at every month end in
    ``[first, last]``, from states dated on or before that day.

    Only a loan's last state of each calendar month can be current at a
    month end, so states are first reduced to that one per loan and month
    (an aggregate, computed partially before the shuffle, so a loan with a
    very long history is never gathered whole).  A window over the reduced
    rows, at most one per month of history, finds the next month with a
    state; each row is then current for the month ends up to that month and
    is expanded only to those, so the work grows with loans x months."""
    f, l = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    lo, hi = f.year * 12 + f.month - 1, l.year * 12 + l.month - 1
    s = states.where(F.col("Report_Date").isNotNull())
    month = _month_index(F.to_date("Report_Date")).alias("_mi")
    # latest state of the month with the tie order of the latest-loan snapshot
    pick = F.max_by(F.struct("Loan_Status", "Days_Expired", "Expired_Amount"),
                    F.struct("Report_Date", "deal_pos", "state_pos"))
    m = (s.groupBy("Client_id", "Loan_id", month).agg(pick.alias("_s"))
         .select("Client_id", "Loan_id", "_mi", "_s.*"))
    m = m.withColumn("_next", F.lead("_mi").over(Window.partitionBy("Client_id", "Loan_id").orderBy("_mi")))
    start = F.greatest(F.col("_mi"), F.lit(lo))
    stop = F.least(F.coalesce(F.col("_next") - 1, F.lit(hi)), F.lit(hi))
    months = F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))
    cur = m.select("*", F.explode(months).alias("_m"))
    cur = cur.withColumn("as_of", F.last_day(F.make_date((F.col("_m") / 12).cast("int"),
                                                         (F.col("_m") % 12 + 1).cast("int"), F.lit(1))))
    return risk_metrics(cur, ["as_of", "Client_id"], closed_status, dpd)


def file_validation(files: DataFrame) -> DataFrame:
    """Every distinct delivery with its status, deal and state counts, and
    whether a later delivery of the same name exists.  Documents are parsed
    where they are read; only the small per-file result is shuffled."""
    c = classify(parse_documents(files)).select(
        "file_name", "received_at", "status",
        F.col("n_deals").alias("deals"), F.col("n_states").alias("states"))
    c = c.dropDuplicates(["file_name", "received_at"])
    # the newest delivery time per name, from the delivery table without
    # parsing, as a partial aggregate joined back: a name delivered very
    # often is reduced before its shuffle instead of being gathered whole
    # into one window partition
    latest = files.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
    return (c.join(latest, "file_name")
            .select("file_name", "received_at", "status", "deals", "states",
                    (F.col("received_at") < F.col("_latest")).alias("superseded")))


def deals_raw(files: DataFrame) -> DataFrame:
    """Every ``crdeal`` of the current, accepted files with its raw attribute
    text and number of direct states."""
    docs = accepted_documents(current_xml_files(files))
    d = _explode_deals(docs, ["file_name"])
    deal = F.col("deal")
    return d.select(
        F.col("file_name").alias("Client_id"),
        F.col("deal_pos").cast("long").alias("deal_pos"),
        deal["_dlref"].alias("dlref"),
        trimmed(F.get(deal["dlref"], 0)).alias("dlref_child"),
        deal["_dlamt"].alias("dlamt"),
        deal["_dlcurrref"].alias("dlcurrref"),
        deal["_dlrolesubref"].alias("dlrolesubref"),
        F.size(F.coalesce(deal["deallife"], F.array())).cast("long").alias("states"))


def _attribute_class(text: Column, kind: str) -> Column:
    t = trimmed(text)
    if kind == "date":
        valid = is_iso_date(t)
    elif kind == "int":
        valid = t.rlike(_INT_TEXT) & t.try_cast("long").isNotNull()
    else:
        v = t.try_cast("double")
        valid = t.rlike(_DECIMAL_TEXT) & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return (F.when(text.isNull(), F.lit("absent")).when(t == "", F.lit("empty"))
            .when(valid, F.lit("valid")).otherwise(F.lit("invalid")))


def parse_quality(files: DataFrame) -> DataFrame:
    """How often each parsed state attribute was valid, absent, empty or
    unreadable, over the states of the current accepted files.

    Each attribute of a state is classified once, into an (attribute, class)
    row, and the rows are counted per attribute with a map-side partial
    aggregate, so only four small rows per task are shuffled."""
    docs = accepted_documents(current_xml_files(files))
    st = _explode_deals(docs, ["file_name"]).select(F.explode("deal.deallife").alias("st"))
    kinds = {"dldateclc": "date", "dlflstat": "int", "dldayexp": "int", "dlamtexp": "amount"}
    classes = ("valid", "absent", "empty", "invalid")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"),
                               _attribute_class(F.col("st")[f"_{a}"], k).alias("cls"))
                      for a, k in kinds.items()])
    return st.select(F.inline(pairs)).groupBy("attribute").agg(
        *[F.count_if(F.col("cls") == c).cast("long").alias(c) for c in classes])
