"""What happened to loans over time: overdue episodes, monthly movements
between overdue bands, scoring data and the history of what was reported when.

All functions but the last two take the loan-state table of
:func:`ledgerlens.operators.credit.loan_states`. States without a report date
(NULL, or the date that stands for an absent one) have no place in time and
are left out everywhere. Whole loans meet in one task only as monthly or dated
states, of which a loan has few."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.literals import ts_ntz
from ledgerlens.operators.credit import MISSING_DATE, accepted_documents, states_from_documents
from ledgerlens.sources.credit_files import xml_names

LOAN = ("Client_id", "Loan_id")
#: Upper ends of the overdue bands in days, with the bands' names.
BANDS = ((0, "0"), (30, "1-30"), (60, "31-60"), (90, "61-90"))


def dated_states(states: DataFrame) -> DataFrame:
    return states.where(F.col("Report_Date") > ts_ntz(MISSING_DATE))


def _last_in_file(*values: str) -> Column:
    """Aggregate: values of the newest state, the one later in the file on equal dates."""
    return F.max_by(F.struct(*values), F.struct("Report_Date", "deal_pos", "state_pos"))


def delinquency_episodes(states: DataFrame, dpd: int = 30, closed_status: int = 2) -> DataFrame:
    """Every unbroken run of a loan's states that are more than ``dpd`` days past due.

    Per run: first and last state, number of states, worst days and amount, and
    the date of the state that ended it with the outcome 'closed' or 'cured';
    without such a state the episode is 'ongoing'. Of several states of one date
    the one later in the file counts. Months without a state do not end a run."""
    daily = (dated_states(states).groupBy(*LOAN, "Report_Date")
             .agg(_last_in_file("Loan_Status", "Days_Expired", "Expired_Amount").alias("_s"))
             .select(*LOAN, "Report_Date", "_s.*"))
    history = Window.partitionBy(*LOAN).orderBy("Report_Date")
    overdue = F.col("Days_Expired") > dpd
    marked = daily.select(
        "*", overdue.alias("_overdue"), (overdue & ~F.lag(overdue, 1, False).over(history)).alias("_begins"),
        F.lead(F.struct("Report_Date", "Loan_Status")).over(history).alias("_next"))
    runs = (marked.withColumn("_run", F.count_if("_begins").over(history)).where("_overdue")
            .groupBy(*LOAN, "_run").agg(
                F.min("Report_Date").alias("started_at"), F.max("Report_Date").alias("last_overdue_at"),
                F.count("*").alias("states"), F.max("Days_Expired").alias("max_days"),
                F.max("Expired_Amount").alias("max_amount"), F.max_by("_next", "Report_Date").alias("_next")))
    outcome = (F.when(F.col("_next").isNull(), "ongoing").when(F.col("_next.Loan_Status") == closed_status, "closed")
               .otherwise("cured"))
    return runs.select(*LOAN, "started_at", "last_overdue_at", "states", "max_days", "max_amount",
                       F.col("_next.Report_Date").alias("ended_at"), outcome.alias("outcome"))


def overdue_band(status: Column, days: Column, closed_status: int = 2) -> Column:
    band = F.when(status == closed_status, "closed")
    for end, name in BANDS:
        band = band.when(days <= end, name)
    return band.otherwise(f"{BANDS[-1][0] + 1}+")


def roll_rates(states: DataFrame, closed_status: int = 2) -> DataFrame:
    """How many loans moved from one overdue band to another from each month to the
    next, and their share of the loans that left the first band.

    A loan's band in a month is that of its newest state of the month. Where the
    next calendar month has no state, the loan has no move."""
    month = F.trunc("Report_Date", "month")
    monthly = (dated_states(states).groupBy(*LOAN, month.alias("_month"))
               .agg(_last_in_file("Loan_Status", "Days_Expired").alias("_s"))
               .select(*LOAN, "_month", overdue_band(F.col("_s.Loan_Status"), F.col("_s.Days_Expired"), closed_status).alias("from_band")))
    following = F.lead(F.struct("_month", "from_band")).over(Window.partitionBy(*LOAN).orderBy("_month"))
    moves = (monthly.withColumn("_next", following).where(F.col("_next._month") == F.add_months("_month", 1))
             .groupBy(F.date_format("_month", "yyyy-MM").alias("month"), "from_band", F.col("_next.from_band").alias("to_band"))
             .agg(F.count("*").alias("loans")))
    left = F.sum("loans").over(Window.partitionBy("month", "from_band"))  # a row per pair of bands
    return moves.select("*", (F.col("loans") / left).alias("share"))


def years_from(day: str, years: int) -> str:
    """The same day of another year; 28 February for a 29 February that it lacks."""
    d = dt.date.fromisoformat(day)
    try:
        return d.replace(year=d.year + years).isoformat()
    except ValueError:
        return d.replace(year=d.year + years, day=28).isoformat()


def client_scoring_dataset(states: DataFrame, observed: str = "2024-06-30", dpd: int = 30,
                           closed_status: int = 2) -> DataFrame:
    """One row per client known on the observation date: payment history up to that
    date, and whether the client fell more than ``dpd`` days behind in the year after.

    Later states decide the outcome and nothing else; it is NULL where there are
    none. States are reduced to a row per loan before a client's loans meet; the
    overdue dates it carries are those of one year."""
    now, before, after = (ts_ntz(years_from(observed, n)) for n in (0, -1, 1))
    date, days = F.col("Report_Date"), F.col("Days_Expired")
    past, future, overdue = date <= now, (date > now) & (date <= after), days > dpd
    loans = dated_states(states).groupBy(*LOAN).agg(
        F.max_by(F.struct("Loan_Status", "Days_Expired", "Expired_Amount"),
                 F.when(past, F.struct("Report_Date", "deal_pos", "state_pos"))).alias("_last"),
        F.min(F.when(past, date)).alias("_first"), F.max(F.when(past, days)).alias("_days"),
        F.collect_set(F.when(past & overdue & (date > before), date)).alias("_dates"),
        F.max(F.when(future, overdue)).alias("_outcome"))
    behind = F.col("_last.Days_Expired") > dpd
    clients = loans.groupBy("Client_id").agg(
        F.count("_last").alias("loans"), F.count_if(F.col("_last.Loan_Status") == closed_status).alias("closed_loans"),
        F.coalesce(F.sum(F.when(behind, F.col("_last.Expired_Amount"))), F.lit(0.0)).alias("overdue_amount"),
        F.min("_first").alias("first_report"), F.max("_days").alias("max_days"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_dates")))).cast("long").alias("overdue_dates_year"),
        F.max("_outcome").alias("outcome"))
    return clients.where("loans > 0")


def deliveries_for_history(files: DataFrame) -> DataFrame:
    """All accepted deliveries, parsed, each distinct file name and time once."""
    return accepted_documents(xml_names(files).groupBy("file_name", "received_at").agg(F.max("content").alias("content")))


def history_of_documents(documents: DataFrame) -> DataFrame:
    """Every version of every reported loan state, with the time from which it was
    known and the time at which a later delivery changed or dropped it.

    ``documents`` are those of :func:`deliveries_for_history`; refused deliveries
    count as never made. The rows with ``known_from`` at or before an
    instant and ``known_until`` after it (or NULL) are the states of each client's
    latest delivery by then. A client's deliveries are put in order on narrow rows;
    states meet only with the other versions of the same state."""
    in_order = Window.partitionBy("file_name").orderBy("received_at")
    order = documents.select(F.col("file_name").alias("Client_id"), "received_at",
                             F.lead("received_at").over(in_order).alias("_until"))
    values = ("Loan_Status", "Days_Expired", "Expired_Amount")
    # the repartition serves the grouping and the windows after it, which would otherwise shuffle and sort the states again
    reported = (dated_states(states_from_documents(documents, keep=("received_at",)))
                .join(order, ["Client_id", "received_at"])
                .repartition(*LOAN, "Report_Date")
                .groupBy(*LOAN, "Report_Date", "received_at", "_until").agg(_last_in_file(*values).alias("_s")))
    versions = Window.partitionBy(*LOAN, "Report_Date").orderBy("received_at")
    # unchanged since the client's delivery just before this one
    same = (F.lag("_until").over(versions) == F.col("received_at")) & F.lag("_s").over(versions).eqNullSafe(F.col("_s"))
    marked = (reported.withColumn("_begins", ~F.coalesce(same, F.lit(False)))
              .withColumn("_ends", F.lead("_begins", 1, True).over(versions)))
    # of each run of equal versions only the first and the last are left, so the last is the next row
    runs = (marked.where("_begins or _ends")
            .withColumn("known_until", F.when(F.col("_ends"), F.col("_until")).otherwise(F.lead("_until").over(versions)))
            .where("_begins"))
    return runs.select(*LOAN, "Report_Date", F.col("received_at").alias("known_from"), "known_until", *[f"_s.{v}" for v in values])
