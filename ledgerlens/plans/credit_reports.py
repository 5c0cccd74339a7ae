"""Ready-to-run credit reports over an export folder holding ``credit_files``.

Each function takes a ``SparkSession`` and the export folder.  Jobs that
write tables put them under the session's shared folder
(``spark.checkpoint.dir``), one subfolder per job and export folder,
overwritten when the job runs again over the same export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import credit, credit_history
from ledgerlens.plans import credit_jobs
from ledgerlens.session import job_dir
from ledgerlens.sources.credit_files import latest_deliveries
from ledgerlens.sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_files")


def _states_job(spark: SparkSession, folder: str, fallbacks: bool, name: str) -> DataFrame:
    """Write rejected files and the loan-state table; return the table."""
    out = job_dir(spark, name, folder)
    parsed = credit_jobs.parse_once(spark, _files(spark, folder), out)
    credit_jobs.write_rejected(parsed, f"{out}/rejected")
    (credit.states_from_documents(parsed.where(F.col("status") == "ok"), fallbacks)
     .write.mode("overwrite").parquet(f"{out}/loan_states"))
    return spark.read.parquet(f"{out}/loan_states")


def xml_loan_states(spark: SparkSession, folder: str) -> DataFrame:
    return _states_job(spark, folder, False, "credit_xml_loan_states")


def xml_loan_states_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    return _states_job(spark, folder, True, "credit_xml_loan_states_fallbacks")


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return credit.latest_loan_snapshot(credit.loan_states(_files(spark, folder)))


def latest_loans(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot(spark, folder)


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return credit.client_risk_report(_snapshot(spark, folder))


def risk_report_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return credit.client_risk_report_by_currency(_files(spark, folder))


def xml_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return credit_jobs.run_credit_table_job(spark, folder, job_dir(spark, "credit_xml_risk_report", folder))


def xml_risk_report_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    return credit_jobs.run_credit_table_job(
        spark, folder, job_dir(spark, "credit_xml_risk_report_fallbacks", folder), fallbacks=True)


def risk_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as one semicolon-separated file; return it read back."""
    path = job_dir(spark, "risk_report_csv_export", folder, "report_csv")
    credit_jobs.write_report_csv(risk_report(spark, folder), path, single_file=True)
    return credit_jobs.read_report_csv(spark, path)


def latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return latest_deliveries(_files(spark, folder))


def file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return credit.file_validation(_files(spark, folder))


def deals_raw(spark: SparkSession, folder: str) -> DataFrame:
    return credit.deals_raw(_files(spark, folder))


def parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    return credit.parse_quality(_files(spark, folder))


def risk_report_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return credit.client_risk_report_as_of(credit.loan_states(_files(spark, folder)))


def portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    return credit.portfolio_risk_summary(_snapshot(spark, folder))


def overdue_30plus(spark: SparkSession, folder: str) -> DataFrame:
    return credit.overdue_loans(_snapshot(spark, folder))


def _stored_states(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The loan-state table, written once for a job that reads it several times."""
    path = job_dir(spark, job, folder, "loan_states")
    credit.loan_states(_files(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delinquency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return credit_history.delinquency_episodes(credit.loan_states(_files(spark, folder)))


def roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    return credit_history.roll_rates(credit.loan_states(_files(spark, folder)))


def scoring_dataset(spark: SparkSession, folder: str, observed: str = "2024-06-30") -> DataFrame:
    """Write the scoring dataset of an observation date; return it read back."""
    return credit_jobs.write_scoring_dataset(spark, credit.loan_states(_files(spark, folder)),
                                             job_dir(spark, "client_scoring_dataset", folder), observed)


def default_scores(spark: SparkSession, folder: str, learn_from: str = "2023-06-30",
                   observed: str = "2024-06-30") -> DataFrame:
    """Fit the default model and score every client; writes model and scores."""
    return credit_jobs.score_defaults(spark, _stored_states(spark, folder, "client_default_scores"),
                                      job_dir(spark, "client_default_scores", folder), learn_from, observed)


def state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of reported loan states; return it read back."""
    out = job_dir(spark, "loan_state_history", folder)
    credit_history.deliveries_for_history(_files(spark, folder)).write.mode("overwrite").parquet(f"{out}/documents")
    credit_history.history_of_documents(spark.read.parquet(f"{out}/documents")).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw files of the ``credit_folder`` table."""
    files = read_table(spark, folder, "credit_folder").withColumnRenamed("modified_at", "received_at")
    return credit_jobs.load_credit_files(spark, files, job_dir(spark, "credit_folder_load", folder))
