"""Named policy document queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covermill.operators import documents
from covermill.operators.reshape import cast_decimals_to_double
from covermill.plans.defaults import REPORT_DATE
from covermill.plans.documents import jobs
from covermill.sources.tables import read_table
from covermill.workspace import new_scratch_folder


def document_compliance(
    spark: SparkSession, data_dir: str, check_date: date = REPORT_DATE
) -> DataFrame:
    """Return each document's mandatory, validated and pending flags, and days until it is due."""
    compliance = jobs.check_documents(
        spark, data_dir, new_scratch_folder(spark, "documents"), check_date
    )
    status_columns = [
        "issued",
        "signed",
        "validated",
        "mandatory",
        "pending",
        "deadline",
        "days_left",
    ]
    count_columns = ["n_mandatory", "n_validated", "n_pending", "policy_pending"]
    return compliance.select(
        "document_id", "policy_number", "document_type", *status_columns, *count_columns
    )


def cancellation_worklist(
    spark: SparkSession, data_dir: str, check_date: date = REPORT_DATE
) -> DataFrame:
    """Return policies still missing a mandatory document, with their deadline and open claims."""
    policy_documents = read_table(spark, data_dir, "policy_documents")
    compliance = documents.check_documents(
        policy_documents, jobs.read_policy_files(spark, data_dir), check_date
    )
    claims = read_table(spark, data_dir, "claims")
    return cast_decimals_to_double(
        documents.build_cancellation_worklist(compliance, claims)
    )
