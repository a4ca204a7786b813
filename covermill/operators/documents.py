"""Checks on the documents that a policyholder must provide to avoid cancellation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, as_column
from covermill.functions.conditions import first_match, holds
from covermill.functions.numbers import total
from covermill.operators.claims import IS_OPEN
from covermill.operators.joins import add_exists_flag, lookup_join
from covermill.operators.policies import extract_policies

# Document types and statuses match the back-office spelling, including one curly apostrophe.
IS_COMPLETED = "etat = 'Complété'"
IS_VALIDATED = (
    "document_status = 'Validé' OR (document_type = 'Contrat signe' AND signed)"
)
MANDATORY_CONDITIONS = {
    "Permis de conduire": "true",
    "Certificat d’immatriculation": "true",
    "Contrat signe": "true",
    "Permis de conduire un second conducteur": "sd_driver_id IS NOT NULL",
    "Relevé d'information des différentes compagnies d'assurance": (
        "(md_crm_coefficient = 1"
        " AND policy_risk_profile IN ('No Previous Insurance', 'Young Driver')) IS NOT TRUE"
    ),
}

# Policyholder columns that the mandatory conditions may reference.
DECLARED_COLUMNS = ("sd_driver_id", "md_crm_coefficient", "policy_risk_profile")


@dataclass(frozen=True)
class DocumentRules:
    """Conditions that make each document type mandatory, and the grace period in days of cover.

    Unlisted types are never mandatory.
    """

    mandatory_when: Mapping[str, Expression] = field(
        default_factory=MANDATORY_CONDITIONS.copy
    )
    grace_days: int = 55


def build_policy_records(
    submissions: DataFrame, issue_records: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return one row per bound policy, with `issued` and `signed` flags and `DECLARED_COLUMNS`."""
    policies = extract_policies(submissions, ["ph_email", *DECLARED_COLUMNS])
    issued_records = issue_records.where("issue_date IS NOT NULL")
    policies = add_exists_flag(policies, issued_records, ["policy_number"], "issued")
    completed_signatures = signatures.where(IS_COMPLETED)
    return add_exists_flag(
        policies, completed_signatures, {"ph_email": "recipient_email"}, "signed"
    ).drop("ph_email")


def check_documents(
    documents: DataFrame,
    policies: DataFrame,
    as_of: date,
    rules: DocumentRules = DocumentRules(),
) -> DataFrame:
    """Join documents to `build_policy_records` output and add their status flags and deadline.

    A completed electronic signature validates the signed contract. The source system's own flags
    are unreliable and are ignored.
    """
    document_type = F.col("document_type")
    cases = (
        (document_type == name, as_column(condition))
        for name, condition in rules.mandatory_when.items()
    )
    is_validated = holds(IS_VALIDATED)
    is_mandatory = holds(first_match(cases, False))
    deadline = F.date_add("period_start", rules.grace_days)
    return lookup_join(documents, policies, ["policy_number"], "inner").withColumns(
        {
            "validated": is_validated,
            "mandatory": is_mandatory,
            "pending": is_mandatory & ~is_validated,
            "deadline": deadline,
            "days_left": F.datediff(deadline, F.lit(as_of)),
        }
    )


def check_documents_with_counts(
    documents: DataFrame,
    policies: DataFrame,
    as_of: date,
    rules: DocumentRules = DocumentRules(),
) -> DataFrame:
    """Run `check_documents` and add per-policy counts of mandatory, validated and pending documents.

    The counts need only three narrow columns. They are added to the policies first, so that the
    full document rows, with their long comments, go through only one join.
    """
    policies_with_counts = (
        check_documents(documents, policies, as_of, rules)
        .groupBy(*policies.columns)
        .agg(
            F.count_if("mandatory").alias("n_mandatory"),
            F.count_if("validated").alias("n_validated"),
            F.count_if("pending").alias("n_pending"),
            F.bool_or("pending").alias("policy_pending"),
        )
    )
    return check_documents(documents, policies_with_counts, as_of, rules).drop(
        *DECLARED_COLUMNS
    )


def build_cancellation_worklist(
    checked_documents: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return one row per policy with pending documents, with its earliest deadline and open claims."""
    # Only mandatory types can be pending, so the collected set stays small for every policy.
    pending_policies = (
        checked_documents.where("pending")
        .groupBy("policy_number")
        .agg(
            F.bool_or("issued").alias("issued"),
            F.count("*").alias("n_pending"),
            F.sort_array(F.collect_set("document_type")).alias("pending_types"),
            F.min("deadline").alias("deadline"),
            F.min("days_left").alias("days_left"),
        )
        .withColumn("overdue", holds("days_left < 0"))
    )
    open_claims = (
        claims.where(IS_OPEN)
        .groupBy(F.col("policy_name").alias("policy_number"))
        .agg(F.count("*").alias("open_claims"), total("reserved").alias("open_reserve"))
    )
    worklist = pending_policies.join(open_claims, "policy_number", "left")
    return worklist.fillna(0, ["open_claims", "open_reserve"])
