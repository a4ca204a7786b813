"""Tests for document compliance. All email addresses and comments are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from covermill.errors import SchemaError
from covermill.operators.documents import DocumentRules
from covermill.plans.documents import jobs
from covermill.sources.stored import StoredTable
from covermill.sources.tables import read_table
from tests.support import assert_same, collect_as_dict, read_published_csv, write_tables

CHECK_DATE = date(2023, 6, 20)
HISTORY_DOCUMENT_TYPE = "Relevé d'information des différentes compagnies d'assurance"
COMMENT = ' Reçu, mais "illisible";\r\nà renvoyer \\ ' * 400


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    young_driver = {"period_status": "Bound", "policy_risk_profile": "Young Driver"}
    signature = {"recipient_email": "a@example.com", "etat": "Complété"}
    requested_documents = [
        ("A", HISTORY_DOCUMENT_TYPE),
        ("B", HISTORY_DOCUMENT_TYPE),
        ("A", "Contrat signe"),
        ("B", "Contrat signe"),
        ("A", "Contrat de location"),
        ("unbound", "Contrat signe"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("documents"),
        submissions=[
            {
                **young_driver,
                "policy_number": "A",
                "md_crm_coefficient": 1,
                "ph_email": "a@example.com",
            },
            {**young_driver, "policy_number": "B", "md_crm_coefficient": 0.95},
            {"policy_number": "unbound", "period_status": "Withdrawn"},
        ],
        signatures=[signature, signature, {**signature, "recipient_email": None}],
        policy_documents=[
            {
                "policy_number": policy_number,
                "document_type": document_type,
                "period_start": "2023-05-01",
                "document_sent_at": "2023-05-02 08:00:00.000001",
                "document_comments": COMMENT,
            }
            for policy_number, document_type in requested_documents
        ],
    )


def test_compliance_csv_includes_flags_dates_and_comments(spark, data_dir, tmp_path):
    jobs.check_documents(spark, data_dir, str(tmp_path), CHECK_DATE)
    rows = read_published_csv(spark, tmp_path / "document_compliance")
    status_by_document = {
        int(row["document_id"]): (row["mandatory"], row["pending"], row["n_pending"])
        for row in rows
    }
    assert status_by_document == {
        1: ("false", "false", "0"),
        2: ("true", "true", "2"),
        3: ("true", "false", "0"),
        4: ("true", "true", "2"),
        5: ("false", "false", "0"),
    }
    detail_columns = ("deadline", "days_left", "document_sent_at", "document_comments")
    assert [[row[column] for column in detail_columns] for row in rows] == [
        ["2023-06-25", "5", "2023-05-02 08:00:00.000001", COMMENT]
    ] * 5


def test_applies_custom_document_rules(spark, data_dir, tmp_path):
    rules = DocumentRules({"Contrat de location": "true"}, grace_days=30)
    compliance_df = jobs.check_documents(
        spark, data_dir, str(tmp_path), CHECK_DATE, rules
    )
    assert collect_as_dict(
        compliance_df.where("pending"), "document_id", "days_left"
    ) == {5: -20}


def test_signature_exports_load_incrementally_and_update_signed_addresses(
    spark, tmp_path
):
    # The email addresses are synthetic.
    header = "État,sent_at,Adresse e-mail du destinataire,envelope_id\n"
    exports = {
        "first": "Envoyé,2023-05-01 10:00:00.000001,a@example.org,E1\n" * 2
        + "Complété,,,E2\n",
        "second": "Complété,2023-05-02T08:00:00,a@example.org,E3\nComplété ,,b@example.org,E4\n",
    }
    for name in ("first", "second", "first"):
        (tmp_path / name).write_text(header + exports[name], encoding="utf-8")
        jobs.load_signatures(spark, str(tmp_path / name), str(tmp_path))
    signatures_df = read_table(spark, str(tmp_path), "signatures")
    assert_same(
        signatures_df.select("envelope_id", "copies", "completed", "address_signed"),
        [
            ("E1", 2, False, True),
            ("E2", 1, True, False),
            ("E3", 1, True, True),
            ("E4", 1, 0, 0),
        ],
    )
    assert_same(
        StoredTable(spark, str(tmp_path / "signed_addresses")).read(),
        [("a@example.org",)],
    )
    with pytest.raises(
        SchemaError, match="lacks required columns: recipient_email, etat"
    ):
        jobs.load_signatures(spark, str(tmp_path / "first"), str(tmp_path), headings={})
