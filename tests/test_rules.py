"""Tests for underwriting rule exclusions, using hand-computed results for five quotes."""

from __future__ import annotations

from datetime import date

import pytest

from covermill.operators.rules import Rulebook
from covermill.plans.funnel import queries
from tests.support import assert_same, write_tables

NEW_LICENCE = {"new_licence": "licence_years < 1"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write five quotes: one with a malus, one with business rounds, one with both, two neither."""
    common_fields = {
        "submission_created_at": "2023-06-18",
        "period_start": "2023-06-21",
        "policy_risk_profile": "Standard",
        "carrier_quote_id": "sent",
    }
    bound_fields = {
        "period_status": "Bound",
        "policy_number": "P",
        "has_formulas": True,
    }
    quotes = [
        {"md_crm_coefficient": 1.25},
        {"md_crm_coefficient": 1.25, "vh_usage": "Tournee"},
        {"vh_usage": "Tournee", "has_formulas": True},
        {"md_license_date": "2023-01-01", **bound_fields},
        bound_fields,
    ]
    invoice = {
        "policy_number": "P",
        "invoice_number": "I",
        "premium_ht_paid_to_insurer": 364,
        "policy_period_effective_date": "2023-06-21",
        "policy_period_expiration_date": "2024-06-20",
    }
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        submissions=[common_fields | quote for quote in quotes],
        invoices=[invoice],
        claims=[{"policy_name": "P", "date_opened": "2023-06-25", "total_cost": 25}],
    )


def test_waterfall_counts_each_excluded_quote_once(spark, data_dir):
    waterfall_df = queries.rule_waterfall(spark, data_dir, date(2023, 6, 18))
    assert waterfall_df.count() == 60
    assert_same(
        waterfall_df.where("removed > 0").drop("policy_risk_profile", "quote_day"),
        [(1, "malus", 2, 3, 0.6), (9, "rounds", 1, 2, 0.4)],
    )


def test_waterfall_uses_custom_rules_and_order(spark, data_dir):
    assert Rulebook(driver=NEW_LICENCE).steps()[-2:] == ["rounds", "new_licence"]
    with pytest.raises(ValueError, match="unknown rules: new_licence"):
        Rulebook(order=["new_licence"]).steps()
    rulebook = Rulebook(driver=NEW_LICENCE, order=["rounds", "new_licence", "malus"])
    waterfall_df = queries.rule_waterfall(spark, data_dir, date(2023, 6, 18), rulebook)
    assert_same(
        waterfall_df.where("removed > 0").select("rule_name", "removed", "remaining"),
        [("rounds", 2, 3), ("new_licence", 1, 2), ("malus", 1, 1)],
    )


def test_audit_identifies_rules_enforced_by_carrier(spark, data_dir):
    assert_same(
        queries.rule_audit(spark, data_dir),
        [
            ("malus", 2, 0, 0.0, 1, 0.0),
            ("rounds", 2, 1, 0.5, 1, 1.0),
            ("none", 2, 2, 1.0, 0, None),
        ],
    )


def test_backtest_attributes_policy_to_binding_quote(spark, data_dir):
    backtest_df = queries.rulebook_backtest(spark, data_dir).drop("policy_risk_profile")
    assert backtest_df.count() == 11
    assert_same(
        backtest_df.where("quotes > 0"),
        [
            (1, "malus", 2, 3, 0, 0.0, 0.0, None),
            (3, "new_licence", 1, 2, 1, 10.0, 25.0, 2.5),
            (10, "rounds", 1, 1, 0, 0.0, 0.0, None),
            (11, "kept", 1, 0, 0, 0.0, 0.0, None),
        ],
    )
