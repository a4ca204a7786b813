"""Tests for claims accounting and the fraud review."""

from __future__ import annotations

from datetime import date

import pytest

from covermill.errors import ControlError
from covermill.operators import claims, fraud
from covermill.operators.periods import Calendar
from covermill.operators.policies import SEGMENT, extract_policies
from covermill.plans.claims import jobs
from covermill.plans.quotes.jobs import build_watchlist
from tests.support import (
    assert_same,
    collect_as_dict,
    read_published_csv,
    table,
    write_tables,
)


def make_policy(number, **overrides):
    return {
        "policy_number": f"P{number}",
        "policy_id": number,
        "period_status": "Bound",
        "policy_period_start": "2023-03-01",
        **overrides,
    }


def claim(
    identifier, lost="2023-03-06", opened="2023-03-16", policy_name="P1", **overrides
):
    dates = {"claim_date": lost, "date_opened": opened}
    return {
        "claim_id": identifier,
        "policy_name": policy_name,
        "status": "OUVERT",
        **dates,
        **overrides,
    }


def test_fraud_indicators_at_threshold_boundaries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        submissions=[make_policy(1), make_policy(2)],
        pricing_watch=[
            {"policy_id": key, "counts": n} for key, n in ((1, 10), (2, 3), (2, 11))
        ],
        claims=[
            claim("on every threshold"),
            claim("early", "2023-03-05", "2023-03-05"),
            claim("undated and early", None, "2023-02-01"),
            claim("late", opened="2023-03-17"),
            claim("late but closed", opened="2023-03-17", status="CLOS"),
            claim("no policy", policy_name="P1 ", accident_type="CHOC ANIMAL SAUVAGE"),
            claim("watched and late", opened="2023-04-01", policy_name="P2"),
        ],
    )
    jobs.review_claims(spark, data_dir, str(tmp_path))
    notes = fraud.REVIEW_NOTES
    rows = read_published_csv(spark, tmp_path / "fraud_review")
    assert {row["claim_id"]: row["review_note"] for row in rows} == {
        "early": notes["near_start"],
        "undated and early": notes["near_start"],
        "late": notes["late"],
        "no policy": notes["no_third_party"],
        "watched and late": notes["late"] + notes["many_quotes"],
    }


def test_review_uses_watchlist_built_from_quotes(spark, tmp_path):
    applicant = {
        "md_birthdate": "2000-01-01",
        "vh_make": "A",
        "vh_model": "B",
        "md_postcode": "1",
    }
    data_dir = write_tables(
        tmp_path / "in",
        submissions=[*[applicant] * 10, make_policy(1, **applicant), make_policy(2)],
        claims=[claim("shopper"), claim("other", policy_name="P2")],
    )
    build_watchlist(spark, data_dir, str(tmp_path))
    review_df = jobs.review_claims(
        spark, data_dir, str(tmp_path), f"{tmp_path}/quote_watchlist"
    )
    assert collect_as_dict(review_df, "claim_id", "watch_count") == {"shopper": 11}


def test_review_fails_if_policy_join_duplicates_claims(spark, tmp_path, monkeypatch):
    def duplicate_policies(*args):
        policies_df = fraud.watched_policies(*args)
        return policies_df.union(policies_df)

    monkeypatch.setattr(jobs, "watched_policies", duplicate_policies)
    data_dir = write_tables(
        tmp_path / "in", submissions=[make_policy(1)], claims=[claim("only")]
    )
    with pytest.raises(ControlError, match="claims changed"):
        jobs.review_claims(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_monthly_claims_are_zero_filled_and_count_unknown_nature_as_injury(spark):
    policies_df = table(
        spark,
        "submissions",
        make_policy(1, reinsurer_segment="A"),
        make_policy(2, reinsurer_segment="B"),
    )
    claims_df = table(
        spark,
        "claims",
        claim("material", nature="MATÉRIEL", total_cost=0.1),
        claim("unknown nature", lost=None, total_cost=0.2),
        claim("before the calendar", "2020-01-01", policy_name="P2", total_cost=9),
    )
    joined_df = claims.join_claims_to_policies(
        claims_df, extract_policies(policies_df, SEGMENT)
    )
    monthly_df = claims.aggregate_claims_by_month(
        joined_df, Calendar("2023-02", "2023-03")
    )
    assert_same(
        monthly_df.select("accounting_period", *SEGMENT, "claim_cost", "injury_count"),
        [
            ("2023-02", "A", 0, 0),
            ("2023-03", "A", 0.3, 1),
            ("2023-02", "B", 0, 0),
            ("2023-03", "B", 0, 0),
        ],
    )


def test_unreported_claims_use_development_factors_from_earlier_months(spark):
    months = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 2),
        (2, 3),
        (3, 3),
        (3, 3),
        (3, 4),
    ]
    reported_claims = [
        claim(str(index), f"2023-0{loss_month}-10", f"2023-0{report_month}-20")
        for index, (loss_month, report_month) in enumerate(months)
    ]
    assert_same(
        claims.unreported_claims(
            table(spark, "claims", *reported_claims), date(2023, 3, 31)
        ),
        [
            ("2023-01", 2, 5, 1.0, 5.0, 0.0),
            ("2023-02", 1, 2, 1.25, 2.5, 0.5),
            ("2023-03", 0, 2, 2.5, 5.0, 3.0),
        ],
    )


def test_investigations_include_handler_context_and_ordered_quotes(spark, tmp_path):
    applicant = {
        "md_birthdate": "2000-01-01",
        "vh_make": "A",
        "vh_model": "B",
        "md_postcode": "1",
    }
    data_dir = write_tables(
        tmp_path / "in",
        submissions=[
            applicant,
            make_policy(
                1,
                **applicant,
                submission_created_at="2023-02-02",
                reinsurer_segment="3.",
            ),
            {**applicant, "submission_created_at": "2023-02-01"},
        ],
        claims=[
            claim("late", opened="2023-04-01"),
            claim("injury", policy_name="unknown", nature="CORPOREL"),
            claim("ordinary"),
        ],
    )
    quotes_df = jobs.prepare_investigations(spark, data_dir, str(tmp_path))
    assert_same(
        quotes_df.select("claim_id", "quote_order", "job_number", "is_binding"),
        [
            ("late", 1, 3, False),
            ("late", 2, 2, True),
            ("late", 3, 1, False),
            ("injury", None, None, False),
        ],
    )
    jobs.review_claims(spark, data_dir, str(tmp_path))
    for table_name in ("fraud_review", "claims_to_investigate"):
        (row,) = (
            row
            for row in read_published_csv(spark, tmp_path / table_name)
            if row["review_note"]
        )
        context = [row[column] for column in jobs.HANDLER_CONTEXT]
        assert context == ["2023-04-01", "3.", "2023-03-01", ""]
