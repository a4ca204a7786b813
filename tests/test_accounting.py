"""Tests for the premium ledger, the accounting close and incremental invoice batch loads."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from covermill.errors import ControlError
from covermill.operators import ledger, reconciliation
from covermill.operators.periods import Calendar, build_month_calendar
from covermill.plans.accounting import jobs, queries
from covermill.plans.definitions import build_sql_definition
from covermill.sources.stored import StoredTable
from covermill.sources.tables import read_table
from tests.support import (
    add_file,
    assert_same,
    collect_as_dict,
    read_published_csv,
    collect_sorted_rows,
    run_sql,
    stopping_at_write,
    table,
    write_tables,
)

CALENDAR = Calendar("2023-01", "2024-12")
RUN_DATE = date(2023, 9, 30)
POLICY = {
    "policy_number": "P",
    "period_status": "Bound",
    "reinsurer_segment": "3. Standard",
}


def invoice(
    start="2023-01-15", cancelled=None, bound="2023-01-10", premium=364, **overrides
):
    """Build an invoice record for a one-year coverage period."""
    return {
        "policy_number": "P",
        "invoice_number": "I",
        "policy_period_id": 1,
        "premium_ht_paid_to_insurer": premium,
        "policy_period_effective_date": start,
        "policy_period_expiration_date": date.fromisoformat(str(start))
        + timedelta(days=365),
        "policy_period_cancellation_date": cancelled,
        "policy_period_bound_date": bound,
        **overrides,
    }


def shares_of(spark, *invoices, calendar=CALENDAR):
    return ledger.compute_invoice_shares(table(spark, "invoices", *invoices), calendar)


def compute_premium_movements(spark, *invoices, calendar=CALENDAR):
    """Return written and earned premium by month, excluding zero amounts."""
    ledger_df = ledger.premium_ledger(
        shares_of(spark, *invoices, calendar=calendar), calendar
    )
    rows = ledger_df.collect()
    return tuple(
        {row["accounting_period"]: round(row[column], 9) for row in rows if row[column]}
        for column in ledger.PREMIUMS
    )


def test_annual_premium_is_earned_over_364_days(spark):
    written, earned = compute_premium_movements(spark, invoice())
    assert written == {"2023-01": 364}
    assert [earned[month] for month in ("2023-01", "2023-02", "2024-01")] == [
        17,
        28,
        13,
    ]
    assert sum(earned.values()) == 364


@pytest.mark.parametrize(
    ("start", "cancelled", "bound", "earned"),
    [
        ("2023-01-15", "2023-03-02", "2023-01-15", {"2023-01": 34, "2023-02": 56}),
        ("2023-04-10", "2023-04-10", "2023-03-28", {"2023-03": 90}),
        ("2023-03-15", "2023-03-16", "2023-03-15", {"2023-03": 90}),
        ("2023-03-01", "2023-03-02", "2023-03-01", {"2023-02": 45, "2023-03": 45}),
    ],
    ids=[
        "mid-term",
        "from inception",
        "after a day",
        "after a day that borders a month",
    ],
)
def test_cancellation_shortens_earning_period(spark, start, cancelled, bound, earned):
    assert compute_premium_movements(spark, invoice(start, cancelled, bound, 90)) == (
        {bound[:7]: 90},
        earned,
    )


def test_rows_with_same_invoice_key_are_averaged(spark):
    written, earned = compute_premium_movements(
        spark, invoice(premium=364), invoice(premium=728)
    )
    assert (written, earned["2023-02"]) == ({"2023-01": 546}, 42)


def test_calendar_starting_mid_term_earns_full_premium_within_its_range(spark):
    actual = compute_premium_movements(
        spark, invoice(premium=88), calendar=Calendar("2023-12", "2024-02")
    )
    assert actual == ({}, {"2023-12": 62, "2024-01": 26})


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    coverage_periods=st.lists(
        st.tuples(
            st.dates(date(2023, 2, 1), date(2023, 12, 31)),
            st.integers(3, 365),
            st.integers(0, 30),
            st.integers(-500, 5000),
        ),
        min_size=25,
        max_size=40,
    )
)
def test_earned_premium_matches_daily_accrual(spark, coverage_periods):
    invoices, expected = [], Counter()
    for index, (start, days, lead_days, premium) in enumerate(coverage_periods):
        dates = (start, start + timedelta(days), start - timedelta(lead_days))
        keys = {"invoice_number": str(index), "policy_period_id": index // 3}
        invoices.append(invoice(*dates, premium, **keys))
        for day in range(days - 1):
            expected[f"{start + timedelta(day):%Y-%m}"] += premium / (days - 1)
    postings_df = ledger.aggregate_period_postings(shares_of(spark, *invoices))

    monthly_controls = reconciliation.compute_monthly_controls(
        postings_df, CALENDAR
    ).collect()
    for row in monthly_controls:
        assert row["earned_premium"] == pytest.approx(expected[row[0]], abs=1e-6)
    assert max(monthly_controls)["balance"] == 0
    exposure = ledger.compute_policy_exposure(postings_df, CALENDAR).groupBy(
        "policy_period_id"
    )
    for _, *totals in exposure.sum("written_exposure", "earned_exposure").collect():
        assert totals == pytest.approx([1, 1])


def test_invoice_bound_before_calendar_start_fails_reconciliation(spark):
    valid_invoice = invoice(invoice_number="J", policy_period_id=2)
    postings_df = ledger.aggregate_period_postings(
        shares_of(spark, invoice(bound="2022-12-20"), valid_invoice)
    )
    expected = [("period", "P", "1", 0, 364, 364), ("invoice", "P", "I", 0, 364, 364)]
    assert_same(reconciliation.reconcile_ledger(postings_df), expected)


def test_multiple_exceptions_per_policy_do_not_duplicate_detail_rows(spark, tmp_path):
    invoices = [
        invoice(
            "2023-01-05",
            "2023-01-20",
            None,
            invoice_number=number,
            policy_period_id=period_id,
        )
        for number, period_id in (("A", 9), ("B", 10), ("C", 10))
    ]
    detail_df = queries.ledger_exception_detail(
        spark, write_tables(tmp_path, invoices=invoices), n=2
    )
    assert collect_sorted_rows(detail_df, "check_level", "invoice_number") == [
        *(("invoice", number) for number in "AB"),
        *(("period", number) for number in "ABC"),
    ]


def test_calendar_builds_months_and_validates_bounds(spark):
    assert_same(
        build_month_calendar(spark, Calendar("2023-12", "2024-01")),
        [
            (0, "2023-12", date(2023, 12, 1), date(2024, 1, 1)),
            (1, "2024-01", date(2024, 1, 1), date(2024, 2, 1)),
        ],
    )
    with pytest.raises(ValueError, match="outside the calendar"):
        CALENDAR.index("2025-01")
    with pytest.raises(ValueError, match="before it starts"):
        Calendar("2024-01", "2023-12")


def test_close_publishes_controls_and_rerun_overwrites_output(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "in", invoices=[invoice()], submissions=[POLICY, POLICY]
    )
    with caplog.at_level(logging.INFO, "covermill"):
        statement_df = jobs.close_accounts(
            spark, data_dir, str(tmp_path), "2023-06", RUN_DATE
        )
    totals_df = statement_df.agg(
        F.sum("earned_premium"), F.sum("unearned_premium"), F.max("claim_count")
    )
    assert_same(totals_df, [(167.0, 197.0, None)])
    assert len(read_published_csv(spark, tmp_path / "control_totals")) == 7
    assert read_published_csv(spark, tmp_path / "reconciliation") == []
    assert "{'periods': 0, 'invoices': 0}" in caplog.text

    jobs.close_accounts(spark, data_dir, str(tmp_path), "2023-02", RUN_DATE)
    rows = read_published_csv(spark, tmp_path / "reinsurer_statement")
    assert [row["accounting_period"] for row in rows] == ["2023-01", "2023-02"]


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """Write three policies earning 1, 2 and 1 per day from 15 January, 21 June and 10 July.

    Each is bound in its first month. The second also has a fee invoice; the third has no package.
    """
    june = ("2023-06-21", None, "2023-06-01")
    july = ("2023-07-10", None, "2023-07-01")
    return write_tables(
        tmp_path_factory.mktemp("book"),
        invoices=[
            invoice(),
            invoice(*june, 728, policy_number="Q", policy_period_id=2),
            invoice(
                *june, 0, policy_number="Q", policy_period_id=2, invoice_number="fee"
            ),
            invoice(*july, policy_number="R", policy_period_id=3),
        ],
        submissions=[
            {**POLICY, "policy_number": number, "package_name": package}
            for number, package in (("P", "RC"), ("Q", "TR"), ("R", None), ("P", "TR"))
        ],
        claims=[
            {"policy_name": number, "claim_date": day, "total_cost": 83.5}
            for number, day in (
                ("P", "2023-06-30"),
                ("P", "2023-07-01"),
                ("X", "2023-02-01"),
            )
        ],
    )


def test_unearned_snapshot_excludes_policies_bound_after_month_end(spark, book):
    # In June the first policy earns 30 days and the second 10, leaving 197 and 354 days unearned.
    expected = (
        "3. Standard",
        728.0,
        30.0 + 2 * 10,
        197.0 + 2 * 354,
        1.0,
        1.0,
        40 / 364,
    )
    assert_same(queries.unearned_snapshot(spark, book), [expected])


def test_unearned_rollforward_adds_written_and_subtracts_earned(spark, book):
    monthly_rows = sorted(queries.unearned_rollforward(spark, book).collect())
    assert [row.unearned_premium for row in monthly_rows[:7]] == pytest.approx(
        [347, 319, 288, 258, 227, 227 + 728 - 50, 905 + 364 - 31 - 62 - 22]
    )
    assert (len(monthly_rows), monthly_rows[-1].unearned_premium) == (24, 0)


def test_close_with_custom_segmentation_reports_dropped_totals(spark, book, tmp_path):
    yearly_df = jobs.close_portfolio(
        spark, book, str(tmp_path), "2023-06", RUN_DATE, ["package_name"]
    )
    assert_same(
        yearly_df.select("package_name", *ledger.PREMIUMS, "claim_count", "loss_ratio"),
        [
            ("RC", 364, 167, 1, 0.5),
            ("TR", 728, 20, 0, 0),
            (None, 1092, 187, 1, 83.5 / 187),
        ],
    )
    assert {
        row["dropped"]: (
            round(float(row["unearned_premium"])),
            float(row["claim_cost"]),
        )
        for row in read_published_csv(spark, tmp_path / "dropped_totals")
    } == {"no package_name": (364, 0), "unknown policy": (0, 83.5)}
    statement_rows = read_published_csv(spark, tmp_path / "reinsurer_statement")
    assert Counter(row["package_name"] for row in statement_rows) == {"RC": 6, "TR": 1}


def test_restatement_matches_diff_of_closed_and_current_ledgers(
    spark, awkward_dir, tmp_path
):
    invoices_at_close = run_sql(
        awkward_dir, "FROM invoices WHERE (update_time >= '2023-07-01') IS NOT TRUE"
    )
    add_file(tmp_path / "close", "invoices", invoices_at_close)
    closed, current = (
        {
            row[:3]: row[5:]
            for row in collect_sorted_rows(
                run_sql(data_dir, build_sql_definition("premium_ledger"))
            )
        }
        for data_dir in (str(tmp_path / "close"), awkward_dir)
    )
    closed_keys = set(collect_sorted_rows(invoices_at_close, *ledger.INVOICE_KEY))
    expected = []
    for key in closed | current:
        written, earned = zip(
            closed.get(key, (0, 0)), current.get(key, (0, 0)), strict=True
        )
        if key[2] <= "2023-06" and any(
            abs(round(b - a, 6)) > 0.01 for a, b in (written, earned)
        ):
            expected.append(
                (
                    *key,
                    "revised" if key[:2] in closed_keys else "late",
                    *written,
                    *earned,
                )
            )
    assert {row[3] for row in expected} == {"late", "revised"}

    cutoff = date(2023, 7, 1)
    restated_df = jobs.restate_closed_months(
        spark, awkward_dir, str(tmp_path), "2023-06", cutoff
    )
    assert_same(restated_df, expected)
    monthly_totals = read_published_csv(spark, tmp_path / "adjustment_totals")
    assert sum(int(row["invoices"]) for row in monthly_totals) == len(expected)


def test_coverage_past_calendar_end_fails_before_writing(spark, tmp_path):
    out_of_range = invoice("2024-06-01", invoice_number=None)
    data_dir = write_tables(
        tmp_path / "in", invoices=[out_of_range], submissions=[POLICY]
    )
    with pytest.raises(ControlError, match="2025-05-31"):
        jobs.close_accounts(spark, data_dir, str(tmp_path / "out"), "2023-06", RUN_DATE)
    with pytest.raises(ControlError):
        jobs.build_ledger(spark, data_dir, str(tmp_path / "out"), RUN_DATE)
    assert not (tmp_path / "out").exists()
    with pytest.raises(SparkRuntimeException, match="A cover ends on 2025-05-31"):
        shares_of(spark, out_of_range).collect()
    assert collect_sorted_rows(
        queries.calendar_coverage(spark, data_dir), "covered"
    ) == [(False,)]


@pytest.fixture
def batches(spark, awkward_dir):
    invoices_df = read_table(spark, awkward_dir, "invoices")
    return {str(n): invoices_df.where(f"pmod(hash(*), 3) = {n}") for n in range(3)}


def test_merge_is_order_independent_idempotent_and_resumable(spark, tmp_path, batches):
    all_invoices_df = batches["0"].union(batches["1"]).union(batches["2"])
    expected_df = jobs.merge_invoice_batches(
        spark, {"all": all_invoices_df}, str(tmp_path / "once")
    )

    reordered_batches = {name: batches[name[0]] for name in ("2", "0", "1", "2 again")}
    with stopping_at_write(2):
        jobs.merge_invoice_batches(spark, reordered_batches, str(tmp_path))
    partial_df = StoredTable(
        spark, str(tmp_path / "current_invoices"), key=["invoice_id"]
    ).read()
    assert_same(
        partial_df.select("invoice_id"), batches["2"].select("invoice_id").distinct()
    )

    reordered_batches["2"] = None
    assert_same(
        jobs.merge_invoice_batches(spark, reordered_batches, str(tmp_path)), expected_df
    )


def test_incremental_ledger_refresh_matches_full_rebuild(
    spark, tmp_path, awkward_dir, batches
):
    with stopping_at_write(4):
        jobs.refresh_ledger_batches(spark, batches, str(tmp_path))
    jobs.refresh_ledger_batches(spark, batches, str(tmp_path))
    rerun_df = jobs.refresh_ledger_batches(spark, batches, str(tmp_path))
    assert_same(rerun_df, run_sql(awkward_dir, build_sql_definition("premium_ledger")))


def test_refresh_rewrites_only_policies_in_batch(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table(spark, "invoices", invoice(), invoice(policy_number="Q")).write.parquet(
        f"{inbox}/a"
    )
    table(spark, "invoices", invoice(premium=728)).write.parquet(f"{inbox}/b")
    ledger_df = jobs.refresh_ledger(spark, str(inbox), str(tmp_path))
    written_df = ledger_df.where("written_ratio > 0")
    assert collect_as_dict(written_df, "policy_number", "written_premium") == {
        "P": 546,
        "Q": 364,
    }
    latest_path = StoredTable(spark, str(tmp_path / "running_ledger")).paths()[-1]
    assert set(
        collect_sorted_rows(spark.read.parquet(latest_path), "policy_number")
    ) == {("P",)}
