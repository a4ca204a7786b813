"""Tests for building and publishing the funnel reports."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from covermill.errors import ControlError, SchemaError
from covermill.operators import funnel
from covermill.operators.funnel import FlagGroup
from covermill.operators.prospects import add_dedup_weights
from covermill.operators.reshape import create_literal_df
from covermill.plans.funnel import jobs
from covermill.plans.quotes.jobs import snapshot_submissions
from covermill.sources.stored import StoredTable
from covermill.sources.tables import read_table
from tests.support import (
    add_file,
    assert_same,
    read_published_csv,
    stopping_at_write,
    table,
    write_tables,
)

DAY = date(2023, 6, 20)
PERSON = {
    "md_birthdate": "2000-01-01",
    "vh_make": "A",
    "vh_model": "B",
    "md_postcode": "1",
}
JOURNEY = [
    {**PERSON, "submission_created_at": "2023-06-13 23:59:59"},
    {**PERSON, "submission_created_at": "2023-06-14", "has_formulas": True},
    {
        **PERSON,
        "submission_created_at": "2023-06-20 23:59:59",
        "has_formulas": True,
        "period_status": "Bound",
        "is_from_aggregator": True,
    },
    {**PERSON, "submission_created_at": "2023-06-21", "has_formulas": True},
]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(tmp_path / "in", submissions=JOURNEY)


def test_prospect_is_counted_once_across_buckets(spark):
    quotes_df = funnel.prepare_report_quotes(table(spark, "submissions", *JOURNEY), DAY)
    report_df = funnel.build_flag_funnel_report(quotes_df, []).where(
        "channel = 'total'"
    )
    assert_same(
        report_df.select("bucket", "quotes", "submitted", "viewed", "policies"),
        [
            (funnel.DAY, 1, 1 / 3, 0.5, 1),
            (funnel.WEEK, 1, 1 / 3, 0.5, 0),
            (funnel.OLDER, 1, 1 / 3, 0.0, 0),
            (funnel.TOTAL, 3, 1.0, 1.0, 1),
        ],
    )


def test_report_sums_per_quote_dedup_weights(spark, awkward_dir):
    quotes_df = funnel.prepare_report_quotes(
        read_table(spark, awkward_dir, "submissions"), DAY
    )
    group = FlagGroup(["viewed", "not_yet_bought"], within="named")
    report_df = funnel.build_flag_funnel_report(
        quotes_df, [group], axis="md_license_country"
    )
    weighted_quotes = add_dedup_weights(quotes_df).collect()

    def sum_submitted_weights(predicate):
        return sum(
            quote["submitted_weight"] for quote in weighted_quotes if predicate(quote)
        )

    totals_df = report_df.where("channel = 'total' AND md_license_country = 'Total'")
    assert_same(
        totals_df.select("title", "submitted"),
        [
            ("Total", len({quote.prospect_id for quote in weighted_quotes})),
            (
                f"0. {funnel.ANY_TITLE}",
                sum_submitted_weights(lambda quote: quote.named),
            ),
            ("0. named", sum_submitted_weights(lambda quote: quote.named)),
            (
                "0. viewed",
                sum_submitted_weights(lambda quote: quote.named and quote.viewed),
            ),
            (
                "0. not yet bought",
                sum_submitted_weights(
                    lambda quote: quote.named and quote.not_yet_bought
                ),
            ),
            (
                f"0. {funnel.NONE_TITLE}",
                sum_submitted_weights(lambda quote: not quote.named),
            ),
        ],
    )


def test_report_supports_up_to_63_flags_and_treats_null_as_false(spark):
    quotes_df = funnel.prepare_report_quotes(table(spark, "submissions", {}), DAY)
    flagged_df = quotes_df.selectExpr(
        "*", *(f"nullif({n}, 40) != 3 AS f{n}" for n in range(64))
    )
    flags = [f"f{n}" for n in range(64)]
    report_df = funnel.build_flag_funnel_report(flagged_df, [FlagGroup(flags[:63])])
    flag_titles = {
        row["title"] for row in report_df.collect() if row["title"].startswith("0. f")
    }
    assert flag_titles == {f"0. f{n}" for n in range(63) if n not in (3, 40)}
    with pytest.raises(ValueError, match="63 different flags"):
        funnel.build_flag_funnel_report(flagged_df, [FlagGroup(flags)])


def test_daily_funnel_pivots_buckets_per_channel(spark, data_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "covermill"):
        jobs.daily_funnel(spark, data_dir, str(tmp_path), DAY)
    assert "'later_quotes': 1" in caplog.text
    control_rows = read_published_csv(
        spark, tmp_path / "daily_funnel_controls" / "2023-06-20"
    )
    assert [(row["quotes"], row["later_quotes"]) for row in control_rows] == [
        ("4", "1")
    ] * 2
    model_rows = read_published_csv(
        spark, tmp_path / "daily_funnel_lag_model" / "2023-06-20"
    )
    assert {row["outcome"]: row["prospects"] for row in model_rows} == {
        "bound": "1",
        "lead": "0",
    }
    report_rows = read_published_csv(spark, tmp_path / "daily_funnel" / "2023-06-20")
    columns = ("channel", "quotes_day", "quotes_week", "quotes_older", "quotes_total")
    assert [
        [row[name] for name in columns] for row in report_rows if row["line"] == "1"
    ] == [
        ["aggregator", "1", "", "", "1"],
        ["organic", "", "1", "1", "2"],
        ["total", "1", "1", "1", "3"],
    ]
    line_numbers = [
        int(row["line"]) for row in report_rows if row["channel"] == "total"
    ]
    assert line_numbers == sorted(line_numbers)


def test_join_fanout_fails_report_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        submissions=[{"vh_sra_code": "V", "period_status": "Bound"}],
        vehicles=[{"sra_identifiant": "V"}] * 2,
    )
    with pytest.raises(ControlError):
        jobs.decline_reasons(spark, data_dir, str(tmp_path / "out"), DAY)
    assert not (tmp_path / "out").exists()


def test_backfill_resumes_and_recomputes_only_requested_dates(
    spark, data_dir, tmp_path
):
    def backfill_and_count_quotes(start_day, end_day, **options):
        date_range = (date(2023, 6, start_day), date(2023, 6, end_day))
        totals_df = jobs.backfill_funnel(
            spark, data_dir, str(tmp_path), *date_range, **options
        )
        return {
            day.day: n
            for day, n in totals_df.groupBy("report_date").sum("quotes").collect()
        }

    with stopping_at_write(2):
        backfill_and_count_quotes(18, 21, dates_per_pass=2)
    history = StoredTable(
        spark, str(tmp_path / "funnel_history"), partition_by=["report_date"]
    )
    assert history.partitions() == {"2023-06-18", "2023-06-19"}

    add_file(tmp_path / "in", "submissions", [{"job_number": 99}])
    assert backfill_and_count_quotes(18, 21) == {18: 2, 19: 2, 20: 4, 21: 5}
    assert backfill_and_count_quotes(19, 19, redo=True) == {19: 3}
    assert backfill_and_count_quotes(18, 21) == {18: 2, 19: 3, 20: 4, 21: 5}


def test_footprint_comparison_sorts_bands_and_preserves_other_dates(
    spark, data_dir, tmp_path
):
    for day in (date(2023, 6, 21), DAY, DAY):
        jobs.compare_footprint(
            spark, data_dir, str(tmp_path), day, date(2023, 6, 13), "spring"
        )
    reports = [
        read_published_csv(spark, path)
        for path in (tmp_path / "footprint_conversion").iterdir()
    ]
    assert [len(rows) for rows in reports] == [3 * 36] * 2
    assert [
        (row["category"], row["footprint_1"], row["footprint_2"])
        for row in reports[0]
        if (row["dimension"], row["channel"]) == ("claims_band", "total")
    ] == [("0", "100", "0"), ("1", "", ""), ("2+", "", ""), ("Total", "100", "0")]


def test_report_runs_from_snapshot_when_source_is_missing(spark, data_dir, tmp_path):
    snapshot_submissions(spark, data_dir, str(tmp_path))
    add_file(tmp_path / "catalogue", "vehicles", [])
    report_df = jobs.report_from_copy(
        spark,
        str(tmp_path / "catalogue"),
        str(tmp_path),
        DAY,
        "channel",
        ["viewed"],
        refresh=False,
    )
    assert_same(
        report_df.select("title", "axis_value", "quotes", "submitted"),
        [
            ("Total", "Total", 3, 1.0),
            ("Total", "organic", 2, 2 / 3),
            ("Total", "aggregator", 1, 1 / 3),
            ("viewed", "Total", 2, 2 / 3),
            ("viewed", "organic", 1, 1 / 3),
            ("viewed", "aggregator", 1, 1 / 3),
        ],
    )
    rows = read_published_csv(spark, tmp_path / "funnel_by_channel_wide" / "2023-06-20")
    (total_row,) = (row for row in rows if row["title"] == "Total")
    assert (
        len(total_row),
        total_row["quotes_organic"],
        total_row["policies_total"],
    ) == (19, "2", "1")
    # The only conversion took 7 days, and the open quotes are 6 and 7 days old.
    assert float(total_row["pending_organic"]) == pytest.approx(
        0.5503 + 0.4013, abs=1e-4
    )


def test_pivot_disambiguates_colliding_column_names(spark):
    axis_values = [
        ("a.b", False),
        ("A.B", False),
        (None, False),
        ("Total", False),
        ("Total", True),
    ]
    rows = [("all", *value, n) for n, value in enumerate(axis_values)]
    schema = "title string, axis_value string, is_total boolean, n int"
    report_df = create_literal_df(spark, rows, schema)
    assert funnel.pivot_report(report_df, "title").first().asDict() == {
        "title": "all",
        "n_(missing)": 2,
        "n_A.B": 1,
        "n_Total": 3,
        "n_a.b_": 0,
        "n_total_": 4,
    }
    with pytest.raises(SchemaError, match="over 3 values"):
        funnel.pivot_report(report_df, "title", max_values=3)
