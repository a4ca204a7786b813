"""Tests for base tables, extracts and rules. Names and phone numbers are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from covermill.errors import ControlError, SchemaError
from covermill.operators import controls, quotes
from covermill.operators.cohorts import select_quote_per_key
from covermill.operators.rules import Rulebook, underwriting_rules
from covermill.plans.quotes import jobs
from covermill.schemas import HISTORY_COLUMNS, VEHICLES
from covermill.sources.stored import StoredTable
from covermill.sources.tables import read_table
from tests.support import (
    assert_same,
    collect_as_dict,
    data_folder,
    collect_sorted_rows,
    count_scanned_rows,
    capture_scans,
    stopping_at_write,
    table,
    write_tables,
)


def test_quotation_base_is_idempotent(spark, awkward_dir):
    vehicles = read_table(spark, awkward_dir, "vehicles")
    enriched_df = quotes.quotation_base(
        read_table(spark, awkward_dir, "submissions"), vehicles
    )
    assert_same(quotes.quotation_base(enriched_df, vehicles), enriched_df)


def test_duplicate_vehicle_key_fails_quotation_base_build(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        submissions=[{"vh_sra_code": "V"}],
        vehicles=[{"sra_identifiant": "V"}] * 2,
    )
    with pytest.raises(ControlError, match="quotes changed"):
        jobs.build_quotation_base(spark, data_dir, str(tmp_path / "out"))
    assert not StoredTable(spark, str(tmp_path / "out/quotation_base")).exists()


def test_base_table_controls_add_no_extra_scans(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    row_count = jobs.snapshot_submissions(spark, data_dir, str(tmp_path))[
        "submissions"
    ].count()
    with capture_scans(spark) as scans:
        jobs.build_quotation_base(spark, data_dir, str(tmp_path))
        jobs.build_reporting_base(spark, data_dir, str(tmp_path), refresh=False)
    assert count_scanned_rows(scans, "submissions.parquet") == row_count
    assert count_scanned_rows(scans, "table_version=00000001/submissions") == row_count


def test_control_tolerates_rows_double_counted_by_retry(spark, monkeypatch):
    control = controls.ObservedControl({"rows": "count(*)"})
    control.watch(
        "after", control.watch("before", spark.range(5)).repartition(2)
    ).collect()
    assert control.verify() == {"before": {"rows": 5}, "after": {"rows": 5}}
    metrics_after_retry = iter([{"rows": 8}, {"rows": 5}])
    monkeypatch.setattr(controls, "_observed", lambda _: next(metrics_after_retry))
    assert control.verify()["before"] == {"rows": 5}


def test_empty_input_produces_empty_base_tables(spark, tmp_path):
    dirs = write_tables(tmp_path / "in"), str(tmp_path)
    assert jobs.build_quotation_base(spark, *dirs).isEmpty()
    assert jobs.build_reporting_base(spark, *dirs).isEmpty()


def test_rules_can_be_overridden_added_and_disabled(spark):
    submissions = table(
        spark,
        "submissions",
        {"md_crm_coefficient": 1.2},
        {"md_crm_coefficient": 1.3},
        {"vh_annual_km": 90_000},
        {"md_code_departement": "98"},
    )
    rulebook = Rulebook(
        max_crm=1.25,
        vehicle={"worn_out": F.col("vh_annual_km") > 50_000},
        area={"area_monaco": "false"},
    )
    base_df = quotes.quotation_base(submissions, table(spark, "vehicles"))
    flags_by_job = {
        row["job_number"]: [flag for flag in rulebook.flags() if row[flag]]
        for row in underwriting_rules(base_df, rulebook).collect()
    }
    assert flags_by_job == {
        1: [],
        2: ["malus", "excluded_driver"],
        3: ["worn_out", "excluded_vehicle"],
        4: [],
    }


@pytest.mark.parametrize(("which", "job_number"), [("first", 2), ("last", 4)])
def test_select_quote_prefers_dated_quotes_and_breaks_ties_by_lowest_job(
    spark, which, job_number
):
    days = [None, "2023-01-01", "2023-01-01", "2023-01-02", "2023-01-02"]
    records = [{"account_id": 1, "submission_created_at": day} for day in days]
    selected_df = select_quote_per_key(
        table(spark, "submissions", *records, {"account_id": 2}, {}), which=which
    )
    assert collect_as_dict(selected_df, "account_id", "job_number") == {
        1: job_number,
        2: 6,
    }


def test_full_extract_applies_filters_and_drops_name_and_phone(spark, tmp_path):
    matching_record = {
        "ph_last_name": "Exemple",
        "ph_phone": "0000000000",
        "is_from_aggregator": True,
        "utm_campaign": "spring",
        "period_status": "Bound",
        "submission_created_at": "2023-06-20 23:59:59",
    }
    nonmatching_records = [
        {**matching_record, name: None} for name in list(matching_record)[2:]
    ]
    data_dir = write_tables(
        tmp_path / "in", submissions=[matching_record, *nonmatching_records]
    )
    filters = ("aggregator", "spring", "Bound", date(2023, 6, 20))
    extract_df = jobs.extract_submissions(
        spark, data_dir, str(tmp_path), "full", *filters
    )
    assert collect_sorted_rows(extract_df, "job_number") == [(1,)]
    (partition_dir,) = tmp_path.glob("submission_extract/*/channel=aggregator")
    stored_columns = set(spark.read.parquet(str(partition_dir)).columns)
    assert {"ph_email", "previous_claims"} <= stored_columns
    assert not {"ph_first_name", "ph_last_name", "ph_phone"} & stored_columns
    with pytest.raises(SchemaError, match="shoe_size"):
        jobs.extract_submissions(spark, data_dir, str(tmp_path), keep=["shoe_size"])


def test_interrupted_refresh_preserves_previous_snapshot(spark, tmp_path):
    old_dir = write_tables(
        tmp_path / "old", submissions=[{"previous_claims": [{"amount": 5}, None]}]
    )
    new_dir = write_tables(tmp_path / "new", submissions=[{}, {}])
    jobs.snapshot_submissions(spark, old_dir, str(tmp_path))
    with stopping_at_write(1):
        jobs.snapshot_submissions(spark, new_dir, str(tmp_path))

    snapshot = jobs.snapshot_submissions(spark, "nowhere", str(tmp_path), refresh=False)
    assert list(snapshot) == ["submissions", *HISTORY_COLUMNS]
    assert not set(HISTORY_COLUMNS) & set(snapshot["submissions"].columns)
    assert collect_as_dict(snapshot["previous_claims"], "entry_index", "amount") == {
        0: 5,
        1: None,
    }

    snapshot = jobs.snapshot_submissions(spark, new_dir, str(tmp_path))
    assert (snapshot["submissions"].count(), snapshot["previous_claims"].count()) == (
        2,
        0,
    )


def test_snapshot_round_trip_preserves_schema_and_values(spark, awkward_dir, tmp_path):
    original_df = read_table(spark, awkward_dir, "submissions")
    snapshot = jobs.snapshot_submissions(spark, awkward_dir, str(tmp_path))
    restored_df = jobs.restore_submissions(snapshot)
    assert restored_df.dtypes == original_df.dtypes
    select_exprs = original_df.drop(*HISTORY_COLUMNS).columns + [
        f"nullif({name}.{field}, array())"
        for name in HISTORY_COLUMNS
        for field in original_df.schema[name].dataType.elementType.names
    ]
    assert_same(
        restored_df.selectExpr(*select_exprs), original_df.selectExpr(*select_exprs)
    )


def test_load_vehicle_catalog_parses_csv(spark, tmp_path):
    csv_path = tmp_path / "cars [2023].csv"
    lines = ['V1;Citroën; C3 ;"1.2; ""Feel""";28;F;980;80;170', "V2;;;;;;900;0;"]
    csv_path.write_text("\n".join([";".join(VEHICLES), *lines]), encoding="utf-8")
    jobs.load_vehicle_catalog(spark, str(csv_path), str(tmp_path))
    assert_same(
        read_table(spark, str(tmp_path), "vehicles"),
        [
            ("V1", "Citroën", " C3 ", '1.2; "Feel"', 28, "F", 980, 80, 170, 12.25),
            ("V2", *[None] * 5, 900, 0, None, None),
        ],
    )
