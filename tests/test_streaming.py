"""Tests that streaming jobs match batch results regardless of arrival order or failure point."""

from __future__ import annotations

import os

import numpy as np
import pytest

from covermill.errors import SchemaError
from covermill.plans.definitions import build_sql_definition
from covermill.sources.stored import StoredTable
from covermill.streaming import jobs
from covermill.streaming.feeds import TriggerConfig
from tests.support import (
    add_file,
    assert_same,
    collect_sorted_rows,
    run_sql,
    stopping_at_write,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Result name -> (job, streaming tables, static tables, writes per micro-batch).
STREAMS = {
    "stream_daily_footprint": (jobs.track_footprint, ["submissions"], [], 1),
    "stream_requote_alerts": (jobs.alert_on_requotes, ["submissions"], [], 2),
    "stream_claim_alerts": (
        jobs.screen_claims,
        ["claims"],
        ["submissions", "pricing_watch"],
        1,
    ),
    "stream_written_premium": (jobs.track_written_premium, ["invoices"], [], 2),
    "stream_signed_contracts": (
        jobs.match_signatures,
        ["submissions", "signatures"],
        [],
        3,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_and_restart(
    spark, awkward_dir, tmp_path, name
):
    job, streaming_tables, static_tables, writes_per_batch = STREAMS[name]
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for table in static_tables:
        add_file(input_dir, table, run_sql(awkward_dir, f"FROM {table}"))

    def write_input_files(*file_ids):
        for table in streaming_tables:
            rows = run_sql(awkward_dir, f"FROM {table}")
            file_assignments = np.random.default_rng(0).integers(0, 3, len(rows))
            for file_id in file_ids:
                add_file(input_dir, table, rows.filter(file_assignments == file_id))

    write_input_files(0, 1)
    with stopping_at_write(2 * writes_per_batch):
        job(spark, str(input_dir), output_dir, pace=ONE_FILE_PER_BATCH)
    write_input_files(2)
    result_df = job(spark, str(input_dir), output_dir, pace=ONE_FILE_PER_BATCH)
    assert_same(result_df, run_sql(awkward_dir, build_sql_definition(name)))


def test_stream_processes_file_with_old_modification_time(spark, tmp_path):
    quote = {"submission_created_at": "2023-06-20"}
    add_file(tmp_path, "submissions", [quote])
    jobs.track_footprint(spark, str(tmp_path), str(tmp_path))
    add_file(tmp_path, "submissions", [{**quote, "job_number": 2}])
    os.utime(max((tmp_path / "submissions.parquet").iterdir()), (1e9, 1e9))
    assert collect_sorted_rows(
        jobs.track_footprint(spark, str(tmp_path), str(tmp_path)), "quotes"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("stream_daily_footprint", "submissions", "has_formulas"),
        ("stream_requote_alerts", "submissions", "vh_make"),
        ("stream_claim_alerts", "claims", "status"),
        ("stream_written_premium", "invoices", "premium_ht_paid_to_insurer"),
        ("stream_signed_contracts", "signatures", "etat"),
    ],
)
def test_stream_fails_on_file_missing_required_column(
    spark, awkward_dir, tmp_path, name, table, column
):
    job, streaming_tables, static_tables, _ = STREAMS[name]
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"
    for input_table in streaming_tables + static_tables:
        add_file(input_dir, input_table, run_sql(awkward_dir, f"FROM {input_table}"))
    previous_result = job(spark, str(input_dir), str(output_dir)).toArrow()
    add_file(
        input_dir,
        table,
        run_sql(awkward_dir, f"SELECT * EXCLUDE {column} FROM {table}"),
    )
    with pytest.raises(
        SchemaError, match=f"part-001.parquet lacks required columns: {column}"
    ):
        job(spark, str(input_dir), str(output_dir))
    assert_same(
        StoredTable(spark, str(*output_dir.glob("*/current"))).read(), previous_result
    )


def test_stream_does_not_modify_session_conf(spark, tmp_path, monkeypatch):
    add_file(tmp_path, "submissions", [{"submission_created_at": "2023-06-20"}])
    monkeypatch.delattr(type(spark.conf), "set")
    assert collect_sorted_rows(
        jobs.track_footprint(spark, str(tmp_path), str(tmp_path)), "quotes"
    ) == [(1,)]
    assert not (tmp_path / "daily_footprint/progress/state").exists()


def test_invoice_correction_moves_premium_to_another_month(spark, tmp_path):
    for update_month, bound_month, premium in (
        ("02", "01", 10),
        ("03", "02", 12.01),
        ("01", "03", 99),
    ):
        invoice_version = {
            "update_time": f"2023-{update_month}-15",
            "policy_period_bound_date": f"2023-{bound_month}-01",
            "premium_ht_paid_to_insurer": premium,
        }
        add_file(tmp_path, "invoices", [invoice_version])
    totals_df = jobs.track_written_premium(
        spark, str(tmp_path), str(tmp_path), ONE_FILE_PER_BATCH
    )
    assert_same(totals_df, [("2023-02", 1, 12.01)])
