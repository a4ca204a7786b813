"""Tests for request payloads and checkpointed bulk pricing."""

from __future__ import annotations

import csv
import json
import math
import time
from collections import Counter
from datetime import date

import pytest
from pyspark import TaskContext

from covermill.errors import ConfigurationError, SchemaError, TariffOutageError
from covermill.operators import pricing
from covermill.operators.pacing import Pacing
from covermill.plans.market.jobs import PriceFile
from covermill.plans.pricing import jobs, queries
from covermill.schemas import PRICING_REQUESTS
from covermill.sources.stored import StoredTable
from tests.support import (
    assert_same,
    collect_as_dict,
    read_published_csv,
    collect_sorted_rows,
    run_sql,
    settings,
    stopping_at_write,
    table,
    write_tables,
)


@pytest.fixture
def requests(spark):
    records = [
        {"id_client": n, "package_name": "RC" if n % 2 else "TR"} for n in range(1, 101)
    ]
    return table(spark, "pricing_requests", *records)


def flat_tariff(premium):
    return pricing.per_request(
        lambda _: {"premium_ht": premium, "premium_ttc": premium}
    )


def read_saved_answers(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/pricing_run/answers")


def test_payloads_round_trip_non_missing_values(spark, awkward_dir):
    def is_present(value):
        return (
            math.isfinite(value)
            if isinstance(value, float)
            else value not in (None, "nan")
        )

    payloads_df = queries.pricing_payloads(spark, awkward_dir)
    rows_by_id = {row["request_id"]: row for row in payloads_df.collect()}
    records = run_sql(
        awkward_dir, "SELECT * EXCLUDE prep_note FROM pricing_requests"
    ).to_pylist()
    assert len(rows_by_id) == len(records)
    for record in records:
        row = rows_by_id[record.pop("request_id")]
        fields = {
            name: str(value) if isinstance(value, date) else value
            for name, value in record.items()
            if is_present(value)
        }
        assert json.loads(row["payload"]) == fields
        assert (row["n_fields"], row["field_names"]) == (len(fields), sorted(fields))


def test_missing_payload_column_raises_schema_error(requests):
    with pytest.raises(SchemaError, match="date_birth"):
        pricing.build_json_payloads(requests.drop("date_birth"))


def test_chunk_size_is_independent_of_arrow_batch_size(spark, requests):
    def report_chunk_size(chunk):
        return [
            {"premium_ht": len(chunk), "premium_ttc": record["id_client"]}
            for record in chunk
        ]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        priced_df = pricing.batch_price(
            pricing.build_json_payloads(requests).coalesce(1), report_chunk_size
        )
        rows = priced_df.collect()
    assert Counter(row["premium_ht"] for row in rows) == {18: 90, 10: 10}
    assert all(row["premium_ttc"] == row["request_id"] for row in rows)


def test_bad_request_does_not_fail_rest_of_chunk(requests):
    def faulty_tariff(chunk):
        clients = [record["id_client"] for record in chunk]
        if 5 in clients:
            raise ConnectionError("reset")
        price = {"premium_ht": 1, "premium_ttc": 2}
        return [{} if client == 60 else price for client in clients if client != 30]

    priced_df = pricing.batch_price(
        pricing.build_json_payloads(requests).coalesce(1), faulty_tariff
    )
    assert collect_as_dict(priced_df.where("NOT ok"), "request_id", "message") == {
        5: "ConnectionError: reset",
        30: "ValueError: the tariff gave 0 answers to 1 requests",
        60: "KeyError: 'premium_ht'",
    }


def test_restart_resumes_from_checkpoint(spark, requests, tmp_path):
    def fail_after_two_batches(records):
        if int(TaskContext.get().getLocalProperty("streaming.sql.batchId")) >= 2:
            raise ConnectionRefusedError
        return [{"premium_ht": 1, "premium_ttc": 1}] * len(records)

    tmp_path, options = tmp_path / "a run", {
        "save_every": 24,
        "pacing": Pacing(patience=0.1),
    }
    with pytest.raises(TariffOutageError):
        jobs.price_requests(
            requests, fail_after_two_batches, str(tmp_path), 2, **options
        )
    saved_ids = collect_sorted_rows(read_saved_answers(spark, tmp_path), "request_id")
    assert 24 < len(saved_ids) <= 48

    with stopping_at_write(1):
        jobs.price_requests(requests, flat_tariff(2), str(tmp_path))
    results_df = jobs.price_requests(requests, flat_tariff(3), str(tmp_path))
    assert collect_sorted_rows(results_df, "request_id", "premium_ht") == [
        (key, 1 if (key,) in saved_ids else 2) for key in range(1, 101)
    ]
    package_counts = Counter(
        row["package_name"] for row in read_published_csv(spark, tmp_path / "prices")
    )
    assert package_counts == {"RC": 50, "TR": 50}


def test_rejects_output_path_with_glob_characters(requests, tmp_path):
    with pytest.raises(ConfigurationError, match="can't follow"):
        jobs.price_requests(requests, flat_tariff(1), str(tmp_path / "a [run]"))


def test_responses_are_written_exactly_once_despite_transient_outage(
    spark, requests, tmp_path
):
    calls = []

    def flaky_tariff(records):
        calls.append(None)
        if 2 <= len(calls) <= 5:
            raise RuntimeError("service unavailable")
        return [{"premium_ht": 1, "premium_ttc": 1}] * len(records)

    options = {"save_every": 40, "pacing": Pacing(first_wait=0.01)}
    results_df = jobs.price_requests(
        requests, flaky_tariff, str(tmp_path), 1, **options
    )
    assert collect_sorted_rows(results_df, "request_id", "ok") == [
        (key, True) for key in range(1, 101)
    ]
    files = map(str, tmp_path.glob("pricing_run/answers/*.parquet"))
    assert spark.read.parquet(*files).count() == 100


def test_callers_respect_rate_limit_and_pause_between_micro_batches(requests, tmp_path):
    def report_time_and_batch(records):
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return [{"premium_ht": time.time(), "premium_ttc": batch_id}] * len(records)

    options = {"save_every": 50, "pause": 1.5, "pacing": Pacing(10), "chunk_size": 5}
    results_df = jobs.price_requests(
        requests, report_time_and_batch, str(tmp_path), 2, **options
    )
    calls = set(collect_sorted_rows(results_df, "premium_ht", "premium_ttc"))
    first_times, second_times = (
        [timestamp for timestamp, batch_id in calls if batch_id == n] for n in (0, 1)
    )
    assert min(second_times) - max(first_times) >= 1.5
    assert (
        len(first_times) >= 10
        and max(first_times) - min(first_times) >= 0.95 * (len(first_times) - 2) / 10
    )


def test_each_micro_batch_uses_all_callers(spark, requests, tmp_path):
    def report_task_id(_):
        return {"premium_ht": TaskContext.get().taskAttemptId(), "premium_ttc": 0}

    tariff = pricing.per_request(report_task_id)
    results_df = jobs.price_requests(
        requests, tariff, str(tmp_path), callers=2, save_every=50
    )
    assert results_df.select("premium_ht").distinct().count() == 4


@pytest.mark.parametrize("partitions", [1, 40])
def test_small_table_is_partitioned_evenly_in_one_micro_batch(
    requests, tmp_path, partitions
):
    @pricing.per_request
    def report_partition_and_batch(_):
        task = TaskContext.get()
        batch_id = task.getLocalProperty("streaming.sql.batchId")
        return {"premium_ht": task.partitionId(), "premium_ttc": batch_id}

    repartitioned_df = requests.repartition(partitions)
    results_df = jobs.price_requests(
        repartitioned_df, report_partition_and_batch, str(tmp_path), 2
    )
    row_counts = Counter(collect_sorted_rows(results_df, "premium_ht", "premium_ttc"))
    assert set(row_counts) == {(0, 0), (1, 0)} and min(row_counts.values()) >= 40


def test_request_column_can_share_name_with_internal_column(requests, tmp_path):
    echo_tariff = pricing.per_request(
        lambda record: {"premium_ht": record["attempt"], "premium_ttc": 0}
    )
    with_attempt_df = requests.selectExpr("*", "7 AS attempt")
    results_df = jobs.price_requests(
        with_attempt_df, echo_tariff, str(tmp_path), 2, columns=["attempt"]
    )
    assert collect_sorted_rows(results_df, "premium_ht") == [(7,)] * 100


def test_rerun_retries_failures_only_when_retry_failed_is_set(requests, tmp_path):
    def time_out_on_tr_package(record):
        if record["package_name"] == "TR":
            raise TimeoutError
        return {"premium_ht": 1, "premium_ttc": 1}

    def run_and_count_premiums(tariff, **options):
        results_df = jobs.price_requests(
            requests, tariff, str(tmp_path), callers=2, **options
        )
        return Counter(row["premium_ht"] for row in results_df.collect())

    assert run_and_count_premiums(pricing.per_request(time_out_on_tr_package)) == {
        1: 50,
        None: 50,
    }
    assert run_and_count_premiums(flat_tariff(2)) == {1: 50, None: 50}
    assert run_and_count_premiums(flat_tariff(2), retry_failed=True) == {1: 50, 2: 50}


def test_non_finite_premium_or_wrong_field_type_fails_request(requests):
    def faulty_tariff(record):
        invalid_fields = {
            1: {"premium_ht": math.nan},
            2: {"premium_ttc": math.inf},
            3: {"band": "high"},
        }
        return {
            "premium_ht": 1,
            "premium_ttc": 2,
            "band": 7,
            **invalid_fields.get(record["id_client"], {}),
        }

    tariff = pricing.per_request(faulty_tariff)
    priced_df = pricing.batch_price(
        pricing.build_json_payloads(requests), tariff, fields={"band": "int"}
    )
    assert collect_as_dict(
        priced_df.where("NOT ok"), "request_id", "premium_ht"
    ) == dict.fromkeys([1, 2, 3])
    assert collect_sorted_rows(priced_df.where("ok").distinct(), "band") == [(7,)] * 97


def test_market_repricing_uses_custom_payload_columns_and_response_fields(
    spark, tmp_path
):
    @pricing.per_request
    def tariff(record):
        assert set(record) == {"prep_note"}
        premium = float(record["prep_note"])
        return {
            "premium_ht": premium,
            "premium_ttc": premium,
            "pp_a": 50,
            "pp_b": 25,
            "trace": "x",
        }

    request_rows = [("RC", "900"), ("RC", "100"), ("RC", "unreadable"), ("TR", "1")]
    data_dir = write_tables(
        tmp_path / "in",
        pricing_requests=[
            {"id_client": 1, "package_name": package, "prep_note": note}
            for package, note in request_rows
        ],
        market_offers=[
            {
                "custom_qr_id": n,
                "couverture_demandee": "tiers",
                "position_vue": 5,
                "prix": 100,
            }
            for n in (1, 2)
        ],
    )
    fields = {"pp_a": "double", "pp_b": "double"}
    market_df = jobs.reprice_market(
        spark, data_dir, str(tmp_path), tariff, fields, ["prep_note"]
    )
    assert set(
        collect_sorted_rows(
            market_df, "custom_qr_id", "request_id", "pure_premium", "own_top5"
        )
    ) == {
        (1, 2, 75, True),
        (2, None, None, False),
    }
    saved_df = read_saved_answers(spark, tmp_path).where("ok")
    assert [
        json.loads(response)["trace"]
        for (response,) in collect_sorted_rows(saved_df, "answer")
    ] == ["x"] * 3


def test_batch_repricing_is_isolated_and_idempotent_across_restarts(spark, tmp_path):
    request_rows = [
        ("2023-03-01", "TR"),
        ("2023-03-31", "TR"),
        ("2023-03-01", "RC"),
        (None, "TR"),
    ]
    requests = [
        {"id_client": client, "date_start": start, "package_name": package}
        for client, (start, package) in enumerate(request_rows)
    ]
    job_args = (
        spark,
        write_tables(tmp_path / "in", pricing_requests=requests),
        str(tmp_path),
    )

    @pricing.per_request
    def revised_tariff(record):
        (tmp_path / f"asked {record['id_client']}").touch(exist_ok=False)
        return {"premium_ht": 5 / record["id_client"], "premium_ttc": 6}

    jobs.price_batches(*job_args, flat_tariff(10), 1)
    original_paths = set(StoredTable(spark, str(tmp_path / "price_files")).paths())
    with stopping_at_write(1):
        jobs.reprice_batch(*job_args, "2023-03", "tous_risques", revised_tariff, 2)
    for _ in range(2):
        prices_df = jobs.reprice_batch(
            *job_args, "2023-03", "tous_risques", revised_tariff, 2
        )
        assert_same(
            prices_df.select(
                "request_id", "tariff_version", "premium_ht", "previous_ht"
            ),
            [(1, 2, None, 10), (2, 2, 5, 10), (3, 1, 10, None), (4, 1, 10, None)],
        )
    assert sorted(file.name for file in tmp_path.glob("asked *")) == [
        "asked 0",
        "asked 1",
    ]
    assert (
        len(
            original_paths
            & set(StoredTable(spark, str(tmp_path / "price_files")).paths())
        )
        == 2
    )
    undated_repriced_df = jobs.reprice_batch(
        *job_args, None, "tous_risques", flat_tariff(7), 2
    )
    assert collect_as_dict(undated_repriced_df, "request_id", "premium_ht") == {
        1: None,
        2: 5,
        3: 10,
        4: 7,
    }


def test_request_files_are_loaded_and_replaced_individually(spark, tmp_path):
    def write_request_file(month, cover, *records, columns=PRICING_REQUESTS):
        with (tmp_path / f"{month} {cover}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, sorted(columns))
            writer.writeheader()
            writer.writerows(records)
        return PriceFile(month, cover, file.name)

    note = ' 0 "a",\nNaN'
    output_dir = str(tmp_path / "out")
    files = [
        write_request_file(
            "2023-02",
            "tiers",
            {"request_id": 1, "pol_antecedent": "nan", "prep_note": note},
        ),
        write_request_file("2023-03", "tiers", {"request_id": 2}),
        write_request_file(
            None, None, {"request_id": 3, "pol_antecedent": "-inf", "prep_note": "nan"}
        ),
    ]
    jobs.load_pricing_requests(spark, files, output_dir)
    write_request_file("2023-03", "tiers", {"request_id": 4, "pol_antecedent": "1e1"})
    write_request_file("2023-02", "tiers", columns=["request_id"])
    loaded_df = jobs.load_pricing_requests(spark, files, output_dir, "2023-03", "tiers")
    assert_same(
        loaded_df.select("request_id", "file_month", "pol_antecedent", "prep_note"),
        [(1, "2023-02", None, note), (3, None, None, None), (4, "2023-03", 10, None)],
    )
    assert jobs.price_table(spark, output_dir, output_dir, flat_tariff(1)).count() == 3
    with pytest.raises(SchemaError, match="lacks required columns: id_client"):
        jobs.load_pricing_requests(spark, files, output_dir)
    with pytest.raises(Exception, match="pol_antecedent is not a number: many"):
        jobs.load_pricing_requests(
            spark,
            [write_request_file("a", "b", {"pol_antecedent": "many"})],
            output_dir,
        )


def test_audit_classifies_outcomes_and_quarantines_invalid_rows(spark, tmp_path):
    request_rows = [
        (1, "RC"),
        (1, "RC+"),
        (1, "TR"),
        (2, "RC"),
        (None, "RC"),
        (3, "rc"),
    ]
    response_rows = [
        (1, "tiers", 300),
        (1, "tiers", 500),
        (1, "tous_risques", 400),
        (2, "tiers", None),
    ]
    response_rows += [(4, "tiers", 450), (5, "autre", 1)]
    data_dir = write_tables(
        tmp_path / "in",
        pricing_requests=[
            {"id_client": client, "package_name": name} for client, name in request_rows
        ],
        priced_quotes=[
            {"id_client": client, "cover": cover, "premium_ht": premium, "pp_rc": "450"}
            for client, cover, premium in response_rows
        ],
    )
    audit_df = jobs.audit_pricing_run(spark, data_dir, str(tmp_path))
    assert set(
        collect_sorted_rows(
            audit_df, "id_client", "cover", "outcome", "below_cost", "below_narrower"
        )
    ) == {
        (1, "tiers", "conflicting", False, False),
        (1, "vol_incendie", "unanswered", False, False),
        (1, "tous_risques", "priced", True, True),
        (2, "tiers", "unpriced", False, False),
        (4, "tiers", "unrequested", False, False),
    }
    assert len(read_published_csv(spark, tmp_path / "requests_set_aside")) == 2
    assert len(read_published_csv(spark, tmp_path / "answers_set_aside")) == 1
