"""Tests for bucketed snapshots and change detection between snapshots."""

from __future__ import annotations

import random

import pytest

from covermill.errors import MissingInputError
from covermill.operators.changes import (
    detect_row_changes,
    build_changed_range_filter,
    range_digests,
)
from covermill.operators.reshape import create_literal_df, unnest_history
from covermill.plans.quotes import jobs
from covermill.schemas import HISTORY_COLUMNS
from covermill.sources.tables import read_table
from tests.support import (
    assert_same,
    data_folder,
    get_final_plan,
    read_published_csv,
    count_scanned_rows,
    capture_scans,
    settings,
    table,
)

SCHEMA = "id long, a string, b string, list array<struct<x: int, y: int>>"


def test_snapshot_is_restored_without_shuffle(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    output = str(tmp_path / "it's a [copy]")
    tables_before = spark.catalog.listTables()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapshot = jobs.snapshot_submissions(spark, data_dir, output, buckets=4)
        restored_df = jobs.restore_submissions(snapshot)
        plan = get_final_plan(restored_df)
    assert (
        "Exchange" not in plan and plan.count("SelectedBucketsCount: 4 out of 4") == 5
    )
    assert detect_row_changes(
        read_table(spark, data_dir, "submissions"), restored_df, "job_number"
    ).isEmpty()
    assert spark.catalog.listTables() == tables_before


def test_snapshot_refresh_scans_source_once_for_all_histories(spark, tmp_path):
    submissions_df = read_table(spark, data_folder("sf0.01"), "submissions")
    with capture_scans(spark) as scans:
        jobs.write_submissions_snapshot(submissions_df, str(tmp_path))
    assert (
        count_scanned_rows(scans, "submissions.parquet") == 3 * submissions_df.count()
    )


def test_each_task_writes_one_bucket_of_one_history_partition(spark, tmp_path):
    jobs.snapshot_submissions(spark, data_folder("sf0.01"), str(tmp_path), buckets=3)
    task_ids = [
        file.name.split("-")[1] for file in tmp_path.rglob("history=*/*.parquet")
    ]
    assert len(task_ids) == len(set(task_ids)) == 3 * len(HISTORY_COLUMNS)


def test_snapshot_preserves_rows_and_schema_of_each_history(spark, tmp_path):
    duplicate_quote = {"job_number": 7, "previous_insurers": [{"insurer_name": ""}] * 2}
    quotes = [
        {"previous_claims": [None, {}, {"amount": 5}], "previous_insurers": []},
        {
            "job_number": None,
            "previous_terminations": [{"reason": "Non paiement"}, None],
        },
        {},
        duplicate_quote,
        duplicate_quote,
    ]
    submissions_df = table(spark, "submissions", *quotes)
    jobs.write_submissions_snapshot(submissions_df, str(tmp_path), buckets=2)
    snapshot = jobs.snapshot_submissions(spark, "nowhere", str(tmp_path), refresh=False)
    assert [snapshot[name].count() for name in HISTORY_COLUMNS] == [3, 4, 2, 0]
    for name in HISTORY_COLUMNS:
        expected_df = unnest_history(submissions_df, "job_number", name)
        assert snapshot[name].dtypes == expected_df.dtypes
        assert_same(snapshot[name], expected_df)


def test_changed_range_filter_finds_same_changes_as_full_join(spark):
    rng = random.Random(1)
    strings, arrays = [None, "", "x"], [
        None,
        [],
        [None],
        [(None, None)],
        [(1, None)],
        [(None, 1)],
    ]
    arrays += [[(1, 2), (3, 4)], [(3, 4), (1, 2)]]

    def make_row():
        return rng.choice(strings), rng.choice(strings), rng.choice(arrays)

    old = {key: make_row() for key in (*range(-3000, 3000), 2**63 - 1, -(2**63))}
    new = {
        **old,
        **{
            key: make_row() for key in (*rng.sample(range(-3100, 3100), 200), 2**63 - 1)
        },
    }
    new = {key: values for key, values in new.items() if key % 997}
    expected = [(key, "new", []) for key in new.keys() - old.keys()]
    expected += [(key, "removed", []) for key in old.keys() - new.keys()]
    for key in old.keys() & new.keys():
        before, after = (
            (a, b, entries or None) for a, b, entries in (old[key], new[key])
        )
        if before != after:
            pairs = zip(("a", "b", "list"), before, after, strict=True)
            expected.append(
                (key, "changed", [column for column, x, y in pairs if x != y])
            )

    dfs = [
        create_literal_df(
            spark, [(key, *values) for key, values in rows.items()], SCHEMA
        ).repartition(n)
        for rows, n in ((old, 2), (new, 5))
    ]
    range_filter = build_changed_range_filter(
        *(range_digests(df, "id", 4) for df in dfs), "id"
    )
    assert range_filter(dfs[0]).count() <= 4 * len(expected)
    assert_same(detect_row_changes(*map(range_filter, dfs), "id"), expected)
    assert_same(detect_row_changes(*dfs, "id"), expected)


def test_missing_column_is_treated_as_null(spark):
    old_df = create_literal_df(spark, [(1,), (2,)], "id long")
    new_df = create_literal_df(spark, [(1, None), (2, "x")], "id long, `a.b` string")
    assert_same(detect_row_changes(old_df, new_df, "id"), [(2, "changed", ["a.b"])])


def test_snapshot_is_compared_with_previous_version(spark, tmp_path):
    claims = [{"amount": 1}, {"amount": 2}]
    output = str(tmp_path)
    unchanged = {"job_number": 90_000, "vh_make": "FIAT"}
    old = [{"previous_claims": claims}, {"previous_claims": []}, {}, unchanged]
    new = [
        {"previous_claims": claims[::-1], "vh_make": ""},
        {},
        {"job_number": 4},
        unchanged,
    ]
    jobs.write_submissions_snapshot(
        table(spark, "submissions", *old), output, buckets=1
    )
    with pytest.raises(MissingInputError, match="no earlier version"):
        jobs.compare_copies(spark, output, output)
    jobs.write_submissions_snapshot(
        table(spark, "submissions", *new), output, buckets=2
    )
    assert_same(
        jobs.compare_copies(spark, output, output),
        [
            (1, "changed", ["previous_claims", "vh_make"]),
            (3, "removed", []),
            (4, "new", []),
        ],
    )
    expected_counts = {"new": "1", "changed": "1", "removed": "1", "unchanged": "2"}
    assert read_published_csv(spark, tmp_path / "submission_change_counts") == [
        expected_counts
    ]
    assert jobs.compare_copies(spark, output, output, old=output).isEmpty()
