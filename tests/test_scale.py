"""Tests for query plan properties that only matter at scale, checked on small tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from covermill import workspace
from covermill.catalog import get_query_registry
from covermill.errors import ConfigurationError
from covermill.operators import (
    comparison,
    funnel,
    joins,
    ledger,
    market,
    ordering,
    quotes,
)
from covermill.operators.periods import Calendar
from covermill.operators.prospects import compute_cell_weights
from covermill.operators.rules import underwriting_rules
from covermill.operators.segments import segment_flags
from covermill.plans.accounting.jobs import (
    build_ledger,
    merge_invoice_batches,
    refresh_ledger_batches,
)
from covermill.plans.funnel import layouts
from covermill.sources.stored import open_partitions
from covermill.sources.tables import read_table
from tests.support import (
    assert_same,
    data_folder,
    get_final_plan,
    get_last_plan,
    count_scanned_rows,
    capture_scans,
    settings,
)

DAY = date(2023, 6, 20)

# Disable auto-broadcast and lower the skew thresholds so a few thousand rows act as a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def sample(spark):
    return lambda name: read_table(spark, data_folder("sf0.01"), name)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key."""
    df = spark.range(60_000, numPartitions=20)
    with settings(spark, LARGE_SCALE_CONF):
        yield df.selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
        )


def largest_partition_share(df):
    arrow_table = df.select("*", F.spark_partition_id().alias("task")).toArrow()
    return max(arrow_table["task"].value_counts().field("counts").to_pylist()) / len(
        arrow_table
    )


def test_group_aggregates_split_hot_key_unlike_plain_join(skewed):
    plain_join_df = skewed.join(skewed.groupBy("key").count(), "key", "left")
    assert largest_partition_share(plain_join_df) > 0.33
    assert (
        largest_partition_share(
            joins.add_group_aggregates(skewed, ["key"], F.count("*"))
        )
        < 0.1
    )


def test_running_totals_split_hot_key_across_partitions(skewed):
    totals_df = ordering.add_preceding_aggregates(
        skewed, ["key"], ["id"], {"earlier": F.lit(1)}
    )
    assert largest_partition_share(totals_df) < 0.15


def test_running_totals_are_deterministic_after_shuffle_output_loss(spark, skewed):
    totals_df = ordering.add_preceding_aggregates(
        skewed, ["key"], ["id"], {"earlier": F.lit(1)}
    )
    hot_key_df = totals_df.where("key = 0").select("id", "earlier")
    expected = [(3 * i, i) for i in range(20_000)]
    assert sorted(hot_key_df.collect()) == expected
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(hot_key_df.collect()) == expected


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_final_plan(ordering.top_n_per_key(skewed, ["key"], "id", 20))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_top_n_with_large_n_limits_per_partition_first(skewed):
    top_n_df = ordering.top_n_per_key(skewed.coalesce(4), ["key"], "id", 1500)
    assert "Exchange hashpartitioning(key, _task" in re.sub(
        r"#\d+L?", "", get_final_plan(top_n_df)
    )
    assert sorted(row.id for row in top_n_df.where("key = 0").collect()) == list(
        range(0, 4500, 3)
    )


def test_cell_weights_preaggregate_bot_prospect_to_one_row_per_cell(sample):
    bot_quotes_df = funnel.prepare_report_quotes(sample("submissions"), DAY).withColumn(
        "prospect_id", F.lit(1)
    )
    assert (
        compute_cell_weights(
            bot_quotes_df, ["channel", "bucket"], few_cells=True
        ).count()
        == 6
    )


def test_cell_weights_avoid_skew_for_bot_with_one_cell_per_quote(skewed):
    flag_exprs = (f"true AS {flag}" for flag in ("called", "viewed", "named", "bound"))
    weights_df = compute_cell_weights(
        skewed.selectExpr("key AS prospect_id", "text", *flag_exprs), ["text"]
    )
    assert largest_partition_share(weights_df) < 0.1
    assert weights_df.agg(F.sum("submitted_weight")).first()[0] == pytest.approx(40_001)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("reinsurer_statement", "invoices"),
        ("premium_ledger", "invoices"),
        ("daily_funnel_report", "submissions"),
    ],
)
def test_main_jobs_scan_largest_table_twice(spark, sample, query, table):
    with capture_scans(spark) as scans:
        get_query_registry()[query](spark, data_folder("sf0.01")).collect()
    assert count_scanned_rows(scans, f"{table}.parquet") == 2 * sample(table).count()


@pytest.mark.parametrize(
    ("job", "store"),
    [
        (merge_invoice_batches, "current_invoices"),
        (refresh_ledger_batches, "received_invoices"),
    ],
)
def test_single_row_batch_scans_small_fraction_of_stored_table(
    spark, sample, tmp_path, job, store
):
    invoices = sample("invoices")
    correction_df = workspace.stage(invoices.dropna().limit(1))
    job(spark, {"all": invoices}, str(tmp_path))
    with capture_scans(spark) as scans:
        job(spark, {"correction": correction_df}, str(tmp_path))
    assert 0 < count_scanned_rows(scans, store) < invoices.count() / 10


@pytest.fixture
def longest_report(sample):
    base_df = quotes.quotation_base(sample("submissions"), sample("vehicles"))
    report_quotes_df = funnel.prepare_report_quotes(
        underwriting_rules(segment_flags(base_df)), DAY
    )
    return funnel.build_flag_funnel_report(report_quotes_df, layouts.DETAILED.groups)


def test_longest_funnel_report_stays_under_jit_method_size_limit(
    spark, longest_report, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        longest_report.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_longest_funnel_report_scans_quotes_once_and_prunes_name_column(longest_report):
    plan = get_final_plan(longest_report)
    assert plan.count("FileScan") == 2
    assert not re.search("Python|NestedLoop|Cartesian|SortMergeJoin|ph_last_name", plan)


def test_ledger_explodes_months_instead_of_joining(sample):
    shares_df = ledger.compute_invoice_shares(sample("invoices"), Calendar())
    plan = get_final_plan(
        ledger.aggregate_ledger_by_month(
            ledger.aggregate_period_postings(shares_df), Calendar()
        )
    )
    assert plan.count("Generate") == 1
    assert not re.search("Python|NestedLoop|Cartesian|Window|bill_date", plan)


def test_ledger_writes_monthly_partitions_without_sort(spark, awkward_dir, tmp_path):
    stored_df = build_ledger(spark, awkward_dir, str(tmp_path), DAY)
    plan = get_last_plan(spark)
    assert "WriteFiles" in plan and "Generate" in plan and "Sort" not in plan
    shares_df = ledger.compute_invoice_shares(
        read_table(spark, awkward_dir, "invoices"), Calendar()
    )
    assert_same(
        stored_df.drop("run_date"), ledger.premium_ledger(shares_df, Calendar())
    )


def test_open_partitions_splits_write_buffer_and_restores_conf(spark):
    with settings(spark, {"parquet.page.size": "4096"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError), open_partitions(spark, 32):
            assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "33"
            assert int(spark.conf.get("parquet.block.size")) == 4 * 2**20
            raise OSError("stopped by the test")
        assert spark.conf.getAll == original_conf


def test_requests_are_summarized_in_one_shuffle(sample):
    plan = get_final_plan(market.summarize_requests(sample("market_offers")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_comparison_date_filter_is_pushed_down(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        days = (DAY, date(2023, 6, 13))
        plan = get_final_plan(
            comparison.compute_two_day_counts(sample("submissions"), days, "spring")
        )
    assert re.search(
        r"PushedFilters: .*LessThan\(submission_created_at,2023-06-21", plan
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    assert all(
        str(checkpoint_dir) in file
        for file in workspace.stage(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
