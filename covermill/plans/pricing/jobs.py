"""Checkpointed bulk pricing jobs, and the repricing and audit jobs that use their responses."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.numbers import strict_double
from covermill.operators import answers, market, positioning
from covermill.operators.answers import BATCH_KEY_COLUMNS
from covermill.operators.controls import control_totals, require_unchanged
from covermill.operators.pacing import Pacing, Tariff
from covermill.operators.pricing import (
    CHUNK_SIZE,
    PAYLOAD_COLUMNS,
    normalize_missing_values,
)
from covermill.plans.market.jobs import PriceFile, read_price_files
from covermill.plans.pricing.runs import PricingRun
from covermill.plans.reporting import publish_summary
from covermill.schemas import PRICING_REQUESTS, Schema
from covermill.sources.stored import StoredTable, write_report_set, write_table
from covermill.sources.tables import read_table
from covermill.workspace import run_concurrently, stage


def load_pricing_requests(
    spark: SparkSession,
    files: Sequence[PriceFile],
    output: str,
    month: str | None = None,
    cover: str | None = None,
) -> DataFrame:
    """Load CSV files of prepared requests into a typed table for the pricing jobs.

    If `month` or `cover` is given, only matching files are read. Each file overwrites only its own
    month and cover partition. Empty strings, "nan", NaN and infinities are converted to null.
    """
    selected_files = [
        file
        for file in files
        if month in (None, file.month) and cover in (None, file.cover)
    ]
    # Read doubles as strings: a cast parses every spelling of NaN and infinity, the CSV reader only one.
    string_overrides = {
        name: "string" for name, dtype in PRICING_REQUESTS.items() if dtype == "double"
    }
    raw = read_price_files(
        spark, selected_files, {**PRICING_REQUESTS, **string_overrides}
    )
    typed = raw.withColumns({name: strict_double(name) for name in string_overrides})
    table = StoredTable(
        spark, f"{output}/pricing_requests", partition_by=BATCH_KEY_COLUMNS
    )
    partitions = {(file.month, file.cover) for file in selected_files}
    return table.replace_partitions(normalize_missing_values(typed), partitions).read()


def price_table(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tariff: Tariff,
    callers: int | None = None,
    save_every: int | None = None,
    pause: float = 0.0,
    retry_failed: bool = False,
    columns: Sequence[str] = PAYLOAD_COLUMNS,
    fields: Schema | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Price the prepared requests in `data_dir` with a tariff, resuming from any checkpoint."""
    requests = read_table(spark, data_dir, "pricing_requests")
    return price_requests(
        requests,
        tariff,
        output,
        callers,
        save_every,
        pause,
        retry_failed,
        columns,
        fields,
        pacing,
    )


def price_batches(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tariff: Tariff,
    version: int,
    callers: int | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Price all requests with a tariff `version` and write CSV partitioned by month and cover."""
    requests = answers.with_batch(read_table(spark, data_dir, "pricing_requests"))
    table = _price_files_table(spark, output)
    run = PricingRun(f"{output}/runs/{version}/all", callers, pacing=pacing)
    prices = _get_prices_for_version(
        version, requests, table.read() if table.exists() else None, run, tariff
    )
    return table.replace_partitions(prices, table.partitions()).read()


def reprice_batch(
    spark: SparkSession,
    data_dir: str,
    output: str,
    month: str | None,
    cover: str | None,
    tariff: Tariff,
    version: int,
    callers: int | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Overwrite one month and cover partition with prices from another tariff `version`.

    Only requests in that batch with no saved response for this version are sent. Each keeps its
    premium from the previous version as `previous_ht`. Returns the prices of all batches.
    """
    batch_filter = answers.in_batch(month, cover)
    requests = answers.with_batch(
        read_table(spark, data_dir, "pricing_requests")
    ).where(batch_filter)
    table = _price_files_table(spark, output)
    batch_name = quote(f"{month or ''} {cover or ''}", safe=" ")
    run = PricingRun(
        f"{output}/runs/{version}/batch {batch_name}", callers, pacing=pacing
    )
    current_prices = table.read().where(batch_filter) if table.exists() else None
    prices = _get_prices_for_version(version, requests, current_prices, run, tariff)
    return table.replace_partitions(prices, [(month, cover)]).read()


def reprice_market(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tariff: Tariff,
    fields: Schema,
    columns: Sequence[str] = PAYLOAD_COLUMNS,
    callers: int | None = None,
    save_every: int | None = None,
    pause: float = 0.0,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Reprice market requests with a tariff and publish their old and new market positions.

    Pricing runs and resumes as in `price_table`. The pure premium is the sum of the `fields`
    prefixed with `pp_`. If there are multiple responses, the highest request_id is used.
    """
    results = price_table(
        spark,
        data_dir,
        output,
        tariff,
        callers,
        save_every,
        pause,
        False,
        columns,
        fields,
        pacing,
    )
    old_prices = market.parse_pure_premiums(
        read_table(spark, data_dir, "priced_quotes")
    )
    requests = market.summarize_requests(read_table(spark, data_dir, "market_offers"))
    old_positions = positioning.add_price_and_position(requests, old_prices)
    new_positions = positioning.add_price_and_position(
        old_positions.selectExpr(*requests.columns, "own_top5 AS old_top5"),
        answers.to_priced_quotes(results),
        carry=["request_id", *fields],
    )
    return write_table(new_positions, f"{output}/repriced_market")


def audit_pricing_run(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Reconcile saved tariff responses with requests, and publish the audit and excluded rows.

    Nothing is published unless the audited and excluded rows add up to each input's row count.
    """
    priced = read_table(spark, data_dir, "priced_quotes")
    requests = answers.with_cover(read_table(spark, data_dir, "pricing_requests"))
    audit = stage(
        answers.audit_pricing_responses(requests, market.parse_pure_premiums(priced))
    )
    inputs = {"requests": requests, "answers": priced}
    excluded = {name: df.where(~answers.is_auditable()) for name, df in inputs.items()}
    for name, df in inputs.items():
        unit_count = F.lit(1).alias(name)
        output_counts = audit.select(name).union(excluded[name].select(unit_count))
        stages = {"input": df.select(unit_count), "audited or set aside": output_counts}
        require_unchanged(
            control_totals(stages, {name: f"coalesce(sum({name}), 0)"}), [name]
        )
    for name, df in excluded.items():
        write_report_set(df, f"{output}/{name}_set_aside")
    write_report_set(audit, f"{output}/pricing_audit")
    return audit


def price_requests(
    requests: DataFrame,
    tariff: Tariff,
    output: str,
    callers: int | None = None,
    save_every: int | None = None,
    pause: float = 0.0,
    retry_failed: bool = False,
    columns: Sequence[str] = PAYLOAD_COLUMNS,
    fields: Schema | None = None,
    pacing: Pacing = Pacing(),
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Price requests with no saved result and publish all results, partitioned by package.

    Each request's `columns` are sent to the tariff. The full response is saved, along with a typed
    column for each entry in `fields`, such as `{"pp_rc": "double"}`.

    See `PricingRun` for the other options. An interrupted run loses only uncommitted results, and
    a tariff outage causes no data loss. Use a separate `output` for each request table.
    """
    run = PricingRun(
        f"{output}/pricing_run", callers, save_every, pause, pacing, chunk_size
    )
    results = run.price(requests, tariff, columns, fields, retry_failed)
    counts = results.selectExpr("count(*) AS requests", "count_if(NOT ok) AS failed")
    run_concurrently(
        requests.sparkSession,
        lambda: write_report_set(results, f"{output}/prices", ["package_name"]),
        lambda: publish_summary(counts, f"{output}/pricing_counts"),
    )
    return results


def _price_files_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/price_files", partition_by=BATCH_KEY_COLUMNS, csv=True
    )


def _get_prices_for_version(
    version: int,
    requests: DataFrame,
    current_prices: DataFrame | None,
    run: PricingRun,
    tariff: Tariff,
) -> DataFrame:
    """Return price rows for the requests, reusing any `current_prices` already at `version`."""
    reused = None
    previous = requests.selectExpr(
        "request_id", *BATCH_KEY_COLUMNS, "double(NULL) AS previous_ht"
    )
    if current_prices is not None:
        up_to_date = current_prices.where(F.col("tariff_version") == version)
        reused = up_to_date.join(requests, "request_id", "left_semi")
        requests = requests.join(up_to_date, "request_id", "left_anti")
        premiums = current_prices.selectExpr("request_id", "premium_ht AS previous_ht")
        previous = requests.select("request_id", *BATCH_KEY_COLUMNS).join(
            premiums, "request_id", "left"
        )
    priced = previous.join(run.price(requests, tariff), "request_id").select(
        "request_id",
        "id_client",
        *BATCH_KEY_COLUMNS,
        F.lit(version).alias("tariff_version"),
        *("ok", "premium_ht", "premium_ttc", "previous_ht", "answer", "message"),
    )
    return priced if reused is None else priced.unionByName(reused)
