"""Jobs that ingest comparison site and carrier files and compare their prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import complex_literal
from covermill.functions.dates import month_label
from covermill.operators import market, positioning
from covermill.operators.distributions import describe_by, frequency_table
from covermill.operators.ordering import distinct_on
from covermill.operators.periods import Calendar
from covermill.operators.reshape import melt_measures
from covermill.plans.reporting import publish_summary
from covermill.schemas import MARKET_OFFERS, PRICED_QUOTES, Schema
from covermill.sources.delimited import read_delimited
from covermill.sources.stored import (
    StoredTable,
    write_report_set,
    write_table_and_report,
)
from covermill.sources.tables import read_table
from covermill.workspace import materialize, stage

_PRICE_FILE_SCHEMA = {
    name: dtype
    for name, dtype in PRICED_QUOTES.items()
    if name not in ("file_month", "cover")
}


@dataclass(frozen=True)
class PriceFile:
    """Location of the pricing requests or responses for one month (`yyyy-MM`) and cover."""

    month: str | None
    cover: str | None
    path: str


def load_market_offers(
    spark: SparkSession, source_paths: Sequence[str], output: str
) -> DataFrame:
    """Append the site's CSV exports to the month-partitioned offers table, adding the segment.

    The load is idempotent: offers already in the table are skipped.
    """
    table = StoredTable(spark, f"{output}/market_offers", partition_by=["file_month"])
    offers = (
        read_delimited(spark, source_paths, MARKET_OFFERS)
        .transform(distinct_on, ["custom_offer_id"], ["requested_at"])
        .withColumn("file_month", month_label("requested_at"))
        .transform(market.marketing_segment)
    )
    if table.exists():
        # Duplicate offers share a month, so scan only the partitions in the range being loaded.
        offers = stage(offers)
        month_col = F.col("file_month")
        min_month, max_month = offers.agg(F.min(month_col), F.max(month_col)).first()
        existing_offers = table.read().where(
            month_col.isNull() | month_col.between(min_month, max_month)
        )
        offers = offers.join(existing_offers, "custom_offer_id", "left_anti")
    all_offers = table.append(offers).read()
    publish_summary(
        frequency_table(all_offers, ["segment"], "offers"),
        f"{output}/offers_per_segment",
    )
    return all_offers


def read_price_files(
    spark: SparkSession, files: Sequence[PriceFile], schema: Schema
) -> DataFrame:
    """Read `files` into one DataFrame, adding `file_month` and `cover` from each `PriceFile`."""
    df = read_delimited(
        spark, [file.path for file in files], schema, source_column="file"
    )
    metadata_lookup = complex_literal(
        [[file.month, file.cover] for file in files], "array<array<string>>"
    )
    file_metadata = metadata_lookup[F.col("file")]
    return df.withColumns(
        {"file_month": file_metadata[0], "cover": file_metadata[1]}
    ).drop("file")


def read_priced_quotes(spark: SparkSession, files: Sequence[PriceFile]) -> DataFrame:
    """Read the pricing responses from the given files."""
    return read_price_files(spark, files, _PRICE_FILE_SCHEMA).select(*PRICED_QUOTES)


def load_priced_quotes(
    spark: SparkSession, files: Sequence[PriceFile], output: str
) -> DataFrame:
    """Load the carrier's price files into a typed table, overwriting only their month partitions."""
    table = StoredTable(spark, f"{output}/priced_quotes", partition_by=["file_month"])
    priced_quotes = market.parse_pure_premiums(read_priced_quotes(spark, files))
    return table.replace_partitions(
        priced_quotes, {file.month for file in files}
    ).read()


def read_offers(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Read market offers, optionally limiting the scan to one month (`yyyy-MM`)."""
    offers = read_table(spark, data_dir, "market_offers")
    if month is None:
        return offers
    period = Calendar(month, month)
    request_date = F.to_date("requested_at")
    if "file_month" in offers.columns:
        offers = offers.where(F.col("file_month") == month)
    return offers.where((request_date >= period.begin) & (request_date < period.stop))


def read_prices(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Read stored priced quotes with parsed pure premiums, optionally for one file month."""
    month_filter = None if month is None else F.col("file_month") == month
    return market.parse_pure_premiums(
        read_table(spark, data_dir, "priced_quotes", where=month_filter)
    )


def read_positioned_requests(
    spark: SparkSession,
    data_dir: str,
    fees: Mapping[str, float] = positioning.ASSISTANCE_FEES,
    insurers: Sequence[str] = market.BENCHMARK_INSURERS,
    carry: Sequence[str] = (),
    month: str | None = None,
) -> DataFrame:
    """Return request summaries with our price and market position, optionally for one month."""
    offers = read_offers(spark, data_dir, month)
    requests = market.summarize_requests(offers, insurers=insurers, carry=carry)
    return positioning.add_price_and_position(
        requests, read_prices(spark, data_dir, month), fees
    )


def review_market_months(
    spark: SparkSession,
    data_dir: str,
    output: str,
    month: str | None = None,
    fees: Mapping[str, float] = positioning.ASSISTANCE_FEES,
    insurers: Sequence[str] = market.BENCHMARK_INSURERS,
) -> DataFrame:
    """Compute market positions from each month's prices and publish a review of all stored months.

    If `month` (`yyyy-MM`) is set, read only its offers and prices and overwrite only its partition.
    """
    partition_cols = ["market_month"]
    offers = read_offers(spark, data_dir, month).withColumn(
        *partition_cols, month_label("requested_at")
    )
    dated_offers = offers.dropna(subset=partition_cols)
    requests = market.summarize_requests(
        dated_offers, insurers=insurers, within=partition_cols
    )
    priced_quotes = read_prices(spark, data_dir, month).withColumnRenamed(
        "file_month", *partition_cols
    )
    positions = positioning.add_price_and_position(
        requests, priced_quotes, fees, partition_cols
    )
    table = StoredTable(
        spark, f"{output}/monthly_positioning", partition_by=partition_cols
    )
    all_positions = table.replace_partitions(
        positions, [month] if month else table.partitions()
    ).read()
    return write_report_set(
        positioning.monthly_review(all_positions), f"{output}/monthly_review"
    )


def position_market(
    spark: SparkSession,
    data_dir: str,
    output: str,
    fees: Mapping[str, float] = positioning.ASSISTANCE_FEES,
    insurers: Sequence[str] = market.BENCHMARK_INSURERS,
    month: str | None = None,
) -> DataFrame:
    """Publish our market position for each request, and request counts by cover and position."""
    report = read_positioned_requests(
        spark, data_dir, fees, insurers, month=month
    ).select(
        market.REQUEST_KEY,
        "cover",
        "segment",
        "rank5_price",
        "benchmark_price",
        "price_ht",
        "price_ttc",
        "pure_premium",
        "own_price",
        *positioning.POSITION_FLAGS,
        "only_benchmark",
        "only_own",
    )
    positions = write_table_and_report(report, output, "market_positioning")
    write_report_set(
        positioning.compute_top5_overlap(positions), f"{output}/market_top5_counts"
    )
    return positions


def compare_with_benchmark(
    spark: SparkSession,
    data_dir: str,
    output: str,
    scope: str = "outside_top5",
    fees: Mapping[str, float] = positioning.ASSISTANCE_FEES,
    insurers: Sequence[str] = market.BENCHMARK_INSURERS,
    month: str | None = None,
) -> DataFrame:
    """Publish our price gap to the benchmark for `scope` ("outside_top5" or "both_priced")."""
    positions = read_positioned_requests(spark, data_dir, fees, insurers, month=month)
    gaps = positioning.compute_price_gap(positions, scope)
    return write_report_set(gaps, f"{output}/benchmark_price_gap")


def summarize_price_gap(
    spark: SparkSession,
    data_dir: str,
    output: str,
    scope: str = "outside_top5",
    month: str | None = None,
) -> DataFrame:
    """Publish rounded benchmark price gap statistics by cover and return the unrounded values.

    Gaps are rounded to whole euros and ratios to two decimals.
    """
    gaps = positioning.compute_price_gap(
        read_positioned_requests(spark, data_dir, month=month), scope
    )
    unpivoted_gaps = melt_measures(
        gaps, ["cover"], ["gap", "gap_ratio"], "measure_name"
    )
    summary = materialize(
        describe_by(unpivoted_gaps, ["cover", "measure_name"], "value")
    )
    is_euro_amount = F.col("measure_name") == "gap"
    rounded_cols = {
        name: F.when(is_euro_amount, F.bround(name)).otherwise(F.bround(name, 2))
        for name, dtype in summary.dtypes
        if dtype == "double"
    }
    publish_summary(summary.withColumns(rounded_cols), f"{output}/price_gap_summary")
    return summary
