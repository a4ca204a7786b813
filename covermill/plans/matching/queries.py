"""Named queries for matching quotes to market requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.conditions import holds
from covermill.functions.dates import week_number
from covermill.functions.numbers import ratio
from covermill.operators.funnel import aggregate_funnel, prepare_report_quotes
from covermill.operators.hashed_neighbours import RECALL
from covermill.operators.joins import lookup_join
from covermill.operators.market import REQUEST_KEY
from covermill.operators.neighbours import explode_neighbours
from covermill.operators.reshape import cast_decimals_to_double
from covermill.plans.defaults import REPORT_DATE
from covermill.plans.market.jobs import read_positioned_requests
from covermill.plans.matching import jobs
from covermill.sources.tables import read_table
from covermill.workspace import new_scratch_folder


def harmonized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of our quotes and market requests in a shared risk feature schema."""
    return jobs.harmonized_risks(spark, data_dir).drop("quote_day", "row_month")


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories in either source, showing which are unmapped or in one source only."""
    return jobs.list_categories(
        spark, data_dir, new_scratch_folder(spark, "categories")
    )


def shared_pca_scores(
    spark: SparkSession, data_dir: str, axes: int = jobs.DEFAULT_NUM_AXES
) -> DataFrame:
    """Return the PCA scores of every quote and request, on axes fitted to both."""
    return jobs.RiskSpace(spark, data_dir, axes).scores()


def stored_axes_scoring(
    spark: SparkSession, data_dir: str, base_month: str = "2023-02"
) -> DataFrame:
    """Fit and store axes on data up to `base_month`, then score all quotes and requests on them."""
    output = new_scratch_folder(spark, "axes")
    jobs.fit_risk_axes(spark, data_dir, output, base_month)
    in_fit = holds(F.col("row_month") <= base_month).alias("in_fit")
    scored = jobs.score_risks(spark, data_dir, output)
    return scored.select(
        "origin", "row_id", "row_month", in_fit, "scores", "score_norm"
    )


def detailed_risk_scores(
    spark: SparkSession, data_dir: str, axes: int = jobs.DEFAULT_NUM_AXES
) -> DataFrame:
    """Return each quote's PCA scores, including one-hot vehicle version and postcode features."""
    return jobs.fit_detailed_axes(
        spark, data_dir, new_scratch_folder(spark, "axes"), axes=axes
    )


def market_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = jobs.DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Return each quote's exact nearest neighbours among market requests."""
    return _build_neighbour_edges(
        jobs.RiskSpace(spark, data_dir).similar_requests(neighbours)
    )


def approx_market_neighbours(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = jobs.DEFAULT_NUM_NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """Return each quote's approximate nearest requests, found by hashing with a target `recall`."""
    return _build_neighbour_edges(
        jobs.RiskSpace(spark, data_dir).hashed_requests(neighbours, recall)
    )


def market_enriched_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with the mean market metrics of its nearest requests, for modelling."""
    return jobs.enrich_quotes(spark, data_dir, new_scratch_folder(spark, "enriched"))


def market_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positioned request with its PCA scores on the shared axes."""
    output = new_scratch_folder(spark, "market-table")
    return cast_decimals_to_double(jobs.export_market_table(spark, data_dir, output))


def weekly_market_funnel(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return weekly funnel metrics joined to the mean market indicators of each week's quotes."""
    week = week_number("quote_day")
    report_quotes = prepare_report_quotes(
        read_table(spark, data_dir, "submissions"), report_date
    )
    weekly_funnel = (
        aggregate_funnel(
            report_quotes.withColumn("week_number", week),
            ["week_number"],
            few_cells=True,
        )
        .select("week_number", "quotes", "policies", "submitted", "viewed")
        .withColumn("conversion_rate", ratio("policies", "viewed"))
    )
    indicators = ("mean_offers", "top5_share", "mean_price", "mean_gap")
    # Sum as decimals so the result does not depend on the row order returned by the search.
    sums = {name: F.sum(F.col(name).cast("decimal(38, 15)")) for name in indicators}
    weekly_market = (
        jobs.RiskSpace(spark, data_dir)
        .market_indicators(read_positioned_requests(spark, data_dir))
        .where(F.isnull("quote_day") | (F.col("quote_day") <= report_date))
        .groupBy(week.alias("week_number"))
        .agg(*(ratio(sums[name], F.count(name)).alias(name) for name in indicators))
    )
    return lookup_join(weekly_funnel, weekly_market, ["week_number"], match_nulls=True)


def _build_neighbour_edges(neighbour_lists: DataFrame) -> DataFrame:
    return explode_neighbours(neighbour_lists, "job_number").withColumnRenamed(
        "neighbour_id", REQUEST_KEY
    )
