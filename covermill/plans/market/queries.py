"""Named queries for market analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators import distributions, market, positioning
from covermill.operators.profiling import profile_columns
from covermill.operators.reshape import (
    cast_decimals_to_double,
    create_literal_df,
    melt_measures,
)
from covermill.plans.market import jobs
from covermill.sources.tables import read_table
from covermill.workspace import materialize, new_scratch_folder

# Density curve specs: (series, chart, separate chart per cover, lower bound, upper bound, smoothing).
_CURVES = (
    ("own_elr", "loss ratio", True, 0.0, 3.0, 0.10),
    ("benchmark_elr", "loss ratio", True, 0.0, 3.0, 0.10),
    ("own_price", "price", True, 0.0, 2000.0, 0.25),
    ("benchmark_price", "price", True, 0.0, 2000.0, 0.25),
    ("gap", "gap", False, -1000.0, 1000.0, 0.25),
    ("gap_ratio", "gap ratio", False, -2.0, 2.0, 0.25),
)
_CURVE_SCHEMA = "series string, chart string, per_cover boolean, low double, high double, smoothing double"


def market_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's segment, prices at ranks 1, 3 and 5, and best benchmark offer."""
    summary = market.summarize_requests(_read_market_offers(spark, data_dir))
    return cast_decimals_to_double(summary.drop(*market.RISK_ANSWERS))


def market_offer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each market offer column: null count, distinct count, range and mean."""
    return profile_columns(_read_market_offers(spark, data_dir))


def inferred_offer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer how many insurers quoted each request from the site's median price, where possible."""
    return cast_decimals_to_double(
        market.infer_offer_count(_read_market_offers(spark, data_dir))
    )


def cover_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return our prices for all three covers, pivoted to one row per request."""
    requests = (
        _read_market_offers(spark, data_dir).select(market.REQUEST_KEY).distinct()
    )
    priced_quotes = market.parse_pure_premiums(
        read_table(spark, data_dir, "priced_quotes")
    )
    return cast_decimals_to_double(market.attach_cover_prices(requests, priced_quotes))


def market_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether we priced each request and whether we and the benchmark rank in its top five."""
    output = new_scratch_folder(spark, "positioning")
    return cast_decimals_to_double(jobs.position_market(spark, data_dir, output))


def market_month_review(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return our monthly market position by cover and segment, using each month's prices."""
    return jobs.review_market_months(
        spark, data_dir, new_scratch_folder(spark, "months"), month
    )


def market_top5_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap of our footprint, our top five and the benchmark's top five, by cover."""
    return positioning.compute_top5_overlap(
        jobs.read_positioned_requests(spark, data_dir)
    )


def own_market_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return our implied rank for each request and the price cut needed to reach the top five."""
    positions = jobs.read_positioned_requests(spark, data_dir)
    return cast_decimals_to_double(
        positioning.own_rank(positions, _read_market_offers(spark, data_dir))
    )


def price_cut_curve(
    spark: SparkSession,
    data_dir: str,
    cut_percentages: Sequence[int] = (0, 5, 10, 15, 20, 25, 30),
) -> DataFrame:
    """Return top-five share and expected loss ratio by cover for each percentage premium cut."""
    return positioning.compute_price_cut_curve(
        jobs.read_positioned_requests(spark, data_dir), cut_percentages
    )


def assistance_adjusted_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced request's expected loss ratio, counting the assistance fee as premium."""
    positions = jobs.read_positioned_requests(spark, data_dir)
    return cast_decimals_to_double(positioning.compute_assistance_loss_ratio(positions))


def benchmark_price_gap(
    spark: SparkSession, data_dir: str, scope: str = "outside_top5"
) -> DataFrame:
    """Compare our prices and expected loss ratios with the benchmark's.

    The default scope is requests where the benchmark is listed and we rank outside the top five.
    """
    output = new_scratch_folder(spark, "gap")
    return cast_decimals_to_double(
        jobs.compare_with_benchmark(spark, data_dir, output, scope)
    )


def price_gap_summary(
    spark: SparkSession, data_dir: str, scope: str = "outside_top5"
) -> DataFrame:
    """Return the mean, dispersion and exact quartiles of the benchmark price gap, by cover."""
    return jobs.summarize_price_gap(
        spark, data_dir, new_scratch_folder(spark, "gap-summary"), scope
    )


def market_density_curves(
    spark: SparkSession,
    data_dir: str,
    scope: str = "outside_top5",
    num_points: int = 200,
) -> DataFrame:
    """Return smoothed density curves of loss ratios, prices and gaps by cover, for plotting."""
    gaps = materialize(
        positioning.compute_price_gap(
            jobs.read_positioned_requests(spark, data_dir), scope
        )
    )
    series_values = (
        melt_measures(gaps, ["cover"], [series for series, *_ in _CURVES], "series")
        .join(create_literal_df(spark, _CURVES, _CURVE_SCHEMA), "series")
        .withColumn("chart_cover", F.expr("if(per_cover, cover, NULL)"))
    )
    chart_cols = ["chart", "chart_cover"]
    bounds = (F.col("low"), F.col("high"))
    return distributions.density_curve(
        series_values,
        "value",
        [*chart_cols, "series", "cover"],
        bounds,
        F.col("smoothing"),
        num_points,
        chart_cols,
    ).drop(*chart_cols)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles and the 95th percentile by competitor and cover."""
    group_cols = ["assureur", "couverture_demandee"]
    offers = (
        _read_market_offers(spark, data_dir)
        .select("custom_offer_id", *group_cols, "prix")
        .distinct()
    )
    quantiles = {**distributions.QUARTILES, "q95": 0.95}
    price_quantiles = distributions.approximate_quantiles(
        offers, group_cols, "prix", quantiles
    )
    return price_quantiles.withColumnRenamed("n", "offers")


def _read_market_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_offers")
