"""Competitive price positioning for requests priced by `attach_requested_cover_price`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.conditions import add_flags, recode
from covermill.functions.dates import month_ordinal
from covermill.functions.numbers import ratio, total
from covermill.operators import market
from covermill.operators.distributions import frequency_table
from covermill.operators.joins import lookup_join
from covermill.operators.market import REQUEST_KEY
from covermill.schemas import MONEY

# The yearly assistance fee that each marketing segment pays on top of the premium.
ASSISTANCE_FEES: Mapping[str, float] = {
    market.NEW_LICENCE_18_21: 21.6,
    market.NEW_LICENCE_OVER_21: 21.6,
    market.STANDARD: 17.5,
    market.NO_HISTORY: 25,
}

POSITION_FLAGS = {
    "priced": "price_ht IS NOT NULL",
    "own_top5": "own_price <= rank5_price",
    "benchmark_top5": "benchmark_price IS NOT NULL",
}

# Filters selecting the requests on which our price can be compared with the benchmark price.
GAP_SCOPES = {
    "both_priced": "priced AND benchmark_top5",
    "outside_top5": "priced AND benchmark_top5 AND own_price > rank5_price",
}


def add_assistance_fee(
    requests: DataFrame, fees: Mapping[str, float] = ASSISTANCE_FEES
) -> DataFrame:
    """Add the segment's `assistance_fee` (default 0) and `own_price`, the total customer price."""
    fee = recode("segment", fees, MONEY)
    # Raw tariff prices are doubles. Round so that floating-point error cannot break a tie.
    price = F.round(F.col("price_ttc") + fee, 6)
    return requests.withColumns({"assistance_fee": fee, "own_price": price})


def add_market_position(requests: DataFrame) -> DataFrame:
    """Flag whether we priced each request and whether we and the benchmark rank in the top five.

    Among requests we priced, `only_benchmark` and `only_own` flag those where just one of the two
    is in the top five.
    """
    exclusive_flags = {
        "only_benchmark": "priced AND benchmark_top5 AND NOT own_top5",
        "only_own": "own_top5 AND NOT benchmark_top5",
    }
    return add_flags(add_flags(requests, POSITION_FLAGS), exclusive_flags)


def add_price_and_position(
    requests: DataFrame,
    prices: DataFrame,
    fees: Mapping[str, float] = ASSISTANCE_FEES,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add our price and market position to the output of `summarize_requests`.

    Prices are joined by `attach_requested_cover_price`.
    """
    priced_requests = market.attach_requested_cover_price(
        requests, prices, within, carry
    )
    return add_market_position(add_assistance_fee(priced_requests, fees))


def monthly_review(positions: DataFrame) -> DataFrame:
    """Summarize our position by `market_month`, cover and segment.

    Each row also includes the previous month's top-five share.
    """
    gap = F.expr("own_price - benchmark_price")
    flags = (*POSITION_FLAGS, "only_benchmark", "only_own")
    monthly_df = positions.groupBy("market_month", "cover", "segment").agg(
        F.count("*").alias("requests"),
        *(F.count_if(flag).alias(flag) for flag in flags),
        ratio(F.count_if("own_top5"), F.count("*")).alias("top5_share"),
        ratio(F.sum(gap), F.count(gap)).alias("mean_gap"),
        ratio(F.sum("pure_premium"), F.sum("price_ht")).alias("expected_loss_ratio"),
    )
    # After aggregation, each window partition has only one row per month.
    month = month_ordinal(F.try_to_date("market_month", "yyyy-MM"))
    previous_month = (
        Window.partitionBy("cover", "segment").orderBy(month).rangeBetween(-1, -1)
    )
    *leading_cols, mean_gap, loss_ratio = monthly_df.columns
    previous_share = (
        F.max("top5_share").over(previous_month).alias("previous_top5_share")
    )
    return monthly_df.select(*leading_cols, previous_share, mean_gap, loss_ratio)


def compute_top5_overlap(positions: DataFrame) -> DataFrame:
    """Count requests by cover and `POSITION_FLAGS` combination, with their share of the cover."""
    counts = frequency_table(
        positions, ["cover", *POSITION_FLAGS], "requests", keep_nulls=False
    )
    cover_total = F.sum("requests").over(Window.partitionBy("cover"))
    return counts.withColumn("cover_share", F.col("requests") / cover_total)


def compute_price_gap(positions: DataFrame, scope: str = "outside_top5") -> DataFrame:
    """Compute our gap to the benchmark price and the expected loss ratio at each price.

    `scope` must be a key of `GAP_SCOPES`. The benchmark price is converted to a pre-tax price
    using our own tax rate.
    """
    if scope not in GAP_SCOPES:
        raise ValueError(f"Unknown scope {scope!r}: use one of {', '.join(GAP_SCOPES)}")
    gap = F.col("own_price") - F.col("benchmark_price")
    return positions.where(GAP_SCOPES[scope]).select(
        REQUEST_KEY,
        "cover",
        "own_price",
        "benchmark_price",
        ratio("pure_premium", "price_ht").alias("own_elr"),
        _loss_ratio_at("benchmark_price").alias("benchmark_elr"),
        gap.alias("gap"),
        ratio(gap, "benchmark_price").alias("gap_ratio"),
    )


def compute_assistance_loss_ratio(positions: DataFrame) -> DataFrame:
    """Compute each priced request's expected loss ratio, with and without the assistance fee.

    Competitors' listed prices include assistance. `adjusted_elr` treats our fee as premium too,
    taxed at the same rate, so it is directly comparable with the benchmark's ratio.
    """
    return positions.where("priced").select(
        REQUEST_KEY,
        "cover",
        "segment",
        "price_ht",
        "price_ttc",
        "assistance_fee",
        "own_price",
        "pure_premium",
        ratio("pure_premium", "price_ht").alias("own_elr"),
        _loss_ratio_at("own_price").alias("adjusted_elr"),
    )


def own_rank(positions: DataFrame, offers: DataFrame) -> DataFrame:
    """Rank our price among each request's insurers and compute the cut needed to rank fifth.

    Each insurer counts once, at its lowest price. Ties are resolved in our favour.
    """
    insurer_prices = offers.groupBy(REQUEST_KEY, "assureur").agg(
        F.min(F.when(F.isnotnull("assureur"), F.col("prix"))).alias("price")
    )
    own_prices = positions.select(REQUEST_KEY, "cover", "own_price", "rank5_price")
    return (
        lookup_join(
            insurer_prices,
            own_prices.where("own_price IS NOT NULL"),
            [REQUEST_KEY],
            "inner",
        )
        .groupBy(*own_prices.columns)
        .agg(
            F.count("price").alias("competitors"),
            F.expr("1 + count_if(price < own_price)").alias("own_rank"),
        )
        .withColumn(
            "cut_to_top5", F.expr("greatest(own_price, rank5_price) - rank5_price")
        )
        .drop("rank5_price")
    )


def compute_price_cut_curve(
    positions: DataFrame, cut_percents: Sequence[int]
) -> DataFrame:
    """Simulate how each percentage premium cut affects top-five share and loss ratio per cover.

    The assistance fee is not discounted. Pre-tax premium and expected loss ratio are computed over
    the requests where we would rank in the top five after the cut.
    """
    is_top5 = F.expr(
        "price_ttc * (100 - cut_percent) <= 100 * (rank5_price - assistance_fee)"
    )
    premium = total("price_ht * (100 - cut_percent)", is_top5).cast("double") / 100
    return (
        positions.where("own_price IS NOT NULL")
        .withColumn("cut_percent", F.explode(F.lit(sorted(set(cut_percents)))))
        .groupBy("cover", "cut_percent")
        .agg(
            F.count("*").alias("priced_requests"),
            F.count_if(is_top5).alias("top5_requests"),
            ratio(F.count_if(is_top5), F.count("*")).alias("top5_share"),
            premium.alias("top5_premium"),
            ratio(total("pure_premium", is_top5), premium).alias("top5_elr"),
        )
    )


def _loss_ratio_at(price_with_tax: str) -> Column:
    before_tax = ratio(
        F.col(price_with_tax).cast("double") * F.col("price_ht"), "price_ttc"
    )
    return ratio("pure_premium", before_tax)
