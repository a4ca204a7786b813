"""Competitor offers from a comparison site, and the corresponding quotes from our own tariff.

A request (`custom_qr_id`) can be displayed many times, so every step starts by aggregating offers
and tariff quotes to one row per request. Prices stay decimals until they are divided.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.functions.columns import alias_expressions
from covermill.functions.conditions import first_match
from covermill.functions.numbers import parse_decimal, sum_ignoring_nulls
from covermill.operators.ordering import first_by, nulls_last
from covermill.schemas import PRICED_QUOTES

REQUEST_KEY = "custom_qr_id"
MARKET_YEAR = 2023

# The comparison site's names for third party, third party fire and theft, and comprehensive cover.
COVERS = ("tiers", "vol_incendie", "tous_risques")

# The benchmark competitor sells under two insurer codes.
BENCHMARK_INSURERS = ("Assureur 10", "Assureur 46")

# Marketing segment labels.
NEW_LICENCE_18_21 = "1. Jeune permis - 18-21 ans"
NEW_LICENCE_OVER_21 = "2. Jeune permis - > 21 ans"
STANDARD = "3. Standard"
NO_HISTORY = "4. Sans Antécédent"

# Risk attributes declared by the visitor, repeated on each offer.
_SEGMENTING_ANSWERS = (
    "annee_naissance",
    "annee_permis",
    "auto_pri_his_bonus_taux",
    "auto_pri_his_assur_anteced",
)
RISK_ANSWERS = (
    *_SEGMENTING_ANSWERS,
    "annee_vehicule",
    "nb_sinistres",
    "km_annuel",
    "usage_vehicule",
    "stationnement",
    "financement",
    "logement",
    "civilite",
    "code_postal",
)

GUARANTEES = tuple(name for name in PRICED_QUOTES if name.startswith("pp_"))

# The site lists the five cheapest offers, and computes its median over at most ten.
_LISTED, _COUNTED = 5, 10


def marketing_segment(offers: DataFrame, year: int = MARKET_YEAR) -> DataFrame:
    """Add `segment`, derived from each row's risk attributes. It is null for drivers with a malus."""
    birth_year = F.col("annee_naissance")
    months_insured = F.col("auto_pri_his_assur_anteced")
    new_licence = F.col("annee_permis") > year - 3
    segment = (
        F.when(
            new_licence & birth_year.between(year - 21, year - 18), NEW_LICENCE_18_21
        )
        .when(new_licence & (birth_year < year - 21), NEW_LICENCE_OVER_21)
        .when(~new_licence & (months_insured >= 9), STANDARD)
        .when(~new_licence & (months_insured < 9), NO_HISTORY)
    )
    return offers.withColumn(
        "segment", F.when(F.col("auto_pri_his_bonus_taux") <= 100, segment)
    )


def aggregate_requests(
    offers: DataFrame,
    columns: Iterable[str],
    *aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Group by request and `within`, returning the first offer's `columns` and the `aggregates`."""
    first_offer = F.min_by(F.struct(*dict.fromkeys(columns)), "custom_offer_id").alias(
        "first"
    )
    requests = offers.groupBy(REQUEST_KEY, *within).agg(first_offer, *aggregates)
    return requests.select("*", "first.*").drop("first")


def prices_by_rank(ranks: Iterable[int]) -> dict[str, Column]:
    """Build aggregates for the lowest price at each displayed rank. Ranks are not recomputed."""
    position = F.col("position_vue")
    price = F.col("prix")
    return {
        f"rank{rank}_price": F.min(F.when(position == rank, price)) for rank in ranks
    }


def best_benchmark_offer(insurers: Sequence[str]) -> Column:
    """Build an aggregate for the rank and price of the insurers' best offer, by rank then price."""
    order = [*nulls_last("position_vue"), *nulls_last("prix")]
    return first_by(
        ["position_vue", "prix"], order, where=F.col("assureur").isin(*insurers)
    )


def summarize_requests(
    offers: DataFrame,
    ranks: Sequence[int] = (1, 3, 5),
    insurers: Sequence[str] = BENCHMARK_INSURERS,
    year: int = MARKET_YEAR,
    carry: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per request with its cover, segment, prices by rank and benchmark offer.

    Request attributes and the `carry` columns come from the first offer. `offer_count` is the
    number of distinct offers, capped at the site's limit of ten. `within` lists additional grouping
    columns, such as the month.
    """
    prices = prices_by_rank(ranks)
    benchmark = best_benchmark_offer(insurers)
    # This sketch keeps the 64-bit hashes of up to 16 offers, so it is exact up to the site's
    # limit. A distinct count would shuffle every offer instead of one row per request.
    distinct_offers = F.theta_sketch_estimate(F.theta_sketch_agg("custom_offer_id", 4))
    requests = aggregate_requests(
        offers,
        ["couverture_demandee", "mediane", *_SEGMENTING_ANSWERS, *carry],
        *alias_expressions(
            {**prices, "benchmark": benchmark, "offers": distinct_offers}
        ),
        within=within,
    )
    return marketing_segment(requests, year).select(
        REQUEST_KEY,
        F.col("couverture_demandee").alias("cover"),
        "segment",
        F.try_subtract(F.lit(year), "annee_naissance").alias("driver_age"),
        "mediane",
        *prices,
        F.col("benchmark.position_vue").alias("benchmark_rank"),
        F.col("benchmark.prix").alias("benchmark_price"),
        F.least("offers", F.lit(_COUNTED)).cast("int").alias("offer_count"),
        *carry,
        *within,
    )


def infer_offer_count(offers: DataFrame) -> DataFrame:
    """Infer how many insurers quoted each request from the site's median on its first display.

    If the price at rank r equals the median, there were 2r - 1 offers. If it is lower, there were
    at least 2r, and if higher, at most 2r - 2. Tied or missing prices can leave several counts
    possible: `inferred_offers` is the lower bound and `most_offers` the upper bound. `basis` is
    "median" if they are equal, "range" if not, and "listed" if the median is null. A price that
    contradicts the lower bound, such as one inflated a hundredfold, is ignored.

    Only a full list of five can be truncated, so counts range from five to ten. A shorter list
    has the basis "short list" and null inferred counts; its `listed_offers` is the actual count.
    """
    ranks = range(1, _LISTED + 1)
    prices = prices_by_rank(ranks)
    listed_count = F.least(F.greatest(F.max("position_vue"), F.lit(1)), F.lit(_LISTED))
    aggregates = {
        **prices,
        "listed_offers": listed_count,
        "custom_offer_id": F.min("custom_offer_id"),
    }
    displays = (
        offers.withColumn("prix", F.expr("if(prix > 0, prix, NULL)"))
        .groupBy(REQUEST_KEY, "requested_at", "mediane")
        .agg(*alias_expressions(aggregates))
    )
    median = F.col("mediane")
    inferred_offers = F.col("inferred_offers")
    ranked_prices = list(zip(ranks, map(F.col, prices), strict=True))
    exact_counts = [
        F.when(price == median, 2 * rank - 1) for rank, price in ranked_prices
    ]
    lower_bounds = [F.when(price < median, 2 * rank) for rank, price in ranked_prices]
    upper_bounds = [
        F.when(price > median, 2 * rank - 2) for rank, price in ranked_prices
    ]
    valid_upper_bounds = [
        F.when(count >= inferred_offers, count)
        for count in (F.greatest(*exact_counts), *upper_bounds)
    ]
    is_full = F.col("listed_offers") == _LISTED
    min_count = F.greatest("listed_offers", F.least(*exact_counts), *lower_bounds)
    basis_rules = [
        (~is_full, "short list"),
        ("mediane IS NULL", "listed"),
        ("inferred_offers = most_offers", "median"),
    ]
    return (
        aggregate_requests(displays, ["mediane", "listed_offers", *prices])
        .withColumn("inferred_offers", F.when(is_full, min_count))
        .withColumn(
            "most_offers",
            F.when(is_full, F.least(F.lit(_COUNTED), *valid_upper_bounds)),
        )
        .withColumn("basis", first_match(basis_rules, "range"))
        .drop(*prices)
    )


def parse_pure_premiums(priced_quotes: DataFrame) -> DataFrame:
    """Parse the guarantee columns as decimals, and add their sum and a count of parse failures.

    Idempotent: a DataFrame that has already been parsed is returned unchanged.
    """
    if "pure_premium" in priced_quotes.columns:
        return priced_quotes
    decimal_columns = {name: parse_decimal(name) for name in GUARANTEES}
    non_empty_values = F.filter(
        F.array(*GUARANTEES), lambda text: ~F.trim(text).isin("", "nan")
    )
    parsed = priced_quotes.withColumns(
        {**decimal_columns, "bad_fields": F.array_size(non_empty_values)}
    )
    parsed_count = F.array_size(F.array_compact(F.array(*GUARANTEES)))
    return parsed.withColumns(
        {
            "bad_fields": F.col("bad_fields") - parsed_count,
            "pure_premium": sum_ignoring_nulls(GUARANTEES),
        }
    )


def attach_cover_prices(
    requests: DataFrame, priced_quotes: DataFrame, covers: Sequence[str] = COVERS
) -> DataFrame:
    """Add `ht_`, `ttc_` and `pp_` columns per cover, from the output of `parse_pure_premiums`.

    Use the latest quote with a non-null premium, falling back to the latest quote.
    """
    source_columns = {"ht": "premium_ht", "ttc": "premium_ttc", "pp": "pure_premium"}
    aggregates = {}
    for cover in covers:
        line_id = F.when(F.col("cover") == cover, F.col("line_id"))
        priced_line_id = F.when(F.isnotnull("premium_ht"), line_id)
        for prefix, source in source_columns.items():
            latest_price = F.nvl2(
                F.max(priced_line_id),
                F.max_by(source, priced_line_id),
                F.max_by(source, line_id),
            )
            aggregates[f"{prefix}_{cover}"] = latest_price
    cover_prices = priced_quotes.groupBy(F.col("id_client").alias(REQUEST_KEY)).agg(
        *alias_expressions(aggregates)
    )
    return requests.join(cover_prices, REQUEST_KEY, "left")


def attach_requested_cover_price(
    requests: DataFrame,
    priced_quotes: DataFrame,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add our latest price for each request's cover, or nulls if we did not quote one.

    `within` lists additional join keys, and `carry` lists extra columns to copy from the quote.
    """
    source_columns = {
        "price_ht": "premium_ht",
        "price_ttc": "premium_ttc",
        "pure_premium": "pure_premium",
    }
    source_columns |= {name: name for name in carry}
    latest_prices = (
        priced_quotes.where("premium_ht IS NOT NULL")
        .groupBy(F.col("id_client").alias(REQUEST_KEY), "cover", *within)
        .agg(
            *(
                F.max_by(source, "line_id").alias(name)
                for name, source in source_columns.items()
            )
        )
    )
    return requests.join(latest_prices, [REQUEST_KEY, "cover", *within], "left")
