"""Shared risk features for our quotes and the comparison site's requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, alias_expressions
from covermill.functions.dates import month_label
from covermill.functions.numbers import total
from covermill.operators.joins import lookup_join
from covermill.operators.market import MARKET_YEAR, REQUEST_KEY, aggregate_requests
from covermill.operators.quotes import QUOTE_DAY, add_history_counts
from covermill.operators.reshape import union_tables

ORIGINS = ("quote", "market")

# Each feature maps to its (quote, market request) source expressions. The comparison site only
# provides years, so ages are computed as year differences for both sources.
_AGE_FEATURES = {
    "driver_age": ("year(md_birthdate)", "annee_naissance"),
    "licence_years": ("year(md_license_date)", "annee_permis"),
    "vehicle_age": ("year(vh_circulation_date)", "annee_vehicule"),
}
_AMOUNT_FEATURES = {
    "crm": ("100 * md_crm_coefficient", "auto_pri_his_bonus_taux"),
    "months_insured": ("months_insured", "auto_pri_his_assur_anteced"),
    "n_claims": ("n_claims", "nb_sinistres"),
    "annual_km": ("vh_annual_km", "km_annuel"),
}
_CATEGORICAL_FEATURES = {
    "cover": ("package_name", "couverture_demandee"),
    "usage": ("vh_usage", "usage_vehicule"),
    "parking": ("vh_parking", "stationnement"),
    "financing": ("vh_financing_method", "financement"),
    "housing": ("md_housing", "logement"),
    "title": ("md_prefix", "civilite"),
}

NUMERIC_FEATURES = (*_AGE_FEATURES, *_AMOUNT_FEATURES)
CODED_FEATURES = tuple(f"{feature}_code" for feature in _CATEGORICAL_FEATURES)


def union_sources(
    submissions: DataFrame, offers: DataFrame, year: int = MARKET_YEAR
) -> DataFrame:
    """Union quote and request features, one row per (`origin`, `row_id`), with raw category values.

    All rows keep `row_month`, and quotes also keep `quote_day`, to avoid joining back for them.
    """
    date_exprs = {
        "quote_day": QUOTE_DAY,
        "row_month": month_label("submission_created_at"),
    }
    quote_features = extract_quote_features(
        submissions, year, row_id="job_number", **date_exprs
    )
    market_columns = [
        column
        for _, column in {
            **_AGE_FEATURES,
            **_AMOUNT_FEATURES,
            **_CATEGORICAL_FEATURES,
        }.values()
    ]
    requests = aggregate_requests(offers, [*market_columns, "requested_at"])
    market_features = _select_features(
        requests, 1, year, row_id=REQUEST_KEY, row_month=month_label("requested_at")
    )
    return union_tables({"quote": quote_features, "market": market_features}, "origin")


def extract_quote_features(
    submissions: DataFrame, year: int = MARKET_YEAR, **extra_columns: Expression
) -> DataFrame:
    """Select any `extra_columns`, followed by each quote's features as in `union_sources`."""
    return _select_features(add_history_counts(submissions), 0, year, **extra_columns)


def harmonize_sources(df: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Replace each raw category in `union_sources` output with its shared code, or null if unmapped.

    `feature_map` is maintained manually. If a value maps to several codes, the lowest is used.
    """
    # Pivot the codes into one array element per feature, so all six joins reuse one lookup table.
    code_exprs = (
        F.min(F.when(F.col("feature") == name, F.col("shared_value")))
        for name in _CATEGORICAL_FEATURES
    )
    code_lookup = feature_map.groupBy("origin", "raw_value").agg(
        F.array(*code_exprs).alias("codes")
    )
    for index, feature in enumerate(_CATEGORICAL_FEATURES):
        joined = lookup_join(
            df, code_lookup, {"origin": "origin", feature: "raw_value"}
        )
        df = joined.withColumn(f"{feature}_code", F.get("codes", index)).drop(
            "codes", feature
        )
    return df


def compare_categories(df: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Count `union_sources` rows per category and source, using the shared code where one exists.

    A category that isn't `mapped`, or is `found_in` only one source, can't be used for matching.
    """
    join_keys = ["feature", "origin", "raw_value"]
    raw_values = df.unpivot(
        "origin", list(_CATEGORICAL_FEATURES), "feature", "raw_value"
    )
    code_lookup = feature_map.groupBy(*join_keys).agg(
        F.min("shared_value").alias("shared_value")
    )
    category_counts = (
        raw_values.groupBy(*join_keys).count().join(code_lookup, join_keys, "left")
    )
    return _count_by_origin(
        category_counts.withColumn("mapped", F.isnotnull("shared_value")).withColumn(
            "category", F.coalesce("shared_value", "raw_value")
        ),
        "feature",
        "mapped",
        "category",
    )


def one_sided_codes(harmonized: DataFrame) -> DataFrame:
    """Return the codes in `harmonize_sources` output that appear in only one source."""
    combination_counts = harmonized.groupBy("origin", *CODED_FEATURES).count()
    code_counts = combination_counts.unpivot(
        ["origin", "count"], list(CODED_FEATURES), "feature", "code"
    )
    return _count_by_origin(code_counts.dropna(), "feature", "code").where(
        "found_in != 'both'"
    )


def _select_features(
    rows: DataFrame, origin_index: int, year: int, **extra_columns: Expression
) -> DataFrame:
    ages = {
        name: year - F.expr(exprs[origin_index]).cast("bigint")
        for name, exprs in _AGE_FEATURES.items()
    }
    amounts = {
        name: F.expr(exprs[origin_index]).cast("bigint")
        for name, exprs in _AMOUNT_FEATURES.items()
    }
    categories = {
        name: exprs[origin_index] for name, exprs in _CATEGORICAL_FEATURES.items()
    }
    return rows.select(
        *alias_expressions({**extra_columns, **ages, **amounts, **categories})
    )


def _count_by_origin(counts: DataFrame, *group_by: str) -> DataFrame:
    return counts.groupBy(*group_by).agg(
        *(
            total("count", F.col("origin") == origin).alias(f"{origin}_rows")
            for origin in ORIGINS
        ),
        F.expr("if(min(origin) = max(origin), min(origin), 'both')").alias("found_in"),
    )
