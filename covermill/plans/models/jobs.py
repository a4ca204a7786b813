"""Jobs that train, save and apply the models, and export tables for external modelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, alias_expressions
from covermill.functions.conditions import holds
from covermill.operators import features, lag, modelling, quotes
from covermill.operators.distributions import describe_by
from covermill.operators.elasticity import PriceElasticityModel, log_price_ratio
from covermill.operators.frequency import rating_table
from covermill.operators.joins import lookup_join
from covermill.operators.market import REQUEST_KEY, RISK_ANSWERS, prices_by_rank
from covermill.operators.modelling import SEED, TEST_SHARE, Scorecard
from covermill.operators.periods import Calendar
from covermill.operators.policies import IS_BOUND
from covermill.operators.prospects import add_dedup_weights, link_prospects
from covermill.operators.rules import underwriting_rules
from covermill.operators.segments import segment_flags
from covermill.plans.accounting.jobs import read_policies, read_policy_results
from covermill.plans.market.jobs import read_positioned_requests
from covermill.plans.matching.jobs import harmonized_risks
from covermill.plans.models.factors import (
    FREQUENCY_FACTORS,
    conversion_factors,
    footprint_factors,
    price_factors,
    top5_factors,
)
from covermill.plans.reporting import publish_summary
from covermill.sources.stored import StoredTable, write_report_set, write_table
from covermill.sources.tables import read_table
from covermill.workspace import stage

# Declared risk attributes. Exports omit PII: names, contact details, birth dates and number plates.
RISK_COLUMNS = (
    *quotes.AGES,
    *quotes.HISTORY_COUNTS,
    "months_insured",
    "days_uninsured",
    "policy_risk_profile",
    "md_prefix",
    "md_license_country",
    "md_crm_coefficient",
    "md_code_departement",
    "md_housing",
    "vh_sra_code",
    "vh_make",
    "vh_model",
    "vh_annual_km",
    "vh_usage",
    "vh_parking",
    "vh_financing_method",
    "package_name",
)


def fit_lag_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit the conversion lag models to quotes as of `report_date` and write their coefficients."""
    quotes_as_of = quotes.filter_as_of(
        read_table(spark, data_dir, "submissions"), report_date
    )
    models = lag.fit_conversion_lag(link_prospects(quotes_as_of), alpha)
    return write_table(
        lag.build_coefficient_table(spark, list(models.values())), f"{output}/lag_model"
    )


def load_lag_model(
    spark: SparkSession, output: str, outcome: str = "bound"
) -> lag.LagModel:
    """Load the model that `fit_lag_model` saved for `outcome`."""
    model_rows = StoredTable(spark, f"{output}/lag_model").read().collect()
    return {row["outcome"]: lag.LagModel(**row.asDict()) for row in model_rows}[outcome]


def score_pending_quotes(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    outcome: str = "bound",
) -> DataFrame:
    """Write each quote's probability of still being pending, using the saved lag model."""
    quotes_as_of = quotes.filter_as_of(
        read_table(spark, data_dir, "submissions"), report_date
    )
    model = load_lag_model(spark, output, outcome)
    scored = lag.pending_conversion(
        quotes.add_funnel_flags(quotes_as_of), model, report_date
    )
    scores = scored.select("job_number", "age_days", "expected_days", "probability")
    return write_table(scores, f"{output}/pending_{outcome}")


def export_footprint_table(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Export quotes as CSV with risk attributes, prospect weight, week and train/test split."""
    quotes_as_of = quotes.filter_as_of(
        read_table(spark, data_dir, "submissions"), report_date
    )
    weighted = add_dedup_weights(link_prospects(quotes.enrich_quotes(quotes_as_of)))
    dataset = modelling.add_modelling_columns(
        weighted, "quote_day", "job_number", test_share, seed
    )
    table = dataset.select(
        "job_number",
        "viewed",
        (F.col("viewed_quotes") > 0).alias("prospect_viewed"),
        F.col("submitted_weight").alias("weight"),
        "week_number",
        "split",
        *RISK_COLUMNS,
    )
    return write_report_set(table, f"{output}/footprint_model_table")


def train_footprint_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train a model of which risks are shown a price; write the scorecard, metrics and scores."""
    vehicles = read_table(spark, data_dir, "vehicles")
    base_quotes = quotes.quotation_base(
        read_table(spark, data_dir, "submissions"), vehicles
    )
    flagged = underwriting_rules(segment_flags(base_quotes))
    dataset = modelling.split_rows(flagged, "job_number", test_share, seed)
    return _train(
        dataset,
        "job_number",
        "viewed",
        footprint_factors(),
        f"{output}/footprint_model",
    )


def train_top5_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train a model of whether we rank in the top five; write the scorecard, metrics and scores."""
    positioned_requests = read_positioned_requests(spark, data_dir, carry=RISK_ANSWERS)
    dataset = modelling.split_rows(positioned_requests, REQUEST_KEY, test_share, seed)
    return _train(
        dataset, REQUEST_KEY, "own_top5", top5_factors(), f"{output}/top5_model"
    )


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train a model of the fifth-ranked market price on risk factors; score requests and quotes.

    Writes the scorecard, all predictions and relative error statistics per split. If the training
    set is empty, no scorecard is written and the predictions are null.
    """
    model_dir = f"{output}/price_model"
    factors = price_factors()
    labels = (
        read_table(spark, data_dir, "market_offers", where="position_vue = 5")
        .groupBy(REQUEST_KEY)
        .agg(*alias_expressions(prices_by_rank([5])))
        .where("rank5_price > 0")
        .selectExpr("'market'", REQUEST_KEY, "double(rank5_price)")
        .toDF("origin", "row_id", "actual_price")
        .transform(modelling.split_rows, "row_id", test_share, seed)
    )
    risks = harmonized_risks(spark, data_dir).join(labels, ["origin", "row_id"], "left")
    dataset = stage(risks.fillna("unlabelled", ["split"]))
    train_df = dataset.where("split = 'train'")
    predicted_price = F.lit(None).cast("double")
    if not train_df.isEmpty():
        scorecard = modelling.fit_price_scorecard(train_df, "actual_price", factors)
        write_table(scorecard.to_table(spark).coalesce(1), f"{model_dir}/scorecard")
        predicted_price = F.exp(scorecard.total(factors))
    predictions = dataset.select(
        *labels.columns, predicted_price.alias("predicted_price")
    )
    scores = write_table(predictions, f"{model_dir}/scores")
    errors = scores.where("actual_price IS NOT NULL").selectExpr(
        "split", "abs(predicted_price / actual_price - 1) AS relative_error"
    )
    publish_summary(
        describe_by(errors, ["split"], "relative_error"), f"{model_dir}/quality"
    )
    return scores


def train_conversion_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    price_step: float = 0.1,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Train a conversion model on our price relative to the market, and score every priced quote.

    Runs `train_price_model` to estimate the market price. Writes the model, its evaluation metrics
    and each quote's bind probability at its own premium and at `price_step` below and above it. If
    the training set is empty, no model is written and the probabilities are null.
    """
    model_dir = f"{output}/conversion_model"
    factors = conversion_factors()
    train_price_model(spark, data_dir, output, test_share, seed)
    priced_quotes = _load_priced_quotes(spark, data_dir, output)
    dataset = stage(modelling.split_rows(priced_quotes, "job_number", test_share, seed))
    price_changes = {"": 0.0, "_cheaper": -price_step, "_dearer": price_step}
    train_df, probabilities = dataset.where("split = 'train'"), dict.fromkeys(
        price_changes, "double(NULL)"
    )
    if not train_df.isEmpty():
        model = PriceElasticityModel.fit(train_df, "bound", "gap", factors)
        write_table(model.to_table(spark).coalesce(1), f"{model_dir}/scorecard")
        probabilities = {
            suffix: model.probability("gap", factors, change)
            for suffix, change in price_changes.items()
        }
    probability_columns = alias_expressions(
        {f"probability{suffix}": expr for suffix, expr in probabilities.items()}
    )
    scores = write_table(
        dataset.select("job_number", "bound", "split", *probability_columns),
        f"{model_dir}/scores",
    )
    publish_summary(
        modelling.evaluate_classifier(scores, "bound"), f"{model_dir}/quality"
    )
    return scores


def score_price_change(
    spark: SparkSession, data_dir: str, output: str, price_change: float
) -> DataFrame:
    """Write each priced quote's bind probability before and after a price change such as -0.05.

    Uses the models that `train_conversion_model` saved in `output`, without refitting. Also writes
    the expected policy count and total premium.
    """
    model_dir = f"{output}/conversion_model"
    factors = conversion_factors()
    model = PriceElasticityModel.from_table(
        StoredTable(spark, f"{model_dir}/scorecard").read()
    )
    scored = _load_priced_quotes(spark, data_dir, output).select(
        "job_number",
        "premium",
        model.probability("gap", factors).alias("probability"),
        (F.col("premium") * (1 + price_change)).alias("new_premium"),
        model.probability("gap", factors, price_change).alias("new_probability"),
    )
    scores = write_table(scored, f"{model_dir}/price_change")
    expected_totals = {
        f"{prefix}{name}": f"sum({prefix}probability * {amount})"
        for prefix in ("", "new_")
        for name, amount in (("policies", "1"), ("premium", f"{prefix}premium"))
    }
    publish_summary(
        scores.agg(*alias_expressions(expected_totals)),
        f"{model_dir}/price_change_totals",
    )
    return scores


def fit_frequency_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    closing_month: str,
    factors: Sequence[str] = FREQUENCY_FACTORS,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Fit a claim frequency model to the year up to `closing_month` and write its rating table."""
    results = read_policy_results(spark, data_dir, closing_month, calendar)
    policies = read_policies(spark, data_dir, factors).join(results, "policy_number")
    return write_table(
        rating_table(policies, factors).coalesce(1), f"{output}/rating_table"
    )


def load_scorecard(spark: SparkSession, model_dir: str) -> Scorecard:
    """Load the latest scorecard from a model directory, such as `<output>/footprint_model`."""
    return Scorecard.from_table(StoredTable(spark, f"{model_dir}/scorecard").read())


def _load_priced_quotes(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Load quotes shown a `premium`, with risk features and `gap`, the log ratio to market price."""
    is_priced = "has_formulas AND total_premium_rpt > 0"
    risks = features.extract_quote_features(
        read_table(spark, data_dir, "submissions", where=is_priced),
        origin="'quote'",
        bound=holds(IS_BOUND),
        premium="double(total_premium_rpt)",
        **{name: name for name in ("job_number", "is_from_aggregator", "vh_sra_code")},
    )
    harmonized = features.harmonize_sources(
        risks, read_table(spark, data_dir, "feature_map")
    )
    market_price = "double(NULL)"
    if StoredTable(spark, f"{output}/price_model/scorecard").exists():
        market_price = F.exp(
            load_scorecard(spark, f"{output}/price_model").total(price_factors())
        )
    vehicles = read_table(spark, data_dir, "vehicles")
    enriched = lookup_join(harmonized, vehicles, {"vh_sra_code": "sra_identifiant"})
    return enriched.withColumn("gap", log_price_ratio("premium", market_price))


def _train(
    dataset: DataFrame,
    key: str,
    label: str,
    factors: Mapping[str, Expression],
    model_dir: str,
) -> DataFrame:
    examples = stage(dataset.select(key, label, "split", *alias_expressions(factors)))
    factor_columns = {name: name for name in factors}
    scorecard = modelling.fit_scorecard(
        examples.where("split = 'train'"), label, factor_columns
    )
    write_table(
        scorecard.to_table(dataset.sparkSession).coalesce(1), f"{model_dir}/scorecard"
    )

    scored = modelling.score_rows(examples, scorecard, factor_columns).drop(
        *factor_columns
    )
    scores = write_table(scored, f"{model_dir}/scores")
    publish_summary(
        modelling.evaluate_classifier(scores, label), f"{model_dir}/quality"
    )
    return scores
