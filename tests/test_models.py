"""Tests for the conversion lag model, scorecards and the train/test split."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from covermill.errors import SchemaError
from covermill.operators import lag, modelling
from covermill.operators.elasticity import PriceElasticityModel
from covermill.operators.frequency import rating_table
from covermill.operators.market import RISK_ANSWERS
from covermill.operators.prospects import link_prospects
from covermill.operators.reshape import create_literal_df
from covermill.plans.definitions import build_sql_definition
from covermill.plans.market.jobs import read_positioned_requests
from covermill.plans.models import jobs, queries
from covermill.plans.models.factors import top5_factors
from tests.support import (
    assert_same,
    collect_as_dict,
    data_folder,
    read_published_csv,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)

DAY = date(2023, 6, 20)


def area_under_roc(scores, label):
    ranks = scores["probability"].rank()[scores[label]]
    positives = scores[label].sum()
    return (ranks.mean() - (positives + 1) / 2) / (len(scores) - positives)


@pytest.mark.parametrize("alpha", [1.0, 0.01])
def test_stored_lag_model_minimizes_penalized_loss(spark, awkward_dir, tmp_path, alpha):
    jobs.fit_lag_model(spark, awkward_dir, str(tmp_path), DAY, alpha)
    prospects = run_sql(awkward_dir, build_sql_definition("prospect_lags")).to_pandas()
    for outcome, flag in lag.OUTCOMES.items():
        model = jobs.load_lag_model(spark, str(tmp_path), outcome)
        rows = prospects[prospects[flag]]
        weights = np.array(
            [model.intercept, model.coef_not_yet_bought, model.coef_anonymous]
        )
        design = np.column_stack([np.ones(len(rows)), rows[list(lag.FEATURES)]])
        residuals = np.exp(design @ weights) - rows["lag_days"]
        gradient = design.T @ residuals / len(rows) + alpha * weights * [0, 1, 1]
        assert gradient == pytest.approx([0, 0, 0], abs=1e-9)


def test_stored_lag_model_scores_match_sql_definition(spark, awkward_dir, tmp_path):
    jobs.fit_lag_model(spark, awkward_dir, str(tmp_path), DAY)
    scores_df = jobs.score_pending_quotes(spark, awkward_dir, str(tmp_path), DAY)
    assert_same(
        scores_df, run_sql(awkward_dir, build_sql_definition("pending_conversion"))
    )


def test_only_open_dated_quotes_can_be_pending(spark):
    recent = {"submission_created_at": "2023-06-18"}
    records = [recent, {**recent, "period_status": "Bound"}, {}]
    records.append({"submission_created_at": "2023-01-01"})
    quotes_df = link_prospects(table(spark, "submissions", *records))
    scored_df = lag.pending_conversion(
        quotes_df, lag.LagModel("bound", 1, math.log(2), 0, 0), DAY
    )
    assert collect_as_dict(scored_df, "job_number", "probability") == {
        1: pytest.approx(1 - 5 * math.exp(-2)),
        **dict.fromkeys([2, 3, 4], 0),
    }

    zero_lag_model = lag.fit_conversion_lag(quotes_df)["bound"]
    assert zero_lag_model == lag.LagModel("bound", prospects=1)
    unscored_df = lag.pending_conversion(quotes_df, zero_lag_model, DAY)
    assert set(collect_sorted_rows(unscored_df, "expected_days", "probability")) == {
        (None, 0)
    }


@pytest.mark.parametrize("mean", [1e-12, 0.01, 3, 900])
def test_poisson_tail_is_non_increasing_and_sums_to_mean(mean):
    tail = lag.poisson_tail(mean)
    assert (np.diff(tail) <= 0).all()
    assert tail.sum() == pytest.approx(mean, abs=1e-7)


def test_split_depends_only_on_key_and_seed(spark):
    def get_holdout_rows(df, seed):
        return set(
            collect_sorted_rows(
                modelling.split_rows(df, "id", 0.3, seed).where("split = 'test'")
            )
        )

    keys_df = spark.range(20_000)
    holdout_rows = get_holdout_rows(keys_df, 1)
    assert len(holdout_rows) == pytest.approx(6000, abs=260)
    assert get_holdout_rows(keys_df.repartition(3), 1) == holdout_rows
    assert len(get_holdout_rows(keys_df, 2) & holdout_rows) == pytest.approx(
        1800, abs=160
    )


def test_scorecard_learns_positive_rate_per_level(spark):
    rates = {"a=b": 0.9, "": 0.5, None: 0.2}
    records = [
        (level, n < 4000 * rate) for level, rate in rates.items() for n in range(4000)
    ]
    train_df = create_literal_df(spark, records, "level string, won boolean")
    factors = {"kind": "level"}
    scorecard = modelling.fit_scorecard(train_df, "won", factors)
    assert modelling.Scorecard.from_table(scorecard.to_table(spark)) == scorecard

    test_df = create_literal_df(spark, zip([*rates, "never seen"]), "level string")
    probabilities = collect_as_dict(
        modelling.score_rows(test_df, scorecard, factors), "level", "probability"
    )
    assert 0.2 < probabilities.pop("never seen") < 0.9
    assert probabilities == pytest.approx(rates, abs=0.01)

    for condition, low, high in (("won", 0.99, 1), ("false", 0.5, 0.5)):
        scorecard = modelling.fit_scorecard(train_df.where(condition), "won", factors)
        assert (
            low
            <= modelling.score_rows(test_df, scorecard, factors).first()["probability"]
            <= high
        )


def test_scorecard_learns_rare_flag_alongside_high_cardinality_factor(spark):
    df = spark.range(300_000).selectExpr(
        "id % 5000 AS text", "id < 50 AS flag", "id < 50 OR id div 5000 % 4 = 0 AS won"
    )
    factors = {"text": "text", "flag": "flag"}
    scorecard = modelling.fit_scorecard(df, "won", factors)
    assert {name: len(levels) for name, levels in scorecard.points.items()} == {
        "text": 5000,
        "flag": 2,
    }
    probabilities_df = (
        modelling.score_rows(df, scorecard, factors).groupBy("flag").avg("probability")
    )
    assert dict(probabilities_df.collect()) == pytest.approx(
        {True: 0.95, False: 0.25}, abs=0.02
    )


def test_price_model_predicts_holdout_prices(spark, tmp_path):
    predictions_df = jobs.train_price_model(spark, data_folder("sf0.1"), str(tmp_path))
    scores = predictions_df.toArrow().to_pandas()
    assert scores["predicted_price"].between(50, 50_000).all()
    assert (scores["actual_price"].isna() == (scores["split"] == "unlabelled")).all()
    holdout = scores[scores["split"] == "test"]
    median_error = (
        (holdout["predicted_price"] / holdout["actual_price"] - 1).abs().median()
    )
    assert len(holdout) > 1000 and median_error < 0.2
    metrics = {
        row["split"]: row
        for row in read_published_csv(spark, tmp_path / "price_model/quality")
    }
    assert float(metrics["test"]["q50"]) == pytest.approx(median_error)


@pytest.mark.parametrize(("prices", "estimate"), [([0], None), ([500] * 9, 500.0)])
def test_price_model_handles_zero_or_constant_prices(spark, tmp_path, prices, estimate):
    offers = [
        {"custom_qr_id": n, "position_vue": 5, "prix": x} for n, x in enumerate(prices)
    ]
    data_dir = write_tables(tmp_path, submissions=[{}], market_offers=offers)
    predictions_df = queries.market_price_model(spark, data_dir).select(
        "predicted_price"
    )
    assert_same(predictions_df, [(estimate,)] * (len(prices) + 1))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_rating_table_minimizes_penalized_loss(spark, folders, data):
    def run_definition(name):
        return run_sql(folders[data], build_sql_definition(name)).to_pandas()

    policies = (
        run_definition("policy_results")
        .merge(run_definition("policies"))
        .merge(run_definition("risk_bands"))
    )
    policies = policies[policies["earned_exposure"] > 0].assign(base=None)
    rates = queries.claim_frequency_model(spark, folders[data]).collect()
    design = np.array(
        [[value == level for value in policies[factor]] for factor, level, *_ in rates]
    )
    assert (design.sum(axis=0) == 6).all()
    sums = design @ policies.assign(one=1)[
        ["one", "earned_exposure", "claim_count"]
    ].to_numpy(float)
    assert np.array([rate[2:5] for rate in rates]) == pytest.approx(sums)

    coefficients = np.log([rate.relativity for rate in rates])
    residuals = (
        policies["earned_exposure"] * np.exp(coefficients @ design)
        - policies["claim_count"]
    )
    penalized = np.array([rate.factor != "base" for rate in rates])
    assert design @ residuals + penalized * coefficients == pytest.approx(0, abs=1e-8)


def test_relativities_are_null_without_claims(spark):
    schema = "f string, earned_exposure double, claim_count long"
    rates_df = rating_table(
        create_literal_df(spark, [("a", 0.5, 0), ("b", 0, 3)], schema), ["f"]
    )
    assert_same(
        rates_df, [("base", None, 1, 0.5, 0, None), ("f", "a", 1, 0.5, 0, None)]
    )


def test_censored_prospects_are_at_risk_only_while_observed(spark, tmp_path):
    def make_quote(first_day, bind_day=None):
        bind_fields = (
            {"period_status": "Bound", "bind_date": f"2023-06-{bind_day}"}
            if bind_day
            else {}
        )
        return {"submission_created_at": f"2023-06-{first_day}", **bind_fields}

    quotes = [
        make_quote(10, 10),
        make_quote(19, 25),
        make_quote(10, 12),
        make_quote(15),
        make_quote(21),
    ]
    curve_df = queries.time_to_bind_curve(
        spark, write_tables(tmp_path, submissions=quotes)
    )
    assert_same(
        curve_df.drop("channel"),
        [
            (0, 4, 1, 0, 3 / 4),
            (1, 3, 0, 1, 3 / 4),
            (2, 2, 1, 0, 3 / 8),
            (5, 1, 0, 1, 3 / 8),
        ],
    )


@pytest.mark.parametrize(
    ("train", "name", "label", "least"),
    [
        (jobs.train_footprint_model, "footprint_model", "viewed", 0.74),
        (jobs.train_top5_model, "top5_model", "own_top5", 0.63),
    ],
)
def test_holdout_auc_and_calibration(spark, tmp_path, train, name, label, least):
    scores_df = train(spark, data_folder("sf0.1"), str(tmp_path))
    holdout = scores_df.where("split = 'test'").toArrow().to_pandas()
    auc = area_under_roc(holdout, label)
    assert auc > least
    assert holdout["probability"].mean() == pytest.approx(
        holdout[label].mean(), abs=0.02
    )
    metrics = {
        row["split"]: row
        for row in read_published_csv(spark, tmp_path / name / "quality")
    }
    assert float(metrics["test"]["area_under_roc"]) == pytest.approx(auc, abs=1e-3)


def test_footprint_model_scores_every_edge_case_quote(spark, awkward_dir):
    scores_df = queries.footprint_model(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    quote_facts = run_sql(awkward_dir, build_sql_definition("quote_facts"))
    assert_same(
        scores_df.select("job_number", "viewed"),
        quote_facts.select(["job_number", "viewed"]),
    )


def test_stored_scorecard_reproduces_scores(spark, awkward_dir, tmp_path):
    scores_df = jobs.train_top5_model(spark, awkward_dir, str(tmp_path)).drop("split")
    scorecard = jobs.load_scorecard(spark, str(tmp_path / "top5_model"))
    requests_df = read_positioned_requests(spark, awkward_dir, carry=RISK_ANSWERS)
    rescored_df = modelling.score_rows(requests_df, scorecard, top5_factors())
    assert_same(
        rescored_df.select(*scores_df.columns),
        scores_df.where("probability BETWEEN 0 AND 1"),
    )


def test_export_includes_risk_factors_and_excludes_pii(spark, awkward_dir, tmp_path):
    jobs.export_footprint_table(spark, awkward_dir, str(tmp_path), DAY, test_share=1.0)
    rows = read_published_csv(spark, tmp_path / "footprint_model_table")
    assert {row["split"] for row in rows} == {"test"}
    assert {"driver_age", "md_crm_coefficient", "vh_usage"} <= set(rows[0])
    assert not {"ph_email", "md_birthdate", "vh_license_plate"} & set(rows[0])


@pytest.mark.parametrize(("true_slope", "expected"), [(-1.5, -1.5), (1, 0)])
def test_elasticity_slope_is_recovered_and_capped_at_zero(spark, true_slope, expected):
    probability_expr = f"1 / (1 + exp(1 - channel - {true_slope} * gap))"
    df = spark.range(30_000).selectExpr(
        "id % 2 AS channel", "id % 101 / 101 - 0.5 AS gap", "id"
    )
    df = df.selectExpr(
        "*", f"pmod(xxhash64(id), 1000) < 1000 * {probability_expr} AS bound"
    )
    model = PriceElasticityModel.fit(df, "bound", "gap", {"channel": "channel"})
    assert model.slope == pytest.approx(expected, abs=0.12)
    assert PriceElasticityModel.from_table(model.to_table(spark)) == model


def test_conversion_model_generalizes_and_reproduces_scores_after_reload(
    spark, tmp_path
):
    job_args = spark, data_folder("sf0.01"), str(tmp_path)
    scores_df = jobs.train_conversion_model(*job_args)
    metrics = {
        row["split"]: row
        for row in read_published_csv(spark, tmp_path / "conversion_model/quality")
    }
    holdout_metrics = {
        name: float(value) for name, value in metrics["test"].items() if name != "split"
    }
    assert (
        holdout_metrics["row_count"] > 1000
        and holdout_metrics["area_under_roc"] >= 0.58
    )
    assert holdout_metrics["mean_probability"] == pytest.approx(
        holdout_metrics["label_share"], abs=0.05
    )
    lift_df = scores_df.where("split = 'test'").selectExpr(
        "avg(probability_cheaper) / avg(probability)"
    )
    assert 1.01 <= lift_df.first()[0] <= 1.5
    is_monotonic = "probability BETWEEN probability_dearer AND probability_cheaper"
    assert scores_df.where(is_monotonic).count() == scores_df.count()
    discounted_df = jobs.score_price_change(*job_args, -0.1).select(
        "job_number", "new_probability"
    )
    assert_same(
        discounted_df,
        collect_sorted_rows(scores_df, "job_number", "probability_cheaper"),
    )


def test_conversion_model_requires_training_rows_but_not_market_data(spark, tmp_path):
    quotes = [
        {"has_formulas": True, "total_premium_rpt": premium}
        for premium in (500, 0, None)
    ]
    job_args = spark, write_tables(tmp_path / "in", submissions=quotes), str(tmp_path)
    unscored_df = jobs.train_conversion_model(*job_args, test_share=1)
    assert_same(unscored_df, [(1, False, "test", None, None, None)])
    assert (
        0
        < jobs.train_conversion_model(*job_args, test_share=0).first()["probability"]
        < 0.5
    )


def test_rejects_factor_with_too_many_levels(spark, monkeypatch):
    monkeypatch.setattr(modelling, "MAX_LEVELS", 9)
    with pytest.raises(SchemaError, match="over 9 levels"):
        modelling.fit_scorecard(
            spark.range(10).selectExpr("id", "id < 5 AS y"), "y", {"id": "id"}
        )
