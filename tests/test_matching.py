"""Tests comparing quote-to-market matching with a pandas and NumPy reference implementation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from covermill.errors import SchemaError
from covermill.operators import pca
from covermill.operators.features import CODED_FEATURES, NUMERIC_FEATURES
from covermill.operators.reshape import create_literal_df
from covermill.plans.definitions import build_sql_definition
from covermill.plans.market.jobs import read_positioned_requests
from covermill.plans.matching import jobs, queries
from covermill.sources.stored import StoredTable
from tests.support import (
    assert_same,
    closest_pairs,
    data_folder,
    read_published_csv,
    run_sql,
    run_cases_concurrently,
    settings,
    capture_shuffles,
    write_tables,
)


@dataclass(frozen=True)
class ExpectedResults:
    data_dir: str
    scores: pd.DataFrame
    edges: pd.DataFrame

    def defined(self, name: str) -> pd.DataFrame:
        return run_sql(self.data_dir, build_sql_definition(name)).to_pandas()

    def indicators(self) -> pd.DataFrame:
        offer_counts = self.defined("market_request_summary")[
            ["custom_qr_id", "offer_count"]
        ]
        requests = self.defined("market_positioning").merge(offer_counts)
        requests["gap"] = requests.own_price - requests.benchmark_price
        requests["elr"] = requests.pure_premium / requests.price_ht.replace(0, np.nan)
        return (
            self.edges.merge(requests)
            .groupby("job_number")
            .agg(
                neighbours=("custom_qr_id", "size"),
                mean_offers=("offer_count", "mean"),
                top5_share=("own_top5", "mean"),
                mean_price=("own_price", "mean"),
                mean_pure_premium=("pure_premium", "mean"),
                mean_gap=("gap", "mean"),
                mean_elr=("elr", "mean"),
            )
        )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def expected(request, folders) -> ExpectedResults:
    data_dir = folders[request.param]
    risks = run_sql(data_dir, build_sql_definition("harmonized_features")).to_pandas()
    risks = risks.set_index(["origin", "row_id"]).sort_index()
    numeric = risks[list(NUMERIC_FEATURES)].astype(float)
    features = numeric.fillna(numeric.mean()).join(
        pd.get_dummies(risks[list(CODED_FEATURES)])
    )
    features = features.loc[:, features.nunique() > 1].astype(float)
    standardized = (features - features.mean()) / features.std()
    scores = standardized @ np.linalg.svd(standardized, full_matrices=False).Vh[:20].T

    quotes = scores.loc["quote"]
    requests = scores.loc["market"]
    neighbour_lists = closest_pairs(
        quotes.to_numpy(), requests.to_numpy(), requests.index.to_numpy(), 20
    )
    edges = [
        (job_number, rank, request_id, distance)
        for job_number, neighbours in zip(quotes.index, neighbour_lists, strict=True)
        for rank, (distance, request_id) in enumerate(neighbours, 1)
    ]
    edge_columns = ["job_number", "neighbour_rank", "custom_qr_id", "distance"]
    return ExpectedResults(data_dir, scores, pd.DataFrame(edges, columns=edge_columns))


@pytest.fixture(scope="module")
def result_of(spark, expected):
    """Return a function that fetches a query result as a pandas DataFrame indexed by given columns."""
    queries_under_test = [
        queries.shared_pca_scores,
        queries.market_neighbours,
        queries.approx_market_neighbours,
        queries.market_enriched_quotes,
        queries.weekly_market_funnel,
        queries.market_model_table,
    ]
    futures = run_cases_concurrently(
        lambda query: query(spark, expected.data_dir).toArrow(), zip(queries_under_test)
    )
    return (
        lambda query, *index_cols: futures[query,]
        .result()
        .to_pandas()
        .set_index([*index_cols])
        .sort_index()
    )


def assert_close(actual_df, expected_df, tolerance=1e-8):
    pd.testing.assert_frame_equal(
        actual_df,
        expected_df,
        check_dtype=False,
        check_index_type=False,
        rtol=1e-10,
        atol=tolerance,
    )


def assert_scores_close(actual_df, expected_df):
    """Assert that PCA scores match up to the sign of each component, which is arbitrary."""
    scores = np.stack(actual_df["scores"])
    assert actual_df.index.equals(expected_df.index)
    signs = np.sign((scores * expected_df.to_numpy()).sum(axis=0))
    np.testing.assert_allclose(scores * signs, expected_df, atol=1e-8)
    np.testing.assert_allclose(
        actual_df["score_norm"], np.linalg.norm(expected_df, axis=1)
    )


def test_pca_scores(result_of, expected):
    actual_df = result_of(queries.shared_pca_scores, "origin", "row_id")
    assert_scores_close(actual_df, expected.scores)


def test_exact_neighbours(result_of, expected):
    index_cols = ["job_number", "neighbour_rank"]
    actual_df = result_of(queries.market_neighbours, *index_cols)
    assert_close(actual_df, expected.edges.set_index(index_cols), tolerance=1.1e-6)


def test_approximate_neighbours(result_of, expected):
    index_cols = ["job_number", "neighbour_rank"]
    actual_df = result_of(queries.approx_market_neighbours, *index_cols)
    exact_df = expected.edges.set_index(index_cols)
    assert actual_df.index.equals(exact_df.index)
    max_distances = exact_df.groupby("job_number")["distance"].transform("max")
    assert (actual_df["distance"] <= max_distances + 1e-5).mean() > 0.95


def test_neighbour_search_on_pca_scores_across_many_cells(spark):
    risk_space = jobs.RiskSpace(spark, data_folder("sf0.01"), cell_size=60)
    request_ids, vectors = map(
        np.array, zip(*risk_space.request_scores().drop("score_norm").collect())
    )
    quote_rows = sorted(
        risk_space.scores()
        .where("origin = 'quote'")
        .select("row_id", "scores")
        .collect()
    )
    points = np.array([scores for _, scores in quote_rows])
    ground_truth = np.array(list(closest_pairs(points, vectors, request_ids, 20)))
    exact, approximate = (
        risk_space.similar_requests(slack=slack)
        .orderBy("job_number")
        .toArrow()
        .to_pydict()
        for slack in (0, 0.25)
    )
    assert np.array(exact["distances"]) == pytest.approx(
        ground_truth[..., 0], abs=1.1e-6
    )
    assert (exact["neighbour_ids"] == ground_truth[..., 1]).all()
    assert (approximate["distances"] <= ground_truth[:, -1:, 0] + 1e-5).mean() >= 0.9
    assert 0 < sum(approximate["other_cells"]) < 0.8 * sum(exact["other_cells"])


def test_publishes_all_codes_found_in_only_one_source(spark, tmp_path):
    codes = [f"cover {n}" for n in range(150)]
    data_dir = write_tables(
        tmp_path / "in",
        submissions=[{"package_name": code} for code in codes],
        feature_map=[
            {
                "feature": "cover",
                "origin": "quote",
                "raw_value": code,
                "shared_value": code,
            }
            for code in codes
        ],
        market_offers=[
            {"custom_qr_id": month, "requested_at": f"2023-0{month}-01"}
            for month in (2, 3)
        ],
    )
    enriched_df = jobs.enrich_quotes(spark, data_dir, str(tmp_path), month="2023-03")
    assert {
        row["code"] for row in read_published_csv(spark, tmp_path / "one_sided_codes")
    } == set(codes)
    assert_same(enriched_df.select("neighbours").distinct(), [(1,)])


def test_enriched_quotes(result_of, expected):
    actual_df = result_of(queries.market_enriched_quotes, "job_number")
    weeks = expected.defined("quote_facts").set_index("job_number")["week_number"]
    assert_close(actual_df.drop(columns="split"), expected.indicators().join(weeks))
    splits = expected.defined("footprint_model_table").set_index("job_number")["split"]
    assert (actual_df["split"][splits.index] == splits).all()


def test_weekly_funnel(result_of, expected):
    weeks_df = expected.defined("quote_facts")[["job_number", "week_number"]]
    quotes_df = expected.defined("prospect_weights").merge(weeks_df)
    mean_cols = ["mean_offers", "top5_share", "mean_price", "mean_gap"]
    by_week = quotes_df.join(expected.indicators(), "job_number").groupby(
        "week_number", dropna=False
    )
    expected_df = by_week.agg(
        quotes=("bound", "size"),
        policies=("bound", "sum"),
        submitted=("submitted_weight", "sum"),
        viewed=("viewed_weight", "sum"),
    )
    expected_df["conversion_rate"] = expected_df.policies / expected_df.viewed.replace(
        0, np.nan
    )
    actual_df = result_of(queries.weekly_market_funnel, "week_number")
    assert_close(actual_df, expected_df.join(by_week[mean_cols].mean()))


def test_model_table(result_of, expected):
    actual_df = result_of(queries.market_model_table, "custom_qr_id")
    assert_scores_close(actual_df, expected.scores.loc["market"])
    without_scores_df = actual_df.drop(columns=["scores", "score_norm"])
    positions_df = (
        expected.defined("market_positioning").set_index("custom_qr_id").sort_index()
    )
    assert_close(without_scores_df, positions_df[without_scores_df.columns])


def test_exported_table_has_one_column_per_component(spark, awkward_dir, tmp_path):
    jobs.export_market_table(spark, awkward_dir, str(tmp_path), axes=3)
    row = read_published_csv(spark, tmp_path / "market_model_table")[0]
    scores = [float(value) for name, value in row.items() if name.startswith("axis_")]
    assert len(scores) == 3
    assert np.linalg.norm(scores) == pytest.approx(float(row["score_norm"]))


def test_enrichment_preserves_quotes_when_market_is_empty(spark, tmp_path, caplog):
    mapping = {
        "feature": "cover",
        "origin": "quote",
        "raw_value": "RC",
        "shared_value": "basic",
    }
    data_dir = write_tables(
        tmp_path / "in", submissions=[{"package_name": "RC"}] * 2, feature_map=[mapping]
    )
    with caplog.at_level(logging.INFO, "covermill"):
        enriched_df = jobs.enrich_quotes(spark, data_dir, str(tmp_path))
    assert_same(enriched_df.select("neighbours", "mean_price"), [(0, None)] * 2)
    assert "'code': 'basic', 'quote_rows': 2, 'market_rows': 0" in caplog.text
    assert StoredTable(spark, str(tmp_path / "scored_market_requests")).read().isEmpty()


def test_pca_drops_constant_and_all_null_columns(spark):
    rows = [(1, 5, None, "a", "x"), (2, None, None, "a", None), (4, 5, None, "a", "x")]
    df = create_literal_df(
        spark, rows, "n int, same int, empty int, always string, some string"
    )
    model = pca.fit_axes(df, ["n", "same", "empty"], ["always", "some"])
    assert model.encoding.names() == ["n", "some=x"]
    assert model.variances.sum() == pytest.approx(2)
    repartitioned_model = pca.fit_axes(df.repartition(3), ["n"], ["some"])
    assert (repartitioned_model.raw_weights == model.raw_weights).all()


def test_pca_rejects_high_cardinality_categorical_column(spark):
    with pytest.raises(SchemaError, match="merge rare categories"):
        pca.fit_axes(spark.range(pca.MAX_COLUMNS + 1), [], ["id"])


def test_weekly_funnel_does_not_shuffle_per_neighbour_rows(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffles(spark) as shuffles:
        weeks = queries.weekly_market_funnel(spark, data_folder("sf0.01")).collect()
    assert max(row_count for _, row_count in shuffles) < 4 * sum(
        week["quotes"] for week in weeks
    )


def test_market_indicators_are_not_joined_back_to_the_quotes(spark, tmp_path):
    quotes = [{"vh_annual_km": 10 * n} for n in range(2000)]
    offers = [{"custom_qr_id": n, "km_annuel": 500 * n} for n in range(40)]
    data_dir = write_tables(tmp_path, submissions=quotes, market_offers=offers)
    risk_space = jobs.RiskSpace(spark, data_dir)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffles(spark) as shuffles:
        indicators = risk_space.market_indicators(
            read_positioned_requests(spark, data_dir)
        ).toArrow()
    assert_same(
        indicators.select(["neighbours", "mean_offers"]), [(20, 1.0)] * len(quotes)
    )
    assert sum(row_count for _, row_count in shuffles) < 4 * len(quotes)
