"""Tests for PCA on high-dimensional encodings and for reusing persisted principal axes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from covermill.operators import features, pca
from covermill.plans.matching import jobs, queries
from covermill.sources.stored import StoredTable
from tests.support import (
    assert_same,
    data_folder,
    collect_sorted_rows,
    capture_shuffles,
    write_tables,
)


def standardized(pdf, fit_mask, numeric, categorical):
    """Encode and standardize all rows in pandas using the training rows' columns and statistics."""
    encoded = pd.get_dummies(
        pdf[[*numeric, *categorical]], columns=categorical, dtype=float
    )
    encoded = encoded.fillna(encoded[fit_mask].mean())
    nonconstant = encoded.loc[:, encoded[fit_mask].std() > 0]
    return (
        (nonconstant - nonconstant[fit_mask].mean()) / nonconstant[fit_mask].std()
    ).to_numpy()


def test_sparse_fit_matches_dense_fit(spark):
    risks_df = jobs.RiskSpace(spark, data_folder("sf0.01")).risks
    fit_args = (
        risks_df,
        features.NUMERIC_FEATURES[1:],
        [*features.CODED_FEATURES, "driver_age"],
        8,
    )
    dense = pca.fit_axes(*fit_args)
    sparse = pca.fit_axes(*fit_args, dense_columns=0, tolerance=1e-7)
    assert dense.encoding.width > 80
    assert sparse.variances == pytest.approx(dense.variances, abs=1e-9)
    assert sparse.loadings == pytest.approx(dense.loadings, abs=1e-4)


def test_wide_fit_avoids_full_covariance_matrix(spark, monkeypatch):
    sizes, eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg, "eigh", lambda matrix: sizes.append(len(matrix)) or eigh(matrix)
    )
    # Four categorical columns correlated only through 21 regions, giving 20 principal axes.
    code_exprs = [
        f"string(id % 21 + 21 * pmod(xxhash64({n}, id), 120)) AS c{n}" for n in range(4)
    ]
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id % 21 AS region", *code_exprs
    )
    axes = pca.fit_axes(df, [], df.columns[1:], tolerance=1e-3)
    assert axes.loadings.shape == (10_080, 20) and max(sizes) <= 120
    assert axes.variances == pytest.approx(4, abs=0.01)
    scored_pdf = pca.add_pca_scores(df, axes).select("region", "scores").toPandas()
    scores = np.stack(scored_pdf["scores"])
    assert np.cov(scores.T) == pytest.approx(np.diag(axes.variances), abs=1e-6)
    assert scores[scored_pdf["region"] == 0].std(axis=0).max() < 0.01


def test_fit_logs_non_convergence(spark, caplog):
    df = spark.range(500).selectExpr(
        "string(id % 40) AS a", "string(id % 37 + id % 5) AS b"
    )
    pca.fit_axes(df, [], ["a", "b"], 2, dense_columns=0, max_passes=1)
    assert "still off by" in caplog.text


@pytest.mark.parametrize(
    ("data", "base_month"), [("sample", "2023-02"), ("awkward", "2023-05")]
)
def test_later_months_are_scored_on_base_month_axes(spark, folders, data, base_month):
    join_keys = ["origin", "row_id"]
    categorical = list(features.CODED_FEATURES)
    scored_df = queries.stored_axes_scoring(spark, folders[data], base_month)
    pdf = (
        queries.harmonized_features(spark, folders[data])
        .join(scored_df, join_keys, "full")
        .toPandas()
    )
    fit_mask = pdf["row_month"].fillna("undated") <= base_month
    assert 0 < fit_mask.sum() < len(pdf) and (pdf["in_fit"] == fit_mask).all()
    encoded = standardized(pdf, fit_mask, features.NUMERIC_FEATURES, categorical)
    variances, axes = np.linalg.eigh(np.cov(encoded[fit_mask].T))
    expected = encoded @ axes[:, variances > 1e-9][:, ::-1][:, :20]
    actual = np.stack(pdf["scores"])
    assert (
        np.abs(actual - expected * np.sign((actual * expected).sum(axis=0))).max()
        < 1e-6
    )


def test_rescoring_rewrites_one_partition_and_scores_are_reused(
    spark, tmp_path, monkeypatch
):
    data_dir = data_folder("sf0.001")
    output = str(tmp_path)
    baseline = jobs.export_market_table(spark, data_dir, output).toArrow()
    enriched_df = jobs.enrich_quotes(spark, data_dir, output)
    jobs.fit_risk_axes(spark, data_dir, output, "2099-12")
    monkeypatch.delattr(jobs, "fit_axes")
    all_scores_df = jobs.score_risks(spark, data_dir, output)
    table_path = f"{output}/risk_scores"
    old_paths = set(StoredTable(spark, table_path).paths())
    assert_same(jobs.score_risks(spark, data_dir, output, "2023-03"), all_scores_df)
    assert [
        path[-7:] for path in set(StoredTable(spark, table_path).paths()) - old_paths
    ] == ["2023-03"]

    exported_df = jobs.export_market_table(spark, data_dir, output, stored=output)
    market_df = all_scores_df.where("origin = 'market'")
    assert collect_sorted_rows(
        exported_df, "custom_qr_id", "scores"
    ) == collect_sorted_rows(market_df, "row_id", "scores")
    assert exported_df.columns == baseline.column_names
    matched_df = jobs.enrich_quotes(spark, data_dir, output, stored=output, recall=0.95)
    assert_same(
        matched_df.select("job_number", "neighbours"),
        enriched_df["job_number", "neighbours"],
    )


def test_scores_are_null_when_fit_has_no_axes(spark, tmp_path):
    quotes = [
        {"submission_created_at": "2023-01-05", "vh_annual_km": 5},
        {"vh_annual_km": 9},
    ]
    scored_df = queries.stored_axes_scoring(
        spark, write_tables(tmp_path, submissions=quotes)
    )
    expected = [(1, "2023-01", True, None, None), (2, None, False, None, None)]
    assert_same(scored_df.drop("origin"), expected)


def test_wide_fit_shuffle_size_is_bounded_by_encoding_width(spark):
    expr_template = (
        "string(nullif(id % 3 + 3 * pmod(xxhash64({0}, id), 40), 0)) AS c{0}"
    )
    code_exprs = map(expr_template.format, range(3))
    df = spark.range(9000, numPartitions=2).selectExpr("id % 7 AS age", *code_exprs)
    fit_args = df, ["age"], df.columns[1:], 2
    with capture_shuffles(spark) as shuffles:
        sparse = pca.fit_axes(*fit_args, dense_columns=0, tolerance=1e-6)
    assert max(count for _, count in shuffles) <= 2 * 360
    assert sparse.variances == pytest.approx(
        pca.fit_axes(*fit_args).variances, abs=1e-9
    )
