"""Estimate how competitive each of our quotes was.

Our own quotes have no competitor prices. Requests on the comparison site do, so each quote is
enriched with the market metrics of its nearest neighbours: the requests with the most similar risk.

A quote's packed feature vector (`profile`) is much smaller than its PCA scores, so the profile is
shuffled and tasks compute the scores on demand. The exact search carries the quote dates and the
request metrics through, so its output needs no further join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.numbers import ratio
from covermill.functions.vectors import as_matrix
from covermill.operators import features
from covermill.operators.hashed_neighbours import RECALL, find_approximate_neighbours
from covermill.operators.joins import sort_merge_lookup_join
from covermill.operators.market import REQUEST_KEY
from covermill.operators.modelling import add_modelling_columns
from covermill.operators.neighbours import (
    CELL_SIZE,
    UnpackFn,
    find_nearest_neighbours,
    aggregate_neighbours,
)
from covermill.operators.pca import PrincipalAxes, fit_axes, add_pca_scores
from covermill.operators.periods import Calendar
from covermill.operators.positioning import POSITION_FLAGS
from covermill.plans.market.jobs import read_positioned_requests, read_offers
from covermill.plans.reporting import publish_summary
from covermill.sources.stored import StoredTable, write_report_set, write_table
from covermill.sources.tables import read_table
from covermill.workspace import stage

DEFAULT_NUM_AXES = 20
DEFAULT_NUM_NEIGHBOURS = 20

# Categorical columns with thousands of distinct values, available only for our own quotes.
HIGH_CARDINALITY_COLUMNS = (
    "vh_sra_code",
    "vh_make",
    "vh_model",
    "md_postcode",
    "md_code_departement",
)


class RiskSpace:
    """Quotes and market requests from an input directory, in a PCA space fitted to both.

    If `month` (`yyyy-MM`) is set, requests are filtered to that month.

    The staged risks compress so well that Spark's file-based size estimate could trigger a
    broadcast of millions of rows. Joins on anything derived from them therefore use a merge hint.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        axes: int = DEFAULT_NUM_AXES,
        month: str | None = None,
        cell_size: int = CELL_SIZE,
    ) -> None:
        self.cell_size = cell_size
        self.risks = stage(harmonized_risks(spark, data_dir, month))
        self.axes = fit_axes(
            self.risks, features.NUMERIC_FEATURES, features.CODED_FEATURES, axes
        )

    def scores(self) -> DataFrame:
        """Return `scores` and `score_norm` for each `origin` and `row_id`."""
        return self._scored(self.risks).select(
            "origin", "row_id", "scores", "score_norm"
        )

    def request_scores(self) -> DataFrame:
        """Return `scores` and `score_norm` for each market request."""
        requests = self._scored(self.risks.where("origin = 'market'"))
        return requests.select(
            F.col("row_id").alias(REQUEST_KEY), "scores", "score_norm"
        )

    def quotes(self) -> DataFrame:
        """Return each `job_number` with its `quote_day` and its feature vector, `profile`."""
        return self.risks.where("origin = 'quote'").select(
            F.col("row_id").alias("job_number"),
            "quote_day",
            self._profile().alias("profile"),
        )

    def similar_requests(
        self, neighbours: int = DEFAULT_NUM_NEIGHBOURS, slack: float = 0.0
    ) -> DataFrame:
        """Return each quote with its nearest requests, using `find_nearest_neighbours`."""
        return (
            self._search(neighbours, slack)
            .drop("cell")
            .withColumnRenamed("id", "job_number")
        )

    def hashed_requests(
        self, neighbours: int = DEFAULT_NUM_NEIGHBOURS, recall: float = RECALL
    ) -> DataFrame:
        """Return each `job_number` with its nearest requests, using `find_approximate_neighbours`.

        Searching every quote is cheaper than deduplicating profiles and joining the results back.
        """
        queries = self.quotes().selectExpr("job_number AS id", "profile AS vector")
        neighbour_lists = find_approximate_neighbours(
            queries, self._candidates(), neighbours, recall, unpack=self._unpack()
        )
        return neighbour_lists.withColumnRenamed("id", "job_number")

    def market_indicators(
        self,
        positioned_requests: DataFrame,
        neighbours: int = DEFAULT_NUM_NEIGHBOURS,
        slack: float = 0.0,
        recall: float | None = None,
    ) -> DataFrame:
        """Return each quote with market metrics averaged over its nearest requests.

        If `recall` is set, neighbours are found by approximate, hash-based search.
        """
        request_metrics = positioned_requests.select(
            F.col(REQUEST_KEY).alias("id"),
            "offer_count",
            "own_top5",
            F.col("own_price").cast("double").alias("own_price"),
            "pure_premium",
            F.expr("own_price - benchmark_price AS gap"),
            ratio("pure_premium", "price_ht").alias("elr"),
        )
        agg_exprs = (
            F.avg("offer_count").alias("mean_offers"),
            F.avg(F.col("own_top5").cast("int")).alias("top5_share"),
            F.avg("own_price").alias("mean_price"),
            F.avg("pure_premium").alias("mean_pure_premium"),
            ratio(F.sum("gap"), F.count("gap")).alias("mean_gap"),
            F.avg("elr").alias("mean_elr"),
        )
        if recall is not None:
            return self._hashed_averages(request_metrics, agg_exprs, neighbours, recall)
        neighbour_lists = self._search(neighbours, slack, request_metrics)
        averages = aggregate_neighbours(
            neighbour_lists, None, *agg_exprs, carry=["quote_day"]
        )
        return averages.withColumnRenamed("id", "job_number")

    def _scored(self, risks: DataFrame) -> DataFrame:
        return add_pca_scores(risks, self.axes)

    def _profile(self) -> Column:
        return self.axes.encoding.packed()

    def _unpack(self) -> UnpackFn:
        return self.axes.scores_of_packed

    def _candidates(self) -> DataFrame:
        requests = self.risks.where("origin = 'market'")
        return requests.select(
            F.col("row_id").alias("id"), self._profile().alias("vector")
        )

    def _search(
        self, neighbours: int, slack: float, details: DataFrame | None = None
    ) -> DataFrame:
        queries = self.quotes().withColumnsRenamed(
            {"job_number": "id", "profile": "vector"}
        )
        search_args = neighbours, slack, self.cell_size, self._unpack()
        return find_nearest_neighbours(
            queries, self._candidates(), *search_args, ["quote_day"], details
        )

    def _hashed_averages(
        self,
        request_metrics: DataFrame,
        agg_exprs: Sequence[Column],
        neighbours: int,
        recall: float,
    ) -> DataFrame:
        """Average once per distinct profile, as the aggregation shuffles one row per neighbour."""
        profiles = stage(
            self.quotes().groupBy("profile").agg(F.min("job_number").alias("id"))
        )
        search_inputs = (
            profiles.withColumnRenamed("profile", "vector"),
            self._candidates(),
        )
        neighbour_lists = find_approximate_neighbours(
            *search_inputs, neighbours, recall, unpack=self._unpack()
        )
        keyed_quotes = sort_merge_lookup_join(
            self.quotes(), profiles, ["profile"]
        ).drop("profile")
        return sort_merge_lookup_join(
            keyed_quotes,
            aggregate_neighbours(neighbour_lists, request_metrics, *agg_exprs),
            ["id"],
        ).drop("id")


class StoredRiskSpace(RiskSpace):
    """A risk space loaded from the output of `score_risks`, using the stored axes and scores."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        month: str | None = None,
        cell_size: int = CELL_SIZE,
    ) -> None:
        self.cell_size = cell_size
        self.axes = load_axes(spark, folder)
        risks = _score_table(spark, folder).read()
        if month is not None:
            risks = risks.where(
                (F.col("origin") == "quote") | (F.col("row_month") == month)
            )
        self.risks = risks.withColumn("scores", F.coalesce("scores", F.array()))

    def _scored(self, risks: DataFrame) -> DataFrame:
        return risks

    def _profile(self) -> Column:
        return F.col("scores")

    def _unpack(self) -> UnpackFn:
        return as_matrix


def fit_risk_axes(
    spark: SparkSession,
    data_dir: str,
    output: str,
    base_month: str,
    axes: int = DEFAULT_NUM_AXES,
) -> DataFrame:
    """Fit principal axes to quotes and requests up to `base_month` (`yyyy-MM`) and write them.

    The table holds the mean, standard deviation and loadings of each encoded column. Zero-variance
    axes are dropped. Scores from an earlier fit are unchanged until their months are rescored.
    """
    in_fit = F.col("row_month") <= Calendar(base_month, base_month).last
    train_df = stage(harmonized_risks(spark, data_dir).where(in_fit))
    pca_model = fit_axes(
        train_df, features.NUMERIC_FEATURES, features.CODED_FEATURES, axes
    )
    table = (
        pca_model.with_variance()
        .to_table(spark)
        .withColumn("base_month", F.lit(base_month))
    )
    return write_table(table.coalesce(1), f"{output}/risk_axes")


def load_axes(spark: SparkSession, output: str) -> PrincipalAxes:
    """Load the latest principal axes written by `fit_risk_axes`."""
    return PrincipalAxes.from_table(StoredTable(spark, f"{output}/risk_axes").read())


def score_risks(
    spark: SparkSession, data_dir: str, output: str, month: str | None = None
) -> DataFrame:
    """Write the scores of quotes and requests on the stored axes, for one month or all months.

    The axes are not refitted, so scores are comparable across months. If `month` is set, only that
    partition is overwritten. Scores are null if there are no axes. Returns all stored months.
    """
    axes = load_axes(spark, output)
    table = _score_table(spark, output)
    risks = harmonized_risks(spark, data_dir)
    scored = add_pca_scores(
        risks if month is None else risks.where(F.col("row_month") == month), axes
    )
    has_axes = F.array_size("scores") > 0
    score_columns = {
        name: F.when(has_axes, F.col(name)) for name in ("scores", "score_norm")
    }
    months = table.partitions() if month is None else [month]
    return table.replace_partitions(scored.withColumns(score_columns), months).read()


def fit_detailed_axes(
    spark: SparkSession,
    data_dir: str,
    output: str,
    codes: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    axes: int = DEFAULT_NUM_AXES,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Fit PCA to our quotes, including vehicle and location codes, and write the axes and scores.

    This reduces thousands of one-hot columns to a few components for an external modelling tool.
    """
    quotes = harmonized_risks(spark, data_dir).where("origin = 'quote'")
    details = read_table(spark, data_dir, "submissions", ["job_number", *codes])
    detailed_quotes = stage(
        details.join(quotes.withColumnRenamed("row_id", "job_number"), "job_number")
    )
    categorical_columns = [*features.CODED_FEATURES, *codes]
    pca_model = fit_axes(
        detailed_quotes,
        features.NUMERIC_FEATURES,
        categorical_columns,
        axes,
        tolerance=tolerance,
    )
    write_table(pca_model.to_table(spark), f"{output}/detailed_axes")
    scores = add_pca_scores(detailed_quotes, pca_model).select(
        "job_number", "scores", "score_norm"
    )
    return write_table(scores, f"{output}/detailed_scores")


def harmonized_risks(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return quotes and market requests in one feature schema; `month` filters requests only."""
    feature_map = read_table(spark, data_dir, "feature_map")
    return features.harmonize_sources(
        _read_combined_sources(spark, data_dir, month), feature_map
    )


def list_categories(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write one report per feature of quote and request categories, to help fix the feature map."""
    feature_map = read_table(spark, data_dir, "feature_map")
    categories = features.compare_categories(
        _read_combined_sources(spark, data_dir), feature_map
    )
    return write_report_set(categories, f"{output}/category_comparison", ["feature"])


def enrich_quotes(
    spark: SparkSession,
    data_dir: str,
    output: str,
    axes: int = DEFAULT_NUM_AXES,
    neighbours: int = DEFAULT_NUM_NEIGHBOURS,
    slack: float = 0.0,
    month: str | None = None,
    stored: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Write each quote with its market indicators, week and split, along with the scored requests.

    If `month` (`yyyy-MM`) is set, quotes are matched only to that month's requests and prices.
    `stored` is an output directory of `score_risks` whose scores are reused instead of refitting.
    If `recall` is set, neighbours are found by the faster approximate, hash-based search.
    """
    positioned_requests = read_positioned_requests(spark, data_dir, month=month)
    risk_space = _get_risk_space(spark, data_dir, axes, month, stored)
    publish_summary(
        features.one_sided_codes(risk_space.risks), f"{output}/one_sided_codes"
    )
    scored = positioned_requests.join(
        risk_space.request_scores().hint("merge"), REQUEST_KEY, "left"
    )
    requests = write_table(scored, f"{output}/scored_market_requests")
    indicators = risk_space.market_indicators(requests, neighbours, slack, recall)
    enriched = add_modelling_columns(indicators, "quote_day", "job_number").drop(
        "quote_day"
    )
    return write_table(enriched, f"{output}/market_enriched_quotes")


def export_market_table(
    spark: SparkSession,
    data_dir: str,
    output: str,
    axes: int = DEFAULT_NUM_AXES,
    month: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Export positioned requests as CSV with one column per axis, for an external modelling tool.

    `stored` is an output directory of `score_risks` whose scores are reused instead of refitting.
    """
    positioned_requests = read_positioned_requests(spark, data_dir, month=month).select(
        REQUEST_KEY, "cover", "segment", "own_price", "benchmark_price", *POSITION_FLAGS
    )
    risk_space = _get_risk_space(spark, data_dir, axes, month, stored)
    scored = write_table(risk_space.request_scores(), f"{output}/market_scores")
    axis_columns = {
        f"axis_{i + 1}": F.get("scores", i)
        for i in range(len(risk_space.axes.variances))
    }
    flattened = (
        positioned_requests.join(scored, REQUEST_KEY, "left")
        .withColumns(axis_columns)
        .drop("scores")
    )
    table = write_report_set(flattened, f"{output}/market_model_table")
    scores = F.array(*axis_columns).cast("array<double>")
    return table.select(
        *positioned_requests.columns, scores.alias("scores"), "score_norm"
    )


def _get_risk_space(
    spark: SparkSession, data_dir: str, axes: int, month: str | None, stored: str | None
) -> RiskSpace:
    if stored is not None:
        return StoredRiskSpace(spark, stored, month)
    return RiskSpace(spark, data_dir, axes, month)


def _score_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/risk_scores", partition_by=["row_month"])


def _read_combined_sources(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    return features.union_sources(
        read_table(spark, data_dir, "submissions"), read_offers(spark, data_dir, month)
    )
