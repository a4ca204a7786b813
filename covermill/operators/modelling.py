"""Train/test splits, and scorecards that predict a probability or price from categorical factors."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.errors import SchemaError
from covermill.functions.columns import (
    Expression,
    alias_expressions,
    as_column,
    complex_literal,
    quoted,
)
from covermill.functions.dates import LAUNCH_DATE, week_number
from covermill.functions.numbers import ratio, deterministic_uniform, total
from covermill.operators.reshape import create_literal_df
from covermill.workspace import materialize

TEST_SHARE = 0.2
SEED = 0

# A scorecard's levels are collected to the driver and embedded in every scoring query plan.
MAX_LEVELS = 100_000
# The factor name under which a scorecard stores the numeric feature's coefficient.
SLOPE = "(slope)"

_INTERCEPT = "(intercept)"
_MISSING = "(missing)"
_ROC_STEPS = 10_000


@dataclass(frozen=True)
class Scorecard:
    """A linear model of log-odds or log-price: an intercept plus points for each factor level."""

    intercept: float
    points: Mapping[str, Mapping[str, float]]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scorecard to a DataFrame with one row per factor and level."""
        rows = [
            (name, *entry)
            for name, levels in self.points.items()
            for entry in levels.items()
        ]
        schema = "factor string, level string, points double"
        return create_literal_df(
            spark, [(_INTERCEPT, "", self.intercept), *rows], schema
        )

    @staticmethod
    def from_table(table: DataFrame) -> Scorecard:
        """Load a scorecard from a DataFrame produced by `to_table`."""
        points: dict[str, dict[str, float]] = {}
        for factor, level, value in table.collect():
            points.setdefault(factor, {})[level] = value
        return Scorecard(points.pop(_INTERCEPT)[""], points)

    def total(self, factors: Mapping[str, Expression]) -> Column:
        """Return each row's total score for the fitted factors. Unseen levels contribute 0."""
        points = (
            _lookup_points(_factor_level(factors[name]), levels)
            for name, levels in self.points.items()
        )
        return F.aggregate(
            F.array(*points, F.lit(self.intercept)), F.lit(0.0), lambda acc, x: acc + x
        )


def split_rows(
    rows: DataFrame, key: str, test_size: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column ("train" or "test") that is stable per key across runs and tables."""
    if not 0 <= test_size <= 1:
        raise ValueError("The test share must lie between 0 and 1")
    is_test = deterministic_uniform(key, seed) < test_size
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def add_modelling_columns(
    rows: DataFrame,
    day: str,
    key: str,
    test_size: float = TEST_SHARE,
    seed: int = SEED,
    origin: date = LAUNCH_DATE,
) -> DataFrame:
    """Add the columns that modelling tools expect: `week_number` since launch and `split`."""
    with_week_df = rows.withColumn("week_number", week_number(day, origin))
    return split_rows(with_week_df, key, test_size, seed)


def fit_scorecard(
    rows: DataFrame,
    label: str,
    factors: Mapping[str, Expression],
    prior_rows: float = 6.0,
    number: Column | None = None,
) -> Scorecard:
    """Fit a logistic regression of a boolean label on categorical factors, with null as a level.

    Every level gets points, however rare it is. Rows with identical factors and label are first
    aggregated into one weighted row, so iterations get cheaper per row as the table grows. The
    ridge penalty is equivalent to `prior_rows` 50/50 pseudo-observations per level, so its effect
    diminishes on large tables. More than `MAX_LEVELS` levels raise `SchemaError`.

    `number` is an optional non-null numeric feature. Its coefficient is stored as factor `SLOPE`.
    """
    training_df = _aggregate_training_rows(
        rows, F.col(label).cast("double"), factors, number
    )
    row_count = training_df.agg(total("weight")).first()[0]
    if not row_count:
        return Scorecard(0.0, {})
    # One 50/50 pseudo-observation keeps the fit defined when all real rows have the same label.
    pseudo_rows = [
        ([], label_value, 0.5, 0.0)[: len(training_df.columns)]
        for label_value in (0, 1)
    ]
    prior_df = create_literal_df(
        rows.sparkSession, pseudo_rows, training_df.schema.toDDL()
    )
    penalty = prior_rows / (4 * row_count)
    regression = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False
    )
    return _fit_linear_model(training_df.union(prior_df), regression.setTol(1e-5))


def fit_price_scorecard(
    rows: DataFrame, price: str, factors: Mapping[str, Expression]
) -> Scorecard:
    """Fit a regression of log-price on factors. Prices must be positive and `rows` non-empty.

    Huber loss limits the influence of outliers, such as a price mistyped by a factor of 100.
    """
    training_df = _aggregate_training_rows(rows, F.log(price), factors)
    row_count, min_label, max_label = training_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return Scorecard(min_label, {})
    regression = LinearRegression(
        loss="huber", weightCol="weight", regParam=10 / row_count
    )
    return _fit_linear_model(
        training_df, regression.setStandardization(False).setTol(1e-4)
    )


def score_rows(
    rows: DataFrame, scorecard: Scorecard, factors: Mapping[str, Expression]
) -> DataFrame:
    """Add the `probability` predicted by a scorecard fitted on these factors."""
    return rows.withColumn("probability", 1 / (1 + F.exp(-scorecard.total(factors))))


def evaluate_classifier(scored_df: DataFrame, label: str) -> DataFrame:
    """Compute the row count, positive rate, mean probability and ROC AUC for each `split`."""
    bins_df = scored_df.groupBy(
        "split", F.floor(F.col("probability") * _ROC_STEPS).alias("step")
    ).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
        F.sum("probability").alias("chances"),
    )
    # The window runs over probability bins, not input rows. Tied pairs count as half in the AUC.
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("split").orderBy("step")
    )
    row_count = total("positives + negatives")
    pair_count = total("positives").cast("double") * total("negatives")
    return (
        bins_df.withColumn("beaten", cumulative_negatives - F.col("negatives") / 2)
        .groupBy("split")
        .agg(
            row_count.alias("row_count"),
            ratio(total("positives"), row_count).alias("label_share"),
            ratio(total("chances"), row_count).alias("mean_probability"),
            ratio(total("positives * beaten"), pair_count).alias("area_under_roc"),
        )
    )


def _aggregate_training_rows(
    rows: DataFrame,
    label: Column,
    factors: Mapping[str, Expression],
    number: Column | None = None,
) -> DataFrame:
    """Group by `levels` ("factor=level"), `label` and `number`, with the row count as `weight`."""
    numeric_features = {} if number is None else {"number": number}
    factor_struct = F.struct(*alias_expressions(factors)).alias("cell")
    counts_df = rows.groupBy(
        factor_struct, label.alias("label"), *alias_expressions(numeric_features)
    ).count()
    levels = (
        F.concat(F.lit(f"{name}="), _factor_level(f"cell.{quoted(name)}"))
        for name in factors
    )
    weight = F.col("count").cast("double").alias("weight")
    return materialize(
        counts_df.select(
            F.array(*levels).alias("levels"), "label", weight, *numeric_features
        )
    )


def _fit_linear_model(cells: DataFrame, regression: Estimator) -> Scorecard:
    """Fit a linear model on sparse one-hot encoded levels and the optional numeric feature."""
    levels_df = cells.select(F.explode("levels").alias("level")).distinct()
    vocabulary = [level for (level,) in levels_df.orderBy("level").take(MAX_LEVELS + 1)]
    if len(vocabulary) > MAX_LEVELS:
        raise SchemaError(f"The factors have over {MAX_LEVELS} levels; merge rare ones")
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "levels", "features")
    encoded_df = encoder.transform(cells).drop("levels")
    if "number" in cells.columns:
        assembler = VectorAssembler(
            inputCols=["indicators", "number"], outputCol="features"
        )
        encoded_df = assembler.transform(
            encoded_df.withColumnRenamed("features", "indicators")
        )
        vocabulary.append(SLOPE)
    model = regression.fit(
        materialize(encoded_df.select("label", "weight", "features"))
    )
    return Scorecard(
        model.intercept,
        _group_points_by_factor(vocabulary, model.coefficients.toArray().tolist()),
    )


def _group_points_by_factor(
    features: Iterable[str], coefficients: Iterable[float]
) -> dict[str, dict[str, float]]:
    points: dict[str, dict[str, float]] = {}
    for feature, coefficient in zip(features, coefficients, strict=True):
        factor, _, level = feature.partition("=")
        points.setdefault(factor, {})[level] = coefficient
    return points


def _lookup_points(level: Column, points: Mapping[str, float]) -> Column:
    """Look up a level's points, using small hash buckets because Spark scans maps linearly."""
    buckets: list[dict[str, float]] = [{} for _ in range(1 + len(points) // 16)]
    for name, value in points.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket = complex_literal(buckets, "array<map<string, double>>")[
        (F.crc32(level) % len(buckets)).cast("int")
    ]
    return F.coalesce(F.try_element_at(bucket, level), F.lit(0.0))


def _factor_level(factor: Expression) -> Column:
    return F.coalesce(as_column(factor).cast("string"), F.lit(_MISSING))
