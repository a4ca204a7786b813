"""Price elasticity: a quote's bind probability as a function of our price relative to the market."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import Expression
from covermill.functions.numbers import ratio
from covermill.operators.modelling import SLOPE, Scorecard, fit_scorecard

# A premium above four times the market price, or below a quarter of it, is probably a data entry
# error, so gaps are clipped to that range to limit their influence on the fit.
_MAX_PRICE_GAP = math.log(4)
# Gaps are rounded to this step before fitting, so that identical rows can be aggregated.
_GAP_STEP = 0.02


def log_price_ratio(premium: Expression, market_price: Expression) -> Column:
    """Return log(premium / market_price), or 0 if the ratio is null or not positive."""
    return F.coalesce(F.log(ratio(premium, market_price)), F.lit(0.0))


@dataclass(frozen=True)
class PriceElasticityModel:
    """Model of the log-odds of binding: scorecard points plus `slope` times `log_price_ratio`.

    The slope is never positive, so a higher price never increases the bind probability.
    """

    card: Scorecard
    slope: float

    @staticmethod
    def fit(
        df: DataFrame,
        label_column: str,
        gap_column: str,
        factors: Mapping[str, Expression],
    ) -> PriceElasticityModel:
        """Fit a logistic regression. If the slope is positive, refit with it fixed at 0."""
        clipped_gap = F.greatest(
            F.least(gap_column, F.lit(_MAX_PRICE_GAP)), F.lit(-_MAX_PRICE_GAP)
        )
        rounded_gap = F.round(clipped_gap / _GAP_STEP) * _GAP_STEP
        model = PriceElasticityModel._of(
            fit_scorecard(df, label_column, factors, number=rounded_gap)
        )
        if model.slope > 0:
            return PriceElasticityModel(fit_scorecard(df, label_column, factors), 0.0)
        return model

    def probability(
        self,
        gap_column: str,
        factors: Mapping[str, Expression],
        price_change: float = 0.0,
    ) -> Column:
        """Return the bind probability after a relative `price_change`, all else being equal."""
        if price_change <= -1:
            raise ValueError("The changed premium must stay positive")
        log_odds = self.card.total(factors) + self.slope * (
            F.col(gap_column) + math.log1p(price_change)
        )
        return 1 / (1 + F.exp(-log_odds))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a scorecard table with an extra row for the slope."""
        points = {**self.card.points, SLOPE: {"": self.slope}}
        return Scorecard(self.card.intercept, points).to_table(spark)

    @staticmethod
    def from_table(table: DataFrame) -> PriceElasticityModel:
        """Load a model from the output of `to_table`."""
        return PriceElasticityModel._of(Scorecard.from_table(table))

    @staticmethod
    def _of(scorecard: Scorecard) -> PriceElasticityModel:
        points = dict(scorecard.points)
        slope = points.pop(SLOPE, {"": 0.0})[""]
        return PriceElasticityModel(Scorecard(scorecard.intercept, points), slope)
