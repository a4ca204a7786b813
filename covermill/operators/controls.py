"""Control totals for reconciling the input and output of a pipeline step."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row

from covermill.errors import ControlError
from covermill.functions.columns import Expression, alias_expressions
from covermill.operators.reshape import union_tables

logger = logging.getLogger(__name__)


def control_totals(
    stages: Mapping[str, DataFrame], measures: Mapping[str, Expression]
) -> DataFrame:
    """Compute the same aggregates over each named DataFrame, returning one row per `stage`."""
    aggregates = alias_expressions(measures)
    return union_tables(
        {name: df.agg(*aggregates) for name, df in stages.items()}, "stage"
    )


def require_unchanged(totals: DataFrame, measures: Iterable[str]) -> dict[str, Row]:
    """Log and return the `control_totals` rows; raise `ControlError` if a listed measure differs."""
    totals_by_stage = {row["stage"]: row for row in totals.collect()}
    for row in totals_by_stage.values():
        logger.info("Control totals: %s", row.asDict())
    for measure in measures:
        values = {name: row[measure] for name, row in totals_by_stage.items()}
        if len(set(values.values())) > 1:
            raise ControlError(f"{measure} changed between steps: {values}")
    return totals_by_stage


class ObservedControl:
    """A `require_unchanged` check on totals collected as observed metrics while the job runs.

    Build the job from the DataFrames that `watch` returns, and call `verify` after the write but
    before publishing.
    """

    def __init__(self, measures: Mapping[str, Expression]) -> None:
        self._measures = measures
        self._stages: dict[str, DataFrame] = {}
        self._observations: dict[str, Observation] = {}

    def watch(self, stage: str, rows: DataFrame) -> DataFrame:
        """Return `rows` with an observation that records totals for `stage` on the first action."""
        self._stages[stage], self._observations[stage] = rows, Observation()
        return rows.observe(
            self._observations[stage], *alias_expressions(self._measures)
        )

    def verify(self) -> dict[str, dict]:
        """Log and return each stage's totals; raise `ControlError` if they differ.

        Tasks recomputed after executor loss are observed twice, and a step that Spark optimises
        away as empty is not observed at all. Mismatched totals are therefore recomputed with a
        separate query, and only that query can fail the check.
        """
        totals = {
            stage: _observed(observation)
            for stage, observation in self._observations.items()
        }
        first, *others = totals.values()
        if first and all(other == first for other in others):
            logger.info("Control totals: %s", totals)
            return totals
        recomputed = require_unchanged(
            control_totals(self._stages, self._measures), self._measures
        )
        return {
            stage: {name: recomputed[stage][name] for name in self._measures}
            for stage in totals
        }


def _observed(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict if they are unavailable.

    PySpark fails to convert the empty row of an observation that was optimised away.
    """
    try:
        return observation.get
    except Py4JJavaError:
        return {}
