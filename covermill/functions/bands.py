"""Binning of numeric values into labelled bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column

from covermill.functions.columns import Expression, as_column
from covermill.functions.conditions import first_match

# Maps each band's inclusive lower bound to its label.
Bands = Mapping[float, str]


def band(number: Expression, bands: Bands) -> Column:
    """Return the label of the band containing `number`, or null if it is null or below all bands."""
    value = as_column(number)
    return first_match(
        (value >= edge, bands[edge]) for edge in sorted(bands, reverse=True)
    )
