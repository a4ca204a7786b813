"""Publishing and logging of job summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from covermill.sources.stored import StoredTable

logger = logging.getLogger("covermill")

_PREVIEW_ROWS = 20


def publish_summary(summary: DataFrame, path: str) -> None:
    """Write the full summary table as CSV and log its first rows."""
    table = StoredTable(summary.sparkSession, path, csv=True).replace(summary)
    if logger.isEnabledFor(logging.INFO):
        logger.info("Published %s, which begins:", path)
        for row in table.read().take(_PREVIEW_ROWS):
            logger.info("  %s", row.asDict())
