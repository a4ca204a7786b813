"""Resolve the latest version of each invoice from a feed with duplicates and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Invoice versions are ordered by these columns, and the highest is current. Nulls sort lowest.
VERSION_ORDER = (
    "update_time",
    "premium_ht_paid_to_insurer",
    "policy_period_cancellation_date",
    "policy_number",
    "invoice_number",
)


def detect_invoice_changes(
    batch_df: DataFrame,
    current_df: DataFrame | None,
    order_cols: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the batch rows to upsert, each with the `previous` row it replaces.

    `previous` is a struct, null for a new invoice. Columns outside `order_cols` are tie-breakers,
    so the final state is independent of batching and arrival order, and replays are idempotent.
    """
    tiebreak_cols = [
        name
        for name in batch_df.columns
        if name != "invoice_id" and name not in order_cols
    ]
    version = F.struct(*order_cols, *tiebreak_cols)
    latest_df = batch_df.groupBy("invoice_id").agg(F.max(version).alias("version"))
    existing_df = batch_df.limit(0) if current_df is None else current_df
    # Semi-join on the batch's IDs first so a small batch can avoid shuffling the whole table.
    matched_df = existing_df.join(latest_df, "invoice_id", "left_semi")
    return (
        latest_df.join(
            matched_df.select("invoice_id", version.alias("previous")),
            "invoice_id",
            "left",
        )
        .where("previous IS NULL OR version > previous")
        .select("invoice_id", "version.*", "previous")
        .select(*batch_df.columns, "previous")
    )
