"""Incremental updates per micro-batch. `state_df` is the prior state, or None for the first batch.

Each batch is first aggregated to one row per key and looks up only those keys, so the rows of a
hot key are never collected together and unaffected state is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.conditions import holds
from covermill.functions.dates import month_label
from covermill.functions.numbers import ratio, total, totals
from covermill.operators.ledger import PREMIUM
from covermill.operators.ordering import top_n_per_key
from covermill.operators.policies import IS_BOUND
from covermill.operators.prospects import PROSPECT_KEY
from covermill.operators.quotes import CHANNEL, FUNNEL_FLAGS, QUOTE_DAY


def daily_footprint(quotes: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Update quote, price view and contract counts per day and channel, without deduplicating."""
    batch_counts = quotes.where("submission_created_at IS NOT NULL").selectExpr(
        f"{QUOTE_DAY} AS quote_day",
        f"{CHANNEL} AS channel",
        "1L AS quotes",
        f"bigint({FUNNEL_FLAGS['viewed']}) AS viewed",
        f"bigint({FUNNEL_FLAGS['contract']}) AS contracts",
    )
    return (
        (
            batch_counts
            if state_df is None
            else batch_counts.union(state_df.select(batch_counts.columns))
        )
        .groupBy("quote_day", "channel")
        .agg(*totals(["quotes", "viewed", "contracts"]))
        .withColumn("footprint", ratio("viewed", "quotes"))
        .withColumn("conversion_rate", ratio("contracts", "viewed"))
    )


def update_quote_stats(
    quotes: DataFrame, state_df: DataFrame | None, max_timestamps: int
) -> DataFrame:
    """Return cumulative quote statistics for each prospect in the batch.

    Tracks the quote count, the latest timestamp, whether any quote was bound and the earliest
    timestamps. Only the first `max_timestamps` are retained, which limits state size per prospect.
    """
    key_cols = list(PROSPECT_KEY)
    timestamp_col = "submission_created_at"
    counts = quotes.groupBy(*key_cols).agg(
        F.count("*").alias("quotes"),
        F.max(timestamp_col).alias("last_at"),
        F.bool_or(holds(IS_BOUND)).alias("bound"),
    )
    earliest_quotes = top_n_per_key(
        quotes, key_cols, timestamp_col, max_timestamps
    ).groupBy(*key_cols)
    batch_stats = counts.join(
        earliest_quotes.agg(
            F.sort_array(F.collect_list(timestamp_col)).alias("earliest")
        ),
        key_cols,
    )
    if state_df is None:
        return batch_stats
    earliest = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest"))), 1, max_timestamps
    )
    return (
        batch_stats.unionByName(state_df.join(counts, key_cols, "left_semi"))
        .groupBy(*key_cols)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max("last_at").alias("last_at"),
            F.bool_or("bound").alias("bound"),
            earliest.alias("earliest"),
        )
    )


def requote_alerts(quote_stats: DataFrame, quote_threshold: int) -> DataFrame:
    """Return an alert for each `update_quote_stats` row with more than `quote_threshold` quotes.

    `alert_at` is the timestamp of the first quote that exceeded the threshold.
    """
    return quote_stats.where(F.col("quotes") > quote_threshold).select(
        *PROSPECT_KEY,
        "quotes",
        F.get("earliest", 0).alias("first_at"),
        F.get("earliest", quote_threshold).alias("alert_at"),
        "last_at",
        "bound",
    )


def written_premium(changes: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Apply the output of `detect_invoice_changes` to the totals per binding month.

    A correction retracts the previous version from its month and adds the new version to its own.
    """

    def to_deltas(versions: DataFrame, sign: int) -> DataFrame:
        return versions.select(
            month_label("policy_period_bound_date").alias("accounting_period"),
            F.lit(sign).alias("invoice_count"),
            (F.col(PREMIUM) * sign).alias("written_premium"),
        )

    previous_versions = changes.where("previous IS NOT NULL").select("previous.*")
    deltas = to_deltas(changes, 1).union(to_deltas(previous_versions, -1))
    return (
        (deltas if state_df is None else deltas.union(state_df))
        .groupBy("accounting_period")
        .agg(
            total("invoice_count").alias("invoice_count"),
            total("written_premium").cast("decimal(28, 2)").alias("written_premium"),
        )
        .where("invoice_count > 0")
    )


def find_new_signers(signatures: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Return `ph_email` and `first_sent_at` for signers who are new or now have an earlier time."""
    batch_signers = signatures.groupBy("ph_email").agg(
        F.min("sent_at").alias("first_sent_at")
    )
    if state_df is None:
        return batch_signers
    affected_state = state_df.join(batch_signers, "ph_email", "left_semi")
    known_signers = affected_state.selectExpr(
        "ph_email", "true AS known", "first_sent_at AS known_at"
    )
    return (
        batch_signers.join(known_signers, "ph_email", "left")
        .where(
            "known IS NULL OR least(first_sent_at, known_at) IS DISTINCT FROM known_at"
        )
        .select(*batch_signers.columns)
    )
