"""Prospect linkage and metrics. A prospect is one person and vehicle, across quotes and channels.

A pricing bot is a heavily skewed key with millions of quotes, so no operator here moves all of a
prospect's quotes into one partition. Operators take the output of `link_prospects`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import alias_expressions
from covermill.functions.conditions import holds
from covermill.functions.dates import week_number
from covermill.functions.numbers import share, totals
from covermill.operators.joins import add_group_aggregates, lookup_join
from covermill.operators.ordering import add_preceding_aggregates
from covermill.operators.quotes import CHANNEL, add_funnel_flags
from covermill.workspace import materialize

# These columns identify a prospect because even anonymous visitors provide them.
PROSPECT_KEY = ("md_birthdate", "vh_make", "vh_model", "md_postcode")

JOURNEY_FLAGS = ("not_yet_bought", "aggregator", "anonymous", "named", "bound")

# Maps each funnel stage to the condition under which a quote has reached it.
STAGES = {
    "submitted": "true",
    "called": "called",
    "viewed": "viewed",
    "lead": "named",
    "bound": "bound",
}

# Declared rating factors for which a lower value gives a lower premium.
_DECLARATIONS = {
    "crm_lowered": "md_crm_coefficient",
    "claims_dropped": "array_size(previous_claims)",
    "km_lowered": "vh_annual_km",
    "licence_backdated": "md_license_date",
}


def link_prospects(submissions: DataFrame, readable: bool = False) -> DataFrame:
    """Add the funnel flags and a `prospect_id` shared by quotes with the same `PROSPECT_KEY`.

    A quote with a null key column falls back to its job number, so unrelated prospects are never
    matched on nulls. The readable id, used in published tables, joins the four key columns with
    underscores. The default id also encodes the make and model lengths, so it stays unambiguous
    when either contains an underscore; with `readable`, it is kept as `person_id`.
    """

    def build_id(*parts: Column) -> Column:
        tokens = [
            token for part in parts for token in (F.lit("_"), part.cast("string"))
        ][1:]
        return F.coalesce(F.concat(*tokens), F.col("job_number").cast("string"))

    key_cols = [F.col(name) for name in PROSPECT_KEY]
    exact_id = build_id(
        *key_cols, F.octet_length("vh_make"), F.octet_length("vh_model")
    )
    ids = {"prospect_id": build_id(*key_cols), "person_id": exact_id}
    return add_funnel_flags(submissions).withColumns(
        ids if readable else {"prospect_id": exact_id}
    )


def summarize_prospects(quotes: DataFrame) -> DataFrame:
    """Return each prospect's quote count, date range and flags (true if set on any quote)."""
    return quotes.groupBy("prospect_id").agg(
        *(F.bool_or(flag).alias(flag) for flag in JOURNEY_FLAGS),
        F.count("*").alias("quotes"),
        F.min("quote_day").alias("first_day"),
        F.max("quote_day").alias("last_day"),
    )


def add_dedup_weights(quotes: DataFrame) -> DataFrame:
    """Weight quotes so that each prospect counts once at every stage that it reached.

    Adds `<stage>_weight` and `<stage>_quotes`, the prospect's quote count at that stage.
    """
    weights = {
        f"{stage}_weight": share(cond, f"{stage}_quotes")
        for stage, cond in STAGES.items()
    }
    return add_group_aggregates(quotes, ["prospect_id"], *_stage_counts()).withColumns(
        weights
    )


def compute_cell_weights(
    quotes: DataFrame,
    group_cols: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
    few_cells: bool = False,
) -> DataFrame:
    """Return `<stage>_quotes` and summed `add_dedup_weights` weights per prospect and report cell.

    `sum_cols` lists additional columns to sum. The quotes are scanned once. A bot may have as many
    cells as quotes, so prospect totals are joined back by default. Set `few_cells` when every
    prospect is known to have few cells, which makes a window safe and avoids the join.
    """
    cells = quotes.groupBy("prospect_id", *group_cols).agg(
        *_stage_counts(), *totals(sum_cols)
    )
    sums = {f"_all_{stage}": F.sum(f"{stage}_quotes") for stage in STAGES}
    if few_cells:
        # Put the hash first so that the sort compares integers instead of long strings.
        window = Window.partitionBy(F.xxhash64("prospect_id"), "prospect_id")
        totals_df = cells.withColumns(
            {name: agg.over(window) for name, agg in sums.items()}
        )
    else:
        totals_df = add_group_aggregates(
            materialize(cells), ["prospect_id"], *alias_expressions(sums)
        )
    weights = {
        f"{stage}_weight": share(f"{stage}_quotes", f"_all_{stage}") for stage in STAGES
    }
    return totals_df.withColumns(weights).drop(*sums)


def build_submission_watchlist(
    quotes: DataFrame, quote_threshold: int = 10
) -> DataFrame:
    """Return the prospect's quote count per bound `policy_id`, flagged if above the threshold."""
    buyers = summarize_prospects(quotes).where("bound").select("prospect_id", "quotes")
    return (
        lookup_join(
            quotes.where("bound AND policy_id IS NOT NULL"),
            buyers,
            ["prospect_id"],
            "inner",
        )
        .groupBy("policy_id")
        .agg(F.max("quotes").alias("counts"))
        .withColumn("flagged", F.col("counts") > quote_threshold)
    )


def detect_declaration_changes(quotes: DataFrame) -> DataFrame:
    """Return bound quotes that follow other quotes of their prospect, flagging lowered factors.

    Comparing with the highest earlier value is equivalent to comparing with every earlier quote,
    so a running maximum avoids a self-join. `premium_drop` is the decrease from the highest
    earlier premium.
    """
    tracked_exprs = {**_DECLARATIONS, "premium": "total_premium_rpt"}
    buyers = (
        quotes.where("bound")
        .groupBy("prospect_id")
        .agg(F.max("submission_created_at").alias("last_bound_at"))
    )
    # Explode each bound quote into an audit row and an evidence row for later quotes. Evidence rows
    # sort after audit rows with the same timestamp, so tied quotes are never compared.
    exploded_df = (
        lookup_join(quotes, buyers, ["prospect_id"], "inner")
        .where("submission_created_at <= last_bound_at")
        .select(
            "prospect_id",
            "submission_created_at",
            "job_number",
            "policy_number",
            F.expr("explode(if(bound, array(false, true), array(true))) AS evidence"),
            *alias_expressions(tracked_exprs),
        )
    )
    history_df = add_preceding_aggregates(
        exploded_df,
        ["prospect_id"],
        ["submission_created_at", "evidence", "job_number"],
        sums={"earlier_quotes": F.col("evidence").cast("bigint")},
        maxima={
            f"worst_{name}": F.when(F.col("evidence"), F.col(name))
            for name in tracked_exprs
        },
    )
    return history_df.where("NOT evidence AND earlier_quotes > 0").select(
        "job_number",
        "policy_number",
        "earlier_quotes",
        *(
            holds(F.col(f"worst_{name}") > F.col(name)).alias(name)
            for name in _DECLARATIONS
        ),
        F.expr("worst_premium - premium AS premium_drop"),
    )


def estimate_time_to_bind(quotes: DataFrame, as_of: date) -> DataFrame:
    """Return the Kaplan-Meier share of unbound prospects per channel and days since first quote.

    Prospects still unbound at `as_of` are right-censored: they are at risk only while observed.
    """
    cutoff = F.lit(as_of)
    bind_day = F.when(
        F.col("bound") & (F.col("bind_date") <= cutoff), F.col("bind_date")
    )
    prospects = (
        quotes.where(F.col("quote_day") <= cutoff)
        .groupBy("prospect_id")
        .agg(
            F.bool_or("aggregator").alias("is_from_aggregator"),
            F.min("quote_day").alias("first_day"),
            F.min(bind_day).alias("bind_day"),
        )
    )
    duration = F.greatest(
        F.datediff(F.coalesce("bind_day", cutoff), "first_day"), F.lit(0)
    )
    outcomes = prospects.groupBy(
        *alias_expressions({"channel": CHANNEL, "duration_days": duration})
    ).agg(
        F.count("bind_day").alias("bound"),
        F.count_if(F.isnull("bind_day")).alias("censored"),
    )
    # Window partitions are small: after aggregation, a channel has one row per day of duration.
    window = Window.partitionBy("channel")
    at_risk = F.expr("sum(bound + censored)").over(
        window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(F.expr("1 - bound / at_risk")).over(
        window.orderBy("duration_days")
    )
    return outcomes.select(
        "channel", "duration_days", at_risk.alias("at_risk"), "bound", "censored"
    ).withColumn("unbound_share", survival)


def estimate_prospects(quotes: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate distinct prospects per week and channel, with subtotals and a grand total.

    Channel "total" covers all channels and a null week covers all weeks. Only HyperLogLog sketches
    are shuffled, and totals merge them, so a prospect seen in two weeks counts once. The default
    sketch size has a standard error of 0.6%.
    """
    id_exprs = {
        "prospects": F.col("prospect_id"),
        "viewed_prospects": F.when(F.col("viewed"), F.col("prospect_id")),
    }
    sketches = {
        name: F.hll_sketch_agg(expr, sketch_bits) for name, expr in id_exprs.items()
    }
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in id_exprs
    }
    return (
        quotes.where("quote_day IS NOT NULL")
        .groupBy(week_number("quote_day").alias("week_number"), "channel")
        .agg(F.count("*").alias("quotes"), *alias_expressions(sketches))
        .cube("week_number", "channel")
        .agg(*totals(["quotes"]), *alias_expressions(estimates))
        .fillna("total", ["channel"])
    )


def _stage_counts() -> list[Column]:
    return [
        F.count_if(F.expr(cond)).alias(f"{stage}_quotes")
        for stage, cond in STAGES.items()
    ]
