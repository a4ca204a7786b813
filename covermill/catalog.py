"""Registries of the jobs and queries that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from covermill.plans.upkeep import compact_table

# Maps each business area to the entry points in its `jobs` module.
AREAS = {
    "plans.accounting": (
        "close_accounts",
        "close_portfolio",
        "restate_closed_months",
        "build_ledger",
        "refresh_ledger",
        "merge_invoices",
    ),
    "plans.claims": ("review_claims", "prepare_investigations"),
    "plans.documents": ("load_signatures", "load_policy_documents", "check_documents"),
    "plans.quotes": (
        "snapshot_submissions",
        "compare_copies",
        "build_quotation_base",
        "build_reporting_base",
        "extract_submissions",
        "load_vehicle_catalog",
        "build_watchlist",
        "identify_people",
        "find_missing_rules",
    ),
    "plans.funnel": (
        "daily_funnel",
        "detailed_funnel",
        "decline_reasons",
        "called_funnel",
        "report_from_copy",
        "backtest_rulebook",
        "backfill_funnel",
        "compare_footprint",
        "compare_mix",
        "production_report",
        "conversion_by_factor",
    ),
    "plans.market": (
        "load_market_offers",
        "load_priced_quotes",
        "position_market",
        "review_market_months",
        "compare_with_benchmark",
        "summarize_price_gap",
    ),
    "plans.matching": (
        "list_categories",
        "fit_risk_axes",
        "score_risks",
        "fit_detailed_axes",
        "enrich_quotes",
        "export_market_table",
    ),
    "plans.models": (
        "fit_lag_model",
        "score_pending_quotes",
        "export_footprint_table",
        "train_footprint_model",
        "train_top5_model",
        "train_price_model",
        "train_conversion_model",
        "score_price_change",
        "fit_frequency_model",
    ),
    "plans.pricing": (
        "load_pricing_requests",
        "price_table",
        "price_batches",
        "reprice_batch",
        "reprice_market",
        "audit_pricing_run",
    ),
    "streaming": (
        "track_footprint",
        "alert_on_requotes",
        "screen_claims",
        "track_written_premium",
        "match_signatures",
    ),
}


def get_job_registry() -> dict[str, Callable[..., object]]:
    """Return the publishing jobs by name. Each takes the session first and an `output` directory."""
    return {
        name: getattr(import_module(f"covermill.{area}.jobs"), name)
        for area, job_names in AREAS.items()
        for name in job_names
    } | {"compact_table": compact_table}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's `queries` module. All take `(spark, data_dir)`."""
    modules = [import_module(f"covermill.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
