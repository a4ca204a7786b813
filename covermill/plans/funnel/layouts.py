"""Row and column layouts for the four funnel reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from covermill.functions.columns import Expression
from covermill.operators.funnel import FUNNEL_MEASURES, FlagGroup


@dataclass(frozen=True)
class FunnelLayout:
    """Output directory name, row groups and measures of a funnel report.

    `with_pending` fits the lag model and adds estimated pending conversions for recent quotes.
    """

    name: str
    groups: Sequence[FlagGroup]
    measures: Mapping[str, Expression]
    per_channel: bool = True
    with_pending: bool = False


_MEASURES_WITHOUT_LEADS = {
    name: measure for name, measure in FUNNEL_MEASURES.items() if name != "leads"
}

_EXCLUSIONS = ("excluded_area", "excluded_driver", "excluded_vehicle")
_SCORES = (
    "good_score",
    "bad_score",
    "unscored_under_21",
    "unscored_21_24",
    "unscored_from_25",
)
_RULES = (
    "malus",
    "area_13_93",
    "area_monaco",
    "too_young",
    "rounds",
    "low_ratio",
    "group_class",
    "too_fast",
    "old_vehicle",
    "was_terminated",
    "foreign_licence",
)

_PROFILES = FlagGroup(("young", "standard", "no_history", "aggravated"))
_YOUNG = FlagGroup((*_EXCLUSIONS, *_SCORES, "not_yet_bought"), within="young")
_STANDARD = FlagGroup((*_EXCLUSIONS, "crm_50", "not_yet_bought"), within="standard")

DAILY = FunnelLayout(
    "daily_funnel",
    (_PROFILES, FlagGroup((*_EXCLUSIONS, "aggravated")), _YOUNG, _STANDARD),
    FUNNEL_MEASURES,
    with_pending=True,
)

# In this layout, leads are all comparison site referrals plus organic prospects who viewed a price.
DETAILED = FunnelLayout(
    "detailed_funnel",
    (
        _PROFILES,
        FlagGroup((*_YOUNG.flags, "age_18_21"), within="young"),
        _STANDARD,
        FlagGroup(
            (*_EXCLUSIONS, "under_25", "from_25", "not_yet_bought"), within="no_history"
        ),
        FlagGroup(_RULES, within="young"),
        FlagGroup(
            tuple(rule for rule in _RULES if rule != "low_ratio"), within="standard"
        ),
        FlagGroup(_RULES, within="no_history"),
        FlagGroup(("aggravated", "alcohol", "malus", "non_payment")),
    ),
    {
        **FUNNEL_MEASURES,
        "leads": "if(channel = 'aggregator', lead_quotes, viewed_weight)",
    },
)

DECLINE_REASONS = FunnelLayout(
    "decline_reasons",
    (
        FlagGroup(
            (
                "malus",
                "aggravated",
                "ended_suspension",
                "ended_cancellation",
                "ended_claims",
                "ended_false",
            )
        ),
        FlagGroup(("area_13", "area_93", "area_monaco")),
        FlagGroup(
            (
                "young_group",
                "young_class",
                "adult_group",
                "adult_class",
                "ratio_18_24",
                "ratio_25_30",
            )
        ),
        FlagGroup(("short_history", "many_claims")),
    ),
    _MEASURES_WITHOUT_LEADS,
    per_channel=False,
    with_pending=True,
)

# In this layout, a prospect counts as submitted only if one of their quotes reached the carrier.
CALLED = FunnelLayout(
    "called_funnel",
    (
        FlagGroup(("not_yet_bought", "area_13", "area_93", "area_monaco")),
        FlagGroup(("standard", "aggregator", "long_history")),
        FlagGroup(
            (
                "no_history",
                "gap_under_7",
                "gap_under_30",
                "history_0_35",
                "short_history",
            )
        ),
        FlagGroup(("young", "ratio_21_24")),
        FlagGroup(("alcohol", "malus", "non_payment", "aggravated", "many_claims")),
    ),
    {**_MEASURES_WITHOUT_LEADS, "submitted": "called_weight"},
    per_channel=False,
)
