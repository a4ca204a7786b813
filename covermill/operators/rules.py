"""Underwriting rules that exclude drivers, vehicles and areas from being quoted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import Expression
from covermill.functions.conditions import add_flags, all_matches, any_of, first_match
from covermill.functions.numbers import ratio, total, totals
from covermill.operators.policies import extract_policies
from covermill.operators.portfolio import loss_ratio
from covermill.operators.quotes import filter_created_on
from covermill.operators.reshape import create_literal_df, union_tables
from covermill.operators.segments import PROFILES, SEGMENT_FLAGS
from covermill.workspace import materialize

# ISO 3166 codes of the members of the European Union.
EU_COUNTRIES = tuple(
    "AT BE BG CY CZ DE DK EE ES FI FR GR HR HU IE IT LT LU LV MT NL PL PT RO SE SI SK".split()
)

# The order in which the waterfall applies rules.
WATERFALL = (
    "malus",
    "too_young",
    "low_ratio",
    "group_class",
    "old_vehicle",
    "too_fast",
    "foreign_licence",
    "excluded_area",
    "rounds",
)


@dataclass(frozen=True)
class Rulebook:
    """Thresholds for the built-in underwriting rules, plus any custom rules.

    The defaults are assumptions: validate them against the carrier's underwriting guide, or against
    its responses with `audit_rules`.

    `driver`, `vehicle` and `area` map a rule name to the condition under which a quote violates
    it. A new name adds a rule, a built-in name overrides that rule, and "false" disables it.
    `order` lists the rules or families that a waterfall applies; see `steps`.
    """

    max_crm: float = 1.0
    min_age_young: int = 18
    min_age: int = 21
    licence_countries: Sequence[str] = EU_COUNTRIES
    max_claims: int = 2
    min_ratio_18_24: float = 8.5
    min_ratio_25_30: float = 7.5
    max_group_19_23: int = 32
    max_class_19_23: str = "K"
    max_group: int = 39
    max_class: str = "S"
    max_speed: int = 235
    max_vehicle_age: int = 30
    driver: Mapping[str, Expression] = field(default_factory=dict)
    vehicle: Mapping[str, Expression] = field(default_factory=dict)
    area: Mapping[str, Expression] = field(default_factory=dict)
    order: Sequence[str] = ()

    def reasons(self) -> dict[str, Column]:
        """Return the compound rules' sub-conditions, which the decline report lists separately."""
        age = F.col("driver_age")
        weight_ratio = F.col("weight_ratio")
        group = F.col("groupe")
        price_class = F.col("classe")
        area = F.col("md_code_departement")
        is_young, is_adult = age.between(19, 23), age > 23
        return {
            "ratio_18_24": age.between(18, 24) & (weight_ratio < self.min_ratio_18_24),
            "ratio_21_24": age.between(21, 24) & (weight_ratio < self.min_ratio_18_24),
            "ratio_25_30": age.between(25, 30) & (weight_ratio < self.min_ratio_25_30),
            "young_group": is_young & (group > self.max_group_19_23),
            "young_class": is_young & (price_class > self.max_class_19_23),
            "adult_group": is_adult & (group > self.max_group),
            "adult_class": is_adult & (price_class > self.max_class),
            "area_13": area == "13",
            "area_93": area == "93",
        }

    def families(self) -> dict[str, dict[str, Expression]]:
        """Return all rules grouped by family, keyed by the name of the family's summary flag."""
        min_age = first_match(
            [(SEGMENT_FLAGS["young"], self.min_age_young)], self.min_age
        )
        return {
            "excluded_driver": {
                "malus": F.col("md_crm_coefficient") > self.max_crm,
                "too_young": F.col("driver_age") < min_age,
                "foreign_licence": ~F.col("md_license_country").isin(
                    *self.licence_countries
                ),
                "rounds": "vh_usage = 'Tournee'",
                "was_terminated": "n_terminations > 0",
                "many_claims": F.col("n_claims") > self.max_claims,
                **self.driver,
            },
            "excluded_vehicle": {
                "low_ratio": "ratio_18_24 OR ratio_25_30",
                "group_class": "young_group OR young_class OR adult_group OR adult_class",
                "too_fast": F.col("vitesse_maxi") > self.max_speed,
                "old_vehicle": F.col("vehicle_age") > self.max_vehicle_age,
                **self.vehicle,
            },
            "excluded_area": {
                "area_13_93": "area_13 OR area_93",
                "area_monaco": "md_code_departement = '98'",
                **self.area,
            },
        }

    def flags(self) -> list[str]:
        """Return all rule names, with each family's rules followed by its summary flag."""
        return [
            name
            for family, rules in self.families().items()
            for name in (*rules, family)
        ]

    def steps(self) -> list[str]:
        """Return `order`, defaulting to `WATERFALL` followed by custom driver and vehicle rules."""
        steps = list(
            self.order or dict.fromkeys([*WATERFALL, *self.driver, *self.vehicle])
        )
        unknown = set(steps) - {*self.flags(), *self.reasons()}
        if unknown:
            raise ValueError(
                f"The order names unknown rules: {', '.join(sorted(unknown))}"
            )
        return steps


def underwriting_rules(base: DataFrame, rulebook: Rulebook = Rulebook()) -> DataFrame:
    """Add a non-null flag per reason, rule and rule family to the output of `quotation_base`."""
    families = rulebook.families()
    rules = {
        name: rule for family in families.values() for name, rule in family.items()
    }
    family_flags = {name: any_of(family) for name, family in families.items()}
    return add_flags(add_flags(base, rulebook.reasons()), rules).withColumns(
        family_flags
    )


def compute_rule_waterfall(
    flagged_df: DataFrame,
    days: Sequence[date],
    rules: Sequence[str] = WATERFALL,
    profiles: Sequence[str] = PROFILES,
) -> DataFrame:
    """Count the quotes remaining per profile and day as the rules are applied in order.

    A quote is removed by the first rule that it violates. Step 0, "all", removes nothing. Every
    profile, day and step has a row, even without quotes.
    """
    group_cols = ["policy_risk_profile", "quote_day"]
    accepted_step = len(rules) + 1
    step_number = first_match(
        ((rule, step) for step, rule in enumerate(rules, 1)), accepted_step
    )
    quote_steps = (
        filter_created_on(flagged_df, *days)
        .where(F.col("policy_risk_profile").isin(*profiles))
        .select(*group_cols, step_number, F.lit(1))
    )
    scaffold_df = create_literal_df(
        flagged_df.sparkSession,
        product(profiles, days, range(accepted_step), [0]),
        "policy_risk_profile string, quote_day date, step_number int, removed bigint",
    )
    window = Window.partitionBy(*group_cols)
    total_quotes = F.sum("removed").over(window)
    remaining = total_quotes - F.sum("removed").over(window.orderBy("step_number"))
    return (
        scaffold_df.union(quote_steps)
        .groupBy(*group_cols, "step_number")
        .agg(*totals(["removed"]))
        .select(
            *group_cols,
            "step_number",
            F.get(F.lit(["all", *rules]), "step_number").alias("rule_name"),
            "removed",
            remaining.alias("remaining"),
            ratio(remaining, total_quotes).alias("remaining_share"),
        )
        .where(F.col("step_number") < accepted_step)
    )


def backtest_rules(
    flagged_df: DataFrame, results: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Return the quotes, policies, premium and claim cost each rule would remove, per profile.

    `results` comes from `policy_results`. Each quote, and any policy it bound, is attributed to the
    first rule that it violates, or to a final "kept" step. Every profile has a row for each step.
    """
    labels = [*rules, "kept"]
    group_cols = ["policy_risk_profile", "step_number"]
    step_number = first_match(
        ((rule, step) for step, rule in enumerate(rules, 1)), len(labels)
    )
    quote_steps = flagged_df.withColumn("step_number", step_number)
    quote_counts = materialize(
        quote_steps.groupBy(*group_cols).agg(F.count("*").alias("quotes"))
    )
    all_steps = F.explode(F.sequence(F.lit(1), F.lit(len(labels)))).alias("step_number")
    tables = {
        "quotes": quote_counts,
        "policies": extract_policies(quote_steps, group_cols).join(
            results, "policy_number", "left"
        ),
        "steps": quote_counts.select("policy_risk_profile", all_steps),
    }
    # Window partitions are small: each profile has one row per step.
    window = Window.partitionBy("policy_risk_profile")
    following_window = window.orderBy("step_number").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        union_tables(tables, "part")
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(part = 'policies') AS policies"),
            *totals(["quotes", "earned_premium", "claim_cost"]),
        )
        .select(
            *group_cols,
            F.element_at(F.lit(labels), F.col("step_number")).alias("rule_name"),
            "quotes",
            F.coalesce(F.sum("quotes").over(following_window), F.lit(0)).alias(
                "remaining"
            ),
            "policies",
            "earned_premium",
            "claim_cost",
            loss_ratio().alias("loss_ratio"),
        )
    )


def audit_rules(base: DataFrame, rulebook: Rulebook = Rulebook()) -> DataFrame:
    """Measure how well each rule predicts declines among the quotes sent to the carrier.

    A rule that the carrier enforces has a `footprint` (share of quotes viewed) near 0, including on
    the `sole_quotes` that violate no other rule. The "none" row counts quotes with no violations;
    a low footprint there suggests that a rule is missing from the rulebook.
    """
    rules = {name: name for family in rulebook.families().values() for name in family}
    combinations = (
        underwriting_rules(base.where("called"), rulebook)
        .groupBy(*rules)
        .agg(F.count("*").alias("quotes"), F.count_if("viewed").alias("viewed"))
        .withColumn("broken", all_matches(rules))
    )
    is_sole_rule = F.array_size("broken") == 1
    return (
        combinations.withColumn("rule_name", F.explode_outer("broken"))
        .fillna("none", ["rule_name"])
        .groupBy("rule_name")
        .agg(
            *totals(["quotes", "viewed"]),
            ratio(total("viewed"), total("quotes")).alias("footprint"),
            total("quotes", is_sole_rule).alias("sole_quotes"),
            ratio(total("viewed", is_sole_rule), total("quotes", is_sole_rule)).alias(
                "sole_footprint"
            ),
        )
    )
