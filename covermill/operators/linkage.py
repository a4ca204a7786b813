"""Probabilistic record linkage of quotes, tolerating a typo in birth date, make, model or postcode.

1. Quotes that match on all four columns are deduplicated into one prospect, which also reduces a
   bot's repeated quotes to a single row.
2. Prospects are blocked on three of the four columns. Such a block can be huge, so it is split by
   the single-character deletion variants of the fourth. Only prospects one typo apart still share
   a blocking key, and a value has at most its length times the alphabet size such variants. Pairs
   outnumber prospects as keys get denser, so they are compared within their partition and never
   shuffled.
3. Each pair's remaining fields are compared. Match weights are fitted to the unlabelled pairs by
   expectation maximisation (EM), using the model of Fellegi and Sunter, "A Theory for Record
   Linkage" (1969).
4. Probable matches are clustered into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.columns import complex_literal
from covermill.functions.conditions import all_not_null
from covermill.functions.numbers import ratio
from covermill.operators.components import connected_components
from covermill.operators.joins import lookup_join, sort_merge_lookup_join
from covermill.operators.prospects import PROSPECT_KEY
from covermill.operators.reshape import create_literal_df
from covermill.workspace import run_concurrently, stage

# Fields that are stable across a person's quotes and rarely agree between different people. Contact
# fields are used only on named quotes, as anonymous visitors share placeholder values.
COMPARISON_FIELDS = (
    "md_license_date",
    "vh_circulation_date",
    "vh_purchase_date",
    "vh_sra_code",
)
CONTACT_FIELDS = ("vh_license_plate", "ph_last_name", "ph_email", "ph_phone")

# Outcomes of comparing two values of a field. A null is no evidence for or against a match.
COMPARISON_LEVELS = ("equal", "one edit apart", "different")

# Priors for matches and non-matches, as pseudo-counts of pairs per comparison level.
_PRIOR_OF_MATCHES = np.array([8.5, 0.5, 1.0])
_PRIOR_OF_STRANGERS = np.array([0.1, 0.4, 9.5])

# Key column indices. A typo in one half leaves the other equal, so two shuffles cover all four.
_KEY_HALVES = ((0, 1), (2, 3))
# The skew threshold (roughly the most prospects sharing a key half that a task pairs at once), and
# the sample size needed to detect a block that large.
_CROWD, _CROWD_SAMPLE = 10_000, 100
_PAIRS_PER_BATCH = 10_000
# A blocking key stores a hash in this many low bits, and the mistyped column's index above them.
_HASH_BITS = 61


@dataclass(frozen=True)
class MatchWeights:
    """Fitted match weights: prior log-odds per mistyped column, and weights per field and level."""

    slips: Mapping[str, float]
    facts: Mapping[str, Sequence[float]]

    def log_odds(self) -> Column:
        """Return the match log-odds for a row of `generate_candidate_pairs`."""
        total = complex_literal(list(self.slips.values()), "array<double>")[
            F.col("slip")
        ]
        for name, weights in self.facts.items():
            total += F.coalesce(
                complex_literal(list(weights), "array<double>")[F.col(name)], F.lit(0.0)
            )
        return total

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as one row per column and level, for inspecting the fit."""
        rows = [(name, "mistyped", weight) for name, weight in self.slips.items()]
        for name, weights in self.facts.items():
            rows += [
                (name, *entry) for entry in zip(COMPARISON_LEVELS, weights, strict=True)
            ]
        return create_literal_df(
            spark, rows, "column_name string, level string, log_odds double"
        )


def link_people(
    submissions: DataFrame,
    min_probability: float = 0.9,
    fields: Sequence[str] = COMPARISON_FIELDS,
    contact_fields: Sequence[str] = CONTACT_FIELDS,
    num_random_pairs: int = 100_000,
) -> tuple[DataFrame, MatchWeights]:
    """Return each job_number with its `person_id` and `person_quotes`, and the fitted weights.

    The `person_id` is the person's lowest job number. Two prospects are linked if their keys are
    one typo apart and their other fields give a match probability of at least `min_probability`.
    Quotes with an incomplete key stay unlinked. The u-probabilities (chance agreement rates) are
    estimated from about `num_random_pairs` random pairs; all other steps use every quote.
    """
    if not 0 < min_probability < 1:
        raise ValueError("The probability must lie between 0 and 1")
    all_fields = [*fields, *contact_fields]
    key = list(PROSPECT_KEY)
    prospects = stage(_aggregate_prospects(submissions, fields, contact_fields))
    prospect_count = prospects.count()
    pairs, u_probabilities = run_concurrently(
        submissions.sparkSession,
        lambda: stage(generate_candidate_pairs(prospects, all_fields)),
        lambda: _estimate_u_probabilities(
            prospects, prospect_count, all_fields, num_random_pairs
        ),
    )
    weights = fit_match_weights(pairs, all_fields, u_probabilities)
    is_match = weights.log_odds() >= float(
        np.log(min_probability / (1 - min_probability))
    )
    components = connected_components(
        pairs.where(is_match).select("node", "other"), prospect_count
    )

    members = stage(
        sort_merge_lookup_join(
            prospects.select("node", "quotes"), components, ["node"], "inner"
        )
    )
    member_totals = members.groupBy(F.col("root").alias("node")).agg(
        F.sum("quotes").alias("gained")
    )
    cluster_totals = stage(
        sort_merge_lookup_join(prospects, member_totals, ["node"], "inner").selectExpr(
            "node AS root", "quotes + gained AS person_quotes"
        )
    )
    clusters = sort_merge_lookup_join(
        members.drop("quotes"), cluster_totals, ["root"]
    ).unionByName(cluster_totals.withColumn("node", F.col("root")))
    people = sort_merge_lookup_join(prospects, clusters, ["node"]).selectExpr(
        *key,
        "coalesce(root, node) AS person_id",
        "coalesce(person_quotes, quotes) AS total",
    )
    quotes = submissions.select("job_number", *key)
    linked = sort_merge_lookup_join(quotes, people.where("total > 1"), key).selectExpr(
        "job_number",
        "coalesce(person_id, job_number) AS person_id",
        "coalesce(total, 1) AS person_quotes",
    )
    return linked, weights


def generate_candidate_pairs(prospects: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return prospect pairs (`node`, `other`) one typo apart, with each field's comparison level.

    `slip` is the index in `PROSPECT_KEY` of the only column that differs: by a missing, substituted
    or moved character, by case and surrounding spaces, or by one day in the birth date.
    """
    key_exprs = [f"lower(trim(string({name})))" for name in PROSPECT_KEY]
    keys_by_half = (
        F.concat(*(_blocking_keys(key_exprs, typo_index) for typo_index in half))
        for half in _KEY_HALVES
    )
    blocking_keys = F.when(F.col("half") == 0, next(keys_by_half)).otherwise(
        next(keys_by_half)
    )
    block_hashes = (
        F.xxhash64(*(F.expr(key_exprs[i]) for i in half))
        for half in reversed(_KEY_HALVES)
    )
    # Reduce shuffle size: use scalar columns instead of arrays, and omit a max that equals the min.
    field_columns = {}
    for i, field in enumerate(fields):
        field_columns[f"low_{i}"] = F.col(field)[0]
        field_columns[f"high_{i}"] = F.nullif(F.col(field)[1], F.col(field)[0])
    members = prospects.withColumns(field_columns).select(
        "node",
        *PROSPECT_KEY,
        *field_columns,
        F.posexplode(F.array(*block_hashes)).alias("half", "group"),
    )
    partitioned = (
        _salt_skewed_blocks(members, blocking_keys)
        .repartition("group", "part")
        .sortWithinPartitions("group", "part")
        .select(
            *("node", "half", "group", "part", "parts"),
            F.xxhash64(*map(F.expr, key_exprs)).alias("whole"),
            blocking_keys.alias("variants"),
            F.struct(*field_columns).alias("declared"),
        )
    )
    fields_schema = partitioned.schema["declared"].dataType.simpleString()
    pairs = partitioned.mapInArrow(
        _generate_pairs_from_batches,
        f"node long, other long, slip int, ours {fields_schema}, theirs {fields_schema}",
    )
    for side in ("ours", "theirs"):
        min_max_arrays = (
            F.array(f"{side}.low_{i}", f"{side}.high_{i}") for i in range(len(fields))
        )
        pairs = pairs.withColumn(
            side, F.struct(*(next(min_max_arrays).alias(field) for field in fields))
        )
    return pairs.select("node", "other", "slip", *map(_comparison_level, fields))


def fit_match_weights(
    pairs: DataFrame,
    fields: Sequence[str],
    u_probabilities: np.ndarray,
    steps: int = 200,
) -> MatchWeights:
    """Fit the m-probabilities and the match rate per `slip` by EM, with `u_probabilities` fixed.

    Spark counts the pairs per comparison pattern. There are at most 4 ** len(fields) patterns per
    `slip`, regardless of the number of pairs, and the EM iterations need only those counts.
    """
    count_rows = (
        pairs.groupBy("slip", *fields).count().fillna(len(COMPARISON_LEVELS)).collect()
    )
    patterns = np.array(sorted(count_rows), np.int64).reshape(
        len(count_rows), len(fields) + 2
    )
    typo_indices = patterns[:, 0]
    pattern_counts = patterns[:, -1]
    one_hot_levels = patterns[:, 1:-1, None] == np.arange(len(COMPARISON_LEVELS))
    pairs_per_column = np.bincount(typo_indices, pattern_counts, len(PROSPECT_KEY))
    expected_matches = np.zeros(len(pattern_counts))
    prior_log_odds = np.zeros(len(PROSPECT_KEY))
    for _ in range(steps):
        m_counts = (
            np.einsum("p,pfl->fl", expected_matches, one_hot_levels) + _PRIOR_OF_MATCHES
        )
        weights = np.log(
            m_counts / m_counts.sum(axis=1, keepdims=True) / u_probabilities
        )
        log_odds = prior_log_odds[typo_indices] + np.einsum(
            "pfl,fl->p", one_hot_levels, weights
        )
        expected_matches = pattern_counts * np.exp(-np.logaddexp(0, -log_odds))
        matches_per_column = np.bincount(
            typo_indices, expected_matches, len(PROSPECT_KEY)
        )
        prior_log_odds = np.log(
            (matches_per_column + 1) / (pairs_per_column - matches_per_column + 1)
        )
    return MatchWeights(
        dict(zip(PROSPECT_KEY, prior_log_odds.tolist(), strict=True)),
        dict(zip(fields, weights.tolist(), strict=True)),
    )


def linkage_quality(people: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the precision and recall of `link_people`, with the quote count for each metric.

    `answers` is the ground truth: each job_number with its `true_person` and the `partner` quote it
    should be linked to, if any. Precision is the share of quotes assigned to another quote for
    which both have the same `true_person`.
    """
    labelled = people.join(answers, "job_number")
    labelled = labelled.where("person_id != job_number OR partner IS NOT NULL")
    root_labels = answers.selectExpr("job_number", "true_person AS leaders_person")
    partners = people.selectExpr("job_number", "person_id AS partners_person")
    labelled = lookup_join(labelled, root_labels, {"person_id": "job_number"})
    labelled = lookup_join(labelled, partners, {"partner": "job_number"})
    predicted_links = "count_if(person_id != job_number)"
    expected_links = "count(partner)"
    true_positives = (
        "count_if(person_id != job_number AND true_person = leaders_person)"
    )
    return labelled.agg(
        F.expr(predicted_links).alias("linked_quotes"),
        ratio(true_positives, predicted_links).alias("precision"),
        F.expr(expected_links).alias("sought_quotes"),
        ratio("count_if(person_id = partners_person)", expected_links).alias("recall"),
    )


def _aggregate_prospects(
    submissions: DataFrame, fields: Sequence[str], contact_fields: Sequence[str]
) -> DataFrame:
    """Group quotes by complete key, with the lowest job number as `node` and each field's min/max.

    Keeping two values lets a person who changed an answer once match on either.
    """
    is_named = ~F.lower("ph_first_name").contains("anonymous")
    normalized = {
        name: F.expr(f"nullif(lower(trim(string({name}))), '')") for name in fields
    }
    for name in contact_fields:
        normalized[name] = F.when(
            is_named, F.expr(f"nullif(lower(trim(string({name}))), '')")
        )
    min_max_arrays = (
        F.array(F.min(value), F.max(value)).alias(name)
        for name, value in normalized.items()
    )
    return (
        submissions.where(all_not_null(PROSPECT_KEY))
        .groupBy(*PROSPECT_KEY)
        .agg(
            F.min("job_number").alias("node"),
            F.count("*").alias("quotes"),
            *min_max_arrays,
        )
    )


def _blocking_keys(texts: Sequence[str], slip: int) -> Column:
    """Build hashed blocking keys. Prospects at most one typo apart in column `slip` share a key."""
    fuzzy_expr = texts[slip]
    exact_exprs = ", ".join([*texts[:slip], *texts[slip + 1 :]])
    next_day = (
        "array(string(md_birthdate + 1))" if "md_birthdate" in fuzzy_expr else "array()"
    )
    return F.expr(f"""
        transform(array(({fuzzy_expr} AS text, xxhash64({exact_exprs}) AS block)), own -> transform(
            array_distinct(concat({next_day}, transform(
                sequence(1, length(own.text) + 1), at -> overlay(own.text, '', at, 1)))),
            spelling -> {slip << _HASH_BITS}L
                + shiftrightunsigned(xxhash64(own.block, spelling), {64 - _HASH_BITS})))[0]
    """)


def _salt_skewed_blocks(members: DataFrame, blocking_keys: Column) -> DataFrame:
    """Add a salt `part` out of `parts`, replicating rows of skewed blocks to each key's salt.

    Skew is detected by sampling. Salting only balances load: any salt count gives the same pairs.
    """
    stride = max(1, _CROWD // _CROWD_SAMPLE)
    skewed_blocks = (
        members.where(F.xxhash64("node") % stride == 0)
        .groupBy("group")
        .agg(
            F.count("*").alias("drawn"),
            F.sum(F.array_size(blocking_keys)).alias("posts"),
        )
        .where(F.col("drawn") * stride > _CROWD)
        .select("group", F.ceil(F.col("posts") * stride / _CROWD).alias("parts"))
    )
    salts = F.array_distinct(
        F.transform(blocking_keys, lambda key: key % F.col("parts"))
    )
    return (
        lookup_join(members, stage(skewed_blocks), ["group"])
        .withColumn("part", F.explode_outer(F.when(F.isnotnull("parts"), salts)))
        .fillna({"part": 0, "parts": 1})
    )


def _generate_pairs_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield pairs from sorted batches, buffering the last salted block as it may span batches."""
    buffered = []
    for batch in filter(len, batches):
        records = pa.concat_batches([*buffered, batch])
        block = records["group"].to_numpy()
        salt = records["part"].to_numpy()
        last_block_start = int(((block == block[-1]) & (salt == salt[-1])).argmax())
        yield from _generate_pairs_within_blocks(records.slice(0, last_block_start))
        buffered = [records.slice(last_block_start)]
    for records in buffered:
        yield from _generate_pairs_within_blocks(records)


def _generate_pairs_within_blocks(records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each pair that shares a blocking key once, under the salt of its lowest shared key."""
    node, half, salt, num_salts, full_key_hash = (
        records[name].to_numpy() for name in ("node", "half", "part", "parts", "whole")
    )
    blocking_keys = records["variants"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(records)), records["variants"].value_lengths().to_numpy()
    )
    # Rows arrive ordered by salt, and a stable sort preserves that order within each blocking key.
    order = blocking_keys.argsort(kind="stable")
    blocking_keys = blocking_keys[order]
    row_indices = row_indices[order]
    is_run_start = np.append(
        True, (np.diff(blocking_keys) != 0) | (np.diff(salt[row_indices]) != 0)
    )[: len(row_indices)]
    positions = np.arange(len(row_indices))
    run_offsets = positions - np.maximum.accumulate(positions * is_run_start)
    second = np.repeat(positions, run_offsets)
    first = (
        second + np.arange(len(second)) - np.repeat(run_offsets.cumsum(), run_offsets)
    )

    pair_rows = np.stack([row_indices[first], row_indices[second]])
    left, right = np.where(
        node[pair_rows[0]] < node[pair_rows[1]], pair_rows, pair_rows[::-1]
    )
    _, unique_indices = np.unique(left * len(records) + right, return_index=True)
    left = left[unique_indices]
    right = right[unique_indices]
    min_shared_key = blocking_keys[first[unique_indices]]
    # Keys that differ only by case or spaces are paired in both halves, so keep only the first.
    is_first_occurrence = (half[left] == 0) | (
        full_key_hash[left] != full_key_hash[right]
    )
    matches_salt = min_shared_key % num_salts[left] == salt[left]
    output_indices = np.flatnonzero(
        is_first_occurrence & matches_salt & (node[left] < node[right])
    )
    for start in range(0, len(output_indices), _PAIRS_PER_BATCH):
        batch_indices = output_indices[start : start + _PAIRS_PER_BATCH]
        yield pa.record_batch(
            {
                "node": node[left[batch_indices]],
                "other": node[right[batch_indices]],
                "slip": (min_shared_key[batch_indices] >> _HASH_BITS).astype(np.int32),
                "ours": records["declared"].take(left[batch_indices]),
                "theirs": records["declared"].take(right[batch_indices]),
            }
        )


def _comparison_level(fact: str) -> Column:
    """Return the `COMPARISON_LEVELS` index of a pair's closest values; null if a side has none."""
    pairs = [
        (f"ours.{fact}[{a}]", f"theirs.{fact}[{b}]") for a in (0, 1) for b in (0, 1)
    ]
    # With a threshold, levenshtein runs in linear time and returns -1 for any greater distance.
    edit_distances = (
        F.expr(f"pmod(levenshtein({left}, {right}, 1), 3)") for left, right in pairs
    )
    return F.least(*edit_distances).alias(fact)


def _estimate_u_probabilities(
    prospects: DataFrame, size: int, fields: Sequence[str], sample_size: int
) -> np.ndarray:
    """Estimate each field's comparison level frequencies from random pairs of `size` prospects."""
    node_hash = F.xxhash64("node")
    sampled = prospects.where(F.pmod(node_hash, F.lit(max(size, 1))) < sample_size)
    window = Window.partitionBy(F.shiftright(node_hash, 60)).orderBy(node_hash)
    pairs = sampled.select(
        F.struct(*fields).alias("ours"),
        F.lag(F.struct(*fields)).over(window).alias("theirs"),
    ).select(*map(_comparison_level, fields))
    count_exprs = (
        F.count_if(F.col(name) == level)
        for name in fields
        for level in range(len(COMPARISON_LEVELS))
    )
    counts = (
        np.reshape(pairs.agg(*count_exprs).first(), (len(fields), -1))
        + _PRIOR_OF_STRANGERS
    )
    return counts / counts.sum(axis=1, keepdims=True)
