"""Tests for linking quotes into prospects and identity clusters."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from itertools import pairwise

import pytest

from covermill.operators.components import connected_components
from covermill.operators.prospects import PROSPECT_KEY, link_prospects
from covermill.operators.reshape import create_literal_df
from covermill.plans.definitions import build_sql_definition
from covermill.plans.quotes import queries
from tests.support import (
    assert_same,
    collect_as_dict,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


def test_incomplete_keys_and_delimiter_collisions_do_not_merge_prospects(spark):
    person = {"md_birthdate": "2000-01-02", "md_postcode": "01230"}
    cars = [("A_B", "C"), ("A", "B_C"), ("A", None), ("A", None)]
    submissions_df = table(
        spark,
        "submissions",
        *({**person, "vh_make": make, "vh_model": model} for make, model in cars),
    )
    readable_ids = collect_as_dict(
        link_prospects(submissions_df, readable=True), "job_number", "prospect_id"
    )
    assert (readable_ids[1], readable_ids[3], readable_ids[4]) == (
        "2000-01-02_A_B_C_01230",
        "3",
        "4",
    )
    assert (
        len(set(collect_sorted_rows(link_prospects(submissions_df), "prospect_id")))
        == 4
    )


def identifiers(quote):
    key = tuple(quote[name] for name in PROSPECT_KEY)
    if None not in key:
        yield key
    if (
        quote["ph_first_name"] is not None
        and "anonymous" not in quote["ph_first_name"].lower()
    ):
        for name in ("account_id", "vh_license_plate", "ph_email"):
            if quote[name] is not None and (text := str(quote[name]).strip(" ")):
                yield name, text.translate(_LOWER_CASE)


def test_clusters_match_breadth_first_search_over_shared_identifiers(spark, data_dir):
    quotes = {
        row["job_number"]: row
        for row in run_sql(data_dir, "FROM submissions").to_pylist()
    }
    jobs_by_identifier = defaultdict(list)
    for job, quote in quotes.items():
        for identifier in identifiers(quote):
            jobs_by_identifier[identifier].append(job)

    expected, unvisited = [], set(quotes)
    while unvisited:
        cluster = [unvisited.pop()]
        for job in cluster:
            linked = {
                other
                for key in identifiers(quotes[job])
                for other in jobs_by_identifier.pop(key, [])
            }
            cluster += linked & unvisited
            unvisited -= linked
        is_bound = any(quotes[job]["period_status"] == "Bound" for job in cluster)
        cluster_summary = (min(cluster), len(cluster), is_bound)
        expected += [(job, *cluster_summary) for job in cluster]
    assert_same(queries.prospect_identity_clusters(spark, data_dir), expected)


def test_connected_components_labels_long_chains_with_minimum_id(spark):
    chains = [
        random.Random(1).sample(range(100), 100),
        list(range(100, 164)),
        [201, 200],
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (300, 300),
        (200, 201),
    ]
    assert_same(
        connected_components(create_literal_df(spark, edges, "a long, b long")),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_approx_distinct_prospects_are_close_to_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""
        SELECT week_number, coalesce(side, 'total') AS channel, count(*), count(DISTINCT person),
               count(DISTINCT person) FILTER (viewed)
        FROM (SELECT *, if(aggregator, 'aggregator', 'organic') AS side
              FROM ({build_sql_definition("quote_facts")}) WHERE quote_day IS NOT NULL)
        GROUP BY CUBE (week_number, side)
        """,
    )
    expected = {row[:3]: row[3:] for row in collect_sorted_rows(exact_counts)}
    estimates = collect_sorted_rows(queries.approx_distinct_prospects(spark, data_dir))
    assert {row[:3] for row in estimates} == set(expected)
    for row in estimates:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=0.03, abs=1)


def test_policy_is_compared_with_strictly_earlier_quotes(spark, tmp_path):
    def make_quote(day, crm, km, premium, **overrides):
        person = {
            "md_birthdate": "2000-01-01",
            "vh_make": "A",
            "vh_model": "B",
            "md_postcode": "1",
        }
        rating_fields = {
            "md_crm_coefficient": crm,
            "vh_annual_km": km,
            "total_premium_rpt": premium,
        }
        return {
            **person,
            **rating_fields,
            "submission_created_at": f"2023-03-0{day}",
            **overrides,
        }

    license_fields = {"md_license_date": "2019-01-01"}
    quotes = [
        make_quote(1, 1.25, 5000, 900.10, previous_claims=[{}], **license_fields),
        make_quote(2, 0.9, None, 700),
        make_quote(
            3, 1, 8000, 650, period_status="Bound", previous_claims=[], **license_fields
        ),
        make_quote(3, 1, 30_000, 2000),
        make_quote(4, 1, 30_000, 3000, md_license_date="2022-01-01"),
    ]
    audit_df = queries.quote_change_audit(
        spark, write_tables(tmp_path, submissions=quotes)
    )
    assert_same(audit_df, [(3, None, 2, True, True, False, False, 250.1)])
