"""Tests for market positioning and the ingestion of its source files."""

from __future__ import annotations

import random
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from covermill.errors import MissingInputError
from covermill.operators import market
from covermill.plans.market import jobs, queries
from covermill.schemas import MARKET_OFFERS
from covermill.sources.delimited import write_csv
from covermill.sources.tables import read_table
from tests.support import (
    assert_same,
    collect_as_dict,
    data_folder,
    get_final_plan,
    read_published_csv,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)

STANDARD_DRIVER = {
    "couverture_demandee": "tiers",
    "annee_permis": 2010,
    "auto_pri_his_bonus_taux": 100,
    "auto_pri_his_assur_anteced": 9,
}


def make_offer(request_id, rank, price, **extra_fields):
    return {
        "custom_qr_id": request_id,
        "position_vue": rank,
        "prix": price,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write three requests that we price at 517.50, with fifth offers of 510, 517.50 and missing."""
    offers = [
        make_offer(request_id, 1, 450, assureur="Assureur 10")
        for request_id in (1, 2, 3)
    ]
    offers += [make_offer(1, 5, 510), make_offer(2, 5, 517.5)]
    priced_quote = {
        "cover": "tiers",
        "premium_ht": 400,
        "premium_ttc": 500,
        "pp_rc": "250,5",
    }
    return write_tables(
        tmp_path_factory.mktemp("market"),
        market_offers=[{**STANDARD_DRIVER, **offer} for offer in offers],
        priced_quotes=[
            {**priced_quote, "id_client": 1, "premium_ttc": 1},
            *(
                {**priced_quote, "id_client": request_id, "pp_vol": "49.5"}
                for request_id in (1, 2, 3)
            ),
            {"id_client": 1, "cover": "tiers", "message": "timeout"},
        ],
    )


def test_tie_with_fifth_price_counts_as_top_five(spark, data_dir, tmp_path):
    positioned_df = jobs.position_market(spark, data_dir, str(tmp_path))
    assert collect_as_dict(positioned_df, market.REQUEST_KEY, "own_top5") == {
        1: False,
        2: True,
        3: False,
    }
    rows = read_published_csv(spark, tmp_path / "market_positioning")
    assert [row["own_price"] for row in rows] == ["517.50"] * 3
    counts = read_published_csv(spark, tmp_path / "market_top5_counts")
    assert {row["own_top5"]: row["requests"] for row in counts} == {
        "true": "1",
        "false": "2",
    }


def test_positioning_accepts_custom_fees_and_benchmark(spark, data_dir):
    positioned_df = jobs.read_positioned_requests(
        spark, data_dir, {market.STANDARD: 10}, ["Assureur 1"]
    )
    assert collect_as_dict(positioned_df, market.REQUEST_KEY, "only_own") == {
        1: True,
        2: True,
        3: False,
    }


@pytest.mark.parametrize(
    ("scope", "requests"), [("outside_top5", [1]), ("both_priced", [1, 2, 3])]
)
def test_benchmark_price_gap(spark, data_dir, scope, requests):
    assert_same(
        queries.benchmark_price_gap(spark, data_dir, scope),
        [
            (request_id, "tiers", 517.5, 450.0, 0.75, 5 / 6, 67.5, 0.15)
            for request_id in requests
        ],
    )


def test_own_rank_deduplicates_insurers_and_wins_ties(spark, tmp_path):
    prices = [
        ("A", 1, 450),
        ("A", 2, 600),
        ("B", 3, 517.5),
        (None, 4, 100),
        ("C", 5, 510.25),
    ]
    input_dir = write_tables(
        tmp_path,
        market_offers=[
            make_offer(1, *rest, assureur=insurer, **STANDARD_DRIVER)
            for insurer, *rest in prices
        ],
        priced_quotes=[
            {"id_client": 1, "cover": "tiers", "premium_ht": 400, "premium_ttc": 500}
        ],
    )
    assert_same(
        queries.own_market_rank(spark, input_dir), [(1, "tiers", 517.5, 3, 3, 7.25)]
    )


def test_two_percent_price_cut_moves_second_request_into_top_five(spark, data_dir):
    # 500 x 0.98 + 17.50 is below 510, and 500 x 0.99 + 17.50 isn't. Each pure premium is 300.
    assert_same(
        queries.price_cut_curve(spark, data_dir, [0, 1, 2]),
        [
            ("tiers", 0, 3, 1, 1 / 3, 400.0, 300 / 400),
            ("tiers", 1, 3, 1, 1 / 3, 396.0, 300 / 396),
            ("tiers", 2, 3, 2, 2 / 3, 784.0, 600 / 784),
        ],
    )


def test_assistance_fee_lowers_loss_ratio(spark, data_dir):
    # A fee of 17.50 including 25% tax adds 14 to the pre-tax premium of 400.
    ratios_df = queries.assistance_adjusted_loss_ratio(spark, data_dir)
    assert_same(
        ratios_df.select("own_elr", "adjusted_elr"), [(300 / 400, 300 / 414)] * 3
    )


def test_published_price_gap_summary_is_rounded(spark, data_dir, tmp_path):
    summary_df = jobs.summarize_price_gap(spark, data_dir, str(tmp_path))
    assert collect_as_dict(summary_df, "measure_name", "q50") == {
        "gap": 67.5,
        "gap_ratio": 0.15,
    }
    rows = read_published_csv(spark, tmp_path / "price_gap_summary")
    medians = {row["measure_name"]: row["q50"] for row in rows}
    assert medians == {"gap": "68.0", "gap_ratio": "0.15"}


def test_monthly_review_is_order_independent_and_uses_same_month_prices(
    spark, tmp_path
):
    request_dates = [(1, "01-31 23:59:59"), (1, "02-01"), (2, "02-10"), (3, "04-01")]
    priced_quote = {"cover": "tiers", "premium_ht": 400, "premium_ttc": 500}
    input_dir = write_tables(
        tmp_path / "in",
        market_offers=[
            make_offer(
                request_id, 5, 600, requested_at=f"2023-{day}", **STANDARD_DRIVER
            )
            for request_id, day in request_dates
        ],
        priced_quotes=[
            {**priced_quote, "id_client": n, "file_month": f"2023-0{n}"}
            for n in (1, 2, 3)
        ],
    )
    for month in ("2023-04", "2023-02", "2023-01", "2023-02"):
        review_df = jobs.review_market_months(spark, input_dir, str(tmp_path), month)
    assert_same(
        review_df.select(
            "market_month", "requests", "top5_share", "previous_top5_share"
        ),
        [
            ("2023-01", 1, 1.0, None),
            ("2023-02", 2, 0.5, 1.0),
            ("2023-04", 1, 0.0, None),
        ],
    )
    for month in (None, "2023-02"):
        assert_same(
            jobs.review_market_months(spark, input_dir, str(tmp_path), month), review_df
        )


def test_infers_offer_count_from_median(spark):
    rng = random.Random(4)
    true_counts = {}
    complete_requests = set()
    offers = []
    for request_id in range(400):
        prices = sorted(rng.sample(range(300, 900), rng.randint(1, 10)))
        price_by_rank = dict(enumerate(prices[:5], 1))
        if request_id % 4 == 1 and len(price_by_rank) > 1:
            del price_by_rank[rng.choice(list(price_by_rank))]
        elif request_id % 4 == 2:
            price_by_rank[rng.choice(list(price_by_rank))] = 0
        elif request_id % 4 == 3 and len(prices) > 4:
            price_by_rank[1] *= 100
            complete_requests.add(request_id)
        else:
            complete_requests.add(request_id)
        true_counts[request_id] = len(prices)
        median = statistics.median(prices)
        offers += [
            make_offer(request_id, *ranked_price, mediane=median)
            for ranked_price in price_by_rank.items()
        ]

    inferred = market.infer_offer_count(
        table(spark, "market_offers", *offers)
    ).collect()
    assert len(inferred) == len(true_counts)
    for request_id, _, listed_count, min_count, max_count, basis in inferred:
        if listed_count < 5:
            assert (min_count, max_count, basis) == (None, None, "short list")
            assert (
                listed_count == true_counts[request_id]
                or request_id not in complete_requests
            )
            continue
        assert 5 <= min_count <= true_counts[request_id] <= max_count <= 10
        if request_id in complete_requests:
            assert (min_count, basis) == (true_counts[request_id], "median")


@pytest.mark.parametrize("sample", [True, False], ids=["sample", "awkward"])
def test_approximate_quantiles_are_observed_prices_within_rank_tolerance(
    spark, awkward_dir, sample
):
    input_dir = data_folder("sf0.1") if sample else awkward_dir
    prices = defaultdict(list)
    offers = run_sql(
        input_dir, "SELECT DISTINCT * FROM market_offers WHERE prix IS NOT NULL"
    )
    for *group_key, price in collect_sorted_rows(
        offers, "assureur", "couverture_demandee", "prix"
    ):
        prices[tuple(group_key)].append(float(price))
    estimates = collect_sorted_rows(queries.approx_price_quantiles(spark, input_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(x) for key, x in prices.items()
    }
    for row in estimates:
        values = np.array(prices[row[:2]])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), row[3:], strict=True):
            assert estimate in values
            assert (values < estimate).mean() - 0.002 <= quantile
            assert quantile <= (values <= estimate).mean() + 0.002


def test_ingested_files_reproduce_reports_and_support_partition_pruning(
    spark, data_dir, tmp_path
):
    offers_path, prices_path, output_dir = (
        str(tmp_path / name) for name in ("offers", "prices", "loaded")
    )
    write_csv(read_table(spark, data_dir, "market_offers"), offers_path)
    write_csv(read_table(spark, data_dir, "priced_quotes"), prices_path)
    jobs.load_market_offers(spark, [offers_path], output_dir)
    jobs.load_priced_quotes(
        spark, [jobs.PriceFile("2023-03", "tiers", prices_path)], output_dir
    )
    assert_same(
        jobs.read_positioned_requests(spark, output_dir),
        jobs.read_positioned_requests(spark, data_dir),
    )
    for reader in (jobs.read_offers, jobs.read_prices):
        plan = get_final_plan(reader(spark, output_dir, "2023-03"))
        assert re.search(r"PartitionFilters: \[[^\]]*file_month#\d+ = 2023-03", plan)


def test_deduplicates_offers_within_and_across_loads(spark, tmp_path):
    def write_offers_csv(filename, *offers):
        empty_fields = "," * (len(MARKET_OFFERS) - 3)
        lines = [
            f"{n},{offer_id},7,{requested_at}{empty_fields}01230"
            for n, (offer_id, requested_at) in enumerate(offers)
        ]
        (tmp_path / filename).write_text(
            "\n".join([",".join(["", *MARKET_OFFERS]), *lines])
        )
        return str(tmp_path / filename)

    february_offer = (1, "2023-02-28 23:59:59")
    undated_offer = (2, "")
    february_path = write_offers_csv(
        "february.csv", february_offer, february_offer, undated_offer
    )
    for source_path in (
        february_path,
        write_offers_csv("undated.csv", undated_offer),
        february_path,
    ):
        jobs.load_market_offers(spark, [source_path], str(tmp_path))
    march_path = write_offers_csv(
        "march.csv", february_offer, (3, "2023-03-01 00:00:00")
    )
    assert_same(
        jobs.load_market_offers(spark, [march_path], str(tmp_path)).select(
            "custom_offer_id", "file_month", "code_postal"
        ),
        [(1, "2023-02", "01230"), (2, None, "01230"), (3, "2023-03", "01230")],
    )


def test_reloading_prices_overwrites_only_their_month_partition(spark, tmp_path):
    def write_price_file(month, line_id, pure_premium):
        header = [
            "line_id",
            "id_client",
            "premium_ht",
            "premium_ttc",
            *market.GUARANTEES,
        ]
        path = tmp_path / f"{line_id}.csv"
        path.write_text(
            f'{",".join(header)},message\n{line_id},7,1,2,"{pure_premium}",?,nan,,,,'
        )
        return jobs.PriceFile(month, "tiers", str(path))

    files = [
        write_price_file("2023-02", 1, "12.50"),
        write_price_file("2023-03", 2, "1,00"),
    ]
    jobs.load_priced_quotes(spark, files, str(tmp_path))
    with pytest.raises(MissingInputError, match="lost.csv"):
        missing_file = jobs.PriceFile("2023-02", "tiers", f"{tmp_path}/lost.csv")
        jobs.load_priced_quotes(spark, [files[1], missing_file], str(tmp_path))
    loaded_df = jobs.load_priced_quotes(
        spark, [write_price_file("2023-03", 3, "12,50")], str(tmp_path)
    )
    assert_same(
        loaded_df.select(
            "line_id", "file_month", "cover", "pure_premium", "bad_fields"
        ),
        [(1, "2023-02", "tiers", 12.5, 1), (3, "2023-03", "tiers", 12.5, 1)],
    )
