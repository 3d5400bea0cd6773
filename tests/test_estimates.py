"""Test that sketch-based approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from staymart.plans.prices.levels import estimate_price_quantiles
from staymart.plans.prices.queries import approx_price_quantiles
from staymart.plans.quality.coverage import estimate_hotel_discovery
from staymart.plans.quality.queries import approx_hotel_discovery
from tests.brute_force import read_rows
from tests.compare import collect_sorted_rows
from tests.samples import make_staged_offer


@pytest.fixture
def crowded_night(spark):
    """Staged offers for 300,000 hotels on one check-in date, each with a distinct price."""
    columns = {name: lit(value) for name, value in make_staged_offer().items()}
    overrides = {"hotel_name": col("id").cast("string"), "price_vnd": col("id")}
    return spark.range(300_000).withColumns(columns | overrides)


def test_price_quantiles_are_observed_prices_within_rank_error(spark, any_dir):
    prices_by_night = defaultdict(list)
    for offer in read_rows(any_dir, "stg_offers"):
        if None not in (offer["city"], offer["checkin_date"], offer["price_vnd"]):
            prices_by_night[offer["city"], offer["checkin_date"]].append(
                offer["price_vnd"]
            )
    result = collect_sorted_rows(approx_price_quantiles(spark, any_dir))
    assert [row[:2] for row in result] == collect_sorted_rows(prices_by_night)
    for city, checkin, offer_count, *quantiles in result:
        prices = sorted(prices_by_night[city, checkin])
        assert (
            offer_count == len(prices)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(prices)
        )
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert bisect_left(prices, price) / offer_count <= probability + 0.005
            assert bisect_right(prices, price) / offer_count >= probability - 0.005


def test_price_quantiles_at_high_cardinality(crowded_night):
    ((*_, offer_count, p10, p50, p90, p99),) = collect_sorted_rows(
        estimate_price_quantiles(crowded_night)
    )
    assert offer_count == 300_000
    assert [p10, p50, p90, p99] == pytest.approx(
        [30_000, 150_000, 270_000, 297_000], abs=301
    )


def test_hotel_discovery_approximates_exact_distinct_counts(spark, any_dir):
    observations = defaultdict(list)
    for offer in read_rows(any_dir, "stg_offers"):
        hotel_night = (offer["hotel_name"], offer["checkin_date"])
        if None not in (offer["city"], offer["crawl_time"], *hotel_night):
            observations[offer["city"], offer["crawl_time"].date()].append(hotel_night)
    result = collect_sorted_rows(approx_hotel_discovery(spark, any_dir))
    assert [row[:2] for row in result] == collect_sorted_rows(observations)
    for city, day, offer_count, *estimates in result:
        cumulative = {
            n
            for (c, d), nights in observations.items()
            if c == city and d <= day
            for n in nights
        }
        exact_counts = [
            len(dict(observations[city, day])),
            len(dict(cumulative)),
            len(cumulative),
        ]
        assert offer_count == len(observations[city, day]) and min(estimates) >= 1
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hotel_discovery_at_high_cardinality(crowded_night):
    (row,) = collect_sorted_rows(estimate_hotel_discovery(crowded_night))
    assert row[2:] == pytest.approx([300_000] * 4, rel=0.05)
