"""Test that rename detection links renamed hotels but not similar, distinct hotels."""

import hashlib
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

from staymart import schemas
from staymart.plans.hotels.queries import link_renamed_hotels
from staymart.plans.hotels.renames import link_renames
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import create_df, make_staged_offer


def make_offer_history(name: str, days: range, **overrides) -> list[dict]:
    crawl_times = [
        datetime(2025, 11, 1) + timedelta(days=day, hours=h)
        for day in days
        for h in (2, 14)
    ]
    return [
        make_staged_offer(hotel_name=name, crawl_time=ts, **overrides)
        for ts in crawl_times
    ]


def test_links_only_best_matching_successor(spark):
    before, after = range(10), range(11, 20)
    offers = [
        *make_offer_history("Old Name", before, review_count=200),
        *make_offer_history(
            "Second Best Match", before, review_count=195, price_vnd=440_000
        ),
        *make_offer_history("Successor", after, review_count=201, price_vnd=510_000),
        *make_offer_history(
            "successor", after[:2], review_count=201, price_vnd=510_000
        ),
        *make_offer_history("Far Dearer", after, review_count=200, price_vnd=900_000),
        *make_offer_history("Better Rated", after, review_count=200, rating=9.0),
        *make_offer_history("Fewer Reviews", after, review_count=150),
        *make_offer_history("In Another City", after, review_count=200, city="Sa Pa"),
        *make_offer_history("There All Along", range(20), review_count=200),
        *make_offer_history("Chỉ Đổi Dấu", before, review_count=900),
        *make_offer_history("Chi Doi Dau", after, review_count=900),
        *make_offer_history("Unreviewed", before, review_count=0, rating=0.0),
        *make_offer_history("Also Without Reviews", after, review_count=0, rating=0.0),
        make_staged_offer(hotel_name=None),
        make_staged_offer(hotel_name="Old Name", crawl_time=None, price_vnd=None),
    ]
    links_df = link_renames(create_df(spark, schemas.STAGING, offers * 2))
    assert_same_rows(
        links_df.select("old_name", "new_name"), [("Old Name", "Successor")]
    )


def alias(*key_parts) -> str:
    return hashlib.sha256(repr(key_parts).encode()).hexdigest()


def test_simultaneous_renames_of_similar_hotels_are_linked_in_price_order(spark):
    renames = [("Huế", 1_000_000, 1_010_000), ("Huế", 1_005_000, 1_050_000)]
    renames += [("Sa Pa", 500_000 + n, 520_000 + n) for n in range(12)]
    renames += [("Đà Lạt", 700_000, 700_000)] * 4
    offers = [
        offer
        for n, (city, *prices) in enumerate(renames)
        for days, price in zip((range(10), range(11, 20)), prices)
        for offer in make_offer_history(
            alias(n, days), days, city=city, price_vnd=price
        )
    ]
    offers += make_offer_history("Seen On One Day", range(9, 10), city="Hội An")
    offers += make_offer_history("And Renamed", range(11, 20), city="Hội An")
    links = link_renames(create_df(spark, schemas.STAGING, offers)).collect()
    actual = [
        (link.city, link.old_price, link.new_price, link.contested) for link in links
    ]
    expected = [
        *((*rename, True) for rename in renames),
        ("Hội An", 500_000, 500_000, False),
    ]
    assert sorted(actual) == sorted(expected)
    assert len(
        {link[column] for link in links for column in ("old_name", "new_name")}
    ) == 2 * len(links)


def test_links_are_chronological_and_one_to_one(spark, data_dir):
    links = link_renamed_hotels(spark, data_dir).collect()
    assert links and all(link.last_seen_on <= link.first_seen_on for link in links)
    for column in ("old_name", "new_name"):
        assert len({(link.city, link[column]) for link in links}) == len(links)


def test_detects_synthetic_renames_injected_into_real_data(spark, data_dir):
    offers = read_rows(data_dir, "stg_offers")
    crawl_times = defaultdict(list)
    for offer in offers:
        if all(
            offer[column]
            for column in (
                *schemas.HOTEL_NATURAL_KEY,
                "crawl_time",
                "review_count",
                "rating",
            )
        ):
            crawl_times[offer["city"], offer["hotel_name"]].append(offer["crawl_time"])
    eligible_hotels = sorted(
        hotel for hotel, timestamps in crawl_times.items() if len(timestamps) >= 40
    )
    rename_times = {
        hotel: statistics.median_high(crawl_times[hotel])
        for hotel in eligible_hotels[::2]
    }

    for offer in offers:
        hotel = offer["city"], offer["hotel_name"]
        if hotel in rename_times and offer["crawl_time"]:
            offer["hotel_name"] = alias(
                hotel, offer["crawl_time"] > rename_times[hotel]
            )
    expected = {alias(hotel, False): alias(hotel, True) for hotel in rename_times}

    links_df = link_renames(create_df(spark, schemas.STAGING, offers))
    actual = dict(collect_sorted_rows(links_df.select("old_name", "new_name")))
    true_positives = sum(actual.get(old) == new for old, new in expected.items())
    assert len(expected) >= 30 and true_positives >= 0.9 * len(expected)
    assert true_positives >= 0.97 * len(actual.keys() & expected.keys())
