"""Test search planning, and check queries over stored pages against a reference HTML parser."""

import itertools
import re
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

from staymart import schemas
from staymart.plans.collection import offers, queries
from staymart.plans.collection.loading import collect_batch, load_raw
from staymart.plans.collection.searches import (
    SearchSpace,
    sample_requests,
    build_search_plan,
)
from staymart.plans.hotels.queries import co_listed_rivals, search_visibility
from staymart.plans.quality.queries import sampling_error, selector_health
from staymart.plans.star import sql as star_sql
from staymart.plans.star.queries import pages_to_star
from staymart.plans.steps.queries import fill_missing
from staymart.sources.csv_backup import read_backup
from staymart.sources.inputs import read_table
from tests.brute_force import parse_article, parsed_pages, extract_raw_offers, read_rows
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import create_df, make_raw_offer, write_tables


def read_all_cards(data_dir: str) -> list[tuple]:
    pages = parsed_pages(data_dir)
    return [
        (page["page_id"], n, *card)
        for page in pages
        for n, card in enumerate(page["cards"])
    ]


def get_best_positions(data_dir: str) -> dict[tuple, dict[int, int]]:
    """Return each named hotel's best position on every page that lists it."""
    best_positions = defaultdict(dict)
    for page_id, position, city, name, *_ in extract_raw_offers(data_dir):
        if city is not None and name not in ("", "Không rõ"):
            best_positions[city, name].setdefault(page_id, position)
    return best_positions


def test_search_space_is_configurable(spark):
    space = SearchSpace(
        date(2026, 2, 27), days=1, nights=2, base_url="https://example.org/s"
    )
    plan_df = build_search_plan(
        create_df(spark, schemas.SEARCH_CITIES, [("Sa Pa",)]), space
    )
    url = (
        "https://example.org/s?ss=Sa+Pa&checkin=2026-02-27&checkout=2026-03-01"
        "&group_adults=2&no_rooms=1&lang=vi&selected_currency=VND"
    )
    assert collect_sorted_rows(plan_df) == [
        ("Sa Pa", date(2026, 2, 27), date(2026, 3, 1), "Chủ Nhật", url)
    ]


def test_sampled_searches_are_subset_of_plan(spark, any_dir):
    samples = collect_sorted_rows(queries.draw_searches(spark, any_dir))
    assert sorted(sample[0] for sample in samples) == list(range(1, 101))
    assert {sample[1:] for sample in samples} <= set(
        collect_sorted_rows(queries.plan_searches(spark, any_dir))
    )


def test_search_sampling_is_uniform_and_deterministic_per_seed(spark):
    def sample_searches(city_names: str, seed: int) -> list[tuple]:
        cities_df = create_df(spark, schemas.SEARCH_CITIES, zip(city_names))
        return collect_sorted_rows(
            sample_requests(cities_df, 12_000, seed, SearchSpace(days=4))
        )

    samples = sample_searches("abc", seed=1)
    assert samples == sample_searches("cab", seed=1) != sample_searches("abc", seed=2)
    counts = Counter(row[1:3] for row in samples)
    assert len(counts) == 12 and all(880 < count < 1120 for count in counts.values())


def test_extracts_cards_and_fills_missing_fields(spark, any_dir):
    cards = read_all_cards(any_dir)
    assert_same_rows(queries.extract_offer_cards(spark, any_dir), cards)
    defaults = (None, None, "Không rõ", "Hết phòng", "", "Chưa có")
    filled = [
        [default if text is None else text for text, default in zip(card, defaults)]
        for card in cards
    ]
    assert_same_rows(fill_missing(spark, any_dir), filled)


def test_pages_to_raw_offers(spark, any_dir):
    assert_same_rows(
        queries.pages_to_raw_offers(spark, any_dir), extract_raw_offers(any_dir)
    )


def test_extracts_article_fields_with_custom_selectors(spark, any_dir):
    articles = [
        (page["page_id"], parse_article(page["html"]))
        for page in read_rows(any_dir, "pages")
    ]
    expected = [(page_id, *fields) for page_id, fields in articles if fields]
    assert_same_rows(queries.extract_page_fields(spark, any_dir), expected)


def test_samples_one_card_per_non_empty_page(spark, any_dir):
    samples = collect_sorted_rows(queries.sample_card_per_page(spark, any_dir))
    cards = read_all_cards(any_dir)
    assert_same_rows(
        [sample[:2] for sample in samples], Counter(card[0] for card in cards).items()
    )
    assert {(sample[0], *sample[2:]) for sample in samples} <= set(cards)


def test_card_sampling_is_uniform_and_deterministic_per_seed(spark):
    html = '<div data-testid="property-card"></div>' * 3
    pages_df = create_df(spark, schemas.WEB_PAGES, [(3 * n, html) for n in range(3000)])
    samples = collect_sorted_rows(offers.sample_cards(pages_df, seed=1))
    assert samples == collect_sorted_rows(
        offers.sample_cards(pages_df.repartition(11), seed=1)
    )
    assert samples != collect_sorted_rows(offers.sample_cards(pages_df, seed=2))
    assert all(
        900 < count < 1100
        for count in Counter(sample[2] for sample in samples).values()
    )


def test_batch_has_one_offer_per_page_from_earliest_pages(spark, any_dir):
    pages = [page for page in parsed_pages(any_dir) if page["cards"]]
    pages.sort(
        key=lambda page: (not page["fetched_at"], page["fetched_at"], page["page_id"])
    )
    batch = collect_sorted_rows(queries.collect_offer_batch(spark, any_dir))
    assert sorted(row[0] for row in batch) == sorted(
        page["page_id"] for page in pages[:100]
    )
    assert set(batch) <= {
        (offer[0], *offer[2:]) for offer in extract_raw_offers(any_dir)
    }


def test_collect_batch_overwrites_backup_and_appends_to_raw_table(
    spark, awkward_dir, warehouse, tmp_path
):
    pages_df = read_table(spark, awkward_dir, "result_pages")
    backup_path = str(tmp_path / "backup")
    first = collect_batch(warehouse, pages_df, backup_path, count=5, seed=1)
    second = collect_batch(warehouse, pages_df, backup_path, count=8, seed=2)
    assert (first.row_count, second.row_count) == (5, 8)
    assert_same_rows(
        read_backup(spark, backup_path), second.offers.select(schemas.RAW.names)
    )
    combined_df = first.offers.union(second.offers)
    assert_same_rows(warehouse.raw.read(), combined_df.select(schemas.RAW.names))


def test_load_raw_reports_row_count(spark, warehouse):
    batches = [
        create_df(spark, schemas.RAW, [make_raw_offer()] * size) for size in (2, 0, 1)
    ]
    assert [load_raw(warehouse, batch).row_count for batch in batches] == [2, 0, 1]
    assert warehouse.raw.read().count() == 3


def test_pages_to_star_matches_star_built_from_raw_offers(spark, any_dir, tmp_path):
    raw_rows = [(*offer[2:], 1) for offer in extract_raw_offers(any_dir)]
    hotels_sql = star_sql.build_hotels_sql(f"({star_sql.STAGED_OFFERS})")
    statement = f"""SELECT facts.*, city, hotel_name
        FROM ({star_sql.FACTS_AFTER_FIRST_REFRESH}) facts JOIN ({hotels_sql}) USING (hotel_key)"""
    expected = run_sql(statement, write_tables(tmp_path, {"raw_offers": raw_rows}))
    assert_same_table(pages_to_star(spark, any_dir), expected)


def test_selector_health(spark, any_dir):
    pages_by_day = defaultdict(list)
    for page in parsed_pages(any_dir):
        pages_by_day[page["fetched_at"] and page["fetched_at"].date()].append(
            page["cards"]
        )
    expected = []
    for day, pages in pages_by_day.items():
        cards = list(itertools.chain(*pages))
        null_counts = [sum(card[field] is None for card in cards) for field in range(4)]
        expected.append((day, len(pages), pages.count([]), len(cards), *null_counts))
    assert_same_rows(selector_health(spark, any_dir), expected)


def test_sampling_error(spark, any_dir):
    weights = {
        (row[0], row[2]): row[1]
        for row in collect_sorted_rows(queries.sample_card_per_page(spark, any_dir))
    }
    cards_by_city = defaultdict(list)
    for page_id, position, city, _, text, *_ in extract_raw_offers(any_dir):
        if 10_000 <= (price := int("0" + re.sub("[^0-9]", "", text))) <= 100_000_000:
            cards_by_city[city].append((price, weights.get((page_id, position), 0)))
    expected = []
    for city, cards in cards_by_city.items():
        prices = [price for price, _ in cards]
        sampled = [price for price, w in cards if w]
        means = [fmean(sampled), fmean(*zip(*cards))] if sampled else [None] * 2
        expected.append((city, len(prices), fmean(prices), len(sampled), *means))
    assert_same_rows(sampling_error(spark, any_dir), expected)


def test_search_visibility(spark, any_dir):
    hotels, expected = get_best_positions(any_dir), []
    for (city, name), pages in hotels.items():
        city_pages = set().union(
            *(hotel_pages for hotel, hotel_pages in hotels.items() if hotel[0] == city)
        )
        positions = list(pages.values())
        share = len(pages) / len(city_pages)
        expected.append(
            (city, name, len(pages), share, positions.count(0), fmean(positions))
        )
    assert_same_rows(search_visibility(spark, any_dir), expected)


def test_co_listed_rivals(spark, any_dir):
    hotels, expected = get_best_positions(any_dir), []
    for (city, name), pages in hotels.items():
        rivals = sorted(
            (-len(pages.keys() & rival_pages), rival, len(pages.keys() | rival_pages))
            for (rival_city, rival), rival_pages in hotels.items()
            if rival_city == city and rival != name and pages.keys() & rival_pages
        )
        for rank, (neg_overlap, rival, union_size) in enumerate(rivals[:5], 1):
            expected.append(
                (city, name, rank, rival, -neg_overlap, -neg_overlap / union_size)
            )
    assert_same_rows(co_listed_rivals(spark, any_dir), expected)
