"""Test the price and quality reports on small synthetic datasets against hand-computed values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from staymart import schemas
from staymart.plans.hotels.identity import surviving_keys
from staymart.plans.prices import (
    availability,
    current,
    history,
    levels,
    positioning,
    trends,
)
from staymart.plans.quality import coverage, integrity, loads
from staymart.plans.quality.misread_prices import find_misparsed_prices
from tests.compare import assert_same_rows
from tests.samples import create_df, make_raw_offer, make_staged_offer

K = 1_000
FRIDAY = date(2025, 12, 5)
SATURDAY = date(2025, 12, 6)
HOLIDAY = date(2025, 12, 24)


def make_crawl_time(day: int) -> datetime:
    return datetime(2025, 11, day, 10)


def assert_report_rows(report: DataFrame, columns: str, *expected_rows: tuple) -> None:
    assert_same_rows(report.select(columns.split()), expected_rows)


@pytest.fixture(scope="module")
def staging(spark) -> DataFrame:
    """Staged offers where hotel A's Friday price goes 500K, 300K, 600K. B has a higher price and rating."""
    observations = [
        ("A", FRIDAY, 17, 500),
        ("A", FRIDAY, 18, 300),
        ("A", FRIDAY, 24, 600),
    ]
    observations += [
        ("A", FRIDAY, 24, 700),
        ("A", SATURDAY, 24, 1_200),
        ("B", FRIDAY, 24, 800),
    ]
    offers = [
        make_staged_offer(
            hotel_name=name,
            checkin_date=checkin,
            crawl_time=make_crawl_time(day),
            price_vnd=price * K,
        )
        | {
            "rating": 9.0 if name == "B" else 8.0,
            "checkout_date": checkin + timedelta(days=1),
        }
        for name, checkin, day, price in observations
    ]
    return create_df(spark, schemas.STAGING, offers)


@pytest.fixture(scope="module")
def hotels(spark) -> DataFrame:
    rows = [
        (1, "Huế", "B", 8.0, "", 0),
        (2, "Huế", "C", 8.2, "", 0),
        (3, "Huế", None, 0.0, "", 0),
    ]
    return create_df(spark, schemas.DIM_HOTELS, rows)


@pytest.fixture(scope="module")
def dates(spark) -> DataFrame:
    labels = [(FRIDAY, "Thứ Sáu"), (FRIDAY, "Thứ Bảy"), (SATURDAY, "Thứ Bảy")]
    return create_df(
        spark,
        schemas.DIM_DATE,
        [{"date_key": d, "day_of_week_vn": n} for d, n in labels],
    )


@pytest.fixture(scope="module")
def facts(spark) -> DataFrame:
    """Price facts with a median of 150K for hotel 1 and 600K for hotel 2."""
    offers = [
        (1, FRIDAY, 100, 10),
        (1, FRIDAY, 100, 10),
        (1, SATURDAY, 200, 12),
        (1, HOLIDAY, 400, 900),
    ]
    rows = [
        {
            "hotel_key": key,
            "checkin_date_key": checkin,
            "checkout_date_key": checkin + timedelta(1),
        }
        | {
            "price_vnd": price * K,
            "review_count": reviews,
            "checkin_is_weekend": checkin == SATURDAY,
        }
        | {"checkin_is_peak_holiday": checkin == HOLIDAY}
        for key, checkin, price, reviews in [*offers, (2, FRIDAY, 600, 50)]
    ]
    return create_df(spark, schemas.FACT_PRICES, rows)


@pytest.fixture(scope="module")
def raw(spark) -> DataFrame:
    """Raw offers: B sold out twice then available, plus a late padded row, an unpriced row and an invalid row."""
    rows = [
        make_raw_offer(price_vnd="Hết phòng", crawl_time=str(make_crawl_time(20))),
        make_raw_offer(price_vnd="Hết phòng", crawl_time=str(make_crawl_time(21))),
        make_raw_offer(crawl_time=str(make_crawl_time(22)), batch_id=2),
        make_raw_offer(
            hotel_name=" C",
            price_vnd="VND 700.000",
            crawl_time=str(make_crawl_time(19)),
            batch_id=2,
        ),
        make_raw_offer(city="huế ", price_vnd="", batch_id=2),
        make_raw_offer(city="Nowhere", checkin_date="2025-02-30", batch_id=2),
    ]
    return create_df(spark, schemas.RAW_BATCHES, rows)


def test_current_prices(staging):
    assert_report_rows(
        current.get_latest_prices(staging).filter("sightings > 1"),
        "hotel_name price_vnd min_price max_price sightings",
        ("A", 600 * K, 300 * K, 700 * K, 3),
    )
    expected_ranks = [(FRIDAY, 1, "A"), (FRIDAY, 2, "B"), (SATURDAY, 1, "A")]
    assert_report_rows(
        current.find_cheapest_hotels(staging),
        "checkin_date place hotel_name",
        *expected_ranks,
    )
    assert_report_rows(
        current.find_cheapest_stays(staging, 2),
        "hotel_name total_price",
        ("A", 1_800 * K),
    )
    assert_report_rows(
        current.compute_pareto_frontier(staging),
        "price_vnd",
        (600 * K,),
        (800 * K,),
        (1_200 * K,),
    )


def test_price_histories(staging):
    assert_report_rows(
        history.price_changes(staging), "change_vnd", (-200 * K,), (300 * K,)
    )
    expected_sale = (
        make_crawl_time(18),
        make_crawl_time(24),
        500 * K,
        300 * K,
        600 * K,
    )
    columns = "started_at ended_at price_before sale_price price_after"
    assert_report_rows(history.detect_flash_sales(staging), columns, expected_sale)
    comparison_df = history.earlier_prices(staging).dropna()
    assert_report_rows(
        comparison_df,
        "crawl_time earlier_time price_ratio",
        (make_crawl_time(24), make_crawl_time(17), 1.2),
    )
    forward_filled_df = history.build_daily_snapshots(staging).filter("age_days > 0")
    assert_report_rows(
        forward_filled_df,
        "age_days price_vnd",
        *((age, 300 * K) for age in range(1, 6)),
    )


def test_price_trends(staging):
    expected_curve = [
        (18, 1, 500e3, 500 / 550),
        (17, 1, 300e3, 300 / 550),
        (12, 1, 1_200e3, 1.0),
    ]
    expected_curve.append((11, 3, 700e3, (1_300 / 550 + 1) / 3))
    assert_report_rows(
        trends.lead_time_curve(staging),
        "lead_days offers median_price mean_ratio",
        *expected_curve,
    )
    odds_columns = "lead_weeks sightings cheaper_later_share mean_saving"
    assert_report_rows(trends.waiting_odds(staging), odds_columns, (2, 2, 0.5, 0.2))
    expected_rolling = [(1, 500e3, 1), (2, 400e3, 1), (5, 720e3, 2)]
    assert_report_rows(
        trends.compute_rolling_city_prices(staging),
        "offers_7d mean_price_7d hotels_7d",
        *expected_rolling,
    )
    assert_report_rows(
        trends.compute_city_price_index(staging),
        "matched price_index",
        (0, 100.0),
        (1, 200.0),
    )
    factors = dict(
        trends.estimate_night_price_effects(staging)
        .select("checkin_date", "night_factor")
        .collect()
    )
    assert factors[SATURDAY] / factors[FRIDAY] == pytest.approx(2, rel=1e-4)


def test_price_levels(facts, hotels):
    city_nights_df = levels.aggregate_city_night_prices(facts, hotels).filter(
        "offers > 1"
    )
    assert_report_rows(
        city_nights_df,
        "offers hotels median_price mean_price",
        (3, 2, 100e3, 800e3 / 3),
    )
    grand_total_df = levels.build_price_cube(facts, hotels).filter("rolled_up = 7")
    assert_report_rows(grand_total_df, "offers hotels mean_price", (5, 2, 280e3))
    weekend_df = levels.weekend_premium(facts, hotels)
    assert_report_rows(
        weekend_df, "hotel_key weekday_offers price_ratio", (1, 3, 2.0), (2, 1, None)
    )
    holiday_df = levels.compute_holiday_premium(facts, hotels)
    assert_report_rows(
        holiday_df, "checkin_date_key dearer_hotels median_ratio", (HOLIDAY, 1, 4.0)
    )


def test_price_positioning(facts, hotels):
    ranks_df = positioning.rank_hotels_by_price(facts, hotels)
    assert_report_rows(
        ranks_df, "hotel_key price_rank ratio_to_city", (1, 1, 0.4), (2, 2, 1.6)
    )
    competitors_df = positioning.find_comparable_hotels(facts, hotels)
    assert_report_rows(
        competitors_df, "hotel_key rival_key price_gap", (1, 2, 450e3), (2, 1, 450e3)
    )
    regression_df = positioning.regress_price_on_rating(facts, hotels)
    assert_report_rows(
        regression_df, "hotels slope correlation", (2, math.log(4) / 0.2, 1.0)
    )


def test_availability(raw):
    rates_df = availability.compute_sold_out_rates(raw)
    assert_report_rows(
        rates_df, "offers sold_out_offers hotels sold_out_hotels", (4, 2, 2, 0)
    )
    periods_df = availability.sold_out_spells(raw)
    assert_report_rows(
        periods_df,
        "first_seen last_seen sightings back_at",
        (make_crawl_time(20), make_crawl_time(21), 2, make_crawl_time(22)),
    )


def test_load_quality(raw):
    outcome_columns = "batch_id sold_out_rows unpriced_rows rejected_rows staged_rows"
    assert_report_rows(
        loads.reconcile_loads(raw), outcome_columns, (1, 2, 0, 0, 0), (2, 0, 1, 1, 2)
    )
    dirty_columns_df = loads.profile_columns(raw).filter("blank_rows + padded_rows > 0")
    expected_profiles = [
        ("city", 0, 1, 3),
        ("hotel_name", 0, 1, 2),
        ("price_vnd", 1, 0, 3),
    ]
    assert_report_rows(
        dirty_columns_df,
        "column_name blank_rows padded_rows distinct_values",
        *expected_profiles,
    )
    formats_df = loads.profile_price_formats(raw).dropna()
    assert_report_rows(
        formats_df, "shape offers max_price", ("VND 999.999", 3, 700 * K)
    )
    expected_delays = [(1, 0, None), (2, 1, 2 * 86_400)]
    assert_report_rows(
        loads.count_late_offers(raw),
        "batch_id late_rows max_delay_seconds",
        *expected_delays,
    )


def test_coverage(spark, raw):
    plan_df = create_df(
        spark, "city string, checkin_date date", [("Huế", FRIDAY), ("Huế", SATURDAY)]
    )
    coverage_df = coverage.compute_search_coverage(plan_df, raw)
    assert_report_rows(
        coverage_df,
        "offers priced_offers hotels hotels_seen_once",
        (4, 2, 2, 1),
        (0, 0, 0, 0),
    )
    prioritized_df = coverage.prioritize_searches(plan_df, raw)
    assert_report_rows(
        prioritized_df, "checkin_date new_hotel_chance", (SATURDAY, 1.0), (FRIDAY, 0.4)
    )
    unplanned_cities_df = coverage.match_city_spellings(
        plan_df.select("city").distinct(), raw
    )
    assert_report_rows(
        unplanned_cities_df,
        "city planned_city offers",
        ("huế ", "Huế", 1),
        ("Nowhere", None, 1),
    )
    assert_report_rows(
        coverage.find_frequent_hotels(raw, 2),
        "hotel_name offers total_offers",
        ("B", 3, 6),
    )

    page_rows = [
        (5, "Huế", "a"),
        (3, "Huế", "a"),
        (4, "Sa Pa", "a"),
        (6, "Huế", ""),
        (7, "Huế", ""),
    ]
    pages_df = create_df(
        spark,
        schemas.RESULT_PAGES,
        [(n, c, FRIDAY, make_crawl_time(1), h) for n, c, h in page_rows],
    )
    assert_report_rows(
        coverage.find_duplicate_pages(pages_df),
        "page_id original_page_id copies",
        (5, 3, 2),
    )


def test_integrity(staging, hotels, dates, facts):
    failed_checks_df = integrity.check_star(hotels, dates, facts).filter("any_failing")
    expected_failures = {
        "hotel_null_key": 1,
        "date_repeated": 2,
        "date_wrong_weekday": 1,
    }
    expected_failures |= {"fact_unknown_date": 2, "fact_surplus_copy": 1}
    assert_report_rows(
        failed_checks_df, "check_name failing_rows", *expected_failures.items()
    )
    cardinality_df = integrity.audit_join_cardinality(staging, hotels, dates)
    assert_report_rows(
        cardinality_df,
        "hotel_matches staged_rows fact_rows",
        (1, 1, 2),
        (0, 4, 0),
        (0, 1, 0),
    )
    drift_df = integrity.detect_hotel_key_drift(hotels, staging, facts)
    expected_key_changes = [(1, 3, None, 4), (2, 4, "A", 1), (3, 1, "B", 0)]
    assert_report_rows(
        drift_df, "old_key new_key taken_by_name fact_rows", *expected_key_changes
    )
    assert_report_rows(
        integrity.find_misattributed_facts(facts),
        "review_count usual_review_count",
        (900, 11.0),
    )
    outliers_df = integrity.price_outliers(staging, factor=1.5)
    assert_report_rows(
        outliers_df, "price_vnd direction", (300 * K, "low"), (1_200 * K, "high")
    )


def test_name_variants_resolve_to_lowest_key(spark):
    names = {7: "Sông Hương", 4: "song huong", 9: "Xông Hương", 1: "Đồi Thông", 2: None}
    hotels_df = create_df(
        spark, schemas.DIM_HOTELS, [(key, "Huế", name) for key, name in names.items()]
    )
    key_mapping_df = surviving_keys(
        hotels_df,
        create_df(spark, schemas.STAGING, [make_staged_offer(hotel_name=names[7])]),
    )
    expected = [
        *((key, 4, names[7]) for key in (7, 4, 9)),
        (1, 1, names[1]),
        (2, 2, None),
    ]
    assert_report_rows(
        key_mapping_df, "hotel_key surviving_key surviving_name", *expected
    )


def test_find_misparsed_prices(spark):
    misparsed = [
        ("VND 1.252.000 VND 1.002.000", 1_002_000, "several_figures"),
        (
            "VND 160.000\nVND 128.000\nVND 160.000\nVND 128.000",
            128_000,
            "several_figures",
        ),
        ("VND 1.340.000 cho 2 đêm", 1_340_000, "several_figures"),
        ("900 000₫ 750 000 ₫, mã 12345", 750_000, "several_figures"),
        ("20000 30000", None, "several_figures"),
        ("-20% VND 119.000", 119_000, "discount_label"),
        ("-20% 119.000", 119_000, "discount_label"),
        ("VND 1.340.000,00", 1_340_000, "decimals"),
        ("VND １.０２３.０００", 1_023_000, "full_width_digits"),
        ("US$10", 250_000, "foreign_currency"),
        ("$1,200.50", 30_012_500, "foreign_currency"),
        ("THB 1.200", 840_000, "foreign_currency"),
        ("90 €", None, "foreign_currency"),
    ]
    correctly_parsed = [
        "VND 1 340 000",
        "VND 1,340,000",
        "101.000 ₫",
        "VND 0",
        "Hết phòng",
        "-5%",
        None,
    ]
    raw_rows = [
        make_raw_offer(price_vnd=text)
        for text in (*correctly_parsed, *(row[0] for row in misparsed))
    ]
    daily_rates = [
        ("USD", 24, 20e3),
        ("USD", 26, 25e3),
        ("USD", 26, 26e3),
        ("USD", 27, 0.0),
    ]
    daily_rates += [
        ("USD", 28, 30e3),
        ("thb", 21, 700.0),
        ("EUR", 3, 30e3),
        (None, 27, 1.0),
    ]
    rate_rows = [
        (currency, date(2025, 11, day), rate) for currency, day, rate in daily_rates
    ]
    report_df = find_misparsed_prices(
        create_df(spark, schemas.RAW, raw_rows),
        create_df(spark, schemas.EXCHANGE_RATES, rate_rows),
    )
    assert_report_rows(report_df, "price_vnd asked_price cause", *misparsed)
