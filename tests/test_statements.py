"""Every query that SQL can state, against that statement as DuckDB runs it."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pytest

from staymart.plans.collection import queries as collection
from staymart.plans.collection import sql as collection_sql
from staymart.plans.hotels import queries as hotels
from staymart.plans.hotels import sql as hotels_sql
from staymart.plans.prices import queries as prices
from staymart.plans.prices import sql as prices_sql
from staymart.plans.quality import queries as quality
from staymart.plans.quality import sql as quality_sql
from staymart.plans.star import queries as star
from staymart.plans.star import sql as star_sql
from staymart.plans.steps import queries as steps
from staymart.plans.steps import sql as steps_sql
from staymart.streaming import queries as streaming
from staymart.streaming import sql as streaming_sql
from tests.compare import assert_same_table, get_physical_plan, run_sql

SQL_BY_QUERY = {
    collection.plan_searches: collection_sql.SEARCH_PLAN,
    collection.load_raw_offers: collection_sql.LOADED_OFFERS,
    collection.backup_raw_csv: collection_sql.OFFER_TEXTS,
    collection.restore_failed_load: collection_sql.NUMBERED_LOADS,
    star.stage_offers: star_sql.STAGED_OFFERS,
    star.append_staging: star_sql.APPENDED_STAGING,
    star.build_dim_hotels: star_sql.BUILT_HOTELS,
    star.merge_dim_hotels: star_sql.MERGED_HOTELS,
    star.upsert_dim_hotels: star_sql.UPSERTED_HOTELS,
    star.build_dim_date: star_sql.BUILT_DATES,
    star.merge_dim_date: star_sql.MERGED_DATES,
    star.upsert_dim_date: star_sql.UPSERTED_DATES,
    star.build_fact_prices: star_sql.BUILT_FACTS,
    star.append_fact_prices: star_sql.APPENDED_FACTS,
    star.first_refresh: star_sql.FACTS_AFTER_FIRST_REFRESH,
    star.refresh_warehouse: star_sql.FACTS_AFTER_LATER_REFRESH,
    star.rerun_refresh: star_sql.TOTALS_OF_TWO_REFRESHES,
    star.incremental_refresh: star_sql.FACTS_AFTER_INCREMENTAL_REFRESH,
    star.adopt_warehouse: star_sql.MIGRATED_HOTELS,
    star.retract_load: star_sql.HOTELS_AFTER_ROLLBACK,
    star.quarantine_raw_offers: star_sql.QUARANTINED_OFFERS,
    star.repair_fact_history: star_sql.REPAIRED_FACTS,
    star.compact_staging: star_sql.COMPACTED_STAGING,
    quality.reconcile_loads: quality_sql.LOAD_RECONCILIATION,
    quality.profile_raw_columns: quality_sql.COLUMN_PROFILES,
    quality.price_text_formats: quality_sql.PRICE_TEXT_FORMATS,
    quality.late_offers: quality_sql.LATE_OFFERS,
    quality.search_coverage: quality_sql.SEARCH_COVERAGE,
    quality.next_searches: quality_sql.PRIORITIZED_SEARCHES,
    quality.duplicate_pages: quality_sql.DUPLICATE_PAGES,
    quality.stray_city_spellings: quality_sql.UNMATCHED_CITIES,
    quality.frequent_hotels: quality_sql.FREQUENT_HOTELS,
    quality.check_star_integrity: quality_sql.STAR_CHECK_RESULTS,
    quality.star_join_losses: quality_sql.JOIN_CARDINALITY,
    quality.hotel_key_drift: quality_sql.HOTEL_KEY_DRIFT,
    quality.misattributed_facts: quality_sql.MISATTRIBUTED_FACTS,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    prices.city_night_prices: prices_sql.CITY_NIGHT_PRICES,
    prices.price_cube: prices_sql.PRICE_CUBE,
    prices.weekend_premium: prices_sql.WEEKEND_PREMIUM,
    prices.holiday_premium: prices_sql.HOLIDAY_PREMIUM,
    prices.hotel_price_position: prices_sql.PRICE_POSITIONS,
    prices.comparable_hotels: prices_sql.COMPARABLE_HOTELS,
    prices.price_by_rating: prices_sql.PRICE_BY_RATING,
    prices.latest_prices: prices_sql.LATEST_PRICES,
    prices.cheapest_hotels: prices_sql.CHEAPEST_HOTELS,
    prices.cheapest_stays: prices_sql.CHEAPEST_STAYS,
    prices.value_frontier: prices_sql.PARETO_FRONTIER,
    prices.price_changes: prices_sql.PRICE_CHANGES,
    prices.flash_sales: prices_sql.FLASH_SALES,
    prices.week_ago_prices: prices_sql.WEEK_AGO_PRICES,
    prices.daily_price_snapshots: prices_sql.DAILY_SNAPSHOTS,
    prices.lead_time_curve: prices_sql.LEAD_TIME_CURVE,
    prices.waiting_odds: prices_sql.PRICE_CHANGE_PROBABILITIES,
    prices.rolling_city_prices: prices_sql.ROLLING_CITY_PRICES,
    prices.city_price_index: prices_sql.CITY_PRICE_INDEX,
    prices.night_price_effects: prices_sql.NIGHT_PRICE_EFFECTS,
    prices.sold_out_rates: prices_sql.SOLD_OUT_RATES,
    prices.sold_out_spells: prices_sql.SOLD_OUT_PERIODS,
    hotels.hotel_rating_history: hotels_sql.RATING_HISTORY,
    hotels.review_growth: hotels_sql.REVIEW_GROWTH,
    hotels.weekly_hotel_churn: hotels_sql.WEEKLY_CHURN,
    hotels.hotel_spelling_groups: hotels_sql.SPELLING_GROUPS,
    hotels.similar_hotel_names: hotels_sql.SIMILAR_NAMES,
    hotels.hotel_identity_clusters: hotels_sql.IDENTITY_CLUSTERS,
    hotels.consolidate_hotel_keys: hotels_sql.SURVIVING_KEYS,
    streaming.stream_stage_offers: streaming_sql.STAGED_BATCHES,
    streaming.stream_drop_redelivered: streaming_sql.FIRST_DELIVERIES,
    streaming.stream_price_board: streaming_sql.PRICE_BOARD,
    streaming.stream_price_drop_alerts: streaming_sql.PRICE_DROP_ALERTS,
    streaming.stream_city_hours: streaming_sql.CITY_HOURS,
    streaming.stream_crawl_sessions: streaming_sql.CRAWL_SESSIONS,
    steps.conform_raw: steps_sql.CONFORMED_OFFERS,
    steps.search_url: steps_sql.PAGE_REQUESTS,
    steps.stamp_time: steps_sql.FORMATTED_TIMESTAMPS,
    steps.filter_priced: steps_sql.PRICED_OFFERS,
    steps.clean_text: steps_sql.TRIMMED_NAMES,
    steps.parse_amount: steps_sql.PARSED_PRICES,
    steps.parse_rating: steps_sql.PARSED_RATINGS,
    steps.split_lines: steps_sql.REVIEW_LINES,
    steps.review_label: steps_sql.REVIEW_LABELS,
    steps.review_count: steps_sql.REVIEW_COUNTS,
    steps.parse_date: steps_sql.PARSED_DATES,
    steps.parse_timestamp: steps_sql.PARSED_TIMES,
    steps.latest_per_key: steps_sql.LATEST_OBSERVATIONS,
    steps.assign_surrogate_keys: steps_sql.INITIAL_HOTEL_KEYS,
    steps.new_members: steps_sql.NEW_HOTELS,
    steps.stack_date_roles: steps_sql.DATE_ROLES,
    steps.one_value_per_key: steps_sql.RESOLVED_LABELS,
    steps.format_date: steps_sql.FORMATTED_DATES,
    steps.date_parts: steps_sql.DATE_PARTS,
    steps.weekday_label: steps_sql.CALENDAR_LABELS,
    steps.flag_peak_holiday: steps_sql.HOLIDAY_FLAGS,
    steps.flag_weekend: steps_sql.WEEKEND_FLAGS,
    steps.lookup_surrogate_key: steps_sql.OFFERS_WITH_KEYS,
    steps.join_date_roles: steps_sql.OFFERS_WITH_DATES,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def outcomes(spark, any_dir, request) -> dict:
    """The plan and rows of each selected query. On so little data, several can run at once."""

    def run(query) -> tuple:
        result = query(spark, any_dir)
        return get_physical_plan(result), result.toArrow()

    tests = [
        t
        for t in request.session.items
        if t.function is test_query_matches_its_statement
    ]
    selected = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(copy_context().run, run, query) for query in selected
        }


@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_its_statement(outcomes, any_dir, query):
    plan, rows = outcomes[query].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert_same_table(rows, run_sql(SQL_BY_QUERY[query], any_dir))


@parametrize_queries(
    star.rerun_refresh,
    star.incremental_refresh,
    quality.check_star_integrity,
    hotels.hotel_identity_clusters,
    streaming.stream_drop_redelivered,
)
def test_empty_tables(spark, empty_dir, query):
    assert_same_table(query(spark, empty_dir), run_sql(SQL_BY_QUERY[query], empty_dir))


# The queries whose plan does not depend on the size of their tables.
SIZE_INDEPENDENT_QUERIES = {
    *(
        query
        for query in SQL_BY_QUERY
        if query.__module__ in (collection.__name__, steps.__name__)
    ),
    *(
        star.stage_offers,
        star.append_staging,
        star.quarantine_raw_offers,
        star.compact_staging,
    ),
    *(
        streaming.stream_stage_offers,
        streaming.stream_price_board,
        streaming.stream_city_hours,
    ),
    *(streaming.stream_price_drop_alerts, streaming.stream_crawl_sessions),
} - {steps.lookup_surrogate_key, steps.join_date_roles}


@pytest.mark.parametrize(
    "module",
    [star, quality, prices, hotels, streaming, steps],
    ids=lambda m: m.__package__,
)
def test_tables_too_large_to_broadcast(spark, awkward_dir, as_if_large, module):
    def check(query) -> None:
        assert_same_table(
            query(spark, awkward_dir), run_sql(SQL_BY_QUERY[query], awkward_dir)
        )

    chosen = [
        q
        for q in SQL_BY_QUERY
        if q.__module__ == module.__name__ and q not in SIZE_INDEPENDENT_QUERIES
    ]
    with ThreadPoolExecutor(4) as pool:
        checks = {
            query.__name__: pool.submit(copy_context().run, check, query)
            for query in chosen
        }
    assert not {
        name: done.exception() for name, done in checks.items() if done.exception()
    }
