"""Test warehouse state after repeated, replayed and interrupted refreshes."""

from datetime import date

import pytest
from pyspark import TaskContext

from staymart import schemas
from staymart.plans.star import queries, sql
from staymart.plans.star.dates import load_dates
from staymart.plans.star.facts import with_hotel
from staymart.plans.star.hotels import update_hotels
from staymart.plans.star.incremental import (
    ReferentialIntegrityError,
    RefreshModeConflictError,
    check_referential_integrity,
    refresh_batches,
)
from staymart.plans.star.maintenance import merge_and_repair, roll_back_batch
from staymart.plans.star.refresh import full_refresh
from staymart.plans.star.staging import InvalidOfferError, load_staging
from staymart.scratch import get_app_scratch_dir
from staymart.sources.folders import VersionedFolder
from staymart.sources.inputs import read_table, read_tables
from staymart.sources.warehouse import Warehouse
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import create_df, make_raw_offer
from tests.stops import stopped_before_writing

# Day 1 contains hotel B. Day 2 adds a new hotel A and a higher rating for B.
TWO_DAY_OFFERS = [
    make_raw_offer(),
    make_raw_offer(hotel_name="A", price_vnd="VND 300.000", rating="7,0", batch_id=2)
    | {
        "checkin_date": "2025-12-04",
        "checkout_date": "2025-12-05",
        "day_of_week": "Thứ Sáu",
    },
    make_raw_offer(
        price_vnd="VND 600.000",
        rating="9,0",
        crawl_time="2025-11-28 11:00:00",
        batch_id=2,
    )
    | {
        "checkin_date": "2025-12-06",
        "checkout_date": "2025-12-07",
        "day_of_week": "Chủ Nhật",
    },
    make_raw_offer(checkin_date="2025-02-30", batch_id=2),
    make_raw_offer(price_vnd="Hết phòng", batch_id=2),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(spark, schemas.RAW_BATCHES, TWO_DAY_OFFERS).coalesce(1)


@pytest.fixture(scope="module")
def refreshed(spark, raw, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh_batches(warehouse, raw, [1])
    refresh_batches(warehouse, raw, [2])
    return warehouse


def read_warehouse_tables(warehouse: Warehouse) -> list[list[tuple]]:
    tables = ("raw", "rejects", "staging", "hotels", "dates", "facts")
    return [
        collect_sorted_rows(getattr(warehouse, name).read("batch_id"))
        for name in tables
    ]


def read_hotel_dimension(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.hotels.read().select("hotel_key", "hotel_name", "latest_rating")
    )


def read_first_offer_attributes(warehouse: Warehouse) -> set[tuple]:
    """Return the current (hotel name, weekend flag) pairs for the first offer, a Friday check-in."""
    facts_df = with_hotel(warehouse.facts.read(), warehouse.hotels.read(), "hotel_name")
    first_offer_df = facts_df.filter("price_vnd = 500000")
    return set(
        collect_sorted_rows(first_offer_df.select("hotel_name", "checkin_is_weekend"))
    )


def test_full_refresh_duplicates_history_and_reassigns_surrogate_keys(warehouse, raw):
    full_refresh(warehouse, raw.filter("batch_id = 1"))
    assert list(map(len, read_warehouse_tables(warehouse))) == [1, 0, 1, 1, 2, 1]
    full_refresh(warehouse, raw.filter("batch_id = 2"))
    assert list(map(len, read_warehouse_tables(warehouse))) == [5, 1, 4, 2, 5, 8]
    assert read_hotel_dimension(warehouse) == [(1, "A", 7.0), (2, "B", 8.0)]
    assert read_first_offer_attributes(warehouse) == {("A", True), ("B", True)}


def test_incremental_refresh_preserves_keys_and_uses_calendar_weekends(refreshed):
    assert list(map(len, read_warehouse_tables(refreshed))) == [5, 1, 3, 2, 4, 3]
    assert read_hotel_dimension(refreshed) == [(1, "B", 9.0), (2, "A", 7.0)]
    assert read_first_offer_attributes(refreshed) == {("B", False)}


def test_replaying_old_batch_is_idempotent(refreshed, raw):
    def list_dimension_writes() -> list[str]:
        return refreshed.hotels.folder.writes() + refreshed.dates.folder.writes()

    before = read_warehouse_tables(refreshed), list_dimension_writes()
    refresh_batches(refreshed, raw, [1])
    assert (read_warehouse_tables(refreshed), list_dimension_writes()) == before


def test_small_batch_writes_only_changed_dimension_rows(spark, warehouse):
    offers = [make_raw_offer(hotel_name=name) for name in "ABCDE"]
    offers += [
        make_raw_offer(hotel_name=name, rating="9,9", batch_id=2) for name in "CZ"
    ]
    raw = create_df(
        spark, schemas.RAW_BATCHES, [*offers, make_raw_offer(rating="1,0", batch_id=2)]
    )
    for batch_id in (1, 2):
        refresh_batches(warehouse, raw, [batch_id])
    folder = warehouse.hotels.folder
    written_df = spark.read.parquet(f"{folder.path}/{folder.finished_write()}")
    assert collect_sorted_rows(written_df.select("hotel_key", "hotel_name")) == [
        (3, "C"),
        (6, "Z"),
    ]
    assert read_table(spark, warehouse.root, "dim_hotels").count() == 6


def test_mixed_refresh_modes_succeed_or_raise_and_clean_up_scratch_files(
    spark, warehouse, raw
):
    scratch_folder = VersionedFolder(spark, get_app_scratch_dir(spark))
    before = scratch_folder.find("*")
    for batch_id in (1, 2):
        full_refresh(warehouse, raw.filter(f"batch_id = {batch_id}"))
    with pytest.raises(RefreshModeConflictError, match="batch 2"):
        refresh_batches(warehouse, raw, [2])
    late_offer = make_raw_offer(
        rating="5,0", crawl_time="2025-11-28 09:00:00", batch_id=3
    )
    refresh_batches(warehouse, create_df(spark, schemas.RAW_BATCHES, [late_offer]), [3])
    assert read_hotel_dimension(warehouse) == [(1, "A", 7.0), (2, "B", 9.0)]
    with pytest.raises(RefreshModeConflictError, match="incrementally"):
        full_refresh(warehouse)
    assert scratch_folder.find("*") == before


def test_interrupted_rollback_resumes_and_restores_previous_state(warehouse, raw):
    refresh_batches(warehouse, raw, [1])
    before = read_warehouse_tables(warehouse)
    refresh_batches(warehouse, raw, [2])
    with stopped_before_writing("dim_date"):
        roll_back_batch(warehouse, 2)
    for batch_id in (2, 2, 99):
        roll_back_batch(warehouse, batch_id)
    assert read_warehouse_tables(warehouse) == before


def test_publish_and_vacuum_report_refreshed_row_counts(spark, awkward_dir):
    expected_fact_count = len(run_sql(sql.FACTS_AFTER_LATER_REFRESH, awkward_dir))
    columns = queries.publish_warehouse(spark, awkward_dir).collect()
    counts = {
        row.moment: row.row_count for row in columns if row.table_name == "fact_prices"
    }
    initial_fact_count = read_table(spark, awkward_dir, "fact_prices").count()
    assert len(columns) == 76 and counts == {
        "before": initial_fact_count,
        "after": expected_fact_count,
    }

    table_stats = {
        name: stats
        for name, *stats in queries.vacuum_warehouse(spark, awkward_dir).collect()
    }
    assert all(
        before == after == in_files
        for before, after, in_files, _ in table_stats.values()
    )
    assert (
        table_stats["fact"][0] == expected_fact_count
        and table_stats["dim_hotels"][-1] > 0
    )


@pytest.mark.parametrize(
    "table", ["stg_offers", "dim_hotels", "dim_date", "fact_prices"]
)
def test_interrupted_refresh_recovers_on_rerun(spark, warehouse, refreshed, raw, table):
    refresh_batches(warehouse, raw, [1])
    with stopped_before_writing(table):
        refresh_batches(warehouse, raw, [2])
    check_referential_integrity(
        warehouse.facts.read(), warehouse.hotels.read(), warehouse.dates.read()
    )
    refresh_batches(Warehouse(spark, warehouse.root), raw, [2])
    assert read_warehouse_tables(warehouse) == read_warehouse_tables(refreshed)


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, awkward_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    raw = read_table(spark, awkward_dir, "raw_offers")
    full_refresh(warehouse, raw.mapInArrow(fail_first_attempt, raw.schema))
    assert_same_table(
        warehouse.facts.read(), run_sql(sql.FACTS_AFTER_FIRST_REFRESH, awkward_dir)
    )


def test_referential_integrity_check_detects_orphaned_facts(refreshed):
    facts_df = refreshed.facts.read()
    hotels_df = refreshed.hotels.read()
    dates_df = refreshed.dates.read()
    with pytest.raises(ReferentialIntegrityError, match="hotel_key=2"):
        check_referential_integrity(
            facts_df, hotels_df.filter("hotel_key = 1"), dates_df
        )
    with pytest.raises(ReferentialIntegrityError, match="2025, 12, 7"):
        check_referential_integrity(
            facts_df, hotels_df, dates_df.filter("day_of_month < 7")
        )


def test_invalid_offers_are_quarantined_or_raise_in_strict_mode(warehouse, raw):
    with pytest.raises(InvalidOfferError, match="2025-02-30"):
        load_staging(warehouse, raw, strict=True)
    with pytest.raises(InvalidOfferError, match="2025-02-30"):
        full_refresh(warehouse, raw, strict=True)
    assert not any(
        t.exists() for t in (warehouse.raw, warehouse.staging, warehouse.rejects)
    )
    load_staging(warehouse, raw.filter("batch_id = 1"), strict=True)
    load_staging(warehouse, raw)
    *raw_fields, batch_id = TWO_DAY_OFFERS[3].values()
    assert_same_rows(
        warehouse.rejects.read("batch_id"),
        [(*raw_fields, "bad_checkin_date", batch_id)],
    )


def test_hotel_upsert_is_idempotent(spark, warehouse, awkward_dir):
    warehouse.import_tables(awkward_dir, "dim_hotels")
    staging_df = read_table(spark, awkward_dir, "stg_offers")
    first_run_df, second_run_df = (
        update_hotels(warehouse, staging_df) for _ in range(2)
    )
    assert collect_sorted_rows(second_run_df.select("action").distinct()) == [
        ("unchanged",)
    ]
    assert_same_table(warehouse.hotels.read(), first_run_df.drop("action"))


def test_load_dates_writes_sorted_rows_and_is_idempotent(spark, warehouse, awkward_dir):
    staging_df = read_table(spark, awkward_dir, "stg_offers")
    holidays = [date(2025, 12, 2)]
    load_dates(warehouse, staging_df, holidays)
    date_rows = warehouse.dates.read().collect()
    assert date_rows[0].date_key is None and date_rows[1:] == sorted(date_rows[1:])
    assert [row.date_key for row in date_rows if row.is_peak_holiday] == holidays
    load_dates(warehouse, staging_df, holidays)
    assert warehouse.dates.read().collect() == date_rows


def test_interrupted_repair_resumes_and_rekeys_each_fact_once(
    spark, warehouse, awkward_dir
):
    warehouse.import_tables(awkward_dir, "dim_hotels", "fact_prices")
    staging_df, facts_df = read_tables(spark, awkward_dir, "stg_offers", "fact_prices")
    with stopped_before_writing("fact_prices"):
        merge_and_repair(warehouse, staging_df, "a")
    assert_same_table(warehouse.facts.read(), facts_df)
    for _ in range(2):
        merge_and_repair(warehouse, staging_df, "a")
    assert_same_table(warehouse.hotels.read(), run_sql(sql.MERGED_HOTELS, awkward_dir))
    repaired_df = warehouse.facts.read("old_hotel_key")
    assert_same_table(repaired_df, run_sql(sql.REPAIRED_FACTS, awkward_dir))
