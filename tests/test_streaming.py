"""Test that streaming jobs reach the same final state regardless of batching or restarts."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from staymart import schemas
from staymart.plans.star import sql as star_sql
from staymart.sources.inputs import read_table
from staymart.streaming import ingest, monitors, prices, queries, sql
from staymart.streaming.inbox import split_into_ranges, backfill, run_available_now
from tests.brute_force import extract_raw_offers
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import create_df, make_raw_offer
from tests.stops import stopped_before_writing


@pytest.fixture
def raw(spark, awkward_dir):
    return read_table(spark, awkward_dir, "raw_offers")


@pytest.fixture
def newest_first(raw) -> list:
    """Split offers into three chunks across batch boundaries; the last merges two sessions."""
    chunk_id = when(col("crawl_time").endswith("00:30:00"), 2)
    chunk_id = chunk_id.when(col("crawl_time") >= "2025-11-03", 0).otherwise(1)
    return [raw.filter(chunk_id == n) for n in range(3)]


@pytest.fixture
def run_with_a_stop(warehouse, tmp_path):
    """Run a job over chunks, fail on the second before writing the given table, then resume."""

    def run(job, chunks: list, table_name: str) -> None:
        inbox = str(tmp_path / "inbox")
        backfill(job, warehouse, inbox, chunks[:1])
        with stopped_before_writing(table_name):
            backfill(job, warehouse, inbox, chunks[1:2])
        backfill(job, warehouse, inbox, chunks[2:])
        run_available_now(job, warehouse, inbox, chunks[0].schema)

    return run


def test_streaming_extraction_matches_batch_extraction(spark, any_dir):
    assert_same_rows(
        queries.stream_pages_to_raw(spark, any_dir), extract_raw_offers(any_dir)
    )


def test_star_refresh_loads_unique_hotels_and_all_facts(spark, any_dir):
    result_df = queries.stream_star_refresh(spark, any_dir)
    assert_same_table(
        result_df.drop("hotel_key"), run_sql(sql.HOTELS_WITH_FACT_COUNTS, any_dir)
    )
    keys = sorted(key for (key,) in collect_sorted_rows(result_df.select("hotel_key")))
    assert keys == list(range(1, len(keys) + 1))


def test_extraction_resumes_after_failure(
    spark, warehouse, awkward_dir, run_with_a_stop
):
    chunks = split_into_ranges(
        read_table(spark, awkward_dir, "result_pages"), "page_id"
    )
    run_with_a_stop(ingest.extract_offers, chunks[::-1], "raw_offers")
    assert_same_rows(
        warehouse.raw.read(), [row[2:] for row in extract_raw_offers(awkward_dir)]
    )


def test_staging_resumes_after_failure(
    warehouse, awkward_dir, newest_first, run_with_a_stop
):
    run_with_a_stop(ingest.stage_offers, newest_first, "rejected_offers")
    expected_staged = run_sql(sql.STAGED_BATCHES, awkward_dir)
    assert_same_table(warehouse.staging.read("batch_id"), expected_staged)
    rejected_sql = f"""
        SELECT * EXCLUDE (batch_id) FROM ({star_sql.QUARANTINED_OFFERS}) WHERE reason LIKE 'bad%'"""
    assert_same_table(warehouse.rejects.read(), run_sql(rejected_sql, awkward_dir))


def test_star_refresh_resumes_after_failure(
    warehouse, awkward_dir, newest_first, run_with_a_stop
):
    run_with_a_stop(ingest.refresh_star, newest_first, "fact_prices")
    fact_counts_df = warehouse.facts.read().groupBy("hotel_key").count()
    hotels_df = (
        warehouse.hotels.read()
        .join(fact_counts_df, "hotel_key", "full")
        .drop("hotel_key")
    )
    assert_same_rows(hotels_df, run_sql(sql.HOTELS_WITH_FACT_COUNTS, awkward_dir))
    dates_sql = star_sql.calendar_dates_sql(
        star_sql.observed_labels_sql(f"({star_sql.ACCEPTED_OFFERS})")
    )
    assert_same_table(warehouse.dates.read(), run_sql(dates_sql, awkward_dir))


def test_deduplicates_redeliveries_with_split_batch(
    warehouse, awkward_dir, raw, run_with_a_stop
):
    is_early = (col("batch_id") < 3) | (
        (col("batch_id") == 3) & (spark_partition_id() == 0)
    )
    is_last = col("batch_id") == 12
    chunks = [
        raw.filter(is_early),
        raw.filter(~is_early & ~is_last),
        raw.filter(is_last),
    ]
    run_with_a_stop(ingest.drop_redelivered, chunks, "first_deliveries")
    deduplicated_df = ingest.first_deliveries(warehouse)
    assert_same_table(deduplicated_df, run_sql(sql.FIRST_DELIVERIES, awkward_dir))


def test_alerts_resume_after_failure(warehouse, awkward_dir, raw, run_with_a_stop):
    chunks = [raw.filter(f"batch_id {operator} 2") for operator in "<=>"]
    run_with_a_stop(prices.alert_price_drops, chunks, "price_drop_alerts")
    alerts_df = prices.price_drop_alerts(warehouse).read()
    assert_same_table(alerts_df, run_sql(sql.PRICE_DROP_ALERTS, awkward_dir))


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (prices.update_price_board, prices.price_board, sql.PRICE_BOARD),
        (monitors.count_city_hours, monitors.city_hours, sql.CITY_HOURS),
        (monitors.track_crawl_sessions, monitors.crawl_sessions, sql.CRAWL_SESSIONS),
    ],
    ids=["board", "hours", "sessions"],
)
def test_aggregates_resume_and_count_late_rows(
    warehouse, awkward_dir, newest_first, run_with_a_stop, job, table, statement
):
    run_with_a_stop(job, newest_first, table.__name__)
    assert_same_table(table(warehouse).read(), run_sql(statement, awkward_dir))


@pytest.fixture
def under_new_checkpoints(spark, warehouse, tmp_path):
    """Run a job on the same warehouse once per chunk, each time with a new inbox and checkpoint."""

    def run(job, schema, *chunks: list) -> None:
        for index, rows in enumerate(chunks):

            def wrapped_job(stream, warehouse):
                return job(stream, warehouse).option(
                    "checkpointLocation", f"{tmp_path}/c{index}"
                )

            backfill(
                wrapped_job,
                warehouse,
                f"{tmp_path}/inbox{index}",
                [create_df(spark, schema, rows)],
            )

    return run


OFFERS = [
    make_raw_offer(price_vnd=f"{900 - 200 * n}.000", batch_id=n) for n in range(4)
]


@pytest.mark.parametrize(
    "job, count, expected",
    [
        (ingest.stage_offers, lambda w: w.staging.read().count(), 4),
        (ingest.refresh_star, lambda w: w.facts.read().count(), 4),
        (ingest.drop_redelivered, lambda w: ingest.first_deliveries(w).count(), 4),
        (
            prices.alert_price_drops,
            lambda w: prices.price_drop_alerts(w).read().count(),
            3,
        ),
        (
            monitors.track_crawl_sessions,
            lambda w: monitors.crawl_sessions(w).read().first()[3],
            4,
        ),
    ],
)
def test_new_checkpoint_preserves_all_rows(
    warehouse, under_new_checkpoints, job, count, expected
):
    under_new_checkpoints(job, schemas.RAW_BATCHES, OFFERS[:2], OFFERS[2:])
    assert count(warehouse) == expected


def test_new_checkpoint_cannot_overwrite_running_totals(
    warehouse, under_new_checkpoints
):
    with pytest.raises(Exception, match="another checkpoint"):
        under_new_checkpoints(
            monitors.count_city_hours, schemas.RAW_BATCHES, OFFERS[:3], OFFERS[3:]
        )
    assert monitors.city_hours(warehouse).read().first().offers == 3


def test_extraction_handles_huge_char_refs_and_new_checkpoints(
    warehouse, under_new_checkpoints
):
    # Synthetic, deliberately malformed HTML with an oversized numeric character reference.
    char_ref = f"&#{'9' * 5_000};"
    html = f'<div data-testid="property-card" title="{char_ref}"><div data-testid="title">A{char_ref}B'
    page = (1, "Huế", date(2025, 12, 5), datetime(2025, 11, 27), html)
    under_new_checkpoints(
        ingest.extract_offers, schemas.RESULT_PAGES, [page], [page, page]
    )
    assert (
        collect_sorted_rows(warehouse.raw.read().select("hotel_name"))
        == [("A\ufffdB",)] * 3
    )


def test_micro_batch_writes_only_changed_sessions(spark, warehouse, tmp_path):
    def make_offers_at(*times: str):
        offers = [make_raw_offer(crawl_time=f"2025-11-27 {time}:00") for time in times]
        return create_df(spark, schemas.RAW_BATCHES, offers)

    chunks = [
        make_offers_at("01:00", "05:00", "06:00", "09:00"),
        make_offers_at("05:30"),
    ]
    backfill(monitors.track_crawl_sessions, warehouse, str(tmp_path / "inbox"), chunks)
    table = monitors.crawl_sessions(warehouse)
    written_df = spark.read.parquet(
        f"{table.folder.path}/{table.folder.finished_write()}"
    )
    assert collect_sorted_rows(written_df.select("offers", "removed")) == [
        (3, False),
        (3, True),
    ]
    assert collect_sorted_rows(table.read().select("offers")) == [(1,), (1,), (3,)]


@pytest.mark.parametrize("ids", [[], [5], [1, 2], [-(2**63), 0, 0, 2**63 - 1]])
def test_split_into_ranges_returns_each_row_once_in_order(spark, ids):
    chunks = split_into_ranges(create_df(spark, "id long", zip(ids)), "id")
    assert [
        value for chunk in chunks for (value,) in sorted(collect_sorted_rows(chunk))
    ] == ids
