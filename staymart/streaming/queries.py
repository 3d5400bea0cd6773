"""Queries that run the streaming jobs against a data directory.

Each query feeds an input table to its job in chunks, stopping and restarting the job after each
chunk, and returns the job's final output from a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from staymart.schemas import RAW
from staymart.scratch import new_scratch_path
from staymart.sources.inputs import read_table
from staymart.sources.warehouse import Warehouse, create_temp_warehouse
from staymart.streaming import ingest, monitors, prices
from staymart.streaming.inbox import StreamJob, split_into_ranges, backfill


def _run_stream(
    job: StreamJob,
    spark: SparkSession,
    sf_dir: str,
    table: str = "raw_offers",
    by: str = "batch_id",
) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    chunks = split_into_ranges(read_table(spark, sf_dir, table), by)
    backfill(job, warehouse, new_scratch_path(spark, "inbox"), chunks)
    return warehouse


def stream_pages_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table loaded from a stream of result pages."""
    warehouse = _run_stream(
        ingest.extract_offers, spark, sf_dir, "result_pages", "page_id"
    )
    return warehouse.raw.read("page_id", "card_pos").select(
        "page_id", "card_pos", *RAW.names
    )


def stream_stage_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging table loaded from a stream of raw offers."""
    return _run_stream(ingest.stage_offers, spark, sf_dir).staging.read("batch_id")


def stream_star_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel with its fact row count after a streaming refresh of the star schema."""
    warehouse = _run_stream(ingest.refresh_star, spark, sf_dir)
    counts = (
        warehouse.facts.read().groupBy("hotel_key").agg(count("*").alias("fact_rows"))
    )
    return (
        warehouse.hotels.read().join(counts, "hotel_key", "left").fillna(0, "fact_rows")
    )


def stream_drop_redelivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw offers, excluding those already delivered in an earlier batch."""
    return ingest.first_deliveries(_run_stream(ingest.drop_redelivered, spark, sf_dir))


def stream_price_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current price or sold-out status for each hotel and night."""
    return prices.price_board(
        _run_stream(prices.update_price_board, spark, sf_dir)
    ).read()


def stream_price_drop_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for batches that price a hotel night at least 10% below its previous low."""
    return prices.price_drop_alerts(
        _run_stream(prices.alert_price_drops, spark, sf_dir)
    ).read()


def stream_city_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return offer counts per city and crawl hour."""
    return monitors.city_hours(
        _run_stream(monitors.count_city_hours, spark, sf_dir)
    ).read()


def stream_crawl_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's crawl sessions with their start time, end time and offer counts."""
    return monitors.crawl_sessions(
        _run_stream(monitors.track_crawl_sessions, spark, sf_dir)
    ).read()
