"""Streaming ingestion: pages into raw offers, and raw offers into staging or the star schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.dates import parse_timestamp, utc_day
from staymart.functions.hashing import DIGEST_COLUMNS, digest
from staymart.operators.joins import join_lookup
from staymart.plans.collection.offers import pages_to_raw
from staymart.plans.star.facts import build_facts
from staymart.plans.star.incremental import upsert_dimensions
from staymart.plans.star.staging import (
    get_accepted_offers,
    get_quarantined_offers,
    rejected_offers,
    build_staging,
)
from staymart.schemas import DATE, LONG, RAW, RAW_BATCHES, build_schema
from staymart.scratch import materialize
from staymart.session import run_concurrently
from staymart.sources.batches import is_in_load_date_range
from staymart.sources.table import Table
from staymart.sources.warehouse import Warehouse
from staymart.streaming.sinks import build_foreach_batch_writer
from staymart.vocabulary import PEAK_HOLIDAY_DATES

FIRST_DELIVERIES_SCHEMA = build_schema(
    *RAW_BATCHES, digest_high=LONG, digest_low=LONG, crawl_day=DATE
)


def extract_offers(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Extract offers from incoming result pages and append them to the raw table."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        warehouse.raw.append(pages_to_raw(batch_df), tag)

    return build_foreach_batch_writer(pages, warehouse, "pages", process_batch)


def stage_offers(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each incoming priced offer to the staging or rejects table exactly once."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.staging.append(build_staging(batch_df), tag),
            lambda: warehouse.rejects.append(rejected_offers(batch_df), tag),
        )

    return build_foreach_batch_writer(raw, warehouse, "staging", process_batch)


def refresh_star(
    raw: DataFrame, warehouse: Warehouse, holidays: Sequence[date] = PEAK_HOLIDAY_DATES
) -> DataStreamWriter:
    """Update staging, dimensions and facts per micro-batch, using the incremental refresh rules."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        staged, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.staging.append(get_accepted_offers(batch_df), tag),
            lambda: warehouse.rejects.append(get_quarantined_offers(batch_df), tag),
        )
        hotels, dates = upsert_dimensions(warehouse, staged, holidays)
        warehouse.facts.append(build_facts(staged, hotels, dates), tag)

    return build_foreach_batch_writer(raw, warehouse, "star", process_batch)


def first_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the offers written by :func:`drop_redelivered`."""
    return _get_deliveries_table(warehouse).read().select(*RAW_BATCHES.names)


def drop_redelivered(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate offers across batches, keeping all copies from each offer's first batch.

    Batches must arrive in ascending order, whole or in parts. The output table is the job's state.
    Spark's built-in deduplication is unsuitable: it also drops duplicates within the first batch.
    """
    table = _get_deliveries_table(warehouse)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        crawl_day = utc_day(parse_timestamp("crawl_time")).alias("crawl_day")
        offers = batch_df.select("*", *digest(*RAW.names), crawl_day)
        # Duplicates share a crawl time, so predicate pushdown can skip history for all other days.
        in_date_range = is_in_load_date_range(batch_df, crawl_day, "crawl_day")
        existing_offers = table.read().filter(in_date_range | isnull("crawl_day"))
        redelivered = materialize(
            offers.unionByName(existing_offers)
            .groupBy(*DIGEST_COLUMNS)
            .agg(
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
            )
            .filter(col("first_batch") < col("last_batch"))
        )
        in_first_batch = col("batch_id") == coalesce("first_batch", "batch_id")
        first_deliveries = join_lookup(
            offers, redelivered, DIGEST_COLUMNS, "left"
        ).filter(in_first_batch)
        table.append(first_deliveries, tag)

    return build_foreach_batch_writer(raw, warehouse, "deliveries", process_batch)


def _get_deliveries_table(warehouse: Warehouse) -> Table:
    return warehouse.table("first_deliveries", FIRST_DELIVERIES_SCHEMA)
