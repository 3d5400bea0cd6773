"""Streaming price jobs: the latest price per hotel and night, and price drop alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    isnull,
    negative,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import parse_date
from staymart.functions.text import parse_amount
from staymart.plans.prices.sightings import is_plausible, parse_raw_hotel_nights
from staymart.schemas import (
    BOOLEAN,
    DATE,
    HOTEL_NIGHT_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from staymart.sources.batches import is_in_load_date_range
from staymart.sources.table import Table
from staymart.sources.warehouse import Warehouse
from staymart.streaming.sinks import build_foreach_batch_writer, build_upsert_writer
from staymart.vocabulary import SOLD_OUT

HOTEL_NIGHT_SCHEMA = build_schema(city=STRING, hotel_name=STRING, checkin_date=DATE)
PRICE_BOARD_SCHEMA = build_schema(
    *HOTEL_NIGHT_SCHEMA, crawl_time=TIMESTAMP, price_vnd=LONG, sold_out=BOOLEAN
)
RECORD_LOWS_SCHEMA = build_schema(
    *HOTEL_NIGHT_SCHEMA, batch_id=LONG, new_low=LONG, previous_low=LONG
)


def price_board(warehouse: Warehouse) -> Table:
    """Return the table maintained by :func:`update_price_board`."""
    return warehouse.table("price_board", PRICE_BOARD_SCHEMA, HOTEL_NIGHT_KEY)


def update_price_board(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each hotel night's lowest price, or sold-out status, at its latest crawl time."""
    offers = parse_raw_hotel_nights(raw).withColumn(
        "minus_price", -_parse_plausible_price()
    )
    is_priced_or_sold_out = isnotnull("minus_price") | (col("price_vnd") == SOLD_OUT)
    # Nulls sort lowest, so any price takes precedence over sold-out at the same crawl time.
    latest_prices = (
        offers.filter(isnotnull("crawl_time") & is_priced_or_sold_out)
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(F.max(struct("crawl_time", "minus_price")).alias("newest"))
        .select(*HOTEL_NIGHT_KEY, "newest.*")
        .withColumn("price_vnd", negative("minus_price"))
        .withColumn("sold_out", isnull("price_vnd"))
    )
    return build_upsert_writer(
        latest_prices, warehouse, "price_board", price_board(warehouse)
    )


def price_drop_alerts(warehouse: Warehouse) -> Table:
    """Return the table that :func:`alert_price_drops` appends to."""
    return warehouse.table("price_drop_alerts", RECORD_LOWS_SCHEMA)


def alert_price_drops(
    raw: DataFrame, warehouse: Warehouse, percent: int = 10
) -> DataStreamWriter:
    """Alert when a hotel night's price is at least ``percent`` below its low in earlier batches.

    Batches must arrive whole and in ascending order. Only record lows are stored as state.
    """
    lows_table = warehouse.table("record_lows", RECORD_LOWS_SCHEMA)
    alerts_table = price_drop_alerts(warehouse)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_lows = lows_table.append(
            _find_record_lows(batch_df, lows_table.read()), tag
        )
        meets_threshold = col("new_low") * 100 <= col("previous_low") * (100 - percent)
        alerts_table.append(new_lows.filter(meets_threshold), tag)

    return build_foreach_batch_writer(raw, warehouse, "lows", process_batch)


def _find_record_lows(raw: DataFrame, stored_lows: DataFrame) -> DataFrame:
    """Return a row per hotel night and batch in ``raw`` that sets a first price or a new low."""
    prices = parse_raw_hotel_nights(raw).select(
        *HOTEL_NIGHT_KEY, "batch_id", _parse_plausible_price().alias("low")
    )
    # Past check-in dates are no longer crawled, so predicate pushdown can skip their rows.
    lows_in_range = stored_lows.filter(
        is_in_load_date_range(raw, parse_date("checkin_date"), "checkin_date")
    )
    # With a null batch_id, a hotel night's stored lows aggregate into one row that sorts first.
    previous_lows = lows_in_range.select(*HOTEL_NIGHT_KEY, col("new_low").alias("low"))
    window_spec = Window.partitionBy(*HOTEL_NIGHT_KEY).orderBy(
        asc_nulls_first("batch_id")
    )
    preceding_window = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return (
        prices.unionByName(previous_lows, allowMissingColumns=True)
        .groupBy(*HOTEL_NIGHT_KEY, "batch_id")
        .agg(F.min("low").alias("new_low"))
        .withColumn("previous_low", F.min("new_low").over(preceding_window))
        .filter(all_not_null("batch_id", "new_low"))
        .filter(isnull("previous_low") | (col("new_low") < col("previous_low")))
    )


def _parse_plausible_price() -> Column:
    price = parse_amount("price_vnd")
    return when(is_plausible(price), price)
