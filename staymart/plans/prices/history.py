"""Price history reports that track each hotel night's price across crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from staymart.functions.dates import utc_day
from staymart.operators.ordered import (
    as_of_join,
    hot_time_band,
    time_band,
    with_lag_lead,
)
from staymart.operators.sizes import in_hot_group, materialize_if_large
from staymart.plans.prices.sightings import get_latest_observations, get_observations
from staymart.schemas import HOTEL_NIGHT_KEY
from staymart.scratch import materialize

MICROSECONDS_PER_HOUR = 3_600_000_000


def price_changes(staging: DataFrame) -> DataFrame:
    """Return observations whose price differs from the previous observation of the same hotel night."""
    lag_cols = {
        "previous_time": ("crawl_time", -1),
        "previous_price": ("price_vnd", -1),
    }
    observations = materialize_if_large(get_observations(staging))
    bucket = hot_time_band(observations, HOTEL_NIGHT_KEY, "crawl_time")
    return (
        with_lag_lead(observations, HOTEL_NIGHT_KEY, "crawl_time", bucket, lag_cols)
        .withColumn("change_vnd", col("price_vnd") - col("previous_price"))
        .filter(col("change_vnd") != 0)
    )


def detect_flash_sales(staging: DataFrame, min_drop_pct: int = 20) -> DataFrame:
    """Find temporary drops at least ``min_drop_pct`` percent below both the previous and next price."""
    changes = materialize(price_changes(staging))
    lead_cols = {"ended_at": ("crawl_time", 1), "price_after": ("price_vnd", 1)}
    bucket = hot_time_band(changes, HOTEL_NIGHT_KEY, "crawl_time")
    baseline = least("previous_price", "price_after")
    return (
        with_lag_lead(changes, HOTEL_NIGHT_KEY, "crawl_time", bucket, lead_cols)
        .filter(
            isnotnull("ended_at")
            & (col("price_vnd") * 100 <= baseline * (100 - min_drop_pct))
        )
        .select(
            *HOTEL_NIGHT_KEY,
            col("crawl_time").alias("started_at"),
            "ended_at",
            col("previous_price").alias("price_before"),
            col("price_vnd").alias("sale_price"),
            "price_after",
        )
    )


def earlier_prices(staging: DataFrame, hours: int = 168) -> DataFrame:
    """Compare each observation with the hotel night's latest one from at least ``hours`` hours earlier."""
    observations = materialize_if_large(get_observations(staging))
    is_hot = in_hot_group(observations, HOTEL_NIGHT_KEY)
    renames = {"crawl_time": "earlier_time", "price_vnd": "earlier_price"}
    # Use epoch microseconds, as interval arithmetic is affected by DST in the session time zone.
    crawl_us = unix_micros("crawl_time")
    lookback_us = hours * MICROSECONDS_PER_HOUR

    window = Window.partitionBy(*HOTEL_NIGHT_KEY).orderBy(crawl_us)
    lookback_window = window.rangeBetween(Window.unboundedPreceding, -lookback_us)
    regular_rows = observations.filter(~is_hot).withColumns(
        {name: last(source).over(lookback_window) for source, name in renames.items()}
    )
    history = observations.filter(is_hot).withColumnsRenamed(renames)
    cutoff = timestamp_micros(crawl_us - lookback_us)
    hot_rows = as_of_join(
        observations.filter(is_hot),
        history,
        HOTEL_NIGHT_KEY,
        cutoff,
        "earlier_time",
        time_band,
    )
    combined = regular_rows.unionByName(hot_rows)
    return combined.withColumn("price_ratio", col("price_vnd") / col("earlier_price"))


def build_daily_snapshots(staging: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Build daily closing prices from each hotel night's first observation to its last.

    Days without observations are forward-filled with the last known price for up to ``max_age_days``.
    """
    closing_prices = get_latest_observations(
        staging, utc_day("crawl_time").alias("day")
    )
    next_day = lead("day").over(Window.partitionBy(*HOTEL_NIGHT_KEY).orderBy("day"))
    fill_days = least(zeroifnull(datediff(next_day, "day") - 1), lit(max_age_days))
    return (
        closing_prices.withColumn("carried", fill_days)
        .withColumn("age_days", explode(sequence(lit(0), "carried")))
        .withColumn("snapshot_day", date_add("day", "age_days"))
        .select(*HOTEL_NIGHT_KEY, "snapshot_day", "price_vnd", "age_days")
    )
