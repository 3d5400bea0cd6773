"""Shared filters and base datasets for the price reports.

An *observation* is the lowest price for a hotel night (hotel and check-in date) at one crawl time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, negative, struct

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import parse_date, parse_timestamp
from staymart.functions.text import clean_text
from staymart.operators.quantiles import exact_medians
from staymart.schemas import HOTEL_NATURAL_KEY, HOTEL_NIGHT_KEY
from staymart.vocabulary import MAX_RATING, MAX_PRICE, MIN_PRICE


def is_plausible(price: Column) -> Column:
    """Check whether a nightly price is in the plausible range, to exclude parsing errors."""
    return price.between(MIN_PRICE, MAX_PRICE)


def is_rated(rating_col: str) -> Column:
    """Check whether the column holds a valid guest rating."""
    return (col(rating_col) > 0) & (col(rating_col) <= MAX_RATING)


def filter_plausible_facts(facts: DataFrame) -> DataFrame:
    """Keep fact rows with a plausible price."""
    return facts.filter(is_plausible(col("price_vnd")))


def get_hotels_with_median_price(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add each hotel's ``median_price`` over its plausible prices, dropping hotels that have none."""
    medians = exact_medians(
        filter_plausible_facts(facts), ["hotel_key"], "price_vnd", "median_price"
    )
    return hotels.join(medians, "hotel_key")


def filter_plausible_offers(staging: DataFrame) -> DataFrame:
    """Keep staged offers with a complete hotel night key, a crawl time and a plausible price."""
    return staging.filter(
        all_not_null(*HOTEL_NIGHT_KEY, "crawl_time") & is_plausible(col("price_vnd"))
    )


def get_observations(staging: DataFrame) -> DataFrame:
    """Return the lowest plausible price per hotel night and crawl time."""
    grouped = filter_plausible_offers(staging).groupBy(*HOTEL_NIGHT_KEY, "crawl_time")
    return grouped.agg(F.min("price_vnd").alias("price_vnd"))


def get_latest_observations(staging: DataFrame, *periods: Column) -> DataFrame:
    """Return the latest observation per hotel night, also grouped by ``periods`` if given."""
    latest_then_cheapest = struct(
        "crawl_time", negative("price_vnd").alias("minus_price")
    )
    return (
        filter_plausible_offers(staging)
        .groupBy(*HOTEL_NIGHT_KEY, *periods)
        .agg(F.max(latest_then_cheapest).alias("last"))
        .select("*", "last.crawl_time", negative("last.minus_price").alias("price_vnd"))
        .drop("last")
    )


def parse_raw_hotel_nights(raw: DataFrame) -> DataFrame:
    """Parse raw offers, including sold-out ones, and drop those without a hotel or check-in date.

    ``crawl_time`` is null if it cannot be parsed, and ``price_vnd`` remains a string.
    """
    parsed_cols = {
        "hotel_name": clean_text("hotel_name"),
        "checkin_date": parse_date("checkin_date"),
        "crawl_time": parse_timestamp("crawl_time"),
    }
    return (
        raw.filter(all_not_null(*HOTEL_NATURAL_KEY))
        .withColumns(parsed_cols)
        .filter(all_not_null("checkin_date"))
    )
