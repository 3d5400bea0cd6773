"""Run each load step in isolation on a full table from a data directory. Nothing is written.

Value conversion steps return one row per distinct input, with its row count and the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, posexplode

from staymart import schemas
from staymart.functions import dates, text
from staymart.functions.conditions import all_not_null
from staymart.operators.numbering import with_row_numbers
from staymart.plans.collection import offers, searches
from staymart.plans.star import facts, hotels, staging
from staymart.plans.star.dates import (
    STAY_DATE_COLUMNS,
    unpivot_stay_dates,
    get_observed_labels,
)
from staymart.sources.inputs import read_table, read_tables


def _convert_distinct_values(df: DataFrame, column: str, *results: Column) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("row_count")).select("*", *results)


def _convert_raw_column(
    spark: SparkSession, sf_dir: str, column: str, result: Column
) -> DataFrame:
    return _convert_distinct_values(
        read_table(spark, sf_dir, "raw_offers"), column, result.alias("result")
    )


def _convert_stay_dates(
    spark: SparkSession, sf_dir: str, *results: Column
) -> DataFrame:
    stay_date = explode(array(*STAY_DATE_COLUMNS)).alias("date_key")
    stay_dates = read_table(spark, sf_dir, "stg_offers").select(stay_date)
    return _convert_distinct_values(stay_dates, "date_key", *results)


def search_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored page's search parameters and the URL to refetch it."""
    pages = read_table(spark, sf_dir, "result_pages").select(
        "page_id", "city", "checkin_date"
    )
    return searches.with_request(pages.filter(all_not_null("city", "checkin_date")))


def stamp_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each fetch time to the crawl time stored in the raw table."""
    pages = read_table(spark, sf_dir, "result_pages")
    return _convert_distinct_values(
        pages, "fetched_at", dates.stamp_time("fetched_at").alias("result")
    )


def fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every hotel card with placeholders for missing fields, before any trimming."""
    pages = read_table(spark, sf_dir, "result_pages").select("page_id", "html")
    return offers.extract_all_cards(pages).fillna(offers.FILL_VALUES)


def conform_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the raw offers to the collector's schema of nine string columns."""
    return schemas.conform_to_schema(
        read_table(spark, sf_dir, "raw_offers"), schemas.RAW
    )


def filter_priced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the priced raw offers, which are the input to staging."""
    return staging.filter_priced(read_table(spark, sf_dir, "raw_offers"))


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim each raw hotel name."""
    return _convert_raw_column(
        spark, sf_dir, "hotel_name", text.clean_text("hotel_name")
    )


def parse_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each price string into a numeric amount."""
    return _convert_raw_column(
        spark, sf_dir, "price_vnd", text.parse_amount("price_vnd")
    )


def parse_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each rating string into a numeric rating."""
    return _convert_raw_column(spark, sf_dir, "rating", text.parse_rating("rating"))


def split_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each review text into lines, numbered from 0."""
    lines = posexplode(text.split_lines("review_text")).alias("line_no", "line")
    return _convert_distinct_values(
        read_table(spark, sf_dir, "raw_offers"), "review_text", lines
    )


def review_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the review score label from each review text."""
    label = text.review_label(text.split_lines("review_text"))
    return _convert_raw_column(spark, sf_dir, "review_text", label)


def review_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the review count from each review text."""
    count = text.review_count(text.split_lines("review_text"))
    return _convert_raw_column(spark, sf_dir, "review_text", count)


def parse_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each check-in string into a date, or null if it is invalid."""
    return _convert_raw_column(
        spark, sf_dir, "checkin_date", dates.parse_date("checkin_date")
    )


def parse_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each crawl time string into a timestamp, or null if it is invalid."""
    return _convert_raw_column(
        spark, sf_dir, "crawl_time", dates.parse_timestamp("crawl_time")
    )


def latest_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest staged attributes for each hotel, with their observation time."""
    return hotels.get_latest_members(
        hotels.get_observed_members(read_table(spark, sf_dir, "stg_offers"))
    )


def assign_surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the surrogate key assigned to each staged hotel on an initial load."""
    natural_keys = (
        read_table(spark, sf_dir, "stg_offers")
        .select(*schemas.HOTEL_NATURAL_KEY)
        .distinct()
    )
    return with_row_numbers(natural_keys, schemas.HOTEL_NATURAL_KEY, "hotel_key")


def new_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hotels that the next merge would insert into the dimension."""
    staged, existing = read_tables(spark, sf_dir, "stg_offers", "dim_hotels")
    return hotels.find_new_members(hotels.get_incoming_hotels(staged), existing)


def stack_date_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the candidate weekday labels for each date, across check-in and check-out roles."""
    return unpivot_stay_dates(read_table(spark, sf_dir, "stg_offers")).distinct()


def one_value_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observed weekday label selected for each date."""
    return get_observed_labels(read_table(spark, sf_dir, "stg_offers"))


def format_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each stay date as a string."""
    return _convert_stay_dates(
        spark, sf_dir, dates.format_date("date_key").alias("result")
    )


def date_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the day, month and year from each stay date."""
    return _convert_stay_dates(spark, sf_dir, *dates.date_parts("date_key"))


def weekday_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each stay date's weekday label from the calendar."""
    return _convert_stay_dates(
        spark, sf_dir, dates.weekday_label("date_key").alias("result")
    )


def flag_peak_holiday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each stay date is a peak holiday."""
    return _convert_stay_dates(
        spark, sf_dir, dates.is_peak_holiday("date_key").alias("result")
    )


def flag_weekend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each observed day-of-week label is a weekend day."""
    is_weekend = dates.is_weekend_label("day_of_week").alias("result")
    return _convert_distinct_values(
        read_table(spark, sf_dir, "stg_offers"), "day_of_week", is_weekend
    )


def lookup_surrogate_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged offers that match a hotel in the dimension, with its surrogate key."""
    return facts.with_hotel_key(*read_tables(spark, sf_dir, "stg_offers", "dim_hotels"))


def join_date_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join the staged offers to the date dimension for both check-in and check-out."""
    joined = facts.with_date_roles(
        *read_tables(spark, sf_dir, "stg_offers", "dim_date")
    )
    return joined.select(*schemas.HOTEL_NATURAL_KEY, *schemas.FACT_PRICES.names[1:])
