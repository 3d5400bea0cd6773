"""Hotel availability reports. These read the raw table because staging drops sold-out offers.

A hotel night is sold out at a given crawl time only if all of its offers at that time are sold out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, every, struct, when

from staymart.functions.conditions import all_not_null
from staymart.functions.text import has_digit
from staymart.operators.ordered import hot_time_band, with_running_aggregate
from staymart.operators.sizes import materialize_if_large
from staymart.plans.prices.sightings import parse_raw_hotel_nights
from staymart.schemas import HOTEL_NIGHT_KEY
from staymart.vocabulary import SOLD_OUT


def get_availability(raw: DataFrame) -> DataFrame:
    """Flag offers as ``available`` or sold out, dropping those with an unknown status or crawl time."""
    available = when(has_digit("price_vnd"), True).when(
        col("price_vnd") == SOLD_OUT, False
    )
    offers = parse_raw_hotel_nights(raw).select(
        *HOTEL_NIGHT_KEY, "crawl_time", available.alias("available")
    )
    return offers.filter(all_not_null("crawl_time", "available"))


def compute_sold_out_rates(raw: DataFrame) -> DataFrame:
    """Compute sold-out offer counts and the share of hotels last observed sold out, per city and night."""
    return (
        get_availability(raw)
        .groupBy(*HOTEL_NIGHT_KEY)
        .agg(
            count("*").alias("offers"),
            count_if(~col("available")).alias("sold_out_offers"),
            F.max(struct("crawl_time", "available")).alias("last"),
        )
        .groupBy("city", "checkin_date")
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("sold_out_offers").alias("sold_out_offers"),
            count("*").alias("hotels"),
            count_if(~col("last.available")).alias("sold_out_hotels"),
        )
        .withColumn("sold_out_share", col("sold_out_hotels") / col("hotels"))
    )


def sold_out_spells(raw: DataFrame) -> DataFrame:
    """Return each hotel night's periods of consecutive sold-out observations and when availability resumed."""
    sold_out = every(~col("available")).alias("sold_out")
    observations = materialize_if_large(
        get_availability(raw).groupBy(*HOTEL_NIGHT_KEY, "crawl_time").agg(sold_out)
    )
    # Gaps and islands: observations in the same sold-out period share their next available crawl time.
    available_at = when(~col("sold_out"), col("crawl_time"))
    bucket = hot_time_band(observations, HOTEL_NIGHT_KEY, "crawl_time")
    windowed = with_running_aggregate(
        observations,
        HOTEL_NIGHT_KEY,
        [desc("crawl_time")],
        -bucket,
        F.min,
        available_at,
    )
    return (
        windowed.filter("sold_out")
        .groupBy(*HOTEL_NIGHT_KEY, col("before").alias("back_at"))
        .agg(
            F.min("crawl_time").alias("first_seen"),
            F.max("crawl_time").alias("last_seen"),
            count("*").alias("sightings"),
        )
        .select(*HOTEL_NIGHT_KEY, "first_seen", "last_seen", "sightings", "back_at")
    )
