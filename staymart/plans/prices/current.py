"""Current price reports. A hotel night's current price comes from its latest observation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    max_by,
    min_by,
    negative,
    struct,
    unix_date,
)

from staymart.operators.joins import join_lookup
from staymart.operators.ordered import value_band, with_running_aggregate
from staymart.operators.picking import first_per_group, top_per_group
from staymart.plans.prices.sightings import (
    is_rated,
    get_latest_observations,
    filter_plausible_offers,
)
from staymart.schemas import HOTEL_NATURAL_KEY, HOTEL_NIGHT_KEY
from staymart.scratch import materialize

CITY_NIGHT_KEY = ["city", "checkin_date"]


def get_latest_prices(staging: DataFrame) -> DataFrame:
    """Return the latest price, price range and observation count for each hotel night."""
    observations = (
        filter_plausible_offers(staging)
        .groupBy(*HOTEL_NIGHT_KEY, "crawl_time")
        .agg(F.min("price_vnd").alias("lowest"), F.max("price_vnd").alias("highest"))
    )
    return observations.groupBy(*HOTEL_NIGHT_KEY).agg(
        F.max("crawl_time").alias("crawl_time"),
        max_by("lowest", "crawl_time").alias("price_vnd"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        count("*").alias("sightings"),
    )


def find_cheapest_hotels(staging: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cheapest hotels per city and night, breaking ties by hotel name."""
    latest = get_latest_observations(staging)
    cheapest = top_per_group(latest, CITY_NIGHT_KEY, ["price_vnd", "hotel_name"], top_n)
    return cheapest.select(
        *CITY_NIGHT_KEY, "place", "hotel_name", "price_vnd", "crawl_time"
    )


def find_cheapest_stays(staging: DataFrame, nights: int = 3) -> DataFrame:
    """Return each hotel's cheapest stay of consecutive priced nights, breaking ties by earliest check-in."""
    # Each hotel has one row per night here, so the number of dates bounds the window partition size.
    hotel_window = Window.partitionBy(*HOTEL_NATURAL_KEY).orderBy(
        unix_date("checkin_date")
    )
    stay_window = hotel_window.rangeBetween(0, nights - 1)
    stays = get_latest_observations(staging).withColumns(
        {
            "total": F.sum("price_vnd").over(stay_window),
            "priced_nights": count("*").over(stay_window),
        }
    )
    return (
        stays.filter(col("priced_nights") == nights)
        .groupBy(*HOTEL_NATURAL_KEY)
        .agg(
            min_by("checkin_date", struct("total", "checkin_date")).alias(
                "first_night"
            ),
            F.min("total").alias("total_price"),
            count("*").alias("stays"),
        )
    )


def compute_pareto_frontier(staging: DataFrame) -> DataFrame:
    """Return the current offers that are Pareto-optimal on price and rating, per city and night."""
    rated = filter_plausible_offers(staging).filter(is_rated("rating"))
    order_by = [desc("crawl_time"), "price_vnd", desc("rating")]
    latest = first_per_group(rated, HOTEL_NIGHT_KEY, order_by)
    offers = materialize(
        latest.select(*CITY_NIGHT_KEY, "hotel_name", "price_vnd", "rating")
    )
    # In descending rating order, keep each rating's cheapest offer if it lowers the running minimum price.
    min_prices = offers.groupBy(*CITY_NIGHT_KEY, "rating").agg(
        F.min("price_vnd").alias("price_vnd")
    )
    neg_rating = negative("rating")
    price = col("price_vnd")
    windowed = with_running_aggregate(
        min_prices, CITY_NIGHT_KEY, [neg_rating], value_band(neg_rating), F.min, price
    )
    frontier = windowed.filter(isnull("before") | (price < col("before"))).select(
        *min_prices.columns
    )
    return join_lookup(offers, frontier, min_prices.columns, "semi").select(
        *offers.columns
    )
