"""Price positioning reports that compare each hotel's median price with others in its city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    isnotnull,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from staymart.operators.joins import join_lookup
from staymart.operators.nearest import nearest_peers
from staymart.operators.quantiles import median_of, ranked_values
from staymart.plans.prices.sightings import get_hotels_with_median_price, is_rated
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize


def rank_hotels_by_price(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rank each city's hotels by ascending median price and compute their ratio to the city median."""
    columns = ["hotel_key", *HOTEL_NATURAL_KEY, "median_price"]
    # Wrap the city in a struct to make the join key null-safe.
    city_key = struct("city").alias("market")
    hotel_prices = materialize(
        get_hotels_with_median_price(facts, hotels).select(*columns, city_key)
    )
    ranks = materialize(ranked_values(hotel_prices, ["market"], "median_price"))
    city_medians = ranks.groupBy("market").agg(
        median_of("median_price").alias("city_price")
    )
    ranked = join_lookup(hotel_prices, ranks, ["market", "median_price"])
    return join_lookup(ranked, city_medians, ["market"]).select(
        *columns,
        col("total").alias("city_hotels"),
        (col("below") + 1).alias("price_rank"),
        (col("median_price") / col("city_price")).alias("ratio_to_city"),
    )


def find_comparable_hotels(
    facts: DataFrame,
    hotels: DataFrame,
    num_peers: int = 5,
    rating_tolerance_tenths: int = 3,
) -> DataFrame:
    """Find each rated hotel's nearest neighbors by price among similarly rated hotels in its city."""
    rated = hotels.filter(isnotnull("city") & is_rated("latest_rating"))
    candidates = get_hotels_with_median_price(facts, rated).select(
        "city",
        col("hotel_key").alias("id"),
        F.round(col("latest_rating") * 10).cast("int").alias("level"),
        col("median_price").alias("value"),
    )
    peers = nearest_peers(
        materialize(candidates), ["city"], rating_tolerance_tenths, num_peers
    )
    return peers.toDF("hotel_key", "place", "rival_key", "price_gap")


def regress_price_on_rating(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of hotels' log median price on rating, per city."""
    hotel_prices = get_hotels_with_median_price(
        facts, hotels.filter(is_rated("latest_rating"))
    )
    x = col("latest_rating")
    y = log("median_price")
    # Compare min and max, as floating-point error can give a constant column a nonzero variance.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return hotel_prices.groupBy("city").agg(
        count("*").alias("hotels"),
        when(x_varies, regr_slope(y, x)).alias("slope"),
        when(x_varies, regr_intercept(y, x)).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
