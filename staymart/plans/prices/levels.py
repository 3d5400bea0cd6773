"""Price level reports: city aggregates, weekend and holiday premiums, and quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    grouping_id,
    isnull,
    percentile_approx,
    when,
)

from staymart.functions.conditions import any_of, all_not_null
from staymart.functions.dates import is_weekend_day
from staymart.operators.joins import join_null_safe, join_lookup
from staymart.operators.quantiles import (
    median_of,
    exact_medians,
    ranked_values,
    value_at_rank,
)
from staymart.plans.prices.sightings import filter_plausible_facts
from staymart.plans.star.facts import with_hotel
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize

BAND_PERCENTILES = {"p10": 10, "p50": 50, "p90": 90, "p99": 99}

# Spark's quantile sketch stores doubles, which can only distinguish all integers below this magnitude.
MAX_EXACT_DOUBLE_INT = 2**53


def aggregate_city_night_prices(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute offer and hotel counts and the min, median, mean and max price per city and night."""
    group_cols = ["city", "checkin_date_key"]
    valid_facts = filter_plausible_facts(facts).select(
        "hotel_key", "checkin_date_key", "price_vnd"
    )
    offers = with_hotel(valid_facts, hotels, "city")
    stats = offers.groupBy(*group_cols).agg(
        count("*").alias("offers"),
        count_distinct("hotel_key").alias("hotels"),
        F.min("price_vnd").alias("min_price"),
        avg("price_vnd").alias("mean_price"),
        F.max("price_vnd").alias("max_price"),
    )
    price_cols = [f"{stat}_price" for stat in ("min", "median", "mean", "max")]
    medians = exact_medians(offers, group_cols, "price_vnd", "median_price")
    return join_null_safe(stats, medians, group_cols).select(
        *group_cols, "offers", "hotels", *price_cols
    )


def build_price_cube(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Build a cube of offer count, hotel count and mean price by city, weekend flag and holiday flag.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 are set when the respective column is rolled up.
    """
    flags = ["checkin_is_weekend", "checkin_is_peak_holiday"]
    # Pre-aggregate to a few rows per hotel, because the cube expands each input row into eight.
    per_hotel = (
        filter_plausible_facts(facts)
        .groupBy("hotel_key", *flags)
        .agg(
            count("*").alias("count"),
            F.sum(col("price_vnd").cast("double")).alias("sum"),
        )
        .join(hotels.select("hotel_key", "city"), "hotel_key")
    )
    cube = per_hotel.cube("city", *flags).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("offers"),
        count_distinct("hotel_key").alias("hotels"),
        (F.sum("sum") / F.sum("count")).alias("mean_price"),
    )
    return cube.select("rolled_up", "city", *flags, "offers", "hotels", "mean_price")


def weekend_premium(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compare each hotel's median weekend and weekday prices, using the check-in date, not the stored flag."""
    offers = filter_plausible_facts(facts).withColumn(
        "weekend", is_weekend_day("checkin_date_key")
    )
    medians = exact_medians(
        offers, ["hotel_key", "weekend"], "price_vnd", "price", count="offers"
    )
    day_types = {"weekend": col("weekend"), "weekday": ~col("weekend")}
    pivoted = medians.groupBy("hotel_key").agg(
        *(
            F.max(when(condition, col(measure))).alias(f"{day_type}_{measure}")
            for measure in ("offers", "price")
            for day_type, condition in day_types.items()
        )
    )
    return (
        hotels.select("hotel_key", *HOTEL_NATURAL_KEY)
        .join(pivoted.fillna(0, ["weekend_offers", "weekday_offers"]), "hotel_key")
        .withColumn("price_ratio", col("weekend_price") / col("weekday_price"))
    )


def compute_holiday_premium(facts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compare hotels' holiday prices with their own non-holiday medians, per city and peak holiday."""
    group_cols = ["city", "checkin_date_key"]
    holiday_date = when(col("checkin_is_peak_holiday"), col("checkin_date_key"))
    offers = filter_plausible_facts(facts).withColumn("holiday", holiday_date)
    medians = exact_medians(offers, ["hotel_key", "holiday"], "price_vnd", "price")
    baseline = F.max(when(isnull("holiday"), col("price")))
    ratios = medians.select(
        "hotel_key",
        col("holiday").alias("checkin_date_key"),
        (col("price") / baseline.over(Window.partitionBy("hotel_key"))).alias("ratio"),
    ).dropna()
    return (
        ranked_values(ratios.join(hotels, "hotel_key"), group_cols, "ratio")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("hotels"),
            F.sum(when(col("ratio") > 1, col("copies")).otherwise(0)).alias(
                "dearer_hotels"
            ),
            median_of("ratio").alias("median_ratio"),
        )
    )


def estimate_price_quantiles(
    staging: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate four price percentiles per city and night, each an observed price within ``rank_error``.

    Uses a mergeable sketch in a single pass. Falls back to exact ranking only for groups with an
    estimate too large for the sketch's precision (a malformed price made of concatenated numbers).
    """
    group_cols = ["city", "checkin_date"]
    offers = staging.select(*group_cols, "price_vnd").filter(
        all_not_null(*group_cols, "price_vnd")
    )
    probabilities = [percentile / 100 for percentile in BAND_PERCENTILES.values()]
    approx_quantiles = percentile_approx(
        "price_vnd", probabilities, int(1 / rank_error)
    )
    estimates = materialize(
        offers.groupBy(*group_cols).agg(
            count("*").alias("offers"),
            *(
                approx_quantiles[i].alias(name)
                for i, name in enumerate(BAND_PERCENTILES)
            ),
        )
    )
    is_imprecise = any_of(
        F.abs(col(p).cast("double")) >= MAX_EXACT_DOUBLE_INT for p in BAND_PERCENTILES
    )
    imprecise_groups = estimates.filter(is_imprecise).select(*group_cols)
    if imprecise_groups.isEmpty():
        return estimates

    ranked = ranked_values(
        join_lookup(offers, imprecise_groups, group_cols, "semi"),
        group_cols,
        "price_vnd",
    )
    exact = ranked.groupBy(*group_cols).agg(
        F.sum("copies").alias("offers"),
        *(
            value_at_rank("price_vnd", ceil(col("total") * percentile / 100)).alias(
                name
            )
            for name, percentile in BAND_PERCENTILES.items()
        ),
    )
    return estimates.filter(~is_imprecise).unionByName(exact)
