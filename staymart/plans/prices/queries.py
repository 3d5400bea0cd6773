"""Query entry points that run the price reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.prices import (
    availability,
    current,
    history,
    levels,
    positioning,
    trends,
)
from staymart.sources.inputs import read_table, read_tables


def _read_facts_and_hotels(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "fact_prices", "dim_hotels")


def city_night_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return price statistics per city and night."""
    return levels.aggregate_city_night_prices(*_read_facts_and_hotels(spark, sf_dir))


def price_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate prices by city, weekend flag and holiday flag, with all subtotals."""
    return levels.build_price_cube(*_read_facts_and_hotels(spark, sf_dir))


def weekend_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hotel's weekend and weekday prices."""
    return levels.weekend_premium(*_read_facts_and_hotels(spark, sf_dir))


def holiday_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each peak holiday's premium over the same hotels' non-holiday prices."""
    return levels.compute_holiday_premium(*_read_facts_and_hotels(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate price quantiles per city and night."""
    return levels.estimate_price_quantiles(read_table(spark, sf_dir, "stg_offers"))


def hotel_price_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank hotels by median price within each city."""
    return positioning.rank_hotels_by_price(*_read_facts_and_hotels(spark, sf_dir))


def comparable_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's five closest competitors."""
    return positioning.find_comparable_hotels(*_read_facts_and_hotels(spark, sf_dir))


def price_by_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress log price on guest rating for each city."""
    return positioning.regress_price_on_rating(*_read_facts_and_hotels(spark, sf_dir))


def latest_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest price for each hotel night."""
    return current.get_latest_prices(read_table(spark, sf_dir, "stg_offers"))


def cheapest_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten cheapest hotels per city and night."""
    return current.find_cheapest_hotels(read_table(spark, sf_dir, "stg_offers"))


def cheapest_stays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's cheapest stay of three consecutive nights."""
    return current.find_cheapest_stays(read_table(spark, sf_dir, "stg_offers"))


def value_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hotels that are Pareto-optimal on price and rating, per city and night."""
    return current.compute_pareto_frontier(read_table(spark, sf_dir, "stg_offers"))


def price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every price change for each hotel night."""
    return history.price_changes(read_table(spark, sf_dir, "stg_offers"))


def flash_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return temporary price drops of at least 20% for each hotel night."""
    return history.detect_flash_sales(read_table(spark, sf_dir, "stg_offers"))


def week_ago_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each observed price with the price as of one week earlier."""
    return history.earlier_prices(read_table(spark, sf_dir, "stg_offers"))


def daily_price_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a daily price series for each hotel night."""
    return history.build_daily_snapshots(read_table(spark, sf_dir, "stg_offers"))


def lead_time_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's prices by lead time to check-in."""
    return trends.lead_time_curve(read_table(spark, sf_dir, "stg_offers"))


def waiting_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability of a later price drop, per city and lead time in weeks."""
    return trends.waiting_odds(read_table(spark, sf_dir, "stg_offers"))


def rolling_city_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's mean price and distinct hotel count over a rolling 7-day window."""
    return trends.compute_rolling_city_prices(read_table(spark, sf_dir, "stg_offers"))


def city_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a weekly like-for-like price index for each city."""
    return trends.compute_city_price_index(read_table(spark, sf_dir, "stg_offers"))


def night_price_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each night's price effect, controlling for the mix of hotels sampled."""
    return trends.estimate_night_price_effects(read_table(spark, sf_dir, "stg_offers"))


def sold_out_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of sold-out hotels per city and night."""
    return availability.compute_sold_out_rates(read_table(spark, sf_dir, "raw_offers"))


def sold_out_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sold-out periods for each hotel night."""
    return availability.sold_out_spells(read_table(spark, sf_dir, "raw_offers"))
