"""Entry points that run the quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.collection.searches import build_search_plan
from staymart.plans.quality import coverage, integrity, loads
from staymart.plans.quality.misread_prices import find_misparsed_prices
from staymart.sources.inputs import read_table, read_tables


def reconcile_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each batch's raw rows by load status."""
    return loads.reconcile_loads(read_table(spark, sf_dir, "raw_offers"))


def profile_raw_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw text column per batch."""
    return loads.profile_columns(read_table(spark, sf_dir, "raw_offers"))


def price_text_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw price text formats and their parsed price ranges."""
    return loads.profile_price_formats(read_table(spark, sf_dir, "raw_offers"))


def recover_misread_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw offers whose price staging misparses, with the actual asked price."""
    return find_misparsed_prices(
        *read_tables(spark, sf_dir, "raw_offers", "exchange_rates")
    )


def late_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and maximum delay of late-arriving offers per batch."""
    return loads.count_late_offers(read_table(spark, sf_dir, "raw_offers"))


def selector_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count empty pages and missing card fields per fetch day."""
    return coverage.compute_selector_health(read_table(spark, sf_dir, "result_pages"))


def search_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the offers and hotels collected for each planned city and night."""
    cities, raw = read_tables(spark, sf_dir, "search_cities", "raw_offers")
    return coverage.compute_search_coverage(build_search_plan(cities), raw)


def next_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 searches most likely to find hotels not yet collected."""
    cities, raw = read_tables(spark, sf_dir, "search_cities", "raw_offers")
    return coverage.prioritize_searches(build_search_plan(cities), raw)


def duplicate_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate result pages stored under a different id."""
    return coverage.find_duplicate_pages(read_table(spark, sf_dir, "result_pages"))


def sampling_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each city's mean price over all cards with a one-card-per-page sample."""
    return coverage.compute_sampling_error(read_table(spark, sf_dir, "result_pages"))


def stray_city_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw city names that match no search term, with the likely intended term."""
    return coverage.match_city_spellings(
        *read_tables(spark, sf_dir, "search_cities", "raw_offers")
    )


def approx_hotel_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative distinct hotels and hotel nights per city and day."""
    return coverage.estimate_hotel_discovery(read_table(spark, sf_dir, "stg_offers"))


def frequent_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hotels that are sampled often enough to bias averages."""
    return coverage.find_frequent_hotels(read_table(spark, sf_dir, "raw_offers"))


def check_star_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ten integrity checks on the stored star schema."""
    tables = read_tables(spark, sf_dir, "dim_hotels", "dim_date", "fact_prices")
    return integrity.check_star(*tables)


def star_join_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the staged offers that the next fact load would drop or duplicate."""
    tables = read_tables(spark, sf_dir, "stg_offers", "dim_hotels", "dim_date")
    return integrity.audit_join_cardinality(*tables)


def hotel_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hotel keys that the next merge would reassign."""
    tables = read_tables(spark, sf_dir, "dim_hotels", "stg_offers", "fact_prices")
    return integrity.detect_hotel_key_drift(*tables)


def misattributed_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return facts whose review count suggests their key was reassigned to another hotel."""
    return integrity.find_misattributed_facts(read_table(spark, sf_dir, "fact_prices"))


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staged offers priced far from their hotel's median."""
    return integrity.price_outliers(read_table(spark, sf_dir, "stg_offers"))
