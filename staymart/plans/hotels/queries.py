"""Hotel report entry points for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.hotels import identity, listings, renames, timeline
from staymart.sources.inputs import read_table, read_tables


def hotel_rating_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each hotel's rating and review label."""
    return timeline.build_rating_history(read_table(spark, sf_dir, "stg_offers"))


def review_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the growth rate of each hotel's review count."""
    return timeline.compute_review_growth(read_table(spark, sf_dir, "stg_offers"))


def weekly_hotel_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained, returning and churned hotels per city and week."""
    return timeline.compute_weekly_churn(read_table(spark, sf_dir, "stg_offers"))


def search_visibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how often and at what position each hotel appears on its city's result pages."""
    return listings.search_visibility(read_table(spark, sf_dir, "result_pages"))


def co_listed_rivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five hotels that most often share a result page with each hotel."""
    return listings.co_listed_rivals(read_table(spark, sf_dir, "result_pages"))


def hotel_spelling_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each hotel name to its preferred spelling."""
    return identity.spelling_groups(read_table(spark, sf_dir, "stg_offers"))


def similar_hotel_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of names in a city that are at most one edit apart after normalization."""
    return identity.similar_names(read_table(spark, sf_dir, "stg_offers"))


def hotel_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group transitively similar names into one cluster per hotel."""
    return identity.identity_clusters(read_table(spark, sf_dir, "stg_offers"))


def consolidate_hotel_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map dimension rows that are spelling variants of the same hotel to one surviving key."""
    return identity.surviving_keys(
        *read_tables(spark, sf_dir, "dim_hotels", "stg_offers")
    )


def link_renamed_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link hotels that are no longer listed to their likely new names."""
    return renames.link_renames(read_table(spark, sf_dir, "stg_offers"))
