"""Model entry points for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.models import forecasts, matrix, segments
from staymart.sources.inputs import read_table, read_tables


def predict_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual prices for the last week of collection."""
    return forecasts.predict_prices(read_table(spark, sf_dir, "stg_offers"))


def predict_sold_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted sold-out probabilities and actual outcomes for the last seven batches."""
    return forecasts.predict_sold_out(read_table(spark, sf_dir, "raw_offers"))


def complete_price_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate a price for every hotel and night."""
    return matrix.complete_matrix(read_table(spark, sf_dir, "fact_prices"))


def segment_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster hotels into five market segments."""
    return segments.segment_hotels(
        *read_tables(spark, sf_dir, "fact_prices", "dim_hotels")
    )
