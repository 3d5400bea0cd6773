"""Readers for input tables in a directory of ``<table>.parquet`` files or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from staymart import schemas
from staymart.sources.table import Table, get_write_version

INPUT_SCHEMAS = {
    "search_cities": schemas.SEARCH_CITIES,
    "pages": schemas.WEB_PAGES,
    "result_pages": schemas.RESULT_PAGES,
    "raw_offers": schemas.RAW_BATCHES,
    "stg_offers": schemas.STAGING,
    "dim_hotels": schemas.DIM_HOTELS,
    "dim_date": schemas.DIM_DATE,
    "fact_prices": schemas.FACT_PRICES,
    "exchange_rates": schemas.EXCHANGE_RATES,
}
PRIMARY_KEYS = {"dim_hotels": ["hotel_key"]}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema. Raise if an input file is missing a column.

    For offers loaded into a warehouse without a ``batch_id``, it defaults to the write version.
    """
    table = Table(
        spark, f"{data_dir}/{name}", INPUT_SCHEMAS[name], key=PRIMARY_KEYS.get(name, ())
    )
    if not table.exists():
        return schemas.conform_to_schema(
            spark.read.parquet(f"{data_dir}/{name}.parquet"), table.schema
        )
    if "batch_id" in table.schema.names:
        return table.read().withColumn(
            "batch_id", coalesce("batch_id", get_write_version())
        )
    return table.read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
