"""The price fact table: staged offers joined to the hotel and role-playing date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymart import schemas
from staymart.operators.joins import join_lookup
from staymart.sources.warehouse import Warehouse

# Maps date dimension columns to fact column names, for each role of the dimension.
DATE_ROLES = {
    "checkin_date": {
        "date_key": "checkin_date_key",
        "full_date": "checkin_date",
        "day_of_week_vn": "checkin_day_of_week",
        "is_weekend": "checkin_is_weekend",
        "is_peak_holiday": "checkin_is_peak_holiday",
    },
    "checkout_date": {
        "date_key": "checkout_date_key",
        "full_date": "checkout_date",
        "is_peak_holiday": "checkout_is_peak_holiday",
    },
}


def with_hotel_key(offers: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add each offer's ``hotel_key``, dropping offers with no match in the dimension."""
    return join_lookup(
        offers,
        hotels.select(*schemas.HOTEL_NATURAL_KEY, "hotel_key"),
        schemas.HOTEL_NATURAL_KEY,
    )


def with_date_roles(offers: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace both stay dates with dimension columns. Duplicate date keys duplicate offers."""
    for stay_date, column_mapping in DATE_ROLES.items():
        join_key = column_mapping["date_key"]
        role_dates = dates.select(
            *(col(source).alias(target) for source, target in column_mapping.items())
        )
        offers = join_lookup(
            offers.withColumnRenamed(stay_date, join_key), role_dates, [join_key]
        )
    return offers


def build_facts(staging: DataFrame, hotels: DataFrame, dates: DataFrame) -> DataFrame:
    """Build facts from staged offers. Rating and reviews come from the offer, not the dimension."""
    joined = with_date_roles(with_hotel_key(staging, hotels), dates)
    return schemas.conform_to_schema(joined, schemas.FACT_PRICES, keep_lineage=True)


def load_facts(
    warehouse: Warehouse, staging: DataFrame, hotels: DataFrame, dates: DataFrame
) -> None:
    """Append the offers' facts, creating the fact table if needed. Existing facts are unchanged."""
    warehouse.facts.append(build_facts(staging, hotels, dates))


def with_hotel(facts: DataFrame, hotels: DataFrame, *columns: str) -> DataFrame:
    """Add the given hotel columns, dropping rows whose ``hotel_key`` is not in the dimension."""
    joined = join_lookup(facts, hotels.select("hotel_key", *columns), ["hotel_key"])
    return joined.select(*facts.columns, *columns)
