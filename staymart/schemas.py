"""Explicit table schemas. The library never uses schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Natural keys for a hotel and for a hotel night.
HOTEL_NATURAL_KEY = ["city", "hotel_name"]
HOTEL_NIGHT_KEY = [*HOTEL_NATURAL_KEY, "checkin_date"]


def build_schema(*base: StructField, **columns: DataType) -> StructType:
    """Build a schema from the ``base`` fields followed by ``columns`` as nullable fields."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SEARCH_CITIES = build_schema(city=STRING)

WEB_PAGES = build_schema(page_id=LONG, html=STRING)

RESULT_PAGES = build_schema(
    page_id=LONG,
    city=STRING,
    checkin_date=DATE,
    fetched_at=TIMESTAMP,
    html=STRING,
)

RAW = build_schema(
    city=STRING,
    hotel_name=STRING,
    price_vnd=STRING,
    rating=STRING,
    review_text=STRING,
    checkin_date=STRING,
    checkout_date=STRING,
    day_of_week=STRING,
    crawl_time=STRING,
)

RAW_BATCHES = build_schema(*RAW, batch_id=LONG)

REJECTS = build_schema(*RAW, reason=STRING)

STAGING = build_schema(
    city=STRING,
    hotel_name=STRING,
    price_vnd=LONG,
    rating=DOUBLE,
    review_score_text=STRING,
    review_count=LONG,
    checkin_date=DATE,
    checkout_date=DATE,
    day_of_week=STRING,
    crawl_time=TIMESTAMP,
)

DIM_HOTELS = build_schema(
    hotel_key=LONG,
    city=STRING,
    hotel_name=STRING,
    latest_rating=DOUBLE,
    latest_review_text=STRING,
    latest_review_count=LONG,
)

DIM_DATE = build_schema(
    date_key=DATE,
    full_date=STRING,
    day_of_month=LONG,
    month=LONG,
    year=LONG,
    day_of_week_vn=STRING,
    is_weekend=BOOLEAN,
    is_peak_holiday=BOOLEAN,
)

FACT_PRICES = build_schema(
    hotel_key=LONG,
    checkin_date_key=DATE,
    checkout_date_key=DATE,
    price_vnd=LONG,
    rating=DOUBLE,
    review_score_text=STRING,
    review_count=LONG,
    checkin_date=STRING,
    checkin_day_of_week=STRING,
    checkin_is_weekend=BOOLEAN,
    checkin_is_peak_holiday=BOOLEAN,
    checkout_date=STRING,
    checkout_is_peak_holiday=BOOLEAN,
    crawl_time=TIMESTAMP,
)

EXCHANGE_RATES = build_schema(currency=STRING, rate_date=DATE, vnd_per_unit=DOUBLE)

# Row-level lineage columns. A table persists any that are present in the written DataFrame,
# and returns them only on request.
LINEAGE = build_schema(
    batch_id=LONG,
    page_id=LONG,
    card_pos=INT,
    latest_seen_at=TIMESTAMP,
    old_hotel_key=LONG,
    removed=BOOLEAN,
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns required by the schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_lineage: bool = False
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise if any are missing."""
    input_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in input_types]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    extra_columns = input_types.keys() - schema.names if keep_lineage else set()
    fields = [*schema, *(field for field in LINEAGE if field.name in extra_columns)]
    # Redundant casts would prevent Spark from reusing a shuffle across branches of a plan.
    fields_to_cast = [
        field for field in fields if input_types[field.name] != field.dataType
    ]
    casts = {
        field.name: df[field.name].cast(field.dataType) for field in fields_to_cast
    }
    return df.withColumns(casts).select(*(field.name for field in fields))


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
