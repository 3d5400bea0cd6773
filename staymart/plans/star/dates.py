"""The date dimension, containing only observed stay dates. Gaps are not filled.

Offers include only the weekday of their check-out date. A *merge* applies that observed label to
both dates, so a label can be a day ahead and a date can end up with two rows. An *upsert* derives
each label from the calendar and keeps one row per date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from staymart.functions.dates import (
    date_parts,
    format_date,
    is_peak_holiday,
    is_weekend_label,
    weekday_label,
)
from staymart.sources.warehouse import Warehouse
from staymart.vocabulary import PEAK_HOLIDAY_DATES

STAY_DATE_COLUMNS = ["checkin_date", "checkout_date"]


def unpivot_stay_dates(staging: DataFrame) -> DataFrame:
    """Unpivot each distinct stay into two rows of ``role``, ``date_key`` and observed weekday."""
    stays = staging.select("day_of_week", *STAY_DATE_COLUMNS).distinct()
    unpivoted = stays.unpivot("day_of_week", STAY_DATE_COLUMNS, "role", "date_key")
    return unpivoted.select("role", "date_key", "day_of_week")


def get_observed_labels(staging: DataFrame) -> DataFrame:
    """Return one weekday label per stay date, taking the minimum for a deterministic result."""
    return (
        unpivot_stay_dates(staging)
        .groupBy("date_key")
        .agg(F.min("day_of_week").alias("day_of_week"))
    )


def build_dates(
    staging: DataFrame, holidays: Sequence[date] = PEAK_HOLIDAY_DATES
) -> DataFrame:
    """Build the dimension from scratch using observed labels. Null dates collapse into one row."""
    return _build_date_attributes(
        get_observed_labels(staging), col("day_of_week"), holidays
    )


def merge_dates(
    existing: DataFrame,
    staging: DataFrame,
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> DataFrame:
    """Union the existing dimension with a newly built one and deduplicate on all columns."""
    return existing.unionByName(build_dates(staging, holidays)).distinct()


def upsert_dates(
    existing: DataFrame,
    staging: DataFrame,
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> DataFrame:
    """Return one row per existing or staged date, deriving every attribute from the calendar."""
    stay_dates = staging.select(explode(array(*STAY_DATE_COLUMNS)).alias("date_key"))
    dates = existing.select("date_key").unionByName(stay_dates).dropna().distinct()
    return _build_date_attributes(dates, weekday_label("date_key"), holidays)


def load_dates(
    warehouse: Warehouse,
    staging: DataFrame,
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> None:
    """Create the stored dimension from the staged offers, or merge them into it."""
    if warehouse.dates.exists():
        _write_dimension(
            warehouse, merge_dates(warehouse.dates.read(), staging, holidays)
        )
    else:
        _write_dimension(warehouse, build_dates(staging, holidays))


def update_dates(
    warehouse: Warehouse,
    staging: DataFrame,
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> DataFrame:
    """Upsert and return the stored dimension, skipping the write if no row changes."""
    existing = warehouse.dates.read()
    upserted = upsert_dates(existing, staging, holidays)
    if warehouse.dates.exists() and _has_same_rows(existing, upserted):
        return existing
    return _write_dimension(warehouse, upserted)


def _has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    signed = left.withColumn("sign", lit(1)).unionByName(
        right.withColumn("sign", lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("sign").alias("balance"))
    return count_diffs.filter(col("balance") != 0).isEmpty()


def _write_dimension(warehouse: Warehouse, dimension: DataFrame) -> DataFrame:
    return warehouse.dates.replace(dimension.orderBy("date_key"))


def _build_date_attributes(
    dates: DataFrame, label: Column, holidays: Sequence[date]
) -> DataFrame:
    return dates.select(
        "date_key",
        format_date("date_key").alias("full_date"),
        *date_parts("date_key"),
        label.alias("day_of_week_vn"),
        is_weekend_label(label).alias("is_weekend"),
        is_peak_holiday("date_key", holidays).alias("is_peak_holiday"),
    )
