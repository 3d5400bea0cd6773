"""Helpers for daily load batches of raw offers. A higher ``batch_id`` means a later load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date


def get_batch_ids(raw_df: DataFrame) -> list[int]:
    """Return distinct batch IDs, oldest first. Collects one ID per load, regardless of its size."""
    return sorted(
        row.batch_id for row in raw_df.select("batch_id").distinct().collect()
    )


def is_in_load_date_range(
    load_df: DataFrame, date_expr: Column, history_date_col: str
) -> Column:
    """Build a predicate that restricts history rows to the date range of ``load_df``."""
    min_day, max_day = load_df.agg(
        unix_date(F.min(date_expr)), unix_date(F.max(date_expr))
    ).first()
    bounds = (
        date_from_unix_date(lit(unix_day).cast("int"))
        for unix_day in (min_day, max_day)
    )
    return col(history_date_col).between(*bounds)


def split_last_batch(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (all earlier batches, latest batch)."""
    latest_id = lit(raw_df.agg(F.max("batch_id")).first()[0])
    return raw_df.filter(col("batch_id") < latest_id), raw_df.filter(
        col("batch_id") == latest_id
    )
