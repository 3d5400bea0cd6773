"""Full refresh: every run reprocesses the entire raw and staging tables.

As a result, each run appends the full history again, and hotel keys are reassigned as hotels are
added. To avoid this, use :mod:`staymart.plans.star.incremental`.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from staymart.operators.sizes import ensure_parallelism
from staymart.plans.star.dates import load_dates
from staymart.plans.star.facts import load_facts
from staymart.plans.star.hotels import load_hotels
from staymart.plans.star.incremental import RefreshModeConflictError
from staymart.plans.star.staging import load_staging, validate_offers
from staymart.session import run_concurrently
from staymart.sources.warehouse import Warehouse
from staymart.vocabulary import PEAK_HOLIDAY_DATES


def full_refresh(
    warehouse: Warehouse,
    new_offers: DataFrame | None = None,
    strict: bool = False,
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> None:
    """Load the newly collected offers, if any, then refresh staging, dimensions and facts.

    With ``strict``, an offer that staging would reject fails the run before anything is written.
    A warehouse maintained by batch or streaming loads is rejected, as its keys must stay stable.
    """
    if warehouse.hotels.is_upserted():
        raise RefreshModeConflictError(f"{warehouse.root} is refreshed incrementally")
    if strict and new_offers is not None:
        validate_offers(new_offers)
    if strict:
        validate_offers(warehouse.raw.read())
    if new_offers is not None:
        warehouse.raw.append(ensure_parallelism(new_offers))
    load_staging(warehouse, warehouse.raw.read("batch_id"))
    staging = warehouse.staging.read()
    run_concurrently(
        warehouse.spark,
        lambda: load_hotels(warehouse, staging),
        lambda: load_dates(warehouse, staging, holidays),
    )
    load_facts(warehouse, staging, warehouse.hotels.read(), warehouse.dates.read())


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's current row count and, where prices are numeric, their exact sum."""
    price_total = zeroifnull(F.sum(col("price_vnd").cast("decimal(38,0)")))
    null_total = lit(None).cast("decimal(38,0)")
    tables = [
        ("raw", warehouse.raw, null_total),
        ("staging", warehouse.staging, price_total),
        ("dim_hotels", warehouse.hotels, null_total),
        ("dim_date", warehouse.dates, null_total),
        ("fact", warehouse.facts, price_total),
    ]
    totals = [
        table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total.alias("price_total"),
        )
        for name, table, total in tables
    ]
    return reduce(DataFrame.unionByName, totals)


def describe_published(
    spark: SparkSession, database: str, table_name: str
) -> DataFrame:
    """Profile a catalog table: one row per column, with position, type, and row and null counts."""
    table = spark.table(f"`{database}`.{table_name}")
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_rows"),
        )
        for position, (column, data_type) in enumerate(table.dtypes, 1)
    ]
    profile = table.agg(array(*column_stats).alias("columns"))
    return profile.select(lit(table_name).alias("table_name"), inline("columns"))
