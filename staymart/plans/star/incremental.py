"""Incremental refresh: reads only the new batches and the dimensions, not the history.

Every step is idempotent, and dimension members are written before the facts that reference them,
so a run that fails at any point can simply be retried.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from staymart.plans.star.dates import update_dates
from staymart.plans.star.facts import build_facts
from staymart.plans.star.hotels import update_hotels_incrementally
from staymart.plans.star.staging import get_accepted_offers, get_quarantined_offers
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.session import run_concurrently
from staymart.sources.warehouse import Warehouse
from staymart.vocabulary import PEAK_HOLIDAY_DATES


class ReferentialIntegrityError(RuntimeError):
    """Raised when stored facts reference a key that is missing from its dimension."""


class RefreshModeConflictError(RuntimeError):
    """Raised when a refresh would duplicate rows or reassign keys written by another mode."""


def refresh_batches(
    warehouse: Warehouse,
    raw: DataFrame,
    batch_ids: Sequence[int],
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> None:
    """Load the given batches of ``raw`` into all tables, overwriting any previous load of them.

    Dimensions are not rolled back: members and attributes from a previous load of a batch remain.
    A warehouse populated by full refreshes is migrated with its keys intact, but batches already
    written by a full refresh or a stream are rejected.
    """
    require_replaceable(warehouse, batch_ids)
    loaded = warehouse.raw.replace_batches(raw, batch_ids)
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.replace_batches(
            get_accepted_offers(loaded), batch_ids
        ),
        lambda: quarantine_batches(warehouse, loaded, batch_ids),
    )
    hotels, dates = upsert_dimensions(warehouse, staged, holidays)
    facts = warehouse.facts.replace_batches(
        build_facts(staged, hotels, dates), batch_ids
    )
    check_referential_integrity(facts, hotels, dates)


def require_replaceable(warehouse: Warehouse, batch_ids: Sequence[int]) -> None:
    """Raise :class:`RefreshModeConflictError` if these batches have rows from a non-batch load."""
    tables = (warehouse.raw, warehouse.staging, warehouse.facts)
    unbatched = reduce(DataFrame.union, (table.read_unbatched() for table in tables))
    if conflict := unbatched.filter(col("batch_id").isin(list(batch_ids))).first():
        raise RefreshModeConflictError(
            f"batch {conflict.batch_id} is part of a history that cannot be replaced"
        )


def quarantine_batches(
    warehouse: Warehouse, raw: DataFrame, batch_ids: Sequence[int]
) -> None:
    """Overwrite these batches in the rejects table with their quarantined offers and reasons."""
    warehouse.rejects.replace_batches(get_quarantined_offers(raw), batch_ids)


def upsert_dimensions(
    warehouse: Warehouse,
    staged: DataFrame,
    holidays: Sequence[date] = PEAK_HOLIDAY_DATES,
) -> tuple[DataFrame, DataFrame]:
    """Upsert the staged hotels and dates, and return the hotel key lookup and the date dimension.

    A migrated dimension can contain duplicate hotels. New facts use the lowest surrogate key.
    """
    hotels, dates = run_concurrently(
        warehouse.spark,
        lambda: update_hotels_incrementally(warehouse, staged),
        lambda: update_dates(warehouse, staged, holidays),
    )
    return (
        hotels.groupBy(*HOTEL_NATURAL_KEY).agg(F.min("hotel_key").alias("hotel_key")),
        dates,
    )


def check_referential_integrity(
    facts: DataFrame, hotels: DataFrame, dates: DataFrame
) -> None:
    """Raise :class:`ReferentialIntegrityError` if a foreign key is missing from its dimension."""
    stay_date = explode(array("checkin_date_key", "checkout_date_key")).alias(
        "date_key"
    )
    orphan_hotel_keys = (
        facts.select("hotel_key").distinct().join(hotels, "hotel_key", "anti")
    )
    orphan_date_keys = (
        facts.select(stay_date).distinct().join(dates, "date_key", "anti")
    )
    if orphan := orphan_hotel_keys.unionByName(
        orphan_date_keys, allowMissingColumns=True
    ).first():
        raise ReferentialIntegrityError(f"a fact has an unknown key: {orphan}")
