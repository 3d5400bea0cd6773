"""Repair, rollback and compaction of a warehouse after repeated full refreshes or a bad load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from staymart import schemas
from staymart.functions.dates import is_weekend_day, weekday_label
from staymart.operators.joins import join_lookup
from staymart.plans.star.hotels import (
    SEEN_AT_COLUMN,
    merge_hotels,
    get_latest_members,
    get_observed_members,
)
from staymart.plans.star.incremental import (
    check_referential_integrity,
    require_replaceable,
)
from staymart.plans.star.staging import get_accepted_offers
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import clearing_scratch, materialize
from staymart.sources.warehouse import Warehouse

COMPACTED_SCHEMA = schemas.build_schema(*schemas.STAGING, copies=schemas.LONG)


def repair_facts(facts: DataFrame, merged_hotels: DataFrame) -> DataFrame:
    """Remap facts to their post-merge hotel keys and recompute weekday labels and weekend flags.

    The previous key is kept as ``old_hotel_key``. Facts with no matching hotel get a null key.
    """
    key_mapping = merged_hotels.select("old_hotel_key", "hotel_key")
    old_facts = facts.withColumnRenamed("hotel_key", "old_hotel_key")
    repaired = join_lookup(
        old_facts, key_mapping, ["old_hotel_key"], "left"
    ).withColumns(
        {
            "checkin_day_of_week": weekday_label("checkin_date_key"),
            "checkin_is_weekend": is_weekend_day("checkin_date_key"),
        }
    )
    return schemas.conform_to_schema(repaired, schemas.FACT_PRICES, keep_lineage=True)


def merge_and_repair(warehouse: Warehouse, staging: DataFrame, run_id: str) -> None:
    """Merge the staged hotels into the dimension and remap the stored facts to the new keys.

    Both writes must complete. After a failure between them, retry with the same ``run_id``: the
    dimension retains the old keys, and a write that already succeeded is skipped.
    """
    tag = f"repair-{run_id}"
    with clearing_scratch(warehouse.spark):
        members = merge_hotels(warehouse.hotels.read(SEEN_AT_COLUMN), staging)
        merged = warehouse.hotels.replace(members, tag)
    warehouse.facts.replace(repair_facts(warehouse.facts.read(), merged), tag)


def roll_back_batch(warehouse: Warehouse, batch_id: int) -> None:
    """Roll back a batch from every table without reassigning surrogate keys.

    Affected hotels take the attributes of their latest remaining offer. The batch's hotels and
    dates are deleted if no fact references them any more. Raw rows are deleted last, so an
    interrupted rollback can be retried.
    """
    require_replaceable(warehouse, [batch_id])
    raw = warehouse.raw.read("batch_id").filter(col("batch_id") == batch_id)
    if raw.isEmpty():
        return
    for table in (warehouse.facts, warehouse.staging, warehouse.rejects):
        table.replace_batches(table.read("batch_id").limit(0), [batch_id])
    offers = get_accepted_offers(raw)
    facts = warehouse.facts.read()
    with clearing_scratch(warehouse.spark):
        warehouse.hotels.fold(_recompute_hotels(warehouse, offers))
    unused_dates = _get_stay_dates(offers, "").join(
        _get_stay_dates(facts, "_key"), "date_key", "anti"
    )
    remaining_dates = warehouse.dates.read().join(unused_dates, "date_key", "anti")
    dates = warehouse.dates.replace(remaining_dates.orderBy("date_key"))
    check_referential_integrity(facts, warehouse.hotels.read(), dates)
    warehouse.raw.replace_batches(raw.limit(0), [batch_id])


def _recompute_hotels(warehouse: Warehouse, removed_offers: DataFrame) -> DataFrame:
    """Return the dimension with the removed offers' hotels recomputed from the remaining rows."""
    members = warehouse.hotels.read(SEEN_AT_COLUMN)
    affected = materialize(removed_offers.select(*HOTEL_NATURAL_KEY).distinct())
    offers = join_lookup(warehouse.staging.read(), affected, HOTEL_NATURAL_KEY, "semi")
    latest = materialize(get_latest_members(get_observed_members(offers)))
    recomputed = members.select("hotel_key", *HOTEL_NATURAL_KEY).join(
        latest, HOTEL_NATURAL_KEY
    )
    # A migrated member can be referenced by facts that predate everything in staging.
    fact_keys = warehouse.facts.read().select("hotel_key").distinct()
    fact_only = members.join(
        affected.join(latest, HOTEL_NATURAL_KEY, "anti"), HOTEL_NATURAL_KEY
    ).join(fact_keys, "hotel_key")
    return (
        members.join(affected, HOTEL_NATURAL_KEY, "anti")
        .unionByName(recomputed)
        .unionByName(fact_only)
    )


def _get_stay_dates(df: DataFrame, suffix: str) -> DataFrame:
    stay_dates = array(f"checkin_date{suffix}", f"checkout_date{suffix}")
    return df.select(explode(stay_dates).alias("date_key")).distinct()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def write_compacted(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Write the deduplicated staging rows and reconcile their counts with the source row count.

    Identical rows can be separate valid observations, so duplicates are counted, not discarded.
    """
    compacted = warehouse.table("stg_offers_compacted", COMPACTED_SCHEMA).replace(
        deduplicate_with_counts(staging)
    )
    actual = compacted.agg(F.sum("copies")).first()[0] or 0
    expected = staging.count()
    if actual != expected:
        raise RuntimeError(
            f"the compacted table accounts for {actual} of {expected} rows"
        )
    return compacted
