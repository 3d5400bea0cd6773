"""The hotel dimension. Its natural key is city and hotel name, matched exactly.

There are two update strategies. A *merge* preserves the attributes of existing hotels and renumbers
all surrogate keys. An *upsert* preserves the keys and updates the attributes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from staymart.functions.conditions import all_not_null
from staymart.operators.joins import join_lookup
from staymart.operators.numbering import with_row_numbers
from staymart.operators.picking import latest_per_key
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import clearing_scratch, materialize_and_clean_up, materialize
from staymart.sources.warehouse import Warehouse

# Maps dimension attributes to their staging source columns, in tie-breaking order.
ATTRIBUTES = {
    "latest_rating": "rating",
    "latest_review_count": "review_count",
    "latest_review_text": "review_score_text",
}
MEMBER_COLUMNS = [
    *HOTEL_NATURAL_KEY,
    "latest_rating",
    "latest_review_text",
    "latest_review_count",
]
SEEN_AT_COLUMN = "latest_seen_at"


def get_observed_members(staging: DataFrame) -> DataFrame:
    """Map each staged offer to a hotel record observed at ``latest_seen_at``."""
    renames = {source: target for target, source in ATTRIBUTES.items()} | {
        "crawl_time": SEEN_AT_COLUMN
    }
    return staging.withColumnsRenamed(renames).select(*MEMBER_COLUMNS, SEEN_AT_COLUMN)


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest record for each hotel, breaking ties by the highest attribute values."""
    return latest_per_key(members, HOTEL_NATURAL_KEY, SEEN_AT_COLUMN, list(ATTRIBUTES))


def get_incoming_hotels(staging: DataFrame) -> DataFrame:
    """Return one row per staged hotel, with its latest attributes but no surrogate key."""
    return get_latest_members(get_observed_members(staging)).select(*MEMBER_COLUMNS)


def find_new_members(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming hotels that are not in the dimension. A null city or name never matches."""
    return incoming.join(
        existing.select(*HOTEL_NATURAL_KEY).distinct(), HOTEL_NATURAL_KEY, "anti"
    )


def build_hotels(staging: DataFrame) -> DataFrame:
    """Build the dimension from scratch, assigning keys from 1 in city and name order."""
    return with_row_numbers(
        get_latest_members(get_observed_members(staging)),
        HOTEL_NATURAL_KEY,
        "hotel_key",
    )


def merge_hotels(existing: DataFrame, staging: DataFrame) -> DataFrame:
    """Add new hotels and renumber all keys, leaving existing attributes unchanged.

    ``old_hotel_key`` is a member's previous key, or null for a new member.
    """
    existing_members = existing.withColumnRenamed("hotel_key", "old_hotel_key")
    new_members = find_new_members(
        get_latest_members(get_observed_members(staging)), existing
    )
    members = existing_members.unionByName(new_members, allowMissingColumns=True)
    return with_row_numbers(
        members, [*HOTEL_NATURAL_KEY, asc_nulls_last("old_hotel_key")], "hotel_key"
    )


def upsert_hotels(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Update existing hotels, preserving their keys, and insert new ones with the next keys.

    ``incoming`` has one row per hotel and the columns of ``existing`` except the surrogate key.
    Incoming hotels with a null city or name are ignored. ``action`` is "inserted", "updated" or
    "unchanged".
    """
    value_columns = [name for name in incoming.columns if name not in HOTEL_NATURAL_KEY]
    incoming = materialize(incoming.filter(all_not_null(*HOTEL_NATURAL_KEY)))
    updates = incoming.select(*HOTEL_NATURAL_KEY, struct(*value_columns).alias("new"))
    has_changed = col("new") != struct(*value_columns)
    existing_members = (
        join_lookup(existing, updates, HOTEL_NATURAL_KEY, "left")
        .withColumn("action", when(has_changed, "updated").otherwise("unchanged"))
        .withColumn("new", coalesce("new", struct(*value_columns)))
        .select("hotel_key", *HOTEL_NATURAL_KEY, "new.*", "action")
    )
    new_members = _assign_surrogate_keys(find_new_members(incoming, existing), existing)
    return existing_members.unionByName(
        new_members.withColumn("action", lit("inserted"))
    )


def load_hotels(warehouse: Warehouse, staging: DataFrame) -> None:
    """Create the stored dimension from the staged offers, or merge them into it."""
    table = warehouse.hotels
    with clearing_scratch(warehouse.spark):
        if table.exists():
            table.replace(merge_hotels(table.read(SEEN_AT_COLUMN), staging))
        else:
            table.replace(build_hotels(staging))


def update_hotels(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Upsert the stored dimension from the full staging history and return each row's action."""
    existing = warehouse.hotels.read()
    result = materialize_and_clean_up(
        warehouse.spark, lambda: upsert_hotels(existing, get_incoming_hotels(staging))
    )
    warehouse.hotels.replace(result)
    return result


def update_hotels_incrementally(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Upsert the stored dimension from newly staged offers and return it.

    Each member stores when its attributes were observed, so late or replayed offers cannot
    overwrite newer values. Only changed members are written. If the dimension was last written any
    other way, it first gets a one-time backfill from the full staging table.
    """
    table = warehouse.hotels
    existing = table.read(SEEN_AT_COLUMN)
    with clearing_scratch(warehouse.spark):
        if not table.is_upserted():
            history = get_observed_members(warehouse.staging.read())
            timestamped = existing.drop("hotel_key").filter(
                all_not_null(SEEN_AT_COLUMN)
            )
            table.fold(
                upsert_hotels(
                    existing, get_latest_members(history.unionByName(timestamped))
                )
            )
        elif changes := _get_changed_members(
            existing, get_latest_members(get_observed_members(offers))
        ):
            table.upsert(changes)
    return table.read()


def _get_changed_members(existing: DataFrame, incoming: DataFrame) -> DataFrame | None:
    """Return the members to insert or update, with their keys, or None if nothing changed."""
    incoming = materialize(incoming)
    sort_key = struct(SEEN_AT_COLUMN, *ATTRIBUTES)
    matched = join_lookup(
        existing, incoming.select(*HOTEL_NATURAL_KEY), HOTEL_NATURAL_KEY, "semi"
    )
    joined = incoming.join(
        matched.select(*HOTEL_NATURAL_KEY, "hotel_key", sort_key.alias("old")),
        HOTEL_NATURAL_KEY,
        "left",
    )
    changes = joined.filter(isnull("hotel_key") | (sort_key > col("old"))).drop("old")
    changes = materialize(changes)
    change_count, update_count = changes.agg(count("*"), count("hotel_key")).first()
    if change_count == update_count:
        return changes if change_count else None
    new_members = _assign_surrogate_keys(
        changes.filter(isnull("hotel_key")).drop("hotel_key"), existing
    )
    return changes.filter(all_not_null("hotel_key")).unionByName(new_members)


def _assign_surrogate_keys(members: DataFrame, existing: DataFrame) -> DataFrame:
    max_key = existing.agg(F.max("hotel_key")).first()[0] or 0
    return with_row_numbers(members, HOTEL_NATURAL_KEY, "hotel_key", start=max_key + 1)
