"""Staging: parses priced raw offers into typed rows in a single scan, without a shuffle.

A priced offer is *rejected* if a date or timestamp cannot be parsed. It is *quarantined* if it is
rejected or has a null join key, since it could then never join to the dimensions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from staymart import schemas
from staymart.functions import text
from staymart.functions.conditions import any_of, all_not_null
from staymart.functions.dates import parse_date, parse_timestamp
from staymart.operators.sizes import ensure_parallelism
from staymart.session import run_concurrently
from staymart.sources.warehouse import Warehouse

# An offer with a null in any of these columns cannot join to the dimensions.
JOIN_KEYS = ["city", "hotel_name", "checkin_date", "checkout_date"]

# Date and timestamp columns that must be parseable, mapped to their parsers.
TIME_PARSERS = {
    "checkin_date": parse_date,
    "checkout_date": parse_date,
    "crawl_time": parse_timestamp,
}


class InvalidOfferError(ValueError):
    """Raised in strict mode when a priced offer has an invalid date or timestamp."""


def filter_priced(raw: DataFrame) -> DataFrame:
    """Keep offers whose price contains a digit, which excludes sold-out offers."""
    return schemas.conform_to_schema(raw, schemas.RAW, keep_lineage=True).filter(
        text.has_digit("price_vnd")
    )


def get_rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its condition. Nulls do not count as parse failures."""
    return {
        f"bad_{name}": _is_unparseable(name, parse(name))
        for name, parse in TIME_PARSERS.items()
    }


def get_join_key_rules() -> dict[str, Column]:
    """Map the additional quarantine reasons, for null join keys, to their conditions."""
    return {
        "null_city": isnull("city"),
        "null_hotel_name": isnull("hotel_name"),
        "null_stay_date": isnull("checkin_date") | isnull("checkout_date"),
    }


def violates_any_rule(rules: dict[str, Column]) -> Column:
    """Return a condition that is true for rows that violate any of the rules."""
    return any_of(rules.values())


def rejected_offers(raw: DataFrame) -> DataFrame:
    """Return the priced offers that staging rejects, unchanged, with a ``reason`` column."""
    return _get_violations_with_reason(raw, get_rejection_rules())


def validate_offers(raw: DataFrame) -> None:
    """Raise :class:`InvalidOfferError` if staging would reject any of the offers."""
    if offer := rejected_offers(raw).first():
        raise InvalidOfferError(f"{offer.reason}: {offer}")


def get_quarantined_offers(raw: DataFrame) -> DataFrame:
    """Return priced offers that cannot be loaded as facts, unchanged, with a ``reason`` column."""
    return _get_violations_with_reason(
        raw, get_rejection_rules() | get_join_key_rules()
    )


def build_staging(raw: DataFrame) -> DataFrame:
    """Parse priced, non-rejected offers into typed rows. Lineage columns pass through."""
    # Spark cannot push the filter below the explode, so each date and time is parsed only once.
    parsed = struct(*(parse(name).alias(name) for name, parse in TIME_PARSERS.items()))
    priced = filter_priced(raw).withColumn("times", explode(array(parsed)))
    parsed_times = {name: F.col("times")[name] for name in TIME_PARSERS}
    valid = priced.filter(
        ~any_of(_is_unparseable(name, col) for name, col in parsed_times.items())
    )
    typed = valid.withColumn(
        "review_lines", text.split_lines("review_text")
    ).withColumns(
        {
            "hotel_name": text.clean_text("hotel_name"),
            "price_vnd": text.parse_amount("price_vnd"),
            "rating": text.parse_rating("rating"),
            "review_score_text": text.review_label("review_lines"),
            "review_count": text.review_count("review_lines"),
            **parsed_times,
        }
    )
    return schemas.conform_to_schema(typed, schemas.STAGING, keep_lineage=True)


def get_accepted_offers(raw: DataFrame) -> DataFrame:
    """Return a typed row for each priced offer that is not quarantined."""
    return build_staging(raw.filter(all_not_null(*JOIN_KEYS)))


def load_staging(warehouse: Warehouse, raw: DataFrame, strict: bool = False) -> None:
    """Append the staged offers to the staging table, and the rejected ones to the rejects table.

    With ``strict``, a rejected offer fails the run before anything is written.
    """
    staged = build_staging(ensure_parallelism(raw))
    rejected = rejected_offers(raw)
    if strict:
        validate_offers(raw)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.append(staged),
        lambda: warehouse.rejects.append(rejected),
    )


def _is_unparseable(column: str, parsed: Column) -> Column:
    return isnotnull(column) & isnull(parsed)


def _get_violations_with_reason(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    reason = coalesce(*(when(condition, name) for name, condition in rules.items()))
    return (
        filter_priced(raw).filter(violates_any_rule(rules)).withColumn("reason", reason)
    )
