"""Integrity checks for the staging table and the star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import weekday_label
from staymart.functions.hashing import digest
from staymart.operators.joins import join_lookup
from staymart.operators.quantiles import exact_medians
from staymart.plans.star.hotels import merge_hotels
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize


def check_star(hotels: DataFrame, dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Check keys, weekday labels and duplicates, returning the failing row count per check."""
    has_null_key = isnull("city") | isnull("hotel_name")
    has_date_key = isnotnull("date_key")
    is_duplicate = col("count") > 1
    has_wrong_weekday = ~col("day_of_week_vn").eqNullSafe(weekday_label("date_key"))
    date_keys = ["checkin_date_key", "checkout_date_key"]
    stays = facts.groupBy(*date_keys, isnull("price_vnd").alias("unpriced")).count()
    for role in date_keys:
        stays = _with_match_count(
            stays, dates.select(col("date_key").alias(role)), f"{role}_matches"
        )
    duplicate_counts = facts.groupBy(*digest(*facts.columns)).agg(
        (count("*") - 1).alias("count")
    )

    results = [
        _count_failing_rows(
            hotels.groupBy(*HOTEL_NATURAL_KEY).count(),
            hotel_null_key=has_null_key,
            hotel_repeated=~has_null_key & is_duplicate,
        ),
        _count_failing_rows(
            dates.groupBy("date_key").count(),
            date_null_key=~has_date_key,
            date_repeated=has_date_key & is_duplicate,
        ),
        _count_failing_rows(
            dates.withColumn("count", lit(1)),
            date_wrong_weekday=has_date_key & has_wrong_weekday,
        ),
        _count_failing_rows(
            facts.groupBy("hotel_key").count().join(hotels, "hotel_key", "anti"),
            fact_unknown_hotel=lit(True),
        ),
        _count_failing_rows(
            stays,
            fact_unknown_date=least(*(f"{role}_matches" for role in date_keys)) == 0,
            fact_null_price=col("unpriced"),
            fact_not_one_night=datediff("checkout_date_key", "checkin_date_key") != 1,
        ),
        _count_failing_rows(duplicate_counts, fact_surplus_copy=lit(True)),
    ]
    checks = reduce(DataFrame.unionByName, results)
    return checks.withColumn("any_failing", col("failing_rows") > 0)


def audit_join_cardinality(
    staging: DataFrame, hotels: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count staged offers by city and by the number of rows they match in each dimension.

    The next fact load drops offers with no match and duplicates offers with multiple matches.
    """
    date_columns = ["checkin_date", "checkout_date"]
    match_columns = ["hotel_matches", "checkin_matches", "checkout_matches"]
    offer_count = F.sum("count").alias("count")
    stays = _with_match_count(
        staging.groupBy(*HOTEL_NATURAL_KEY, *date_columns).count(),
        hotels.select(*HOTEL_NATURAL_KEY),
        match_columns[0],
    )
    stays = stays.groupBy("city", match_columns[0], *date_columns).agg(offer_count)
    for role, name in zip(date_columns, match_columns[1:]):
        stays = _with_match_count(
            stays, dates.select(col("date_key").alias(role)), name
        )
    return stays.groupBy("city", *match_columns).agg(
        F.sum("count").alias("staged_rows"),
        F.sum(expr(" * ".join(["count", *match_columns]))).alias("fact_rows"),
    )


def detect_hotel_key_drift(
    hotels: DataFrame, staging: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the hotels whose surrogate key the next merge would change.

    Each row includes the hotel that the old key is reassigned to and the number of affected facts.
    """
    merged = merge_hotels(hotels, staging)
    rekeyed = merged.filter(col("hotel_key") != col("old_hotel_key")).select(
        col("old_hotel_key").alias("old_key"),
        col("hotel_key").alias("new_key"),
        *HOTEL_NATURAL_KEY,
    )
    key_assignments = merged.select("hotel_key", *HOTEL_NATURAL_KEY).toDF(
        "old_key", "taken_by_city", "taken_by_name"
    )
    fact_counts = facts.groupBy("hotel_key").count().toDF("old_key", "fact_rows")
    return (
        rekeyed.join(key_assignments, "old_key", "left")
        .join(fact_counts, "old_key", "left")
        .fillna(0, "fact_rows")
    )


def find_misattributed_facts(
    facts: DataFrame, factor: float = 1.5, tolerance: int = 20
) -> DataFrame:
    """Return facts that probably reference the wrong hotel after keys were renumbered.

    Review counts grow slowly, so each fact's count is compared with the median for its key. The
    fact is flagged if either value exceeds ``factor`` times the other by more than ``tolerance``.
    """
    reviewed = facts.filter(col("review_count") > 0)
    medians = materialize(
        exact_medians(reviewed, ["hotel_key"], "review_count", "usual_review_count")
    )
    count_columns = ["review_count", "usual_review_count"]
    joined = join_lookup(reviewed, medians, ["hotel_key"])
    return joined.filter(
        greatest(*count_columns) > least(*count_columns) * factor + tolerance
    )


def price_outliers(
    staging: DataFrame, factor: float = 5.0, fewest_offers: int = 5
) -> DataFrame:
    """Return staged offers priced more than ``factor`` times above or below the hotel's median."""
    priced = staging.filter(all_not_null(*HOTEL_NATURAL_KEY, "price_vnd"))
    offers = priced.select(
        *HOTEL_NATURAL_KEY, "checkin_date", "crawl_time", "price_vnd"
    )
    price = col("price_vnd").cast("double")
    median = col("median_price")
    medians = exact_medians(
        offers, HOTEL_NATURAL_KEY, "price_vnd", "median_price", count="offers"
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    joined = join_lookup(
        offers, materialize(medians), HOTEL_NATURAL_KEY, count="offers"
    )
    outlier_direction = when((col("offers") >= fewest_offers) & (median > 0), direction)
    return (
        joined.withColumn("direction", outlier_direction)
        .filter(all_not_null("direction"))
        .drop("offers")
    )


def _with_match_count(
    groups: DataFrame, keys: DataFrame, output_column: str
) -> DataFrame:
    """Add the number of rows in ``keys`` that match each group, joining on all ``keys`` columns."""
    match_counts = keys.groupBy(*keys.columns).agg(count("*").alias(output_column))
    return groups.join(match_counts, keys.columns, "left").fillna(0, output_column)


def _count_failing_rows(groups: DataFrame, **checks: Column) -> DataFrame:
    """Return one row per check, summing ``count`` over the groups that fail it."""
    totals = groups.agg(
        *(
            zeroifnull(F.sum(when(is_failing, col("count")))).alias(name)
            for name, is_failing in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "failing_rows")
