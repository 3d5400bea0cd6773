"""Hotel rating history, review growth and churn over the collection period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    negative,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    zeroifnull,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import SECONDS_PER_DAY, week_start
from staymart.operators.ordered import (
    hot_time_band,
    with_lag_lead,
    with_running_aggregate,
)
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize


def _filter_timestamped_offers(staging: DataFrame) -> DataFrame:
    return staging.filter(all_not_null(*HOTEL_NATURAL_KEY, "crawl_time"))


def build_rating_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hotel's rating and review label.

    Conflicting offers with the same crawl time use the same tie-breaking as the hotel dimension.
    """
    preferred_state = F.max(struct("rating", "review_count", "review_score_text"))
    grouped_offers = _filter_timestamped_offers(staging).groupBy(
        *HOTEL_NATURAL_KEY, col("crawl_time").alias("valid_from")
    )
    states = grouped_offers.agg(
        preferred_state.dropFields("review_count").alias("state")
    )
    time_band = hot_time_band(
        _filter_timestamped_offers(staging), HOTEL_NATURAL_KEY, "valid_from"
    )
    with_previous = with_lag_lead(
        states, HOTEL_NATURAL_KEY, "valid_from", time_band, {"previous": ("state", -1)}
    )
    has_changed = ~col("state").eqNullSafe(col("previous"))

    changes = materialize(with_previous.filter(has_changed).drop("previous"))
    time_band = hot_time_band(changes, HOTEL_NATURAL_KEY, "valid_from")
    numbered_changes = with_running_aggregate(
        changes, HOTEL_NATURAL_KEY, ["valid_from"], time_band, F.sum, lit(1)
    )
    periods = with_lag_lead(
        numbered_changes,
        HOTEL_NATURAL_KEY,
        "valid_from",
        time_band,
        {"valid_to": ("valid_from", 1)},
    )
    version = (zeroifnull("before") + 1).cast("int").alias("version")
    return periods.select(
        *HOTEL_NATURAL_KEY, version, "state.*", "valid_from", "valid_to"
    )


def compute_review_growth(staging: DataFrame) -> DataFrame:
    """Return each hotel's first and last review count and the average daily growth between them."""
    review_counts = (
        _filter_timestamped_offers(staging)
        .filter(col("review_count") > 0)
        .groupBy(*HOTEL_NATURAL_KEY)
        .agg(
            F.min("crawl_time").alias("first_seen"),
            F.max("crawl_time").alias("last_seen"),
            min_by(
                "review_count", struct("crawl_time", negative("review_count"))
            ).alias("first_count"),
            max_by("review_count", struct("crawl_time", "review_count")).alias(
                "last_count"
            ),
        )
    )
    elapsed_days = (unix_micros("last_seen") - unix_micros("first_seen")) / (
        SECONDS_PER_DAY * 1e6
    )
    review_delta = col("last_count") - col("first_count")
    return review_counts.withColumn(
        "reviews_per_day", try_divide(review_delta, elapsed_days)
    )


def compute_weekly_churn(staging: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned hotels per city, week over week."""
    hotel_weeks = (
        _filter_timestamped_offers(staging)
        .select(*HOTEL_NATURAL_KEY, week_start("crawl_time").alias("week_start"))
        .distinct()
    )
    hotel_window = Window.partitionBy(*HOTEL_NATURAL_KEY).orderBy("week_start")
    weekly_counts = (
        hotel_weeks.withColumn(
            "away", datediff("week_start", lag("week_start").over(hotel_window))
        )
        .groupBy("city", "week_start")
        .agg(
            count("*").alias("hotels"),
            count_if(isnull("away")).alias("new_hotels"),
            count_if(col("away") == 7).alias("kept_hotels"),
            count_if(col("away") > 7).alias("returned_hotels"),
        )
    )
    previous_week_window = (
        Window.partitionBy("city").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    previous_week_count = zeroifnull(F.max("hotels").over(previous_week_window))
    return weekly_counts.withColumn(
        "dropped_hotels", previous_week_count - col("kept_hotels")
    )
