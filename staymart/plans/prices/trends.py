"""City price trends by lead time, crawl date and check-in date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    when,
    zeroifnull,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import utc_day, week_start
from staymart.operators.effects import fit_column_effects
from staymart.operators.ordered import hot_time_band, with_running_aggregate
from staymart.operators.quantiles import exact_medians
from staymart.operators.sizes import materialize_if_large
from staymart.plans.prices.sightings import (
    get_latest_observations,
    filter_plausible_offers,
    get_observations,
)
from staymart.schemas import HOTEL_NATURAL_KEY, HOTEL_NIGHT_KEY


def lead_time_curve(staging: DataFrame) -> DataFrame:
    """Compute the median price and mean ratio to the baseline price, per city and lead time in days.

    An offer's baseline is the median price of its own hotel night, which controls for the hotel mix.
    """
    group_cols = ["city", "lead_days"]
    lead_days = datediff("checkin_date", utc_day("crawl_time"))
    offers = (
        filter_plausible_offers(staging)
        .filter(lead_days >= 0)
        .withColumn("lead_days", lead_days)
    )
    price_counts = materialize_if_large(
        offers.groupBy(*HOTEL_NIGHT_KEY, "lead_days", "price_vnd").count()
    )
    baselines = exact_medians(
        price_counts, HOTEL_NIGHT_KEY, "price_vnd", "usual_price", copies="count"
    )
    weighted_price = col("price_vnd").cast("double") * col("count")
    ratios = (
        price_counts.groupBy(*HOTEL_NIGHT_KEY, "lead_days")
        .agg(F.sum(weighted_price).alias("sum"), F.sum("count").alias("count"))
        .join(baselines, HOTEL_NIGHT_KEY)
        .groupBy(*group_cols)
        .agg(
            (F.sum(col("sum") / col("usual_price")) / F.sum("count")).alias(
                "mean_ratio"
            )
        )
    )
    medians = exact_medians(
        price_counts,
        group_cols,
        "price_vnd",
        "median_price",
        count="offers",
        copies="count",
    )
    return medians.join(ratios, group_cols)


def waiting_odds(staging: DataFrame) -> DataFrame:
    """Compute how often a lower price was observed later, per city and lead time in whole weeks.

    The last observation of each hotel night is excluded. ``mean_saving`` is the mean fraction saved
    by booking at the lowest later price, counting 0 where no later price was cheaper.
    """
    observations = materialize_if_large(get_observations(staging))
    bucket = hot_time_band(observations, HOTEL_NIGHT_KEY, "crawl_time")
    price = col("price_vnd")
    min_later_price = col("before")
    latest_first = [desc("crawl_time")]
    windowed = with_running_aggregate(
        observations, HOTEL_NIGHT_KEY, latest_first, -bucket, F.min, price
    )
    lead_days = datediff("checkin_date", utc_day("crawl_time"))
    return (
        windowed.filter(min_later_price.isNotNull() & (lead_days >= 0))
        .groupBy("city", floor(lead_days / 7).alias("lead_weeks"))
        .agg(
            count("*").alias("sightings"),
            (count_if(min_later_price < price) / count("*")).alias(
                "cheaper_later_share"
            ),
            avg(1 - least(min_later_price, price) / price).alias("mean_saving"),
        )
    )


def compute_rolling_city_prices(staging: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day offer counts and mean prices per city and crawl date."""
    hotel_days = (
        filter_plausible_offers(staging)
        .groupBy(*HOTEL_NATURAL_KEY, utc_day("crawl_time").alias("day"))
        .agg(
            count("*").alias("count"),
            F.sum(col("price_vnd").cast("double")).alias("sum"),
        )
    )
    # Count each hotel once per window, via its latest day in that window: a day counts only until the
    # hotel is next observed. This turns the distinct count into a sum.
    next_day = lead("day").over(Window.partitionBy(*HOTEL_NATURAL_KEY).orderBy("day"))
    city_days = (
        hotel_days.withColumn("stands_for", least(datediff(next_day, "day"), lit(7)))
        .groupBy("city", "day", "stands_for")
        .agg(
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
            count("*").alias("hotels"),
        )
    )

    def sum_current_day(col_name: str) -> Column:
        return F.sum(when(col("age") == 0, col(col_name)))

    return (
        city_days.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("city", date_add("day", "age").alias("crawl_day"))
        .agg(
            sum_current_day("count").alias("offers"),
            (sum_current_day("sum") / sum_current_day("count")).alias("mean_price"),
            F.sum("count").alias("offers_7d"),
            (F.sum("sum") / F.sum("count")).alias("mean_price_7d"),
            F.sum(when(col("age") < col("stands_for"), col("hotels"))).alias(
                "hotels_7d"
            ),
        )
        .filter(all_not_null("offers"))
    )


def compute_city_price_index(staging: DataFrame) -> DataFrame:
    """Compute a chained weekly price index per city from hotel nights priced in two consecutive weeks."""
    week = week_start("crawl_time").alias("week_start")
    window = Window.partitionBy(*HOTEL_NIGHT_KEY).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    log_change = when(
        is_consecutive, log(col("price_vnd") / lag("price_vnd").over(window))
    )
    weekly_changes = (
        get_latest_observations(staging, week)
        .withColumn("change", log_change)
        .groupBy("city", "week_start")
        .agg(count("change").alias("matched"), avg("change").alias("change"))
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("city").orderBy("week_start")
    )
    return weekly_changes.select(
        "city",
        "week_start",
        "matched",
        exp("change").alias("link"),
        (100 * exp(zeroifnull(cumulative_change))).alias("price_index"),
    )


def estimate_night_price_effects(staging: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate a multiplicative price effect per city and night, controlling for the hotel mix."""
    night_key = ["city", "checkin_date"]
    log_prices = get_latest_observations(staging).withColumn(
        "log_price", log("price_vnd")
    )
    return fit_column_effects(
        log_prices, HOTEL_NATURAL_KEY, night_key, "log_price", iterations
    ).select(
        *night_key, col("cells").alias("hotels"), exp("effect").alias("night_factor")
    )
