"""Price and sell-out prediction. Each job trains on earlier offers and scores the latest ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    floor,
    last,
    least,
    lit,
    log,
    struct,
    weekday,
    when,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import utc_day
from staymart.operators.additive import AdditiveModel, MeanTerm, MedianTerm
from staymart.operators.quantiles import exact_medians
from staymart.plans.prices.sightings import (
    filter_plausible_offers,
    parse_raw_hotel_nights,
)
from staymart.schemas import HOTEL_NATURAL_KEY, HOTEL_NIGHT_KEY
from staymart.scratch import materialize
from staymart.vocabulary import SOLD_OUT

# Prices are modelled on a log scale. Larger residuals are outliers, such as flash sales or typos.
RESIDUAL_CLIP = 0.5

PRICE_TERMS = (
    MedianTerm(HOTEL_NATURAL_KEY),
    MeanTerm(["checkin_date"], prior=3, clip=RESIDUAL_CLIP),
    MeanTerm(["lead_weeks"], prior=10, clip=RESIDUAL_CLIP),
    MeanTerm(["city", "checkin_date"], prior=10, clip=RESIDUAL_CLIP),
    MeanTerm([*HOTEL_NATURAL_KEY, "leisure_night"], prior=2, clip=RESIDUAL_CLIP),
)

SOLD_OUT_TERMS = (
    MeanTerm(["lead_weeks"], prior=20),
    MeanTerm(["checkin_date"], prior=50),
    MeanTerm(HOTEL_NATURAL_KEY, prior=30),
    MeanTerm(["was_sold_out", "days_since"], prior=30),
)

# After this many days, a hotel night's last observed sold-out status is no longer informative.
LOOKBACK_DAYS = 7
# Sentinel for hotel nights absent from earlier batches. A null would not join to any fitted effect.
NEVER_SEEN = -1


def is_leisure_night(date_column: str) -> Column:
    """Check for Friday to Sunday, when holiday hotels raise prices and business hotels lower them."""
    return weekday(date_column) >= 4


def predict_prices(staging: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Return actual and predicted prices per hotel night for the last ``held_out_days`` crawl days."""
    offers = filter_plausible_offers(staging).withColumn(
        "crawl_day", utc_day("crawl_time")
    )
    prices = materialize(
        exact_medians(
            offers, [*HOTEL_NIGHT_KEY, "crawl_day"], "price_vnd", "actual_price"
        )
    )
    is_held_out = _is_in_latest_n(prices, "crawl_day", held_out_days)
    features = prices.withColumns(
        {"lead_weeks": _lead_weeks(), "leisure_night": is_leisure_night("checkin_date")}
    )
    label_columns = {"target": log("actual_price"), "weight": lit(1)}
    model = AdditiveModel.fit(
        features.filter(~is_held_out).withColumns(label_columns), PRICE_TERMS
    )
    predictions = model.predict(features.filter(is_held_out))
    return predictions.select(*prices.columns, exp("estimate").alias("predicted_price"))


def predict_sold_out(raw: DataFrame, held_out_batches: int = 7) -> DataFrame:
    """Return sold-out offer counts and predicted probabilities per hotel night in the latest batches."""
    offer_counts = materialize(
        parse_raw_hotel_nights(raw)
        .filter(all_not_null("crawl_time"))
        .groupBy(*HOTEL_NIGHT_KEY, "batch_id")
        .agg(
            count("*").alias("offers"),
            count_if(col("price_vnd") == SOLD_OUT).alias("sold_out_offers"),
            F.max(utc_day("crawl_time")).alias("crawl_day"),
        )
    )
    is_held_out = _is_in_latest_n(offer_counts, "batch_id", held_out_batches)
    sold_out_rate = col("sold_out_offers") / col("offers")
    # One row per hotel night and batch. Lag features use only earlier training batches to avoid leakage.
    batch_window = Window.partitionBy(*HOTEL_NIGHT_KEY).orderBy("batch_id")
    training_state = when(
        ~is_held_out, struct((sold_out_rate > 0.5).alias("sold_out"), "crawl_day")
    )
    previous_state = last(training_state, ignorenulls=True).over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since = F.abs(datediff("crawl_day", "last.crawl_day"))
    features = materialize(
        offer_counts.withColumn("last", previous_state)
        .withColumns(
            {
                "lead_weeks": _lead_weeks(),
                "was_sold_out": coalesce(
                    col("last.sold_out").cast("int"), lit(NEVER_SEEN)
                ),
                "days_since": least(days_since, lit(LOOKBACK_DAYS)),
            }
        )
        .drop("last")
    )
    label_columns = {"target": sold_out_rate, "weight": col("offers")}
    model = AdditiveModel.fit(
        features.filter(~is_held_out).withColumns(label_columns), SOLD_OUT_TERMS
    )
    estimate = col("estimate")
    probability = when(estimate < 0, 0.0).when(estimate > 1, 1.0).otherwise(estimate)
    return model.predict(features.filter(is_held_out)).select(
        *HOTEL_NIGHT_KEY,
        "batch_id",
        "offers",
        "sold_out_offers",
        probability.alias("probability")
    )


def _lead_weeks() -> Column:
    return floor(datediff("checkin_date", "crawl_day") / 7)


def _is_in_latest_n(df: DataFrame, column: str, n: int) -> Column:
    """Return a predicate matching the ``n`` highest distinct values of ``column``."""
    latest_rows = df.select(column).distinct().orderBy(desc(column)).take(n)
    return col(column).isin([value for (value,) in latest_rows])
