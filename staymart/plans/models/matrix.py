"""Estimate a price for every hotel and night, including the many missed by random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    dayofmonth,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
)

from staymart.operators.additive import AdditiveModel, MeanTerm, MedianTerm
from staymart.operators.quantiles import exact_medians
from staymart.plans.models.forecasts import RESIDUAL_CLIP, is_leisure_night
from staymart.plans.prices.sightings import filter_plausible_facts
from staymart.scratch import materialize

CELL_KEY = ["hotel_key", "checkin_date_key"]

MATRIX_TERMS = (
    MedianTerm(["hotel_key"]),
    MeanTerm(["checkin_date_key"], prior=3, clip=RESIDUAL_CLIP),
    MeanTerm(["hotel_key", "leisure_night"], prior=2, clip=RESIDUAL_CLIP),
)


def complete_matrix(facts: DataFrame, holdout_interval: int = 10) -> DataFrame:
    """Return the observed median and estimated price for every combination of hotel and night.

    One in every ``holdout_interval`` observed cells is held out of training and marked ``withheld``,
    so that accuracy can be evaluated directly from the output.
    """
    observed_prices = materialize(
        exact_medians(
            filter_plausible_facts(facts), CELL_KEY, "price_vnd", "observed_price"
        )
    )
    diagonal_index = pmod("hotel_key", lit(holdout_interval)) + dayofmonth(
        "checkin_date_key"
    )
    feature_columns = {
        "withheld": isnotnull("observed_price")
        & (diagonal_index % holdout_interval == 0),
        "leisure_night": is_leisure_night("checkin_date_key"),
    }
    training_data = observed_prices.withColumns(feature_columns).filter(
        ~col("withheld")
    )
    label_columns = {"target": log("observed_price"), "weight": lit(1)}
    model = AdditiveModel.fit(training_data.withColumns(label_columns), MATRIX_TERMS)

    # The date array and per-hotel price maps stay small: at most one entry per calendar day.
    checkin_dates = observed_prices.agg(collect_set("checkin_date_key")).scalar()
    price_by_date = map_from_entries(
        collect_list(struct("checkin_date_key", "observed_price"))
    )
    cells = (
        observed_prices.groupBy("hotel_key")
        .agg(price_by_date.alias("prices"))
        .withColumn("nights", checkin_dates)
        .withColumn("checkin_date_key", explode("nights"))
        .select(
            *CELL_KEY,
            try_element_at("prices", "checkin_date_key").alias("observed_price")
        )
    )
    return model.predict(cells.withColumns(feature_columns)).select(
        *CELL_KEY,
        "observed_price",
        "withheld",
        exp("estimate").alias("estimated_price")
    )
