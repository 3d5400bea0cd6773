"""Test that the models outperform simple baselines on held-out rows without label leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from staymart import schemas
from staymart.plans.models import forecasts, matrix, queries, segments, sql
from staymart.plans.prices.sql import IN_PLAUSIBLE_RANGE
from staymart.sources.inputs import read_table
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import create_df, make_raw_offer, make_staged_offer


def median_abs_log_error(estimated, actual) -> float:
    assert np.isfinite(estimated).all() and (estimated > 0).all()
    return np.median(np.abs(np.log(estimated / actual)))


@pytest.mark.parametrize(
    "query, statement, lowest, highest",
    [
        (queries.predict_prices, sql.HELD_OUT_PRICES, 1e3, 1e9),
        (queries.predict_sold_out, sql.HELD_OUT_SOLD_OUT_COUNTS, 0, 1),
        (queries.complete_price_matrix, sql.OBSERVED_MATRIX, 1e3, 1e9),
        (queries.segment_hotels, sql.SEGMENTED_HOTELS, 1, 5),
    ],
    ids=["prices", "sold_out", "matrix", "segments"],
)
def test_edge_case_rows_get_estimates_within_bounds(
    spark, awkward_dir, query, statement, lowest, highest
):
    result = query(spark, awkward_dir).toArrow()
    assert_same_table(
        result.select(result.column_names[:-1]), run_sql(statement, awkward_dir)
    )
    assert all(lowest <= row[-1] <= highest for row in collect_sorted_rows(result))


def test_predicted_prices_beat_hotel_median_baseline(spark, data_dir):
    result = queries.predict_prices(spark, data_dir).toArrow()
    expected = run_sql(sql.HELD_OUT_PRICES, data_dir)
    assert_same_table(result.drop_columns("predicted_price"), expected)

    training = run_sql(sql.TRAINING_PRICES, data_dir).to_pandas()
    hotel_medians = training.groupby(schemas.HOTEL_NATURAL_KEY).price_vnd.median()
    rows = result.to_pandas().join(hotel_medians, on=schemas.HOTEL_NATURAL_KEY)
    baseline_error = median_abs_log_error(
        rows.price_vnd.fillna(training.price_vnd.median()), rows.actual_price
    )
    assert (
        median_abs_log_error(rows.predicted_price, rows.actual_price)
        <= 0.8 * baseline_error
    )


def test_held_out_prices_do_not_leak_into_predictions(spark, small_dir):
    staging_df = read_table(spark, small_dir, "stg_offers")
    predictions_df = forecasts.predict_prices(staging_df)
    holdout_start = predictions_df.agg(F.min("crawl_day")).first()[0]
    is_held_out = expr(
        f"crawl_time >= TIMESTAMP '{holdout_start} 00:00:00Z' AND price_vnd {IN_PLAUSIBLE_RANGE}"
    )
    perturbed_df = staging_df.withColumn(
        "price_vnd", when(is_held_out, 77_000).otherwise(col("price_vnd"))
    )
    results = (forecasts.predict_prices(perturbed_df), predictions_df)
    assert_same_table(*(result.drop("actual_price") for result in results))


def test_sold_out_probabilities_beat_base_rate(spark, data_dir):
    result = queries.predict_sold_out(spark, data_dir).toArrow()
    expected = run_sql(sql.HELD_OUT_SOLD_OUT_COUNTS, data_dir)
    assert_same_table(result.drop_columns("probability"), expected)

    rows = result.to_pandas()
    ((base_rate,),) = collect_sorted_rows(run_sql(sql.TRAINING_SOLD_OUT_RATE, data_dir))

    def sum_squared_errors(probability) -> float:
        available_offers = rows.offers - rows.sold_out_offers
        return (
            rows.sold_out_offers * (1 - probability) ** 2
            + available_offers * probability**2
        ).sum()

    assert rows.probability.between(0, 1).all()
    assert sum_squared_errors(rows.probability) <= 0.93 * sum_squared_errors(base_rate)


def test_held_out_sold_out_labels_do_not_leak_into_predictions(spark, small_dir):
    raw_df = read_table(spark, small_dir, "raw_offers")
    predictions_df = forecasts.predict_sold_out(raw_df)
    is_held_out = col("batch_id") >= predictions_df.agg(F.min("batch_id")).first()[0]
    perturbed_df = raw_df.withColumn(
        "price_vnd", when(is_held_out, "Hết phòng").otherwise(col("price_vnd"))
    )
    results = (forecasts.predict_sold_out(perturbed_df), predictions_df)
    assert_same_table(*(result.drop("sold_out_offers") for result in results))


def test_predictions_are_null_without_training_rows(spark):
    prices_df = forecasts.predict_prices(
        create_df(spark, schemas.STAGING, [make_staged_offer()])
    )
    probabilities_df = forecasts.predict_sold_out(
        create_df(spark, schemas.RAW_BATCHES, [make_raw_offer()])
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(prices_df)
        + collect_sorted_rows(probabilities_df)
    ] == [None, None]


def test_unseen_hotel_and_city_fall_back_to_global_price_level(spark):
    unseen_offer = make_staged_offer(
        city="Sa Pa", hotel_name="New", crawl_time=datetime(2025, 11, 28)
    )
    staging_df = create_df(
        spark, schemas.STAGING, [make_staged_offer(price_vnd=300_000), unseen_offer]
    )
    (row,) = collect_sorted_rows(forecasts.predict_prices(staging_df, held_out_days=1))
    assert row[-1] == pytest.approx(300_000)


def test_price_matrix_is_complete_and_beats_hotel_median_baseline(spark, data_dir):
    result = queries.complete_price_matrix(spark, data_dir).toArrow()
    expected = run_sql(sql.OBSERVED_MATRIX, data_dir)
    assert_same_table(result.drop_columns("estimated_price"), expected)

    rows = result.to_pandas()
    training = rows[~rows.withheld]
    held_out = rows[rows.withheld]
    hotel_medians = held_out.hotel_key.map(
        training.groupby("hotel_key").observed_price.median()
    )
    baseline_error = median_abs_log_error(
        hotel_medians.fillna(training.observed_price.median()), held_out.observed_price
    )
    assert (rows.estimated_price > 0).all()
    assert (
        median_abs_log_error(held_out.estimated_price, held_out.observed_price)
        <= 0.9 * baseline_error
    )


def test_held_out_prices_do_not_leak_into_matrix_estimates(spark, awkward_dir):
    facts_df = read_table(spark, awkward_dir, "fact_prices")
    is_held_out = expr(
        f"(hotel_key + day(checkin_date_key)) % 10 = 0 AND price_vnd {IN_PLAUSIBLE_RANGE}"
    )
    perturbed_df = facts_df.withColumn(
        "price_vnd", when(is_held_out, 77_000).otherwise(col("price_vnd"))
    )
    assert_same_table(
        *(
            matrix.complete_matrix(df).drop("observed_price")
            for df in (facts_df, perturbed_df)
        )
    )


def test_segments_are_compact_and_ordered_by_price(spark, data_dir):
    result = queries.segment_hotels(spark, data_dir).toArrow()
    assert_same_table(
        result.drop_columns("segment"), run_sql(sql.SEGMENTED_HOTELS, data_dir)
    )

    rows = result.to_pandas()
    log_reviews = np.log1p(rows.latest_review_count)
    features = np.c_[np.log(rows.median_price), rows.latest_rating, log_reviews]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = rows.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (np.diff(centroids[:, 0]) > 0).all() and (nearest == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(50_000, 8.1, 3)] * 2,
        [(90_000, 8.1, 3), (50_000, 8.1, 3), (90_000, 8.1, 3)],
        [(90_000, 9.0, 90), (50_000, 5.0, 50)],
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, points):
    prices = [price for price, _, _ in points]
    facts = [{"hotel_key": key, "price_vnd": price} for key, price in enumerate(prices)]
    hotels = [
        (key, "Huế", "B", rating, "Tốt", n) for key, (_, rating, n) in enumerate(points)
    ]
    tables = create_df(spark, schemas.FACT_PRICES, facts), create_df(
        spark, schemas.DIM_HOTELS, hotels
    )
    expected = [
        (key, sorted(set(prices)).index(price) + 1) for key, price in enumerate(prices)
    ]
    assert_same_rows(
        segments.segment_hotels(*tables).select("hotel_key", "segment"), expected
    )
