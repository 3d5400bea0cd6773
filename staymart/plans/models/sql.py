"""DuckDB reference SQL for the rows the models score, covering every column except the prediction."""

from staymart.plans.prices import sql as prices

OFFERS_BY_DAY = f"""(
    SELECT *, crawl_time::DATE AS crawl_day,
           dense_rank() OVER (ORDER BY crawl_day DESC) <= 7 AS held_out
    FROM {prices.OFFERS})"""

TRAINING_PRICES = f"FROM {OFFERS_BY_DAY} WHERE NOT held_out"

HELD_OUT_PRICES = f"""
SELECT {prices.HOTEL_NIGHT_KEY}, crawl_day, median(price_vnd) AS actual_price
FROM {OFFERS_BY_DAY} WHERE held_out GROUP BY ALL
"""

LABELED_OFFERS = f"""(
    SELECT *, (price_vnd IS NOT DISTINCT FROM 'Hết phòng')::INT AS label,
           dense_rank() OVER (ORDER BY batch_id DESC) <= 7 AS held_out
    FROM {prices.RAW_HOTEL_NIGHTS} WHERE crawl_time IS NOT NULL)"""

TRAINING_SOLD_OUT_RATE = f"SELECT avg(label) FROM {LABELED_OFFERS} WHERE NOT held_out"

HELD_OUT_SOLD_OUT_COUNTS = f"""
SELECT {prices.HOTEL_NIGHT_KEY}, batch_id, count(*) AS offers, sum(label)::BIGINT AS sold_out_offers
FROM {LABELED_OFFERS} WHERE held_out GROUP BY ALL
"""

OBSERVED_MATRIX = f"""
WITH seen AS (SELECT hotel_key, checkin_date_key, median(price_vnd) AS observed_price
              FROM fact_prices WHERE price_vnd {prices.IN_PLAUSIBLE_RANGE} GROUP BY ALL),
     grid AS (SELECT hotel_key,
                     unnest((SELECT list(DISTINCT checkin_date_key) FROM seen)) AS checkin_date_key
              FROM (SELECT DISTINCT hotel_key FROM seen))
SELECT *, observed_price IS NOT NULL AND (hotel_key + day(checkin_date_key)) % 10 = 0 AS withheld
FROM grid LEFT JOIN seen USING (hotel_key, checkin_date_key)
"""

SEGMENTED_HOTELS = f"""
SELECT hotel_key, median_price, latest_rating, latest_review_count
FROM {prices.PRICED_HOTELS} WHERE {prices.IS_RATED} AND latest_review_count >= 0
"""
