"""DuckDB reference SQL for the price reports, written for clarity rather than scalability."""

from staymart.functions import sql as fn
from staymart.plans.star.sql import STAGING_HISTORY

IN_PLAUSIBLE_RANGE = "BETWEEN 10000 AND 100000000"
IS_RATED = "latest_rating > 0 AND latest_rating <= 10"
HOTEL_NIGHT_KEY = "city, hotel_name, checkin_date"

FACTS = f"(FROM fact_prices JOIN dim_hotels USING (hotel_key) WHERE price_vnd {IN_PLAUSIBLE_RANGE})"

PRICED_HOTELS = f"""(
    SELECT hotel_key, city, hotel_name, latest_rating, latest_review_count,
           median(price_vnd) AS median_price
    FROM {FACTS} GROUP BY ALL)"""

OFFERS = f"""(
    FROM {STAGING_HISTORY}
    WHERE city IS NOT NULL AND hotel_name IS NOT NULL AND checkin_date IS NOT NULL
      AND crawl_time IS NOT NULL AND price_vnd {IN_PLAUSIBLE_RANGE})"""

OBSERVATIONS = f"""(
    SELECT {HOTEL_NIGHT_KEY}, crawl_time, min(price_vnd) AS price_vnd FROM {OFFERS} GROUP BY ALL)"""

LATEST_OFFERS = f"""(
    SELECT DISTINCT ON ({HOTEL_NIGHT_KEY}) * FROM {OFFERS} ORDER BY crawl_time DESC, price_vnd)"""

RAW_HOTEL_NIGHTS = f"""(
    FROM (SELECT * REPLACE ({fn.strip_whitespace("hotel_name")} AS hotel_name,
                            {fn.day("checkin_date")} AS checkin_date,
                            {fn.parse_timestamp("crawl_time")} AS crawl_time) FROM raw_offers)
    WHERE city IS NOT NULL AND hotel_name IS NOT NULL AND checkin_date IS NOT NULL)"""

AVAILABILITY = f"""(
    SELECT *, price_vnd = 'Hết phòng' AS sold_out FROM {RAW_HOTEL_NIGHTS}
    WHERE crawl_time IS NOT NULL AND (sold_out OR {fn.has_digit("price_vnd")}))"""

CITY_NIGHT_PRICES = f"""
SELECT city, checkin_date_key, count(*) AS offers, count(DISTINCT hotel_key) AS hotels,
       min(price_vnd) AS min_price, median(price_vnd) AS median_price,
       avg(price_vnd) AS mean_price, max(price_vnd) AS max_price
FROM {FACTS} GROUP BY ALL
"""

PRICE_CUBE = f"""
SELECT grouping(city, checkin_is_weekend, checkin_is_peak_holiday)::INT AS rolled_up,
       city, checkin_is_weekend, checkin_is_peak_holiday, count(*) AS offers,
       count(DISTINCT hotel_key) AS hotels, avg(price_vnd) AS mean_price
FROM {FACTS} GROUP BY CUBE (city, checkin_is_weekend, checkin_is_peak_holiday) HAVING offers > 0
"""

WEEKEND_PREMIUM = f"""
SELECT hotel_key, city, hotel_name,
       count(*) FILTER (weekend) AS weekend_offers, count(*) FILTER (NOT weekend) AS weekday_offers,
       median(price_vnd) FILTER (weekend) AS weekend_price,
       median(price_vnd) FILTER (NOT weekend) AS weekday_price,
       weekend_price / weekday_price AS price_ratio
FROM (SELECT *, isodow(checkin_date_key) >= 6 AS weekend FROM {FACTS})
GROUP BY hotel_key, city, hotel_name
"""

HOLIDAY_PREMIUM = f"""
WITH ordinary AS (SELECT hotel_key, median(price_vnd) AS usual FROM {FACTS}
                  WHERE NOT checkin_is_peak_holiday GROUP BY ALL),
     holidays AS (SELECT hotel_key, city, checkin_date_key, median(price_vnd) AS peak FROM {FACTS}
                  WHERE checkin_is_peak_holiday GROUP BY ALL)
SELECT city, checkin_date_key, count(*) AS hotels, count(*) FILTER (peak > usual) AS dearer_hotels,
       median(peak / usual) AS median_ratio
FROM holidays JOIN ordinary USING (hotel_key) GROUP BY ALL
"""

PRICE_POSITIONS = f"""
SELECT hotel_key, city, hotel_name, median_price, count(*) OVER market AS city_hotels,
       rank() OVER (market ORDER BY median_price) AS price_rank,
       median_price / median(median_price) OVER market AS ratio_to_city
FROM {PRICED_HOTELS} WINDOW market AS (PARTITION BY city)
"""

COMPARABLE_HOTELS = f"""
WITH graded AS (SELECT *, round(latest_rating * 10) AS grade FROM {PRICED_HOTELS} WHERE {IS_RATED}),
     pairs AS (SELECT h.hotel_key, r.hotel_key AS rival_key,
                      abs(h.median_price - r.median_price) AS price_gap
               FROM graded h JOIN graded r USING (city)
               WHERE h.hotel_key <> r.hotel_key AND abs(h.grade - r.grade) <= 3)
SELECT hotel_key,
       (row_number() OVER (PARTITION BY hotel_key ORDER BY price_gap, rival_key))::INT AS place,
       rival_key, price_gap
FROM pairs QUALIFY place <= 5
"""

PRICE_BY_RATING = f"""
SELECT city, count(*) AS hotels,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (SELECT city, latest_rating AS x, ln(median_price) AS y FROM {PRICED_HOTELS} WHERE {IS_RATED})
GROUP BY city
"""

LATEST_PRICES = f"""
SELECT {HOTEL_NIGHT_KEY}, newest.crawl_time, newest.price_vnd, min(seen.price_vnd) AS min_price,
       max(seen.price_vnd) AS max_price, count(DISTINCT seen.crawl_time) AS sightings
FROM {LATEST_OFFERS} newest JOIN {OFFERS} seen USING ({HOTEL_NIGHT_KEY}) GROUP BY ALL
"""

CHEAPEST_HOTELS = f"""
SELECT city, checkin_date,
       (row_number() OVER (PARTITION BY city, checkin_date ORDER BY price_vnd, hotel_name))::INT
           AS place,
       hotel_name, price_vnd, crawl_time
FROM {LATEST_OFFERS} QUALIFY place <= 10
"""

CHEAPEST_STAYS = f"""
WITH nights AS {LATEST_OFFERS}
SELECT DISTINCT ON (city, hotel_name) city, hotel_name, a.checkin_date AS first_night,
       a.price_vnd + b.price_vnd + c.price_vnd AS total_price,
       count(*) OVER (PARTITION BY city, hotel_name) AS stays
FROM nights a JOIN nights b USING (city, hotel_name) JOIN nights c USING (city, hotel_name)
WHERE b.checkin_date = a.checkin_date + 1 AND c.checkin_date = a.checkin_date + 2
ORDER BY total_price, first_night
"""

PARETO_FRONTIER = f"""
WITH offers AS (SELECT DISTINCT ON ({HOTEL_NIGHT_KEY}) city, checkin_date, hotel_name, price_vnd, rating
                FROM {OFFERS} WHERE rating > 0 AND rating <= 10
                ORDER BY crawl_time DESC, price_vnd, rating DESC)
SELECT * FROM offers o
WHERE NOT EXISTS (FROM offers b
                  WHERE b.city = o.city AND b.checkin_date = o.checkin_date
                    AND b.price_vnd <= o.price_vnd AND b.rating >= o.rating
                    AND (b.price_vnd < o.price_vnd OR b.rating > o.rating))
"""

PRICE_CHANGES = f"""
SELECT *, lag(crawl_time) OVER night AS previous_time, lag(price_vnd) OVER night AS previous_price,
       price_vnd - previous_price AS change_vnd
FROM {OBSERVATIONS} WINDOW night AS (PARTITION BY {HOTEL_NIGHT_KEY} ORDER BY crawl_time)
QUALIFY change_vnd <> 0
"""

FLASH_SALES = f"""
SELECT {HOTEL_NIGHT_KEY}, crawl_time AS started_at, lead(crawl_time) OVER night AS ended_at,
       previous_price AS price_before, price_vnd AS sale_price,
       lead(price_vnd) OVER night AS price_after
FROM ({PRICE_CHANGES}) WINDOW night AS (PARTITION BY {HOTEL_NIGHT_KEY} ORDER BY crawl_time)
QUALIFY 5 * sale_price <= 4 * price_before AND 5 * sale_price <= 4 * price_after
"""

WEEK_AGO_PRICES = f"""
WITH seen AS {OBSERVATIONS}
SELECT s.*, e.crawl_time AS earlier_time, e.price_vnd AS earlier_price,
       s.price_vnd / e.price_vnd AS price_ratio
FROM seen s ASOF LEFT JOIN seen e
  ON s.city = e.city AND s.hotel_name = e.hotel_name AND s.checkin_date = e.checkin_date
 AND s.crawl_time - INTERVAL 168 HOUR >= e.crawl_time
"""

DAILY_SNAPSHOTS = f"""
WITH closes AS (SELECT {HOTEL_NIGHT_KEY}, crawl_time::DATE AS day,
                       arg_max(price_vnd, crawl_time) AS price
                FROM {OBSERVATIONS} GROUP BY ALL),
     days AS (SELECT {HOTEL_NIGHT_KEY},
                     unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
              FROM closes GROUP BY {HOTEL_NIGHT_KEY})
SELECT {HOTEL_NIGHT_KEY}, days.day AS snapshot_day, price AS price_vnd,
       (days.day - closes.day)::INT AS age_days
FROM days ASOF JOIN closes USING ({HOTEL_NIGHT_KEY}, day) WHERE age_days <= 7
"""

LEAD_TIME_CURVE = f"""
SELECT city, lead_days, count(*) AS offers, median(price_vnd) AS median_price,
       avg(price_vnd / usual) AS mean_ratio
FROM (SELECT *, (checkin_date - crawl_time::DATE)::INT AS lead_days,
             median(price_vnd) OVER (PARTITION BY {HOTEL_NIGHT_KEY}) AS usual
      FROM {OFFERS} WHERE lead_days >= 0)
GROUP BY ALL
"""

PRICE_CHANGE_PROBABILITIES = f"""
SELECT city, (checkin_date - crawl_time::DATE) // 7 AS lead_weeks, count(*) AS sightings,
       avg((best_later < price_vnd)::INT) AS cheaper_later_share,
       avg(greatest(price_vnd - best_later, 0) / price_vnd) AS mean_saving
FROM (SELECT *, min(price_vnd) OVER (PARTITION BY {HOTEL_NIGHT_KEY} ORDER BY crawl_time
                                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS best_later
      FROM {OBSERVATIONS})
WHERE best_later IS NOT NULL AND checkin_date >= crawl_time::DATE GROUP BY ALL
"""

ROLLING_CITY_PRICES = f"""
WITH offers AS (SELECT *, crawl_time::DATE AS day FROM {OFFERS}),
     days AS (SELECT city, day AS crawl_day, count(*) AS offers, avg(price_vnd) AS mean_price
              FROM offers GROUP BY ALL)
SELECT days.*, count(*) AS offers_7d, avg(price_vnd) AS mean_price_7d,
       count(DISTINCT hotel_name) AS hotels_7d
FROM days JOIN offers o ON o.city = days.city AND day BETWEEN crawl_day - 6 AND crawl_day
GROUP BY ALL
"""

CITY_PRICE_INDEX = f"""
WITH items AS (SELECT {HOTEL_NIGHT_KEY}, date_trunc('week', crawl_time)::DATE AS week_start,
                      arg_max(price_vnd, crawl_time) AS price
               FROM {OBSERVATIONS} GROUP BY ALL),
     carried AS (SELECT {HOTEL_NIGHT_KEY}, week_start + 7 AS week_start, price AS last_price FROM items)
SELECT city, week_start, count(last_price) AS matched, geomean(price / last_price) AS link,
       100 * coalesce(product(link) OVER (PARTITION BY city ORDER BY week_start), 1) AS price_index
FROM items LEFT JOIN carried USING ({HOTEL_NIGHT_KEY}, week_start) GROUP BY city, week_start
"""

BACKFITTING_CTES = "".join(
    f""",
    hotels_{n} AS (SELECT city, hotel_name, avg(value - effect) AS effect
                   FROM cells JOIN nights_{n - 1} USING (city, checkin_date) GROUP BY ALL),
    nights_{n} AS (SELECT city, checkin_date, count(*) AS hotels, avg(value - effect) AS effect
                   FROM cells JOIN hotels_{n} USING (city, hotel_name) GROUP BY ALL)"""
    for n in range(1, 11)
)

NIGHT_PRICE_EFFECTS = f"""
WITH cells AS MATERIALIZED (SELECT {HOTEL_NIGHT_KEY}, ln(price_vnd) AS value FROM {LATEST_OFFERS}),
    nights_0 AS (SELECT DISTINCT city, checkin_date, 0 AS effect FROM cells){BACKFITTING_CTES}
SELECT city, checkin_date, hotels, exp(effect) AS night_factor FROM nights_10
"""

SOLD_OUT_RATES = f"""
SELECT city, checkin_date, count(*) AS offers, count(*) FILTER (sold_out) AS sold_out_offers,
       count(DISTINCT hotel_name) AS hotels,
       hotels - count(DISTINCT hotel_name) FILTER (newest AND NOT sold_out) AS sold_out_hotels,
       sold_out_hotels / hotels AS sold_out_share
FROM (SELECT *, crawl_time = max(crawl_time) OVER (PARTITION BY {HOTEL_NIGHT_KEY}) AS newest
      FROM {AVAILABILITY})
GROUP BY city, checkin_date
"""

SOLD_OUT_PERIODS = f"""
WITH moments AS (SELECT {HOTEL_NIGHT_KEY}, crawl_time, bool_and(sold_out) AS gone
                 FROM {AVAILABILITY} GROUP BY ALL),
     runs AS (SELECT *, count(*) FILTER (NOT gone) OVER night AS spell,
                     lead(crawl_time) OVER night AS next_time
              FROM moments WINDOW night AS (PARTITION BY {HOTEL_NIGHT_KEY} ORDER BY crawl_time))
SELECT {HOTEL_NIGHT_KEY}, min(crawl_time) AS first_seen, max(crawl_time) AS last_seen,
       count(*) AS sightings, arg_max_null(next_time, crawl_time) AS back_at
FROM runs WHERE gone GROUP BY {HOTEL_NIGHT_KEY}, spell
"""
