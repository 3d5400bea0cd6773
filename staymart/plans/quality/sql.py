"""DuckDB reference SQL for the quality reports."""

from staymart.functions import sql as fn
from staymart.plans.collection.sql import SEARCH_PLAN
from staymart.plans.star.sql import (
    FACT_HISTORY,
    QUARANTINE_REASON,
    RENUMBERED_HOTELS,
    STAGING_HISTORY,
)
from staymart.schemas import RAW

LOAD_RECONCILIATION = f"""
SELECT batch_id, count(*) AS raw_rows,
       count(*) FILTER (price_vnd = 'Hết phòng') AS sold_out_rows,
       count(*) FILTER (NOT priced AND price_vnd IS DISTINCT FROM 'Hết phòng') AS unpriced_rows,
       count(*) FILTER (priced AND NOT staged) AS rejected_rows,
       count(*) FILTER (staged) AS staged_rows,
       count(*) FILTER (staged AND price IS NULL) AS overflow_rows,
       count(*) FILTER (staged AND fault = 'none') AS fact_rows,
       CAST(coalesce(sum(price) FILTER (staged), 0) AS DECIMAL(38, 0)) AS price_total
FROM (SELECT *, {fn.has_digit("price_vnd")} AS priced, {fn.parse_amount("price_vnd")} AS price,
             {QUARANTINE_REASON} AS fault, priced AND fault NOT LIKE 'bad%' AS staged
      FROM raw_offers)
GROUP BY batch_id
"""

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT batch_id, '{name}' AS column_name, count(*) - count({name}) AS null_rows,
           count(*) FILTER ({fn.strip_whitespace(name)} = '') AS blank_rows,
           count(*) FILTER ({fn.strip_whitespace(name)} NOT IN ('', {name})) AS padded_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length
    FROM raw_offers GROUP BY batch_id""" for name in RAW.names)

PRICE_TEXT_FORMATS = f"""
SELECT translate(price_vnd, '012345678', '999999999') AS shape, count(*) AS offers,
       count(DISTINCT batch_id) AS batches,
       min({fn.parse_amount("price_vnd")}) AS min_price, max({fn.parse_amount("price_vnd")}) AS max_price
FROM raw_offers GROUP BY shape
"""

LATE_OFFERS = f"""
WITH offers AS (SELECT batch_id, {fn.parse_timestamp("crawl_time")} AS seen_at FROM raw_offers),
     marks AS (SELECT batch_id, (SELECT max(seen_at) FROM offers o WHERE o.batch_id < b.batch_id)
                      AS newest_before
               FROM (SELECT DISTINCT batch_id FROM offers) b)
SELECT batch_id, count(seen_at) AS timed_rows, newest_before,
       count(*) FILTER (seen_at < newest_before) AS late_rows,
       max(date_diff('second', seen_at, newest_before)) FILTER (seen_at < newest_before)
           AS max_delay_seconds
FROM offers JOIN marks USING (batch_id) GROUP BY batch_id, newest_before
"""

SEARCH_COVERAGE = f"""
WITH offers AS (
    SELECT city, {fn.day("checkin_date")} AS night, {fn.strip_whitespace("hotel_name")} AS name, price_vnd,
           count(*) OVER (PARTITION BY city, night, name) AS seen
    FROM raw_offers)
SELECT plan.city, checkin_date, count(seen) AS offers,
       count(*) FILTER ({fn.has_digit("price_vnd")}) AS priced_offers,
       count(DISTINCT name) AS hotels, count(name) FILTER (seen = 1) AS hotels_seen_once
FROM ({SEARCH_PLAN}) plan LEFT JOIN offers ON offers.city = plan.city AND night = checkin_date
GROUP BY ALL
"""

PRIORITIZED_SEARCHES = f"""
SELECT plan.*, offers, (hotels_seen_once + 1) / (offers + 1) AS new_hotel_chance
FROM ({SEARCH_PLAN}) plan JOIN ({SEARCH_COVERAGE}) USING (city, checkin_date)
ORDER BY new_hotel_chance DESC, offers, city, checkin_date LIMIT 100
"""

DUPLICATE_PAGES = """
SELECT page_id, min(page_id) OVER alike AS original_page_id, count(*) OVER alike AS copies
FROM result_pages WHERE html <> ''
WINDOW alike AS (PARTITION BY city, checkin_date, fetched_at, html)
QUALIFY page_id <> original_page_id
"""

UNMATCHED_CITIES = f"""
SELECT city, (SELECT min(term.city) FROM search_cities term
              WHERE {fn.normalize_name("term.city")} = {fn.normalize_name("stray.city")}) AS planned_city,
       count(*) AS offers, count(DISTINCT {fn.strip_whitespace("hotel_name")}) AS hotels
FROM raw_offers stray ANTI JOIN search_cities USING (city) WHERE city IS NOT NULL GROUP BY city
"""

FREQUENT_HOTELS = f"""
SELECT city, name AS hotel_name, count(*) AS offers, (sum(count(*)) OVER ())::BIGINT AS total_offers
FROM (SELECT city, {fn.strip_whitespace("hotel_name")} AS name FROM raw_offers)
WHERE city IS NOT NULL AND name IS NOT NULL
GROUP BY city, name QUALIFY offers * 1000 >= total_offers
"""

FAILING_ROWS = {
    "hotel_null_key": "dim_hotels WHERE city IS NULL OR hotel_name IS NULL",
    "hotel_repeated": """dim_hotels h WHERE EXISTS (FROM dim_hotels o
        WHERE o.city = h.city AND o.hotel_name = h.hotel_name AND o.hotel_key <> h.hotel_key)""",
    "date_null_key": "dim_date WHERE date_key IS NULL",
    "date_repeated": """dim_date d
        WHERE (SELECT count(*) FROM dim_date o WHERE o.date_key = d.date_key) > 1""",
    "date_wrong_weekday": f"""dim_date WHERE date_key IS NOT NULL
        AND day_of_week_vn IS DISTINCT FROM {fn.weekday_label("date_key")}""",
    "fact_unknown_hotel": "fact_prices ANTI JOIN dim_hotels USING (hotel_key)",
    "fact_unknown_date": """fact_prices
        WHERE NOT EXISTS (FROM dim_date WHERE date_key = checkin_date_key)
           OR NOT EXISTS (FROM dim_date WHERE date_key = checkout_date_key)""",
    "fact_null_price": "fact_prices WHERE price_vnd IS NULL",
    "fact_not_one_night": "fact_prices WHERE checkout_date_key <> checkin_date_key + 1",
    "fact_surplus_copy": "(FROM fact_prices EXCEPT ALL SELECT DISTINCT * FROM fact_prices)",
}

STAR_CHECK_RESULTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS failing_rows, count(*) > 0 AS any_failing"
    f" FROM {from_clause}"
    for name, from_clause in FAILING_ROWS.items()
)

JOIN_CARDINALITY = """
SELECT *, count(*) AS staged_rows,
       sum(hotel_matches * checkin_matches * checkout_matches)::BIGINT AS fact_rows
FROM (SELECT city,
             (SELECT count(*) FROM dim_hotels h
              WHERE h.city = s.city AND h.hotel_name = s.hotel_name) AS hotel_matches,
             (SELECT count(*) FROM dim_date WHERE date_key = checkin_date) AS checkin_matches,
             (SELECT count(*) FROM dim_date WHERE date_key = checkout_date) AS checkout_matches
      FROM stg_offers s)
GROUP BY ALL
"""

HOTEL_KEY_DRIFT = f"""
WITH merged AS ({RENUMBERED_HOTELS})
SELECT m.old_key, m.hotel_key AS new_key, m.city, m.hotel_name,
       holder.city AS taken_by_city, holder.hotel_name AS taken_by_name,
       (SELECT count(*) FROM fact_prices f WHERE f.hotel_key = m.old_key) AS fact_rows
FROM merged m LEFT JOIN merged holder ON holder.hotel_key = m.old_key
WHERE m.old_key <> m.hotel_key
"""

MISATTRIBUTED_FACTS = f"""
SELECT *, median(review_count) OVER (PARTITION BY hotel_key) AS usual_review_count
FROM {FACT_HISTORY} WHERE review_count > 0
QUALIFY review_count > 1.5 * usual_review_count + 20 OR usual_review_count > 1.5 * review_count + 20
"""

PRICE_OUTLIERS = f"""
SELECT city, hotel_name, checkin_date, crawl_time, price_vnd,
       median(price_vnd::DOUBLE) OVER hotel AS median_price,
       CASE WHEN price_vnd > 5 * median_price THEN 'high'
            WHEN price_vnd < median_price / 5 THEN 'low' END AS direction
FROM {STAGING_HISTORY}
WHERE city IS NOT NULL AND hotel_name IS NOT NULL AND price_vnd IS NOT NULL
WINDOW hotel AS (PARTITION BY city, hotel_name)
QUALIFY count(*) OVER hotel >= 5 AND median_price > 0 AND direction IS NOT NULL
"""
