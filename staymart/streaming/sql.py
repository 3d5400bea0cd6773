"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from staymart.functions import sql as fn
from staymart.plans.prices.sql import (
    HOTEL_NIGHT_KEY,
    IN_PLAUSIBLE_RANGE,
    RAW_HOTEL_NIGHTS,
)
from staymart.plans.star.sql import ACCEPTED_OFFERS, latest_hotels_sql, staging_sql
from staymart.schemas import RAW

PRICED_NIGHTS = f"""(
    SELECT *, {fn.parse_amount("price_vnd")} AS digits, if(digits {IN_PLAUSIBLE_RANGE}, digits, NULL) AS price
    FROM {RAW_HOTEL_NIGHTS})"""

TIMESTAMPED_OFFERS = f"""(
    SELECT *, {fn.parse_timestamp("crawl_time")} AS seen_at, {fn.has_digit("price_vnd")} AS priced
    FROM raw_offers WHERE seen_at IS NOT NULL)"""

STAGED_BATCHES = staging_sql("raw_offers")

# Hotel surrogate keys are omitted because they depend on arrival order.
HOTELS_WITH_FACT_COUNTS = f"""
WITH accepted AS ({ACCEPTED_OFFERS})
SELECT hotels.*, count(*) AS fact_rows
FROM ({latest_hotels_sql("accepted")}) hotels JOIN accepted USING (city, hotel_name) GROUP BY ALL
"""

FIRST_DELIVERIES = f"""
SELECT * FROM raw_offers QUALIFY batch_id = min(batch_id) OVER (PARTITION BY {", ".join(RAW.names)})
"""

PRICE_BOARD = f"""
SELECT DISTINCT ON ({HOTEL_NIGHT_KEY}) {HOTEL_NIGHT_KEY}, crawl_time, price AS price_vnd,
       price IS NULL AS sold_out
FROM {PRICED_NIGHTS} offers
WHERE crawl_time IS NOT NULL AND (price IS NOT NULL OR offers.price_vnd = 'Hết phòng')
ORDER BY crawl_time DESC, price NULLS LAST
"""

PRICE_DROP_ALERTS = f"""
WITH lows AS (SELECT {HOTEL_NIGHT_KEY}, batch_id, min(price) AS low FROM {PRICED_NIGHTS} GROUP BY ALL)
SELECT {HOTEL_NIGHT_KEY}, later.batch_id, later.low AS new_low, min(earlier.low) AS previous_low
FROM lows later JOIN lows earlier USING ({HOTEL_NIGHT_KEY})
WHERE earlier.batch_id < later.batch_id
GROUP BY {HOTEL_NIGHT_KEY}, later.batch_id, later.low HAVING 10 * new_low <= 9 * previous_low
"""

CITY_HOURS = f"""
SELECT city, date_trunc('hour', seen_at) AS hour_start, count(*) AS offers,
       count(*) FILTER (priced) AS priced_offers,
       count(*) FILTER (price_vnd = 'Hết phòng') AS sold_out_offers,
       count(*) FILTER (coalesce({fn.strip_whitespace("hotel_name")}, '') IN ('', 'Không rõ'))
           AS unnamed_offers
FROM {TIMESTAMPED_OFFERS} GROUP BY ALL
"""

CRAWL_SESSIONS = f"""
WITH moments AS (SELECT DISTINCT city, seen_at FROM {TIMESTAMPED_OFFERS}),
     starts AS (SELECT city, seen_at, seen_at AS started_at FROM moments
                QUALIFY coalesce(seen_at - lag(seen_at) OVER (PARTITION BY city ORDER BY seen_at)
                                 > INTERVAL 30 MINUTE, true))
SELECT city, started_at, max(offers.seen_at) AS ended_at, count(*) AS offers,
       count(*) FILTER (priced) AS priced_offers
FROM {TIMESTAMPED_OFFERS} offers ASOF JOIN starts USING (city, seen_at) GROUP BY ALL
"""
