"""Expected output of the individual pipeline steps, in DuckDB SQL."""

from staymart.functions import sql as fn
from staymart.plans.collection.sql import requests_sql
from staymart.plans.star import sql as star

STAY_DATES = (
    "(SELECT unnest([checkin_date, checkout_date]) AS date_key FROM stg_offers)"
)


def conversions_sql(source: str, column: str, result_expr: str) -> str:
    counts_sql = (
        f"SELECT {column}, count(*) AS row_count FROM {source} GROUP BY {column}"
    )
    return f"SELECT *, {result_expr} AS result FROM ({counts_sql})"


PAGE_REQUESTS = requests_sql("""(
    SELECT page_id, city, checkin_date FROM result_pages
    WHERE city IS NOT NULL AND checkin_date IS NOT NULL)""")

FORMATTED_TIMESTAMPS = conversions_sql(
    f"(SELECT {fn.to_utc('fetched_at')} AS fetched_at FROM result_pages)",
    "fetched_at",
    "strftime(fetched_at, '%Y-%m-%d %H:%M:%S')",
)

CONFORMED_OFFERS = "SELECT * EXCLUDE (batch_id) FROM raw_offers"

PRICED_OFFERS = f"SELECT * FROM raw_offers WHERE {fn.has_digit('price_vnd')}"

TRIMMED_NAMES = conversions_sql(
    "raw_offers", "hotel_name", fn.strip_whitespace("hotel_name")
)
PARSED_PRICES = conversions_sql("raw_offers", "price_vnd", fn.parse_amount("price_vnd"))
PARSED_RATINGS = conversions_sql("raw_offers", "rating", fn.parse_rating("rating"))
REVIEW_LABELS = conversions_sql(
    "raw_offers", "review_text", fn.parse_review_label("review_text")
)
REVIEW_COUNTS = conversions_sql(
    "raw_offers", "review_text", fn.review_count("review_text")
)
PARSED_DATES = conversions_sql("raw_offers", "checkin_date", fn.day("checkin_date"))
PARSED_TIMES = conversions_sql(
    "raw_offers", "crawl_time", fn.parse_timestamp("crawl_time")
)

REVIEW_LINES = f"""
SELECT review_text, row_count, unnest(range(len(result)))::INT AS line_no, unnest(result) AS line
FROM ({conversions_sql("raw_offers", "review_text", fn.split_lines("review_text"))})
"""

LATEST_OBSERVATIONS = f"""
SELECT h.*, (SELECT max(crawl_time) FROM {star.STAGING_HISTORY} s
             WHERE s.city IS NOT DISTINCT FROM h.city
               AND s.hotel_name IS NOT DISTINCT FROM h.hotel_name) AS latest_seen_at
FROM ({star.latest_hotels_sql("stg_offers")}) h
"""

INITIAL_HOTEL_KEYS = f"SELECT hotel_key, city, hotel_name FROM ({star.BUILT_HOTELS})"

NEW_HOTELS = f"""
SELECT * EXCLUDE (hotel_key, old_key) FROM ({star.RENUMBERED_HOTELS}) WHERE old_key IS NULL
"""

DATE_ROLES = """
SELECT 'checkin_date' AS role, checkin_date AS date_key, day_of_week FROM stg_offers
UNION SELECT 'checkout_date', checkout_date, day_of_week FROM stg_offers
"""

RESOLVED_LABELS = f"""
SELECT date_key, label AS day_of_week FROM ({star.observed_labels_sql("stg_offers")})
"""

FORMATTED_DATES = conversions_sql(
    STAY_DATES, "date_key", "strftime(date_key, '%Y-%m-%d')"
)
CALENDAR_LABELS = conversions_sql(STAY_DATES, "date_key", fn.weekday_label("date_key"))
HOLIDAY_FLAGS = conversions_sql(STAY_DATES, "date_key", fn.is_peak_holiday("date_key"))
WEEKEND_FLAGS = conversions_sql(
    "stg_offers", "day_of_week", "day_of_week IN ('Thứ Bảy', 'Chủ Nhật')"
)

DATE_PARTS = f"""
SELECT date_key, count(*) AS row_count, day(date_key) AS day_of_month, month(date_key) AS month,
       year(date_key) AS year
FROM {STAY_DATES} GROUP BY date_key
"""

OFFERS_WITH_KEYS = f"""
SELECT s.*, hotel_key FROM {star.STAGING_HISTORY} s JOIN dim_hotels USING (city, hotel_name)
"""

OFFERS_WITH_DATES = star.offers_with_dates_sql(star.STAGING_HISTORY, "dim_date")
