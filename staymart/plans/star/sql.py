"""DuckDB SQL equivalents of the warehouse jobs.

Each step is parameterized by table name, so steps can be composed into end-to-end refresh queries.
"""

from staymart.functions import sql as fn

STAGING_HISTORY = (
    f"(SELECT * REPLACE ({fn.to_utc('crawl_time')} AS crawl_time) FROM stg_offers)"
)
FACT_HISTORY = (
    f"(SELECT * REPLACE ({fn.to_utc('crawl_time')} AS crawl_time) FROM fact_prices)"
)

QUARANTINE_REASON = f"""CASE
    WHEN checkin_date IS NOT NULL AND {fn.day("checkin_date")} IS NULL THEN 'bad_checkin_date'
    WHEN checkout_date IS NOT NULL AND {fn.day("checkout_date")} IS NULL THEN 'bad_checkout_date'
    WHEN crawl_time IS NOT NULL AND {fn.parse_timestamp("crawl_time")} IS NULL THEN 'bad_crawl_time'
    WHEN city IS NULL THEN 'null_city'
    WHEN hotel_name IS NULL THEN 'null_hotel_name'
    WHEN checkin_date IS NULL OR checkout_date IS NULL THEN 'null_stay_date'
    ELSE 'none' END"""

HOTEL_SORT_ORDER = "city NULLS FIRST, hotel_name NULLS FIRST"
LAST_BATCH = "(SELECT max(batch_id) FROM raw_offers)"


def staging_sql(raw: str) -> str:
    return f"""
    SELECT city, {fn.strip_whitespace("r.hotel_name")} AS hotel_name,
           {fn.parse_amount("r.price_vnd")} AS price_vnd, {fn.parse_rating("r.rating")} AS rating,
           {fn.parse_review_label("review_text")} AS review_score_text,
           {fn.review_count("review_text")} AS review_count,
           {fn.day("r.checkin_date")} AS checkin_date, {fn.day("r.checkout_date")} AS checkout_date,
           day_of_week, {fn.parse_timestamp("r.crawl_time")} AS crawl_time, batch_id
    FROM {raw} r WHERE {fn.has_digit("r.price_vnd")} AND {QUARANTINE_REASON} NOT LIKE 'bad%'"""


def latest_hotels_sql(staging: str) -> str:
    return f"""
    SELECT DISTINCT ON (city, hotel_name) city, hotel_name, rating AS latest_rating,
           review_score_text AS latest_review_text, review_count AS latest_review_count
    FROM {staging}
    ORDER BY crawl_time DESC NULLS LAST, rating DESC, review_count DESC, review_score_text DESC"""


def build_hotels_sql(staging: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {HOTEL_SORT_ORDER}) AS hotel_key, *
    FROM ({latest_hotels_sql(staging)})"""


def merge_hotels_sql(existing: str, staging: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {HOTEL_SORT_ORDER}, old_key NULLS LAST) AS hotel_key, *
    FROM (SELECT * RENAME (hotel_key AS old_key) FROM {existing}
          UNION ALL BY NAME
          SELECT * FROM ({latest_hotels_sql(staging)}) ANTI JOIN {existing} USING (city, hotel_name))"""


def upsert_hotels_sql(staging: str) -> str:
    return f"""
    WITH incoming AS (
        SELECT * FROM ({latest_hotels_sql(staging)})
        WHERE city IS NOT NULL AND hotel_name IS NOT NULL)
    SELECT *, 'unchanged' AS action FROM dim_hotels ANTI JOIN incoming USING (city, hotel_name)
    UNION ALL
    SELECT d.hotel_key, i.*,
           CASE WHEN d.latest_rating = i.latest_rating
                     AND d.latest_review_text = i.latest_review_text
                     AND d.latest_review_count = i.latest_review_count
                THEN 'unchanged' ELSE 'updated' END
    FROM dim_hotels d JOIN incoming i ON d.city = i.city AND d.hotel_name = i.hotel_name
    UNION ALL
    SELECT (SELECT coalesce(max(hotel_key), 0) FROM dim_hotels)
               + row_number() OVER (ORDER BY {HOTEL_SORT_ORDER}),
           *, 'inserted'
    FROM incoming ANTI JOIN dim_hotels USING (city, hotel_name)"""


def date_attributes_sql(labels_query: str) -> str:
    return f"""
    SELECT date_key, date_key::VARCHAR AS full_date, day(date_key) AS day_of_month,
           month(date_key) AS month, year(date_key) AS year, label AS day_of_week_vn,
           label IN ('Thứ Bảy', 'Chủ Nhật') AS is_weekend,
           {fn.is_peak_holiday("date_key")} AS is_peak_holiday
    FROM ({labels_query})"""


def observed_labels_sql(staging: str) -> str:
    return f"""
    SELECT date_key, min(day_of_week) AS label
    FROM (SELECT unnest([checkin_date, checkout_date]) AS date_key, day_of_week FROM {staging})
    GROUP BY date_key"""


def build_dates_sql(staging: str) -> str:
    return date_attributes_sql(observed_labels_sql(staging))


def calendar_dates_sql(dates_query: str) -> str:
    return date_attributes_sql(f"""
    SELECT DISTINCT date_key, {fn.weekday_label("date_key")} AS label
    FROM ({dates_query}) WHERE date_key IS NOT NULL""")


def offers_with_dates_sql(staging: str, dates: str, extra_columns: str = "") -> str:
    return f"""
    SELECT city, hotel_name, arrival.date_key AS checkin_date_key,
           departure.date_key AS checkout_date_key,
           price_vnd, rating, review_score_text, review_count, arrival.full_date AS checkin_date,
           arrival.day_of_week_vn AS checkin_day_of_week, arrival.is_weekend AS checkin_is_weekend,
           arrival.is_peak_holiday AS checkin_is_peak_holiday, departure.full_date AS checkout_date,
           departure.is_peak_holiday AS checkout_is_peak_holiday, crawl_time {extra_columns}
    FROM {staging} offer
    JOIN {dates} arrival ON offer.checkin_date = arrival.date_key
    JOIN {dates} departure ON offer.checkout_date = departure.date_key"""


def facts(staging: str, hotels: str, dates: str, extra_columns: str = "") -> str:
    return f"""
    SELECT hotel_key, dated.* EXCLUDE (city, hotel_name)
    FROM ({offers_with_dates_sql(staging, dates, extra_columns)}) dated JOIN {hotels} USING (city, hotel_name)"""


def control_totals_sql(run_no: int) -> str:
    price_sum = "coalesce(sum(price_vnd), 0)"
    total_exprs = {
        "raw": "NULL",
        "staging": price_sum,
        "dim_hotels": "NULL",
        "dim_date": "NULL",
    }
    return " UNION ALL ".join(
        f"""SELECT {run_no} AS run_no, '{name}' AS table_name, count(*) AS row_count,
                   CAST({total_expr} AS DECIMAL(38, 0)) AS price_total FROM {name}_{run_no}"""
        for name, total_expr in (total_exprs | {"fact": price_sum}).items()
    )


STAGED_OFFERS = f"SELECT * EXCLUDE (batch_id) FROM ({staging_sql('raw_offers')})"

ACCEPTED_OFFERS = staging_sql(
    f"(SELECT * FROM raw_offers WHERE {QUARANTINE_REASON} = 'none')"
)

APPENDED_STAGING = f"SELECT * FROM {STAGING_HISTORY} UNION ALL {STAGED_OFFERS}"

BUILT_HOTELS = build_hotels_sql("stg_offers")

RENUMBERED_HOTELS = merge_hotels_sql("dim_hotels", "stg_offers")

MERGED_HOTELS = f"SELECT * EXCLUDE (old_key) FROM ({RENUMBERED_HOTELS})"

UPSERTED_HOTELS = upsert_hotels_sql("stg_offers")

BUILT_DATES = build_dates_sql("stg_offers")

MERGED_DATES = f"SELECT * FROM dim_date UNION {BUILT_DATES}"

UPSERTED_DATES = calendar_dates_sql(MERGED_DATES)

BUILT_FACTS = facts(STAGING_HISTORY, "dim_hotels", "dim_date")

APPENDED_FACTS = f"SELECT * FROM {FACT_HISTORY} UNION ALL {BUILT_FACTS}"

FACTS_AFTER_FIRST_REFRESH = f"""
WITH staging AS ({STAGED_OFFERS}),
     hotels AS ({build_hotels_sql("staging")}),
     dates AS ({build_dates_sql("staging")})
{facts("staging", "hotels", "dates")}
"""

FACTS_AFTER_LATER_REFRESH = f"""
WITH staging AS ({APPENDED_STAGING}),
     hotels AS ({merge_hotels_sql("dim_hotels", "staging")}),
     dates AS (SELECT * FROM dim_date UNION {build_dates_sql("staging")})
SELECT * FROM {FACT_HISTORY} UNION ALL {facts("staging", "hotels", "dates")}
"""

TOTALS_OF_TWO_REFRESHES = f"""
WITH raw_1 AS (SELECT * FROM raw_offers WHERE batch_id < {LAST_BATCH}),
     staging_1 AS ({staging_sql("raw_1")}),
     dim_hotels_1 AS ({build_hotels_sql("staging_1")}),
     dim_date_1 AS ({build_dates_sql("staging_1")}),
     fact_1 AS ({facts("staging_1", "dim_hotels_1", "dim_date_1")}),
     raw_2 AS (SELECT * FROM raw_offers),
     staging_2 AS (SELECT * FROM staging_1 UNION ALL {staging_sql("raw_2")}),
     dim_hotels_2 AS ({merge_hotels_sql("dim_hotels_1", "staging_2")}),
     dim_date_2 AS (SELECT * FROM dim_date_1 UNION {build_dates_sql("staging_2")}),
     fact_2 AS (SELECT * FROM fact_1 UNION ALL {facts("staging_2", "dim_hotels_2", "dim_date_2")})
{control_totals_sql(1)} UNION ALL {control_totals_sql(2)}
"""

FACTS_AFTER_INCREMENTAL_REFRESH = f"""
WITH staging AS ({ACCEPTED_OFFERS}),
     hotels AS (
         SELECT city, hotel_name,
                row_number() OVER (ORDER BY min(batch_id) = {LAST_BATCH}, {HOTEL_SORT_ORDER}) AS hotel_key
         FROM staging GROUP BY city, hotel_name),
     dates AS ({calendar_dates_sql(observed_labels_sql("staging"))})
{facts("staging", "hotels", "dates", ", batch_id")}
"""

MIGRATED_HOTELS = f"""
WITH accepted AS ({ACCEPTED_OFFERS}),
     staging AS (SELECT * FROM {STAGING_HISTORY} UNION ALL BY NAME SELECT * FROM accepted),
     hotels AS ({upsert_hotels_sql("staging")}),
     lowest AS (SELECT city, hotel_name, min(hotel_key) AS used_key FROM hotels GROUP BY ALL)
SELECT * EXCLUDE (action),
       (SELECT count(*) FROM fact_prices f WHERE f.hotel_key = h.hotel_key) AS old_facts,
       (SELECT count(*) FROM accepted JOIN lowest USING (city, hotel_name)
        WHERE used_key = h.hotel_key) AS new_facts
FROM hotels h
"""

HOTELS_AFTER_ROLLBACK = f"""
WITH staging AS ({ACCEPTED_OFFERS}),
     keys AS (
         SELECT row_number() OVER (ORDER BY min(batch_id) = {LAST_BATCH}, {HOTEL_SORT_ORDER}) AS hotel_key,
                city, hotel_name
         FROM staging GROUP BY city, hotel_name),
     remaining AS (
         SELECT * FROM staging WHERE batch_id IS DISTINCT FROM
             (SELECT max(batch_id) FROM raw_offers WHERE batch_id < {LAST_BATCH}))
SELECT * FROM keys JOIN ({latest_hotels_sql("remaining")}) USING (city, hotel_name)
JOIN (SELECT city, hotel_name, count(*) AS fact_rows, max(crawl_time) AS last_seen
      FROM remaining GROUP BY ALL) USING (city, hotel_name)
"""

QUARANTINED_OFFERS = f"""
SELECT *, {QUARANTINE_REASON} AS reason FROM raw_offers WHERE {fn.has_digit("price_vnd")} AND reason <> 'none'
"""

REPAIRED_FACTS = f"""
SELECT f.* REPLACE (moved.hotel_key AS hotel_key,
                    {fn.weekday_label("checkin_date_key")} AS checkin_day_of_week,
                    isodow(checkin_date_key) >= 6 AS checkin_is_weekend),
       f.hotel_key AS old_hotel_key
FROM {FACT_HISTORY} f LEFT JOIN ({RENUMBERED_HOTELS}) moved ON moved.old_key = f.hotel_key
"""

COMPACTED_STAGING = f"SELECT *, count(*) AS copies FROM {STAGING_HISTORY} GROUP BY ALL"
