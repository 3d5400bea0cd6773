"""DuckDB reference queries for the hotel reports, written for clarity rather than scale."""

from staymart.functions import sql as fn
from staymart.plans.star.sql import STAGING_HISTORY

TIMED_OFFERS = f"""(
    FROM {STAGING_HISTORY}
    WHERE city IS NOT NULL AND hotel_name IS NOT NULL AND crawl_time IS NOT NULL)"""

RATING_HISTORY = f"""
WITH states AS (SELECT DISTINCT ON (city, hotel_name, crawl_time) * FROM {TIMED_OFFERS}
                ORDER BY rating DESC, review_count DESC, review_score_text DESC),
     changes AS (FROM states WINDOW seen AS (PARTITION BY city, hotel_name ORDER BY crawl_time)
                 QUALIFY rating IS DISTINCT FROM lag(rating) OVER seen
                      OR review_score_text IS DISTINCT FROM lag(review_score_text) OVER seen)
SELECT city, hotel_name, (row_number() OVER hotel)::INT AS version, rating, review_score_text,
       crawl_time AS valid_from, lead(crawl_time) OVER hotel AS valid_to
FROM changes WINDOW hotel AS (PARTITION BY city, hotel_name ORDER BY crawl_time)
"""

REVIEW_GROWTH = f"""
SELECT city, hotel_name, min(crawl_time) AS first_seen, max(crawl_time) AS last_seen,
       first(review_count ORDER BY crawl_time, review_count DESC) AS first_count,
       first(review_count ORDER BY crawl_time DESC, review_count DESC) AS last_count,
       (last_count - first_count) / nullif(epoch(last_seen - first_seen) / 86400, 0)
           AS reviews_per_day
FROM {TIMED_OFFERS} WHERE review_count > 0 GROUP BY city, hotel_name
"""

WEEKLY_CHURN = f"""
WITH seen AS (SELECT DISTINCT city, hotel_name, date_trunc('week', crawl_time)::DATE AS week
              FROM {TIMED_OFFERS}),
     weeks AS (SELECT DISTINCT city, week AS week_start FROM seen),
     states AS (SELECT city, week_start, hotel_name, bool_or(week = week_start) AS present,
                       bool_or(week = week_start - 7) AS recent, bool_or(week < week_start) AS known
                FROM weeks JOIN seen USING (city) GROUP BY city, week_start, hotel_name)
SELECT city, week_start, count(*) FILTER (present) AS hotels,
       count(*) FILTER (present AND NOT known) AS new_hotels,
       count(*) FILTER (present AND recent) AS kept_hotels,
       count(*) FILTER (present AND known AND NOT recent) AS returned_hotels,
       count(*) FILTER (recent AND NOT present) AS dropped_hotels
FROM states GROUP BY ALL
"""


def names(offers: str) -> str:
    return f"""(
    SELECT city, hotel_name, count(*) AS offers, {fn.normalize_name("hotel_name")} AS folded_name
    FROM {offers} WHERE city IS NOT NULL AND hotel_name IS NOT NULL GROUP BY city, hotel_name)"""


def similar_names_sql(offers: str) -> str:
    """Build the similar-names query. Checks each position, as DuckDB's edit distance counts bytes."""
    return f"""
    WITH forms AS (SELECT city, hotel_name, folded_name AS text, length(folded_name) AS size
                   FROM {names(offers)} WHERE hotel_name <> 'Không rõ' AND folded_name <> '')
    SELECT city, a.hotel_name AS name_a, b.hotel_name AS name_b, (a.text <> b.text)::INT AS distance
    FROM forms a JOIN forms b USING (city)
    WHERE a.hotel_name < b.hotel_name AND abs(a.size - b.size) <= 1
      AND list_bool_or([left(a.text, n) = left(b.text, n)
                        AND substr(a.text, n + 1 + (a.size >= b.size)::INT)
                          = substr(b.text, n + 1 + (b.size >= a.size)::INT)
                        FOR n IN range(greatest(a.size, b.size))])"""


def identity_clusters_sql(offers: str) -> str:
    return f"""
    WITH RECURSIVE
        pairs AS MATERIALIZED (SELECT city, name_a, name_b FROM ({similar_names_sql(offers)})),
        links AS (FROM pairs UNION SELECT city, name_b, name_a FROM pairs),
        reached AS (SELECT city, hotel_name, hotel_name AS member FROM {names(offers)}
                    UNION
                    SELECT r.city, r.hotel_name, l.name_b
                    FROM reached r JOIN links l ON l.city = r.city AND l.name_a = r.member)
    SELECT r.city, r.hotel_name, first(member ORDER BY offers DESC, member) AS cluster_name,
           count(*) AS cluster_size, sum(offers)::BIGINT AS cluster_offers
    FROM reached r JOIN {names(offers)} n ON n.city = r.city AND n.hotel_name = r.member
    GROUP BY ALL"""


SPELLING_GROUPS = f"""
SELECT *, count(*) OVER spelled AS spellings,
       first(hotel_name) OVER (spelled ORDER BY offers DESC, hotel_name) AS preferred_name
FROM {names("stg_offers")}
WINDOW spelled AS (PARTITION BY city, folded_name, CASE WHEN folded_name = '' THEN hotel_name END)
"""

SIMILAR_NAMES = similar_names_sql("stg_offers")

IDENTITY_CLUSTERS = identity_clusters_sql("stg_offers")

SURVIVING_KEYS = f"""
SELECT hotel_key, city, hotel_name,
       if(cluster_name IS NULL, hotel_key, min(hotel_key) OVER (PARTITION BY city, cluster_name))
           AS surviving_key,
       coalesce(cluster_name, hotel_name) AS surviving_name
FROM dim_hotels LEFT JOIN ({identity_clusters_sql("(FROM stg_offers UNION ALL BY NAME FROM dim_hotels)")})
USING (city, hotel_name)
"""
