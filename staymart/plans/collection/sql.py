"""DuckDB reference queries for the collection jobs. Jobs that parse HTML have no SQL equivalent."""

from staymart.functions import sql as fn


def requests_sql(searches: str) -> str:
    return f"""
    SELECT *, checkin_date + 1 AS checkout_date, {fn.weekday_label("checkout_date")} AS day_of_week,
           'https://hotels.example/search?ss=' || replace(url_encode(city), '%20', '+')
               || '&checkin=' || checkin_date || '&checkout=' || checkout_date
               || '&group_adults=2&no_rooms=1&lang=vi&selected_currency=VND' AS url
    FROM {searches}"""


SEARCH_PLAN = requests_sql(
    "(SELECT city, DATE '2025-12-01' + unnest(range(30))::INT AS checkin_date FROM search_cities)"
)

LOADED_OFFERS = "SELECT * FROM raw_offers"

OFFER_TEXTS = "SELECT * EXCLUDE (batch_id) FROM raw_offers"

NUMBERED_LOADS = """
SELECT * EXCLUDE (batch_id), 1 + (batch_id = max(batch_id) OVER ())::INT AS load_no FROM raw_offers
"""
