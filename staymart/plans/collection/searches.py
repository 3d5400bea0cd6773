"""Build and sample search requests. Fetching is left to the process that stores the pages."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, lit

from staymart.functions.dates import date_series, weekday_label
from staymart.functions.urls import with_query_string
from staymart.operators.joins import join_lookup
from staymart.operators.numbering import with_row_numbers
from staymart.operators.picking import random_index

# Destinations to search when no cities table is provided.
DEFAULT_CITIES = (
    "TP. Hồ Chí Minh",
    "Hà Nội",
    "Đà Nẵng",
    "Phú Quốc",
    "Hội An",
    "Nha Trang",
    "Đà Lạt",
    "Vũng Tàu",
    "Hạ Long",
    "Huế",
    "Sa Pa",
    "Cần Thơ",
    "Quy Nhơn",
    "Mũi Né - Phan Thiết",
    "Hà Giang",
)

# Query parameters shared by all searches: two adults, one room, Vietnamese text, prices in VND.
FIXED_PARAMETERS = {
    "group_adults": 2,
    "no_rooms": 1,
    "lang": "vi",
    "selected_currency": "VND",
}


@dataclass(frozen=True)
class SearchSpace:
    """Check-in date range, length of stay and base URL used to search every city."""

    first_date: date = date(2025, 12, 1)
    days: int = 30
    nights: int = 1
    base_url: str = "https://hotels.example/search"


def build_search_plan(
    cities: DataFrame, search_space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return one search request per city and check-in date."""
    checkin = explode(date_series(search_space.first_date, search_space.days))
    return with_request(
        cities.select("city", checkin.alias("checkin_date")), search_space
    )


def sample_requests(
    cities: DataFrame,
    sample_size: int = 100,
    seed: int = 0,
    search_space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Sample ``sample_size`` requests uniformly with replacement, numbered by ``draw_no``.

    City and date are sampled independently, so the full search plan is never built.
    """
    indexed_cities = with_row_numbers(
        cities.select("city"), ["city"], "city_no", start=0
    )
    city_count = indexed_cities.count()
    sample_ids = cities.sparkSession.range(
        1, sample_size + 1 if city_count and search_space.days > 0 else 1
    )
    day_offset = random_index(search_space.days, seed, lit("day"), "id").cast("int")
    samples = sample_ids.select(
        col("id").alias("draw_no"),
        random_index(city_count, seed, lit("city"), "id").alias("city_no"),
        date_add(lit(search_space.first_date), day_offset).alias("checkin_date"),
    )
    samples_with_city = join_lookup(samples, indexed_cities, ["city_no"])
    return with_request(
        samples_with_city.select("draw_no", "city", "checkin_date"), search_space
    )


def with_request(
    searches: DataFrame, search_space: SearchSpace = SearchSpace()
) -> DataFrame:
    """Add the check-out date, its weekday and the request URL to each search."""
    checkout = date_add("checkin_date", search_space.nights)
    query_params = {
        "ss": col("city"),
        "checkin": col("checkin_date"),
        "checkout": checkout,
    }
    return searches.withColumns(
        {
            "checkout_date": checkout,
            "day_of_week": weekday_label(checkout),
            "url": with_query_string(
                search_space.base_url, query_params | FIXED_PARAMETERS
            ),
        }
    )
