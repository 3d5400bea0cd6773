"""Collection quality metrics: selector health and the coverage achieved by random sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    size,
    when,
    xxhash64,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import parse_date, utc_day
from staymart.functions.hashing import DIGEST_COLUMNS, digest
from staymart.functions.names import fold_name
from staymart.functions.text import clean_text, has_digit, parse_amount
from staymart.operators.joins import join_lookup
from staymart.plans.collection.offers import parse_pages, sampled_position
from staymart.plans.prices.sightings import is_plausible
from staymart.schemas import HOTEL_NATURAL_KEY, HOTEL_NIGHT_KEY
from staymart.scratch import materialize
from staymart.sources.pages import explode_cards

MISSING_FIELD_COUNTS = {
    "no_name": "hotel_name",
    "no_price": "price_vnd",
    "no_rating": "rating",
    "no_review": "review_text",
}

# Sketches with 2^14 registers take at most 16 KB and have a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def compute_selector_health(pages: DataFrame) -> DataFrame:
    """Count pages with no cards and cards missing each field, per fetch day.

    A spike in ``no_price`` indicates a page layout change, which the raw table would show as
    sold-out offers.
    """
    parsed = parse_pages(pages.select(utc_day("fetched_at").alias("fetch_day"), "html"))
    card_count = size("cards")
    return parsed.groupBy("fetch_day").agg(
        count("*").alias("pages"),
        count_if(card_count == 0).alias("cardless_pages"),
        F.sum(card_count).alias("cards"),
        *(
            F.sum(card_count - size(array_compact(f"cards.{field}"))).alias(name)
            for name, field in MISSING_FIELD_COUNTS.items()
        ),
    )


def compute_search_coverage(plan: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the offers and hotels found for each planned search.

    A high ``hotels_seen_once`` suggests that many hotels are still undiscovered.
    """
    search_key = ["city", "checkin_date"]
    hotel_counts = raw.groupBy(
        "city",
        parse_date("checkin_date").alias("checkin_date"),
        clean_text("hotel_name").alias("hotel_name"),
    ).agg(count("*").alias("seen"), count_if(has_digit("price_vnd")).alias("priced"))
    search_counts = hotel_counts.groupBy(*search_key).agg(
        F.sum("seen").alias("offers"),
        F.sum("priced").alias("priced_offers"),
        count("hotel_name").alias("hotels"),
        count_if(isnotnull("hotel_name") & (col("seen") == 1)).alias(
            "hotels_seen_once"
        ),
    )
    return plan.select(*search_key).join(search_counts, search_key, "left").fillna(0)


def prioritize_searches(plan: DataFrame, raw: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` planned searches whose next offer is most likely from an unseen hotel.

    The probability is a Good-Turing estimate, based on the share of offers whose hotel was seen
    only once. It is 1 for a search that has not returned anything yet.
    """
    probability = ((col("hotels_seen_once") + 1) / (col("offers") + 1)).alias(
        "new_hotel_chance"
    )
    search_key = ["city", "checkin_date"]
    scored = plan.join(compute_search_coverage(plan, raw), search_key).select(
        *plan.columns, "offers", probability
    )
    return scored.orderBy(desc("new_hotel_chance"), "offers", *search_key).limit(limit)


def find_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Return pages with the same search, fetch time and content as another page.

    Duplicates double-count their offers. ``original_page_id`` is the lowest id among the
    ``copies``. Only digests are shuffled, not the HTML.
    """
    content_digest = digest("city", "checkin_date", "fetched_at", "html")
    digests = materialize(
        pages.filter(col("html") != "").select("page_id", *content_digest)
    )
    originals = digests.groupBy(*DIGEST_COLUMNS).agg(
        F.min("page_id").alias("original_page_id"), count("*").alias("copies")
    )
    duplicates = join_lookup(
        digests, originals.filter(col("copies") > 1), DIGEST_COLUMNS
    ).drop(*DIGEST_COLUMNS)
    return duplicates.filter(col("page_id") != col("original_page_id"))


def compute_sampling_error(pages: DataFrame, seed: int = 0) -> DataFrame:
    """Compare each city's mean plausible price over all cards with a one-card-per-page sample.

    The unweighted sample overrepresents hotels on short pages. ``weighted_price`` corrects this
    bias by weighting each sampled card by the number of cards on its page.
    """
    parsed = parse_pages(pages.select("page_id", "city", "html"))
    cards = explode_cards(parsed.withColumn("weight", size("cards")))
    priced = cards.withColumn("price", parse_amount("price_vnd").cast("double"))
    is_sampled = col("card_pos") == sampled_position(col("weight"), seed)
    price = when(is_sampled, col("price"))
    weight = when(is_sampled, col("weight"))
    return (
        priced.filter(is_plausible(col("price")))
        .groupBy("city")
        .agg(
            count("*").alias("offers"),
            avg("price").alias("mean_price"),
            count(price).alias("sampled_offers"),
            avg(price).alias("sampled_price"),
            (F.sum(price * weight) / F.sum(weight)).alias("weighted_price"),
        )
    )


def match_city_spellings(cities: DataFrame, raw: DataFrame) -> DataFrame:
    """Return raw city names that match no search term, each with its likely ``planned_city``.

    A variant spelling duplicates its hotels in the dimension and excludes its offers from city
    reports.
    """
    unmatched = (
        join_lookup(raw.filter(all_not_null("city")), cities, ["city"], "anti")
        .groupBy("city")
        .agg(
            count("*").alias("offers"),
            count_distinct(clean_text("hotel_name")).alias("hotels"),
        )
        .withColumn("folded", fold_name("city"))
    )
    by_normalized_name = cities.withColumn("folded", fold_name("city")).groupBy(
        "folded"
    )
    city_lookup = by_normalized_name.agg(F.min("city").alias("planned_city"))
    return unmatched.join(city_lookup, "folded", "left").select(
        "city", "planned_city", "offers", "hotels"
    )


def estimate_hotel_discovery(staging: DataFrame) -> DataFrame:
    """Estimate the cumulative distinct hotels and hotel nights per city and day.

    Each day is aggregated into two small HyperLogLog sketches, which are then merged over a
    running window for each city.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), HLL_LG_CONFIG_K)

    def estimate_cumulative(sketch_column: str) -> Column:
        window = Window.partitionBy("city").orderBy("crawl_day")
        return hll_sketch_estimate(hll_union_agg(sketch_column).over(window))

    daily_sketches = (
        staging.filter(all_not_null(*HOTEL_NIGHT_KEY, "crawl_time"))
        .groupBy("city", utc_day("crawl_time").alias("crawl_day"))
        .agg(
            count("*").alias("offers"),
            build_sketch("hotel_name").alias("names"),
            build_sketch("hotel_name", "checkin_date").alias("nights"),
        )
    )
    return daily_sketches.select(
        "city",
        "crawl_day",
        "offers",
        hll_sketch_estimate("names").alias("hotels"),
        estimate_cumulative("names").alias("hotels_to_date"),
        estimate_cumulative("nights").alias("hotel_nights_to_date"),
    )


def find_frequent_hotels(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return hotels that account for at least ``1 / one_in`` of all offers, with exact counts."""
    offers = raw.filter(all_not_null(*HOTEL_NATURAL_KEY)).withColumn(
        "hotel_name", clean_text("hotel_name")
    )
    hotel_counts = materialize(
        offers.groupBy(*HOTEL_NATURAL_KEY).agg(count("*").alias("offers"))
    )
    with_total = hotel_counts.withColumn(
        "total_offers", hotel_counts.agg(F.sum("offers")).scalar()
    )
    return with_total.filter(col("offers") * one_in >= col("total_offers"))
