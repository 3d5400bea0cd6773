"""Hotel visibility and co-occurrence on search result pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from staymart.functions.conditions import all_not_null
from staymart.functions.text import clean_text
from staymart.operators.cooccurrence import top_cooccurring_items
from staymart.operators.joins import join_lookup
from staymart.operators.numbering import with_row_numbers
from staymart.plans.collection.offers import OFFER_CARD, OFFER_FIELDS
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize
from staymart.sources.pages import explode_cards, with_cards
from staymart.vocabulary import UNNAMED


def extract_listings(pages: DataFrame) -> DataFrame:
    """Return one row per page and named hotel, with its best ``position``. Pages are parsed once."""
    pages_with_city = pages.filter(all_not_null("city")).select(
        "page_id", "city", "html"
    )
    parsed_pages = with_cards(
        pages_with_city, OFFER_CARD, {"hotel_name": OFFER_FIELDS["hotel_name"]}
    )
    return materialize(
        explode_cards(parsed_pages)
        .withColumn("hotel_name", clean_text("hotel_name"))
        .filter(~col("hotel_name").isin("", UNNAMED))
        .groupBy("page_id", *HOTEL_NATURAL_KEY)
        .agg(F.min("card_pos").alias("position"))
    )


def search_visibility(pages: DataFrame) -> DataFrame:
    """Compute how often and at what position each hotel appears on its city's result pages."""
    listings = extract_listings(pages)
    page_count = count_distinct("page_id").alias("city_pages")
    city_page_counts = materialize(listings.groupBy("city").agg(page_count))
    return (
        join_lookup(listings, city_page_counts, ["city"])
        .groupBy(*HOTEL_NATURAL_KEY)
        .agg(
            count("*").alias("pages"),
            (count("*") / F.max("city_pages")).alias("page_share"),
            count_if(col("position") == 0).alias("top_pages"),
            avg("position").alias("mean_position"),
        )
    )


def co_listed_rivals(pages: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hotels that share the most pages with each hotel, breaking ties by name.

    ``overlap`` is the Jaccard similarity: pages listing both hotels divided by pages listing either.
    """
    listings = extract_listings(pages)
    # Count co-occurrences on integer IDs, which are much smaller than names and sort the same way.
    hotels = with_row_numbers(
        listings.groupBy(*HOTEL_NATURAL_KEY).agg(count("*").alias("pages")),
        HOTEL_NATURAL_KEY,
        "item",
    )
    basket_items = join_lookup(listings, hotels, HOTEL_NATURAL_KEY).select(
        col("page_id").alias("basket"), "item"
    )
    rival_lookup = hotels.select("item", "hotel_name", "pages").toDF(
        "other", "rival_name", "rival_pages"
    )
    top_pairs = materialize(top_cooccurring_items(basket_items, top_n))
    top_rivals = join_lookup(top_pairs, rival_lookup, ["other"]).join(hotels, "item")
    union_size = col("pages") + col("rival_pages") - col("shared")
    return top_rivals.select(
        *HOTEL_NATURAL_KEY,
        "place",
        "rival_name",
        col("shared").alias("shared_pages"),
        (col("shared") / union_size).alias("overlap"),
    )
