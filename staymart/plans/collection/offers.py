"""Parse stored result pages into raw offers, each a hotel card snapshot of nine string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    get,
    lit,
    size,
    timestamp_micros,
    unix_micros,
)

from staymart.functions.dates import format_date, stamp_time, weekday_label
from staymart.functions.text import clean_text
from staymart.operators.picking import random_index
from staymart.scratch import materialize
from staymart.sources.markup import Selector
from staymart.sources.pages import explode_cards, with_cards
from staymart.vocabulary import NO_REVIEWS, SOLD_OUT, UNNAMED

# HTML selectors for a hotel card and its fields.
OFFER_CARD = Selector("div", ("data-testid", "property-card"))
REVIEW_BLOCK = Selector("div", ("data-testid", "review-score"))
OFFER_FIELDS = {
    "hotel_name": Selector("div", ("data-testid", "title")),
    "price_vnd": Selector("span", ("data-testid", "price-and-discounted-price")),
    "rating": Selector("div", parent=REVIEW_BLOCK, position="first"),
    "review_text": Selector("div", parent=REVIEW_BLOCK, position="last"),
}

# Default values for fields that are missing from a card.
FILL_VALUES = {
    "hotel_name": UNNAMED,
    "price_vnd": SOLD_OUT,
    "rating": "",
    "review_text": NO_REVIEWS,
}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each result page, replacing its HTML with a ``cards`` array."""
    return with_cards(pages, OFFER_CARD, OFFER_FIELDS)


def extract_all_cards(pages: DataFrame) -> DataFrame:
    """Return one row per hotel card, with its page's columns. Missing fields are null."""
    return explode_cards(parse_pages(pages))


def sampled_position(card_count: Column, seed: int) -> Column:
    """Return the position of the card to sample from a page."""
    return random_index(card_count, seed, "page_id").cast("int")


def sample_cards(pages: DataFrame, seed: int = 0) -> DataFrame:
    """Sample one card uniformly from each non-empty page; ``cards`` holds the page's card count."""
    card_count = size("cards")
    position = sampled_position(card_count, seed)
    return (
        parse_pages(pages)
        .filter(card_count > 0)
        .withColumns(
            {"cards": card_count, "card_pos": position, "card": get("cards", position)}
        )
        .select("*", "card.*")
        .drop("card")
    )


def cards_to_raw(cards: DataFrame, nights: int = 1) -> DataFrame:
    """Convert each card to a raw offer, keeping ``page_id`` and ``card_pos`` for lineage.

    ``day_of_week`` refers to the check-out day, as it does throughout the raw table.
    """
    checkout = date_add("checkin_date", nights)
    return cards.fillna(FILL_VALUES).select(
        "page_id",
        "card_pos",
        "city",
        clean_text("hotel_name").alias("hotel_name"),
        clean_text("price_vnd", plain_spaces=True).alias("price_vnd"),
        clean_text("rating").alias("rating"),
        clean_text("review_text").alias("review_text"),
        format_date("checkin_date").alias("checkin_date"),
        format_date(checkout).alias("checkout_date"),
        weekday_label(checkout).alias("day_of_week"),
        stamp_time("fetched_at").alias("crawl_time"),
    )


def pages_to_raw(pages: DataFrame) -> DataFrame:
    """Return a raw offer for every card of every page. ``pages`` may be a streaming DataFrame."""
    return cards_to_raw(extract_all_cards(pages))


def sample_offer_batch(
    pages: DataFrame, batch_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one offer from each of the first ``batch_size`` non-empty pages, by fetch time.

    Nearly all pages have cards, so only the earliest are parsed at first. If they yield too few
    offers, this falls back to parsing all pages; the result is the same either way.
    """

    def build_batch(candidate_pages: DataFrame) -> DataFrame:
        sampled_cards = sample_cards(candidate_pages, seed)
        sorted_cards = sampled_cards.orderBy(asc_nulls_last("fetched_at"), "page_id")
        return materialize(cards_to_raw(sorted_cards.limit(batch_size)))

    earliest_pages = pages.orderBy(asc_nulls_last("fetched_at")).limit(2 * batch_size)
    cutoff_micros = lit(
        earliest_pages.agg(F.max(unix_micros("fetched_at"))).first()[0]
    ).cast("long")
    batch = build_batch(
        pages.filter(col("fetched_at") <= timestamp_micros(cutoff_micros))
    )
    return batch if batch.count() == batch_size else build_batch(pages)
