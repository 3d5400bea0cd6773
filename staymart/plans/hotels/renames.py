"""Record linkage between the old and new names of renamed hotels.

A renamed hotel keeps its reviews and price level. Its successor is therefore a new hotel in the same
city that appears soon afterwards, with nearly the same rating and price and a few more reviews.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import utc_day
from staymart.operators.joins import join_lookup
from staymart.operators.numbering import with_row_numbers
from staymart.operators.ordered import as_of_join, value_band
from staymart.operators.picking import first_per_group, top_per_group
from staymart.operators.quantiles import exact_medians
from staymart.plans.hotels.identity import identity_clusters
from staymart.plans.prices.sightings import is_plausible, is_rated
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize

BLOCKING_KEYS = ["city", "grade", "review_step", "first_day"]
OLD_COLUMNS = ["old_name", "old_rating", "old_reviews", "old_price"]
NEW_COLUMNS = ["new_name", "new_rating", "new_reviews", "new_price"]
# Links that match on these columns can only be distinguished by price.
LINK_SIGNATURE_COLUMNS = [*BLOCKING_KEYS, "last_day", "rating_drift", "review_gain"]


@dataclass(frozen=True)
class MatchTolerances:
    """Maximum allowed differences between a hotel and its successor."""

    days: int = 14
    rating_tenths: int = 2
    # Steps are log-scaled: one review at low review counts, approaching one percent at high counts.
    review_steps: int = 4
    log_price: float = 0.3
    # Sampling can miss a hotel by chance, so an absence must span this many expected observations.
    missed_sightings: float = 2.0


def link_renames(
    staging: DataFrame, tolerances: MatchTolerances = MatchTolerances()
) -> DataFrame:
    """Return one-to-one links from old to new hotel names, with the evidence for each match.

    ``mismatch`` is the sum of squared differences, each scaled by its tolerance; 0 is an exact match.
    A link is ``contested`` if another hotel competed for the same successor or has the same link
    signature. Spelling variants count as one hotel. Hotels without reviews are excluded because
    they provide too little evidence.

    Matching repeats until no unmatched old hotel has an unmatched new hotel within the tolerances.
    """
    lifespans = materialize(_summarize_lifespans(staging))
    start_date, end_date = (
        lifespans.agg(bound).scalar()
        for bound in (F.min("first_day"), F.max("last_day"))
    )
    observations_per_day = (col("sightings") - 1) / (
        datediff("last_day", "first_day") + 1
    )
    is_delisted = (
        datediff(end_date, "last_day") * observations_per_day
        >= tolerances.missed_sightings
    )
    is_new = (
        datediff("first_day", start_date) * observations_per_day
        >= tolerances.missed_sightings
    )
    old_hotels = _lifespan_endpoint(lifespans.filter(is_delisted), "last", "old")
    new_hotels = _lifespan_endpoint(lifespans.filter(is_new), "first", "new")

    links_by_pass = []
    while True:
        new_hotels = with_row_numbers(
            new_hotels, [*BLOCKING_KEYS, "new_price", "new_name"], "position"
        )
        candidates = materialize(_best_successors(old_hotels, new_hotels, tolerances))
        links_by_pass.append(
            materialize(
                _assign_successors(
                    candidates, new_hotels, tolerances, reach=4 ** len(links_by_pass)
                )
            )
        )
        if links_by_pass[-1].count() == candidates.count():
            break
        unmatched = candidates.join(links_by_pass[-1], ["city", "old_name"], "anti")
        old_hotels = materialize(
            old_hotels.join(unmatched, ["city", "old_name"], "semi")
        )
        new_hotels = new_hotels.join(links_by_pass[-1], "position", "anti").drop(
            "position"
        )
    return _rematch_by_price_rank(reduce(DataFrame.unionByName, links_by_pass)).select(
        "city",
        "old_name",
        "new_name",
        col("last_day").alias("last_seen_on"),
        col("first_day").alias("first_seen_on"),
        *(
            f"{side}_{metric}"
            for metric in ("rating", "reviews", "price")
            for side in ("old", "new")
        ),
        _mismatch_score(tolerances).alias("mismatch"),
        "contested",
    )


def _price_gap() -> Column:
    return F.abs(log(col("new_price") / col("old_price")))


def _mismatch_score(tolerances: MatchTolerances) -> Column:
    scaled_diffs = [
        datediff("first_day", "last_day") / max(tolerances.days, 1),
        col("rating_drift") / max(tolerances.rating_tenths, 1),
        col("review_gain") / max(tolerances.review_steps, 1),
        _price_gap() / tolerances.log_price,
    ]
    return sum(diff * diff for diff in scaled_diffs)


def _best_successors(
    old_hotels: DataFrame, new_hotels: DataFrame, tolerances: MatchTolerances
) -> DataFrame:
    """Return the best-matching new hotel for each old hotel, if any is within the tolerances."""
    candidates = _nearest_in_price(old_hotels, new_hotels, tolerances).filter(
        _price_gap() <= tolerances.log_price
    )
    return first_per_group(
        candidates,
        ["city", "old_name"],
        [_mismatch_score(tolerances), "new_name", "sign"],
    )


def _assign_successors(
    candidates: DataFrame,
    new_hotels: DataFrame,
    tolerances: MatchTolerances,
    reach: int,
) -> DataFrame:
    """Assign each candidate successor to the best-matching old hotel that selected it.

    Up to ``reach`` competing old hotels are spread over consecutive new hotels in price order, one
    each. ``reach`` grows with each pass, so many similar hotels need a logarithmic number of passes.
    """
    conflict_flags = candidates.groupBy("position").agg(
        (count("*") > 1).alias("contested")
    )
    ranked_candidates = top_per_group(
        candidates, ["position"], [_mismatch_score(tolerances), "old_name"], reach
    )
    shifted_position = col("position") - col("sign") * (col("place") - 1)
    proposed_links = join_lookup(
        ranked_candidates, conflict_flags, ["position"]
    ).select(
        *LINK_SIGNATURE_COLUMNS,
        *OLD_COLUMNS,
        "place",
        shifted_position.alias("position"),
        "contested",
    )
    valid_links = proposed_links.join(new_hotels, [*BLOCKING_KEYS, "position"]).filter(
        _price_gap() <= tolerances.log_price
    )
    assigned_links = first_per_group(
        valid_links, ["position"], ["place", _mismatch_score(tolerances), "old_name"]
    )
    return assigned_links.withColumn("contested", col("contested") | lit(reach > 1))


def _rematch_by_price_rank(links: DataFrame) -> DataFrame:
    """Re-pair old and new names by price rank among links with the same signature."""
    old_ranked = with_row_numbers(
        links.select(*LINK_SIGNATURE_COLUMNS, *OLD_COLUMNS),
        [*LINK_SIGNATURE_COLUMNS, "old_price", "old_name"],
        "pair",
    )
    new_ranked = with_row_numbers(
        links.select(*LINK_SIGNATURE_COLUMNS, *NEW_COLUMNS),
        [*LINK_SIGNATURE_COLUMNS, "new_price", "new_name"],
        "pair",
    )
    conflict_flags = links.groupBy(*LINK_SIGNATURE_COLUMNS).agg(
        (F.max("contested") | (count("*") > 1)).alias("contested")
    )
    return join_lookup(old_ranked, conflict_flags, LINK_SIGNATURE_COLUMNS).join(
        new_ranked.select("pair", *NEW_COLUMNS), "pair"
    )


def _summarize_lifespans(staging: DataFrame) -> DataFrame:
    """Return each hotel's observation count, median price, and first and last day, rating and reviews."""
    clusters = materialize(
        identity_clusters(staging).select(*HOTEL_NATURAL_KEY, "cluster_name")
    )
    offers = join_lookup(
        staging.filter(all_not_null("crawl_time")), clusters, HOTEL_NATURAL_KEY
    ).withColumn("hotel_name", col("cluster_name"))
    has_reviews = is_rated("rating") & (col("review_count") > 0)
    review_snapshot = when(has_reviews, struct("crawl_time", "rating", "review_count"))
    observations = offers.groupBy(*HOTEL_NATURAL_KEY, "crawl_time").agg(
        F.max(review_snapshot).alias("verdict")
    )
    lifespans = observations.groupBy(*HOTEL_NATURAL_KEY).agg(
        count("*").alias("sightings"),
        F.min(utc_day("crawl_time")).alias("first_day"),
        F.max(utc_day("crawl_time")).alias("last_day"),
        F.min("verdict").alias("first"),
        F.max("verdict").alias("last"),
    )
    median_prices = exact_medians(
        offers.filter(is_plausible(col("price_vnd"))),
        HOTEL_NATURAL_KEY,
        "price_vnd",
        "price",
    )
    return lifespans.filter(all_not_null("first")).join(
        median_prices, HOTEL_NATURAL_KEY
    )


def _lifespan_endpoint(lifespans: DataFrame, endpoint: str, side: str) -> DataFrame:
    rating = col(f"{endpoint}.rating")
    review_count = col(f"{endpoint}.review_count")
    return lifespans.select(
        "city",
        f"{endpoint}_day",
        F.round(rating * 10).cast("long").alias("grade"),
        floor(100 * log1p(review_count / 100)).alias("review_step"),
        col("hotel_name").alias(f"{side}_name"),
        rating.alias(f"{side}_rating"),
        review_count.alias(f"{side}_reviews"),
        col("price").alias(f"{side}_price"),
        (col("first_day") == col("last_day")).alias(f"{side}_brief"),
    )


def _nearest_in_price(
    old_hotels: DataFrame, new_hotels: DataFrame, tolerances: MatchTolerances
) -> DataFrame:
    """Find the nearest lower- and higher-priced new hotel in each block within the tolerances.

    Within a block only the price affects the score, so the best successor is always among these.
    """

    def explode_range(min_offset: int, max_offset: int) -> Column:
        return explode(sequence(lit(min_offset), lit(max_offset)))

    probes = (
        old_hotels.withColumn(
            "rating_drift",
            explode_range(-tolerances.rating_tenths, tolerances.rating_tenths),
        )
        .withColumn("review_gain", explode_range(0, tolerances.review_steps))
        .withColumn("grade", col("grade") + col("rating_drift"))
        .withColumn("review_step", col("review_step") + col("review_gain"))
    )
    blocks = join_lookup(
        probes, new_hotels.select(*BLOCKING_KEYS).distinct(), BLOCKING_KEYS[:-1]
    )
    # Avoid self-matches: a hotel seen on only one day is also among that day's new hotels.
    min_gap_days = col("old_brief").cast("int")
    eligible_blocks = blocks.filter(
        datediff("first_day", "last_day").between(min_gap_days, tolerances.days)
    )
    # Negating prices turns the backward as-of join (at or below) into a forward one (at or above).
    sign = explode(lit([1, -1]))
    signed_new_hotels = new_hotels.withColumn("sign", sign).withColumn(
        "signed", expr("sign * new_price")
    )
    signed_old_price = expr("sign * old_price")
    return as_of_join(
        eligible_blocks.withColumn("sign", sign),
        signed_new_hotels,
        [*BLOCKING_KEYS, "sign"],
        signed_old_price,
        "signed",
        value_band,
    )
