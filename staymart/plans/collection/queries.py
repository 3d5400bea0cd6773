"""Collection job entry points for a data directory. Jobs that load rows use a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from staymart.plans.collection import loading, offers, searches
from staymart.schemas import RAW
from staymart.scratch import new_scratch_path
from staymart.sources.batches import split_last_batch
from staymart.sources.csv_backup import read_backup, write_backup
from staymart.sources.inputs import read_table
from staymart.sources.markup import Selector
from staymart.sources.pages import with_cards
from staymart.sources.warehouse import create_temp_warehouse

ARTICLE_FIELDS = {
    "headline": Selector("h1", parent=Selector("article")),
    "advert": Selector("div", ("class", "ad")),
    "first_item": Selector("li", parent=Selector("ul"), position="first"),
    "last_item": Selector("li", parent=Selector("ul"), position="last"),
}


def plan_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one search request, with its URL, per city and check-in date."""
    return searches.build_search_plan(read_table(spark, sf_dir, "search_cities"))


def draw_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the search requests for one collection run, with replacement."""
    return searches.sample_requests(read_table(spark, sf_dir, "search_cities"))


def extract_offer_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the displayed name, price, rating and reviews from every hotel card."""
    cards = offers.extract_all_cards(
        read_table(spark, sf_dir, "result_pages").select("page_id", "html")
    )
    return cards.select("page_id", "card_pos", *offers.OFFER_FIELDS)


def sample_card_per_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one card per page, with the page's card count as its weight."""
    return offers.sample_cards(
        read_table(spark, sf_dir, "result_pages").select("page_id", "html")
    )


def extract_page_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the headline, advert and first and last list items from the body of any web page."""
    parsed_pages = with_cards(
        read_table(spark, sf_dir, "pages"), Selector("body"), ARTICLE_FIELDS
    )
    return parsed_pages.select("page_id", inline(F.slice("cards", 1, 1)))


def pages_to_raw_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert all cards to raw offers, append them to the raw table and read them back."""
    raw_offers = offers.pages_to_raw(read_table(spark, sf_dir, "result_pages"))
    return loading.load_raw(create_temp_warehouse(spark), raw_offers).offers.select(
        *raw_offers.columns
    )


def collect_offer_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample, back up and load one batch of offers, and return the loaded rows."""
    pages = read_table(spark, sf_dir, "result_pages")
    load_result = loading.collect_batch(
        create_temp_warehouse(spark), pages, new_scratch_path(spark, "backup")
    )
    return load_result.offers.select("page_id", *RAW.names)


def load_raw_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table after two loads: all earlier batches, then the last one."""
    warehouse = create_temp_warehouse(spark)
    for batch in split_last_batch(read_table(spark, sf_dir, "raw_offers")):
        loading.load_raw(warehouse, batch)
    return warehouse.raw.read("batch_id")


def backup_raw_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all raw offers to a CSV backup and read them back."""
    path = new_scratch_path(spark, "backup")
    write_backup(read_table(spark, sf_dir, "raw_offers"), path)
    return read_backup(spark, path)


def restore_failed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table after one regular load and a second load restored from backup."""
    warehouse = create_temp_warehouse(spark)
    backup_path = new_scratch_path(spark, "backup")
    earlier_batches, last_batch = split_last_batch(
        read_table(spark, sf_dir, "raw_offers")
    )
    write_backup(earlier_batches, backup_path)
    loading.load_raw(warehouse, earlier_batches, load_no=1)
    write_backup(last_batch, backup_path)
    for _ in range(2):
        loading.restore_load(warehouse, backup_path, load_no=2)
    load_no = col("batch_id").cast("int").alias("load_no")
    return warehouse.raw.read("batch_id").select(*RAW.names, load_no)
