"""Entry points that run the warehouse jobs against a data directory.

Each job creates a temporary warehouse, imports the existing tables it modifies, and returns the
stored result. The data directory is never modified.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit

from staymart.plans.collection.offers import pages_to_raw
from staymart.plans.star import (
    dates,
    facts,
    hotels,
    incremental,
    maintenance,
    refresh,
    staging,
)
from staymart.schemas import HOTEL_NATURAL_KEY
from staymart.scratch import materialize
from staymart.sources.batches import get_batch_ids, split_last_batch
from staymart.sources.inputs import INPUT_SCHEMAS, read_table, read_tables
from staymart.sources.warehouse import Warehouse, create_temp_warehouse

STAR_INPUTS = ("stg_offers", "dim_hotels", "dim_date")


def _seed_warehouse(spark: SparkSession, sf_dir: str, *tables: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    warehouse.import_tables(sf_dir, *tables)
    return warehouse


def stage_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging table after an initial load of the raw offers."""
    warehouse = create_temp_warehouse(spark)
    staging.load_staging(warehouse, read_table(spark, sf_dir, "raw_offers"))
    return warehouse.staging.read()


def append_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging history after staging and appending the raw offers."""
    warehouse = _seed_warehouse(spark, sf_dir, "stg_offers")
    staging.load_staging(warehouse, read_table(spark, sf_dir, "raw_offers"))
    return warehouse.staging.read()


def build_dim_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hotel dimension after an initial load."""
    warehouse = create_temp_warehouse(spark)
    hotels.load_hotels(warehouse, read_table(spark, sf_dir, "stg_offers"))
    return warehouse.hotels.read()


def merge_dim_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hotel dimension with new hotels added and all surrogate keys renumbered."""
    warehouse = _seed_warehouse(spark, sf_dir, "dim_hotels")
    hotels.load_hotels(warehouse, read_table(spark, sf_dir, "stg_offers"))
    return warehouse.hotels.read()


def upsert_dim_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the hotel dimension with stable keys and return each member with the action taken."""
    warehouse = _seed_warehouse(spark, sf_dir, "dim_hotels")
    return hotels.update_hotels(warehouse, read_table(spark, sf_dir, "stg_offers"))


def build_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date dimension after an initial load."""
    warehouse = create_temp_warehouse(spark)
    dates.load_dates(warehouse, read_table(spark, sf_dir, "stg_offers"))
    return warehouse.dates.read()


def merge_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of the existing and rebuilt date dimensions, deduplicated on all columns."""
    warehouse = _seed_warehouse(spark, sf_dir, "dim_date")
    dates.load_dates(warehouse, read_table(spark, sf_dir, "stg_offers"))
    return warehouse.dates.read()


def upsert_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the upserted date dimension, with one row per date and calendar-derived labels."""
    warehouse = _seed_warehouse(spark, sf_dir, "dim_date")
    return dates.update_dates(warehouse, read_table(spark, sf_dir, "stg_offers"))


def build_fact_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after an initial load from existing staging and dimension tables."""
    warehouse = create_temp_warehouse(spark)
    facts.load_facts(warehouse, *read_tables(spark, sf_dir, *STAR_INPUTS))
    return warehouse.facts.read()


def append_fact_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact history after appending the facts built from the staging table."""
    warehouse = _seed_warehouse(spark, sf_dir, "fact_prices")
    facts.load_facts(warehouse, *read_tables(spark, sf_dir, *STAR_INPUTS))
    return warehouse.facts.read()


def first_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after a full refresh of an empty warehouse."""
    warehouse = create_temp_warehouse(spark)
    refresh.full_refresh(warehouse, read_table(spark, sf_dir, "raw_offers"))
    return warehouse.facts.read()


def refresh_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after a full refresh of a populated warehouse."""
    warehouse = _seed_warehouse(spark, sf_dir, *STAR_INPUTS, "fact_prices")
    refresh.full_refresh(warehouse, read_table(spark, sf_dir, "raw_offers"))
    return warehouse.facts.read()


def rerun_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return control totals after each of two full refreshes; the second adds the last batch."""
    root = create_temp_warehouse(spark).root

    def run_refresh(run_no: int, new_offers: DataFrame) -> DataFrame:
        warehouse = Warehouse(spark, root)
        refresh.full_refresh(warehouse, new_offers)
        return refresh.compute_control_totals(warehouse).select(
            lit(run_no).alias("run_no"), "*"
        )

    earlier_batches, last_batch = split_last_batch(
        read_table(spark, sf_dir, "raw_offers")
    )
    return run_refresh(1, earlier_batches).unionByName(run_refresh(2, last_batch))


def pages_to_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load stored pages into the star schema end to end and return the facts joined to hotels."""
    warehouse = create_temp_warehouse(spark)
    refresh.full_refresh(
        warehouse, pages_to_raw(read_table(spark, sf_dir, "result_pages"))
    )
    return facts.with_hotel(
        warehouse.facts.read(), warehouse.hotels.read(), *HOTEL_NATURAL_KEY
    )


def incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table after loading the earlier batches, then the last batch twice."""
    warehouse = create_temp_warehouse(spark)
    raw = read_table(spark, sf_dir, "raw_offers")
    batch_ids = get_batch_ids(raw)
    for run_batch_ids in (batch_ids[:-1], batch_ids[-1:], batch_ids[-1:]):
        incremental.refresh_batches(warehouse, raw, run_batch_ids)
    return warehouse.facts.read("batch_id")


def adopt_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate a populated warehouse to batch loads; return hotels with old and new fact counts."""
    warehouse = _seed_warehouse(spark, sf_dir, *STAR_INPUTS, "fact_prices")
    raw = read_table(spark, sf_dir, "raw_offers")
    for run_batch_ids in [get_batch_ids(raw)] * 2:
        incremental.refresh_batches(warehouse, raw, run_batch_ids)
    fact_counts = (
        warehouse.facts.read("batch_id")
        .groupBy("hotel_key")
        .agg(
            count_if(isnull("batch_id")).alias("old_facts"),
            F.count("batch_id").alias("new_facts"),
        )
    )
    hotels_with_counts = warehouse.hotels.read().join(fact_counts, "hotel_key", "left")
    return hotels_with_counts.fillna(0, ["old_facts", "new_facts"])


def retract_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all batches, roll back the second-to-last, and return hotels with fact statistics."""
    warehouse = create_temp_warehouse(spark)
    raw = read_table(spark, sf_dir, "raw_offers")
    batch_ids = get_batch_ids(raw)
    for run_batch_ids in (batch_ids[:-1], batch_ids[-1:]):
        incremental.refresh_batches(warehouse, raw, run_batch_ids)
    for batch_id in batch_ids[-2:-1]:
        maintenance.roll_back_batch(warehouse, batch_id)
    fact_stats = (
        warehouse.facts.read()
        .groupBy("hotel_key")
        .agg(F.count("*").alias("fact_rows"), F.max("crawl_time").alias("last_seen"))
    )
    return warehouse.hotels.read().join(fact_stats, "hotel_key", "left")


def publish_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the columns of the published catalog tables before and after a refresh."""
    warehouse = create_temp_warehouse(spark, database=True)
    names = [*STAR_INPUTS, "fact_prices"]

    def profile_tables(phase: str) -> list[DataFrame]:
        phase_column = lit(phase).alias("moment")
        profiles = (
            refresh.describe_published(spark, warehouse.database, name)
            for name in names
        )
        return [profile.select(phase_column, "*") for profile in profiles]

    warehouse.import_tables(sf_dir, *names)
    before = profile_tables("before")
    refresh.full_refresh(warehouse, read_table(spark, sf_dir, "raw_offers"))
    return reduce(DataFrame.union, before + profile_tables("after"))


def vacuum_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-table row counts before and after a vacuum, rows left on disk and bytes freed."""
    warehouse = _seed_warehouse(spark, sf_dir, *STAR_INPUTS, "fact_prices")
    refresh.full_refresh(warehouse, read_table(spark, sf_dir, "raw_offers"))
    rows_before = {
        name: count
        for name, count, _ in refresh.compute_control_totals(warehouse).collect()
    }
    freed_bytes = warehouse.vacuum()

    def get_file_stats(name: str, folder: str) -> DataFrame:
        reader = spark.read.schema(INPUT_SCHEMAS[folder]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{warehouse.root}/{folder}").agg(
            lit(name).alias("table_name"),
            lit(rows_before[name]).cast("long").alias("rows_before"),
            F.count("*").alias("rows_in_files"),
            lit(freed_bytes[folder]).cast("long").alias("freed_bytes"),
        )

    names = ("staging", "dim_hotels", "dim_date", "fact")
    per_table_stats = map(get_file_stats, names, [*STAR_INPUTS, "fact_prices"])
    file_stats = materialize(reduce(DataFrame.union, per_table_stats))
    totals_after = refresh.compute_control_totals(warehouse).withColumnRenamed(
        "row_count", "rows_after"
    )
    columns = [
        "table_name",
        "rows_before",
        "rows_after",
        "rows_in_files",
        "freed_bytes",
    ]
    return file_stats.join(totals_after, "table_name").select(columns)


def quarantine_raw_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rejects table: priced offers that cannot be loaded as facts, with the reason."""
    warehouse = create_temp_warehouse(spark)
    raw = read_table(spark, sf_dir, "raw_offers")
    incremental.quarantine_batches(warehouse, raw, get_batch_ids(raw))
    return warehouse.rejects.read("batch_id").select(*raw.columns, "reason")


def repair_fact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact history remapped to post-merge hotel keys, with corrected weekday labels."""
    warehouse = _seed_warehouse(spark, sf_dir, "dim_hotels", "fact_prices")
    maintenance.merge_and_repair(
        warehouse, read_table(spark, sf_dir, "stg_offers"), run_id="1"
    )
    return warehouse.facts.read("old_hotel_key")


def compact_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated staging history with each row's occurrence count."""
    history = read_table(spark, sf_dir, "stg_offers")
    return maintenance.write_compacted(create_temp_warehouse(spark), history)
