"""Load collected offers into the raw table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staymart.plans.collection.offers import sample_offer_batch
from staymart.schemas import RAW
from staymart.sources.csv_backup import read_backup, write_backup
from staymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The offers appended by one load, and their row count."""

    offers: DataFrame
    row_count: int


def load_raw(
    warehouse: Warehouse, offers: DataFrame, load_no: int | None = None
) -> LoadResult:
    """Atomically append the offers to the raw table, unmodified.

    Input missing any of the nine raw columns is rejected before anything is written. Passing
    ``load_no`` makes the load idempotent and sets its ``batch_id`` to that number.
    """
    if load_no is None:
        appended = warehouse.raw.append(offers)
    else:
        batch = offers.withColumn("batch_id", lit(load_no))
        appended = warehouse.raw.append(batch, f"load-{load_no}")
    result = LoadResult(appended, appended.count())
    log.info("loaded %d raw offers into %s", result.row_count, warehouse.root)
    return result


def restore_load(
    warehouse: Warehouse, backup_path: str, load_no: int | None = None
) -> LoadResult:
    """Load offers from a backup, unless ``load_no`` has already been loaded."""
    return load_raw(warehouse, read_backup(warehouse.spark, backup_path), load_no)


def collect_batch(
    warehouse: Warehouse,
    pages: DataFrame,
    backup_path: str,
    count: int = 100,
    seed: int = 0,
    load_no: int | None = None,
) -> LoadResult:
    """Sample a batch of offers from the pages, back it up as CSV, then load it."""
    batch = sample_offer_batch(pages, count, seed)
    write_backup(batch, backup_path)
    return LoadResult(
        batch, load_raw(warehouse, batch.select(RAW.names), load_no).row_count
    )
