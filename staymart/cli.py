"""Collect hotel offers, keep their warehouse current, and report on it."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymart import schemas
from staymart.catalog import QUERIES
from staymart.plans.collection import searches
from staymart.plans.collection.loading import collect_batch, load_raw, restore_load
from staymart.plans.collection.offers import pages_to_raw
from staymart.plans.collection.searches import SearchSpace
from staymart.plans.star.incremental import refresh_batches
from staymart.plans.star.maintenance import (
    merge_and_repair,
    roll_back_batch,
    write_compacted,
)
from staymart.plans.star.refresh import compute_control_totals, full_refresh
from staymart.scratch import clearing_scratch
from staymart.session import build_session
from staymart.sources.batches import get_batch_ids
from staymart.sources.inputs import INPUT_SCHEMAS
from staymart.sources.warehouse import Warehouse
from staymart.streaming import ingest, monitors, prices
from staymart.streaming.inbox import read_inbox
from staymart.vocabulary import PEAK_HOLIDAY_DATES

STREAMS = {
    "pages": (ingest.extract_offers, schemas.RESULT_PAGES),
    "staging": (ingest.stage_offers, schemas.RAW_BATCHES),
    "star": (ingest.refresh_star, schemas.RAW_BATCHES),
    "deliveries": (ingest.drop_redelivered, schemas.RAW_BATCHES),
    "board": (prices.update_price_board, schemas.RAW_BATCHES),
    "alerts": (prices.alert_price_drops, schemas.RAW_BATCHES),
    "hours": (monitors.count_city_hours, schemas.RAW_BATCHES),
    "sessions": (monitors.track_crawl_sessions, schemas.RAW_BATCHES),
}


def plan(spark: SparkSession, args: Namespace) -> None:
    """List every search, or draw those of one collection run."""
    if args.cities:
        cities = spark.read.parquet(args.cities)
    else:
        cities = spark.createDataFrame(
            zip(searches.DEFAULT_CITIES), schemas.SEARCH_CITIES
        )
    space = SearchSpace(args.first_date, args.days, args.nights, args.base_url)
    if args.draws is None:
        _write_or_show(searches.build_search_plan(cities, space), args)
    else:
        _write_or_show(
            searches.sample_requests(cities, args.draws, args.seed, space), args
        )


def collect(spark: SparkSession, args: Namespace) -> None:
    """Sample a batch of offers from stored pages, back it up and load it into the raw table."""
    pages = schemas.conform_to_schema(
        spark.read.parquet(args.pages), schemas.RESULT_PAGES
    )
    collect_batch(
        _warehouse(spark, args), pages, args.backup, args.count, args.seed, args.load
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Load every offer of the stored pages into the raw table."""
    pages = schemas.conform_to_schema(
        spark.read.parquet(args.pages), schemas.RESULT_PAGES
    )
    load_raw(_warehouse(spark, args), pages_to_raw(pages))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Load the offers of a CSV backup into the raw table."""
    restore_load(_warehouse(spark, args), args.backup, args.load)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Take over existing tables, in place of the warehouse's own ones of the same names."""
    _warehouse(spark, args).import_tables(args.data, *args.tables)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh, which stages the whole raw table again and renumbers the hotels."""
    warehouse = _warehouse(spark, args)
    collected = spark.read.parquet(args.raw) if args.raw else None
    full_refresh(warehouse, collected, args.strict, args.holidays)
    compute_control_totals(warehouse).show(truncate=False)


def update(spark: SparkSession, args: Namespace) -> None:
    """Run an incremental refresh with some batches. It is safe to repeat."""
    warehouse = _warehouse(spark, args)
    raw = spark.read.parquet(args.raw)
    refresh_batches(warehouse, raw, args.batches or get_batch_ids(raw), args.holidays)


def retract(spark: SparkSession, args: Namespace) -> None:
    """Take one batch of an incremental refresh back out of every table."""
    roll_back_batch(_warehouse(spark, args), args.batch)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Merge the staged hotels into the dimension, and move the stored facts to the new keys."""
    warehouse = _warehouse(spark, args)
    merge_and_repair(warehouse, warehouse.staging.read(), args.run_id)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Store the distinct staged rows, with their numbers of copies, beside the staging table."""
    warehouse = _warehouse(spark, args)
    write_compacted(warehouse, warehouse.staging.read())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, schema = STREAMS[args.job]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer = job(read_inbox(spark, args.inbox, schema), _warehouse(spark, args))
    writer.trigger(**trigger).start().awaitTermination()


def status(spark: SparkSession, args: Namespace) -> None:
    """Show each table's control totals, and list the folders that no table reads any more."""
    warehouse = _warehouse(spark, args)
    compute_control_totals(warehouse).show(truncate=False)
    for path in warehouse.superseded_paths():
        print(f"superseded: {path}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder or a warehouse, which it only reads."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    """The parser of the command line. Each command sets ``run`` to its function."""
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--out", help="new folder for the whole result; without it, rows are shown"
    )
    stored = ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument(
        "--database", help="catalog database of its tables; by default its name"
    )
    backed_up = ArgumentParser(add_help=False)
    backed_up.add_argument("--backup", required=True, help="folder of the CSV backup")
    backed_up.add_argument(
        "--load", type=int, help="number under which the load is stored once"
    )
    dated = ArgumentParser(add_help=False)
    dated.add_argument(
        "--holidays", nargs="*", type=date.fromisoformat, default=PEAK_HOLIDAY_DATES
    )

    parser = ArgumentParser(prog="staymart", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="command")
    commands.add_parser("list", help="List the named queries.")

    def command(run, *parents: ArgumentParser):
        subparser = commands.add_parser(run.__name__, help=run.__doc__, parents=parents)
        subparser.set_defaults(run=run)
        return subparser.add_argument

    option = command(plan, output)
    option(
        "--cities",
        help="Parquet table with a column city; by default 15 places in Vietnam",
    )
    option("--first-date", type=date.fromisoformat, default=SearchSpace.first_date)
    option("--days", type=int, default=SearchSpace.days)
    option("--nights", type=int, default=SearchSpace.nights)
    option("--base-url", default=SearchSpace.base_url)
    option("--draws", type=int, help="draw this many searches, with replacement")
    option("--seed", type=int, default=0)

    option = command(collect, stored, backed_up)
    option("--pages", required=True, help="Parquet table of stored result pages")
    option("--count", type=int, default=100)
    option("--seed", type=int, default=0)

    option = command(extract, stored)
    option("--pages", required=True, help="Parquet table of stored result pages")

    command(restore, stored, backed_up)

    option = command(adopt, stored)
    option("tables", nargs="+", choices=INPUT_SCHEMAS, metavar="table")
    option("--data", required=True, help="folder of <table>.parquet files")

    option = command(refresh, stored, dated)
    option("--raw", help="Parquet table of raw offers to load first")
    option("--strict", action="store_true", help="fail on an invalid date or time")

    option = command(update, stored, dated)
    option("--raw", required=True, help="Parquet table of raw offers with batch_id")
    option("--batches", nargs="+", type=int, help="the batches to load; by default all")

    option = command(retract, stored)
    option("batch", type=int)

    option = command(repair, stored)
    option(
        "--run-id",
        required=True,
        help="a new name, or that of a stopped repair to resume",
    )

    command(compact, stored)

    option = command(stream, stored)
    option("job", choices=STREAMS)
    option("--inbox", required=True, help="folder in which the files arrive")
    option("--every", help='keep running at an interval such as "5 minutes"')

    command(status, stored)

    option = command(query, output)
    option("name", choices=QUERIES, metavar="name")
    option(
        "--data",
        required=True,
        help="folder of <table>.parquet files, or a warehouse's root",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, named_query in QUERIES.items():
            print(f"{name:26}{named_query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with clearing_scratch(spark):
        args.run(spark, args)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database or True)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)
