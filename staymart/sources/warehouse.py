"""Warehouse tables stored under one root folder and exposed as a catalog database."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from staymart import schemas
from staymart.scratch import new_scratch_path
from staymart.session import run_concurrently
from staymart.sources.folders import VersionedFolder
from staymart.sources.inputs import INPUT_SCHEMAS, PRIMARY_KEYS, read_table
from staymart.sources.table import Table


class Warehouse:
    """A namespace of tables, created on open if it does not exist. Existing data is preserved.

    Tables are also registered as views in the catalog database ``database`` for SQL access. Its
    name defaults to that of the root folder; pass ``False`` to skip catalog registration.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | bool = True):
        self.spark = spark
        self.root = str(root).rstrip("/")
        folder = VersionedFolder(spark, self.root)
        folder.make()
        if database is True:
            database = re.sub(r"[^a-z0-9]", "_", folder.path.rpartition("/")[2].lower())
        self.database = database
        if database:
            location = f"{folder.path}/_catalog".replace("'", r"\'")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'"
            )
        self.raw = self.table("raw_offers", schemas.RAW)
        self.rejects = self.table("rejected_offers", schemas.REJECTS)
        self.staging = self.table("stg_offers", schemas.STAGING)
        self.hotels = self.table("dim_hotels", schemas.DIM_HOTELS)
        self.dates = self.table("dim_date", schemas.DIM_DATE)
        self.facts = self.table("fact_prices", schemas.FACT_PRICES)

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Open a table in this warehouse."""
        view = f"`{self.database}`.{name}" if self.database else None
        table = Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            view,
            key or PRIMARY_KEYS.get(name, ()),
        )
        table.publish()
        return table

    def superseded_paths(self) -> list[str]:
        """Return paths no longer referenced by any table, for a retention policy to delete."""
        return [
            path
            for table in self._stored().values()
            for path in table.superseded_paths()
        ]

    def vacuum(self) -> dict[str, int]:
        """Delete superseded writes created by this process and return the bytes freed per table.

        This invalidates any DataFrames that still reference the deleted writes.
        """
        return {name: table.vacuum() for name, table in self._stored().items()}

    def import_tables(self, data_dir: str, *names: str) -> None:
        """Copy the named tables from ``data_dir`` into this warehouse, replacing existing rows."""

        def import_table(name: str) -> None:
            self.table(name, INPUT_SCHEMAS[name]).replace(
                read_table(self.spark, data_dir, name)
            )

        run_concurrently(self.spark, *(partial(import_table, name) for name in names))

    def _stored(self) -> dict[str, Table]:
        names = VersionedFolder(self.spark, self.root).find("*")
        return {
            name: Table(self.spark, f"{self.root}/{name}", StructType())
            for name in names
        }


def create_temp_warehouse(
    spark: SparkSession, database: str | bool = False
) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory, isolated from the real one."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), database)
