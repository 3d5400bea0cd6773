"""Tables stored as versioned Parquet writes, built on :mod:`staymart.sources.folders`.

Writes are atomic, and a later session can reopen a table from its path alone. Appends never
rewrite history, and no write deletes the files of an earlier one.
Concurrent writers are not supported.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from staymart.operators.sizes import ensure_parallelism
from staymart.schemas import LINEAGE, conform_to_schema
from staymart.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    VersionedFolder,
    parse_label,
    parse_version,
)

# Compact the table into a single snapshot after this many upserts.
FOLD_EVERY = 50
COMPACTION_LABEL = "replace-folded"

# Merge-on-read for keyed tables: the latest change per key, plus the unchanged base rows.
_LATEST_CHANGES_SQL = """
    SELECT {columns} FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _metadata.file_path DESC) AS age
        FROM {changes})
    WHERE age = 1 AND NOT removed"""
_UNCHANGED_ROWS_SQL = (
    " UNION ALL SELECT {columns} FROM {base} b ANTI JOIN {changes} c ON {same_key}"
)


class Table:
    """A table with a fixed schema. Appends and overwrites read back and return the written rows.

    Writes with a ``tag`` are idempotent: a retry returns the rows from the original write.
    Upserts require a ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        view: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.view = view
        self.key = key
        # Committed writes are immutable, so a long-running writer can cache their listings.
        self._listed: tuple[int, dict[str, str]] = (0, {})
        self._has_files = cache(
            lambda part: self.folder.last(f"{part}/part-*") is not None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed write, even an empty one."""
        return self.folder.finished_write() is not None

    def is_upserted(self) -> bool:
        """Return whether the latest write was an upsert or a compaction."""
        return parse_label(self.folder.finished_write() or "").startswith(
            ("upsert", COMPACTION_LABEL)
        )

    def read(self, *lineage_cols: str) -> DataFrame:
        """Read the current snapshot with the given lineage columns, isolated from later writes."""
        schema = StructType([*self.schema, *(LINEAGE[name] for name in lineage_cols)])
        base, changes = _split_base_and_changes(self._current_parts().values())
        if not changes:
            return self._scan(base, schema)
        changes_df = self._scan(changes, StructType([*schema, LINEAGE["removed"]]))
        sources = {
            "base": self._scan(base, schema),
            "changes": changes_df.select("*", "_metadata"),
        }
        return self.spark.sql(
            self._merged(schema.names, "{base}", "{changes}"), **sources
        )

    def read_unbatched(self) -> DataFrame:
        """Return the ``batch_id`` of rows that :meth:`replace_batches` would not overwrite."""
        parts = [part for part in self._current_parts().values() if "/" not in part]
        return self._scan(parts, StructType([LINEAGE["batch_id"]]))

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows, creating the table if needed."""
        return self._write(df, "append", tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, "replace", tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert by key, writing only these rows. Rows flagged ``removed`` delete their key."""
        changes_df = (
            df if "removed" in df.columns else df.withColumn("removed", lit(False))
        )
        written_df = self._write(changes_df, "upsert", tag)
        if (
            len(_split_base_and_changes(self._current_parts().values())[1])
            >= FOLD_EVERY
        ):
            self.fold(
                self.read(*written_df.drop("removed", *self.schema.names).columns)
            )

    def fold(self, df: DataFrame) -> None:
        """Like :meth:`replace`, but write ``df`` as the compacted base for later upserts."""
        self._write(df, COMPACTION_LABEL, None)

    def replace_batches(self, df: DataFrame, batch_ids: Iterable[int]) -> DataFrame:
        """Write the given batches, superseding any partitions this method wrote for them."""
        batch_ids = list(batch_ids)
        df = conform_to_schema(df, self.schema, keep_lineage=True)
        batches_df = ensure_parallelism(
            df.filter(col("batch_id").isin(batch_ids)), "batch_id"
        )
        with self.folder.next_write("batches") as name:
            # A replayed batch that is now empty must still supersede its previous partition.
            for partition in self._current_parts().keys() & {
                f"batch={n}" for n in batch_ids
            }:
                self.folder.make(f"{name}/{partition}")
            self._save(
                batches_df.selectExpr("*", "batch_id AS batch").write.partitionBy(
                    "batch"
                ),
                name,
            )
        self.publish()
        return self._scan([name], df.schema).drop("batch")

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded and abandoned writes, for a retention policy to delete."""
        in_use = {part.partition("/")[0] for part in self._current_parts().values()}
        latest_write = max(in_use, default="")
        unused = [
            name
            for name in self.folder.writes()
            if name < latest_write and name not in in_use
        ]
        return [f"{self.folder.path}/{name}" for name in unused]

    def vacuum(self) -> int:
        """Delete superseded writes created by this process and return the bytes freed."""
        names = [path.rpartition("/")[2] for path in self.superseded_paths()]
        return sum(map(self.folder.remove_own, names))

    def publish(self) -> None:
        """Point the table's catalog view, if it has one, at the current snapshot."""
        if self.view is None:
            return
        nonempty_parts = list(filter(self._has_files, self._current_parts().values()))
        base, changes = (
            self._source(parts) for parts in _split_base_and_changes(nonempty_parts)
        )
        columns = [
            f"CAST({f.name if nonempty_parts else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        base_query = f"SELECT {', '.join(columns)} " + (
            f"FROM {base}" if base else "LIMIT 0"
        )
        query = self._merged(columns, base, changes) if changes else base_query
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {query}")

    def _merged(self, columns: Sequence[str], base: str | None, changes: str) -> str:
        return (_LATEST_CHANGES_SQL + (_UNCHANGED_ROWS_SQL if base else "")).format(
            columns=", ".join(columns),
            key=", ".join(self.key),
            same_key=" AND ".join(f"b.{name} <=> c.{name}" for name in self.key),
            base=base,
            changes=changes,
        )

    def _source(self, parts: Sequence[str]) -> str | None:
        pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
        return f"parquet.`{self.folder.path}/{pattern}`" if parts else None

    def _write(self, df: DataFrame, operation: str, tag: str | None) -> DataFrame:
        df = conform_to_schema(df, self.schema, keep_lineage=True)
        label = f"{operation}-{tag}" if tag else operation
        name = self.folder.finished_write(label) if tag else None
        if name is None:
            with self.folder.next_write(label) as name:
                self._save(df.write, name)
        self.publish()
        return self._scan([name], df.schema)

    def _save(self, writer: DataFrameWriter, name: str) -> None:
        writer.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.folder.path}/{name}"
        )

    def _scan(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{p}" for p in parts)
        )

    def _current_parts(self) -> dict[str, str]:
        """Map names to paths for the last overwrite, later writes and latest batch partitions."""
        latest_write = self.folder.finished_write()
        version, (cached_version, parts) = parse_version(latest_write), self._listed
        if version == cached_version:
            return parts
        is_next_version = version == cached_version + 1
        parts = dict(parts) if is_next_version else {}
        for name in (
            [latest_write] if is_next_version else self.folder.finished_writes()
        ):
            label = parse_label(name)
            if label.startswith("replace"):
                parts.clear()
            paths = (
                self.folder.find(f"{name}/batch=*") if label == "batches" else [name]
            )
            parts.update((path.rpartition("/")[2], path) for path in paths)
        self._listed = version, parts
        return parts


def get_write_version() -> Column:
    """Return each row's write version. Only valid directly on the result of :meth:`Table.read`."""
    return regexp_extract("_metadata.file_path", ".*/([0-9]{8})-", 1).cast("long")


def _split_base_and_changes(parts: Iterable[str]) -> tuple[list[str], list[str]]:
    base, changes = [], []
    for part in parts:
        (changes if parse_label(part).startswith("upsert") else base).append(part)
    return base, changes
