"""Lossless, spreadsheet-compatible CSV backups of raw offers.

Nulls are written as empty fields and empty strings as ``""``, so no sentinel value is needed.

Files are stored directly in the backup folder, prefixed with the backup's version number. An
empty ``.complete`` marker file indicates that all of them were written.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from staymart import schemas
from staymart.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    VERSION_GLOB,
    VersionedFolder,
)

log = logging.getLogger(__name__)

# Spark has no byte-order mark option, so prepend it to the column name that starts every file.
BYTE_ORDER_MARK = "\ufeff"
HEADER = [BYTE_ORDER_MARK + schemas.RAW.names[0], *schemas.RAW.names[1:]]

# An explicit line separator stops the parser from normalizing carriage returns inside values.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Spreadsheets hold about a million rows, and a multiline CSV file cannot be split across tasks.
ROWS_PER_FILE = 1_000_000


def write_backup(offers_df: DataFrame, path: str) -> str:
    """Back up the nine raw columns to ``path`` and return the folder's URI.

    Once complete, the backup supersedes earlier ones. Those written by this process are deleted.
    Those from other runs are no longer read but are left in place, as are all other files.
    """
    backup_df = schemas.conform_to_schema(offers_df, schemas.RAW).toDF(*HEADER)
    folder = VersionedFolder(offers_df.sparkSession, path)
    with folder.next_write("backup") as name:
        backup_df.write.mode("append").options(
            **CSV_OPTIONS,
            **SUCCESS_MARKER_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(f"{folder.path}/{name}/new")
        for index, file in enumerate(folder.find(f"{name}/new/part-*")):
            folder.move_out(name, file.partition("/")[2], f"{name}.{index:05d}.csv")
        folder.move_out(name, "new/_SUCCESS", f"{name}.complete")
    for file in folder.find(f"{VERSION_GLOB}-backup.*"):
        if not file.startswith(f"{name}."):
            folder.remove_own(file)
    if superseded_count := len(folder.find(f"{VERSION_GLOB}-backup.*.complete")) - 1:
        log.warning(
            "%d superseded backups of other runs remain in %s",
            superseded_count,
            folder.path,
        )
    return folder.path


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read raw offers from the backup at ``path``. A mismatched header fails the read."""
    folder = VersionedFolder(spark, path)
    marker = folder.last(f"{VERSION_GLOB}-backup.*.complete")
    # Fall back to the legacy layout, which stored each backup in its own subfolder.
    pattern = (
        marker.replace(".complete", ".*.csv")
        if marker
        else folder.finished_write("backup")
    )
    if not pattern:
        raise FileNotFoundError(f"no complete backup in {path}")
    # By default the reader also parses "" as null. With a nullValue that cannot occur in the data,
    # only unquoted empty fields become null.
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.schema(schemas.RAW).csv(
        [f"{folder.path}/{file}" for file in folder.find(pattern)]
    )
