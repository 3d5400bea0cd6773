"""Atomic writes to plain folders on any Hadoop-compatible file system.

Spark's overwrite mode deletes the old data before writing the new, so a failed job loses both, and
a job cannot overwrite its own input. Here each write goes to a new versioned subfolder and is
committed once Spark writes its ``_SUCCESS`` marker.
"""

import logging
import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Write option that forces the _SUCCESS marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

VERSION_GLOB = "[0-9]" * 8

# Paths of writes started by this process. Only these paths are ever deleted.
_own_writes: set[str] = set()


class VersionedFolder:
    """A folder with one ``<version>-<label>.<random suffix>`` subfolder per write."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root_path).toString()

    def make(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern)) or []
        paths = (statuses[i].getPath().toString() for i in range(len(statuses)))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, pattern: str) -> str | None:
        """Return the top-level name of the last glob match, fetching no others from the JVM."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return None
        return (
            statuses[len(statuses) - 1]
            .getPath()
            .toString()
            .split("/")[-1 - pattern.count("/")]
        )

    def writes(self) -> list[str]:
        """Return the subfolder names of all writes, committed or not, oldest first."""
        return self.find(f"{VERSION_GLOB}-*")

    def finished_writes(self) -> list[str]:
        """Return the subfolder names of committed writes, oldest first."""
        return [
            marker.partition("/")[0]
            for marker in self.find(f"{VERSION_GLOB}-*/_SUCCESS")
        ]

    def finished_write(self, label: str | None = None) -> str | None:
        """Return the name of the latest committed write, optionally filtered by label."""
        return self.last(
            f"{VERSION_GLOB}-{_validate_label(label) if label else '*'}.*/_SUCCESS"
        )

    @contextmanager
    def next_write(self, label: str) -> Iterator[str]:
        """Yield the subfolder name for the next write. Delete the subfolder if the block fails."""
        version = parse_version(self.last(f"{VERSION_GLOB}-*")) + 1
        name = f"{version:08d}-{_validate_label(label)}.{secrets.token_hex(4)}"
        _own_writes.add(f"{self.path}/{name}")
        try:
            yield name
        except Exception:
            self.remove_own(name)
            raise
        log.info("wrote %s/%s", self.path, name)

    def move_out(self, write_name: str, file: str, new_name: str) -> None:
        """Move a file from an in-progress write to the top-level folder as ``new_name``."""
        if not self._files.rename(self._at(f"{write_name}/{file}"), self._at(new_name)):
            raise OSError(
                f"could not move {write_name}/{file} to {new_name} in {self.path}"
            )
        _own_writes.add(f"{self.path}/{new_name}")

    def remove_own(self, name: str) -> int:
        """Delete a write if this process created it, and return the bytes freed."""
        if f"{self.path}/{name}" not in _own_writes or not self._files.exists(
            self._at(name)
        ):
            return 0
        size = self._files.getContentSummary(self._at(name)).getLength()
        self._files.delete(self._at(name), True)
        _own_writes.discard(f"{self.path}/{name}")
        return size

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def parse_version(name: str | None) -> int:
    """Extract the version from a write's subfolder name, or return 0 if there is no write."""
    return int(name.partition("-")[0]) if name else 0


def parse_label(name: str) -> str:
    """Extract the label from a write's subfolder name."""
    return name.partition("-")[2].rpartition(".")[0]


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, _ and -, not {label!r}"
        )
    return label
