"""Fault injection helper that interrupts a job just before a table write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from staymart.sources.folders import VersionedFolder


@contextmanager
def stopped_before_writing(table: str):
    """Inject a failure before any write to ``table`` and assert that the block raises it."""
    original_next_write = VersionedFolder.next_write

    def fail_on_target_write(folder: VersionedFolder, label: str):
        if folder.path.endswith(f"/{table}"):
            raise InterruptedError("stopped by the test")
        return original_next_write(folder, label)

    with patch.object(VersionedFolder, "next_write", fail_on_target_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
