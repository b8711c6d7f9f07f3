"""Fault injection to simulate an application crash partway through a job."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest

from crashcast.sources.stored_table import StoredTable


@contextmanager
def stopped_at_write(table: str):
    """Inject a failure on the first write to the given table and assert that the block raises it."""
    original_write = StoredTable._write

    def failing_write(self, *args):
        if self.path.endswith(f"/{table}"):
            raise RuntimeError("stopped on purpose")
        original_write(self, *args)

    with mock.patch.object(StoredTable, "_write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
