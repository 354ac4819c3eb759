"""Fault injection helpers for interrupting a job mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.stored_table import StoredTable

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def with_failing_task(df: DataFrame) -> DataFrame:
    """Add a failing task to the DataFrame so that a write starts but does not complete."""
    error = F.raise_error(F.lit(INJECTED_FAILURE_MESSAGE))
    failing_columns = [
        error.cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.unionByName(df.sparkSession.range(1).select(*failing_columns))


@contextmanager
def stop_at_write(table: str, number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure during, or just `after`, the n-th write to a stored table."""
    original_write = StoredTable._write
    write_counter = count(1)

    def write_with_failure(self: StoredTable, df: DataFrame, action: str) -> str:
        if not self.folder.endswith(f"/{table}") or next(write_counter) != number:
            return original_write(self, df, action)
        original_write(self, df if after else with_failing_task(df), action)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(StoredTable, "_write", write_with_failure)
        yield
