"""A versioned Parquet table with atomic writes.

Each change is a single Spark write to a new version directory:

    daily_revenue/00000001-replace/
    daily_revenue/00000002-append/
    daily_revenue/00000003-upsert-order_date/

A write is committed once Spark creates its `_SUCCESS` marker. The current snapshot is the latest
committed `replace` plus all later committed writes, so an interrupted job leaves the previous
snapshot intact, and a write can safely read the table it overwrites. Nothing is renamed or
deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import mutations
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.ranking import last_per_group
from tillwise.scratch import materialize
from tillwise.sources import files

# Upserts since the last compaction are merged on read, so limit how many can accumulate.
COMPACT_AFTER_WRITES = 32

_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_KEY_SEPARATOR = "-"
_WRITE_DIR_PATTERN = re.compile(
    rf"([0-9]+)-({_REPLACE}|{_APPEND}|{_UPSERT}(?:{_KEY_SEPARATOR}\w+)+)"
)


def _parse_write_mode(folder: str) -> str:
    return _WRITE_DIR_PATTERN.fullmatch(folder.rpartition("/")[2])[2]


class StoredTable:
    """A versioned table stored in `folder`, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def current_folders(self) -> list[str]:
        """Return the committed write directories in the current snapshot, oldest first."""
        current_dirs = []
        for write_dir in reversed(self._writes().values()):
            if files.exists(self.spark, f"{write_dir}/_SUCCESS"):
                current_dirs.append(write_dir)
                if _parse_write_mode(write_dir) == _REPLACE:
                    break
        return current_dirs[::-1]

    def superseded_folders(self) -> list[str]:
        """Return directories older than the current snapshot, which a retention job may delete."""
        current_dirs = self.current_folders()
        all_dirs = list(self._writes().values())
        return all_dirs[: all_dirs.index(current_dirs[0])] if current_dirs else []

    def exists(self) -> bool:
        return bool(self.current_folders())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. `schema` defaults to the merged schema of its writes."""
        current_dirs = self.current_folders()
        if not current_dirs:
            raise FileNotFoundError(f"No finished table in {self.folder}")
        schema = (
            schema
            or self.spark.read.parquet(
                *current_dirs, mergeSchema=len(current_dirs) > 1
            ).schema
        )
        reader = self.spark.read.schema(schema)
        dfs: list[DataFrame] = []
        for action, write_dirs in groupby(current_dirs, _parse_write_mode):
            mode, *key = action.split(_KEY_SEPARATOR)
            if mode == _UPSERT:
                latest_df = _get_latest_per_key(
                    [reader.parquet(path) for path in write_dirs], key
                )
                dfs = [
                    (
                        mutations.upsert_by_key(union_by_name(*dfs), latest_df, key)
                        if dfs
                        else latest_df
                    )
                ]
            else:
                dfs.append(reader.parquet(*write_dirs))
        return union_by_name(*dfs)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Create or overwrite the table with `rows` and read back the written data."""
        return self.spark.read.schema(rows.schema).parquet(self._write(rows, _REPLACE))

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing data or checking for duplicates."""
        self._write(rows, _APPEND)

    def append_once(self, rows: DataFrame, batch_column: str) -> None:
        """Append rows idempotently, skipping non-null `batch_column` values already in the table.

        Batch IDs are stored in the rows themselves, so a failure cannot leave the data and the
        record of loaded batches out of sync.
        """
        if self.exists():
            stored_batches = self.read(
                StructType([rows.schema[batch_column]])
            ).distinct()
            rows = lookup(
                rows,
                materialize(stored_batches, "stored-batches"),
                batch_column,
                "left_anti",
            )
        self.append(rows)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert `rows`, which must be unique by `key`.

        Only `rows` are written, unless the write triggers a periodic compaction.
        """
        self._write(rows, _KEY_SEPARATOR.join([_UPSERT, *key]))
        if len(self.current_folders()) > COMPACT_AFTER_WRITES:
            self.compact()

    def compact(self) -> DataFrame:
        """Compact appends and upserts into a single write to reduce read cost."""
        return self.replace(self.read())

    def update(self, assignments: Mapping[str, Column]) -> DataFrame:
        """Update columns in all rows, evaluating each assignment against the original row."""
        return self.replace(mutations.update_columns(self.read(), assignments))

    def retype(
        self, column_types: Mapping[str, str], using: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Rewrite the table with new data types for the given columns."""
        return self.replace(mutations.retype_columns(self.read(), column_types, using))

    def delete_where(self, condition: Column) -> DataFrame:
        """Delete the rows for which `condition` is true."""
        return self.replace(mutations.delete_where(self.read(), condition))

    def _writes(self) -> dict[int, str]:
        matches = map(
            _WRITE_DIR_PATTERN.fullmatch, files.list_dir(self.spark, self.folder)
        )
        return dict(
            sorted(
                (int(match[1]), f"{self.folder}/{match[0]}")
                for match in matches
                if match
            )
        )

    def _write(self, rows: DataFrame, action: str) -> str:
        dir_name = f"{max(self._writes(), default=0) + 1:08d}-{action}"
        if not _WRITE_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(
                "A key is one or more columns named with letters, digits and '_'"
            )
        write_dir = f"{self.folder}/{dir_name}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(write_dir)
        return write_dir


def _get_latest_per_key(dfs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    indexed_dfs = (
        df.withColumn("_write", F.lit(index)) for index, df in enumerate(dfs)
    )
    return last_per_group(union_by_name(*indexed_dfs), key, ["_write"]).drop("_write")
