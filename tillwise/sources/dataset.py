"""Datasets: directories of tables that are read and written by name."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.scratch import generate_scratch_path
from tillwise.sources import files
from tillwise.sources.schemas import SCHEMAS, SchemaError, find_schema_mismatches
from tillwise.sources.stored_table import StoredTable

# Concurrent writes use the cores left idle while the last tasks of each write finish.
CONCURRENT_WRITES = 4


class Dataset:
    """The tables in `folder`: stored tables (`NAME/`) and plain Parquet tables (`NAME.parquet`)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def for_output(cls, spark: SparkSession, folder: str | None = None) -> Dataset:
        """Return the dataset in `folder`, or a new one in the cluster's shared directory."""
        return cls(spark, folder or generate_scratch_path(spark, "output"))

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named stored table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def plain_path(self, name: str) -> str:
        """Return the path used when the table is a plain Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"

    def table_names(self) -> list[str]:
        """Return the sorted names of all readable tables."""
        entries = files.list_dir(self.spark, self.folder)
        plain_names = {
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        }
        stored_names = {
            entry
            for entry in entries
            if "." not in entry and self.table(entry).exists()
        }
        return sorted(plain_names | stored_names)

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def read(self, name: str) -> DataFrame:
        """Read a table, applying its declared schema if it has one.

        A stored table takes precedence over a plain Parquet table of the same name. A missing
        declared column raises `SchemaError` instead of being read as nulls.
        """
        return self.read_checked(name)[0] if name in SCHEMAS else self._read(name, None)

    def read_checked(self, *names: str) -> list[DataFrame]:
        """Read the named tables after validating their files against the declared schemas."""
        mismatches = [
            mismatch
            for name in names
            for mismatch in find_schema_mismatches(name, self._read(name, None).schema)
        ]
        if mismatches:
            raise SchemaError("; ".join(mismatches))
        return [self._read(name, SCHEMAS[name]) for name in names]

    def working_copy(self, source: Dataset, name: str) -> StoredTable:
        """Return the named stored table, first copying it from `source` if it does not exist."""
        table = self.table(name)
        if not table.exists():
            table.replace(source.read(name))
        return table

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the given tables, committing each independently, and read them back."""

        def write_table(name: str) -> DataFrame:
            return self.table(name).replace(tables[name])

        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            # Each write gets its own copy of the caller's job group, tags and scheduler pool.
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), name
                )
                for name in tables
            }
        return {name: future.result() for name, future in futures.items()}

    def _read(self, name: str, schema: StructType | None) -> DataFrame:
        table = self.table(name)
        if table.exists():
            return table.read(schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.plain_path(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the dataset in `data_dir`."""
    return Dataset(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the dataset in `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
