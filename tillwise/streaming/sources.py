"""Streaming file sources for tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.sources import files
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import SCHEMAS

# Capping the micro-batch size limits the input to any single task, regardless of key skew.
FILES_PER_BATCH = 1000


def stream_table(
    dataset: Dataset, table_name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files from the dataset's `<table_name>.parquet` directory.

    The directory must exist but may be empty. Stored tables are rejected because the stream
    would read their rewritten files as new rows.
    """
    spark = dataset.spark
    path = dataset.plain_path(table_name)
    if dataset.table(table_name).exists():
        raise ValueError(
            f"{table_name} is a stored table and cannot be streamed; land files in {path}"
        )
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is nothing to stream at {path}")
    if spark.read.schema(SCHEMAS[table_name]).parquet(path).inputFiles():
        dataset.read_checked(table_name)
    # Spark can stream a single file only through a glob path. This glob matches the exact name.
    glob_path = dataset.plain_path(f"{{{table_name}}}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_path)
