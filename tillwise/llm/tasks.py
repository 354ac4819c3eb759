"""Helpers for running vectorised text processing in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import apply_default_settings

# The JVM and Python hold several copies of each batch and its results. Spark's default batch size
# is meant for narrow rows, so this limit applies unless the session sets its own.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Intermediate arrays use tens of bytes per byte of input text.
CHUNK_BYTES = 1024 * 1024
# Fixed per-row overhead, in equivalent bytes of text.
_ROW_BYTES = 128
MAX_CACHE_ENTRIES = 300_000

Batches = Iterator[pa.RecordBatch]


def compute_text_columns(
    func: Callable[[pa.Array], Sequence], schema: str, text: str = "text"
) -> dict[str, Column]:
    """Build a `withColumns` mapping that computes the `schema` columns from `text` in one UDF.

    `func` receives chunks of about `CHUNK_BYTES`, made up of complete texts of similar length, and
    returns one array per column. Nulls become empty strings and invalid UTF-8 becomes U+FFFD. Only
    the text column is sent from the JVM to Python.
    """
    apply_default_settings(SparkSession.active(), BATCH_SETTINGS)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_chunk(texts: pa.Array) -> pa.Array:
        outputs = zip(func(texts), fields, strict=True)
        columns = [pa.array(values, field.type) for values, field in outputs]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        chunks = _split_into_chunks(texts)
        results = pa.concat_arrays(
            [process_chunk(texts.take(indices)) for indices in chunks]
        )
        return results.take(np.argsort(np.concatenate(chunks)))

    result = process_batch(F.make_valid_utf8(F.coalesce(text, F.lit(""))))
    return {name: result[name] for name in result_type.names}


def map_text_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows with non-null `text`, in chunks of about `CHUNK_BYTES`."""

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch.take(indices)
            for batch in batches
            for indices in _split_into_chunks(batch["text"])
        )
        return func(chunks)

    apply_default_settings(rows.sparkSession, BATCH_SETTINGS)
    texts = rows.where(F.isnotnull("text")).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return texts.mapInArrow(process_partition, schema)


def _split_into_chunks(texts: pa.Array) -> list[np.ndarray]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    order = np.argsort(sizes, kind="stable")
    return np.split(
        order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // CHUNK_BYTES)) + 1
    )


class BoundedCache(dict):
    """A cache of function results keyed by argument. All entries are evicted when it is full."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.function(key)
        return value
