"""Streaming sinks that write to dataset tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwise.operators.joins import lookup
from tillwise.scratch import is_local
from tillwise.session import filled_in
from tillwise.sources.dataset import Dataset
from tillwise.sources.literals import create_literal_df
from tillwise.sources.stored_table import StoredTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 5


@dataclass(frozen=True)
class RunningJob:
    """A handle to the streaming queries that maintain one stored table."""

    table: StoredTable
    schema: StructType
    queries: tuple[StreamingQuery, ...]

    def with_query(self, query: StreamingQuery) -> RunningJob:
        """Return a copy of this job that also awaits and stops `query`."""
        return replace(self, queries=(*self.queries, query))

    def result(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        if self.table.exists():
            return self.table.read(self.schema)
        return create_literal_df(self.table.spark, [], self.schema)

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop the rest."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries. Restarting the job on the same dataset resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def upsert_stream(
    aggregated_df: DataFrame,
    output: Dataset,
    name: str,
    key: Sequence[str],
    interval: str | None = None,
) -> RunningJob:
    """Upsert a streaming aggregate into a stored table, writing only the changed rows.

    With a trigger `interval` such as '1 minute', the job runs until stopped; otherwise it processes
    the available data and terminates. Each micro-batch holds full totals rather than deltas, so
    the write is idempotent if Spark replays it after a failure.
    """
    table = output.table(name)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, key)

    writer = (
        _build_stream_writer(aggregated_df, output, name, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with _use_state_store_defaults(aggregated_df.sparkSession):
        return RunningJob(table, aggregated_df.schema, (writer.start(),))


def accumulate_stream(
    df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fns: Mapping[str, Callable[[Column, Column], Column]],
    output: Dataset,
    name: str,
    interval: str | None = None,
) -> RunningJob:
    """Merge each micro-batch's aggregates into a stored table, keyed on columns not in `merge_fns`.

    Unlike a streaming aggregation, `aggregate_fn` builds a batch plan, so it can pre-aggregate a
    skewed key before a join. Each function in `merge_fns` combines a new value with the stored
    one, which may be null. Each stored row records the last batch ID merged into it, so a replayed
    batch is not double-counted.
    """
    # Infer the schema on an empty batch: `aggregate_fn` may call count(), which fails on a stream.
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    table = output.table(name)
    schema = aggregate_fn(df.sparkSession.range(0).select(*null_columns)).schema
    key = [column for column in schema.names if column not in merge_fns]
    stored_schema = StructType(list(schema)).add("batch_id", "long")
    stored_aliases = {column: f"earlier_{column}" for column in merge_fns}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        empty_df = create_literal_df(table.spark, [], stored_schema)
        stored_df = table.read(stored_schema) if table.exists() else empty_df
        joined_df = lookup(
            aggregate_fn(batch_df),
            stored_df.withColumnsRenamed(stored_aliases),
            key,
            "left",
        )
        pending_df = joined_df.filter(~F.col("batch_id").eqNullSafe(batch_id))
        merged_columns = {
            column: fn(F.col(column), F.col(stored_aliases[column]))
            for column, fn in merge_fns.items()
        }
        updated_df = pending_df.withColumns(
            {**merged_columns, "batch_id": F.lit(batch_id).cast("long")}
        )
        table.upsert(updated_df.select(*stored_schema.names), key)

    return RunningJob(
        table, schema, (for_each_batch(df, merge_batch, output, name, interval),)
    )


def for_each_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output: Dataset,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_fn` with each micro-batch and its ID.

    `batch_fn` must be idempotent, because Spark may replay the last batch.
    """
    return (
        _build_stream_writer(df, output, name, interval).foreachBatch(batch_fn).start()
    )


def append_stream(
    df: DataFrame, output: Dataset, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a plain Parquet table; the file sink commits each batch exactly once."""
    return _build_stream_writer(df, output, name, interval).start(
        output.plain_path(name), format="parquet"
    )


def _build_stream_writer(
    df: DataFrame, output: Dataset, name: str, interval: str | None
) -> DataStreamWriter:
    # Store the checkpoint next to the table so that both are retained, moved or deleted together.
    writer = df.writeStream.option(
        "checkpointLocation", f"{output.folder}/_progress/{name}"
    )
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def _use_state_store_defaults(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply state store defaults to unset keys; a query copies them when it starts."""
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has a state store, and streaming cannot coalesce the default 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return filled_in(spark, settings)
