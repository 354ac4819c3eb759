"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its queue, including the document, divided by the source's target.
Sorting all queues by finish time interleaves them in the target proportions throughout, and the
stream is cut off before the first document that would exceed the budget. Only ids and sizes are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.columns import array_literal, zero_if_null
from tillwise.llm.packing import pack_rows, unpack_rows
from tillwise.operators.joins import lookup
from tillwise.operators.numbering import with_global_row_number
from tillwise.operators.skew import get_shuffle_partitions
from tillwise.scratch import checkpoint, materialize
from tillwise.sources.literals import create_literal_df


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` is either a mapping from source name to weight (omitted sources get 0), or a sequence
    that is cycled over the sources sorted by name, nulls last. The budget is `share` times the
    corpus size, and each document is sampled at most `max_epochs` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a share of 0 or more, and an epoch"
            )

    def turn(self, epoch: Column) -> Column:
        """Return a document's sort key within its source's queue for the given epoch."""
        shuffle_key = F.xxhash64(F.lit(self.seed), epoch, "doc_id", "size")
        return F.struct(
            epoch.alias("epoch"), shuffle_key.alias("lot"), "doc_id", "size"
        )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan produced by `plan_mix`.

    `stream` lists the documents to read in `end_offset` order, with `doc_id`, `source`, `epoch`,
    `words` and `finish_time`. `quotas` has each `source` with its `source_size`, `weight`, `target`
    and `last_turn`, the sort key of its last document in the stream. `sizes` has the `doc_id`,
    `source` and `size` of each input row.
    """

    recipe: MixConfig
    sizes: DataFrame
    quotas: DataFrame
    stream: DataFrame

    def tally(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies` per row."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        copies_df = self._with_copies(self.sizes)
        return copies_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Repeat each row the plan was built from as many times as the stream samples it."""
        copies_df = self._with_copies(pack_rows(documents, "doc_id", "source", _size()))
        return unpack_rows(
            copies_df.select(
                F.explode(F.array_repeat("packed", "copies")).alias("packed")
            )
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        """Join the source quotas and add `copies`, the number of times each row is sampled.

        The stream contains a prefix of each queue, so comparing against `last_turn` is sufficient.
        """
        sampled_by_epoch = [
            (F.col("size") > 0) & (self.recipe.turn(F.lit(epoch)) <= F.col("last_turn"))
            for epoch in range(self.recipe.max_epochs)
        ]
        copies = zero_if_null(
            sum(is_sampled.cast("int") for is_sampled in sampled_by_epoch)
        )
        joined_df = lookup(df, self.quotas, "source", "left", match_nulls=True)
        return joined_df.withColumn("copies", copies)


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Build a mixing plan for `documents` (`doc_id`, `source`, `text`). Documents are never split.

    A document's size is its word count, split on ASCII whitespace. The budget is allocated by
    weight. A source too small for its allocation is used in full, and the remainder is
    redistributed to the other sources.

    - A text that is null or has no words has size 0 and is never sampled.
    - A null source is treated as a separate source, and a null id as a regular id.
    - Rows with the same id, source and size are sampled together. Finish time ties are broken by
      source, so the result is deterministic regardless of partitioning.
    - The stream ends at the first text that exceeds the remaining budget.
    - Other columns are ignored. Empty input produces an empty mix.
    """
    sizes_df = materialize(
        documents.select("doc_id", "source", _size()), "document-sizes"
    )
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        _with_weights(sources_df, config.weights), "source-weights"
    )
    budget = config.share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    targets_df = _with_targets(sources_df, budget, config.max_epochs)

    finish_times_df = _with_finish_times(
        sizes_df, targets_df.filter("target > 0"), config
    )
    merged_df = with_running_total(
        finish_times_df, ["finish_time", "source", "turn"], "words", "end_offset"
    )
    stream_df = merged_df.filter(F.col("end_offset") <= math.floor(budget))
    cutoffs_df = stream_df.groupBy("source").agg(F.max("turn").alias("last_turn"))
    quotas_df = materialize(
        lookup(targets_df, cutoffs_df, "source", "left", match_nulls=True), "quotas"
    )
    columns = [
        "turn.doc_id",
        "source",
        "turn.epoch",
        "words",
        "finish_time",
        "end_offset",
    ]
    return MixPlan(config, sizes_df, quotas_df, stream_df.select(*columns))


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a global running total of `value_col`, ordered by `order_by`, which must have no ties.

    Rows are range-partitioned and sorted, and only the partition totals are collected. The
    partitions are checkpointed because their boundaries could change on recomputation.
    """
    num_partitions = get_shuffle_partitions(df)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    sorted_df = checkpoint(sorted_df.withColumn(output_col, F.spark_partition_id()))
    partition_totals = dict(
        sorted_df.groupBy(output_col).agg(F.sum(value_col)).collect()
    )
    offsets = np.cumsum(
        [0, *(partition_totals.get(index, 0) for index in range(num_partitions))]
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            local_totals = running_total + np.cumsum(batch[value_col].to_numpy())
            running_total = local_totals[-1]
            global_totals = pa.array(
                local_totals + offsets[batch[output_col].to_numpy()]
            )
            yield batch.drop_columns([output_col]).append_column(
                output_col, global_totals
            )

    return sorted_df.mapInArrow(
        accumulate, StructType(list(df.schema)).add(output_col, "long")
    )


def _size() -> Column:
    return (
        zero_if_null(F.regexp_count("text", F.lit(r"\S+"))).cast("bigint").alias("size")
    )


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        schema = StructType.fromDDL("source string, weight double")
        weights_df = create_literal_df(sources_df.sparkSession, rows, schema)
        return lookup(
            sources_df, weights_df, "source", "left", match_nulls=True
        ).fillna({"weight": 0.0})
    numbered_df = with_global_row_number(
        sources_df, [F.asc_nulls_last("source")], "place"
    )
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(array_literal([float(value) for value in weights], "double"), index)
    return numbered_df.select(*sources_df.columns, weight.alias("weight"))


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    The words per unit of weight increase until the unsaturated sources cover the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_saturated = 0.0, -1
    while True:
        is_saturated = capacity <= weight * words_per_weight
        num_saturated, allocated, remaining_weight = sources_df.agg(
            F.count_if(is_saturated),
            F.sum(F.when(is_saturated, capacity)),
            F.sum(F.when(~is_saturated, weight)),
        ).first()
        if num_saturated <= prev_saturated or not remaining_weight:
            return sources_df.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - (allocated or 0)) / remaining_weight
        )
        prev_saturated = num_saturated


def _with_finish_times(
    sizes_df: DataFrame, targets_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the virtual finish time of each document in each epoch.

    All queues are concatenated into one running total, so a large source spans many tasks.
    """
    grouped = sizes_df.filter("size > 0").groupBy("source", "doc_id", "size")
    epochs = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    entries_df = (
        grouped.agg(F.sum("size").alias("words"))
        .withColumn("epoch", epochs)
        .select("source", config.turn(F.col("epoch")).alias("turn"), "words")
    )
    cumulative_df = with_running_total(
        entries_df, ["source", "turn"], "words", "served"
    )
    offsets_df = cumulative_df.groupBy("source").agg(
        F.min(F.col("served") - F.col("words")).alias("start")
    )
    queues_df = materialize(
        lookup(offsets_df, targets_df, "source", match_nulls=True), "queues"
    )
    finish_time = (F.col("served") - F.col("start")) / F.col("target")
    joined_df = lookup(cumulative_df, queues_df, "source", match_nulls=True)
    return joined_df.select("source", "turn", "words", finish_time.alias("finish_time"))
