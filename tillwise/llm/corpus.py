"""Helpers for reading corpus tables, holding out evaluation data and sampling training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import drop_null_rows
from tillwise.scratch import materialize
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import SchemaError

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table in `data_dir`, checking that the required ones exist."""
    df = Dataset(spark, data_dir).read(name)
    missing = [column for column in REQUIRED_COLUMNS[name] if column not in df.columns]
    if missing:
        raise SchemaError(f"{name} lacks {', '.join(missing)}")
    return df


def is_held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout, which includes rows with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def sample_by_hash(
    df: DataFrame, key: str, limit: int, per: str | None = None
) -> DataFrame:
    """Sample up to `limit` rows by the hash of `key`, either overall or for each `per` group.

    The sample is independent of partitioning, and each task emits only its local top rows.
    """
    sort_cols = [F.xxhash64(key), *df.columns]
    if per is None:
        return df.orderBy(*sort_cols).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(*sort_cols))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def sample_wide_rows_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Apply `sample_by_hash` to wide rows, sampling keys first so tasks emit only matching rows."""
    sampled_keys = sample_by_hash(drop_null_rows(df, key).select(key), key, limit)
    return sample_by_hash(
        df.join(F.broadcast(sampled_keys), key, "left_semi"), key, limit
    )


def sample_labelled_documents(
    df: DataFrame, value_col: str, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` documents, returning `doc_id`, a 0/1 `label` and `value_col`.

    Label rows with a null id or label are ignored. Duplicate ids resolve to the maximum label
    and the maximum value.
    """
    labels_by_doc = drop_null_rows(labels, "doc_id", label_col).groupBy("doc_id")
    binary_labels = labels_by_doc.agg((F.max(label_col) > 0).cast("int").alias("label"))
    sampled_labels = materialize(
        sample_by_hash(binary_labels, "doc_id", limit), "label-sample"
    )
    labelled_docs = df.select("doc_id", value_col).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.max(value_col).alias(value_col)
    )
