"""Bitmap pre-filtering to avoid shuffling wide rows when only a few of them match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName
from tillwise.scratch import materialize

# Maximum number of 64-bit words in the bitmap, which caps the broadcast at 16 MB of rows.
BITMAP_WORDS = 1 << 20


class BitmapFilter:
    """A single-hash Bloom filter over keys, with false positives but no false negatives.

    The false positive rate grows with the number of keys, so an exact check must follow. Null is
    treated as a regular key. The key must have the same type when building and applying the filter.
    """

    def __init__(
        self, keys: DataFrame, key: str, num_words: int = BITMAP_WORDS
    ) -> None:
        self._words = num_words
        word_index, bit_mask = self._place(key)
        bitmap = keys.groupBy(word_index.alias("_sieve_word")).agg(
            F.bit_or(bit_mask).alias("_sieve_bits")
        )
        self._bitmap = materialize(bitmap, "sieve")

    def passing(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows that `passing` excludes, whose key is definitely not in the filter."""
        return self._sift(df, key, "left_anti")

    def marking(self, df: DataFrame, key: ColumnOrName, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` indicating whether each row passes the filter."""
        flagged = self._sift(df, key, "left").withColumn(
            flag_col, F.isnotnull("_sieve_bits")
        )
        return flagged.drop(*self._bitmap.columns)

    def _sift(self, df: DataFrame, key: ColumnOrName, how: str) -> DataFrame:
        word_index, bit_mask = self._place(key)
        is_set = self._bitmap["_sieve_bits"].bitwiseAND(bit_mask) != 0
        word_matches = self._bitmap["_sieve_word"] == word_index
        return df.join(F.broadcast(self._bitmap), word_matches & is_set, how)

    def _place(self, key: ColumnOrName) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        return F.pmod(key_hash, F.lit(self._words)), bit_mask
