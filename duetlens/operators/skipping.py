"""Filter a large table by a small set of keys without scanning or shuffling the remaining rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join

_NUM_KEY_RANGES = 32
# Size of the :func:`prefilter` Bloom filter in 64-bit words, independent of the number of keys.
_FILTER_WORDS = 1 << 20


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs in ``keys_df``.

    A join alone would require a full scan, so the keys are also summarized into a fixed number of min/max ranges
    that let the scan prune partitions, files and row groups. Fewer keys produce narrower ranges.
    """
    distinct_keys = keys_df.select(key).filter(F.col(key).isNotNull()).distinct()
    key_ranges = (
        distinct_keys.groupBy(F.pmod(F.xxhash64(key), F.lit(_NUM_KEY_RANGES)))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    range_predicate = reduce(
        operator.or_,
        (F.col(key).between(low, high) for _, low, high in key_ranges),
        F.lit(False),
    )
    return null_safe_join(df.filter(range_predicate), distinct_keys, [key], "left_semi")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefilter(df: DataFrame, keys_df: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return the rows that match ``keys_df`` on its columns, plus false positives, without shuffling ``df``.

    Apply this before an exact join to avoid shuffling unmatched rows. It broadcasts a fixed-size Bloom filter,
    so a very large key set only raises the false positive rate. With ``how`` set to ``left_anti``, it returns
    the exact complement.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_FILTER_WORDS))
    mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(F.shiftright(key_hash, 6)))
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
