"""Prefilters that find the few wide rows needing a shuffle by shuffling only their key hashes.

The selected hashes are materialised before the join, so Spark broadcasts them if they are small.
Hash collisions can cause false positives, so downstream steps must compare the actual keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillroll.common.scratch import materialise

_HASH_COLUMN = "_key_hash"


def split_by_key_frequency(
    df: DataFrame, keys: Sequence[str], threshold: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` in two. All rows of keys with a count above ``threshold`` go to the second."""
    hash_counts = _hash_keys(df, keys).groupBy(_HASH_COLUMN).count()
    frequent_hashes = materialise(
        hash_counts.filter(col("count") > threshold).select(_HASH_COLUMN),
        "repeated-keys",
    )
    return _filter_by_key_hash(df, keys, frequent_hashes, "anti"), _filter_by_key_hash(
        df, keys, frequent_hashes, "semi"
    )


def prefilter_by_shared_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter each DataFrame to the rows whose key may also appear in the other."""
    shared_hashes = materialise(
        _hash_keys(left, keys).join(_hash_keys(right, keys), _HASH_COLUMN, "semi"),
        "shared-keys",
    )
    return _filter_by_key_hash(left, keys, shared_hashes, "semi"), _filter_by_key_hash(
        right, keys, shared_hashes, "semi"
    )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias(_HASH_COLUMN))


def _filter_by_key_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str
) -> DataFrame:
    return df.join(hashes, xxhash64(*keys) == col(_HASH_COLUMN), how)
