"""Blocked Bloom filters over a column of 64-bit hashes, built with Spark and probed in tasks.

All bits for a hash lie in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). Filters only decide which rows can skip a shuffle, so
their size never affects results. They are capped at ``MAX_BYTES`` to bound the data collected
to the driver. If there are too many hashes to fit, no filter is built and every row passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from tillroll.llm.common.arrays import mix64
from tillroll.llm.common.slices import apply_sliced_udf, sliced

MAX_BYTES = 64 << 20

_SATURATED_BITS_PER_HASH = 2
_MAX_PROBES = 5
_STRIPE_WORDS = 4096
_STRIPE_SCHEMA = "stripe long, once binary, twice binary"


@dataclass(frozen=True)
class _FilterLayout:
    n_words: int
    n_probes: int

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each hash."""
        hashes = hashes.view(np.uint64)
        probe_bits = mix64(hashes)
        masks = np.zeros_like(hashes)
        for probe in range(self.n_probes):
            masks |= np.uint64(1) << ((probe_bits >> (6 * probe)) & 63)
        return (hashes % self.n_words).astype(np.int64), masks


@dataclass(frozen=True)
class BloomFilter:
    """A set of hashes that allows false positives. Matches everything if ``words`` is None."""

    layout: _FilterLayout | None = None
    words: np.ndarray | None = None

    def may_hold(self, hashes: Column) -> Column:
        """Test a column of hashes for membership. False means the hash is definitely absent."""
        if self.words is None:
            return lit(True)
        return apply_sliced_udf(
            lambda hash_slice: pa.array(self.test(hash_slice.to_numpy())),
            "boolean",
            hashes,
        )

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``may_hold``, but for a NumPy array of hashes computed within a task."""
        if self.words is None:
            return np.ones(len(hashes), bool)
        word_indices, masks = self.layout.locate(hashes)
        return self.words[word_indices] & masks == masks


def build_bloom_filter(
    df: DataFrame,
    hashes: Column,
    expected_count: int,
    seen: Literal["once", "twice"] = "once",
    max_bytes: int = MAX_BYTES,
    bits_per_hash: int = 16,
) -> BloomFilter:
    """Build a filter of hashes seen at least once or twice, sized for ``expected_count`` rows.

    Each task builds both filters for its partition. They are split into stripes and merged in
    parallel: a bit counts as seen twice if one task saw it twice, or two tasks saw it once.
    """
    n_words = max(1, min(expected_count * bits_per_hash // 64, max_bytes // 8))
    actual_bits_per_hash = 64 * n_words / max(expected_count, 1)
    if actual_bits_per_hash <= _SATURATED_BITS_PER_HASH:
        return BloomFilter()
    layout = _FilterLayout(
        n_words, min(_MAX_PROBES, round(actual_bits_per_hash * math.log(2)))
    )

    hashes_df = df.select(hashes).coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    partial_filters = hashes_df.mapInArrow(
        lambda batches: _build_partial_filters(batches, layout), _STRIPE_SCHEMA
    )
    sorted_stripes = partial_filters.repartition("stripe").sortWithinPartitions(
        "stripe"
    )
    merged_stripes = (
        sorted_stripes.mapInArrow(_merge_stripes, _STRIPE_SCHEMA)
        .select("stripe", seen)
        .collect()
    )
    words = np.zeros(n_words, np.uint64)
    for start, bits in merged_stripes:
        words[start : start + _STRIPE_WORDS] = np.frombuffer(bits, np.uint64)
    return BloomFilter(layout, words)


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], layout: _FilterLayout
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, layout.n_words), np.uint64)
    for batch in batches:
        hashes, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
        word_indices, masks = layout.locate(hashes)
        is_duplicate = (counts > 1) | (once[word_indices] & masks == masks)
        np.bitwise_or.at(twice, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(once, word_indices, masks)
    for start in range(0, layout.n_words, _STRIPE_WORDS):
        stripe = slice(start, start + _STRIPE_WORDS)
        if once[stripe].any():
            yield _make_stripe_batch(start, once[stripe], twice[stripe])


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in sliced(batches) for row in batch.to_pylist())
    for start, parts in groupby(rows, itemgetter("stripe")):
        once = twice = np.uint64(0)
        for part in parts:
            part_once, part_twice = (
                np.frombuffer(part[key], np.uint64) for key in ("once", "twice")
            )
            once, twice = once | part_once, twice | part_twice | (once & part_once)
        yield _make_stripe_batch(start, once, twice)


def _make_stripe_batch(
    start: int, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(stripe=[start], once=[once.tobytes()], twice=[twice.tobytes()])
    )


def bloom_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide rows to a materialised table with few matches: ``inner``, ``left`` or ``anti``.

    Rows ruled out by a Bloom filter of the lookup keys skip the shuffle. The join key
    must have the same type on both sides.
    """
    key_filter = build_bloom_filter(lookup_df, xxhash64(key), lookup_df.count())
    joined_df = df.filter(key_filter.may_hold(xxhash64(key))).join(lookup_df, key, how)
    if how == "inner":
        return joined_df
    unmatched_df = df.filter(~key_filter.may_hold(xxhash64(key)))
    # Joining to an empty table only aligns the columns; the optimiser removes the join.
    return joined_df.union(unmatched_df.join(lookup_df.limit(0), key, how))
