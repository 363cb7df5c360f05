"""Tokenise texts using a cache of token ids for each distinct chunk.

If no token crosses a chunk boundary, a text's ids are the concatenation of its chunks' ids. Words
repeat often, so each distinct chunk is segmented once and its ids are joined back by position.
The join is task-local, because shuffling every word would move several times the corpus size.
Each task seeds its cache from the shared lookup table, if there is one, and adds missing chunks.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log2, octet_length

from tillroll.common.scratch import materialise
from tillroll.llm.common.arrays import to_python_list, to_binary_array, to_list_array
from tillroll.llm.common.slices import apply_sliced_udf, sliced, sanitise_text

TOKEN_IDS_TYPE = pa.list_(pa.int32())
MAX_TABLE_BYTES = 32 << 20
# Cap the number and length of shared chunks to limit the data sent to each task.
MAX_SHARED_CHUNKS = 500_000
MAX_SHARED_CHUNK_BYTES = 40

# Batch size for segmenting uncached chunks.
_CHUNKS_PER_BATCH = 256

Segment = Callable[[list[bytes]], pa.ListArray]


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> pa.ListArray:
    """Split texts, given as bytes and offsets, into lists of chunks at ``split_points``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


class ChunkCache:
    """A size-limited cache that maps chunks to token ids.

    A full cache accepts no new entries. Common chunks tend to appear early and are already cached
    by then; the rest are segmented once per slice that contains them.
    """

    def __init__(
        self, shared: pa.Table | None = None, max_bytes: int = MAX_TABLE_BYTES
    ):
        shared = pa.table({"chunk": [], "ids": []}) if shared is None else shared
        self._max_bytes = max_bytes
        self._chunks = shared["chunk"].combine_chunks().cast(pa.large_binary())
        self._ids = shared["ids"].combine_chunks().cast(TOKEN_IDS_TYPE)

    def encode(self, texts: pa.ListArray, segment: Segment) -> pa.ListArray:
        """Return the token ids of texts that were chunked by ``split_into_chunks``.

        The cache doesn't store ``segment``. Doing so would create a reference cycle with its
        owner and keep both in worker memory long after the task ends.
        """
        chunks = texts.values.dictionary_encode()
        ids = self._ids_of(chunks.dictionary, segment).take(chunks.indices)
        return to_list_array(ids.values, ids.offsets.take(texts.offsets).to_numpy())

    def _ids_of(self, distinct_chunks: pa.Array, segment: Segment) -> pa.ListArray:
        # Look up cached chunks in the slice so the hash table is built on the smaller side.
        slice_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[slice_indices[slice_indices >= 0]] = np.flatnonzero(
            slice_indices >= 0
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        if not len(misses):
            return self._ids.take(cache_indices)

        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, _segment_chunks(misses, segment)])
        if self._chunks.nbytes + misses.nbytes + ids.nbytes <= self._max_bytes:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return ids.take(cache_indices)


def shared_chunks(
    docs: DataFrame,
    split_texts: Callable[[pa.Array], pa.ListArray],
    segment: Segment,
    max_chunks: int = MAX_SHARED_CHUNKS,
) -> DataFrame:
    """Build the shared lookup table of ``ids`` for each ``chunk`` found in multiple batches.

    A chunk found in only one batch is segmented once anyway, by that batch's task. If more than
    ``max_chunks`` qualify, the least frequent are also left for the tasks to segment.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_chunks = [
                split_texts(batch_slice.column(0)).values.unique()
                for batch_slice in sliced([batch])
            ]
            chunks = pa.chunked_array(slice_chunks, pa.large_binary()).unique()
            yield pa.record_batch({"chunk": chunks.cast(pa.binary())})

    batch_chunks = docs.select(sanitise_text().alias("text")).mapInArrow(
        deduplicate_chunks, "chunk binary"
    )
    counts = (
        batch_chunks.filter(octet_length("chunk") <= MAX_SHARED_CHUNK_BYTES)
        .groupBy("chunk")
        .count()
    )
    # Log-scale buckets leave few enough ranks to select the top chunks without a global sort.
    rank_col = floor(4 * log2("count")).alias("rank")
    shared = materialise(
        counts.filter("count > 1").select("chunk", rank_col), "shared-chunks"
    )
    rank_sizes = dict(sorted(shared.groupBy("rank").count().collect(), reverse=True))
    top_ranks = [
        rank
        for rank, total in zip(rank_sizes, accumulate(rank_sizes.values()))
        if total <= max_chunks
    ]
    ids = apply_sliced_udf(
        lambda chunks: _segment_chunks(chunks, segment), "array<int>", col("chunk")
    )
    return shared.filter(col("rank").isin(top_ranks)).select("chunk", ids.alias("ids"))


def add_special_tokens(
    rows: pa.ListArray, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.ListArray:
    """Add ``prefix_ids`` and ``suffix_ids`` to each row returned by ``ChunkCache.encode``."""
    offsets = rows.offsets.to_numpy()
    special_ids = np.array(prefix_ids + suffix_ids, np.int32)
    positions = np.array(
        [offsets[:-1]] * len(prefix_ids) + [offsets[1:]] * len(suffix_ids), np.int64
    ).T
    ids = np.insert(
        rows.values.to_numpy(), positions.ravel(), np.tile(special_ids, len(rows))
    )
    return to_list_array(ids, offsets + len(special_ids) * np.arange(len(offsets)))


def _segment_chunks(chunks: pa.Array, segment: Segment) -> pa.ListArray:
    batches = (
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    )
    return pa.concat_arrays([segment(to_python_list(batch)) for batch in batches])
