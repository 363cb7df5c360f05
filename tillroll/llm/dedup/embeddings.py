"""Near-duplicate detection for embeddings, using exact tiled comparison along principal axes.

Dot products of unit vectors are accumulated over the leading axes first. The remaining axes can
contribute at most the product of the residual norms, so most pairs are pruned after a fraction
of the dimensions. Vectors are also sorted into blocks along the first axis, and blocks too far
apart on it are never compared. Remaining candidates get a double-precision cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tillroll.common.scratch import materialise
from tillroll.llm.common.slices import apply_sliced_udf, sliced
from tillroll.llm.dedup.groups import (
    compare_tiles,
    group_exact_duplicates,
    duplicate_groups,
    deduplicate_by_key,
)
from tillroll.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)

# Dimension limit for computing principal axes, which collects a square matrix to the driver.
MAX_ROTATED_DIMENSIONS = 2048

_CHUNK_ROWS = 128
# Relax pruning bounds by more than their rounding error so that no link is missed.
_TOLERANCE = 1e-6
_GROUP_KEYS = ["label", "dimensions"]


@dataclass(frozen=True)
class CosineComparison:
    """A cosine similarity threshold, with the leading half of the principal ``axes`` as columns.

    Vectors whose dimension differs from that of the axes are compared without rotation.
    """

    threshold: float
    axes: np.ndarray

    def leading(self, vectors: pa.ListArray) -> pa.Array:
        """Project each L2-normalised vector onto the first axis."""
        lengths = vectors.value_lengths().to_numpy()
        projections = np.zeros(len(vectors))
        for mask in (lengths == length for length in np.unique(lengths)):
            projections[mask] = self._along(
                _l2_normalise(_to_scaled_matrix(vectors.filter(mask))), 0, 1
            )[:, 0]
        return pa.array(projections)

    def links(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the ``left``/``right`` row pairs that meet the threshold."""
        vectors = _to_scaled_matrix(batch["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = _l2_normalise(vectors)
        stops = sorted({0, *(vectors.shape[1] // divisor for divisor in (8, 4, 2))})
        stages = []
        residual_sq_norms = np.ones(len(unit_vectors))
        for start, stop in pairwise(stops):
            coordinates = self._along(unit_vectors, start, stop)
            residual_sq_norms = residual_sq_norms - np.square(coordinates).sum(axis=1)
            stages.append((coordinates, np.sqrt(residual_sq_norms.clip(0))))

        adjacency = np.zeros((len(left), len(right)), bool)
        for start in range(0, len(left), _CHUNK_ROWS):
            left_idx, right_idx = self._survivors(
                stages, left[start : start + _CHUNK_ROWS], right
            )
            left_rows = left[start + left_idx]
            right_rows = right[right_idx]
            similarities = (
                vectors[left_rows]
                @ vectors[right_rows].T
                / np.outer(norms[left_rows], norms[right_rows])
            )
            adjacency[np.ix_(start + left_idx, right_idx)] = (
                similarities >= self.threshold
            )
        return adjacency

    def _survivors(self, stages: list, left: np.ndarray, right: np.ndarray) -> tuple:
        """Return indices into ``left`` and ``right`` of candidates that may meet the threshold."""
        left_idx = np.arange(len(left))
        right_idx = np.arange(len(right))
        partial_dots = 0.0
        for coordinates, residual_norms in stages:
            left_rows = left[left_idx]
            right_rows = right[right_idx]
            partial_dots = (
                partial_dots + coordinates[left_rows] @ coordinates[right_rows].T
            )
            upper_bounds = partial_dots + np.outer(
                residual_norms[left_rows], residual_norms[right_rows]
            )
            is_candidate = upper_bounds >= self.threshold - _TOLERANCE
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_idx = left_idx[left_mask]
            right_idx = right_idx[right_mask]
            partial_dots = partial_dots[left_mask][:, right_mask]
        return left_idx, right_idx

    def _along(self, unit_vectors: np.ndarray, start: int, stop: int) -> np.ndarray:
        can_rotate = unit_vectors.shape[1] == len(self.axes)
        return (
            unit_vectors @ self.axes[:, start:stop]
            if can_rotate
            else unit_vectors[:, start:stop]
        )


def link_embeddings(
    vectors: DataFrame, threshold: float, block_size: int = 2048
) -> DataFrame:
    """Group near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``threshold``. Each connected component is identified by its minimum id, and that row is
    kept. A row has no links if its label is null, or if its vector is null, zero, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate ids
    resolve to the maximum (label, embedding). Rows with a null id have no links or component,
    and are kept.

    The search is exact, so its cost can be quadratic in the number of distinct vectors per label.
    The work is distributed across tasks that each hold two blocks of ``block_size`` vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    df = vectors.select(col("vec_id").cast("long").alias("id"), "label", "embedding")
    df = deduplicate_by_key(df, "id", struct("label", "embedding"))
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    is_valid &= col("id").isNotNull() & col("label").isNotNull()
    digest = unhex(sha2(struct("label", "embedding").cast("string"), 256))
    members = materialise(
        df.select("id", when(is_valid, digest).alias("digest")), "vector-digests"
    )
    exact_groups = group_exact_duplicates(members)

    nodes = df.withColumnRenamed("id", "node").join(exact_groups.drop("digest"), "node")
    nodes = materialise(
        nodes.withColumn("dimensions", size("embedding")), "distinct-vectors"
    )
    comparison = CosineComparison(threshold, _compute_principal_axes(nodes))
    blocks = materialise(_blocks(nodes, comparison, block_size), "blocks")
    nodes_with_blocks = nodes.drop(*_GROUP_KEYS).join(
        blocks.select("node", "block"), "node"
    )
    links = compare_tiles(
        nodes_with_blocks,
        materialise(_candidate_block_pairs(blocks, threshold), "tiles"),
        comparison.links,
    )

    return duplicate_groups(members, exact_groups, links).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors as float64 rows, scaled by powers of 2 so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Compute the leading half of the principal axes for vectors of the most common dimension.

    The vectors are not centred, because centring, unlike rotation, would change their dot products.
    """
    most_common = (
        nodes.groupBy("dimensions").count().orderBy(desc("count"), "dimensions").take(1)
    )
    if (
        not most_common
        or (n_dims := most_common[0].dimensions) > MAX_ROTATED_DIMENSIONS
    ):
        return np.empty((0, 0))

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims, n_dims))
        for batch_slice in sliced(batches):
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch_slice["embedding"]))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    embeddings = nodes.filter(col("dimensions") == n_dims).select("embedding")
    coalesced_df = embeddings.coalesce(
        nodes.sparkSession.sparkContext.defaultParallelism
    )
    cells = coalesced_df.mapInArrow(
        compute_second_moments, "cell long, moment double"
    ).groupBy("cell")
    total_moments = cells.agg(F.sum("moment").alias("moment")).toArrow().sort_by("cell")
    eigenvectors = np.linalg.eigh(
        total_moments["moment"].to_numpy().reshape(n_dims, n_dims)
    ).eigenvectors
    return eigenvectors[:, ::-1][:, : max(1, n_dims // 2)].copy()


def _blocks(
    nodes: DataFrame, comparison: CosineComparison, block_size: int
) -> DataFrame:
    """Assign each node to a ``block`` in order of ``lead``, its projection onto the first axis."""
    projection = apply_sliced_udf(comparison.leading, "double", col("embedding")).alias(
        "lead"
    )
    projected_df = materialise(
        nodes.select("node", *_GROUP_KEYS, projection), "leading-coordinates"
    )
    ranked_df = with_running_aggregates(
        projected_df, _GROUP_KEYS, ["lead", "node"], rank=running_count()
    )
    block_number = call_function("div", col("rank") - 1, lit(block_size))
    numbered_df = ranked_df.withColumn("number", block_number)
    return numbered_df.withColumn(
        "block", F.min("node").over(Window.partitionBy(*_GROUP_KEYS, "number"))
    )


def _candidate_block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs that are close enough on the first axis to contain a link.

    Blocks are numbered along that axis, so a block's candidates end at the last block that starts
    within range. A running count of block starts finds it without a self-join on the label.
    """
    max_distance = math.sqrt(2 - 2 * threshold) + _TOLERANCE

    def make_endpoint(position: Column, is_start: int) -> Column:
        return struct(position.alias("lead"), lit(is_start).alias("begins"))

    interval = array(
        make_endpoint(F.min("lead"), 1), make_endpoint(F.max("lead") + max_distance, 0)
    )
    block_intervals = blocks.groupBy(*_GROUP_KEYS, "number", "block").agg(
        interval.alias("ends")
    )
    endpoints = materialise(
        block_intervals.select(*_GROUP_KEYS, "number", "block", inline("ends")),
        "block-marks",
    )
    order_by = ["lead", desc("begins"), "number"]
    start_counts = with_running_aggregates(
        endpoints, _GROUP_KEYS, order_by, begun=running_sum(col("begins"))
    )
    partner_number = explode(sequence("number", col("begun") - 1)).alias("number")
    candidates = start_counts.filter("begins = 0").select(
        *_GROUP_KEYS, "block", partner_number
    )
    partners = endpoints.filter("begins = 1").select(
        *_GROUP_KEYS, "number", col("block").alias("partner")
    )
    pairs = candidates.join(partners, [*_GROUP_KEYS, "number"]).select(
        "block", "partner"
    )
    return pairs.union(pairs.filter("block != partner").select("partner", "block"))
