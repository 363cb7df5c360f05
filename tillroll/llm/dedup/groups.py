"""Group near-duplicate rows without materialising the full list of pairs.

Exact duplicates are first collapsed into one *node*. An operator then partitions its nodes into
bounded-size blocks and selects *tiles*, the block pairs that may contain a link. Each task compares
one tile at a time and emits one row per node: its link count and component root within that tile.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    struct,
    zeroifnull,
)

from tillroll.common.scratch import materialise
from tillroll.llm.common.bloom import bloom_join
from tillroll.operators.components import connected_components

# Takes a tile's rows and two arrays of row indices, and returns a boolean matrix of linked pairs.
FindLinks = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the last row by ``order_by`` per non-null key. Unique rows shuffle only their keys."""
    keys = df.select(key).filter(col(key).isNotNull())
    duplicate_keys = keys.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return df
    duplicate_keys = materialise(duplicate_keys, "repeated-ids")
    duplicates_by_key = bloom_join(df, duplicate_keys, key, "inner").groupBy(key)
    deduplicated_df = duplicates_by_key.agg(
        max_by(struct("*"), order_by).alias("row")
    ).select("row.*")
    return bloom_join(df, duplicate_keys, key, "anti").union(
        materialise(deduplicated_df, "last-versions")
    )


def group_exact_duplicates(members: DataFrame, *shared_columns: str) -> DataFrame:
    """Return the minimum id (``node``) and ``copies`` per non-null ``digest`` and shared columns."""
    groups = members.filter("digest IS NOT NULL").groupBy("digest", *shared_columns)
    return materialise(
        groups.agg(F.min("id").alias("node"), count("*").alias("copies")), "classes"
    )


def compare_tiles(
    nodes: DataFrame, tiles: DataFrame, find_links: FindLinks
) -> DataFrame:
    """Return each linked ``node`` per tile, with its linked row count (``links``) and ``root``.

    ``nodes`` must contain ``node``, ``copies``, ``block`` and any columns ``find_links`` reads.
    ``tiles`` must list each block pair in both directions, as ``block`` and ``partner``.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        batch = tile.sort_by("node").combine_chunks().to_batches()[0]
        ids, copies, blocks = (
            batch[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (
            np.flatnonzero(blocks == block_id)
            for block_id in (blocks.min(), blocks.max())
        )
        adjacency = find_links(batch, left, right)
        src, dst = np.nonzero(
            np.triu(adjacency, 1) if len(left) == len(ids) else adjacency
        )
        src, dst = left[src], right[dst]
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = ids[_label_components(len(ids), src, dst)]
        return pa.table({"node": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    nodes_by_tile = (
        nodes.join(tiles, "block")
        .withColumns(tile_keys)
        .drop("partner")
        .groupBy(*tile_keys)
    )
    return materialise(
        nodes_by_tile.applyInArrow(compare_tile, "node long, links long, root long"),
        "tile-links",
    )


def duplicate_groups(
    members: DataFrame, exact_groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to ``members``. Rows without a digest are singletons."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        link_counts, links.selectExpr("node AS a", "root AS b")
    )
    nodes_with_components = exact_groups.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    groups = nodes_with_components.select(
        "digest",
        coalesce("component", "node").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    singleton_defaults = {
        "component_id": coalesce("component_id", "id"),
        "n_links": zeroifnull("n_links"),
    }
    joined_df = members.join(materialise(groups, "duplicate-groups"), "digest", "left")
    return joined_df.withColumns(singleton_defaults).drop("digest")


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
