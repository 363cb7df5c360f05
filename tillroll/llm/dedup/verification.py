"""Verify Jaccard join candidates without enumerating individual pairs.

A node's *anchor* is the minimum node in the posting lists it probes, so near-duplicates usually
share one. Candidates are generated between anchors, so a posting list of a million near-duplicates
is as cheap as a list of two. Each anchor's nodes are then hashed into blocks of bounded size for
comparison.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.common.scratch import materialise
from tillroll.llm.dedup.groups import compare_tiles
from tillroll.llm.dedup.shingles import JaccardSimilarity
from tillroll.operators.components import connected_components

# Target number of shingles per block. Each text counts as at least _MIN_WEIGHT shingles.
BLOCK_SHINGLES = 1 << 19
_MIN_WEIGHT = 512
# Anchors too small to fill this many blocks are split into smaller blocks to keep parallelism high.
# Anchors that fill more are treated as skewed.
_FINE_BLOCKS = 16


def verify_candidates(
    nodes: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Verify all candidates and return their links in the format of ``compare_tiles``.

    Skewed anchors get a linear-cost first pass, and the nodes it merges are not compared with each
    other again. If ``count_links`` is set, that pass only merges nodes that form a clique.
    """
    load = (greatest("n_shingles", lit(_MIN_WEIGHT)) / block_shingles).alias("load")
    anchors = probes.groupBy("node").agg(
        _make_anchor(F.min("first_node"), is_joined=False)
    )
    blocks = _blocks(anchors.join(nodes.select("node", load), "node"))
    skewed_blocks = blocks.filter(col("parts") > _FINE_BLOCKS)
    if skewed_blocks.isEmpty():
        return _compare_block_pairs(
            nodes, blocks, _candidate_block_pairs(postings, probes, blocks), similarity
        )

    if count_links:
        merged = materialise(
            _find_clique_links(nodes, skewed_blocks, postings, similarity), "joined"
        )
    else:
        merged = materialise(
            _find_large_components(nodes, skewed_blocks, similarity), "joined"
        )
    anchor = when(isnull("root"), col("anchor")).otherwise(
        _make_anchor(col("root"), True)
    )
    anchors = blocks.join(merged, "node", "left").select(
        "node", "load", anchor.alias("anchor")
    )
    blocks = _blocks(anchors)
    return merged.union(
        _compare_block_pairs(
            nodes, blocks, _candidate_block_pairs(postings, probes, blocks), similarity
        )
    )


def _compare_block_pairs(
    nodes: DataFrame,
    blocks: DataFrame,
    block_pairs: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    return compare_tiles(
        nodes.select("node", "copies", "text").join(
            blocks.select("node", "block"), "node"
        ),
        materialise(block_pairs, "tiles"),
        lambda rows, left, right: similarity.links(rows["text"], left, right),
    )


def _find_clique_links(
    nodes: DataFrame,
    skewed_blocks: DataFrame,
    postings: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Count links among nodes within half the distance threshold of their skewed anchor's centre.

    Jaccard distance satisfies the triangle inequality, so these nodes form a clique. The centre,
    returned as ``root``, is the node whose segments have the highest total frequency.
    """
    centrality = (
        postings.filter("whole").groupBy("node").agg(F.sum("wholes").alias("reach"))
    )
    centre = F.max(struct("reach", "node"))["node"].alias("root")
    centres = materialise(
        skewed_blocks.join(centrality, "node").groupBy("anchor").agg(centre), "centres"
    )
    hub = _block_id(lit(-1))
    blocks = skewed_blocks.join(centres, "anchor").withColumn(
        "block", when(col("node") == col("root"), hub).otherwise(col("block"))
    )
    clique_similarity = replace(similarity, threshold=(1 + similarity.threshold) / 2)
    near_centre = blocks.join(
        _compare_block_pairs(
            nodes, blocks, _pair_blocks_with_hub(blocks, hub), clique_similarity
        ),
        "node",
        "semi",
    )
    members = materialise(
        near_centre.join(nodes.select("node", "copies"), "node"), "cliques"
    )
    clique_sizes = materialise(
        members.groupBy("root").agg(F.sum("copies").alias("total")), "clique-sizes"
    )
    return members.join(clique_sizes, "root").selectExpr(
        "node", "total - copies AS links", "root"
    )


def _find_large_components(
    nodes: DataFrame, skewed_blocks: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find components at least one block in size, using links to each skewed anchor's first block."""
    links = _compare_block_pairs(
        nodes,
        skewed_blocks,
        _pair_blocks_with_hub(skewed_blocks, _block_id(lit(0))),
        similarity,
    )
    components = connected_components(
        skewed_blocks, links.selectExpr("node AS a", "root AS b")
    )
    large_components = skewed_blocks.join(components, "node").filter("size * load >= 1")
    return large_components.selectExpr("node", "0L AS links", "component AS root")


def _pair_blocks_with_hub(blocks: DataFrame, hub: Column) -> DataFrame:
    """Pair each block with its hub block, in both directions."""
    pairs = blocks.select("block", hub.alias("partner"))
    return pairs.union(pairs.select("partner", "block")).distinct()


def _make_anchor(node: Column, is_joined: bool) -> Column:
    """Build an anchor struct. ``is_joined`` means all its nodes are known to share a component."""
    return struct(node.alias("node"), lit(is_joined).alias("is_joined")).alias("anchor")


def _block_id(salt: Column) -> Column:
    return xxhash64("anchor", salt.cast("long")).alias("block")


def _blocks(anchors: DataFrame) -> DataFrame:
    """Assign each node to a ``block``, and add its anchor's block count as ``parts``."""
    total_load = F.sum("load")
    n_blocks = greatest(
        ceil(total_load), least(ceil(8 * total_load), lit(_FINE_BLOCKS))
    )
    block_counts = materialise(
        anchors.groupBy("anchor").agg(n_blocks.alias("parts")), "anchors"
    )
    block = _block_id(pmod(xxhash64("node"), col("parts")))
    return materialise(
        anchors.join(block_counts, "anchor").select("*", block), "blocks"
    )


def _candidate_block_pairs(
    postings: DataFrame, probes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return block pairs whose anchors match in both directions, as they do for every true link."""
    join_keys = ["signature", "whole"]
    anchor_probes, anchor_postings = (
        materialise(
            df.join(blocks, "node").select(*join_keys, "anchor").distinct(),
            "anchor-lists",
        )
        for df in (probes, postings)
    )
    matches = anchor_probes.join(
        anchor_postings.withColumnRenamed("anchor", "other"), join_keys
    )
    matches = matches.select("anchor", "other").distinct()
    mutual_matches = matches.intersect(matches.select("other", "anchor"))
    unverified_pairs = mutual_matches.filter("anchor != other OR NOT anchor.is_joined")
    anchor_blocks = blocks.select("anchor", "block").distinct()
    pairs = unverified_pairs.join(anchor_blocks, "anchor").join(
        anchor_blocks.toDF("other", "partner"), "other"
    )
    return pairs.select("block", "partner").distinct()
