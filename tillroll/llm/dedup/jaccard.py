"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Shingles are hash-partitioned into segments. A set's *quota* is the minimum number of differing
shingles that rules out a match. If a set allocates 0, 1 or 2 *units* to each segment, summing to
its quota, then by the pigeonhole principle every match is identical in a segment with a unit, or
differs by one shingle in a segment with two (Deng, Li, Wen and Feng, "An efficient partition based
method for exact set similarity joins", VLDB 2015).

1. Collapse texts with identical word sequences into a single node.
2. Count segment frequencies and prune nodes with enough unique segments to meet their quota, as
   they cannot have a match. This eliminates most of a corpus before any text is shuffled.
3. Build an inverted index of the remaining nodes' segments and their one-deletion variants.
4. Allocate each node's units to the shortest posting lists, which avoids boilerplate.
5. Verify the candidate pairs against their actual words, one tile (block pair) at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillroll.common.frames import repartition_small_scan
from tillroll.common.scratch import materialise
from tillroll.llm.common.arrays import concat_ranges, record
from tillroll.llm.common.bloom import BloomFilter, build_bloom_filter, bloom_join
from tillroll.llm.common.slices import (
    apply_sliced_udf,
    sliced,
    small_arrow_batches,
    sanitise_text,
    temp_column_name,
    with_struct_fields,
)
from tillroll.llm.dedup.groups import (
    group_exact_duplicates,
    duplicate_groups,
    deduplicate_by_key,
)
from tillroll.llm.dedup.segments import BAND_BITS, SizeBands, segment_sets
from tillroll.llm.dedup.shingles import JaccardSimilarity, word_digests
from tillroll.llm.dedup.verification import BLOCK_SHINGLES, verify_candidates


def link_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    ``component_id`` is the minimum id in the document's connected component. ``n_links`` counts
    directly linked documents, including exact duplicates. Texts that are null or have no words
    are singletons. Rows are deduplicated by id, keeping the maximum text. Rows with a null id
    have no links and no component.

    Counting links requires verifying every pair in a near-duplicate cluster, except among very
    similar texts. Disabling ``count_links`` omits ``n_links`` and verifies far fewer pairs.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitise_text().alias("text")
    )
    texts = deduplicate_by_key(texts, "id", col("text"))
    bands = SizeBands(similarity.threshold)
    with small_arrow_batches(docs.sparkSession):
        profiles = materialise(
            _build_profiles(texts, similarity, bands), "shingle-profiles"
        )
        exact_groups = group_exact_duplicates(
            profiles, "n_shingles", "lowest_band", "own_band"
        )
        candidates = materialise(
            _find_candidate_nodes(texts, exact_groups, similarity, bands), "unsettled"
        )
        nodes = bloom_join(
            texts.withColumnRenamed("id", "node"), candidates, "node", "inner"
        )
        nodes = materialise(nodes, "unsettled-texts")
        postings = materialise(_build_postings(nodes, similarity, bands), "postings")
        probes = materialise(_allocate_probes(postings), "probes")
        links = verify_candidates(
            nodes, postings, probes, similarity, block_shingles, count_links
        )
    groups = duplicate_groups(
        profiles.select("id", "digest", "n_shingles"), exact_groups, links
    )
    return (groups if count_links else groups.drop("n_links")).withColumnRenamed(
        "id", "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the unmodified row with the lowest ``doc_id`` in each ``link_documents`` component."""
    key_col = temp_column_name()
    unique_docs = deduplicate_by_key(
        docs.withColumn(key_col, col("doc_id").cast("long")), key_col, sanitise_text()
    )
    duplicates = link_documents(unique_docs, similarity, count_links=False).filter(
        "doc_id != component_id"
    )
    duplicate_ids = materialise(
        duplicates.select(col("doc_id").alias(key_col)), "near-duplicates"
    )
    return bloom_join(unique_docs, duplicate_ids, key_col, "anti").drop(key_col)


def _build_profiles(
    texts: DataFrame, similarity: JaccardSimilarity, bands: SizeBands
) -> DataFrame:
    def profile_batch(text_batch: pa.Array) -> pa.Array:
        sizes = np.diff(similarity.hashed_sets(text_batch)[1])
        return record(
            digest=pa.array(word_digests(text_batch), pa.binary()),
            n_shingles=sizes,
            lowest_band=bands.lowest(sizes),
            own_band=bands.own(sizes),
        )

    schema = "digest binary, n_shingles long, lowest_band long, own_band long"
    profiles = with_struct_fields(
        texts, apply_sliced_udf(profile_batch, schema, col("text"))
    ).drop("text")
    return profiles.withColumn("digest", when(col("id").isNotNull(), col("digest")))


def _find_candidate_nodes(
    texts: DataFrame,
    exact_groups: DataFrame,
    similarity: JaccardSimilarity,
    bands: SizeBands,
) -> DataFrame:
    """Return nodes that may have a match, with their candidate bands and quotas in ``open_bands``."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, offsets = similarity.hashed_sets(batch["text"])
            sizes = np.diff(offsets)
            lowest_bands = bands.lowest(sizes)
            band_counts = bands.own(sizes) - lowest_bands + 1
            rows = np.repeat(np.arange(len(sizes)), band_counts)
            band_ids = concat_ranges(lowest_bands, band_counts)
            segments = segment_sets(hashes, offsets[rows], sizes[rows], band_ids, bands)
            is_non_empty = np.bincount(segments.homes, minlength=len(segments.sets)) > 0
            set_indices = segments.sets[is_non_empty]
            # Truncating the hash to fit the band id can only cause false positives, which is safe.
            keys = (
                segments.signatures[is_non_empty].view(np.int64) << BAND_BITS
                | band_ids[set_indices]
            )
            yield pa.record_batch(
                {"key": keys, "id": batch["id"].take(rows[set_indices])}
            )

    signatures = texts.filter("id IS NOT NULL").mapInArrow(
        generate_signatures, "key long, id long"
    )
    segment_counts = signatures.groupBy("key").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    # A segment is unique to its first node if its frequency equals that node's number of copies.
    band = col("key").bitwiseAND((1 << BAND_BITS) - 1).alias("band")
    unique_counts = segment_counts.groupBy("node", "copies", band).agg(
        count("*").alias("unshared")
    )

    node_bands = exact_groups.withColumn(
        "band", explode(sequence("lowest_band", "own_band"))
    )
    node_bands = node_bands.withColumn(
        "quota", bands.quota(col("n_shingles"), col("band"))
    )
    candidates = node_bands.join(unique_counts, ["node", "copies", "band"], "left")
    candidates = candidates.filter(zeroifnull("unshared") < col("quota"))
    open_bands = collect_list(struct("band", "quota")).alias("open_bands")
    return candidates.groupBy("node", "copies", "n_shingles").agg(open_bands)


def _build_postings(
    nodes: DataFrame, similarity: JaccardSimilarity, bands: SizeBands
) -> DataFrame:
    """Return index entries that match another entry, with both posting list sizes per signature.

    An entry is either a ``whole`` segment or a one-deletion variant (one shingle removed). Two
    deletion variants do not count as a match.
    """
    spare_units = 2 * bands.segment_count(col("band")) - col("quota")
    node_bands = repartition_small_scan(nodes).select(
        "node", "text", inline("open_bands")
    )
    node_bands = node_bands.withColumn("spare_units", spare_units)
    entries = _build_index_entries(node_bands, similarity, bands, BloomFilter())
    posting_stats = entries.groupBy("signature").agg(
        count_if("whole").alias("wholes"),
        count_if(~col("whole")).alias("deletions"),
        F.min("node").alias("first_node"),
    )
    matched = materialise(
        posting_stats.filter("wholes > 0 AND wholes + deletions > 1"), "index-lists"
    )
    signature_filter = build_bloom_filter(matched, col("signature"), matched.count())
    return _build_index_entries(node_bands, similarity, bands, signature_filter).join(
        matched, "signature"
    )


def _build_index_entries(
    node_bands: DataFrame,
    similarity: JaccardSimilarity,
    bands: SizeBands,
    signature_filter: BloomFilter,
) -> DataFrame:
    """Generate index entries for each text and band, keeping those that pass the Bloom filter."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, offsets = similarity.hashed_sets(batch["text"])
            segments = segment_sets(
                hashes, offsets[:-1], np.diff(offsets), batch["band"].to_numpy(), bands
            )
            deletion_signatures = (
                segments.signatures[segments.homes] - segments.shingles
            )
            for is_whole, keys in (
                (True, segments.signatures),
                (False, deletion_signatures),
            ):
                hits = np.flatnonzero(signature_filter.test(keys))
                segment_indices = hits if is_whole else segments.homes[hits]
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(segments.sets[segment_indices])
                            for name in passthrough_cols
                        },
                        "segment": segments.numbers[segment_indices],
                        "signature": keys[hits].view(np.int64),
                        "whole": np.full(len(hits), is_whole),
                    }
                )

    passthrough_cols = ("node", "band", "spare_units")
    schema = "node long, band long, spare_units long, segment long, signature long, whole boolean"
    return node_bands.mapInArrow(generate_entries, schema)


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the non-empty posting lists each node probes, skipping its most expensive units.

    A segment's first unit probes for identical segments. Its second probes for deletion variants
    equal to the segment, and for segments equal to its own deletion variants. A unit's cost is
    the number of entries it matches.
    """

    def make_probe(unit: int, is_whole: bool, match_count: Column) -> Column:
        probe_fields = (lit(unit).alias("unit"), lit(is_whole).alias("whole"))
        return struct(*probe_fields, match_count.alias("found"))

    segment_probes = array(
        make_probe(1, True, col("wholes") - 1), make_probe(2, False, col("deletions"))
    )
    deletion_probes = array(make_probe(2, True, col("wholes")))
    probes = postings.repartition("node").select(
        *("node", "band", "spare_units", "segment", "signature", "first_node"),
        inline(when(col("whole"), segment_probes).otherwise(deletion_probes)),
    )
    segment_window = Window.partitionBy("node", "band", "segment")
    first_cost, second_cost = (
        F.sum(when(col("unit") == unit, col("found")).otherwise(0)).over(segment_window)
        for unit in (1, 2)
    )
    # The second unit requires the first, so average their costs when the second is cheaper.
    mean_cost = (first_cost + second_cost) / 2
    cost = when(col("unit") == 1, least(first_cost, mean_cost)).otherwise(
        greatest(second_cost, mean_cost)
    )
    cost_window = Window.partitionBy("node", "band").orderBy(
        desc("price"), "segment", desc("unit")
    )
    ranked = probes.withColumn("price", cost).withColumn(
        "rank", dense_rank().over(cost_window)
    )
    selected = ranked.filter("rank > spare_units AND found > 0")
    return selected.select("node", "signature", "whole", "first_node")
