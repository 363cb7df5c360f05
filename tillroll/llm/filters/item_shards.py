"""Match a corpus against a benchmark that is too large for one automaton.

1. Split the items into chunks, hash-partition them into shards, and index each window's shards.
2. Scan the corpus once, using a Bloom filter of the windows to extract candidate *passages*.
3. Route each distinct passage to the shards listed in the index and match it against their
   automata, which are built in the tasks. Shards with many passages are salted across tasks.

Hashes are used only for routing. Matching compares the actual words.
"""

import math
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tillroll.common.frames import repartition_small_scan, with_expensive_columns
from tillroll.common.scratch import materialise
from tillroll.common.session import get_shuffle_partitions
from tillroll.llm.common.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)
from tillroll.llm.common.bloom import BloomFilter, build_bloom_filter
from tillroll.llm.common.slices import sliced, sanitise_text
from tillroll.llm.common.words import (
    NOT_ALPHANUMERIC,
    TokenisedTexts,
    hash_words,
    split_words,
)
from tillroll.llm.filters.item_scanner import SPANS_TYPE, WORD_TRANSLATION, ItemScanner

_WORD_PATTERN = "[^{}]+".format("".join(f"\\x{byte:02x}" for byte in NOT_ALPHANUMERIC))
# Minimum number of chunks per shard for hash partitioning to produce balanced shards.
_PIECES_PER_SHARD = 64
# Very long words count as multiple words, so the word limit also bounds the size in bytes.
_BYTES_PER_WORD = 32
# The Bloom filter is probed at every word of the corpus, so it needs a low false positive rate.
_BITS_PER_WINDOW = 64
_PASSAGE_SCHEMA = "digest binary, first_word long, text string, keys array<long>"
_MATCH_SCHEMA = f"passage binary, hit_spans {SPANS_TYPE}, item_ids array<string>"


def item_pieces(items: DataFrame, window: int, words_per_shard: int) -> DataFrame:
    """Split items into overlapping chunks that together contain exactly the items' windows.

    Returns the ``item_id``, ``text`` and ``n_words`` of each chunk.
    """
    chunk_size = max(words_per_shard // _PIECES_PER_SHARD, 2 * window)
    sanitised_df = items.select(
        col("item_id").cast("string"), sanitise_text().alias("text")
    )
    tokenised_df = with_expensive_columns(
        sanitised_df, {"words": regexp_extract_all("text", lit(_WORD_PATTERN), 0)}
    )
    last_start = greatest(size("words") - window + 1, lit(1))
    starts = sequence(lit(1), last_start, lit(chunk_size - window + 1))
    word_slices = transform(starts, lambda start: F.slice("words", start, chunk_size))
    chunks = tokenised_df.filter("size(words) > 0").select(
        "item_id", explode(word_slices).alias("words")
    )
    return chunks.selectExpr(
        "item_id", "array_join(words, ' ') AS text", "size(words) AS n_words"
    )


def shard_count(chunks: DataFrame, words_per_shard: int) -> int:
    """Return the number of shards (one automaton each) needed to hold the chunks."""
    effective_words = greatest("n_words", octet_length("text") / _BYTES_PER_WORD)
    return math.ceil(
        (chunks.agg(F.sum(effective_words)).first()[0] or 0) / words_per_shard
    )


def find_sharded_hits(
    texts: DataFrame, chunks: DataFrame, n_shards: int, window: int, bytes_per_task: int
) -> DataFrame:
    """Return the ``digest`` of each matching ``text`` with a struct of its hit spans and item IDs."""
    shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
    chunks = materialise(chunks.distinct().withColumn("shard", shard), "item-pieces")
    index = materialise(_build_window_index(chunks, window), "item-windows")
    bloom_filter = build_bloom_filter(
        index, col("key"), index.count(), bits_per_hash=_BITS_PER_WINDOW
    )
    widths = chunks.select(least("n_words", lit(window))).distinct().collect()

    passages = _find_candidate_passages(
        texts, bloom_filter, {width for (width,) in widths}
    )
    passages = materialise(
        passages.withColumn("passage", unhex(sha2("text", 256))), "passages"
    )
    keys = passages.select("passage", explode("keys").alias("key")).distinct()
    routes = keys.join(index, "key").select("passage", "shard").distinct()
    routed_passages = materialise(
        routes.join(passages.select("passage", "text").distinct(), "passage"), "routes"
    )
    matches = materialise(
        _match_passages(routed_passages, chunks, window, bytes_per_task), "passage-hits"
    )

    def to_document_span(span: Column) -> Column:
        return struct(
            *(
                (span[field] + col("first_word")).alias(field)
                for field in ("start", "end")
            )
        )

    hits = (
        passages.select("digest", "first_word", "passage")
        .distinct()
        .join(matches, "passage")
    )
    spans = flatten(collect_set(transform("hit_spans", to_document_span))).alias(
        "hit_spans"
    )
    item_ids = flatten(collect_set("item_ids")).alias("item_ids")
    return hits.groupBy("digest").agg(struct(spans, item_ids))


def _hash_windows(words: TokenisedTexts, widths: Collection[int]) -> Iterator[tuple]:
    """Yield ``(width, start positions, hashes)`` for the word n-grams of each width.

    N-grams never cross text boundaries.
    """
    hashes = hash_words(words.vocabulary)[words.codes]
    words_remaining = words.bounds[1:][
        offsets_to_row_indices(words.bounds)
    ] - np.arange(len(hashes))
    keys = np.ones_like(hashes)
    for width in range(1, max(widths) + 1):
        last_word_hashes = hashes[width - 1 :]
        keys = mix64(keys[: len(last_word_hashes)] + last_word_hashes)
        if width in widths:
            starts = np.flatnonzero(words_remaining >= width)
            yield width, starts, keys[starts].view(np.int64)


def _build_window_index(chunks: DataFrame, window: int) -> DataFrame:
    """Build an inverted index from window hash (``key``) to each ``shard`` containing the window."""

    def generate_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = split_words(batch["text"], WORD_TRANSLATION)
            rows = offsets_to_row_indices(words.bounds)
            widths = np.minimum(np.diff(words.bounds), window)
            for width, starts, keys in _hash_windows(words, set(widths.tolist())):
                entries = pa.record_batch(
                    {"key": keys, "shard": batch["shard"].take(rows[starts])}
                )
                yield entries.filter(widths[rows[starts]] == width)

    texts = repartition_small_scan(chunks.select("shard", "text"))
    return texts.mapInArrow(generate_index_entries, "key long, shard long").distinct()


def _find_candidate_passages(
    texts: DataFrame, bloom_filter: BloomFilter, widths: Collection[int]
) -> DataFrame:
    """Merge overlapping n-grams that pass the Bloom filter into passages, with their hash ``keys``."""

    def find_candidate_windows(words: TokenisedTexts) -> Iterator[np.ndarray]:
        for width, starts, keys in _hash_windows(words, widths):
            is_candidate = bloom_filter.test(keys)
            yield np.stack(
                [starts[is_candidate], starts[is_candidate] + width, keys[is_candidate]]
            )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = split_words(batch["text"], WORD_TRANSLATION)
            candidates = np.hstack([*find_candidate_windows(words)])
            starts, ends, keys = candidates[:, np.argsort(candidates[0])]
            running_max_end = np.maximum.accumulate(np.append(0, ends))
            bounds = np.append(
                np.flatnonzero(starts >= running_max_end[:-1]), len(starts)
            )
            first_words = starts[bounds[:-1]]
            last_words = running_max_end[bounds[1:]] - 1
            rows = np.searchsorted(words.bounds, first_words, side="right") - 1
            sizes = words.ends[last_words] - words.starts[first_words]
            passage_bytes = to_binary_array(
                words.data[concat_ranges(words.starts[first_words], sizes)],
                lengths_to_offsets(sizes),
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    "first_word": first_words - words.bounds[rows],
                    "text": passage_bytes.cast(pa.string()),
                    "keys": to_list_array(keys, bounds),
                }
            )

    return texts.mapInArrow(extract_passages, _PASSAGE_SCHEMA)


def _match_passages(
    routed_passages: DataFrame, chunks: DataFrame, window: int, bytes_per_task: int
) -> DataFrame:
    """Match each ``passage`` against every shard it was routed to."""

    def match_group(passages: pa.Table, items: pa.Table) -> pa.Table:
        item_ids, texts = (
            items[col_name].to_pylist() for col_name in ("item_id", "text")
        )
        scanner = ItemScanner(zip(item_ids, texts, strict=True), window)
        scan_results = [
            scanner.scan(batch["text"]) for batch in sliced(passages.to_batches())
        ]
        matches = pa.Table.from_struct_array(pa.chunked_array(scan_results))
        matches = matches.append_column("passage", passages["passage"])
        return matches.select(["passage", "hit_spans", "item_ids"])

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = df.join(salt_counts, "shard").withColumn("part", salt).drop("parts")
        # Each group builds an automaton, so repartition explicitly to spread out even small groups.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return salted_df.repartition(n_partitions, "shard", "part").groupBy(
            "shard", "part"
        )

    n_salts = ceil(
        F.sum(octet_length("text") + octet_length("passage")) / bytes_per_task
    )
    salt_counts = materialise(
        routed_passages.groupBy("shard").agg(n_salts.alias("parts")), "shard-sizes"
    )
    passage_salt = pmod(xxhash64("passage"), col("parts"))
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    groups = group_by_salted_shard(routed_passages, passage_salt).cogroup(
        group_by_salted_shard(chunks, all_salts)
    )
    return groups.applyInArrow(match_group, _MATCH_SCHEMA)
