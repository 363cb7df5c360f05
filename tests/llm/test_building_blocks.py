"""Test the vectorised helpers and Bloom filters against plain Python equivalents."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.llm.support import table
from tillroll.llm.common.arrays import lengths_to_offsets
from tillroll.llm.common.bloom import build_bloom_filter, bloom_join
from tillroll.llm.common.examples import sample_labelled_texts
from tillroll.llm.common.slices import SLICE_BYTES, sliced, sanitise_text
from tillroll.llm.common.sparse import count_features
from tillroll.llm.common.words import (
    WHITE_SPACE,
    make_translation_table,
    hash_ngrams,
    ngram_bounds,
    split_words,
)
from tillroll.llm.dedup.groups import deduplicate_by_key

quick = settings(max_examples=150, deadline=None, database=None)


@quick
@given(st.lists(st.text("aB é\n\t\x00", max_size=12), min_size=2, max_size=6))
def test_split_words_matches_python_split(texts):
    words = split_words(pa.array(texts)[1:], make_translation_table(WHITE_SPACE))
    actual = [
        [words.vocabulary[n] for n in words.codes[a:b]]
        for a, b in pairwise(words.bounds)
    ]
    assert actual == [text.encode().lower().split() for text in texts[1:]]


@quick
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=7), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(rows, n):
    offsets = lengths_to_offsets([len(row) for row in rows])
    values = np.array([value for row in rows for value in row], np.uint64) << 40
    ngrams = [
        tuple(row[i : i + n])
        for row in rows
        if row
        for i in range(max(len(row) - n + 1, 1))
    ]
    hashes = hash_ngrams(values, offsets, n).tolist()
    assert ngram_bounds(offsets, n)[-1] == len(ngrams)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize("n_rows", [3, 20_000])
def test_counts_features_per_row_for_any_slice_size(n_rows):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 6, n_rows))
    features = rng.integers((1 << 18) - 4, 1 << 18, offsets[-1]).astype(np.uint64)
    feature_counts = count_features([(features << 46, offsets)], 18)
    expected = [Counter(features[a:b].tolist()) for a, b in pairwise(offsets)]
    assert [dict(zip(*row, strict=True)) for row in feature_counts] == expected


def test_slices_respect_size_limit_and_preserve_order():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (5, SLICE_BYTES * 2, 7, 900_000) * 3]}
    )
    slices = list(sliced([batch[:0], batch]))
    assert pa.concat_batches(slices) == batch
    assert all(len(chunk) == 1 or chunk.nbytes <= SLICE_BYTES for chunk in slices)


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    df = table(spark, [(b"a\xffb",), (None,)], "text binary")
    assert sorted(text for (text,) in df.select(sanitise_text()).collect()) == [
        "",
        "a\ufffdb",
    ]


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(1 << 20, 1500), (30_000, 45_000), (8, 60_000)]
)
def test_duplicate_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_passing
):
    # The first 500 values are duplicated in another partition; 500 more have adjacent duplicates.
    df = spark.range(0, 60_000, 1, 4).union(spark.range(500))
    df = df.union(spark.range(120_000, 121_000, 1, 1).selectExpr("id div 2"))
    bloom_filter = build_bloom_filter(df, xxhash64("id"), 61_500, "twice", max_bytes)
    passing_ids = {
        row.id for row in df.filter(bloom_filter.may_hold(xxhash64("id"))).collect()
    }
    assert passing_ids >= {*range(500), *range(60_000, 60_500)}
    assert len(passing_ids) <= most_passing + 500


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_bloom_join_matches_regular_join(spark, cluster_like, how):
    large_df = table(
        spark, [(str(n), n % 90 or None) for n in range(300)], "text string, key long"
    )
    small_df = table(
        spark, [(key, -key) for key in (3, 50, 51, 1000)], "key long, other long"
    )
    assert Counter(bloom_join(large_df, small_df, "key", how).collect()) == Counter(
        large_df.join(small_df, "key", how).collect()
    )


def test_deduplicate_by_key_avoids_aggregating_all_rows(spark):
    expected = [(n, f"text {n}") for n in range(50)] + [(None, "no id")] * 2
    docs = table(
        spark, [*expected, (7, "an earlier text"), (8, None), *[expected[9]] * 25]
    )
    deduped_df = deduplicate_by_key(docs, "doc_id", sanitise_text())
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)
    assert "max_by" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = table(spark, [(n, f"text {n}") for n in range(100)] * 2 + [(None, "no id")])
    rows = [(n, (0, 1, None, 7)[n % 4]) for n in range(400)] + [(None, 1)]
    labels = table(spark, rows * 2, "doc_id long, toxic int")
    sample_a, sample_b = (
        sorted(
            sample_labelled_texts(
                docs.repartition(n), labels.repartition(n), "toxic", 20
            ).collect()
        )
        for n in (1, 5)
    )
    assert sample_a == sample_b and len(sample_a) == 20
    assert all(int(text.split()[1]) % 4 == label for text, label in sample_a)
