"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    brute_force_components,
    generate_prose,
    table,
    word,
)
from tillroll.llm.dedup.groups import compare_tiles
from tillroll.llm.dedup.jaccard import drop_near_duplicates, link_documents
from tillroll.llm.dedup.shingles import JaccardSimilarity
from tillroll.llm.dedup.verification import BLOCK_SHINGLES


def assert_equals_all_pairs(spark, texts, similarity, block_shingles=BLOCK_SHINGLES):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - similarity.words + 1, 1))
        shingle_sets.append(
            {tuple(words[i : i + similarity.words]) for i in starts} - {()}
        )

    def are_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and overlap >= similarity.threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = brute_force_components(range(len(texts)), are_linked)
    actual = collect_by_id(
        link_documents(documents(spark, texts), similarity, block_shingles)
    )
    assert actual == {n: (n, len(shingle_sets[n]), *components[n]) for n in components}
    return components


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [word(rng)] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (JaccardSimilarity(4, Fraction(85, 100)), 4000),
        (JaccardSimilarity(), BLOCK_SHINGLES),
    ],
)
def test_matches_brute_force_on_duplicates_chains_and_boilerplate(
    spark, cluster_like, similarity, block_shingles
):
    rng = random.Random(1)
    texts = []
    for n_words in (3, 8, 20, 40, 60, 90, 140, 300, 700) * 2:
        base = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, n_words // 30 + 1))
            for _ in range(6)
        ]
    template = generate_prose(rng, 120)
    boilerplate = generate_prose(rng, 50)
    chain = [generate_prose(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += chain + [
        apply_random_edits(rng, template, rng.randrange(4)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randrange(12))}" for _ in range(60)
    ]
    texts += [template.upper(), template.replace(" ", "\n\t"), "a b " * 9, "b a " * 30]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    components = assert_equals_all_pairs(spark, texts, similarity, block_shingles)
    assert max(degree for _, degree in components.values()) > 50


@pytest.mark.parametrize("threshold", [Fraction(85, 100), Fraction(1, 2), Fraction(1)])
def test_threshold_boundary_across_set_sizes(spark, threshold):
    texts = []
    for overlap in range(1, 70):
        max_unshared = overlap // threshold - overlap
        unshared_counts = [
            (0, max_unshared),
            (0, max_unshared + 1),
            (max_unshared // 2, max_unshared - max_unshared // 2),
        ]
        for case, (left, right) in enumerate(unshared_counts):
            words = [f"{overlap}-{case}-{n}" for n in range(left + overlap + right)]
            texts += [" ".join(words[: left + overlap]), " ".join(words[left:])]
    components = assert_equals_all_pairs(spark, texts, JaccardSimilarity(1, threshold))
    assert [degree for _, degree in components.values()] == [1, 1, 0, 0, 1, 1] * 69


def test_large_near_duplicate_cluster_needs_few_tiles(spark, monkeypatch):
    rng, tile_counts = random.Random(4), []
    template = generate_prose(rng, 100)
    texts = [f"{template} {number}" for number in range(500)]
    texts = (
        [apply_random_edits(rng, template, n_edits) for n_edits in (3, 2, 1) * 4]
        + texts
        + texts[:30]
    )

    def compare_tiles_spy(nodes, tiles, find_links):
        tile_counts.append(tiles.count())
        return compare_tiles(nodes, tiles, find_links)

    monkeypatch.setattr(
        "tillroll.llm.dedup.verification.compare_tiles", compare_tiles_spy
    )
    components = assert_equals_all_pairs(
        spark, texts, JaccardSimilarity(), block_shingles=5000
    )
    n_tiles_with_link_counts, tile_counts[:] = sum(tile_counts), []
    actual = collect_by_id(
        link_documents(documents(spark, texts), block_shingles=5000, count_links=False)
    )
    assert {n: row.component_id for n, row in actual.items()} == {
        n: components[n][0] for n in components
    }
    assert len({min_id for min_id, _ in components.values()}) > 1
    # The near duplicates fill 50 blocks, so comparing all block pairs would take 50 * 50 tiles.
    assert max(n_tiles_with_link_counts, sum(tile_counts)) < 50 * 50 / 3


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (generate_prose(rng, 30_000) for _ in range(3))
    texts = [
        prefix + suffix,
        prefix + other_suffix,
        apply_random_edits(rng, prefix + suffix, 500),
    ]
    components = assert_equals_all_pairs(spark, texts, JaccardSimilarity())
    assert components == {0: (0, 1), 1: (1, 0), 2: (0, 1)}


def test_keeps_one_row_per_component_regardless_of_ids_and_columns(spark):
    text = generate_prose(random.Random(3), 200)
    rows = [
        (5, text),
        (5, text),
        (-2, f"{text} more"),
        (None, text),
        (7, "a"),
        (7, "b"),
        (8, None),
    ]
    schema = "doc_id int, text string, id string, component_id string, node string, count string"
    docs = table(spark, [(*row, *"wxyz") for row in rows], schema)
    expected = [(-2, f"{text} more"), (None, text), (7, "b"), (8, None)]
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        (*row, *"wxyz") for row in expected
    )


def test_handles_empty_input(spark):
    assert link_documents(documents(spark, [])).collect() == []
