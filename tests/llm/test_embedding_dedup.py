"""Test near-duplicate detection for embeddings against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import collect_by_id, brute_force_components, table
from tillroll.llm.dedup.embeddings import link_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("threshold", "block_size"), [(0.93, 17), (0.5, 2048)])
def test_links_match_brute_force(spark, cluster_like, threshold, block_size):
    rng, vectors = np.random.default_rng(1), []
    for dim, count in ((24, 500), (3, 60), (1, 6)):
        centres = rng.normal(size=(25, dim)) * np.linspace(3, 0.5, dim)
        noise = rng.normal(size=(count, dim)) * rng.uniform(0, 0.8, (count, 1))
        vectors += list(rng.choice(centres, count) + noise)
    vectors += vectors[:1] * 80 + [3 * vector for vector in vectors[:20]]
    labels = rng.choice(3, len(vectors), p=[0.7, 0.2, 0.1]).tolist()
    unit_vectors = [vector / np.linalg.norm(vector) for vector in vectors]

    def are_linked(a, b):
        comparable = labels[a] == labels[b] and len(unit_vectors[a]) == len(
            unit_vectors[b]
        )
        return comparable and unit_vectors[a] @ unit_vectors[b] >= threshold

    rows = [(n, vector.tolist(), labels[n]) for n, vector in enumerate(vectors)]
    actual = collect_by_id(
        link_embeddings(table(spark, rows, SCHEMA), threshold, block_size), "vec_id"
    )
    components = brute_force_components(range(len(rows)), are_linked)
    assert actual == {
        n: (n, degree, min_id, min_id == n)
        for n, (min_id, degree) in components.items()
    }


def test_threshold_is_applied_in_double_precision(spark):
    def make_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2), 0.0, 0.0]

    rows = [
        (0, make_vector(1, 1), 0),
        (1, make_vector(0.93 + 1e-12, 1), 0),
        (2, make_vector(0.93 - 1e-12, -1), 0),
    ]
    rows += [(3, [1e300, 1e299], 0), (4, [1e-300, 1e-301], 0)]
    actual = collect_by_id(link_embeddings(table(spark, rows, SCHEMA), 0.93), "vec_id")
    assert [actual[n].component_id for n in range(5)] == [0, 0, 2, 3, 3]


def test_invalid_vectors_are_singletons_regardless_of_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    valid_vector = [1.0, 2.0]
    rows += [
        (20, valid_vector, None),
        (21, valid_vector, None),
        (None, valid_vector, 1),
    ]
    rows += [(30, valid_vector, 1), (31, valid_vector, 1)] * 2
    vectors = table(
        spark, [(*row, 7, 8) for row in rows], f"{SCHEMA}, kept int, node int"
    )
    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 20, 21, None)]
    expected = [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    assert Counter(link_embeddings(vectors, 0.93).collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert link_embeddings(table(spark, [], SCHEMA), 0.93).collect() == []
