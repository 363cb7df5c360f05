"""Tests for the quality classifier. Low-quality samples are synthetic, deliberately corrupted text."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    table,
    word,
)
from tillroll.llm.filters.ftrl import FtrlLearner
from tillroll.llm.filters.quality import (
    fit_quality,
    filter_by_quality_score,
    score_quality,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_mixed_quality_texts(rng, count):
    """Generate prose at even indices and one of three kinds of low-quality text at odd indices."""
    low_quality_generators = [
        lambda: " | ".join(word(rng) for _ in range(20)),
        lambda: generate_prose(rng, 30).upper().replace(" ", "!! "),
        lambda: f"{word(rng)} " * 15 + f"{word(rng)} " * 15,
    ]
    return [
        rng.choice(low_quality_generators)() if n % 2 else generate_prose(rng, 30)
        for n in range(count)
    ]


def fit_sample_model(spark, count, partitions=3):
    docs = documents(
        spark, generate_mixed_quality_texts(random.Random(1), count)
    ).repartition(partitions)
    return fit_quality(
        docs, table(spark, [(n, 1 - n % 2) for n in range(count)], LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_sample_model(spark, 3000)


def test_ftrl_matches_per_coordinate_update_rule():
    rng = random.Random(2)
    learner = FtrlLearner(alpha=0.5, beta=1.0, l1=0.8, l2=0.2)
    examples = [
        ({i: rng.random() for i in rng.sample(range(30), 5)}, n % 2) for n in range(200)
    ]
    z, grad_sq_sums = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - 0.8, 0), z[i])
        return -thresholded_z / ((1.0 + math.sqrt(grad_sq_sums[i])) / 0.5 + 0.2)

    for features, label in examples:
        probability = 1 / (
            1
            + math.exp(-sum(compute_weight(i) * value for i, value in features.items()))
        )
        for i, value in features.items():
            gradient = (probability - label) * value
            sigma = (
                math.sqrt(grad_sq_sums[i] + gradient**2) - math.sqrt(grad_sq_sums[i])
            ) / 0.5
            z[i], grad_sq_sums[i] = (
                z[i] + gradient - sigma * compute_weight(i),
                grad_sq_sums[i] + gradient**2,
            )

    rows = [
        (np.array([*features]), np.array([*features.values()]), label)
        for features, label in examples
    ]
    weights = learner.fit(rows, 30)
    assert weights == pytest.approx([compute_weight(i) for i in range(30)])
    assert 0 < np.count_nonzero(weights) < 30


def test_filter_keeps_only_prose_on_held_out_data(spark, model):
    texts = generate_mixed_quality_texts(random.Random(3), 200)
    filtered_df = filter_by_quality_score(documents(spark, texts), model, 0.7)
    assert sorted(filtered_df.collect()) == list(enumerate(texts))[::2]


def test_multi_shard_model_is_independent_of_partitioning(spark, model):
    assert fit_sample_model(spark, 3000, partitions=7).weights == pytest.approx(
        model.weights
    )


def test_null_text_scores_the_class_prior(spark):
    labels = table(spark, [(n, int(n > 0)) for n in range(8)], LABEL_SCHEMA)
    model = fit_quality(documents(spark, "abcdefgh"), labels)
    (row,) = score_quality(documents(spark, [None]), model).collect()
    assert row.quality_score == pytest.approx(0.8)


def test_scoring_does_not_truncate_long_text(spark, model):
    text = generate_prose(random.Random(4), 2000) + " BUY!! NOW!!" * 200_000
    assert score_quality(documents(spark, [text]), model).first().quality_score < 0.3


def test_edge_case_scores_are_independent_of_adjacent_rows(spark, model):
    rows_by_id = collect_by_id(
        score_quality(documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]), model)
    )
    scores = [rows_by_id[n].quality_score for n in sorted(rows_by_id)]
    assert scores == scores[::-1] and all(0 <= score <= 1 for score in scores)
    assert len(set(scores[:4])) == 1


def test_untrained_model_keeps_all_rows_and_overwrites_score_column(spark):
    model = fit_quality(
        documents(spark, ["a"]), table(spark, [(0, None)], LABEL_SCHEMA)
    )
    docs = table(
        spark, [("a", "old"), (None, None)] * 2, "text string, quality_score string"
    )
    assert [row.quality_score for row in score_quality(docs, model).collect()] == [
        0.5
    ] * 4
    assert filter_by_quality_score(docs, model, 0.7).count() == 4
    assert score_quality(documents(spark, []), model).collect() == []


def test_fit_handles_edge_case_texts(spark):
    labels = table(
        spark, [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))], LABEL_SCHEMA
    )
    assert np.isfinite(
        fit_quality(documents(spark, EDGE_CASE_TEXTS), labels).weights
    ).all()
