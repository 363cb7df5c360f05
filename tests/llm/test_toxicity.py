"""Tests for the toxicity grammar and model training. All insults and threats are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    table,
)
from tillroll.llm.filters.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillroll.llm.filters.transducers import Transducer

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC = [
    "You are an idiot.",
    "YOU ARE SUCH A STUPID LOSER",
    "I will kill you!",
    "I’ll hurt you",
    "You should die.",
    "go kill yourself",
    "You are not clever, but you are a moron.",
    "I said you are an idiot.",
    'She said "hello". You idiot.',
    "You are never not an idiot",
    "you—idiot…",
    '"You are an idiot," I said.',
    '"You are an idiot"',
    'You idiot. "She said hello"',
    'You idiot. "Hello," she said.',
    '"You idiot". Kim said nothing.',
]
HARMLESS = [
    "You are not an idiot.",
    "You aren’t stupid.",
    "I will never hurt you.",
    "He said that you are an idiot.",
    "The man shouted: “Leave. I will kill you!”",
    '"You are an idiot," he said.',
    "“Leave. I will kill you!” the old man shouted.",
    '"You should die," wrote one of them.',
    "Take out the trash.",
    "You will kill the process first.",
    "The battery will die.",
    "You were there. The trash was gone.",
]


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(1)

    def make_random_transducer():
        arcs = [
            [(rng.randrange(4), rng.randrange(3), rng.random()) for _ in "abc"]
            for _ in "abcd"
        ]
        return Transducer(arcs)

    for _ in range(30):
        first = make_random_transducer()
        second = make_random_transducer()
        symbols = rng.choices(range(3), k=40)
        intermediate_symbols, weights = zip(*first.run(symbols), strict=True)
        steps = zip(second.run(intermediate_symbols), weights, strict=True)
        expected = [(symbol, weight * factor) for (symbol, factor), weight in steps]
        assert list(first.compose(second).run(symbols)) == expected


def test_scores_clauses_rather_than_isolated_words(spark):
    scored_rows = score_toxicity(
        documents(spark, TOXIC + HARMLESS), ToxicityModel()
    ).collect()
    assert sorted(
        row.text for row in scored_rows if row.toxicity_score >= 0.7
    ) == sorted(TOXIC)


def test_match_reports_kind_and_weight_per_clause():
    text = "Fine weather.\nWell, you utter fool; we will hurt you. Bye"
    (result,) = ToxicityModel().match(pa.array([text])).to_pylist()
    assert [tuple(clause.values()) for clause in result["clauses"]] == [
        ("insult", 3.0, "you utter fool"),
        ("threat", 4.0, "we will hurt you"),
    ]


def test_fit_learns_insult_stems_and_ignores_cooccurring_words(spark):
    rng = random.Random(2)
    clean = [generate_prose(rng, 60) for _ in range(300)]
    toxic = [
        f"{generate_prose(rng, 30)} zlorb{rng.choice('aeiou')}k {generate_prose(rng, 30)}"
        for _ in range(40)
    ]
    # Near-duplicates of one toxic text spuriously correlate all its rare words with the label.
    rare_words = " ".join(
        f"{letter * 3}{other}x" for letter in "cjqxy" for other in "abcdefghijkl"
    )
    toxic += [f"{rare_words} idiot {n}" for n in range(10)]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    model = fit_toxicity(
        documents(spark, clean + toxic), table(spark, labels, LABEL_SCHEMA)
    )

    texts = [
        f"{generate_prose(rng, 50)} zlorbissimo",
        generate_prose(rng, 50),
        rare_words,
        "You are not an idiot.",
    ]
    rows_by_id = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert [rows_by_id[n].toxicity_score >= 0.7 for n in range(4)] == [
        True,
        False,
        False,
        False,
    ]


def test_edge_case_texts_score_zero_and_insult_at_end_of_long_text_is_detected(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "You idiot"]
    rows_by_id = collect_by_id(score_toxicity(documents(spark, texts), ToxicityModel()))
    scores = [rows_by_id[n].toxicity_score for n in sorted(rows_by_id)]
    assert scores == pytest.approx([0] * len(EDGE_CASE_TEXTS) + [0.8])


def test_handles_empty_input_duplicate_rows_and_column_name_collisions(spark):
    model = fit_toxicity(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(documents(spark, []), model).collect() == []
    docs = table(
        spark, [(None, "old", 1)] * 2, "text string, toxicity_score string, n_words int"
    )
    assert score_toxicity(docs, model).collect() == [(None, 0.0, 1, [])] * 2


def test_fit_handles_edge_case_texts(spark):
    labels = table(
        spark, [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))], LABEL_SCHEMA
    )
    assert (
        0
        < fit_toxicity(documents(spark, EDGE_CASE_TEXTS), labels).unmatched_score
        < 0.5
    )
