"""Test line deduplication against a plain Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, table
from tillroll.llm.dedup.lines import LineDedupConfig, drop_repeated_lines


def reference_line_dedup(rows, config):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalise(line)]
        is_repeated = (
            len(normalise(line)) >= config.min_length
            and len(doc_ids) >= config.min_documents
        )
        return not is_repeated or doc_id == (max if config.keep == "last" else min)(
            doc_ids
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, text if kept_lines == lines else "\n".join(kept_lines), len(
            lines
        ), len(lines) - len(kept_lines)


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(filter_bytes=8),
        LineDedupConfig(0, 2, "first"),
        LineDedupConfig(min_documents=1),
    ],
)
def test_line_dedup_matches_reference(spark, cluster_like, rule):
    rng = random.Random(1)
    shared_lines = [generate_prose(rng, 9) for _ in range(40)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "short",
        "",
    ]
    formatters = [str, str, str.upper, " \t{}\r".format, "{}\u00a0".format]

    def make_line():
        return (
            rng.choice(formatters)(rng.choice(shared_lines))
            if rng.random() < 0.7
            else generate_prose(rng, 9)
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 7))) for _ in range(110)
    ]
    texts += ["\n".join(shared_lines[-5:])] * 5 + [
        "\n".join([generate_prose(rng, 12)] * 9),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, texts[5]),
        (None, texts[6]),
        (None, None),
    ]
    actual = drop_repeated_lines(table(spark, rows), rule).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_line_dedup(rows, rule))


def test_removes_many_lines_from_one_document(spark):
    footer = "This footer is long enough to count as a line."
    texts = [f"{footer}\nown\n" * 60_000, *[footer] * 4]
    actual = sorted(drop_repeated_lines(documents(spark, texts)).collect())
    assert actual[0] == (0, "own\n" * 60_000, 120_001, 60_000)
    assert [row.text for row in actual[1:]] == ["", "", "", footer]


def test_handles_empty_input_and_column_collisions(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    schema = (
        "doc_id int, text string, n_lines string, row string, key string, digest string"
    )
    docs = table(spark, [(1, "a\nb", "w", "x", "y", "z")], schema)
    assert drop_repeated_lines(docs).collect() == [(1, "a\nb", 2, "x", "y", "z", 0)]
