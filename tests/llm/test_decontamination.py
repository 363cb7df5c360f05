"""Test benchmark overlap against a brute-force window search. Benchmark items are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    table,
)
from tillroll.llm.filters.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_contamination,
)
from tillroll.llm.filters.suffix_automaton import SuffixAutomaton

ITEM_SCHEMA = "item_id long, text string"
sequences = st.lists(st.integers(1, 3), min_size=1, max_size=12)
parametrize_sharding = pytest.mark.parametrize(
    "limits", [DecontaminationConfig(), DecontaminationConfig(words_per_automaton=1)]
)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_occurrences(stream, items, window):
    matches = set()
    for item_id, words in items:
        width = min(window, len(words))
        windows = {
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        } - {()}
        starts = (
            i for i in range(len(stream)) if tuple(stream[i : i + width]) in windows
        )
        matches |= {(start, start + width, item_id) for start in starts}
    return matches


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(sequences, max_size=6),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 6),
)
def test_suffix_automaton_matches_brute_force(items, stream, window):
    items = list(enumerate(items))
    matches = SuffixAutomaton(items, window).occurrences(stream)
    actual = {
        (start, end, item_id)
        for start, end, item_ids in matches
        for item_id in item_ids
    }
    assert actual == brute_force_occurrences(stream, items, window)


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(window=5, words_per_automaton=1000),
        DecontaminationConfig(window=5, words_per_automaton=25),
        DecontaminationConfig(window=5, words_per_automaton=3, bytes_per_task=300),
    ],
)
def test_overlap_is_independent_of_automaton_sharding(spark, cluster_like, limits):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice("abcdÉéA") + rng.choice([" ", ", ", "\n_"])
            for _ in range(n_words)
        )

    items = [
        (9, make_text(40)),
        (10, make_text(8)),
        (11, make_text(3)),
        (11, make_text(4)),
        (None, make_text(3)),
    ]
    items += [items[1], (12, items[1][1]), (13, None), (14, "?!"), (15, "X")]
    texts = [make_text(rng.randrange(60)) for _ in range(150)] + [
        items[0][1],
        *EDGE_CASE_TEXTS[:-1],
    ]
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), table(spark, items, ITEM_SCHEMA), limits
        )
    )

    for n, words in enumerate(map(words_of, texts)):
        hits = brute_force_occurrences(
            words, [(item_id, words_of(item_text)) for item_id, item_text in items], 5
        )
        hit_positions = {pos for start, end, _ in hits for pos in range(start, end)}
        assert (actual[n].n_words, actual[n].n_hit) == (len(words), len(hit_positions))
        assert {
            pos for span in actual[n].hit_spans for pos in range(*span)
        } == hit_positions
        assert actual[n].item_ids == sorted(
            {str(item_id) for *_, item_id in hits if item_id is not None}
        )
        assert actual[n].contaminated == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        )


@parametrize_sharding
def test_drops_contaminated_documents_and_removes_remaining_matches(spark, limits):
    rng = random.Random(2)
    item = " ".join(f"é{n}" for n in range(13))
    quoted = item.replace(" ", ", ")
    prefix = generate_prose(rng, 247)
    texts = [f"{prefix} {quoted}", f"{prefix} ({quoted}) End", item[:-1], None]
    texts.append(EDGE_CASE_TEXTS[-1] + item)
    clean_df = decontaminate(
        documents(spark, texts), table(spark, [(1, item)], ITEM_SCHEMA), limits
    )
    expected = [
        (1, f"{prefix} () End"),
        (2, item[:-1]),
        (3, None),
        (4, EDGE_CASE_TEXTS[-1]),
    ]
    assert sorted(clean_df.collect()) == expected


def test_scans_corpus_at_most_three_times_regardless_of_shard_count(spark):
    rng = random.Random(3)
    items = [(n, generate_prose(rng, 20)) for n in range(60)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [text for _, text in items] + [items[7][1]] * 40)
    docs = docs.mapInArrow(count_rows, docs.schema)
    config = DecontaminationConfig(words_per_automaton=40)
    actual = collect_by_id(
        find_contamination(docs, table(spark, items, ITEM_SCHEMA), config)
    )
    assert [actual[n].item_ids for n in range(100)] == [
        [str(n)] for n in [*range(60), *[7] * 40]
    ]
    assert rows_read.value <= 3 * 100


@parametrize_sharding
def test_handles_empty_input_duplicate_rows_and_column_collisions(spark, limits):
    items = table(spark, [(1, "a b")], ITEM_SCHEMA)
    empty_items = table(spark, [], ITEM_SCHEMA)
    schema = "text string, n_hit string, cut_text string, digest string"
    docs = table(spark, [("A b", "x", "y", "z")] * 2, schema)
    result_df = find_contamination(docs, items, limits)
    result_df = result_df.select("n_hit", "cut_text", "digest", "contaminated")
    assert result_df.collect() == [(2, "y", "z", True)] * 2
    assert decontaminate(docs, empty_items, limits).collect() == docs.collect()
    assert find_contamination(documents(spark, []), items, limits).collect() == []
