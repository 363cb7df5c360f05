"""Scan batches of texts with a suffix automaton of benchmark items and remove matching spans."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

from tillroll.llm.common.arrays import record
from tillroll.llm.common.words import (
    NOT_ALPHANUMERIC,
    TokenisedTexts,
    make_translation_table,
    split_words,
)
from tillroll.llm.filters.suffix_automaton import SuffixAutomaton

WORD_TRANSLATION = make_translation_table(NOT_ALPHANUMERIC)
SPANS_TYPE = "array<struct<start: long, end: long>>"
SCAN_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, cut_text string"

_UNKNOWN = 0
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

Span = tuple[int, int]


class ItemScanner:
    """Suffix automaton matcher with a vectorised prefilter that skips most words.

    Items are ``(item_id, text)`` pairs. Each text must contain at least one word.
    """

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        items = [
            (item_id, text.encode().translate(WORD_TRANSLATION).split())
            for item_id, text in items
        ]
        vocabulary = dict.fromkeys(word for _, words in items for word in words)
        self._symbols = {
            word: symbol for symbol, word in enumerate(vocabulary, _UNKNOWN + 1)
        }
        encoded_items = [
            (item_id, [self._symbols[word] for word in words])
            for item_id, words in items
        ]
        self._automaton = SuffixAutomaton(encoded_items, window)

        bigrams = {
            left << 32 | right
            for _, symbols in encoded_items
            for left, right in pairwise(symbols)
        }
        self._neighbours = np.array([*sorted(bigrams), np.iinfo(np.int64).max])
        self._shortest_window = np.full(len(vocabulary) + 1, window + 1)
        for _, symbols in encoded_items:
            np.minimum.at(self._shortest_window, symbols, min(window, len(symbols)))

    def scan(
        self, texts: pa.Array, precomputed_hits: pa.Array = pa.nulls(0)
    ) -> pa.StructArray:
        """Return a ``SCAN_RESULT_SCHEMA`` struct for each text.

        Any ``hit_spans`` and ``item_ids`` in ``precomputed_hits`` are merged into the result.
        """
        words = split_words(texts, WORD_TRANSLATION)
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for row in np.flatnonzero(precomputed_hits.is_valid()).tolist():
            row_hits = precomputed_hits[row].as_py()
            spans[row] = [
                (span["start"], span["end"]) for span in row_hits["hit_spans"]
            ]
            item_ids[row] = set(row_hits["item_ids"])
        for row, offset, symbols in self._promising_runs(words):
            for start, end, matched_ids in self._automaton.occurrences(symbols):
                spans[row].append((offset + start, offset + end))
                item_ids[row] |= matched_ids

        rows = range(len(texts))
        merged_spans = [_merge_spans(spans.get(row, ())) for row in rows]
        return record(
            n_words=np.diff(words.bounds),
            n_hit=[
                sum(end - start for start, end in row_hits) for row_hits in merged_spans
            ],
            hit_spans=pa.array(merged_spans, _ARROW_SPANS_TYPE),
            item_ids=pa.array(
                [sorted(item_ids[row] - {None}) for row in rows], pa.list_(pa.string())
            ),
            cut_text=pa.array(
                [_cut(texts, words, row, merged_spans[row]) for row in rows],
                pa.string(),
            ),
        )

    def _promising_runs(
        self, words: TokenisedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(row, word offset, symbols)`` for each run of words that may contain a match.

        Runs are split at bigrams that occur in no item, since a match cannot span them.
        """
        vocabulary_symbols = map(self._symbols.get, words.vocabulary, repeat(_UNKNOWN))
        symbols = np.fromiter(vocabulary_symbols, np.int64)[words.codes]
        bigram_starts = np.flatnonzero(
            (symbols[:-1] != _UNKNOWN) & (symbols[1:] != _UNKNOWN)
        )
        bigrams = symbols[bigram_starts] << 32 | symbols[bigram_starts + 1]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[bigram_starts + 1] = (
            self._neighbours[np.searchsorted(self._neighbours, bigrams)] != bigrams
        )
        is_boundary[words.bounds] = True

        run_bounds = np.flatnonzero(is_boundary)
        is_candidate = np.diff(run_bounds) >= np.minimum.reduceat(
            self._shortest_window[symbols], run_bounds[:-1]
        )
        starts = run_bounds[:-1][is_candidate]
        ends = run_bounds[1:][is_candidate]
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        for row, start, end in zip(
            rows.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            yield row, start - int(words.bounds[row]), symbols[start:end].tolist()


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _cut(
    texts: pa.Array, words: TokenisedTexts, row: int, spans: list[Span]
) -> str | None:
    """Return the text with each span removed (first word through last), or None if no spans."""
    if not spans:
        return None
    text = texts[row].as_py().encode()
    first_word = words.bounds[row]
    segments, position = [], 0
    for start, end in spans:
        segments.append(
            text[position : words.starts[first_word + start] - words.origins[row]]
        )
        position = words.ends[first_word + end - 1] - words.origins[row]
    return b"".join([*segments, text[position:]]).decode()
