"""Learn insult terms in any language from labelled documents.

A *term* is a word, or a stem such as ``abcde*`` that matches every word with that prefix.
Candidates are terms that occur mostly in toxic documents. Most merely co-occur with a real insult,
so each toxic document distributes one unit of attribution (``blame``) across its matched words, in
proportion to their toxic document frequency. Terms with a high enough mean attribution are kept.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillroll.llm.common.arrays import distinct_pairs, offsets_to_row_indices
from tillroll.llm.common.slices import sliced
from tillroll.llm.common.words import (
    NOT_ALPHANUMERIC,
    TokenisedTexts,
    make_translation_table,
    split_words,
)
from tillroll.llm.filters.toxic_grammar import ENGLISH_LEXICON, Symbol

_WORD_ALPHABET = make_translation_table(NOT_ALPHANUMERIC)
_STEM_BYTE_LENGTHS = range(4, 9)
_WILDCARD = b"*"
# Toxic document frequency assigned to known English insults, so they dominate the attribution.
_KNOWN_TERM_WEIGHT = 1e6
# Replace typographic quotes with ASCII quotes, and other non-ASCII symbols with spaces.
_PUNCTUATION_REPLACEMENTS = (("[“”„«»]", '"'), (r"[^\x00-\x7f\pL\pM\pN]", " "))


@dataclass(frozen=True)
class TermThresholds:
    """Minimum toxic document count, precision and mean attribution required to keep a term.

    Only the top ``max_candidates`` terms by toxic document count are evaluated, to cap model size.
    """

    min_documents: int = 3
    min_precision: float = 0.6
    min_blame: float = 0.1
    max_candidates: int = 50_000


def normalise_and_tokenize(texts: pa.Array) -> tuple[pa.Array, TokenisedTexts]:
    """Lowercase the texts, normalise punctuation to ASCII, and return them with their words."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts, split_words(texts, _WORD_ALPHABET)


def classify_words(vocabulary: list[bytes], insults: pa.Array) -> np.ndarray:
    """Return each word's ``Symbol``. The grammar's lexicon overrides learned insults."""
    symbols = np.fromiter(map(ENGLISH_LEXICON.get, vocabulary, repeat(0)), np.int8)
    for word_indices, _ in _match_terms(vocabulary, insults):
        symbols[word_indices[symbols[word_indices] == Symbol.WORD]] = Symbol.INSULT
    return symbols


def learn_insults(examples: DataFrame, thresholds: TermThresholds) -> list[bytes]:
    """Learn a sorted list of insult terms that extend the English lexicon.

    ``examples`` has a ``text`` column and a ``label`` column, where 1 means toxic.
    """
    counts = examples.mapInArrow(_count_terms, "term binary, toxic long, total long")
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "total"))
    )
    eligible = counts.filter(
        (col("toxic") >= thresholds.min_documents)
        & (col("toxic") >= thresholds.min_precision * col("total"))
    )
    top_terms = (
        eligible.select("term", "toxic")
        .orderBy(desc("toxic"), "term")
        .take(thresholds.max_candidates)
    )
    doc_counts = _prune_redundant_stems(
        {bytes(term): count for term, count in top_terms}
    )
    candidates = pa.array(list(doc_counts), pa.binary())
    weights = np.array([*doc_counts.values()])

    def sum_attribution(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attribution = np.zeros(len(candidates))
        for batch in sliced(batches):
            attribution += _compute_attribution(
                normalise_and_tokenize(batch["text"])[1], candidates, weights
            )
        yield pa.record_batch({"term": candidates, "blame": attribution}).filter(
            attribution > 0
        )

    partial_sums = examples.filter("label = 1").mapInArrow(
        sum_attribution, "term binary, blame double"
    )
    totals = partial_sums.groupBy("term").agg(F.round(F.sum("blame"), 6)).collect()
    means = {bytes(term): total / doc_counts[bytes(term)] for term, total in totals}
    return sorted(term for term, mean in means.items() if mean >= thresholds.min_blame)


def _iter_terms(vocabulary: list[bytes]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(word_indices, terms)`` for the whole words, then for each stem length."""
    words = pa.array(vocabulary, pa.binary())
    lengths = pc.binary_length(words).to_numpy()
    yield np.arange(len(words)), words
    for stem_length in _STEM_BYTE_LENGTHS:
        word_indices = np.flatnonzero(lengths >= stem_length)
        stems = pc.binary_slice(words.take(word_indices), 0, stem_length)
        yield word_indices, pc.binary_join_element_wise(stems, _WILDCARD, b"")


def _match_terms(
    vocabulary: list[bytes], terms: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and the indices of the terms they match."""
    for word_indices, word_terms in _iter_terms(vocabulary):
        term_indices = pc.index_in(word_terms, terms).fill_null(-1).to_numpy()
        yield word_indices[term_indices >= 0], term_indices[term_indices >= 0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = normalise_and_tokenize(batch["text"])[1]
        is_toxic = batch["label"].to_numpy() == 1
        rows, codes = distinct_pairs(offsets_to_row_indices(words.bounds), words.codes)
        for word_indices, terms in _iter_terms(words.vocabulary):
            encoded = terms.dictionary_encode()
            word_to_term = np.full(len(words.vocabulary), -1)
            word_to_term[word_indices] = encoded.indices
            term_codes = word_to_term[codes]
            doc_indices, term_indices = distinct_pairs(
                rows[term_codes >= 0], term_codes[term_codes >= 0]
            )
            total_counts = np.bincount(term_indices)
            toxic_counts = np.bincount(
                term_indices[is_toxic[doc_indices]], minlength=len(total_counts)
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "total": total_counts,
                }
            )


def _prune_redundant_stems(doc_counts: Mapping[bytes, int]) -> dict[bytes, int]:
    """Drop stems that match barely more toxic documents than a single more specific term."""
    max_child_counts: Counter[bytes] = Counter()
    for term, count in doc_counts.items():
        for stem_length in _STEM_BYTE_LENGTHS:
            stem = term.removesuffix(_WILDCARD)[:stem_length] + _WILDCARD
            if stem != term:
                max_child_counts[stem] = max(max_child_counts[stem], count)
    return {
        term: count
        for term, count in doc_counts.items()
        if max_child_counts[term] < 0.9 * count
    }


def _compute_attribution(
    words: TokenisedTexts, candidates: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Sum each candidate's attribution over toxic texts. Words take their maximum term weight."""
    symbols = classify_words(words.vocabulary, candidates[:0])
    word_indices, term_indices = map(
        np.concatenate, zip(*_match_terms(words.vocabulary, candidates), strict=True)
    )
    word_indices, term_indices = (
        idx[symbols[word_indices] == Symbol.WORD]
        for idx in (word_indices, term_indices)
    )
    word_weights = _KNOWN_TERM_WEIGHT * (symbols == Symbol.INSULT)
    np.maximum.at(word_weights, word_indices, weights[term_indices])

    is_matched = word_weights[words.codes] > 0
    rows, codes = distinct_pairs(
        offsets_to_row_indices(words.bounds)[is_matched], words.codes[is_matched]
    )
    shares = word_weights[codes] / np.bincount(rows, word_weights[codes])[rows]
    return np.bincount(
        term_indices,
        np.bincount(codes, shares, len(symbols))[word_indices],
        len(candidates),
    )
