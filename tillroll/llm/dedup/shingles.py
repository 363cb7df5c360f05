"""Word shingle sets: hashed for candidate generation, and exact for verification."""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.common.arrays import (
    to_python_list,
    lengths_to_offsets,
    distinct_pairs,
    offsets_to_row_indices,
)
from tillroll.llm.common.words import (
    WHITE_SPACE,
    make_translation_table,
    hash_ngrams,
    hash_words,
    ngram_bounds,
    ngram_columns,
    split_words,
)

_WORD_TRANSLATION = make_translation_table(WHITE_SPACE)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links two texts when the Jaccard similarity of their shingle sets is at least ``threshold``.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A shingle is an n-gram of length
    ``words``, or the entire text if it is shorter. Texts with no words are never linked.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        words = split_words(texts, _WORD_TRANSLATION)
        hashes = hash_ngrams(
            hash_words(words.vocabulary)[words.codes], words.bounds, self.words
        )
        offsets = ngram_bounds(words.bounds, self.words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def links(self, texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the ``left`` by ``right`` boolean match matrix, comparing words instead of hashes."""
        words = split_words(texts, _WORD_TRANSLATION)
        shingle_ids = 0
        for column in ngram_columns(
            words.codes.astype(np.int64) + 1, words.bounds, self.words
        ):
            encoded = pa.array(shingle_ids << 32 | column).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
        rows, shingles = distinct_pairs(
            offsets_to_row_indices(ngram_bounds(words.bounds, self.words)), shingle_ids
        )
        sizes = np.bincount(rows, minlength=len(texts))
        intersection_sizes = _count_intersections(
            rows, shingles, left, right, len(texts)
        )
        union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


def word_digests(texts: pa.Array) -> list[bytes | None]:
    """Return the SHA-256 digest of each text's normalised word sequence, or None if it is empty."""
    normalised = (
        b" ".join(text.lower().split())
        for text in to_python_list(texts.cast(pa.large_binary()))
    )
    return [sha256(words).digest() if words else None for words in normalised]


def _count_intersections(
    rows: np.ndarray,
    shingles: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices of shared shingles only."""
    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    columns = lengths_to_offsets(is_shared)[shingles[is_shared[shingles]]]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // n_rows)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_rows, min(chunk_size, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
