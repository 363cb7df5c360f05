"""Vectorised word tokenisation for batches of texts.

Texts are split at the byte level and the words are dictionary-encoded, so any per-word Python
logic runs only once for each distinct word in a slice.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.common.arrays import (
    to_python_list,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def make_translation_table(separators: bytes, keep_case: bool = False) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and, by default, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table if keep_case else table.lower()


def translate_and_pad(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the translated bytes and offsets."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(empty, texts, empty, space)
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


@dataclass(frozen=True)
class TokenisedTexts:
    """Encoded words: word ``i`` is ``vocabulary[codes[i]]``, at ``data[starts[i]:ends[i]]``.

    ``bounds`` holds each text's word offsets, and ``origins`` its starting byte offset in ``data``.
    """

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray


def split_words(texts: pa.Array, table: bytes) -> TokenisedTexts:
    """Tokenise non-null texts by applying the translation ``table`` and splitting on spaces."""
    data, byte_offsets = translate_and_pad(texts, table)
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenisedTexts(
        vocabulary=to_python_list(encoded.dictionary),
        codes=encoded.indices.to_numpy(),
        bounds=np.searchsorted(starts, byte_offsets),
        data=data,
        starts=starts,
        ends=ends,
        origins=byte_offsets[:-1] + 1,
    )


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across tasks."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def ngram_bounds(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return each row's n-gram offsets. A non-empty row shorter than n has one n-gram."""
    lengths = np.diff(offsets)
    return lengths_to_offsets(np.maximum(lengths - n + 1, lengths > 0))


def ngram_columns(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> Iterator[np.ndarray]:
    """Yield the first value of every n-gram, then the second, and so on; zero-pad short rows."""
    ngram_offsets = ngram_bounds(offsets, n)
    lengths = np.diff(offsets)
    starts = concat_ranges(offsets[:-1], np.diff(ngram_offsets))
    padded = np.append(values, np.zeros(n, values.dtype))
    for position in range(n):
        column = padded[position:][starts]
        column[ngram_offsets[:-1][(lengths > 0) & (lengths <= position)]] = 0
        yield column


def hash_ngrams(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each n-gram."""
    combined = np.uint64(n)
    for column in ngram_columns(word_hashes, offsets, n):
        combined = mix64(combined + column)
    return combined
