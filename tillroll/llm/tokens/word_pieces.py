"""Encoding with a file of the ``tokenizers`` library, with exactly that library's results."""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.common.arrays import flatten_bytes, to_list_array
from tillroll.llm.common.words import SPACE
from tillroll.llm.tokens.chunk_table import (
    TOKEN_IDS_TYPE,
    ChunkCache,
    split_into_chunks,
)

# Tables by byte. The last is of the first bytes of characters that are certainly not white space.
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_ASCII_GRAPHIC = (np.arange(256) > SPACE) & (np.arange(256) < 127)
_IS_VISIBLE = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# A text with every kind of place at which texts are cut.
_PROBE_TEXT = "Of, it's 1 000 ... = = end.\nIn.Two,, a.) b\n\nc:\n d   e\t f\r\n  é ΑΣ 中 文 \u0301x "


def _find_space_splits(data: np.ndarray) -> np.ndarray:
    """The last space before each word."""
    spaces = np.flatnonzero(data[:-1] == SPACE)
    return spaces[_IS_VISIBLE[data[spaces + 1]]]


def _find_space_and_punctuation_splits(data: np.ndarray) -> np.ndarray:
    """Also the full stop or comma after a word, and the end of a line."""
    marks = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    breaks = np.flatnonzero(data[1:] == ord("\n"))
    ends = np.concatenate(
        [marks[_IS_LETTER[data[marks]]], breaks[_IS_ASCII_GRAPHIC[data[breaks]]]]
    )
    return np.concatenate([_find_space_splits(data), ends + 1])


class WordEncoder:
    """Encodes slices of texts through a table of their words, without any special ids.

    Texts are cut only at kinds of places where the tokenizer splits them anyway, and so stay whole
    if it looks across spaces. They are never truncated or padded.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cut = next(
            filter(
                self._is_safe, (_find_space_and_punctuation_splits, _find_space_splits)
            ),
            None,
        )
        added = self._tokenizer.get_added_tokens_decoder().items() if self._cut else ()
        self._separators = [
            (own.content, number) for number, own in added if not own.normalized
        ]
        self._table = ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each non-null text."""
        # A task has one core, so the library's own threads would only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The table makes the model's own cache useless, and a worker would never free that cache.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        data, bounds = flatten_bytes(texts)
        cuts = self._cut(data) if self._cut else bounds
        return self._table.encode(split_into_chunks(data, bounds, cuts), self._segment)

    def _is_safe(self, cut: Callable[[np.ndarray], np.ndarray]) -> bool:
        """Whether cutting leaves added tokens whole, and the words that the model sees the same."""
        normaliser = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer

        def chunks(text: str) -> list[str]:
            data = np.frombuffer(text.encode(), np.uint8)
            return [
                own.tobytes().decode() for own in np.split(data, np.sort(cut(data)))
            ]

        def words(text: str) -> list[str]:
            normalised = text if normaliser is None else normaliser.normalize_str(text)
            return [word for word, _ in splitter.pre_tokenize_str(normalised)]

        for own in self._tokenizer.get_added_tokens_decoder().values():
            if (
                own.lstrip
                or own.rstrip
                or own.single_word
                or len(chunks(own.content)) > 1
            ):
                return False
        return splitter is not None and sum(
            map(words, chunks(_PROBE_TEXT)), []
        ) == words(_PROBE_TEXT)

    def _segment(self, chunks: list[bytes]) -> pa.ListArray:
        texts = [chunk.decode() for chunk in chunks]
        return self._at_once(texts) if self._separators else self._one_by_one(texts)

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([own.ids for own in encoded], TOKEN_IDS_TYPE)

    def _at_once(self, texts: list[str]) -> pa.ListArray:
        """Save the cost of a call per word: the tokenizer itself splits at a special token."""
        separator, number = self._separators[0]
        ids = self._one_by_one([separator.join(texts) + separator]).values.to_numpy()
        ends = np.flatnonzero(ids == number)
        if len(ends) != len(texts):
            return self._one_by_one(texts)
        return to_list_array(
            ids[ids != number], np.append(0, ends - np.arange(len(ends)))
        )
