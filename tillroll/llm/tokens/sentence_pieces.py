"""SentencePiece encoding and decoding that exactly match the library's output.

Normalisation replaces each space with a marker. If no piece in the model has a marker after a
non-marker character, pieces cannot cross word boundaries, so each distinct word is segmented only
once. For any other model, the whole text is treated as a single chunk.
"""

import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillroll.llm.common.arrays import (
    to_python_list,
    lengths_to_offsets,
    flatten_bytes,
    record,
)
from tillroll.llm.common.slices import (
    apply_sliced_udf,
    sanitise_text,
    with_struct_fields,
)
from tillroll.llm.tokens.chunk_table import (
    TOKEN_IDS_TYPE,
    MAX_SHARED_CHUNKS,
    ChunkCache,
    split_into_chunks,
    shared_chunks,
    add_special_tokens,
)

_MARKER = "▁"
_MARKER_BYTES = _MARKER.encode()
_CROSS_WORD_PATTERN = re.compile(f"[^{_MARKER}]{_MARKER}")


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    add_ends: bool = True,
    max_shared_words: int = MAX_SHARED_CHUNKS,
) -> DataFrame:
    """Add an ``ids`` column of token ids, wrapped in the model's BOS and EOS ids if ``add_ends``.

    Null or empty texts have no content tokens, and duplicate rows get the same ids. Only each
    batch's distinct words are shuffled. ``max_shared_words`` does not affect the output.
    """
    model = SentencePieceProcessor(model_file=model_file)
    encode = _build_encoder(docs, model, add_ends, max_shared_words)
    return docs.withColumn(
        "ids", apply_sliced_udf(encode, "array<int>", sanitise_text())
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode each array of token ids to text.

    Null arrays decode to an empty string. Null or out-of-range ids decode as the unknown piece.
    """
    decode = partial(_decode, SentencePieceProcessor(model_file=model_file))
    return apply_sliced_udf(decode, "string", col(ids) if isinstance(ids, str) else ids)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` as in ``encode_pieces``, and a ``decoded`` column with the round-tripped text.

    Doing both in one UDF uses one Python worker per task instead of two.
    """
    model = SentencePieceProcessor(model_file=model_file)
    encode = _build_encoder(
        docs, model, add_ends=True, max_shared_words=MAX_SHARED_CHUNKS
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return record(ids=ids, decoded=_decode(model, ids))

    return with_struct_fields(
        docs,
        apply_sliced_udf(round_trip, "ids array<int>, decoded string", sanitise_text()),
    )


def _build_encoder(
    docs: DataFrame,
    model: SentencePieceProcessor,
    add_ends: bool,
    max_shared_words: int,
) -> Callable[[pa.Array], pa.ListArray]:
    special_ids = (model.bos_id(), model.eos_id())
    bos, eos = (
        [token_id] if add_ends and token_id >= 0 else [] for token_id in special_ids
    )
    segmenter = SentencePieceSegmenter(model)
    cache = ChunkCache(
        shared_chunks(
            docs, segmenter.cut, segmenter.segment, max_shared_words
        ).toArrow()
    )
    return lambda texts: add_special_tokens(
        cache.encode(segmenter.cut(texts), segmenter.segment), bos, eos
    )


def _decode(model: SentencePieceProcessor, rows: pa.ListArray) -> pa.Array:
    flat_ids = rows.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < model.piece_size()), flat_ids, model.unk_id()
    )
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy()).tolist()
    texts = [
        model.decode(flat_ids[start:end].tolist()) for start, end in pairwise(offsets)
    ]
    return pa.array(texts, pa.string())


class SentencePieceSegmenter:
    """Splits texts into chunks and encodes the chunks with a SentencePiece model."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = model.id_to_piece(list(range(model.piece_size())))
        self._model = model
        self._words_are_apart = (
            _MARKER in pieces
            and model.normalize("a") == f"{_MARKER}a"
            and not any(map(_CROSS_WORD_PATTERN.search, pieces))
        )

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each non-null text into chunks."""
        if not self._words_are_apart:
            data, offsets = flatten_bytes(texts)
            return split_into_chunks(data, offsets, offsets)
        normalised = map(
            self._model.normalize, to_python_list(texts.cast(pa.large_binary()))
        )
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_binary()))
        return split_into_chunks(data, offsets, _find_word_starts(data))

    def segment(self, chunks: list[bytes]) -> pa.ListArray:
        """Return the token ids of each chunk."""
        if not self._words_are_apart:
            return pa.array(self._model.encode(chunks, num_threads=1), TOKEN_IDS_TYPE)
        # The model restores a word's leading marker, unless the rest of the word is empty.
        stripped = [word.removeprefix(_MARKER_BYTES) for word in chunks]
        marker_ids = [self._model.piece_to_id(_MARKER)]
        encoded = self._model.encode(stripped, num_threads=1)
        return pa.array([ids or marker_ids for ids in encoded], TOKEN_IDS_TYPE)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of consecutive markers."""
    first, second, third = _MARKER_BYTES
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return markers[np.diff(markers, prepend=-4) != len(_MARKER_BYTES)]
