"""Binary file format for a shard of bit-packed token ids.

A shard has four sections, and any trailing bytes are ignored:

1. Header: ``MAGIC``, then the ``HEADER_FIELDS`` as big-endian unsigned 64-bit integers.
2. Document index: each document's id and exclusive end token offset. The first ``n_unnamed``
   documents have null ids. All numbers from this section onwards are little-endian.
3. Block index: each block's starting token offset, starting byte offset and CRC-32 checksum,
   followed by a sentinel entry with the end offsets of the last block.
4. Blocks: each is byte-aligned and holds whole documents at ``width`` bits per token.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.common.arrays import to_binary_array, lengths_to_offsets
from tillroll.llm.tokens.bit_packing import pack, unpack

MAGIC = b"TOKPACK1"
HEADER_FIELDS = ("place", "n_documents", "n_tokens", "n_unnamed", "n_blocks", "width")
BLOCK_TOKENS = 1 << 16

_HEADER_DTYPE = np.dtype(
    [("magic", f"S{len(MAGIC)}"), *((name, ">u8") for name in HEADER_FIELDS)]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8")])
_BLOCK_DTYPE = np.dtype([("start", "<i8"), ("offset", "<i8"), ("crc32", "<u4")])


class CorruptShardError(ValueError):
    """Raised when a shard has an invalid header, is truncated or fails a checksum."""


class ShardWriter:
    """Buffers one shard's documents, added in ascending order, packing their ids incrementally."""

    def __init__(self, width: int):
        self.n_tokens, self._width = 0, width
        self._doc_ids = []
        self._ends = []
        self._block_starts = []
        self._blocks = []

    def add(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        """Append a batch of documents. Each must have at least one token id."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        starts = offsets[
            np.searchsorted(offsets, np.arange(0, len(flat_ids), BLOCK_TOKENS))
        ]
        for start, end in pairwise(np.unique(np.append(starts, len(flat_ids)))):
            self._block_starts.append(self.n_tokens + start)
            self._blocks.append(pack(flat_ids[start:end], self._width))
        # Copy the document ids so that the source batch and its texts can be freed.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._ends.append(self.n_tokens + offsets[1:])
        self.n_tokens += len(flat_ids)

    def content(self, place: int) -> bytes:
        """Serialise the shard. ``place`` is its sort key relative to other shards."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        blocks = self._blocks
        header_values = (
            place,
            len(doc_ids),
            self.n_tokens,
            doc_ids.null_count,
            len(blocks),
            self._width,
        )
        starts = [*self._block_starts, self.n_tokens]
        offsets = lengths_to_offsets(list(map(len, blocks)))
        sections = (
            np.array((MAGIC, *header_values), _HEADER_DTYPE),
            np.rec.fromarrays(
                [doc_ids.fill_null(0), np.concatenate(self._ends)], _DOCUMENT_DTYPE
            ),
            np.rec.fromarrays(
                [starts, offsets, [*map(zlib.crc32, blocks), 0]], _BLOCK_DTYPE
            ),
        )
        return b"".join([*(section.tobytes() for section in sections), *blocks])


class TokenShard:
    """Random-access reader for a shard, given as bytes or as ``numpy.memmap(path, mode="r")``."""

    def __init__(self, content: bytes | np.ndarray | pa.Buffer):
        data = np.frombuffer(content, np.uint8)
        if len(data) < _HEADER_DTYPE.itemsize or data[: len(MAGIC)].tobytes() != MAGIC:
            raise CorruptShardError("this is no file of packed tokens")
        header, body = np.split(data, [_HEADER_DTYPE.itemsize])
        header_values = header.view(_HEADER_DTYPE).item()[2:]
        n_documents, self.n_tokens, self._n_unnamed, n_blocks, self.width = (
            header_values
        )
        index_sizes = [
            n_documents * _DOCUMENT_DTYPE.itemsize,
            (n_blocks + 1) * _BLOCK_DTYPE.itemsize,
        ]
        documents, blocks, self._packed = np.split(body, np.cumsum(index_sizes))
        if (
            len(blocks) < index_sizes[-1]
            or len(self._packed) < blocks.view(_BLOCK_DTYPE)["offset"][-1]
        ):
            raise CorruptShardError("the file of packed tokens is cut short")
        self._documents = documents.view(_DOCUMENT_DTYPE)
        self._blocks = blocks.view(_BLOCK_DTYPE)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard offsets ``[start, stop)``, which may span documents."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"the file has no tokens from {start} to {stop}")
        parts = [np.empty(0, "<u4")]
        block = np.searchsorted(self._blocks["start"], start, side="right") - 1
        while start < stop:
            (block_start, byte_offset, _), (block_end, _, _) = self._blocks[
                block : block + 2
            ].tolist()
            packed = self._packed[byte_offset:]
            parts.append(
                unpack(
                    packed,
                    self.width,
                    start - block_start,
                    min(stop, block_end) - block_start,
                )
            )
            start, block = block_end, block + 1
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        non_null_ids = self._documents["doc_id"][self._n_unnamed :]
        row = self._n_unnamed + int(np.searchsorted(non_null_ids, doc_id))
        if row == len(self._documents) or self._documents["doc_id"][row] != doc_id:
            raise KeyError(doc_id)
        ends = self._documents["end"]
        return self.tokens(int(ends[row - 1]) if row else 0, int(ends[row]))

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
        """Verify each block's checksum and yield its document ids, offsets and token bytes."""
        doc_offsets = np.append(0, self._documents["end"])
        null_mask = np.arange(len(self._documents)) < self._n_unnamed
        doc_ids = pa.array(self._documents["doc_id"].copy(), mask=null_mask)
        for (start, byte_start, crc32), (stop, byte_end, _) in pairwise(
            self._blocks.tolist()
        ):
            if zlib.crc32(self._packed[byte_start:byte_end]) != crc32:
                raise CorruptShardError(
                    f"the block of tokens {start} to {stop} has changed"
                )
            start_row, end_row = np.searchsorted(doc_offsets, [start, stop])
            offsets = doc_offsets[start_row : end_row + 1]
            yield doc_ids[start_row:end_row], offsets, to_binary_array(
                self.tokens(start, stop), offsets - start
            )
