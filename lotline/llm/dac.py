"""File format for storing token ids as directly addressable codes (DACs).

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes"
(2013). Each file assigns codes to its token ids by descending frequency and splits each code into
one-byte chunks. Level 0 holds every token's lowest chunk, level 1 the next chunk of the tokens that
have one, and so on. A bitmap flags the chunks that continue, and a chunk's rank (the number of set
bits before it) is its index in the next level. A rank directory gives that rank in two small reads.

All integers are little-endian. Sections are contiguous, with no padding::

    header      magic; counts of documents, null-id documents, symbols, and chunks of 4 levels
    doc_ids     int64 per document; null ids come first and are stored as 0
    doc_ends    int64 per document: cumulative token count up to and including it
    symbols     uint32 per symbol: the token id for each code
    per level   chunks; then, if another level follows, its bitmap and one int64 rank per 512 bits
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotline.llm.tokens import ID_TYPE

_MAGIC = b"LOTDAC01"
_HEADER = struct.Struct("<8s7q")
_LEVELS = 4
_CHUNK_BITS = 8
_BITS_PER_RANK = 512
_COUNT_TYPE = np.dtype("<i8")
_BYTE_TYPE = np.dtype("u1")


def encode_file(
    doc_ids: Sequence[int | None], packed_ids: Sequence[bytes]
) -> Iterator[bytes]:
    """Encode documents and yield the file's sections. Documents with a null id must come first."""
    token_ids = np.frombuffer(b"".join(packed_ids), ID_TYPE)
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    code_by_id = np.zeros(len(counts), ID_TYPE)
    code_by_id[symbols] = np.arange(len(symbols))

    codes, level_sizes, level_sections = code_by_id[token_ids], [], []
    for _ in range(_LEVELS):
        level_sizes.append(len(codes))
        level_sections.append(codes.astype(_BYTE_TYPE))
        codes >>= _CHUNK_BITS
        has_next_chunk = codes != 0
        if has_next_chunk.any():
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            level_sections += [bitmap, _build_rank_directory(bitmap)]
        codes = codes[has_next_chunk]

    yield _HEADER.pack(
        _MAGIC, len(doc_ids), doc_ids.count(None), len(symbols), *level_sizes
    )
    yield np.array([doc_id or 0 for doc_id in doc_ids], _COUNT_TYPE).tobytes()
    yield (
        np.cumsum([*map(len, packed_ids)], dtype=_COUNT_TYPE) // ID_TYPE.itemsize
    ).tobytes()
    yield symbols.astype(ID_TYPE).tobytes()
    yield from (section.tobytes() for section in level_sections)


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    block_starts = np.arange(0, len(bitmap), _BITS_PER_RANK // 8)
    popcounts = np.add.reduceat(
        np.bitwise_count(bitmap), block_starts, dtype=_COUNT_TYPE
    )
    return np.cumsum(popcounts) - popcounts


class _Section(NamedTuple):
    offset: int
    dtype: np.dtype
    length: int


class _Level(NamedTuple):
    chunks: _Section
    bitmap: _Section | None = None
    ranks: _Section | None = None


class DacFileReader:
    """Random-access reader for an open DAC file. Reads only the bytes a token range needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, n_docs, self._n_unnamed, n_symbols, *level_sizes = _HEADER.unpack(
            file.read_at(_HEADER.size, 0).ljust(_HEADER.size, b"\0")
        )
        self._end = _HEADER.size
        self._doc_ids = self._next_section(_COUNT_TYPE, n_docs)
        self._doc_ends = self._next_section(_COUNT_TYPE, n_docs)
        symbols = self._next_section(ID_TYPE, n_symbols)
        self._levels = [
            self._next_level(*pair) for pair in zip(level_sizes, [*level_sizes[1:], 0])
        ]
        if magic != _MAGIC or file.size() != self._end:
            raise ValueError("this is not a whole file of token codes")
        self._symbols = self._read(symbols)
        self.n_tokens = level_sizes[0]

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and token offsets: each document's start, then the final end."""
        null_mask = np.arange(self._doc_ids.length) < self._n_unnamed
        offsets = np.concatenate([[0], self._read(self._doc_ends)])
        return pa.array(self._read(self._doc_ids), mask=null_mask), offsets

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)`` without decoding any other tokens."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"{start}:{stop} is outside the {self.n_tokens} tokens")
        return self._symbols[self._numbers(0, start, stop)]

    def _numbers(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        codes = self._read(level.chunks, start, stop).astype(ID_TYPE)
        if level.bitmap is None or start == stop:
            return codes
        block, bit_offset = divmod(start, _BITS_PER_RANK)
        bitmap = self._read(level.bitmap, (start - bit_offset) // 8, -(-stop // 8))
        bits = np.unpackbits(
            bitmap, count=bit_offset + stop - start, bitorder="little"
        ).view(bool)
        rank = int(
            self._read(level.ranks, block, block + 1)[0] + bits[:bit_offset].sum()
        )
        continued_idx = np.flatnonzero(bits[bit_offset:])
        codes[continued_idx] |= (
            self._numbers(depth + 1, rank, rank + len(continued_idx)) << _CHUNK_BITS
        )
        return codes

    def _read(
        self, section: _Section, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        item_size = section.dtype.itemsize
        count = (section.length if stop is None else stop) - start
        buffer = self._file.read_at(
            count * item_size, section.offset + start * item_size
        )
        return np.frombuffer(buffer, section.dtype)

    def _next_level(self, size: int, next_size: int) -> _Level:
        chunks = self._next_section(_BYTE_TYPE, size)
        if not next_size:
            return _Level(chunks)
        bitmap = self._next_section(_BYTE_TYPE, -(-size // 8))
        return _Level(
            chunks, bitmap, self._next_section(_COUNT_TYPE, -(-size // _BITS_PER_RANK))
        )

    def _next_section(self, dtype: np.dtype, length: int) -> _Section:
        section = _Section(self._end, dtype, length)
        self._end += length * dtype.itemsize
        return section
