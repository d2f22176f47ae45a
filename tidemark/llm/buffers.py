"""NumPy views of Arrow text columns, for vectorized processing of corpus partitions on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays are several times larger than the input text. This size keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 18


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, which run from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array. This is the inverse of ``flatten``."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to binary values, which Arrow sorts and hashes much faster than NumPy."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)


def first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    rows = to_binary_array(matrix)
    return pc.index_in(rows, rows).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` column exceeds ``size`` bytes by at most one value."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(offsets // size)):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def read_uint64_at_each_byte(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedWords(NamedTuple):
    """Word tokens for a batch of texts. Text ``i`` has the word indices in ``[bounds[i], bounds[i + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.lengths)


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts into lowercase runs of letters and digits. Each kana or ideograph is a separate word.

    Non-ASCII characters count as letters, except for those in the Latin-1, general and CJK punctuation blocks.
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (
        (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )
    lead_positions = np.flatnonzero((data == 0xC2) | (data - 0xE2 <= 0xE9 - 0xE2))
    byte1 = data[lead_positions]
    byte2 = data[lead_positions + 1]
    is_punct = (
        (byte1 == 0xC2)
        | ((byte1 == 0xE2) & (byte2 <= 0x81))
        | ((byte1 == 0xE3) & (byte2 == 0x80))
    )
    is_word_byte[
        concat_ranges(
            lead_positions[is_punct] + 1, np.where(byte1[is_punct] == 0xC2, 2, 3)
        )
    ] = False

    prev_in_word = is_word_byte[:-1]
    next_in_word = is_word_byte[1:]
    is_boundary = prev_in_word != next_in_word
    ideograph_starts = lead_positions[byte1 >= 0xE3]
    is_boundary[np.concatenate([offsets, ideograph_starts, ideograph_starts + 3])] = (
        True
    )
    starts = np.flatnonzero(is_boundary & next_in_word)
    return TokenizedWords(
        data,
        starts,
        np.flatnonzero(is_boundary & prev_in_word) - starts,
        np.searchsorted(starts, offsets),
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must not be empty."""
    uint64_view = read_uint64_at_each_byte(data)

    def read_chunks(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(n_bytes, 8)).view(
            np.uint64
        )

    hashes = read_chunks(starts, lengths)
    if len(long_idx := np.flatnonzero(lengths > 8)):
        n_extra_chunks = (lengths[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = mix64(
            mix64(
                read_chunks(
                    starts[range_idx] + chunk_offsets,
                    lengths[range_idx] - chunk_offsets,
                )
            )
            + chunk_offsets.view(np.uint64)
        )
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes)
