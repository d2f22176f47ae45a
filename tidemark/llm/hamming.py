"""Sliding-window SimHash fingerprints and a multi-index hash table for Hamming radius search.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tidemark.llm.buffers import lengths_to_offsets, concat_ranges

N_BLOCKS = 4
BLOCK_VALUES = 1 << 16


def compute_window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash of every sliding window, one array per window size.

    A fingerprint bit is set if it is set in more than half of the window's hashes. The 64 bit counts of a window
    are the difference of two prefix sums, with several narrow counters packed into each 64-bit word. Carries
    between counters cancel in the subtraction, because the counts of a single window fit the counter width.
    """
    count_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.unpackbits(
        np.concatenate([np.zeros(1, np.uint64), hashes]).view(np.uint8),
        bitorder="little",
    )
    prefix_sums = np.cumsum(
        bits.astype(count_dtype, copy=False).reshape(-1, 64).view(np.uint64), axis=0
    )
    for size in window_sizes:
        counts = (prefix_sums[size:] - prefix_sums[:-size]).ravel().view(count_dtype)
        yield np.packbits(counts > size // 2, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hash table for finding fingerprints within a Hamming radius.

    By the pigeonhole principle, two fingerprints within the radius differ by at most ``radius // 4`` bits in at
    least one of their four blocks. Each block's table therefore indexes a fingerprint under every value within
    that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // N_BLOCKS
        ).astype(np.uint16)
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs are not deduplicated."""
        pairs = []
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(occupied.take(block))
            keys = block.take(query_idx).astype(np.int64)
            starts = offsets.take(keys)
            bucket_sizes = offsets.take(keys + 1) - starts
            query_idx = np.repeat(query_idx, bucket_sizes)
            candidate_idx = entries.take(concat_ranges(starts, bucket_sizes))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append([query_idx[matches], candidate_idx[matches]])
        return np.concatenate(pairs, axis=1)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T
