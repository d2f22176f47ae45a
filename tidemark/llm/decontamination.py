"""Benchmark decontamination: find corpus passages that are exact or near duplicates of a benchmark item.

A SimHash is computed for every sliding window of words in every document. A multi-index over the items' fingerprints
returns all windows within the Hamming radius, and these candidates are verified by exact weighted shingle overlap.

An item's window size is the length of its shortest excerpt that reaches the similarity threshold. Sizes are rounded
down to geometric steps of about 25%, so the corpus is scanned once per step instead of once per distinct length.

Edits can push every window outside the radius, so each item also has *anchors*: enough of its highest-weight shingles
that the rest cannot reach the threshold (prefix filtering). Every leak contains at least one anchor unchanged, so each
exact anchor match is also a candidate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import (
    lengths_to_offsets,
    tokenize_words,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from tidemark.llm.corpus import select_keyed_texts, null_to_empty, anti_join_docs
from tidemark.llm.hamming import HammingIndex, compute_window_fingerprints
from tidemark.scratch import stage, stage_with_metric

LEAKS_SCHEMA = "doc_id bigint, text_key bigint, item_id bigint, similarity double"
WINDOWS_PER_BATCH = 1 << 14
WORDS_PER_VERIFICATION = 1 << 18
ANCHOR_FILTER_SIZE = 1 << 20
SIMILARITY_DECIMALS = 6


class MatchConfig(NamedTuple):
    """Matching parameters. Scattered edits that leave a similarity of 0.8 flip about four fingerprint bits."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7

    def window(self, weights: np.ndarray) -> int:
        """Return the window size for an item, given its normalized shingle weights in text order."""
        cum_weights = np.concatenate([[0], np.cumsum(weights)])
        ends = np.searchsorted(cum_weights, cum_weights + self.min_similarity - 1e-9)
        n_shingles = (ends - np.arange(len(ends))).min(
            where=ends < len(cum_weights), initial=len(weights)
        )
        excerpt_len = n_shingles + self.shingle_words - 1
        size = self.shingle_words
        while (next_size := max(size + 1, size * 5 // 4)) <= excerpt_len:
            size = next_size
        return size


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``item_id`` and ``similarity`` for each document and item that it contains.

    Words are runs of letters and digits; case and punctuation are ignored. Similarity is the weighted fraction of
    an item's distinct shingles found in a single passage. A shingle that occurs in n items has weight
    1 / (1 + ln n), which downweights shared instructions. Items shorter than one shingle and null or empty texts
    never match. Duplicate rows produce a single result.

    A passage is the length of the item plus a margin of 1 - ``min_similarity`` of that length on each side, to allow
    for inserted words. Each document is scored by its best passage, and no passage that reaches ``min_similarity``
    is missed.

    The benchmark is indexed in blocks of about ``block_words`` words, which limits the data sent to the executors.
    Each block requires one pass over the documents, and no document text is shuffled.

    Other columns are ignored, and empty input returns an empty result.
    """
    distinct_df = benchmark_df.select(
        F.col("item_id").cast("long").alias("item_id"),
        null_to_empty("text").alias("text"),
    ).distinct()
    hashed_df = distinct_df.mapInArrow(
        partial(_hash_items, config.shingle_words),
        "item_id bigint, words array<bigint>, shingles array<bigint>",
    )
    items_df, n_words = stage_with_metric(
        hashed_df.where(F.size("shingles") > 0), F.sum(F.size("words"))
    )
    shingle_col = F.explode("shingles").alias("shingle")
    shared_shingles_df = stage(
        items_df.select(shingle_col).groupBy("shingle").count().where("count > 1")
    )

    n_blocks = math.ceil((n_words or 0) / block_words)
    leak_dfs = [docs_df.sparkSession.createDataFrame([], LEAKS_SCHEMA).limit(0)]
    for block_idx in range(n_blocks):
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block_idx
        )
        shingle_counts = dict(
            shared_shingles_df.join(
                block_df.select(shingle_col), "shingle", "left_semi"
            ).collect()
        )
        scanner = _BenchmarkScanner(block_df.toArrow(), shingle_counts, config)
        leak_dfs.append(
            stage(select_keyed_texts(docs_df).mapInArrow(scanner.scan, LEAKS_SCHEMA))
        )
    leaks_df = reduce(DataFrame.unionByName, leak_dfs)
    return leaks_df.groupBy("doc_id", "text_key", "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the documents in which ``find_leaks`` finds a benchmark item, preserving all columns."""
    return anti_join_docs(docs_df, find_leaks(docs_df, benchmark_df, config))


def _shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - length + 1), np.uint64)
    for offset in range(length):
        hashes = (
            hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + len(hashes)]
        )
    return hashes.view(np.int64)


def _hash_items(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = tokenize_words(batch["text"])
        word_hashes = words.hashes()
        shingles = [
            np.unique(_shingles(item_hashes, shingle_words))
            for item_hashes in np.split(word_hashes, words.bounds[1:-1])
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": pa.ListArray.from_arrays(
                    words.bounds, word_hashes.view(np.int64)
                ),
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
            }
        )


class _WindowIndex(NamedTuple):
    """Fingerprint index for one window size, with the item that each indexed window belongs to."""

    index: HammingIndex
    items: np.ndarray


class _AnchorIndex:
    """Exact-match index of anchor shingle hashes. A bitmap of their low bits rejects most non-matches in one lookup."""

    def __init__(self, shingles: np.ndarray, items: np.ndarray):
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._items = items[order]
        self._occupied = np.zeros(ANCHOR_FILTER_SIZE, bool)
        self._occupied[shingles & (ANCHOR_FILTER_SIZE - 1)] = True

    def search(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and item index of each anchor match in ``shingles``, once per item with that anchor."""
        positions = np.flatnonzero(
            self._occupied.take(shingles & (ANCHOR_FILTER_SIZE - 1))
        )
        starts, ends = (
            np.searchsorted(self._shingles, shingles[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, ends - starts),
            self._items[concat_ranges(starts, ends - starts)],
        )


class _BenchmarkScanner:
    """Indexes one block of benchmark items and scans documents for them."""

    def __init__(
        self, items: pa.Table, shingle_counts: dict[int, int], config: MatchConfig
    ):
        self._matching = config
        self._item_ids = items["item_id"].combine_chunks()
        lengths = pc.list_value_length(items["words"]).to_numpy()
        margins = np.ceil((1 - config.min_similarity) * lengths).astype(np.int64)
        self._passage_shingles = lengths + 2 * margins - config.shingle_words + 1

        shingle_lists = items["shingles"].combine_chunks()
        item_indices = shingle_lists.value_parent_indices().to_numpy()
        shingles = shingle_lists.flatten().to_numpy()
        weights = 1 / (
            1
            + np.log([shingle_counts.get(shingle, 1) for shingle in shingles.tolist()])
        )
        order = np.argsort(shingles + item_indices)
        # Key each (shingle, item) pair by shingle hash + item index, and map it to its weight normalized per item.
        self._pairs = (shingles + item_indices)[order]
        self._shares = (weights / np.bincount(item_indices, weights)[item_indices])[
            order
        ]

        fingerprints_by_size = defaultdict(dict)
        is_anchor = np.zeros(len(order), bool)
        for item_idx, words in enumerate(items["words"]):
            word_hashes = words.values.to_numpy().view(np.uint64)
            pair_indices = np.searchsorted(
                self._pairs, _shingles(word_hashes, config.shingle_words) + item_idx
            )
            is_anchor[self._choose_anchors(np.unique(pair_indices))] = True
            size = config.window(self._shares[pair_indices])
            # Skip windows without an anchor; otherwise a shared instruction would make every item a candidate.
            cum_anchors = lengths_to_offsets(is_anchor[pair_indices])
            n_shingles = size - config.shingle_words + 1
            fingerprints_by_size[size][item_idx] = next(
                compute_window_fingerprints(word_hashes, [size])
            )[cum_anchors[n_shingles:] > cum_anchors[:-n_shingles]]
        self._anchors = _AnchorIndex(
            shingles[order][is_anchor], item_indices[order][is_anchor]
        )
        self._windows = {}
        for size, by_item in fingerprints_by_size.items():
            index = HammingIndex(np.concatenate([*by_item.values()]), config.radius)
            self._windows[size] = _WindowIndex(
                index,
                np.repeat(
                    [*by_item], [len(fingerprints) for fingerprints in by_item.values()]
                ),
            )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 19):
            words = tokenize_words(batch["text"])
            word_hashes = words.hashes()
            shingles = _shingles(word_hashes, self._matching.shingle_words)
            for rows, items, starts, ends in self._candidates(
                word_hashes, shingles, words.bounds
            ):
                scores = self._similarities(shingles, items, starts, ends)
                if len(
                    leak_indices := np.flatnonzero(
                        scores >= self._matching.min_similarity
                    )
                ):
                    matches = batch.select(["doc_id", "text_key"]).take(
                        rows[leak_indices]
                    )
                    matches = matches.append_column(
                        "item_id", self._item_ids.take(items[leak_indices])
                    )
                    yield matches.append_column(
                        "similarity", pa.array(scores[leak_indices])
                    )

    def _choose_anchors(self, pair_indices: np.ndarray) -> np.ndarray:
        """Return all but an item's lowest-weight pairs, whose total stays below the threshold even after rounding."""
        pair_indices = pair_indices[
            np.argsort(self._shares[pair_indices], kind="stable")
        ]
        return pair_indices[
            np.cumsum(self._shares[pair_indices])
            >= self._matching.min_similarity - 10**-SIMILARITY_DECIMALS
        ]

    def _candidates(
        self, word_hashes: np.ndarray, shingles: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate shingle spans as arrays of row indices, item indices, starts and ends."""
        sizes = [*self._windows]
        for offset in range(0, len(word_hashes) if sizes else 0, WINDOWS_PER_BATCH):
            chunk = word_hashes[offset : offset + WINDOWS_PER_BATCH + max(sizes) - 1]
            candidates = []
            hits = [
                (
                    self._matching.shingle_words,
                    *self._anchors.search(
                        shingles[offset : offset + WINDOWS_PER_BATCH]
                    ),
                )
            ]
            for size, fingerprints in zip(
                sizes, compute_window_fingerprints(chunk, sizes)
            ):
                index, items = self._windows[size]
                window_indices, entry_indices = index.search(
                    fingerprints[:WINDOWS_PER_BATCH]
                )
                hits.append((size, window_indices, items[entry_indices]))
            for size, positions, items in hits:
                rows = np.searchsorted(doc_offsets, offset + positions, "right") - 1
                candidates.append(
                    np.stack([rows, offset + positions, items])[
                        :, offset + positions + size <= doc_offsets[rows + 1]
                    ]
                )
            candidates = self._stretches(
                np.concatenate(candidates, axis=1), doc_offsets
            )
            for start, end in pairwise(
                run_offsets(
                    np.cumsum(candidates[3] - candidates[2]) // WORDS_PER_VERIFICATION
                )
            ):
                yield candidates[:, start:end]

    def _stretches(self, hits: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Expand each hit to span all passages of its document that contain it; merge overlapping spans per item."""
        rows, positions, items = hits[:, np.lexsort(hits)]
        starts = np.maximum(
            doc_offsets[rows], positions - self._passage_shingles[items] + 1
        )
        ends = np.minimum(
            doc_offsets[rows + 1] - self._matching.shingle_words + 1,
            positions + self._passage_shingles[items],
        )
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (starts[1:] >= ends[:-1]) | (items[1:] != items[:-1])
        return np.stack(
            [
                rows[is_boundary[:-1]],
                items[is_boundary[:-1]],
                starts[is_boundary[:-1]],
                ends[is_boundary[1:]],
            ]
        )

    def _similarities(
        self,
        shingles: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the similarity of the best-matching passage in each candidate span."""
        span_offsets = lengths_to_offsets(ends - starts)
        span_indices = np.repeat(np.arange(len(items)), ends - starts)
        pair_keys = shingles[concat_ranges(starts, ends - starts)] + items[span_indices]
        pair_indices = np.searchsorted(self._pairs, pair_keys) % len(self._pairs)
        positions = np.flatnonzero(self._pairs[pair_indices] == pair_keys)
        positions = positions[np.argsort(pair_indices[positions], kind="stable")]
        pair_indices, span_indices = pair_indices[positions], span_indices[positions]
        # Avoid double counting: a shingle counts only for passages that cover it and start after its last occurrence.
        min_starts = np.maximum(
            span_offsets[span_indices],
            positions - self._passage_shingles[items[span_indices]] + 1,
        )
        min_starts[1:] = np.maximum(
            min_starts[1:],
            np.where(pair_indices[1:] == pair_indices[:-1], positions[:-1] + 1, 0),
        )
        increments, decrements = (
            np.bincount(endpoints, self._shares[pair_indices], span_offsets[-1] + 1)
            for endpoints in (min_starts, positions + 1)
        )
        return np.maximum.reduceat(
            np.cumsum(increments - decrements), span_offsets[:-1]
        ).round(SIMILARITY_DECIMALS)
