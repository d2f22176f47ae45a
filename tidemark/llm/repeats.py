"""Suffix-array deduplication: remove every long substring that also occurs in an earlier document.

The suffix array of a corpus is far too large for one task, but only suffixes that share their first
``min_bytes`` need to be compared. Such suffixes have the same *anchor* (minimizer), the minimum hash of the
shorter substrings within those bytes. Suffixes are therefore bucketed by anchor, and each bucket builds its own
suffix array and longest-previous-factor array. Hashes are only used for routing; removal is based on the bytes.

1. Each shard of documents counts its anchors and receives those that occur in more than one document.
2. The shards send the suffixes with those anchors to the buckets. Adjacent suffixes usually share an anchor, and
   are then sent as one *segment* that stores their overlapping bytes once.
3. Each bucket reports the suffixes whose longest previous factor is at least ``min_bytes``. A hot anchor with n
   segments is first salted across sqrt(n) buckets. The first occurrences in each are then repartitioned by a hash
   of all ``min_bytes`` bytes.
4. The shards remove the reported ranges.

All steps form a single lazy plan, in which the texts are shuffled once and read three times.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import parcels
from tidemark.llm.buffers import (
    lengths_to_offsets,
    cut,
    read_uint64_at_each_byte,
    first_occurrence_indices,
    flatten,
    hash_byte_ranges,
    mix64,
    concat_ranges,
    run_offsets,
)
from tidemark.llm.corpus import assign_shards
from tidemark.llm.parcels import RecordCodec, MessageRouter
from tidemark.llm.suffix_array import longest_previous_factors

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

ANCHOR_COUNT_CODEC = RecordCodec(
    "count",
    np.dtype(
        [("anchor", "u8"), ("shard", "u4"), ("n_docs", "u4"), ("n_segments", "u4")]
    ),
)
SHARED_ANCHOR_CODEC = RecordCodec(
    "shared", np.dtype([("anchor", "u8"), ("n_splits", "u4")])
)
REPEAT_CODEC = RecordCodec("repeat", np.dtype([("start", "u4"), ("n_suffixes", "u2")]))
# A segment that occurs more than once in a document is sent only once. Its duplicates reuse its result.
DUPLICATE_SEGMENT_CODEC = RecordCodec(
    "twin", np.dtype([("start", "u4"), ("source", "u4"), ("n_suffixes", "u2")])
)

# Anchors are reduced to a bucket id plus this many bits. A hash collision only costs a little extra work.
TAG_BITS = 32
POSITIONS_PER_BATCH = 1 << 15
SEGMENTS_PER_SORT = 512


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 4 << 20,
    hot_segments: int = 2_000,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Remove each byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges of UTF-8 bytes,
    the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD where a removal split a character.

    Substrings are matched against the original input and never span documents. Duplicates within a document, or
    between rows with the same id, are kept. Null ids sort last, and null text is treated as empty. A task processes
    one shard or bucket at a time, so its memory scales with ``shard_bytes``, or the longest text if that is larger.
    ``shard_bytes``, ``hot_segments`` (the segment count above which an anchor is salted) and ``max_fan_out`` (the
    maximum number of buckets a shard sends to directly) affect only the execution plan, not the result.

    Other columns are ignored. Empty input produces an empty result.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 8 and 10,000")
    shards = assign_shards(docs, shard_bytes)
    search = _DuplicateSubstringSearch(
        min_bytes, shards.count, hot_segments, max_fan_out
    )
    by_shard = shards.rows.groupBy("shard")

    def apply_per_bucket(
        messages: DataFrame, step: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return search.post.delivered(messages).applyInArrow(
            lambda received: step(received), parcels.MESSAGE_SCHEMA
        )

    def apply_per_shard(
        messages: DataFrame, step: Callable[[_Shard, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = by_shard.cogroup(search.post.delivered(messages))
        return cogrouped.applyInArrow(
            lambda rows, received: step(_Shard.of(rows), received), schema
        )

    counts = by_shard.applyInArrow(
        lambda rows: search.count_anchors(_Shard.of(rows)), parcels.MESSAGE_SCHEMA
    )
    segments = apply_per_shard(
        apply_per_bucket(counts, search.find_shared_anchors),
        search.send_segments,
        parcels.MESSAGE_SCHEMA,
    )
    repeats = apply_per_bucket(
        apply_per_bucket(segments, search.factorize), search.factorize
    )
    result = apply_per_shard(repeats, search.cut_out, RESULT_SCHEMA)
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


class _Shard(NamedTuple):
    """A shard's texts, concatenated in a deterministic order so that offsets are stable across reads."""

    number: int
    doc_ids: pa.ChunkedArray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Shard":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows["shard"][0].as_py(), rows["doc_id"], *flatten(rows["text"]))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


class _Segments(NamedTuple):
    starts: np.ndarray
    n_suffixes: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray

    def where(self, indexer: np.ndarray) -> "_Segments":
        return _Segments(*(column[indexer] for column in self))


class _DuplicateSubstringSearch:
    """Executor-side steps of the search. The number of buckets equals the number of shards."""

    def __init__(
        self, min_bytes: int, n_buckets: int, hot_segments: int, max_fan_out: int
    ):
        self.min_bytes = min_bytes
        self.n_buckets = n_buckets
        self.hot_segments = hot_segments
        self.anchor_bytes = 8 * min(4, max(1, min_bytes // 16))
        self.window = min_bytes - self.anchor_bytes + 1
        self.width = self.window + min_bytes - 1
        location_fields = [
            ("doc_id", "i8"),
            ("shard", "u4"),
            ("start", "u4"),
            ("n_suffixes", "u2"),
        ]
        self.segment = RecordCodec(
            "segment",
            np.dtype(
                [
                    *location_fields,
                    ("cell", "u2"),
                    ("split", "?"),
                    ("text", "u1", self.width),
                ]
            ),
        )
        self.post = MessageRouter(
            [ANCHOR_COUNT_CODEC, SHARED_ANCHOR_CODEC, self.segment, REPEAT_CODEC],
            n_buckets,
            max_fan_out,
        )

    def count_anchors(self, shard: _Shard) -> pa.Table:
        segments = self._segments(shard)
        segments = segments.where(np.argsort(segments.anchors, kind="stable"))
        offsets = run_offsets(segments.anchors)
        doc_changes = lengths_to_offsets(np.diff(segments.rows) != 0)
        counts = ANCHOR_COUNT_CODEC.records(
            anchor=segments.anchors[offsets[:-1]],
            shard=shard.number,
            n_docs=1 + doc_changes[offsets[1:] - 1] - doc_changes[offsets[:-1]],
            n_segments=np.diff(offsets),
        )
        return self.post.send(
            ANCHOR_COUNT_CODEC, counts, shard.number, counts["anchor"] >> TAG_BITS
        )

    def find_shared_anchors(self, received: pa.Table) -> pa.Table:
        counts = ANCHOR_COUNT_CODEC.receive(received)
        _, anchor_idx = np.unique(counts["anchor"], return_inverse=True)
        n_segments = np.bincount(anchor_idx, counts["n_segments"])
        n_splits = np.where(
            n_segments > self.hot_segments, np.ceil(np.sqrt(n_segments)), 1
        )
        is_shared = (np.bincount(anchor_idx, counts["n_docs"]) > 1)[anchor_idx]
        shared_anchors = SHARED_ANCHOR_CODEC.records(
            anchor=counts["anchor"][is_shared], n_splits=n_splits[anchor_idx[is_shared]]
        )
        return self.post.send(
            SHARED_ANCHOR_CODEC,
            shared_anchors,
            parcels.get_receiver_id(received),
            counts["shard"][is_shared],
        )

    def send_segments(self, shard: _Shard, received: pa.Table) -> pa.Table:
        segments = self._segments(shard)
        shared_anchors = SHARED_ANCHOR_CODEC.receive(received)
        match_idx = (
            pc.index_in(segments.anchors, pa.array(shared_anchors["anchor"]))
            .fill_null(-1)
            .to_numpy()
        )
        segments = segments.where(match_idx >= 0)
        n_splits = shared_anchors["n_splits"][match_idx[match_idx >= 0]]
        text = self._padded(shard.data, segments.starts, segments.n_suffixes)

        dedup_keys = np.column_stack(
            [text, np.column_stack([segments.rows, segments.n_suffixes]).view(np.uint8)]
        )
        first_idx = first_occurrence_indices(dedup_keys)
        is_first = first_idx == np.arange(len(first_idx))
        duplicates = DUPLICATE_SEGMENT_CODEC.records(
            start=segments.starts,
            source=segments.starts[first_idx],
            n_suffixes=segments.n_suffixes,
        )

        salts = (
            mix64((segments.starts + (shard.number << 32)).view(np.uint64)) % n_splits
        )
        routing_keys = mix64(segments.anchors + salts)
        records = self.segment.records(
            doc_id=shard.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
                segments.rows
            ],
            shard=shard.number,
            start=segments.starts,
            n_suffixes=segments.n_suffixes,
            split=n_splits > 1,
            text=text,
        )
        loopback_messages = DUPLICATE_SEGMENT_CODEC.send(
            duplicates[~is_first], records["shard"][~is_first]
        )
        return parcels.concat_messages(
            [
                self._route(records[is_first], shard.number, routing_keys[is_first]),
                loopback_messages,
            ]
        )

    def factorize(self, received: pa.Table) -> pa.Table:
        """Report a bucket's repeated suffixes, and forward first occurrences of salted anchors to the second pass."""
        segments = self.segment.receive(received)
        bucket = parcels.get_receiver_id(received)
        if not len(segments):
            return received
        segments = segments[np.argsort(segments["cell"], kind="stable")]
        repeats, receivers, unresolved = zip(
            *map(self._factorize_cells, _batch_segments_by_cell(segments))
        )
        unresolved = np.concatenate(unresolved)
        starts = self.width * np.arange(len(unresolved))
        routing_keys = hash_byte_ranges(
            unresolved["text"].ravel(), starts, np.full(len(starts), self.min_bytes)
        )
        repeat_messages = self.post.send(
            REPEAT_CODEC, np.concatenate(repeats), bucket, np.concatenate(receivers)
        )
        return parcels.concat_messages(
            [
                self.segment.others(received),
                repeat_messages,
                self._route(unresolved, bucket, routing_keys),
            ]
        )

    def cut_out(self, shard: _Shard, received: pa.Table) -> pa.Table:
        repeats = REPEAT_CODEC.receive(received)
        duplicates = DUPLICATE_SEGMENT_CODEC.receive(received)
        is_repeat = _ranges_to_mask(
            len(shard.data), repeats["start"], repeats["start"] + repeats["n_suffixes"]
        )
        for batch in np.array_split(
            duplicates, len(duplicates) // POSITIONS_PER_BATCH + 1
        ):
            is_repeat[concat_ranges(batch["start"], batch["n_suffixes"])] = is_repeat[
                concat_ranges(batch["source"], batch["n_suffixes"])
            ]

        transitions = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
        starts = transitions[::2]
        ends = transitions[1::2] + self.min_bytes - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(shard.row_at(starts)) > 0
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]

        doc_starts = shard.bounds[shard.row_at(starts)]
        span_offsets = np.searchsorted(starts, shard.bounds)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_offsets = shard.bounds - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.bounds),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": cut(
                    shard.data[~_ranges_to_mask(len(shard.data), starts, ends)],
                    kept_offsets,
                ),
            }
        )

    def _factorize_cells(
        self, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = segments["text"].ravel()
        lengths = segments["n_suffixes"]
        segment_idx = np.repeat(np.arange(len(segments)), lengths)
        offsets = concat_ranges(0, lengths)
        positions = segment_idx * self.width + offsets
        suffixes = sliding_window_view(data, self.min_bytes)[positions]
        is_repeat = (
            longest_previous_factors(
                suffixes, segments["doc_id"][segment_idx], self.min_bytes
            )
            >= self.min_bytes
        )

        runs = run_offsets(2 * segment_idx + is_repeat)
        run_starts = runs[:-1][is_repeat[runs[:-1]]]
        n_suffixes = np.diff(runs)[is_repeat[runs[:-1]]]
        repeats = REPEAT_CODEC.records(
            start=segments["start"][segment_idx[run_starts]] + offsets[run_starts],
            n_suffixes=n_suffixes,
        )

        unresolved_idx = np.flatnonzero(segments["split"][segment_idx] & ~is_repeat)
        unresolved = segments[segment_idx[unresolved_idx]]
        unresolved["start"], unresolved["n_suffixes"], unresolved["split"] = (
            unresolved["start"] + offsets[unresolved_idx],
            1,
            False,
        )
        unresolved["text"] = self._padded(
            data, positions[unresolved_idx], unresolved["n_suffixes"]
        )
        return repeats, segments["shard"][segment_idx[run_starts]], unresolved

    def _route(
        self, segments: np.ndarray, sender: int, routing_keys: np.ndarray
    ) -> pa.Table:
        """Send segments so that equal routing keys map to the same *cell* (sub-partition) of the same bucket."""
        segments["cell"] = routing_keys >> 48
        return self.post.send(
            self.segment, segments, sender, routing_keys % self.n_buckets
        )

    def _padded(
        self, data: np.ndarray, starts: np.ndarray, n_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the bytes of each segment, zero-padded to the maximum segment width."""
        text = sliding_window_view(
            np.concatenate([data, np.zeros(self.width, np.uint8)]), self.width
        )[starts]
        return text * (
            np.arange(self.width, dtype=np.int16)
            < (n_suffixes + self.min_bytes - 1)[:, None]
        )

    def _segments(self, shard: _Shard) -> _Segments:
        """Return runs of up to ``window`` suffixes that share an anchor and have ``min_bytes`` left in the document."""
        start_limits = np.maximum(
            shard.bounds[:-1], shard.bounds[1:] - self.min_bytes + 1
        )
        is_boundary = np.zeros(len(shard.data) + 1, bool)
        is_boundary[shard.bounds] = is_boundary[start_limits] = is_boundary[
            ::POSITIONS_PER_BATCH
        ] = True
        n_positions = max(0, len(shard.data) - self.min_bytes + 1)
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(0, n_positions, POSITIONS_PER_BATCH):
            min_hashes = self._anchors(
                shard.data[
                    batch_start : batch_start + POSITIONS_PER_BATCH + self.min_bytes - 1
                ]
            )
            batch_boundaries = is_boundary[batch_start : batch_start + len(min_hashes)]
            batch_boundaries[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(
                mix64(min_hashes[np.flatnonzero(batch_boundaries)])
                % (self.n_buckets << TAG_BITS)
            )
        starts = np.flatnonzero(is_boundary[:n_positions])
        runs = _Segments(
            starts,
            np.diff(starts, append=n_positions),
            np.concatenate(anchors),
            shard.row_at(starts),
        )

        n_segments = np.where(
            runs.starts < start_limits[runs.rows], -(-runs.n_suffixes // self.window), 0
        )
        runs = runs.where(np.repeat(np.arange(len(starts)), n_segments))
        offsets = self.window * concat_ranges(0, n_segments)
        return runs._replace(
            starts=runs.starts + offsets,
            n_suffixes=np.minimum(runs.n_suffixes - offsets, self.window),
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each ``min_bytes`` substring of ``data`` as a sliding minimum, by window doubling."""
        words = read_uint64_at_each_byte(data).copy()
        words ^= words >> 29
        hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += words[offset : offset + len(hashes)]
            hashes *= 0x9E3779B97F4A7C15
        window_size = 1
        while step := min(window_size, self.window - window_size):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size = window_size + step
        return hashes


def _batch_segments_by_cell(segments: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a bucket's segments a few cells at a time, because small batches sort faster."""
    offsets = run_offsets(segments["cell"])
    for start, end in pairwise(offsets[run_offsets(offsets[:-1] // SEGMENTS_PER_SORT)]):
        yield segments[start:end]


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is True within the given ranges, which must not overlap."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
