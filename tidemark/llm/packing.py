"""Cost-balanced packing of documents into training sequences.

Attention does not cross document boundaries, so a sequence with one long piece costs more to train on than one with
many short pieces. Pieces are therefore assigned longest first, each to the lowest-cost sequence with enough space.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import lengths_to_offsets, cut
from tidemark.llm.corpus import assign_shards
from tidemark.llm.tokens import Encoder, default_vocabulary_path, load_encoder

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
TOKEN_ID_BYTES = 4


class CostModel(NamedTuple):
    """Training cost of a piece of n tokens, in token equivalents.

    A layer of width d takes 24 n d² FLOPs for matrix multiplication and 4 n² d for attention.
    The defaults assume d = 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, length):
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    row: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
    cost_model: CostModel = CostModel(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the tokens into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence, its token ``ids`` as little-endian uint32, and its ``cost``.

    Documents are hash-partitioned into shards of about ``shard_bytes``. Each shard is packed independently, with
    less than one sequence of padding. The result does not depend on input order or partitioning. Sequence IDs are
    unique but not consecutive. Null or empty text produces only the EOS token. Rows are not deduplicated.

    Other columns are ignored. Empty input returns an empty result.
    """
    encode = load_encoder(vocabulary_file or default_vocabulary_path())

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _pack_shard(encode, capacity, eos_id, cost_model, key[0].as_py(), table)

    pieces_df = (
        assign_shards(docs, shard_bytes)
        .rows.groupBy("shard")
        .applyInArrow(pack_group, PIECES_SCHEMA)
    )
    return pieces_df.withColumn("cost", cost_model.of(F.col("length")))


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of ``pack_documents``, packed with the same ``capacity``, into one row per training sequence.

    ``ids`` holds ``n_tokens`` token IDs, right-padded to ``capacity`` with ``pad_id``. ``doc_ids`` and ``lengths``
    list the pieces in order and define the attention boundaries. Empty input returns an empty result. A sequence
    longer than ``capacity`` raises an error.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        TOKEN_ID_BYTES * capacity,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    overflow_error = F.raise_error(f"A sequence has more than {capacity} tokens")
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.col("n_tokens") <= capacity, padded_ids)
        .otherwise(overflow_error)
        .alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def assign_to_sequences(
    doc_tokens: list[int], capacity: int, cost_model: CostModel
) -> Iterator[Piece]:
    """Bin-pack documents into the minimum number of sequences.

    Full sequences are first split off the start of long documents. A remainder that fits in no sequence is split
    again to fill the sequence with the most free space.
    """
    n_full = 0
    for row, n_tokens in enumerate(doc_tokens):
        for start in range(0, n_tokens - capacity + 1, capacity):
            yield Piece(row, start, capacity, n_full, 0)
            n_full += 1

    remainders = [n_tokens % capacity for n_tokens in doc_tokens]
    free_space = np.full(math.ceil(sum(remainders) / capacity), capacity)
    costs = np.zeros(len(free_space))
    for row, remaining in sorted(enumerate(remainders), key=lambda entry: -entry[1]):
        while remaining:
            candidates = np.flatnonzero(free_space >= remaining)
            seq_idx = (
                candidates[costs[candidates].argmin()]
                if len(candidates)
                else free_space.argmax()
            )
            length = min(remaining, free_space[seq_idx])
            yield Piece(
                row,
                doc_tokens[row] - remaining,
                length,
                n_full + seq_idx,
                capacity - free_space[seq_idx],
            )
            free_space[seq_idx] -= length
            costs[seq_idx] += cost_model.of(length)
            remaining -= length


def _pack_shard(
    encode: Encoder,
    capacity: int,
    eos_id: int,
    cost_model: CostModel,
    shard: int,
    table: pa.Table,
) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, offsets = encode(table["text"])
    doc_tokens = np.diff(offsets) + 1
    pieces = Piece(
        *np.array(
            sorted(assign_to_sequences(doc_tokens.tolist(), capacity, cost_model)),
            np.int64,
        ).T
    )
    return pa.table(
        {
            "doc_id": table["doc_id"].take(pieces.row),
            "start": pieces.start,
            "length": pieces.length,
            "doc_tokens": doc_tokens[pieces.row],
            "sequence_id": (shard << 32) + pieces.sequence,
            "offset": pieces.offset,
            "ids": cut(
                np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False),
                lengths_to_offsets(pieces.length),
            ),
        }
    )
