"""SimHash near-duplicate detection by exact pairwise comparison of fingerprint tiles.

A tile is a small array of distinct fingerprints with the same popcount. Two tiles are compared exhaustively by
Hamming distance (XOR and popcount). Tiles whose popcounts differ by more than the radius cannot contain a match
and are skipped. That filter alone would leave a fifth of all pairs, so tiles are also partitioned into *cells*.
By the pigeonhole principle, fingerprints within radius r agree on at least one of r + 1 bit blocks, and a cell
contains all fingerprints whose value in one block hashes to that cell. The number of cells grows with the corpus,
and no match is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.buffers import slice_batches
from tidemark.llm.corpus import (
    select_keyed_texts,
    semi_join_docs,
    text_key,
    anti_join_docs,
)
from tidemark.operators.components import (
    connected_components,
    local_connected_components,
)
from tidemark.operators.skew import salted_join, get_shuffle_partitions
from tidemark.scratch import stage, stage_with_metric

SEED = 42
SHINGLES_PER_BATCH = 1 << 15
# The most common popcount covers a tenth of all fingerprints, so most popcounts need only one tile per cell.
TILES_PER_CELL = 8


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``text_key``, the signed 64-bit ``fingerprint``, the smallest
    id in the cluster as ``component_id``, and ``is_first``, which marks the row with that id.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Null ids sort last. Ties on id
    are broken by ``text_key``; rows with the same id and text share the same ``is_first`` value. Fingerprints are
    deduplicated before comparison. ``tile_size`` bounds task memory and never affects the result.

    Other columns are ignored. Empty input produces an empty result.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    distinct, n_distinct = stage_with_metric(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        F.count("*"),
    )
    components = connected_components(
        _build_similarity_edges(distinct, n_distinct, radius, tile_size)
    )
    members = stage(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct, "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        members.drop("first"), representatives, ["component"], ["fingerprint"], "inner"
    )
    clusters = distinct.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS head"
    )
    return salted_join(
        fingerprints, clusters, ["fingerprint"], ["doc_id"], "inner"
    ).select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        (sort_key == F.col("head")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, the one with the smallest id, with all its columns."""
    clusters = stage(find_near_duplicates(docs, shingle_words, radius))
    keys_to_drop = clusters.where(~F.col("is_first")).select("doc_id", "text_key")
    duplicate_keys = stage(
        clusters.where("is_first")
        .groupBy("doc_id", "text_key")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if duplicate_keys.isEmpty():
        return anti_join_docs(docs, keys_to_drop)
    # No key distinguishes exact duplicates, so shuffle the texts of those rows only. Each task sends one copy per key.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", text_key("text")).orderBy(F.to_json(F.struct("*")))
    )
    ranked = semi_join_docs(docs, duplicate_keys).select(
        F.struct("*").alias("row"), row_number.alias("copy")
    )
    return anti_join_docs(docs, keys_to_drop.union(duplicate_keys)).union(
        ranked.where("copy = 1").select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 21):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, text_key bigint, fingerprint bigint"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bit is set if it is set in the XXH64 of over half the shingles, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _build_similarity_edges(
    distinct: DataFrame, n_distinct: int, radius: int, tile_size: int
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the full fingerprint similarity graph."""
    tiles = stage(_build_tiles(distinct, n_distinct, radius, tile_size))
    tile_keys = tiles.select("tile")
    probes = tile_keys.select(
        "tile",
        F.explode(F.sequence("tile.bits", F.col("tile.bits") + radius)).alias("bits"),
    )
    join_condition = "tile.cell = other.cell AND bits = other.bits AND tile <= other"
    # Build pairs from tile keys alone, so they are distributed across the cluster before fingerprints are joined in.
    key_pairs = probes.join(tile_keys.toDF("other"), F.expr(join_condition))
    tile_pairs = key_pairs.join(tiles, "tile").join(
        tiles.toDF("other", "other_prints"), "other"
    )
    repartitioned = tile_pairs.repartition(
        get_shuffle_partitions(tiles), "tile", "other"
    ).select("prints", "other_prints")
    return repartitioned.mapInArrow(
        partial(_compare_tiles, radius=radius), "src bigint, dst bigint"
    )


def _build_tiles(
    distinct: DataFrame, n_distinct: int, radius: int, tile_size: int
) -> DataFrame:
    n_cells = max(1, math.ceil(n_distinct / (TILES_PER_CELL * tile_size)))
    bit_offsets = [64 * block_idx // (radius + 1) for block_idx in range(radius + 2)]
    blocks = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", low), 64 - (high - low))
        for low, high in pairwise(bit_offsets)
    ]
    cells = [
        block_idx * n_cells + F.pmod(F.xxhash64(block), F.lit(n_cells))
        for block_idx, block in enumerate(blocks)
    ]
    members = distinct.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("bits"),
        F.explode(F.array(*cells)).alias("cell"),
    )
    tile_counts = members.groupBy("cell", "bits").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tile_key = F.struct(
        "cell", "bits", F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("part")
    )
    return (
        salted_join(members, tile_counts, ["cell", "bits"], ["fingerprint"], "inner")
        .groupBy(tile_key.alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find the matches in each tile pair and reduce them to at most one edge per fingerprint."""
    for batch in batches:
        edges = [np.zeros((2, 0), np.int64)]
        for pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy() for tile in pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.divmod(
                np.flatnonzero((distances <= radius) & (distances > 0)), len(right)
            )
            if len(left_idx):
                nodes, endpoints = np.unique(
                    np.concatenate([left[left_idx], right[right_idx]]),
                    return_inverse=True,
                )
                roots = nodes[
                    local_connected_components(len(nodes), *endpoints.reshape(2, -1))
                ]
                edges.append(np.stack([nodes, roots])[:, nodes != roots])
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["src", "dst"])
