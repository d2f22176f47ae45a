import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)
from tidemark.llm.queries import near_duplicate_report
from tidemark.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_duplicates(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    min_ids = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    while (
        (next_min_ids := np.where(adjacency, min_ids, np.inf).min(axis=1)) < min_ids
    ).any():
        min_ids = next_min_ids
    return [
        (row[0], int(fingerprint), None if np.isinf(min_id) else int(min_id))
        for row, fingerprint, min_id in zip(rows, fingerprints, min_ids)
    ]


def make_near_duplicate_chain(n_copies: int) -> list[tuple]:
    """Build documents that each change one word of the previous one, so the first and last match only transitively."""
    rng = random.Random(3)
    words = random_text(3, 900).split()
    rows = []
    for doc_id in rng.sample(range(5_000), n_copies):
        words[rng.randrange(len(words))] = random_text(doc_id, 1)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius, tile_size", [(2, 1024), (2, 3), (0, 8), (5, 8)])
def test_matches_brute_force(spark, every_busy_key_is_hot, radius, tile_size):
    rows = (
        make_near_duplicate_chain(150)
        + [(doc_id, "Same\tÉ text  again") for doc_id in range(6_000, 6_080)]
        + edge_case_rows()
    )
    rows += [
        (7_000, "same É TEXT\nagain"),
        (7_001, "same é text again"),
        (7_002, "two words"),
    ]
    actual = find_near_duplicates(
        documents(spark, rows), radius=radius, tile_size=tile_size
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(brute_force_near_duplicates(rows, radius))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a.replace(" ", "\n")),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, text_a),
    ]
    docs_df = documents(
        spark, [*rows, (8, None), (9, " "), (None, "alone"), (None, "alone")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], (7, text_b), (7, text_c), (8, None), (None, "alone")]
    )


def test_shuffles_only_duplicate_rows_after_map_side_limit(spark):
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(20)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows + 500 * rows[:1]))
    unique_plan, duplicate_plan = get_executed_plan(deduplicated_df).split("Window ", 1)
    assert "LeftAnti" in unique_plan and "Exchange hashpartitioning" not in unique_plan
    assert re.search(
        r"(?s)Exchange hashpartitioning.*WindowGroupLimit .*Partial.*LeftSemi",
        duplicate_plan,
    )
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(rows)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, realistic):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{realistic}/documents.parquet").to_pylist()
    ]
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_near_duplicates(rows, 2)
    )
    assert row_multiset(near_duplicate_report(spark, realistic)) == expected
