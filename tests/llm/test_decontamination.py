import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tidemark.llm.decontamination import drop_leaks, find_leaks
from tidemark.llm.hamming import HammingIndex, compute_window_fingerprints
from tidemark.llm.queries import contamination_report


def shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_matches(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Return matching (doc_id, item_id) pairs. Assumes items share no shingles, so all weights are equal."""
    shingled_items = [
        (item_id, shingle_set)
        for item_id, text in items
        if (shingle_set := shingles(text))
    ]
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in docs]
    return {
        (doc_id, item_id)
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if len(doc_shingles & item_shingles) >= 0.8 * len(item_shingles)
    }


def brute_force_weighted_scores(
    docs: list[tuple], items: list[tuple]
) -> dict[tuple, float]:
    """Score every passage of every document and return the best score per matching pair. Assumes plain-word texts."""
    shingle_counts = Counter(shingle for _, text in items for shingle in shingles(text))
    scores = {}
    shingled_docs = [(doc_id, text.split(), shingles(text)) for doc_id, text in docs]
    for item_id, text in items:
        weights = {
            shingle: 1 / (1 + math.log(shingle_counts[shingle]))
            for shingle in shingles(text)
        }
        window_size = len(text.split()) + 2 * math.ceil(len(text.split()) / 5)
        for doc_id, words, doc_shingles in shingled_docs:
            if (
                sum(weights.get(shingle, 0) for shingle in doc_shingles)
                > sum(weights.values()) / 2
            ):
                ordered_shingles = [
                    tuple(words[i : i + 5]) for i in range(len(words) - 4)
                ]
                passages = (
                    set(ordered_shingles[i : i + window_size - 4])
                    for i in range(len(ordered_shingles))
                )
                best_score = max(
                    sum(weights.get(shingle, 0) for shingle in passage)
                    for passage in passages
                )
                scores[doc_id, item_id] = round(best_score / sum(weights.values()), 6)
    return {
        pair: similarity for pair, similarity in scores.items() if similarity >= 0.8
    }


def assert_equals_weighted_brute_force(
    spark, leaked_texts: list[str], items: list[tuple], at_least: int
) -> None:
    docs = [
        (
            n,
            f"{random_text(500 + n, n % 3 * 20)} {text} {random_text(900 + n, n % 2 * 30)}",
        )
        for n, text in enumerate(leaked_texts)
    ]
    expected = brute_force_weighted_scores(docs, items)
    leaks = find_leaks(
        documents(spark, docs), table(spark, "benchmark", items)
    ).collect()
    assert len(leaks) == len(expected) >= at_least
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks
    } == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize("sizes", [[1, 2, 7, 255], [3, 256, 700]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 600, np.uint64) | np.uint64(
        0xFF00
    )
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    for size, fingerprints in zip(sizes, compute_window_fingerprints(hashes, sizes)):
        majority_bits = [
            2 * bits[i : i + size].sum(axis=0) > size
            for i in range(len(hashes) - size + 1)
        ]
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(row)) for row in majority_bits
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_returns_exactly_the_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = np.append(rng.integers(0, 2**64, 99, np.uint64), np.uint64(2**64 - 1))
    queries = np.tile(indexed, 30) ^ np.packbits(
        rng.random((3_000, 64)) < rng.random((3_000, 1)) / 4
    ).view(np.uint64)
    matches = HammingIndex(indexed, radius).search(queries)
    assert set(zip(*matches)) == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("block_words", [500_000, 1_500])
def test_detects_copies_excerpts_and_edits(spark, block_words):
    rng, docs = random.Random(4), edge_case_rows()
    items = [
        (item_id, random_text(item_id, n_words))
        for item_id, n_words in enumerate([5, 6, 400, *range(14, 100, 2)])
    ]
    for item_id, text in items:
        words = text.split()
        edit_pos = rng.randrange(len(words))
        n_trimmed = (len(words) - 4) // 5
        variants = [
            words,
            [f"«{word.upper()}»!!" for word in words],
            words[n_trimmed:],
            words[: len(words) // 2],
        ]
        variants += [
            [*words[:edit_pos], "changed", *words[edit_pos + 1 :]],
            [*words[:edit_pos], "added", *words[edit_pos:]],
            sorted(words),
        ]
        for variant_index, variant in enumerate(variants):
            prefix, suffix = (
                random_text(rng.randrange(10**6, 10**7), rng.choice([0, 30, 700]))
                for _ in range(2)
            )
            docs.append(
                (
                    10 * item_id + variant_index,
                    f"{prefix} {' '.join(variant)}\n{suffix}",
                )
            )
    items += [
        (None, random_text(902, 60)),
        (200, None),
        (201, ""),
        (202, "x"),
        items[0],
    ]

    benchmark = with_conflicting_columns(table(spark, "benchmark", items))
    actual = set(
        row_multiset(
            find_leaks(documents(spark, docs), benchmark, block_words=block_words),
            "doc_id",
            "item_id",
        )
    )
    expected = brute_force_matches(docs, items)
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    assert all(doc_id % 10 in (4, 5) for doc_id, _ in expected - actual)


def test_passages_do_not_cross_document_boundaries(spark):
    words = random_text(1, 40).split()
    docs = documents(
        spark, [(1, " ".join(words[:20])), (2, " ".join(words[20:]))]
    ).coalesce(1)
    assert find_leaks(docs, table(spark, "benchmark", [(1, " ".join(words))])).isEmpty()


def test_shared_instructions_are_not_flagged_as_leaks(spark):
    instructions = random_text(1, 50)
    items = table(
        spark,
        "benchmark",
        [
            (item_id, f"{instructions} {random_text(item_id, 8)}")
            for item_id in range(2, 30)
        ],
    )
    docs = documents(
        spark,
        [
            (1, instructions),
            (2, f"{instructions} {random_text(7, 8)}"),
            (2, None),
            (1, instructions),
        ],
    )
    assert row_multiset(
        find_leaks(docs, items), "doc_id", "item_id", "similarity"
    ) == Counter([(2, 7, 1.0)])
    clean_docs = drop_leaks(docs, items)
    assert clean_docs.columns == docs.columns
    assert row_multiset(clean_docs, "doc_id", "text") == Counter(
        [(1, instructions), (1, instructions), (2, None)]
    )


@pytest.mark.parametrize("n_shared", [20, 25, 60])
def test_detects_questions_quoted_without_shared_instruction(spark, n_shared):
    questions = [random_text(seed, 20 + seed) for seed in range(1, 61)]
    items = [
        (item_id, f"{random_text(0, n_shared)} {question}")
        for item_id, question in enumerate(questions)
    ]
    assert_equals_weighted_brute_force(spark, questions, items, at_least=10)


def test_detects_copies_with_inserted_or_reordered_text(spark):
    # The benchmark items and their modified copies are synthetic.
    items = [(item_id, random_text(item_id, 24 + 3 * item_id)) for item_id in range(40)]
    copies = []
    items.append((40, " ".join([random_text(40, 12)] * 3 + [random_text(41, 20)])))
    for item_id, text in items:
        words = text.split()
        half = len(words) // 2
        third = len(words) // 3
        clause = random_text(100 + item_id, len(words) // 6)
        variants = [
            [*words[:half], clause, *words[half:]],
            [*words[:half], clause, clause, *words[half:]],
            [*words[:third], clause, *words[third:-third], clause, *words[-third:]],
            [*words[half:], clause, *words[:half]],
            [*words[:half], *words[:half], *words[:half]],
            [*words[:half], random_text(200 + item_id, len(words)), *words[half:]],
        ]
        copies += map(" ".join, variants)
    assert_equals_weighted_brute_force(spark, copies, items, at_least=140)


def test_empty_tables(spark):
    assert (
        drop_leaks(
            documents(spark, [(1, "text")]), table(spark, "benchmark", [])
        ).count()
        == 1
    )
    assert drop_leaks(
        documents(spark, []), table(spark, "benchmark", [(1, random_text(1, 20))])
    ).isEmpty()


def test_report_matches_brute_force(spark, realistic):
    docs, items = (
        list(
            zip(
                *pq.read_table(f"{realistic}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    leak_counts = Counter(doc_id for doc_id, _ in brute_force_matches(docs, items))
    expected = Counter(
        (doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in docs
    )
    assert (
        leak_counts
        and row_multiset(
            contamination_report(spark, realistic), "doc_id", "contaminated", "n_items"
        )
        == expected
    )
