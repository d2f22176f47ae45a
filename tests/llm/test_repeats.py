import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)
from tidemark.llm.queries import repeated_text_report
from tidemark.llm.repeats import remove_duplicate_substrings
from tidemark.llm.suffix_array import longest_previous_factors


def brute_force_repeats(rows: list[tuple], min_bytes: int) -> Counter:
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_bytes + 1):
            first_seen_rank.setdefault(data[start : start + min_bytes], rank)
    expected = Counter()
    for doc_id, rank, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_seen_rank[data[start : start + min_bytes]] < rank:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        expected[
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return expected


def results(spark, rows: list[tuple], **options) -> Counter:
    output_rows = remove_duplicate_substrings(
        documents(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in output_rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=5, max_size=5), st.integers(0, 6)),
        min_size=1,
        max_size=40,
    )
)
def test_longest_previous_factors_match_brute_force(suffixes):
    def common_prefix_length(a: str, b: str) -> int:
        return next((i for i in range(5) if a[i] != b[i]), 5)

    expected = [
        max(
            (common_prefix_length(a, b) for b, b_pos in suffixes if b_pos < a_pos),
            default=0,
        )
        for a, a_pos in suffixes
    ]
    matrix = np.array([list(text.encode()) for text, _ in suffixes], np.uint8)
    assert (
        longest_previous_factors(
            matrix, np.array([pos for _, pos in suffixes])
        ).tolist()
        == expected
    )


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = random_text(1, 30, "abcdefgh")[:50]
    rows = [(3, f"<{passage}>"), (1, f"[{passage}]{passage}"), (2, f"({passage[:49]})")]
    rows += [(4, passage[:25]), (5, passage[25:])]
    assert row_multiset(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "text"
    ) == Counter([(3, "<>"), *rows[1:]])


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 30_000, "hot_segments": 3},
        {"shard_bytes": 30_000, "hot_segments": 3, "max_fan_out": 4},
        {"min_bytes": 9, "hot_segments": 20},
    ],
)
def test_substring_deduplication_matches_brute_force(spark, options):
    rng = random.Random(5)
    passages = [random_text(seed, 40) for seed in range(6)] + ["ab " * 90, "é" * 70]

    def sample_excerpt() -> str:
        return rng.choice(passages)[rng.randrange(60) : rng.randrange(60, 240)]

    doc_ids = rng.sample(range(-50, 900), 300)
    rows = [
        (
            doc_id,
            sample_excerpt() + random_text(doc_id, rng.randrange(4)) + sample_excerpt(),
        )
        for doc_id in doc_ids
    ]
    rows += [
        *edge_case_rows(),
        (9_900, "a" * 80_000),
        (9_901, random_text(900, 40_000)[7:-9]),
    ]
    assert results(spark, rows, **options) == brute_force_repeats(
        rows, options.get("min_bytes", 50)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "short"), (2, "short")]]
)
def test_handles_empty_tables_and_texts_below_minimum_length(spark, rows):
    assert results(spark, rows) == brute_force_repeats(rows, 50)


def test_report_matches_brute_force_and_shuffles_texts_once(spark, realistic):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{realistic}/documents.parquet").to_pylist()
    ]
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(rows, 50)
    )
    report = repeated_text_report(spark, realistic)
    assert Counter(map(tuple, report.collect())) == expected
    assert (
        len(
            re.findall(
                r"ReusedExchange .*hashpartitioning\(shard", get_executed_plan(report)
            )
        )
        == 2
    )
