from collections import Counter

import pytest

from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)
from tidemark.llm.corpus import (
    select_keyed_texts,
    semi_join_docs,
    assign_shards,
    anti_join_docs,
)
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeats import remove_duplicate_substrings

BASELINE_DOCS = [(doc_id, random_text(doc_id, 20)) for doc_id in range(600)]


@pytest.mark.parametrize(
    "repeated", [(7, random_text(7, 20)), (None, random_text(1, 20)), (None, None)]
)
def test_heavily_duplicated_row_is_distributed_across_all_shards(spark, repeated):
    rows = BASELINE_DOCS + 300 * [repeated]
    shards = assign_shards(documents(spark, rows), shard_bytes=5_000)
    assert row_multiset(shards.rows, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    shard_sizes = row_multiset(shards.rows, "shard")
    assert set(shard_sizes) == {(shard,) for shard in range(shards.count)}
    assert max(shard_sizes.values()) < 2 * len(rows) / shards.count
    assert row_multiset(
        assign_shards(
            documents(spark, rows[::-1]).repartition(3), shard_bytes=5_000
        ).rows
    ) == row_multiset(shards.rows)


def test_sharding_skips_join_when_no_duplicate_row_fills_a_shard(spark):
    assert "Join" not in get_executed_plan(
        assign_shards(documents(spark, edge_case_rows()), shard_bytes=5_000).rows
    )


def test_operators_handle_duplicate_rows_consistently_across_shards(spark):
    first_text = random_text(1, 20)
    second_text = random_text(2, 20)
    docs = documents(
        spark, 100 * [(1, first_text)] + 100 * [(2, first_text)] + [(3, second_text)]
    )
    deduplicated = row_multiset(
        remove_duplicate_substrings(docs, shard_bytes=5_000), "doc_id", "text"
    )
    assert deduplicated == {(1, first_text): 100, (2, ""): 100, (3, second_text): 1}
    pieces = pack_documents(docs, capacity=64, shard_bytes=5_000)
    assert row_multiset(pieces.where("start = 0"), "doc_id") == {
        (1,): 100,
        (2,): 100,
        (3,): 1,
    }


def test_semi_join_and_anti_join_are_complementary(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, None)]
    )
    keys_df = select_keyed_texts(
        documents(spark, [(1, "a"), (None, None), (None, None)])
    )
    assert row_multiset(semi_join_docs(docs, keys_df), "doc_id", "text") == Counter(
        [(1, "a"), (1, "a"), (None, None)]
    )
    assert row_multiset(semi_join_docs(docs, keys_df)) + row_multiset(
        anti_join_docs(docs, keys_df)
    ) == row_multiset(docs)
