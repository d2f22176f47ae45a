from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import row_multiset, documents, edge_case_rows
from tidemark.llm.corpus import read_corpus
from tidemark.scratch import stage


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, realistic):
    clean_docs = read_corpus(spark, realistic, "documents").where(
        "text NOT RLIKE '[0-9#|!]' AND n_chars > 400"
    )
    first, second, third = (
        row.text[-400:] for row in clean_docs.orderBy("doc_id").take(3)
    )
    benchmark_text = read_corpus(spark, realistic, "benchmark").first().text
    # The email address is synthetic.
    rows = [
        (1, first),
        (2, "1234 !!!"),
        (3, f" {first} "),
        (4, f"{second} {benchmark_text}"),
        (5, f"{third} ann@example.com"),
    ]
    docs, ids_after_stage = documents(spark, rows), []
    columns = docs.columns
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, realistic))
        assert docs.columns == columns
        ids_after_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_after_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert row_multiset(docs, "doc_id", "text") == Counter(
        [(1, first), (5, f"{third} [EMAIL]")]
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_tables(spark, realistic, name, apply):
    input_ids = {doc_id for doc_id, _ in edge_case_rows()}
    output_ids = {
        row.doc_id
        for row in apply(spark, documents(spark, edge_case_rows()), realistic).collect()
    }
    dropped_blank_ids = {
        "language_id": {9_000, 9_001, 9_002},
        "near_dedup": {9_001, 9_002},
    }.get(name, set())
    assert (
        output_ids <= input_ids - dropped_blank_ids
        if dropped_blank_ids
        else output_ids == input_ids
    )
    assert not apply(spark, documents(spark, []), realistic).collect()


def test_run_packs_most_documents(spark, realistic, tmp_path):
    corpus_pipeline.main([realistic, str(tmp_path / "packed")])
    pieces = spark.read.parquet(str(tmp_path / "packed"))
    n_docs, avg_sequence_length = pieces.selectExpr(
        "count(DISTINCT doc_id)", "sum(length) / count(DISTINCT sequence_id)"
    ).first()
    assert (
        0.8 < n_docs / read_corpus(spark, realistic, "documents").count() < 0.95
        and avg_sequence_length > 1_020
    )
