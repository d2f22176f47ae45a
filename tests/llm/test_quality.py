import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    run_statement,
)
from tidemark.llm.corpus import read_corpus
from tidemark.llm.quality import QualityRule, evaluate_quality
from tidemark.llm.queries import quality_report

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINES = [
    f"The {random_text(seed, 6)} of {random_text(seed + 10, 5)}."
    for seed in range(1, 9)
]


def test_counts_match_reference_sql_on_edge_cases(spark):
    rng, fragments = random.Random(2), [
        *"ab😀#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "a b a ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 150)))
        for doc_id in range(600)
    ]
    docs = documents(spark, rows + edge_case_rows() + [(700, "a b " * 30_000)])
    assert row_multiset(evaluate_quality(docs), *BASE_COLUMNS) == run_statement(
        "word_and_repetition_counts", documents=docs
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    clean_text = "\n".join(LINES)
    cases = {
        "": clean_text,
        "n_words": LINES[0],
        "repeat_word_ratio": " ".join(LINES * 2),
        "mean_word_length": f"{clean_text} {'x' * 900}",
        "symbol_ratio": clean_text + " ###" + "#" * 12,
        "capital_ratio": clean_text.upper(),
        "letter_ratio": clean_text
        + " ".join(str(number**3) for number in range(500, 560)),
        "stop_word_ratio": random_text(1, 100, "qxzjk"),
        "dup_line_ratio": "".join(f"{line}\nmenu\nhome\n" for line in LINES),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in LINES),
        "ellipsis_line_ratio": clean_text.replace(".", "..."),
    }
    results = (
        evaluate_quality(documents(spark, list(enumerate(cases.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in results] == list(cases)
    assert [row.doc_id for row in results if row.kept] == [0]
    assert [row.doc_id for row in results if row.base_failed] == [1, 2]


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    docs = documents(
        spark, [(n_words, random_text(1, n_words)) for n_words in range(6)]
    )
    assert sorted(
        row_multiset(
            evaluate_quality(docs, [QualityRule("n_words", 2, 4)]).where("kept"),
            "doc_id",
        )
    ) == [(2,), (3,), (4,)]
    assert evaluate_quality(docs, []).where("kept").count() == 6
    with pytest.raises(ValueError, match="wit"):
        evaluate_quality(docs, [QualityRule("wit", least=1)])


def test_runs_in_a_single_pass_without_repeated_tokenization(spark, realistic):
    plan = get_executed_plan(
        evaluate_quality(spark.read.parquet(f"{realistic}/documents.parquet")).where(
            "kept"
        )
    )
    assert plan.count("regexp_extract_all(coalesce(text") == 3
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))


def test_report_matches_reference_sql_and_quality_labels(spark, realistic):
    report = quality_report(spark, realistic)
    docs = read_corpus(spark, realistic, "documents")
    assert row_multiset(report, *BASE_COLUMNS) == run_statement(
        "word_and_repetition_counts", documents=docs
    )
    labelled = report.where("n_words >= 50").join(
        read_corpus(spark, realistic, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1


def test_empty_table(spark):
    assert not evaluate_quality(documents(spark, [])).collect()
