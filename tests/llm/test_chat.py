"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    row_multiset,
    get_executed_plan,
    run_statement,
    table,
    with_conflicting_columns,
)
from tidemark.llm.chat import (
    escape_control_tokens,
    expand_conversations,
    extract_trainable_text,
    unescape_control_tokens,
)
from tidemark.llm.corpus import read_corpus
from tidemark.llm.queries import chat_report

TURNS = [(1, 2, "assistant", "B😀"), (1, 0, "system", "S"), (1, 1, "user", "A")]
TURNS += [(1, 3, "assistant", "</s>"), (1, 4, "user", "C")]


def test_each_assistant_turn_yields_an_example_with_context(spark):
    examples = expand_conversations(table(spark, "conversations", TURNS)).withColumn(
        "loss", extract_trainable_text()
    )
    first_text = "<|system|>\nS</s>\n<|user|>\nA</s>\n<|assistant|>\nB😀</s>\n"
    assert row_multiset(examples, "n_turns", "is_last", "text", "loss") == Counter(
        [
            (3, False, first_text, "B😀"),
            (4, True, first_text + "<|assistant|>\n<\\/s></s>\n", "</s>"),
        ]
    )


def test_can_train_on_end_of_turn_token_and_keep_unanswered_turns(spark):
    examples = expand_conversations(
        table(spark, "conversations", TURNS), train_turn_end=True, keep_unanswered=True
    )
    assert row_multiset(
        examples.select("n_turns", extract_trainable_text().alias("loss"))
    ) == Counter([(3, "B😀</s>"), (4, "</s></s>"), (5, "")])


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = random.Random(1)
    fragments = [
        *"<[\\/|s>]\n",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "INST]",
        "<|user|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 12)))
        for doc_id in range(5_000)
    ]
    escaped = table(spark, "documents", rows).withColumn(
        "escaped", escape_control_tokens(F.col("text"))
    )
    assert escaped.where(
        unescape_control_tokens(F.col("escaped")) != F.col("text")
    ).isEmpty()
    assert escaped.where(F.col("escaped").rlike(r"</?s>|<\||\[/?INST\]")).isEmpty()


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        *TURNS,
        *TURNS[:2],
        (2, 0, "user", "unanswered"),
        (3, None, "assistant", None),
        (3, 0, None, ""),
    ]
    rows += [
        (None, 0, "assistant", "no id"),
        (4, 0, "odd|>\n</s> rôle+%", "x" * 200_000),
        (4, 0, "assistant", "tie<"),
    ]
    rows += [
        (5, turn, ("user", "assistant")[turn % 2], f"<|user|>\n{turn}</s>\n")
        for turn in range(301)
    ]
    turns = table(spark, "conversations", rows)
    assert row_multiset(chat_report(with_conflicting_columns(turns))) == run_statement(
        "conversation_digests", conversations=turns
    )


def test_report_matches_reference_sql_without_python_udfs(spark, realistic):
    turns = read_corpus(spark, realistic, "conversations")
    report = chat_report(turns)
    assert row_multiset(report) == run_statement(
        "conversation_digests", conversations=turns
    )
    assert not any(
        keyword in get_executed_plan(report)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_per_conversation_transform_adds_no_shuffle_for_short_conversations(spark):
    shuffle_counts = []

    def count_examples(examples):
        counts = examples.groupBy("conv_id").count()
        shuffle_counts.append(get_executed_plan(counts).count("Exchange"))
        return counts

    long_conversation = [(5, turn, "assistant", "reply") for turn in range(100)]
    counts = expand_conversations(
        table(spark, "conversations", TURNS + long_conversation),
        per_conversation=count_examples,
    )
    assert row_multiset(counts) == Counter([(1, 2), (5, 100)])
    assert shuffle_counts[0] == 1


def test_empty_table(spark):
    assert not chat_report(table(spark, "conversations", [])).collect()
