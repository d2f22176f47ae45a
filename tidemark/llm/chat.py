"""Chat formatting by prefix-target expansion, using only native Spark expressions.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Control tokens inside a text are
escaped with a backslash after their first character, so ``</s>`` becomes ``<\\/s>``. Tokens that already have
backslashes there get one more, which makes the escaping reversible. Roles are percent-encoded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import null_to_empty
from tidemark.operators.relational import union_all
from tidemark.operators.skew import get_shuffle_partitions

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# Matches what follows the first character of <|, <s>, </s>, [INST] and [/INST]. The template does not use all of
# these tokens, but tokenizers reserve them.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]))"

EXAMPLES_PER_ROW = 32


def escape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def expand_conversations(
    turns_df: DataFrame,
    target_role: str = "assistant",
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one training example for each reply in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    An example's ``text`` is the reply preceded by all ``n_turns`` - 1 earlier turns. The loss mask covers only the
    code points in ``[loss_start, loss_end)``: the reply and, with ``train_turn_end``, its end-of-turn token.
    ``is_last`` flags the longest example of a conversation. With ``keep_unanswered``, a conversation that does
    not end in a reply gets a final example with all its turns and an empty loss mask.

    Null roles and texts are treated as empty. Turns are ordered by number with nulls last, then by role and text.
    Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Each conversation is aggregated
    into a single row, which is no larger than its last example. The total size of its examples is quadratic in its
    length, so long conversations are expanded across multiple tasks.

    Pass a downstream transform that groups the examples by ``conv_id`` as ``per_conversation``. It runs while the
    examples of regular conversations are still colocated, so only those of long conversations are shuffled.

    Other columns are ignored, and empty input returns an empty result.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role, text)
        )
    )
    # Partial aggregation would not shrink the shuffle, and repartitioning first lets both branches below reuse it.
    grouped = (
        turns_df.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .groupBy("conv_id")
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        keep_final_turn = F.lit(keep_unanswered) & (index == F.size("turns") - 1)
        return F.when((turn["role"] == target_role) | keep_final_turn, index + 1)

    conversations_df = grouped.agg(sorted_turns.alias("turns")).select(
        "conv_id",
        F.transform("turns", _render_turn).alias("rendered"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
    )
    return union_all(
        per_conversation(_build_examples(df, target_role, train_turn_end))
        for df in _split_long_conversations(conversations_df)
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(rendered: Column) -> Column:
        header_end = F.instr(rendered, ROLE_END)
        role = F.substring(
            rendered, len(ROLE_START) + 1, header_end - len(ROLE_START) - 1
        )
        body = F.substr(rendered, header_end + len(ROLE_END))
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape_control_tokens(body).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape_control_tokens(F.substring("text", start + 1, end - start))


def _render_role_header(role: Column) -> Column:
    return F.concat(F.lit(ROLE_START), F.url_encode(role), F.lit(ROLE_END))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        _render_role_header(turn["role"]),
        escape_control_tokens(turn["text"]),
        F.lit(TURN_END),
    )


def _split_long_conversations(
    conversations_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return regular conversations unshuffled, and long ones repartitioned in chunks with the turns each needs."""
    conversations_df = conversations_df.withColumn("last_end", F.array_max("ends"))
    is_long = F.size("ends") > EXAMPLES_PER_ROW
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(EXAMPLES_PER_ROW))
    chunks_df = (
        conversations_df.where(is_long)
        .withColumn(
            "ends",
            F.explode(
                F.transform(
                    chunk_starts, lambda start: F.slice("ends", start, EXAMPLES_PER_ROW)
                )
            ),
        )
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("ends")))
        .repartition(get_shuffle_partitions(conversations_df), "conv_id", "ends")
    )
    return conversations_df.where(~is_long), chunks_df


def _build_examples(
    conversations_df: DataFrame, target_role: str, train_turn_end: bool
) -> DataFrame:
    """Build one example per element of ``ends``: the ``rendered`` turns up to that position and the loss mask range."""
    examples_df = conversations_df.select(
        "conv_id", "rendered", "last_end", F.explode("ends").alias("n_turns")
    )
    examples_df = examples_df.select(
        "conv_id",
        F.col("n_turns").cast("long").alias("n_turns"),
        (F.col("n_turns") == F.col("last_end")).alias("is_last"),
        F.array_join(F.slice("rendered", 1, F.col("n_turns") - 1), "").alias("context"),
        F.element_at("rendered", F.col("n_turns")).alias("target"),
    )
    header = _render_role_header(F.lit(target_role))
    is_reply = F.col("target").startswith(header)
    context_len = F.length("context")
    target_len = F.length("target")
    excluded_suffix_len = len("\n" if train_turn_end else TURN_END)
    return examples_df.select(
        "conv_id",
        "n_turns",
        "is_last",
        F.concat("context", "target").alias("text"),
        (context_len + F.when(is_reply, F.length(header)).otherwise(target_len))
        .cast("long")
        .alias("loss_start"),
        (context_len + target_len - F.when(is_reply, excluded_suffix_len).otherwise(0))
        .cast("long")
        .alias("loss_end"),
    )
