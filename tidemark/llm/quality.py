"""Threshold-based text quality rules, compiled into a single projection of built-in Spark expressions.

The rules are based on Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import bind_once, null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that for it as was with be by on not this are or at from have an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec il ce",
    "es": "de la que el en y a los del se las por un para con no una su al es lo como",
    "sv": "och i att det som en på är av för med till den har inte om ett",
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds for a metric. Violating a base rule also sets ``base_failed``."""

    measure: str
    least: float | None = None
    most: float | None = None
    is_base: bool = False


QUALITY_RULES = (
    QualityRule("n_words", least=50, is_base=True),
    QualityRule("repeat_word_ratio", most=0.5, is_base=True),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("capital_ratio", most=0.3),
    QualityRule("letter_ratio", least=0.6),
    QualityRule("stop_word_ratio", least=0.05),
    QualityRule("dup_line_ratio", most=0.4),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
RATIO_DEFINITIONS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letter_ratio": ("n_letters", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics and evaluate ``rules`` for every input row.

    Returns ``doc_id``, the metrics in ``COUNT_COLUMNS`` and ``RATIO_DEFINITIONS``, ``failed_rules``, ``base_failed``
    and ``kept``.

    Words are split on ASCII whitespace and blank lines are ignored. Null or empty text has no words, and a ratio with
    a zero denominator is 0. Each row is evaluated independently in O(n log n) time for n words, without a shuffle.

    Other columns are ignored. Empty input returns an empty result.
    """
    if unknown := {rule.measure for rule in rules} - {
        *COUNT_COLUMNS,
        *RATIO_DEFINITIONS,
    }:
        raise ValueError(f"No such measure: {', '.join(sorted(unknown))}")
    text = null_to_empty("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    counts = bind_once(
        tokenized,
        lambda doc: _compute_counts(text, doc["words"], doc["lines"], stop_words),
    )
    # The generator blocks predicate pushdown, which would otherwise copy the whole expression into downstream filters.
    return docs.select(
        "doc_id",
        F.inline_outer(
            F.array(
                bind_once(counts, lambda doc_counts: _evaluate_rules(doc_counts, rules))
            )
        ),
    )


def _build_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return _build_struct({name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once in the text."""
    n_trigrams = F.size(words) - 2
    trigrams = F.transform(
        F.slice(words, 1, n_trigrams),
        lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2]),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_trigrams, i - 1)["window"],
                F.get(sorted_trigrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda start, i: F.least(F.lit(3), start - F.get(starts, i - 1))
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(trigrams: Column) -> Column:
        sorted_trigrams = F.sort_array(
            F.transform(
                trigrams,
                lambda trigram, i: _build_struct({"window": trigram, "start": i}),
            )
        )
        all_distinct = F.size(F.array_distinct(trigrams)) == n_trigrams
        return F.when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(sorted_trigrams, find_duplicate_starts), count_covered_words
            )
        )

    return F.when(n_trigrams > 1, bind_once(trigrams, count_repeats)).otherwise(0)


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    metrics = {name: counts[name] for name in COUNT_COLUMNS}
    for name, (numerator, denominator) in RATIO_DEFINITIONS.items():
        metrics[name] = F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )

    def get_failed_rules(selected_rules: Sequence[QualityRule]) -> Column:
        names = [
            F.when(_violates_rule(rule, metrics[rule.measure]), rule.measure)
            for rule in selected_rules
        ]
        return F.array_compact(F.array(*names).cast("array<string>"))

    base_failed = F.size(get_failed_rules([rule for rule in rules if rule.is_base])) > 0
    failed_rules = get_failed_rules(rules)
    return _build_struct(
        {
            **metrics,
            "failed_rules": failed_rules,
            "base_failed": base_failed,
            "kept": F.size(failed_rules) == 0,
        }
    )


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    """Check whether ``value`` is out of bounds. A missing bound compares as null, which does not count as a violation."""
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))
