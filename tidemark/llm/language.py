"""Language identification by Bayesian fusion of text features and source metadata.

    posterior ∝ host prior × text likelihood × declared language odds × top-level domain (TLD) odds

The text likelihood is naive Bayes over byte 4-grams. The classes are the trained languages plus ``und``, which has
a uniform 4-gram distribution and is therefore predicted for text that matches no trained language.
"""

import math
from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import lengths_to_offsets, flatten, slice_batches
from tidemark.llm.corpus import bind_once, null_to_empty, text_key, anti_join_docs
from tidemark.operators.skew import salted_join
from tidemark.scratch import stage

UNDETERMINED_LANGUAGE = "und"
NGRAM_BYTES = 4
FEATURE_BITS = 17
# Maximum number of languages whose 4-gram tables a task holds in memory at once.
LANGUAGES_PER_BLOCK = 128
# Smoothing weight: the expected fraction of a language's 4-grams not seen in training.
BACKGROUND_WEIGHT = 0.05

# Country-code TLDs in which each language is dominant.
TLDS_BY_LANGUAGE = {
    "de": "de at",
    "en": "uk us au nz ie",
    "es": "es mx ar cl pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "zh": "cn tw",
}


class LanguageModel(NamedTuple):
    """Log-likelihood ratios against ``und`` for each language and hashed 4-gram."""

    languages: list[str]
    log_ratios: np.ndarray


class FusionConfig(NamedTuple):
    """Evidence weights and confidence threshold.

    ``smoothing`` is a pseudocount: the number of texts a host or domain needs to outweigh its parent's prior.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.65


def train_language_model(
    docs: DataFrame, rows_per_language: int = 5_000
) -> LanguageModel:
    """Fit the text likelihoods on documents with a ``lang`` label.

    Each language is trained on a sample of about ``rows_per_language`` documents, or on all of them if it has
    fewer. Training and scoring take one pass per block of languages. With no labelled rows, the model is empty.
    """
    labelled_df = docs.where(F.col("lang") != UNDETERMINED_LANGUAGE)
    doc_counts = dict(labelled_df.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    log_ratios = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    for start in range(0, len(languages), LANGUAGES_PER_BLOCK):
        block = slice(start, start + LANGUAGES_PER_BLOCK)
        log_ratios[block] = _train_block(
            labelled_df, languages[block], doc_counts, rows_per_language
        )
    return LanguageModel(languages, log_ratios)


def _train_block(
    docs: DataFrame,
    languages: list[str],
    doc_counts: dict[str, int],
    rows_per_language: int,
) -> np.ndarray:
    counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    lang_idx = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    bucket = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.get(F.lit([doc_counts[lang] for lang in languages]), lang_idx),
    )
    sampled_df = docs.where((lang_idx >= 0) & (bucket < rows_per_language))
    train_df = sampled_df.select(
        lang_idx.alias("lang"), null_to_empty("text").alias("text")
    )
    counts_df = (
        train_df.mapInArrow(
            partial(_count_ngrams, counts.size), "cell bigint, n bigint"
        )
        .groupBy("cell")
        .sum("n")
    )
    cell_idx, cell_counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts.flat[cell_idx] = cell_counts
    ratios = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-9)
    return np.log((1 - BACKGROUND_WEIGHT) * ratios + BACKGROUND_WEIGHT)


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Build evidence rows for plain documents, which have no declared language or URL. ``source`` is used as the host."""
    return docs.select(
        "doc_id",
        text_key("text").alias("text_key"),
        null_to_empty("text").alias("text"),
        F.lit(None).cast("string").alias("declared"),
        F.lower("source").alias("host"),
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract each web page's visible text, the language declared in its ``html`` tag, and its host."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,8};"
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b"""
    host_pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*)"
    return pages.select(
        "page_id",
        F.regexp_replace(null_to_empty("html"), markup_pattern, " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", lang_pattern, 1)), F.lit("")).alias(
            "declared"
        ),
        F.btrim(F.lower(F.regexp_extract("url", host_pattern, 1)), F.lit(".")).alias(
            "host"
        ),
    )


def identify_languages(
    evidence: DataFrame,
    keys: list[str],
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Predict the language of each row from its ``text``, ``declared`` and ``host`` columns.

    Returns the ``keys`` columns plus ``language``, ``confidence`` and ``kept``.

    The host prior is the leave-one-out mean of the text-only probabilities for that host, so a row's own text is
    not counted twice. It is smoothed towards the other hosts in the domain, which are smoothed towards the corpus.
    Rows without a host use the corpus prior. A declared or TLD language unknown to the model counts towards ``und``.

    Text that is null, empty or has no letters is ``und`` with confidence 0. A row is kept if its language is in
    ``wanted`` (default: all except ``und``) and it meets the confidence threshold. Ties are broken alphabetically.

    Other columns are ignored. Empty input returns an empty result.
    """
    classes = [*model.languages, UNDETERMINED_LANGUAGE]
    input_df = evidence.select(
        F.struct(*keys).alias("keys"),
        "declared",
        null_to_empty("host").alias("host"),
        "text",
    )
    scored_df = _compute_log_likelihoods(input_df, model)
    scored_df = stage(scored_df.withColumn("vote", _softmax(F.col("log_likelihoods"))))

    joined_df = salted_join(
        scored_df,
        _aggregate_host_votes(scored_df, len(classes), config.smoothing),
        ["host"],
        ["keys"],
    )
    has_host = (F.col("host") != "").cast("int")
    prior = F.zip_with(
        "host_votes",
        "vote",
        lambda total, vote: F.greatest(total - vote * has_host, F.lit(1e-12)),
    )
    language_by_tld = {
        tld: language
        for language, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    }
    tld_map = F.map_from_arrays(
        F.lit([*language_by_tld]), F.lit([*language_by_tld.values()])
    )
    tld_language = F.try_element_at(
        tld_map, F.regexp_extract("host", r"\.([a-z]+)$", 1)
    )

    def log_posterior(prior: Column, i: Column) -> Column:
        declared_term = F.when(
            i == _class_index(F.col("declared"), classes),
            math.log(config.declared_odds),
        ).otherwise(0.0)
        tld_term = F.when(
            i == _class_index(F.col("by_suffix"), classes), math.log(config.suffix_odds)
        ).otherwise(0.0)
        return F.log(prior) + F.col("log_likelihoods")[i] + declared_term + tld_term

    posterior = F.when(
        F.col("vote").isNotNull(), _softmax(F.transform(prior, log_posterior))
    )
    posterior_df = joined_df.withColumn("by_suffix", tld_language).select(
        "keys", posterior.alias("posterior")
    )
    max_prob = F.array_max("posterior")
    language = F.get(
        F.lit(classes), F.array_position("posterior", max_prob).cast("int") - 1
    )
    language, confidence = F.coalesce(
        language, F.lit(UNDETERMINED_LANGUAGE)
    ), F.coalesce(F.round(max_prob, 6), F.lit(0.0))
    is_kept = language.isin([*(model.languages if wanted is None else wanted)]) & (
        confidence >= config.min_confidence
    )
    return posterior_df.select(
        "keys.*",
        language.alias("language"),
        confidence.alias("confidence"),
        is_kept.alias("kept"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the documents that ``identify_languages`` marks as ``kept``, with all columns unchanged."""
    predictions_df = identify_languages(
        extract_document_evidence(docs), ["doc_id", "text_key"], model, config, wanted
    )
    return anti_join_docs(docs, predictions_df.where(~F.col("kept")))


def _compute_log_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``log_likelihoods``. The array starts with the ``und`` score; each block prepends its scores."""
    first_block, *rest = np.split(
        model.log_ratios,
        range(LANGUAGES_PER_BLOCK, len(model.languages), LANGUAGES_PER_BLOCK),
    )
    df = df.withColumns(
        {"text": null_to_empty("text"), "log_likelihoods": F.lit([0.0])}
    )
    for block in reversed(rest):
        df = stage(
            df.mapInArrow(
                partial(_score_texts, block, is_final=False), df.schema.toNullable()
            )
        )
    return df.mapInArrow(
        partial(_score_texts, first_block, is_final=True),
        df.drop("text").schema.toNullable(),
    )


def _aggregate_host_votes(
    scored_df: DataFrame, n_classes: int, smoothing: float
) -> DataFrame:
    """Sum the votes per host and add ``smoothing`` pseudocounts, distributed as in the rest of the host's domain."""

    def sum_votes(col_name: str) -> Column:
        return F.array(*(F.sum(F.col(col_name)[i]) for i in range(n_classes)))

    def smooth(votes: Column, parent_votes: Column) -> Column:
        return F.zip_with(
            votes, _shares(parent_votes), lambda count, prob: count + smoothing * prob
        )

    domain = F.regexp_extract(
        "host",
        r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$",
        1,
    )
    hosts_df = stage(
        scored_df.where("vote IS NOT NULL")
        .groupBy("host")
        .agg(sum_votes("vote").alias("votes"))
    )
    corpus_votes = F.lit(
        [1 + (votes or 0.0) for votes in hosts_df.agg(sum_votes("votes")).first()[0]]
    )
    hosts_df = hosts_df.withColumn("domain", domain)
    domains_df = hosts_df.groupBy("domain").agg(
        sum_votes("votes").alias("domain_votes")
    )
    sibling_votes = F.zip_with(
        "domain_votes",
        "votes",
        lambda total, count: F.greatest(total - count, F.lit(0.0)),
    )
    votes = F.when(F.col("host") == "", corpus_votes).otherwise(
        smooth(F.col("votes"), smooth(sibling_votes, corpus_votes))
    )
    return salted_join(hosts_df, domains_df, ["domain"], ["host"]).select(
        "host", votes.alias("host_votes")
    )


def _class_index(language: Column, classes: list[str]) -> Column:
    """Return the index of ``language`` in ``classes``, falling back to the last class (``und``) if it is not found."""
    return F.pmod(F.array_position(F.lit(classes), language) - 1, F.lit(len(classes)))


def _shares(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return bind_once(weights, normalize)


def _softmax(logits: Column) -> Column:
    return _shares(
        bind_once(
            logits,
            lambda xs: bind_once(
                F.array_max(xs),
                lambda x_max: F.transform(xs, lambda x: F.exp(x - x_max)),
            ),
        )
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the 4-gram ending at each byte, and the offsets of each text.

    Texts are lowercased, each run of non-letter ASCII characters is collapsed into one separator, and each text is
    left-padded with separators.
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    is_letter = (data - ord("a") < 26) | (data >= 0x80)
    keep_idx = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    data = (data * is_letter)[keep_idx]
    offsets = np.searchsorted(keep_idx, offsets)
    padded = np.concatenate(
        [np.zeros(NGRAM_BYTES - 1, np.uint8), data, np.zeros(1, np.uint8)]
    )
    ngrams = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
    for pos in range(NGRAM_BYTES - 1):
        ngrams[offsets[:-1][np.diff(offsets) > pos] + pos] &= (1 << 8 * (pos + 1)) - 1
    return ((ngrams * 0x9E3779B1) >> (32 - FEATURE_BITS)).astype(np.int64), offsets


def _count_ngrams(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_cells, np.int64)
    for batch in slice_batches(batches):
        ngrams, offsets = _hash_ngrams(batch["text"])
        np.add.at(
            counts,
            (np.repeat(batch["lang"].to_numpy(), np.diff(offsets)) << FEATURE_BITS)
            + ngrams,
            1,
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _score_texts(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch], is_final: bool
) -> Iterator[pa.RecordBatch]:
    """Prepend the scores for one block of languages to ``log_likelihoods``.

    The final pass also drops ``text`` and sets the scores to null for texts without letters.
    """
    for batch in slice_batches(batches):
        ngrams, offsets = _hash_ngrams(batch["text"])
        has_letters = np.diff(offsets) > 0
        prev_scores = (
            batch["log_likelihoods"].flatten().to_numpy().reshape(len(batch), -1)
        )
        scores = np.hstack([np.zeros((len(batch), len(log_ratios))), prev_scores])
        for lang_idx, ratios in enumerate(log_ratios):
            # Each byte appears in several 4-grams, so scale down to avoid overweighting the text against other evidence.
            scores[has_letters, lang_idx] = (
                np.add.reduceat(ratios.take(ngrams), offsets[:-1][has_letters])
                / NGRAM_BYTES
            )
        score_offsets = lengths_to_offsets(np.full(*scores.shape))
        score_lists = pa.ListArray.from_arrays(
            score_offsets, scores.ravel(), mask=pa.array(~has_letters & is_final)
        )
        columns_to_drop = (
            ["log_likelihoods", "text"] if is_final else ["log_likelihoods"]
        )
        yield batch.drop_columns(columns_to_drop).append_column(
            "log_likelihoods", score_lists
        )
