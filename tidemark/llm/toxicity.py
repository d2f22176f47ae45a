"""Toxicity scoring with a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

Each category has a logistic regression over the words and word stems of a text, plus the predicted probabilities of
the preceding categories. Training uses out-of-fold predictions for those probabilities, so later models weight them
by how well they generalize. Word features are binary and can only increase a score, so a toxic passage cannot be
diluted by any amount of surrounding benign text.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import tokenize_words, hash_byte_ranges, slice_batches
from tidemark.llm.corpus import null_to_empty, text_key, select_texts
from tidemark.llm.logistic import Design, LogisticModel, fit_logistic
from tidemark.scratch import stage

STEM_BYTES = (4, 7)
# Feature selection thresholds: the odds ratio and z-score a feature needs for at least one category.
MIN_ODDS_RATIO, MIN_EXCESS = 8, 4

# Keywords that assign an abuse category to texts already labeled toxic.
CATEGORY_WORDS = {
    "insult": "idiot moron stupid dumb fool clown loser imbecile jerk",
    "contempt": "trash scum garbage vermin filth worthless pathetic disgusting",
    "threat": "kill murder stab shoot strangle",
}
CATEGORIES = (*CATEGORY_WORDS, "veiled", "toxic")

_EXAMPLES_SCHEMA = "key bigint, labels array<int>, features array<bigint>"


class ClassifierChain(NamedTuple):
    """The selected feature hashes and one model per category, in prediction order."""

    vocabulary: pa.Array
    links: dict[str, LogisticModel]


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> DataFrame:
    """Sample up to ``max_rows`` labels by hash and return their documents' ``text`` and 0/1 ``CATEGORIES`` columns.

    The input labels only indicate whether a document is ``toxic``; null labels are dropped. A toxic document is
    assigned every category whose keywords it contains, or ``veiled`` if it contains none.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    patterns = {
        name: rf"(?i)\b(?:{'|'.join(words.split())})s?\b"
        for name, words in CATEGORY_WORDS.items()
    }
    category_flags = {
        name: F.col("toxic") & F.col("text").rlike(pattern)
        for name, pattern in patterns.items()
    }
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(category_flags)
    )
    sample = sample.withColumn("veiled", F.col("toxic") & ~F.greatest(*CATEGORY_WORDS))
    return sample.select("text", *(F.col(name).cast("int") for name in CATEGORIES))


def train_classifier_chain(
    sample: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    max_rows: int = 30_000,
    n_features: int = 4_096,
    n_folds: int = 3,
    penalty: float = 0.1,
) -> ClassifierChain:
    """Fit a classifier chain on rows with ``text`` and one 0/1 column per category, treating null as 0.

    Near-duplicates with identical labels are approximately deduplicated. Spark selects up to ``n_features`` features
    most associated with a category. The models are then fitted on those binary features for at most ``max_rows``
    texts, with a ridge ``penalty``. A category with no positive examples is never predicted.
    """
    labels = F.array(
        *(F.coalesce(F.col(name).cast("int"), F.lit(0)) for name in categories)
    ).alias("labels")
    rows = sample.select(
        text_key("text").alias("key"), labels, null_to_empty("text").alias("text")
    )
    featurized = rows.mapInArrow(
        _featurize_batches, f"{_EXAMPLES_SCHEMA}, family bigint"
    )
    # Deduplicate by MinHash, or every word in a heavily duplicated toxic text would look toxic.
    duplicate_groups = featurized.withColumn(
        "features", F.array_distinct("features")
    ).groupBy("family", "labels")
    deduplicated = duplicate_groups.agg(
        F.min("key").alias("key"), F.min_by("features", "key").alias("features")
    )
    examples = stage(deduplicated.select("key", "labels", "features"))

    vocabulary = _select_features(examples, len(categories), n_features)
    max_key = (
        examples.select("key")
        .orderBy("key")
        .limit(max_rows)
        .agg(F.max("key"))
        .first()[0]
    )
    table = (
        examples.where(F.col("key") <= F.lit(max_key))
        .mapInArrow(partial(_index_feature_batches, vocabulary), _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by("key")
    )
    features = table["features"].combine_chunks()
    nonzero_indices = (
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
    )
    design = Design(*nonzero_indices, len(vocabulary), np.zeros((len(table), 0)))
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
        .T
    )
    folds = table["key"].to_numpy() % n_folds

    models = {}
    for name, target in zip(categories, targets):
        models[name] = fit_logistic(design, target, penalty)
        if len(models) < len(categories):
            design = design.extended(
                predict_out_of_fold(design, target, folds, penalty)
            )
    return ClassifierChain(vocabulary, models)


def predict_out_of_fold(
    design: Design, target: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    predictions = np.zeros(len(target))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = fit_logistic(design.where(~held_out), target[~held_out], penalty)
        predictions[held_out] = model.predict(design.where(held_out))
    return predictions


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.25
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` probability per model, and ``is_toxic`` from the last model for each row.

    Full texts are scored row by row, without a shuffle. A null or empty text gets the base rate of texts with no
    vocabulary features. The default ``threshold`` assumes a false negative costs three times a false positive.

    Other columns are ignored, and empty input returns an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            features = _lookup_feature_indices(
                _hash_features(batch["text"]), chain.vocabulary
            )
            n_features = len(chain.vocabulary)
            flat_indices = np.unique(
                features.value_parent_indices().to_numpy() * n_features
                + features.values.to_numpy()
            )
            design = Design(
                *np.divmod(flat_indices, n_features),
                n_features,
                np.zeros((len(batch), 0)),
            )
            for model in chain.links.values():
                design = design.extended(model.predict(design))
            yield pa.record_batch(
                [batch["doc_id"], *design.dense.T.round(6)], ["doc_id", *score_cols]
            )

    score_cols = [f"p_{name}" for name in chain.links]
    scores = select_texts(docs).mapInArrow(
        score_batches,
        ", ".join(["doc_id bigint", *(f"`{name}` double" for name in score_cols)]),
    )
    return scores.withColumn("is_toxic", F.col(score_cols[-1]) > threshold)


def _select_features(
    examples: DataFrame, n_categories: int, n_features: int
) -> pa.Array:
    """Select the top features by their highest z-score against any category's base rate."""
    n_examples, *positive_counts = examples.agg(
        F.count("*"), *_label_sums(n_categories)
    ).first()
    base_rates = [((n or 0) + 1) / (n_examples + 2) for n in positive_counts]
    n_texts = F.count("*")

    def z_score(n_positive: Column, base_rate: float) -> Column:
        meets_odds_ratio = n_positive * (
            1 - base_rate
        ) >= MIN_ODDS_RATIO * base_rate * (n_texts - n_positive)
        return F.when(
            meets_odds_ratio,
            (n_positive - base_rate * n_texts)
            / F.sqrt(base_rate * (1 - base_rate) * n_texts + 0.25),
        )

    z_scores = map(z_score, _label_sums(n_categories), base_rates)
    by_feature = examples.select(
        "labels", F.explode("features").alias("feature")
    ).groupBy("feature")
    feature_scores = by_feature.agg(F.array_max(F.array(*z_scores)).alias("excess"))
    top_features = (
        feature_scores.where(F.col("excess") > MIN_EXCESS)
        .orderBy(F.desc("excess"), "feature")
        .take(n_features)
    )
    return pa.array([row.feature for row in top_features], pa.int64())


def _label_sums(n_categories: int) -> list[Column]:
    return [F.sum(F.col("labels")[i]) for i in range(n_categories)]


def _hash_features(texts: pa.Array) -> pa.ListArray:
    """Hash every word and its ``STEM_BYTES`` prefixes, returning one list per text."""
    words = tokenize_words(texts)
    stems = [
        ~hash_byte_ranges(words.data, words.starts, np.minimum(words.lengths, size))
        for size in STEM_BYTES
    ]
    hashes = np.column_stack([words.hashes(), *stems])
    return pa.ListArray.from_arrays(
        hashes.shape[1] * words.bounds, hashes.view(np.int64).ravel()
    )


def _lookup_feature_indices(
    features: pa.ListArray, vocabulary: pa.Array
) -> pa.ListArray:
    """Map feature hashes to vocabulary indices, dropping out-of-vocabulary features."""
    indices = pc.index_in(features.flatten(), vocabulary)
    valid_positions = np.flatnonzero(indices.is_valid().to_numpy(zero_copy_only=False))
    offsets = features.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        np.searchsorted(valid_positions, offsets - offsets[0]),
        indices.take(valid_positions).cast(pa.int64()),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = tokenize_words(batch["text"])
        minhashes = [
            _compute_minhash(hashes)
            for hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        featurized = batch.drop_columns("text").append_column(
            "features", _hash_features(batch["text"])
        )
        yield featurized.append_column("family", pa.array(minhashes, pa.int64()))


def _compute_minhash(word_hashes: np.ndarray) -> int:
    """Return the minimum word trigram hash, which near-duplicates are likely to share."""
    trigram_hashes = (
        word_hashes[:-2] + 3 * word_hashes[1:-1] + 9 * word_hashes[2:]
        if len(word_hashes) > 2
        else word_hashes.sum(keepdims=True)
    )
    return trigram_hashes.view(np.int64).min()


def _index_feature_batches(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns("features").append_column(
            "features", _lookup_feature_indices(batch["features"], vocabulary)
        )
