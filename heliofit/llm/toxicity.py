"""Score toxicity with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A bounded sample of the labelled documents is partitioned into shards. Each task trains on one shard
(McMahan et al., "Ad click prediction: a view from the trenches", 2013), and Spark averages the
weights across shards. The L1 penalty leaves a few hundred nonzero weights, so scoring is a single
scan with a copy of the model in every task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from heliofit.llm.batches import (
    LETTER,
    NUMBER,
    as_characters,
    character_classes,
    chunks,
    count_distinct,
    find_runs,
    hash_spans,
    map_texts,
    lengths_to_offsets,
    owners,
    splitmix64,
)
from heliofit.llm.frames import sample_per_class, row_struct, text_or_empty
from heliofit.session import checkpoint, checkpoint_with_totals

# Features include single words and word pairs at these distances: bigrams and one-skip bigrams.
PAIR_DISTANCES = (1, 2)
# Longer words also emit a prefix of this length as a stem, so inflections share a feature.
STEM_LENGTH = 5
SHARD_BYTES = 16 << 20
DOCS_PER_STEP = 32
_PREFILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class Training:
    """Hyperparameters for training the classifier.

    Attributes:
        sample_size: maximum number of training documents per class.
        epochs: number of passes over each shard.
        alpha, beta: a weight's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: regularisation penalties per epoch. A feature's weight stays zero until it explains
            more than ``l1`` documents' worth of error.
        monotone: disallow negative weights, so that harmless text can't mask a toxic passage.
    """

    sample_size: int = 10_000
    epochs: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    monotone: bool = True


class ToxicityModel(NamedTuple):
    """A sparse linear model: sorted feature hashes, their nonzero weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a classifier to predict ``labels.toxic`` (0 or 1) from text, joining on ``doc_id``.

    Null or invalid labels and null or unmatched ids are ignored. An id with both labels is treated
    as toxic, and texts are deduplicated. With fewer than two classes, every text gets the same
    score: close to the only label, or just under 0.5 if there are no labels.
    """
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    doc_labels = checkpoint(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_sizes = {
        str(label): n for label, n in doc_labels.groupBy("label").count().collect()
    }
    if len(class_sizes) < 2:
        odds = (class_sizes.get("1", 0) + 0.5) / (class_sizes.get("0", 0) + 0.6)
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), math.log(odds))

    sampled_labels = sample_per_class(doc_labels, class_sizes, config.sample_size)
    texts = docs.select("doc_id", _valid_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples, (n_bytes,) = checkpoint_with_totals(
        texts.groupBy("text").agg(F.max("label").alias("label")),
        F.sum(octet_length("text")),
    )
    n_shards = n_bytes // SHARD_BYTES + 1
    char_classes = character_classes()

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, char_classes, config)

    text_hash = xxhash64("text")
    weight_totals = (
        examples.withColumns(
            {"ticket": text_hash, "shard": pmod(text_hash, n_shards).cast("int")}
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train, "feature bigint, weight double")
        .groupBy("feature")
        .agg(F.sum("weight").alias("total"), count("*").alias("n_shards"))
        .toArrow()
        .sort_by("feature")
    )
    weights = weight_totals["total"].to_numpy() / weight_totals["n_shards"][0].as_py()
    return ToxicityModel(
        weight_totals["feature"].to_numpy()[1:].astype(np.uint32),
        weights[1:],
        weights[0],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means more likely to be toxic.

    The score depends only on the full text, so identical texts get the same score. Texts that are
    null, empty or have no words are scored on the bias alone. An existing ``score`` column is
    replaced, and empty input gives empty output.
    """
    char_classes = character_classes()
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[model.features % _PREFILTER_SIZE] = True

    def score(texts: pa.Array) -> pa.Array:
        text_indices, features = _extract_hashed_features(texts, char_classes)
        candidates = np.flatnonzero(prefilter[features % _PREFILTER_SIZE])
        text_indices, features = _distinct(
            text_indices[candidates], features[candidates]
        )
        weight_indices, is_known = _lookup_sorted(model.features, features)
        weight_sums = np.bincount(
            text_indices[is_known], model.weights[weight_indices], len(texts)
        )
        return pa.array(_logistic(model.bias + weight_sums))

    return docs.withColumn("score", map_texts(_valid_text(), score, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select(row_struct(), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _extract_hashed_features(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's text index and 32-bit hash. Words are lowercased alphanumeric runs."""
    data, byte_offsets, code_points, text_offsets = as_characters(pc.utf8_lower(texts))
    categories = char_classes[code_points]
    starts, ends, word_offsets = find_runs(
        (categories == LETTER) | (categories == NUMBER), text_offsets
    )
    word_hashes = hash_spans(data, byte_offsets[starts], byte_offsets[ends])
    word_to_text = owners(word_offsets)
    long_words = np.flatnonzero(ends - starts > STEM_LENGTH)
    stem_hashes = hash_spans(
        data,
        byte_offsets[starts[long_words]],
        byte_offsets[starts[long_words] + STEM_LENGTH],
    )
    text_indices = [word_to_text, word_to_text[long_words]]
    hashes = [word_hashes, stem_hashes]
    for distance in PAIR_DISTANCES:
        same_text = word_to_text[distance:] == word_to_text[:-distance]
        text_indices.append(word_to_text[distance:][same_text])
        hashes.append(
            (splitmix64(word_hashes[:-distance] + distance) + word_hashes[distance:])[
                same_text
            ]
        )
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 32).astype(
        np.uint32
    )


def _distinct(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = count_distinct(text_indices << 32 | features)
    return pairs >> 32, pairs.astype(np.uint32)


def _lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in ``sorted_values``, and a mask of those keys."""
    indices = np.searchsorted(sorted_values, keys)
    is_found = indices < len(sorted_values)
    is_found[is_found] = sorted_values[indices[is_found]] == keys[is_found]
    return indices[is_found], is_found


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _train_shard(
    shard: pa.Table, char_classes: np.ndarray, config: Training
) -> pa.Table:
    """Train on one shard and return the nonzero weights, with the bias as feature -1."""
    shard = shard.sort_by("ticket")
    labels = shard["label"].to_numpy()
    features_per_text = []
    for texts in chunks(shard["text"].combine_chunks()):
        text_indices, features = _distinct(
            *_extract_hashed_features(texts, char_classes)
        )
        features_per_text += np.split(
            features, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )

    # Drop features too rare for their gradients to exceed the L1 penalty; they need no state.
    features, doc_frequencies = count_distinct(np.concatenate(features_per_text))
    features = features[doc_frequencies > config.l1]
    batches = []
    for start in range(0, len(labels), DOCS_PER_STEP):
        batch_features = features_per_text[start : start + DOCS_PER_STEP]
        unique_features, column = np.unique(
            np.concatenate(batch_features), return_inverse=True
        )
        weight_indices, is_known = _lookup_sorted(features, unique_features)
        row = owners(lengths_to_offsets([len(hashes) for hashes in batch_features]))[
            is_known[column]
        ].astype(np.int16)
        column = (np.cumsum(is_known, dtype=np.int32) - 1)[column[is_known[column]]]
        batches.append(
            _MiniBatch(
                labels[start : start + DOCS_PER_STEP], weight_indices, row, column
            )
        )

    weights, bias = _train_ftrl(batches, len(features), config)
    # Shift the bias halfway to equal priors, so the minority class needs less evidence to reach 0.5.
    bias += math.log((len(labels) - labels.sum() + 1) / (labels.sum() + 1)) / 2
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": np.append(-1, features[nonzero]),
            "weight": [bias, *weights[nonzero]],
        }
    )


class _MiniBatch(NamedTuple):
    """A batch of texts as a sparse binary matrix. ``slots`` maps its columns to weight indices."""

    labels: np.ndarray
    slots: np.ndarray
    row: np.ndarray
    column: np.ndarray


def _train_ftrl(
    batches: list[_MiniBatch], n_features: int, config: Training
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with FTRL-proximal. The bias is stored last and is not penalised."""
    z = np.zeros(n_features + 1)
    sqrt_n = np.zeros(n_features + 1)

    def compute_weights(weight_indices: np.ndarray, n_epochs: float) -> np.ndarray:
        penalty_scale = np.append(np.full(len(weight_indices) - 1, n_epochs), 0)
        active_z = z[weight_indices]
        if config.monotone:
            active_z[:-1] = np.minimum(active_z[:-1], 0)
        thresholded = np.maximum(np.abs(active_z) - config.l1 * penalty_scale, 0)
        inverse_rate = (
            config.beta + sqrt_n[weight_indices]
        ) / config.alpha + config.l2 * penalty_scale
        return -np.sign(active_z) * thresholded / inverse_rate

    for epoch in range(1, config.epochs + 1):
        for labels, weight_indices, row, column in batches:
            weight_indices = np.append(weight_indices, n_features)
            weights = compute_weights(weight_indices, epoch)
            logits = weights[-1] + np.bincount(row, weights[column], len(labels))
            errors = _logistic(logits) - labels
            gradient = np.append(np.bincount(column, errors[row]), errors.sum())
            old_sqrt_n = sqrt_n[weight_indices]
            sqrt_n[weight_indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[weight_indices] += (
                gradient - (new_sqrt_n - old_sqrt_n) / config.alpha * weights
            )
    weights = compute_weights(np.arange(n_features + 1), config.epochs)
    return weights[:-1], weights[-1]
