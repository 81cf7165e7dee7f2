"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams.
Document frequencies come from all labelled documents. Each language's centroids are fitted by
spherical k-means on a bounded sample, so they can represent different kinds of text in that
language. Prediction takes a single scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from heliofit.llm.batches import (
    LETTER,
    as_characters,
    character_classes,
    chunks,
    count_distinct,
    map_texts,
    owners,
)
from heliofit.llm.frames import sample_per_class, text_or_empty, with_struct_fields
from heliofit.sources.tables import collect_at_most

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 15
N_BUCKETS = 1 << BUCKET_BITS
# Every task receives all centroids, at 128 KB each.
MAX_CENTROIDS = 2048
CLUSTERING_ROUNDS = 8
# Reject predictions scoring below this fraction of the language sample's 1st-percentile cosine.
REJECTION_MARGIN = 0.75

_WORD_SEPARATOR = np.uint32(ord(" "))
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Unit ``centroids``, each with a language and rejection threshold, and per-bucket ``idf``."""

    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray


class _SparseVectors(NamedTuple):
    """A sparse matrix in CSR format, with one row per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty), np.float32)
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [self.row_sums(c.take(self.buckets) * self.values) for c in centroids]
        )


def fit_languages(
    docs: DataFrame, n_centroids: int = 4, sample_size: int = 2000
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Args:
        n_centroids: maximum centroids per language. A total above ``MAX_CENTROIDS`` is an error.
        sample_size: maximum number of distinct texts to cluster per language.
    """
    examples = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("label"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    label_counts = examples.groupBy("label").count()
    class_sizes = dict(
        collect_at_most(label_counts, MAX_CENTROIDS // n_centroids, "languages")
    )
    char_classes = character_classes()
    idf = _inverse_document_frequencies(examples, char_classes)

    def vectorise(texts: pa.Array) -> pa.Array:
        *parts, offsets = _to_unit_tfidf_vectors(texts, char_classes, idf)
        lists = [pa.ListArray.from_arrays(offsets, part) for part in parts]
        return pa.StructArray.from_arrays(lists, ["buckets", "values"])

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("ticket")
        buckets, values = (
            sample[name].combine_chunks() for name in ("buckets", "values")
        )
        vectors = _SparseVectors(
            *map(np.asarray, (buckets.values, values.values, buckets.offsets))
        )
        centroids = _spherical_kmeans(vectors, n_centroids)
        cutoff = REJECTION_MARGIN * float(
            np.quantile(vectors.cosines(centroids).max(axis=0), 0.01)
        )
        columns = [sample["label"][:1], [centroids.tobytes()], [cutoff]]
        return pa.table(columns, ["label", "centroids", "least"])

    vector = map_texts(
        col("text"), vectorise, "buckets array<bigint>, values array<float>"
    )
    fitted = sorted(
        sample_per_class(
            examples.filter(col("text").rlike(r"\p{L}")), class_sizes, sample_size
        )
        .select("label", xxhash64("text").alias("ticket"), vector.alias("vector"))
        .select("label", "ticket", "vector.*")
        .groupBy("label")
        .applyInArrow(fit_centroids, "label string, centroids binary, least double")
        .collect()
    )
    centroid_rows = [
        row for row in fitted for _ in range(len(row.centroids) // (4 * N_BUCKETS))
    ]
    centroids = np.frombuffer(b"".join(row.centroids for row in fitted), np.float32)
    return LanguageModel(
        [row.label for row in centroid_rows],
        centroids.reshape(-1, N_BUCKETS),
        np.array([row.least for row in centroid_rows]),
        idf,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_language``, its cosine similarity as ``score``, and the predicted ``language``.

    The prediction is ``und`` if the score is below the nearest centroid's rejection threshold, as
    for a language not seen in training. Both language columns are ``und``, with score 0, if the
    text is null or has no letters, or if the model is empty. Ties are broken by language name.
    The result depends only on the text, which is scored in full, so duplicate rows get the same
    result. Existing output columns are overwritten, and empty input gives empty output.
    """
    char_classes = character_classes()
    labels = pa.array([*model.languages, UNDETERMINED])
    centroids = np.vstack([model.centroids, np.zeros(N_BUCKETS, np.float32)])
    cutoffs = np.append(model.least_cosine, 0)
    idf = model.idf

    def predict(texts: pa.Array) -> pa.Array:
        vectors = _to_unit_tfidf_vectors(texts, char_classes, idf)
        unknown_idx = len(labels) - 1
        cosines = vectors.cosines(centroids)
        score = cosines.max(axis=0).astype(np.float64).clip(0, 1)
        nearest = np.where(
            np.diff(vectors.offsets) > 0, cosines.argmax(axis=0), unknown_idx
        )
        predicted = np.where(score >= cutoffs[nearest], nearest, unknown_idx)
        columns = [labels.take(nearest), pa.array(score), labels.take(predicted)]
        return pa.StructArray.from_arrays(
            columns, ["nearest_language", "score", "language"]
        )

    schema = "nearest_language string, score double, language string"
    return with_struct_fields(
        docs, map_texts(make_valid_utf8(text_or_empty()), predict, schema)
    )


def _count_ngrams(texts: pa.Array, char_classes: np.ndarray) -> _SparseVectors:
    """Count n-grams of lower-cased letters, treating each run of non-letters as one separator."""
    _, _, codepoints, offsets = as_characters(pc.utf8_lower(texts))
    codepoints = np.where(
        char_classes.take(codepoints) == LETTER, codepoints, _WORD_SEPARATOR
    )
    codepoints = np.insert(codepoints, np.repeat(offsets, 2)[1:-1], _WORD_SEPARATOR)
    text_prefix = (
        owners(offsets + 2 * np.arange(len(offsets))).astype(np.uint32) << BUCKET_BITS
    )

    # Skip n-grams with two consecutive separators, so that none crosses a text boundary.
    is_valid = codepoints != _WORD_SEPARATOR
    valid_bigrams = is_valid[1:] | is_valid[:-1]
    hashes, keys = codepoints * _GOLDEN_RATIO, []
    for length in range(1, LONGEST_NGRAM + 1):
        if length > 1:
            hashes = (hashes[:-1] ^ codepoints[length - 1 :]) * _GOLDEN_RATIO
            is_valid = (
                valid_bigrams
                if length == 2
                else is_valid[:-1] & valid_bigrams[length - 2 :]
            )
        keys.append(
            (text_prefix[: len(hashes)] | hashes >> (32 - BUCKET_BITS))[is_valid]
        )
    keys, counts = count_distinct(np.concatenate(keys))
    starts = np.searchsorted(
        keys, np.arange(len(offsets), dtype=np.uint32) << BUCKET_BITS
    )
    return _SparseVectors(
        (keys & (N_BUCKETS - 1)).astype(np.int64), counts.astype(np.float32), starts
    )


def _to_unit_tfidf_vectors(
    texts: pa.Array, char_classes: np.ndarray, idf: np.ndarray
) -> _SparseVectors:
    counts = _count_ngrams(texts, char_classes)
    weights = (1 + np.log(counts.values)) * idf.take(counts.buckets)
    norms = np.sqrt(counts.row_sums(weights**2))
    return counts._replace(values=weights / np.repeat(norms, np.diff(counts.offsets)))


def _inverse_document_frequencies(
    examples: DataFrame, char_classes: np.ndarray
) -> np.ndarray:
    """Compute the smoothed IDF of each hash bucket.

    Each task accumulates into one array, whose extra last element holds the number of texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_BUCKETS + 1, np.int64)
        for batch in batches:
            for texts in chunks(batch["text"]):
                counts = _count_ngrams(texts, char_classes)
                totals[:-1] += np.bincount(counts.buckets, minlength=N_BUCKETS)
                totals[-1] += np.count_nonzero(np.diff(counts.offsets))
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch([nonzero_idx, totals[nonzero_idx]], ["bucket", "n_texts"])

    doc_freqs = (
        examples.select("text")
        .mapInArrow(count_partition, "bucket bigint, n_texts bigint")
        .groupBy("bucket")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    totals = np.zeros(N_BUCKETS + 1)
    totals[doc_freqs["bucket"].to_numpy()] = doc_freqs["n_texts"].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: _SparseVectors, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on cosines, seeded with the first vectors, dropping empty clusters."""
    text_idx = owners(vectors.offsets)
    is_included = text_idx < n_centroids
    cluster_ids = np.minimum(text_idx, n_centroids - 1)
    for _ in range(CLUSTERING_ROUNDS):
        flat_idx = cluster_ids * N_BUCKETS + vectors.buckets
        sums = np.bincount(
            flat_idx, vectors.values * is_included, n_centroids * N_BUCKETS
        )
        sums = sums.reshape(n_centroids, N_BUCKETS).astype(np.float32)
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cluster_ids = vectors.cosines(centroids).argmax(axis=0)[text_idx]
        is_included = True
    return centroids
