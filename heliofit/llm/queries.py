"""Reports that run each corpus operator on a data folder.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding). Reports return digests instead of long
outputs, so that runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from heliofit.llm import byte_bpe, neighbours
from heliofit.llm.exact_dedup import mark_exact_duplicates
from heliofit.llm.frames import text_or_empty
from heliofit.llm.jaccard_join import find_components
from heliofit.llm.language_id import fit_languages, identify_languages
from heliofit.llm.licenses import scan_licenses
from heliofit.llm.line_dedup import drop_common_lines
from heliofit.llm.mixing import Mixture, plan_mixture
from heliofit.llm.segments import Similarity
from heliofit.llm.sharding import assign_shards
from heliofit.llm.toxicity import fit_toxicity, score_toxicity
from heliofit.sources.tables import table_location

N_SHARDS = 40
PRUNING_FACTOR = 2.0


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in a corpus folder."""
    return spark.read.parquet(table_location(folder, name))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document and the word offsets of the core phrases."""
    scanned = scan_licenses(read_corpus_table(spark, folder))
    core_matches = F.filter("detections", lambda detection: detection.pinned)
    return scanned.select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches.first_word).cast("long").alias("first_word"),
        array_max(core_matches.first_word).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(core_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report line counts and text digests after removing lines found in ten or more documents."""
    cleaned = drop_common_lines(read_corpus_table(spark, folder), min_documents=10)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5x the word count, with round-robin weights 3, 1, 2 and max 2 epochs."""
    return plan_mixture(docs, weights=[3, 1, 2], total_share=1.5, max_epochs=2)


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and source target in :func:`training_mixture`."""
    return training_mixture(read_corpus_table(spark, folder)).allotments()


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ten approximate nearest neighbours of vectors whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    matches = neighbours.search(
        neighbours.build_index(vectors), queries, 10, PRUNING_FACTOR
    )
    return matches.withColumnRenamed("distance", "score")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder)
    encoded = byte_bpe.encode(docs, byte_bpe.load_vocabulary(spark), round_trip=True)
    token_ids_str = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position after a uniform shuffle into 40 shards of equal row count."""
    doc_stats = read_corpus_table(spark, folder).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(doc_stats, N_SHARDS).select(
        *doc_stats.columns, strategy, "shard", "slot", grown_shard
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on three of four folds; one is ``held_out``.

    ``rejected`` flags text that is too far from its nearest language for a reliable prediction.
    """
    docs = read_corpus_table(spark, folder)
    fold = _fold(4)
    predictions = identify_languages(docs, fit_languages(docs.filter(fold != 2)))
    return predictions.select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        "score",
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report connected components of near-duplicates (four-word shingles, Jaccard >= 0.85)."""
    components = find_components(read_corpus_table(spark, folder), Similarity(4, 0.85))
    return components.select("doc_id", "n_shingles", "component_id")


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report groups of exact duplicates, ignoring whitespace, with the longest marked as kept."""
    return mark_exact_duplicates(read_corpus_table(spark, folder))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on four of five folds; one is ``held_out``."""
    docs = read_corpus_table(spark, folder)
    fold = _fold(5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(fold != 0)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = fold.eqNullSafe(0).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def _fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids are neither used for training nor held out."""
    return crc32(col("doc_id").cast("string")) % n_folds
