"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. The input may be empty, contain duplicate rows, or
have nulls in any column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from heliofit.llm.byte_bpe import encode, load_vocabulary
from heliofit.llm.jaccard_join import drop_near_duplicates
from heliofit.llm.line_dedup import drop_common_lines
from heliofit.llm.queries import read_corpus_table, training_mixture
from heliofit.llm.segments import Similarity
from heliofit.llm.toxicity import drop_toxic, fit_toxicity
from heliofit.session import new_run_folder
from heliofit.sources.files import join
from heliofit.sources.tables import write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labels table and drop toxic documents. A no-op without labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no lines removed are unchanged.
    """
    cleaned = drop_common_lines(
        docs.select(struct("*").alias("given"), "text"), min_documents=10
    )
    updated = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    result = when(col("n_dropped") > 0, updated).otherwise(col("given"))
    return cleaned.select(result.alias("result")).select("result.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents match at a Jaccard threshold of 0.8 on five-word shingles. Blank texts are kept.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, based on its source's target; drop those with no words."""
    return training_mixture(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, and flag whether they decode to the original text."""
    encoded = encode(docs, load_vocabulary(spark), round_trip=True)
    original = coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == original).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each output to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    run_dir = new_run_folder(spark)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), join(run_dir, name))
    return docs
