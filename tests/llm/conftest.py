"""Corpus fixtures: one with edge-case rows and one with empty tables."""

import numpy as np
import pytest

from heliofit.sources.tables import create_local_df
from tests.llm import corpus


def write_data_folder(spark, data_dir, docs, labels, vectors):
    tables = {
        "documents": corpus.documents(spark, docs).selectExpr(
            "*", "bigint(len(text)) AS n_chars"
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, toxic int"),
        "embeddings": create_local_df(
            spark, vectors, "vec_id bigint, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.repartition(3).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    labels = [(doc_id, int(corpus.is_toxic(doc_id))) for doc_id in range(120)]
    labels += [(7, 1), (14, 0), (1, None), (2, 5), (None, 1), (999, 1), (200, 0)]
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(250, 8)).tolist()))
    vectors += [
        (300, None),
        (400, [0.0] * 8),
        (500, [None] + [1.0] * 7),
        (600, [np.nan] * 8),
    ]
    vectors += [
        (700, [np.inf] * 8),
        (None, [1.0] * 8),
        (801, vectors[0][1]),
        vectors[100],
    ]
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("odd"),
        corpus.make_edge_case_rows(),
        labels,
        vectors,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet").drop("n_chars")
