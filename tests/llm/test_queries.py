"""Tests for every corpus report on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from heliofit.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import sort_rows
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.llm.test_mixing import assert_meets_targets

SQL = {
    queries.license_report: queries_sql.CORE_LICENSE_PHRASES_SQL,
    queries.common_line_report: queries_sql.LINE_DEDUP_SQL,
    queries.neighbour_report: queries_sql.EXACT_NEIGHBOURS_SQL,
    queries.near_copy_report: queries_sql.SHINGLE_COMPONENTS_SQL,
    queries.exact_copy_report: queries_sql.EXACT_DEDUP_SQL,
}


def of(*reports):
    return pytest.mark.parametrize("query", reports)


@pytest.fixture(scope="module", params=["odd_corpus", "sample_folder", "empty_corpus"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, run_ahead):
    return run_ahead(lambda query: query(spark, folder).toArrow())


@pytest.fixture
def result(results, query):
    return results[query].result()


@pytest.fixture
def docs(folder):
    rows = pq.read_table(Path(folder, "documents.parquet")).to_pylist()
    return [(row["doc_id"], row["text"] or "", row["source"]) for row in rows]


def columns(table, *names):
    return sort_rows(zip(*(table[name].to_pylist() for name in names)))


@of(*SQL)
def test_report_matches_sql(result, folder, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.from_arrow(pq.read_table(Path(folder, f"{name}.parquet"))).create(name)
        expected = conn.sql(SQL[query]).to_arrow_table()
    assert_same_rows(result.select(range(expected.num_columns)), expected)


@of(queries.license_report)
def test_base_labels_are_subset_of_all_labels(result):
    for base_labels, labels, score in columns(result, "base_labels", "labels", "score"):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert labels.split(",") == sorted(set(labels.split(",")))
        assert 0 < score <= 1 if labels else score == 0


@of(queries.mixture_report)
def test_mixture_meets_targets(result, docs):
    sizes = [
        (doc_id, len(text.encode().split()), source) for doc_id, text, source in docs
    ]
    assert columns(result, "doc_id", "size", "source") == sort_rows(sizes)
    assert_meets_targets(result.to_pylist(), [3, 1, 2], 1.5, 2)


@of(queries.token_report)
def test_token_digests_match_tiktoken(result, docs):
    def compute_digests(text):
        ids = tiktoken_encoding().encode_ordinary(text)
        ids_str = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in (ids_str, text)
        )

    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text, _ in docs)
    assert columns(result, *result.column_names) == expected


@of(queries.shard_report)
def test_every_document_has_one_slot_in_balanced_shards(result, docs):
    doc_stats = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text, _ in docs
    ]
    assert columns(result, "doc_id", "size", "text_crc32") == sort_rows(doc_stats)
    expected = (("rows", i % 40, i // 40, None) for i in range(len(docs)))
    assert columns(result, "law", "shard", "slot", "grown_shard") == sort_rows(expected)


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.language_report, 4, 2), (queries.toxicity_report, 5, 0)],
)
def test_every_document_is_scored_and_one_fold_held_out(result, docs, n_folds, fold):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold

    assert columns(result, "doc_id", "held_out") == sort_rows(
        (doc_id, is_held_out(doc_id)) for doc_id, *_ in docs
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())
