"""Tests for the perfect hash table and the line deduplication that probes it."""

from collections import Counter

import numpy as np
import pytest

from heliofit.llm import line_dedup
from heliofit.llm.line_dedup import drop_common_lines, index_lines
from heliofit.llm.perfect_hash import CountTable
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    add_conflicting_columns,
)


def brute_force_line_dedup(rows, min_documents):
    docs = [(doc_id, (text or "").encode().split(b"\n")) for doc_id, text, *_ in rows]
    counts = Counter(
        key for _, lines in docs for key in {line.strip().lower() for line in lines}
    )
    del counts[b""]
    for doc_id, lines in docs:
        retained_lines = [
            line for line in lines if counts[line.strip().lower()] < min_documents
        ]
        yield doc_id, b"\n".join(retained_lines).decode(), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_keys", [0, 1, 63, 50_000])
def test_hash_is_minimal_perfect_and_returns_zero_for_missing_keys(n_keys):
    hashes, fingerprints, missing_fingerprints = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, n_keys)
    )
    hashes[: n_keys // 2] = 7
    counts = np.arange(n_keys) + 2**32 - 10

    table = CountTable.build(hashes, fingerprints, counts)

    assert sorted(table.slots(hashes, fingerprints)) == list(range(n_keys))
    assert (table.probe(hashes, fingerprints) == np.minimum(counts, 2**32 - 1)).all()
    assert not table.probe(hashes, missing_fingerprints).any()
    assert 64 * len(table.bits) < 3.6 * n_keys + 512


@pytest.mark.parametrize("min_documents", [2, 10])
def test_both_probe_strategies_match_brute_force(
    odd_docs, any_size, monkeypatch, min_documents
):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 3)
    monkeypatch.setattr(line_dedup, "PROBES_PER_REPLICA", 10)
    cleaned_df = drop_common_lines(add_conflicting_columns(odd_docs), min_documents)
    actual = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "digest"
    ).collect()
    expected = (
        (*row, "given")
        for row in brute_force_line_dedup(make_edge_case_rows(), min_documents)
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_lines_count_once_per_document_with_ascii_only_normalization(spark):
    texts = [
        "menu\nmenu\nmenu\nÉté\nHome",
        "menu\nété\n\thome ",
        "\nété\nHOME\r\n menu\n",
    ]
    cleaned_df = drop_common_lines(documents(spark, list(enumerate(texts))), 3).orderBy(
        "doc_id"
    )
    expected = ["menu\nmenu\nmenu\nÉté", "menu\nété", "\nété\n menu\n"]
    assert [row.text for row in cleaned_df.collect()] == expected


def test_index_is_reusable_across_documents_and_thresholds(spark):
    index = index_lines(documents(spark, [(i, f"footer\n{i % 4}") for i in range(12)]))
    new_docs = documents(spark, [(1, "news\n3\nFooter")])
    texts = [
        drop_common_lines(new_docs, min_docs, index).first().text
        for min_docs in (3, 12, 13)
    ]
    assert texts == ["news", "news\n3", "news\n3\nFooter"]
    with pytest.raises(ValueError, match="at least two"):
        drop_common_lines(new_docs, 1, index)


def test_replica_count_accounts_for_probes_of_unique_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_REPLICA", 500)
    docs = spark.range(10_000).selectExpr(
        "concat('line ', IF(id < 200, id div 2, id)) AS text"
    )
    assert 20 <= sum(line_dedup.index_lines(docs).replicas) <= 24
