"""Test sort-based exact deduplication against a Python reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, lower, regexp_replace

from heliofit.llm import exact_dedup
from heliofit.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def group_duplicates(rows):
    """Group rows by text, ignoring ASCII whitespace, with each group's canonical row first."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[b"".join((row[1] or "").encode().split())].append(row)
    return groups.values()


def assert_duplicates_marked(spark, rows):
    marked_df = mark_exact_duplicates(documents(spark, rows)).drop("text_sha256")
    assert sort_rows(marked_df.collect()) == sort_rows(
        (row[0], group[0][0], len(group), index == 0)
        for group in group_duplicates(rows)
        for index, row in enumerate(group)
    )


@pytest.fixture
def hot_rows():
    """Build skewed rows: a third share one text across many ids; a third repeat a null-id row."""
    whitespace_variants = [
        (doc_id, "very" + " " * (doc_id % 7) + "common") for doc_id in range(300)
    ]
    other_rows = [
        (doc_id, f"the same long opening {doc_id % 250}") for doc_id in range(300, 600)
    ]
    return [
        row
        for pair in zip(whitespace_variants, other_rows)
        for row in (*pair, (None, "no id at all"))
    ]


def test_merges_large_group_spanning_multiple_ranges(spark, hot_rows):
    content = regexp_replace("text", " ", "").cast("binary").alias("content")
    boundaries = exact_dedup._sample_range_boundaries(
        documents(spark, hot_rows), content
    )
    assert (
        sum(boundary.startswith(b"verycommon".hex().upper()) for boundary in boundaries)
        > 1
    )
    assert_duplicates_marked(spark, hot_rows)


def test_distinguishes_texts_when_all_hashes_collide(spark, hot_rows, monkeypatch):
    original_with_route = exact_dedup._with_route
    monkeypatch.setattr(
        exact_dedup,
        "_with_route",
        lambda df: original_with_route(df).withColumn("route", lit("0")),
    )
    assert_duplicates_marked(spark, hot_rows)


def test_handles_long_common_prefixes_and_ties(spark):
    prefix = generate_text(0, 50_000)
    rows = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + "\na"),
        (5, "é "),
        (4, " é"),
        (6, "é "),
    ]
    assert_duplicates_marked(spark, rows)


def test_drop_duplicates_preserves_canonical_rows(odd_docs):
    docs = add_conflicting_columns(odd_docs)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    expected = (
        (*group[0], "given") for group in group_duplicates(make_edge_case_rows())
    )
    assert sort_rows(
        deduplicated_df.select(*odd_docs.columns, "original").collect()
    ) == sort_rows(expected)


def test_supports_custom_normalisation_and_ranking(spark):
    docs = documents(spark, [(1, "Ab"), (2, "aB"), (3, "a b")])
    deduplicated_df = drop_exact_duplicates(
        docs, normalised=lower("text"), merit=col("doc_id")
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3]
