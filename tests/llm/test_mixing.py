"""Tests for data mixing: per-source targets, epoch limits and weighted sampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, log

from heliofit.llm import mixing
from heliofit.llm.frames import uniform
from heliofit.llm.mixing import plan_mixture
from tests.llm.corpus import documents, sort_rows, add_conflicting_columns


def compute_expected_targets(sizes, weights, total_share, max_epochs):
    """Cap sources at their epoch limit and redistribute the excess until none exceeds it."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    active_weights, targets = dict(zip(names, cycle(weights))), {}
    while active_weights:
        remaining = total_share * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * w / sum(active_weights.values())
            for name, w in active_weights.items()
        }
        capped = {
            n: max_epochs * sizes[n]
            for n in shares
            if shares[n] > max_epochs * sizes[n]
        }
        targets |= capped or shares
        active_weights = {
            name: w for name, w in active_weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(rows, weights, total_share, max_epochs):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in group) for name, group in by_source.items()
    }
    for name, target in compute_expected_targets(
        sizes, weights, total_share, max_epochs
    ).items():
        source_rows = by_source[name]
        copies = {row["copies"] for row in source_rows if row["size"]} or {0}
        assert all(row["source_size"] == sizes[name] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(row["taken"] == row["copies"] * row["size"] for row in source_rows)
        assert max(copies) <= min(max_epochs, min(copies) + 1)
        deviation = abs(sum(row["taken"] for row in source_rows) - target)
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1e-6


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (1 + i % 9), None, "ab"[i % 2]) for i in range(2000)]
    return documents(spark, rows)


def test_samples_in_key_order_regardless_of_key_resolution(docs, monkeypatch):
    monkeypatch.setattr(mixing, "KEY_RESOLUTIONS", (1, 4))
    weight = col("doc_id") % 3 + 1
    mixture = plan_mixture(docs, [1], total_share=0.4, quality=lambda _: weight)
    sampled_ids = {
        row.doc_id for row in mixture.allotments().filter("copies = 1").collect()
    }

    sampling_key = -log(uniform(lit(0), "doc_id", "text")) / weight
    sorted_rows = docs.orderBy(sampling_key).collect()
    budgets = dict.fromkeys(
        "ab", 0.2 * sum(len(row.text.split()) for row in sorted_rows)
    )
    for row in sorted_rows:
        size = len(row.text.split())
        assert (row.doc_id in sampled_ids) == (budgets[row.source] >= size / 2)
        budgets[row.source] -= size


def test_sampling_prefers_high_quality_and_ranks_null_quality_last(docs):
    quality = lit([9.0, 1.0, None])[(col("doc_id") % 3).cast("int")]
    mixed_df = plan_mixture(
        docs, [1], total_share=0.1, quality=lambda _: quality
    ).documents()
    counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    assert counts[0] > 4 * counts[1] > counts[2] == 0


def test_mixture_depends_on_seed_not_partitioning(docs):
    def collect_mixture(df, seed):
        return sort_rows(
            plan_mixture(df, [2, 1], 1.2, 3, seed=seed).documents().collect()
        )

    assert (
        collect_mixture(docs.repartition(5), 1)
        == collect_mixture(docs, 1)
        != collect_mixture(docs, 2)
    )


def test_duplicate_rows_at_cutoff_are_partially_sampled(spark, any_size):
    rows = [(7, "one two", None, None)] * 100 + [(None, "three", None, "b")] * 100
    mixture = plan_mixture(documents(spark, rows), {None: 3, "b": 2}, 1.1, 2)
    mixed_rows = mixture.documents().collect()
    assert Counter(row.text for row in mixed_rows) == {"one two": 99, "three": 132}


def test_mixture_repeats_documents_unchanged_and_skips_sources_without_weights(
    odd_docs,
):
    docs = add_conflicting_columns(odd_docs)
    mixture = plan_mixture(docs, {"hot": 1.0, "site 2": 5.0, "absent": 1.0}, 0.9, 3)
    mixed_df = mixture.documents()
    allotments = mixture.allotments().collect()
    assert mixed_df.schema.simpleString() == docs.schema.simpleString()
    assert sort_rows(mixed_df.select("doc_id", "copies").collect()) == sort_rows(
        (row.doc_id, "given") for row in allotments for _ in range(row.copies)
    )
    assert {row.source for row in allotments if row.copies} == {"hot", "site 2"}
    assert {row.copies for row in allotments if row.source == "site 2"} == {3}


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_empty_or_negative_weights(docs, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mixture(docs, weights)
