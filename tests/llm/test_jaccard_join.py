"""Tests for the Jaccard join and connected components against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from heliofit.llm import jaccard_join, verification
from heliofit.llm.components import connected_components
from heliofit.llm.jaccard_join import drop_near_duplicates, find_components, find_pairs
from heliofit.llm.segments import Similarity
from heliofit.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and (overlap := len(left_set & right_set)):
            jaccard = Fraction(overlap, len(left_set) + len(right_set) - overlap)
            if jaccard >= Fraction(str(similarity.threshold)):
                yield left_id, right_id, float(jaccard)


def group_near_duplicates(texts, similarity):
    groups = [{index} for index in range(len(texts))]
    for left_id, right_id, _ in brute_force_pairs(texts, similarity):
        merged = groups[left_id] | groups[right_id]
        for index in merged:
            groups[index] = merged
    return groups


def make_near_duplicates():
    """Generate distinct text variants of many lengths, so pairs straddle thresholds and bands."""
    texts = []
    for n_words in [*range(1, 30), 45, 66, 97, 144, 214, 320]:
        words = generate_text(n_words, n_words).split()
        texts += [" ".join(words[: n_words * step // 20 + 1]) for step in range(13, 21)]
        texts += [
            apply_random_edits(f"{texts[-1]} a b", i, 1 + i * n_words // 150)
            for i in range(6)
        ]
    return list(dict.fromkeys(texts))


@pytest.mark.parametrize(
    "similarity",
    [Similarity(4, 0.85), Similarity(), Similarity(1, 0.5), Similarity(1, 1.0)],
    ids=str,
)
def test_find_pairs_matches_brute_force(spark, similarity, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_BYTES", 30_000)
    texts = [*make_near_duplicates(), "b a", "A b b"]
    pairs = find_pairs(documents(spark, list(enumerate(texts))), similarity).collect()
    assert sorted(pairs) == list(brute_force_pairs(texts, similarity)) != []


@pytest.mark.parametrize("block_bytes", [verification.BLOCK_BYTES, 150_000])
def test_find_components_handles_large_cluster_outliers_and_chain(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(verification, "BLOCK_BYTES", block_bytes)
    words = generate_text("chain", 400).split()
    similarity = Similarity(4, 0.85)
    texts = [
        apply_random_edits(" ".join(words[:120]), seed, seed % 6) for seed in range(400)
    ]
    texts += [" ".join(words[start : start + 120]) for start in range(0, 280, 7)]
    random.Random(0).shuffle(texts)

    actual = find_components(
        documents(spark, list(enumerate(texts))), similarity
    ).collect()

    expected = [min(group) for group in group_near_duplicates(texts, similarity)]
    assert [row.component_id for row in sorted(actual)] == expected
    assert [row.copy_of for row in sorted(actual)] == [
        texts.index(text) for text in texts
    ]
    assert 10 < len(set(expected)) < 200


def test_drop_near_duplicates_preserves_schema_and_keeps_one_row_per_group(
    odd_docs, any_size
):
    rows = make_edge_case_rows()
    docs = add_conflicting_columns(odd_docs)
    groups = group_near_duplicates([row[1] for row in rows], Similarity())
    keep_indices = {
        min(group, key=lambda i: (rows[i][0] is None, rows[i][0])) for group in groups
    }

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert sort_rows(deduped_df.select(odd_docs.columns).collect()) == sort_rows(
        rows[i] for i in keep_indices
    )
    assert len(keep_indices) <= len(rows) - 6


def test_shared_passage_alone_produces_no_candidates(spark):
    passage = generate_text("passage", 200)
    rows = [
        (i, f"{passage} {generate_text(i, 200 if i % 2 else 40)}") for i in range(200)
    ]
    candidates_df = jaccard_join._find_candidates(
        documents(spark, rows), Similarity(4, 0.85)
    )
    assert candidates_df.filter("copy_of % 2 = 1").count() == 0


def test_hashed_set_sizes_match_exact_shingle_counts():
    texts = [
        "",
        " ",
        "a",
        "a b c",
        "a a a a a a",
        "A b\tc\rd a B c d",
        "é É é É é",
        "a b c d e",
    ]
    _, offsets = Similarity(width=4).hashed_sets(pa.array(texts))
    assert list(offsets[1:] - offsets[:-1]) == [
        len(shingles(text, 4)) for text in texts
    ]


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    edges = [(node, node + 1) for node in range(70)] + [
        (999, node) for node in range(100, 300)
    ]
    edges += [(-1, -2), (-2, -1), (-5, -5)]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    star_roots = dict.fromkeys([*range(101, 300), 999], 100)
    assert roots == {-1: -2, **dict.fromkeys(range(1, 71), 0), **star_roots}


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0.0), (5, 1.1)])
def test_rejects_invalid_similarity_settings(settings):
    with pytest.raises(ValueError, match="threshold"):
        Similarity(*settings)
