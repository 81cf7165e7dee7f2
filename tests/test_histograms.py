"""Tests for histogram aggregation over binned row blocks, checked against row-by-row sums."""

from unittest.mock import Mock

import numpy as np
import pytest

from heliofit.functions import histograms
from heliofit.functions.histograms import (
    EncodedRows,
    BinEncoding,
    Residual,
    HistogramSpec,
)
from heliofit.functions.trees import find_leaf_indices
from heliofit.models.model import ROOT, Node
from heliofit.models.predict import TreePacker

N_ROWS = 1003


def make_random_blocks(rng, cardinalities):
    """Return bins, labels, folds, encoding and blocks for columns with the given cardinalities."""
    edges = np.arange(max(cardinalities) - 1.0)
    encoding = BinEncoding(
        np.array(
            [np.where(edges < n_bins - 1, edges, np.inf) for n_bins in cardinalities]
        )
    )
    bins = np.array([rng.integers(n_bins, size=N_ROWS) for n_bins in cardinalities])
    ids = np.arange(N_ROWS)
    labels = rng.integers(-9, 9, N_ROWS) / 8
    rows = EncodedRows(
        ids, ids // 400, labels, encoding.encode(bins[encoding.varying], N_ROWS)
    )
    return bins, labels, rows.folds, encoding, list(histograms.to_blocks([rows], 333))


def make_random_tree(rng, cardinalities, n_splits):
    tree, leaves = {}, [ROOT]
    for _ in range(n_splits):
        node_no, column = leaves.pop(rng.integers(len(leaves))), rng.integers(
            len(cardinalities)
        )
        tree[node_no] = Node(
            str(column), float(rng.integers(cardinalities[column])), 0.0
        )
        leaves += [2 * node_no, 2 * node_no + 1]
    tree |= {node_no: Node(None, 0.0, rng.integers(99) / 8) for node_no in leaves}
    packer = TreePacker(
        {str(column): str(column) for column in range(len(cardinalities))}
    )
    flat_tree, _ = packer.pack(tree)
    columns = np.array([int(name.strip("`")) for name in packer.inputs] or [0])
    return flat_tree._replace(input=columns[flat_tree.input])


@pytest.mark.parametrize("n_bins", [64, 256, 300])
@pytest.mark.parametrize(
    ("n_splits", "ends"), [(0, [0]), (1, [1]), (9, [7, 0, 3, 9, 4])]
)
def test_shared_blocks_produce_correct_histograms_per_spec(n_bins, n_splits, ends):
    rng = np.random.default_rng(1)
    cardinalities = [n_bins, 1, 2, 3, 1, 2, 5, n_bins - 1]
    bins, labels, folds, encoding, blocks = make_random_blocks(rng, cardinalities)
    tree = make_random_tree(rng, cardinalities, n_splits)
    prior_tree = make_random_tree(rng, cardinalities, 4)
    residuals = [
        Residual(
            "labels",
            0.5,
            (prior_tree._replace(values=prior_tree.values * fold),) * fold,
        )
        for fold in range(3)
    ]
    specs = [
        HistogramSpec(residual, fold, 2.0**20, tree, ends, True)
        for fold, residual in enumerate(residuals)
    ]

    actual = np.array(list(histograms.compute_histograms(blocks, specs, encoding)))

    assert encoding.n_codes == 3
    for fold, sums in enumerate(actual.reshape(3, encoding.n_codes, len(ends), n_bins)):
        residual_values = (
            labels
            - 0.5
            - fold**2 * prior_tree.values[find_leaf_indices(prior_tree, bins)]
        )
        expected = np.zeros((len(cardinalities), len(ends), n_bins), complex)
        for row, leaf in enumerate(find_leaf_indices(tree, bins)):
            if leaf in ends and folds[row] != fold:
                cells = range(len(cardinalities)), ends.index(leaf), bins[:, row]
                expected[cells] += complex(1, residual_values[row])
        np.testing.assert_array_equal(encoding.by_column(sums), expected)


@pytest.mark.parametrize("n_splits", [0, 1, 31, 255, 256, 1023, 1500])
def test_block_traversal_matches_value_traversal_for_any_tree_shape(n_splits):
    rng = np.random.default_rng(n_splits)
    cardinalities = [64, 2, 2, 64, 7, 1, 64, 64]
    bins, _, _, encoding, blocks = make_random_blocks(rng, cardinalities)
    tree = make_random_tree(rng, cardinalities, n_splits)
    actual = [
        block.predict(1.0, [tree]) for block in histograms.iter_blocks(blocks, encoding)
    ]
    np.testing.assert_array_equal(
        np.hstack(actual), 1 + tree.values[find_leaf_indices(tree, bins)]
    )


def test_deep_tree_avoids_comparing_all_rows_per_split(monkeypatch):
    rng = np.random.default_rng(2)
    cardinalities = [64, 64]
    bins, _, _, encoding, blocks = make_random_blocks(rng, cardinalities)
    tree = {i: Node(str(i // 3 % 2), float(i * 37 % 64), 0.0) for i in range(1, 256)}
    tree |= {i: Node(None, 0.0, i / 8) for i in range(256, 512)}
    flat_tree, _ = TreePacker({"0": "0", "1": "1"}).pack(tree)
    monkeypatch.setattr(np, "packbits", Mock(wraps=np.packbits))
    actual = [
        block.predict(0.0, [flat_tree])
        for block in histograms.iter_blocks(blocks, encoding)
    ]
    np.testing.assert_array_equal(
        np.hstack(actual), flat_tree.values[find_leaf_indices(flat_tree, bins)]
    )
    assert np.packbits.call_count < 16 * len(blocks)


def test_residual_computation_batches_small_trees():
    rng = np.random.default_rng(4)
    cardinalities = [64, 2, 7, 64]
    bins, labels, _, encoding, blocks = make_random_blocks(rng, cardinalities)
    trees = tuple(
        make_random_tree(rng, cardinalities, n) for n in [2] * 12 + [0, 1500, 1, 40, 0]
    )
    residuals = [Residual("labels", 0.5, trees[:12]), Residual("labels", 0.5, trees)]
    actual = [
        block.residuals(residuals) for block in histograms.iter_blocks(blocks, encoding)
    ]
    for values, residual in zip(np.hstack(actual), residuals, strict=True):
        predicted = sum(
            tree.values[find_leaf_indices(tree, bins)] for tree in residual.trees
        )
        np.testing.assert_array_equal(values, labels - 0.5 - predicted)
    assert len(histograms.TraversalCache().tables(residuals[0])) == 2


def test_fits_with_different_trees_share_block_arrays(monkeypatch):
    rng = np.random.default_rng(3)
    cardinalities = [64] * 5
    *_, encoding, blocks = make_random_blocks(rng, cardinalities)
    trees = [make_random_tree(rng, cardinalities, n_splits) for n_splits in range(6)]
    specs = [
        HistogramSpec(Residual("labels"), None, 2.0**20, tree, [0], True)
        for tree in trees
    ]
    expected = [
        hist
        for spec in specs
        for hist in histograms.compute_histograms(blocks, [spec], encoding)
    ]
    monkeypatch.setattr(np, "frombuffer", Mock(wraps=np.frombuffer))
    np.testing.assert_array_equal(
        list(histograms.compute_histograms(blocks, specs, encoding)), expected
    )
    assert np.frombuffer.call_count == 2 * len(blocks)


@pytest.mark.parametrize("share", [0.0, 0.001, 0.6, 0.74123, 1 - 1e-12])
def test_sample_rows_matches_numpy_bernoulli_sampling(share):
    seed, n_rows = [42, 7, 2**63], 100_001
    expected = np.random.default_rng(seed).random(n_rows, np.float32) < share
    np.testing.assert_array_equal(histograms.sample_rows(seed, n_rows, share), expected)


@pytest.mark.parametrize("n_thresholds", [0, 1, 60, 124, 300])
def test_bin_index_is_count_of_thresholds_below_value(n_thresholds):
    thresholds = np.append(np.arange(n_thresholds) - 3.0, [np.inf] * 3)
    values = np.append(np.arange(-5, 305, 0.5), [np.nan, np.inf, -np.inf, -0.0])
    expected = [sum(threshold < value for threshold in thresholds) for value in values]
    assert histograms.bins_of(thresholds, values).tolist() == expected


def test_fits_with_same_splits_count_rows_once(monkeypatch):
    rng = np.random.default_rng(5)
    cardinalities = [64] * 5
    *_, encoding, blocks = make_random_blocks(rng, cardinalities)
    tree = make_random_tree(rng, cardinalities, 3)
    specs = [
        HistogramSpec(Residual("labels", i), None, 2.0**20, tree, [0, 2], True)
        for i in range(5)
    ]
    expected = [
        hist
        for spec in specs
        for hist in histograms.compute_histograms(blocks, [spec], encoding)
    ]
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    np.testing.assert_array_equal(
        list(histograms.compute_histograms(blocks, specs, encoding)), expected
    )
    row_count_calls = [
        call for call in np.bincount.call_args_list if len(call.args) == 1
    ]
    assert len(row_count_calls) == len(blocks) * encoding.n_codes
