"""Executor-side helpers that pack binned rows into blocks and build residual histograms.

Each histogram entry is a complex number, so a single addition updates both statistics: the real
part is the row count and the imaginary part is the sum of residuals.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import groupby, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from heliofit.functions.trees import FlatTree

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODES_SCHEMA = "first_id bigint, fold int, n_rows int, codes binary"
BLOCK_SCHEMA = f"{CODES_SCHEMA}, labels binary, ids binary"
PACKED_ROWS_SCHEMA = "first_id bigint, ids binary, content binary"

# Approximate number of bytes that a task buffers before emitting packed records.
PACK_BUFFER_BYTES = 32 * 1024 * 1024
# Maximum bin count at which the joint histogram of two codes still fits in the CPU cache.
MAX_PAIRED_BINS = 64
# Traversing one level row by row costs about as much as this many bitset splits.
SPLITS_PER_ROW_STEP = 10
MAX_PACKED_LEVELS = 8
# Small trees share a lookup table of summed leaf values, with up to this many path combinations.
MAX_JOINT_PATHS = 4096
# Above this many thresholds, binary search finds a bin faster than direct comparison.
MAX_COMPARED_THRESHOLDS = 127
# Above this many selected paths, a lookup table filters rows faster than direct comparison.
MAX_COMPARED_PATHS = 16


class BinField(NamedTuple):
    """Location of a column's bin in a row's codes: ``codes[code] // unit % size``."""

    code: int
    unit: int
    size: int


class BinEncoding:
    """Mixed-radix encoding of a row's bin indices as codes below ``n_bins``.

    Low-cardinality columns, such as indicators, are bundled into one code so that a single addition
    updates them all. Only the ``varying`` columns have more than one bin and use any storage.
    """

    def __init__(self, thresholds: np.ndarray):
        self.n_bins = thresholds.shape[1] + 1
        self.dtype = np.min_scalar_type(self.n_bins - 1)
        self.digits: list[BinField] = []
        code, unit = 0, 1
        for size in (np.isfinite(thresholds).sum(axis=1) + 1).tolist():
            if unit * size > self.n_bins:
                code, unit = code + 1, 1
            self.digits.append(BinField(code, unit, size))
            unit *= size
        self.n_codes = code + 1
        self.varying = [
            column for column, field in enumerate(self.digits) if field.size > 1
        ]

    def encode(self, bins: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
        """Encode the bin indices of the varying columns as codes."""
        codes = np.zeros((self.n_codes, n_rows), self.dtype)
        for column, column_bins in zip(self.varying, bins, strict=True):
            code, unit, _ = self.digits[column]
            codes[code] += column_bins.astype(self.dtype) * unit
        return codes

    def bins(self, codes: np.ndarray, column: int) -> np.ndarray:
        """Decode one column's bin indices from the output of :meth:`encode`."""
        code, unit, size = self.digits[column]
        if size == 1:
            return np.zeros_like(codes[code])
        if 2 * size > self.n_bins:
            return codes[code]
        # In NumPy, integer division is many times faster than modulo.
        shifted = codes[code] // unit
        return shifted - shifted // size * size

    def by_column(self, sums: np.ndarray) -> np.ndarray:
        """Convert histograms indexed by (code, leaf, code value) to (column, leaf, bin)."""
        histograms = np.zeros((len(self.digits), *sums.shape[1:]), complex)
        for histogram, (code, unit, size) in zip(histograms, self.digits):
            if 2 * size > self.n_bins:
                histogram[:] = sums[code]
            else:
                np.add.at(
                    histogram.T, np.arange(self.n_bins) // unit % size, sums[code].T
                )
        return histograms


class EncodedRows(NamedTuple):
    """A columnar chunk of consecutive rows, ready to be packed into blocks."""

    ids: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    codes: np.ndarray


class Residual(NamedTuple):
    """A stored block ``column`` minus a constant and the predictions of ``trees``."""

    column: str
    constant: float = 0.0
    trees: tuple[FlatTree, ...] = ()


class HistogramSpec(NamedTuple):
    """An aggregation over the rows in the given tree leaves (``ends``), excluding a held-out fold.

    Attributes:
        bound: a power of two well above any sum. Residuals are rounded to its precision, so that
            sums are exact and don't depend on how the rows are partitioned.
        by_bin: aggregate per bin of every column, rather than once per leaf.
    """

    residual: Residual
    without_fold: int | None
    bound: float
    tree: FlatTree
    ends: Sequence[int]
    by_bin: bool = False
    row_share: float = 1.0
    seed: Sequence[int] = ()


class TraversalPlan:
    """Plan that traverses a tree's narrow top levels with bitsets and its wider levels row by row.

    Attributes:
        top: the (position, column, threshold) of each split, per level. The position indexes the
            previous level's children, left children first.
        slots: the node index reached by each path through the top levels. A path has one bit per
            level, set for a right branch.
        ends: the leaf for each traversal outcome. An outcome is a path if the top levels cover the
            whole tree, and a node index otherwise.
    """

    def __init__(self, tree: FlatTree):
        is_split = tree.left != np.arange(len(tree.left))
        levels = []
        nodes = np.zeros(1, int)
        while len(positions := np.flatnonzero(is_split[nodes])):
            nodes = nodes[positions]
            fields = positions, tree.input[nodes], tree.threshold[nodes].astype(int)
            levels.append(tuple(zip(*(field.tolist() for field in fields))))
            nodes = np.concatenate([tree.left[nodes], tree.left[nodes] + 1])
        extra_cost = [
            len(level) - SPLITS_PER_ROW_STEP for level in levels[:MAX_PACKED_LEVELS]
        ]
        self.tree = tree
        self.top = tuple(levels[: np.cumsum([0, *extra_cost]).argmin()])
        self.n_row_steps = len(levels) - len(self.top)
        self.slots = np.zeros(1, np.intp)
        for _ in self.top:
            left = tree.left[self.slots]
            self.slots = np.column_stack([left, left + is_split[self.slots]]).ravel()
        self.ends = tree.end if self.n_row_steps else tree.end[self.slots]


class TraversalCache:
    """Per-task cache of traversal plans and lookup tables. Trees with equal splits share a plan."""

    def __init__(self):
        self._known: dict[tuple[bytes, ...], TraversalPlan] = {}
        self._tables: dict[int, tuple[Residual, list]] = {}

    def of(self, tree: FlatTree) -> TraversalPlan:
        """Return the tree's traversal plan, building it on first use."""
        if (key := _tree_structure_key(tree)) not in self._known:
            self._known[key] = TraversalPlan(tree)
        return self._known[key]

    def tables(
        self, residual: Residual
    ) -> list[tuple[tuple[TraversalPlan, ...], np.ndarray]]:
        """Return the plans and lookup table for each group of consecutive trees in a residual.

        Each table holds the group's summed leaf values, indexed by joint traversal outcome.
        """
        if id(residual) not in self._tables:
            tables, capacity = [], 0
            for tree in residual.trees:
                plan = self.of(tree)
                can_merge = not plan.n_row_steps and len(plan.ends) <= capacity
                plans, sums = tables.pop() if can_merge else ((), np.zeros(1))
                sums = np.add.outer(sums, tree.values[plan.ends]).ravel()
                tables.append(((*plans, plan), sums))
                capacity = 0 if plan.n_row_steps else MAX_JOINT_PATHS // len(sums)
            # Hold a reference to the residual so that its id() can't be reused.
            self._tables[id(residual)] = residual, tables
        return self._tables[id(residual)][1]


def bins_of(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of thresholds below it. Missing values get bin 0.

    With few thresholds, direct comparison beats binary search by avoiding branch mispredictions.
    """
    values = np.fmax(values, -np.inf)
    if len(thresholds) > MAX_COMPARED_THRESHOLDS:
        return thresholds.searchsorted(values)
    is_above = values > thresholds[thresholds < np.inf, None]
    return is_above.view(np.uint8).sum(axis=0, dtype=np.uint8)


def encode_batches(
    batches: Iterable[pa.RecordBatch], thresholds: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bin and encode each batch's last column, an array of the varying features.

    Yields the batch without that column, along with the codes.
    """
    encoding = BinEncoding(thresholds)
    for batch in filter(len, batches):
        n_passthrough = batch.num_columns - 1
        features = batch[n_passthrough].flatten().to_numpy(zero_copy_only=False)
        values = features.reshape(len(batch), -1).T
        codes = encoding.encode(
            map(bins_of, thresholds[encoding.varying], values), len(batch)
        )
        yield batch.select(range(n_passthrough)), codes


def to_encoded_rows(
    encoded: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[EncodedRows]:
    """Convert (id, fold, label) batches and their codes from :func:`encode_batches` to arrays."""
    for batch, codes in encoded:
        ids, folds, labels = (column.to_numpy().copy() for column in batch.columns)
        yield EncodedRows(ids.astype(np.int64), folds, labels, codes)


def pack_by_partition(
    batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pack rows with the same target partition into a few large records.

    Args:
        batches: (id, partition) batches, each paired with an array of its rows' content.
    """

    def pack_buffer(buffer):
        ids, partitions, content = map(np.concatenate, zip(*buffer))
        ids, content = ids.astype(np.int64), np.ascontiguousarray(content)
        order = partitions.astype(np.min_scalar_type(partitions.max())).argsort(
            kind="stable"
        )
        groups = np.split(order, np.flatnonzero(np.diff(partitions[order])) + 1)
        return pa.record_batch(
            {
                "first_id": ids[[indices[0] for indices in groups]],
                "ids": [ids[indices].tobytes() for indices in groups],
                "content": [
                    content.take(indices, axis=0).tobytes() for indices in groups
                ],
            }
        )

    buffer, n_bytes = [], 0
    for batch, content in batches:
        # Copy, because a view would keep every column of the source batch in memory.
        buffer.append(
            [*(column.to_numpy().copy() for column in batch.columns), content]
        )
        n_bytes += sum(array.nbytes for array in buffer[-1])
        if n_bytes >= PACK_BUFFER_BYTES:
            yield pack_buffer(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pack_buffer(buffer)


def join_labels(
    batches: Iterable[pa.RecordBatch], encoding: BinEncoding, fold_starts: Sequence[int]
) -> Iterator[EncodedRows]:
    """Inner-join a partition's rows to their labels, sorted by id, using the max label per id.

    Label records must precede those flagged ``has_codes``, so unlabelled rows are never buffered.
    """
    records = (record for batch in batches for record in batch.to_pylist())
    labelled_ids = np.empty(0, np.int64)
    labels = np.empty(0)
    matches = []
    for has_codes, group in groupby(records, lambda record: record["has_codes"]):
        unpacked = (
            (np.frombuffer(record["ids"], np.int64), record["content"])
            for record in group
        )
        if not has_codes:
            ids, content = zip(*unpacked)
            labelled_ids, positions = np.unique(
                np.concatenate(ids), return_inverse=True
            )
            labels = np.full(len(labelled_ids), -np.inf)
            np.maximum.at(labels, positions, np.frombuffer(b"".join(content)))
        elif len(labelled_ids):
            for ids, content in unpacked:
                positions = labelled_ids[:-1].searchsorted(ids)
                rows = np.flatnonzero(labelled_ids[positions] == ids)
                codes = np.frombuffer(content, encoding.dtype).reshape(len(ids), -1)
                matches.append((positions[rows], codes.take(rows, axis=0)))
    if any(len(positions) for positions, _ in matches):
        positions, codes = map(np.concatenate, zip(*matches))
        order = positions.argsort(kind="stable")
        ids = labelled_ids[positions[order]]
        codes = codes.take(order, axis=0).T
        folds = np.searchsorted(fold_starts, ids, "right")
        yield EncodedRows(ids, folds, labels[positions[order]], codes)


def to_blocks(
    chunks: Iterable[EncodedRows], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split rows into single-fold blocks of at most ``block_rows`` rows."""

    def iter_segments():
        offset = 0
        for ids, folds, labels, codes in chunks:
            keys = np.array([folds, (offset + np.arange(len(ids))) // block_rows], int)
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            for start, stop in pairwise([0, *boundaries, len(ids)]):
                rows = slice(start, stop)
                yield keys[:, start].tolist(), (ids[rows], labels[rows], codes[:, rows])
            offset += len(ids)

    for (fold, _), group in groupby(iter_segments(), lambda segment: segment[0]):
        ids, labels, codes = map(np.hstack, zip(*(arrays for _, arrays in group)))
        yield pa.record_batch(
            {
                "first_id": ids[:1],
                "fold": pa.array([fold], pa.int32()),
                "n_rows": pa.array([len(ids)], pa.int32()),
                "codes": [codes.tobytes()],
                "labels": [labels.tobytes()],
                "ids": [ids.tobytes()],
            }
        )


class Block:
    """A view of one ``row`` from :func:`to_blocks`, or of its codes plus stored residuals."""

    def __init__(
        self, row: pa.RecordBatch, encoding: BinEncoding, cache: TraversalCache
    ):
        self.row = row
        self._coding = encoding
        self._walks = cache
        self._first_id, self.fold, self._n_rows = (
            row[index][0].as_py() for index in range(3)
        )
        self._arrays: dict[str, np.ndarray] = {}
        self._codes = self._array("codes", encoding.dtype).reshape(-1, self._n_rows)
        self._splits: dict[tuple[int, int], np.ndarray] = {}
        self._tops: dict[tuple, np.ndarray] = {}
        self._draws: dict[tuple, np.ndarray] = {}

    def labelled_rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows' ids, folds and labels."""
        folds = np.full(self._n_rows, self.fold, np.int32)
        return self._array("ids", np.int64), folds, self._array("labels", np.float64)

    def recoded(self, columns: Sequence[int], encoding: BinEncoding) -> EncodedRows:
        """Select a subset of columns and re-encode them with ``encoding``."""
        bins = (
            self._coding.bins(self._codes, columns[index]) for index in encoding.varying
        )
        return EncodedRows(*self.labelled_rows(), encoding.encode(bins, self._n_rows))

    def refolded(self, fold_starts: Sequence[int]) -> EncodedRows:
        """Reassign rows to folds, given the starting id of each fold after the first."""
        ids, _, labels = self.labelled_rows()
        return EncodedRows(
            ids, np.searchsorted(fold_starts, ids, "right"), labels, self._codes
        )

    def predict(self, base_score: float, trees: Sequence[FlatTree]) -> np.ndarray:
        """Return the ensemble's prediction for each row."""
        total = np.zeros(self._n_rows)
        for tree in trees:
            plan = self._walks.of(tree)
            total += _take_unchecked(tree.values[plan.ends], self._outcomes(plan))
            self._tops.clear()
        return base_score + total

    def residuals(
        self, residuals: Sequence[Residual], rows: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Compute each residual for ``rows``, or for all rows by default.

        Trees with identical splits share a traversal.
        """
        columns = {residual.column for residual in residuals}
        stored = {
            column: _select_rows(self._array(column, np.float64), rows)
            for column in columns
        }
        results = [
            stored[residual.column] - residual.constant for residual in residuals
        ]
        for tables in zip_longest(
            *map(self._walks.tables, residuals), fillvalue=((), None)
        ):
            outcome_cache = {}
            for values, (plans, table) in zip(results, tables):
                if plans:
                    if plans not in outcome_cache:
                        outcome_cache[plans] = self._joint_outcomes(plans, rows)
                    values -= _take_unchecked(table, outcome_cache[plans])
        return results

    def add_to(self, group: Sequence[tuple[HistogramSpec, np.ndarray]]) -> None:
        """Update the accumulators of specs whose row filters differ only in the held-out fold."""
        group = [(spec, sums) for spec, sums in group if spec.without_fold != self.fold]
        if not group:
            return
        specs, accumulators = zip(*group)
        rows, positions = self._wanted(specs[0])
        residuals = self.residuals([spec.residual for spec in specs], rows)
        for values, spec in zip(residuals, specs):
            values += spec.bound
            values -= spec.bound
        indexed_buckets = enumerate(self._cells(specs[0], rows, positions))
        if len(specs) == 1:
            increments = np.empty(len(rows), complex)
            increments.real, increments.imag = 1, residuals[0]
            for index, buckets in indexed_buckets:
                np.add.at(accumulators[0][index], buckets, increments)
            return
        # Count the rows once, so each spec only has to sum real-valued residuals.
        histogram = np.empty(accumulators[0].shape[1], complex)
        for index, buckets in indexed_buckets:
            histogram.real = np.bincount(buckets, minlength=len(histogram))
            for sums, values in zip(accumulators, residuals):
                histogram.imag = np.bincount(buckets, values, len(histogram))
                sums[index] += histogram

    def _wanted(self, spec: HistogramSpec) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices to aggregate, and each row's leaf position in ``spec.ends``."""
        positions = np.full(len(spec.tree.values), -1, np.intp)
        positions[spec.ends] = np.arange(len(spec.ends))
        plan = self._walks.of(spec.tree)
        positions = positions[plan.ends]
        outcomes = self._outcomes(plan) if plan.n_row_steps else self._paths(plan.top)
        selected = np.flatnonzero(positions >= 0).tolist()
        if len(selected) == len(positions):
            mask = np.ones(self._n_rows, bool)
        elif plan.n_row_steps or len(selected) > MAX_COMPARED_PATHS:
            mask = _take_unchecked(positions >= 0, outcomes)
        else:
            mask = reduce(np.bitwise_or, (outcomes == path for path in selected))
        if spec.row_share < 1:
            if (sample_key := (spec.row_share, *spec.seed)) not in self._draws:
                seed = [*spec.seed, self._first_id % 2**64]
                self._draws[sample_key] = sample_rows(
                    seed, self._n_rows, spec.row_share
                )
            mask &= self._draws[sample_key]
        rows = np.flatnonzero(mask)
        return rows, _take_unchecked(positions, _select_rows(outcomes, rows))

    def _cells(
        self, spec: HistogramSpec, rows: np.ndarray, positions: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Return the rows' bucket indices for each histogram in the spec's accumulator."""
        if not spec.by_bin:
            return [positions]
        n_bins = self._coding.n_bins
        if _is_paired(spec, self._coding):
            return (_select_rows(pair, rows).astype(np.intp) for pair in self._pairs)
        offsets = (positions * n_bins).astype(
            np.min_scalar_type(len(spec.ends) * n_bins - 1)
        )
        return ((offsets + codes).astype(np.intp) for codes in self._codes_of(rows))

    def _codes_of(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each code's values for ``rows``.

        Gathering pairs and unpacking them is faster than gathering each code separately.
        """
        n_bins, n_pairs = self._coding.n_bins, 0
        if n_bins <= MAX_PAIRED_BINS:
            n_pairs = len(self._codes) // 2
            for pair in self._pairs[:n_pairs]:
                packed = _select_rows(pair, rows)
                first = packed // n_bins
                yield from (first, packed - first * n_bins)
        yield from (_select_rows(codes, rows) for codes in self._codes[2 * n_pairs :])

    @cached_property
    def _pairs(self) -> np.ndarray:
        pairs = self._codes[::2].astype(np.uint16)
        pairs *= self._coding.n_bins
        pairs[: len(self._codes) // 2] += self._codes[1::2]
        return pairs

    def _joint_outcomes(
        self, plans: Sequence[TraversalPlan], rows: np.ndarray | None
    ) -> np.ndarray:
        if len(plans) == 1:
            return self._outcomes(plans[0], rows)
        joint_paths = self._paths(plans[0].top).astype(np.uint16)
        for plan in plans[1:]:
            joint_paths *= len(plan.ends)
            joint_paths += self._paths(plan.top)
        return _select_rows(joint_paths, rows).astype(np.intp)

    def _outcomes(
        self, plan: TraversalPlan, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Traverse the tree for ``rows`` (default: all), returning indices into ``plan.ends``."""
        paths = _select_rows(self._paths(plan.top), rows).astype(np.intp)
        if not plan.n_row_steps:
            return paths
        tree = plan.tree
        nodes = _take_unchecked(plan.slots, paths)
        rows = np.arange(self._n_rows) if rows is None else rows
        offsets = tree.input * self._n_rows
        thresholds = np.minimum(tree.threshold, self._coding.n_bins - 1).astype(
            self._coding.dtype
        )
        for _ in range(plan.n_row_steps):
            indices = _take_unchecked(offsets, nodes)
            indices += rows
            goes_right = _take_unchecked(self._bins, indices) > _take_unchecked(
                thresholds, nodes
            )
            nodes = _take_unchecked(tree.left, nodes)
            nodes += goes_right
        return nodes

    def _paths(self, top: tuple) -> np.ndarray:
        """Return each row's path through the top levels, using bitsets of eight rows per byte."""
        if (paths := self._tops.get(top)) is None:
            paths = self._tops[top] = np.zeros(self._n_rows, np.uint8)
            masks = [np.full((self._n_rows + 7) // 8, 255, np.uint8)]
            for level in top:
                right = [
                    masks[position] & self._above(*split) for position, *split in level
                ]
                if level is not top[-1]:
                    masks = [
                        masks[split[0]] ^ mask for split, mask in zip(level, right)
                    ] + right
                paths += paths
                paths += np.unpackbits(reduce(np.bitwise_or, right), count=self._n_rows)
        return paths

    @cached_property
    def _bins(self) -> np.ndarray:
        columns = range(len(self._coding.digits))
        return np.concatenate(
            [self._coding.bins(self._codes, column) for column in columns]
        )

    def _above(self, column: int, threshold: int) -> np.ndarray:
        if (column, threshold) not in self._splits:
            is_above = self._coding.bins(self._codes, column) > threshold
            self._splits[column, threshold] = np.packbits(is_above)
        return self._splits[column, threshold]

    def _array(self, column: str, dtype: np.dtype) -> np.ndarray:
        if column not in self._arrays:
            self._arrays[column] = np.frombuffer(self.row[column][0].as_buffer(), dtype)
        return self._arrays[column]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], encoding: BinEncoding
) -> Iterator[Block]:
    """Wrap each row in a :class:`Block`, sharing one traversal cache."""
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    cache = TraversalCache()
    return (Block(row, encoding, cache) for row in rows)


def sample_rows(seed: Sequence[int], n_rows: int, fraction: float) -> np.ndarray:
    """Return a Bernoulli sample mask by comparing random 24-bit integers to the scaled fraction."""
    words = (
        np.random.PCG64(seed).random_raw((n_rows + 1) // 2).astype("<u8", copy=False)
    )
    return words.view("<u4")[:n_rows] >> 8 < math.ceil(
        float(np.float32(fraction)) * 2**24
    )


def accumulator_shape(spec: HistogramSpec, encoding: BinEncoding) -> tuple[int, int]:
    """Return the (histograms, buckets) shape of a spec's per-task accumulator."""
    if not spec.by_bin:
        return 1, len(spec.ends)
    if _is_paired(spec, encoding):
        return (encoding.n_codes + 1) // 2, encoding.n_bins**2
    return encoding.n_codes, len(spec.ends) * encoding.n_bins


def compute_histograms(
    batches: Iterable[pa.RecordBatch],
    specs: Sequence[HistogramSpec],
    encoding: BinEncoding,
) -> Iterator[np.ndarray]:
    """Aggregate blocks into one histogram per spec and code, indexed by leaf and code value."""
    accumulators = [
        np.zeros(accumulator_shape(spec, encoding), complex) for spec in specs
    ]
    groups = defaultdict(list)
    for spec, sums in zip(specs, accumulators):
        sample_key = (spec.row_share, *spec.seed)
        groups[
            _tree_structure_key(spec.tree), tuple(spec.ends), spec.by_bin, sample_key
        ].append((spec, sums))
    for block in iter_blocks(batches, encoding):
        for group in groups.values():
            block.add_to(group)
    for spec, sums in zip(specs, accumulators):
        if _is_paired(spec, encoding):
            pairs = sums.reshape(-1, encoding.n_bins, encoding.n_bins)
            yield from [pair.sum(axis) for pair in pairs for axis in (1, 0)][
                : encoding.n_codes
            ]
        else:
            yield from sums


def _is_paired(spec: HistogramSpec, encoding: BinEncoding) -> bool:
    """Return whether to aggregate a single leaf two codes at a time, which halves the additions."""
    return spec.by_bin and len(spec.ends) == 1 and encoding.n_bins <= MAX_PAIRED_BINS


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds, for which ``wrap`` is the fastest mode."""
    return values.take(indices, mode="wrap")


def _select_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return (
        values
        if rows is None or len(rows) == len(values)
        else _take_unchecked(values, rows)
    )


def _tree_structure_key(tree: FlatTree) -> tuple[bytes, ...]:
    """Return a key that identifies a tree's structure, ignoring its leaf values."""
    return tuple(field.tobytes() for field in tree[:4])
