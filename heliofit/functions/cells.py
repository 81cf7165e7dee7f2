"""Executor-side helpers that count and filter the values of many columns by histogram bucket.

A bucket (``cell``) is defined by a double's sign, exponent and top eight mantissa bits. Cells
therefore preserve the ordering of doubles, and have a relative width of at most 0.4% outside the
subnormal range. Each row's values arrive as a single array, which Spark transfers about twice as
fast as separate columns.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS_SCHEMA = "_column int, cell bigint, n_rows bigint, low double, high double"
VALUES_SCHEMA = "_column int, cell bigint, n_rows bigint, value double"

# Approximate number of values, across all columns, that a task buffers before sorting.
VALUES_AT_ONCE = 4_000_000


def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the partial count, min and max of the non-null values per column and cell."""
    for column, values in _iter_sorted_columns(batches):
        cells = _to_cell_ids(values)
        stops = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells))
        starts = np.append(0, stops[:-1])
        low, high = values[starts], values[stops - 1]
        yield _build_counts_batch(
            column, cells[starts], stops - starts, low=low, high=high
        )


def count_values_in_ranges(
    batches: Iterable[pa.RecordBatch],
    ranges: Mapping[int, Sequence[tuple[float, float]]],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per distinct value within each column's disjoint, inclusive ranges."""
    for column, values in _iter_sorted_columns(batches):
        if column in ranges:
            slices = [
                values[values.searchsorted(low) : values.searchsorted(high, "right")]
                for low, high in ranges[column]
            ]
            distinct, counts = np.unique(np.concatenate(slices), return_counts=True)
            yield _build_counts_batch(
                column, _to_cell_ids(distinct), counts, value=distinct
            )


def _iter_sorted_columns(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each column's index and sorted non-null values, one bounded chunk at a time."""
    for chunk in _iter_chunks(batches):
        # Adding zero turns -0.0 into 0.0. Nulls are NaN, and sort last.
        chunk += 0.0
        chunk.sort()
        for column_index, values in enumerate(chunk):
            if n_values := values.searchsorted(np.nan):
                yield column_index, values[:n_values]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_values = [], 0
    for batch in filter(len, batches):
        values = batch[0].flatten().to_numpy(zero_copy_only=False)
        buffer.append(np.ascontiguousarray(values.reshape(len(batch), -1).T))
        n_values += len(values)
        if n_values >= VALUES_AT_ONCE:
            yield np.hstack(buffer)
            buffer, n_values = [], 0
    if buffer:
        yield np.hstack(buffer)


def _to_cell_ids(values: np.ndarray) -> np.ndarray:
    """Map sorted values to cell ids, flipping the bits of negatives, which sort in reverse."""
    cells = values.view(np.int64) >> 44
    cells[: values.searchsorted(0.0)] ^= 2**19 - 1
    return cells


def _build_counts_batch(
    column: int, cells: np.ndarray, counts: np.ndarray, **values
) -> pa.RecordBatch:
    column_index = np.full(len(cells), column, np.int32)
    return pa.record_batch(
        {"_column": column_index, "cell": cells, "n_rows": counts, **values}
    )
