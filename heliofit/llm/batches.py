"""Vectorised helpers for Arrow batches of text, run on Spark executors.

Variable-length sequences, such as the words of each text, are stored as one flat array with
``offsets``: sequence ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``.
"""

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are tens of times larger than the text. Small chunks keep them in CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_BYTES = 16

OTHER, LETTER, NUMBER, SPACE = range(4)
# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to a non-null column as an Arrow UDF, one chunk of whole texts at a time."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunks(batch))

    return arrow_udf(map_chunks, data_type)(text)


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES``, without splitting any text."""
    return (texts[chunk] for chunk in chunk_slices(as_bytes(texts)[1], CHUNK_BYTES))


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices grouping consecutive sequences into chunks of about ``chunk_size`` elements."""
    n_rows = len(offsets) - 1
    chunk_ids = (offsets[:-1] + _ROW_BYTES * np.arange(n_rows)) // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, n_rows]))


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, along with their offsets."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Characters(NamedTuple):
    """Valid UTF-8 texts decoded to code points.

    ``at`` holds the byte offset of each code point in ``data``, followed by the end offset.
    """

    data: np.ndarray
    at: np.ndarray
    points: np.ndarray
    offsets: np.ndarray


def as_characters(texts: pa.Array) -> Characters:
    """Decode valid UTF-8 texts to code points."""
    data, offsets = as_bytes(texts)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return Characters(
        data, byte_offsets, code_points, np.searchsorted(byte_offsets, offsets)
    )


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    The table is built once and shipped to executors so that all tasks use the same classes.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data, offsets, _, _ = as_characters(pa.array([all_chars]))
    chars = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    classes = np.full(len(chars), OTHER, np.uint8)
    classes[np.array(pc.utf8_is_alpha(chars))] = LETTER
    classes[np.array(pc.utf8_is_numeric(chars))] = NUMBER
    classes[_WHITE_SPACE] = SPACE
    return classes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts. Sorts ``values`` in place."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return values[starts], np.diff(starts, append=len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mixer where each input bit affects all output bits."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a non-cryptographic 64-bit hash of each byte span, reading 8-byte blocks."""
    lengths = ends - starts
    n_blocks = lengths // 8 + 1
    offsets = lengths_to_offsets(n_blocks)
    block_indices = places(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    blocks = sliding_view[np.repeat(starts, n_blocks) + 8 * block_indices]
    blocks[offsets[1:] - 1] &= _LOW_BYTES[lengths & 7]
    blocks ^= splitmix64(np.arange(n_blocks.max(initial=0)) + (seed << 32))[
        block_indices
    ]
    return np.add.reduceat(splitmix64(blocks), offsets[:-1]) + lengths.astype(np.uint64)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values in each sequence and return their starts, ends and offsets."""
    is_edge = np.zeros(len(mask) + 1, bool)
    is_edge[1:-1] = mask[1:] != mask[:-1]
    is_edge[offsets] = True
    starts = np.flatnonzero(is_edge[:-1] & mask)
    ends = np.flatnonzero(is_edge[1:] & mask) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def to_blob(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialise NumPy arrays into a single binary column value."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def from_blob(blob: bytes) -> Iterator[np.ndarray]:
    """Deserialise the arrays written by :func:`to_blob`."""
    stream = io.BytesIO(blob)
    while stream.tell() < len(blob):
        yield np.load(stream)
