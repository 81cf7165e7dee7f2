"""Build shingle sets and partition them into segment signatures for a set similarity join.

For sets with Jaccard similarity of at least t, the symmetric difference is at most
(1 - t) / (1 + t) of their combined size. Sets are grouped into size bands, and each band hashes the
shingle universe into more segments than that bound. A pair is compared in the smaller set's band,
so each set is assigned to its primary band, and also to the band below if it could match there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliofit.llm.batches import (
    as_bytes,
    find_runs,
    hash_spans,
    lengths_to_offsets,
    owners,
    places,
    splitmix64,
)

BAND_GROWTH = Fraction(3, 2)
# Each band gets one extra segment per this many required, so that sets can skip frequent ones.
REQUIRED_SEGMENTS_PER_EXTRA = 10


class BandAssignments(NamedTuple):
    """Assignments of sets to bands, each with a contiguous slice of ``signatures`` and ``shingles``.

    Attributes:
        is_guest: whether the assignment is to the band below the set's primary band.
        to_smaller, to_any: the maximum symmetric difference from a similar set in the band that is
            no larger, and from any similar set, respectively.
        signatures: per segment, a hash of its band, its index and the set's shingles in it.
        cells: per shingle, the index of its segment in ``signatures``.
    """

    text_no: np.ndarray
    is_guest: np.ndarray
    to_smaller: np.ndarray
    to_any: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    cells: np.ndarray

    def one_deletions(self) -> np.ndarray:
        """Return, for each shingle, its segment's signature with that shingle removed."""
        return self.signatures[self.cells] - self.shingles


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity ``threshold`` over sets of ``width``-word shingles.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text without words yields none.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word, and the threshold must be in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid floating-point error in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def exact_set(self, text: bytes) -> set[bytes]:
        """Return the text's set of unhashed shingles."""
        words = text.lower().split()
        width = min(self.width, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        data, offsets = as_bytes(pc.ascii_lower(texts))
        starts, ends, offsets = find_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        words = np.append(
            hash_spans(data, starts, ends), np.zeros(self.width, np.uint64)
        )
        text_no = owners(offsets)
        position = places(offsets)
        n_remaining = np.diff(offsets)[text_no] - position
        shingles = np.zeros(len(position), np.uint64)
        for shift in range(self.width):
            shingles = splitmix64(
                shingles + words[shift : shift + len(position)] * (n_remaining > shift)
            )

        is_valid = (n_remaining >= self.width) | (position == 0)
        shingles = shingles[is_valid]
        text_no = text_no[is_valid]
        text_indices = np.arange(len(texts) + 1)
        for start, end in pairwise(np.searchsorted(text_no, text_indices).tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_no[1:] != text_no[:-1])
        return shingles[is_first], np.searchsorted(text_no[is_first], text_indices)

    def place(self, texts: pa.Array) -> BandAssignments:
        """Assign each non-empty set to one or two bands and partition it into their segments."""
        hashes, set_offsets = self.hashed_sets(texts)
        numer, denom = self.ratio.as_integer_ratio()
        upper_bounds = self._band_tops()
        sizes = np.diff(set_offsets)
        primary_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, -(-sizes * numer // denom))
        text_no, is_secondary = np.nonzero(
            np.column_stack([sizes > 0, min_band < primary_band])
        )
        band = primary_band[text_no] - is_secondary
        size = sizes[text_no]

        max_diff_smaller = (
            (size + np.minimum(size, upper_bounds[band]))
            * (denom - numer)
            // (denom + numer)
        )
        max_diff_any = np.where(
            is_secondary, max_diff_smaller, size * (denom - numer) // numer
        )
        n_required = upper_bounds[band] * (denom - numer) // numer + 1
        n_segments = n_required + n_required // REQUIRED_SEGMENTS_PER_EXTRA
        offsets = lengths_to_offsets(n_segments)

        # Segments are hash ranges, so each segment's shingles are contiguous in a sorted set.
        hashes = hashes[
            np.repeat(set_offsets[text_no], size) + places(lengths_to_offsets(size))
        ]
        segment = (hashes >> 32).view(np.int64) * np.repeat(n_segments, size) >> 32
        signature_idx = np.repeat(offsets[:-1], size) + segment
        shingles = splitmix64(hashes).view(np.int64)
        sums = np.diff(
            lengths_to_offsets(shingles)[
                lengths_to_offsets(np.bincount(signature_idx, minlength=offsets[-1]))
            ]
        )
        segment_ids = splitmix64(
            np.repeat(band << 32, n_segments) + places(offsets)
        ).view(np.int64)
        return BandAssignments(
            text_no,
            is_secondary,
            max_diff_smaller,
            max_diff_any,
            offsets,
            sums + segment_ids,
            shingles,
            signature_idx,
        )

    def _band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Similar sets are at most one band apart."""
        growth = max(BAND_GROWTH, 1 / self.ratio)
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
        return np.array(upper_bounds)
