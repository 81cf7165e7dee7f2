"""A static map from 128-bit keys to counts, using about 12.5 bytes per key.

A minimal perfect hash (Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets", 2017) maps each of n keys to a unique slot from 0 to n - 1. Keys are hashed into a bit array.
Keys that don't collide set their bit, and colliding keys are rehashed into the next, smaller level.
A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from heliofit.llm.batches import lengths_to_offsets, splitmix64

# Bits allocated in a level per key hashed into it. At 2, the levels total 3.3 bits per key.
BITS_PER_KEY = 2


class CountTable(NamedTuple):
    """A minimal perfect hash table with a fingerprint and a count per slot.

    Attributes:
        levels: the offsets of the levels in ``bits``.
        bits: the bit arrays of all levels, packed into 64-bit words.
        ranks: the number of set bits before each word.
    """

    levels: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountTable:
        """Build a table from distinct keys given as 64-bit halves. Counts saturate at 2**32 - 1."""
        levels, pending = [], np.arange(len(hashes))
        while len(pending):
            n_bits = 64 * (BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(
                hashes[pending], fingerprints[pending], len(levels), n_bits
            )
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            pending = pending[~is_unique[positions]]

        bits = np.concatenate([np.empty(0, np.uint64), *levels])
        table = cls(
            lengths_to_offsets([len(level) for level in levels]),
            bits,
            lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32),
            np.empty_like(fingerprints),
            np.empty(len(counts), np.uint32),
        )
        slots = table.slots(hashes, fingerprints)
        table.fingerprints[slots] = fingerprints
        table.counts[slots] = np.minimum(counts, np.iinfo(np.uint32).max)
        return table

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each key's slot. A missing key maps to -1 or to another key's slot."""
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        for level, n_words in enumerate(np.diff(self.levels).tolist()):
            positions = _bit_positions(
                hashes[pending], fingerprints[pending], level, 64 * n_words
            )
            word_idx = self.levels[level] + (positions >> 6)
            words = self.bits[word_idx]
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & mask != 0
            ranks = self.ranks[word_idx] + np.bitwise_count(words & (mask - 1))
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots

    def probe(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if it has no slot or its fingerprint doesn't match."""
        slots = self.slots(hashes, fingerprints)
        found = slots >= 0
        found[found] = self.fingerprints[slots[found]] == fingerprints[found]
        counts = np.zeros(len(slots), np.int64)
        counts[found] = self.counts[slots[found]]
        return counts


def _bit_positions(
    hashes: np.ndarray, fingerprints: np.ndarray, level: int, n_bits: int
) -> np.ndarray:
    mixed = splitmix64(splitmix64(hashes + level) + fingerprints.view(np.uint64))
    return (mixed % n_bits).astype(np.int64)
