"""Word shingle sets and their parity sketches.

A parity sketch XORs each shingle into one cell selected by its hash. Shingles shared by two sets cancel out, and
every other shingle changes a single cell. The cell-wise Hamming distance between two sketches is therefore at most
the size of the sets' symmetric difference. 64-bit cells are selective enough to use as join keys; 1-bit cells give a
compact sketch that is cheap to compare.
"""

from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

BIT_SKETCH_WORDS = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a parity sketch with 1-bit cells, packed into 64-bit words."""
    num_cells = 64 * BIT_SKETCH_WORDS
    return np.packbits(np.bincount(shingles % num_cells, minlength=num_cells) % 2).view(
        np.int64
    )


class SizeBand(NamedTuple):
    """A size band assigned to a set, with its number of sketch ``cells`` and how many may differ in a match."""

    number: int
    cells: int
    may_differ: int


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of ``width``-word shingles to match sets with at least ``percent`` percent Jaccard similarity."""

    width: int
    percent: int

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form a single shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.width, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = _mix_hash(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    @cached_property
    def _band_starts(self) -> list[int]:
        """Lower bounds of the size bands, spaced so that matching sets fall in the same or adjacent bands."""
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(
                max(starts[-1] * 3 // 2, starts[-1] * 100 // self.percent) + 1
            )
        return starts

    def _difference_bound(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> list[SizeBand]:
        """Return a set's band, plus the one below if it could hold a match. Pairs join in the smaller set's band."""
        size_bands = []
        for match_size in (size, -(-size * self.percent // 100)) if size else ():
            band_number = bisect_right(self._band_starts, match_size)
            max_size = self._band_starts[band_number] - 1
            # The difference bound plus one cell would suffice. Extra cells let each set skip its most frequent keys.
            num_cells = self._difference_bound(max_size) * 6 // 5 + 4
            size_bands.append(
                SizeBand(
                    band_number, num_cells, self._difference_bound(min(size, max_size))
                )
            )
        return [*dict.fromkeys(size_bands)]

    def keys(self, shingles: np.ndarray, band: SizeBand) -> np.ndarray:
        """Return the 64-bit sketch cells as join keys, offset by position so that only corresponding cells match."""
        cell_ids = np.arange(band.cells, dtype=np.uint64)
        lower_bounds = (
            cell_ids * np.uint64((1 << 64) // band.cells) + np.uint64(1 << 63)
        ).view(np.int64)
        prefix_xor = np.concatenate([[0], np.bitwise_xor.accumulate(shingles)])
        edge_xor = np.append(
            prefix_xor[shingles.searchsorted(lower_bounds)], prefix_xor[-1]
        )
        return (edge_xor[:-1] ^ edge_xor[1:]) + _mix_hash(
            cell_ids + np.uint64(band.number << 40)
        ).view(np.int64)
