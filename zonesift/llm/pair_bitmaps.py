"""Compressed bitmap index of how often each pair occurs in each document of a block, vectorized across pairs.

Each pair has one bitmap (a bit plane) per binary digit of its occurrence counts. Only non-zero 16-bit words are
stored, each in a 32-bit cell: 10 bits for the word index, 6 for the plane and 16 for the word itself. In memory, the
pair id occupies the higher bits. Sorting cells and ORing adjacent ones merges bitmaps without decompressing them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from zonesift.llm.arrays import (
    array_from_bytes,
    flatten_bytes,
    offsets_of,
    split_batches,
    run_starts,
)

DOCUMENTS_PER_BLOCK = 1 << 14

_PLANE_AT, _WORD_AT, _PAIR_AT = 16, 22, 32
_BITS = (1 << _PLANE_AT) - 1
_PLANES = (1 << _WORD_AT) - (1 << _PLANE_AT)
_UNPACK_BATCH_SIZE = 1 << 17


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(offsets_of(values)[np.append(starts, len(values))])


def _or_adjacent_cells(cells: np.ndarray) -> np.ndarray:
    """Bitwise-OR adjacent cells that share the same pair id, word index and plane."""
    return np.bitwise_or.reduceat(cells, run_starts(cells >> _PLANE_AT))


def encode_cells(
    pair_ids: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Encode (pair id, document slot, count) entries as cells, summing the counts of duplicate entries."""
    keys = pair_ids.astype(np.int64) * DOCUMENTS_PER_BLOCK + slots
    order = keys.argsort()
    starts = run_starts(keys := keys[order])
    keys = keys[starts]
    counts = _segment_sums(counts[order], starts)
    cells = keys >> 4 << _WORD_AT | 1 << (keys & 15)
    planes = [cells[:0]]
    while len(cells):
        planes.append(_or_adjacent_cells(cells.compress(counts & 1 != 0)))
        remaining = np.flatnonzero(counts > 1)
        cells = cells[remaining] + (1 << _PLANE_AT)
        counts = counts[remaining] >> 1
    return np.concatenate(planes)


def merge_cells(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Merge the cells of multiple document sets into one sorted array."""
    cells = np.concatenate([*parts])
    cells.sort()
    return _or_adjacent_cells(cells)


def build_postings(cells: np.ndarray) -> tuple[np.ndarray, dict]:
    """Return the pair ids in merged cells, with each pair's ``documents``, ``links`` and serialized ``bitmap``.

    ``documents`` is the popcount after ORing all planes. ``links`` is the occurrence count (plane-weighted popcount).
    """
    starts = run_starts(cells >> _PAIR_AT)
    presence = _or_adjacent_cells(cells & ~_PLANES)
    weighted_counts = np.bitwise_count(cells & _BITS).astype(np.int64) << (
        (cells & _PLANES) >> _PLANE_AT
    )
    return cells[starts] >> _PAIR_AT, {
        "documents": _segment_sums(
            np.bitwise_count(presence & _BITS), run_starts(presence >> _PAIR_AT)
        ),
        "links": _segment_sums(weighted_counts, starts),
        "bitmap": array_from_bytes(
            cells.astype("<u4"), 4 * np.append(starts, len(cells)), pa.large_binary()
        ),
    }


def iter_set_bits(
    bitmaps: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bitmap index, document slot and occurrence count represented by each set bit, in batches."""
    batch_start = 0
    for batch in split_batches([bitmaps], _UNPACK_BATCH_SIZE):
        data, offsets = flatten_bytes(batch)
        cells = data.view("<u4").astype(np.int64)
        bitmap_indices = np.arange(batch_start, batch_start + len(batch))
        set_bits = np.flatnonzero(
            np.unpackbits(cells.astype("<u2").view(np.uint8), bitorder="little").view(
                bool
            )
        )
        cell_indices = set_bits >> 4
        slots = (cells >> _WORD_AT << 4)[cell_indices] | set_bits & 15
        counts = (1 << ((cells & _PLANES) >> _PLANE_AT))[cell_indices]
        yield np.repeat(bitmap_indices, np.diff(offsets) // 4)[
            cell_indices
        ], slots, counts
        batch_start += len(batch)


def weighted_sums(bitmaps: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum the weighted occurrence counts per document slot for each row of ``weights`` (one weight per bitmap)."""
    sums = np.zeros((len(weights), DOCUMENTS_PER_BLOCK), np.int64)
    for bitmap_indices, slots, counts in iter_set_bits(bitmaps):
        for row_sums, row_weights in zip(sums, weights, strict=True):
            np.add.at(row_sums, slots, row_weights[bitmap_indices] * counts)
    return sums
