"""Store a sequence of ids as a compressed wavelet matrix (Claude et al., 2015) and query it directly from the file.

The first bit plane holds the most significant bit of every id. The ids are then stably sorted by that bit, the next
plane holds their next bit, and so on. Rank (counting ones) maps a position down through the planes, and select (finding
the n-th one or zero) maps it back up. Ids with a common bit prefix end up adjacent, so the planes compress well.

The file layout is a header, a directory with the popcount, byte size and checksum of every block in every plane, and
the blocks, each compressed independently with Zstandard. Integers are little-endian. A rank or select reads one block.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

from zonesift.llm.arrays import offsets_of, run_starts

BLOCK_BITS = 1 << 17

_MAGIC = b"WMX1"
_HEADER_DTYPE = np.dtype(
    [("magic", "S4"), ("planes", "<u4"), ("block_bits", "<u4"), ("length", "<u8")]
)
_ENTRY_DTYPE = np.dtype([("ones", "<u4"), ("bytes", "<u4"), ("checksum", "<u4")])


def write_matrix(
    file: pa.NativeFile, ids: np.ndarray, block_bits: int = BLOCK_BITS
) -> None:
    """Write non-negative ids as a wavelet matrix, with one plane per bit of the largest id."""
    num_planes = max(int(ids.max(initial=0)).bit_length(), 1)
    entries = []
    blocks = []
    for shift in reversed(range(num_planes)):
        zero_bit_ids, one_bit_ids = [], []
        # The position just past the last id also gets a block, so its rank needs no special case.
        for start in range(0, len(ids) + 1, block_bits):
            chunk = ids[start : start + block_bits]
            bits = chunk & (1 << shift) != 0
            zero_bit_ids.append(chunk.compress(~bits))
            one_bit_ids.append(chunk.compress(bits))
            blocks.append(
                pa.compress(np.packbits(bits, bitorder="little"), "zstd", asbytes=True)
            )
            entries.append((len(one_bit_ids[-1]), len(blocks[-1]), crc32(blocks[-1])))
        ids = np.concatenate(zero_bit_ids + one_bit_ids)
    header = np.array((_MAGIC, num_planes, block_bits, len(ids)), _HEADER_DTYPE)
    file.write(
        b"".join([header.tobytes(), np.array(entries, _ENTRY_DTYPE).tobytes(), *blocks])
    )


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct block number with the indices at which it occurs."""
    order = blocks.argsort(kind="stable")
    starts = run_starts(blocks[order])
    return zip(blocks[order[starts]].tolist(), np.split(order, starts[1:]))


class WaveletMatrix:
    """Reader for a wavelet matrix at the start of an open file, holding ``length`` ids and ending at byte ``end``."""

    def __init__(self, file: pa.NativeFile):
        header = np.frombuffer(file.read_at(_HEADER_DTYPE.itemsize, 0), _HEADER_DTYPE)
        magic, self.planes, self._block_bits, self.length = header.item()
        if magic != _MAGIC:
            raise ValueError("the file holds no wavelet matrix")
        self._file, self._blocks = file, self.length // self._block_bits + 1
        self._entries = np.frombuffer(
            file.read_at(
                self.planes * self._blocks * _ENTRY_DTYPE.itemsize, header.nbytes
            ),
            _ENTRY_DTYPE,
        )
        self._addresses = (
            header.nbytes + self._entries.nbytes + offsets_of(self._entries["bytes"])
        )
        self.end = int(self._addresses[-1])
        self._starts = np.append(
            np.arange(self._blocks) * self._block_bits, self.length
        )
        cumulative_ones = np.array(
            [*map(offsets_of, self._entries["ones"].reshape(self.planes, -1))]
        )
        # Prefix counts indexed by [bit, plane, block]: occurrences of the bit in the plane before that block.
        self._before = np.stack([self._starts - cumulative_ones, cumulative_ones])
        self._zeros = self._before[0, :, -1]

    def _words(self, plane: int, block: int) -> np.ndarray:
        entry_index = plane * self._blocks + block
        _, size, checksum = self._entries[entry_index].item()
        compressed = self._file.read_at(size, self._addresses[entry_index])
        if crc32(compressed) != checksum:
            raise ValueError(f"block {block} of plane {plane} is corrupt")
        packed = pa.decompress(
            compressed,
            (self._starts[block + 1] - self._starts[block] + 7) // 8,
            "zstd",
            asbytes=True,
        )
        return np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")

    def _bits(self, plane: int, block: int) -> np.ndarray:
        num_bits = self._starts[block + 1] - self._starts[block]
        return np.unpackbits(
            self._words(plane, block).view(np.uint8), count=num_bits, bitorder="little"
        ).view(bool)

    def _rank(self, plane: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position in a plane, and the bit at that position."""
        ranks, bits = np.empty((2, len(positions)), np.int64)
        for block, indices in _group_by_block(positions // self._block_bits):
            words, (word_index, shift) = self._words(plane, block), divmod(
                positions[indices] % self._block_bits, 64
            )
            shifted_words = words[word_index] >> shift.astype(np.uint64)
            word_end_ranks = (
                self._before[1, plane, block]
                + offsets_of(np.bitwise_count(words))[word_index + 1]
            )
            ranks[indices], bits[indices] = (
                word_end_ranks - np.bitwise_count(shifted_words),
                shifted_words & 1,
            )
        return ranks, bits

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` in a plane, for each zero-based n in ``ranks``."""
        prefix_counts = self._before[bit, plane]
        positions = np.empty(len(ranks), np.int64)
        for block, indices in _group_by_block(
            prefix_counts.searchsorted(ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                self._starts[block] + bit_offsets[ranks[indices] - prefix_counts[block]]
            )
        return positions

    def _followed(self, ids: np.ndarray, position: int) -> np.ndarray:
        """Map ``position`` down through all planes along the bits of each id and return the final positions."""
        positions = np.full(len(ids), position)
        for plane in range(self.planes):
            ranks, _ = self._rank(plane, positions)
            positions = np.where(
                ids >> (self.planes - 1 - plane) & 1,
                self._zeros[plane] + ranks,
                positions - ranks,
            )
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self.planes):
            ranks, bits = self._rank(plane, positions)
            ids = ids << 1 | bits
            positions = np.where(bits, self._zeros[plane] + ranks, positions - ranks)
        return ids

    def count(
        self, ids: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each id in ``[start, end)``. Out-of-range bounds are clamped."""
        start = min(max(start, 0), self.length)
        end = self.length if end is None else min(max(end, start), self.length)
        return np.where(
            ids >> self.planes == 0,
            self._followed(ids, end) - self._followed(ids, start),
            0,
        )

    def occurrences(self, target_id: int) -> np.ndarray:
        """Return all positions of ``target_id`` in ascending order."""
        ids = np.array([target_id])
        positions = self._followed(ids, 0) + np.arange(self.count(ids)[0])
        for shift, plane in enumerate(reversed(range(self.planes))):
            bit = target_id >> shift & 1
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def find(self, pattern: np.ndarray) -> np.ndarray:
        """Return the start position of every match of ``pattern``, checking only the occurrences of its rarest id."""
        rarest_offset, *other_offsets = self.count(pattern).argsort()
        starts = self.occurrences(int(pattern[rarest_offset])) - rarest_offset
        starts = starts[(starts >= 0) & (starts + len(pattern) <= self.length)]
        for offset in other_offsets:
            starts = starts[self.access(starts + offset) == pattern[offset]]
        return starts

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << self.planes) - 1))
        for shift, plane in enumerate(reversed(range(self.planes))):
            zero_bit_ids, one_bit_ids = np.split(ids, [self._zeros[plane]])
            one_bit_ids |= 1 << shift
            ids, (zero_offsets, one_offsets) = (
                np.empty_like(ids),
                self._before[:, plane],
            )
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                chunk = ids[self._starts[block] :]
                chunk[np.flatnonzero(~bits)] = zero_bit_ids[
                    zero_offsets[block] : zero_offsets[block + 1]
                ]
                chunk[np.flatnonzero(bits)] = one_bit_ids[
                    one_offsets[block] : one_offsets[block + 1]
                ]
        return ids
