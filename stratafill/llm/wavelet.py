"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): an integer sequence stored as searchable bit planes."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from stratafill.llm.arrays import lengths_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# Process full planes in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector supporting rank and select, using a lazily built cumulative popcount per 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int):
        self._packed = packed
        self._blocks = packed.view("<u8").reshape(-1, _WORDS_PER_BLOCK)
        self._length = length

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self._length - int(np.bitwise_count(self._blocks).sum())

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self._packed, count=self._length, bitorder="little").view(
            bool
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = (np.uint64(1) << mask_widths) - np.uint64(1)
        return self._ones_before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_indices = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_indices, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        return (
            block_indices * _BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[block_indices]]
            % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane, where all zeros are ordered before all ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """Unsigned integers stored as bit planes, most significant first, each stably sorted by the previous plane."""

    def __init__(self, data: bytes, length: int):
        self.data = data
        self.length = length
        rows = np.frombuffer(data, np.uint8).reshape(-1, _plane_bytes(length))
        self._planes = [BitPlane(row, length) for row in rows]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix with one plane for each bit of the largest value."""
        depth = max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(_value_type(depth))
        planes = np.zeros((depth, _plane_bytes(len(values))), np.uint8)
        for plane, shift in zip(planes, reversed(range(depth)), strict=True):
            zero_chunks, one_chunks = [values[:0]], []
            for start in range(0, len(values), _CHUNK_SIZE):
                chunk = values[start : start + _CHUNK_SIZE]
                bits = chunk & (1 << shift) != 0
                packed = np.packbits(bits, bitorder="little")
                plane[start // 8 : start // 8 + len(packed)] = packed
                zero_chunks.append(chunk.compress(~bits))
                one_chunks.append(chunk.compress(bits))
            values = np.concatenate(zero_chunks + one_chunks)
        return cls(planes.tobytes(), len(values))

    def decode(self) -> np.ndarray:
        """Decode all values by inverting the stable sorts, from the last plane to the first."""
        values = np.zeros(self.length, _value_type(len(self._planes)))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self._planes)):
            values[plane.zeros :] |= 1 << shift
            bits = plane.bits()
            read_offsets = [0, plane.zeros]
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = buffer[start : start + _CHUNK_SIZE]
                is_set = bits[start : start + _CHUNK_SIZE]
                for bit, indices in enumerate(
                    (np.flatnonzero(~is_set), np.flatnonzero(is_set))
                ):
                    chunk[indices] = values[
                        read_offsets[bit] : read_offsets[bit] + len(indices)
                    ]
                    read_offsets[bit] += len(indices)
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            values = values << 1 | bits
            positions = plane.descend(positions, bits)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, end)``."""
        range_start, range_end = self._bottom_range(
            value, start, self.length if end is None else end
        )
        return range_end - range_start

    def locate(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        positions = np.arange(*self._bottom_range(value, 0, self.length))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Map the occurrences of ``value`` in ``[start, end)`` to their contiguous range after the final sort."""
        if value >> len(self._planes):
            return 0, 0
        bounds = np.array([start, end])
        for plane, shift in zip(
            self._planes, reversed(range(len(self._planes))), strict=True
        ):
            bounds = plane.descend(bounds, value >> shift & 1)
        return int(bounds[0]), int(bounds[1])


def _plane_bytes(length: int) -> int:
    """Return the plane size in bytes: whole blocks with at least one padding bit, so ``rank(length)`` is valid."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8


def _value_type(depth: int) -> type[np.unsignedinteger]:
    return np.uint16 if depth <= 16 else np.uint32
