"""Ragged NumPy arrays for vectorised processing of batches of texts, words or tokens."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Build one row of consecutive integers for each ``[start, stop)`` range."""
        lengths = stops - starts
        shifts = np.repeat(stops - np.cumsum(lengths), lengths)
        return cls.of_lengths(shifts + np.arange(len(shifts)), lengths)

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert an Arrow list column. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), np.asarray(lengths))

    @classmethod
    def utf8(cls, texts: pa.Array) -> "Ragged":
        """Return the UTF-8 bytes of each text. Null texts become empty rows."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def code_points(cls, texts: pa.Array) -> "Ragged":
        """Return the Unicode code points of each text. Null texts become empty rows."""
        utf32_bytes = cls.utf8(texts).values.tobytes().decode().encode("utf-32-le")
        lengths = pc.utf8_length(texts).fill_null(0)
        return cls.of_lengths(np.frombuffer(utf32_bytes, "<u4"), np.asarray(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def opens(self) -> np.ndarray:
        """Return a boolean mask marking the first value of each row."""
        is_row_start = np.zeros(len(self.values) + 1, bool)
        is_row_start[self.offsets] = True
        return is_row_start[:-1]

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def shifted(self, fill_value: int = 0) -> "Ragged":
        """Shift each row left by one, padding the end with ``fill_value``."""
        next_values = np.roll(self.values, -1)
        next_values[self.offsets[self.offsets > 0] - 1] = fill_value
        return self.holding(next_values)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        nonempty_rows = np.flatnonzero(self.lengths)
        nonempty_sums = np.add.reduceat(self.values, self.offsets[nonempty_rows])
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[nonempty_rows] = nonempty_sums
        return sums

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        indices = Ragged.ranges(self.offsets[rows], self.offsets[rows + 1])
        return indices.holding(self.values[indices.values])

    def runs(self, mask: np.ndarray) -> tuple["Ragged", "Ragged"]:
        """Return the maximal runs of values where ``mask`` is true, and their starts per row."""
        starts = np.flatnonzero(mask & (self.opens() | ~np.roll(mask, 1)))
        stops = np.flatnonzero(mask & ~self.holding(mask).shifted().values) + 1
        starts_by_row = Ragged(starts, np.searchsorted(starts, self.offsets))
        positions = starts_by_row.holding(
            starts - np.repeat(self.offsets[:-1], starts_by_row.lengths)
        )
        return Ragged.of_lengths(self.values[mask], stops - starts), positions

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        codes = np.asarray(encoded.indices)
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(self))
        return self.take(unique_indices), codes

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row of bytes or code points."""
        positions = np.arange(1, len(self.values) + 1) - np.repeat(
            self.offsets[:-1], self.lengths
        )
        return self.holding(
            splitmix64((positions << 32 | self.values).view(np.uint64))
        ).sums()

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


class CharacterLookupTable:
    """Applies a per-character function to arrays of code points, caching each result."""

    def __init__(self, func: Callable[[str], int]):
        self._describe = func
        self._known = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        cached = self._known[code_points]
        cache_misses = np.flatnonzero(np.bincount(code_points[cached < 0]))
        if not len(cache_misses):
            return cached
        self._known[cache_misses] = [self._describe(chr(code)) for code in cache_misses]
        return self._known[code_points]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
