"""Words, lines and word shingles of a text column as flat numpy arrays.

Every operator here that works inside Arrow batches reads texts through this
module. Words are runs of characters other than the six ASCII white-space
characters. A row's arrays are found by offsets, so one call handles all texts of
a slice without a Python loop over words. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are handled in slices of about this many bytes. Arrays of eight bytes for each byte then still fit a cache."""
WIDE_SLICE_BYTES = 5 << 19
"""For work on the distinct words of a slice, which a larger slice repeats less."""

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n-word windows of one run of word hashes, as Texts.windows has them."""
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i, factor in enumerate(powers(_BASE, n + 1)[1:]):
        total += words[i : i + len(total)] * factor
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order, by one sort."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


@dataclass
class Texts:
    """Some rows' texts: their bytes on end, and where each row starts (one more entry closes the last)."""

    data: np.ndarray
    rows: np.ndarray
    fold_case: bool = False

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.rows[(self.rows > 0) & (self.rows < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of every word."""
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        return self._spans[1]

    @cached_property
    def words(self) -> np.ndarray:
        """Where each row's words start among all words; one more entry closes the last row."""
        return np.searchsorted(self.starts, self.rows)

    @cached_property
    def _sums(self) -> np.ndarray:
        values = (_FOLDED if self.fold_case else _BYTES)[self.data] * powers(_BASE, len(self.data))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
        inverse = powers(_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of every word."""
        return self.hash_spans(self.starts, self.ends)

    def windows(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows in text order, and where each row's windows start.

        short: a row with fewer words, but at least one, has its whole word sequence as its one window.
        """
        counts = np.diff(self.words)
        windows = np.maximum(counts - n + 1, 0)
        if short:
            windows = np.where((counts > 0) & (counts < n), 1, windows)
        offsets = np.concatenate([[0], np.cumsum(windows)])
        at = np.repeat(self.words[:-1] - offsets[:-1], windows) + np.arange(offsets[-1])
        end = np.repeat(self.words[1:], windows)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for i, factor in enumerate(powers(_BASE, n + 1)[1:]):
            total += np.where(at + i < end, padded[at + i], np.uint64(0)) * factor
        return mix(total), offsets


def texts_of(column: pa.Array, fold_case: bool = False) -> Texts:
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[rows[0] : rows[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return Texts(held, rows - rows[0] if len(column) else np.zeros(1, np.int64), fold_case)


def slices(batch: pa.RecordBatch, column: str | int = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each; a longer text stands alone."""
    sizes = np.diff(texts_of(batch.column(column)).rows)
    part = (np.cumsum(sizes) - sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def sorted_sets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and the new row starts."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by ``key`` as they come, in batches that never part a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut or (held and len(keys) and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        if len(keys):
            held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
