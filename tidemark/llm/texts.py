"""Words, lines and rolling hashes of whole Arrow blocks of texts, computed with numpy.

A block holds the UTF-8 bytes of many texts back to back. Everything here works on all
texts of a block at once, so that no Python code runs per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)

# White space that separates words: space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
NON_LETTERS = np.ones(256, bool)
NON_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, extended when a longer block comes."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, BLOCK_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_powers, _inverses = _Powers(_BASE), _Powers(_INVERSE)


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` gets the hash of any span of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers.upto(len(values)), out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal spans have equal hashes wherever they stand."""
    sums = (running[ends] - running[starts]) * _inverses.upto(len(running))[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


def doc_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each span of ``offsets``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class Texts:
    """The texts of one Arrow string array: ``data`` bytes and the ``offsets`` between texts."""

    def __init__(self, array: pa.Array):
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
        _, offsets, data = array.buffers()
        if offsets is None or len(array) == 0:
            self.offsets = np.zeros(len(array) + 1, np.int64)
        else:
            raw = np.frombuffer(offsets, np.int64 if wide else np.int32)
            self.offsets = raw[array.offset : array.offset + len(array) + 1].astype(np.int64)
        first, last = self.offsets[0], self.offsets[-1]
        self.data = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
        self.offsets -= first
        self._running = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def running(self) -> np.ndarray:
        if self._running is None:
            self._running = running_hash(_BYTE_VALUES[self.data])
        return self._running

    def spans(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all maximal runs of non-separators, and for each text the number of runs before it."""
        inside = ~separators[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        here = edges[edges < len(inside)]
        starts[here] |= inside[here]
        before = edges[edges > 0] - 1
        ends[before] |= inside[before]
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, np.searchsorted(first, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hash(self.running, starts, ends)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` words that lies in one text."""
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    starts = np.flatnonzero(room >= size)
    return starts, span_hash(running_hash(words), starts, starts + size)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least, which bounds memory."""
    for batch in batches:
        whole = Texts(batch.column(column)).offsets
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(whole, whole[start] + limit, "right")) - 1)
            stop = min(stop, batch.num_rows)
            part = batch.slice(start, stop - start)
            yield part, Texts(part.column(column))
            start = stop


def lowered(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches with one text column in lower case and nulls as empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        yield batch.set_column(at, column, pc.utf8_lower(pc.fill_null(batch.column(at), "")))
