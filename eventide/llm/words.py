"""Words and word shingles of whole text columns, as numpy arrays.

Words are the runs of bytes other than space and the control characters 9 to 13, with A-Z
lower-cased. A column is handled in slices of whole documents of about ``SLICE_BYTES``, so
the work arrays stay in the processor's cache whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every part of the result depends on all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """The words of documents ``first`` to ``first + len(offsets) - 2`` of a column.

    ``data`` holds the documents' lower-cased bytes; word ``i`` is ``data[starts[i]:ends[i]]``
    and document ``d`` has the words ``offsets[d]`` to ``offsets[d + 1]``.
    """

    first: int
    raw: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans ``starts`` to ``ends``."""
        _, inverse = powers(len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    @property
    def hashes(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)


def words_of(texts: pa.Array | pa.ChunkedArray, gaps: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of every text (null: none), slice by slice, in order. ``gaps`` marks the bytes between words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _split(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], gaps)
        first = last


def _split(first: int, raw: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> Words:
    data = LOWER[raw]
    n = len(data)
    inside = ~gaps[data]
    edges = np.zeros(n + 1, bool)
    edges[bounds] = True
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1] | edges[1:n]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | edges[1:n]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    forward, _ = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:n], out=sums[1:])
    return Words(first, raw, data, bounds, starts, ends, np.searchsorted(starts, bounds), sums)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a document, and each document's offsets.

    A document with fewer words gives its whole sequence as one; one without words, none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    step = np.uint64(0xD6E8FEB86659FD93)
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - offsets[:-1], counts)
    width = np.repeat(np.minimum(lengths, size), counts)
    out = width.astype(np.uint64)
    for k in range(size):
        if len(hashes):
            inside = np.minimum(at + k, len(hashes) - 1)
            out = np.where(k < width, out * step + hashes[inside], out)
    return mix(out), bounds
