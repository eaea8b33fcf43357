"""Whole texts cut into stretches that a tokenizer may encode one by one.

Tokenizers that start a new word at white space never join what lies on both sides of such a start.
So a column of texts is cut there, each distinct stretch is encoded once, and the texts are put
together from the results. Words repeat a lot, which saves most of the encoder's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.llm.words import SPACE

SLICE_BYTES = 1 << 23


@dataclass
class Stretches:
    """The stretches of texts ``first`` to ``first + len(bounds) - 2`` of a column.

    Text ``t`` is made of ``distinct[k]`` for each ``k`` in ``which[bounds[t]:bounds[t + 1]]``.
    """

    first: int
    distinct: pa.LargeStringArray
    which: np.ndarray
    bounds: np.ndarray


def stretches_of(texts: pa.Array, gaps: np.ndarray = SPACE, slice_bytes: int = SLICE_BYTES) -> Iterator[Stretches]:
    """Cut every text (null: empty) before each run of the bytes marked in ``gaps``.

    Texts come in slices of whole texts of about ``slice_bytes``. There is no cut after a white-space
    character outside ASCII, because encoders take such a character together with the run after it.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        ends = offsets[first : last + 1] - offsets[first]
        yield _cut(first, data[offsets[first] : offsets[last]], ends, gaps)
        first = last


def _cut(first: int, data: np.ndarray, ends: np.ndarray, gaps: np.ndarray) -> Stretches:
    gap = gaps[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = gap[1:] & ~SPACE[data[:-1]]
    at = np.flatnonzero(starts)
    starts[at[_after_wide_space(data, at)]] = False
    starts[ends] = True
    edges = np.flatnonzero(starts)
    column = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    return Stretches(first, column.dictionary, column.indices.to_numpy(), np.searchsorted(edges, ends))


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which positions may follow a white-space character of two or three bytes."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    short = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    return short | (np.isin(three, (0xE1, 0xE2, 0xE3)) & np.isin(two, (0x80, 0x81, 0x9A)))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[k]`` to ``starts[k] + lengths[k] - 1`` for each k, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
