"""Word spans and word hashes of whole Arrow text columns, computed with numpy.

The functions work on the UTF-8 bytes of a column at once, so tokenising costs a few
array passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one numpy step works on; a longer text is one step of its own.
STEP_BYTES = 4 << 20
#: Rows of one step at most, so that 16 bits number them.
STEP_ROWS = 50_000

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for the bytes that end a word: space and the controls from tab to return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """The words of a column in order: hash, first byte, row of the column, number of
    rows, and the hashes of the word beginnings that were asked for (0 where a word is
    shorter)."""

    hashes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    n_rows: int
    prefixes: dict[int, np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def steps(batch: pa.RecordBatch, column: str = "text",
          size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``size`` text bytes; NULL texts become empty."""
    at = batch.schema.get_field_index(column)
    text = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
    batch = batch.set_column(at, column, text)
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    low = 0
    while low < batch.num_rows:
        before = int(ends[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, side="right")))
        high = min(high, low + STEP_ROWS)
        yield batch.slice(low, high - low)
        low = high


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a large-string column without NULLs, and where each row begins
    (with one more entry for the end)."""
    _, offsets, data = text.buffers()
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def spans(raw: np.ndarray, bounds: np.ndarray, breaks: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes outside ``breaks``."""
    inside = ~breaks[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before[:len(inside)])
    ends = np.flatnonzero(inside & ~after[:len(inside)]) + 1
    counts = np.diff(np.searchsorted(starts, bounds))
    return starts, ends, np.repeat(np.arange(len(bounds) - 1), counts)


def hash_words(text: pa.Array, breaks: np.ndarray = WHITE,
               prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of a column; letters A-Z count as lower case."""
    raw, bounds = text_bytes(text)
    starts, ends, rows = spans(raw, bounds, breaks)
    raw = LOWER[raw]
    sizes = ends - starts
    state = np.full(len(starts), 0xCBF29CE484222325, np.uint64)
    begun = {n: np.zeros(len(starts), np.uint64) for n in prefixes}
    live, done = np.arange(len(starts)), 0
    while len(live):
        state[live] = (state[live] ^ raw[starts[live] + done]) * np.uint64(0x100000001B3)
        done += 1
        if done in begun:
            begun[done][live] = mix(state[live] + np.uint64(done))
        live = live[sizes[live] > done]
    return Words(mix(state), starts, rows, len(bounds) - 1, begun)
