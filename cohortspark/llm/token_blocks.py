"""Words, word windows and their hashes for whole blocks of texts at once.

The functions work on the byte buffer behind an Arrow text column, so a block
of documents is cut into words and hashed with a few array operations and no
Python object per word. They run inside tasks; Spark decides which rows a task
gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken together until a block has about this many bytes; a longer
# text forms a block of its own.
BLOCK_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def blank_separated() -> tuple[np.ndarray, np.ndarray]:
    """Tables for words of anything but blanks (space, tab to carriage return):
    which bytes belong to words, and each byte's value."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside, np.arange(256, dtype=np.uint8)


def lower_ascii(values: np.ndarray) -> np.ndarray:
    """The byte values with A-Z as a-z."""
    lowered = values.copy()
    lowered[65:91] += 32
    return lowered


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column (null: empty) into blocks: first row, row after the
    last, the bytes, and where each text begins and the last ends in them."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        low = 0
        while low < len(chunk):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
            low = high


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of the 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of values[start:end] for every span.

    One running sum of value * base**position serves all spans: a span's part
    of it, divided by base**start, depends on the span's content alone.
    """
    powers = np.full(len(values), _BASE)
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(powers), out=running[1:])
    shifts = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(values), _INVERSE)]))
    return mixed((running[ends] - running[starts]) * shifts[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block begin and end; none goes beyond its text."""
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    return np.flatnonzero(within[1:] & (~within[:-1] | breaks)), np.flatnonzero(within[:-1] & (~within[1:] | breaks))


def words(data: np.ndarray, offsets: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a block, and where each text's words begin."""
    inside, values = tables
    starts, ends = word_spans(data, offsets, inside)
    return span_hashes(values[data].astype(np.uint64) + np.uint64(1), starts, ends), np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``width`` words that lies within one text: the position
    of its first word in the block, and its hash."""
    counts = np.diff(firsts)
    last = np.repeat(firsts[1:], counts)
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= last)
    return starts, span_hashes(hashes, starts, starts + width)
