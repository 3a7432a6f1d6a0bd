"""Vectorised scanning of Arrow text columns into word and shingle hashes.

Words are runs of bytes that a 256-entry table marks as word bytes, so any
word pattern that treats all non-ASCII characters alike can be scanned
straight from the column's UTF-8 buffer, a bounded number of bytes at a time.
Every hash has 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Small enough for a core's cache.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit scrambler: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Everything but space, tab, newline, vertical tab, form feed and return.
NOT_SPACE = ~_byte_table([(0x09, 0x0D), (0x20, 0x20)])
# ASCII letters and digits, and every byte of a non-ASCII character.
LETTERS_DIGITS = _byte_table([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])

_folded = np.arange(256, dtype=np.uint64)
_folded[0x41:0x5B] += np.uint64(0x20)
# One random-looking odd code per byte; A-Z share the codes of a-z.
_BYTE_CODE = mix64(_folded + np.uint64(0x1234567)) | np.uint64(1)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def at_least(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``codes[start:end]``, equal for equal spans wherever they lie."""
    _POWERS.at_least(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _POWERS.up[: len(codes)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _POWERS.down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    rows = np.frombuffer(offsets, np.int64 if wide else np.int32)
    rows = rows[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), rows


def row_chunks(rows: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding at most ``limit`` bytes, or one longer row."""
    low, n = 0, len(rows) - 1
    while low < n:
        high = int(np.searchsorted(rows, rows[low] + limit, "right")) - 1
        high = min(max(high, low + 1), n)
        yield low, high
        low = high


def scan_words(
    texts: pa.Array, word_bytes: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields ``(low, high, offsets, hashes)`` for successive ranges of rows.

    ``hashes[offsets[i]:offsets[i + 1]]`` are the words of row ``low + i`` in
    order, with A-Z lower-cased.
    """
    data, rows = text_bytes(texts)
    for low, high in row_chunks(rows):
        b = data[rows[low] : rows[high]]
        at = rows[low : high + 1] - rows[low]
        inside = np.zeros(len(b) + 2, dtype=bool)
        inside[1:-1] = word_bytes[b]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        # A word that runs on into the next row is two words.
        cuts = np.unique(at[1:-1])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        hashes = span_hashes(_BYTE_CODE[b], starts, ends)
        yield low, high, np.searchsorted(starts, at), hashes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's set of ``size``-word shingles as sorted distinct hashes.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has the empty set.
    """
    for low, high, offsets, words in scan_words(texts, NOT_SPACE):
        total = max(len(words) - size + 1, 0)
        runs = np.zeros(total, dtype=np.uint64)
        for j in range(size):
            runs = runs * _STEP + words[j : j + total]
        runs = mix64(runs)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= size:
                yield sorted_unique(runs[a : b - size + 1])
            elif b > a:
                whole = b - a
                for word in words[a:b].tolist():
                    whole = (whole * int(_STEP) + word) % 2**64
                yield mix64(np.array([whole ^ 0x5555], dtype=np.uint64))
            else:
                yield words[:0]


def _between(total: int, cuts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-empty spans that marks (dropped bytes) and cuts leave of ``total`` bytes."""
    edges = np.concatenate([[0], cuts, marks, marks + 1, [total]])
    edges.sort()
    starts, ends = edges[:-1], edges[1:]
    keep = ends > starts
    starts, ends = starts[keep], ends[keep]
    if len(marks):
        at = np.minimum(np.searchsorted(marks, starts), len(marks) - 1)
        keep = marks[at] != starts
        starts, ends = starts[keep], ends[keep]
    return starts, ends


def line_shingles(texts: pa.Array, size: int) -> Iterator[dict]:
    """Lines of successive ranges of rows with the hashes of their ``size``-character shingles.

    Each range is a dict of arrays with one entry per line that has more than
    white space: ``row`` (in the column), ``line`` (number within the text,
    from 0), ``node`` (hash of the whole line), ``first`` (its first shingle) and
    ``n`` (its number of shingles), besides ``shingles``. Lines end at ``\\n``; A-Z
    count as a-z. A line with fewer characters has itself as its one shingle.
    """
    data, rows = text_bytes(texts)
    for low, high in row_chunks(rows):
        b = data[rows[low] : rows[high]]
        at = rows[low : high + 1] - rows[low]
        breaks = np.flatnonzero(b == 0x0A)
        starts, ends = _between(len(b), at[1:-1], breaks)
        inked = np.concatenate([[0], np.cumsum(NOT_SPACE[b])])
        written = inked[ends] > inked[starts]
        starts, ends = starts[written], ends[written]
        row = np.searchsorted(at, starts, "right") - 1
        codes = _BYTE_CODE[b]
        characters = np.flatnonzero((b & 0xC0) != 0x80)
        first = np.searchsorted(characters, starts)
        length = np.searchsorted(characters, ends) - first
        n = np.maximum(length - size + 1, 1)
        begin = np.cumsum(n) - n
        head = np.arange(int(n.sum())) - np.repeat(begin - first, n)
        tail = np.append(characters, len(b))[np.minimum(head + size, len(characters))]
        yield {
            "row": row + low,
            "line": np.searchsorted(breaks, starts) - np.searchsorted(breaks, at[row]),
            "node": span_hashes(codes, starts, ends),
            "first": begin,
            "n": n,
            "shingles": span_hashes(codes, characters[head], np.minimum(tail, np.repeat(ends, n))),
        }
