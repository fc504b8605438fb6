"""Hashing of words straight from Arrow string buffers.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A-Z is folded to a-z; nothing else
is. Whole batches are hashed with NumPy, in slices that end between words, so
memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Everything in ASCII but letters and digits: for words without their punctuation.
IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[FOLDED]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, SLICE_BYTES + 4096)
            inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, MULTIPLIER)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse)], dtype=np.uint64)
        return self.up, self.down


_powers = _Powers()


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: no bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cuts(raw: np.ndarray, edges: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of about SLICE_BYTES that never cut a word."""
    begin, n = 0, len(raw)
    while begin < n:
        end = min(begin + SLICE_BYTES, n)
        while end < n:
            near = edges[np.searchsorted(edges, end)] if len(edges) else n
            gap = np.flatnonzero(breaks[raw[end : min(end + 4096, n)]])
            if len(gap) or near - end < 4096:
                end = int(min(near, end + gap[0] if len(gap) else n))
                break
            end = min(end + 4096, n)
        yield begin, end
        begin = end


def spans(column: pa.Array, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a column, the word offsets of its rows, and each word's byte span.

    ``breaks`` says for each byte whether it stands between words.
    """
    raw, offsets = buffers(column)
    hashes, starts, ends = [], [], []
    for begin, end in _cuts(raw, offsets, breaks):
        part = raw[begin:end]
        inside = ~breaks[part]
        texts = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        first[texts] = inside[texts]
        before = texts[texts > 0] - 1
        last[before] = inside[before]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers.upto(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + begin)
        ends.append(e + begin)
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    start = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(start, offsets), start, np.concatenate(ends)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column and the offsets of its rows among them."""
    hashes, offsets, _, _ = spans(column)
    return hashes, offsets


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of one text's runs of ``size`` words; a shorter text is one run."""
    if len(hashes) == 0:
        return hashes
    n = max(len(hashes) - size + 1, 1)
    run = np.full(n, min(len(hashes), size), np.uint64)
    for i in range(min(len(hashes), size)):
        run = mix(run * MULTIPLIER + hashes[i : i + n])
    return np.unique(run)


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in row ranges of about ``limit`` bytes of text, to bound the memory of array work."""
    _, offsets = buffers(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def table_pieces(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of a table in their order, in batches of bounded text."""
    return (part for batch in table.to_batches() for part in pieces(batch, limit=SLICE_BYTES))
