"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Inside a task, texts arrive as Arrow columns. Cutting them into Python strings
word by word is slow, so words are found and hashed with array operations on
the column's bytes. Separators are ASCII, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time. A longer single text is handled alone.
CHUNK_BYTES = 1 << 21

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def alphabet(separators: bytes, fold: bool = False) -> np.ndarray:
    """A code for each byte value; 0 marks the separators. `fold` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=_U))
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

# Powers of one odd number and of its inverse, for hashes of any stretch from running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        x = np.full(max(n, CHUNK_BYTES + 1), base, dtype=_U)
        x[0] = 1
        _powers[base] = np.multiply.accumulate(x)
    return _powers[base][:n]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair; equal stretches have equal hashes."""
    sums = np.zeros(len(values) + 1, dtype=_U)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of some consecutive texts."""

    data: np.ndarray  # the texts' bytes
    first: np.ndarray  # for each text, the number of its first word; one more entry at the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    codes: np.ndarray  # 64-bit hash of each word


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _piece_end(data: np.ndarray, codes: np.ndarray, at: int) -> int:
    """The first separator from byte `at` on, or the end."""
    while at < len(data):
        separators = np.flatnonzero(codes[data[at : at + 4096]] == 0)
        if len(separators):
            return at + int(separators[0])
        at += 4096
    return len(data)


def _find_in_piece(data: np.ndarray, borders: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and hash of each word; texts begin at `borders`."""
    letters = codes[data]
    inside = letters != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[borders] = inside[borders]
    borders = borders[borders > 0] - 1
    closes[borders] = inside[borders]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, stretch_hashes(letters, starts, ends)


def find_words(texts: pa.Array, codes: np.ndarray) -> Words:
    """The words of all texts. Long ones are read in pieces, since a byte takes some 40 bytes of memory while it is read."""
    data, offsets = text_bytes(texts)
    parts, start = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, _U))], 0
    while start < len(data):
        end = _piece_end(data, codes, start + CHUNK_BYTES)
        borders = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        starts, ends, hashes = _find_in_piece(data[start:end], borders, codes)
        parts.append((starts + start, ends + start, hashes))
        start = end
    starts, ends, hashes = (np.concatenate(columns) for columns in zip(*parts))
    return Words(data, np.searchsorted(starts, offsets), starts, ends, hashes)


def chunks(batch: pa.RecordBatch, text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `size` bytes of text each, so that working memory stays bounded."""
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
