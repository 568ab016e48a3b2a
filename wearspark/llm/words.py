"""Vectorised words of whole texts: spans, 64-bit hashes and shingles.

Everything works on the UTF-8 bytes of an Arrow string array at once, so a
task spends a few numpy passes on a batch and no Python step per word.
Separators are ASCII, hence never part of a multi-byte character. Callers cut
a batch with ``chunks`` first, which bounds the memory of the passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to a word: all but the ASCII white space, or letters, digits and non-ASCII alone.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c != 0x27]] = True

_BYTE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of some texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into runs of whole texts of about ``most_bytes``; a longer text stands alone.

    Yields the position of each run's first text and the run; null texts become empty.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = text_offsets(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their data buffer, one more than there are texts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets of the texts in them."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte strings ``data[start:end]``, none of them empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data),), dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    out = mix((eight[starts] & _BYTE_MASKS[np.minimum(size, 8)]) ^ (size.astype(np.uint64) * _GOLDEN))
    long = np.flatnonzero(size > 8)
    if len(long):
        lanes = (size[long] - 1) // 8
        begin = np.cumsum(lanes) - lanes
        lane = np.arange(int(lanes.sum())) - np.repeat(begin, lanes) + 1
        left = np.repeat(size[long], lanes) - 8 * lane
        part = eight[np.repeat(starts[long], lanes) + 8 * lane] & _BYTE_MASKS[np.minimum(left, 8)]
        out[long] = mix(out[long] + np.add.reduceat(mix(part + lane.astype(np.uint64) * _GOLDEN), begin))
    return out


def find_words(texts: pa.Array, kind: np.ndarray = NOT_SPACE, lower: bool = True, part_marks: bool = False) -> Words:
    """Words are the longest runs of bytes that ``kind`` marks, after A-Z became a-z if ``lower``.

    With ``part_marks`` they also end where an ASCII letter and an ASCII mark
    other than the apostrophe meet.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] |= inside[borders]
    closes[borders] |= inside[borders - 1]
    if part_marks:
        letter, mark = _LETTER[data], _MARK[data]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(np.searchsorted(starts, offsets), hash_spans(data, starts, ends), starts, ends, data)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in order; the caller drops those that cross texts."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for k in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k : k + last]
    return mix(out ^ np.uint64(n))


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(words: Words, n: int = 5) -> list[np.ndarray]:
    """The distinct ``n``-word shingles of each text; a shorter text that has words is one shingle."""
    every = windows(words.hashes, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        out.append(distinct(every[a : b - n + 1]) if b - a >= n else windows(words.hashes[a:b], b - a) if b > a else every[:0])
    return out


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' characters end to end as numbers, and the offsets of the texts in them."""
    data, _ = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return points, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
