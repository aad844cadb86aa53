"""Words of whole text columns, found and hashed a few megabytes at a time.

Python workers receive texts as Arrow columns.  The functions here work on the
column's bytes directly, so no Python object is made per word, and a worker
holds a few slices of ``SLICE_BYTES`` (or of one text, where that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it can be undone modulo 2**64


WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Stands for the character NUL in codes, where 0 means "between words"; UTF-8 never has it.
NUL_CODE = 255


def word_codes(separators: bytes) -> np.ndarray:
    """Byte codes where words are runs without ``separators``; A-Z become a-z."""
    codes = np.arange(256, dtype=np.uint8)
    codes[65:91] += 32
    codes[0] = NUL_CODE
    codes[list(separators)] = 0
    return codes


def plain_words() -> np.ndarray:
    """Byte codes where words are runs without white space."""
    return word_codes(WHITE_SPACE)


def bare_words() -> np.ndarray:
    """Byte codes where words are runs of ASCII letters, digits and all other characters beyond ASCII."""
    return word_codes(bytes(i for i in range(128) if not chr(i).isalnum()))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of ``most`` bytes: the first row's number, the bytes, each text's offsets.

    NULL texts count as empty.  There is one more offset than there are texts.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = offsets[row : end + 1]
        yield row, everything[part[0] : part[-1]], part - part[0]
        row = end


def find_words(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-zero codes; no run crosses a text's end."""
    inside = codes != 0
    breaks = np.unique(offsets[(offsets > 0) & (offsets < len(codes))])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] = inside[breaks]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[breaks - 1] = inside[breaks - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    for s in steps:
        s[0] = 1
    return np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the non-zero codes from each start to the next start.

    ``starts`` ascends.  Zero codes count as gaps: they keep later codes apart
    but trailing ones change nothing.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(SLICE_BYTES // 4, 1 << int(len(codes) - 1).bit_length())
    up, down = _powers(size)
    sums = np.add.reduceat(codes * up[: len(codes)], starts)
    return mix(sums * down[starts])


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hashes of every ``width`` neighbouring hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return mix(total)


class Runs:
    """Hashes of any stretch of a sequence of hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        size = max(SLICE_BYTES, 1 << len(hashes).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self._up[: len(hashes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the elements from ``start`` to before ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def without(self, start: np.ndarray, end: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """The same for the stretch without the element at ``left_out``."""
        head = self._sums[left_out] - self._sums[start]
        tail = (self._sums[end] - self._sums[left_out + 1]) * self._down[1]
        return mix((head + tail) * self._down[start])


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of ``counts`` elements from ``starts``: each element's stretch and position."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def segments(
    starts: np.ndarray, offsets: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words grouped by text and by the break positions between them.

    Per group: the text's row, the number of breaks before it in its text, its
    first word and the word after its last.  Groups without words don't appear.
    """
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    row = np.searchsorted(offsets, starts, "right") - 1
    passed = np.searchsorted(breaks, starts)
    changes = np.flatnonzero((row[1:] != row[:-1]) | (passed[1:] != passed[:-1])) + 1
    first = np.concatenate([[0], changes])
    number = passed[first] - np.searchsorted(breaks, offsets[row[first]])
    return row[first], number, first, np.append(changes, len(starts))


def join_words(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, count: np.ndarray
) -> pa.Array:
    """Strings of ``count`` neighbouring words from each ``first``, one space between them."""
    owner, word = spread(first, count)
    sizes = ends[word] - starts[word]
    at = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = np.full(at[-1], ord(" "), np.uint8)
    own, source = spread(starts[word], sizes)
    joined[source - starts[word][own] + at[own]] = codes[source]
    joined[joined == NUL_CODE] = 0
    # The space after a string's last word lies between its end and the next string.
    begins = at[np.concatenate([[0], np.cumsum(count)])]
    keep = np.ones(len(joined), bool)
    keep[begins[1:] - 1] = False
    offsets = begins - np.arange(len(begins))
    return pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(joined[keep].tobytes())
    ).cast(pa.string())
