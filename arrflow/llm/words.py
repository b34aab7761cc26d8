"""Words and rolling hashes of whole texts, computed on flat byte arrays.

A batch of texts is one UTF-8 byte array with an offset per text, as Arrow
stores it. Words are maximal runs of bytes outside a set of separators, so
text beyond ASCII is never decoded. Every hash is a polynomial over 64-bit
random values modulo 2**64, taken from one running sum: the hash of any run
costs two look-ups whatever its length (Rabin and Karp's rolling hash).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that part words: the space and the controls from tab to return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a letter.
PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Texts are worked on in slices of about this many bytes, so that the
#: temporary arrays of a task stay small whatever the batch holds.
SLICE_BYTES = 1 << 19

_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    if base not in known or len(known[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known[base] = np.cumprod(steps, dtype=np.uint64)
    return known[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Rolling:
    """Hashes of runs of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self.inverse = pow(base, -1, 2**64)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair, equal for equal runs."""
        top = int(starts.max()) + 1 if len(starts) else 0
        shift = _powers(self.inverse, top)[starts]
        return mix((self.sums[ends] - self.sums[starts]) * shift)

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` values, by its start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * _powers(self.inverse, n))


@dataclass
class Texts:
    """Texts as one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """A-Z in lower case; every other byte as it is."""
        return Texts(_LOWER[self.data], self.bounds)


@dataclass
class Words:
    """Words of texts; those of text i are ``starts[bounds[i]:bounds[i + 1]]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_ends(self) -> np.ndarray:
        """For each word, the index just past the last word of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """The texts of a column in order, whole, in slices of about ``size`` bytes.

    A null is an empty text; a text longer than ``size`` is a slice of its own.
    What earlier batches have left unused goes back to the system first, as a
    worker process lives on from task to task.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (slice(first, last),
               Texts(raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]))
        first = last


def split(texts: Texts, separators: bytes) -> Words:
    """Maximal runs of bytes outside ``separators``, never across texts."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    inside = np.concatenate([[False], inside[texts.data], [False]])
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return Rolling(_BYTE_VALUES[texts.data]).runs(words.starts, words.ends)


def byte_values(texts: Texts) -> np.ndarray:
    """A random 64-bit value for each byte, to roll hashes over."""
    return _BYTE_VALUES[texts.data]


def joined(texts: Texts, words: Words, keep: np.ndarray | None = None) -> Texts:
    """Each text's words (those that ``keep`` marks), with one space between."""
    starts, ends, bounds = words.starts, words.ends, words.bounds
    if keep is not None:
        counts = np.concatenate([[0], np.cumsum(keep)])
        starts, ends, bounds = starts[keep], ends[keep], counts[bounds]
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    taken = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    last = np.zeros(len(ends) + 1, bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    gaps = ends[~last[:-1]]
    data = texts.data.copy()
    data[gaps] = 0x20
    taken[gaps] = True
    sizes = np.concatenate([[0], np.cumsum(taken)])
    return Texts(data[taken], sizes[texts.bounds])
