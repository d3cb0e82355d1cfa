"""Words of whole Arrow text columns as numpy arrays: bounds per text and stable 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts are scanned in blocks of about BLOCK bytes that end between words, so memory beside
the result does not grow with the length of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
_BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64)
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += np.uint64(32)
_powers: tuple[np.ndarray, np.ndarray] | None = None


class Words(NamedTuple):
    """Words of a column: text i has the words bounds[i] to bounds[i + 1] of hashes and starts."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset:
        texts = pa.concat_arrays([texts.slice(0, 0), texts]) if len(texts) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, BLOCK + 4096)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def scan_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of each text; with lower, A-Z count as a-z in the hashes."""
    data, offsets = text_bytes(texts)
    letters = _LOWER if lower else _AS_IS
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not (gap := np.flatnonzero(_SPACE[data[end : end + BLOCK]])[:1]).size:
            end = min(end + BLOCK, len(data))
        end = end + int(gap[0]) if end < len(data) else end
        block = data[at:end]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = ~_SPACE[block]
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        if len(cuts):
            first[cuts] = inside[1:-1][cuts]
            last[cuts - 1] = inside[1:-1][cuts - 1]
        up, down = _power_tables(len(block) + 1)
        sums = np.empty(len(block) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(letters[block] * up[: len(block)], out=sums[1:])
        head, tail = np.flatnonzero(first), np.flatnonzero(last)
        starts.append(head + at)
        hashes.append(mix((sums[tail + 1] - sums[head]) * down[head]))
        at = end
    begun = np.concatenate(starts)
    return Words(np.searchsorted(begun, offsets), np.concatenate(hashes), begun)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of width words, text by text, and the bounds of each text's runs.

    A text with fewer words has one run of all of them; a text without words has none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    hashes = words.hashes
    joined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(joined)]
    long = np.flatnonzero(counts >= width)
    out = np.empty(bounds[-1], np.uint64)
    keep = np.zeros(len(joined) + 1, np.int64)
    np.add.at(keep, words.bounds[long], 1)
    np.add.at(keep, words.bounds[long] + runs[long], -1)
    where = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(where, bounds[long], 1)
    np.add.at(where, bounds[long + 1], -1)
    out[np.cumsum(where[:-1]) > 0] = joined[np.cumsum(keep[:-1]) > 0]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[i])
        for h in hashes[words.bounds[i] : words.bounds[i + 1]]:
            value = np.uint64((int(value) * 0xD6E8FEB86659FD93 + int(h)) % (1 << 64))
        out[bounds[i]] = value
    return mix(out), bounds
