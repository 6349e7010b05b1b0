"""Vectorised word and shingle hashing over Arrow text columns.

A column's UTF-8 bytes are cut into words by a 256-entry class table, and every
word gets a 64-bit hash, with a fixed number of numpy passes over the bytes and
no Python loop over words.  Long columns are scanned in blocks that end between
words, so working memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 20

_bytes = np.arange(256)
_SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
# Bytes of words that end only at ASCII white space.
SPACED = ~_SPACE
# Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (
    (_bytes >= 0x80)
    | ((_bytes >= 0x30) & (_bytes <= 0x39))
    | ((_bytes >= 0x41) & (_bytes <= 0x5A))
    | ((_bytes >= 0x61) & (_bytes <= 0x7A))
)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value, different for each ``seed``."""
    x = np.asarray(values, dtype=np.uint64) + np.uint64((0xD1B54A32D192ED03 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One 64-bit value per byte; A-Z share the values of a-z, so hashes ignore ASCII case.
_VALUES = mix(np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 0x20, _bytes), 7)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, _BLOCK + (1 << 16)) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts, in order: hash, text number, and first word of each text."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1]
    start: np.ndarray  # byte positions in the column's buffer
    end: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null has no bytes."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds


def _cut(raw: np.ndarray, at: int, end: int, word: np.ndarray) -> int:
    """The first position from ``at`` on that is not inside a word."""
    while at < end:
        gap = np.flatnonzero(~word[raw[at : at + 4096]])
        if len(gap):
            return min(at + int(gap[0]), end)
        at += 4096
    return end


def scan_words(column: pa.Array, word: np.ndarray = SPACED) -> Words:
    """Find and hash the words of every text; ``word`` marks the bytes that form words."""
    raw, bounds = text_buffer(column)
    begin, end = int(bounds[0]), int(bounds[-1])
    hashes, starts, ends = [], [], []
    while begin < end:
        stop = _cut(raw, begin + _BLOCK, end, word) if begin + _BLOCK < end else end
        block = raw[begin:stop]
        inside = word[block]
        edge = np.empty(len(block) + 1, bool)
        edge[0], edge[-1] = inside[0], inside[-1]
        edge[1:-1] = inside[1:] != inside[:-1]
        # Texts lie end to end: a word also starts and ends where one text meets the next.
        joints = bounds[np.searchsorted(bounds, begin, "right") : np.searchsorted(bounds, stop, "left")] - begin
        joints = np.unique(joints)
        joints = joints[inside[joints - 1] & inside[joints]] if len(joints) else joints
        flips = np.flatnonzero(edge)
        if len(joints):
            flips = np.sort(np.concatenate([flips, joints, joints]), kind="stable")
        first, last = flips[0::2], flips[1::2]
        power, inverse = _power_tables(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * power[: len(block)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + begin)
        ends.append(last + begin)
        begin = stop
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    first = np.searchsorted(start, bounds)
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        np.repeat(np.arange(len(column)), np.diff(first)),
        first,
        start,
        np.concatenate(ends) if ends else np.zeros(0, np.int64),
    )


def run_sums(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """An order-sensitive sum of the word hashes of each run from ``begin`` to ``end``."""
    power, inverse = _power_tables(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return (sums[end] - sums[begin]) * inverse[begin]


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; a text with fewer words is one run of all of them.

    Returns the hashes and the text number of each, in text order.
    """
    begin = np.arange(len(words.hashes))
    text_end = words.first[1:][words.text]
    end = np.minimum(begin + size, text_end)
    whole = (end - begin == size) | (begin == words.first[:-1][words.text])
    begin, end = begin[whole], end[whole]
    return mix(run_sums(words.hashes, begin, end) + (end - begin).astype(np.uint64)), words.text[whole]


def slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows of about ``most_bytes`` bytes; a longer text stands alone."""
    _, bounds = text_buffer(column)
    at = 0
    while at < len(column):
        stop = int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1
        stop = min(max(stop, at + 1), len(column))
        yield at, stop
        at = stop
