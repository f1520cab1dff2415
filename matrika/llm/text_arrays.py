"""Whole Arrow text columns as numpy arrays: slicing, word hashes, shingle sets.

The functions run inside Spark tasks on one Arrow batch at a time and work on
the column's bytes directly, with no Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Text bytes handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: Runs with more bytes than this are hashed by a cryptographic function.
LONG_RUN = 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers in which every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and its len + 1 offsets into them; a null text is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``SLICE_BYTES`` of text each, every row once."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
    group = np.cumsum(np.asarray(sizes, np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _powers(base: int, size: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= SLICE_BYTES * 2:
            _POWERS[base] = have
    return have[:size]


def byte_run_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run codes[start:stop], the same wherever the run stands.

    Short runs are hashed by a polynomial, all at once. Long ones with equal
    polynomials can be built on purpose, so they get a BLAKE2 digest each.
    """
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers(_BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _powers(_INVERSE, len(codes) + 1)[starts])
    for run in np.flatnonzero(stops - starts > LONG_RUN).tolist():
        digest = hashlib.blake2b(codes[starts[run] : stops[run]].tobytes(), digest_size=8).digest()
        hashes[run] = int.from_bytes(digest, "little")
    return hashes


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and len + 1 offsets of each text's words.

    A word is a longest run of bytes other than space and U+0009 to U+000D;
    with ``lower``, A-Z count as a-z. Hashes do not depend on position.
    """
    data, ends = text_bytes(texts)
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    values[[32, 9, 10, 11, 12, 13]] = 0
    codes = values[data]
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = codes != 0
    breaks = ends[:-1][ends[:-1] < len(codes)]
    first = inside[1:-1] & ~inside[:-2]
    first[breaks] = inside[1:-1][breaks]
    starts = np.flatnonzero(first)
    last = inside[1:-1] & ~inside[2:]
    before = breaks[breaks > 0] - 1
    last[before] = inside[1:-1][before]
    stops = np.flatnonzero(last) + 1
    return byte_run_hashes(codes, starts, stops), np.searchsorted(starts, ends)


def shingle_sets(
    texts: pa.Array, width: int, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes, with offsets.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    words, ends = word_hashes(texts, lower)
    counts = np.diff(ends)
    full = np.zeros(len(words), np.uint64)
    present = np.zeros(len(words), np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    for j in range(width):
        reach = len(words) - j
        if reach <= 0:
            break
        same = owner[:reach] == owner[j:]
        full[:reach] += np.where(same, words[j:] * np.uint64(2 * j + 3), np.uint64(0))
        present[:reach] += same
    place = np.arange(len(words)) - np.repeat(ends[:-1], counts)
    whole = (present == width) | (place == 0)
    sizes = np.bincount(owner[whole], minlength=len(counts))
    hashes, owner = mix(full[whole] + present[whole]), owner[whole]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    sizes = np.bincount(owner[new], minlength=len(counts))
    return hashes[new], np.concatenate([[0], np.cumsum(sizes)])
