"""Similarity sketches whose every coordinate is filled, in time near the set's size.

Each round throws all elements into hashed bins and an empty bin keeps the
smallest value thrown into it. Rounds repeat until no bin is empty; from round
``bins`` on, round i throws everything into bin i - bins, so the sketch always
fills. Two sets agree in a coordinate with probability equal to their Jaccard
similarity, and the share of agreeing coordinates is concentrated around it as
for sampling without replacement.
"""

from __future__ import annotations

import numpy as np

from matrika.llm.text_arrays import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(elements: np.ndarray, ends: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set of hashed elements; empty sets stay unfilled.

    ``ends`` holds len + 1 offsets of the sets in ``elements``. At most 128 bins.
    """
    counts = np.diff(ends)
    table = np.full((len(counts), bins), _EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    flat = table.reshape(-1)
    for turn in range(2 * bins):
        thrown = mix(elements ^ np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        if turn < bins:
            places = ((thrown >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
            places = owner * bins + places.astype(np.int64)
        else:
            places = owner * bins + (turn - bins)
        # The round leads the value, so that a bin filled earlier keeps what it has.
        values = (thrown & np.uint64((1 << 56) - 1)) | np.uint64(turn << 56)
        np.minimum.at(flat, places, values)
        unfilled = (table == _EMPTY).any(axis=1)
        open_now = unfilled[owner]
        if not open_now.any():
            break
        elements, owner = elements[open_now], owner[open_now]
    return table


def band_keys(table: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each row and band of equally many neighbouring coordinates."""
    rows = table.shape[1] // bands
    parts = table[:, : bands * rows].reshape(len(table), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys.view(np.int64)
