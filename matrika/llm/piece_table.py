"""Encoding whole texts to token ids, with what occurs again and again encoded once.

Texts are cut before single spaces that stand between two characters that are
not white space. Byte-level split patterns of the ``" ?\\p{L}+"`` kind always
cut there too, whatever stands around, so the ids of a text are the ids of its
pieces in order. Pieces are found, looked up and put together as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from matrika.llm.text_arrays import byte_run_hashes, text_bytes

#: UTF-8 of white space beyond ASCII: its last bytes by what stands before them.
_WIDE_SPACES = (
    (b"\xc2", b"\x85\xa0"),
    (b"\xe1\x9a", b"\x80"),
    (b"\xe2\x80", b"\x80\x81\x82\x83\x84\x85\x86\x87\x88\x89\x8a\xa8\xa9\xaf"),
    (b"\xe2\x81", b"\x9f"),
    (b"\xe3\x80", b"\x80"),
)
#: Pieces joined to one string before they are encoded.
_JOINED = 500


def _white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, ASCII separators included."""
    flags = np.zeros(256, bool)
    flags[[*range(9, 14), *range(28, 33)]] = True
    white = flags[data]
    for lead, last in _WIDE_SPACES:
        at = np.flatnonzero(data == lead[0])
        at = at[at < len(data) - len(lead)]
        for i, byte in enumerate(lead[1:], 1):
            at = at[data[at + i] == byte]
        at = at[np.isin(data[at + len(lead)], np.frombuffer(last, np.uint8))]
        for i in range(len(lead) + 1):
            white[at + i] = True
    return white


class PieceTable:
    """Encodes text columns; remembers the ids of about ``limit`` pieces at most.

    ``encode`` turns strings into the ids of all of them in a row, and
    ``sizes`` holds the number of bytes that each id stands for. A tokenizer
    whose ids don't stand for fixed bytes has no ``sizes``; its ``encode`` takes
    the pieces one by one and also returns each one's number of ids. When the
    memory is full it starts anew, which costs time and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], object], sizes: np.ndarray | None = None, limit: int = 1 << 20):
        self._encode, self._sizes, self._limit = encode, sizes, limit
        self._clear(1 << 16)

    def _clear(self, slots: int) -> None:
        self._keys = np.zeros(slots, np.uint64)
        self._values = np.zeros(slots, np.int32)
        self._starts, self._pool = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each known piece, or -1."""
        mask = np.uint64(len(self._keys) - 1)
        found = np.full(len(keys), -1)
        left, slot = np.arange(len(keys)), keys & mask
        while len(left):
            there = self._keys[slot]
            hit = there == keys[left]
            found[left[hit]] = self._values[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & mask
        return found

    def _place(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Enter distinct new keys; each goes to the next free slot."""
        mask = np.uint64(len(self._keys) - 1)
        slot = keys & mask
        while len(keys):
            free = self._keys[slot] == 0
            self._keys[slot[free]] = keys[free]
            won = free & (self._keys[slot] == keys)
            self._values[slot[won]] = values[won]
            keys, values, slot = keys[~won], values[~won], (slot[~won] + np.uint64(1)) & mask

    def _encode_pieces(self, pieces: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece's ids end."""
        if self._sizes is None:
            ids, counts = self._encode(pieces)
            return ids, np.cumsum(counts)
        # A piece that does not start with a space would grow together with the one before.
        breaks = [i for i, piece in enumerate(pieces) if i % _JOINED == 0 or piece[0] != " "]
        ids = self._encode(["".join(pieces[a:b]) for a, b in zip(breaks, [*breaks[1:], len(pieces)])])
        return ids, np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum(sizes)) + 1

    def _learn(self, keys: np.ndarray, starts: np.ndarray, stops: np.ndarray, data: np.ndarray) -> None:
        """Encode new pieces and enter them."""
        if len(self._starts) + len(keys) > max(self._limit, 2 * len(keys)):
            self._clear(len(self._keys))
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts.tolist(), stops.tolist())]
        ids, ends = self._encode_pieces(pieces, stops - starts)
        known = len(self._starts) - 1
        self._starts = np.concatenate([self._starts, len(self._pool) + ends])
        self._pool = np.concatenate([self._pool, ids])
        numbers = np.arange(known, known + len(keys))
        if 2 * len(self._starts) > len(self._keys):
            used = self._keys != 0
            keys = np.concatenate([self._keys[used], keys])
            numbers = np.concatenate([self._values[used], numbers])
            slots = 1 << (3 * len(self._starts)).bit_length()
            self._keys, self._values = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self._place(keys, numbers)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in order, and len + 1 offsets of each text's ids."""
        data, ends = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        white = _white_space(data)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & ~white[:-2] & ~white[2:]
        cut[ends[:-1][ends[:-1] < len(data)]] = True
        # The first byte of a text starts a piece; a space that ends one does not.
        last = ends[1:][ends[1:] > ends[:-1]] - 1
        last = last[~np.isin(last, ends)]
        cut[last[data[last] == 32]] = False
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(data))
        keys = byte_run_hashes(data, starts, stops) | np.uint64(1)
        numbers = self._find(keys)
        if (numbers < 0).any():
            new = np.flatnonzero(numbers < 0)
            distinct, first = np.unique(keys[new], return_index=True)
            self._learn(distinct, starts[new[first]], stops[new[first]], data)
            numbers = self._find(keys)
            if (numbers < 0).any():  # the memory started anew
                distinct, first = np.unique(keys, return_index=True)
                self._clear(len(self._keys))
                self._learn(distinct, starts[first], stops[first], data)
                numbers = self._find(keys)
        begin, counts = self._starts[numbers], self._starts[numbers + 1] - self._starts[numbers]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = self._pool[np.repeat(begin - bounds[:-1], counts) + np.arange(bounds[-1])]
        return ids, bounds[np.searchsorted(starts, ends)]
