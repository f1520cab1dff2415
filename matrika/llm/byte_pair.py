"""Byte-level BPE encoding and decoding of whole texts.

Every match of the split pattern is merged on a segment tree over its byte
positions. A leaf holds the rank of the pair that starts at its position, and
the root holds the leftmost minimum, so each merge costs one look at the root
and logarithmic updates at the merged position and its live neighbour. Many
words are merged side by side, one numpy row each.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.piece_table import PieceTable
from matrika.llm.storage import read_table
from matrika.llm.text_arrays import slices

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NONE = np.int64(2**62)
#: Tree cells merged side by side.
_CELLS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes texts to token ids by merge ranks and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.sizes = np.array(list(map(len, ordered)), np.int64)
        self._token_starts = np.cumsum(self.sizes) - self.sizes
        self._token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges] or [-1], np.int64)
        self._merged = np.array([rank for _, rank in merges] or [0], np.int64)

    def _pair_keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The tree's value for pairs of tokens: rank, then position; a pair that can't merge is last."""
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[found] == pairs, self._merged[found] << 32 | place, _NONE)

    def _merge(self, words: Sequence[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, a power of two."""
        count = len(words)
        sizes = np.fromiter(map(len, words), np.int64, count)
        places = np.arange(width)
        live = places < sizes[:, None]
        tokens = np.zeros((count, width + 1), np.int64)
        tokens[:, :width][live] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 2), (count, width + 1)).copy()
        before = after - 2
        tree = np.full((count, 2 * width), _NONE)
        row, place = np.nonzero(live[:, 1:])
        tree[row, width + place] = self._pair_keys(tokens[row, place], tokens[row, place + 1], place)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(
                tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2]
            )
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            root = tree[rows, 1]
            at = root & 0xFFFFFFFF
            gone = after[rows, at]
            follower, leader = after[rows, gone], before[rows, at]
            tokens[rows, at] = root >> 32
            live[rows, gone] = False
            after[rows, at] = follower
            before[rows, np.minimum(follower, width)] = at
            ends = follower >= sizes[rows]
            ahead = self._pair_keys(tokens[rows, at], tokens[rows, np.minimum(follower, width)], at)
            behind = self._pair_keys(tokens[rows, leader], tokens[rows, at], leader)
            tree[rows, width + gone] = _NONE
            tree[rows, width + at] = np.where(ends, _NONE, ahead)
            led = leader >= 0
            tree[rows[led], width + leader[led]] = behind[led]
            touched = np.concatenate([rows, rows, rows[led]])
            node = np.concatenate([gone, at, leader[led]]) + width
            while node[0] > 1:
                node >>= 1
                tree[touched, node] = np.minimum(tree[touched, 2 * node], tree[touched, 2 * node + 1])
            rows = rows[tree[rows, 1] < _NONE]
        ids = tokens[:, :width][live].astype("<u4").tobytes()
        stops = (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    def encode_words(self, words: Sequence[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct byte strings, each as little-endian unsigned 32-bit integers."""
        done = {word: self.ranks[word].to_bytes(4, "little") for word in words if word in self.ranks}
        groups: dict[int, list[bytes]] = {}
        for word in words:
            if word not in done:
                groups.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, group in groups.items():
            step = max(1, _CELLS // width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                done.update(zip(part, self._merge(part, width)))
        return done

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """The ids of all texts in a row, every match of the split pattern merged separately."""
        split = regex.compile(self.pattern).findall
        words = [word.encode() for text in texts for word in split(text)]
        ids = self.encode_words(list(set(words)))
        return np.frombuffer(b"".join(map(ids.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        starts, counts = self._token_starts[ids], self.sizes[ids]
        before = np.cumsum(counts) - counts
        return self._token_bytes[np.repeat(starts - before, counts) + np.arange(counts.sum())].tobytes()

    @cached_property
    def encode_column(self) -> PieceTable:
        """Encodes Arrow text columns; kept for all tasks of a Python worker."""
        return PieceTable(self.encode, self.sizes)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encode_column"}


def byte_pair_digests(docs: DataFrame, codec: BytePairCodec, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text of ``docs``: one row for each row.

    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded bytes, which equal the
    text's); with ``keep_ids`` also the ids as an array. A null text counts as
    empty: no ids, and the hashes of nothing. Rows with a null or repeated
    doc_id stay; other columns are ignored; an empty table gives none.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(codec)
    kind = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped.value
        for batch in batches:
            for rows in slices(batch):
                ids, ends = codec.encode_column(rows.column("text"))
                parts = [ids[start:end] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = [
                    rows.column("doc_id"),
                    pa.array(np.diff(ends)),
                    pa.array([hashlib.sha256(part.astype("<u4")).hexdigest() for part in parts]),
                    pa.array([hashlib.sha256(codec.decode(part)).hexdigest() for part in parts]),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, kind + ", ids array<int>" * keep_ids
    )


def run_byte_pair(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode all documents by the many-language ranks in the tokenizer folder."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pair_digests(read_table(spark, tables_dir, "documents"), BytePairCodec(read_ranks(path)))
