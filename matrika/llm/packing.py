"""Packing documents into training sequences of a fixed length with little left empty.

Best-two-fit: a sequence is filled greedily, always with the longest piece that
still fits. If room is left, its smallest piece makes way for the two unpacked
pieces that fill the larger gap most tightly. Pieces are dealt to groups at
random and each group is packed on its own; a group wastes room only in its
last sequences, a few in thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.piece_table import PieceTable
from matrika.llm.storage import read_table, stored
from matrika.llm.text_arrays import slices

#: Pieces packed together, about.
GROUP = 1 << 14


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that drops white space, shipped as its JSON text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.text = file.read()

    @cached_property
    def encode_column(self) -> PieceTable:
        """Encodes Arrow text columns; kept for all tasks of a Python worker."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # Each piece counts as a word of its own, and ids know their word.
            found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

        return PieceTable(encode)

    def __getstate__(self) -> dict:
        return {"text": self.text}


def token_pieces(docs: DataFrame, tokenizer: WordTokenizer, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every whole text as token ids with ``end_id`` at the end, cut only where it exceeds ``capacity``.

    One row for each piece: doc_id, piece (from 0), start (ids of the document
    before it), length and ids_crc32. A null text counts as empty and has the
    end id alone. Rows with a null or repeated doc_id stay; other columns are
    ignored; an empty table gives none.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shipped.value.encode_column
        for batch in batches:
            for rows in slices(batch):
                ids, ends = encode(rows.column("text"))
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                sizes = np.diff(ends)
                counts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                data, at = memoryview(ids).cast("B"), ends[owner] + start
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), *map(pa.array, (piece.astype(np.int32), start, length)), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of every piece, for lengths from 1 to ``capacity``."""
    left = np.bincount(lengths, minlength=capacity + 1)
    # The longest length still there up to each one; 0 if there is none.
    longest = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
    sizes = np.arange(capacity + 1)

    def take(length: int) -> None:
        left[length] -= 1
        if not left[length]:
            end = length + int(np.argmax(longest[length:] != length)) if longest[-1] != length else capacity + 1
            longest[length:end] = longest[length - 1]

    order, bins, offsets = [], [], []
    number = 0
    while longest[capacity]:
        held, room = [], capacity
        while longest[room]:
            held.append(int(longest[room]))
            room -= held[-1]
            take(held[-1])
        if room:
            gap = room + held[-1]
            firsts = sizes[1 : gap // 2 + 1]
            firsts = firsts[left[firsts] > 0]
            seconds = longest[gap - firsts]
            # Two of one length must both be there.
            fits = (seconds > firsts) | ((seconds == firsts) & (left[firsts] > 1))
            totals = np.where(fits, firsts + seconds, 0)
            if len(totals) and totals.max() > held[-1]:
                pair = int(totals.argmax())
                back = held.pop()
                held += [int(seconds[pair]), int(firsts[pair])]
                take(held[-2])
                take(held[-1])
                left[back] += 1
                if left[back] == 1:
                    longest[back:] = np.maximum(longest[back:], back)
        place = 0
        for length in held:
            order.append(length)
            bins.append(number)
            offsets.append(place)
            place += length
        number += 1
    # Pieces of one length are interchangeable.
    by_length, planned = np.argsort(lengths, kind="stable"), np.argsort(order, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[by_length] = np.array(bins, np.int64)[planned]
    offset[by_length] = np.array(offsets, np.int64)[planned]
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, in few sequences of at most ``capacity``.

    ``length`` holds each piece's size, from 1 to ``capacity``. Pieces stand in
    their sequence without gaps. All other columns are kept.
    """
    pieces = stored(pieces, "token_pieces")
    groups = max(1, round(pieces.count() / GROUP))

    def run(group: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(group["length"].to_numpy(), capacity)
        first = group["_group"][0].as_py() << 32
        return group.drop(["_group"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(run, f"{fields}, sequence_id long, offset long")


def run_packing(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), WordTokenizer(path)))
