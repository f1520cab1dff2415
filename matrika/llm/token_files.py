"""Token ids of a corpus as Parquet files that can be read selectively.

A file holds one row for each document in ascending doc_id order, its ids in
one list column. The list is dictionary-encoded in row groups of a set size
with page indexes, so a reader can take only the counts, only some documents,
or only the pages that hold them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.llm.piece_table import PieceTable
from matrika.llm.storage import read_table
from matrika.llm.text_arrays import slices
from matrika.session import fresh_folder


class TokenizerFile:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, shipped to tasks as its JSON text."""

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

        def encode(texts: list[str]) -> np.ndarray:
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return np.concatenate([np.array(x.ids, np.uint32) for x in found])

        # Byte-level vocabularies write each byte as one character.
        vocabulary = json.loads(self.text)["model"]["vocab"]
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return PieceTable(encode, sizes)

    def __getstate__(self) -> dict:
        return {"text": self.text}


def write_token_files(
    docs: DataFrame, tokenizer: TokenizerFile, path: str, end_id: int = 2, row_group_mb: int = 32
) -> None:
    """Encode every whole text, append ``end_id`` to each and write the ids to ``path``.

    Columns: part (number of the file's range of doc_ids), before (ids of the
    documents before this one in the part), doc_id, n_tokens, ids. A null
    text counts as empty and has the end id alone. Null doc_ids come first;
    rows with equal doc_ids stay side by side. Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = shipped.value.encode_column, 0
        for batch in batches:
            for rows in slices(batch):
                ids, ends = encode(rows.column("text"))
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("part"),
                        pa.array(before + ends[:-1]),
                        rows.column("doc_id"),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)),
                    ],
                    ["part", "before", "doc_id", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(run, "part int, before long, doc_id long, n_tokens long, ids array<int>")
        .write.option("parquet.block.size", row_group_mb << 20)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.page.row.count.limit", 1000)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids of all documents before each.

    Only the counts are read to find the starts; there is one sum for each part.
    """
    files = spark.read.schema("part int, before long, doc_id long, n_tokens long, ids array<int>").parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_file_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (ids as little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.asarray(lists.offsets).tolist()
            data = memoryview(np.asarray(lists.values).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all documents under the checkpoint folder, read them back and digest them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = fresh_folder(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), TokenizerFile(path), out)
    return token_file_digests(read_token_files(spark, out))
