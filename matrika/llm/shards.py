"""A uniformly shuffled corpus in shards, by a two-pass external shuffle.

The first pass scatters every row by seeded hashes into a shard and, within
it, a bucket that fits in memory. The second shuffles each bucket with the
Fisher-Yates method and writes it. Buckets follow one another in a shard, so
any order of its rows is equally likely. doc_id and the number of shards
alone decide the shard, and one more shard takes rows only into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.llm.storage import read_table, stored
from matrika.session import fresh_folder

#: Low bits that carry the shard's number through the comparison of its hash.
_NUMBER = (1 << 20) - 1


def shard_of(key: str, shards: int, seed: int) -> Column:
    """The shard with the highest seeded hash for ``key``; a shard more wins only its own rows."""
    scores = [
        F.xxhash64(F.lit(seed), F.col(key), F.lit(j)).bitwiseAND(~_NUMBER).bitwiseOR(j) for j in range(shards)
    ]
    best = F.greatest(*scores) if shards > 1 else scores[0]
    return best.bitwiseAND(_NUMBER).cast("int")


def row_bytes() -> Column:
    """UTF-8 bytes of the text, none if null, and 8 for the row."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 7, bucket_mb: int = 32) -> None:
    """Shuffle doc_id and text of all rows into ``shards`` shards under ``path``.

    One folder for each shard; in it, (bucket, place) is the order of the
    rows. The same rows, seed and settings give the same order. Null and
    empty texts are rows like any other, rows with equal doc_ids share a
    shard, and other columns are left out. Buckets hold about ``bucket_mb`` of
    text; only rows equal in doc_id and text can't be told apart and stay in
    one. An empty table writes no rows.
    """
    total = docs.agg(F.sum(row_bytes())).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_mb << 20)))

    def shuffle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; a fixed one first makes the shuffle repeatable.
        rows = rows.sort_by([("doc_id", "ascending"), ("mark", "ascending")])
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, *(part.as_py() for part in key)]).shuffle(order)
        rows = rows.take(pa.array(order)).drop_columns(["mark"])
        return rows.append_column("place", pa.array(np.arange(rows.num_rows)))

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumn("shard", shard_of("doc_id", shards, seed))
        .withColumn("mark", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("bucket", F.pmod("mark", F.lit(buckets)).cast("int"))
        .groupBy("shard", "bucket")
        .applyInArrow(shuffle, "doc_id long, text string, shard int, bucket int, place long")
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All rows of written shards with ``slot``, their gapless place in the shard from 0."""
    rows = spark.read.schema("doc_id long, text string, bucket int, place long, shard int").parquet(path)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows")).select(
        "shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    # Written, its real size is known, and the texts need not be shuffled to meet it.
    offsets = stored(offsets, "shard_offsets")
    return rows.join(offsets, ["shard", "bucket"]).select(
        "doc_id", "text", "shard", (F.col("offset") + F.col("place")).alias("slot")
    )


def run_shards(spark: SparkSession, tables_dir: str, shards: int = 24, seed: int = 7) -> DataFrame:
    """Shuffle all documents into shards under the checkpoint folder and describe every row."""
    out = fresh_folder(spark, "shards")
    write_shards(read_table(spark, tables_dir, "documents"), out, shards, seed)
    return read_shards(spark, out).select(
        "doc_id",
        row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", shards + 1, seed).alias("grown_shard"),
    )
