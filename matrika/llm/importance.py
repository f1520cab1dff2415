"""Quality selection by importance resampling.

Two generative models count hashed word n-grams, one in good text and one in
the whole corpus. A document's weight is the ratio of its probabilities under
both. The documents with the largest log weight plus Gumbel noise are a sample
drawn without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.storage import read_table, stored
from matrika.llm.text_arrays import mix, slices, word_hashes

#: Hashed n-grams of each model.
BUCKETS = 10_000


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every text's words and word pairs, side by side, with len + 1 offsets.

    The last word of a text forms a pair with its end.
    """
    words, ends = word_hashes(texts)
    following = np.append(words[1:], np.uint64(0))
    following[ends[1:][ends[1:] > ends[:-1]] - 1] = 0
    both = np.stack([words, mix(words + following * np.uint64(3))], axis=1).reshape(-1)
    return (both % np.uint64(BUCKETS)).astype(np.int64), 2 * ends


def count_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all texts and in those whose ``is_target`` is true.

    Every task sends one row for each bucket, so no text leaves its task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for rows in slices(batch):
                buckets, ends = ngram_buckets(rows.column("text"))
                chosen = np.repeat(np.asarray(rows.column("is_target")), np.diff(ends))
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[chosen], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], ["bucket", "raw", "target"])

    table = (
        docs.select("text", "is_target")
        .mapInArrow(run, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    counts = np.zeros((2, BUCKETS), np.int64)
    counts[:, table["bucket"].to_numpy()] = [table["raw"].to_numpy(), table["target"].to_numpy()]
    return counts[0], counts[1]


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value of a column of doubles, or None if there are fewer.

    Counts rows in 4096 equal ranges and looks again into the one that holds
    the value, until all its rows are equal; only these counts leave the tasks.
    """
    inside, above = df.where(F.col(column).isNotNull()), 0
    low, high, rows = inside.agg(F.min(column), F.max(column), F.count("*")).first()
    if k < 1 or k > rows:
        return None
    while low < high:
        step = (high - low) / 4096
        ranges = (
            inside.where(F.col(column).between(low, high))
            .groupBy(F.least(F.floor((F.col(column) - low) / step), F.lit(4095)).alias("range"))
            .agg(F.count("*").alias("rows"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("range"))
            .collect()
        )
        for part in ranges:
            if above + part["rows"] >= k:
                low, high = part["low"], part["high"]
                break
            above += part["rows"]
    return low


def importance_resample(
    docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 5, max_targets: int = 20_000
) -> DataFrame:
    """A sample of about ``share`` of ``docs``, likest the good documents: doc_id and log_weight.

    ``target_ids`` names good documents by doc_id; at most ``max_targets`` of
    them, chosen by a hash, train the target model. The raw model counts every
    document. Null texts and texts without words have a log weight of 0. Rows
    that tie for the last place, such as repeated ones, all stay. Other
    columns are ignored, and an empty table gives an empty result. Without
    good documents all weights are 0 and the sample is uniform.
    """
    ids = (
        target_ids.select(F.col("doc_id").cast("long").alias("target_id"))
        .where("target_id is not null")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "target_id"))
        .limit(max_targets)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marked = texts.join(F.broadcast(ids), F.col("doc_id") == F.col("target_id"), "left")
    raw, target = count_ngrams(marked.select("text", F.col("target_id").isNotNull().alias("is_target")))
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    if not target.sum():
        ratio[:] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                buckets, ends = ngram_buckets(rows.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sums[ends[1:]] - sums[ends[:-1]])], ["doc_id", "log_weight"]
                )

    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    scored = stored(
        texts.mapInArrow(run, "doc_id long, log_weight double").withColumn(
            "drawn", F.col("log_weight") - F.log(-F.log(uniform))
        ),
        "importance",
    )
    last = kth_largest(scored, "drawn", round(share * scored.count()))
    return scored.where(F.col("drawn") >= last if last is not None else F.lit(False)).select("doc_id", "log_weight")


def run_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many of all documents as labels call good, likest those with good and harmless text."""
    labels = read_table(spark, tables_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("quality = 1 and toxic = 0")
    return importance_resample(read_table(spark, tables_dir, "documents"), good, share or 0.0)
