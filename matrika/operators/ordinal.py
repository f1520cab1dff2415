"""Distributed row numbering in a total order, without a single-partition window.

A window with no partitioning sends every row through one task. Instead the
rows are range-partitioned on the order, sorted within each partition and
checkpointed, which pins each row's partition and position; per-partition
counts (one row per partition) then give each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matrika.session import checkpoint_root


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """``df`` with a dense 0-based ``name`` column following ``order``.

    Rows equal in every ordering column are interchangeable, so ties may be
    numbered either way. Uses a reliable checkpoint in the session's shared
    checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = placed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition: the offsets table is bounded by the partition count.
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first"))
        .drop("_part", "_pos", "_first", "_offset")
    )
