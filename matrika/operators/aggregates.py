"""Generic grouped counts, means, shares and labels over coded columns.

``by`` is an optional list of extra grouping columns (for example the state);
an empty ``by`` aggregates the whole table. All of these aggregate map-side
before their shuffle, so a hot group costs one partial row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matrika.functions.labels import decode


def count_where(df: DataFrame, predicate: Column, by: Sequence[str] = ()) -> DataFrame:
    """Rows matching the predicate per group, as ``n``; 0 when none match."""
    return df.groupBy(*by).agg(F.count_if(predicate).alias("n"))


def domain_counts(
    df: DataFrame, column: str, codes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Counts over a fixed code list: one row per group and code, 0 for absent codes.

    One aggregation computes every code's count; other values are ignored.
    """
    aggs = [F.count_if(F.col(column) == c).alias(f"n{i}") for i, c in enumerate(codes)]
    entries = F.array(
        *[F.struct(F.lit(c).alias("code"), F.col(f"n{i}").alias("n")) for i, c in enumerate(codes)]
    )
    grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return grouped.where(F.col("_rows") > 0).select(*by, F.inline(entries))


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per observed value of a column (NULL included), as ``code`` and ``n``."""
    return df.groupBy(*by, F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("n"))


def group_mean(df: DataFrame, measure: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Plain mean and row count of a measure per key; a NULL key is a group."""
    return df.groupBy(*by, F.col(key).alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(measure).alias("mean")
    )


def mean_where(df: DataFrame, measure: str, predicate: Column, by: Sequence[str] = ()) -> DataFrame:
    """One mean over the rows matching the predicate; NULL when none match."""
    return df.groupBy(*by).agg(F.avg(F.when(predicate, F.col(measure))).alias("mean"))


def distinct_codes(df: DataFrame, column: str, sentinel: int = 0) -> DataFrame:
    """The distinct values of a column other than NULL and the sentinel, in no order."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != sentinel)).select(column).distinct()


def order_by_code(df: DataFrame, column: str = "code", by: Sequence[str] = ()) -> DataFrame:
    """Sort groups, then codes ascending with NULL first. Use on aggregated rows."""
    return df.orderBy(*by, F.col(column).asc_nulls_first())


def share_of_total(df: DataFrame, count: str = "n", by: Sequence[str] = ()) -> DataFrame:
    """Each count as a fraction of its group's total (NULL when the total is 0).

    Meant for aggregated rows: each window holds one group's codes.
    """
    total = F.sum(count).over(Window.partitionBy(*by))
    return df.withColumn("share", F.when(total > 0, F.col(count) / total))


def decode_labels(
    df: DataFrame, codebook: Mapping[int, str], column: str = "code", label: str = "label"
) -> DataFrame:
    """Attach each code's label from a codebook; unknown codes get NULL."""
    return df.withColumn(label, decode(column, codebook))
