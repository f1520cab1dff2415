"""Finding the n-th row of a large table in key order, without sorting the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that one pass counts; each pass narrows the search by this factor.
RANGES = 1024


def nth_key(df: DataFrame, key: str, n: int, weight: str | None = None) -> tuple[int, int] | None:
    """The key of the ``n``-th row (from 0) in ascending order of a BIGINT ``key``, and the rows before that key.

    None if ``df`` has no more than ``n`` rows. A row counts ``weight`` times
    if a weight column is named. Each pass counts rows in ``RANGES`` ranges of
    equal width and goes on inside the one that holds the row, so nothing is
    sorted and only these counts reach Spark's driver. Rows with a NULL key are
    not counted.
    """
    rows = F.count(key) if weight is None else F.sum(F.when(F.col(key).isNotNull(), F.col(weight)))
    bounds = df.agg(F.min(key).alias("low"), F.max(key).alias("high"), rows.alias("rows")).first()
    if not bounds.rows or bounds.rows <= n:
        return None
    low, high, before = bounds.low, bounds.high, 0
    while low < high:
        width = (high - low) // RANGES + 1
        # The distance from the lowest key can pass 64 bits.
        place = F.floor((F.col(key).cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)"))
        counts = df.where(F.col(key).between(low, high)).groupBy(place.cast("int").alias("place")).agg(rows.alias("rows"))
        for place, count in sorted(counts.collect()):
            if before + count > n:
                break
            before += count
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
    return low, before
