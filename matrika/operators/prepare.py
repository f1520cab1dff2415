"""Row-level preparation operators: projection, parsing, missing values, sentinels.

Every operator is a ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform`` and adds only Spark expressions to the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matrika.functions.parsing import decimal_value, finite, whole_code


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order; name a missing one in the error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*columns)


def cast_numeric(
    df: DataFrame, measures: Iterable[str] = (), codes: Iterable[str] = ()
) -> DataFrame:
    """Parse answer text in place: measures to DOUBLE, codes to INT.

    The text of each cell is read once: a first projection reads the number,
    a second derives the whole-number code. Reading goes through an array
    function, which Spark keeps out of the stage's generated method: with this
    many columns that method would be too long for Java to compile, and every
    later step of the stage would be interpreted with it.
    """
    measures, codes = list(measures), list(codes)
    numbers = {c: F.transform(F.transform(F.array(c), decimal_value), finite)[0] for c in measures + codes}
    return df.withColumns(numbers).withColumns({c: whole_code(c) for c in codes})


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is NULL."""
    return df.na.drop(how="any", subset=list(columns))


def filter_code(df: DataFrame, column: str, code: int) -> DataFrame:
    """Keep rows whose column equals one code."""
    return df.where(F.col(column) == code)


def exclude_sentinel(df: DataFrame, column: str, sentinel: float = 0) -> DataFrame:
    """Drop rows whose column is NULL or equals the sentinel; negatives stay."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != sentinel))


def clean_records(
    df: DataFrame, rules: Sequence[Column], keep: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows for which every rule is true, then the listed columns; a NULL rule drops the row."""
    for rule in rules:
        df = df.where(rule)
    return df.select(*keep) if keep else df


def take_rows(df: DataFrame, n: int, ordinal: str | None = None) -> DataFrame:
    """At most ``n`` rows, before any later filter.

    With a dense 0-based ordinal column the cut is a filter that keeps every
    partition parallel; without one only the row count is defined.
    """
    if ordinal is not None:
        return df.where(F.col(ordinal) < n)
    return df.limit(n)
