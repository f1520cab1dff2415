"""Reading delivered survey files as header CSV, columns matched by name.

A multi-file CSV read binds columns by position, so a file whose header
lists columns in another order would be misread. Deliveries are therefore read
as numbered fields, and each column is taken from its place in the header of
its own file. Answers stay text, as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import RAW_COLUMNS


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """One header CSV file (or folder of same-header files), all columns as text."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def combine_states(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_deliveries(spark: SparkSession, landing: str, files: DataFrame) -> DataFrame:
    """All lines of all delivered CSV files in one scan, with columns picked by header name.

    ``landing`` has one folder ``file_id=<n>`` for each delivery, and ``files``
    gives each delivery's header. Returns the raw columns with file_id, line
    (its text) and malformed: whether a line has more or fewer fields than its header. A
    column that a header lacks is NULL. Quoted fields may hold commas, quotes
    (doubled) and line breaks.
    """
    names = F.transform(F.split("header", ","), lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""))
    # Where each raw column stands in a file's lines; NULL if its header lacks it.
    places = F.array(*[F.nullif(F.array_position("names", name), F.lit(0)).cast("int") - 1 for name in RAW_COLUMNS])
    headers = files.select("file_id", names.alias("names")).select("file_id", F.size("names").alias("size"), places.alias("places"))
    # As many fields as most lines have: Spark handles lines of another length as faults, which is slow.
    width = headers.agg(F.max("size")).first()[0] or 1
    fields = [f"field{i}" for i in range(width)]
    lines = (
        spark.read.schema(", ".join(f"{name} string" for name in [*fields, "line"]) + ", file_id bigint")
        .options(header=True, multiLine=True, escape='"', columnPruning=False, columnNameOfCorruptRecord="line")
        .csv(landing)
    )
    # The text is kept for every line whose number of fields differs from the width.
    unquoted = F.regexp_replace("line", r'"(?:[^"]++|"")*+"', "")
    count = F.when(F.col("line").isNull(), width).otherwise(F.length(F.regexp_replace(unquoted, "[^,]++", "")) + 1)
    types = {"record_id": "bigint", "district_code": "int", "interviewed_at": "timestamp"}
    values = F.array(*fields)
    # Picked by one array function: an expression for each column would make the stage's code too long to be compiled.
    picked = lines.join(headers, "file_id").withColumn("picked", F.transform("places", lambda place: F.get(values, place)))
    return picked.select(
        *[F.col("picked")[i].try_cast(types.get(name, "string")).alias(name) for i, name in enumerate(RAW_COLUMNS)],
        "file_id",
        F.coalesce("line", F.array_join(values, ",", "")).alias("line"),
        (count != F.col("size")).alias("malformed"),
    )


def write_by_state(df: DataFrame, path: str, column: str = "state_code", fmt: str = "parquet",
                   mode: str = "errorifexists") -> None:
    """Store a table as one dataset per value of a state column."""
    writer = df.write.mode(mode).partitionBy(column)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
