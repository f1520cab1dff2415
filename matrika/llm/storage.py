"""Reading the corpus and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matrika.session import fresh_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under the session's checkpoint folder and read back.

    Later plans start from the files, so a lost executor costs a reread, not a
    recomputation of everything before.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to clash with no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
