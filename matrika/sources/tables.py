"""The survey's stored tables: raw lines, the delivery manifest and districts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job keeps at ``path``; empty while nothing is there yet.

    Any other fault in reading it is an error, so a damaged store never looks new.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Known to be empty when planned, so that no job runs for it.
        columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in StructType.fromDDL(schema)]
        return spark.range(1).select(*columns).where(F.lit(False))


def woman_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw survey lines: one row per data line of a delivered file, answers as text."""
    return spark.read.parquet(table_path(tables_dir, "woman_records"))


def survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered survey file."""
    return spark.read.parquet(table_path(tables_dir, "survey_files"))


def district_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District lookup: district code, its state and its name."""
    return spark.read.parquet(table_path(tables_dir, "district_codes"))
