"""Record-level bookkeeping: repeated lines, conflicting records, re-delivery diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import RAW_COLUMNS
from matrika.plans.ingest import INGEST_COLUMNS, survey_ingest
from matrika.sources.tables import survey_files, woman_records


def distinct_records(survey: DataFrame) -> DataFrame:
    """Distinct typed survey rows (NULLs equal) with how many times each was delivered.

    Repeated lines collapse map-side in the partial aggregation, so even a
    line repeated a great many times is shuffled once per partition.
    """
    return survey.groupBy(*INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_records(distinct: DataFrame) -> DataFrame:
    """Record numbers that current data gives with differing answers.

    versions counts distinct rows, lines the survey rows behind them, file_ids
    the files they came from. File ids are first made distinct per record, so
    each record's list holds one entry per file.
    """
    per_file = distinct.groupBy("record_id", "file_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("lines")
    )
    return (
        per_file.groupBy("record_id")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("lines").alias("lines"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("versions") > 1)
        .select(
            "record_id",
            F.col("versions").cast("bigint").alias("versions"),
            F.col("lines").cast("bigint").alias("lines"),
            "file_ids",
        )
    )


# Raw columns compared between a corrected file and the file it replaces.
COMPARED_COLUMNS: tuple[str, ...] = tuple(c for c in RAW_COLUMNS if c != "file_id")


def redelivery_changes(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records a corrected file adds, removes or changes against the file it replaces.

    Lines of both files meet in one aggregation per (pair, record): for every
    column it gathers the set of distinct values on each side, NULL counting
    as a value (each value is wrapped in a struct so NULL is kept). The sets
    are bounded by the distinct versions of one record, not by the data.
    """
    pairs = files.where(F.col("replaces_file_id").isNotNull()).select(
        "file_id", "replaces_file_id"
    )
    new_side = records.join(pairs, "file_id", "inner").withColumn("side", F.lit("new"))
    old_side = (
        records.withColumnRenamed("file_id", "replaces_file_id")
        .join(pairs, "replaces_file_id", "inner")
        .withColumn("side", F.lit("old"))
    )
    both = new_side.unionByName(old_side)
    aggs = [
        F.max(F.col("side") == "new").alias("in_new"),
        F.max(F.col("side") == "old").alias("in_old"),
    ]
    for c in COMPARED_COLUMNS:
        wrapped = F.struct(F.col(c).alias("v"))
        aggs += [
            F.array_sort(F.collect_set(F.when(F.col("side") == "new", wrapped))).alias(f"{c}__new"),
            F.array_sort(F.collect_set(F.when(F.col("side") == "old", wrapped))).alias(f"{c}__old"),
        ]
    grouped = both.groupBy("file_id", "replaces_file_id", "record_id").agg(*aggs)
    changed = F.filter(
        F.array(
            *[
                F.when(F.col(f"{c}__new") != F.col(f"{c}__old"), F.lit(c))
                for c in sorted(COMPARED_COLUMNS)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .otherwise("changed")
    )
    empty = F.array().cast("array<string>")
    return (
        grouped.select(
            "file_id",
            "replaces_file_id",
            "record_id",
            status.alias("status"),
            F.when(status == "changed", changed).otherwise(empty).alias("changed_columns"),
        )
        .where((F.col("status") != "changed") | (F.size("changed_columns") > 0))
    )


# --- entry points over a tables folder ------------------------------------------


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_ingest(woman_records(spark, tables_dir), survey_files(spark, tables_dir))


def run_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed rows with their copy counts over a tables folder."""
    return distinct_records(_survey(spark, tables_dir))


def run_conflicting_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting record numbers over a tables folder."""
    return conflicting_records(distinct_records(_survey(spark, tables_dir)))


def run_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-delivery differences over a tables folder."""
    return redelivery_changes(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
