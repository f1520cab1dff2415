"""Data-quality checks on deliveries: headers, line counts, raw answers, states.

They read the raw text, before parsing, so a report's inputs can be judged
and new spellings found before they silently become NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import ANSWER_COLUMNS, REQUIRED_HEADER_COLUMNS
from matrika.functions.parsing import (
    WHITE_SPACE,
    is_report_state,
    row_state_code,
    utc_micros,
    whole_code,
)
from matrika.operators.prepare import cast_numeric
from matrika.plans.ingest import admitted_lines, current_lines, file_catalog, ingest_tables
from matrika.session import fresh_folder
from matrika.sources.tables import district_codes, survey_files, woman_records

# Columns whose raw values are profiled.
PROFILED_COLUMNS: tuple[str, ...] = (
    "state",
    "rural",
    "marital_status",
    "ever_conceived",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
)


def _blank(c: str):
    return F.col(c).isNull() | (F.length(F.translate(F.col(c), WHITE_SPACE, "")) == 0)


def answer_quality(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per state, ``by`` and answer column: missing, unreadable, non-whole and zero answers.

    ``lines`` are admitted raw lines with the file's state name in
    ``file_state``. One aggregation computes all counts; the result is then
    unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    values = {c: f"{c}__value" for c in ANSWER_COLUMNS}
    parsed = cast_numeric(
        lines.withColumns({v: F.col(c) for c, v in values.items()}), values.values()
    )
    for c, v in values.items():
        value = F.col(v)
        aggs += [
            F.count_if(_blank(c)).alias(f"{c}__missing"),
            F.count_if(~_blank(c) & value.isNull()).alias(f"{c}__unreadable"),
            F.count_if(value.isNotNull() & whole_code(value).isNull()).alias(f"{c}__non_whole"),
            F.count_if(value == 0).alias(f"{c}__zero"),
        ]
    per_state = parsed.groupBy(F.col("file_state").alias("state"), *by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__missing").alias("missing"),
                F.col(f"{c}__unreadable").alias("unreadable"),
                F.col(f"{c}__non_whole").alias("non_whole"),
                F.col(f"{c}__zero").alias("zero"),
            )
            for c in ANSWER_COLUMNS
        ]
    )
    return per_state.select("state", *by, "rows", F.inline(rows)).select(
        "state", *by, "column_name", "rows", "missing", "unreadable", "non_whole", "zero"
    )


def district_quality(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Answer quality per state and district, NULL districts included, with district names."""
    names = districts.select("district_code", "district_name")
    return answer_quality(lines, ["district_code"]).join(names, "district_code", "left").select(
        "state", "district_code", "district_name", "column_name", "rows", "missing", "unreadable", "non_whole", "zero"
    )


def late_interviews_by_file(records: DataFrame, files: DataFrame, months: int = 2) -> DataFrame:
    """Per delivered file: lines, and interviews without a time, too early or after delivery.

    late counts interviews more than ``months`` calendar months before the
    delivery, to the same time of day in UTC.
    """
    # In microseconds and days since 1970, so the session's time zone has no part in it.
    delivered, day = F.col("delivered"), F.lit(86_400_000_000)
    moved_back = F.add_months(F.date_from_unix_date(F.floor(delivered / day).cast("int")), -months)
    earliest = F.unix_date(moved_back) * day + F.pmod(delivered, day)
    counts = (
        records.select("file_id", utc_micros(records, "interviewed_at").alias("interviewed"))
        .join(files.select("file_id", utc_micros(files, "delivered_at").alias("delivered")), "file_id")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("interviewed").isNull()).alias("no_time"),
            F.count_if(F.col("interviewed") < earliest).alias("late"),
            F.count_if(F.col("interviewed") > delivered).alias("after_delivery"),
        )
    )
    return (
        files.select("file_id", "path", "replaces_file_id")
        .join(counts, "file_id", "left")
        .na.fill(0, ["lines", "no_time", "late", "after_delivery"])
    )


def age_consistency_rows(survey: DataFrame) -> DataFrame:
    """Survey rows with a first conception after the woman's age, or an age outside 15 to under 50."""
    after = F.coalesce((F.col("age_at_first_conception") != 0) & (F.col("age_at_first_conception") > F.col("age")), F.lit(False))
    outside = F.coalesce((F.col("age") < 15) | (F.col("age") >= 50), F.lit(False))
    return survey.select(
        "file_id",
        "record_id",
        "age",
        "age_at_first_conception",
        after.alias("conception_after_age"),
        outside.alias("age_out_of_range"),
    ).where("conception_after_age or age_out_of_range")


def answer_value_profile(records: DataFrame) -> DataFrame:
    """Every raw value of each coded column with its number of rows; NULL is a value."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in PROFILED_COLUMNS
        ]
    )
    return (
        records.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def header_check(files: DataFrame) -> DataFrame:
    """Per delivered file: required columns its header lacks, repeated names, state column."""
    names = F.transform(F.split(F.col("header"), ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    required = F.array(*[F.lit(c) for c in REQUIRED_HEADER_COLUMNS])
    repeated = F.array_sort(
        F.array_distinct(
            F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)
        )
    )
    missing = F.array_sort(F.array_except(required, names))
    return files.select(
        "file_id",
        missing.alias("missing_required"),
        repeated.alias("repeated_names"),
        F.array_contains(names, "state").alias("has_state"),
    ).withColumn(
        "usable", (F.size("missing_required") == 0) & (F.size("repeated_names") == 0)
    )


def file_row_reconciliation(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest row: lines present, distinct lines, state, superseded, status.

    One pass over the lines: they are first collapsed to distinct lines with
    their counts (map-side, so repeated lines cost little), then summed per file.
    """
    # A digest stands for the line, so long remarks are not shuffled. JSON keeps NULL and empty apart.
    line = F.to_json(F.struct(*records.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    distinct = records.groupBy("file_id", F.sha2(line, 256).alias("line")).agg(F.count(F.lit(1)).alias("copies"))
    per_file = distinct.groupBy("file_id").agg(
        F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    catalog = file_catalog(files).select("file_id", "state_code", "superseded")
    joined = (
        files.select("file_id", "path", "declared_rows")
        .join(catalog, "file_id", "left")
        .join(per_file, "file_id", "left")
    )
    lines = F.coalesce("lines", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != lines, "mismatch")
        .when(lines == 0, "header_only")
        .otherwise("ok")
    )
    return joined.select(
        "file_id",
        "path",
        "state_code",
        "declared_rows",
        lines.alias("lines"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        "superseded",
        status.alias("status"),
    )


def state_mismatch_rows(lines: DataFrame) -> DataFrame:
    """Admitted lines whose own state text is unreadable or names another state."""
    row_state = row_state_code("state")
    return (
        lines.where(F.col("state").isNotNull())
        .select(
            "file_id",
            "record_id",
            "file_state_code",
            F.col("state").alias("state_text"),
            row_state.alias("row_state_code"),
        )
        .where(
            F.col("row_state_code").isNull()
            | (F.col("row_state_code") != F.col("file_state_code"))
        )
    )


SPLIT_COLUMNS: tuple[str, ...] = (
    "state_code",
    "file_state_code",
    "file_id",
    "record_id",
) + ANSWER_COLUMNS


def split_by_state(lines: DataFrame) -> DataFrame:
    """Lines of current files divided by their own state column, as raw text.

    ``lines`` are current lines with ``file_state_code``. Rows whose state text
    names no report state are left out.
    """
    return (
        lines.withColumn("state_code", row_state_code("state"))
        .where(is_report_state("state_code"))
        .select(*SPLIT_COLUMNS)
    )


def write_split(split: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store split rows as one dataset per state code."""
    split.write.mode(mode).partitionBy("state_code").parquet(path)


# --- entry points over a tables folder ------------------------------------------


def run_answer_quality_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer quality per state over a tables folder."""
    lines = admitted_lines(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
    return answer_quality(lines)


def run_district_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer quality per district over a tables folder."""
    lines = admitted_lines(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
    return district_quality(lines, district_codes(spark, tables_dir))


def run_late_interviews_by_file(spark: SparkSession, tables_dir: str, months: int = 2) -> DataFrame:
    """Late and misdated interviews of every file in a tables folder."""
    return late_interviews_by_file(woman_records(spark, tables_dir), survey_files(spark, tables_dir), months)


def run_age_consistency_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with inconsistent ages over a tables folder."""
    return age_consistency_rows(ingest_tables(spark, tables_dir))


def run_answer_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw value profile over a tables folder."""
    return answer_value_profile(woman_records(spark, tables_dir))


def run_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every delivered file in a tables folder."""
    return header_check(survey_files(spark, tables_dir))


def run_file_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest reconciliation over a tables folder."""
    return file_row_reconciliation(woman_records(spark, tables_dir), survey_files(spark, tables_dir))


def run_state_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose own state disagrees with their file's, over a tables folder."""
    lines = admitted_lines(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
    return state_mismatch_rows(lines)


def run_split_by_state(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split current lines by their own state into one dataset per state; return them."""
    output = output or fresh_folder(spark, "split_by_state")
    lines = current_lines(woman_records(spark, tables_dir), survey_files(spark, tables_dir))
    write_split(split_by_state(lines), output)
    types = {"state_code": "int", "file_state_code": "int", "file_id": "bigint", "record_id": "bigint"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in SPLIT_COLUMNS)
    return spark.read.schema(schema).parquet(output).select(*SPLIT_COLUMNS)
