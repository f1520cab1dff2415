"""Estimates and sweeps: sample-size sweep, sampled willingness, respondent counts.

These jobs trade exactness for speed where their purpose allows, and say
how: a Bernoulli row sample, theta sketches, mergeable quantile
summaries. The sample-size sweep is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.codebooks import WILLINGNESS_LABELS
from matrika.functions.labels import decode
from matrika.operators.selection import nth_key
from matrika.plans.analyses import (
    STATE_REPORT_ANALYSES,
    WILLINGNESS_AGE,
    conception_age_quantiles,
    finish_partials,
    mean_age_by_willingness,
    partial_facts,
)
from matrika.plans.ingest import INGEST_COLUMNS, survey_ingest
from matrika.plans.reports import read_report, write_report
from matrika.session import checkpoint_root, fresh_folder
from matrika.sources.tables import survey_files, woman_records

# Row counts of the original throughput sweep.
DEFAULT_SAMPLE_SIZES: tuple[int, ...] = (100000, 5000000, 7000000)


def first_rows_end(survey: DataFrame, per_file: DataFrame, limit: int) -> tuple[int, int, int] | None:
    """Where the first ``limit`` survey rows end: file, record, and how many of that record's rows they hold.

    Rows are ordered by file, record, then every other column; ``per_file`` has
    each file's number of ``lines``. None if the survey has no more than
    ``limit`` rows. Only the file in which they end is looked into.
    """
    file = nth_key(per_file, "file_id", limit, "lines")
    if file is None:
        return None
    file_id, before = file
    record_id, earlier = nth_key(survey.where(F.col("file_id") == file_id), "record_id", limit - before)
    return file_id, record_id, limit - before - earlier


def _first_of_record(survey: DataFrame, file_id: int, record_id: int, limit: int) -> DataFrame:
    """One record's first ``limit`` rows in table order, NULLs first; ``copies`` counts equal rows."""
    rows = survey.where((F.col("file_id") == file_id) & (F.col("record_id") == record_id))
    # Equal rows are interchangeable, so each is ordered once however often it repeats.
    distinct = rows.groupBy(*INGEST_COLUMNS).agg(F.count("*").alias("copies"))
    order = Window.partitionBy("file_id", "record_id").orderBy(*[F.col(c).asc_nulls_first() for c in INGEST_COLUMNS])
    before = F.coalesce(F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return distinct.withColumn("copies", F.least(F.col("copies"), F.lit(limit) - before)).where("copies > 0")


def _ages_by_willingness(rows: DataFrame, place: str, copies: Column) -> DataFrame:
    valid = rows.where("willing_to_get_pregnant != 0 and age != 0")
    return valid.groupBy(place, F.col("willing_to_get_pregnant").alias("code")).agg(
        F.sum(copies).alias("n"), F.sum(F.col("age") * copies).alias("age_sum")
    )


def willingness_by_sample_size(
    survey: DataFrame, sizes: Sequence[int] = DEFAULT_SAMPLE_SIZES
) -> DataFrame:
    """Mean age by willingness over the first N survey rows, for each N in ``sizes``.

    Rows are cut before any filter. Counting finds the record at which each
    size ends, so the survey is neither sorted nor numbered. One aggregation
    then compares every row's file and record with these ends and counts it
    under the smallest size that holds its whole record; a size's result sums
    its own and all smaller sizes' aggregates. Only a record that a size holds
    in part is put in order row by row.
    """
    sizes = sorted({int(s) for s in sizes})
    slim = survey.select("file_id", "record_id")
    checkpoint_root(survey.sparkSession)
    per_file = slim.groupBy("file_id").agg(F.count("*").alias("lines")).checkpoint()
    ends = [first_rows_end(slim, per_file, size) for size in sizes]
    file, record = F.col("file_id"), F.col("record_id")
    beyond = F.lit(0)
    for end in filter(None, ends):
        beyond = beyond + F.when((file > end[0]) | ((file == end[0]) & (record >= end[1])), 1).otherwise(0)
    size_list = F.array(*[F.lit(s).cast("bigint") for s in sizes])
    counted = _ages_by_willingness(survey.withColumn("beyond", beyond), "beyond", F.lit(1)).select(
        F.explode(F.slice(size_list, F.col("beyond") + 1, len(sizes))).alias("sample_size"), "code", "n", "age_sum"
    )
    for size, end in zip(sizes, ends):
        if end and end[2]:
            part = _first_of_record(survey, *end).withColumn("sample_size", F.lit(size).cast("bigint"))
            counted = counted.unionByName(_ages_by_willingness(part, "sample_size", F.col("copies")))
    return (
        counted.groupBy("sample_size", "code")
        .agg(F.sum("n").alias("n"), F.sum("age_sum").alias("age_sum"))
        .select(
            "sample_size",
            "code",
            decode("code", WILLINGNESS_LABELS).alias("label"),
            F.col("n").cast("bigint").alias("n"),
            (F.col("age_sum") / F.col("n")).alias("mean_age"),
        )
    )


def willingness_on_sample(
    records: DataFrame, files: DataFrame, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Mean age by willingness estimated from a Bernoulli sample of survey rows.

    The raw lines are sampled before they meet the manifest, so only sampled
    lines are joined and parsed. n_estimate scales the sampled count by
    1 / fraction.
    """
    sampled = survey_ingest(records.sample(withReplacement=False, fraction=fraction, seed=seed), files)
    return mean_age_by_willingness(sampled).select(
        "code",
        "label",
        F.col("n").alias("n_sample"),
        F.round(F.col("n") / F.lit(fraction)).cast("bigint").alias("n_estimate"),
        "mean_age",
    )


def respondents_per_state(survey: DataFrame, log_entries: int = 15) -> DataFrame:
    """Approximate distinct record numbers per state, in one pass.

    Each state has a theta sketch of up to 2 ** ``log_entries`` hashes, merged
    map-side like any sum. With fewer distinct records than that the count is
    exact; with more its relative standard deviation is about 0.6%.
    """
    sketch = F.theta_sketch_agg("record_id", log_entries)
    return survey.groupBy("state").agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_respondents")
    )


def full_report(survey: DataFrame, sizes: Sequence[int] = DEFAULT_SAMPLE_SIZES) -> DataFrame:
    """State report, willingness means over all states, and their sample-size sweep.

    One aggregation by state serves the report and the means; the means' few
    partial sums are then added up over the states.
    """
    cols = ["analysis", "sample_size", "state", "code", "label", "n", "share", "mean_age"]
    analyses = [*STATE_REPORT_ANALYSES, WILLINGNESS_AGE]
    across_states = F.col("analysis") == analyses.index(WILLINGNESS_AGE)
    partials = partial_facts(survey, analyses, ["state"]).withColumn("state", F.when(~across_states, F.col("state")))
    means = finish_partials(partials, analyses, ["state"]).withColumn("sample_size", F.lit(None).cast("bigint"))
    sweep = willingness_by_sample_size(survey, sizes).select(
        F.lit("willingness_by_sample_size").alias("analysis"),
        "sample_size",
        F.lit(None).cast("string").alias("state"),
        "code",
        "label",
        "n",
        F.lit(None).cast("double").alias("share"),
        "mean_age",
    )
    return means.select(*cols).unionByName(sweep)


# --- entry points over a tables folder ------------------------------------------


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_ingest(woman_records(spark, tables_dir), survey_files(spark, tables_dir))


def run_mean_age_by_willingness(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compute mean age by willingness across states, store it, return the stored rows."""
    output = output or fresh_folder(spark, "mean_age_by_willingness")
    mean_age_by_willingness(_survey(spark, tables_dir)).write.parquet(output)
    return spark.read.parquet(output).select("code", "label", "n", "mean_age")


def run_willingness_by_sample_size(
    spark: SparkSession,
    tables_dir: str,
    sizes: Sequence[int] = DEFAULT_SAMPLE_SIZES,
    output: str | None = None,
) -> DataFrame:
    """Run the sample-size sweep, store it, return the stored rows."""
    output = output or fresh_folder(spark, "willingness_by_sample_size")
    willingness_by_sample_size(_survey(spark, tables_dir), sizes).write.parquet(output)
    return spark.read.parquet(output).select("sample_size", "code", "label", "n", "mean_age")


def run_full_report(
    spark: SparkSession,
    tables_dir: str,
    sizes: Sequence[int] = DEFAULT_SAMPLE_SIZES,
    output: str | None = None,
) -> DataFrame:
    """Run the full report, store one result set per analysis and state, return it."""
    output = output or fresh_folder(spark, "full_report")
    write_report(full_report(_survey(spark, tables_dir), sizes), output)
    return read_report(
        spark,
        output,
        ["analysis", "sample_size", "state", "code", "label", "n", "share", "mean_age"],
    )


def run_willingness_on_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Sampled willingness means over a tables folder."""
    return willingness_on_sample(woman_records(spark, tables_dir), survey_files(spark, tables_dir), fraction)


def run_respondents_per_state_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate respondents per state over a tables folder."""
    return respondents_per_state(_survey(spark, tables_dir))


def run_conception_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of age at first conception over a tables folder."""
    return conception_age_quantiles(_survey(spark, tables_dir))


__all__ = [
    "DEFAULT_SAMPLE_SIZES",
    "full_report",
    "respondents_per_state",
    "willingness_by_sample_size",
    "willingness_on_sample",
]
