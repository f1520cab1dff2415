"""Loading deliveries into the typed all-states survey table.

A delivered file is *current* unless a later corrected file names it in
``replaces_file_id``. Its state is the two-digit number in its base name.
Rows of current files of report states form the survey table; rows that
cannot be tied to a report state go to the quarantine side output with a
reason. Rows of superseded files are neither: they have been replaced.

The raw lines are joined to the manifest on ``file_id``. The manifest grows
about a thousand times slower than the lines, so the planner broadcasts it
while its size is under the session's broadcast threshold and otherwise
shuffles both sides; adaptive execution splits a file that holds a large
share of all lines (skew join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import CODE_COLUMNS, MEASURE_COLUMNS
from matrika.functions.parsing import file_state_code, is_report_state, state_name
from matrika.operators.prepare import cast_numeric, clean_records
from matrika.session import fresh_folder
from matrika.sources.csv_files import read_deliveries
from matrika.sources.tables import survey_files, woman_records

# Columns of the typed survey table, in table order.
INGEST_COLUMNS: tuple[str, ...] = (
    "file_id",
    "record_id",
    "state_code",
    "state",
    "district_code",
    "rural",
    "age",
    "ever_conceived",
    "age_at_first_conception",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
    "interviewed_at",
)

INGEST_SCHEMA = (
    "file_id bigint, record_id bigint, state_code int, state string, district_code int, rural int,"
    " age double, ever_conceived int, age_at_first_conception double, illness_type int,"
    " occupation_status int, highest_qualification int, fp_method_used int,"
    " willing_to_get_pregnant int, interviewed_at timestamp"
)

QUARANTINE_COLUMNS: tuple[str, ...] = ("file_id", "record_id", "path", "reason", "state_code")


def file_catalog(files: DataFrame) -> DataFrame:
    """One row per manifest row: its state number and whether it is superseded.

    Columns: file_id, path, delivered_at, replaces_file_id, state_code,
    superseded, superseded_at (the earliest delivery of a file naming it),
    current.

    Built as one aggregation over the manifest rows and the references they
    make, not as a self-join: the planner estimates a join's size as the
    product of its inputs, which would make this small table look larger
    than the survey lines it is later joined with.
    """
    none = F.lit(None)
    listed = files.select(
        "file_id",
        "path",
        "delivered_at",
        "replaces_file_id",
        F.lit(True).alias("listed"),
        F.lit(False).alias("named"),
        none.cast("timestamp").alias("named_at"),
    )
    named = files.where(F.col("replaces_file_id").isNotNull()).select(
        F.col("replaces_file_id").alias("file_id"),
        none.cast("string").alias("path"),
        none.cast("timestamp").alias("delivered_at"),
        none.cast("bigint").alias("replaces_file_id"),
        F.lit(False).alias("listed"),
        F.lit(True).alias("named"),
        F.col("delivered_at").alias("named_at"),
    )
    return (
        listed.unionByName(named)
        .groupBy("file_id")
        .agg(
            F.max("path").alias("path"),
            F.max("delivered_at").alias("delivered_at"),
            F.max("replaces_file_id").alias("replaces_file_id"),
            F.max("listed").alias("listed"),
            F.max("named").alias("superseded"),
            F.min("named_at").alias("superseded_at"),
        )
        .where(F.col("listed"))
        .select(
            "file_id",
            "path",
            "delivered_at",
            "replaces_file_id",
            file_state_code("path").alias("state_code"),
            "superseded",
            "superseded_at",
            (~F.col("superseded")).alias("current"),
        )
    )


def catalog_as_of(catalog: DataFrame, as_of) -> DataFrame:
    """The catalog as it stood at ``as_of``: files delivered by then, and a file
    current unless a file delivered by then replaces it."""
    t = F.lit(as_of).cast("timestamp")
    replaced = F.col("superseded_at").isNotNull() & (F.col("superseded_at") <= t)
    return (
        catalog.where(F.col("delivered_at") <= t)
        .withColumn("superseded", replaced)
        .withColumn("current", ~replaced)
    )


def typed(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines joined to their file's state code, parsed into the typed columns.

    ``keep`` names extra columns of ``joined`` to carry along at the end.
    """
    parsed = cast_numeric(joined, MEASURE_COLUMNS, CODE_COLUMNS)
    return parsed.withColumn("state", state_name("state_code")).select(*INGEST_COLUMNS, *keep)


def survey_ingest(
    records: DataFrame, files: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """The typed all-states survey table.

    One row per raw line whose file is current and named for a report state;
    repeated lines stay. State code and name come from the file, not from the
    row's own state text. Measures are decimal numbers, codes whole numbers
    that fit INT; anything else is NULL.
    """
    catalog = file_catalog(files) if catalog is None else catalog
    admitted = (
        catalog.where(F.col("current") & is_report_state("state_code"))
        .select("file_id", "state_code")
    )
    return typed(records.join(admitted, "file_id", "inner"))


def admitted_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines the survey table admits, text unparsed, with the file's state.

    Adds file_state_code and file_state (the state's name) to the raw columns.
    """
    admitted = (
        file_catalog(files)
        .where(F.col("current") & is_report_state("state_code"))
        .select("file_id", F.col("state_code").alias("file_state_code"))
    )
    return records.join(admitted, "file_id", "inner").withColumn(
        "file_state", state_name("file_state_code")
    )


def current_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines of current listed files, whatever their name, with the file's state number."""
    current = (
        file_catalog(files)
        .where(F.col("current"))
        .select("file_id", F.col("state_code").alias("file_state_code"))
    )
    return records.join(current, "file_id", "inner")


def classify_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines with their file's path, state number and what becomes of them.

    ``outcome`` is 'report' (enters the survey table), 'superseded' (its file
    was replaced), 'unknown_file', 'no_state' or 'other_state'.
    """
    catalog = file_catalog(files).select(
        "file_id", "path", "state_code", "current", F.lit(True).alias("listed")
    )
    joined = records.join(catalog, "file_id", "left")
    outcome = (
        F.when(F.col("listed").isNull(), "unknown_file")
        .when(~F.col("current"), "superseded")
        .when(F.col("state_code").isNull(), "no_state")
        .when(~is_report_state("state_code"), "other_state")
        .otherwise("report")
    )
    return joined.withColumn("outcome", outcome).drop("listed", "current")


def quarantine_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of current or unlisted files that cannot be tied to a report state.

    Columns: file_id, record_id, path (NULL for an unknown file), reason and
    the state number read from the file name.
    """
    return (
        classify_lines(records.select("file_id", "record_id"), files)
        .where(F.col("outcome").isin("unknown_file", "no_state", "other_state"))
        .select(
            "file_id",
            "record_id",
            "path",
            F.col("outcome").alias("reason"),
            "state_code",
        )
    )


def write_survey_table(table: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the typed survey table as Parquet, one folder per state code."""
    table.write.mode(mode).partitionBy("state_code").parquet(path)


def read_survey_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored survey table back, columns in table order."""
    return spark.read.schema(INGEST_SCHEMA).parquet(path).select(*INGEST_COLUMNS)


def ingest_deliveries(
    spark: SparkSession,
    tables_dir: str,
    table_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Load all deliveries: write the survey table and its quarantine beside it.

    Returns the stored survey table.
    """
    records = woman_records(spark, tables_dir)
    files = survey_files(spark, tables_dir)
    write_survey_table(survey_ingest(records, files), table_path, mode)
    quarantine_rows(records, files).write.mode(mode).parquet(quarantine_path)
    return read_survey_table(spark, table_path)


def clean_csv_ingest(
    spark: SparkSession, landing: str, files: DataFrame, output: str, rules: Sequence[Column] = ()
) -> DataFrame:
    """Ingest delivered CSV files without their erroneous records.

    All lines are first stored in ``<output>/lines``, split into columns.
    Malformed ones go to ``<output>/malformed`` with their file. Of the
    others, the typed rows for which every rule is true are written to
    ``<output>/survey``, partitioned by state, and returned.
    """
    # Stored once, so that the files are split into fields once for both outputs.
    read_deliveries(spark, landing, files).write.parquet(f"{output}/lines")
    lines = spark.read.parquet(f"{output}/lines")
    lines.where("malformed").select("file_id", "record_id", "line").write.parquet(f"{output}/malformed")
    survey = survey_ingest(lines.where("not malformed").drop("line", "malformed"), files)
    write_survey_table(clean_records(survey, rules), f"{output}/survey")
    return read_survey_table(spark, f"{output}/survey")


def ingest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed survey table computed from the stored raw tables, unwritten."""
    return survey_ingest(woman_records(spark, tables_dir), survey_files(spark, tables_dir))


def run_survey_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into a new folder under the session's checkpoint root."""
    out = fresh_folder(spark, "survey_ingest")
    return ingest_deliveries(spark, tables_dir, f"{out}/survey", f"{out}/quarantine")


def run_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into a new folder and return the quarantine written beside the table."""
    out = fresh_folder(spark, "survey_ingest")
    ingest_deliveries(spark, tables_dir, f"{out}/survey", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(*QUARANTINE_COLUMNS)
