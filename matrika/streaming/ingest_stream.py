"""Survey ingest and state report kept current while survey files stream in.

Delivered files land as Parquet files of raw lines in a landing folder; the
manifest (survey_files) is a table that grows as files are delivered. A
Structured Streaming query reads the landing folder oldest file first and
hands each micro-batch to :func:`_apply_batch`, which appends to a store:

* ``lines``: typed survey rows of report-state files, partitioned by state
  code and attempt, tagged with batch and attempt;
* ``quarantine``: lines of files that name no report state, with their reason;
* ``waiting``: raw lines that landed before the manifest listed their file;
* ``adopted``: which waiting files a later batch has taken up, because the
  manifest lists them by now. Their lines are parsed once, in that batch;
* ``partials``: per file, the mergeable aggregates of the five report
  analyses (see ``matrika.plans.analyses.partial_facts``);
* ``commits``: one row per finished batch, naming the attempt that wrote it;
* ``report``: the state report, stored after each batch and once more when the
  stream is drained, as the manifest may have grown since the last lines.

A batch re-run after a stop writes under a new attempt; readers keep only
committed attempts, so no row is lost or doubled and nothing is deleted. A
batch that was committed, but stopped before its report was stored, only
stores the report. Progress is recorded durably in the query's checkpoint
folder. Rows of a file are taken back out when the manifest names the file as
replaced: the readers drop them, and the report sums only current files'
partials. Nothing is dropped for lateness: the job keeps no event-time state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.functions.parsing import is_report_state
from matrika.plans.analyses import STATE_REPORT_ANALYSES, finish_partials, partial_facts
from matrika.plans.deliveries import records_schema
from matrika.plans.ingest import (
    INGEST_COLUMNS,
    INGEST_SCHEMA,
    QUARANTINE_COLUMNS,
    classify_lines,
    quarantine_rows,
    survey_ingest,
    typed,
)
from matrika.plans.reports import STATE_REPORT_COLUMNS, read_report_store, store_report_version
from matrika.sources.tables import stored_table


_TAG = "batch_id bigint, attempt string"
_SCHEMAS = {
    "lines": f"{INGEST_SCHEMA}, {_TAG}",
    "quarantine": f"file_id bigint, record_id bigint, path string, reason string, state_code int, {_TAG}",
    "waiting": f"{records_schema()}, {_TAG}",
    "adopted": f"file_id bigint, waited_in string, {_TAG}",
    "partials": "file_id bigint, state string, analysis int, code int, n bigint, value_sum double,"
    f" value_count bigint, {_TAG}",
}


def _apply_batch(batch: DataFrame, batch_id: int, manifest_path: str, store: str) -> None:
    spark = batch.sparkSession
    if stored_table(spark, f"{store}/commits", _TAG).where(F.col("batch_id") == batch_id).isEmpty():
        _write_batch(batch, batch_id, survey_files_at(spark, manifest_path), store)
    store_stream_report(spark, store, manifest_path)


def _write_batch(batch: DataFrame, batch_id: int, files: DataFrame, store: str) -> None:
    """Write a batch's lines, and the waiting lines of files listed by now, under a new attempt."""
    spark = batch.sparkSession
    attempt = uuid.uuid4().hex
    tag = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}

    def append(rows: DataFrame, part: str, *folders: str) -> None:
        rows.withColumns(tag).write.mode("append").partitionBy(*folders).parquet(f"{store}/{part}")

    ready = _waiting(spark, store).join(files.select("file_id"), "file_id", "left_semi")
    append(ready.select("file_id", F.col("attempt").alias("waited_in")).distinct(), "adopted")
    classified = classify_lines(batch.unionByName(ready.select(*batch.columns)), files)
    # Superseded lines are kept here; readers drop them once the manifest names a replacement.
    report_file = (F.col("outcome") == "report") | (
        (F.col("outcome") == "superseded") & is_report_state("state_code")
    )
    survey = typed(classified.where(report_file).drop("outcome", "path"))
    append(survey, "lines", "state_code", "attempt")
    quarantined = classified.where(F.col("outcome").isin("no_state", "other_state"))
    append(
        quarantined.select(*QUARANTINE_COLUMNS[:3], F.col("outcome").alias("reason"), "state_code"), "quarantine"
    )
    append(classified.where(F.col("outcome") == "unknown_file").select(*batch.columns), "waiting")
    # From the rows just stored, so that they are parsed once.
    stored = stored_table(spark, f"{store}/lines", _SCHEMAS["lines"]).where(F.col("attempt") == attempt)
    append(partial_facts(stored, STATE_REPORT_ANALYSES, ["file_id", "state"]), "partials")
    append(spark.range(1).select(), "commits")


def survey_files_at(spark: SparkSession, manifest_path: str) -> DataFrame:
    """The manifest as it stands now; empty before its first row."""
    return stored_table(
        spark,
        manifest_path,
        "file_id bigint, path string, delivered_at timestamp, header string, declared_rows bigint,"
        " replaces_file_id bigint",
    )


def start_stream_ingest(
    spark: SparkSession,
    landing: str,
    manifest_path: str,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 256 << 20,
):
    """Start the streaming ingest of all files landed so far; returns the running StreamingQuery.

    Deliveries can be many and small, and each batch stores a new report, so a
    batch takes in files up to ``bytes_per_batch``, or a given number of them.
    Call :func:`store_stream_report` when it has ended: the manifest may have
    grown after the last lines. :func:`drain_stream` does both.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": bytes_per_batch}
    lines = spark.readStream.schema(records_schema()).options(**limit).parquet(landing)
    return (
        lines.writeStream.foreachBatch(
            lambda df, batch_id: _apply_batch(df, batch_id, manifest_path, store)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def drain_stream(spark: SparkSession, landing: str, manifest_path: str, store: str, checkpoint: str, **options) -> None:
    """Take in all files landed so far and store the report as of now.

    ``options`` are those of :func:`start_stream_ingest`. A call that finds no
    new file still brings the report up to the manifest.
    """
    start_stream_ingest(spark, landing, manifest_path, store, checkpoint, **options).awaitTermination()
    store_stream_report(spark, store, manifest_path)


def _committed(spark: SparkSession, store: str, part: str) -> DataFrame:
    commits = stored_table(spark, f"{store}/commits", _TAG)
    return stored_table(spark, f"{store}/{part}", _SCHEMAS[part]).join(
        commits, ["batch_id", "attempt"], "left_semi"
    )


def _waiting(spark: SparkSession, store: str) -> DataFrame:
    """Lines whose file no finished batch has found in the manifest yet."""
    adopted = _committed(spark, store, "adopted").select("file_id", F.col("waited_in").alias("attempt"))
    return _committed(spark, store, "waiting").join(adopted, ["file_id", "attempt"], "left_anti")


def _replaced(files: DataFrame) -> DataFrame:
    return files.where(F.col("replaces_file_id").isNotNull()).select(
        F.col("replaces_file_id").alias("file_id")
    )


def stream_table(spark: SparkSession, store: str, manifest_path: str) -> DataFrame:
    """The survey table the stream has built so far, superseded files' rows removed."""
    files = survey_files_at(spark, manifest_path)
    known = _committed(spark, store, "lines").join(_replaced(files), "file_id", "left_anti")
    late = survey_ingest(_waiting(spark, store), files)
    return known.select(*INGEST_COLUMNS).unionByName(late.select(*INGEST_COLUMNS))


def stream_quarantine(spark: SparkSession, store: str, manifest_path: str) -> DataFrame:
    """Quarantined lines so far; lines of files since replaced are not kept."""
    files = survey_files_at(spark, manifest_path)
    known = _committed(spark, store, "quarantine").join(_replaced(files), "file_id", "left_anti")
    late = quarantine_rows(_waiting(spark, store), files)
    return known.select(*QUARANTINE_COLUMNS).unionByName(late.select(*QUARANTINE_COLUMNS))


def stream_state_report(spark: SparkSession, store: str, manifest_path: str) -> DataFrame:
    """The state report over the files streamed so far, from per-file partials."""
    files = survey_files_at(spark, manifest_path)
    known = _committed(spark, store, "partials").join(_replaced(files), "file_id", "left_anti")
    late = survey_ingest(_waiting(spark, store), files)
    partials = known.drop("batch_id", "attempt").unionByName(
        partial_facts(late, STATE_REPORT_ANALYSES, ["file_id", "state"])
    )
    return finish_partials(partials, STATE_REPORT_ANALYSES, ["state"]).select(*STATE_REPORT_COLUMNS)


def store_stream_report(spark: SparkSession, store: str, manifest_path: str) -> None:
    """Store the state report over the finished batches and the manifest as it stands now."""
    store_report_version(spark, stream_state_report(spark, store, manifest_path), f"{store}/report")


def stored_stream_report(spark: SparkSession, store: str) -> DataFrame:
    """The state report as the stream stored it last."""
    return read_report_store(spark, f"{store}/report")
