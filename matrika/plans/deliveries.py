"""Keeping a stored survey table current as deliveries arrive.

The store is append-only, so every step can be retried and nothing written
is ever deleted:

* ``<store>/lines/attempt=<id>``: the raw lines added by one attempt at a batch;
* ``<store>/applied``: the deliveries each batch applied (file id, delivery
  time, the file it replaces) and the attempt that wrote its lines. Written
  last: a delivery's lines count only in the attempt that its entry names;
* the current table: these lines, without files that an applied delivery
  names as replaced.

Applying a delivery twice changes nothing (applied deliveries are skipped),
and a stopped job resumes from the last finished batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.codebooks import RAW_COLUMNS
from matrika.session import fresh_folder
from matrika.sources.tables import stored_table, survey_files, woman_records

MERGED_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("file_id",)


_APPLIED = "file_id bigint, delivered_at timestamp, replaces_file_id bigint, batch bigint, attempt string"


def applied_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Deliveries already applied to the store, with the batch and attempt that applied them."""
    return stored_table(spark, f"{store}/applied", _APPLIED)


def apply_deliveries(
    spark: SparkSession,
    records: DataFrame,
    files: DataFrame,
    store: str,
    until=None,
) -> int:
    """Apply every delivery not yet applied (up to ``until``) as one new batch.

    Returns the batch number, or 0 when there was nothing to apply. Lines of
    files the manifest does not list are never added.
    """
    applied = applied_deliveries(spark, store)
    pending = files.select("file_id", "delivered_at", "replaces_file_id")
    if until is not None:
        pending = pending.where(F.col("delivered_at") <= F.lit(until).cast("timestamp"))
    pending = pending.join(applied.select("file_id"), "file_id", "left_anti")
    if pending.isEmpty():
        return 0
    batch = (applied.agg(F.max("batch")).first()[0] or 0) + 1
    attempt = uuid.uuid4().hex
    # The pending deliveries of one run: at most the manifest's new rows.
    lines = records.join(pending.select("file_id"), "file_id", "left_semi")
    lines.select(*MERGED_COLUMNS).write.parquet(f"{store}/lines/attempt={attempt}")
    entry = pending.withColumns({"batch": F.lit(batch).cast("bigint"), "attempt": F.lit(attempt)})
    entry.write.mode("append").parquet(f"{store}/applied")
    return batch


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The merged table: lines of entered deliveries minus lines of replaced files.

    Lines meet their own delivery's entry: a stop can leave an attempt entered
    in part, and the next one then writes the deliveries left out again.
    """
    applied = applied_deliveries(spark, store)
    lines = stored_table(spark, f"{store}/lines", f"{records_schema()}, attempt string")
    replaced = applied.where(F.col("replaces_file_id").isNotNull()).select(
        F.col("replaces_file_id").alias("file_id")
    )
    return (
        lines.join(applied, ["attempt", "file_id"], "left_semi")
        .join(replaced, "file_id", "left_anti")
        .select(*MERGED_COLUMNS)
    )


def records_schema() -> str:
    """DDL schema of raw survey lines."""
    types = {"record_id": "bigint", "district_code": "int", "interviewed_at": "timestamp", "file_id": "bigint"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in MERGED_COLUMNS)


def merge_deliveries(
    spark: SparkSession, records: DataFrame, files: DataFrame, store: str, until=None
) -> DataFrame:
    """Apply pending deliveries to the store and return its current table."""
    apply_deliveries(spark, records, files, store, until)
    return current_table(spark, store)


def run_merge_deliveries(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge all deliveries of a tables folder into a store, in two runs.

    The first run applies the first half of the delivery period, the second
    resumes with the rest, and a third finds nothing left to apply.
    """
    store = store or fresh_folder(spark, "merged_survey")
    records, files = woman_records(spark, tables_dir), survey_files(spark, tables_dir)
    bounds = files.agg(F.min("delivered_at").alias("lo"), F.max("delivered_at").alias("hi")).first()
    if bounds.lo is not None:
        apply_deliveries(spark, records, files, store, bounds.lo + (bounds.hi - bounds.lo) / 2)
    apply_deliveries(spark, records, files, store)
    apply_deliveries(spark, records, files, store)
    return current_table(spark, store)
