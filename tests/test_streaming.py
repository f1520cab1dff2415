"""The streaming ingest, stopped at every write and with a manifest that lags behind.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matrika.plans import ingest, reports
from matrika.sources.tables import stored_table
from matrika.streaming import ingest_stream
from matrika.streaming.ingest_stream import drain_stream, stored_stream_report, stream_quarantine, stream_table
from tests.conftest import as_bag
from tests.test_stores_and_reviews import day, lines, manifest


@pytest.fixture
def deliveries(spark):
    """Landing folder with one file for each of four deliveries and an unlisted one, and their tables."""
    root = tempfile.mkdtemp(prefix="stream-")
    # Delivery 3 replaces 1, 4 has no report state, 9 is never listed.
    files = manifest(spark, (1, 8, day(1, 1), None), (2, 10, day(2, 1), None), (3, 8, day(3, 1), 1), (4, 5, day(4, 1), None))
    rows = [
        {"record_id": i, "file_id": f, "ever_conceived": str(1 + i % 2), "age_at_first_conception": "2" + str(i)}
        for f in (1, 2, 3, 4, 9)
        for i in range(f + 1)
    ]
    records = lines(spark, rows + rows[:1])
    for file_id in (1, 2, 3, 4, 9):
        records.where(F.col("file_id") == file_id).coalesce(1).write.parquet(f"{root}/landing/delivery={file_id}")
    return root, records, files


def check(spark, root, records, files):
    store, listed = f"{root}/store", f"{root}/manifest"
    survey = ingest.survey_ingest(records, files)
    assert as_bag(stream_table(spark, store, listed).collect()) == as_bag(survey.collect())
    assert as_bag(stored_stream_report(spark, store).collect()) == as_bag(reports.state_report(survey).collect())
    expected = ingest.quarantine_rows(records, files)
    assert as_bag(stream_quarantine(spark, store, listed).collect()) == as_bag(expected.collect())


def test_stopped_between_any_two_writes(spark, deliveries, monkeypatch):
    root, records, files = deliveries
    files.write.parquet(f"{root}/manifest")
    drain = (spark, f"{root}/landing/*/*.parquet", f"{root}/manifest", f"{root}/store", f"{root}/checkpoint")
    writer = type(records.write)
    real = writer.parquet
    parts = ["adopted", "lines", "quarantine", "waiting", "partials", "commits", "results", "versions"]

    def stop(self, path, *args, **options):
        if parts and f"/{parts[0]}" in path:
            parts.pop(0)
            raise RuntimeError("stopped for the test")
        real(self, path, *args, **options)

    monkeypatch.setattr(writer, "parquet", stop)
    while parts:
        with pytest.raises(Exception, match="stopped for the test"):
            drain_stream(*drain, files_per_batch=2)
    drain_stream(*drain, files_per_batch=2)
    monkeypatch.undo()
    check(spark, root, records, files)


def test_manifest_rows_after_their_lines(spark, deliveries, monkeypatch):
    root, records, files = deliveries
    drain = (spark, f"{root}/landing/*/*.parquet", f"{root}/manifest", f"{root}/store", f"{root}/checkpoint")
    drain_stream(*drain, files_per_batch=9)
    assert stored_stream_report(spark, f"{root}/store").count() == 0
    files.where("file_id < 3").write.parquet(f"{root}/manifest")
    extra = lines(spark, [{"record_id": 7, "file_id": 2}])
    extra.coalesce(1).write.parquet(f"{root}/landing/delivery=2b")
    drain_stream(*drain)
    # The waiting lines of listed files were taken up by that batch, once.
    assert {r.file_id for r in ingest_stream._waiting(spark, f"{root}/store").select("file_id").collect()} == {3, 4, 9}
    files.where("file_id >= 3").write.mode("append").parquet(f"{root}/manifest")
    drain_stream(*drain)
    check(spark, root, records.unionByName(extra), files)


def test_many_small_files_share_a_batch(spark, deliveries):
    root, records, files = deliveries
    files.write.parquet(f"{root}/manifest")
    drain_stream(spark, f"{root}/landing/*/*.parquet", f"{root}/manifest", f"{root}/store", f"{root}/checkpoint")
    assert spark.read.parquet(f"{root}/store/commits").count() == 1
    check(spark, root, records, files)


def test_a_store_without_files_is_read_without_a_job(spark, tmp_path):
    nothing = stored_table(spark, str(tmp_path / "none"), "file_id bigint, path string, seen timestamp")
    assert nothing.dtypes == [("file_id", "bigint"), ("path", "string"), ("seen", "timestamp")] and nothing.count() == 0
    assert nothing._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation <empty>")
