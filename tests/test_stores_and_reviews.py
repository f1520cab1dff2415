"""Stores that are stopped midway or run empty, and reviews checked by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matrika.plans import associations, deliveries, ingest, quality, reports
from matrika.plans.ingest import INGEST_SCHEMA

FILES = "file_id bigint, path string, delivered_at timestamp, header string, declared_rows bigint, replaces_file_id bigint"


def day(month, number):
    return datetime(2026, month, number, 12)


def manifest(spark, *rows):
    return spark.createDataFrame([(i, f"in/AHS_Woman_{s:02}_x.csv", t, "", None, old) for i, s, t, old in rows], FILES)


def lines(spark, rows):
    """Raw lines from dicts; columns left out are NULL."""
    schema = deliveries.records_schema()
    names = [part.split()[0] for part in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def survey(spark, rows):
    names = [part.split()[0] for part in INGEST_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], INGEST_SCHEMA)


def test_merge_resumes_after_a_stop_between_its_writes(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="merge-") + "/store"
    files = manifest(spark, (1, 8, day(1, 1), None), (2, 8, day(2, 1), 1))
    records = lines(spark, [{"record_id": 1, "file_id": 1}, {"record_id": 2, "file_id": 2}])
    writer = type(records.write)
    real = writer.parquet

    def stop(self, path, *args, **options):
        if path.endswith("/applied"):
            raise KeyboardInterrupt
        real(self, path, *args, **options)

    monkeypatch.setattr(writer, "parquet", stop)
    with pytest.raises(KeyboardInterrupt):
        deliveries.apply_deliveries(spark, records, files, store)
    monkeypatch.undo()
    assert deliveries.current_table(spark, store).count() == 0
    assert deliveries.apply_deliveries(spark, records, files, store) == 1
    assert [r.record_id for r in deliveries.current_table(spark, store).collect()] == [2]


def test_merge_resumes_when_deliveries_were_entered_in_part(spark):
    store = tempfile.mkdtemp(prefix="merge-") + "/store"
    files = manifest(spark, (1, 8, day(1, 1), None), (2, 8, day(2, 1), None))
    records = lines(spark, [{"record_id": 1, "file_id": 1}, {"record_id": 2, "file_id": 2}])
    deliveries.apply_deliveries(spark, records, files, f"{store}-whole")
    # Both deliveries' lines were written, but only the first was entered.
    spark.read.parquet(f"{store}-whole/lines").write.partitionBy("attempt").parquet(f"{store}/lines")
    spark.read.parquet(f"{store}-whole/applied").where("file_id = 1").write.parquet(f"{store}/applied")
    deliveries.apply_deliveries(spark, records, files, store)
    assert sorted(r.record_id for r in deliveries.current_table(spark, store).collect()) == [1, 2]


def test_refresh_drops_a_state_without_rows_and_ignores_unfinished_versions(spark):
    store = tempfile.mkdtemp(prefix="report-") + "/store"
    rows = [{"state": "Bihar", "ever_conceived": 1}, {"state": "Assam", "ever_conceived": 2}]
    reports.refresh_state_results(spark, survey(spark, rows), ["Bihar", "Assam"], store)
    before = reports.read_report_store(spark, store).where("state = 'Assam'").collect()
    reports.write_report(reports.state_report(survey(spark, rows[:1])), f"{store}/results/attempt=stopped")
    assert reports.read_report_store(spark, store).select("state").distinct().count() == 2
    assert reports.refresh_state_results(spark, survey(spark, rows[1:]), ["Bihar"], store).count() == 0
    assert sorted(reports.read_report_store(spark, store).collect()) == sorted(before)


def test_changes_do_not_depend_on_the_order_of_summation(spark):
    files = manifest(spark, (1, 8, day(1, 1), None), (2, 10, day(3, 1), None), (3, 8, day(5, 1), 1))
    ages = [15 + i / 7 for i in range(3000)]

    def first_births(file_id, values):
        return [{"file_id": file_id, "age_at_first_conception": repr(v), "occupation_status": "1"} for v in values]

    same = lines(spark, first_births(1, ages) + first_births(3, ages[::-1])).repartition(7)
    assert reports.state_report_changes(same, files, day(2, 1), day(6, 1)).count() == 0
    moved = lines(spark, first_births(1, ages) + first_births(3, [*ages[1:], 16.0]))
    changed = reports.state_report_changes(moved, files, day(2, 1), day(6, 1)).collect()
    assert {(r.analysis, r.code, r.n_before, r.n_after) for r in changed} == {
        ("conception_age_by_occupation", 1, 3000, 3000),
        ("conception_age_by_qualification", None, 3000, 3000),
    }


def test_equal_means_of_other_ages_are_no_change(spark):
    files = manifest(spark, (1, 8, day(1, 1), None), (2, 8, day(5, 1), 1))
    ages = [(1, "20"), (1, "22"), (2, "21"), (2, "21")]
    records = lines(spark, [{"file_id": f, "age_at_first_conception": a, "occupation_status": "1"} for f, a in ages])
    assert reports.state_report_changes(records, files, day(2, 1), day(6, 1)).count() == 0


def test_lines_that_differ_in_microseconds_are_distinct(spark):
    times = [datetime(2026, 1, 1, 0, 0, 0, 1), datetime(2026, 1, 1, 0, 0, 0, 2), datetime(2026, 1, 1, 0, 0, 0, 2)]
    records = lines(spark, [{"file_id": 1, "interviewed_at": t} for t in times])
    row = quality.file_row_reconciliation(records, manifest(spark, (1, 8, day(1, 1), None))).first()
    assert (row.lines, row.distinct_lines) == (3, 2)


def test_empty_ingest_reads_back_empty(spark):
    out = tempfile.mkdtemp(prefix="empty-")
    ingest.write_survey_table(survey(spark, []), f"{out}/survey")
    assert ingest.read_survey_table(spark, f"{out}/survey").collect() == []
    reports.write_report(reports.state_report(survey(spark, [])), f"{out}/report")
    assert reports.read_report(spark, f"{out}/report", reports.STATE_REPORT_COLUMNS).collect() == []


def test_building_the_survey_starts_no_job(spark):
    records, files = lines(spark, [{"file_id": 1}]), manifest(spark, (1, 8, day(1, 1), None))
    spark.sparkContext.setJobGroup("plan only", "")
    ingest.survey_ingest(records, files)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_header_check_trims_line_ends(spark):
    header = "age, age,record_id,willing_to_get_pregnant,ever_conceived,age_at_first_conception,illness_type,occupation_status,fp_method_used,state,highest_qualification\r"
    files = spark.createDataFrame([(1, header)], "file_id bigint, header string")
    row = quality.header_check(files).first()
    assert (row.missing_required, row.repeated_names, row.has_state, row.usable) == ([], ["age"], True, False)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_late_interviews(spark, zone):
    files = manifest(spark, (1, 8, datetime(2026, 4, 30, 12), None), (2, 8, day(5, 1), None))
    times = [datetime(2026, 2, 28, 12), datetime(2026, 2, 28, 11), None, datetime(2026, 4, 30, 12), day(6, 1)]
    records = lines(spark, [{"file_id": 1, "interviewed_at": t} for t in times])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = quality.late_interviews_by_file(records, files).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.file_id: (r.lines, r.no_time, r.late, r.after_delivery) for r in rows}
    assert got == {1: (5, 1, 1, 1), 2: (0, 0, 0, 0)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_late_interviews_of_times_without_a_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2026-03-08 02:30:00.000001", "2026-03-08 02:30:00", "2026-03-08 02:29:59.999999", "2026-05-08 02:30:00.000001", None]
        records = spark.createDataFrame([(1, t) for t in times], "file_id long, interviewed_at string")
        files = spark.createDataFrame([(1, "2026-05-08 02:30:00", "a", None)], "file_id long, delivered_at string, path string, replaces_file_id long")
        records = records.withColumn("interviewed_at", F.col("interviewed_at").cast("timestamp_ntz"))
        files = files.withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
        row = quality.late_interviews_by_file(records, files).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.lines, row.no_time, row.late, row.after_delivery) == (5, 1, 1, 1)


def test_late_interviews_of_stored_tables(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    files = manifest(spark, (1, 8, day(5, 1), None), (2, 8, day(5, 1), 1))
    records = lines(spark, [{"file_id": 1, "interviewed_at": t} for t in (day(1, 1), day(4, 1), day(6, 1))])
    for name, table, column in (("woman_records", records, "interviewed_at"), ("survey_files", files, "delivered_at")):
        table.withColumn(column, F.col(column).cast("timestamp_ntz")).write.parquet(f"{folder}/{name}.parquet")
    got = {r.file_id: (r.lines, r.late, r.after_delivery) for r in quality.run_late_interviews_by_file(spark, folder).collect()}
    assert got == {1: (3, 1, 1), 2: (0, 0, 0)}


def test_age_consistency(spark):
    ages = [(20.0, 21.0), (49.5, 0.0), (50.0, None), (None, 30.0), (14.0, 15.0), (0.0, 0.0)]
    rows = survey(spark, [{"record_id": i, "age": a, "age_at_first_conception": c} for i, (a, c) in enumerate(ages)])
    got = {r.record_id: (r.conception_after_age, r.age_out_of_range) for r in quality.age_consistency_rows(rows).collect()}
    assert got == {0: (True, False), 2: (False, True), 4: (True, True), 5: (False, True)}


def test_association_of_a_two_by_two_table(spark):
    cells = {(1, 1): 10, (1, 2): 20, (2, 1): 20, (2, 2): 10}
    rows = [{"rural": r, "ever_conceived": e} for (r, e), n in cells.items() for _ in range(n)]
    got = {(r.factor, r.outcome): r for r in associations.factor_associations(survey(spark, rows)).collect()}
    row = got["rural", "ever_conceived"]
    assert len(got) == 16 and (row.n, row.degrees_of_freedom) == (60, 1)
    assert row.chi_square == pytest.approx(60 / 9) and row.cramers_v == pytest.approx(1 / 3)
    assert row.p_value == pytest.approx(0.0098232, abs=1e-6)
    assert got["rural", "illness_type"].chi_square is None


def test_life_table(spark):
    women = [(1, 20.0, 30.0), (1, 22.0, 40.0), (2, 0.0, 21.0), (2, 0.0, 22.0), (1, 0.0, 30.0), (2, None, None)]
    rows = [{"state": "Bihar", "ever_conceived": e, "age_at_first_conception": c, "age": a} for e, c, a in women]
    got = associations.first_conception_life_table(survey(spark, rows)).orderBy("age").collect()
    assert [(r.age, r.conceived, r.at_risk) for r in got] == [(20.0, 1, 4), (22.0, 1, 2)]
    assert [r.not_conceived_share for r in got] == pytest.approx([0.75, 0.375])


def test_district_quality_counts_raw_text(spark):
    answers = ["1", "", "x", "1.5", "0", None]
    rows = [{"file_id": 1, "district_code": 801, "illness_type": a} for a in answers] + [{"file_id": 1}]
    files = manifest(spark, (1, 8, day(1, 1), None))
    districts = spark.createDataFrame([(801, 8, "Made-up")], "district_code int, state_code int, district_name string")
    got = quality.district_quality(ingest.admitted_lines(lines(spark, rows), files), districts)
    row = got.where((F.col("district_code") == 801) & (F.col("column_name") == "illness_type")).first()
    assert (row.district_name, row.rows, row.missing, row.unreadable, row.non_whole, row.zero) == ("Made-up", 6, 2, 1, 1, 1)
    assert got.where("district_code is null").count() == got.where("district_code = 801").count()
