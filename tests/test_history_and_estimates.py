"""Point-in-time reports, refreshes, merges, re-delivery diffs and estimates,
each checked against a brute-force version or an exact property."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from matrika.plans import deliveries, estimates, ingest, records, reports
from matrika.sources.tables import survey_files, woman_records
from tests.conftest import as_bag, duckdb_rows


def test_as_of_last_delivery_equals_state_report(spark, tables):
    recs, files = woman_records(spark, tables), survey_files(spark, tables)
    last = files.agg(F.max("delivered_at")).first()[0]
    as_of = reports.state_report_as_of(recs, files, last).drop("as_of")
    full = reports.state_report(ingest.survey_ingest(recs, files))
    assert as_bag(as_of.collect()) == as_bag(full.collect())


def test_as_of_matches_report_over_cut_manifest(spark, tables):
    recs, files = woman_records(spark, tables), survey_files(spark, tables)
    mid = reports.delivery_midpoint(files)
    cut = files.where(F.col("delivered_at") <= F.lit(mid))
    kept = recs.join(cut.select("file_id"), "file_id", "left_semi")
    expected = reports.state_report(ingest.survey_ingest(kept, cut))
    got = reports.state_report_as_of(recs, files, mid).drop("as_of")
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_changes_between_two_times(spark, tables):
    recs, files = woman_records(spark, tables), survey_files(spark, tables)
    mid = reports.delivery_midpoint(files)
    last = files.agg(F.max("delivered_at")).first()[0]
    assert reports.state_report_changes(recs, files, last, last).count() == 0
    changes = reports.state_report_changes(recs, files, mid, last).collect()
    before = {(r.analysis, r.state, r.code): r for r in reports.state_report_as_of(recs, files, mid).collect()}
    after = {(r.analysis, r.state, r.code): r for r in reports.state_report_as_of(recs, files, last).collect()}
    expected = set()
    for key in set(before) | set(after):
        b, a = before.get(key), after.get(key)
        if b is None or a is None or (b.n, b.share, b.mean_age) != (a.n, a.share, a.mean_age):
            expected.add(key)
    assert {(r.analysis, r.state, r.code) for r in changes} == expected


def test_refresh_replaces_only_listed_states(spark, tables):
    recs, files = woman_records(spark, tables), survey_files(spark, tables)
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "report")
    mid = reports.delivery_midpoint(files)
    old = reports.state_report_as_of(recs, files, mid).drop("as_of")
    reports.store_report_version(spark, old, store)
    survey = ingest.survey_ingest(recs, files)
    got = reports.refresh_state_results(spark, survey, ["Bihar", "Assam"], store)
    full = reports.state_report(survey)
    assert as_bag(got.collect()) == as_bag(full.where(F.col("state").isin("Bihar", "Assam")).collect())
    stored = reports.read_report_store(spark, store)
    others = stored.where(~F.col("state").isin("Bihar", "Assam"))
    assert as_bag(others.collect()) == as_bag(old.where(~F.col("state").isin("Bihar", "Assam")).collect())
    reports.refresh_state_results(spark, survey, ["Bihar", "Assam"], store)
    assert as_bag(reports.read_report_store(spark, store).collect()) == as_bag(stored.collect())


def test_merge_deliveries_in_steps_keeps_current_files(spark, odd_tables):
    recs, files = woman_records(spark, odd_tables), survey_files(spark, odd_tables)
    store = os.path.join(tempfile.mkdtemp(prefix="merge-"), "store")
    mid = reports.delivery_midpoint(files)
    deliveries.apply_deliveries(spark, recs, files, store, mid)
    deliveries.apply_deliveries(spark, recs, files, store)
    assert deliveries.apply_deliveries(spark, recs, files, store) == 0
    got = deliveries.current_table(spark, store)
    expected = duckdb_rows(
        odd_tables,
        "SELECT * FROM woman_records WHERE file_id IN (SELECT file_id FROM survey_files) "
        "AND file_id NOT IN (SELECT replaces_file_id FROM survey_files WHERE replaces_file_id IS NOT NULL)",
    )
    assert as_bag(got.collect()) == as_bag(expected)


def test_redelivery_changes_brute_force(spark, odd_tables):
    recs = woman_records(spark, odd_tables).toPandas()
    files = survey_files(spark, odd_tables).toPandas()
    cols = [c for c in recs.columns if c != "file_id"]
    expected = set()
    for f, r in files.dropna(subset=["replaces_file_id"])[["file_id", "replaces_file_id"]].itertuples(index=False):
        new, old = recs[recs.file_id == f], recs[recs.file_id == int(r)]
        for rid in set(new.record_id) | set(old.record_id):
            a, b = new[new.record_id == rid], old[old.record_id == rid]
            if b.empty:
                expected.add((f, int(r), rid, "added", ()))
            elif a.empty:
                expected.add((f, int(r), rid, "removed", ()))
            else:
                def values(frame, c):
                    return {None if pd.isna(v) else v for v in frame[c]}
                changed = tuple(sorted(c for c in cols if values(a, c) != values(b, c)))
                if changed:
                    expected.add((f, int(r), rid, "changed", changed))
    got = {
        (r.file_id, r.replaces_file_id, r.record_id, r.status, tuple(r.changed_columns))
        for r in records.run_redelivery_changes(spark, odd_tables).collect()
    }
    assert got == expected


def test_sample_size_sweep_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    survey = ingest.ingest_tables(spark, tables)
    sizes = [100, 1000, 2500, 10**6]
    got = {(r.sample_size, r.code): (r.n, r.mean_age)
           for r in estimates.willingness_by_sample_size(survey, sizes).collect()}
    pdf = survey.toPandas()
    pdf = pdf.sort_values(list(pdf.columns), na_position="first", kind="mergesort").reset_index(drop=True)
    expected = {}
    for n in sizes:
        head = pdf.head(n)
        keep = head[head.willing_to_get_pregnant.notna() & (head.willing_to_get_pregnant != 0)
                    & head.age.notna() & (head.age != 0)]
        for code, g in keep.groupby("willing_to_get_pregnant"):
            expected[(n, int(code))] = (len(g), g.age.mean())
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0]
        assert abs(got[k][1] - expected[k][1]) < 1e-9


def test_respondent_estimate_within_bounds(spark, tables):
    survey = ingest.ingest_tables(spark, tables)
    exact = {r.state: r.n for r in survey.groupBy("state").agg(F.countDistinct("record_id").alias("n")).collect()}
    got = {r.state: r.approx_respondents for r in estimates.respondents_per_state(survey).collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        if n < 1000:
            assert got[state] == n
        assert abs(got[state] - n) <= 0.03 * n


def test_sample_scales_to_all_rows(spark, tables):
    survey = ingest.ingest_tables(spark, tables)
    exact = {r.code: r for r in estimates.mean_age_by_willingness(survey).collect()}
    lines = woman_records(spark, tables), survey_files(spark, tables)
    for r in estimates.willingness_on_sample(*lines, fraction=1.0).collect():
        assert (r.n_sample, r.n_estimate, r.label) == (exact[r.code].n, exact[r.code].n, exact[r.code].label)
        assert abs(r.mean_age - exact[r.code].mean_age) < 1e-9
    half = estimates.willingness_on_sample(*lines, fraction=0.5, seed=1).collect()
    assert half and all(r.n_estimate == 2 * r.n_sample for r in half)
    assert abs(sum(r.n_estimate for r in half) / sum(r.n for r in exact.values()) - 1) < 0.2


def test_full_report_is_union_of_parts(spark, tables):
    survey = ingest.ingest_tables(spark, tables)
    full = estimates.full_report(survey, [1000, 10**7])
    assert full.where(F.col("analysis") == "mean_age_by_willingness").count() == \
        estimates.mean_age_by_willingness(survey).count()
    state = full.where(F.col("sample_size").isNull() & F.col("state").isNotNull()).drop("sample_size")
    assert as_bag(state.collect()) == as_bag(reports.state_report(survey).select(*state.columns).collect())
    big = full.where(F.col("sample_size") == 10**7).select("code", "label", "n", "mean_age")
    assert as_bag(big.collect()) == as_bag(estimates.mean_age_by_willingness(survey).collect())
