"""The analyses on hand-checked rows, and properties over the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matrika.plans import analyses as A
from matrika.plans import estimates, ingest, reports
from tests.conftest import as_bag
from tests.edge import edge_tables


@pytest.fixture(scope="module")
def edge_survey(spark):
    records, files = edge_tables(spark)
    return ingest.survey_ingest(records, files)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_conception_distribution_edge(edge_survey):
    got = rows(A.conception_distribution(edge_survey), "state", "code", "n", "share")
    assert got == sorted([
        ("Assam", 1, 0, None), ("Assam", 2, 0, None),
        ("Bihar", 1, 1, 0.5), ("Bihar", 2, 1, 0.5),
        ("Rajasthan", 1, 3, 0.75), ("Rajasthan", 2, 1, 0.25),
    ], key=repr)


def test_illness_distribution_edge(edge_survey):
    got = A.illness_distribution(edge_survey)
    assert got.count() == 30
    nonzero = rows(got.where("n > 0"), "state", "code", "n", "share")
    assert nonzero == sorted(
        [("Bihar", 1, 2, 1.0), ("Rajasthan", 0, 2, 2 / 3), ("Rajasthan", 9, 1, 1 / 3)], key=repr)
    assert rows(got.where("state = 'Assam'"), "share") == [(None,)] * 10


def test_conception_age_means_edge(edge_survey):
    occ = rows(A.conception_age_by_occupation(edge_survey), "state", "code", "n", "mean_age")
    assert occ == sorted(
        [("Rajasthan", None, 1, 30.0), ("Rajasthan", 2, 2, 20.0), ("Rajasthan", 10, 1, 25.0),
         ("Bihar", 0, 1, 19.0)], key=repr)
    qual = rows(A.conception_age_by_qualification(edge_survey), "state", "code", "n", "mean_age")
    assert qual == sorted(
        [("Rajasthan", 1, 2, 20.0), ("Rajasthan", 3, 2, 27.5), ("Bihar", None, 1, 19.0)], key=repr)


def test_family_planning_edge(edge_survey):
    got = rows(A.family_planning_distribution(edge_survey), "state", "code", "label", "n", "share")
    assert got == sorted([
        ("Bihar", 13, "Traditional Method- Other", 2, 1.0),
        ("Rajasthan", 0, None, 1, 0.25),
        ("Rajasthan", 1, "Modern Method-Tubectomy", 1, 0.25),
        ("Rajasthan", 2, "Modern Method- Vasectomy", 1, 0.25),
        ("Rajasthan", 10, "Traditional Method- Rhythm/periodic abstinence", 1, 0.25),
    ], key=repr)


def test_willingness_edge(edge_survey):
    got = rows(A.mean_age_by_willingness(edge_survey), "code", "label", "n", "mean_age")
    assert got == sorted([(1, "Now", 2, 25.0), (2, "Later-Within 2 Years", 1, 24.0),
                          (4, "Do not want more children", 2, 42.0)], key=repr)


def test_sample_size_sweep_edge(edge_survey):
    got = rows(estimates.willingness_by_sample_size(edge_survey, [2, 3, 100]),
               "sample_size", "code", "n", "mean_age")
    assert got == sorted([(2, 1, 2, 25.0), (3, 1, 2, 25.0), (3, 4, 1, 40.0),
                          (100, 1, 2, 25.0), (100, 2, 1, 24.0), (100, 4, 2, 42.0)], key=repr)


def test_state_report_is_union_of_analyses(spark, tables):
    survey = ingest.ingest_tables(spark, tables)
    report = reports.state_report(survey)
    parts = [
        ("conception_distribution", A.conception_distribution(survey)),
        ("illness_distribution", A.illness_distribution(survey)),
        ("family_planning_distribution", A.family_planning_distribution(survey)),
    ]
    for name, part in parts:
        mine = report.where(F.col("analysis") == name).select("state", "code", "label", "n", "share")
        assert as_bag(mine.collect()) == as_bag(part.collect())
    for name, part in [
        ("conception_age_by_occupation", A.conception_age_by_occupation(survey)),
        ("conception_age_by_qualification", A.conception_age_by_qualification(survey)),
    ]:
        mine = report.where(F.col("analysis") == name).select("state", "code", "n", "mean_age")
        assert as_bag(mine.collect()) == as_bag(part.collect())


def test_breakdowns_sum_to_state_report(spark, tables):
    survey = ingest.ingest_tables(spark, tables)
    total = reports.state_report(survey).groupBy("analysis", "state", "code").agg(F.sum("n").alias("n"))
    area = reports.state_area_report(survey).groupBy("analysis", "state", "code").agg(F.sum("n").alias("n"))
    district = reports.run_district_report(spark, tables).groupBy("analysis", "state", "code").agg(
        F.sum("n").alias("n"))
    assert as_bag(total.collect()) == as_bag(area.collect()) == as_bag(district.collect())


def test_quantiles_within_rank_error(spark, tables):
    survey = ingest.ingest_tables(spark, tables)
    got = {(r.state, r.code): r for r in A.conception_age_quantiles(survey).collect()}
    valid = A.valid_conception_age(survey).select("state", "occupation_status", "age_at_first_conception")
    groups = {}
    for r in valid.collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.25, got[key].p25), (0.5, got[key].median), (0.75, got[key].p75)):
            import math
            lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= v <= hi, (key, q)
