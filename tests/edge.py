"""A hand-checkable delivery: three state files of made-up survey lines."""

from __future__ import annotations

import datetime as dt

EDGE_LINES = [
    # record_id, file_id, age, ever_conceived, age_at_first_conception, illness_type,
    # occupation_status, highest_qualification, fp_method_used, willing_to_get_pregnant
    (0, 1, "20", "1", "18", "0", "2", "1", "1", "1"),
    (1, 1, "30", "1.0", "22.0", "0.0", "2.0", "1", "10", "1.0"),
    (2, 1, "40", "1", "25", "9", "10", "3", "2", "4"),
    (3, 1, "0", "2", "0", "99", "2", "1", None, "2"),
    (4, 1, "35", None, "30", None, None, "3", "0", "0"),
    (5, 1, "NaN", "3", "NA", "1.9", "10", None, "NA", "4"),
    (6, 2, "24", "2.0", None, "1", "0", "0", "13", "2"),
    (7, 2, "44", "1", "19", "1", "0", None, "13", "4"),
    (8, 3, None, "0", "0", None, "5", "5", None, "3"),
]

EDGE_FILES = [
    (1, "in/AHS_Woman_08_Rajasthan_modified.csv"),
    (2, "in/AHS_Woman_10_Bihar_modified.csv"),
    (3, "in/AHS_Woman_18_Assam_modified.csv"),
]

RECORD_SCHEMA = (
    "record_id bigint, state string, district_code int, rural string, age string, "
    "marital_status string, ever_conceived string, age_at_first_conception string, "
    "illness_type string, occupation_status string, highest_qualification string, "
    "fp_method_used string, willing_to_get_pregnant string, interviewed_at timestamp, "
    "remarks string, file_id bigint"
)
FILE_SCHEMA = (
    "file_id bigint, path string, delivered_at timestamp, header string, "
    "declared_rows bigint, replaces_file_id bigint"
)


def edge_tables(spark):
    """(records, files) DataFrames of the hand-checkable delivery."""
    t = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame(
        [
            (r, None, None, "1", a, None, ec, afc, ill, occ, q, fp, w, t, None, f)
            for r, f, a, ec, afc, ill, occ, q, fp, w in EDGE_LINES
        ],
        RECORD_SCHEMA,
    )
    files = spark.createDataFrame(
        [(f, p, t + dt.timedelta(days=f), "record_id,age", 1, None) for f, p in EDGE_FILES],
        FILE_SCHEMA,
    )
    return records, files
