"""Answer parsing, state resolution and bands on hand-made text."""

from __future__ import annotations

from pyspark.sql import functions as F

from matrika.functions import parsing as P


def test_measure_and_code(spark):
    cases = [
        ("1", 1.0, 1), (" 1", 1.0, 1), ("\t2\n", 2.0, 2), ("1.0", 1.0, 1), ("1.", 1.0, 1),
        (".5", 0.5, None), ("+3", 3.0, 3), ("-1", -1.0, -1), ("1e3", 1000.0, 1000),
        ("17.5", 17.5, None), ("1d", None, None), ("NaN", None, None), ("Infinity", None, None),
        ("-", None, None), ("", None, None), ("NA", None, None), ("1.2.3", None, None),
        ("1e400", None, None), ("0x1p3", None, None), ("99999999999", 99999999999.0, None),
        ("214748364", 214748364.0, 214748364), ("2147483647", 2147483647.0, 2147483647),
        ("3000000000", 3e9, None), ("300000000000", 3e11, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = df.select(P.measure("t").alias("m"), P.code("t").alias("c")).collect()
    for (text, m, c), row in zip(cases, got):
        assert (row.m, row.c) == (m, c), text


def test_file_state_and_row_state(spark):
    paths = [
        ("in/2026/AHS_Woman_08_Rajasthan_modified.csv", 8),
        ("AHS_Woman_23_Madhya_Pradesh_modified.csv", 23),
        ("x/AHS_Woman_05_Uttarakhand_modified.csv", 5),
        ("x/woman_export_final.csv", None),
        ("x/AHS_Woman_123_Bad.csv", None),
        ("AHS_Woman_10/other.csv", None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in paths], "p string")
    got = [r[0] for r in df.select(P.file_state_code("p")).collect()]
    assert got == [s for _, s in paths]
    texts = [("8", 8), ("08", 8), (" 10 ", 10), ("Bihar", 10), ("madhya_pradesh", 23),
             ("MADHYA PRADESH", 23), ("5", 5), ("8.0", None), ("Goa", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(P.row_state_code("t")).collect()]
    assert got == [s for _, s in texts]


def test_age_band_and_area(spark):
    df = spark.createDataFrame(
        [(14.9,), (15.0,), (19.99,), (20.0,), (49.5,), (50.0,), (-3.0,)], "a double"
    )
    got = [r[0] for r in df.select(P.age_band("a")).collect()]
    assert got == ["other", "15-19", "15-19", "20-24", "45-49", "other", "other"]
    df = spark.createDataFrame([(1,), (2,), (0,), (None,)], "r int")
    assert [r[0] for r in df.select(P.area("r")).collect()] == ["rural", "urban", None, None]
