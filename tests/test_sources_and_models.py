"""Header-CSV deliveries read by name, and the two models on made-up data."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from matrika.plans import ingest, models
from matrika.sources.csv_files import read_deliveries, write_by_state


def test_deliveries_are_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up survey lines. The second file lists its columns in another order, lacks the state,
    # and has a line that is too short, one that is too long and quoted text with a break in it.
    texts = {
        1: "record_id,state,age,ever_conceived\n1,8,20,1\n2,8,30,2\n",
        2: 'ever_conceived,age ,record_id,remarks\n1.0,44,3,"a ""b"",\nc"\n1,20,4\n1,20,5,x,y\n,,6,\n',
    }
    for file_id, text in texts.items():
        os.makedirs(f"{folder}/file_id={file_id}")
        with open(f"{folder}/file_id={file_id}/part.csv", "w") as f:
            f.write(text)
    files = spark.createDataFrame([(i, t.split("\n")[0]) for i, t in texts.items()], "file_id bigint, header string")
    df = read_deliveries(spark, folder, files)
    good = df.where("not malformed").select("file_id", "record_id", "state", "age", "ever_conceived", "remarks")
    assert sorted(tuple(r) for r in good.collect()) == [
        (1, 1, "8", "20", "1", None),
        (1, 2, "8", "30", "2", None),
        (2, 3, None, "44", "1.0", 'a "b",\nc'),
        (2, 6, None, None, None, None),
    ]
    bad = df.where("malformed").select("file_id", "record_id", "line").collect()
    assert sorted(r.line for r in bad) == ["1,20,4", "1,20,5,x,y"]
    out = os.path.join(folder, "by_state")
    write_by_state(df.withColumn("state_code", F.col("file_id")), out)
    assert spark.read.parquet(out).select("state_code").distinct().count() == 2


def test_text_of_a_line_with_one_field_too_many(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(f"{folder}/file_id=1")
    # Made-up survey lines.
    with open(f"{folder}/file_id=1/part.csv", "w") as f:
        f.write('record_id,remarks\n1,"a, b"\n2,"a, b",x\n')
    files = spark.createDataFrame([(1, "record_id,remarks")], "file_id bigint, header string")
    rows = read_deliveries(spark, folder, files).select("record_id", "malformed", "remarks", "line").orderBy("record_id").collect()
    assert [(r.record_id, r.malformed, r.remarks) for r in rows] == [(1, False, "a, b"), (2, True, "a, b")]
    assert rows[1].line == '2,"a, b",x'


def _made_up_survey(spark, n=4000):
    # Made-up rows with a planted pattern: older women more often want no more children.
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        age = rnd.uniform(15, 49)
        want = 4 if age > 32 else (1 if age < 22 else 2)
        if rnd.random() < 0.15:
            want = rnd.choice([1, 2, 3, 4])
        occ = rnd.choice([0, 1, 2])
        afc = 17 + 2 * occ + rnd.gauss(0, 1)
        rows.append((1, i, 8, "Rajasthan", None, rnd.choice([1, 2]), age, 1, afc, 0, occ,
                     rnd.choice([0, 1]), None, want, None))
    schema = ("file_id bigint, record_id bigint, state_code int, state string, district_code int, "
              "rural int, age double, ever_conceived int, age_at_first_conception double, "
              "illness_type int, occupation_status int, highest_qualification int, "
              "fp_method_used int, willing_to_get_pregnant int, interviewed_at timestamp")
    return spark.createDataFrame(rows, schema).select(*ingest.INGEST_COLUMNS)


def test_classifier_beats_majority_on_held_out_rows(spark):
    result = {r.measure: r.value for r in models.willingness_classifier(_made_up_survey(spark)).collect()
              if r.code is None}
    assert result["held_out_rows"] > 500
    assert result["accuracy"] > result["majority_baseline"] + 0.2


def test_classifier_trains_on_equal_rows_as_one(spark, monkeypatch):
    trained, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: trained.append(rows.count()) or fit(self, rows))
    repeated = _made_up_survey(spark, 500).crossJoin(spark.range(5)).drop("id")
    result = {r.measure: r.value for r in models.willingness_classifier(repeated).collect() if r.code is None}
    assert trained[0] <= 500 and 400 < result["held_out_rows"] < 600
    assert result["accuracy"] > result["majority_baseline"] + 0.2


def test_regression_recovers_planted_effects(spark):
    terms = {r.term: r for r in models.first_conception_age_model(_made_up_survey(spark)).collect()}
    occ1 = [t for t in terms if t.startswith("occupation_status_onehot") and t.endswith("_1")]
    occ2 = [t for t in terms if t.startswith("occupation_status_onehot") and t.endswith("_2")]
    assert occ1 and occ2
    assert abs(terms[occ1[0]].coefficient - 2) < 0.2 and terms[occ1[0]].p_value < 1e-6
    assert abs(terms[occ2[0]].coefficient - 4) < 0.2
