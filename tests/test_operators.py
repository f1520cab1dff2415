"""Generic operators on small made-up rows with odd values."""

from __future__ import annotations


from pyspark.sql import functions as F

from matrika.operators import aggregates as G
from matrika.operators import prepare as P
from matrika.operators.ordinal import ordinal
from matrika.operators.selection import nth_key
from matrika.plans.ingest import ingest_tables


def test_counts_means_shares(spark):
    df = spark.createDataFrame(
        [("a", 1, 20.0), ("a", 1, None), ("a", 2, 30.0), ("b", 9, 0.0), ("b", None, 40.0)],
        "s string, c int, m double",
    )
    got = sorted(tuple(r) for r in G.domain_counts(df, "c", [1, 2], ["s"]).collect())
    assert got == [("a", 1, 2), ("a", 2, 1), ("b", 1, 0), ("b", 2, 0)]
    assert sorted(tuple(r) for r in G.count_where(df, F.col("c") == 1, ["s"]).collect()) == [("a", 2), ("b", 0)]
    vc = {(r.s, r.code): r.n for r in G.value_counts(df, "c", ["s"]).collect()}
    assert vc == {("a", 1): 2, ("a", 2): 1, ("b", 9): 1, ("b", None): 1}
    kept = P.exclude_sentinel(df, "m")
    means = {(r.s, r.code): r.mean for r in G.group_mean(kept, "m", "c", ["s"]).collect()}
    assert means == {("a", 1): 20.0, ("a", 2): 30.0, ("b", None): 40.0}
    assert G.mean_where(df, "m", F.col("c") == 7).first().mean is None
    assert sorted(r.c for r in G.distinct_codes(df, "c").collect()) == [1, 2, 9]
    shares = G.share_of_total(G.value_counts(df, "c", ["s"]), "n", ["s"])
    assert {(r.s, r.code): r.share for r in shares.collect()}[("a", 1)] == 2 / 3
    ordered = [r.code for r in G.order_by_code(G.value_counts(df, "c", ["s"]), "code", ["s"]).collect()]
    assert ordered == [1, 2, None, 9]
    labelled = G.decode_labels(G.value_counts(df, "c"), {1: "one"})
    assert {r.code: r.label for r in labelled.collect()}[1] == "one"


def test_prepare_operators(spark):
    df = spark.createDataFrame([("1.0", " 2", "x"), ("NA", None, "y")], "a string, b string, keep string")
    parsed = P.cast_numeric(df, measures=["a"], codes=["b"])
    assert [tuple(r) for r in parsed.collect()] == [(1.0, 2, "x"), (None, None, "y")]
    assert P.drop_missing(df, ["b"]).count() == 1
    assert P.filter_code(parsed, "b", 2).count() == 1
    assert P.select_columns(df, ["keep"]).columns == ["keep"]
    assert P.clean_records(df, [F.col("keep") == "x"], ["a"]).collect()[0].a == "1.0"
    assert P.clean_records(df, [F.col("b") != "x"]).count() == 1  # a NULL rule drops the row


def test_survey_table_is_short_enough_to_compile(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = ingest_tables(spark, tables)._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # Java compiles no method of 8,000 bytes or more.
    assert sizes and max(sizes) < 8000


def test_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = ordinal(df, [F.col("k").asc()]).collect()
    assert sorted(r.ordinal for r in numbered) == list(range(5000))
    assert all(r.ordinal == r.k for r in numbered)


def test_nth_key_in_skewed_and_extreme_keys(spark):
    keys = sorted([-(2**63), 2**63 - 1, 0, *[7] * 500, *range(-3000, 9000, 11)])
    df = spark.createDataFrame([(k, 2) for k in keys] + [(None, 2)], "k long, w int").repartition(5)
    for n in (0, 1, 272, 273, 274, 700, 774, len(keys) - 1):
        assert nth_key(df, "k", n) == (keys[n], keys.index(keys[n]))
    assert nth_key(df, "k", 550, "w") == (keys[275], 2 * keys.index(keys[275]))
    assert nth_key(df, "k", len(keys)) is None
    assert nth_key(df.where("false"), "k", 0) is None


def test_take_rows_with_ordinal(spark):
    df = spark.range(100).withColumnRenamed("id", "pos")
    assert P.take_rows(df, 10, "pos").count() == 10
    assert P.take_rows(df, 10).count() == 10
