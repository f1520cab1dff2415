"""How certain the reported figures are, and better ones for districts with few women.

* :func:`state_report_precision` gives every share and mean of the state report
  a 95 % interval. Women of one delivered file resemble each other, so files,
  not women, are the units that are left out in turn (the jackknife).
* :func:`district_estimates` draws each district's mean towards its state's, the
  more the fewer women it has (empirical Bayes).

Both work on sums per file or district; the survey's rows are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrika.codebooks import REPORT_STATES
from matrika.plans.analyses import STATE_REPORT_ANALYSES, finish_partials, partial_facts
from matrika.plans.ingest import ingest_tables
from matrika.functions.parsing import state_name
from matrika.session import fresh_folder
from matrika.sources.tables import district_codes


def state_report_precision(survey: DataFrame) -> DataFrame:
    """Every share and mean of the state report with its standard error and 95 % interval.

    The value is computed anew without each of its ``files`` in turn. A value
    that rests on a single file has no interval. Bounds are not cut off at 0 or 1.
    """
    path = f"{fresh_folder(survey.sparkSession, 'precision')}/sums"
    partial_facts(survey, STATE_REPORT_ANALYSES, ["state", "file_id"]).write.parquet(path)
    sums = survey.sparkSession.read.parquet(path)
    report = finish_partials(sums, STATE_REPORT_ANALYSES, ["state"]).select(
        "analysis", "state", "code", "n", F.coalesce("share", "mean_age").alias("value"), F.col("share").isNotNull().alias("is_share")
    )
    report = report.where("value is not null")
    names = F.array(*[F.lit(a.name) for a in STATE_REPORT_ANALYSES])
    sums = sums.withColumn("analysis", F.element_at(names, F.col("analysis") + 1))
    # A share rests on all rows of its analysis with a counted code, a mean on those of its own code.
    base = sums.where("code is not null").groupBy("analysis", "state", "file_id").agg(F.sum("n").alias("below"))
    counted = sums.where("code is not null").select("analysis", "state", "file_id", "code", F.col("n").alias("above"))
    totals = base.groupBy("analysis", "state").agg(F.sum("below").alias("all_below"))
    shares = (
        report.where("is_share")
        .join(totals, ["analysis", "state"])
        .join(base, ["analysis", "state"])
        .join(counted, ["analysis", "state", "file_id", "code"], "left")
        .na.fill(0, ["above"])
    )
    # Equal structs also agree in a NULL code.
    of_code = sums.select(
        F.struct("analysis", "state", "code").alias("key"),
        "file_id",
        F.col("n").alias("below"),
        F.col("value_sum").alias("above"),
    )
    means = report.where("not is_share").withColumns({"key": F.struct("analysis", "state", "code"), "all_below": F.col("n")})
    key = ["analysis", "state", "code", "n", "value"]
    parts = [*key, "all_below", "below", "above"]
    # Leaving a file out moves the value v = X / Y by (v * y - x) / (Y - y), x and y being the file's parts.
    moved = F.try_divide(F.col("value") * F.col("below") - F.col("above"), F.col("all_below") - F.col("below"))
    files = F.count("*")
    error = F.when(files > 1, F.sqrt((files - 1) / files * F.sum(moved * moved)))
    return (
        shares.select(parts)
        .unionByName(means.join(of_code, "key").select(parts))
        .groupBy(*key)
        .agg(files.alias("files"), error.alias("standard_error"))
        .withColumns({"low": F.col("value") - 1.96 * F.col("standard_error"), "high": F.col("value") + 1.96 * F.col("standard_error")})
    )


#: What is estimated for districts: 1 or 0 for a count, a number for a mean, NULL for no answer.
MEASURES = ("age_at_first_conception", "conceived", "ill")


def _measure(name: str) -> Column:
    if name == "conceived":
        return F.when(F.col("ever_conceived") == 1, 1.0).when(F.col("ever_conceived") == 2, 0.0)
    if name == "ill":
        return F.when(F.col("illness_type") == 0, 0.0).when(F.col("illness_type").between(1, 9), 1.0)
    return F.when(F.col(name) != 0, F.col(name))


def district_estimates(survey: DataFrame, districts: DataFrame) -> DataFrame:
    """Mean and estimate of each measure for every district of a report state.

    The estimate weighs the district's own mean against its state's by how much
    districts differ beyond chance. A district without women gets the state's.
    """
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), _measure(m).alias("value")) for m in MEASURES]))
    sums = (
        survey.select("state_code", "district_code", values)
        .where("value is not null")
        .groupBy("state_code", "district_code", "measure")
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("spread"))
    )
    measures = F.explode(F.array(*map(F.lit, MEASURES))).alias("measure")
    listed = districts.where(F.col("state_code").isin(list(REPORT_STATES))).select("*", measures)
    rows = listed.join(sums, ["state_code", "district_code", "measure"], "left").na.fill(0, ["n"])
    # Windows over the districts of one state, which are few.
    state = Window.partitionBy("measure", "state_code")
    n, mean = F.col("n"), F.col("mean")
    rows = rows.withColumns({"all_n": F.sum("n").over(state), "k": F.count("mean").over(state)})
    rows = rows.withColumns(
        {
            "state_mean": F.try_divide(F.sum(n * mean).over(state), F.col("all_n")),
            "v": F.try_divide(F.sum("spread").over(state), F.col("all_n") - F.col("k")),
            "sizes": F.try_divide(F.sum(n.cast("double") * n).over(state), F.col("all_n")),
        }
    )
    between = F.sum(n * F.pow(mean - F.col("state_mean"), 2)).over(state)
    t = F.greatest(F.lit(0.0), F.try_divide(between - (F.col("k") - 1) * F.col("v"), F.col("all_n") - F.col("sizes")))
    rows = rows.withColumn("t", t).withColumn("w", F.when(n > 0, F.try_divide(F.lit(1.0), F.col("t") + F.col("v") / n)))
    rows = rows.withColumn("centre", F.try_divide(F.sum(F.col("w") * mean).over(state), F.sum("w").over(state)))
    plain = (F.col("k") <= 1) | (F.col("all_n") == F.col("k")) | (F.col("v") == 0)
    shrunk = F.col("centre") + F.coalesce(F.col("t") * F.col("w") * (mean - F.col("centre")), F.lit(0.0))
    estimate = F.when(plain, F.coalesce(mean, "state_mean")).otherwise(shrunk)
    return rows.select(
        "measure", state_name("state_code").alias("state"), "district_code", "district_name", "n", "mean", estimate.alias("estimate")
    )


def run_state_report_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals for the state report over a tables folder."""
    return state_report_precision(ingest_tables(spark, tables_dir))


def run_district_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District estimates over a tables folder."""
    return district_estimates(ingest_tables(spark, tables_dir), district_codes(spark, tables_dir))
